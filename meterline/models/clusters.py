"""Cluster pickup locations by coordinates and by hourly demand profile."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from meterline.functions.geometry import CITY_BOUNDS, BoundingBox
from meterline.operators.cleaning import distinct_records
from meterline.operators.features import prepare_trips
from meterline.plans.gazetteer import build_recorded_gazetteer
from meterline.schema import PICKUP_TIME, build_schema
from meterline.session import run_concurrently
from meterline.sources.outputs import VersionedOutput
from meterline.sources.scratch import checkpoint, new_scratch_path
from meterline.sources.tables import constant_rows, constant_table, read_table

Centroids = list[list[float]]

# Kilometres per degree of longitude and latitude in a planar projection of the city.
KM_PER_DEGREE = (79.2, 111.2)

# K-means converges to a local optimum, so keep the best of several initializations.
NUM_INITS = 4
MAX_INITS = 40


def weighted_kmeans(df: DataFrame, k: int) -> Centroids:
    """Run k-means on (features, weight) rows to convergence and return the `k` centroids.

    No cluster is empty. If there are at most `k` distinct points, each becomes a centroid.
    """
    points = checkpoint(df.groupBy("features").agg(F.sum("weight").alias("weight")))
    sample = points.take(k + 1)
    if len(sample) <= k:
        return sorted(row["features"] for row in sample)

    vectors = points.withColumn("features", array_to_vector("features"))

    def fit(seed: int) -> tuple[float, Centroids] | None:
        model = KMeans(k=k, weightCol="weight", seed=seed, tol=1e-9, maxIter=1000).fit(
            vectors
        )
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if num_nonempty < k or model.summary.numIter >= model.getMaxIter():
            return None
        return model.summary.trainingCost, sorted(
            c.tolist() for c in model.clusterCenters()
        )

    for base_seed in range(0, MAX_INITS, NUM_INITS):
        results = run_concurrently(
            df.sparkSession, *[partial(fit, base_seed + n) for n in range(NUM_INITS)]
        )
        if any(results):
            return min(filter(None, results))[1]
    raise RuntimeError(
        f"{MAX_INITS} starts of k-means all left a cluster empty or never settled"
    )


def nearest_centroid(features_column: str, centroids: Centroids) -> Column:
    """Return the index of the centroid nearest to the array in `features_column`."""

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with(
            features_column, centroid, lambda a, b: (a - b) * (a - b)
        )
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    distances = F.transform(_centroids_to_column(centroids), squared_distance)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _centroids_to_column(centroids: Centroids) -> Column:
    return F.lit(centroids).cast("array<array<double>>")


def assign_cab_stands(
    trips: DataFrame,
    gazetteer: DataFrame,
    num_stands: int = 8,
    bounds: BoundingBox = CITY_BOUNDS,
) -> DataFrame:
    """Assign each geocoded pickup location to its nearest cab stand, a trip-weighted centroid."""
    lon_scale, lat_scale = KM_PER_DEGREE
    coordinates_km = F.array(
        F.col("longitude") * lon_scale, F.col("latitude") * lat_scale
    )
    locations = checkpoint(
        trips.groupBy("pu_location")
        .agg(F.count("*").alias("trips"))
        .join(
            gazetteer.filter(bounds.contains()), F.col("pu_location") == F.col("city")
        )
        .select("pu_location", "trips", coordinates_km.alias("features"))
    )
    centroids = weighted_kmeans(
        locations.withColumnRenamed("trips", "weight"), num_stands
    )
    centroid = F.get(_centroids_to_column(centroids), "stand")
    return locations.withColumn(
        "stand", nearest_centroid("features", centroids)
    ).select(
        "pu_location",
        "trips",
        "stand",
        (centroid[0] / lon_scale).alias("stand_longitude"),
        (centroid[1] / lat_scale).alias("stand_latitude"),
    )


def build_hourly_profiles(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Compute each pickup location's share of trips per hour as a 24-element `features` array.

    Locations with fewer than `min_trips` timestamped trips are excluded.
    """
    counts = F.array(*[F.count_if(F.col("hour") == hour) for hour in range(24)])
    return (
        trips.select("pu_location", F.hour(PICKUP_TIME).alias("hour"))
        .dropna()
        .groupBy("pu_location")
        .agg(F.count("*").alias("trips"), counts.alias("counts"))
        .filter(F.col("trips") >= min_trips)
        .select(
            "pu_location",
            "trips",
            (F.array_position("counts", F.array_max("counts")) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.transform("counts", lambda count: count / F.col("trips")).alias(
                "features"
            ),
        )
    )


def cluster_by_hourly_profile(
    trips: DataFrame, centroids_output: VersionedOutput, num_clusters: int = 4
) -> DataFrame:
    """Cluster pickup locations by hourly profile and save the centroids to `centroids_output`."""
    profiles = checkpoint(build_hourly_profiles(trips))
    centroids = weighted_kmeans(profiles.withColumn("weight", F.lit(1)), num_clusters)
    schema = build_schema(cluster_id=IntegerType(), shares=ArrayType(DoubleType()))
    rows = constant_rows(list(enumerate(centroids)), schema)
    centroids_output.save(constant_table(trips.sparkSession, rows))
    return profiles.withColumn(
        "cluster_id", nearest_centroid("features", centroids)
    ).drop("features")


def cluster_pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose eight cab stand locations by clustering pickup coordinates."""
    raw_trips = read_table(spark, data_dir, "raw_trips")
    return assign_cab_stands(
        distinct_records(raw_trips),
        build_recorded_gazetteer(spark, data_dir, raw_trips),
    )


def cluster_location_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup locations by hourly demand profile, such as morning, evening or night peaks."""
    trips = prepare_trips(read_table(spark, data_dir, "raw_trips"))
    return cluster_by_hourly_profile(
        trips, VersionedOutput(spark, new_scratch_path(spark, "rhythms"))
    )
