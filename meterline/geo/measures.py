"""Spatial analytics: nearest-zone lookup, route metrics and pickup heatmaps."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import record
from meterline.functions.geometry import (
    CITY_BOUNDS,
    KM_PER_DEGREE,
    BoundingBox,
    great_circle_km,
)
from meterline.functions.times import SECONDS_PER_HOUR, seconds_between
from meterline.functions.tips import mean_tip, sum_tip_metrics, tip_metrics
from meterline.operators.cleaning import nan_to_null
from meterline.operators.features import VALID_DURATION_RANGE_SECONDS, prepare_trips
from meterline.operators.geocoding import (
    coordinate_column_names,
    extract_response_coordinates,
)
from meterline.operators.joins import lookup_join
from meterline.plans.load import ENRICHMENT_COLUMNS, enrich
from meterline.schema import DROPOFF_TIME, PICKUP_TIME, ROUTE_COLUMNS
from meterline.sources.tables import read_table

ZOOM_LEVELS = (16, 64, 256)


def add_nearest_zone(
    points: DataFrame,
    gazetteer: DataFrame,
    radius_km: float = 2.0,
    bounds: BoundingBox = CITY_BOUNDS,
) -> DataFrame:
    """Return the distinct rows within `bounds`, each with its nearest `zone` and `distance_km`.

    Both are null if no zone is within `radius_km`. The join uses a grid with cells sized to that
    radius, so each point is compared only with zones in its own cell and the eight adjacent cells.
    """
    # The 1% margin allows for a great-circle path being slightly shorter than one along a parallel.
    width = 1.01 * radius_km / min(bounds.longitude_km)
    height = 1.01 * radius_km / KM_PER_DEGREE

    def get_grid_cell(dx: int = 0, dy: int = 0) -> Column:
        x = F.floor(F.col("longitude") / width)
        y = F.floor(F.col("latitude") / height)
        return record(x=x + dx, y=y + dy)

    neighbour_cells = F.array(
        *[get_grid_cell(*offset) for offset in product((-1, 0, 1), repeat=2)]
    )
    zones = (
        gazetteer.filter(bounds.contains())
        .groupBy("longitude", "latitude")
        .agg(F.min("city").alias("city"))
        .withColumn("cell", F.explode(neighbour_cells))
    )
    lookup_columns = {"cell": {"city": "zone", **coordinate_column_names("zone")}}
    points_in_bounds = points.filter(bounds.contains()).withColumn(
        "cell", get_grid_cell()
    )
    distance = great_circle_km(
        "longitude", "latitude", "zone_longitude", "zone_latitude"
    )
    candidate = F.when(
        distance <= radius_km, record(distance_km=distance, zone=F.col("zone"))
    )
    return (
        lookup_join(points_in_bounds, zones, "cell", lookup_columns)
        .groupBy(*points.columns)
        .agg(F.min(candidate).alias("nearest"))
        .select(*points.columns, "nearest.zone", "nearest.distance_km")
    )


def compute_route_metrics(
    trips: DataFrame,
    codes: DataFrame,
    gazetteer: DataFrame,
    bounds: BoundingBox = CITY_BOUNDS,
) -> DataFrame:
    """Compute mean distance, speed, straight-line length and detour per route of encoded trips."""
    route_totals = (
        nan_to_null(trips)
        .withColumn("seconds", seconds_between(PICKUP_TIME, DROPOFF_TIME))
        .filter(
            (F.col("trip_distance") > 0)
            & F.col("seconds").between(*VALID_DURATION_RANGE_SECONDS)
        )
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.count("*").alias("trips"),
            F.sum("trip_distance").alias("km"),
            F.sum("seconds").alias("seconds"),
        )
    )
    start = coordinate_column_names("pu").values()
    end = coordinate_column_names("do").values()
    straight_km = F.when(
        bounds.contains(*start) & bounds.contains(*end), great_circle_km(*start, *end)
    )
    address_columns = ["pu_location_address", "do_location_address"]
    avg_km = F.col("km") / F.col("trips")
    # Multiple codes can map to the same address, so re-aggregate the routes after decoding.
    return (
        enrich(route_totals, codes, gazetteer)
        .dropna(subset=address_columns)
        .groupBy(*ENRICHMENT_COLUMNS)
        .agg(*[F.sum(name).alias(name) for name in ("trips", "km", "seconds")])
        .select(
            *address_columns,
            "trips",
            avg_km.alias("avg_km"),
            (F.col("km") / F.col("seconds") * SECONDS_PER_HOUR).alias("speed_kmh"),
            straight_km.alias("straight_km"),
            F.try_divide(avg_km, straight_km).alias("detour"),
        )
    )


def aggregate_pickups_by_cell(
    trips: DataFrame,
    gazetteer: DataFrame,
    levels: Sequence[int] = ZOOM_LEVELS,
    bounds: BoundingBox = CITY_BOUNDS,
) -> DataFrame:
    """Aggregate pickups and tips by zoom level and grid cell. Unmatched trips share a null cell."""
    points = gazetteer.filter(bounds.contains()).withColumnRenamed(
        "city", "pu_location"
    )
    level = F.col("cells_per_degree")
    return (
        trips.withColumns(tip_metrics())
        .groupBy("pu_location")
        .agg(*sum_tip_metrics())
        .join(points, "pu_location", "left")
        .withColumn("cells_per_degree", F.explode(F.lit(list(levels))))
        .groupBy(
            level,
            F.floor(F.col("longitude") * level).cast("int").alias("cell_x"),
            F.floor(F.col("latitude") * level).cast("int").alias("cell_y"),
        )
        .agg(
            F.sum("trips").alias("trips"),
            F.count("pu_location").alias("locations"),
            mean_tip().alias("avg_tip"),
        )
    )


def nearest_cached_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each geocoded point to the nearest zone, so that addresses can be reported by zone."""
    points = extract_response_coordinates(
        read_table(spark, data_dir, "geocoder_replies")
    )
    matched = add_nearest_zone(points, read_table(spark, data_dir, "gps_cache"))
    return matched.select("reply_id", "query_text", "zone", "distance_km")


def route_distance_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute straight-line distance, detour factor and speed for each route in the archive."""
    return compute_route_metrics(
        read_table(spark, data_dir, "coded_trips"),
        read_table(spark, data_dir, "saved_codes"),
        read_table(spark, data_dir, "gps_cache"),
    )


def pickup_grid_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate geocoded pickups and their tips by grid cell at three zoom levels."""
    trips = prepare_trips(read_table(spark, data_dir, "raw_trips"))
    return aggregate_pickups_by_cell(trips, read_table(spark, data_dir, "gps_cache"))
