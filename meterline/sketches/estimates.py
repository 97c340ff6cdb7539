"""Approximate distinct counts, approximate quantiles and heavy-hitter routes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import fingerprint
from meterline.functions.times import parse_time
from meterline.functions.tips import is_tipped
from meterline.operators.cleaning import nan_to_null
from meterline.operators.features import prepare_trips
from meterline.schema import PICKUP_TIME, ROUTE_COLUMNS
from meterline.sources.outputs import VersionedOutput
from meterline.sources.scratch import checkpoint, new_scratch_path
from meterline.sources.tables import read_table

# A HyperLogLog sketch with 2**14 registers takes 16 kB and has a standard error of 0.8%.
HLL_PRECISION = 14

TIP_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _hll_sketch(value: Column) -> Column:
    return F.hll_sketch_agg(value, HLL_PRECISION)


def estimate_distinct_counts(raw_df: DataFrame) -> DataFrame:
    """Estimate each dictionary's cardinality and the distinct row count in a single scan."""

    def sketch_column(name: str) -> Column:
        # Hash values first because HLL sketches ignore empty strings.
        return _hll_sketch(F.when(F.col(name).isNotNull(), F.xxhash64(name)))

    sketches = {
        name: sketch_column(name) for name in ("vendor", "rate_type", "payment_type")
    }
    sketches["location"] = F.hll_union(*map(sketch_column, ROUTE_COLUMNS))
    sketches["rows"] = _hll_sketch(fingerprint(raw_df.columns))
    estimates = [
        F.hll_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()
    ]
    return (
        nan_to_null(raw_df)
        .agg(*estimates)
        .unpivot([], list(sketches), "subject", "estimate")
    )


def estimate_tip_quantiles(
    trips_df: DataFrame, probabilities: Sequence[float] = TIP_QUANTILES
) -> DataFrame:
    """Estimate quantiles of positive tips per dropoff borough. Each is an observed tip amount."""
    probabilities = F.lit(list(probabilities))
    return (
        trips_df.filter(is_tipped())
        .groupBy(F.col("drop_off_neighborhood").alias("borough"))
        .agg(
            F.count("*").alias("tipped_trips"),
            F.percentile_approx("tip_amount", probabilities, QUANTILE_ACCURACY).alias(
                "tips"
            ),
        )
        .select("*", F.posexplode("tips").alias("index", "tip"))
        .select(
            "borough",
            F.get(probabilities, "index").alias("quantile"),
            "tipped_trips",
            "tip",
        )
    )


def find_heavy_hitter_routes(raw_df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return routes that account for at least `min_share` of the records with a non-null route.

    The first pass counts records per hash bucket. A heavy hitter's bucket always meets the
    threshold, and at most 1 / `min_share` buckets can. The second pass counts only the routes
    in those buckets, about 2% of all routes.
    """
    bucket = F.pmod(F.xxhash64(*ROUTE_COLUMNS), F.lit(int(50 / min_share)))
    routes_df = raw_df.select(*ROUTE_COLUMNS).dropna()
    bucket_counts_df = checkpoint(routes_df.groupBy(bucket.alias("bucket")).count())
    total_records = bucket_counts_df.agg(F.sum("count")).first()[0] or 0
    is_heavy = F.try_divide("count", F.lit(total_records)) >= min_share
    heavy_buckets = [
        row["bucket"] for row in bucket_counts_df.filter(is_heavy).collect()
    ]
    return (
        routes_df.filter(bucket.isin(heavy_buckets))
        .groupBy(*ROUTE_COLUMNS)
        .count()
        .filter(is_heavy)
        .withColumnRenamed("count", "estimate")
        .withColumn("total_records", F.lit(total_records).cast("bigint"))
    )


def build_daily_route_sketches(raw_df: DataFrame) -> DataFrame:
    """Return the record count and an HLL sketch of routes per pickup date, skipping null routes."""
    return (
        raw_df.select(
            parse_time(PICKUP_TIME).cast("date").alias("pickup_date"), *ROUTE_COLUMNS
        )
        .dropna()
        .groupBy("pickup_date")
        .agg(
            F.count("*").alias("records"),
            _hll_sketch(fingerprint(ROUTE_COLUMNS)).alias("routes"),
        )
    )


def estimate_routes_between(
    sketches_df: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the number of distinct routes from `start_date` to `end_date`, inclusive."""
    in_range_df = sketches_df.filter(F.col("pickup_date").between(start_date, end_date))
    return in_range_df.agg(F.hll_sketch_estimate(F.hll_union_agg("routes"))).first()[0]


def estimate_rolling_routes(sketches_df: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct routes for each date and for the `window_days` days ending on it."""
    is_same_day = F.col("days_later") == 0
    return (
        sketches_df.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("pickup_date", "days_later").alias("pickup_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("records"))).alias("records"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("routes"))).alias(
                "routes_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias(
                f"routes_{window_days}d"
            ),
        )
        .filter(F.col("records").isNotNull())
    )


def approx_dictionary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of each dictionary and of the cleaned table before cleaning runs."""
    return estimate_distinct_counts(read_table(spark, data_dir, "raw_trips"))


def approx_tip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of tips, which are robust to outliers."""
    return estimate_tip_quantiles(
        prepare_trips(read_table(spark, data_dir, "raw_trips"))
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes as a quick check for hot keys."""
    return find_heavy_hitter_routes(read_table(spark, data_dir, "raw_trips"))


def approx_rolling_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily route sketches and estimate daily and 7-day distinct counts from them alone."""
    sketches_df = build_daily_route_sketches(read_table(spark, data_dir, "raw_trips"))
    return estimate_rolling_routes(
        VersionedOutput(spark, new_scratch_path(spark, "routes"))
        .save(sketches_df)
        .read()
    )
