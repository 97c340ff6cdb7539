"""Duplicate trip detection: exact duplicates, reversals and time-shifted near-duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.columns import column
from meterline.functions.times import to_epoch_seconds, days_spanned, seconds_between
from meterline.operators.cleaning import distinct_records, nan_to_null
from meterline.operators.features import (
    add_features,
    parse_times,
    filter_without_pushdown,
)
from meterline.operators.joins import prefilter_by_batch_keys
from meterline.schema import PICKUP_TIME, ROUTE_COLUMNS, TRIP_KEY
from meterline.sources.tables import read_table

# Columns that stay the same when a record is resent, even if the meter's clock has shifted.
NEAR_DUPLICATE_KEY = (
    "vendor",
    *ROUTE_COLUMNS,
    "trip_distance",
    "total_amount",
    "date_range",
)


def count_copies(raw_df: DataFrame) -> DataFrame:
    """Return each distinct record with its occurrence count in `copies`."""
    return (
        nan_to_null(raw_df)
        .groupBy(*map(column, raw_df.columns))
        .agg(F.count("*").alias("copies"))
    )


def find_reversal_groups(raw_df: DataFrame) -> DataFrame:
    """Return each trip key and amount with reversals, and whether its charges balance them."""
    amount = F.col("total_amount")
    status = (
        F.when(F.col("charges") == 0, "orphan")
        .when(F.col("charges") == F.col("reversals"), "cancelled")
        .otherwise("unbalanced")
    )
    candidates_df = prefilter_by_batch_keys(raw_df, raw_df.filter(amount < 0), TRIP_KEY)
    return (
        distinct_records(candidates_df)
        .filter(amount != 0)
        .groupBy(*TRIP_KEY, F.abs(amount).alias("amount"))
        .agg(
            F.count_if(amount > 0).alias("charges"),
            F.count_if(amount < 0).alias("reversals"),
        )
        .filter(F.col("reversals") > 0)
        .withColumn("status", status)
    )


def find_time_shifted_duplicates(
    raw_df: DataFrame, within_seconds: int = 120
) -> DataFrame:
    """Return pickups at most `within_seconds` after another with the same `NEAR_DUPLICATE_KEY`.

    Partitioning by day bounds each window by the number of seconds in a day. Pickups just before
    midnight are replicated into the next day's partition, where they only act as predecessors.
    """
    pickup_epoch = to_epoch_seconds(PICKUP_TIME)
    pickup_window = Window.partitionBy(*NEAR_DUPLICATE_KEY, "day").orderBy(PICKUP_TIME)
    return (
        filter_without_pushdown(
            add_features(parse_times(nan_to_null(raw_df))),
            F.col("date_range").isNotNull(),
        )
        .select(*NEAR_DUPLICATE_KEY, PICKUP_TIME)
        .distinct()
        .select(
            "*",
            F.posexplode(
                days_spanned(pickup_epoch, pickup_epoch + within_seconds)
            ).alias("n", "day"),
        )
        .withColumn("previous_pickup", F.lag(PICKUP_TIME).over(pickup_window))
        .filter(F.col("n") == 0)
        .filter(seconds_between("previous_pickup", PICKUP_TIME) <= within_seconds)
        .drop("n", "day")
    )


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List exact duplicates in the raw trips with their occurrence counts."""
    return count_copies(read_table(spark, data_dir, "raw_trips")).filter(
        F.col("copies") > 1
    )


def reversed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reversals (negative records) to their charges. Sign repair counts them as trips."""
    return find_reversal_groups(read_table(spark, data_dir, "raw_trips"))


def near_duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips resent with slightly shifted timestamps, which exact deduplication misses."""
    return find_time_shifted_duplicates(read_table(spark, data_dir, "raw_trips"))
