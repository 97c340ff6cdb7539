"""Per-route trip duration outlier detection using the interquartile range (IQR)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.features import prepare_trips, filter_without_pushdown
from meterline.operators.joins import lookup_join
from meterline.operators.ordering import exact_quantile, with_rank_ranges
from meterline.schema import PICKUP_TIME, ROUTE_COLUMNS
from meterline.sources.scratch import checkpoint, materialize
from meterline.sources.tables import read_table


def find_duration_outliers(
    trips_df: DataFrame, min_trips: int = 8, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Return prepared trips more than `iqr_multiplier` IQRs outside their route's quartiles."""
    routes_df = trips_df.select(*ROUTE_COLUMNS, PICKUP_TIME, "date_range").dropna(
        subset=ROUTE_COLUMNS
    )
    durations_df = materialize(
        filter_without_pushdown(routes_df, F.col("date_range").isNotNull())
    )
    counts_df = durations_df.groupBy(*ROUTE_COLUMNS, "date_range").count()
    quartiles_df = checkpoint(
        with_rank_ranges(counts_df, ROUTE_COLUMNS, ["date_range"], "count")
        .filter(F.col("group_size") >= min_trips)
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            exact_quantile("date_range", 0.25).alias("q1"),
            exact_quantile("date_range", 0.75).alias("q3"),
        )
    )
    lookup_columns = {"do_location": {"q1": "q1", "q3": "q3"}}
    joined_df = lookup_join(
        durations_df,
        quartiles_df,
        "do_location",
        lookup_columns,
        within=["pu_location"],
    )
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    return joined_df.filter(
        ~F.col("date_range").between(F.col("q1") - margin, F.col("q3") + margin)
    )


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw trips whose duration is an outlier for their route."""
    return find_duration_outliers(
        prepare_trips(read_table(spark, data_dir, "raw_trips"))
    )
