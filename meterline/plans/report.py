"""Reporting stage: compute the chart data and summary metrics for the tipping dashboard.

Metrics are computed from partial aggregates: rows of additive tip measures covering one or more
trips. The report scans the trips once, pre-aggregates them and derives all metrics from the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.places import extract_borough
from meterline.functions.tips import mean_tip, sum_tip_metrics, tip_metrics
from meterline.operators.cleaning import nan_to_null
from meterline.operators.encoding import LOCATION, get_domain_codes
from meterline.operators.ordering import keep_max_per_group
from meterline.schema import DROPOFF_TIME
from meterline.sources.outputs import VersionedOutput
from meterline.sources.scratch import checkpoint, new_scratch_path
from meterline.sources.tables import read_table

# No cab seats this many, so the chart excludes counts at or above this as data entry errors.
PASSENGER_OUTLIER_THRESHOLD = 7

SUMMARY_METRICS = ("trip_count", "avg_passengers", "avg_tip")

# Maps each grouped metric to the value column of its table.
GROUPED_METRICS = {
    "avg_tip_by_borough": "avg_tip",
    "avg_tip_by_day": "avg_tip",
    "tip_rate_by_passengers": "tip_percentage",
    "top_dropoff_borough": "trips",
}


def to_partial_aggregates(trips: DataFrame) -> DataFrame:
    """Convert each encoded trip to a partial aggregate row."""
    return nan_to_null(trips).withColumns(
        {"day_of_month": F.dayofmonth(DROPOFF_TIME), **tip_metrics()}
    )


def aggregate_by_borough(
    trips: DataFrame, codes: DataFrame, *group_cols: str
) -> DataFrame:
    """Return partial aggregates grouped by dropoff `borough` and `group_cols`.

    Trips are pre-aggregated by location code before decoding to avoid a skewed join.
    """
    borough_lookup = get_domain_codes(codes, LOCATION).select(
        F.col("imputed_value").alias("do_location"),
        extract_borough("original_value").alias("borough"),
    )
    return (
        to_partial_aggregates(trips)
        .groupBy("do_location", *group_cols)
        .agg(*sum_tip_metrics())
        .join(borough_lookup, "do_location", "left")
        .groupBy("borough", *group_cols)
        .agg(*sum_tip_metrics())
    )


def mean_passengers() -> Column:
    """Return an expression that computes mean passengers per trip from partial aggregates."""
    passengers = F.col("passenger_count")
    trips = F.col("trips")
    return F.try_divide(
        F.sum(passengers * trips), F.sum(F.when(passengers.isNotNull(), trips))
    )


def headlines(aggregates: DataFrame) -> DataFrame:
    """Return a single row with the trip count, mean passenger count and mean tip."""
    return aggregates.agg(
        F.coalesce(F.sum("trips"), F.lit(0)).alias("trip_count"),
        mean_passengers().alias("avg_passengers"),
        mean_tip().alias("avg_tip"),
    )


def tips_by_borough(aggregates: DataFrame, without: str | None = None) -> DataFrame:
    """Return the mean tip per dropoff borough, excluding the borough `without` if present."""
    avg_tips = aggregates.groupBy("borough").agg(mean_tip().alias("avg_tip"))
    if without is not None:
        avg_tips = avg_tips.filter(~F.col("borough").eqNullSafe(without))
    return avg_tips.orderBy(F.asc_nulls_last("borough"))


def tips_by_day(aggregates: DataFrame) -> DataFrame:
    """Return the mean tip per dropoff day of month, across all months."""
    dated = aggregates.filter(F.col("day_of_month").isNotNull())
    return (
        dated.groupBy("day_of_month")
        .agg(mean_tip().alias("avg_tip"))
        .orderBy("day_of_month")
    )


def charted_tip_percentage() -> Column:
    """Return the percentage of tipped trips, or null for passenger counts omitted from the chart."""
    is_charted = (F.col("passenger_count") < PASSENGER_OUTLIER_THRESHOLD) & (
        F.col("tipped_trips") > 0
    )
    return F.when(is_charted, 100 * F.col("tipped_trips") / F.col("trips"))


def tip_rates(aggregates: DataFrame, *group_cols: str) -> DataFrame:
    """Compute trips, tipped trips and `charted_tip_percentage` by group and passenger count."""
    return (
        aggregates.groupBy(*group_cols, "passenger_count")
        .agg(F.sum("trips").alias("trips"), F.sum("tipped_trips").alias("tipped_trips"))
        .withColumn("tip_percentage", charted_tip_percentage())
    )


def build_tip_rate_chart(aggregates: DataFrame) -> DataFrame:
    """Return the chart data for tip rate by passenger count."""
    rates = tip_rates(aggregates).dropna(subset="tip_percentage")
    return rates.select("passenger_count", "tip_percentage").orderBy("passenger_count")


def top_boroughs(aggregates: DataFrame) -> DataFrame:
    """Return the dropoff borough with the most trips, including ties."""
    counts = aggregates.groupBy("borough").agg(F.sum("trips").alias("trips"))
    return keep_max_per_group(counts, [], "trips").orderBy(F.asc_nulls_last("borough"))


def report_output(spark: SparkSession, path: str) -> VersionedOutput:
    return VersionedOutput(spark, path, ("headlines", *GROUPED_METRICS))


def save_report(output: VersionedOutput, trips: DataFrame, codes: DataFrame) -> None:
    """Save the summary metrics table and one table per chart, sorted by the chart's axis."""
    aggregates = checkpoint(
        aggregate_by_borough(trips, codes, "day_of_month", "passenger_count")
    )
    tables = {
        "headlines": headlines(aggregates),
        "avg_tip_by_borough": tips_by_borough(aggregates),
        "avg_tip_by_day": tips_by_day(aggregates),
        "tip_rate_by_passengers": build_tip_rate_chart(aggregates),
        "top_dropoff_borough": top_boroughs(aggregates),
    }
    output.save(*[tables[name] for name in output.tables])


def read_report_metrics(output: VersionedOutput) -> DataFrame:
    """Read a saved report in long format, with one row per metric and group."""
    metric_dfs = [
        output.read("headlines").unpivot([], list(SUMMARY_METRICS), "figure", "value")
    ]
    for metric, value_col in GROUPED_METRICS.items():
        metric_cols = {
            "figure": F.lit(metric),
            "value": F.col(value_col).cast("double"),
        }
        metric_dfs.append(output.read(metric).withColumns(metric_cols))
    metrics = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    return metrics.select(
        "figure", "borough", "day_of_month", "passenger_count", "value"
    )


def trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save all dashboard metrics for the archived trips."""
    output = report_output(spark, new_scratch_path(spark, "report"))
    trips = read_table(spark, data_dir, "coded_trips")
    save_report(output, trips, read_table(spark, data_dir, "saved_codes"))
    return read_report_metrics(output)
