"""Dashboard metrics and their intermediate steps, each computed separately from the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.tips import is_tipped
from meterline.operators.cleaning import nan_to_null
from meterline.plans.report import (
    PASSENGER_OUTLIER_THRESHOLD,
    aggregate_by_borough,
    headlines,
    build_tip_rate_chart,
    tip_rates,
    tips_by_borough,
    tips_by_day,
    top_boroughs,
    to_partial_aggregates,
)
from meterline.reports.tipping import AIRPORT_BOROUGH, build_borough_tip_chart
from meterline.schema import DROPOFF_TIME
from meterline.sources.tables import read_table


def _read_archive(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "coded_trips"), read_table(
        spark, data_dir, "saved_codes"
    )


def _read_partial_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_partial_aggregates(read_table(spark, data_dir, "coded_trips"))


def trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived trips."""
    return headlines(_read_partial_aggregates(spark, data_dir)).select("trip_count")


def avg_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean passenger count, including imputed values."""
    return headlines(_read_partial_aggregates(spark, data_dir)).select("avg_passengers")


def avg_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean tip, ignoring missing values."""
    return headlines(_read_partial_aggregates(spark, data_dir)).select("avg_tip")


def top_dropoff_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every dropoff borough tied for the most trips."""
    return top_boroughs(aggregate_by_borough(*_read_archive(spark, data_dir)))


def avg_tip_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean tip per dropoff borough."""
    return tips_by_borough(aggregate_by_borough(*_read_archive(spark, data_dir)))


def exclude_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean tip per dropoff borough, excluding the airport."""
    return tips_by_borough(
        aggregate_by_borough(*_read_archive(spark, data_dir)), without=AIRPORT_BOROUGH
    )


def order_by_group_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean tip per dropoff borough, ordered by chart axis position."""
    return build_borough_tip_chart(*_read_archive(spark, data_dir)).orderBy("position")


def day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the day of the month from each trip's dropoff time."""
    return _read_partial_aggregates(spark, data_dir).select(
        DROPOFF_TIME, "day_of_month"
    )


def avg_tip_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean tip per day of the month."""
    return tips_by_day(_read_partial_aggregates(spark, data_dir))


def filter_tipped_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to tipped trips with a passenger count below the outlier threshold."""
    trips = nan_to_null(read_table(spark, data_dir, "coded_trips"))
    return trips.filter(
        is_tipped() & (F.col("passenger_count") < PASSENGER_OUTLIER_THRESHOLD)
    )


def align_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tipped and total trips per passenger count, including groups with a null tip rate."""
    return tip_rates(
        _read_partial_aggregates(spark, data_dir).filter(
            F.col("passenger_count").isNotNull()
        )
    )


def trips_by_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per passenger count."""
    return align_group_counts(spark, data_dir).select("passenger_count", "trips")


def drop_missing_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tip rate and trip counts per passenger count, dropping null rates."""
    return align_group_counts(spark, data_dir).dropna(subset="tip_percentage")


def tip_rate_by_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of tipped trips per passenger count."""
    return build_tip_rate_chart(_read_partial_aggregates(spark, data_dir))
