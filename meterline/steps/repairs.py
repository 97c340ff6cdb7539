"""Steps that clean raw trips and derive features from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators.cleaning import (
    SPARSE_COLUMNS,
    distinct_records,
    drop_columns_strict,
    fill_defaults,
    nan_to_null,
    repair_signs,
)
from meterline.operators.features import add_features, parse_times
from meterline.schema import DROPOFF_TIME, PICKUP_TIME, ROUTE_COLUMNS
from meterline.sources.tables import read_table


def _read_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return nan_to_null(read_table(spark, data_dir, "raw_trips"))


def _select_features(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return add_features(parse_times(_read_raw_trips(spark, data_dir))).select(*columns)


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the raw records."""
    return distinct_records(read_table(spark, data_dir, "raw_trips"))


def abs_float_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the absolute value of every floating-point column in the raw records."""
    return repair_signs(_read_raw_trips(spark, data_dir))


def impute_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing passenger counts in the raw records with 1, leaving zeros unchanged."""
    return fill_defaults(_read_raw_trips(spark, data_dir), "passenger_count")


def impute_extra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing extra charges in the raw records with 0."""
    return fill_defaults(_read_raw_trips(spark, data_dir), "extra")


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the sparsely populated columns from the raw records."""
    return drop_columns_strict(_read_raw_trips(spark, data_dir), *SPARSE_COLUMNS)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pickup and dropoff timestamps of each raw record."""
    return _select_features(spark, data_dir, PICKUP_TIME, DROPOFF_TIME)


def borough_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the pickup and dropoff boroughs of each raw record."""
    return _select_features(
        spark, data_dir, *ROUTE_COLUMNS, "drop_off_neighborhood", "pick_up_neighborhood"
    )


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each raw record's pickup falls on a weekend."""
    return _select_features(spark, data_dir, PICKUP_TIME, "weekend")


def week_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each raw record's pickup into one of five weeks of the month."""
    return _select_features(spark, data_dir, PICKUP_TIME, "week_number")


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each raw record's duration in signed wall-clock seconds."""
    return _select_features(spark, data_dir, PICKUP_TIME, DROPOFF_TIME, "date_range")
