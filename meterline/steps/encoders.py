"""Steps that find, sort and encode the categorical values of raw trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators.cleaning import nan_to_null
from meterline.operators.encoding import (
    BOOKED_COLUMN,
    FITTED_DOMAINS,
    LOCATION,
    get_domain_codes,
    encode,
    find_categories,
    fit_code_table,
    fit_codes,
    fixed_code,
    with_fixed_codes,
)
from meterline.operators.geocoding import get_distinct_locations
from meterline.sources.scratch import checkpoint
from meterline.sources.tables import read_table


def _read_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return nan_to_null(read_table(spark, data_dir, "raw_trips"))


def _fit_and_encode(records: DataFrame, domain: str) -> DataFrame:
    domains = {domain: FITTED_DOMAINS[domain]}
    return encode(records, checkpoint(fit_codes(records, domains)), domains)


def encode_store_and_fwd_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the raw trips' store-and-forward flag as 0 or 1."""
    flag_col = "store_and_fwd_flag"
    return _read_raw_trips(spark, data_dir).withColumn(
        flag_col, fixed_code(flag_col, flag_col)
    )


def encode_trip_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace `trip_type` in the raw trips with a flag for booked rides."""
    booked = fixed_code("trip_type", BOOKED_COLUMN)
    return (
        _read_raw_trips(spark, data_dir)
        .withColumn(BOOKED_COLUMN, booked)
        .drop("trip_type")
    )


def encode_rate_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each raw trip's rate type as its index in the sorted rate types."""
    return _fit_and_encode(_read_raw_trips(spark, data_dir), "rate_type")


def encode_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each raw trip's payment type. Missing values get the last code."""
    return _fit_and_encode(_read_raw_trips(spark, data_dir), "payment_type")


def encode_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the raw trips' pickup and dropoff locations with one shared dictionary."""
    return _fit_and_encode(_read_raw_trips(spark, data_dir), LOCATION)


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values that each fitted dictionary must cover."""
    return find_categories(_read_raw_trips(spark, data_dir))


def union_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct pickup and dropoff locations in the raw trips."""
    return get_distinct_locations(_read_raw_trips(spark, data_dir))


def order_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dictionary's values in the sort order that determines their codes."""
    codes = fit_codes(_read_raw_trips(spark, data_dir)).withColumnRenamed(
        "imputed_value", "position"
    )
    return codes.orderBy("column_name", "position")


def append_fixed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the fixed codes of the two flags to a newly fitted location dictionary."""
    domains = {LOCATION: FITTED_DOMAINS[LOCATION]}
    return with_fixed_codes(fit_codes(_read_raw_trips(spark, data_dir), domains))


def filter_code_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw trips' code table to the location domain."""
    return get_domain_codes(fit_code_table(_read_raw_trips(spark, data_dir)), LOCATION)
