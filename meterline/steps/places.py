"""The steps that lead from location codes to addresses, and from addresses to coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.places import extract_borough, to_query_text
from meterline.operators.cleaning import nan_to_null
from meterline.operators.encoding import LOCATION, decode
from meterline.operators.geocoding import add_coordinates, get_geocodable_addresses
from meterline.schema import TRIP_END_PREFIXES, ROUTE_COLUMNS
from meterline.sources.tables import read_table


def _read_archive_with_addresses(
    spark: SparkSession, data_dir: str, *prefixes: str
) -> DataFrame:
    address_columns = {
        f"{prefix}_location_address": F.col(f"{prefix}_location") for prefix in prefixes
    }
    archive = nan_to_null(read_table(spark, data_dir, "coded_trips")).withColumns(
        address_columns
    )
    return decode(
        archive,
        read_table(spark, data_dir, "saved_codes"),
        {LOCATION: list(address_columns)},
    )


def filter_known_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the geocodable addresses in the raw records, excluding unknown locations."""
    return get_geocodable_addresses(read_table(spark, data_dir, "raw_trips"))


def geocode_query_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each known address as a query for the geocoding service."""
    return filter_known_addresses(spark, data_dir).withColumn(
        "query_text", to_query_text("address")
    )


def decode_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add pickup and dropoff addresses to the archived trips, keeping the location codes."""
    return _read_archive_with_addresses(spark, data_dir, *TRIP_END_PREFIXES)


def decode_dropoff_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the dropoff address and its borough to the archived trips."""
    trips = _read_archive_with_addresses(spark, data_dir, "do")
    return trips.withColumn("drop_off_city", extract_borough("do_location_address"))


def attach_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add cached pickup and dropoff coordinates to the archived trips."""
    gazetteer = read_table(spark, data_dir, "gps_cache")
    return add_coordinates(decode_locations(spark, data_dir), gazetteer)


def rename_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw routes, with gazetteer columns prefixed for pickup and dropoff."""
    routes = read_table(spark, data_dir, "raw_trips").select(*ROUTE_COLUMNS).distinct()
    route_addresses = routes.withColumnsRenamed(
        {name: f"{name}_address" for name in ROUTE_COLUMNS}
    )
    return add_coordinates(route_addresses, read_table(spark, data_dir, "gps_cache"))
