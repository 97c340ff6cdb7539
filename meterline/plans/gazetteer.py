"""Geocoding stage: resolve locations to coordinates, caching results to avoid repeat requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.places import is_known_address
from meterline.operators.cleaning import nan_to_null
from meterline.operators.encoding import LOCATION, get_domain_codes, fit_codes
from meterline.operators.geocoding import to_gazetteer_entries, geocode_resumably
from meterline.schema import GAZETTEER_SCHEMA, ROUTE_COLUMNS
from meterline.sources.geocoders import Geocoder, RecordedGeocoder
from meterline.sources.outputs import VersionedOutput
from meterline.sources.scratch import new_scratch_path
from meterline.sources.tables import empty_table, read_table


def gazetteer_output(
    spark: SparkSession, path: str, file_format: str = "csv"
) -> VersionedOutput:
    return VersionedOutput(spark, path, ("gazetteer",), file_format)


def find_missing_addresses(codes: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return the code table's distinct known addresses that are missing from the gazetteer."""
    return (
        get_domain_codes(codes, LOCATION)
        .select(F.col("original_value").alias("address"))
        .filter(is_known_address("address"))
        .distinct()
        .join(gazetteer, F.col("address") == F.col("city"), "left_anti")
    )


def load_gazetteer(
    output: VersionedOutput, cache: DataFrame | None = None
) -> DataFrame:
    """Read the saved gazetteer, falling back to `cache` or an empty DataFrame."""
    if output.is_complete():
        return output.read().select(*GAZETTEER_SCHEMA.names)
    if cache is None:
        return empty_table(output.spark, GAZETTEER_SCHEMA)
    return nan_to_null(cache.select(*GAZETTEER_SCHEMA.names))


def extend_gazetteer(
    output: VersionedOutput,
    codes: DataFrame,
    geocoder: Geocoder,
    cache: DataFrame | None = None,
) -> None:
    """Geocode the locations in `codes` missing from `load_gazetteer`, and save the union.

    Addresses with no response are omitted so that a later run retries them. The write is skipped
    if the output is already complete and there are no new entries.
    """
    existing = load_gazetteer(output, cache)
    missing = find_missing_addresses(codes, existing)
    new_entries = to_gazetteer_entries(
        geocode_resumably(missing, geocoder, f"{output.path}/answers")
    )
    if not (output.is_complete() and new_entries.isEmpty()):
        output.save(existing.unionByName(new_entries))


def build_recorded_gazetteer(
    spark: SparkSession, data_dir: str, trips: DataFrame
) -> DataFrame:
    """Build a gazetteer for `trips` from the cache and recorded geocoder responses in `data_dir`."""
    output = gazetteer_output(spark, new_scratch_path(spark, "gazetteer"))
    extend_gazetteer(
        output,
        fit_codes(trips, {LOCATION: ROUTE_COLUMNS}),
        RecordedGeocoder(read_table(spark, data_dir, "geocoder_replies")),
        read_table(spark, data_dir, "gps_cache"),
    )
    return output.read()


def build_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the raw trip locations and flag the entries that were already cached."""
    gazetteer = build_recorded_gazetteer(
        spark, data_dir, read_table(spark, data_dir, "raw_trips")
    )
    cached = read_table(spark, data_dir, "gps_cache").select(
        "city", F.lit(True).alias("cached")
    )
    return gazetteer.join(cached, "city", "left").select(
        *GAZETTEER_SCHEMA.names, F.col("cached").isNotNull().alias("from_cache")
    )
