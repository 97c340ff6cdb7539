"""Geocode addresses and parse geocoder responses into coordinates."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import prevent_inlining
from meterline.functions.places import is_known_address, to_query_text
from meterline.functions.replies import (
    HTTP_OK,
    allow_duplicate_keys,
    first_hit,
    extract_coordinates,
    is_json_object,
    parse_body,
)
from meterline.operators.cleaning import nan_to_null
from meterline.operators.joins import lookup_join
from meterline.schema import TRIP_END_PREFIXES, ROUTE_COLUMNS
from meterline.sources.geocoders import Geocoder
from meterline.sources.scratch import checkpoint, materialize
from meterline.sources.stored_table import AtomicPartitionedTable

# Outcomes for which an address should be retried.
UNANSWERED_STATUSES = ("failed", "not_asked")


def get_distinct_locations(trips: DataFrame) -> DataFrame:
    """Return the distinct pickup and dropoff locations, including null, as `address`."""
    return trips.select(F.explode(F.array(*ROUTE_COLUMNS)).alias("address")).distinct()


def get_geocodable_addresses(trips: DataFrame) -> DataFrame:
    """Return the distinct trip locations that have a known address to geocode."""
    return get_distinct_locations(trips).filter(is_known_address("address"))


def coordinate_column_names(prefix: str) -> dict[str, str]:
    """Map gazetteer coordinate columns to their output names for one of `TRIP_END_PREFIXES`."""
    return {"longitude": f"{prefix}_longitude", "latitude": f"{prefix}_latitude"}


def add_coordinates(trips: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add coordinates for `do_location_address` and `pu_location_address`, null if unmatched."""
    outputs = {
        f"{prefix}_location_address": coordinate_column_names(prefix)
        for prefix in TRIP_END_PREFIXES
    }
    return lookup_join(trips, nan_to_null(gazetteer), "city", outputs)


def parse_response_bodies(responses: DataFrame, is_success: Column) -> DataFrame:
    """Replace `body` with `well_formed` and the first hit's `point`. Failures are not parsed."""
    allow_duplicate_keys(responses.sparkSession)
    is_well_formed = is_json_object("body")
    return (
        responses.withColumn(
            "body", prevent_inlining(F.when(is_success, parse_body("body")))
        )
        .withColumn("well_formed", is_well_formed)
        .withColumn(
            "point",
            prevent_inlining(
                F.when(is_well_formed, extract_coordinates(first_hit("body")))
            ),
        )
        .drop("body")
    )


def geocode(addresses: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Geocode each distinct `address`. The outcome is found, no_result, failed or not_asked.

    Every action on the result resends the requests, so save or checkpoint it first.
    """
    requests = addresses.select("address", to_query_text("address").alias("query_text"))
    outcome = (
        F.when(F.col("point").isNotNull(), "found")
        .when(F.col("answered"), "no_result")
        .when(F.col("tries") == 0, "not_asked")
        .otherwise("failed")
    )
    return parse_response_bodies(geocoder.ask(requests), F.col("answered")).select(
        "address", "query_text", "tries", outcome.alias("outcome"), "point.*"
    )


def geocode_resumably(
    addresses: DataFrame, geocoder: Geocoder, log_path: str
) -> DataFrame:
    """Run `geocode` and materialize the result so later actions do not resend requests.

    Geocoders with expensive requests are called in chunks, and each chunk's results are saved to
    `log_path` before the next starts. Rerunning after a failure only requests the addresses that
    have no saved response.
    """
    if geocoder.chunk_addresses is None:
        return checkpoint(geocode(addresses, geocoder))
    log_table = AtomicPartitionedTable(addresses.sparkSession, log_path)
    call_id = log_table.version
    is_answered = ~F.col("outcome").isin(*UNANSWERED_STATUSES)
    pending_df = addresses = materialize(addresses.select("address"))
    if log_table.exists():
        pending_df = addresses.join(
            log_table.read().filter(is_answered), "address", "left_anti"
        )
    num_chunks = max(1, math.ceil(pending_df.count() / geocoder.chunk_addresses))
    # Sort by chunk so file statistics enable data skipping instead of a full scan per chunk.
    chunked_df = pending_df.withColumn(
        "chunk", F.pmod(F.xxhash64("address"), num_chunks)
    )
    pending_df = materialize(chunked_df.orderBy("chunk"))
    for chunk in range(num_chunks):
        results_df = geocode(pending_df.filter(F.col("chunk") == chunk), geocoder)
        log_table.write(results_df.withColumn("call", F.lit(call_id)))
    latest_df = (
        log_table.read().filter(is_answered | (F.col("call") == call_id)).drop("call")
    )
    return latest_df.join(addresses, "address", "left_semi")


def to_gazetteer_entries(results_df: DataFrame) -> DataFrame:
    """Convert `geocode` results, including empty ones, to gazetteer entries.

    Failed and unsent requests are excluded so they can be retried.
    """
    answered_df = results_df.filter(~F.col("outcome").isin(*UNANSWERED_STATUSES))
    return answered_df.select(F.col("address").alias("city"), "longitude", "latitude")


def extract_response_coordinates(responses: DataFrame) -> DataFrame:
    """Extract `longitude` and `latitude` from recorded responses, dropping those with no point."""
    return (
        parse_response_bodies(
            responses.filter(F.col("http_status") == HTTP_OK), F.lit(True)
        )
        .filter(F.col("point").isNotNull())
        .select("reply_id", "requested_at", "query_text", "point.*")
    )


def get_latest_response_per_query(responses: DataFrame, *col_names: str) -> DataFrame:
    """Return the given columns from the latest response for each `query_text`."""
    latest = F.max_by(F.struct(*col_names), F.struct("requested_at", "reply_id"))
    return (
        responses.groupBy("query_text")
        .agg(latest.alias("reply"))
        .select("query_text", "reply.*")
    )


def newest_points(responses: DataFrame) -> DataFrame:
    """Return the latest available coordinates for each `query_text`."""
    return get_latest_response_per_query(
        extract_response_coordinates(responses), "longitude", "latitude"
    )
