"""Geocoding jobs that report on each request or response rather than build a gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import prevent_inlining
from meterline.functions.geometry import CITY_BOUNDS, BoundingBox
from meterline.functions.replies import (
    HTTP_OK,
    all_hits,
    allow_duplicate_keys,
    extract_coordinates,
    is_json_object,
    parse_body,
)
from meterline.operators.cleaning import nan_to_null
from meterline.operators.geocoding import (
    geocode,
    geocode_resumably,
    get_geocodable_addresses,
    parse_response_bodies,
)
from meterline.sources.geocoders import (
    Geocoder,
    OfflineGeocoder,
    RecordedGeocoder,
    geocoder_from_env,
)
from meterline.sources.outputs import VersionedOutput
from meterline.sources.scratch import checkpoint, new_scratch_path
from meterline.sources.tables import read_table


def resolve_coordinates(
    trips: DataFrame, cache: DataFrame, geocoder: Geocoder, output: VersionedOutput
) -> DataFrame:
    """Resolve trip addresses to coordinates from the cache, calling the geocoder on a miss.

    Request results are saved to `output` before use. After a partial failure, the next call
    resumes from the saved responses.
    """
    addresses = checkpoint(get_geocodable_addresses(trips))
    cached = nan_to_null(cache).withColumnRenamed("city", "address")
    cache_misses = addresses.join(cached, "address", "left_anti")
    geocoded = output.save(
        geocode_resumably(cache_misses, geocoder, f"{output.path}/answers")
    ).read()
    cache_hits = cached.join(addresses, "address", "left_semi")
    return geocoded.drop("query_text").unionByName(
        cache_hits.withColumns({"tries": F.lit(0), "outcome": F.lit("cached")})
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Classify each response as error, invalid, no_result or found, with first-hit coordinates."""
    is_success = F.col("http_status").eqNullSafe(HTTP_OK)
    outcome = (
        F.when(~is_success, "error")
        .when(~F.col("well_formed"), "invalid")
        .when(F.col("point").isNull(), "no_result")
        .otherwise("found")
    )
    return parse_response_bodies(responses, is_success).select(
        "reply_id", outcome.alias("outcome"), "point.*"
    )


def select_best_hits(
    responses: DataFrame, bounds: BoundingBox = CITY_BOUNDS
) -> DataFrame:
    """For each query, select the first in-bounds hit from the latest response that has one."""
    allow_duplicate_keys(responses.sparkSession)
    hit = F.struct("reply_id", (F.col("index") + 1).alias("hit_position"), "point.*")
    sort_key = F.struct("requested_at", "reply_id", -F.col("index"))
    return (
        responses.filter(F.col("http_status") == HTTP_OK)
        .withColumn("body", prevent_inlining(parse_body("body")))
        .filter(is_json_object("body"))
        .select("*", F.posexplode(all_hits("body")).alias("index", "hit"))
        .withColumn("point", prevent_inlining(extract_coordinates("hit")))
        .filter(bounds.contains(F.col("point.longitude"), F.col("point.latitude")))
        .groupBy("query_text")
        .agg(F.max_by(hit, sort_key).alias("best"))
        .select("query_text", "best.*")
    )


def geocode_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each address in the feed without a cache and report each request's outcome."""
    addresses = get_geocodable_addresses(read_table(spark, data_dir, "trip_arrivals"))
    geocoder = RecordedGeocoder(read_table(spark, data_dir, "geocoder_replies"))
    return (
        VersionedOutput(spark, new_scratch_path(spark, "geocoded"))
        .save(geocode(addresses, geocoder))
        .read()
    )


def geocode_live_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the raw trips' uncached addresses using the service configured in the environment.

    If none is configured, no requests are sent and those addresses are marked `not_asked`.
    """
    return resolve_coordinates(
        read_table(spark, data_dir, "raw_trips"),
        read_table(spark, data_dir, "gps_cache"),
        geocoder_from_env() or OfflineGeocoder(),
        VersionedOutput(spark, new_scratch_path(spark, "geocoded")),
    )


def geocode_parse_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first hit from each recorded response, tolerating errors and malformed JSON."""
    return classify_responses(read_table(spark, data_dir, "geocoder_replies"))


def best_geocode_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct out-of-bounds geocodes by searching all responses for a hit within the city."""
    return select_best_hits(read_table(spark, data_dir, "geocoder_replies"))
