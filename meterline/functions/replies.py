"""Parse geocoder responses: `{"data": [{"longitude": .., "latitude": ..}, ..]}`.

Bodies are parsed as variants rather than with a fixed schema. Variants preserve JSON types, so
numeric strings are distinguishable from numbers and one malformed hit does not affect the others.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import ColumnOrName, column

HTTP_OK = 200

# Spark's parser ignores content after the first JSON value, so the body is wrapped in an array
# ending in this sentinel. The sentinel is the second element only if the body is exactly one
# complete value. It is random so that it cannot collide with response content.
_END_SENTINEL = uuid.uuid4().hex


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Make Spark keep the last value of a duplicate JSON key instead of rejecting the body.

    Spark reads this setting at execution time, so it must stay enabled in the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_body(body: ColumnOrName) -> Column:
    """Parse a response body into the wrapped variant expected by this module's other functions."""
    return F.try_parse_json(
        F.concat(F.lit("["), column(body), F.lit(f',"{_END_SENTINEL}"]'))
    )


def is_json_object(parsed: ColumnOrName) -> Column:
    """Check whether the body was exactly one JSON object. Never returns null."""
    parsed = column(parsed)
    is_single_value = F.try_variant_get(parsed, "$[1]", "string").eqNullSafe(
        _END_SENTINEL
    )
    return is_single_value & F.try_variant_get(parsed, "$[0]", "struct<>").isNotNull()


def first_hit(parsed: ColumnOrName) -> Column:
    """Return the top-ranked hit, or null if `data` is empty or not an array."""
    return F.try_variant_get(column(parsed), "$[0].data[0]", "variant")


def all_hits(parsed: ColumnOrName) -> Column:
    """Return all elements of `data`, or null if it is not an array."""
    return F.try_variant_get(column(parsed), "$[0].data", "array<variant>")


def extract_coordinates(hit: ColumnOrName) -> Column:
    """Return the hit's longitude and latitude as a struct, or null unless both are JSON numbers."""
    longitude = F.try_variant_get(column(hit), "$.longitude", "variant")
    latitude = F.try_variant_get(column(hit), "$.latitude", "variant")
    point = F.struct(
        longitude.try_cast("double").alias("longitude"),
        latitude.try_cast("double").alias("latitude"),
    )
    return F.when(_is_number(longitude) & _is_number(latitude), point)


def _is_number(value: Column) -> Column:
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return type_name.isin("BIGINT", "DECIMAL", "DOUBLE")
