"""Features derived from trip timestamps and locations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import prevent_inlining
from meterline.functions.places import extract_borough
from meterline.functions.times import (
    DATE_FORMATS,
    is_weekend,
    parse_time_with_format,
    parse_time,
    seconds_between,
    week_of_month,
)
from meterline.operators.cleaning import deduplicate_and_clean
from meterline.schema import DROPOFF_TIME, PICKUP_TIME

# Durations under one minute or over three hours are likely meter errors.
VALID_DURATION_RANGE_SECONDS = (60, 10_800)


def normalize_time_format(df: DataFrame, pattern: str) -> DataFrame:
    """Convert timestamp strings from the given Spark datetime pattern to the canonical format.

    Strings that do not match the pattern are left unchanged, to be counted as invalid later.
    """
    # Only the CSV parser can parse TIMESTAMP_NTZ with a pattern without failing on malformed input.
    options = {"timestampNTZFormat": pattern, "sep": "\t"}
    normalized_cols = {}
    for name in (PICKUP_TIME, DROPOFF_TIME):
        timestamp = F.from_csv(name, "time timestamp_ntz", options)["time"]
        normalized_cols[name] = F.coalesce(
            F.substring_index(timestamp.cast("string"), ".", 1), name
        )
    return df.withColumns(normalized_cols)


def infer_date_formats(
    df: DataFrame, string_cols: Mapping[str, Column]
) -> dict[str, dict]:
    """Detect timestamp columns and return the `date_format` and `invalid_fields` count of each.

    Each column gets the entry in `DATE_FORMATS` that parses the most values, and is treated as a
    timestamp if over half of its non-null values parse. All values are checked in a single scan.
    """
    names = list(string_cols)
    exploded_values = F.posexplode(
        F.array(*string_cols.values()).cast("array<string>")
    ).alias("place", "text")
    valid_counts_expr = F.array(
        *[F.count(parse_time_with_format("text", fmt)) for fmt in DATE_FORMATS]
    )
    counts = (
        df.select(exploded_values)
        .groupBy("place")
        .agg(F.count("text"), valid_counts_expr)
        .collect()
    )
    return {
        names[col_index]: {
            "date_format": DATE_FORMATS[valid_counts.index(max(valid_counts))],
            "invalid_fields": non_null_count - max(valid_counts),
        }
        for col_index, non_null_count, valid_counts in sorted(counts)
        if 2 * max(valid_counts) > non_null_count
    }


def normalize_inferred_time_formats(df: DataFrame) -> DataFrame:
    """Convert both timestamp strings from their inferred to the canonical format, in whole seconds."""
    normalized_cols = {}
    string_cols = {name: F.col(name) for name in (PICKUP_TIME, DROPOFF_TIME)}
    for name, format_info in infer_date_formats(df, string_cols).items():
        timestamp = parse_time_with_format(name, format_info["date_format"]).cast(
            "string"
        )
        # The "?" prefix keeps an unparsed value invalid even if it matches the canonical format.
        normalized_cols[name] = F.coalesce(
            F.substring_index(timestamp, ".", 1), F.concat(F.lit("?"), name)
        )
    return df.withColumns(normalized_cols)


def parse_times(trips: DataFrame) -> DataFrame:
    """Parse pickup and dropoff strings as wall-clock timestamps. Invalid values become null."""
    return trips.withColumns(
        {name: parse_time(name) for name in (PICKUP_TIME, DROPOFF_TIME)}
    )


def add_features(trips: DataFrame) -> DataFrame:
    """Add both boroughs, the pickup's weekend flag and week of month, and the duration in seconds.

    The duration, `date_range`, can be negative if the clock was set back during the trip.
    """
    return trips.withColumns(
        {
            "drop_off_neighborhood": extract_borough("do_location"),
            "pick_up_neighborhood": extract_borough("pu_location"),
            "weekend": is_weekend(PICKUP_TIME),
            "week_number": week_of_month(PICKUP_TIME),
            "date_range": seconds_between(PICKUP_TIME, DROPOFF_TIME),
        }
    )


def prepare_trips(raw_df: DataFrame) -> DataFrame:
    """Deduplicate and clean trips, parse timestamps and add features. Categories stay as strings.

    This is the common input to the analyses. Spark prunes the columns an analysis does not use.
    """
    return add_features(parse_times(deduplicate_and_clean(raw_df)))


def filter_without_pushdown(trips: DataFrame, condition: Column) -> DataFrame:
    """Filter on parsed timestamps or derived features without predicate pushdown.

    Intended for conditions that most trips satisfy. Spark would push a plain filter down to the
    scan and reparse the timestamps for each reference, which costs more than shuffling the few
    trips the filter would remove.
    """
    return (
        trips.withColumn("_meets", prevent_inlining(condition))
        .filter("_meets")
        .drop("_meets")
    )
