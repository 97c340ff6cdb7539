"""Cleaning stage: transform raw records into encoded trips and their code table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.times import parse_time
from meterline.operators.cleaning import DEFAULT_VALUES, SPARSE_COLUMNS, normalize_names
from meterline.operators.encoding import (
    BOOKED_COLUMN,
    CATEGORY_KEY,
    FITTED_DOMAINS,
    get_domain_codes,
    encode,
    encode_flags,
    fixed_code,
    assign_category_codes,
    unpivot_categories,
    with_fixed_codes,
)
from meterline.operators.features import (
    prepare_trips,
    normalize_inferred_time_formats,
    normalize_time_format,
)
from meterline.operators.indicators import (
    indicator_columns,
    one_hot_encode,
    pack_indicators,
)
from meterline.plans.load import LOADED_COLUMNS
from meterline.schema import (
    DROPOFF_TIME,
    PICKUP_TIME,
    TRIP_KEY,
    TRIP_SCHEMA,
    require_columns,
)
from meterline.session import run_concurrently
from meterline.sources.outputs import VersionedOutput, save_metrics
from meterline.sources.scratch import checkpoint, new_scratch_path
from meterline.sources.tables import read_table

log = logging.getLogger(__name__)

# Columns required for cleaning. Any others are used in deduplication, sign-corrected and kept.
REQUIRED_COLUMNS = (
    *TRIP_KEY,
    "store_and_fwd_flag",
    "rate_type",
    "payment_type",
    "trip_type",
    *DEFAULT_VALUES,
    *SPARSE_COLUMNS,
)

# Columns added by cleaning, in addition to the vendor indicators.
ADDED_COLUMNS = (
    "drop_off_neighborhood",
    "pick_up_neighborhood",
    "weekend",
    "week_number",
    "date_range",
    BOOKED_COLUMN,
)

# Pass as `time_format` to infer each timestamp column's format from its values.
INFER = "infer"

# Saved alongside the code table. The leading underscore makes directory readers skip the file.
BAD_VALUES_FILE = "_bad_values.json"

# Uncompressed CSV takes several times the space of the records. Trips are gzipped for batches
# above this record count, which is roughly a spreadsheet's row limit.
PLAIN_CSV_RECORDS = 1_000_000


def cleaned_output(
    spark: SparkSession, path: str, file_format: str = "csv"
) -> VersionedOutput:
    """Return the stage's output. Trips are versioned with the code table needed to decode them."""
    return VersionedOutput(spark, path, ("trips", "codes"), file_format)


def normalize_and_validate(raw: DataFrame, time_format: str | None = None) -> DataFrame:
    """Normalize column names, validate required columns and optionally normalize timestamps."""
    records = normalize_names(raw)
    require_columns(records, [TRIP_SCHEMA[name] for name in REQUIRED_COLUMNS])
    if time_format == INFER:
        return normalize_inferred_time_formats(records)
    return normalize_time_format(records, time_format) if time_format else records


def encode_vendor_and_flags(trips: DataFrame, vendors: Sequence[str]) -> DataFrame:
    """One-hot encode the vendor and encode both flags. Neither step needs a code table."""
    return encode_flags(
        one_hot_encode(
            trips, "vendor", vendors, reserved=(BOOKED_COLUMN, *LOADED_COLUMNS)
        )
    )


def collect_codes_and_stats(
    records: DataFrame,
) -> tuple[DataFrame, list[str], int, dict[str, int]]:
    """Compute the code table, sorted vendors, record count and bad value counts in one scan."""
    flag_col = "store_and_fwd_flag"
    parsed_cols = {
        "pickup_times": (PICKUP_TIME, parse_time(PICKUP_TIME)),
        "dropoff_times": (DROPOFF_TIME, parse_time(DROPOFF_TIME)),
        "flags": (flag_col, fixed_code(flag_col, flag_col)),
        "trip_types": ("trip_type", fixed_code("trip_type", BOOKED_COLUMN)),
    }
    # Map each bad value to an error label so it can be counted like any other category.
    error_cols = {
        name: F.when(F.isnull(name), f"missing_{kind}").when(
            parsed.isNull(), f"invalid_{kind}"
        )
        for kind, (name, parsed) in parsed_cols.items()
    }
    domains = {**FITTED_DOMAINS, "vendor": ("vendor",), "fault": tuple(error_cols)}
    is_fitted_domain = F.col("column_name").isin(*FITTED_DOMAINS)
    counts = checkpoint(
        unpivot_categories(records.withColumns(error_cols), domains)
        .filter(is_fitted_domain | F.col("original_value").isNotNull())
        .groupBy(*CATEGORY_KEY)
        .count()
    )
    categories = counts.filter(is_fitted_domain).select(*CATEGORY_KEY)
    codes, stats_rows, (record_count,) = run_concurrently(
        records.sparkSession,
        lambda: checkpoint(with_fixed_codes(assign_category_codes(categories))),
        counts.filter(~is_fitted_domain).collect,
        # Each record has exactly one rate type (possibly null), so this sum is the record count.
        get_domain_codes(counts, "rate_type").agg(F.sum("count")).first,
    )
    vendors = sorted(value for domain, value, _ in stats_rows if domain == "vendor")
    zero_counts = {
        f"{error}_{kind}": 0 for kind in parsed_cols for error in ("missing", "invalid")
    }
    error_counts = {
        value: count for domain, value, count in stats_rows if domain == "fault"
    }
    return codes, vendors, record_count or 0, zero_counts | error_counts


def clean(
    raw: DataFrame,
    output: VersionedOutput,
    time_format: str | None = None,
    strict: bool = False,
    vendors: Sequence[str] | None = None,
) -> dict[str, int]:
    """Clean, encode and save raw records, then save and return the bad value counts.

    Invalid timestamps and flags become null, or raise `ValueError` if `strict` is set. Pass an
    earlier batch's `vendors` to reuse its indicator columns instead of deriving them from this one.

    Deduplication is the only full-row shuffle. It does not affect the code table, so all required
    statistics come from a single scan of a subset of the raw columns.
    """
    records = normalize_and_validate(raw, time_format)
    codes, batch_vendors, record_count, bad_value_counts = collect_codes_and_stats(
        records
    )
    vendors = batch_vendors if vendors is None else vendors
    invalid_counts = {
        kind: n
        for kind, n in bad_value_counts.items()
        if n and kind.startswith("invalid")
    }
    if strict and invalid_counts:
        raise ValueError(
            f"the records hold values that cleaning would lose: {invalid_counts}"
        )
    encoded = encode(prepare_trips(records), codes, skewed_like=records)
    gzip_tables = ["trips"] if record_count > PLAIN_CSV_RECORDS else []
    output.save(encode_vendor_and_flags(encoded, vendors), codes, gzip=gzip_tables)
    save_metrics(
        output.spark, str(output.folder("codes") / BAD_VALUES_FILE), bad_value_counts
    )
    return bad_value_counts


def clean_if_needed(raw: DataFrame, output: VersionedOutput) -> bool:
    """Run cleaning unless the trips and code table are both complete. Return whether it ran."""
    if output.is_complete():
        log.info("%s is complete: cleaning skipped", output.path)
        return False
    clean(raw, output)
    return True


def with_vendor_flags(
    trips: DataFrame, indicators: Sequence[str] | None = None
) -> DataFrame:
    """Pack the vendor indicator columns of cleaned trips into the `vendor_flags` array."""
    vendor_cols = indicator_columns(trips) if indicators is None else indicators
    return pack_indicators(trips, vendor_cols, "vendor_flags", before=BOOKED_COLUMN)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and encode the raw trips, and save them as CSV with their code table."""
    output = cleaned_output(spark, new_scratch_path(spark, "cleaned"))
    clean_if_needed(read_table(spark, data_dir, "raw_trips"), output)
    return with_vendor_flags(output.read("trips"))
