"""Clean historical trips into monthly outputs without running a separate job per month."""

from __future__ import annotations

import logging
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from meterline.functions.times import month_start, parse_time
from meterline.operators.encoding import (
    CATEGORY_KEY,
    FITTED_DOMAINS,
    encode,
    fit_codes,
    fixed_code_rows,
    unpivot_categories,
)
from meterline.operators.features import prepare_trips
from meterline.plans.clean import normalize_and_validate, encode_vendor_and_flags
from meterline.schema import CODE_SCHEMA, PICKUP_TIME
from meterline.sources.csv_files import read_csv, write_csv
from meterline.sources.outputs import VersionedOutput
from meterline.sources.paths import SharedPath
from meterline.sources.scratch import checkpoint, materialize, new_scratch_path
from meterline.sources.tables import read_table

log = logging.getLogger(__name__)

# Month partition value for trips without a valid pickup time.
UNDATED = "undated"

_MONTH_COLUMN = "month_folder"
_CODE_USAGE_SCHEMA = StructType(
    [
        StructField("pickup_month", DateType()),
        *CODE_SCHEMA,
        StructField("uses", LongType()),
    ]
)


def month_output(spark: SparkSession, base_dir: str, month: str) -> VersionedOutput:
    """Return a month's output, located where a run in `<base_dir>/<month>` reads cleaned trips."""
    return VersionedOutput(
        spark, f"{base_dir}/{month}/cleaned", ("code_uses", "trips", "codes"), "csv"
    )


def clean_by_month(raw: DataFrame, base_dir: str) -> dict[str, bool]:
    """Clean each pickup month that has no complete output yet, fitting codes per month.

    Pending months share one fitting pass and one deduplication, with the month as part of the key.
    Returns a mapping from each input month (yyyy-MM) to whether this call cleaned it.
    """
    spark = raw.sparkSession
    pickup_month = F.left(
        month_start(parse_time(PICKUP_TIME)).cast("string"), F.lit(len("yyyy-MM"))
    )
    records = normalize_and_validate(raw).withColumn(
        _MONTH_COLUMN, F.coalesce(pickup_month, F.lit(UNDATED))
    )
    vendors = _vendors_by_month(records)
    pending = [
        month
        for month in vendors
        if not month_output(spark, base_dir, month).is_complete()
    ]
    log.info("months to clean: %s of %s", pending, list(vendors))
    if pending:
        _clean_months(
            records.filter(F.col(_MONTH_COLUMN).isin(pending)),
            {m: vendors[m] for m in pending},
            base_dir,
        )
    return {month: month in pending for month in vendors}


def _vendors_by_month(records: DataFrame) -> dict[str, tuple[str, ...]]:
    rows = records.groupBy(_MONTH_COLUMN).agg(F.collect_set("vendor")).collect()
    return {month: tuple(sorted(vendors)) for month, vendors in sorted(rows)}


def _clean_months(
    records: DataFrame, vendors_by_month: dict[str, tuple[str, ...]], base_dir: str
) -> None:
    spark = records.sparkSession
    fitted_codes = checkpoint(fit_codes(records, within=[_MONTH_COLUMN]))
    encoded = encode(
        prepare_trips(records),
        fitted_codes,
        within=[_MONTH_COLUMN],
        skewed_like=records,
    )
    trips = materialize(encoded)
    fixed_codes = (
        fitted_codes.select(_MONTH_COLUMN)
        .distinct()
        .select(_MONTH_COLUMN, F.inline(fixed_code_rows()))
    )

    staged_usage = _write_months(_count_code_usage(trips, fitted_codes), base_dir)
    staged_codes = _write_months(fixed_codes.unionByName(fitted_codes), base_dir)
    # A month's schema depends on its vendors, so write once per distinct vendor set.
    months_by_vendors = defaultdict(list)
    for month, vendors in vendors_by_month.items():
        months_by_vendors[vendors].append(month)
    for vendors, months in months_by_vendors.items():
        batch = encode_vendor_and_flags(
            trips.filter(F.col(_MONTH_COLUMN).isin(months)), vendors
        )
        for month, staged_trips in _write_months(batch, base_dir).items():
            month_output(spark, base_dir, month).publish(
                staged_usage[month], staged_trips, staged_codes[month]
            )


def _write_months(
    df: DataFrame, base_dir: str
) -> dict[str, tuple[SharedPath, StructType]]:
    """Stage all months in one partitioned write. Return each month's path and schema to publish."""
    staging = SharedPath(df.sparkSession, f"{base_dir}/staging/{uuid.uuid4().hex}")
    write_csv(df, str(staging), partition_by=[_MONTH_COLUMN])
    schema = df.drop(_MONTH_COLUMN).schema
    partition_dirs = [
        name for name in staging.names() if name.startswith(f"{_MONTH_COLUMN}=")
    ]
    return {name.partition("=")[2]: (staging / name, schema) for name in partition_dirs}


def _count_code_usage(trips: DataFrame, fitted_codes: DataFrame) -> DataFrame:
    """Count the occurrences of each fitted code in its month's encoded trips."""
    join_keys = [_MONTH_COLUMN, "column_name", "imputed_value"]
    counts = (
        unpivot_categories(trips, FITTED_DOMAINS, [_MONTH_COLUMN])
        .withColumnRenamed("original_value", "imputed_value")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("uses"))
    )
    first_day = F.col(_MONTH_COLUMN).try_cast("date").alias("pickup_month")
    return fitted_codes.join(counts, join_keys).select(
        _MONTH_COLUMN, first_day, *CATEGORY_KEY, "imputed_value", "uses"
    )


def backfill_monthly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw trips into one directory per month and return monthly code usage counts."""
    base_dir = new_scratch_path(spark, "months")
    months = clean_by_month(read_table(spark, data_dir, "raw_trips"), base_dir)
    usage_paths = [
        str(month_output(spark, base_dir, month).folder("code_uses"))
        for month in months
    ]
    return read_csv(spark, usage_paths, _CODE_USAGE_SCHEMA)
