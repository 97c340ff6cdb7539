"""Reuse previously fitted encodings to encode new trips and decode or recode archived ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from meterline.functions.columns import column
from meterline.operators.cleaning import nan_to_null
from meterline.operators.encoding import (
    ALL_DOMAINS,
    BOOKED_COLUMN,
    CATEGORY_KEY,
    FITTED_DOMAINS,
    decode,
    encode,
    assign_category_codes,
    unpivot_categories,
)
from meterline.operators.indicators import (
    indicator_columns,
    indicator_values,
    one_hot_encode,
    pack_indicators,
)
from meterline.operators.joins import null_safe_join
from meterline.schema import build_schema
from meterline.sources.outputs import VersionedOutput
from meterline.sources.scratch import checkpoint, new_scratch_path
from meterline.sources.tables import constant_rows, constant_table, read_table


def encode_with_code_table(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Encode all categories using `codes`, listing those with unseen values in `unseen_columns`."""
    renamed = records.withColumnRenamed("trip_type", BOOKED_COLUMN)
    return encode(renamed, codes, ALL_DOMAINS, unseen="unseen_columns")


def decode_with_code_table(trips: DataFrame, codes: DataFrame) -> DataFrame:
    """Decode all categorical columns; `orphan_codes` counts codes missing from the code table."""
    decoded = decode(nan_to_null(trips), codes, ALL_DOMAINS, orphans="orphan_codes")
    return decoded.withColumnRenamed(BOOKED_COLUMN, "trip_type")


def recode(
    archive: DataFrame, codes: DataFrame, records: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Fit a merged code table on existing categories and raw records, then recode the archive.

    Returns the recoded trips and the merged code table. Old codes map directly to new ones, so
    the trips are never expanded to strings.
    """
    is_fitted = F.col("column_name").isin(*FITTED_DOMAINS)
    old_codes = codes.filter(is_fitted)
    categories = unpivot_categories(records, FITTED_DOMAINS).select(*CATEGORY_KEY)
    merged_codes = checkpoint(
        assign_category_codes(
            categories.union(old_codes.select(*CATEGORY_KEY)).distinct()
        )
    )
    # Use the code table layout so that `decode` maps each old code to its new code.
    code_mapping = null_safe_join(
        old_codes,
        merged_codes.withColumnRenamed("imputed_value", "new_code"),
        CATEGORY_KEY,
        "inner",
    ).select("column_name", F.col("new_code").alias("original_value"), "imputed_value")
    recoded = decode(nan_to_null(archive), checkpoint(code_mapping), FITTED_DOMAINS)
    return recoded, codes.filter(~is_fitted).unionByName(merged_codes)


def get_or_create_vendor_list(output: VersionedOutput, trips: DataFrame) -> list[str]:
    """Return the saved vendor list. The first call builds it from `trips` for all later batches."""

    def build_vendor_table() -> list[DataFrame]:
        rows = [(name,) for name in indicator_values(trips, "vendor")]
        return [
            constant_table(
                output.spark, constant_rows(rows, build_schema(vendor=StringType()))
            )
        ]

    output.save_once(build_vendor_table)
    return indicator_values(output.read(), "vendor")


def add_vendor_indicators(records: DataFrame, vendors: list[str]) -> DataFrame:
    """Replace `vendor` with one-hot columns for `vendors`, and flag unlisted vendors."""
    is_unlisted = column("vendor").isNotNull() & ~column("vendor").isin(vendors)
    return one_hot_encode(
        records.withColumn("unlisted_vendor", is_unlisted), "vendor", vendors
    )


def one_hot_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the feed using the raw trips' vendor list so that both share a schema."""
    scratch_dir = new_scratch_path(spark, "vendors")
    raw_trips = read_table(spark, data_dir, "raw_trips")
    vendors = get_or_create_vendor_list(
        VersionedOutput(spark, f"{scratch_dir}/list"), raw_trips
    )
    records = add_vendor_indicators(
        read_table(spark, data_dir, "trip_arrivals"), vendors
    )
    saved = VersionedOutput(spark, f"{scratch_dir}/records").save(records).read()
    packed = pack_indicators(
        saved, indicator_columns(saved), "vendor_flags", "unlisted_vendor"
    )
    return packed.select("arrival_id", "vendor_flags", "unlisted_vendor")


def encode_with_saved_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the feed with the saved code table and report columns with unseen values."""
    arrivals = read_table(spark, data_dir, "trip_arrivals")
    encoded = encode_with_code_table(
        arrivals, read_table(spark, data_dir, "saved_codes")
    )
    encoded_columns = [name for names in ALL_DOMAINS.values() for name in names]
    return encoded.select("arrival_id", *encoded_columns, "unseen_columns")


def decode_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the archived trips and count codes missing from the saved code table."""
    archive = read_table(spark, data_dir, "coded_trips")
    return decode_with_code_table(archive, read_table(spark, data_dir, "saved_codes"))


def recode_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode the archive with a code table that also covers the raw trips, and save both."""
    recoded, merged_codes = recode(
        read_table(spark, data_dir, "coded_trips"),
        read_table(spark, data_dir, "saved_codes"),
        read_table(spark, data_dir, "raw_trips"),
    )
    output = VersionedOutput(
        spark, new_scratch_path(spark, "recoded"), ("trips", "codes")
    )
    return output.save(recoded, merged_codes).read("trips")
