"""Code table maintenance: fit a table, extend it, and compare it with a refit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.encoding import (
    CATEGORY_KEY,
    FITTED_DOMAINS,
    assign_new_codes,
    find_categories,
    fit_code_table,
    fit_codes,
)
from meterline.operators.joins import null_safe_join
from meterline.schema import CODE_SCHEMA
from meterline.sources.outputs import VersionedOutput
from meterline.sources.scratch import new_scratch_path
from meterline.sources.tables import read_table


def add_new_codes(codes: DataFrame, trips: DataFrame) -> DataFrame:
    """Append codes for unseen values in `trips`, flagged `is_new`. Existing codes are unchanged."""
    sort_order = [F.asc_nulls_last("original_value")]
    new_codes = assign_new_codes(codes, find_categories(trips), sort_order)
    existing_codes = codes.select(*CODE_SCHEMA.names, F.lit(False).alias("is_new"))
    return existing_codes.unionByName(new_codes.withColumn("is_new", F.lit(True)))


def extend_saved_codes(
    output: VersionedOutput, trips: DataFrame, initial: DataFrame
) -> VersionedOutput:
    """Apply `add_new_codes` to the saved table (or `initial` if none) and save a new version."""
    return output.save(
        add_new_codes(output.read() if output.is_complete() else initial, trips)
    )


def diff_codes(codes: DataFrame, trips: DataFrame) -> DataFrame:
    """Report whether refitting on `trips` would keep, change, add or remove each value's code."""
    saved_codes = (
        codes.filter(F.col("column_name").isin(*FITTED_DOMAINS))
        .groupBy(*CATEGORY_KEY)
        .agg(F.min("imputed_value").alias("saved_code"))
    )
    fitted_codes = fit_codes(trips).withColumnRenamed("imputed_value", "fitted_code")
    change_type = (
        F.when(F.col("saved_code").isNull(), "added")
        .when(F.col("fitted_code").isNull(), "removed")
        .when(F.col("saved_code") == F.col("fitted_code"), "same")
        .otherwise("moved")
    )
    return null_safe_join(saved_codes, fitted_codes, CATEGORY_KEY, "full").withColumn(
        "change", change_type
    )


def build_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all category encodings on the raw trips and save them as one code table."""
    codes = fit_code_table(read_table(spark, data_dir, "raw_trips"))
    return VersionedOutput(spark, new_scratch_path(spark, "codes")).save(codes).read()


def extend_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the raw trips' new categories to the saved code table, and save the result."""
    return extend_saved_codes(
        VersionedOutput(spark, new_scratch_path(spark, "codes")),
        read_table(spark, data_dir, "raw_trips"),
        read_table(spark, data_dir, "saved_codes"),
    ).read()


def diff_code_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved codes with codes refitted on the raw trips."""
    saved_codes = read_table(spark, data_dir, "saved_codes")
    return diff_codes(saved_codes, read_table(spark, data_dir, "raw_trips"))
