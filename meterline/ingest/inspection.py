"""Validate headers and infer column types of delivered CSV files before loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.csv_text import INFERRED_TYPES, infer_type_index
from meterline.ingest.deliveries import parse_headers, split_data_lines
from meterline.schema import TRIP_COLUMNS
from meterline.session import ensure_parallelism
from meterline.sources.scratch import checkpoint
from meterline.sources.tables import read_table


def validate_headers(lines: DataFrame) -> DataFrame:
    """Label header fields as `known`, `other` or `collision`, and list `missing` trip columns."""
    missing_columns = F.array_except(F.lit(list(TRIP_COLUMNS)), "names")
    name, index = F.col("column_name"), F.col("index")
    is_present = index < F.size("names")
    status = (
        F.when(~is_present, "missing")
        .when(F.size("names") - F.size(F.array_remove("names", name)) > 1, "collision")
        .when(name.isin(*TRIP_COLUMNS), "known")
        .otherwise("other")
    )
    return (
        parse_headers(lines)
        .select(
            "*",
            F.posexplode(F.concat("names", missing_columns)).alias(
                "index", "column_name"
            ),
        )
        .select(
            "file_name",
            F.when(is_present, index + 1).alias("position"),
            name,
            F.get("raw_names", index).alias("raw_name"),
            status.alias("status"),
        )
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Return the null count and the narrowest type that fits all values, per file and column.

    Lines that do not match the header's field count, or that repeat the header, are ignored.
    """
    headers = checkpoint(parse_headers(lines))
    layouts = headers.select(
        "file_name", "header_no", "header_text", F.size("names").alias("width")
    )
    value = F.col("field")
    column_stats = (
        split_data_lines(lines, layouts)
        .filter(
            (F.size("fields") == F.col("width"))
            & (F.col("line_text") != F.col("header_text"))
        )
        .select("file_name", F.posexplode("fields").alias("index", "field"))
        .groupBy("file_name", "index")
        .agg(
            F.count_if(value.isNull()).alias("missing"),
            F.max(infer_type_index(value)).alias("widest"),
        )
    )
    inferred_type = F.coalesce(
        F.get(F.lit(list(INFERRED_TYPES)), "widest"), F.lit("double")
    )
    return (
        headers.select("file_name", F.posexplode("names").alias("index", "column_name"))
        .join(column_stats, ["file_name", "index"], "left")
        .select(
            "file_name",
            (F.col("index") + 1).alias("position"),
            "column_name",
            F.coalesce("missing", F.lit(0)).alias("missing"),
            inferred_type.alias("inferred_type"),
        )
    )


def audit_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each delivered file's column names and check them against the trip schema."""
    return validate_headers(read_table(spark, data_dir, "trip_csv_lines"))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column types, which determine where sign repair applies."""
    return infer_column_types(
        ensure_parallelism(read_table(spark, data_dir, "trip_csv_lines"))
    )
