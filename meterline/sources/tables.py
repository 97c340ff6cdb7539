"""Helpers for reading input tables from a data directory and building small constant tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

STANDARD_TABLES = (
    "raw_trips",
    "trip_arrivals",
    "trip_csv_lines",
    "coded_trips",
    "saved_codes",
    "gps_cache",
    "geocoder_replies",
    "wide_csv_lines",
    "loaded_trips",
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or dataset in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory, exactly as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


def constant_rows(rows: Sequence[Sequence], schema: StructType) -> Column:
    """Build a literal array of structs from a small number of rows."""
    structs = [F.struct(*[F.lit(value) for value in row]).cast(schema) for row in rows]
    return F.array(*structs).cast(ArrayType(schema))


def constant_table(spark: SparkSession, rows: Column) -> DataFrame:
    """Build a DataFrame from `constant_rows`, avoiding `createDataFrame`'s Python workers."""
    return spark.range(1, numPartitions=1).select(F.inline(rows))
