"""CSV files with a common header: a lossless writer and reader, and a reader with type inference."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from meterline.functions.columns import column
from meterline.functions.csv_text import (
    INFERRED_TYPES,
    null_if_missing,
    infer_type_index,
)

_DIALECT = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

# Multiline CSV files are not splittable. With rows of up to 500 bytes, this limit keeps each file
# within Spark's 128 MB input partition size.
ROWS_PER_FILE = 250_000

# The fastest level achieves most of gzip's compression in a fraction of the time.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

_NESTED_TYPES = (ArrayType, MapType, StructType)


def write_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), gzip: bool = False
) -> None:
    """Write a new directory of RFC 4180 files, each with a header, as `.csv.gz` if `gzip` is set.

    Nulls are written as empty fields and empty strings as `""`. Timestamps keep microsecond
    precision, and nested columns are serialized as JSON.
    """
    ntz_cols = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    flat_df = nested_as_json(df).withColumns(
        {name: column(name).cast("string") for name in ntz_cols}
    )
    writer = flat_df.write.options(
        **_DIALECT, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.options(**(_GZIP_OPTIONS if gzip else {})).partitionBy(*partition_by).csv(
        path
    )


def nested_as_json(df: DataFrame) -> DataFrame:
    """Serialize array, map and struct columns as JSON strings."""
    nested_cols = [
        field.name for field in df.schema if isinstance(field.dataType, _NESTED_TYPES)
    ]
    return df.withColumns({name: F.to_json(column(name)) for name in nested_cols})


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType
) -> DataFrame:
    """Read the output of `write_csv` losslessly. A malformed record fails the job."""
    nested_types = {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, _NESTED_TYPES)
    }
    flat_fields = [
        StructField(f.name, StringType()) if f.name in nested_types else f
        for f in schema
    ]
    # Empty fields are always null. A `nullValue` that never occurs stops `""` being read as null too.
    df = (
        spark.read.schema(StructType(flat_fields))
        .options(**_DIALECT, lineSep="\n", multiLine=True, nullValue=uuid.uuid4().hex)
        .csv(paths, mode="FAILFAST")
    )
    return df.withColumns(
        {n: F.from_json(column(n), dtype) for n, dtype in nested_types.items()}
    )


def read_csv_text(
    spark: SparkSession, path: str, line_breaks: bool = False
) -> DataFrame:
    """Read CSV files as string columns named by their header, with missing values as null.

    Mismatched headers fail the job, as do records with too many or too few fields. Enable
    `line_breaks` only if quoted fields contain newlines: it prevents Spark from splitting a
    large file across tasks.
    """
    # Spark validates a record's field count only when column pruning is disabled.
    strict_options = {
        "mode": "FAILFAST",
        "columnPruning": False,
        "enforceSchema": False,
    }
    df = spark.read.options(**_DIALECT, **strict_options, multiLine=line_breaks).csv(
        path
    )
    return df.select(*[null_if_missing(name).alias(name) for name in df.columns])


def infer_types(df: DataFrame, declared_schema: StructType | None = None) -> DataFrame:
    """Cast string columns to their declared types, inferring the types of undeclared columns.

    Inference scans every value in a single aggregation over all undeclared columns.
    """
    types = {field.name: field.dataType for field in declared_schema or ()}
    undeclared_cols = [name for name in df.columns if name not in types]
    if undeclared_cols:
        type_indices = df.agg(
            *[F.max(infer_type_index(name)) for name in undeclared_cols]
        ).first()
        for name, type_index in zip(undeclared_cols, type_indices, strict=True):
            types[name] = "string" if type_index is None else INFERRED_TYPES[type_index]
    return df.select(
        *[column(name).cast(types[name]).alias(name) for name in df.columns]
    )
