"""Transfer tables as is: CSV import and export, and warehouse loads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.functions.columns import column
from meterline.operators.cleaning import nan_to_null, normalize_names
from meterline.sources.csv_files import infer_types, read_csv, read_csv_text, write_csv
from meterline.sources.outputs import SCHEMA_FILE
from meterline.sources.paths import SharedPath
from meterline.sources.scratch import new_scratch_path
from meterline.sources.tables import read_table, table_path
from meterline.sources.warehouse import CatalogWarehouse, Warehouse


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files that share a header, normalizing names and inferring types not in `schema`."""
    return infer_types(normalize_names(read_csv_text(spark, path, multiline)), schema)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Export a DataFrame as CSV, replacing any previous export at `path`, and read it back.

    Files are written to a sibling staging directory and then moved into place, so the path never
    holds a mixed or partial export. The previous export is kept as `<path>.superseded-*` for its
    owner to delete. NaN and empty strings are written as null, since other tools support only one
    kind of empty field.
    """
    spark = df.sparkSession
    export_id = uuid.uuid4().hex
    target = SharedPath(spark, path)
    if target.names() and not (target / SCHEMA_FILE).exists():
        raise FileExistsError(f"{target} holds something other than an export")
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    normalized = nan_to_null(df).withColumns(
        {n: F.nullif(column(n), F.lit("")) for n in string_columns}
    )
    staging = SharedPath(spark, f"{target}.staging-{export_id}")
    write_csv(normalized, str(staging))
    (staging / SCHEMA_FILE).write_text(normalized.schema.json())
    if target.exists():
        target.move_to(SharedPath(spark, f"{target}.superseded-{export_id}"))
    staging.move_to(target)
    return read_csv(spark, str(target), normalized.schema)


def load_parquet(warehouse: Warehouse, table_name: str, path: str) -> bool:
    """Load a Parquet dataset with its own schema unless the table exists. Return True if loaded."""
    return warehouse.load(table_name, warehouse.spark.read.parquet(path))


def export_trips_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed as CSV files and read them back with the same schema."""
    arrivals = read_table(spark, data_dir, "trip_arrivals")
    return export_csv(arrivals, new_scratch_path(spark, "export"))


def parquet_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw trips into a new table. The subsequent load of the feed is a no-op."""
    warehouse = CatalogWarehouse.scratch(spark)
    for dataset in ("raw_trips", "trip_arrivals"):
        load_parquet(warehouse, "trips", table_path(data_dir, dataset))
    return warehouse.read("trips")
