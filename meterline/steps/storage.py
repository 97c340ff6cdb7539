"""Steps that save, load or reuse a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators.cleaning import distinct_records, nan_to_null
from meterline.plans.gazetteer import build_recorded_gazetteer
from meterline.sources.outputs import VersionedOutput
from meterline.sources.scratch import new_scratch_path
from meterline.sources.tables import read_table
from meterline.sources.warehouse import CatalogWarehouse


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive as CSV files with headers, and read them back losslessly."""
    archive = nan_to_null(read_table(spark, data_dir, "coded_trips"))
    return (
        VersionedOutput(spark, new_scratch_path(spark, "archive"), file_format="csv")
        .save(archive)
        .read()
    )


def load_table_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive into a warehouse table if the table does not exist, then read it."""
    warehouse = CatalogWarehouse.scratch(spark)
    warehouse.load("archive", read_table(spark, data_dir, "coded_trips"))
    return warehouse.read("archive")


def materialize_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the deduplicated raw records unless already saved, then read the output."""
    output = VersionedOutput(spark, new_scratch_path(spark, "distinct"))
    output.save_once(
        lambda: [distinct_records(read_table(spark, data_dir, "raw_trips"))]
    )
    return output.read()


def geocode_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feed's gazetteer, calling the geocoder only for cache misses."""
    return build_recorded_gazetteer(
        spark, data_dir, read_table(spark, data_dir, "trip_arrivals")
    )
