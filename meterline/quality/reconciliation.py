"""Reconcile a loaded table against its cleaned source trips and repair any differences.

A load skips tables that already exist, so source and target can silently drift apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import any_of, column
from meterline.operators.cleaning import nan_to_null
from meterline.plans.load import TRIPS_TABLE
from meterline.schema import PICKUP_TIME
from meterline.sources.stored_table import date_partition
from meterline.sources.tables import read_table
from meterline.sources.warehouse import CatalogWarehouse, Warehouse

SUM_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "tip_amount",
    "total_amount",
)

_IS_FIRST = "_is_first"


def _union_with_source_flag(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    """Union both inputs with a source flag, so one aggregation can compare them without a join."""
    tagged_dfs = first_df.withColumn(_IS_FIRST, F.lit(True)), second_df.withColumn(
        _IS_FIRST, F.lit(False)
    )
    return nan_to_null(tagged_dfs[0].unionByName(tagged_dfs[1]))


def diff_daily_totals(
    cleaned_df: DataFrame, loaded_df: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Return both inputs' row counts and sums per pickup date, with a reconciliation `status`."""
    side_filters = {"cleaned": F.col(_IS_FIRST), "loaded": ~F.col(_IS_FIRST)}
    count_exprs = [
        F.count_if(condition).alias(f"{side}_rows")
        for side, condition in side_filters.items()
    ]
    sum_exprs = [
        F.coalesce(F.sum(F.when(condition, F.col(name))), F.lit(0.0)).alias(
            f"{side}_{name}"
        )
        for name in SUM_COLUMNS
        for side, condition in side_filters.items()
    ]
    sum_pairs = [
        (F.col(f"cleaned_{name}"), F.col(f"loaded_{name}")) for name in SUM_COLUMNS
    ]
    status = (
        F.when(F.col("loaded_rows") == 0, "not_loaded")
        .when(F.col("cleaned_rows") == 0, "only_loaded")
        .when(F.col("cleaned_rows") != F.col("loaded_rows"), "count_differs")
        .when(
            any_of((a != b) & (F.abs(a - b) > tolerance) for a, b in sum_pairs),
            "sum_differs",
        )
        .otherwise("match")
    )
    return (
        _union_with_source_flag(
            *(df.select(PICKUP_TIME, *SUM_COLUMNS) for df in (cleaned_df, loaded_df))
        )
        .groupBy(F.col(PICKUP_TIME).cast("date").alias("pickup_date"))
        .agg(*count_exprs, *sum_exprs)
        .withColumn("status", status)
    )


def reconcile(
    cleaned_df: DataFrame, warehouse: Warehouse, table_name: str = TRIPS_TABLE
) -> DataFrame:
    """Run `diff_daily_totals` against a table in a catalog or a SQL database."""
    return diff_daily_totals(cleaned_df, warehouse.read(table_name))


def diff_rows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs between the inputs, with both counts."""
    is_before = F.col(_IS_FIRST)
    return (
        _union_with_source_flag(before_df, after_df)
        .groupBy(*map(column, before_df.columns))
        .agg(
            F.count_if(is_before).alias("copies_before"),
            F.count_if(~is_before).alias("copies_after"),
        )
        .filter(F.col("copies_before") != F.col("copies_after"))
    )


def repair_partitions(
    expected_df: DataFrame,
    warehouse: CatalogWarehouse,
    partition_expr: Column,
    table_name: str = TRIPS_TABLE,
) -> list[str]:
    """Overwrite the partitions that differ from `expected_df` and return their partition values.

    `partition_expr` must be the expression used to load the table. Matching partitions are left
    untouched and each stale one is replaced atomically, so an interrupted repair is safe to rerun.
    """
    stale_partitions_df = (
        diff_rows(warehouse.read(table_name), expected_df)
        .select(partition_expr)
        .distinct()
    )
    stale_partitions = sorted(row[0] for row in stale_partitions_df.collect())
    if stale_partitions:
        replacement_df = nan_to_null(expected_df).filter(
            partition_expr.isin(stale_partitions)
        )
        warehouse.replace_partitions(
            table_name, partition_expr, stale_partitions, replacement_df
        )
    return stale_partitions


def reconcile_loaded_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the loaded archive's daily totals against the cleaned source trips."""
    cleaned_df = read_table(spark, data_dir, "coded_trips")
    return diff_daily_totals(cleaned_df, read_table(spark, data_dir, "loaded_trips"))


def repair_loaded_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a copy of the loaded archive with the cleaned trips and return the row-level diff."""
    loaded_df = read_table(spark, data_dir, "loaded_trips")
    partition_expr = date_partition(PICKUP_TIME)
    warehouse = CatalogWarehouse.scratch(spark)
    warehouse.load(TRIPS_TABLE, loaded_df, partition_expr)
    is_stale = partition_expr.isin(
        repair_partitions(
            read_table(spark, data_dir, "coded_trips"), warehouse, partition_expr
        )
    )
    return diff_rows(
        loaded_df.filter(is_stale), warehouse.read(TRIPS_TABLE).filter(is_stale)
    )
