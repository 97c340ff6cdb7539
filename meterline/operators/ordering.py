"""Ranking, quantile and max-per-group operators that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.columns import ColumnOrName, column
from meterline.operators.joins import null_safe_join
from meterline.sources.scratch import checkpoint

_SLICE_COLUMN = "_slice"


def with_rank_ranges(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    weight: ColumnOrName,
) -> DataFrame:
    """Rank rows within each group, counting each row `weight` (at least 1) times.

    Each row covers the 0-based rank range [`rank_start`, `rank_end`) out of `group_size`.
    `order_cols` must order each group without ties.

    A window partitioned by group would sort each group in a single task. Instead, rows are evenly
    range-partitioned, ranked locally, and offset by their group's weight in preceding partitions.
    """
    weight = column(weight)
    # Range boundaries are sampled. Checkpoint so both consumers below see the same partitioning.
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_cols)
    # Only a partition's first and last groups can span partitions, so each yields at most two rows.
    offsets = (
        partitioned.groupBy(_SLICE_COLUMN, *group_cols)
        .agg(F.sum(weight).alias("_own"))
        .select(
            _SLICE_COLUMN,
            *group_cols,
            (
                F.sum("_own").over(group_window.orderBy(_SLICE_COLUMN)) - F.col("_own")
            ).alias("_earlier"),
            (F.sum("_own").over(group_window) - F.col("_own")).alias("_elsewhere"),
        )
        .filter(F.col("_elsewhere") > 0)
    )
    local_window = Window.partitionBy(_SLICE_COLUMN, *group_cols)
    running_window = local_window.orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        null_safe_join(
            partitioned, F.broadcast(offsets), [_SLICE_COLUMN, *group_cols], "left"
        )
        .withColumn(
            "rank_end",
            F.sum(weight).over(running_window) + F.coalesce("_earlier", F.lit(0)),
        )
        .withColumn("rank_start", F.col("rank_end") - weight)
        .withColumn(
            "group_size",
            F.sum(weight).over(local_window) + F.coalesce("_elsewhere", F.lit(0)),
        )
        .drop(_SLICE_COLUMN, "_earlier", "_elsewhere")
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add `output_col`, a 0-based row number per group, or globally if `group_cols` is empty."""
    if not group_cols:
        single_group = df.withColumn("_whole", F.lit(True))
        return with_row_number(single_group, ["_whole"], order_cols, output_col).drop(
            "_whole"
        )
    ranked = with_rank_ranges(df, group_cols, order_cols, F.lit(1))
    return ranked.select(
        *map(column, df.columns), F.col("rank_start").alias(output_col)
    )


def exact_quantile(value: ColumnOrName, probability: float) -> Column:
    """Return an aggregate for the linearly interpolated quantile of `with_rank_ranges` output.

    Spark's built-in exact `percentile` holds all distinct values of a group in one task's memory.
    """
    position = (F.col("group_size") - 1) * probability

    def value_at_rank(rank: Column) -> Column:
        contains_rank = (F.col("rank_start") <= rank) & (rank < F.col("rank_end"))
        return F.max(F.when(contains_rank, column(value)))

    lower = value_at_rank(F.floor(position))
    upper = value_at_rank(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def keep_max_per_group(
    df: DataFrame, group_cols: Sequence[str], metric_col: str
) -> DataFrame:
    """Return the rows with the maximum `metric_col` in each group, including ties.

    Spark pushes the rank limit below the shuffle, so only each task's top rows are shuffled.
    """
    if not group_cols:
        return df.filter(F.col(metric_col) == df.agg(F.max(metric_col)).scalar())
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(F.desc(metric_col)))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")
