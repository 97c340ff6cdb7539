"""Skew-resistant join of rows to their group summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import prevent_inlining

# A group is hot if it has more than 1 / HOT_GROUPS of all rows, so there are always fewer than
# HOT_GROUPS hot groups.
HOT_GROUPS = 20_000


def join_group_summary(
    df: DataFrame, summary_df: DataFrame, key: str, salt_column: str
) -> DataFrame:
    """Left join each row to its group summary. Null or unmatched keys get null summary columns.

    `summary_df` must be materialized, with one bounded-width row per `key` and a `members` column
    holding the group's row count. Summaries of hot groups are broadcast; the rest use a shuffle
    join. Rows with hot or null keys need no match in that join, so they are salted by `salt_column`
    to avoid skew.
    """
    summary_columns = [name for name in summary_df.columns if name != key]
    is_hot = F.col("members") * HOT_GROUPS > summary_df.agg(F.sum("members")).scalar()
    hot_df = summary_df.filter(is_hot).select(
        key, F.struct(*summary_columns).alias("_hot")
    )
    # Spark would fold a plain constant into a filter, and then partition by the key alone.
    zero_salt = prevent_inlining(F.lit(0)).alias("_salt")
    cold_df = summary_df.select(
        key, zero_salt, F.struct(*summary_columns).alias("_cold")
    )
    needs_salt = F.col("_hot").isNotNull() | F.col(key).isNull()
    joined_df = (
        df.join(F.broadcast(hot_df), key, "left")
        .withColumn("_salt", F.when(needs_salt, F.hash(salt_column)).otherwise(0))
        .join(cold_df, [key, "_salt"], "left")
    )
    summary_struct = F.coalesce("_hot", "_cold")
    return joined_df.select(
        *df.columns, *[summary_struct[name].alias(name) for name in summary_columns]
    )
