"""Shared vector search helpers: input validation, tiled execution and top-k ranking."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.columns import column
from meterline.session import get_shuffle_partitions


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select `id` and `vector` from rows with a non-null id and only finite components.

    Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    vectors_df = df.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).alias("vector"),
    )
    # Also rejects NaN, which Spark orders above infinity, and nulls, which make the predicate null.
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    valid_df = vectors_df.filter(F.col("id").isNotNull() & is_finite)
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded or truncated to `dim` components."""
    lengths = pc.list_value_length(vectors).to_numpy()
    components = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dim)), components.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return matrix[:, :dim]


def assign_block(num_blocks: Column | int) -> Column:
    """Assign each row to one of `num_blocks` blocks by hashing its `id`."""
    return F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")


def explode_blocks(num_blocks: Column | int) -> Column:
    """Replicate each row once per block index, from 0 to `num_blocks - 1`."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks).cast("int") - 1))


def search_tiles(
    corpus: DataFrame,
    queries: DataFrame,
    tile_columns: Sequence[str],
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
) -> DataFrame:
    """Cogroup the inputs by tile and apply `search_fn`, returning `query_id`, `id` and `score`."""
    # Tiles are small but compute-heavy, so fix the partition count to prevent AQE coalescing.
    num_partitions = get_shuffle_partitions(corpus.sparkSession)
    left, right = (
        df.repartition(num_partitions, *tile_columns).groupBy(*tile_columns)
        for df in (corpus, queries)
    )
    return left.cogroup(right).applyInArrow(
        search_fn, f"query_id long, id long, score {score_type}"
    )


def top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top `k` distinct matches per query with a 1-based `rank`, ties ordered by `id`.

    Spark applies the rank limit before the shuffle, so only each task's top matches are shuffled.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    top_k = candidates.withColumn("rank", rank).filter(F.col("rank") <= k).distinct()
    return top_k.select("query_id", "rank", *candidates.drop("query_id").columns)
