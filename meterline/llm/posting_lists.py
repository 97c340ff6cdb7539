"""Approximate nearest neighbour search by cosine similarity over balanced posting lists.

Each vector is assigned to its nearest centroid, and boundary vectors are replicated to a few more.
A query searches the centroid graph, prunes centroids beyond a ratio of the nearest distance, and
scans the remaining posting lists (Chen et al., "SPANN", 2021). The lists are stored in a Spark
table; only the centroids are held in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import column
from meterline.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    chunks,
    assign_posting_lists,
    pair_products,
)
from meterline.llm.vectors import (
    as_matrix,
    top_k_per_query,
    explode_blocks,
    assign_block,
    search_tiles,
    select_valid_vectors,
)
from meterline.sources.scratch import materialize

# Candidate slack values for calibration. The last one disables pruning.
PRUNING_SLACKS = (0.0, *(0.01 * 1.15**step for step in range(50)), math.inf)

# The matrix product only selects candidates; rows within this margin of the k-th best score are
# also rescored pairwise.
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class Calibration:
    """A pruning slack and its measured recall."""

    slack: float
    recall: float


class PostingListIndex:
    """An approximate nearest neighbour index over the valid vectors in a DataFrame.

    Rows with a null id are dropped, as are vectors that are null, all zero, or contain a null or
    non-finite component. Rows are deduplicated by id, and shorter vectors are zero-padded. Other
    columns are ignored, and empty input produces empty results.

    The index has one posting list per `list_rows` vectors, up to `max_lists`. Centroids are fitted
    on a seeded sample of `sample_per_list` vectors per list, capped at `max_sample` in total. Each
    vector is assigned to up to `replicas` lists within `boundary_slack` of its nearest centroid.
    """

    def __init__(
        self,
        df: DataFrame,
        *,
        list_rows: int = 256,
        max_lists: int = 16_384,
        sample_per_list: int = 64,
        max_sample: int = 131_072,
        replicas: int = 4,
        boundary_slack: float = 0.25,
        seed: int = 0,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> None:
        self._id_column = id_column
        self._vector_column = vector_column
        valid_df = materialize(self._usable(df))
        row_count, self._width = valid_df.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        self.rows, self._graph = valid_df, None
        if not row_count:
            return
        num_lists = min(math.ceil(row_count / list_rows), max_lists)
        sample = _seeded_sample(
            valid_df, row_count, min(num_lists * sample_per_list, max_sample), seed
        )
        centroids = fit_balanced_centroids(
            _normalize_vectors(sample["vector"], self._width), num_lists, seed
        )
        self.rows = materialize(
            _with_posting_lists(valid_df, centroids, replicas, boundary_slack)
        )
        self._sizes = materialize(
            self.rows.select(F.posexplode("lists").alias("place", "list"))
            .groupBy("list")
            .agg(F.count("*").alias("size"), F.min("place").alias("place"))
        )
        # Search only lists that are some vector's primary assignment, so that any n of them
        # contain at least n distinct vectors.
        primary_lists = self._sizes.filter(F.col("place") == 0).toArrow()
        self._searched = np.sort(primary_lists["list"].to_numpy())
        self._graph = CentroidGraph(centroids[self._searched])

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        *,
        slack: float | None = None,
        tile_rows: int = 1536,
    ) -> DataFrame:
        """Return up to `k` approximate nearest neighbours per query, excluding self-matches.

        `queries` must have the same id and vector columns as the indexed DataFrame. The result has
        `query_id`, a 1-based `rank`, the id column and `score`, the double-precision cosine
        similarity of the original vectors. Ties are broken by ascending id. If `slack` is omitted,
        `calibrate` chooses it.

        Selected lists are scanned in full. Large or frequently probed lists are split into tiles
        of about `tile_rows` vectors by `tile_rows` queries.
        """
        valid_queries = self._usable(queries)
        if self._graph is None:
            candidates = valid_queries.select(
                F.col("id").alias("query_id"), "id", F.lit(0.0).alias("score")
            )
            return top_k_per_query(candidates.limit(0), k).withColumnRenamed(
                "id", self._id_column
            )
        if slack is None:
            slack = self.calibrate(queries, k).slack

        routed_queries = materialize(
            self._routed(valid_queries, slack, _min_beam_width(k))
        )
        dim = max(
            self._width, routed_queries.agg(F.max(F.size("vector"))).first()[0] or 0
        )
        postings = _explode_posting_lists(self.rows)
        probes = _explode_posting_lists(routed_queries)
        # One row per list, so `max_lists` bounds this broadcast.
        tile_counts = F.broadcast(
            probes.groupBy("list")
            .agg(F.ceil(F.count("*") / tile_rows).alias("batches"))
            .join(self._sizes, "list")
            .select("list", "batches", F.ceil(F.col("size") / tile_rows).alias("pages"))
        )
        num_pages = F.col("pages")
        num_batches = F.col("batches")

        def assign_tiles(df: DataFrame, page: Column, batch: Column) -> DataFrame:
            tile_keys = "list", page.alias("page"), batch.alias("batch")
            return df.join(tile_counts, "list").select(*tile_keys, "id", "vector")

        candidates = search_tiles(
            assign_tiles(
                postings, assign_block(num_pages), explode_blocks(num_batches)
            ),
            assign_tiles(probes, explode_blocks(num_pages), assign_block(num_batches)),
            ["list", "page", "batch"],
            lambda page, batch: _find_nearest_rows(
                page.select(["id", "vector"]), batch, k, dim
            ),
            "double",
        )
        return top_k_per_query(candidates, k).withColumnRenamed("id", self._id_column)

    def calibrate(
        self,
        queries: DataFrame,
        k: int = 5,
        *,
        recall: float = 0.96,
        max_queries: int = 256,
    ) -> Calibration:
        """Find the smallest slack that reaches the target `recall` of the `k` nearest neighbours.

        Recall is measured on a sample of at most `max_queries` queries, against ground truth from
        a single brute-force scan of all rows.
        """
        valid_queries = self._usable(queries)
        sample = _seeded_sample(
            valid_queries, valid_queries.count(), max_queries, seed=1
        )
        if self._graph is None or not len(sample):
            return Calibration(PRUNING_SLACKS[0], 1.0)
        ground_truth = self._true_neighbours(sample, k)
        if not len(ground_truth):
            return Calibration(PRUNING_SLACKS[0], 1.0)
        neighbour_idx = pc.list_parent_indices(ground_truth["lists"]).to_numpy()
        query_idx = pc.index_in(ground_truth["query_id"], sample["id"]).to_numpy()[
            neighbour_idx
        ]
        list_ids = pc.list_flatten(ground_truth["lists"]).to_numpy()
        unit_vectors = _normalize_vectors(sample["vector"], self._width)
        for slack in PRUNING_SLACKS:
            probe_query_idx, centroid_idx = self._graph.select(
                unit_vectors, slack, _min_beam_width(k)
            )
            probe_keys = (
                self._searched[centroid_idx].astype(np.int64) * len(sample)
                + probe_query_idx
            )
            is_found = np.isin(
                list_ids.astype(np.int64) * len(sample) + query_idx, probe_keys
            )
            measured_recall = len(np.unique(neighbour_idx[is_found])) / len(
                ground_truth
            )
            if measured_recall >= recall:
                break
        return Calibration(slack, measured_recall)

    def _usable(self, df: DataFrame) -> DataFrame:
        is_nonzero = F.exists(
            column(self._vector_column), lambda component: component != 0
        )
        return select_valid_vectors(
            df.filter(is_nonzero), self._id_column, self._vector_column
        )

    def _true_neighbours(self, sample: pa.Table, k: int) -> pa.Table:
        """Return each sampled query's exact `k` nearest neighbours and their posting `lists`."""
        dim = max(self._width, pc.max(pc.list_value_length(sample["vector"])).as_py())

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in chunks(len(batch), 4096):
                    yield from _find_nearest_rows(
                        pa.table(batch[chunk]), sample, k, dim
                    ).to_batches()

        candidates = self.rows.mapInArrow(
            scan_partition, "query_id long, id long, lists array<int>, score double"
        )
        return top_k_per_query(candidates, k).toArrow()

    def _routed(self, queries: DataFrame, slack: float, beam_width: int) -> DataFrame:
        """Add a `lists` column with the posting lists to scan for each query."""
        graph = self._graph
        list_ids = self._searched
        dim = self._width

        @F.arrow_udf("array<int>")
        def select_lists(vectors: pa.Array) -> pa.Array:
            query_idx, centroid_idx = graph.select(
                _normalize_vectors(vectors, dim), slack, beam_width
            )
            return _to_int32_list_array(
                list_ids[centroid_idx], np.bincount(query_idx, minlength=len(vectors))
            )

        return queries.withColumn("lists", select_lists("vector"))


def _min_beam_width(k: int) -> int:
    """Return the minimum number of lists to scan to guarantee `k` rows besides the query itself."""
    return k + 1


def _explode_posting_lists(df: DataFrame) -> DataFrame:
    return df.select("id", "vector", F.explode("lists").alias("list"))


def _seeded_sample(
    df: DataFrame, row_count: int, sample_size: int, seed: int
) -> pa.Table:
    """Sample up to `sample_size` rows deterministically, regardless of partitioning."""
    hash_fraction = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(2**40)) / 2**40
    return (
        df.filter(hash_fraction * row_count < 1.25 * sample_size)
        .orderBy(hash_fraction, "id")
        .limit(sample_size)
        .toArrow()
    )


def _with_posting_lists(
    df: DataFrame, centroids: np.ndarray, replicas: int, slack: float
) -> DataFrame:
    @F.arrow_udf("array<int>")
    def assign_lists(vectors: pa.Array) -> pa.Array:
        unit_vectors = _normalize_vectors(vectors, centroids.shape[1])
        return _to_int32_list_array(
            *assign_posting_lists(unit_vectors, centroids, replicas, slack)
        )

    return df.withColumn("lists", assign_lists("vector"))


def _to_int32_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values.astype(np.int32))


def _scale_and_compute_norms(
    vectors: pa.Array, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the scaled vectors in double precision, along with their L2 norms.

    Scaling each by a power of two preserves cosine similarity and avoids overflow when squaring.
    """
    matrix = as_matrix(vectors, dim).astype(np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))


def _normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    matrix, norms = _scale_and_compute_norms(vectors, dim)
    return (matrix / np.where(norms > 0, norms, 1)[:, None]).astype(np.float32)


def _find_nearest_rows(rows: pa.Table, queries: pa.Table, k: int, dim: int) -> pa.Table:
    """Return the top `k` rows per query by cosine similarity, excluding self-matches.

    The result has `query_id`, every column of `rows` except `vector`, and `score`.
    """
    row_ids = rows["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    row_vectors, row_norms = _scale_and_compute_norms(rows["vector"], dim)
    query_vectors, query_norms = _scale_and_compute_norms(queries["vector"], dim)
    similarities = (query_vectors / query_norms[:, None]) @ (
        row_vectors / row_norms[:, None]
    ).T
    is_candidate = query_ids[:, None] != row_ids
    if len(row_ids) > k:
        similarities[~is_candidate] = -np.inf
        is_candidate &= (
            similarities
            >= np.partition(similarities, -k, axis=1)[:, [-k]] - _ROUNDING_MARGIN
        )

    query_idx, row_idx = np.nonzero(is_candidate)
    dot_products = pair_products(query_vectors, row_vectors, (query_idx, row_idx))
    scores = dot_products / (query_norms[query_idx] * row_norms[row_idx])
    order = np.lexsort((row_ids[row_idx], -scores, query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    neighbours = (
        rows.drop_columns("vector")
        .take(row_idx[top_k])
        .append_column("score", [scores[top_k]])
    )
    return neighbours.add_column(0, "query_id", [query_ids[query_idx[top_k]]])
