"""Count how many sets contain each shingle, and aggregate those frequencies per set.

Input sets have two columns: `node`, a non-negative id, and `shingles`, packed 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.batches import to_int64_list_array, run_starts
from meterline.llm.exchange import (
    Batches,
    bucket_count,
    iter_buckets,
    shuffle_by_key,
    coalesce_entries,
)
from meterline.llm.prefixes import RankedSet, JaccardThreshold, rank_set

# Caps the list of hot shingles shipped in task closures, at 16 bytes per shingle.
MAX_HOT_SHINGLES = 1_000_000

_MULTIPLE_NODES = -1


def count_unshared_shingles(sets: DataFrame, total_shingles: float) -> DataFrame:
    """Count the shingles unique to each `node` as `unshared`, omitting nodes that have none.

    `total_shingles` is the approximate shingle count across all sets. Each task pre-aggregates
    by shingle before the shuffle, so frequent shingles do not become hot keys.
    """

    def pre_aggregate(batches: Batches) -> Iterator[np.ndarray]:
        return map(_collapse_by_shingle, _entries(batches))

    def emit_partial_counts(batches: Batches) -> Iterator[np.ndarray]:
        for entries in iter_buckets(batches):
            nodes = _collapse_by_shingle(entries)[:, 1]
            yield np.column_stack(
                np.unique(nodes[nodes != _MULTIPLE_NODES], return_counts=True)
            )

    def sum_partial_counts(batches: Batches) -> Batches:
        for entries in iter_buckets(batches):
            nodes, counts = entries[entries[:, 0].argsort()].T
            starts = run_starts(nodes)
            yield pa.record_batch(
                [nodes[starts], np.add.reduceat(counts, starts)], column_names
            )

    column_names = ["node", "unshared"]
    num_buckets = bucket_count(sets.sparkSession, total_shingles)
    by_node = shuffle_by_key(
        shuffle_by_key(sets, pre_aggregate, num_buckets),
        emit_partial_counts,
        num_buckets,
    )
    return by_node.mapInArrow(sum_partial_counts, "node long, unshared long")


def build_ranked_sets(
    sets: DataFrame, total_shingles: int, threshold: JaccardThreshold, max_matches: int
) -> DataFrame:
    """Return the `RankedSet` fields and shortest `prefix` for each set that may have a link.

    `total_shingles` is the shingle count across all sets, and `max_matches` is the most prefix
    matches a set may require. Frequencies of hot shingles are precomputed so that their entries
    can be salted across buckets.
    """
    num_buckets = bucket_count(sets.sparkSession, total_shingles)
    hot_shingles, hot_frequencies = _find_hot_shingles(
        sets, total_shingles, min(MAX_HOT_SHINGLES, 16 * num_buckets)
    )

    def salt_hot_keys(entries: np.ndarray) -> np.ndarray:
        return entries[:, 0] + entries[:, 1] * _isin_sorted(entries[:, 0], hot_shingles)

    def add_frequencies(batches: Batches) -> Iterator[np.ndarray]:
        for entries in iter_buckets(batches):
            shingles, nodes = entries.take(entries[:, 0].argsort(), axis=0).T
            run_lengths = np.diff(run_starts(shingles), append=len(shingles))
            frequencies = np.repeat(run_lengths, run_lengths)
            is_hot = _isin_sorted(shingles, hot_shingles)
            frequencies[is_hot] = hot_frequencies[
                hot_shingles.searchsorted(shingles[is_hot])
            ]
            yield np.column_stack([nodes, frequencies, shingles])

    def emit_ranked_sets(batches: Batches) -> Batches:
        for entries in iter_buckets(batches):
            entries = entries.take(entries[:, 0].argsort(), axis=0)
            ranked_sets = (
                rank_set(
                    int(group[0, 0]), group[:, 2], group[:, 1], threshold, max_matches
                )
                for group in np.split(entries, run_starts(entries[:, 0])[1:])
            )
            yield _to_record_batch(
                [ranked for ranked in ranked_sets if ranked], threshold
            )

    by_node = shuffle_by_key(
        shuffle_by_key(sets, _entries, num_buckets, salt_hot_keys),
        add_frequencies,
        num_buckets,
    )
    schema = "node long, size long, matches long, shared binary, prefix array<long>"
    return by_node.mapInArrow(emit_ranked_sets, schema)


def _entries(batches: Batches) -> Iterator[np.ndarray]:
    """Explode the sets into matrices of (shingle, node) pairs."""

    def explode_set(node: int, packed: pa.Scalar) -> np.ndarray:
        shingles = np.frombuffer(packed.as_py(), np.int64)
        return np.column_stack([shingles, np.full(len(shingles), node)])

    return coalesce_entries(
        pairs
        for batch in batches
        for pairs in map(explode_set, batch["node"].to_pylist(), batch["shingles"])
    )


def _collapse_by_shingle(entries: np.ndarray) -> np.ndarray:
    """Deduplicate pairs by shingle, setting the node to `_MULTIPLE_NODES` for repeated shingles."""
    entries = entries.take(entries[:, 0].argsort(), axis=0)
    starts = run_starts(entries[:, 0])
    distinct = entries.take(starts, axis=0)
    distinct[np.diff(starts, append=len(entries)) > 1, 1] = _MULTIPLE_NODES
    return distinct


def _find_hot_shingles(
    sets: DataFrame, total_shingles: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return fewer than `limit` hot shingles, sorted, along with their approximate frequencies.

    Every shingle that accounts for more than 2 / `limit` of all occurrences is included. A
    frequency counts only the chunks in which the shingle is frequent, which is enough for ranking.
    """

    def emit_frequent_shingles(batches: Batches) -> Batches:
        for entries in _entries(batches):
            shingles, frequencies = np.unique(entries[:, 0], return_counts=True)
            is_frequent = frequencies > max(1, len(entries) / limit)
            yield pa.record_batch(
                {"shingle": shingles[is_frequent], "holders": frequencies[is_frequent]}
            )

    by_shingle = sets.mapInArrow(
        emit_frequent_shingles, "shingle long, holders long"
    ).groupBy("shingle")
    hot_shingles = by_shingle.agg(F.sum("holders").alias("holders")).filter(
        F.col("holders") * limit > total_shingles
    )
    table = hot_shingles.toArrow().sort_by("shingle")
    return table["shingle"].to_numpy(), table["holders"].to_numpy()


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values


def _to_record_batch(
    ranked_sets: list[RankedSet], threshold: JaccardThreshold
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "node": pa.array([ranked.node for ranked in ranked_sets], pa.int64()),
            "size": pa.array([ranked.size for ranked in ranked_sets], pa.int64()),
            "matches": pa.array([ranked.matches for ranked in ranked_sets], pa.int64()),
            "shared": pa.array(
                [ranked.shared.tobytes() for ranked in ranked_sets], pa.binary()
            ),
            "prefix": to_int64_list_array(
                [
                    threshold.prefix(ranked.shared, ranked.size, 1)
                    for ranked in ranked_sets
                ]
            ),
        }
    )
