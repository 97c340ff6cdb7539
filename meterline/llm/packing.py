"""Bin-pack document pieces into training sequences of a fixed capacity.

At most two pieces longer than a third of the capacity fit in one sequence, so these are paired
first by greedy matching. The smaller pieces are then placed using best-fit decreasing.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import column
from meterline.sources.scratch import materialize


def pack_pieces(
    df: DataFrame, capacity: int, *, pool_pieces: int = 32_768
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, placing pieces contiguously from 0.

    `df` needs a `length` from 1 to `capacity`, as produced by `tokenize_into_pieces`. Pieces of any
    other length get nulls. Existing `sequence_id` and `offset` columns are replaced and all others
    pass through. Duplicate rows are each placed separately.

    Pieces are hash-partitioned into pools of about `pool_pieces`, which are packed in parallel.
    Each pool therefore has the length distribution of the whole corpus, and partitioning wastes
    little more than one partially filled sequence per pool.
    """
    columns = [column(name) for name in df.drop("sequence_id", "offset").columns]
    # Once materialized, these ids are stable across task retries.
    row_id = F.monotonically_increasing_id()
    indexed_df = materialize(
        df.select(row_id.alias("number"), F.struct(*columns).alias("piece"))
    )
    num_pools = max(1, math.ceil(indexed_df.count() / pool_pieces))
    assignments_df = (
        indexed_df.select("number", "piece.length")
        .filter(F.col("length").between(1, capacity))
        .groupBy(F.pmod(F.xxhash64("number"), F.lit(num_pools)))
        .applyInArrow(
            lambda pool: _pack_pool(pool, capacity),
            "number long, sequence_id long, offset long",
        )
    )
    # A hash join built on the narrow side avoids sorting the pieces, which may include token ids.
    packed_df = indexed_df.join(assignments_df.hint("shuffle_hash"), "number", "left")
    return packed_df.select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Combine packed `tokenize_into_pieces` output into one training-ready row per sequence.

    Each row has the `sequence_id`, its `length`, its `ids` as little-endian unsigned 32-bit
    integers, and the `doc_ids` and `offsets` of its pieces, for building attention masks.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    return grouped_df.select(
        "sequence_id",
        "length",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Assign sequences and offsets in one pool. A sequence's id is its first piece's `number`."""
    pool = pool.sort_by([("length", "ascending"), ("number", "descending")])
    row_ids = pool["number"].to_numpy()
    lengths = pool["length"].to_pylist()
    first_piece = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), np.int64)
    num_small = bisect_right(lengths, capacity // 3)
    space_index = _FreeSpaceIndex()

    for piece, partner in _pair_large_pieces(lengths, num_small, capacity):
        used_space = lengths[piece]
        if partner is not None:
            first_piece[partner], offsets[partner] = piece, used_space
            used_space += lengths[partner]
        space_index.add(piece, capacity - used_space)

    for piece in reversed(range(num_small)):
        sequence, free_space = space_index.take_tightest(lengths[piece]) or (
            piece,
            capacity,
        )
        first_piece[piece], offsets[piece] = sequence, capacity - free_space
        space_index.add(sequence, free_space - lengths[piece])

    return pa.table(
        {"number": row_ids, "sequence_id": row_ids[first_piece], "offset": offsets}
    )


def _pair_large_pieces(
    lengths: list[int], start: int, capacity: int
) -> Iterator[tuple[int, int | None]]:
    """Pair pieces from index `start` on, longest first, with the longest partner that fits, if any.

    This greedy strategy produces a maximum matching.
    """
    unpaired = list(range(start, len(lengths)))
    while unpaired:
        piece = unpaired.pop()
        num_candidates = bisect_right(
            unpaired, capacity - lengths[piece], key=lengths.__getitem__
        )
        yield piece, unpaired.pop(num_candidates - 1) if num_candidates else None


class _FreeSpaceIndex:
    """Open sequences indexed by free space. Bit g of `_sizes` is set if one has g tokens free."""

    def __init__(self) -> None:
        self._sequences: dict[int, list[int]] = {}
        self._sizes = 0

    def add(self, sequence: int, free_space: int) -> None:
        if free_space:
            self._sequences.setdefault(free_space, []).append(sequence)
            self._sizes |= 1 << free_space

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for `length` with its free space; return None if none fits."""
        candidate_mask = self._sizes >> length
        if not candidate_mask:
            return None
        free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
        sequence = self._sequences[free_space].pop()
        if not self._sequences[free_space]:
            self._sizes ^= 1 << free_space
        return sequence, free_space
