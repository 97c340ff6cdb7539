"""Exact top-k search by inner product over a bit-sliced index.

The index stores each block of rows as bitmaps: one per bit of each quantised attribute, with one
bit per row. A query combines these bitmaps by shift-and-add multiplication, 64 rows per machine
word, and selects the top rows from the bit slices of the sum without unpacking the scores
(Rinfret, O'Neil and O'Neil, "Bit-sliced index arithmetic", 2001).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.batches import to_int64_list_array
from meterline.llm.vectors import (
    as_matrix,
    top_k_per_query,
    explode_blocks,
    assign_block,
    search_tiles,
    select_valid_vectors,
)
from meterline.sources.scratch import materialize

_BLOCK_SCHEMA = "block int, ids array<long>, lows array<long>, depth int, slices binary"
_MAX_COMPONENT = float(2**61)
_MAX_SCORE = 2**63 - 1


class BitSlicedIndex:
    """A bit-sliced vector index, with each component x quantised to floor(`scale` * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, and shorter vectors are zero-padded. Components saturate at 2^61 and
    reported scores at 64 bits. Other columns are ignored.

    `blocks` holds the index as a DataFrame, with one row per block of about `block_rows` vectors.
    """

    def __init__(
        self,
        df: DataFrame,
        *,
        scale: float = 256,
        block_rows: int = 16_384,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> None:
        self._scale = scale
        self._id_column = id_column
        self._vector_column = vector_column
        self._block_count = max(1, math.ceil(df.count() / block_rows))
        vectors = self._quantised(df).withColumn(
            "block", assign_block(self._block_count)
        )
        self.blocks = materialize(
            vectors.groupBy("block").applyInArrow(_build_index_block, _BLOCK_SCHEMA)
        )

    def search(
        self, queries: DataFrame, k: int = 5, *, batch_queries: int = 512
    ) -> DataFrame:
        """Return up to `k` rows with the highest inner product per query, excluding self-matches.

        `queries` has the same id and vector columns as the indexed table. Returns `query_id`, a
        1-based `rank`, the id column and `score`; ties go to the smaller id. Each batch of about
        `batch_queries` queries is searched against each block in a separate tile, so neither side
        has to fit on one machine.
        """
        num_batches = max(1, math.ceil(queries.count() / batch_queries))
        batched_queries = self._quantised(queries).withColumn(
            "batch", assign_block(num_batches)
        )
        candidates = search_tiles(
            self.blocks.withColumn("batch", explode_blocks(num_batches)),
            batched_queries.withColumn("block", explode_blocks(self._block_count)),
            ["block", "batch"],
            lambda block, batch: _search_block(block, batch, k),
            "long",
        )
        return top_k_per_query(candidates, k).withColumnRenamed("id", self._id_column)

    def _quantised(self, df: DataFrame) -> DataFrame:
        def quantise_component(component: Column) -> Column:
            scaled = component.cast("double") * self._scale
            limit = F.lit(_MAX_COMPONENT)
            return F.floor(F.greatest(-limit, F.least(scaled, limit)))

        valid_vectors = select_valid_vectors(df, self._id_column, self._vector_column)
        return valid_vectors.withColumn(
            "vector", F.transform("vector", quantise_component)
        )


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis (one flag per row) into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    packed = np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)


def _bitmap_to_row_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _build_index_block(rows: pa.Table) -> pa.Table:
    """Build one index block, storing each attribute as an offset from its minimum value."""
    rows = rows.sort_by("id")
    num_dimensions = max(1, pc.max(pc.list_value_length(rows["vector"])).as_py())
    attributes = as_matrix(rows["vector"], num_dimensions).T
    min_values = attributes.min(axis=1)
    offsets = attributes - min_values[:, None]
    bit_depth = max(1, int(offsets.max()).bit_length())
    slices = np.stack(
        [_pack_bitmaps((offsets >> bit & 1).astype(bool)) for bit in range(bit_depth)]
    )
    return pa.table(
        {
            "block": rows["block"][:1],
            "ids": to_int64_list_array([rows["id"].to_numpy()]),
            "lows": to_int64_list_array([min_values]),
            "depth": pa.array([bit_depth], pa.int32()),
            "slices": [slices.tobytes()],
        }
    )


def _search_block(blocks: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    query_ids, result_ids, scores = [], [], []
    for block in blocks.to_pylist():
        ids, min_values, bit_depth = (
            np.array(block["ids"]),
            block["lows"],
            block["depth"],
        )
        slices = np.frombuffer(block["slices"], np.uint64).reshape(
            bit_depth, len(min_values), -1
        )
        with_complements = np.concatenate([slices, ~slices], axis=1)
        query_matrix = as_matrix(queries["vector"], len(min_values))
        for query_id, weights in zip(
            queries["id"].to_pylist(), query_matrix, strict=True
        ):
            sum_slices = _weighted_sum(with_complements, weights)
            top_rows = _top_k_rows(sum_slices, _pack_bitmaps(ids != query_id), k)
            # The sum omits each attribute's base value, which adds the same offset to every row.
            score_offset = sum(
                weight * (min_value if weight > 0 else min_value + 2**bit_depth - 1)
                for weight, min_value in zip(weights.tolist(), min_values, strict=True)
            )
            query_ids += [query_id] * len(top_rows)
            result_ids += ids[top_rows].tolist()
            scores += [
                score_offset + _value_at(sum_slices, row) for row in top_rows.tolist()
            ]
    scores = [max(-_MAX_SCORE, min(score, _MAX_SCORE)) for score in scores]
    columns = {"query_id": query_ids, "id": result_ids, "score": scores}
    return pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )


def _weighted_sum(slices: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Return the bit slices of the weighted sum of all attributes, least significant first.

    `slices` holds the attributes followed by their complements. Negative weights use the
    complement (the offset from the largest representable value) to avoid subtraction.
    """
    bit_depth, _, num_words = slices.shape
    attribute_indices = np.arange(len(weights)) + len(weights) * (weights < 0)
    magnitudes = np.abs(weights)
    shifts = range(max(1, int(magnitudes.max()).bit_length()))
    indices_by_shift = [
        attribute_indices[magnitudes >> shift & 1 == 1] for shift in shifts
    ]
    sum_slices, carries = [], []
    while carries or len(sum_slices) < bit_depth + len(indices_by_shift) - 1:
        bit_position = len(sum_slices)
        terms = [
            slices[bit_position - shift, indices]
            for shift, indices in enumerate(indices_by_shift)
            if 0 <= bit_position - shift < bit_depth
        ]
        sum_bits, carries = _add_bitmaps(np.concatenate([*terms, *carries]))
        sum_slices.append(
            sum_bits[0] if len(sum_bits) else np.zeros(num_words, np.uint64)
        )
    return sum_slices


def _add_bitmaps(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Reduce the bitmaps of one bit position to a sum and carries using 3:2 carry-save addition."""
    carries = []
    while group_size := len(bitmaps) // 3:
        a = bitmaps[:group_size]
        b = bitmaps[group_size : 2 * group_size]
        c = bitmaps[2 * group_size : 3 * group_size]
        partial_sum = a ^ b
        carries.append(a & b | partial_sum & c)
        c ^= partial_sum
        bitmaps = bitmaps[2 * group_size :]
    if len(bitmaps) == 2:
        return bitmaps[:1] ^ bitmaps[1:], [*carries, bitmaps[:1] & bitmaps[1:]]
    return bitmaps, carries


def _top_k_rows(
    sum_slices: list[np.ndarray], eligible: np.ndarray, k: int
) -> np.ndarray:
    """Return the top `k` eligible rows by sum, scanning from the most significant slice down."""
    selected, tied = np.zeros_like(eligible), eligible
    for bit_slice in reversed(sum_slices):
        candidates = selected | tied & bit_slice
        if np.bitwise_count(candidates).sum() > k:
            tied = tied & bit_slice
        else:
            selected, tied = candidates, tied & ~bit_slice
    # The rows left in `tied` have equal sums. Rows are sorted by id, so ties go to the smaller id.
    return np.concatenate(
        [_bitmap_to_row_indices(selected), _bitmap_to_row_indices(tied)]
    )[:k]


def _value_at(sum_slices: list[np.ndarray], row: int) -> int:
    word, bit = divmod(row, 64)
    return sum(
        (int(bit_slice[word]) >> bit & 1) << position
        for position, bit_slice in enumerate(sum_slices)
    )
