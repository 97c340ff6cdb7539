"""Shuffle large numbers of small integer entries by packing them into a few binary cells.

Shuffling a pair of integers as its own Spark row costs far more than processing it. Instead, each
entry is a row of a NumPy matrix, hashed by key to a bucket, and a task packs its entries for a
bucket into one binary cell. With more than `FAN_OUT` buckets the cells would become tiny, so the
shuffle then runs in multiple stages, each routing entries to a narrower range of buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meterline.llm.batches import run_starts
from meterline.session import get_shuffle_partitions

# Approximate number of entries a task processes at a time.
BUCKET_ENTRIES = 1_000_000
FAN_OUT = 2048

# Fibonacci hashing: 2^64 / golden ratio spreads even consecutive keys across the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Batches = Iterator[pa.RecordBatch]
EmitFn = Callable[[Batches], Iterable[np.ndarray]]
KeyFn = Callable[[np.ndarray], np.ndarray]


def bucket_count(spark: SparkSession, entries: float) -> int:
    """Return the number of buckets for the given entry count, at least one per shuffle partition."""
    return max(get_shuffle_partitions(spark), math.ceil(entries / BUCKET_ENTRIES))


def _first_field(entries: np.ndarray) -> np.ndarray:
    return entries[:, 0]


def shuffle_by_key(
    df: DataFrame, emit: EmitFn, buckets: int, key: KeyFn = _first_field
) -> DataFrame:
    """Shuffle the entries that `emit` produces from `df` so that equal keys share a bucket.

    Tasks read the result with `iter_buckets`.
    """
    stride = 1
    while stride * FAN_OUT < buckets:
        stride *= FAN_OUT
    while stride > 1:
        df = _emit_cells(df, emit, buckets, key, stride).hint("rebalance", "bucket")
        emit, stride = _iter_cells, stride // FAN_OUT
    cells = _emit_cells(df, emit, buckets, key, 1)
    return cells.repartition("bucket").sortWithinPartitions("bucket")


def iter_buckets(batches: Batches) -> Iterator[np.ndarray]:
    """Yield one matrix per bucket, containing all of its entries."""
    for _, cells in groupby(_iter_cells_with_bucket(batches), key=itemgetter(0)):
        yield np.ascontiguousarray(np.concatenate([entries for _, entries in cells]))


def coalesce_entries(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small entry matrices into matrices of about `BUCKET_ENTRIES` rows."""
    buffer, num_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_buffered += len(chunk)
        if num_buffered >= BUCKET_ENTRIES:
            yield np.concatenate(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.concatenate(buffer)


def _emit_cells(
    df: DataFrame, emit: EmitFn, buckets: int, key: KeyFn, stride: int
) -> DataFrame:
    """Pack the emitted entries into a binary cell for each range of `stride` buckets."""

    def pack_cells(batches: Batches) -> Batches:
        for entries in coalesce_entries(emit(batches)):
            hashes = key(entries).astype(np.uint64) * _HASH_MULTIPLIER >> 32
            bucket_ids = ((hashes * buckets >> 32) // stride).astype(
                np.min_scalar_type(buckets)
            )
            order = bucket_ids.argsort(kind="stable")
            starts = run_starts(bucket_ids[order])
            cells = np.split(entries.take(order, axis=0), starts[1:])
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[order[starts]].astype(np.int64),
                    "width": np.full(len(cells), entries.shape[1]),
                    # Column-major order keeps similar values adjacent, which compresses better.
                    "entries": pa.array(
                        [cell.T.tobytes() for cell in cells], pa.binary()
                    ),
                }
            )

    return df.mapInArrow(pack_cells, "bucket long, width long, entries binary")


def _iter_cells_with_bucket(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        bucket_ids = batch["bucket"].to_pylist()
        widths = batch["width"].to_pylist()
        for bucket_id, width, cell in zip(
            bucket_ids, widths, batch["entries"], strict=True
        ):
            yield bucket_id, np.frombuffer(cell.as_buffer(), np.int64).reshape(
                width, -1
            ).T


def _iter_cells(batches: Batches) -> Iterator[np.ndarray]:
    return (entries for _, entries in _iter_cells_with_bucket(batches))
