"""Helpers for the Arrow batches that tasks work on."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working on a text takes several times its size, so tasks take on this much of it at a time.
SLICE_BYTES = 4 * 1024 * 1024


def byte_slices(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch into runs of rows that hold about `SLICE_BYTES` each. No text is split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    run = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(run, prepend=-1)).tolist()
    for start, stop in pairwise([*starts, len(texts)]):
        yield slice(start, stop)
    # A Python worker outlives its task, and should not sit on the memory of its largest batch.
    pa.default_memory_pool().release_unused()


def concat_index_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of several ranges, one range after another."""
    earlier = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - earlier, lengths)


def run_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    is_new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=is_new[1:])
    return np.flatnonzero(is_new)


def to_int64_list_array(parts: Sequence[np.ndarray]) -> pa.Array:
    """An Arrow column with one list of 64-bit integers for each array."""
    offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, np.int64), *parts])
    )


def to_binary_array(offsets: np.ndarray, content: np.ndarray) -> pa.Array:
    """The stretches of `content` between consecutive byte offsets, without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
