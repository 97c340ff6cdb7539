"""Conversion of text to sets of word shingles, each represented by a 64-bit hash."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from meterline.llm.batches import byte_slices, run_starts

# Makes shingle hashes depend on word order. Any large odd number works.
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def shingle_sets(
    df: DataFrame, shingle_size: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Replace `text` with its shingle set's `size`, 128-bit `fingerprint` and packed `shingles`.

    Text is tokenized on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_size` words produces one shingle. Null or blank text produces an empty set and a null
    fingerprint.

    `shingles` holds only the hashes in the lowest `sample_fraction` of the hash range, in sorted
    order. Sampling is hash-based, so a shingle is kept in every text that contains it or in none.
    """
    max_hash = min(int(sample_fraction * 2**64) - 2**63, 2**63 - 1)

    def shingle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [
            _shingles(hashes, shingle_size) for hashes in _word_hashes(batch["text"])
        ]
        fingerprints = [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets]
        packed_samples = [
            s[: s.searchsorted(max_hash, "right")].tobytes() for s in sets
        ]
        return (
            batch.drop_columns("text")
            .append_column("size", pa.array(map(len, sets), pa.int64()))
            .append_column("fingerprint", pa.array(fingerprints, pa.binary()))
            .append_column("shingles", pa.array(packed_samples, pa.binary()))
        )

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            shingle_batch(batch[chunk])
            for batch in batches
            for chunk in byte_slices(batch["text"])
        )

    shingle_schema = StructType.fromDDL(
        "size long, fingerprint binary, shingles binary"
    )
    return df.mapInArrow(
        shingle_partition, StructType([*df.drop("text").schema, *shingle_schema])
    )


def _word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    normalized = pc.ascii_trim_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokenized = pc.ascii_split_whitespace(normalized)
    words = tokenized.flatten().view(pa.binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes = vocab_hashes.view(np.int64)[words.indices.to_numpy()]
    offsets = tokenized.offsets.to_pylist()
    for row, length in enumerate(pc.binary_length(normalized).to_pylist()):
        # Splitting an empty string produces one empty token, which must be skipped.
        yield hashes[offsets[row] : offsets[row + 1] if length else offsets[row]]


def _shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    window_size = min(shingle_size, len(word_hashes))
    num_shingles = len(word_hashes) - window_size + 1
    hashes = word_hashes[:num_shingles]
    for offset in range(1, window_size):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + num_shingles]
    hashes = np.sort(hashes)
    return hashes[run_starts(hashes)]
