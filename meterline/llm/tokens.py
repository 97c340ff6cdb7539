"""Tokenize documents and split the token ids into pieces that fit the sequence length."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from meterline.functions.columns import column
from meterline.llm.batches import to_binary_array, byte_slices, concat_index_ranges

ID_BYTES = 4

# Maximum number of distinct words cached per task. Uncached words are re-encoded when they recur.
_WORD_CACHE_SIZE = 1_000_000

# Maximum number of uncached words per tokenizer call. Batching them halves the encoding cost.
_WORDS_PER_RUN = 64


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    max_length: int,
    *,
    end_id: int = 0,
    special_as_text: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id` and split into pieces of at most `max_length` tokens.

    Returns `doc_id`, `piece` (0-based), `start` (token offset in the document), `length` and `ids`
    (little-endian uint32). Only documents longer than `max_length` are split, and only the first
    piece may be short. A null or empty text yields a single piece containing `end_id`.
    Rows are not deduplicated, and other columns are ignored.

    `tokenizer_file` is a `tokenizers` JSON file and only needs to be readable on the driver.
    No special tokens are added; with `special_as_text`, any in the input are encoded as plain text.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _CachedWordEncoder(tokenizer_json, special_as_text)
        for batch in batches:
            for row_slice in byte_slices(batch["text"]):
                ids, ends = encoder.encode(batch["text"][row_slice].fill_null(b""))
                lengths = np.diff(ends, prepend=0) + 1
                yield _split_into_pieces(
                    batch["doc_id"][row_slice],
                    np.insert(ids, ends, end_id),
                    lengths,
                    max_length,
                )

    input_df = documents.select(
        column(id_column).cast("long").alias("doc_id"),
        F.make_valid_utf8(column(text_column)).cast("binary").alias("text"),
    )
    return input_df.mapInArrow(
        encode_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-lengths // max_length)
    doc_index = np.repeat(np.arange(len(lengths)), piece_counts)
    piece_index = concat_index_ranges(np.zeros_like(piece_counts), piece_counts)
    end = lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * max_length
    start = np.maximum(end - max_length, 0)
    offsets = ID_BYTES * np.concatenate([[0], np.cumsum(end - start)])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": to_binary_array(offsets, ids.astype("<u4", copy=False)),
        }
    )


def _unpack_binary_column(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffer of a binary array. Inverse of `to_binary_array`."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32)[values.offset :][: len(values) + 1]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


class _CachedWordEncoder:
    """Tokenizer wrapper that caches token ids per distinct word without changing the output.

    A byte-level tokenizer pre-tokenizes with a fixed regex and never merges across its boundaries,
    so texts are split only where that regex is guaranteed to split them too. For other tokenizer
    types, texts are encoded without splitting.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool) -> None:
        # Disable tokenizer parallelism because each Spark task gets a single core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._may_cut = (
            _safe_split_mask(config) if _is_plain_byte_level(config) else None
        )
        self._token_bytes = (
            _token_bytes(config) if _is_plain_byte_level(config) else None
        )
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        if self._may_cut is None:
            return self._tokenize(texts)
        text_offsets, data = _unpack_binary_column(texts.cast(pa.binary()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(word_offsets, data).dictionary_encode()
        id_offsets, ids = _unpack_binary_column(
            self._ids_of(words.dictionary).take(words.indices)
        )
        ends = id_offsets[np.searchsorted(word_offsets, text_offsets[1:])] // ID_BYTES
        return ids.view(np.uint32), ends.astype(np.int64)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        is_uncached = cache_indices < 0
        cache_indices[is_uncached] = len(self._words) + np.arange(is_uncached.sum())
        uncached_words = words.filter(is_uncached)
        ids = pa.concat_arrays([self._ids, self._tokenize_words(uncached_words)])
        if len(ids) <= _WORD_CACHE_SIZE:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, concatenating words for encoding at safe split points."""
        word_offsets, data = _unpack_binary_column(words)
        is_boundary = np.ones(len(word_offsets), bool)
        is_boundary[1:-1] = ~self._may_cut[
            data[word_offsets[1:-1] - 1], data[word_offsets[1:-1]]
        ]
        is_boundary[::_WORDS_PER_RUN] = True
        ids, _ = self._tokenize(to_binary_array(word_offsets[is_boundary], data))
        token_offsets = np.append(0, np.cumsum(self._token_bytes[ids]))
        return to_binary_array(ID_BYTES * token_offsets.searchsorted(word_offsets), ids)

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the same result as `encode`, bypassing the cache."""
        encode = self._tokenizer.encode_batch_fast
        decoded = texts.cast(pa.string()).to_pylist()
        ids = [encode([text], add_special_tokens=False)[0].ids for text in decoded]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.cumsum(
            [*map(len, ids)]
        )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer is a lossless byte-level BPE using the standard split regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        ),
    ]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not any(unsupported_options)
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
    )


def _token_bytes(config: dict) -> np.ndarray:
    """Return token byte lengths, indexed by id. Each vocabulary character represents one byte."""
    sizes = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    sizes |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)


def _safe_split_mask(config: dict) -> np.ndarray:
    """Return a 256x256 mask of the byte pairs that can be split without changing the token ids."""
    mask = np.zeros((256, 256), bool)
    byte_values = np.arange(256)
    is_letter = np.isin(byte_values, list(ascii_letters.encode()))
    # A run of letters ends at any non-letter ASCII character.
    mask[np.ix_(is_letter, (byte_values < 128) & ~is_letter)] = True
    # Whitespace starts a new word after any visible ASCII character.
    mask[
        np.ix_(
            (byte_values > 32) & (byte_values < 127),
            np.isin(byte_values, list(b" \t\r\n")),
        )
    ] = True
    for token in config["added_tokens"]:
        token_bytes = np.frombuffer(token["content"].encode(), np.uint8)
        mask[token_bytes[:-1], token_bytes[1:]] = False
    return mask
