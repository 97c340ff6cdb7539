"""Tests that chunks preserve token IDs and are packed contiguously with little unused capacity."""

import math
import os
import random
import struct
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterline.llm.jobs import pack_documents, resolve_tokenizer_file
from meterline.llm.packing import assemble_sequences, pack_pieces
from meterline.llm.tokens import tokenize_into_pieces
from tests.helpers import assert_rows, table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_sample_rows,
    create_text_df,
)

FRAGMENTS = [*"aZsé日1²'.,<|😀 \n\r\t\x0b\x1c\x00\x85\xa0", "  ", "'ll", " the"]
FRAGMENTS += ["\u3000", "<|endoftext|>"]


def reference_chunks(texts, capacity, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for index, end in enumerate(
            range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        ):
            chunk = ids[max(0, end - capacity) : end]
            yield doc_id, index, end - len(chunk), len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def validate_and_get_chunk_lengths(packed_rows, capacity):
    """Assert that chunks are contiguous and within capacity; return their lengths per sequence."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert (
            row["offset"]
            == sum(sequences[row["sequence_id"]])
            <= capacity - row["length"]
        )
        sequences[row["sequence_id"]].append(row["length"])
    return sorted(sequences.values())


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_match_full_text_tokenization(spark, vocabulary):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        "x" * 5000,
        " a" * 63,
        " a" * 64,
    ]
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    docs_df = create_text_df(spark, texts).withColumn("length", F.lit("clash"))
    assert_rows(
        tokenize_into_pieces(docs_df, tokenizer_path, 64),
        reference_chunks(enumerate(texts), 64, tokenizer_path),
    )


def test_pairs_large_chunks_and_packs_small_chunks_by_best_fit(spark):
    lengths = [100, 70, 60, 55, 45, 40, 36, 34, 30, 25, 5, 4]
    packed_rows = pack_pieces(
        table(spark, "length long", [(n,) for n in lengths]), 100
    ).collect()
    assert validate_and_get_chunk_lengths(packed_rows, 100) == [
        [4],
        [36, 34, 30],
        [55, 45],
        [60, 40],
        [70, 25, 5],
        [100],
    ]


def test_pooled_packing_is_near_optimal_with_duplicate_rows(spark):
    rng = random.Random(0)
    lengths = [rng.randint(1, 500) for _ in range(8000)] + [100] * 4000
    conflicting_columns = {"number": F.lit("x"), "offset": F.lit("y")}
    chunks_df = table(spark, "length long", zip(lengths)).withColumns(
        conflicting_columns
    )
    packed_df = pack_pieces(chunks_df, 512, pool_pieces=3000)
    sequences = validate_and_get_chunk_lengths(packed_df.collect(), 512)
    assert packed_df.columns == ["length", "number", "sequence_id", "offset"]
    assert sorted(n for sequence in sequences for n in sequence) == sorted(lengths)
    assert len(sequences) < 1.02 * sum(lengths) / 512


def test_leaves_invalid_lengths_unassigned_and_handles_empty_input(spark):
    chunks_df = table(spark, "length long", [(None,), (0,), (9,)])
    assert_rows(
        pack_pieces(chunks_df, 8),
        [(None, None, None), (0, None, None), (9, None, None)],
    )
    assert (
        pack_pieces(
            tokenize_into_pieces(
                create_text_df(spark, []), resolve_tokenizer_file(), 8
            ),
            8,
        ).count()
        == 0
    )


def test_chunks_round_trip_through_assembled_sequences(spark):
    rows = [(n, generate_text(n, n)) for n in range(30)] + [
        (3, generate_text(3, 3)),
        (None, None),
    ]
    chunks_df = tokenize_into_pieces(
        table(spark, "doc_id long, text string", rows), resolve_tokenizer_file(), 32
    )
    unpacked = []
    for row in assemble_sequences(pack_pieces(chunks_df, 32)).collect():
        ends = [*row["offsets"][1:], row["length"]]
        for doc_id, start, end in zip(
            row["doc_ids"], row["offsets"], ends, strict=True
        ):
            unpacked.append((doc_id, row["ids"][4 * start : 4 * end]))
    assert_rows(chunks_df.select("doc_id", "ids"), unpacked)


def test_job_sequence_count_is_near_lower_bound(spark, sample_dir):
    texts = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    chunks = reference_chunks(texts, 2048, resolve_tokenizer_file())
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in chunks]
    packed_df = pack_documents(spark, sample_dir)
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    min_sequences = math.ceil(sum(chunk[3] for chunk in expected) / 2048)
    assert (
        len(validate_and_get_chunk_lengths(packed_df.collect(), 2048))
        <= min_sequences + 1
    )
