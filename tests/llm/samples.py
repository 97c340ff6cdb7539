"""Synthetic documents and vectors for tests."""

import math
import random

import pyarrow.parquet as pq

from tests.helpers import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [None, "", " \t\r\n\x0b\x0c ", "12 345", "word", "Ä İ K 😀 \x00 end"]

INVALID_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 1.0],
    [1.0, -math.inf],
]


def generate_text(seed, num_words, vocabulary=5000):
    """Generate a reproducible text of `num_words` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def create_text_df(spark, texts):
    """Create a DataFrame of texts with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def create_vector_df(spark, vectors):
    """Create a DataFrame of vectors with sequential IDs starting at 0."""
    return table(spark, "vec_id long, embedding array<double>", enumerate(vectors))


def read_sample_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def is_finite(vector):
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def brute_force_top_k(vectors, query_ids, score_fn, k):
    """Return the exact top-k results per query as (query_id, rank, vec_id, score) rows."""
    rows = []
    for query_id in query_ids:
        candidates = [
            (-score_fn(vectors[query_id], v), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -s)
            for rank, (s, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return rows


def has_python_operator(plan):
    return any(
        marker in plan for marker in ("Python", "Pandas", "MapInArrow", "GroupsInArrow")
    )
