"""Tests for bit-sliced search against an integer arithmetic reference."""

import math
import random

from pyspark.sql import functions as F

from meterline.llm.bit_slices import BitSlicedIndex
from meterline.llm.jobs import top_inner_products
from tests.helpers import assert_matches_sql, assert_rows, table
from tests.llm.samples import (
    INVALID_VECTORS,
    is_finite,
    brute_force_top_k,
    create_vector_df,
)


def inner_product(left, right):
    return sum(
        math.floor(256 * a) * math.floor(256 * b)
        for a, b in zip(left, right, strict=False)
    )


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(top_inner_products, spark, sample_dir)


def test_tiled_search_matches_brute_force_on_edge_case_vectors(spark):
    rng = random.Random(1)
    vectors = [[rng.gauss(0, 0.3) for _ in range(7)] for _ in range(150)]
    vectors += [vectors[0]] * 80 + [
        [rng.choice([-1 / 256, 0.0])] * 7 for _ in range(20)
    ]
    vectors += [[], [0.0] * 7, [0.5], [-0.001] * 9, [1e6, -1e6, 3e5], *INVALID_VECTORS]
    rng.shuffle(vectors)
    df = create_vector_df(spark, vectors).withColumns(
        {"block": F.lit("x"), "id": F.lit(None)}
    )

    result_df = BitSlicedIndex(df, block_rows=70).search(df, 5, batch_queries=90)

    valid_vectors = {
        vec_id: vector for vec_id, vector in enumerate(vectors) if is_finite(vector)
    }
    assert_rows(
        result_df, brute_force_top_k(valid_vectors, valid_vectors, inner_product, 5)
    )


def test_handles_duplicate_ids_null_ids_and_overflow(spark):
    rows = [(1, [1.0]), (1, [1.0]), (None, [9.0]), (2, [-1.0]), (3, [1e300])]
    df = table(spark, "vec_id long, embedding array<double>", rows)
    result_df = BitSlicedIndex(df).search(df.filter("vec_id = 1"))
    assert_rows(result_df, [(1, 1, 3, 2**63 - 1), (1, 2, 2, -65536)])


def test_empty_index_or_query_set_returns_no_rows(spark):
    empty_df = create_vector_df(spark, [])
    single_row_df = create_vector_df(spark, [[1.0]])
    assert BitSlicedIndex(empty_df).search(single_row_df).count() == 0
    assert BitSlicedIndex(single_row_df).search(empty_df).count() == 0
