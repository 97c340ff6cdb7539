"""Tests that the Jaccard join finds all similar pairs regardless of threshold or partitioning."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterline.llm import jaccard
from meterline.llm.jaccard import JaccardJoin
from meterline.llm.jobs import near_duplicate_components
from meterline.llm.neighbourhoods import Neighbourhoods
from meterline.llm.prefixes import RankedSet, JaccardThreshold, TileJoin, rank_set
from meterline.sources.scratch import get_scratch_root
from tests.helpers import assert_matches_sql, assert_rows, table
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, create_text_df


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    }


def reference_similar_pairs(sets, threshold):
    pairs = combinations(enumerate(sets), 2)
    scores = {
        (i, j): Fraction(len(a & b), len(a | b)) for (i, a), (j, b) in pairs if a and b
    }
    return {
        pair: score
        for pair, score in scores.items()
        if score >= Fraction(str(threshold))
    }


def reference_component_labels(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def generate_near_duplicates(seed, count):
    """Generate texts by randomly editing earlier ones, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text(n, rng.randint(2, 60), vocabulary=30).split() for n in range(6)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words) + 1)
            insertion = generate_text(rng.random(), rng.randrange(2), vocabulary=30)
            words[pos : pos + rng.randrange(2)] = insertion.split()
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.85, 1.0])
def test_tile_join_finds_all_pairs_for_any_required_prefix_overlap(threshold):
    sets = sorted(
        (
            shingles(text, 2)
            for text in generate_near_duplicates(threshold, 250)
            if text
        ),
        key=len,
    )
    doc_freqs = Counter(shingle for shingle_set in sets for shingle in shingle_set)
    ranks = {
        s: rank
        for rank, s in enumerate(sorted(doc_freqs, key=lambda s: (doc_freqs[s], s)))
    }
    bounds = JaccardThreshold(threshold)
    rng = random.Random(0)
    ranked_sets = [
        RankedSet(
            node,
            len(shingle_set),
            rng.randint(1, min(8, len(shingle_set) - bounds.spare(len(shingle_set)))),
            np.array(
                sorted(ranks[s] for s in shingle_set if doc_freqs[s] > 1), np.int64
            ),
        )
        for node, shingle_set in enumerate(sets)
    ]
    tile = TileJoin(
        [r for r in ranked_sets if r.size - len(r.shared) <= bounds.spare(r.size)],
        bounds,
    )

    expected = reference_similar_pairs(sets, threshold)
    spanning_edges = [edge[:2] for edge in tile.spanning_links()]
    assert sorted(tile.all_links()) == [
        (i, j, len(sets[i] & sets[j])) for i, j in sorted(expected)
    ]
    assert reference_component_labels(
        len(sets), spanning_edges
    ) == reference_component_labels(len(sets), expected)
    assert len(spanning_edges) < len(sets)


def test_prefix_extends_until_next_shingle_is_too_frequent():
    def build_ranked_set(doc_freqs):
        return rank_set(
            0, np.arange(len(doc_freqs)), np.array(doc_freqs), JaccardThreshold(0.8), 8
        )

    assert build_ranked_set([2] * 50).matches == 8
    assert build_ranked_set([9000] * 38 + [2] * 10 + [1] * 2).matches == 2
    assert build_ranked_set([2]).matches == 1
    assert build_ranked_set([1] * 11 + [2] * 39) is None


def test_job_matches_reference_sql(spark, training_dir):
    assert_matches_sql(near_duplicate_components, spark, training_dir)


def test_multi_block_neighbourhoods_match_brute_force(spark, no_broadcast):
    texts = [
        *generate_near_duplicates(1, 300),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two words",
    ]
    texts += [generate_text(7, 20_000), generate_text(7, 19_000)] + [texts[0]] * 150
    sets = [shingles(text, 3) for text in texts]
    expected_pairs = reference_similar_pairs(sets, 0.8)
    docs_df = create_text_df(spark, texts).withColumn("identity", F.lit("clash"))
    join = JaccardJoin(3, 0.8, block_shingles=500)

    components = reference_component_labels(len(texts), expected_pairs)
    assert_rows(
        join.components(docs_df), zip(range(len(texts)), map(len, sets), components)
    )

    result = join.links(docs_df)
    canonical_ids = [sets.index(s) if s else doc_id for doc_id, s in enumerate(sets)]
    assert_rows(result.members, enumerate(canonical_ids))
    assert_rows(
        result.pairs,
        [
            (*p, float(s))
            for p, s in expected_pairs.items()
            if set(p) <= set(canonical_ids)
        ],
    )


def test_deduplicate_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (5, text),
        (5, text),
        (9, text + " more"),
        (None, text),
        (5, other_text),
        (None, "alone"),
    ]
    rows += [(1, None), (1, None), (2, None)]
    docs_df = table(spark, "doc_id long, text string", rows).withColumn(
        "document", F.lit(1)
    )
    expected = [(5, text), (5, other_text), (None, "alone"), (1, None), (2, None)]
    assert_rows(JaccardJoin().deduplicate(docs_df), [(*row, 1) for row in expected])


@pytest.mark.parametrize("threshold", [0, 1.1])
def test_rejects_out_of_range_threshold(threshold):
    with pytest.raises(ValueError):
        JaccardJoin(threshold=threshold)


def test_shingle_scratch_tables_are_deleted_before_neighbourhood_join(
    spark, monkeypatch
):
    def get_scratch_columns():
        files = set(scratch_dir.rglob("*.parquet")) - existing_files
        return {name for file in files for name in pq.read_schema(file).names}

    def neighbourhoods_spy(*args):
        scratch_columns.update(get_scratch_columns())
        return Neighbourhoods(*args)

    scratch_dir = Path(urlparse(get_scratch_root(spark)).path)
    scratch_columns = set()
    existing_files = set(scratch_dir.rglob("*.parquet"))
    monkeypatch.setattr(jaccard, "Neighbourhoods", neighbourhoods_spy)
    texts = [
        generate_text(1, 200),
        generate_text(1, 195),
        generate_text(2, 200),
        generate_text(2, 200),
        generate_text(3, 200),
    ]
    result_df = (
        JaccardJoin().components(create_text_df(spark, texts)).drop("n_shingles")
    )
    assert_rows(result_df, enumerate([0, 0, 2, 2, 4]))
    assert "shared" in scratch_columns and "shingles" not in scratch_columns
