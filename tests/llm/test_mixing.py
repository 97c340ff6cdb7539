"""Tests for Sainte-Lague apportionment and per-shard source mixing targets."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from meterline.llm.apportionment import sainte_lague
from meterline.llm.jobs import mix_sources
from meterline.llm.mixing import Mixture, named_weights, cyclic_weights
from tests.helpers import assert_rows, get_query_plan, collect_sorted_rows, table
from tests.llm.samples import generate_text, has_python_operator

SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while weights:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = min(weights.pop(source) * scale, 3 * sizes[source])
    return targets


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(0)
    counts = {"Z": 3, "a": 400, "b": 25, "é": 40, "😀": 9, "￿": 60, None: 12}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, generate_text(n, rng.randrange(400)), source)
        for n, source in enumerate(sources)
    ]
    rows += [rows[5], rows[5], (None, "no id", "a")]
    rows += [(-1, None, "void"), (-2, generate_text(0, 30_000), "a")]
    return table(spark, SCHEMA, rows).withColumns(
        {"size": F.lit("clash"), "party": F.lit(0)}
    )


def test_sainte_lague_matches_sequential_allocation(spark):
    rng = random.Random(0)
    votes = [rng.choice([1, 3, 9, rng.randrange(5000)]) for _ in range(25)] + [0]
    house_sizes = [0, 1, 7, 100, 9000]
    seats = [0] * len(votes)
    expected = []
    for house_id, house_size in enumerate(house_sizes):
        while sum(seats) < house_size:
            seats[
                max(
                    range(len(votes)), key=lambda p: (votes[p] / (2 * seats[p] + 1), -p)
                )
            ] += 1
        expected += [
            (party, house_id, count)
            for party, count in enumerate(seats)
            if votes[party]
        ]
    votes_df = table(spark, "party int, votes double", enumerate(votes))
    assert_rows(sainte_lague(votes_df, house_sizes), expected)


def test_plan_meets_capped_targets_in_every_shard(documents):
    mixture = Mixture(cyclic_weights((5, 2, 1)), shards=4)
    plan_df = mixture.plan(documents)
    rows = plan_df.collect()
    sizes = Counter()
    sampled_words = Counter()
    shard_counts_by_source = defaultdict(Counter)
    for row in rows:
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
        assert (
            row["taken"]
            == sum(excerpt["words"] for excerpt in row["excerpts"])
            <= 3 * row["size"]
        )
        for shard, _, first_word, num_words in row["excerpts"]:
            assert 0 <= first_word < first_word + num_words <= row["size"]
            shard_counts_by_source[row["source"]][shard] += num_words

    targets = reference_targets(sizes)
    assert len(rows) == documents.count() and targets["Z"] == 3 * sizes["Z"]
    assert all(row["source_size"] == sizes[row["source"]] for row in rows)
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(targets)
    assert sampled_words == pytest.approx(targets, rel=0.003)
    for source, shard_counts in shard_counts_by_source.items():
        assert shard_counts == pytest.approx(
            dict.fromkeys(range(4), targets[source] / 4), rel=0.02
        )
    assert collect_sorted_rows(
        mixture.plan(documents.repartition(5))
    ) == collect_sorted_rows(plan_df)


def test_apply_upsamples_whole_documents_and_varies_by_seed(spark, either_join):
    rows = [(n, "one two", "big" if n < 90 else "small") for n in range(100)] + [
        (100, "x y", None)
    ]
    docs_df = table(spark, SCHEMA, rows).withColumn("times", F.lit("clash"))
    weights = named_weights({"big": 1, "small": 1})
    mixtures = [Mixture(weights, share=0.5, max_epochs=2, seed=seed) for seed in (0, 1)]
    row_counts = [
        Counter(collect_sorted_rows(mixture.apply(docs_df))) for mixture in mixtures
    ]
    assert (
        set(row_counts[0]) <= set(collect_sorted_rows(docs_df))
        and row_counts[0] != row_counts[1]
    )
    repeat_counts = Counter((row[2], count) for row, count in row_counts[0].items())
    assert repeat_counts == {("small", 2): 10, ("big", 1): 31}


def test_plan_samples_nothing_from_blank_corpus(spark):
    plan_df = Mixture(cyclic_weights([1])).plan(table(spark, SCHEMA, [(1, " ", "a")]))
    assert_rows(plan_df, [(1, "a", 0, 0, 0.0, 0, [])])


def test_job_preserves_total_word_count_without_python_operators(spark, sample_dir):
    mix_df = mix_sources(spark, sample_dir)
    sampled_words, total_words = mix_df.agg(F.sum("taken"), F.sum("size")).first()
    assert sampled_words == pytest.approx(
        total_words, rel=0.001
    ) and not has_python_operator(get_query_plan(mix_df))
