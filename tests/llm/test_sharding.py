"""Tests for lookup table balance and stability, and shuffle-free shard assignment."""

from collections import Counter

import pytest

from meterline.llm.jobs import shard_documents
from meterline.llm.sharding import assign_shards, lookup_table, write_shards
from tests.helpers import get_query_plan, collect_sorted_rows, table
from tests.llm.samples import EDGE_CASE_TEXTS, read_sample_rows, create_text_df


def test_shard_slot_counts_differ_by_at_most_one():
    slot_counts = Counter(lookup_table(100, 10_007))
    assert set(slot_counts) == set(range(100)) and set(slot_counts.values()) == {
        100,
        101,
    }


def test_slot_counts_are_proportional_to_weights():
    assert Counter(lookup_table({4: 1, 9: 3}, 401)) == {4: 100, 9: 301}


def test_removing_shard_reassigns_few_other_slots():
    before = lookup_table(20)
    after = lookup_table([shard for shard in range(20) if shard != 7])
    num_reassigned = sum(
        old not in (new, 7) for old, new in zip(before, after, strict=True)
    )
    assert 7 not in after and num_reassigned < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "slots"), [(0, 7), (3, 9), (8, 7), ({1: 0}, 7), (1, 2**31 - 1)]
)
def test_lookup_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        lookup_table(shards, slots)


def test_assignment_matches_lookup_table_despite_column_name_conflicts(spark):
    rows = [(key, "own slot", "old shard") for key in [*range(50), 3, 3, None, None]]
    df = table(spark, "doc_id long, slot string, shard string", rows)
    sharded_df = assign_shards(df, 5, slots=101)
    slots_df = sharded_df.selectExpr("*", "pmod(xxhash64(string(doc_id)), 101)")
    shard_by_slot = lookup_table(5, 101)
    assert sharded_df.columns == [
        "doc_id",
        "slot",
        "shard",
    ] and sharded_df.count() == len(rows)
    assert all(
        value == "own slot" and shard == shard_by_slot[slot]
        for _, value, shard, slot in collect_sorted_rows(slots_df)
    )
    assert assign_shards(df.limit(0), 5, slots=101).count() == 0


def test_shards_round_trip_through_parquet(spark, tmp_path):
    df = create_text_df(spark, [*EDGE_CASE_TEXTS, "long " * 100_000])
    write_shards(df, str(tmp_path / "shards"), 3, slots=101)
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        assign_shards(df, 3, slots=101)
    )


def test_job_assigns_every_document_without_shuffle(spark, sample_dir):
    sharded_df = shard_documents(spark, sample_dir)
    assert "Exchange hashpartitioning" not in get_query_plan(sharded_df)
    documents = read_sample_rows(sample_dir, "documents")
    assert sharded_df.filter("shard BETWEEN 0 AND 255").count() == len(documents)
