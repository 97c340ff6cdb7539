"""Tests for each pipeline stage on edge-case documents. The credential used here is fake."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterline.sources.scratch import materialize
from tests.helpers import table
from tests.llm.samples import DOCUMENT_SCHEMA, read_sample_rows

SECRET = "hunter2hunter2"


@pytest.fixture(scope="module")
def outputs(spark, sample_dir):
    """Run the pipeline on the sample plus edge cases; return the input and each stage's output."""
    rows = read_sample_rows(sample_dir, "documents")
    longest_text = max((row["text"] for row in rows if row["lang"] == "en"), key=len)
    words = longest_text.split()
    text = " ".join(reversed(words))
    edge_case_rows = [
        (1000, text, None, "new", len(text)),
        (1000, text, None, "new", len(text)),
        (1001, text.upper(), "en", "new", None),
        (1002, text + " and the end", "en", None, None),
        (1003, f"{' '.join(words[::2])} password = '{SECRET}'", "en", None, 0),
        (1004, None, "en", "new", None),
        (1005, "", None, None, 0),
        (1006, "404 !!!", "en", "new", 7),
        (1007, "Совсем другой язык и другие буквы", None, "new", 33),
        (None, " ".join(words[::3] * 40), "en", "new", None),
    ]
    conflicting_columns = {
        name: F.lit("own") for name in ("score", "secrets", "document", "length")
    }
    docs_df = table(spark, DOCUMENT_SCHEMA, rows + edge_case_rows).withColumns(
        conflicting_columns
    )
    rows_by_stage = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_stages_before_packing_preserve_input_columns(outputs):
    for name in ("language_id", "near_duplicates", "secrets", "mixing"):
        assert outputs[name][0].__fields__ == outputs["input"][0].__fields__
        assert all(row[-4:] == ("own",) * 4 for row in outputs[name])


def test_language_filter_drops_only_unidentified_documents(outputs):
    assert set(ids(outputs["input"]) - ids(outputs["language_id"])) == {
        1004,
        1005,
        1006,
        1007,
    }
    assert {row["lang"] for row in outputs["language_id"] if row["doc_id"] == 1000} == {
        "en"
    }


def test_removes_near_duplicates(outputs):
    id_counts = ids(outputs["near_duplicates"])
    assert [id_counts[doc_id] for doc_id in (1000, 1001, 1002, 1003, None)] == [
        1,
        0,
        0,
        1,
        1,
    ]
    assert len({row["text"] for row in outputs["near_duplicates"]}) == id_counts.total()


def test_redacts_secrets_and_leaves_clean_documents_unchanged(outputs):
    changed_rows = set(outputs["secrets"]) - set(outputs["near_duplicates"])
    assert ids(outputs["secrets"]) == ids(outputs["near_duplicates"]) and 1003 in ids(
        changed_rows
    )
    assert all(
        "<redacted>" in row["text"] and SECRET not in row["text"]
        for row in changed_rows
    )
    assert all(row["n_chars"] == len(row["text"]) for row in changed_rows)


def test_mixing_resamples_documents_and_every_copy_is_packed(outputs):
    id_counts = ids(outputs["mixing"])
    assert (
        set(outputs["mixing"]) < set(outputs["secrets"])
        and max(id_counts.values()) == 3
    )
    assert ids(row for row in outputs["packing"] if row["piece"] == 0) == id_counts


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    table(spark, DOCUMENT_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
