"""Tests for secret scanning against a Python regex reference. All credentials here are fake."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from meterline.llm.jobs import scan_secrets
from meterline.llm.randomness import ALPHABETS, benjamini_hochberg_cutoff, p_ordinary
from meterline.llm.secret_scan import find_secrets, redact_text
from tests.helpers import assert_rows, get_query_plan, table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    has_python_operator,
    read_sample_rows,
    create_text_df,
)

SECRET_TYPES = ("assign", "access", "hex")
KEY_NAME_PATTERN = "(?ai)(password|passwd|secret|token|api_?key)"
ASSIGNMENT_PATTERN = (
    KEY_NAME_PATTERN + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
FRAGMENTS = ["token", "SeCrEt", "api_key", "APIKEY", "to\N{KELVIN SIGN}en", "AKIA"]
FRAGMENTS += ["0123456789abcdef", "QWERTY12", *"=: \"'\né😀.", " = "]
NON_SECRET_TEXTS = [
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "getElementsByClassName2",
    "MAXIMUM_RETRY_COUNT_EXCEEDED",
    "usr/local/share/applications",
    "state-of-the-art-results-2024",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "4111111111111111222233334444",
    "00000000000000000000ff00",
    "aB1aB1aB1aB1aB1aB1aB1aB1",
    "-" * 80,
]


def reference_secrets(text, whole_matches=False):
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    secrets = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def collect_scan_results(spark, texts):
    docs_df = create_text_df(spark, texts).withColumn("secrets", F.lit("clash"))
    result_df = find_secrets(docs_df).withColumn(
        "clean", redact_text(F.col("text"), F.col("secrets"))
    )
    return result_df.orderBy("doc_id").collect()


@pytest.fixture(scope="module")
def jumbled(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=size)) for size in [60] * 500 + [60_000]]
    return collect_scan_results(
        spark,
        [*texts, *EDGE_CASE_TEXTS, "token=secret = abcdefghij", "a" * 32, "a" * 32],
    )


def test_rules_match_reference_regexes(jumbled):
    for row in jumbled:
        rule_matches = [
            tuple(secret) for secret in row["secrets"] if secret["kind"] != "random"
        ]
        assert rule_matches == reference_secrets(row["text"])
    assert {secret["kind"] for row in jumbled for secret in row["secrets"]} >= set(
        SECRET_TYPES
    )


def test_redaction_replaces_exactly_the_detected_spans(jumbled):
    for row in jumbled:
        characters = list(row["text"] or "")
        for _, start, end in row["secrets"]:
            characters[start:end] = "#" * (end - start)
        expected = re.sub("#+", "<redacted>", "".join(characters))
        assert row["clean"] == (None if row["text"] is None else expected)


def test_randomness_checks_flag_random_keys_and_ignore_non_secrets(spark):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ALPHABETS.values()
        for length in [24, 31, 44, 200] * 10
    ]
    rows = collect_scan_results(
        spark, [f"é {token} ." for token in [*NON_SECRET_TEXTS, *keys]]
    )
    is_flagged = [("random", 2, len(row["text"]) - 2) in row["secrets"] for row in rows]
    assert not any(is_flagged[: len(NON_SECRET_TEXTS)])
    assert sum(is_flagged) > 0.97 * len(keys)


def test_detects_keys_in_tokens_mixing_base64_and_base64url_symbols(spark):
    # The keys and URLs are fake test data.
    key = "".join(random.Random(0).choices(ALPHABETS["base62"], k=40))
    cases = [
        ("é example.com/api-v2/keys/", key, " ."),
        ("😀 backup_", f"{key[:14]}+{key[14:28]}/{key[28:]}==", ""),
        ("example.com/reset/", f"{key[:14]}-{key[14:28]}_{key[28:]}", "/confirm"),
    ]
    path = "usr/local/share/applications/state-of-the-art-results-2024"
    *rows, path_row = collect_scan_results(spark, [*map("".join, cases), path])
    for row, (prefix, secret, _) in zip(rows, cases, strict=True):
        assert ("random", len(prefix), len(prefix + secret)) in row["secrets"]
        assert key[:14] not in row["clean"] and key[28:] not in row["clean"]
    assert (path_row["secrets"], path_row["clean"]) == ([], path)


def test_longer_random_tokens_have_lower_p_values(spark):
    key = "".join(random.Random(0).choices(ALPHABETS["base64"], k=80))
    tokens_df = table(
        spark, "token string", [(key[:20],), (key[:40],), (key,), ("not spelt!",)]
    )
    p_short, p_medium, p_long, p_invalid = tokens_df.select(
        p_ordinary(F.col("token"))
    ).collect()
    assert p_long < p_medium < p_short < p_invalid == (1,)


def test_computes_benjamini_hochberg_cutoff(spark):
    p_value_rows = [([0.04],), ([0.9, 0.04],), ([0.9, 0.03, 0.02],), ([],)]
    cutoffs_df = table(spark, "p array<double>", p_value_rows).select(
        benjamini_hochberg_cutoff(F.col("p"), 0.05)
    )
    assert [row[0] for row in cutoffs_df.collect()] == [0.04, None, 0.03, None]


def test_job_assignment_spans_start_at_key_name(spark, tmp_path):
    # The credentials are fake test data.
    texts = ["😀 Token = '" + "a" * 32 + "'", "password=1234567 secret:12345678", None]
    create_text_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = scan_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, spans in zip(
        rows, ["assign:2:43,hex:11:43", "assign:17:32", ""], strict=True
    ):
        assert row["spans"] == spans
        assert row["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()


def test_whole_match_spans_agree_with_reference_regexes(spark, jumbled):
    docs_df = create_text_df(spark, [row["text"] for row in jumbled])
    for row in find_secrets(docs_df, whole_matches=True).collect():
        rule_matches = [
            tuple(secret) for secret in row["secrets"] if secret["kind"] != "random"
        ]
        assert rule_matches == reference_secrets(row["text"], whole_matches=True)


def test_job_counts_and_hashes_rule_matches_without_python_operators(
    spark, training_dir
):
    expected = []
    for row in read_sample_rows(training_dir, "documents"):
        secrets = reference_secrets(row["text"], whole_matches=True)
        counts = [sum(secret[0] == kind for secret in secrets) for kind in SECRET_TYPES]
        spans = ",".join("{}:{}:{}".format(*secret) for secret in secrets)
        expected.append(
            (row["doc_id"], *counts, hashlib.sha256(spans.encode()).hexdigest())
        )
    result_df = scan_secrets(spark, training_dir)
    assert not has_python_operator(get_query_plan(result_df))
    assert_rows(result_df.drop("spans"), expected)
    assert collect_scan_results(spark, []) == []
