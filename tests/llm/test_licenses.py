"""Tests for exact matching of license names and fuzzy matching of license notices."""

import random
import re

from pyspark.sql import functions as F

from meterline.llm.jobs import scan_licenses
from meterline.llm.license_templates import BASE_NAMES, NOTICES, LicenseTemplate
from meterline.llm.licenses import find_licenses
from tests.helpers import assert_rows, table
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, create_text_df

FRAGMENTS = ["MIT ", "mit", "License", " license ", "apache-", "general\n", "Public_"]
FRAGMENTS += ["MİT ", "é", ", "]
LICENSE_TEXTS = {notice.label: notice.wording for notice in NOTICES}


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def plain_row(doc_id, text):
    words = tokenize_words(text)
    matches = [
        (start, template.label)
        for template in BASE_NAMES
        for start in range(len(words))
        if words[start : start + len(template.wording.split())]
        == template.wording.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return (
        doc_id,
        len(words),
        len(matches),
        first,
        last,
        labels,
        labels,
        float(bool(matches)),
    )


def collect_license_matches(spark, texts):
    rows = find_licenses(create_text_df(spark, texts)).orderBy("doc_id").collect()
    return [
        [
            (label, start, end, round(similarity, 3))
            for start, end, _, label, similarity in matches
        ]
        for *_, matches in rows
    ]


def test_job_finds_all_license_name_occurrences(spark, tmp_path):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=size)) for size in [80] * 300 + [50_000]]
    texts += [*EDGE_CASE_TEXTS, "mit license mit license", "mit", "general public"]
    docs_df = create_text_df(spark, texts).withColumns(
        {"row": F.lit(0), "words": F.lit("clash")}
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(
        scan_licenses(spark, str(tmp_path)), map(plain_row, range(len(texts)), texts)
    )


def test_matches_edited_notices_across_alignment_diagonals(spark):
    words = tokenize_words(LICENSE_TEXTS["mit"])
    num_words = len(words)
    edited = [
        *words[:10],
        "quite",
        "freely",
        *words[10:20],
        *words[21:30],
        "other",
        *words[31:],
    ]
    texts = [
        f"{generate_text(0, 7)} {LICENSE_TEXTS['mit'].upper()} {LICENSE_TEXTS['mit']}",
        " ".join(edited),
        " ".join(words[: num_words // 2]),
        " ".join(words[num_words // 2 :] + words[: num_words // 2]),
        LICENSE_TEXTS["lgpl"],
        "Creative Commons Attribution-NonCommercial",
    ]
    assert collect_license_matches(spark, texts) == [
        [
            ("mit", 7, 7 + num_words, 1.0),
            ("mit", 7 + num_words, 7 + 2 * num_words, 1.0),
        ],
        [("mit", 0, num_words + 1, round(1 - 4 / (num_words + 1), 3))],
        [],
        [],
        [("lgpl", 0, 28, 1.0), ("lgpl", 17, 21, 1.0), ("gpl", 18, 21, 1.0)],
        [("cc-by-nc", 0, 4, 1.0)],
    ]


def test_scans_rows_independently_with_custom_templates(spark):
    rows = [
        (1, "a copyleft text"),
        (1, "a copyleft text"),
        (1, "plain"),
        (None, "COPYLEFT"),
    ]
    docs_df = table(spark, "doc_id long, text string", rows)
    templates = [LicenseTemplate("own", "copyleft", exact=True)]
    result_df = find_licenses(docs_df, templates).select(
        "doc_id", "n_words", "matches.first_word"
    )
    assert_rows(result_df, [(1, 3, [1]), (1, 3, [1]), (1, 1, []), (None, 1, [0])])
    assert find_licenses(docs_df.limit(0), templates).count() == 0
