"""Tests for rank-order language profiles against a reference implementation and held-out data."""

import re
from collections import Counter

from pyspark.sql import functions as F

from meterline.llm.jobs import predict_languages
from meterline.llm.languages import fit_profiles, identify_languages
from tests.helpers import assert_rows, table
from tests.llm.samples import read_sample_rows, create_text_df

LABELLED_TEXTS = [
    ("en", "The cat and the dog were thinking of the weather."),
    ("de", "Die Katze und der Hund dachten über das schöne Wetter nach."),
    ("de", "Über den Wolken."),
    ("de", "Über den Wolken."),
    ("twin", "the CAT and the dog were thinking of the weather"),
    (None, "zzz zzz zzz"),
    ("silent", None),
    ("silent", "123"),
]


def build_ngram_profile(texts, size):
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", " ".join(texts).lower()):
        padded = f" {word} "
        counts.update(word)
        counts.update(
            padded[i : i + n] for n in (2, 3) for i in range(len(padded) - n + 1)
        )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def reference_language_prediction(text, profiles, max_ngrams, penalty):
    doc_profile = build_ngram_profile([text or ""], max_ngrams)
    if not doc_profile:
        return "und", 0.0

    def rank_distance(profile):
        rank_diffs = [
            abs(profile.index(g) - i) if g in profile else penalty
            for i, g in enumerate(doc_profile)
        ]
        return sum(min(diff, penalty) for diff in rank_diffs)

    min_distance, label = min(
        (rank_distance(profile), label) for label, profile in profiles.items()
    )
    return label, 1 - min_distance / (penalty * len(doc_profile))


def test_predictions_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " 12 ?",
        "the weather",
        "ÜBER DAS WETTER",
        "жук",
        "zzz",
        "a",
        "a",
    ]
    texts.append("the cat " * 9000 + "der Hund über " * 20_000)
    profiles = fit_profiles(
        table(spark, "lang string, text string", LABELLED_TEXTS), profile_size=60
    )
    docs_df = create_text_df(spark, texts).withColumns(
        {"score": F.lit("old"), "verdict": F.lit(7)}
    )

    result_df = identify_languages(docs_df, profiles, document_grams=25, penalty=50)

    reference_profiles = {
        label: build_ngram_profile(
            [text for lang, text in LABELLED_TEXTS if lang == label], 60
        )
        for label in ("de", "en", "twin")
    }
    expected = [
        (n, 7, *reference_language_prediction(text, reference_profiles, 25, 50))
        for n, text in enumerate(texts)
    ]
    assert_rows(result_df.drop("text"), expected)


def test_language_is_undetermined_without_training_data(spark):
    profiles = fit_profiles(table(spark, "lang string, text string", []))
    assert_rows(
        identify_languages(create_text_df(spark, ["abc"]), profiles),
        [(0, "abc", "und", 0.0)],
    )
    assert identify_languages(create_text_df(spark, []), profiles).collect() == []


def test_job_meets_accuracy_target_on_held_out_documents(spark, training_dir):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in read_sample_rows(training_dir, "documents")
    }
    rows = predict_languages(spark, training_dir).collect()
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in rows
        if row["held_out"]
    ]
    assert len(rows) == len(true_labels) and 0.2 < len(is_correct) / len(rows) < 0.3
    assert sum(is_correct) / len(is_correct) > 0.95
