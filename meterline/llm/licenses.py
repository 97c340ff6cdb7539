"""Detect license names and notices by diagonal voting, using only built-in Spark functions.

The word n-grams of each text are joined to the template n-grams. Each hit votes for its diagonal:
the word offset in the text at which the template would have to start. An exact copy puts its votes
on one diagonal, while an inserted or deleted word shifts later votes to an adjacent one. The
diagonals around each peak are therefore merged, and the span they cover is verified by edit
distance.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.functions.columns import column, record
from meterline.llm.expressions import ascii_lower, null_to_empty
from meterline.llm.license_templates import TEMPLATES, LicenseTemplate
from meterline.sources.scratch import ScratchScope, materialize
from meterline.sources.tables import constant_rows, constant_table

# After lowercasing, a word is a run of anything but ASCII controls, spaces and punctuation.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# For word-level edit distance, each distinct template word maps to one character above this base.
_FIRST_SYMBOL = 0x1000
_UNKNOWN_WORD_SYMBOL = "?"


def find_licenses(
    documents_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    ngram_size: int = 3,
    max_drift: int = 8,
    min_similarity: float = 0.7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan the full text of each row and return its `doc_id`, `n_words` and sorted `matches`.

    A match contains the zero-based `first_word`, the exclusive `end_word`, the `template` index and
    `label`, and a `similarity`: 1 minus the normalized word-level edit distance. ASCII case and
    punctuation are ignored. A notice must reach `min_similarity`, and its alignment may shift by up
    to `max_drift` words. Among names, or among notices, that start at the same position only the
    best is reported, so "CC BY-NC" does not also match as "CC BY".

    A null text has no words and no matches. Rows are scanned independently, even with null or
    duplicate ids, and other columns are ignored. Texts are read once, and only hits are shuffled.
    """
    spark = documents_df.sparkSession
    encoded = _encode_templates(spark, templates)
    sizes = sorted({min(ngram_size, _count_words(template)) for template in templates})
    with ScratchScope(spark) as scope:
        texts = documents_df.select(
            # Once materialized, these ids are stable across task retries.
            F.monotonically_increasing_id().alias("row"),
            column(id_column).alias("doc_id"),
            _words(column(text_column)).alias("words"),
        )
        hits = materialize(
            _match_ngrams(texts, _build_template_ngrams(encoded, ngram_size), sizes)
        )
        bands = _find_diagonal_bands(
            hits.filter(F.col("template").isNotNull()), max_drift
        )
        spans = _verified(
            bands.join(F.broadcast(encoded.drop("exact")), "template"), min_similarity
        )
        match = F.struct("first_word", "end_word", "template", "label", "similarity")
        best_spans = _select_best_spans(spans, max_drift)
        row_matches = best_spans.groupBy("row").agg(
            F.collect_list(match).alias("found")
        )
        rows = (
            hits.filter(F.col("position") == 0)
            .select("row", "doc_id", "n_words")
            .distinct()
        )
        matches = F.coalesce(F.sort_array("found"), F.array()).alias("matches")
        return scope.keep(
            rows.join(row_matches, "row", "left").select("doc_id", "n_words", matches)
        )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(
        ascii_lower(null_to_empty(text)), F.lit(_WORD_PATTERN), 0
    )


def _count_words(template: LicenseTemplate) -> int:
    count = len(re.findall(_WORD_PATTERN, template.wording.lower()))
    if not count:
        raise ValueError(f"a template for {template.label} has no words")
    return count


def _encode_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Tokenize each template into `words` and encode it as `spelling`, one symbol per word."""
    schema = StructType.fromDDL(
        "template int, label string, wording string, exact boolean"
    )
    rows = constant_rows(
        [(index, *template) for index, template in enumerate(templates)], schema
    )

    def encode_word(word: Column) -> Column:
        return F.decode(
            F.unhex(F.hex(F.array_position("words", word) + _FIRST_SYMBOL)), "UTF-16BE"
        )

    return (
        constant_table(spark, rows)
        .withColumn("words", _words(F.col("wording")))
        .withColumn("spelling", F.array_join(F.transform("words", encode_word), ""))
    )


def _build_template_ngrams(templates_df: DataFrame, ngram_size: int) -> DataFrame:
    """Explode templates into n-grams. One with under `ngram_size` words yields a shorter n-gram."""
    size = F.least(F.lit(ngram_size), F.size("words"))
    offset = F.col("place")
    ngram = F.slice("words", offset + 1, size)
    offsets = F.sequence(F.lit(0), F.size("words") - size)
    return templates_df.withColumn("place", F.explode(offsets)).select(
        "template",
        "exact",
        "place",
        ngram.alias("gram"),
        F.xxhash64(ngram).alias("gram_hash"),
        F.substring("spelling", offset + 1, size).alias("symbols"),
    )


def _match_ngrams(
    texts_df: DataFrame, ngrams: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Return the text n-grams that match a template, always keeping the first of each text."""
    words = F.col("words")
    shifted = [
        F.slice(words, i + 1, F.size(words)).alias(f"word{i}") for i in range(sizes[-1])
    ]
    windows_df = texts_df.select(
        "row",
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        F.posexplode_outer(F.arrays_zip(*shifted)).alias("position", "window"),
    )
    window = [F.col(f"window.word{i}") for i in range(sizes[-1])]
    # Spark produces the same hash for multiple columns as for an array of their values.
    hashes = [
        record(width=F.lit(size), hash=F.xxhash64(*window[:size])) for size in sizes
    ]
    is_match = F.slice(F.array(*window), 1, F.col("width")) == F.col("gram")
    # The templates are caller-supplied constants, so the broadcast size is bounded.
    joined_df = windows_df.select("*", F.inline(F.array(*hashes))).join(
        F.broadcast(ngrams),
        (F.col("hash") == F.col("gram_hash")) & F.when(is_match, True),
        "left",
    )
    position = F.zeroifnull("position")
    return joined_df.filter(F.col("template").isNotNull() | (position == 0)).select(
        "row",
        "doc_id",
        "n_words",
        position.alias("position"),
        "template",
        "exact",
        "symbols",
        (position - F.col("place")).alias("diagonal"),
    )


def _drift_window(order_column: str, max_drift: int, *partition_columns: str) -> Window:
    """Build a range window of +/- `max_drift` on `order_column` (zero for exact templates)."""
    return (
        Window.partitionBy(
            *partition_columns, F.when(F.col("exact"), F.col(order_column))
        )
        .orderBy(order_column)
        .rangeBetween(-max_drift, max_drift)
    )


def _find_diagonal_bands(hits_df: DataFrame, max_drift: int) -> DataFrame:
    """Find diagonals where the vote count peaks and merge in their neighbours' `votes`, sorted."""
    diagonals_df = hits_df.groupBy("row", "template", "exact", "diagonal").agg(
        F.collect_list(F.struct("position", "symbols")).alias("votes")
    )
    band_window = _drift_window("diagonal", max_drift, "row", "template")
    rank_key = record(votes=F.size("votes"), earliness=-F.col("diagonal"))
    merged_df = diagonals_df.select(
        "row",
        "template",
        "exact",
        (F.max(rank_key).over(band_window) == rank_key).alias("is_peak"),
        F.collect_list("votes").over(band_window).alias("votes"),
    )
    return merged_df.filter("is_peak").withColumn(
        "votes", F.sort_array(F.flatten("votes"))
    )


def _verified(bands_df: DataFrame, min_similarity: float) -> DataFrame:
    """Keep the bands whose span is similar enough to their template by word-level edit distance.

    The span is rebuilt from the votes. Words not covered by any hit count as mismatches.
    """
    votes = F.col("votes")

    def encode_segment(vote: Column, index: Column) -> Column:
        step = F.get(votes, index + 1)["position"] - vote["position"]
        return F.coalesce(
            F.rpad(vote["symbols"], step, _UNKNOWN_WORD_SYMBOL), vote["symbols"]
        )

    span_length = F.length("span")
    template_length = F.length("spelling")
    first_word = votes[0]["position"].cast("long")
    return (
        bands_df.withColumn(
            "span", F.array_join(F.transform(votes, encode_segment), "")
        )
        .withColumn("edits", F.levenshtein("span", "spelling"))
        .withColumns(
            {
                "first_word": first_word,
                "end_word": first_word + span_length,
                "similarity": 1
                - F.col("edits") / F.greatest(span_length, template_length),
                "evidence": template_length - 2 * F.col("edits"),
            }
        )
        .filter(
            F.col("similarity") >= F.when(F.col("exact"), 1.0).otherwise(min_similarity)
        )
    )


def _select_best_spans(spans_df: DataFrame, max_drift: int) -> DataFrame:
    best_score = F.max("evidence").over(_drift_window("first_word", max_drift, "row"))
    return spans_df.withColumn("best", best_score).filter(
        F.col("evidence") == F.col("best")
    )
