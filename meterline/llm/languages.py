"""Language identification using rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of one to three characters in descending frequency. Each
text is assigned the language whose profile has the smallest out-of-place distance to its own
(Cavnar and Trenkle, "N-gram-based text categorization", 1994).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.columns import column
from meterline.llm.batches import byte_slices, concat_index_ranges, run_starts

UNDETERMINED = "und"

# Each n-gram is packed into one integer, using 21 bits per code point.
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_CHARACTERS_PER_CHUNK = 65_536
_UNSEEN = -1


def fit_profiles(
    labelled_df: DataFrame,
    *,
    profile_size: int = 1000,
    text_column: str = "text",
    label_column: str = "lang",
) -> DataFrame:
    """Build a profile per label from its full texts, as `lang`, `gram` and zero-based `rank`.

    Rows with a null label or no letters are ignored; duplicate rows are all counted. Frequency ties
    are broken by n-gram length (shortest first), then by code point. Counts are pre-aggregated in
    each task and shuffled by language and n-gram, so a dominant language does not become a hot key.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _NgramCounter()
        for batch in batches:
            for label in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], label))
                chunks = (
                    b" ".join(texts[part].to_pylist()) for part in byte_slices(texts)
                )
                ngrams, counts = _merge_counts(
                    [counter.count(chunk) for chunk in chunks]
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(label, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )

    texts_df = labelled_df.select(
        column(label_column).cast("string").alias("lang"),
        column(text_column).cast("binary").alias("text"),
    )
    counts_df = texts_df.dropna().mapInArrow(
        count_ngrams, "lang string, gram long, count long"
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    )
    return (
        counts_df.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("place", row_number)
        .filter(F.col("place") <= profile_size)
        .select("lang", "gram", (F.col("place") - 1).alias("rank"))
    )


def identify_languages(
    documents_df: DataFrame,
    profiles_df: DataFrame,
    *,
    document_grams: int = 300,
    penalty: int = 1000,
    text_column: str = "text",
) -> DataFrame:
    """Add `lang_pred` and `score` to each document, replacing any existing columns of those names.

    The distance to a language is the sum of rank differences over the `document_grams` most
    frequent n-grams of the full text. Each difference is capped at `penalty`, which is also the
    cost of an n-gram missing from the language's profile. The score is 1 for identical profiles and
    0 at the maximum distance. Ties go to the first label in code point order.

    Texts that are null or contain no letters get `und` and 0, as do all texts if there are no
    profiles. Only the text column is used, and there is no shuffle: the profiles, whose size is
    independent of the corpus, are shipped in the UDF closure.
    """
    model = _LanguageProfiles(profiles_df.toArrow(), document_grams, penalty)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _NgramCounter()
        result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
        for texts in batches:
            ngram_counts = (counter.count(text.as_py() or b"") for text in texts)
            yield pa.array(
                [model.nearest(*counts) for counts in ngram_counts], result_type
            )

    # Mark the UDF nondeterministic so a downstream filter cannot make Spark evaluate it twice.
    prediction = predict_language.asNondeterministic()(
        column(text_column).cast("binary")
    )
    columns = [column(name) for name in documents_df.drop("lang_pred", "score").columns]
    pred_df = documents_df.select(
        F.struct(*columns).alias("document"), prediction.alias("verdict")
    )
    return pred_df.select("document.*", "verdict.*")


class _NgramCounter:
    """Counts character n-grams within the lowercased, space-padded words of a text."""

    def __init__(self) -> None:
        self._folded = np.full(0x110000, _UNSEEN, np.int32)

    def count(self, utf8: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams in ascending order, and their counts."""
        text = f" {utf8.decode(errors='replace')}  "
        if not any(map(str.isalpha, text)):
            return _merge_counts([])
        total = None
        for start in range(0, len(text) - 2, _CHARACTERS_PER_CHUNK):
            chunk_counts = self._count_starts(
                text[start : start + _CHARACTERS_PER_CHUNK + 2]
            )
            total = (
                chunk_counts if total is None else _merge_counts([total, chunk_counts])
            )
        return total

    def _count_starts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Count the n-grams that start before the last two characters."""
        code_points = self._fold(text)
        in_word = code_points != _SPACE
        unigrams = code_points[:-2]
        bigrams = unigrams << _CODE_POINT_BITS | code_points[1:-1]
        trigrams = bigrams << _CODE_POINT_BITS | code_points[2:]
        first, second = in_word[:-2], in_word[1:-1]
        ngrams = np.concatenate(
            [unigrams[first], bigrams[first | second], trigrams[second]]
        )
        ngrams.sort()
        starts = run_starts(ngrams)
        return ngrams[starts], np.diff(starts, append=len(ngrams))

    def _fold(self, text: str) -> np.ndarray:
        """Return lowercased code points, replacing all but letters and marks with spaces."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        folded = self._folded[code_points]
        if folded.min() == _UNSEEN:
            for code_point in np.unique(code_points[folded == _UNSEEN]).tolist():
                in_word = unicodedata.category(chr(code_point))[0] in "LM"
                self._folded[code_point] = (
                    ord(chr(code_point).lower()[0]) if in_word else _SPACE
                )
            folded = self._folded[code_points]
        return folded.astype(np.int64)


def _merge_counts(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge results of `_NgramCounter.count`, summing the counts per n-gram."""
    ngrams, counts = np.concatenate([np.empty((2, 0), np.int64), *partials], axis=1)
    distinct, inverse = np.unique(ngrams, return_inverse=True)
    return distinct, np.bincount(inverse, counts).astype(np.int64)


class _LanguageProfiles:
    """All language profiles, sorted by n-gram for binary search."""

    def __init__(self, profiles: pa.Table, document_grams: int, penalty: int) -> None:
        profiles = profiles.sort_by("gram")
        labels = pc.unique(profiles["lang"]).sort()
        self._labels = labels.to_pylist()
        self._languages = pc.index_in(profiles["lang"], labels).to_numpy()
        self._grams = profiles["gram"].to_numpy()
        self._ranks = profiles["rank"].to_numpy()
        self._document_grams = document_grams
        self._penalty = penalty

    def nearest(self, ngrams: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        if not len(ngrams) or not self._labels:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self._document_grams]]
        starts = np.searchsorted(self._grams, profile)
        num_matches = np.searchsorted(self._grams, profile, side="right") - starts
        indices = concat_index_ranges(starts, num_matches)
        rank_diffs = np.abs(
            self._ranks[indices] - np.repeat(np.arange(len(profile)), num_matches)
        )
        # Score each n-gram as penalty minus distance, so languages that lack it can be skipped.
        ngram_scores = np.maximum(self._penalty - rank_diffs, 0)
        language_scores = np.bincount(
            self._languages[indices], ngram_scores, len(self._labels)
        )
        best = int(language_scores.argmax())
        return self._labels[best], float(language_scores[best]) / (
            self._penalty * len(profile)
        )
