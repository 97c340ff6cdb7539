"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)` that processes the previous stage's full output.
All stages but the last preserve their input columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.jaccard import JaccardJoin
from meterline.llm.jobs import SEQUENCE_TOKENS, SOURCE_WEIGHTS, resolve_tokenizer_file
from meterline.llm.languages import fit_profiles, identify_languages
from meterline.llm.mixing import Mixture, cyclic_weights
from meterline.llm.packing import pack_pieces
from meterline.llm.secret_scan import find_secrets, redact_text
from meterline.llm.tokens import tokenize_into_pieces
from meterline.session import ensure_parallelism
from meterline.sources.scratch import materialize
from meterline.sources.tables import read_table

# A document whose top language score is below this threshold matches no corpus language.
MIN_LANGUAGE_SCORE = 0.3


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Nest each row in a `document` struct alongside `text` to avoid column name collisions."""
    return ensure_parallelism(docs).select(F.struct("*").alias("document"), "text")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the labelled languages.

    Missing labels are filled with the predicted language. If no labelled document contains a
    letter, no profiles can be fitted, so every document that contains a letter is kept.
    """
    profiles = materialize(fit_profiles(ensure_parallelism(docs)))
    if profiles.isEmpty():
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(_wrap_documents(docs), profiles)
    labelled_doc = F.col("document").withField(
        "lang", F.coalesce("document.lang", "lang_pred")
    )
    matched_docs = predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return matched_docs.select(labelled_doc.alias("document")).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return JaccardJoin(shingle_words=5, threshold=0.8).deduplicate(
        ensure_parallelism(docs)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update `n_chars`, leaving other rows unchanged."""
    scanned = find_secrets(_wrap_documents(docs))
    redacted = scanned.withColumn("text", redact_text(F.col("text"), F.col("secrets")))
    length = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("document.n_chars")
    )
    document = (
        F.col("document").withField("text", F.col("text")).withField("n_chars", length)
    )
    return redacted.select(document.alias("document")).select("document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match source weights cycling through 5, 2, 1."""
    return Mixture(cyclic_weights(SOURCE_WEIGHTS)).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    chunks = tokenize_into_pieces(
        ensure_parallelism(docs), resolve_tokenizer_file(), SEQUENCE_TOKENS
    )
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
