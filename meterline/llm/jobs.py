"""Predefined jobs that run each operator with production settings on a table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.bit_slices import BitSlicedIndex
from meterline.llm.jaccard import JaccardJoin
from meterline.llm.languages import fit_profiles, identify_languages
from meterline.llm.license_templates import BASE_NAMES, TEMPLATES
from meterline.llm.licenses import find_licenses
from meterline.llm.mixing import Mixture, cyclic_weights
from meterline.llm.packing import pack_pieces
from meterline.llm.posting_lists import PostingListIndex
from meterline.llm.secret_scan import RANDOM_SECRET_KIND, RULES, find_secrets
from meterline.llm.sharding import assign_shards
from meterline.llm.tokens import tokenize_into_pieces
from meterline.llm.warc import read_archives, resolve_revisits, write_archives
from meterline.session import ensure_parallelism
from meterline.sources.scratch import new_scratch_path
from meterline.sources.tables import read_table

SEQUENCE_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 256
NEIGHBOURS = 5
# Vectors whose id is a multiple of this value are used as search queries.
QUERY_STRIDE = 50


def resolve_tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the packing tokenizer in `tokenizer_dir`, defaulting to TOKENIZER_DIR."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def _select_queries(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top five rows by quantised inner product for each query vector."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return BitSlicedIndex(embeddings, scale=256).search(
        _select_queries(embeddings), NEIGHBOURS
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each query's five nearest neighbours by cosine, using an index tuned for 96% recall."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return PostingListIndex(embeddings).search(_select_queries(embeddings), NEIGHBOURS)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document, with counts and a digest of the rule-based matches."""

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda secret: secret["kind"] == kind)).cast(
            "long"
        )

    rule_matches = F.filter(
        "secrets", lambda secret: secret["kind"] != RANDOM_SECRET_KIND
    )
    return find_secrets(_read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *[count_secrets(rule.kind).alias(f"n_{rule.kind}") for rule in RULES],
        F.sha2(format_spans(rule_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 256 shards by id."""
    return assign_shards(read_table(spark, data_dir, "documents"), SHARDS)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near duplicates (four-word shingles, Jaccard >= 0.85)."""
    return JaccardJoin(shingle_words=4, threshold=0.85).components(
        _read_documents(spark, data_dir)
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, with a checksum of each piece's token ids."""
    pieces = tokenize_into_pieces(
        _read_documents(spark, data_dir), resolve_tokenizer_file(), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its licenses and locate mentions of the three most common ones."""

    def format_labels(matches_column: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(f"{matches_column}.label")), ","
        )

    base_indices = [TEMPLATES.index(template) for template in BASE_NAMES]
    license_matches = find_licenses(_read_documents(spark, data_dir), TEMPLATES)
    return license_matches.withColumn(
        "base", F.filter("matches", lambda m: m["template"].isin(base_indices))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using profiles fitted with a 25% holdout."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = _read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    profiles = fit_profiles(documents.filter(~F.col("held_out")))
    return identify_languages(
        documents.select("doc_id", "held_out", "text"), profiles
    ).drop("text")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to take from each document, with source weights cycling through 5, 2, 1."""
    plan = Mixture(cyclic_weights(SOURCE_WEIGHTS)).plan(
        _read_documents(spark, data_dir)
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read the archives back."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(
        ensure_parallelism(read_table(spark, data_dir, "pages")), archive_dir
    )
    records = resolve_revisits(
        read_archives(spark, archive_dir, payloads=False).drop("headers")
    )
    corruption_error = F.raise_error(
        F.concat_ws(" ", "problem", F.lit("in"), "archive", "offset")
    )
    validated_type = F.when(F.col("problem").isNull(), F.col("record_type")).otherwise(
        corruption_error
    )
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        validated_type.alias("record_type"),
        "refers_to",
    )
