"""An exact Jaccard self-join on word shingles, and near-duplicate removal built on it.

1. Prune documents that have too many unique shingles to be linked. A sample of the shingles, taken
   by value, is enough to rule out most documents.
2. Deduplicate identical sets, so any number of exact duplicates adds no further cost. Only the
   remaining candidate sets are shingled in full.
3. Count shingle frequencies (`holders`) and sort the shingles rarest first. The number of prefix
   matches required for each set is chosen by estimated cost (`prefixes`).
4. Group sets that share a prefix shingle into tiles (`neighbourhoods`), and verify candidate pairs
   with enough matches against the full sets.

No step applies a cap or drops a link. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import column, record
from meterline.llm.holders import build_ranked_sets, count_unshared_shingles
from meterline.llm.neighbourhoods import Neighbourhoods
from meterline.llm.prefixes import JaccardThreshold
from meterline.llm.shingles import shingle_sets
from meterline.llm.summaries import join_group_summary
from meterline.operators.graphs import connected_components
from meterline.operators.joins import is_small
from meterline.session import session_settings
from meterline.sources.scratch import ScratchScope, materialize

# Screening sample rate, as a multiple of the fraction of shingles that a matching set may lack.
_SCREEN_MARGIN = 1.6

# Shingle shuffle files are large and no longer needed once the result is materialized. Without this
# setting, Spark keeps them until garbage collection happens to run.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class SimilarityLinks(NamedTuple):
    """All similarity links in a corpus, with identical sets deduplicated.

    `pairs` has `left_id`, `right_id` and `similarity` for every linked pair of distinct sets, each
    identified by its smallest document id. `members` maps every `doc_id` to its `set_id`.
    """

    pairs: DataFrame
    members: DataFrame


class JaccardJoin:
    """Links documents whose sets of `shingle_words`-word shingles reach a Jaccard `threshold`.

    See `shingle_sets` for how sets are built. Documents that are null or have no words are never
    linked. Every row is a document, so repeated rows are duplicates of each other. A row with a
    null id is linked normally but never represents a group that has a non-null id. Other columns
    are ignored, and empty input gives empty results. The input is read more than once.

    `max_matches` and `block_shingles` (the block size; each task holds two blocks) affect only
    performance.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        *,
        max_matches: int = 8,
        block_shingles: int = 200_000,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> None:
        self._words = shingle_words
        self._threshold = JaccardThreshold(threshold)
        self._screened_share = min(1, _SCREEN_MARGIN * max(1 - threshold, 0.05))
        self._max_matches = max_matches
        self._block_shingles = block_shingles
        self._id_column = id_column
        self._text_column = text_column

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (the smallest connected id)."""
        with ScratchScope(documents.sparkSession) as scope:
            return scope.keep(
                self._grouped(documents).select(
                    F.col("identity.id").alias("doc_id"),
                    F.col("size").alias("n_shingles"),
                    F.col("first.id").alias("component_id"),
                )
            )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component, preserving all columns."""
        with ScratchScope(documents.sparkSession) as scope:
            representatives = self._grouped(documents).select(
                F.col("first").alias("identity")
            )
            retained_keys = scope.keep(representatives.distinct())
        keyed_rows = documents.select(self._identity(), F.struct("*").alias("document"))
        # Drop duplicate rows first so that they cannot skew the join.
        distinct_rows = keyed_rows.dropDuplicates(["identity"])
        return distinct_rows.join(retained_keys, "identity", "left_semi").select(
            "document.*"
        )

    def links(self, documents: DataFrame) -> SimilarityLinks:
        """Return all links. Unlike `components`, the output is quadratic in cluster size."""
        with ScratchScope(documents.sparkSession) as scope:
            rows, sets, neighbourhoods = self._prepared(documents)
            pairs = neighbourhoods.all_links().distinct()
            for endpoint in ("source", "target"):
                set_info = record(id=F.col("first.id"), size=F.col("size")).alias(
                    f"{endpoint}_set"
                )
                pairs = pairs.join(
                    sets.select(F.col("node").alias(endpoint), set_info), endpoint
                )
            union_size = (
                F.col("source_set.size") + F.col("target_set.size") - F.col("overlap")
            )
            pairs = pairs.select(
                F.least("source_set.id", "target_set.id").alias("left_id"),
                F.greatest("source_set.id", "target_set.id").alias("right_id"),
                (F.col("overlap") / union_size).alias("similarity"),
            )
            members = _with_representative(rows, sets).select(
                F.col("identity.id").alias("doc_id"), F.col("first.id").alias("set_id")
            )
            return SimilarityLinks(scope.keep(pairs), scope.keep(members))

    def _identity(self) -> Column:
        """Build a key that distinguishes rows with duplicate ids. It sorts by id, nulls last."""
        doc_id = column(self._id_column).cast("long")
        text = column(self._text_column)
        return record(no_id=doc_id.isNull(), id=doc_id, text=F.xxhash64(text)).alias(
            "identity"
        )

    def _grouped(self, documents: DataFrame) -> DataFrame:
        """Return each row's `identity`, `size` and component representative (`first`)."""
        rows, sets, neighbourhoods = self._prepared(documents)
        edges = materialize(neighbourhoods.ring_links().distinct())
        labels = _labels(edges)
        if not neighbourhoods.ring_is_complete():
            edges = edges.union(neighbourhoods.remaining_links(labels))
            labels = _labels(materialize(edges.distinct()))

        sets = sets.withColumnRenamed("members", "copies")
        labelled_sets = materialize(sets.join(labels, "node", "left"))
        component_summary = materialize(
            labelled_sets.filter(F.col("label").isNotNull())
            .groupBy("label")
            .agg(F.count("*").alias("members"), F.min("first").alias("first_linked"))
        )
        resolved_sets = join_group_summary(
            labelled_sets, component_summary, "label", "node"
        ).select(
            "fingerprint",
            F.col("copies").alias("members"),
            F.coalesce("first_linked", "first").alias("first"),
        )
        return _with_representative(rows, materialize(resolved_sets))

    def _prepared(
        self, documents: DataFrame
    ) -> tuple[DataFrame, DataFrame, Neighbourhoods]:
        """Return the shingled rows, their distinct sets, and the neighbourhoods of those sets."""
        texts = documents.select(
            self._identity(), column(self._text_column).alias("text")
        )
        with session_settings(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
            rows = self._screened(texts)
            sets = materialize(
                rows.filter(F.col("size") > 0)
                .groupBy("fingerprint", "size")
                .agg(
                    F.min("node").alias("node"),
                    F.min("identity").alias("first"),
                    F.count("*").alias("members"),
                    F.bool_or("is_suspect").alias("is_suspect"),
                )
            )
            candidates = sets.filter("is_suspect").select(
                "node", F.col("first").alias("identity")
            )
            ranked_sets = self._ranked(texts, candidates)
        return (
            rows,
            sets,
            Neighbourhoods(ranked_sets, self._threshold, self._block_shingles),
        )

    def _screened(self, texts: DataFrame) -> DataFrame:
        """Assign each row a `node` id and flag it `is_suspect` unless its sample rules out a link.

        Duplicates are screened like any other row, as removing them would shuffle all samples.
        """
        sampled = shingle_sets(texts, self._words, self._screened_share)
        with ScratchScope(texts.sparkSession) as scope:
            # Materialize so that the generated ids stay stable across task retries.
            rows = materialize(
                sampled.withColumn("node", F.monotonically_increasing_id())
            )
            estimated_shingles = self._screened_share * _total_size(rows)
            unshared_counts = count_unshared_shingles(
                rows.select("node", "shingles"), estimated_shingles
            )
            is_candidate = F.zeroifnull("unshared") <= self._threshold.spare(
                F.col("size")
            )
            flagged_rows = rows.join(unshared_counts, "node", "left").withColumn(
                "is_suspect", is_candidate
            )
            return scope.keep(flagged_rows.drop("shingles", "unshared"))

    def _ranked(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        """Build a `RankedSet` for each candidate sharing enough shingles with other candidates."""
        candidate_lookup = (
            F.broadcast(candidates) if is_small(candidates) else candidates
        )
        candidate_texts = (
            texts.join(candidate_lookup, "identity")
            .select("node", "text")
            .dropDuplicates(["node"])
        )
        with ScratchScope(texts.sparkSession) as scope:
            full_sets = materialize(
                shingle_sets(candidate_texts, self._words).drop("fingerprint")
            )
            total_shingles = _total_size(full_sets)
            return scope.keep(
                build_ranked_sets(
                    full_sets, total_shingles, self._threshold, self._max_matches
                )
            )


def _total_size(sets: DataFrame) -> int:
    return sets.agg(F.sum("size")).first()[0] or 0


def _labels(edges: DataFrame) -> DataFrame:
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    return connected_components(edges, nodes)


def _with_representative(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Add each row's set representative as `first`. A row with an empty set represents itself."""
    projected = rows.select("node", "identity", "size", "fingerprint")
    representatives = sets.select("fingerprint", "members", "first")
    joined = join_group_summary(projected, representatives, "fingerprint", "node")
    return joined.withColumn("first", F.coalesce("first", "identity"))
