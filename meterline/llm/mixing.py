"""Mixing the sources of a corpus to target weights, with built-in functions alone.

The mix is made of blocks of equally many words. They are apportioned to the sources by the
Sainte-Laguë method, shard after shard, so every shard has a whole number of blocks of each source
and the right mix by itself. A seed shuffles each source's documents into a ring, and the shards
take their quotas from it as consecutive blocks. A source is thus used up before any of it repeats.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import column, record
from meterline.llm.apportionment import capped_share, sainte_lague
from meterline.llm.expressions import word_count
from meterline.llm.summaries import join_group_summary
from meterline.operators.joins import lookup_join
from meterline.operators.ordering import with_row_number, with_rank_ranges
from meterline.sources.scratch import materialize

# Adds a `weight` to a table with a row for each `source`, which also has its `source_size`.
WeightingFn = Callable[[DataFrame], DataFrame]

# Blocks are small enough for every source's target to hold this many, or a single word.
_BLOCKS_PER_TARGET = 500


def named_weights(
    weights: Mapping[str | None, float], otherwise: float = 0.0
) -> WeightingFn:
    """Weights by the name of the source; `None` names the documents without one."""

    def weigh(sources: DataFrame) -> DataFrame:
        named = [
            F.when(F.col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*named, F.lit(float(otherwise))))

    return weigh


def cyclic_weights(cycle: Sequence[float]) -> WeightingFn:
    """Deals these weights in turn to the sources, in the order of code points with null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        ordered = with_row_number(
            sources, [], [F.col("source").asc_nulls_last()], "place"
        )
        turn = (F.col("place") % len(cycle)).cast("int")
        return ordered.withColumn("weight", F.lit(list(map(float, cycle)))[turn]).drop(
            "place"
        )

    return weigh


class Mixture:
    """A mix of `share` times the corpus's words, divided among the sources by their weights.

    No source's target exceeds `max_epochs` times its size; the excess goes to the others by
    weight. A block has `block_words` words, or fewer where a small target calls for it. The same
    rows and `seed` give the same mix, however they are partitioned.

    A null text has no words and is never taken. Documents without a source form one more source,
    and a weight that is null or negative counts as 0. Each row is a document of its own, also if
    its id is null or repeated. Other columns play no part; an empty table gives an empty mix.
    """

    def __init__(
        self,
        weighing: WeightingFn,
        *,
        share: float = 1.0,
        max_epochs: float = 3,
        shards: int = 16,
        block_words: int = 2048,
        seed: int = 0,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ) -> None:
        self._weighing = weighing
        self._share = share
        self._max_epochs = max_epochs
        self._shards = shards
        self._block_words = block_words
        self._seed = seed
        self._id_column = id_column
        self._text_column = text_column
        self._source_column = source_column

    def plan(self, documents: DataFrame) -> DataFrame:
        """What the mix takes of each row. Only ids and sizes are shuffled, never texts.

        Returns `doc_id`, `source`, `size`, `source_size`, the source's `target`, the words `taken`
        with repeats counted, and the `excerpts` that they make up: each with its `shard`, `epoch`,
        `first_word` and number of `words`.
        """
        sized = materialize(
            documents.select(
                column(self._id_column).alias("doc_id"),
                self._party().alias("party"),
                word_count(column(self._text_column)).alias("size"),
                # It only tells equal rows apart, so that no task has to take them all.
                F.monotonically_increasing_id().alias("row"),
            )
        )
        drawn = sized.withColumn("draw", F.xxhash64("doc_id", F.lit(self._seed)))
        ring = with_rank_ranges(
            drawn, ["party"], ["draw", "doc_id", "size", "row"], "size"
        )
        planned = join_group_summary(ring, self._quotas(sized), "party", "row")
        taken = F.aggregate("excerpts.words", F.lit(0).cast("long"), lambda a, b: a + b)
        planned = planned.withColumn("excerpts", self._excerpts()).withColumn(
            "taken", taken
        )
        return planned.select(
            "doc_id",
            "party.source",
            "size",
            "source_size",
            "target",
            "taken",
            "excerpts",
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """The mix as whole documents, with all their columns: a row for each time one is taken.

        The one document of a source in which its last block ends is taken if the block holds half
        of it. Rows with the same id and source are all taken equally often.
        """
        key = record(doc_id=F.col("doc_id"), party=record(source=F.col("source")))
        times = F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int")
        counts = (
            self.plan(documents).groupBy(key.alias("key")).agg(times.alias("times"))
        )
        taken = materialize(counts.filter(F.col("times") > 0))
        own_key = record(doc_id=column(self._id_column), party=self._party())
        rows = documents.select(own_key.alias("key"), F.struct("*").alias("document"))
        counted = lookup_join(rows, taken, "key", {"key": {"times": "times"}})
        return counted.select(F.inline(F.array_repeat("document", F.col("times"))))

    def _party(self) -> Column:
        """The source, wrapped so that a missing one groups and joins like any other."""
        return record(source=column(self._source_column).cast("string"))

    def _quotas(self, sized: DataFrame) -> DataFrame:
        """Each source's size and `target`, and where on its ring each shard's quota `ends`."""
        totals = sized.groupBy("party").agg(
            F.count("*").alias("members"), F.sum("size").alias("source_size")
        )
        sources = materialize(
            self._weighing(totals.withColumn("source", F.col("party.source")))
        )
        corpus_words = sources.agg(F.sum("source_size")).first()[0] or 0
        weight = F.greatest("weight", F.lit(0.0))
        cap = self._max_epochs * F.col("source_size")
        target = capped_share(sources, self._share * corpus_words, weight, cap)
        sources = sources.withColumn("target", target)

        words, smallest = (
            sources.filter(target > 0).agg(F.sum(target), F.min(target)).first()
        )
        block = max(
            1, min(self._block_words, int((smallest or 0) / _BLOCKS_PER_TARGET))
        )
        blocks = round(round(words or 0) / block)
        houses = [
            blocks * shard // self._shards for shard in range(1, self._shards + 1)
        ]
        seats = sainte_lague(sources.withColumn("votes", target), houses)
        so_far = seats.groupBy("party").agg(
            F.sort_array(F.collect_list("seats")).alias("seats")
        )
        ends = F.transform("seats", lambda held: F.least(held * block, F.floor(cap)))
        return materialize(
            sources.join(so_far, "party", "left")
            .withColumn("ends", F.coalesce(ends, F.array()))
            .select("party", "members", "source_size", "target", "ends")
        )

    def _excerpts(self) -> Column:
        """Where a document's stretch of the ring, in each lap, meets the stretch of each shard."""

        def in_lap(epoch: Column) -> Column:
            start = epoch * F.col("source_size") + F.col("rank_start")

            def in_shard(end: Column, shard: Column) -> Column:
                first = F.greatest(start, F.get("ends", shard - 1))
                words = F.least(end, start + F.col("size")) - first
                return record(
                    shard=shard, epoch=epoch, first_word=first - start, words=words
                )

            return F.filter(
                F.transform("ends", in_shard), lambda excerpt: excerpt["words"] > 0
            )

        return F.flatten(
            F.transform(F.lit(list(range(math.ceil(self._max_epochs)))), in_lap)
        )
