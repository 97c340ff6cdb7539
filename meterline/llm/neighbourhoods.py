"""Group candidate shingle sets into bounded-size tiles for the similarity join.

All sets with a given shingle in their prefix are routed to one neighbourhood, keyed by the smallest
of them, the leader. Near-duplicates share many shingles but few leaders, so each set is replicated
only a few times, and only matching pairs (links) become rows. Large neighbourhoods are split into
blocks, and each tile consists of one or two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.prefixes import RankedSet, JaccardThreshold, TileJoin
from meterline.llm.summaries import join_group_summary
from meterline.session import get_shuffle_partitions
from meterline.sources.scratch import materialize

# Fixed per-set overhead added to its shingle count. Limits how many tiny sets fit in one block.
_SET_WEIGHT = 100
# In a ring of up to this many blocks, every pair of blocks is adjacent.
_RING_COVERS = 3
_TILE_KEY = ("leader", "first_block", "second_block")


class Neighbourhoods:
    """Candidate neighbourhoods of `sets_df`, a materialized result of `build_ranked_sets`.

    Links are returned as `source`, `target` and `overlap`, and may contain duplicates.
    """

    def __init__(
        self, sets_df: DataFrame, threshold: JaccardThreshold, block_shingles: int
    ) -> None:
        self._ranked = sets_df
        self._threshold = threshold
        self._block_shingles = block_shingles
        members_df = materialize(self._routed())
        self._sizes = materialize(
            members_df.groupBy("leader")
            .agg(
                F.count("*").alias("members"), self._blocks(F.lit(True)).alias("blocks")
            )
            .filter(F.col("members") > 1)
        )
        joined_df = join_group_summary(members_df, self._sizes, "leader", "node")
        self._members = joined_df.filter(F.col("blocks").isNotNull()).drop("members")

    def all_links(self) -> DataFrame:
        """Find all links by comparing every pair of blocks within each neighbourhood."""
        blocks = F.col("blocks")
        return self._joined(
            self._members, _assign_block(blocks), _block_range(blocks), spanning=False
        )

    def ring_links(self) -> DataFrame:
        """Find spanning links within each pair of adjacent blocks, which takes only linear work.

        This fully covers small neighbourhoods and connects most of a large near-duplicate cluster.
        """
        num_blocks = F.col("blocks")
        block = _assign_block(F.col("blocks"))
        adjacent_blocks = F.array(
            F.pmod(block - 1, num_blocks), F.pmod(block + 1, num_blocks)
        )
        return self._joined(self._members, block, adjacent_blocks, spanning=True)

    def ring_is_complete(self) -> bool:
        """Return whether `ring_links` covers every pair of sets in every neighbourhood."""
        return self._sizes.filter(F.col("blocks") > _RING_COVERS).isEmpty()

    def remaining_links(self, labels_df: DataFrame) -> DataFrame:
        """Find spanning links the ring may have missed, given its components (`node`, `label`).

        Sets in a neighbourhood's largest connected component (`settled`) need not be compared with
        each other. The remaining sets (`loose`) are compared with every set.
        """
        members_df = materialize(
            self._members.filter(F.col("blocks") > _RING_COVERS)
            .join(labels_df, "node", "left")
            .select(
                "leader", "node", "weight", F.coalesce("label", "node").alias("label")
            )
        )
        largest_label = F.max(F.struct("count", "label"))["label"]
        largest_df = materialize(
            members_df.groupBy("leader", "label")
            .count()
            .groupBy("leader")
            .agg(F.sum("count").alias("members"), largest_label.alias("main"))
        )
        members_df = join_group_summary(members_df, largest_df, "leader", "node").drop(
            "members"
        )
        is_pending = F.col("label") != F.col("main")
        block_counts_df = materialize(
            members_df.groupBy("leader").agg(
                F.count("*").alias("members"),
                self._blocks(is_pending).alias("loose"),
                self._blocks(~is_pending).alias("settled"),
            )
        )
        pending = F.col("loose")
        resolved = F.col("settled")
        return self._joined(
            join_group_summary(members_df, block_counts_df, "leader", "node").filter(
                pending > 0
            ),
            F.when(is_pending, _assign_block(pending)).otherwise(
                pending + _assign_block(resolved)
            ),
            _block_range(F.when(is_pending, pending + resolved).otherwise(pending)),
            spanning=True,
        )

    def _routed(self) -> DataFrame:
        """Return one row (`leader`, `node`, `weight`) for each neighbourhood a set belongs to.

        The first shingle shared by two linked sets is in the short prefix of the smaller set and is
        followed by enough shingles in the larger one, so both are routed to that shingle's leader.
        """
        threshold = self._threshold
        size = F.col("size")
        position = F.col("place")
        num_unshared = (threshold.spare(size) + 1 - F.size("prefix")).alias("unshared")
        postings_df = self._ranked.select(
            "node", "size", num_unshared, F.posexplode("prefix").alias("at", "shingle")
        ).withColumn("place", F.col("unshared") + F.col("at"))
        is_indexed = position <= threshold.spare_as_smaller(size)
        smallest_set = F.min(F.when(is_indexed, F.struct("size", "node")))
        leaders_df = materialize(
            postings_df.groupBy("shingle")
            .agg(F.count("*").alias("members"), smallest_set.alias("smallest"))
            .filter((F.col("members") > 1) & F.col("smallest").isNotNull())
        )
        min_size = F.col("smallest.size")
        can_probe = (size >= min_size) & (
            size - position >= threshold.overlap(size, min_size)
        )
        weight = size - F.col("unshared") + _SET_WEIGHT
        return (
            join_group_summary(postings_df, leaders_df, "shingle", "node")
            .filter(min_size.isNotNull() & (is_indexed | can_probe))
            .select(
                F.col("smallest.node").alias("leader"), "node", weight.alias("weight")
            )
            .distinct()
        )

    def _blocks(self, condition: Column) -> Column:
        """Return an aggregate for the number of blocks needed by members matching `condition`."""
        total_weight = F.sum(F.when(condition, F.col("weight")).otherwise(0))
        return F.least(
            F.ceil(total_weight / self._block_shingles), F.count_if(condition)
        )

    def _joined(
        self,
        members_df: DataFrame,
        block: Column,
        partner_blocks: Column,
        *,
        spanning: bool,
    ) -> DataFrame:
        """Pair each member's block with its partner blocks and find the links within each tile."""
        other_blocks = F.array_except(partner_blocks, F.array(block))
        partner_block = F.coalesce("partner", "block")
        tiles_df = (
            members_df.select(
                "leader", "node", block.alias("block"), other_blocks.alias("others")
            )
            .join(self._ranked, "node")
            .withColumn("partner", F.explode_outer("others"))
            .withColumn("first_block", F.least("block", partner_block))
            .withColumn("second_block", F.greatest("block", partner_block))
            .select(*_TILE_KEY, *RankedSet._fields)
            .repartition(get_shuffle_partitions(members_df.sparkSession), *_TILE_KEY)
            .sortWithinPartitions(*_TILE_KEY, "size", "node")
        )
        threshold = self._threshold
        find_links = TileJoin.spanning_links if spanning else TileJoin.all_links

        def join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            joins = (TileJoin(sets, threshold) for sets in _iter_tiles(batches))
            for links in batched(chain.from_iterable(map(find_links, joins)), 65_536):
                columns = [
                    pa.array(values, pa.int64()) for values in zip(*links, strict=True)
                ]
                yield pa.record_batch(columns, ["source", "target", "overlap"])

        return tiles_df.mapInArrow(join_tiles, "source long, target long, overlap long")


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node", "leader"), num_blocks)


def _block_range(num_blocks: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), num_blocks - 1)


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list[RankedSet]]:
    """Yield the sets of each tile. The batches must be sorted by tile key."""

    def iter_keyed_sets(batch: pa.RecordBatch) -> Iterator[tuple[tuple, RankedSet]]:
        shared = (np.frombuffer(packed.as_py(), np.int64) for packed in batch["shared"])
        fields = (batch[name].to_pylist() for name in RankedSet._fields[:-1])
        tile_keys = zip(*(batch[name].to_pylist() for name in _TILE_KEY), strict=True)
        return zip(tile_keys, map(RankedSet, *fields, shared), strict=True)

    rows = (row for batch in batches for row in iter_keyed_sets(batch))
    for _, tile_rows in groupby(rows, key=itemgetter(0)):
        yield [ranked_set for _, ranked_set in tile_rows]
