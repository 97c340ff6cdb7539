"""Building blocks for iterative message-passing graph algorithms."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import ColumnOrName, column, record
from meterline.operators.joins import SALT_COLUMN, HotKeys, lookup_join, can_broadcast
from meterline.sources.scratch import checkpoint, materialize

# Number of steps to chain before truncating the lineage and checking for convergence.
STEPS_PER_CHECKPOINT = 4

# With fewer links per task than this, task startup overhead dominates each step.
MIN_LINKS_PER_TASK = 50_000

# Upper bound on the broadcast size of one node's values, which must all be fixed-width.
_NODE_BYTES = 192

SendMessagesFn = Callable[[DataFrame], DataFrame]


class Graph:
    """A directed graph of `edges` (source, target, ...) and `nodes` (node) with bigint IDs.

    The graph's links are its edges plus one self-loop per node, flagged `own`, with null edge
    columns. The self-loop carries the node's values into the next step, so each step needs one
    join and one aggregation, with no join back to the previous values.
    """

    def __init__(self, edges: DataFrame, nodes: DataFrame) -> None:
        self_loops = nodes.select(
            F.col("node").alias("source"),
            F.col("node").alias("target"),
            F.lit(True).alias("own"),
        )
        flagged_edges = edges.withColumn("own", F.lit(False))
        self._links = materialize(
            flagged_edges.unionByName(self_loops, allowMissingColumns=True)
        )
        self.edges = self._links.filter(~F.col("own")).drop("own")
        self.nodes = self._links.filter("own").select(F.col("source").alias("node"))
        self.size, self._link_count = self._links.agg(
            F.count_if("own"), F.count("*")
        ).first()
        self.is_small = can_broadcast(edges.sparkSession, self.size * _NODE_BYTES)

    @cached_property
    def hubs(self) -> HotKeys | None:
        """Nodes with high out-degree, computed once. None for small graphs, which need no salting."""
        return None if self.is_small else HotKeys(self._links, [["source"]])

    @contextmanager
    def messenger(self) -> Iterator[SendMessagesFn]:
        """Yield a function that sends a DataFrame of node values along the links.

        It returns one row per link whose source has values, containing those values, the link's
        columns and the receiving `node`. Links are partitioned once and cached so no step shuffles
        them: by receiving node if the values can be broadcast, otherwise by salted source.
        """
        spark = self._links.sparkSession
        links, hubs = self._links.withColumnRenamed("target", "node"), self.hubs
        if hubs is None:
            target_partitions = math.ceil(self._link_count / MIN_LINKS_PER_TASK)
            max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
            links = links.repartition(
                max(1, min(target_partitions, max_partitions)), "node"
            )
        else:
            links = hubs.spread(links, ["source"]).repartition("source", SALT_COLUMN)
            links = links.sortWithinPartitions("source", SALT_COLUMN)

        def send_messages(node_values: DataFrame) -> DataFrame:
            node_values = node_values.withColumnRenamed("node", "source")
            if hubs is None:
                return links.join(F.broadcast(node_values), "source")
            return links.join(
                hubs.copy(node_values, ["source"]), ["source", SALT_COLUMN]
            ).drop(SALT_COLUMN)

        try:
            links.persist().count()
            yield send_messages
        finally:
            links.unpersist()

    def outgoing(self, value_col: str, output_col: str) -> DataFrame:
        """Sum `value_col` over each node's outgoing edges as `output_col`, omitting nodes with none."""
        return self.edges.groupBy(F.col("source").alias("node")).agg(
            F.sum(value_col).alias(output_col)
        )

    def labelled_edges(self, labels: DataFrame) -> DataFrame:
        """Return the edges with their endpoint labels added as `source_label` and `target_label`."""
        outputs = {
            endpoint: {"label": f"{endpoint}_label"}
            for endpoint in ("source", "target")
        }
        return lookup_join(self.edges, labels, "node", outputs, small=self.is_small)

    def relabelled_edges(self, labels: DataFrame) -> DataFrame:
        """Return the edges with both endpoints replaced by their labels."""
        edges = self.labelled_edges(labels).drop("source", "target")
        return edges.withColumnsRenamed(
            {"source_label": "source", "target_label": "target"}
        )


def own(value: ColumnOrName) -> Column:
    """Return an aggregate over a node's incoming messages that selects its own previous value."""
    return F.max(F.when(F.col("own"), column(value)))


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge together with its reverse."""
    source, target = F.col("source"), F.col("target")
    directions = F.array(
        record(source=source, target=target), record(source=target, target=source)
    )
    attribute_cols = [
        name for name in edges.columns if name not in ("source", "target")
    ]
    return edges.select(F.inline(directions), *attribute_cols)


def compose_label_mappings(levels: list[DataFrame]) -> DataFrame:
    """Compose (node, label) mappings, where each level remaps some labels of the previous one."""
    *finer_levels, labels = levels
    for level in reversed(finer_levels):
        joined_df = lookup_join(level, labels, "node", {"label": {"label": "_coarser"}})
        labels = checkpoint(
            joined_df.select("node", F.coalesce("_coarser", "label").alias("label"))
        )
    return labels


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign each node a `label`: the ID of its connected component's representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node takes the label with
    the lowest hash within a few hops, and nodes with the same label are merged. The graph shrinks
    by a constant factor each round, so even a very long chain needs few rounds.
    """
    levels = []
    graph = Graph(symmetrize_edges(edges.select("source", "target")), nodes)
    for level in count():
        labels = graph.nodes.withColumn("label", F.col("node"))
        min_hash_label = F.min_by("label", F.xxhash64("label", F.lit(level))).alias(
            "label"
        )
        with graph.messenger() as send_messages:
            for _ in range(STEPS_PER_CHECKPOINT):
                labels = send_messages(labels).groupBy("node").agg(min_hash_label)
            levels.append(materialize(labels))
        cross_label_edges = graph.relabelled_edges(levels[-1]).filter(
            F.col("source") != F.col("target")
        )
        contracted_edges = checkpoint(cross_label_edges.distinct())
        if contracted_edges.isEmpty():
            break
        graph = Graph(
            contracted_edges,
            contracted_edges.select(F.col("source").alias("node")).distinct(),
        )
    return compose_label_mappings(levels)
