"""Split communities of any size into connected subcommunities that can be reassigned as a unit.

Moving a hub node alone rarely improves the clustering, since its leaf nodes keep their old label.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import ColumnOrName
from meterline.operators.graphs import (
    Graph,
    connected_components,
    compose_label_mappings,
)
from meterline.operators.joins import lookup_join
from meterline.sources.scratch import materialize

# Each refinement divides the minimum subcommunity volume by this factor.
REFINEMENT_FACTOR = 16


def uniform(*keys: ColumnOrName) -> Column:
    """Hash the keys to a uniform value in (0, 1) that is deterministic across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / 2**52


def iter_community_refinements(
    graph: Graph, labels: DataFrame, seed: int
) -> Iterator[DataFrame]:
    """Yield progressively finer (node, label) splits of the communities, down to single nodes.

    Each label is the node ID of a member of the subcommunity.
    """
    edges = graph.labelled_edges(labels)
    volumes = materialize(
        edges.groupBy("source_label").agg(F.sum("weight").alias("volume"))
    )
    edges = lookup_join(
        edges, volumes, "source_label", {"source_label": {"volume": "volume"}}
    )
    share = (F.col("weight") / F.col("volume")).alias("share")
    is_internal = (F.col("source_label") == F.col("target_label")).alias("inside")
    normalized_graph = Graph(
        edges.select("source", "target", share, is_internal), graph.nodes
    )
    for depth in count(1):
        levels = _coarsen_graph(normalized_graph, REFINEMENT_FACTOR**-depth, seed)
        if not levels:
            break
        yield compose_label_mappings(levels)
    yield graph.nodes.withColumn("label", F.col("node"))


def _coarsen_graph(graph: Graph, min_share: float, seed: int) -> list[DataFrame]:
    """Merge nodes until each has at least `min_share` of its community's volume.

    Returns one label mapping per level. Every node below the threshold merges with one of its most
    strongly connected neighbours in the community, so each level halves the number of such nodes.
    """
    affinity = F.col("share") * (1 + uniform("source", "target", F.lit(seed)))
    can_merge = F.col("inside") & (F.col("source") != F.col("target"))
    merge_target = F.max(F.when(can_merge, F.struct(affinity, "target")))[
        "target"
    ].alias("target")
    levels = []
    while True:
        nodes = graph.edges.groupBy("source").agg(
            merge_target, F.sum("share").alias("share")
        )
        merge_edges = materialize(nodes.filter(F.col("share") < min_share).dropna())
        if merge_edges.isEmpty():
            return levels
        levels.append(connected_components(merge_edges, graph.nodes))
        edges = graph.relabelled_edges(levels[-1]).groupBy("source", "target", "inside")
        coarse_nodes = levels[-1].select(F.col("label").alias("node")).distinct()
        graph = Graph(edges.agg(F.sum("share").alias("share")), coarse_nodes)
