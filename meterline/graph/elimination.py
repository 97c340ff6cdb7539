"""Gaussian elimination for systems where each node is the weighted mean of its neighbours.

The system is an edge table (source, target, weight) with one row per direction. A node's edges to
anchors (nodes with fixed values) are combined into one extra row with a null source. Only that
row has right-hand side (RHS) values: for each value column, the weighted sum over those anchors.

Eliminating a node connects its neighbours to each other and leaves the solution unchanged. Its own
values are recovered by back substitution once theirs are known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.columns import record
from meterline.operators.graphs import MIN_LINKS_PER_TASK, symmetrize_edges
from meterline.operators.joins import lookup_join
from meterline.sources.scratch import materialize

# Eliminating a node with more neighbours could add more edges than it removes.
MAX_ELIMINATION_NEIGHBOURS = 3

# If a pass removes less than this fraction of the edges, another pass is not worth its cost.
MIN_SHRINKAGE = 0.1


def merge_edges(
    edges: DataFrame, rhs_columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum the weight and RHS columns per (source, target), also computing any `extra_aggs`."""
    sums = [F.sum(name).cast("double").alias(name) for name in ("weight", *rhs_columns)]
    return edges.groupBy("source", "target").agg(*sums, *extra_aggs)


def eliminate_nodes(
    edges: DataFrame, rhs_columns: Sequence[str]
) -> tuple[DataFrame, list[DataFrame]]:
    """Eliminate nodes with few neighbours from an already merged edge table.

    Returns the remaining edges and the nodes removed in each pass.
    """
    passes, edge_count = [], edges.count()
    while edge_count > MIN_LINKS_PER_TASK:
        passes.append(_select_removable_nodes(edges, rhs_columns, seed=len(passes)))
        edges = materialize(_remove_nodes(edges, passes[-1], rhs_columns))
        previous_count = edge_count
        edge_count = edges.count()
        if edge_count > (1 - MIN_SHRINKAGE) * previous_count:
            break
    return edges, passes


def back_substitute(
    solution: DataFrame, passes: list[DataFrame], rhs_columns: Sequence[str]
) -> DataFrame:
    """Extend a solution (node, one value per RHS column) to the eliminated nodes.

    Nodes with no path to an anchor appear in neither `solution` nor the result.
    """
    known_columns = {name: f"known_{name}" for name in rhs_columns}
    means = [
        (
            F.sum(F.coalesce(name, F.col("weight") * F.col(known_name)))
            / F.sum("weight")
        ).alias(name)
        for name, known_name in known_columns.items()
    ]
    for removed in reversed(passes):
        edges = lookup_join(
            removed.select("node", F.inline("ties")),
            solution,
            "node",
            {"source": known_columns},
        )
        solution = materialize(
            solution.unionByName(edges.groupBy("node").agg(*means).dropna())
        )
    return solution


def _select_removable_nodes(
    edges: DataFrame, rhs_columns: Sequence[str], seed: int
) -> DataFrame:
    """Select an independent set of nodes with few neighbours.

    Each row includes the node's weighted `degree` and its incoming edges (`ties`).
    """

    def priority(node: str) -> Column:
        return record(drawn=F.xxhash64(node, F.lit(seed)), node=F.col(node))

    # Spark applies the rank limit before the shuffle, which reduces skew from hubs. The limit
    # allows for the anchor edge and one excess neighbour, so qualifying nodes keep all their edges.
    rank = F.row_number().over(Window.partitionBy("target").orderBy("source"))
    candidates = materialize(
        edges.withColumn("rank", rank)
        .filter(F.col("rank") <= MAX_ELIMINATION_NEIGHBOURS + 2)
        .groupBy(F.col("target").alias("node"))
        .agg(
            F.count("source").alias("neighbours"),
            F.sum("weight").alias("degree"),
            F.collect_list(F.struct("source", "weight", *rhs_columns)).alias("ties"),
        )
        .filter(F.col("neighbours") <= MAX_ELIMINATION_NEIGHBOURS)
    )
    deferred = candidates.select("node", F.inline("ties")).filter(
        priority("node") < priority("source")
    )
    deferred = deferred.select(F.col("source").alias("node")).distinct()
    return materialize(candidates.join(deferred, "node", "left_anti"))


def _remove_nodes(
    edges: DataFrame, removed: DataFrame, rhs_columns: Sequence[str]
) -> DataFrame:
    """Remove nodes, redistributing their edges among their neighbours in proportion to weight."""
    neighbours = removed.withColumn("heir", F.explode("ties")).filter(
        F.col("heir.source").isNotNull()
    )
    weight_fraction = (F.col("heir.weight") / F.col("degree")).alias("share")
    fill_in_edges = (
        neighbours.select(
            F.col("heir.source").alias("target"), weight_fraction, F.inline("ties")
        )
        .filter(~F.col("source").eqNullSafe(F.col("target")))
        .withColumns(
            {name: F.col("share") * F.col(name) for name in ("weight", *rhs_columns)}
        )
        .drop("share")
    )
    # Deleting edges with tombstone rows avoids two joins in which hubs would be hot keys.
    removed_edges = removed.select(
        F.explode("ties.source").alias("source"), F.col("node").alias("target")
    )
    tombstones = symmetrize_edges(removed_edges).withColumn("dropped", F.lit(True))
    combined = edges.unionByName(fill_in_edges).unionByName(
        tombstones, allowMissingColumns=True
    )
    merged = merge_edges(combined, rhs_columns, F.bool_or("dropped").alias("dropped"))
    return merged.filter(F.col("dropped").isNull()).drop("dropped")
