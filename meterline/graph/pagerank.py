"""Weighted PageRank of locations, modelling a cab as a random walk over the trip graph."""

from __future__ import annotations

import math
from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import total
from meterline.graph.routes import index_locations, compute_route_weights
from meterline.operators.cleaning import distinct_records
from meterline.operators.graphs import Graph, own
from meterline.sources.scratch import checkpoint
from meterline.sources.tables import read_table

STEPS_PER_CYCLE = 8


def pagerank(graph: Graph, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """Compute each node's weighted PageRank `score` to a relative `tolerance` of the fixed point.

    Uniformly redistributed rank only scales the scores, so each step simply adds 1 to every node
    and the scores are normalised at the end. Each cycle of steps restarts from the combination of
    the previous cycle's iterates with the smallest residual (reduced-rank extrapolation, or
    restarted GMRES). This takes about half as many steps as plain power iteration.
    """
    if graph.size == 0:
        return graph.nodes.withColumn("score", F.lit(0.0))
    score_names = [f"score_{step}" for step in range(STEPS_PER_CYCLE + 1)]
    scores = [F.col(name) for name in score_names]
    passthrough_aggs = [own(name).alias(name) for name in ("out", *score_names)]
    inflows = [
        F.coalesce(F.sum(s * F.col("weight") / F.col("out")), F.lit(0.0))
        for s in scores
    ]
    residuals = [(after - before) / scores[-1] for before, after in pairwise(scores)]
    inner_products = [
        F.sum(a * b) for a, b in combinations_with_replacement(residuals, 2)
    ]
    # If a step changes no score by more than a fraction f, all remaining steps together change none
    # by more than f times this factor. Half the tolerance is reserved for normalising the scores.
    error_factor = (1 + math.log(graph.size / (1 - damping))) / (1 - damping)

    state = graph.nodes.join(graph.outgoing("weight", "out"), "node", "left")
    initial_score = F.lit(1 / (1 - damping))
    best_residual = math.inf
    with graph.messenger() as send:
        while True:
            state = state.select("node", "out", initial_score.alias(score_names[0]))
            for step in range(STEPS_PER_CYCLE):
                score = (1 + damping * inflows[step]).alias(score_names[step + 1])
                state = (
                    send(state)
                    .groupBy("node")
                    .agg(*passthrough_aggs[: step + 2], score)
                )
            state = checkpoint(state)
            totals = state.agg(
                F.sum(scores[-1]), F.max(F.abs(residuals[-1])), *inner_products
            )
            score_sum, residual, *gram_entries = totals.first()
            if residual * error_factor <= tolerance / 2:
                return state.select("node", (scores[-1] / score_sum).alias("score"))
            # Power iteration always converges, so extrapolate only while it makes progress.
            should_extrapolate = residual < best_residual / 2
            initial_score = (
                _extrapolate_scores(scores[1:], gram_entries)
                if should_extrapolate
                else scores[-1]
            )
            best_residual = residual if should_extrapolate else best_residual


def _extrapolate_scores(scores: list[Column], gram_entries: list[float]) -> Column:
    """Combine the score iterates with weights that sum to 1 and minimise the combined residual."""
    gram_upper = np.zeros((len(scores), len(scores)))
    gram_upper[np.triu_indices(len(scores))] = gram_entries
    norms = np.sqrt(np.diag(gram_upper))
    cosines = (gram_upper + np.triu(gram_upper, 1).T) / np.outer(norms, norms)
    weights = np.linalg.solve(cosines + 1e-13 * np.eye(len(scores)), 1 / norms) / norms
    coefficients = (weights / weights.sum()).tolist()
    extrapolated = total(
        coef * score for coef, score in zip(coefficients, scores, strict=True)
    )
    return F.greatest(extrapolated, F.lit(1.0))


def rank_locations(trips: DataFrame) -> DataFrame:
    """Compute each location's PageRank, treating each trip as an edge from pickup to dropoff."""
    locations, edges = index_locations(compute_route_weights(trips))
    return locations.join(pagerank(Graph(edges, locations)), "node").select(
        "location", "score"
    )


def location_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by PageRank over the deduplicated trips."""
    return rank_locations(distinct_records(read_table(spark, data_dir, "raw_trips")))
