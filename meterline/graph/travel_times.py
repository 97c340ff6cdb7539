"""Estimate travel times to locations with no direct trip, via shortest paths on observed routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import record
from meterline.graph.routes import index_locations
from meterline.operators.features import prepare_trips, filter_without_pushdown
from meterline.operators.graphs import STEPS_PER_CHECKPOINT, Graph, own
from meterline.operators.ordering import exact_quantile, with_rank_ranges
from meterline.schema import ROUTE_COLUMNS
from meterline.sources.scratch import checkpoint
from meterline.sources.tables import read_table


def shortest_paths(graph: Graph, origins: DataFrame) -> DataFrame:
    """Return the minimum `seconds` to each reachable node. Edges must have a positive `cost`.

    `legs` is the minimum edge count among the shortest paths. Uses Bellman-Ford, relaxing only
    the outgoing edges of nodes that improved in the previous iteration.
    """
    initial = record(seconds=F.lit(0.0), legs=F.lit(0))
    distances = origins.select(
        "node", initial.alias("best"), F.lit(True).alias("improved")
    )
    candidate = record(
        seconds=F.col("best.seconds") + F.col("cost"), legs=F.col("best.legs") + 1
    )
    best = F.min(F.when(F.col("own"), F.col("best")).otherwise(candidate))
    with graph.messenger() as send_messages:
        while True:
            for _ in range(STEPS_PER_CHECKPOINT):
                distances = (
                    send_messages(distances)
                    .filter(F.col("own") | F.col("improved"))
                    .groupBy("node")
                    .agg(
                        best.alias("best"),
                        (~best.eqNullSafe(own("best"))).alias("improved"),
                    )
                )
            distances = checkpoint(distances)
            if distances.filter("improved").isEmpty():
                return distances.select("node", "best.*")


def compute_median_leg_durations(trips: DataFrame) -> DataFrame:
    """Return the trip count (`trips`) and median duration (`cost`) per route, except self-loops."""
    legs = trips.filter(F.col("pu_location") != F.col("do_location"))
    durations = (
        filter_without_pushdown(legs, F.col("date_range") > 0)
        .groupBy(*ROUTE_COLUMNS, "date_range")
        .count()
    )
    return (
        with_rank_ranges(durations, ROUTE_COLUMNS, ["date_range"], "count")
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            exact_quantile("date_range", 0.5).alias("cost"),
            F.sum("count").alias("trips"),
        )
    )


def travel_times_from_busiest_pickup(trips: DataFrame) -> DataFrame:
    """Compute shortest paths from the location where the most prepared trips start."""
    locations, edges = index_locations(compute_median_leg_durations(trips))
    graph = Graph(edges, locations)
    origin = (
        graph.outgoing("trips", "departures")
        .orderBy(F.desc("departures"), "node")
        .limit(1)
    )
    paths = shortest_paths(graph, origin)
    return locations.join(paths, "node").select("location", "seconds", "legs")


def fastest_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the travel time from the busiest pickup location to every reachable location."""
    return travel_times_from_busiest_pickup(
        prepare_trips(read_table(spark, data_dir, "raw_trips"))
    )
