"""Community detection for service areas: sets of locations within which most trips stay.

Implements the Louvain method (Blondel et al., 2008) with synchronous node moves. Nodes move to the
neighbouring community with the highest modularity gain; once gains level off, each community is
contracted into a node and the process repeats. If the result barely beats the borough baseline,
communities are split into progressively finer subcommunities and optimised by simulated annealing,
which allows moves that temporarily lower modularity. Every step runs on Spark, and the number of
moves a node is allowed does not depend on graph size.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.places import extract_borough
from meterline.graph.pieces import iter_community_refinements, uniform
from meterline.graph.routes import index_locations, compute_route_weights
from meterline.operators.cleaning import distinct_records
from meterline.operators.graphs import (
    Graph,
    SendMessagesFn,
    symmetrize_edges,
    connected_components,
    compose_label_mappings,
)
from meterline.operators.joins import lookup_join
from meterline.sources.outputs import save_metrics
from meterline.sources.scratch import (
    ScratchScope,
    checkpoint,
    materialize,
    new_scratch_path,
)
from meterline.sources.tables import read_table

log = logging.getLogger(__name__)

# Minimum total modularity gain that justifies another pass.
MIN_GAIN = 0.003

# Target modularity margin over the borough baseline. The search keeps refining until it reaches
# this margin or MAX_STALLED_ROUNDS consecutive annealing rounds bring no improvement.
WANTED_LEAD = 0.01
THOROUGH_MIN_GAIN = 0.0001
MAX_STALLED_ROUNDS = 2

# Annealing runs this many graph replicas in parallel, moving a fraction of the nodes per step.
# Temperature is the loss a node in the hottest replica readily accepts, relative to its degree.
ANNEALING_REPLICAS = 16
MOVE_FRACTION = 0.4
TEMPERATURE_SCHEDULE = tuple(0.4 * 0.85**step for step in range(24))


@dataclass(frozen=True)
class _Clustering:
    """Each node's `label` and best `move`, with the modularity and the moves' estimated gain."""

    nodes: DataFrame
    modularity: float
    promised_gain: float
    keenest_node: int | None


def _with_volumes(graph: Graph, members: DataFrame) -> DataFrame:
    """Add each community's `volume` (sum of member degrees) to (node, label, degree) rows."""
    volumes = members.groupBy("label").agg(F.sum("degree").alias("volume"))
    return lookup_join(
        members, volumes, "label", {"label": {"volume": "volume"}}, small=graph.is_small
    )


def _with_degrees(graph: Graph) -> Graph:
    """Add `target_degree` to each edge. It stays constant as nodes change community."""
    degrees = graph.outgoing("weight", "degree")
    lookup_columns = {"target": {"degree": "target_degree"}}
    # Edges are symmetric, so the source hubs are also the hot keys on the target side.
    edges = lookup_join(
        graph.edges,
        degrees,
        "node",
        lookup_columns,
        small=graph.is_small,
        hot=graph.hubs,
    )
    return Graph(edges, graph.nodes)


def _compute_community_weights(
    send: SendMessagesFn, members: DataFrame, total_weight: float
) -> DataFrame:
    """Compute each node's edge weight (`tie`) and score (`appeal`) for each candidate community.

    Candidates are the neighbouring communities and the current one, flagged by `stays`. A node's
    degree comes from the edges and its label from its self-message, which avoids joining the
    result back to `members`.
    """
    is_self_loop = F.col("source") == F.col("node")
    weights = (
        send(members)
        .withColumn("degree", F.coalesce("target_degree", "degree"))
        .groupBy("node", "degree", "label", "volume")
        .agg(
            F.bool_or("own").alias("stays"),
            _sum_where(~is_self_loop, F.col("weight")).alias("tie"),
            _sum_where(is_self_loop, F.col("weight")).alias("loop"),
        )
    )
    volume_without_node = F.col("volume") - F.when(
        F.col("stays"), F.col("degree")
    ).otherwise(0)
    return weights.withColumn(
        "appeal", F.col("tie") - F.col("degree") * volume_without_node / total_weight
    )


def _modularity(total_weight: float) -> Column:
    """Build the modularity aggregate from each node's intra-community weight (`inside`)."""
    return F.sum(
        F.col("inside") / total_weight
        - F.col("degree") * F.col("volume") / total_weight**2
    )


def _evaluate_clustering(
    send: SendMessagesFn, members: DataFrame, total_weight: float
) -> _Clustering:
    """Score a clustering (node, label, degree, volume) and find each node's best move."""
    weights = _compute_community_weights(send, members, total_weight)
    score = F.col("appeal")
    degree = F.col("degree")
    volume = F.col("volume")
    is_current = F.col("stays")
    candidate = F.when(~is_current, F.struct(score.alias("appeal"), "label"))
    current_volume = _sum_where(is_current, volume)
    # A singleton only moves to a higher-volume community; otherwise two singletons would just swap.
    is_larger = F.struct("volume", "label") > F.struct("degree", "node")
    best = F.when(current_volume > degree, F.max(candidate)).otherwise(
        F.max(F.when(is_larger, candidate))
    )
    nodes = materialize(
        weights.groupBy("node", "degree").agg(
            F.max(F.when(is_current, F.col("label"))).alias("label"),
            current_volume.alias("volume"),
            best["label"].alias("move"),
            (2 * (best["appeal"] - _sum_where(is_current, score)) / total_weight).alias(
                "gain"
            ),
            _sum_where(is_current, F.col("tie") + F.col("loop")).alias("inside"),
        )
    )
    totals = nodes.agg(
        _modularity(total_weight),
        _sum_where(F.col("gain") > 0, F.col("gain")),
        F.max_by("node", F.struct("gain", "node")),
    )
    return _Clustering(nodes, *totals.first())


def _sum_where(condition: Column, value: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0.0))


def _move_nodes(
    graph: Graph,
    send: SendMessagesFn,
    total_weight: float,
    initial_labels: DataFrame | None,
    min_gain: float,
) -> DataFrame | None:
    """Run the Louvain local-moving phase, starting from `initial_labels` or from singletons.

    Returns None if no initial labels were given and no move improved on the singletons.
    """
    degrees = graph.outgoing("weight", "degree")
    if initial_labels is None:
        members = degrees.withColumns(
            {"label": F.col("node"), "volume": F.col("degree")}
        )
    else:
        members = _with_volumes(graph, checkpoint(degrees.join(initial_labels, "node")))
    initial = best = _evaluate_clustering(send, members, total_weight)
    # Simultaneous moves can conflict. When they do, move only one in `sample_interval` nodes,
    # down to just the highest-gain node, whose move alone is guaranteed to improve modularity.
    sample_interval = 1
    for attempt in count():
        if best.promised_gain < min_gain or sample_interval > 2 * graph.size:
            break
        is_sampled = (
            F.pmod(F.xxhash64("node", F.lit(attempt)), F.lit(sample_interval)) == 0
        )
        should_move = (F.col("gain") > 0) & (
            is_sampled | (F.col("node") == best.keenest_node)
        )
        label = (
            F.when(should_move, F.col("move")).otherwise(F.col("label")).alias("label")
        )
        members = _with_volumes(graph, best.nodes.select("node", label, "degree"))
        candidate = _evaluate_clustering(send, members, total_weight)
        gain = candidate.modularity - best.modularity
        if gain <= 0:
            sample_interval *= 2
            continue
        best = candidate
        if gain < min_gain:
            break
    return (
        None
        if best is initial and initial_labels is None
        else best.nodes.select("node", "label")
    )


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source", "target").agg(
        F.sum("weight").cast("double").alias("weight")
    )


def find_communities(
    graph: Graph, initial_labels: DataFrame | None = None, min_gain: float = MIN_GAIN
) -> DataFrame:
    """Return connected communities as (node, label). Edges must be weighted and symmetric."""
    total_weight = graph.edges.agg(F.sum("weight")).first()[0]
    levels, coarse_graph = [], graph
    while total_weight:
        with _with_degrees(coarse_graph).messenger() as send:
            labels = _move_nodes(
                coarse_graph,
                send,
                total_weight,
                None if levels else initial_labels,
                min_gain,
            )
        if labels is None:
            break
        levels.append(labels)
        communities = labels.select(F.col("label").alias("node")).distinct()
        coarse_graph = Graph(
            _merge_parallel_edges(coarse_graph.relabelled_edges(labels)), communities
        )
    if not levels:
        return graph.nodes.withColumn("label", F.col("node"))
    return _split_disconnected_communities(graph, compose_label_mappings(levels))


def _split_disconnected_communities(graph: Graph, labels: DataFrame) -> DataFrame:
    """Split communities that node moves left disconnected. This can only increase modularity."""
    labelled = graph.labelled_edges(labels)
    internal_edges = labelled.filter(F.col("source_label") == F.col("target_label"))
    return connected_components(internal_edges, graph.nodes)


def modularity(graph: Graph, labels: DataFrame) -> float | None:
    """Return the modularity of a clustering at resolution 1, or None if the graph has no edges."""
    weight = F.col("weight")
    is_internal = F.col("source") == F.col("target")
    community_stats = (
        graph.relabelled_edges(labels)
        .groupBy("source")
        .agg(
            F.sum(weight).alias("volume"),
            _sum_where(is_internal, weight).alias("inside"),
        )
    )
    total_weight = F.sum("volume")
    return community_stats.agg(
        F.sum("inside") / total_weight - F.sum(F.col("volume") ** 2) / total_weight**2
    ).first()[0]


def _sample_moves(weights: DataFrame, temperature: Column, seed: Column) -> DataFrame:
    """Return each node's `label` and a sampled `move`, favouring higher scores (`appeal`).

    A node can stay, join a neighbouring community or start a new one. Taking the highest score
    after adding Gumbel noise samples from the Boltzmann distribution (the Gumbel-max trick).
    """

    def gumbel_noise(choice: Column) -> Column:
        return (
            -temperature
            * F.col("degree")
            * F.log(-F.log(uniform("node", choice, seed)))
        )

    is_current, label = F.col("stays"), F.col("label")
    sampled = F.max(
        F.struct((F.col("appeal") + gumbel_noise(label)).alias("appeal"), label)
    )
    is_new_community = gumbel_noise(F.lit("alone")) > sampled["appeal"]
    return weights.groupBy("node", "degree").agg(
        F.max(F.when(is_current, label)).alias("label"),
        _sum_where(is_current, F.col("volume")).alias("volume"),
        F.when(is_new_community, F.xxhash64("node", seed))
        .otherwise(sampled["label"])
        .alias("move"),
        _sum_where(is_current, F.col("tie") + F.col("loop")).alias("inside"),
    )


def _anneal(graph: Graph, initial_labels: DataFrame, seed: int) -> DataFrame:
    """Anneal from `initial_labels` and return the best clustering (node, label) of any replica.

    Only clusterings reached after the first round of moves are considered.
    """

    def replicate(df: DataFrame, *id_columns: str) -> DataFrame:
        df = df.withColumn("copy", F.explode(F.lit(list(range(ANNEALING_REPLICAS)))))
        remapped_ids = {
            name: F.col(name) * ANNEALING_REPLICAS + F.col("copy")
            for name in id_columns
        }
        return df.withColumns(remapped_ids).drop("copy")

    total_weight = graph.edges.agg(F.sum("weight")).first()[0]
    edges = replicate(_with_degrees(graph).edges, "source", "target")
    replicas = Graph(edges, replicate(graph.nodes, "node"))
    replica_id = F.col("node") % ANNEALING_REPLICAS
    members = graph.outgoing("weight", "degree").join(initial_labels, "node")
    members = materialize(replicate(members, "node", "label"))
    candidates = []
    with replicas.messenger() as send:
        for step, temperature in enumerate(TEMPERATURE_SCHEDULE):
            step_seed = F.lit(seed * len(TEMPERATURE_SCHEDULE) + step)
            weights = _compute_community_weights(
                send, _with_volumes(replicas, members), total_weight
            )
            nodes = materialize(
                _sample_moves(
                    weights,
                    temperature * (replica_id + 1) / ANNEALING_REPLICAS,
                    step_seed,
                )
            )
            if step:
                candidates += [
                    (*row, nodes)
                    for row in nodes.groupBy(replica_id)
                    .agg(_modularity(total_weight))
                    .collect()
                ]
            should_move = uniform("node", step_seed) < MOVE_FRACTION
            label = (
                F.when(should_move, F.col("move"))
                .otherwise(F.col("label"))
                .alias("label")
            )
            members = nodes.select("node", label, "degree")
    best_replica, _, nodes = max(
        candidates, key=lambda candidate: (round(candidate[1], 12), candidate[0])
    )
    return nodes.filter(replica_id == best_replica).select(
        F.expr(f"node div {ANNEALING_REPLICAS}").alias("node"), "label"
    )


def _generate_candidate_clusterings(
    graph: Graph, labels: DataFrame, seed: int
) -> Iterator[DataFrame]:
    """Yield candidates by annealing progressively finer subcommunities, then running Louvain."""
    for subcommunities in iter_community_refinements(graph, labels, seed):
        with ScratchScope(labels.sparkSession) as scratch:
            nodes = subcommunities.select(F.col("label").alias("node")).distinct()
            annealed = _anneal(
                Graph(
                    _merge_parallel_edges(graph.relabelled_edges(subcommunities)), nodes
                ),
                labels,
                seed,
            )
            initial_labels = compose_label_mappings([subcommunities, annealed])
            candidate = scratch.keep(
                find_communities(graph, initial_labels, THOROUGH_MIN_GAIN)
            )
        yield candidate


def _find_best_clustering(
    graph: Graph, boroughs: DataFrame
) -> tuple[DataFrame, float | None]:
    """Return the best community labels found and their modularity.

    The search stops when it beats the borough baseline by `WANTED_LEAD` or stalls.
    """
    labels = find_communities(graph)
    best_score, baseline = modularity(graph, labels), modularity(graph, boroughs)
    if best_score is None or best_score >= baseline + WANTED_LEAD:
        return labels, best_score

    def select_best(candidate: DataFrame) -> tuple[DataFrame, float]:
        score = modularity(graph, candidate)
        return (
            (candidate, score) if score > best_score + 1e-12 else (labels, best_score)
        )

    for initial_labels in (labels, boroughs):
        labels, best_score = select_best(
            find_communities(graph, initial_labels, THOROUGH_MIN_GAIN)
        )
    seeds, stalled_rounds = count(), 0
    while best_score < baseline + WANTED_LEAD and stalled_rounds < MAX_STALLED_ROUNDS:
        previous_score = best_score
        for candidate in _generate_candidate_clusterings(graph, labels, next(seeds)):
            labels, best_score = select_best(candidate)
            if best_score >= baseline + WANTED_LEAD:
                break
        stalled_rounds = 0 if best_score > previous_score else stalled_rounds + 1
    if best_score < baseline + WANTED_LEAD:
        log.warning(
            "the best areas found score %s, and the boroughs %s", best_score, baseline
        )
    return labels, best_score


def find_service_areas(trips: DataFrame) -> tuple[DataFrame, float | None]:
    """Return each location's trip count and community, along with the overall modularity.

    Each community is named after its lexicographically smallest location.
    """
    routes = compute_route_weights(
        trips.filter(F.col("pu_location") != F.col("do_location"))
    )
    locations, edges = index_locations(routes)
    graph = Graph(_merge_parallel_edges(symmetrize_edges(edges)), locations)
    boroughs = locations.select(
        "node", F.xxhash64(extract_borough("location")).alias("label")
    )
    with ScratchScope(trips.sparkSession) as scratch:
        labels, score = _find_best_clustering(graph, boroughs)
        labels = scratch.keep(labels)

    degrees = graph.outgoing("weight", "trips").withColumn(
        "trips", F.col("trips").cast("bigint")
    )
    members = checkpoint(locations.join(labels, "node").join(degrees, "node"))
    community_names = members.groupBy("label").agg(F.min("location").alias("first"))
    areas = lookup_join(
        members, community_names, "label", {"label": {"first": "community"}}
    )
    return areas.select("location", "trips", "community"), score


def location_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide the city into service areas within which most trips stay."""
    areas, score = find_service_areas(
        distinct_records(read_table(spark, data_dir, "raw_trips"))
    )
    save_metrics(
        spark, f"{new_scratch_path(spark, 'areas')}/quality.json", {"modularity": score}
    )
    return areas
