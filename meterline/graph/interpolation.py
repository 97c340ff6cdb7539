"""Interpolation of missing coordinates from neighbouring locations in the trip graph.

Each location without coordinates is placed at the trip-weighted mean of its neighbours, which
gives one sparse, symmetric linear system per axis. It is solved with the Chronopoulos-Gear variant
of conjugate gradients, which needs one global aggregation per iteration, using two averaging passes
as the preconditioner. Averaging alone would take O(n^2) iterations on a chain of n locations.

Every iteration sends the values of all nodes in the system. Nodes with few neighbours, such as
most street addresses, are therefore eliminated first and recovered by back substitution.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meterline.functions.geometry import CITY_BOUNDS, BoundingBox
from meterline.functions.places import is_known_address
from meterline.graph.elimination import eliminate_nodes, merge_edges, back_substitute
from meterline.graph.routes import index_locations, compute_route_weights
from meterline.operators.cleaning import distinct_records
from meterline.operators.graphs import Graph, SendMessagesFn, symmetrize_edges, own
from meterline.operators.joins import lookup_join
from meterline.sources.scratch import checkpoint, materialize
from meterline.sources.tables import read_table

AXES = ("longitude", "latitude")

# The solver converges once every node is within this distance (0.1 mm) of its neighbours' mean.
TOLERANCE_DEGREES = 1e-9


@dataclass
class _ConjugateGradientAxis:
    """The conjugate-gradient recurrence for one axis. Vectors are stored as state columns."""

    name: str
    step_size: float = 0.0
    residual_norm: float = 0.0

    def __getitem__(self, vector: str) -> Column:
        return F.col(f"{self.name}_{vector}")

    def named(self, **vectors: Column) -> dict[str, Column]:
        return {f"{self.name}_{vector}": value for vector, value in vectors.items()}

    @property
    def gap(self) -> Column:
        """The degree-normalised residual: the signed distance to the mean of the neighbours."""
        return self["residual"] / F.col("degree")

    def correction(self) -> dict[str, Column]:
        """Aggregate messages into the preconditioned residual: own gap plus mean neighbour gap."""
        contribution = F.when(F.col("own"), self["residual"]).otherwise(
            F.col("weight") * self.gap
        )
        return self.named(correction=F.sum(contribution) / own("degree"))

    def response(self) -> dict[str, Column]:
        """Aggregate messages into the product of the system matrix and the correction vector."""
        matrix_entry = F.when(F.col("own"), F.col("degree")).otherwise(-F.col("weight"))
        return self.named(response=F.sum(matrix_entry * self["correction"]))

    def totals(self) -> dict[str, Column]:
        return self.named(
            norm=F.sum(self["residual"] * self["correction"]),
            curvature=F.sum(self["response"] * self["correction"]),
        )

    def advance(self, totals: Row) -> dict[str, Column]:
        """Advance one iteration using the current `totals` and return the updated vectors."""
        norm = totals[f"{self.name}_norm"]
        curvature = totals[f"{self.name}_curvature"]
        momentum = norm / self.residual_norm if self.step_size else 0.0
        if momentum:
            curvature -= momentum * norm / self.step_size
        self.step_size = norm / curvature if curvature > 0 else 0.0
        self.residual_norm = norm
        direction = self["correction"] + momentum * self["direction"]
        direction_matvec = self["response"] + momentum * self["effect"]
        return self.named(
            offset=self["offset"] + self.step_size * direction,
            residual=self["residual"] - self.step_size * direction_matvec,
            direction=direction,
            effect=direction_matvec,
        )


def _solve(
    send: SendMessagesFn, state: DataFrame, axes: list[_ConjugateGradientAxis]
) -> DataFrame:
    """Iterate until the offsets converge and the `reached` flag stops propagating."""
    passthrough_aggs = {name: own(name) for name in state.columns if name != "node"}
    correction_aggs = passthrough_aggs | {"reached": F.max("reached")}
    response_aggs = correction_aggs | {"was_reached": own("reached")}
    global_aggs = {
        "spreading": F.bool_or(F.col("reached") != F.col("was_reached")),
        "error": F.max(F.greatest(*[F.abs(axis.gap) for axis in axes])),
    }
    for axis in axes:
        correction_aggs |= axis.correction()
        response_aggs |= (
            axis.named(correction=own(axis["correction"])) | axis.response()
        )
        global_aggs |= axis.totals()
    correction_aggs, response_aggs, global_aggs = map(
        _alias_columns, (correction_aggs, response_aggs, global_aggs)
    )
    while True:
        state = send(state).groupBy("node").agg(*correction_aggs)
        state = checkpoint(send(state).groupBy("node").agg(*response_aggs))
        totals = state.agg(*global_aggs).first()
        if not totals["spreading"] and (totals["error"] or 0.0) <= TOLERANCE_DEGREES:
            return state
        state = state.withColumns(reduce(or_, [axis.advance(totals) for axis in axes]))


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [value.alias(name) for name, value in columns.items()]


def _solve_offsets(edges: DataFrame) -> DataFrame:
    """Iteratively solve for the offsets of the nodes that are reachable from an anchor."""
    axes = [_ConjugateGradientAxis(name) for name in AXES]
    is_anchor_edge = F.col("source").isNull()
    initial_aggs = {"degree": F.sum("weight"), "reached": F.bool_or(is_anchor_edge)}
    for axis in axes:
        zero = F.lit(0.0)
        rhs = F.coalesce(F.sum(axis.name), zero)
        initial_aggs |= axis.named(
            offset=zero, residual=rhs, direction=zero, effect=zero
        )
    state = checkpoint(
        edges.groupBy(F.col("target").alias("node")).agg(*_alias_columns(initial_aggs))
    )
    graph = Graph(
        edges.filter(~is_anchor_edge).select("source", "target", "weight"), state
    )
    offsets = [axis["offset"].alias(axis.name) for axis in axes]
    with graph.messenger() as send:
        return _solve(send, state, axes).filter("reached").select("node", *offsets)


def interpolate(
    edges: DataFrame, anchors: DataFrame, origin: tuple[float, float]
) -> DataFrame:
    """Interpolate coordinates for non-anchor nodes reachable from an anchor via weighted edges.

    Points are computed as offsets from `origin`, which should be nearby to preserve precision.
    """
    lookup_columns = {
        "source": dict(zip(AXES, AXES, strict=True)),
        "target": {"node": "anchored_target"},
    }
    joined_edges = lookup_join(symmetrize_edges(edges), anchors, "node", lookup_columns)
    origin_by_axis = dict(zip(AXES, origin, strict=True))
    system_edges = joined_edges.filter(F.col("anchored_target").isNull()).select(
        F.when(F.col(AXES[0]).isNull(), F.col("source")).alias("source"),
        "target",
        "weight",
        *[
            (F.col("weight") * (F.col(name) - origin_by_axis[name])).alias(name)
            for name in AXES
        ],
    )
    reduced_edges, passes = eliminate_nodes(
        materialize(merge_edges(system_edges, AXES)), AXES
    )
    offsets = back_substitute(_solve_offsets(reduced_edges), passes, AXES)
    return offsets.withColumns(
        {name: F.col(name) + origin_by_axis[name] for name in AXES}
    )


def estimate_points(
    trips: DataFrame, gazetteer: DataFrame, area: BoundingBox = CITY_BOUNDS
) -> DataFrame:
    """Return each location's gazetteer coordinates if within `area`, else an estimate or null."""
    is_valid_route = (
        (F.col("pu_location") != F.col("do_location"))
        & is_known_address("pu_location")
        & is_known_address("do_location")
    )
    locations, edges = index_locations(
        compute_route_weights(trips.filter(is_valid_route))
    )
    valid_entries = gazetteer.filter(area.contains()).withColumnRenamed(
        "city", "location"
    )
    anchors = checkpoint(
        locations.join(valid_entries, "location").select("node", *AXES)
    )
    points = anchors.withColumn("anchored", F.lit(True)).unionByName(
        interpolate(edges, anchors, area.centre), allowMissingColumns=True
    )
    location_points = locations.join(points, "node", "left").fillna({"anchored": False})
    return location_points.select("location", "anchored", *AXES)


def infer_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing or incorrectly geocoded coordinates from the trips between locations."""
    trips = distinct_records(read_table(spark, data_dir, "raw_trips"))
    return estimate_points(trips, read_table(spark, data_dir, "gps_cache"))
