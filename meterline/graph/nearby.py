"""Single-linkage clustering of addresses that geocode within metres of each other into places.

To avoid pairwise comparisons, points are assigned to a grid fine enough that all points in a cell
are within the linking distance, so only links between neighbouring cells need checking. Bounding
boxes resolve most cell pairs; the rest are recursively split into quadrants and checked again.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import count, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import record
from meterline.functions.geometry import (
    CITY_BOUNDS,
    KM_PER_DEGREE,
    BoundingBox,
    great_circle_km,
    haversine_km,
)
from meterline.operators.geocoding import newest_points
from meterline.operators.graphs import connected_components
from meterline.operators.joins import lookup_join
from meterline.sources.scratch import checkpoint, materialize
from meterline.sources.tables import read_table

_CELL_PAIR_KEY = ["source", "target"]


@dataclass(frozen=True)
class _Grid:
    """A spatial grid whose cell diagonal is shorter than the linking distance.

    The number of cells per degree is a power of two, so scaling a coordinate is exact and repeated
    subdivision eventually separates any two distinct points.
    """

    per_longitude: float
    per_latitude: float
    reach_east: int
    reach_north: int

    @classmethod
    def for_distance(cls, within_km: float, area: BoundingBox) -> _Grid:
        side_km = within_km / math.sqrt(2)
        min_longitude_km, max_longitude_km = area.longitude_km
        cells_per_longitude, cells_per_latitude = (
            2.0 ** math.ceil(math.log2(km / side_km))
            for km in (max_longitude_km, KM_PER_DEGREE)
        )
        # The margin allows for a great-circle path being slightly shorter than one along a parallel.
        search_radius_km = 1.01 * within_km
        return cls(
            cells_per_longitude,
            cells_per_latitude,
            math.ceil(search_radius_km / min_longitude_km * cells_per_longitude),
            math.ceil(search_radius_km / KM_PER_DEGREE * cells_per_latitude),
        )

    def box(self, depth: int = 0) -> Column:
        """Return the (x, y) box containing a point after halving the cell size `depth` times."""
        return record(
            x=F.floor(F.col("longitude") * (self.per_longitude * 2**depth)),
            y=F.floor(F.col("latitude") * (self.per_latitude * 2**depth)),
        )

    def later_neighbours(self, cell: Column) -> Column:
        """Return the cells in search range that sort after `cell`, so each pair appears once."""
        offsets = product(
            range(self.reach_east + 1), range(-self.reach_north, self.reach_north + 1)
        )
        forward_offsets = [offset for offset in offsets if offset > (0, 0)]
        return F.array(
            *[record(x=cell["x"] + dx, y=cell["y"] + dy) for dx, dy in forward_offsets]
        )


def _cell_node_id(cell: Column) -> Column:
    return cell["x"] * 2**32 + cell["y"]


def _split_into_quadrants(box: Column) -> Column:
    corners = product((0, 1), repeat=2)
    return F.array(
        *[record(x=2 * box["x"] + x, y=2 * box["y"] + y) for x, y in corners]
    )


def _compute_extents(points: DataFrame, box: Column) -> DataFrame:
    """Compute the bounds of the points in each box and the latitude of a westernmost point."""
    extent = record(
        west=F.min("longitude"),
        east=F.max("longitude"),
        south=F.min("latitude"),
        north=F.max("latitude"),
        west_latitude=F.min_by("latitude", "longitude"),
    )
    return checkpoint(points.groupBy(box.alias("box")).agg(extent.alias("extent")))


def _classify_box_pairs(
    pairs: DataFrame, extents: DataFrame, within_km: float
) -> DataFrame:
    """Keep the box pairs (`a`, `b`) that may be in range, flagging confirmed ones as `linked`."""
    a, b = F.col("a_extent"), F.col("b_extent")

    def gap(low: str, high: str) -> Column:
        return F.greatest(a[low] - b[high], b[low] - a[high], F.lit(0.0))

    def max_abs_latitude(extent: Column) -> Column:
        return F.greatest(F.abs(extent["south"]), F.abs(extent["north"]))

    lower_bound_km = haversine_km(
        gap("west", "east"),
        gap("south", "north"),
        max_abs_latitude(a),
        max_abs_latitude(b),
    )
    sample_distance_km = great_circle_km(
        a["west"], a["west_latitude"], b["west"], b["west_latitude"]
    )
    return materialize(
        pairs.join(extents.toDF("b", "b_extent"), "b")
        .join(extents.toDF("a", "a_extent"), "a")
        .filter(lower_bound_km <= within_km)
        .select(
            *_CELL_PAIR_KEY, "a", "b", (sample_distance_km <= within_km).alias("linked")
        )
    )


def _find_linked_cells(points: DataFrame, grid: _Grid, within_km: float) -> DataFrame:
    """Return edges between cells that have a pair of points at most `within_km` apart."""
    extents = _compute_extents(points, grid.box())
    pairs = (
        extents.select(F.col("box").alias("a"))
        .withColumn("b", F.explode(grid.later_neighbours(F.col("a"))))
        .withColumns(
            {"source": _cell_node_id(F.col("a")), "target": _cell_node_id(F.col("b"))}
        )
    )
    edges = []
    for depth in count(1):
        classified = _classify_box_pairs(pairs, extents, within_km)
        edges.append(classified.filter("linked").select(*_CELL_PAIR_KEY).distinct())
        undecided = checkpoint(classified.join(edges[-1], _CELL_PAIR_KEY, "left_anti"))
        if undecided.isEmpty():
            break
        cells = undecided.select(
            F.explode(F.array(*_CELL_PAIR_KEY)).alias("node")
        ).distinct()
        flagged_cells = cells.withColumn("undecided", F.lit(True))
        flagged_points = lookup_join(
            points, flagged_cells, "node", {"node": {"undecided": "undecided"}}
        )
        points = checkpoint(
            flagged_points.filter("undecided").select("node", "longitude", "latitude")
        )
        extents = _compute_extents(points, grid.box(depth))
        pairs = undecided.drop("linked")
        for side in ("a", "b"):
            pairs = pairs.withColumn(
                side, F.explode(_split_into_quadrants(F.col(side)))
            )
    return reduce(DataFrame.union, edges)


def group_nearby(
    points: DataFrame,
    name_column: str,
    within_km: float = 0.015,
    area: BoundingBox = CITY_BOUNDS,
) -> DataFrame:
    """Cluster the points in `area` by proximity.

    Each point gets its cluster's smallest `name_column` value as `place` and its size as `members`.
    """
    grid = _Grid.for_distance(within_km, area)
    points = materialize(
        points.filter(area.contains()).withColumn("node", _cell_node_id(grid.box()))
    )
    cells = points.select("node").distinct()
    labels = connected_components(_find_linked_cells(points, grid, within_km), cells)
    labelled = checkpoint(
        lookup_join(points, labels, "node", {"node": {"label": "label"}})
    )
    places = labelled.groupBy("label").agg(
        F.min(name_column).alias("first"), F.count("*").alias("size")
    )
    clustered = lookup_join(
        labelled, places, "label", {"label": {"first": "place", "size": "members"}}
    )
    return clustered.select(name_column, "place", "members")


def merge_nearby_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group addresses into places by transitively linking latest geocodes within 15 metres."""
    points = newest_points(read_table(spark, data_dir, "geocoder_replies"))
    return group_nearby(points, "query_text")
