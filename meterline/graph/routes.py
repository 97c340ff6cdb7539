"""Convert routes between location strings into edges between integer node IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.geocoding import get_distinct_locations
from meterline.operators.joins import lookup_join
from meterline.operators.ordering import with_row_number
from meterline.schema import ROUTE_COLUMNS
from meterline.sources.scratch import checkpoint, materialize


def compute_route_weights(trips: DataFrame) -> DataFrame:
    """Count trips per route as `weight`, excluding routes with a null endpoint."""
    return (
        trips.dropna(subset=ROUTE_COLUMNS)
        .groupBy(*ROUTE_COLUMNS)
        .agg(F.count("*").alias("weight"))
    )


def index_locations(routes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split routes into locations (location, node) and edges (source, target, other columns).

    Location strings can be thousands of characters long, so iterative algorithms shuffle integer
    IDs instead. IDs follow the sort order of the strings.
    """
    routes = checkpoint(routes)
    distinct_locations = get_distinct_locations(routes).toDF("location")
    locations = materialize(
        with_row_number(distinct_locations, [], ["location"], "node")
    )
    lookups = {"pu_location": {"node": "source"}, "do_location": {"node": "target"}}
    return locations, lookup_join(routes, locations, "location", lookups).drop(
        *ROUTE_COLUMNS
    )
