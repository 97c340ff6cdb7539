"""Coordinate maintenance: gazetteer audits, gazetteer upserts and trip backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import any_of, column, total
from meterline.functions.geometry import CITY_BOUNDS, BoundingBox
from meterline.functions.places import is_known_address, to_query_text
from meterline.operators.cleaning import distinct_records, nan_to_null
from meterline.operators.geocoding import (
    get_geocodable_addresses,
    newest_points,
    coordinate_column_names,
)
from meterline.operators.joins import lookup_join
from meterline.plans.gazetteer import load_gazetteer, gazetteer_output
from meterline.plans.load import (
    ENRICHMENT_COLUMNS,
    FILLED_ENDS,
    TRIPS_TABLE,
    lacks_point,
    load_archive,
)
from meterline.schema import DROPOFF_TIME, TRIP_END_PREFIXES, PICKUP_TIME, ROUTE_COLUMNS
from meterline.sources.outputs import VersionedOutput
from meterline.sources.scratch import checkpoint, new_scratch_path
from meterline.sources.stored_table import month_partition
from meterline.sources.tables import read_table
from meterline.sources.warehouse import CatalogWarehouse

_COORDINATE_COLUMNS = ("longitude", "latitude")


def find_gazetteer_issues(
    gazetteer: DataFrame, trips: DataFrame, area: BoundingBox = CITY_BOUNDS
) -> DataFrame:
    """Return each address's coordinate status along with its pickup and dropoff counts."""
    trip_counts = (
        trips.select(F.posexplode(F.array(*ROUTE_COLUMNS)).alias("end", "address"))
        .filter(F.col("address").isNotNull())
        .groupBy("address")
        .agg(
            F.count_if(F.col("end") == 0).alias("pickups"),
            F.count_if(F.col("end") == 1).alias("dropoffs"),
        )
    )
    entries = nan_to_null(gazetteer).withColumn("address", F.col("city"))
    duplicate_counts = (
        entries.dropna()
        .groupBy(*_COORDINATE_COLUMNS)
        .agg((F.count("*") - 1).alias("sharing"))
    )
    lookup_columns = {"latitude": {"sharing": "sharing"}}
    status = (
        F.when(~is_known_address("address"), "unknown")
        .when(F.col("city").isNull(), "absent")
        .when(F.col("longitude").isNull() | F.col("latitude").isNull(), "no_point")
        .when(~area.contains(), "outside")
        .when(F.col("sharing") > 0, "shared")
        .otherwise("ok")
    )
    count_columns = ["sharing", "pickups", "dropoffs"]
    return (
        lookup_join(
            entries, duplicate_counts, "latitude", lookup_columns, within=["longitude"]
        )
        .join(trip_counts, "address", "full")
        .fillna(0, count_columns)
        .select("address", status.alias("status"), *count_columns)
    )


def _get_latest_points(replies: DataFrame) -> DataFrame:
    return newest_points(replies).select(
        "query_text", F.struct(*_COORDINATE_COLUMNS).alias("fresh")
    )


def upsert_gazetteer(
    gazetteer: DataFrame, trips: DataFrame, replies: DataFrame
) -> DataFrame:
    """Upsert the latest geocoded coordinates for existing entries and for addresses in `trips`."""
    cached = nan_to_null(gazetteer).select(
        "city", F.struct(*_COORDINATE_COLUMNS).alias("cached")
    )
    action = (
        F.when(F.col("cached").isNull(), "inserted")
        .when(F.col("fresh") != F.col("cached"), "updated")
        .otherwise("kept")
    )
    return (
        cached.join(get_geocodable_addresses(trips).toDF("city"), "city", "full")
        .join(
            _get_latest_points(replies),
            to_query_text("city") == F.col("query_text"),
            "left",
        )
        .withColumn("point", F.coalesce("fresh", "cached"))
        .filter(F.col("point").isNotNull())
        .select("city", "point.*", action.alias("action"))
    )


def refresh_saved_gazetteer(
    output: VersionedOutput,
    trips: DataFrame,
    replies: DataFrame,
    cache: DataFrame | None = None,
) -> VersionedOutput:
    """Save the result of `upsert_gazetteer` as the next (or first) version of `output`."""
    return output.save(upsert_gazetteer(load_gazetteer(output, cache), trips, replies))


def backfill_points(
    warehouse: CatalogWarehouse, replies: DataFrame, trips_table: str = TRIPS_TABLE
) -> list[str]:
    """Backfill missing pickup and dropoff coordinates of loaded trips from the latest geocodes.

    Only pickup-month partitions with a trip to update are rewritten, each in a single operation.
    Returns the first day of each rewritten month.
    """
    latest_points = checkpoint(_get_latest_points(replies))
    join_keys = {
        f"_{end}_request": F.when(
            lacks_point(end), to_query_text(f"{end}_location_address")
        )
        for end in TRIP_END_PREFIXES
    }
    lookup_columns = {
        f"_{end}_request": {"fresh": f"_{end}_point"} for end in TRIP_END_PREFIXES
    }
    matched_points = {end: F.col(f"_{end}_point") for end in TRIP_END_PREFIXES}
    filled_count = total(
        point.isNotNull().cast("int") for point in matched_points.values()
    )

    def join_latest_points(trips: DataFrame) -> DataFrame:
        return lookup_join(
            trips.withColumns(join_keys), latest_points, "query_text", lookup_columns
        )

    month = month_partition(PICKUP_TIME)
    incomplete_trips = warehouse.read(trips_table).filter(
        any_of(map(lacks_point, TRIP_END_PREFIXES))
    )
    affected_months = (
        join_latest_points(incomplete_trips)
        .filter(filled_count > 0)
        .select(month)
        .distinct()
    )
    months = sorted(row[0] for row in affected_months.collect())
    if not months:
        return months

    files_table = warehouse.files_table(trips_table)
    if FILLED_ENDS not in warehouse.read(files_table).columns:
        table = warehouse.identifier(files_table)
        warehouse.spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({FILLED_ENDS} int)")
    trips = warehouse.read_partitions(trips_table, months)
    updates = {
        name: F.coalesce(point[axis], name)
        for end, point in matched_points.items()
        for axis, name in coordinate_column_names(end).items()
    }
    updates[FILLED_ENDS] = F.coalesce(FILLED_ENDS, F.lit(0)) + filled_count
    backfilled = (
        join_latest_points(trips)
        .withColumns(updates)
        .select(*map(column, trips.columns))
    )
    warehouse.replace_partitions(trips_table, month, months, backfilled)
    return months


def audit_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations whose coordinates are missing, outside the city or shared with others."""
    trips = distinct_records(read_table(spark, data_dir, "raw_trips"))
    return find_gazetteer_issues(read_table(spark, data_dir, "gps_cache"), trips)


def refresh_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest geocoder replies into the cached gazetteer and save the result."""
    return refresh_saved_gazetteer(
        gazetteer_output(spark, new_scratch_path(spark, "gazetteer")),
        read_table(spark, data_dir, "raw_trips"),
        read_table(spark, data_dir, "geocoder_replies"),
        read_table(spark, data_dir, "gps_cache"),
    ).read()


def backfill_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive, backfill coordinates from later replies and return the updated trips."""
    warehouse = load_archive(spark, data_dir)
    months = backfill_points(warehouse, read_table(spark, data_dir, "geocoder_replies"))
    trips = warehouse.read_partitions(TRIPS_TABLE, months)
    if not months:
        trips = trips.withColumn(FILLED_ENDS, F.lit(0))
    backfilled = trips.filter(F.col(FILLED_ENDS) > 0)
    return backfilled.select(
        PICKUP_TIME, DROPOFF_TIME, *ENRICHMENT_COLUMNS, FILLED_ENDS
    )
