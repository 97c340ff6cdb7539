"""Loading stage: enrich encoded trips with addresses and coordinates, and load the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import any_of, column
from meterline.functions.places import is_known_address
from meterline.operators.encoding import LOCATION, get_domain_codes
from meterline.operators.geocoding import coordinate_column_names
from meterline.operators.joins import is_small, lookup_join, require_unique
from meterline.schema import TRIP_END_PREFIXES, PICKUP_TIME
from meterline.session import run_concurrently
from meterline.sources.stored_table import month_partition
from meterline.sources.tables import read_table
from meterline.sources.warehouse import CatalogWarehouse, Warehouse

TRIPS_TABLE = "trips"
LOOKUP_TABLE = "lookup_table"

ENRICHMENT_COLUMNS = (
    "do_location_address",
    "pu_location_address",
    "do_longitude",
    "do_latitude",
    "pu_longitude",
    "pu_latitude",
)

# Hidden column that counts the trip endpoints populated by a backfill.
FILLED_ENDS = "filled_ends"

LOADED_COLUMNS = (*ENRICHMENT_COLUMNS, FILLED_ENDS)


def lacks_point(end: str) -> Column:
    """Return whether an enriched trip's endpoint has a known address but a null coordinate."""
    has_null_coordinate = any_of(
        F.col(name).isNull() for name in coordinate_column_names(end).values()
    )
    return is_known_address(f"{end}_location_address") & has_null_coordinate


def enrich(trips: DataFrame, codes: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add the `ENRICHMENT_COLUMNS` to encoded trips without dropping or duplicating rows.

    Joining the codes to the gazetteer first reduces the lookup joins on trips from four to two.
    """
    location_codes = get_domain_codes(codes, LOCATION)
    location_lookup = location_codes.join(
        gazetteer, F.col("original_value") == F.col("city"), "left"
    ).select("imputed_value", "original_value", "longitude", "latitude")
    is_broadcastable, *_ = run_concurrently(
        trips.sparkSession,
        lambda: is_small(location_lookup),
        lambda: require_unique(location_codes, ["imputed_value"], "location codes"),
        lambda: require_unique(gazetteer, ["city"], "gazetteer cities"),
    )
    output_cols = {
        f"{end}_location": {
            "original_value": f"{end}_location_address",
            **coordinate_column_names(end),
        }
        for end in TRIP_END_PREFIXES
    }
    enriched = lookup_join(
        trips, location_lookup, "imputed_value", output_cols, small=is_broadcastable
    )
    return enriched.select(*map(column, trips.columns), *ENRICHMENT_COLUMNS)


def load_trips(
    warehouse: Warehouse,
    trips: DataFrame,
    codes: DataFrame,
    gazetteer: DataFrame,
    trips_table: str = TRIPS_TABLE,
    lookup_table: str = LOOKUP_TABLE,
) -> dict[str, bool]:
    """Load the enriched trips and their location codes. Says for each table if it was new."""
    enriched = enrich(trips, codes, gazetteer)
    created = run_concurrently(
        warehouse.spark,
        lambda: warehouse.load(trips_table, enriched, month_partition(PICKUP_TIME)),
        lambda: warehouse.load(lookup_table, get_domain_codes(codes, LOCATION)),
    )
    return dict(zip((trips_table, lookup_table), created, strict=True))


def load_archive(spark: SparkSession, data_dir: str) -> CatalogWarehouse:
    """Load the archived encoded trips from `data_dir` into a new warehouse."""
    warehouse = CatalogWarehouse.scratch(spark)
    load_trips(
        warehouse,
        read_table(spark, data_dir, "coded_trips"),
        read_table(spark, data_dir, "saved_codes"),
        read_table(spark, data_dir, "gps_cache"),
    )
    return warehouse


def enrich_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add addresses and coordinates to the archived trips, load them, and read the table back."""
    return load_archive(spark, data_dir).read(TRIPS_TABLE)
