"""Table schemas and column names shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


PICKUP_TIME = "lpep_pickup_datetime"
DROPOFF_TIME = "lpep_dropoff_datetime"

# Raw meter record. Timestamps are unparsed strings and locations have the format "Borough,Zone".
TRIP_SCHEMA = build_schema(
    vendor=StringType(),
    lpep_pickup_datetime=StringType(),
    lpep_dropoff_datetime=StringType(),
    store_and_fwd_flag=StringType(),
    rate_type=StringType(),
    pu_location=StringType(),
    do_location=StringType(),
    passenger_count=DoubleType(),
    trip_distance=DoubleType(),
    fare_amount=DoubleType(),
    extra=DoubleType(),
    tip_amount=DoubleType(),
    total_amount=DoubleType(),
    payment_type=StringType(),
    trip_type=StringType(),
    congestion_surcharge=DoubleType(),
)
TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)
MEASURE_COLUMNS = tuple(
    field.name for field in TRIP_SCHEMA if field.dataType == DoubleType()
)

# Column name prefixes for dropoff and pickup.
TRIP_END_PREFIXES = ("do", "pu")
ROUTE_COLUMNS = ("pu_location", "do_location")

# Records have no primary key. Corrections and reversals match the original trip on these columns.
TRIP_KEY = ("vendor", PICKUP_TIME, DROPOFF_TIME, *ROUTE_COLUMNS)

# Meter record from the live feed, with ingestion metadata.
ARRIVAL_SCHEMA = StructType(
    [*build_schema(arrival_id=LongType(), arrived_at=TimestampNTZType()), *TRIP_SCHEMA]
)

# Sort key that puts feed records in arrival order.
ARRIVAL_METADATA_COLUMNS = ("arrived_at", "arrival_id")

# Code table: `imputed_value` is the code for `original_value` in the domain `column_name`.
CODE_SCHEMA = build_schema(
    column_name=StringType(), original_value=StringType(), imputed_value=LongType()
)

# Gazetteer (coordinate lookup table): `city` holds the full location string.
GAZETTEER_SCHEMA = build_schema(
    city=StringType(), longitude=DoubleType(), latitude=DoubleType()
)


class SchemaError(ValueError):
    """Raised when a table lacks the columns, types or unique keys that a job requires."""


def require_columns(df: DataFrame, required_fields: Iterable[StructField]) -> None:
    """Raise one `SchemaError` listing any required columns that are missing or mistyped."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in required_fields:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is absent")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, expected {expected_type}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
