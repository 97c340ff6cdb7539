"""Test helpers for building small DataFrames and comparing results regardless of row order."""

import io
import math
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterline.jobs import get_job_sql, prepend_shared_ctes
from meterline.schema import ARRIVAL_SCHEMA, TRIP_SCHEMA

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

DEFAULT_TRIP = {
    "vendor": "Acme Cabs, Inc.",
    "lpep_pickup_datetime": "2023-11-01 08:00:00",
    "lpep_dropoff_datetime": "2023-11-01 08:10:00",
    "store_and_fwd_flag": "N",
    "rate_type": "Metered",
    "pu_location": "North,Mill Lane",
    "do_location": "South,Quay",
    "passenger_count": 1.0,
    "trip_distance": 3.0,
    "fare_amount": 10.0,
    "extra": 0.5,
    "tip_amount": 2.0,
    "total_amount": 12.5,
    "payment_type": "Card",
    "trip_type": "Street-hail",
    "congestion_surcharge": None,
}


def trip(**overrides):
    return DEFAULT_TRIP | overrides


def timed(start, seconds=600):
    """Return a trip's pickup and dropoff timestamp fields as strings."""
    start = datetime.fromisoformat(start) if isinstance(start, str) else start
    end = start + timedelta(seconds=seconds)
    return {"lpep_pickup_datetime": str(start), "lpep_dropoff_datetime": str(end)}


def table(spark, schema, rows):
    """Create a DataFrame from dicts or tuples, using a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_raw_df(spark, trips):
    return table(spark, TRIP_SCHEMA, trips)


def create_feed_df(spark, arrivals):
    """Create a feed DataFrame from (arrival time, trip) pairs, with sequential IDs from 1."""
    rows = [
        record
        | {"arrival_id": arrival_id, "arrived_at": datetime.fromisoformat(arrived_at)}
        for arrival_id, (arrived_at, record) in enumerate(arrivals, 1)
    ]
    return table(spark, ARRIVAL_SCHEMA, rows)


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return 1, float(f"{value:.9g}")
    return (0, 0) if value is None else (1, value)


def collect_sorted_rows(df):
    """Collect the DataFrame's rows as tuples, sorted with nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(df, expected):
    """Assert that `df` has exactly the expected rows, in any order, with a 1e-9 float tolerance."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(data_dir, query):
    """Run a DuckDB query over a data directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            # Parquet statistics exclude NaN, so DuckDB would otherwise assume none are present.
            scan = f"read_parquet('{path}', can_have_nan = true)"
            connection.execute(f"CREATE VIEW {path.stem} AS FROM {scan}")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def sql_rows(data_dir, query):
    """Run a query that may reference the shared CTEs and return its rows."""
    return run_sql(data_dir, prepend_shared_ctes(query))[1]


def assert_matches_sql(job, spark, data_dir):
    expected_columns, expected_rows = run_sql(data_dir, get_job_sql(job))
    result = job(spark, data_dir)
    assert result.columns == expected_columns
    assert_rows(result, expected_rows)


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_file_mtimes(directory):
    """Map each file under a directory to its mtime, to check that a run modified nothing."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


class SpyGeocoder:
    """Delegates requests to another geocoder and records the addresses in each call."""

    def __init__(self, geocoder):
        self.geocoder = geocoder
        self.chunk_addresses = geocoder.chunk_addresses
        self.asked = []

    def ask(self, requests):
        self.asked.append([row["address"] for row in requests.collect()])
        return self.geocoder.ask(requests)
