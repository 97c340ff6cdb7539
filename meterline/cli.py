"""Command-line interface for running the main pipeline's stages or a single built-in job."""

from __future__ import annotations

import argparse
import json
import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterline.ingest.deliveries import read_lines
from meterline.ingest.transfer import read_typed_csv
from meterline.ingest.wide_csv import WideCsvFile, clean_and_load
from meterline.jobs import all_jobs
from meterline.plans.load import LOOKUP_TABLE, TRIPS_TABLE
from meterline.plans.run import STAGES, TripPipeline
from meterline.schema import GAZETTEER_SCHEMA, TRIP_SCHEMA
from meterline.session import build_session
from meterline.sources.geocoders import (
    URL_ENV_VAR,
    Geocoder,
    OfflineGeocoder,
    RecordedGeocoder,
    geocoder_from_env,
)
from meterline.sources.scratch import materialize
from meterline.sources.warehouse import CatalogWarehouse, JdbcWarehouse, Warehouse

# Read database credentials from the environment to keep them out of process listings.
CREDENTIAL_ENV_VARS = {"user": "WAREHOUSE_USER", "password": "WAREHOUSE_PASSWORD"}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("meterline").setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    batch_parser = argparse.ArgumentParser(add_help=False)
    batch_parser.add_argument("--input", required=True, help="folder or file of trips")
    batch_parser.add_argument(
        "--output", required=True, help="folder for the outputs of all stages"
    )
    batch_parser.add_argument(
        "--time-format", help="Spark pattern of the times, or the word infer"
    )
    batch_parser.add_argument("--trips-table", default=TRIPS_TABLE)
    batch_parser.add_argument(
        "--database", help="catalog database, or schema of the SQL database"
    )
    batch_parser.add_argument(
        "--jdbc-url", help="load this SQL database instead of the catalog"
    )

    subparsers.add_parser(
        "clean-csv",
        parents=[batch_parser],
        help="clean and load one CSV file with further columns",
    ).set_defaults(command=_clean_csv)

    run_parser = subparsers.add_parser(
        "run",
        parents=[batch_parser],
        help="clean, geocode, load and report on a batch of trips",
    )
    run_parser.set_defaults(command=_run_pipeline)
    run_parser.add_argument(
        "--input-format",
        choices=("deliveries", "csv", "parquet"),
        default="deliveries",
        help="deliveries: CSV files with differing headers, bad lines set aside (the default);"
        " csv: files with one header, further columns typed by inference",
    )
    run_parser.add_argument(
        "--output-format",
        choices=("csv", "parquet"),
        default="csv",
        help="of cleaned trips, code table and gazetteer; parquet suits large runs",
    )
    run_parser.add_argument(
        "--line-breaks", action="store_true", help="csv: quoted fields may span lines"
    )
    run_parser.add_argument(
        "--strict", action="store_true", help="fail on invalid times and flags"
    )
    run_parser.add_argument("--lookup-table", default=LOOKUP_TABLE)
    run_parser.add_argument(
        "--offline", action="store_true", help="use the gazetteer alone, ask nobody"
    )
    run_parser.add_argument(
        "--gazetteer", help="CSV or .parquet gazetteer to start from"
    )
    run_parser.add_argument(
        "--recorded-replies", help="Parquet log to use instead of the live geocoder"
    )
    run_parser.add_argument(
        "--stage", action="append", choices=STAGES, help="run only this; repeatable"
    )
    run_parser.add_argument(
        "--redo", action="store_true", help="run stages even if they are complete"
    )

    job_parser = subparsers.add_parser(
        "job", help="run one job over the tables of a data folder"
    )
    job_parser.set_defaults(command=_run_job)
    job_parser.add_argument(
        "name", choices=all_jobs(), metavar="name", help="see the list command"
    )
    job_parser.add_argument("data_dir")
    job_parser.add_argument(
        "--output", help="new Parquet folder for the result, instead of a preview"
    )

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _get_or_create_session(arguments: argparse.Namespace) -> SparkSession:
    # Catalog tables need a metastore to persist after this process exits.
    catalog = "in-memory" if arguments.jdbc_url else "hive"
    return SparkSession.getActiveSession() or build_session(
        settings={"spark.sql.catalogImplementation": catalog}
    )


def _build_geocoder(spark: SparkSession, arguments: argparse.Namespace) -> Geocoder:
    if arguments.recorded_replies:
        return RecordedGeocoder(spark.read.parquet(arguments.recorded_replies))
    if arguments.offline or "geocode" not in (arguments.stage or STAGES):
        return OfflineGeocoder()
    if geocoder := geocoder_from_env():
        return geocoder
    # Tables are loaded only once, so fail fast rather than silently load missing coordinates.
    raise SystemExit(
        f"set {URL_ENV_VAR}, or pass --offline to do without a geocoding service"
    )


def _clean_csv(arguments: argparse.Namespace) -> None:
    spark = _get_or_create_session(arguments)
    csv_file = WideCsvFile(read_lines(spark, arguments.input))
    warehouse = _build_warehouse(spark, arguments)
    clean_and_load(
        csv_file,
        arguments.output,
        warehouse,
        arguments.trips_table,
        arguments.time_format,
    )
    print(json.dumps({"rejected_lines": csv_file.rejected.count()}))


def _run_pipeline(arguments: argparse.Namespace) -> None:
    spark = _get_or_create_session(arguments)
    geocoder = _build_geocoder(spark, arguments)
    path = arguments.input
    multiline = arguments.line_breaks
    readers_by_format = {
        "deliveries": {"lines": lambda: read_lines(spark, path)},
        "csv": {
            "records": lambda: materialize(
                read_typed_csv(spark, path, TRIP_SCHEMA, multiline)
            )
        },
        "parquet": {"records": lambda: spark.read.parquet(path)},
    }
    pipeline = TripPipeline(
        spark,
        arguments.output,
        _build_warehouse(spark, arguments),
        geocoder,
        cache=(
            _read_gazetteer(spark, arguments.gazetteer) if arguments.gazetteer else None
        ),
        trips_table=arguments.trips_table,
        lookup_table=arguments.lookup_table,
        file_format=arguments.output_format,
        time_format=arguments.time_format,
        strict=arguments.strict,
        **readers_by_format[arguments.input_format],
    )
    print(json.dumps(pipeline.start(arguments.stage or STAGES, arguments.redo)))


def _build_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    if not arguments.jdbc_url:
        warehouse_dir = f"{arguments.output}/warehouse"
        return CatalogWarehouse(spark, arguments.database or "default", warehouse_dir)
    credentials = {
        key: os.environ[name]
        for key, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return JdbcWarehouse(spark, arguments.jdbc_url, credentials, arguments.database)


def _read_gazetteer(spark: SparkSession, path: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_typed_csv(spark, path, GAZETTEER_SCHEMA)


def _run_job(arguments: argparse.Namespace) -> None:
    result = all_jobs()[arguments.name](build_session(), arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _list_jobs(arguments: argparse.Namespace) -> None:
    for name, job in sorted(all_jobs().items()):
        print(f"{name:<32}{job.__doc__.splitlines()[0]}")
