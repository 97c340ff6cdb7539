"""Restartable end-to-end pipeline, from source files to warehouse tables and the report."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from meterline.ingest.deliveries import LINE_KEY, ingest, ingested_output
from meterline.operators.indicators import indicator_columns
from meterline.plans.clean import clean, cleaned_output, with_vendor_flags
from meterline.plans.gazetteer import extend_gazetteer, gazetteer_output
from meterline.plans.load import (
    ENRICHMENT_COLUMNS,
    LOOKUP_TABLE,
    TRIPS_TABLE,
    load_trips,
)
from meterline.plans.report import report_output, save_report
from meterline.session import ensure_parallelism
from meterline.sources.geocoders import Geocoder, RecordedGeocoder
from meterline.sources.paths import SharedPath
from meterline.sources.scratch import new_scratch_path
from meterline.sources.tables import read_table
from meterline.sources.warehouse import CatalogWarehouse, Warehouse

log = logging.getLogger(__name__)

STAGES = ("ingest", "clean", "geocode", "load", "report")


@dataclass
class TripPipeline:
    """Runs one batch of trips through the pipeline `STAGES`.

    Stages share data only through outputs saved under `folder`, so each can run independently.
    The input is either `lines`, the lines of the source CSV files, or `records`, a DataFrame of raw
    trips that skips the ingest stage. Both are callables, invoked only if their stage runs.
    """

    spark: SparkSession
    folder: str
    warehouse: Warehouse
    geocoder: Geocoder
    lines: Callable[[], DataFrame] | None = None
    records: Callable[[], DataFrame] | None = None
    cache: DataFrame | None = None
    trips_table: str = TRIPS_TABLE
    lookup_table: str = LOOKUP_TABLE
    file_format: str = "csv"
    time_format: str | None = None
    strict: bool = False

    def __post_init__(self) -> None:
        if (self.lines is None) == (self.records is None):
            raise ValueError("give either lines or records")
        self.ingested = ingested_output(self.spark, f"{self.folder}/ingested")
        self.cleaned = cleaned_output(
            self.spark, f"{self.folder}/cleaned", self.file_format
        )
        self.gazetteer = gazetteer_output(
            self.spark, f"{self.folder}/geocoded", self.file_format
        )
        self.report = report_output(self.spark, f"{self.folder}/report")

    def start(
        self, stages: Collection[str] = STAGES, redo: bool = False
    ) -> dict[str, str]:
        """Run the stages whose outputs are incomplete, stopping at the first failure.

        With `redo`, completed stages are rerun, but loaded tables are never overwritten. Each
        stage's status (ran, skipped or failed) is returned, logged and saved under `starts/`.
        """
        if unknown := set(stages) - set(STAGES):
            raise ValueError(f"unknown stages: {', '.join(sorted(unknown))}")
        statuses: dict[str, str] = {}
        self._just_loaded = False
        try:
            for name, (is_complete, run_stage) in self._stages().items():
                if name not in stages:
                    continue
                if is_complete() and not redo:
                    statuses[name] = "skipped"
                    continue
                statuses[name] = "failed"
                run_stage()
                statuses[name] = "ran"
        finally:
            log.info("stages of %s: %s", self.folder, statuses)
            run_log_path = (
                f"{self.folder}/starts/{datetime.now(UTC):%Y%m%dT%H%M%S%f}.json"
            )
            SharedPath(self.spark, run_log_path).write_text(json.dumps(statuses))
        return statuses

    def loaded_trips(self) -> DataFrame:
        """Read the loaded trips table, with the vendor indicators packed into `vendor_flags`."""
        indicators = indicator_columns(self.cleaned.read("trips"))
        return with_vendor_flags(self.warehouse.read(self.trips_table), indicators)

    def _stages(self) -> dict[str, tuple[Callable[[], bool], Callable[[], None]]]:
        stages = {
            "ingest": (self.ingested.is_complete, self._ingest),
            "clean": (self.cleaned.is_complete, self._clean),
            "geocode": (self.gazetteer.is_complete, self._geocode),
            "load": (self._is_loaded, self._load),
            "report": (self.report.is_complete, self._report),
        }
        if self.lines is None:
            del stages["ingest"]
        return stages

    def _ingest(self) -> None:
        ingest(self.lines(), self.ingested)

    def _clean(self) -> None:
        raw = (
            self.records()
            if self.records
            else self.ingested.read("trips").drop(*LINE_KEY)
        )
        clean(raw, self.cleaned, self.time_format, self.strict)

    def _geocode(self) -> None:
        extend_gazetteer(
            self.gazetteer, self.cleaned.read("codes"), self.geocoder, self.cache
        )

    def _is_loaded(self) -> bool:
        return self.warehouse.has(self.trips_table) and self.warehouse.has(
            self.lookup_table
        )

    def _load(self) -> None:
        trips = self.cleaned.read("trips")
        codes = self.cleaned.read("codes")
        gazetteer = self.gazetteer.read()
        table_names = self.trips_table, self.lookup_table
        created = load_trips(self.warehouse, trips, codes, gazetteer, *table_names)
        self._just_loaded = created[self.trips_table]

    def _report(self) -> None:
        # Reading four columns of the newly loaded table is cheaper than reparsing the cleaned files.
        # A pre-existing table is not used because it may contain different trips.
        if self._just_loaded and self.warehouse.is_columnar:
            trips = self.warehouse.read(self.trips_table)
        else:
            trips = self.cleaned.read("trips")
        save_report(self.report, trips, self.cleaned.read("codes"))


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the source CSV lines and return the loaded trips."""
    pipeline = TripPipeline(
        spark,
        new_scratch_path(spark, "run"),
        CatalogWarehouse.scratch(spark),
        RecordedGeocoder(read_table(spark, data_dir, "geocoder_replies")),
        lines=lambda: ensure_parallelism(read_table(spark, data_dir, "trip_csv_lines")),
        cache=read_table(spark, data_dir, "gps_cache"),
    )
    pipeline.start()
    trips = pipeline.loaded_trips()
    trailing_cols = ("other_fields", *ENRICHMENT_COLUMNS)
    return trips.select(*trips.drop(*trailing_cols).columns, *trailing_cols)
