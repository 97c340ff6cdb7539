"""Ingest a CSV file with arbitrary extra columns outside the trip schema, such as tolls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import column, record
from meterline.functions.times import parse_time_with_format
from meterline.ingest.deliveries import (
    LINE_KEY,
    parse_headers,
    validate_lines,
    rejected_lines,
)
from meterline.operators.features import infer_date_formats
from meterline.operators.indicators import indicator_columns, indicator_names
from meterline.plans.clean import (
    ADDED_COLUMNS,
    clean,
    cleaned_output,
    with_vendor_flags,
)
from meterline.plans.load import TRIPS_TABLE
from meterline.schema import TRIP_COLUMNS, TRIP_SCHEMA, SchemaError
from meterline.session import ensure_parallelism
from meterline.sources.csv_files import INFERRED_TYPES, infer_types
from meterline.sources.outputs import VersionedOutput, save_metrics
from meterline.sources.scratch import checkpoint, materialize, new_scratch_path
from meterline.sources.tables import read_table
from meterline.sources.warehouse import CatalogWarehouse, Warehouse


class WideCsvFile:
    """The `lines` of one file, or of several with the same header, parsed once.

    Lines are validated like any other delivery, and `rejected` holds the invalid ones. `names`
    holds the normalized column names.
    """

    def __init__(self, lines: DataFrame) -> None:
        headers = checkpoint(parse_headers(lines))
        distinct_headers = (
            headers.filter(~F.col("bad_header")).select("names").distinct().take(2)
        )
        if len(distinct_headers) > 1:
            raise SchemaError("the files must share one header")
        self.names = distinct_headers[0]["names"] if distinct_headers else []
        parsed = validate_lines(lines, headers).select(
            *LINE_KEY, "reason", "line_text", "fields"
        )
        parsed = materialize(parsed)
        self.rejected = rejected_lines(parsed)
        self._accepted = parsed.filter(F.col("reason").isNull())

    def further_columns(self) -> dict[str, str]:
        """Map the sorted extra columns to output names, renaming any reserved by cleaning."""
        extra_names = sorted(set(self.names) - set(TRIP_COLUMNS))
        output_names = indicator_names(
            "further", extra_names, [*TRIP_COLUMNS, *ADDED_COLUMNS]
        )
        return dict(zip(extra_names, output_names, strict=True))

    def records(self) -> DataFrame:
        """Return the accepted lines as raw trips, inferring extra column types from all values."""
        aliases = {name: name for name in TRIP_COLUMNS} | self.further_columns()
        untyped = self._accepted.select(
            *[self._field(name).alias(aliases[name]) for name in aliases]
        )
        return infer_types(untyped, TRIP_SCHEMA)

    def time_columns(self) -> dict[str, dict]:
        """Return the result of `infer_date_formats` for the accepted lines."""
        return infer_date_formats(
            self._accepted, {name: self._field(name) for name in self.names}
        )

    def times(self, time_columns: dict[str, dict]) -> DataFrame:
        """Return one parsed timestamp per accepted line and time column, null if missing or invalid."""
        parsed_times = [
            record(
                column_name=F.lit(name),
                date_format=F.lit(format_info["date_format"]),
                parsed_time=parse_time_with_format(
                    self._field(name), format_info["date_format"]
                ),
            )
            for name, format_info in time_columns.items()
        ]
        dtype = "array<struct<column_name: string, date_format: string, parsed_time: timestamp_ntz>>"
        return self._accepted.select(
            "line_no", F.inline(F.array(*parsed_times).cast(dtype))
        )

    def _field(self, name: str) -> Column:
        return F.get("fields", self.names.index(name) if name in self.names else -1)


def clean_and_load(
    csv_file: WideCsvFile,
    folder: str,
    warehouse: Warehouse,
    table_name: str = TRIPS_TABLE,
    time_format: str | None = None,
) -> VersionedOutput:
    """Clean a file's trips into `<folder>/cleaned` and load them, skipping any completed step.

    Extra columns are included in deduplication, and those of type double are sign-repaired.
    The rejected `lines` and their `counts` by reason are written to `<folder>/rejected`.
    """
    cleaned = cleaned_output(warehouse.spark, f"{folder}/cleaned")
    if not cleaned.is_complete():
        rejected = VersionedOutput(
            warehouse.spark, f"{folder}/rejected", ("lines", "counts")
        )
        rejected.save(csv_file.rejected, csv_file.rejected.groupBy("reason").count())
        clean(csv_file.records(), cleaned, time_format)
    warehouse.load(table_name, cleaned.read("trips"))
    return cleaned


def _read_wide_csv(spark: SparkSession, data_dir: str) -> WideCsvFile:
    lines = ensure_parallelism(read_table(spark, data_dir, "wide_csv_lines"))
    return WideCsvFile(lines.withColumn("file_name", F.lit("wide_csv_lines")))


def clean_wide_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load a file, returning its extra columns as one array per inferred type."""
    csv_file = _read_wide_csv(spark, data_dir)
    warehouse = CatalogWarehouse.scratch(spark)
    cleaned = clean_and_load(csv_file, new_scratch_path(spark, "wide"), warehouse)
    loaded = with_vendor_flags(
        warehouse.read(TRIPS_TABLE), indicator_columns(cleaned.read())
    )
    extra_columns = csv_file.further_columns().values()
    dtypes = dict(loaded.dtypes)
    arrays_by_type = [
        F.array(*[column(name) for name in extra_columns if dtypes[name] == dtype])
        .cast(f"array<{dtype}>")
        .alias(f"further_{dtype}s")
        for dtype in INFERRED_TYPES
    ]
    return loaded.select(
        *[name for name in loaded.columns if name not in extra_columns], *arrays_by_type
    )


def infer_time_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect a file's time columns, infer their formats, and parse them."""
    csv_file = _read_wide_csv(spark, data_dir)
    time_columns = csv_file.time_columns()
    save_metrics(
        spark, f"{new_scratch_path(spark, 'times')}/time_columns.json", time_columns
    )
    return csv_file.times(time_columns)
