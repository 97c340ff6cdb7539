"""Ingest CSV files delivered by depots, with one record per line and a separate header per file.

Parsing operates on a DataFrame of lines (file_name, line_no, line_text), which `read_lines` builds
from a folder. Lines are joined to their file's header, so a large file is parsed in parallel.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.columns import any_of, prevent_inlining
from meterline.functions.csv_text import (
    BYTE_ORDER_MARK,
    is_decimal,
    normalized_name,
    null_if_missing,
    split_fields,
)
from meterline.operators.joins import lookup_join
from meterline.schema import MEASURE_COLUMNS, TRIP_COLUMNS, TRIP_SCHEMA
from meterline.session import ensure_parallelism
from meterline.sources.outputs import VersionedOutput
from meterline.sources.paths import SharedPath
from meterline.sources.scratch import checkpoint, materialize, new_scratch_path
from meterline.sources.tables import read_table

LINE_KEY = ("file_name", "line_no")

# Lines end in LF or CRLF. By default, Spark would also treat a lone CR as a line separator.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}

_SCHEME_AND_HOST = r"\A[\w+.-]+:(//[^/]*)?"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in a folder as numbered lines."""
    return number_lines(
        with_file_position(spark.read.options(**TEXT_OPTIONS).text(folder), folder)
    )


def with_file_position(raw_lines: DataFrame, folder: str) -> DataFrame:
    """Return lines from Spark's text source with their file name and block start offset.

    File names are paths relative to `folder`, since subfolders may hold files of the same name.
    """
    root = (
        re.sub(
            _SCHEME_AND_HOST, "", SharedPath(raw_lines.sparkSession, folder).qualified()
        )
        + "/"
    )
    # The path is a URI, where a plus sign is literal and must not be decoded as a space.
    uri = F.regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, "")
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return raw_lines.select(
        F.regexp_replace(path, rf"\A{re.escape(root)}", "").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.regexp_replace("value", r"\r\z", "").alias("line_text"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Number the lines from `with_file_position` from 1 within each file, without shuffling them.

    Each task assigns consecutive IDs to the lines it reads. Cumulative line counts per block then
    give the offset that converts each block's IDs to line numbers.
    """
    indexed = materialize(lines.withColumn("read_no", F.monotonically_increasing_id()))
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = checkpoint(
        indexed.groupBy("file_name", "block")
        .agg(F.count("*").alias("lines"), F.max("read_no").alias("last"))
        .select("file_name", "block", (cumulative_lines - F.col("last")).alias("shift"))
    )
    lookups = {"block": {"shift": "shift"}}
    joined = lookup_join(
        ensure_parallelism(indexed), offsets, "block", lookups, within=["file_name"]
    )
    line_no = (F.col("read_no") + F.col("shift")).alias("line_no")
    return joined.select("file_name", line_no, "line_text")


def parse_headers(lines: DataFrame) -> DataFrame:
    """Parse the first line of each file as its header, returning one row per file.

    `raw_names` and the normalized `names` are empty if that line is empty or has malformed quoting.
    `bad_header` flags malformed quoting or duplicate normalized names.
    """
    header_text = F.regexp_replace(
        F.min_by("line_text", "line_no"), rf"\A{BYTE_ORDER_MARK}", ""
    )
    fields = F.when(F.col("header_text") == "", F.array()).otherwise(
        split_fields("header_text")
    )
    has_duplicate_names = F.size(F.array_distinct("names")) < F.size("names")
    return (
        lines.groupBy("file_name")
        .agg(F.min("line_no").alias("header_no"), header_text.alias("header_text"))
        .withColumn("raw_names", F.coalesce(fields, F.array()))
        .withColumn("names", F.transform("raw_names", normalized_name))
        .withColumn("bad_header", fields.isNull() | has_duplicate_names)
    )


def split_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join non-empty data lines to their file's header and split them into `fields`.

    Missing values become null elements, and malformed quoting makes the whole array null.
    """
    fields = F.transform(split_fields("line_text"), null_if_missing)
    header_columns = {name: name for name in headers.columns if name != "file_name"}
    return (
        lookup_join(lines, headers, "file_name", {"file_name": header_columns})
        .filter((F.col("line_no") > F.col("header_no")) & (F.col("line_text") != ""))
        .withColumn("fields", prevent_inlining(fields))
    )


def validate_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return data lines with their `fields`. Only invalid lines have a `reason` and `line_text`."""
    indexed_names = F.transform(
        "names", lambda name, i: F.struct(name.alias("name"), i.alias("at"))
    )
    layouts = headers.select(
        "file_name",
        "header_no",
        "bad_header",
        F.size("names").alias("width"),
        F.filter(indexed_names, lambda field: ~field["name"].isin(*TRIP_COLUMNS)).alias(
            "others"
        ),
        *[
            (F.array_position("names", n) - 1).cast("int").alias(f"{n}_at")
            for n in TRIP_COLUMNS
        ],
    )
    data_lines = split_data_lines(lines, layouts).withColumns(
        {name: F.get("fields", f"{name}_at") for name in TRIP_COLUMNS}
    )
    reason = (
        F.when(F.col("bad_header"), "bad_header")
        .when(F.col("fields").isNull(), "bad_quoting")
        .when(F.size("fields") != F.col("width"), "field_count")
        .when(any_of(~is_decimal(name) for name in MEASURE_COLUMNS), "bad_number")
    )
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line_text"))
    return data_lines.withColumn("reason", reason).withColumn(
        "line_text", rejected_text
    )


def parse_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse each data line into typed trip columns, with a rejection `reason` if it is invalid."""
    extra_fields = F.transform(
        "others",
        lambda field: F.concat(field["name"], F.lit("="), F.get("fields", field["at"])),
    )
    return validate_lines(lines, headers).select(
        *LINE_KEY,
        "reason",
        "line_text",
        *[
            F.col(field.name).try_cast(field.dataType).alias(field.name)
            for field in TRIP_SCHEMA
        ],
        F.sort_array(F.array_compact(extra_fields)).alias("other_fields"),
    )


def select_accepted_trips(parsed: DataFrame) -> DataFrame:
    """Return the valid trips. Fields outside the trip schema are kept as `name=value`."""
    return parsed.filter(F.col("reason").isNull()).drop("reason", "line_text")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their original text and rejection reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        *LINE_KEY, "reason", "line_text"
    )


def count_lines_by_file(parsed: DataFrame, headers: DataFrame) -> DataFrame:
    """Count the accepted and rejected lines in each file."""
    counts = parsed.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count("reason").alias("rejected"),
    )
    return headers.select("file_name").join(counts, "file_name", "left").fillna(0)


def parse_and_split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse the lines once and return accepted trips, rejected lines and counts per file."""
    headers = checkpoint(parse_headers(lines))
    parsed = materialize(parse_lines(lines, headers))
    return (
        select_accepted_trips(parsed),
        rejected_lines(parsed),
        count_lines_by_file(parsed, headers),
    )


def ingested_output(spark: SparkSession, path: str) -> VersionedOutput:
    return VersionedOutput(spark, path, ("trips", "quarantine", "files"))


def ingest(lines: DataFrame, output: VersionedOutput) -> VersionedOutput:
    """Save the `parse_and_split_lines` tables to an `ingested_output`, writing each line once."""
    headers = checkpoint(parse_headers(lines))
    parsed = parse_lines(lines, headers)
    accepted_path, rejected_path = output.stage_split(parsed, F.col("reason").isNull())
    staged = output.spark.read.schema(parsed.schema).parquet(
        str(accepted_path), str(rejected_path)
    )
    output.publish(
        (accepted_path, select_accepted_trips(parsed).schema),
        (rejected_path, rejected_lines(parsed).schema),
        output.stage(count_lines_by_file(staged, headers)),
    )
    return output


def ingest_trip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered CSV lines into one typed trip table. Headers may differ by file."""
    lines = ensure_parallelism(read_table(spark, data_dir, "trip_csv_lines"))
    return ingest(
        lines, ingested_output(spark, new_scratch_path(spark, "ingested"))
    ).read("trips")


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the delivered lines that fail validation, each with its rejection reason."""
    lines = ensure_parallelism(read_table(spark, data_dir, "trip_csv_lines"))
    rejected = rejected_lines(parse_lines(lines, checkpoint(parse_headers(lines))))
    return (
        VersionedOutput(spark, new_scratch_path(spark, "quarantine"))
        .save(rejected)
        .read()
    )
