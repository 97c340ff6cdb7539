"""Validation rules to quarantine records that cleaning would silently corrupt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import any_of, prevent_inlining, matching_labels
from meterline.functions.times import parse_time
from meterline.operators.cleaning import nan_to_null
from meterline.operators.encoding import BOOKED_COLUMN, FIXED_CODES
from meterline.schema import (
    DROPOFF_TIME,
    PICKUP_TIME,
    ROUTE_COLUMNS,
    TRIP_SCHEMA,
    require_columns,
)
from meterline.sources.outputs import VersionedOutput
from meterline.sources.scratch import new_scratch_path
from meterline.sources.tables import read_table


def _violation_conditions(pickup: Column, dropoff: Column) -> dict[str, Column]:
    """Map each rule name to its failure condition. A condition that evaluates to null passes."""
    flag_column = "store_and_fwd_flag"
    return {
        "bad_pickup_time": pickup.isNull(),
        "bad_dropoff_time": dropoff.isNull(),
        "negative_duration": dropoff < pickup,
        "missing_location": any_of(
            F.col(name).isNull() | (F.col(name) == "") for name in ROUTE_COLUMNS
        ),
        "unmapped_flag": ~F.col(flag_column).isin(*FIXED_CODES[flag_column]),
        "unmapped_trip_type": ~F.col("trip_type").isin(*FIXED_CODES[BOOKED_COLUMN]),
    }


def validate(raw: DataFrame, path: str) -> VersionedOutput:
    """Write `passed` records, `quarantined` records with their failed rules, and `rule_counts`."""
    require_columns(raw, TRIP_SCHEMA)
    timestamps = {
        "_pickup": parse_time(PICKUP_TIME),
        "_dropoff": parse_time(DROPOFF_TIME),
    }
    violations = _violation_conditions(*map(F.col, timestamps))
    parsed_df = nan_to_null(raw).withColumns(timestamps)
    checked_df = parsed_df.withColumn(
        "failed_rules", prevent_inlining(matching_labels(violations))
    ).drop(*timestamps)
    output = VersionedOutput(
        raw.sparkSession, path, ("passed", "quarantined", "rule_counts")
    )
    passed_path, quarantine_path = output.stage_split(
        checked_df, F.size("failed_rules") == 0
    )
    quarantined_df = raw.sparkSession.read.schema(checked_df.schema).parquet(
        str(quarantine_path)
    )
    count_exprs = [
        F.count_if(F.array_contains("failed_rules", rule)).alias(rule)
        for rule in violations
    ]
    rule_counts_df = quarantined_df.agg(*count_exprs).unpivot(
        [], list(violations), "rule", "failing_rows"
    )
    output.publish(
        (passed_path, raw.schema),
        (quarantine_path, checked_df.schema),
        output.stage(rule_counts_df),
    )
    return output


def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw trips with invalid timestamps, locations or flags, listing failed rules."""
    raw = read_table(spark, data_dir, "raw_trips")
    return validate(raw, new_scratch_path(spark, "validated")).read("quarantined")
