"""Incrementally refresh a daily tip summary of the stored records, by changed date partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.places import extract_borough
from meterline.functions.times import parse_time
from meterline.functions.tips import is_tipped
from meterline.ingest.merge import append_new_records, open_record_store
from meterline.operators.cleaning import repair_signs
from meterline.schema import DROPOFF_TIME
from meterline.sources.scratch import new_scratch_path
from meterline.sources.stored_table import AtomicPartitionedTable, date_partition
from meterline.sources.tables import read_table


def summarize_days(records: DataFrame) -> DataFrame:
    """Aggregate trips and tips by dropoff date and borough. `added_trips` counts feed records."""
    return (
        repair_signs(records)
        .groupBy(
            parse_time(DROPOFF_TIME).cast("date").alias("dropoff_date"),
            extract_borough("do_location").alias("borough"),
        )
        .agg(
            F.count("*").alias("trips"),
            F.count_if(is_tipped()).alias("tipped_trips"),
            F.count("arrival_id").alias("added_trips"),
            F.avg("tip_amount").alias("avg_tip"),
        )
    )


def open_summary_table(spark: SparkSession, path: str) -> AtomicPartitionedTable:
    return AtomicPartitionedTable(spark, path, date_partition("dropoff_date"))


def refresh_summary(
    summary: AtomicPartitionedTable, records: AtomicPartitionedTable
) -> list[str]:
    """Recompute and return the dates that changed in a table from `open_record_store`.

    The summary tracks the last version of `records` it processed. If a run stops between writing
    records and refreshing, the next refresh picks up the missed changes.
    """
    version = records.version
    dates = records.changed_since(summary.last_batch or 0)
    if dates or not summary.exists():
        summary.write(
            summarize_days(records.read(dates)), replacing=dates, batch=version
        )
    return dates


def refresh_daily_tip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a daily tip summary of the raw trips, then refresh the dates with new feed records."""
    folder = new_scratch_path(spark, "daily-tips")
    records = open_record_store(
        spark, f"{folder}/records", read_table(spark, data_dir, "raw_trips")
    )
    summary = open_summary_table(spark, f"{folder}/summary")
    refresh_summary(summary, records)
    append_new_records(records, read_table(spark, data_dir, "trip_arrivals"))
    refresh_summary(summary, records)
    return summary.read()
