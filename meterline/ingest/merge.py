"""Merge the feed into stored trips by appending new records or upserting corrections.

Duplicates and corrections of a trip have the same timestamp strings. The tables are partitioned
by dropoff date, so a merge reads and writes only the partitions present in its batch.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.times import to_epoch_seconds, parse_time
from meterline.operators.cleaning import distinct_records, nan_to_null
from meterline.operators.joins import (
    null_safe_join,
    lookup_join,
    prefilter_by_batch_keys,
    anti_join,
)
from meterline.schema import (
    ARRIVAL_SCHEMA,
    DROPOFF_TIME,
    ARRIVAL_METADATA_COLUMNS,
    TRIP_COLUMNS,
    TRIP_KEY,
)
from meterline.sources.scratch import checkpoint, new_scratch_path
from meterline.sources.stored_table import AtomicPartitionedTable, date_partition
from meterline.sources.tables import read_table


def _arrival_order() -> Column:
    """Return a sort key for arrival order. Rows that predate the feed sort first."""
    return F.struct(*ARRIVAL_METADATA_COLUMNS)


def _with_null_arrival_metadata(raw: DataFrame) -> DataFrame:
    null_columns = {
        name: F.lit(None).cast(ARRIVAL_SCHEMA[name].dataType)
        for name in ARRIVAL_METADATA_COLUMNS
    }
    return raw.withColumns(null_columns).select(*ARRIVAL_SCHEMA.names)


def open_record_store(
    spark: SparkSession, path: str, raw: DataFrame | None = None
) -> AtomicPartitionedTable:
    """Open the table of deduplicated raw records, initializing it from `raw` if it is new."""
    store = AtomicPartitionedTable(
        spark, path, date_partition(parse_time(DROPOFF_TIME))
    )
    if raw is not None and not store.exists():
        store.write(
            _with_null_arrival_metadata(distinct_records(raw.select(*TRIP_COLUMNS)))
        )
    return store


def append_new_records(store: AtomicPartitionedTable, arrivals: DataFrame) -> None:
    """Append the earliest arrival of each new record to a table from `open_record_store`.

    Existing data files are not modified.
    """
    earliest = checkpoint(
        nan_to_null(arrivals)
        .groupBy(*TRIP_COLUMNS)
        .agg(F.min(_arrival_order()).alias("receipt"))
        .select("receipt.*", *TRIP_COLUMNS)
    )
    existing = prefilter_by_batch_keys(
        store.read(store.partitions_of(earliest)), earliest, TRIP_COLUMNS
    )
    store.write(anti_join(earliest, existing, TRIP_COLUMNS))


def open_corrected_store(
    spark: SparkSession, path: str, raw: DataFrame | None = None
) -> AtomicPartitionedTable:
    """Open the table of latest trip versions, initializing it with all `raw` rows if it is new."""
    store = AtomicPartitionedTable(
        spark, path, date_partition(parse_time(DROPOFF_TIME))
    )
    if raw is not None and not store.exists():
        store.write(
            _with_null_arrival_metadata(nan_to_null(raw)).withColumn(
                "action", F.lit("kept")
            )
        )
    return store


def upsert_corrections(store: AtomicPartitionedTable, arrivals: DataFrame) -> None:
    """Upsert each trip's latest record into a table from `open_corrected_store`.

    An update replaces all rows of the trip. Stored rows keep their arrival metadata and are only
    replaced by a later arrival, so batches can safely be replayed or arrive out of order.
    """
    latest = checkpoint(
        nan_to_null(arrivals)
        .groupBy(*TRIP_KEY)
        .agg(
            F.max_by(F.struct(*ARRIVAL_SCHEMA.names), _arrival_order()).alias("record")
        )
        .select("record.*")
    )
    stored_versions = (
        prefilter_by_batch_keys(
            store.read(store.partitions_of(latest)), latest, TRIP_KEY
        )
        .groupBy(*TRIP_KEY)
        .agg(
            F.struct(
                *[F.max(name).alias(name) for name in ARRIVAL_METADATA_COLUMNS]
            ).alias("stored_receipt"),
            F.bool_or(F.col("action") != "inserted").alias("predates_feed"),
        )
    )
    changes = checkpoint(
        null_safe_join(latest, stored_versions, TRIP_KEY, "left")
        .filter(
            F.col("stored_receipt").isNull()
            | (F.col("stored_receipt") < _arrival_order())
        )
        .withColumn(
            "action", F.when(F.col("predates_feed"), "updated").otherwise("inserted")
        )
        .select(*ARRIVAL_SCHEMA.names, "action")
    )
    changed_partitions = store.partitions_of(changes)
    if not changed_partitions:
        return
    key, *other_keys = TRIP_KEY
    changed_keys = changes.select(*TRIP_KEY, F.lit(True).alias("gone"))
    flagged = lookup_join(
        store.read(changed_partitions),
        changed_keys,
        key,
        {key: {"gone": "gone"}},
        within=other_keys,
    )
    unchanged = flagged.filter(F.col("gone").isNull()).drop("gone")
    store.write(unchanged.unionByName(changes), replacing=changed_partitions)


def split_by_arrival(arrivals: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a recorded feed by arrival time into consecutive batches of roughly equal size."""
    epoch_seconds = to_epoch_seconds("arrived_at")
    probabilities = [index / num_batches for index in range(1, num_batches)]
    quantiles = arrivals.select(epoch_seconds.alias("second")).approxQuantile(
        "second", probabilities, 0.01
    )
    bounds = [float("-inf"), *quantiles, float("inf")]
    return [
        arrivals.filter((epoch_seconds > low) & (epoch_seconds <= high))
        for low, high in pairwise(bounds)
    ]


def append_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the stored raw trips batch by batch, and return the appended records."""
    raw = read_table(spark, data_dir, "raw_trips")
    store = open_record_store(spark, new_scratch_path(spark, "records"), raw)
    for batch in split_by_arrival(read_table(spark, data_dir, "trip_arrivals"), 2):
        append_new_records(store, batch)
    return store.read().filter(F.col("arrival_id").isNotNull())


def upsert_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored trips, so that corrected records replace earlier versions."""
    raw = read_table(spark, data_dir, "raw_trips")
    store = open_corrected_store(spark, new_scratch_path(spark, "corrected"), raw)
    upsert_corrections(store, read_table(spark, data_dir, "trip_arrivals"))
    return store.read().select(*TRIP_COLUMNS, "arrival_id", "action")
