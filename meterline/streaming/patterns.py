"""Multi-record patterns in the feed: pickup sessionization and reversal-to-charge matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterline.functions.times import (
    SECONDS_PER_DAY,
    to_epoch_seconds,
    from_epoch_seconds,
    seconds_between,
)
from meterline.operators.cleaning import nan_to_null
from meterline.operators.joins import prefilter_by_batch_keys, skew_join
from meterline.schema import PICKUP_TIME, TRIP_KEY
from meterline.sources.scratch import materialize, new_scratch_path
from meterline.sources.stored_table import AtomicPartitionedTable, date_partition
from meterline.sources.tables import read_table
from meterline.streaming.base import StreamingJob, for_each_batch
from meterline.streaming.feed import replay, timely_trips
from meterline.streaming.repeats import SeenRecords

SESSION_GAP_SECONDS = 15 * 60
MATCH_WINDOW_DAYS = 2

_MATCH_KEY = ("trip", "amount")


class PickupSessions(StreamingJob):
    """Groups each location's pickups into sessions with no gap longer than `SESSION_GAP_SECONDS`.

    Spark's session windows would emit a session only two days after it ends, and send all pickups
    for a hot location to one task. Instead, each batch is pre-aggregated into gap-sized time buckets
    and merged with the stored sessions for the same dates. Sessions spanning midnight merge on read.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self._seen = SeenRecords(spark, f"{base_dir}/seen")
        self._spells = AtomicPartitionedTable(
            spark, f"{base_dir}/spells", date_partition("date")
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "spells": for_each_batch(stream.dropna(subset="pu_location"), self._extend)
        }

    def _extend(self, batch_df: DataFrame, batch_id: int) -> None:
        pickup_seconds = to_epoch_seconds(PICKUP_TIME)
        pickup_date = F.col(PICKUP_TIME).cast("date").alias("date")
        intervals = materialize(
            timely_trips(batch_df, batch_id, self._seen)
            .groupBy(
                "pu_location",
                pickup_date,
                F.floor(pickup_seconds / SESSION_GAP_SECONDS).alias("slot"),
            )
            .agg(
                F.min(pickup_seconds).alias("first"),
                F.max(pickup_seconds).alias("last"),
                F.count("*").alias("trips"),
            )
            .drop("slot")
        )
        partitions = self._spells.partitions_of(intervals)
        if self._spells.exists():
            intervals = intervals.unionByName(self._spells.read(partitions))
        self._spells.write(
            _merge_intervals(intervals, "date"), replacing=partitions, batch=batch_id
        )

    def spells(self, min_trips: int = 2) -> DataFrame:
        """Return the sessions with at least `min_trips` trips, including open sessions."""
        sessions = _merge_intervals(self._spells.read()).filter(
            F.col("trips") >= min_trips
        )
        return sessions.select(
            "pu_location",
            from_epoch_seconds("first").alias("first_pickup"),
            from_epoch_seconds("last").alias("last_pickup"),
            "trips",
        )


def _merge_intervals(intervals: DataFrame, *group_columns: str) -> DataFrame:
    """Merge each location's pickup intervals that overlap or fall within the session gap."""
    window = Window.partitionBy("pu_location", *group_columns).orderBy("first")
    previous_max_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_gap", F.col("first") - previous_max_end > SESSION_GAP_SECONDS
        )
        .withColumn("spell", F.count_if("after_gap").over(window))
        .groupBy("pu_location", *group_columns, "spell")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("trips").alias("trips"),
        )
        .drop("spell")
    )


class ReversalMatching(StreamingJob):
    """Matches reversals to charges with the same trip and amount that arrive up to two days apart.

    Both are partitioned by arrival date, and each batch is joined with the partitions in its match
    window, so records may arrive out of order. Every reversal is also written immediately with a
    null charge, and is reported as unmatched until a match supersedes that row.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self._entries = AtomicPartitionedTable(
            spark, f"{base_dir}/entries", date_partition("arrived_at")
        )
        self._matches = AtomicPartitionedTable(spark, f"{base_dir}/matches")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        total = F.col("total_amount")
        entries = nan_to_null(stream).filter(total != 0)
        entries = entries.select(
            F.struct(*TRIP_KEY).alias("trip"),
            F.abs(total).alias("amount"),
            (total < 0).alias("is_reversal"),
            "arrival_id",
            "arrived_at",
        )
        return {"matches": for_each_batch(entries, self._match)}

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        self._entries.write(
            batch_df.withColumn("batch", F.lit(batch_id)), batch=batch_id
        )
        arrival_date = F.col("arrived_at").cast("date")
        window_dates = F.explode(
            F.sequence(
                arrival_date - MATCH_WINDOW_DAYS, arrival_date + MATCH_WINDOW_DAYS
            )
        )
        partitions = self._entries.partitions_of(
            batch_df.select(window_dates.alias("arrived_at"))
        )
        entries = materialize(
            prefilter_by_batch_keys(
                self._entries.read(partitions), batch_df, _MATCH_KEY
            )
        )

        def select_entries(kind: str) -> DataFrame:
            df = entries.filter(F.col("is_reversal") == (kind == "reversal"))
            df = df.select(*_MATCH_KEY, "arrival_id", "arrived_at", "batch")
            return df.toDF(*_MATCH_KEY, f"{kind}_id", f"{kind}_at", f"{kind}_batch")

        pairs = (
            skew_join(select_entries("reversal"), select_entries("charge"), _MATCH_KEY)
            .filter(F.greatest("reversal_batch", "charge_batch") == batch_id)
            .withColumn("lag_seconds", seconds_between("charge_at", "reversal_at"))
            .filter(F.abs("lag_seconds") <= MATCH_WINDOW_DAYS * SECONDS_PER_DAY)
            .select("reversal_id", "charge_id", "amount", "lag_seconds")
        )
        new_reversals = select_entries("reversal").filter(
            F.col("reversal_batch") == batch_id
        )
        results = pairs.unionByName(
            new_reversals.select("reversal_id", "amount"), allowMissingColumns=True
        )
        self._matches.write(results, batch=batch_id)

    def matches(self) -> DataFrame:
        """Return one row per matched pair, plus one with a null charge per unmatched reversal."""
        results = self._matches.read()
        pairs = results.filter(F.col("charge_id").isNotNull())
        matched_ids = pairs.select("reversal_id").distinct()
        unmatched = results.filter(F.col("charge_id").isNull()).join(
            matched_ids, "reversal_id", "left_anti"
        )
        return pairs.unionByName(unmatched)


def stream_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded feed and sessionize pickups by location."""
    job = PickupSessions(spark, new_scratch_path(spark, "busy-spells"))
    replay(read_table(spark, data_dir, "trip_arrivals"), job)
    return job.spells()


def stream_match_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the recorded feed's reversals to their charges, keeping unmatched reversals."""
    job = ReversalMatching(spark, new_scratch_path(spark, "reversals"))
    replay(read_table(spark, data_dir, "trip_arrivals"), job)
    return job.matches()
