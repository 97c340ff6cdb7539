"""Daily and weekly demand reports for fleet planning.

Running metrics pre-aggregate events per second and use windows partitioned by day. Window size
is therefore bounded by the length of a day, regardless of a location's trip volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.columns import record
from meterline.functions.times import (
    HOURS_PER_WEEK,
    to_epoch_seconds,
    days_spanned,
    hour_of_week,
    hour_start,
)
from meterline.operators.features import prepare_trips, filter_without_pushdown
from meterline.schema import DROPOFF_TIME, PICKUP_TIME
from meterline.sources.tables import read_table

MAX_TRIP_SECONDS = 24 * 3600


def build_weekly_demand_grid(trips_df: DataFrame) -> DataFrame:
    """Return trips, passengers and weekly share per borough, weekday and hour, zero-filled."""
    slot_metrics = F.col("slots")[F.col("slot")]
    pickups = F.coalesce(slot_metrics["trips"], F.lit(0))
    return (
        filter_without_pushdown(
            trips_df.dropna(subset="pu_location"), F.col(PICKUP_TIME).isNotNull()
        )
        .groupBy(
            F.col("pick_up_neighborhood").alias("borough"),
            hour_of_week(PICKUP_TIME).alias("slot"),
        )
        .agg(
            record(trips=F.count("*"), passengers=F.sum("passenger_count")).alias(
                "figures"
            )
        )
        .groupBy("borough")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "figures"))).alias(
                "slots"
            ),
            F.sum("figures.trips").alias("all_trips"),
        )
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))))
        .select(
            "borough",
            (F.col("slot") / 24).cast("int").alias("weekday"),
            (F.col("slot") % 24).alias("hour"),
            pickups.alias("trips"),
            F.coalesce(slot_metrics["passengers"], F.lit(0.0)).alias("passengers"),
            (pickups / F.col("all_trips")).alias("share"),
        )
    )


def compute_daily_peak_concurrency(trips_df: DataFrame) -> DataFrame:
    """Return peak concurrent trips per pickup borough and date, and when the peak first occurs."""
    pickup = F.col(PICKUP_TIME)
    dropoff = F.col(DROPOFF_TIME)
    duration = F.col("date_range")
    midnight = dropoff.cast("date").cast("timestamp_ntz")
    # Overnight trips get another start event at midnight, so each day is computed independently.
    events = F.array(
        record(at=pickup, change=F.lit(1), is_pickup=F.lit(True)),
        record(
            at=F.when(midnight > pickup, midnight),
            change=F.lit(1),
            is_pickup=F.lit(False),
        ),
        record(at=dropoff, change=F.lit(-1), is_pickup=F.lit(False)),
    )
    daily_window = Window.partitionBy("borough", "pickup_date").orderBy("at")
    return (
        filter_without_pushdown(
            trips_df, (duration > 0) & (duration <= MAX_TRIP_SECONDS)
        )
        .select(F.col("pick_up_neighborhood").alias("borough"), F.inline(events))
        .filter(F.col("at").isNotNull())
        .groupBy("borough", "at")
        .agg(F.sum("change").alias("change"), F.bool_or("is_pickup").alias("is_pickup"))
        .withColumn("pickup_date", F.col("at").cast("date"))
        .withColumn("under_way", F.sum("change").over(daily_window))
        .filter("is_pickup")
        .groupBy("borough", "pickup_date")
        .agg(
            F.max("under_way").alias("peak_trips"),
            F.min_by("at", F.struct(-F.col("under_way"), "at")).alias("peak_at"),
        )
    )


def _to_trip_events(trips_df: DataFrame) -> DataFrame:
    """Explode trips into (location, at, is_pickup) events, dropping null locations and times."""
    events = F.array(
        record(
            location=F.col("pu_location"), at=F.col(PICKUP_TIME), is_pickup=F.lit(True)
        ),
        record(
            location=F.col("do_location"),
            at=F.col(DROPOFF_TIME),
            is_pickup=F.lit(False),
        ),
    )
    return trips_df.select(F.inline(events)).dropna()


def _event_counts() -> list[Column]:
    is_pickup = F.col("is_pickup")
    return [
        F.count_if(is_pickup).alias("pickups"),
        F.count_if(~is_pickup).alias("dropoffs"),
    ]


def compute_net_flows(trips_df: DataFrame) -> DataFrame:
    """Count pickups and dropoffs per location and hour, with the net inflow since midnight."""
    daily_window = Window.partitionBy(
        "location", F.col("hour_start").cast("date")
    ).orderBy("hour_start")
    return (
        _to_trip_events(trips_df)
        .groupBy("location", hour_start("at").alias("hour_start"))
        .agg(*_event_counts())
        .withColumn(
            "balance", F.sum(F.col("dropoffs") - F.col("pickups")).over(daily_window)
        )
    )


def compute_pickup_waits(
    trips_df: DataFrame, max_wait_seconds: int = 3600
) -> DataFrame:
    """Count dropoffs per location, those with a pickup within the limit, and their mean wait."""
    event_epoch = F.col("second")
    dropoffs = F.col("dropoffs")
    lookahead_window = (
        Window.partitionBy("location", "day")
        .orderBy(event_epoch.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    wait_seconds = (
        F.min(F.when(F.col("pickups") > 0, event_epoch)).over(lookahead_window)
        - event_epoch
    )
    matched_dropoffs = F.when(F.col("wait") <= max_wait_seconds, dropoffs)
    # Replicate events just after midnight into the previous day, only as next-pickup candidates.
    days = F.reverse(days_spanned(event_epoch - max_wait_seconds, event_epoch))
    return (
        _to_trip_events(trips_df)
        .groupBy("location", to_epoch_seconds("at").alias("second"))
        .agg(*_event_counts())
        .select("*", F.posexplode(days).alias("days_back", "day"))
        .withColumn("wait", wait_seconds)
        .filter((F.col("days_back") == 0) & (dropoffs > 0))
        .groupBy(F.col("location").alias("do_location"))
        .agg(
            F.sum(dropoffs).alias("dropoffs"),
            F.coalesce(F.sum(matched_dropoffs), F.lit(0)).alias("followed"),
            (F.sum(matched_dropoffs * F.col("wait")) / F.sum(matched_dropoffs)).alias(
                "avg_wait_seconds"
            ),
        )
    )


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each borough's pickups and passengers for every weekday and hour."""
    return build_weekly_demand_grid(
        prepare_trips(read_table(spark, data_dir, "raw_trips"))
    )


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrent trips per pickup borough and day, for fleet sizing."""
    return compute_daily_peak_concurrency(
        prepare_trips(read_table(spark, data_dir, "raw_trips"))
    )


def location_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each location's running surplus or deficit of cabs through the day."""
    return compute_net_flows(prepare_trips(read_table(spark, data_dir, "raw_trips")))


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time from a dropoff to the next pickup at the same location."""
    return compute_pickup_waits(prepare_trips(read_table(spark, data_dir, "raw_trips")))
