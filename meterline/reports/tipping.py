"""Tipping and ridership by month, day, borough and vendor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.times import month_start
from meterline.functions.tips import TIP_METRICS, mean_tip, sum_tip_metrics, tip_metrics
from meterline.operators.encoding import BOOKED_COLUMN, encode_flags
from meterline.operators.features import prepare_trips, filter_without_pushdown
from meterline.operators.ordering import with_row_number
from meterline.plans.report import (
    aggregate_by_borough,
    mean_passengers,
    tip_rates,
    tips_by_borough,
)
from meterline.schema import DROPOFF_TIME, PICKUP_TIME, TRIP_COLUMNS
from meterline.sources.outputs import VersionedOutput
from meterline.sources.scratch import new_scratch_path
from meterline.sources.tables import read_table

# Newark Airport, whose few but large tips dominate the chart's scale.
AIRPORT_BOROUGH = "EWR"

CUBE_DIMENSIONS = ("pick_up_neighborhood", "weekend", "week_number", "payment_type")


def build_borough_tip_chart(
    trips_df: DataFrame, codes_df: DataFrame, without: str | None = None
) -> DataFrame:
    """Return the mean tip and chart axis position per dropoff borough from encoded trips."""
    avg_tips_df = tips_by_borough(aggregate_by_borough(trips_df, codes_df), without)
    return with_row_number(
        avg_tips_df, [], [F.asc_nulls_last("borough")], "index"
    ).select(
        F.col("borough").alias("drop_off_city"),
        "avg_tip",
        (F.col("index") + 1).cast("int").alias("position"),
    )


def summarize_by_month(
    archive_df: DataFrame, codes_df: DataFrame, trips_df: DataFrame
) -> DataFrame:
    """Compute summary metrics per pickup month across the encoded archive and prepared trips."""
    month_column = {"pickup_month": month_start(PICKUP_TIME)}
    group_keys = ("pickup_month", "passenger_count")
    archive_metrics_df = aggregate_by_borough(
        archive_df.withColumns(month_column), codes_df, *group_keys
    )
    recent_df = trips_df.withColumns(
        {**month_column, **tip_metrics(), "borough": F.col("drop_off_neighborhood")}
    )
    metrics_df = archive_metrics_df.unionByName(
        recent_df.select("borough", *group_keys, *TIP_METRICS)
    )
    is_top_borough = F.col("borough_trips") == F.max("borough_trips").over(
        Window.partitionBy(*month_column)
    )
    # Wrap the borough in a struct so that a null is kept by collect_set and sorts last.
    top_borough = F.when(is_top_borough, F.struct(F.col("borough").isNull(), "borough"))
    return (
        metrics_df.groupBy("borough", *group_keys)
        .agg(*sum_tip_metrics())
        .withColumn(
            "borough_trips",
            F.sum("trips").over(Window.partitionBy(*month_column, "borough")),
        )
        .withColumn("leader", top_borough)
        .groupBy("pickup_month")
        .agg(
            F.sum("trips").alias("trips"),
            mean_passengers().alias("avg_passengers"),
            mean_tip().alias("avg_tip"),
            F.sort_array(F.collect_set("leader"))["borough"].alias(
                "top_dropoff_boroughs"
            ),
        )
    )


def compute_tip_trend(trips_df: DataFrame) -> DataFrame:
    """Compute daily, 7-day rolling and 7-day lagged mean tips per dropoff date and borough."""
    date_window = Window.partitionBy("borough").orderBy(F.unix_date("dropoff_date"))

    def rolling_mean_tip(start_offset: int, end_offset: int) -> Column:
        range_window = date_window.rangeBetween(start_offset, end_offset)
        return F.try_divide(
            F.sum("tip_sum").over(range_window), F.sum("tips_known").over(range_window)
        )

    return (
        filter_without_pushdown(trips_df, F.col(DROPOFF_TIME).isNotNull())
        .withColumns(tip_metrics())
        .groupBy(
            F.col(DROPOFF_TIME).cast("date").alias("dropoff_date"),
            F.col("drop_off_neighborhood").alias("borough"),
        )
        .agg(*sum_tip_metrics())
        .select(
            "dropoff_date",
            "borough",
            "trips",
            rolling_mean_tip(0, 0).alias("avg_tip"),
            rolling_mean_tip(-6, 0).alias("avg_tip_7d"),
            rolling_mean_tip(-7, -7).alias("avg_tip_week_before"),
        )
    )


def build_tip_cube(trips_df: DataFrame) -> DataFrame:
    """Build a cube of tip metrics over `CUBE_DIMENSIONS`; `rolled_up` is the grouping ID bitmask.

    The cube expands each input row 16 times, so trips are pre-aggregated to the finest grain.
    """
    return (
        trips_df.withColumns(tip_metrics())
        .groupBy(*CUBE_DIMENSIONS)
        .agg(*sum_tip_metrics())
        .cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("trips").alias("trips"),
            F.sum("tipped_trips").alias("tipped_trips"),
            mean_tip().alias("avg_tip"),
        )
        .select("rolled_up", *CUBE_DIMENSIONS, "trips", "tipped_trips", "avg_tip")
    )


def compare_vendors(trips_df: DataFrame) -> DataFrame:
    """Compute market, dispatch and store-and-forward shares and mean tip per month and vendor."""
    return (
        encode_flags(trips_df)
        .groupBy(month_start(PICKUP_TIME).alias("pickup_month"), "vendor")
        .agg(
            F.count("*").alias("trips"),
            F.avg(BOOKED_COLUMN).alias("dispatch_share"),
            F.avg("store_and_fwd_flag").alias("forwarded_share"),
            F.avg("tip_amount").alias("avg_tip"),
        )
        .withColumn(
            "month_trips", F.sum("trips").over(Window.partitionBy("pickup_month"))
        )
        .select(
            "pickup_month",
            "vendor",
            "trips",
            (F.col("trips") / F.col("month_trips")).alias("market_share"),
            "dispatch_share",
            "forwarded_share",
            "avg_tip",
        )
    )


def avg_tip_by_borough_without_ewr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chart data for the archive's mean tip per dropoff borough, excluding EWR."""
    trips_df = read_table(spark, data_dir, "coded_trips")
    return build_borough_tip_chart(
        trips_df, read_table(spark, data_dir, "saved_codes"), without=AIRPORT_BOROUGH
    )


def monthly_tip_rate_by_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips and tipped trips per month and passenger count, including uncharted groups."""
    trips_df = prepare_trips(read_table(spark, data_dir, "raw_trips"))
    metrics_df = trips_df.withColumns(
        {"pickup_month": month_start(PICKUP_TIME), **tip_metrics()}
    )
    return tip_rates(metrics_df, "pickup_month")


def monthly_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly summary metrics across the archive, raw trips and feed."""
    stored_df = read_table(spark, data_dir, "raw_trips").select(*TRIP_COLUMNS)
    arrivals_df = read_table(spark, data_dir, "trip_arrivals").select(*TRIP_COLUMNS)
    return summarize_by_month(
        read_table(spark, data_dir, "coded_trips"),
        read_table(spark, data_dir, "saved_codes"),
        prepare_trips(stored_df.union(arrivals_df)),
    )


def daily_tip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean tip per date and dropoff borough, with a 7-day rolling average."""
    return compute_tip_trend(prepare_trips(read_table(spark, data_dir, "raw_trips")))


def tip_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize tip metrics for every filter combination, so dashboards avoid scanning trips."""
    cube_df = build_tip_cube(prepare_trips(read_table(spark, data_dir, "raw_trips")))
    return (
        VersionedOutput(spark, new_scratch_path(spark, "tip-cube")).save(cube_df).read()
    )


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vendor metrics by month."""
    return compare_vendors(prepare_trips(read_table(spark, data_dir, "raw_trips")))
