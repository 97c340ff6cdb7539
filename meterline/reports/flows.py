"""Origin-destination reports by borough pair, route and pickup location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.places import extract_borough
from meterline.functions.tips import mean_tip, sum_tip_metrics, tip_metrics
from meterline.operators.features import prepare_trips
from meterline.operators.ordering import (
    exact_quantile,
    keep_max_per_group,
    with_rank_ranges,
)
from meterline.schema import ROUTE_COLUMNS
from meterline.sources.tables import read_table

BOROUGH_PAIR = ("pick_up_neighborhood", "drop_off_neighborhood")


def compute_borough_flows(trips_df: DataFrame) -> DataFrame:
    """Compute trip count, origin share, mean tip and exact median duration per borough pair."""
    has_valid_duration = F.coalesce(F.col("date_range") > 0, F.lit(False))
    durations_df = (
        trips_df.withColumns(tip_metrics())
        .withColumns(
            {
                "timed": has_valid_duration,
                "seconds": F.when(has_valid_duration, F.col("date_range")),
            }
        )
        .groupBy(*BOROUGH_PAIR, "timed", "seconds")
        .agg(*sum_tip_metrics())
    )
    origin_trips = F.sum("trips").over(Window.partitionBy("pick_up_neighborhood"))
    # Rank trips without a valid duration separately: they count towards totals but not the median.
    return (
        with_rank_ranges(durations_df, [*BOROUGH_PAIR, "timed"], ["seconds"], "trips")
        .groupBy(*BOROUGH_PAIR, "timed")
        .agg(*sum_tip_metrics(), exact_quantile("seconds", 0.5).alias("median"))
        .groupBy(*BOROUGH_PAIR)
        .agg(
            F.sum("trips").alias("trips"),
            mean_tip().alias("avg_tip"),
            F.max("median").alias("median_seconds"),
        )
        .withColumn("origin_share", F.col("trips") / origin_trips)
        .select(*BOROUGH_PAIR, "trips", "origin_share", "avg_tip", "median_seconds")
    )


def get_top_routes(trips_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` routes by trip count for each pickup borough.

    Spark applies the window group limit before the shuffle, so no task processes a whole borough.
    """
    rank_window = Window.partitionBy("borough").orderBy(F.desc("trips"), *ROUTE_COLUMNS)
    return (
        trips_df.dropna(subset=ROUTE_COLUMNS)
        .groupBy(*ROUTE_COLUMNS)
        .agg(F.count("*").alias("trips"), F.avg("tip_amount").alias("avg_tip"))
        .withColumn("borough", extract_borough("pu_location"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select("borough", "position", *ROUTE_COLUMNS, "trips", "avg_tip")
    )


def get_top_destinations(trips_df: DataFrame) -> DataFrame:
    """Return the most frequent dropoff borough for each pickup location, including ties."""
    counts_df = (
        trips_df.groupBy("pu_location", F.col("drop_off_neighborhood").alias("borough"))
        .agg(F.count("*").alias("trips"))
        .withColumn("all_trips", F.sum("trips").over(Window.partitionBy("pu_location")))
    )
    share = (F.col("trips") / F.col("all_trips")).alias("share")
    top_boroughs_df = keep_max_per_group(counts_df, ["pu_location"], "trips")
    return top_boroughs_df.select("pu_location", "borough", "trips", share)


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the borough-level origin-destination matrix."""
    return compute_borough_flows(
        prepare_trips(read_table(spark, data_dir, "raw_trips"))
    )


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten busiest routes per pickup borough, with their mean tips."""
    return get_top_routes(prepare_trips(read_table(spark, data_dir, "raw_trips")))


def top_dropoff_borough_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent dropoff borough of every pickup location, keeping ties."""
    return get_top_destinations(prepare_trips(read_table(spark, data_dir, "raw_trips")))
