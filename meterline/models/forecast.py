"""Forecast one week of hourly pickups from each borough's weekly seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.times import (
    HOURS_PER_WEEK,
    SECONDS_PER_HOUR,
    to_epoch_seconds,
    from_epoch_seconds,
)
from meterline.models.training import report_model_metrics
from meterline.operators.features import prepare_trips, filter_without_pushdown
from meterline.schema import PICKUP_TIME
from meterline.sources.scratch import checkpoint, new_scratch_path
from meterline.sources.tables import read_table

# Start of the default forecast period: the last week of November 2023.
FIRST_DAY = date(2023, 11, 24)
HISTORY_WEEKS = 12

# Weight of the citywide seasonal prior, in equivalent weeks of borough history.
PRIOR_WEEKS = 6


def forecast_week(
    trips: DataFrame, start_date: date = FIRST_DAY, history_weeks: int = HISTORY_WEEKS
) -> DataFrame:
    """Forecast pickups per borough for the 168 hours from `start_date`, using the preceding weeks.

    Each `forecast` is the borough's mean for that hour of the week, shrunk towards the citywide
    seasonal profile to reduce variance for small boroughs. The output also includes the `actual`
    and `week_before` counts for evaluation.
    """
    start_seconds = to_epoch_seconds(F.lit(start_date).cast("timestamp_ntz"))
    hour_offset = F.floor(
        (to_epoch_seconds(PICKUP_TIME) - start_seconds) / SECONDS_PER_HOUR
    )
    week_offset = F.floor(hour_offset / HOURS_PER_WEEK)
    hourly_counts = checkpoint(
        filter_without_pushdown(
            trips.dropna(subset="pu_location"), week_offset.between(-history_weeks, 0)
        )
        .groupBy(
            F.col("pick_up_neighborhood").alias("borough"),
            F.pmod(hour_offset, HOURS_PER_WEEK).alias("slot"),
        )
        .agg(
            F.count_if(week_offset < 0).alias("history"),
            F.count_if(week_offset == -1).alias("week_before"),
            F.count_if(week_offset == 0).alias("actual"),
        )
    )
    city_trip_count = F.lit(hourly_counts.agg(F.sum("history")).first()[0])
    # One row for each hour of the week, so it is safe to broadcast.
    city_profile = hourly_counts.groupBy("slot").agg(
        F.try_divide(F.sum("history"), city_trip_count).alias("city_share")
    )
    prior_mean = F.col("city_share") * F.col("borough_history") / history_weeks
    forecast = (F.col("history") + PRIOR_WEEKS * prior_mean) / (
        history_weeks + PRIOR_WEEKS
    )
    return (
        hourly_counts.groupBy("borough")
        .agg(F.sum("history").alias("borough_history"))
        .filter(F.col("borough_history") > 0)
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))))
        .join(hourly_counts, ["borough", "slot"], "left")
        .join(F.broadcast(city_profile), "slot", "left")
        .fillna(0)
        .select(
            "borough",
            from_epoch_seconds(start_seconds + F.col("slot") * SECONDS_PER_HOUR).alias(
                "hour_start"
            ),
            "actual",
            forecast.alias("forecast"),
            "week_before",
        )
    )


def forecast_hourly_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one week of hourly pickups per borough and evaluate against the actual counts."""
    forecast_df = checkpoint(
        forecast_week(prepare_trips(read_table(spark, data_dir, "raw_trips")))
    )

    def rmse(prediction_column: str) -> Column:
        return F.sqrt(F.avg((F.col(prediction_column) - F.col("actual")) ** 2))

    metrics = forecast_df.agg(
        rmse("forecast").alias("rmse"), rmse("week_before").alias("baseline_rmse")
    )
    report_model_metrics(
        spark, new_scratch_path(spark, "forecast"), **metrics.first().asDict()
    )
    return forecast_df.drop("week_before")
