"""Regression models for tip amount and trip duration. Each is fitted in a single pass."""

from __future__ import annotations

import math

from pyspark.ml.feature import (
    FeatureHasher,
    Interaction,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.models.training import (
    OutlierLimits,
    null_if_out_of_range,
    categorical_feature,
    fit_and_save,
    compute_mean_absolute_errors,
    report_model_metrics,
    load_model,
    read_training_and_scoring_trips,
)
from meterline.operators.features import (
    VALID_DURATION_RANGE_SECONDS,
    filter_without_pushdown,
)
from meterline.schema import PICKUP_TIME
from meterline.sources.scratch import materialize, new_scratch_path


def _build_linear_regression() -> LinearRegression:
    return LinearRegression(solver="normal", regParam=1e-3)


def _tip_features(limits: OutlierLimits) -> dict[str, Column]:
    fare = null_if_out_of_range("fare_amount", limits.fare)
    distance = F.coalesce(
        null_if_out_of_range("trip_distance", limits.distance_km), F.lit(0.0)
    )
    return {
        "payment_input": categorical_feature("payment_type"),
        "fare_input": F.coalesce(fare, F.lit(0.0)),
        "no_fare_input": fare.isNull().cast("double"),
        "distance_without_fare_input": F.when(fare.isNull(), distance).otherwise(0.0),
    }


def train_tip_amount(
    trips: DataFrame, folder: str, limits: OutlierLimits = OutlierLimits()
) -> float:
    """Fit and save a model of the tip as a share of the fare per payment type. Return the mean tip."""
    features = _tip_features(limits)
    payment_col, *numeric_cols = features
    labelled_df = trips.withColumns(features).select(
        *features, F.col("tip_amount").alias("label")
    )
    training_df = materialize(labelled_df.dropna())
    stages = [
        StringIndexer(inputCol=payment_col, outputCol="payment", handleInvalid="keep"),
        VectorAssembler(inputCols=numeric_cols, outputCol="amounts"),
        Interaction(inputCols=["payment", "amounts"], outputCol="features"),
        _build_linear_regression(),
    ]
    fit_and_save(stages, training_df.filter(F.col("label") <= limits.tip), folder)
    return training_df.agg(F.avg("label")).first()[0]


def score_tip_amount(
    trips: DataFrame, folder: str, limits: OutlierLimits = OutlierLimits()
) -> DataFrame:
    """Add a `predicted_tip` column using a saved model."""
    scored_df = load_model(folder).transform(trips.withColumns(_tip_features(limits)))
    predicted_tip = F.greatest("prediction", F.lit(0.0))
    return scored_df.select(*trips.columns, predicted_tip.alias("predicted_tip"))


def _duration_categorical_features(limits: OutlierLimits) -> dict[str, Column]:
    has_distance = null_if_out_of_range("trip_distance", limits.distance_km).isNotNull()
    is_same_location = F.col("pu_location") == F.col("do_location")
    # Route and rate type act as proxies for distance when it is unknown.
    return {
        "traffic_input": categorical_feature(F.hour(PICKUP_TIME), "weekend"),
        "route_input": categorical_feature(
            has_distance, "pick_up_neighborhood", "drop_off_neighborhood"
        ),
        "local_input": categorical_feature(has_distance, is_same_location),
        "tariff_input": categorical_feature(has_distance, "rate_type"),
    }


def _distance_features(limits: OutlierLimits) -> dict[str, Column]:
    log_distance = F.log1p(
        F.coalesce(
            null_if_out_of_range("trip_distance", limits.distance_km), F.lit(0.0)
        )
    )
    return {
        "distance_input": log_distance,
        "short_distance_input": F.sqrt(log_distance),
    }


def train_duration(
    trips: DataFrame, folder: str, limits: OutlierLimits = OutlierLimits()
) -> float:
    """Fit and save a log-duration model on valid durations. Return their median in seconds."""
    categorical_features = _duration_categorical_features(limits)
    numeric_features = _distance_features(limits)
    training_df = materialize(
        filter_without_pushdown(
            trips, F.col("date_range").between(*VALID_DURATION_RANGE_SECONDS)
        )
        .withColumns(categorical_features | numeric_features)
        .select(
            *categorical_features, *numeric_features, F.log("date_range").alias("label")
        )
    )
    stages = [
        FeatureHasher(
            inputCols=list(categorical_features),
            outputCol="categories",
            numFeatures=1021,
        ),
        VectorAssembler(
            inputCols=["categories", *numeric_features], outputCol="features"
        ),
        _build_linear_regression(),
    ]
    fit_and_save(stages, training_df, folder)
    return math.exp(training_df.agg(F.percentile_approx("label", 0.5)).first()[0])


def score_duration(
    trips: DataFrame, folder: str, limits: OutlierLimits = OutlierLimits()
) -> DataFrame:
    """Add a `predicted_seconds` column using a saved model."""
    min_seconds, max_seconds = (
        F.lit(float(seconds)) for seconds in VALID_DURATION_RANGE_SECONDS
    )
    features = _duration_categorical_features(limits) | _distance_features(limits)
    seconds = F.least(F.greatest(F.exp("prediction"), min_seconds), max_seconds)
    scored_df = load_model(folder).transform(trips.withColumns(features))
    return scored_df.select(*trips.columns, seconds.alias("predicted_seconds"))


def predict_tip_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the tip for every record in the arrivals feed, including those with a missing tip."""
    folder = new_scratch_path(spark, "tip-model")
    training_trips, scoring_trips = read_training_and_scoring_trips(spark, data_dir)
    mean_tip = train_tip_amount(training_trips, folder)
    scored_df = score_tip_amount(scoring_trips, folder).select(
        "arrival_id", "tip_amount", "predicted_tip"
    )
    actual = F.when(F.col("tip_amount") <= OutlierLimits().tip, F.col("tip_amount"))
    report_model_metrics(
        spark,
        folder,
        **compute_mean_absolute_errors(scored_df, actual, "predicted_tip", mean_tip),
    )
    return scored_df


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict trip durations in the arrivals feed from route, distance and pickup time."""
    folder = new_scratch_path(spark, "duration-model")
    training_trips, scoring_trips = read_training_and_scoring_trips(spark, data_dir)
    median = train_duration(training_trips, folder)
    scored_df = score_duration(scoring_trips, folder).select(
        "arrival_id", "date_range", "predicted_seconds"
    )
    actual = F.when(
        F.col("date_range").between(*VALID_DURATION_RANGE_SECONDS), F.col("date_range")
    )
    report_model_metrics(
        spark,
        folder,
        **compute_mean_absolute_errors(scored_df, actual, "predicted_seconds", median),
    )
    return scored_df
