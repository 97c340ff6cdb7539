"""Trip anomaly scoring for detecting meter faults and fraud.

Each trip is compared with its *cohort*: trips with the same rate type and a similar distance.
Baselines use medians and quantile ranges, so they are robust to outliers in the training data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import record
from meterline.models.training import (
    categorical_feature,
    read_training_and_scoring_trips,
)
from meterline.operators.joins import lookup_join
from meterline.sources.outputs import VersionedOutput
from meterline.sources.scratch import new_scratch_path

# The central 95% of a normal distribution spans 3.92 standard deviations. This range covers a
# cohort's minority subgroups but still excludes a single outlier in even the smallest cohort.
QUANTILES = (0.025, 0.5, 0.975)
QUANTILE_RANGE_STDDEVS = 3.92

# Lower bound on each measure's standard deviation. Flat fares have zero variance, and a tip as
# large as the fare should not be flagged.
MIN_STDDEVS = {"duration": 0.1, "distance": 0.1, "fare": 0.1, "tip": 0.3}

ALERT_THRESHOLD = 5.0


def _log_scaled_measures() -> dict[str, Column]:
    """Return the measures scaled with asinh, which is log-like but defined for values <= 0."""
    return {
        "duration": F.asinh("date_range"),
        "distance": F.asinh("trip_distance"),
        "fare": F.asinh("fare_amount"),
        "tip": F.asinh(F.col("tip_amount") / (F.col("fare_amount") + 1)),
    }


def _cohorts() -> dict[str, Column]:
    """Return the cohort key expressions, ordered from most specific to citywide."""
    distance_bucket = F.floor(3 * F.log2(F.col("trip_distance") + 1))
    return {
        "tariff_cohort": categorical_feature(
            F.lit("tariff"), "rate_type", distance_bucket
        ),
        "distance_cohort": categorical_feature(F.lit("distance"), distance_bucket),
        "city_cohort": F.lit("all"),
    }


def fit_cohort_baselines(trips: DataFrame, min_cohort_trips: int = 50) -> DataFrame:
    """Compute the `QUANTILES` of every measure per cohort, in the `norms` column.

    Cohorts with fewer than `min_cohort_trips` trips fall back to the next broader cohort.
    """
    quantiles = F.lit(list(QUANTILES))
    baselines = {
        name: F.percentile_approx(v, quantiles, 1000)
        for name, v in _log_scaled_measures().items()
    }
    return (
        trips.withColumn("cohort", F.explode(F.array(*_cohorts().values())))
        .groupBy("cohort")
        .agg(F.count("*").alias("trips"), record(**baselines).alias("norms"))
        .filter((F.col("trips") >= min_cohort_trips) | (F.col("cohort") == "all"))
    )


def score_anomalies(trips: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add `score` (the largest absolute robust z-score), its `measure` and an `anomalous` flag."""
    cohorts = _cohorts()
    lookup_columns = {cohort: {"norms": f"{cohort}_norms"} for cohort in cohorts}
    joined_df = lookup_join(
        trips.withColumns(cohorts), baselines, "cohort", lookup_columns
    )
    cohort_baseline = F.coalesce(*[f"{cohort}_norms" for cohort in cohorts])
    measure_scores = []
    for name, value in _log_scaled_measures().items():
        # The narrower cohorts are bucketed by distance, so score it against the citywide baseline.
        quantiles = (
            F.col("city_cohort_norms") if name == "distance" else cohort_baseline
        )[name]
        stddev = (quantiles[2] - quantiles[0]) / QUANTILE_RANGE_STDDEVS
        score = F.abs(value - quantiles[1]) / F.greatest(
            stddev, F.lit(MIN_STDDEVS[name])
        )
        measure_scores.append(
            F.when(score.isNotNull(), record(score=score, measure=F.lit(name)))
        )
    score = F.coalesce("worst.score", F.lit(0.0))
    return joined_df.withColumn("worst", F.greatest(*measure_scores)).select(
        *trips.columns,
        score.alias("score"),
        F.col("worst.measure").alias("measure"),
        (score > ALERT_THRESHOLD).alias("anomalous"),
    )


def score_anomalous_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit baselines for duration, distance, fare and tip, and score the feed against them."""
    training_trips, scoring_trips = read_training_and_scoring_trips(spark, data_dir)
    baselines = (
        VersionedOutput(spark, new_scratch_path(spark, "norms"))
        .save(fit_cohort_baselines(training_trips))
        .read()
    )
    return score_anomalies(scoring_trips, baselines).select(
        "arrival_id", "score", "measure", "anomalous"
    )
