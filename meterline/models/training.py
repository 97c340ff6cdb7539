"""Shared model utilities for input preparation, persistence and evaluation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import ColumnOrName, column
from meterline.operators.cleaning import nan_to_null, clean_values
from meterline.operators.features import add_features, parse_times, prepare_trips
from meterline.sources.outputs import save_metrics
from meterline.sources.tables import read_table


@dataclass(frozen=True)
class OutlierLimits:
    """Thresholds above which a value is treated as a data entry error or a meter fault.

    Outlier distances and fares are treated as missing, and outlier tips are excluded from
    training. Use the same limits for training and scoring.
    """

    distance_km: float = 500.0
    fare: float = 1000.0
    tip: float = 100.0


def read_training_and_scoring_trips(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated stored trips for training and the full arrivals feed for scoring."""
    arrivals = nan_to_null(read_table(spark, data_dir, "trip_arrivals"))
    training_trips = prepare_trips(read_table(spark, data_dir, "raw_trips"))
    return training_trips, add_features(parse_times(clean_values(arrivals)))


def categorical_feature(*cols: ColumnOrName) -> Column:
    """Build a categorical feature cross of the columns, treating null as its own level."""
    return F.concat_ws(
        "|", *[F.coalesce(column(c).cast("string"), F.lit("?")) for c in cols]
    )


def null_if_out_of_range(col_name: str, upper_bound: float) -> Column:
    """Return the column's value if it is in (0, `upper_bound`], otherwise null."""
    return F.when(
        (F.col(col_name) > 0) & (F.col(col_name) <= upper_bound), F.col(col_name)
    )


def fit_and_save(stages: list, training_df: DataFrame, folder: str) -> None:
    """Fit and save a pipeline. Raise if the training data is empty or the fit does not converge."""
    if training_df.isEmpty():
        raise ValueError("there are no trips to learn from")
    model = Pipeline(stages=stages).fit(training_df)
    for stage in model.stages:
        is_iterative = isinstance(stage, LogisticRegressionModel)
        if is_iterative and stage.summary.totalIterations >= stage.getMaxIter():
            raise RuntimeError(
                f"the fit did not converge in {stage.getMaxIter()} iterations"
            )
    model.save(f"{folder}/model")


def load_model(folder: str) -> PipelineModel:
    return PipelineModel.load(f"{folder}/model")


def report_model_metrics(
    spark: SparkSession, folder: str, **metrics: float | None
) -> None:
    """Log how a model did beside its baseline, and save that as `quality.json`."""
    save_metrics(spark, f"{folder}/quality.json", metrics)


def compute_mean_absolute_errors(
    scored_df: DataFrame, actual: Column, prediction_col: str, baseline: float
) -> dict:
    """Return the mean absolute errors of the predictions and of a constant baseline."""
    errors_df = scored_df.agg(
        F.avg(F.abs(actual - F.col(prediction_col))).alias("mean_absolute_error"),
        F.avg(F.abs(actual - baseline)).alias("baseline_mean_absolute_error"),
    )
    return errors_df.first().asDict()
