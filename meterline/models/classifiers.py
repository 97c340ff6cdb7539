"""Classifiers that predict a trip's payment type and whether it is tipped.

All features are categorical, so trips with identical features and label are first aggregated into
one weighted example. Training then iterates over this small dataset instead of over every trip.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.models.training import (
    categorical_feature,
    fit_and_save,
    report_model_metrics,
    load_model,
    read_training_and_scoring_trips,
)
from meterline.sources.scratch import checkpoint, new_scratch_path


def _build_training_examples(
    trips: DataFrame, features: dict[str, Column], label_column: str
) -> DataFrame:
    labelled = trips.withColumns(features).filter(F.col(label_column).isNotNull())
    return checkpoint(
        labelled.groupBy(*features, label_column).agg(F.count("*").alias("weight"))
    )


def _logistic_stages(features: dict[str, Column]) -> list:
    return [
        FeatureHasher(inputCols=list(features), outputCol="features", numFeatures=2048),
        LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4, maxIter=1000),
    ]


def _tipped_features() -> dict[str, Column]:
    trip_columns = ("payment_type", "rate_type", "trip_type", "weekend")
    borough_columns = ("pick_up_neighborhood", "drop_off_neighborhood")
    return {
        f"{name}_input": categorical_feature(name)
        for name in (*trip_columns, *borough_columns)
    }


def train_tipped(trips: DataFrame, folder: str) -> float:
    """Train and save the tip classifier. Return the fraction of trips that were tipped."""
    features = _tipped_features()
    label = (F.col("tip_amount") > 0).cast("double")
    examples = _build_training_examples(
        trips.withColumn("label", label), features, "label"
    )
    fit_and_save(_logistic_stages(features), examples, folder)
    return examples.agg(
        F.sum(F.col("label") * F.col("weight")) / F.sum("weight")
    ).first()[0]


def score_tipped(trips: DataFrame, folder: str) -> DataFrame:
    """Add `probability`, the tip probability predicted by a saved model."""
    scored = load_model(folder).transform(trips.withColumns(_tipped_features()))
    return scored.select(
        *trips.columns, vector_to_array("probability")[1].alias("probability")
    )


def _payment_features() -> dict[str, Column]:
    # Meters record only cashless tips. A null tip can still be inferred from the total.
    implied_tip = F.col("total_amount") - F.col("fare_amount") - F.col("extra")
    return {
        "tip_input": categorical_feature(
            F.coalesce(F.col("tip_amount") > 0, implied_tip > 0.005)
        ),
        "tariff_input": categorical_feature("rate_type"),
        "booking_input": categorical_feature("trip_type"),
        "borough_input": categorical_feature("pick_up_neighborhood"),
    }


def train_payment_type(trips: DataFrame, folder: str) -> str:
    """Train and save the payment type classifier. Return the most frequent type."""
    features = _payment_features()
    examples = _build_training_examples(trips, features, "payment_type")
    indexer = StringIndexer(inputCol="payment_type", outputCol="label").fit(examples)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=indexer.labels
    )
    fit_and_save(
        [*_logistic_stages(features), label_decoder],
        indexer.transform(examples),
        folder,
    )
    class_counts = examples.groupBy("payment_type").agg(F.sum("weight").alias("trips"))
    return class_counts.orderBy(F.desc("trips"), "payment_type").first()["payment_type"]


def score_payment_type(trips: DataFrame, folder: str) -> DataFrame:
    """Add `predicted_type` using a saved model. The recorded payment type is not a feature."""
    scored = load_model(folder).transform(trips.withColumns(_payment_features()))
    return scored.select(*trips.columns, "predicted_type")


def predict_tipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the tip classifier on historical trips and score the feed."""
    folder = new_scratch_path(spark, "tipped-model")
    training_trips, scoring_trips = read_training_and_scoring_trips(spark, data_dir)
    base_rate = train_tipped(training_trips, folder)
    tipped = (F.col("tip_amount") > 0).alias("tipped")
    scored = checkpoint(
        score_tipped(scoring_trips, folder).select("arrival_id", tipped, "probability")
    )

    labelled = scored.dropna().withColumn("label", F.col("tipped").cast("double"))
    metrics = labelled.agg(
        F.avg((F.col("label") - F.col("probability")) ** 2).alias("mean_squared_error"),
        F.avg((F.col("label") - base_rate) ** 2).alias("baseline_mean_squared_error"),
    )
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )
    report_model_metrics(
        spark,
        folder,
        roc_area=roc_auc,
        baseline_roc_area=0.5,
        **metrics.first().asDict(),
    )
    return scored


def impute_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the feed's missing payment types with predictions instead of a sentinel value."""
    folder = new_scratch_path(spark, "payment-model")
    training_trips, scoring_trips = read_training_and_scoring_trips(spark, data_dir)
    majority_class = train_payment_type(training_trips, folder)
    actual_type = F.col("payment_type")
    scored = score_payment_type(scoring_trips, folder).select(
        "arrival_id",
        actual_type,
        "predicted_type",
        F.coalesce(actual_type, "predicted_type").alias("filled_type"),
    )
    accuracy = scored.agg(
        F.avg((actual_type == F.col("predicted_type")).cast("int")).alias("accuracy"),
        F.avg((actual_type == majority_class).cast("int")).alias("baseline_accuracy"),
    )
    report_model_metrics(spark, folder, **accuracy.first().asDict())
    return scored
