"""Tests for model accuracy on the held-out feed and robustness to edge-case records."""

import json
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from meterline.jobs import get_job_sql
from meterline.models import anomalies, classifiers, clusters, forecast, regressions
from meterline.models.tip_factors import tip_drivers_by_borough, fit_tip_coefficients
from meterline.models.training import (
    fit_and_save,
    report_model_metrics,
    read_training_and_scoring_trips,
)
from meterline.operators.features import prepare_trips
from meterline.plans.gazetteer import build_gazetteer
from meterline.sources.tables import read_table
from tests.helpers import (
    create_raw_df,
    collect_sorted_rows,
    run_sql,
    sql_rows,
    table,
    timed,
    trip,
)


def scalar(data_dir, query):
    return sql_rows(data_dir, query)[0][0]


def test_tip_classifier_meets_auc_and_brier_score_thresholds(spark, training_dir):
    scored_pdf = classifiers.predict_tipped(spark, training_dir).dropna().toPandas()
    tipped = scored_pdf["tipped"].astype(bool)
    probability = scored_pdf["probability"]
    auc = (probability.rank()[tipped].mean() - (tipped.sum() + 1) / 2) / (~tipped).sum()
    base_rate = scalar(training_dir, "SELECT avg((tip_amount > 0)::INT) FROM trips")
    assert auc >= 0.82
    assert ((probability - tipped) ** 2).mean() <= 0.6 * (
        (base_rate - tipped) ** 2
    ).mean()


def test_tip_predictions_beat_mean_baseline(spark, training_dir):
    scored_pdf = regressions.predict_tip_amount(spark, training_dir).toPandas()
    scored_pdf = scored_pdf[scored_pdf["tip_amount"] <= 100]
    mean = scalar(training_dir, "SELECT avg(tip_amount) FROM trips")
    mae = (scored_pdf["predicted_tip"] - scored_pdf["tip_amount"]).abs().mean()
    assert mae <= 0.65 * (mean - scored_pdf["tip_amount"]).abs().mean()


def test_duration_predictions_beat_median_baseline(spark, training_dir):
    scored_pdf = regressions.predict_trip_duration(spark, training_dir).toPandas()
    scored_pdf = scored_pdf[scored_pdf["date_range"].between(60, 10_800)]
    duration_filter = "date_range BETWEEN 60 AND 10800"
    median = scalar(
        training_dir, f"SELECT median(date_range) FROM trips WHERE {duration_filter}"
    )
    mae = (scored_pdf["predicted_seconds"] - scored_pdf["date_range"]).abs().mean()
    assert mae <= 0.45 * (median - scored_pdf["date_range"]).abs().mean()


def test_payment_type_imputation_beats_mode_baseline(spark, training_dir):
    scored_pdf = classifiers.impute_payment_type(spark, training_dir).toPandas()
    assert scored_pdf["filled_type"].equals(
        scored_pdf["payment_type"].fillna(scored_pdf["predicted_type"])
    )
    labelled_pdf = scored_pdf.dropna()
    mode = scalar(training_dir, "SELECT mode(payment_type) FROM trips")
    accuracy = (labelled_pdf["predicted_type"] == labelled_pdf["payment_type"]).mean()
    assert accuracy >= (labelled_pdf["payment_type"] == mode).mean() + 0.2


@pytest.mark.parametrize(
    ("job", "condition"),
    [
        (classifiers.predict_tipped, "probability between 0 and 1"),
        (classifiers.impute_payment_type, "predicted_type in ('Card', 'Cash', 'null')"),
        (regressions.predict_tip_amount, "predicted_tip between 0 and 1e6"),
        (regressions.predict_trip_duration, "predicted_seconds between 60 and 10800"),
        (
            anomalies.score_anomalous_trips,
            "score between 0 and 1e6 and anomalous is not null",
        ),
    ],
)
def test_edge_case_records_get_valid_predictions(spark, awkward_dir, job, condition):
    expected_count = read_table(spark, awkward_dir, "trip_arrivals").count()
    assert job(spark, awkward_dir).where(condition).count() == expected_count


AMOUNT_COLUMNS = ["fare_amount", "extra", "tip_amount", "total_amount"]


@pytest.mark.parametrize(
    ("train", "score", "hidden"),
    [
        (classifiers.train_tipped, classifiers.score_tipped, AMOUNT_COLUMNS[2:]),
        (
            classifiers.train_payment_type,
            classifiers.score_payment_type,
            ["payment_type"],
        ),
        (
            regressions.train_tip_amount,
            regressions.score_tip_amount,
            AMOUNT_COLUMNS[2:],
        ),
        (
            regressions.train_duration,
            regressions.score_duration,
            [*AMOUNT_COLUMNS, "lpep_dropoff_datetime", "date_range"],
        ),
    ],
)
def test_saved_model_scores_without_target_leakage_columns(
    spark, sample_dir, tmp_path, train, score, hidden
):
    training_df, scoring_df = read_training_and_scoring_trips(spark, sample_dir)
    train(training_df, str(tmp_path))
    predictions_df = score(scoring_df.drop(*hidden), str(tmp_path))
    assert (
        predictions_df.dropna(subset=predictions_df.columns[-1]).count()
        == scoring_df.count()
    )


def test_metrics_are_saved_in_model_directory(spark, tmp_path):
    report_model_metrics(spark, str(tmp_path), error=1.0, baseline_error=2.0)
    saved_metrics = json.loads((tmp_path / "quality.json").read_text())
    assert saved_metrics == {"error": 1.0, "baseline_error": 2.0}


def assert_ridge_fit(coefficients_df, data_dir, min_trips):
    terms = ["intercept", "fare_amount", "passenger_count", "weekend", "dispatch"]
    query = """
        SELECT drop_off_neighborhood, tip_amount, 1, fare_amount, passenger_count, weekend::INT,
            (trip_type IS NOT DISTINCT FROM 'Dispatch')::INT
        FROM trips
    """
    trips_pdf = pd.DataFrame(
        sql_rows(data_dir, query), columns=["borough", "tip", *terms]
    ).dropna()
    expected = {}
    for borough, rows in trips_pdf.groupby("borough"):
        if len(rows) >= min_trips:
            design_matrix = np.vstack([rows[terms], np.eye(5)[1:]])
            weights = np.linalg.lstsq(
                design_matrix, np.append(rows["tip"], np.zeros(4))
            )[0]
            expected |= {
                (borough, t, len(rows)): w for t, w in zip(terms, weights, strict=True)
            }
    actual = {(b, t, n): w for b, t, w, n in coefficients_df.collect()}
    assert expected and actual == pytest.approx(expected, rel=1e-7, abs=1e-9)


def test_tip_coefficients_match_numpy_ridge_fit(spark, training_dir):
    assert_ridge_fit(tip_drivers_by_borough(spark, training_dir), training_dir, 100)


def test_tip_coefficients_handle_small_groups_and_extreme_amounts(spark, awkward_dir):
    trips_df = prepare_trips(read_table(spark, awkward_dir, "raw_trips"))
    assert_ridge_fit(fit_tip_coefficients(trips_df, min_trips=1), awkward_dir, 1)


def test_forecast_beats_seasonal_naive_baseline(spark, training_dir):
    query = (
        "SELECT pick_up_neighborhood, date_trunc('hour', pickup), count(*) FROM trips"
    )
    counts = {
        (b, hour): n for b, hour, n in sql_rows(training_dir, f"{query} GROUP BY ALL")
    }
    start = datetime(2023, 9, 1)
    end = datetime(2023, 11, 24)
    boroughs = {
        b for b, hour in counts if b is not None and hour and start <= hour < end
    }
    rows = collect_sorted_rows(forecast.forecast_hourly_pickups(spark, training_dir))
    grid = [(b, end + timedelta(hours=n)) for b in sorted(boroughs) for n in range(168)]
    assert [row[:3] for row in rows] == [(*key, counts.get(key, 0)) for key in grid]

    actual, predicted = np.array([row[2:] for row in rows]).T
    baseline = np.array(
        [counts.get((b, hour - timedelta(weeks=1)), 0) for b, hour in grid]
    )
    assert predicted.min() >= 0
    assert np.linalg.norm(predicted - actual) <= 0.9 * np.linalg.norm(baseline - actual)


def test_forecast_uses_only_trips_in_history_window(spark):
    history = [trip(**timed(f"2023-11-{day} 08:00")) for day in (10, 17)]
    excluded = [
        trip(**timed(time)) for time in ("2023-11-09 23:59", "2023-11-24 00:00")
    ]
    excluded += [
        trip(**timed("2023-11-25 09:00"), pu_location="New,Town"),
        trip(pu_location=None),
    ]
    forecast_df = forecast.forecast_week(
        prepare_trips(create_raw_df(spark, history + excluded)),
        date(2023, 11, 24),
        history_weeks=2,
    )
    nonzero_df = forecast_df.where("forecast > 0").select("hour_start", "forecast")
    assert (forecast_df.count(), collect_sorted_rows(nonzero_df)) == (
        168,
        [(datetime(2023, 11, 24, 8), 1.0)],
    )


def assert_kmeans_converged(points, weights, labels, k, tolerance, max_spread):
    """Assert k-means convergence and bounded within-cluster variance, and return the centroids."""
    points, weights, labels = map(np.array, (points, weights, labels))
    assert set(labels) == set(range(k))
    centroids = np.array(
        [np.average(points, 0, weights * (labels == n)) for n in range(k)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert (assigned_distances <= distances.min(axis=1) + tolerance).all()
    distances_to_mean = np.linalg.norm(points - np.average(points, 0, weights), axis=1)
    assert weights @ assigned_distances**2 <= max_spread * (
        weights @ distances_to_mean**2
    )
    return centroids


def test_taxi_stands_are_at_weighted_pickup_centroids(spark, training_dir):
    gazetteer = {
        row[0]: row[1:3]
        for row in run_sql(training_dir, get_job_sql(build_gazetteer))[1]
    }
    rows = collect_sorted_rows(clusters.cluster_pickup_points(spark, training_dir))
    names, trip_counts, labels, longitudes, latitudes = zip(*rows, strict=True)
    points = np.array([gazetteer[name] for name in names]) * clusters.KM_PER_DEGREE
    centroids = assert_kmeans_converged(
        points, trip_counts, labels, 8, tolerance=0.01, max_spread=0.2
    )
    stand_coords = np.column_stack([longitudes, latitudes]) * clusters.KM_PER_DEGREE
    assert np.abs(stand_coords - centroids[list(labels)]).max() < 0.005


def test_locations_are_clustered_by_hourly_profile(spark, training_dir):
    query = """
        SELECT pu_location, list(hour(pickup)) FROM trips
        WHERE pickup IS NOT NULL AND pu_location IS NOT NULL
        GROUP BY ALL HAVING count(*) >= 20 ORDER BY 1
    """
    hourly_counts = {
        name: np.bincount(hours, minlength=24)
        for name, hours in sql_rows(training_dir, query)
    }
    rows = collect_sorted_rows(clusters.cluster_location_profiles(spark, training_dir))
    assert [row[:3] for row in rows] == [
        (n, c.sum(), c.argmax()) for n, c in hourly_counts.items()
    ]
    profiles = [counts / counts.sum() for counts in hourly_counts.values()]
    labels = [row[3] for row in rows]
    assert_kmeans_converged(
        profiles, [1] * len(rows), labels, 4, tolerance=0.001, max_spread=0.65
    )


@pytest.mark.parametrize("distinct", [0, 2, 4])
def test_cluster_count_is_capped_by_distinct_points(spark, distinct):
    rows = [([float(n), 0.0], 10**n) for n in range(distinct)] * 3
    points_df = table(spark, "features array<double>, weight long", rows)
    centroids = clusters.weighted_kmeans(points_df, 3)
    labels_df = points_df.select(
        clusters.nearest_centroid("features", centroids)
    ).distinct()
    assert len(centroids) == labels_df.count() == min(distinct, 3)


def test_flags_injected_anomalies_but_not_normal_trips(spark, training_dir):
    training_df, scoring_df = read_training_and_scoring_trips(spark, training_dir)
    baselines_df = anomalies.fit_cohort_baselines(training_df).cache()
    normal_df = scoring_df.where(
        "trip_distance between 1 and 30 and date_range between 60 and 7200"
    )
    normal_df = normal_df.dropna(subset=["fare_amount", "tip_amount"])

    def compute_anomaly_rate(trips_df, measure=None):
        is_flagged = F.col("anomalous") & (
            F.lit(measure).isNull() | (F.col("measure") == measure)
        )
        return (
            anomalies.score_anomalies(trips_df, baselines_df)
            .agg(F.avg(is_flagged.cast("int")))
            .first()[0]
        )

    injected_anomalies = {
        "duration": {"date_range": F.col("date_range") + 80_000},
        "distance": {"trip_distance": F.lit(9999.0)},
        "fare": {"fare_amount": F.col("fare_amount") * 20},
        "tip": {"tip_amount": F.lit(500.0)},
    }
    assert compute_anomaly_rate(normal_df) < 0.01
    for measure, overrides in injected_anomalies.items():
        assert (
            compute_anomaly_rate(normal_df.withColumns(overrides), measure) > 0.95
        ), measure


def test_unconverged_model_is_not_saved(spark, tmp_path):
    rows = [([float(n), float(n % 3)], float(n % 7 > 2)) for n in range(30)]
    training_df = table(spark, "features array<double>, label double", rows)
    training_df = training_df.withColumn("features", array_to_vector("features"))
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_and_save([LogisticRegression(maxIter=1)], training_df, str(tmp_path))
    assert not list(tmp_path.iterdir())
