"""Per-borough ridge regression of tip amount on fare, passenger count, weekend and dispatch."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import total
from meterline.operators.features import prepare_trips
from meterline.sources.tables import read_table

FEATURE_COLUMNS = ("fare_amount", "passenger_count", "weekend", "dispatch")


def fit_ridge_by_group(
    df: DataFrame,
    group_col: str,
    target_col: str,
    feature_cols: Sequence[str],
    l2_penalty: float = 1.0,
) -> DataFrame:
    """Return each group's row count (`rows`), unpenalised `intercept` and feature coefficients.

    A single aggregation reduces a group of any size to its means and covariances. The normal
    equations are then solved within the group's row by Gauss-Jordan elimination. The L2 penalty
    makes the system positive definite, so no pivot is zero.
    """
    variables = [*feature_cols, target_col]
    num_features = len(feature_cols)
    matrix_indices = list(product(range(num_features), range(num_features + 1)))

    def cell(i: int, j: int) -> Column:
        return F.col(f"cell_{i}_{j}")

    def regularized_scatter(i: int, j: int) -> Column:
        covariance = F.covar_pop(variables[min(i, j)], variables[max(i, j)])
        return covariance * F.count("*") + (l2_penalty if i == j else 0.0)

    equations_df = df.groupBy(group_col).agg(
        F.count("*").alias("rows"),
        *[F.avg(name).alias(f"mean_{i}") for i, name in enumerate(variables)],
        *[regularized_scatter(i, j).alias(f"cell_{i}_{j}") for i, j in matrix_indices],
    )
    for pivot in range(num_features):
        updated_cells = {
            f"cell_{i}_{j}": cell(i, j)
            - cell(i, pivot) * cell(pivot, j) / cell(pivot, pivot)
            for i, j in matrix_indices
            if i != pivot and j > pivot
        }
        equations_df = equations_df.withColumns(updated_cells)
    weights = [cell(i, num_features) / cell(i, i) for i in range(num_features)]
    weighted_mean_sum = total(
        weight * F.col(f"mean_{i}") for i, weight in enumerate(weights)
    )
    return equations_df.select(
        group_col,
        "rows",
        (F.col(f"mean_{num_features}") - weighted_mean_sum).alias("intercept"),
        *[
            weight.alias(name)
            for name, weight in zip(feature_cols, weights, strict=True)
        ],
    )


def fit_tip_coefficients(trips: DataFrame, min_trips: int = 100) -> DataFrame:
    """Regress the tip on `FEATURE_COLUMNS` for each dropoff borough with at least `min_trips`."""
    training_df = trips.select(
        F.col("drop_off_neighborhood").alias("borough"),
        "tip_amount",
        "fare_amount",
        "passenger_count",
        F.col("weekend").cast("double").alias("weekend"),
        F.col("trip_type").eqNullSafe("Dispatch").cast("double").alias("dispatch"),
    )
    return (
        fit_ridge_by_group(
            training_df.dropna(), "borough", "tip_amount", FEATURE_COLUMNS
        )
        .filter(F.col("rows") >= min_trips)
        .unpivot(["borough", "rows"], ["intercept", *FEATURE_COLUMNS], "term", "weight")
        .select("borough", "term", "weight", F.col("rows").alias("trips"))
    )


def tip_drivers_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how fare, passenger count, weekend and dispatch affect tips per dropoff borough."""
    return fit_tip_coefficients(prepare_trips(read_table(spark, data_dir, "raw_trips")))
