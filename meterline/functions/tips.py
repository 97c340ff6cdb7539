"""Additive tip metrics that support multi-stage aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIP_METRICS = ("trips", "tipped_trips", "tips_known", "tip_sum")


def is_tipped() -> Column:
    return F.col("tip_amount") > 0


def tip_metrics() -> dict[str, Column]:
    """Return the per-trip expression for each of the `TIP_METRICS`."""
    return {
        "trips": F.lit(1),
        "tipped_trips": F.when(is_tipped(), 1).otherwise(0),
        "tips_known": F.col("tip_amount").isNotNull().cast("int"),
        "tip_sum": F.col("tip_amount"),
    }


def sum_tip_metrics() -> list[Column]:
    """Return a sum aggregate for each of the `TIP_METRICS`, preserving column names."""
    return [F.sum(name).alias(name) for name in TIP_METRICS]


def mean_tip() -> Column:
    """Aggregate `TIP_METRICS` into the mean of non-null tips, including zeros; null if none."""
    return F.try_divide(F.sum("tip_sum"), F.sum("tips_known"))
