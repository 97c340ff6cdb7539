"""Tests for distances, speeds and grid cells against hand-calculated results."""

import math
from datetime import datetime, timedelta

import pytest

from meterline.geo.measures import (
    add_nearest_zone,
    aggregate_pickups_by_cell,
    compute_route_metrics,
)
from meterline.schema import CODE_SCHEMA, DROPOFF_TIME, GAZETTEER_SCHEMA, PICKUP_TIME
from tests.helpers import assert_rows, table

# Degrees of latitude per kilometre, which is constant along a meridian.
DEGREES_PER_KM = 180 / (math.pi * 6371)


@pytest.mark.usefixtures("either_join")
def test_nearest_zone_is_within_city_bounds_and_two_km(spark):
    zones = [
        ("b", -31.5, 44.5),
        ("B", -31.5, 44.5),
        ("North", -31.5, 44.5 + 3 * DEGREES_PER_KM),
        ("Out of town", -31.751, 44.35),
    ]
    points = [
        ("on two zones", -31.5, 44.5),
        ("between", -31.5, 44.5 + 1.75 * DEGREES_PER_KM),
        ("just within reach", -31.5, 44.5 - 1.999 * DEGREES_PER_KM),
        ("just out of reach", -31.5, 44.5 - 2.001 * DEGREES_PER_KM),
        ("city corner", -31.75, 44.35),
        ("out of town", -31.751, 44.35),
    ]
    matched_df = add_nearest_zone(
        table(spark, "name string, longitude double, latitude double", points),
        table(spark, GAZETTEER_SCHEMA, zones),
    )
    assert_rows(
        matched_df.select("name", "zone", "distance_km"),
        [
            ("on two zones", "B", 0.0),
            ("between", "North", 1.25),
            ("just within reach", "B", 1.999),
            ("just out of reach", None, None),
            ("city corner", None, None),
        ],
    )


def test_route_metrics_include_only_trips_of_one_minute_to_three_hours(spark):
    start = datetime(2023, 8, 1, 23, 59, 30)
    trip_specs = [
        (0, 1, 60, 1.0),
        (0, 1, 10_800, 5.0),
        (0, 1, 59, 1.0),
        (0, 1, 10_801, 1.0),
        (0, 1, 600, 0.0),
        (0, 1, 600, math.nan),
        (0, 0, 1800, 4.0),
        (0, 2, 3600, 7.0),
        (0, 3, 600, 1.0),
        (0, 99, 600, 1.0),
    ]
    trips_df = table(
        spark,
        f"pu_location long, do_location long, {PICKUP_TIME} timestamp_ntz,"
        f" {DROPOFF_TIME} timestamp_ntz, trip_distance double",
        [
            (pu, do, start, start + timedelta(seconds=seconds), km)
            for pu, do, seconds, km in trip_specs
        ],
    )
    codes = [
        ("location", name, code) for code, name in enumerate(["A", "B", "Far", None])
    ]
    points = [
        ("A", -31.5, 44.5),
        ("B", -31.5, 44.5 + 2 * DEGREES_PER_KM),
        ("Far", 10.0, 10.0),
    ]
    assert_rows(
        compute_route_metrics(
            trips_df,
            table(spark, CODE_SCHEMA, codes),
            table(spark, GAZETTEER_SCHEMA, points),
        ),
        [
            ("A", "B", 2, 3.0, 6 * 3600 / 10_860, 2.0, 1.5),
            ("A", "A", 1, 4.0, 8.0, 0.0, None),
            ("A", "Far", 1, 7.0, 7.0, None, None),
        ],
    )


def test_cell_indices_are_floored_and_unlocated_pickups_use_null_cell(spark):
    points = [
        ("A", -31.5, 44.5),
        ("B", -31.48, 44.5),
        ("C", -31.501, 44.499),
        ("Far", 0.0, 0.0),
    ]
    pickups = [
        ("A", 1.0),
        ("A", None),
        ("B", 3.0),
        ("C", None),
        ("Far", 4.0),
        (None, 0.0),
    ]
    cells_df = aggregate_pickups_by_cell(
        table(spark, "pu_location string, tip_amount double", pickups),
        table(spark, GAZETTEER_SCHEMA, points),
        levels=(16, 64),
    )
    assert_rows(
        cells_df,
        [
            (16, -504, 712, 3, 2, 2.0),
            (16, -505, 711, 1, 1, None),
            (16, None, None, 2, 1, 2.0),
            (64, -2016, 2848, 2, 1, 1.0),
            (64, -2015, 2848, 1, 1, 3.0),
            (64, -2017, 2847, 1, 1, None),
            (64, None, None, 2, 1, 2.0),
        ],
    )
