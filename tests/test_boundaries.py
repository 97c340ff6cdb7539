"""Boundary tests for reports and data quality checks, with hand-computed expected results."""

from datetime import date, datetime

from meterline.operators.features import prepare_trips
from meterline.quality.duplicates import (
    find_reversal_groups,
    find_time_shifted_duplicates,
)
from meterline.quality.outliers import find_duration_outliers
from meterline.reports import demand, flows, tipping
from tests.helpers import assert_rows, create_raw_df, timed, trip

at = datetime.fromisoformat


def create_prepared_df(spark, *trips):
    """Build a prepared trips DataFrame, giving each trip a unique distance to avoid duplicates."""
    unique_trips = [
        record | {"trip_distance": float(index)} for index, record in enumerate(trips)
    ]
    return prepare_trips(create_raw_df(spark, unique_trips))


def test_peak_concurrency_spans_midnight_and_excludes_end_time(spark):
    durations = {
        "2023-11-01 23:50": 1200,
        "2023-11-02 00:05": 300,
        "2023-11-02 00:10": 60,
    }
    trips_df = create_prepared_df(
        spark, *[trip(**timed(start, seconds)) for start, seconds in durations.items()]
    )
    assert_rows(
        demand.compute_daily_peak_concurrency(trips_df),
        [
            ("North", date(2023, 11, 1), 1, at("2023-11-01 23:50")),
            ("North", date(2023, 11, 2), 2, at("2023-11-02 00:05")),
        ],
    )


def test_pickup_waits_include_exactly_one_hour_across_midnight(spark):
    dropoffs = ["2023-11-01 23:29:59", "2023-11-01 23:30:00", "2023-11-02 00:30:00"]
    pickup = trip(
        **timed("2023-11-02 00:30:00"), pu_location="South,Quay", do_location=None
    )
    trips_df = create_prepared_df(
        spark, pickup, *[trip(**timed(time, 0)) for time in dropoffs]
    )
    assert_rows(demand.compute_pickup_waits(trips_df), [("South,Quay", 3, 1, 3600.0)])


def test_net_flow_balance_resets_at_midnight(spark):
    starts = ["2023-11-01 22:59:59", "2023-11-01 23:00:00", "2023-11-02 00:00:00"]
    trips_df = create_prepared_df(
        spark, *[trip(**timed(start), do_location=None) for start in starts]
    )
    balances_df = demand.compute_net_flows(trips_df).selectExpr(
        "hour(hour_start)", "balance"
    )
    assert_rows(balances_df, [(22, -1), (23, -2), (0, -1)])


def test_weekly_demand_grid_spans_monday_through_sunday(spark):
    trips_df = create_prepared_df(
        spark, trip(**timed("2023-11-05 23:59:59")), trip(**timed("2023-11-06"))
    )
    grid_df = demand.build_weekly_demand_grid(trips_df)
    assert grid_df.count() == 168
    assert_rows(
        grid_df.filter("trips > 0").drop("borough"),
        [(6, 23, 1, 1, 0.5), (0, 0, 1, 1, 0.5)],
    )


def test_flows_keep_ties_and_null_groups_and_exclude_nonpositive_durations_from_median(
    spark,
):
    dropoffs = [
        ("S,a", 60),
        ("S,b", 180),
        ("S,b", 0),
        (None, 30),
        (None, -5),
        (None, 90),
        ("E,c", 10),
    ]
    trips_df = create_prepared_df(
        spark,
        *[
            trip(**timed("2023-11-01", seconds), do_location=location)
            for location, seconds in dropoffs
        ]
    )
    top_destinations_df = flows.get_top_destinations(trips_df).drop("pu_location")
    assert_rows(top_destinations_df, [("S", 3, 3 / 7), (None, 3, 3 / 7)])
    medians_df = flows.compute_borough_flows(trips_df).select(
        "drop_off_neighborhood", "trips", "median_seconds"
    )
    assert_rows(medians_df, [("S", 3, 120.0), (None, 3, 60.0), ("E", 1, 10.0)])
    top_routes_df = flows.get_top_routes(trips_df, 2).select("position", "do_location")
    assert_rows(top_routes_df, [(1, "S,b"), (2, "E,c")])


def test_tip_trend_uses_seven_day_window_and_seven_day_lag(spark):
    tips = {"2023-11-01": 1.0, "2023-11-07": 3.0, "2023-11-08": 8.0, "2023-11-20": None}
    trips_df = create_prepared_df(
        spark, *[trip(**timed(day), tip_amount=tip) for day, tip in tips.items()]
    )
    trend_df = tipping.compute_tip_trend(trips_df).select(
        "avg_tip", "avg_tip_7d", "avg_tip_week_before"
    )
    assert_rows(
        trend_df,
        [(1.0, 1.0, None), (3.0, 2.0, None), (8.0, 5.5, 1.0), (None, None, None)],
    )


def test_null_group_is_distinct_from_grand_total(spark):
    unknown_trip = trip(vendor=None, payment_type=None, trip_type="?", tip_amount=0.0)
    trips_df = create_prepared_df(
        spark, trip(), trip(trip_type="Dispatch"), trip(tip_amount=None), unknown_trip
    )
    cube_df = tipping.build_tip_cube(trips_df).filter("rolled_up >= 14")
    assert_rows(
        cube_df.select("rolled_up", "payment_type", "trips", "tipped_trips", "avg_tip"),
        [(14, "Card", 3, 2, 2.0), (14, None, 1, 0, 0.0), (15, None, 4, 2, 4 / 3)],
    )
    vendors_df = tipping.compare_vendors(trips_df).select(
        "vendor", "market_share", "dispatch_share"
    )
    assert_rows(vendors_df, [("Acme Cabs, Inc.", 0.75, 1 / 3), (None, 0.25, None)])


def test_time_shifted_duplicates_include_exactly_two_minutes_across_midnight(spark):
    starts = ["2023-11-01 23:59:00", "2023-11-02 00:01:00", "2023-11-02 00:03:01"]
    duplicates_df = find_time_shifted_duplicates(
        create_raw_df(spark, [trip(**timed(start)) for start in starts * 2])
    )
    pairs_df = duplicates_df.select("previous_pickup", "lpep_pickup_datetime")
    assert_rows(pairs_df, [(at(starts[0]), at(starts[1]))])


def test_each_reversal_cancels_at_most_one_charge(spark):
    totals = [(5, 0), (-5, 0), (-5, 0), (-6, 0), (7, 0), (7, 1), (-7, 0)]
    raw_df = create_raw_df(
        spark, [trip(total_amount=total, extra=extra) for total, extra in totals]
    )
    groups_df = find_reversal_groups(raw_df).select(
        "amount", "charges", "reversals", "status"
    )
    assert_rows(
        groups_df,
        [(5, 1, 1, "cancelled"), (6, 0, 1, "orphan"), (7, 2, 1, "unbalanced")],
    )


def test_duration_at_iqr_bound_is_not_an_outlier(spark):
    # Q1 and Q3 are 600 and 700 seconds, so the outlier bounds (3 * IQR) are 300 and 1000.
    durations = [300, 500, 600, 620, 650, 680, 700, 1000, 1001]
    trips_df = create_prepared_df(
        spark, *[trip(**timed("2023-11-01", duration)) for duration in durations]
    )
    assert_rows(
        find_duration_outliers(trips_df).select("date_range", "q1", "q3"),
        [(1001, 600, 700)],
    )
