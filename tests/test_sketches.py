"""Tests that sketch estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from meterline.sketches import estimates
from meterline.sketches.membership import (
    approx_seen_before,
    bloom_filter_output,
    save_bloom_filter,
    probe_bloom_filter,
)
from tests.helpers import create_raw_df, collect_sorted_rows, sql_rows, timed, trip


@pytest.fixture(params=["training_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_dictionary_sizes(spark, data_dir):
    exact_sizes = sql_rows(
        data_dir,
        "SELECT column_name, count(original_value) FROM fitted_codes GROUP BY ALL"
        " UNION ALL SELECT 'vendor', count(DISTINCT vendor) FROM records"
        " UNION ALL SELECT 'rows', count(*) FROM distinct_records",
    )
    approx_sizes = dict(estimates.approx_dictionary_sizes(spark, data_dir).collect())
    assert approx_sizes == pytest.approx(dict(exact_sizes), rel=0.05)


def test_tip_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    tips = dict(
        sql_rows(
            data_dir,
            "SELECT drop_off_neighborhood, list(tip_amount ORDER BY tip_amount) FROM trips"
            " WHERE tip_amount > 0 GROUP BY ALL",
        )
    )
    quantile_rows = collect_sorted_rows(estimates.approx_tip_quantiles(spark, data_dir))
    assert len(quantile_rows) == 5 * len(tips)
    for borough, quantile, count, tip in quantile_rows:
        min_rank = bisect_left(tips[borough], tip) + 1
        max_rank = bisect_right(tips[borough], tip)
        tolerance = 0.002 * count + 1
        assert count == len(tips[borough]) and min_rank <= max_rank
        assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_rolling_routes(spark, data_dir):
    exact_rows = sql_rows(
        data_dir,
        """
        WITH seen AS (
            SELECT pickup::DATE AS day, (pu_location, do_location) AS route FROM featured
            WHERE source = 'every stored' AND pu_location IS NOT NULL AND do_location IS NOT NULL)
        SELECT today, count(*) FILTER (day = today), count(DISTINCT route) FILTER (day = today),
            count(DISTINCT route)
        FROM (SELECT DISTINCT day AS today FROM seen) JOIN seen ON day BETWEEN today - 6 AND today
        GROUP BY today ORDER BY today
        """,
    )
    approx_rows = collect_sorted_rows(estimates.approx_rolling_routes(spark, data_dir))
    for actual, expected in zip(approx_rows, exact_rows, strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)


def test_daily_sketches_support_arbitrary_date_ranges(spark):
    trips = [
        trip(**timed(f"2023-11-0{day} 08:00"), do_location=f"{day // 2}")
        for day in range(1, 8)
    ]
    sketches = estimates.build_daily_route_sketches(create_raw_df(spark, trips))
    assert (
        estimates.estimate_routes_between(
            sketches, date(2023, 11, 2), date(2023, 11, 6)
        )
        == 3
    )
    assert (
        estimates.estimate_routes_between(sketches, date(2020, 1, 1), date(2020, 1, 2))
        == 0
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    query = """
        SELECT arrival_id, record IN (SELECT struct_pack(*COLUMNS(*)) FROM records)
        FROM (
            SELECT arrival_id, struct_pack(*COLUMNS(* EXCLUDE (arrival_id, arrived_at))) AS record
            FROM arrivals)
    """
    stored_ids = {
        arrival_id for arrival_id, is_stored in sql_rows(data_dir, query) if is_stored
    }
    probe_results = dict(approx_seen_before(spark, data_dir).collect())
    flagged_ids = {
        arrival_id for arrival_id, maybe_stored in probe_results.items() if maybe_stored
    }
    assert (
        stored_ids and stored_ids <= flagged_ids and None not in probe_results.values()
    )
    assert len(flagged_ids - stored_ids) <= 0.01 * (
        len(probe_results) - len(stored_ids)
    )


def test_bloom_filter_uses_under_three_bytes_per_record(spark, tmp_path):
    num_stored = 50_000
    ids = F.explode(F.sequence(F.lit(0), F.lit(2 * num_stored - 1)))
    records_df = create_raw_df(spark, [trip()]).withColumn("arrival_id", ids)
    records_df = records_df.withColumn(
        "fare_amount", F.col("arrival_id").cast("double")
    )
    is_stored = F.col("arrival_id") < num_stored
    bloom_filter = save_bloom_filter(
        records_df.filter(is_stored), bloom_filter_output(spark, tmp_path)
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 3 * num_stored
    )
    flagged_df = probe_bloom_filter(records_df, bloom_filter).filter("maybe_stored")
    true_positives, false_positives = flagged_df.agg(
        F.count_if(is_stored), F.count_if(~is_stored)
    ).first()
    assert true_positives == num_stored and false_positives < 0.003 * num_stored
