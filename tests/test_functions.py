"""Edge case tests for column expressions."""

import csv
import itertools
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meterline.functions import csv_text, geometry, places, times
from meterline.functions.columns import fingerprint
from meterline.geo.lookups import classify_responses
from tests.awkward_tables import INVALID_TIMESTAMPS
from tests.helpers import assert_rows, table


def evaluate(spark, data_type, values, expression):
    df = table(spark, f"index int, value {data_type}", list(enumerate(values)))
    return [row[1] for row in sorted(df.select("index", expression).collect())]


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    inputs = [
        "2024-02-29 23:59:59",
        "0001-01-01 00:00:00",
        "2023-02-29 00:00:00",
        *INVALID_TIMESTAMPS,
    ]
    parsed = evaluate(spark, "string", inputs, times.parse_time("value"))
    assert parsed[:2] == [datetime(2024, 2, 29, 23, 59, 59), datetime(1, 1, 1)]
    assert set(parsed[2:]) == {None}


def test_time_functions_ignore_dst_transitions(spark):
    dst_gap = datetime(2023, 3, 12, 2, 30)
    dst_overlap = datetime(2023, 11, 5, 1, 30)
    timestamps = [
        dst_gap,
        dst_overlap,
        datetime(1, 1, 1, 0, 30),
        datetime(9999, 12, 31, 23, 30),
    ]

    def evaluate_on_timestamps(expression):
        return evaluate(spark, "timestamp_ntz", timestamps, expression)

    assert evaluate_on_timestamps(times.hour_start("value")) == [
        ts.replace(minute=0) for ts in timestamps
    ]
    assert (
        evaluate_on_timestamps(
            times.from_epoch_seconds(times.to_epoch_seconds("value"))
        )
        == timestamps
    )
    midnight = F.col("value").cast("date").cast("timestamp_ntz")
    assert evaluate_on_timestamps(times.seconds_between(midnight, "value")) == [
        9000,
        5400,
        1800,
        84600,
    ]


def test_week_of_month_increments_every_seven_days(spark):
    days = [datetime(2023, 10, day) for day in (1, 7, 8, 28, 29, 31)] + [None]
    weeks = evaluate(spark, "timestamp_ntz", days, times.week_of_month("value"))
    assert weeks == [1, 1, 2, 4, 5, 5, None]


def test_is_weekend_matches_saturday_and_sunday(spark):
    days = [datetime(2023, 11, day) for day in (3, 4, 5, 6)] + [None]
    flags = evaluate(spark, "timestamp_ntz", days, times.is_weekend("value"))
    assert flags == [False, True, True, False, False]


def test_known_address_detection_and_query_formatting(spark):
    addresses = ["A b,C/d é&", "Unknown", "Unknown,X", "Unknowns,X", "", None]
    flags = evaluate(spark, "string", addresses, places.is_known_address("value"))
    assert flags == [True, False, False, True, True, False]
    assert (
        evaluate(spark, "string", addresses, places.to_query_text("value"))[0]
        == "A%20b,C,d%20é&"
    )


def test_split_fields_matches_csv_module_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for n in range(1, 8)
        for chars in itertools.product('a",', repeat=n)
    ]

    def parse_with_csv_module(line):
        try:
            fields = next(csv.reader([line], strict=True))
        except csv.Error:
            return None
        # The csv module accepts quotes inside unquoted fields, but RFC 4180 forbids them.
        unquoted_text = re.sub(r'(^|,)"([^"]|"")*"', ",", line)
        return None if '"' in unquoted_text else fields

    parsed = evaluate(spark, "string", lines, csv_text.split_fields("value"))
    assert parsed == [parse_with_csv_module(line) for line in lines]


def test_split_fields_does_not_truncate_large_fields_or_lines(spark):
    lines = ['"' + 'x""' * 200_000 + '",end', "a," * 100_000]
    parsed = evaluate(spark, "string", lines, csv_text.split_fields("value"))
    assert parsed == [['x"' * 200_000, "end"], ["a"] * 100_000 + [""]]


def test_responses_are_parsed_strictly(spark):
    # Synthetic responses, most of them intentionally malformed.
    result_json = '{"longitude": -31, "latitude": 4.45e1}'
    outcome_by_body = {
        f'{{"x": [1], "data": [{result_json}, 7]}}\n': "found",
        f'{{"data": [[], {result_json}]}}': "no_result",
        f'{{"data": {result_json}}}': "no_result",
        '{"data": [{"longitude": "1", "latitude": 2}]}': "no_result",
        '{"data": [{"longitude": true, "latitude": 2}]}': "no_result",
        '{"data": [{"longitude": NaN, "latitude": 2}]}': "invalid",
        f'{{"data": [{result_json},]}}': "invalid",
        f'{{"data": [{result_json}]}}] and more': "invalid",
        f"{{'data': [{result_json}]}}": "invalid",
        f'[{{"data": [{result_json}]}}]': "invalid",
    }
    rows = [(reply_id, 200, body) for reply_id, body in enumerate(outcome_by_body)]
    outcomes_df = classify_responses(
        table(spark, "reply_id long, http_status int, body string", rows)
    )
    coordinates = {"found": (-31.0, 44.5)}
    assert_rows(
        outcomes_df,
        [
            (n, o, *coordinates.get(o, (None, None)))
            for n, o in enumerate(outcome_by_body.values())
        ],
    )


def test_great_circle_distances(spark):
    distance = geometry.great_circle_km(F.lit(0.0), F.lit(0.0), "value", F.lit(0.0))
    same_point, one_degree, antipodal, missing = evaluate(
        spark, "double", [0.0, 1.0, 180.0, None], distance
    )
    assert (same_point, missing) == (0.0, None)
    assert (one_degree, antipodal) == pytest.approx((111.1949, 20015.087))


def test_fingerprint_distinguishes_null_positions(spark):
    df = table(spark, "a string, b string", [("x", None), (None, "x")])
    assert df.select(fingerprint(["a", "b"])).distinct().count() == 2


def test_response_parsing_allows_duplicate_keys_but_rejects_trailing_text(spark):
    body = '{"data": [{"label": 1, "label": 2, "longitude": 3, "latitude": 4}, {"a": 1, "a": 1}]}'
    rows = [(0, 200, body), (1, 200, body + ',"meterline: end of reply"] junk')]
    responses_df = table(
        spark.newSession(), "reply_id int, http_status int, body string", rows
    )
    assert_rows(
        classify_responses(responses_df),
        [(0, "found", 3.0, 4.0), (1, "invalid", None, None)],
    )
