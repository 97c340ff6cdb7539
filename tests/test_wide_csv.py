"""Tests for CSVs with extra columns: type inference, cleaning and timestamp format inference."""

import csv
from datetime import datetime

import pyarrow.parquet as pq

from meterline.functions.times import parse_time_with_format
from meterline.ingest.wide_csv import clean_wide_csv, infer_time_formats
from meterline.plans.clean import INFER, normalize_and_validate, collect_codes_and_stats
from tests.helpers import create_raw_df, collect_sorted_rows, table, trip


def test_extra_double_columns_are_cleaned_and_other_types_unchanged(spark, awkward_dir):
    cleaned_df = clean_wide_csv(spark, awkward_dir)
    extra_columns = ["further_bigints", "further_doubles", "further_strings"]
    assert cleaned_df.columns[-5:] == [
        "vendor_flags",
        "ordered_through_phone_or_app",
        *extra_columns,
    ]
    assert collect_sorted_rows(
        cleaned_df.select("fare_amount", "weekend", *extra_columns)
    ) == [
        (7.0, False, [-3], [None, 1.5, 2.0], ["13/01/2024 08:00 PM"]),
        (7.0, False, [2**62 + 1], [None, 1000.0, None], ["02/01/2024 12:30 AM"]),
        (7.0, False, [2**62 + 2], [None, 0.5, 4.0], ["2024-01-02 10:00"]),
    ]


def test_column_is_parsed_with_format_matching_most_values(spark, awkward_dir):
    evening = datetime(2024, 1, 13, 20)
    night = datetime(2024, 1, 2, 0, 30)
    times_by_line = {4: evening, 5: evening, 6: night, 7: None}
    expected = [
        (line_no, "sent.at", "dd/MM/yyyy", time)
        for line_no, time in times_by_line.items()
    ]
    assert collect_sorted_rows(infer_time_formats(spark, awkward_dir)) == expected


def test_detects_all_timestamp_columns_in_sample(spark, sample_dir):
    lines = pq.read_table(f"{sample_dir}/wide_csv_lines.parquet").sort_by("line_no")
    header = next(csv.reader([lines["line_text"][0].as_py()]))
    counts_by_column = (
        infer_time_formats(spark, sample_dir).groupBy("column_name").count().collect()
    )
    assert (
        len(counts_by_column) == 5
        and len({count for _, count in counts_by_column}) == 1
    )
    assert (
        sum(map(len, clean_wide_csv(spark, sample_dir).first()[-3:]))
        == len(header) - 16
    )


def test_parses_only_valid_timestamps_in_exact_format(spark):
    valid = {
        "02/29/2024T23:59:59.000001": datetime(2024, 2, 29, 23, 59, 59, 1),
        "03/10/2024 02:30": datetime(2024, 3, 10, 2, 30),
        "01/02/2024 12:00:01.5 PM": datetime(2024, 1, 2, 12, 0, 1, 500_000),
    }
    bad_times = [
        "24:00",
        "00:10 AM",
        "13:00 PM",
        "01:00 pm",
        "1:00",
        "10:00:60",
        "10:00Z",
        "10:00 ",
    ]
    invalid = [
        f"01/02/2024 {time}" for time in [*bad_times, "10:00.5", "10:00:00.1234567"]
    ]
    texts = [
        *valid,
        *invalid,
        "02/29/2023 10:00",
        "01/01/0000 10:00",
        "13/01/2024 10:00",
        None,
    ]
    df = table(spark, "text string", zip(texts))
    parsed = dict(
        df.select("text", parse_time_with_format("text", "MM/dd/yyyy")).collect()
    )
    assert parsed == {text: valid.get(text) for text in texts}


def test_cleaning_can_infer_timestamp_format(spark):
    texts = ["31/01/2024T08:00", "01/02/2024 09:00:05.25 PM", "2024-01-03 10:00:00"]
    raw_df = create_raw_df(spark, [trip(lpep_pickup_datetime=text) for text in texts])
    normalized_df = normalize_and_validate(raw_df, INFER)
    normalized_times = [row["lpep_pickup_datetime"] for row in normalized_df.collect()]
    assert normalized_times[:2] == ["2024-01-31 08:00:00", "2024-02-01 21:00:05"]
    *_, invalid_counts = collect_codes_and_stats(normalized_df)
    assert invalid_counts["invalid_pickup_times"] == 1
