"""Tests for profiling raw records and input files, using hand-calculated expected results."""

import math

from meterline.ingest.inspection import infer_column_types, validate_headers
from meterline.quality.profiles import (
    profile_columns,
    compare_categories,
    count_cleaning_changes,
)
from meterline.schema import TRIP_COLUMNS
from tests.helpers import assert_rows, create_raw_df, table, trip


def lines(spark, **files):
    """Build a DataFrame of file lines with non-consecutive line numbers starting at 5."""
    rows = [
        (name, 5 + 2 * i, text)
        for name, texts in files.items()
        for i, text in enumerate(texts)
    ]
    return table(spark, "file_name string, line_no long, line_text string", rows)


def test_profile_skips_missing_values_and_breaks_ties_by_smallest_value(spark):
    tips = [0.0, -0.0, 3.0, 3.0, -1.0, math.nan, None]
    notes = ["b", "b", "B", "B", "", "\U0001f695\U0001f695", None]
    rows = [(tip, None, note) for tip, note in zip(tips, notes, strict=True)]
    assert_rows(
        profile_columns(table(spark, "tip double, toll double, note string", rows)),
        [
            ("tip", 2, 3, 1, -1.0, 3.0, 1.0, 0.0, None, None),
            ("toll", 7, 0, 0, None, None, None, None, None, None),
            ("note", 1, 4, None, None, None, None, None, 2, "B"),
        ],
    )


def test_profile_of_empty_table_has_one_row_per_column(spark):
    assert_rows(
        profile_columns(table(spark, "tip double, note string", [])),
        [("tip", 0, 0, 0, *[None] * 6), ("note", 0, 0, *[None] * 7)],
    )


def test_drift_distinguishes_null_from_empty_string_and_has_null_share_for_empty_table(
    spark,
):
    def compute_vendor_drift(*vendor_lists):
        dfs = [
            create_raw_df(spark, [trip(vendor=name) for name in names])
            for names in vendor_lists
        ]
        return (
            compare_categories(*dfs)
            .filter("column_name = 'vendor'")
            .drop("column_name")
        )

    assert_rows(
        compute_vendor_drift(["A", "A", "", None], ["a", None]),
        [
            ("A", 2, 0, 0.5, 0),
            ("", 1, 0, 0.25, 0),
            (None, 1, 1, 0.25, 0.5),
            ("a", 0, 1, 0, 0.5),
        ],
    )
    assert_rows(compute_vendor_drift(["A"], []), [("A", 1, 0, 1.0, None)])


def test_cleaning_changes_are_counted_after_deduplication(spark):
    overrides = [
        {},
        {},
        {"fare_amount": -10.0},
        {"congestion_surcharge": -2.5},
        {"passenger_count": None},
        {"passenger_count": math.nan},
        {"extra": None},
    ]
    raw_df = create_raw_df(
        spark,
        [trip(vendor=None), *[trip(vendor="A", **fields) for fields in overrides]],
    )
    assert_rows(
        count_cleaning_changes(raw_df),
        [(None, 1, 1, 0, 0, 0, 0), ("A", 7, 5, 2, 1, 1, 3)],
    )


def test_header_names_are_normalized_but_not_trimmed(spark):
    header = '\ufeffVendor,"Tip Amount",tip_amount,Extra '
    findings_df = validate_headers(lines(spark, a=[header, "x,1,2,3"])).drop(
        "file_name"
    )
    missing_columns = set(TRIP_COLUMNS) - {"vendor", "tip_amount"}
    assert_rows(
        findings_df,
        [
            (1, "vendor", "Vendor", "known"),
            (2, "tip_amount", "Tip Amount", "collision"),
            (3, "tip_amount", "tip_amount", "collision"),
            (4, "extra_", "Extra ", "other"),
            *[(None, name, None, "missing") for name in missing_columns],
        ],
    )


def test_empty_or_malformed_header_has_no_fields(spark):
    # The malformed headers are synthetic test data.
    malformed_df = lines(spark, empty=["", "vendor"], broken=['"vendor,extra', "A,1"])
    status_counts_df = (
        validate_headers(malformed_df).groupBy("file_name", "status").count()
    )
    assert_rows(status_counts_df, [("empty", "missing", 16), ("broken", "missing", 16)])
    assert_rows(infer_column_types(malformed_df), [])


def test_type_inference_widens_on_single_value_and_ignores_invalid_lines(spark):
    header = "Largest,Too Large,Gap,Exponent,Word"
    valid_lines = [f"{2**63 - 1},{2**63},1,1,1", '+007,1,"NA",1e3,one']
    # The invalid lines are synthetic test data.
    invalid_lines = [header, "", "x,x", "x,x,x,x,x,x", '"x,x,x,x,x']
    assert_rows(
        infer_column_types(
            lines(spark, a=[header, *valid_lines, *invalid_lines], b=["Alone"])
        ),
        [
            ("a", 1, "largest", 0, "bigint"),
            ("a", 2, "too_large", 0, "double"),
            ("a", 3, "gap", 1, "double"),
            ("a", 4, "exponent", 0, "double"),
            ("a", 5, "word", 0, "string"),
            ("b", 1, "alone", 0, "double"),
        ],
    )
