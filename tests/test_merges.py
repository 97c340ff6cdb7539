"""Tests that merging the feed into stored tables is idempotent and independent of batching."""

import pytest

from meterline.codes.reuse import (
    decode_with_code_table,
    recode,
    get_or_create_vendor_list,
)
from meterline.codes.tables import extend_saved_codes
from meterline.ingest import merge
from meterline.ingest.summary import refresh_summary, open_summary_table
from meterline.jobs import get_job_sql
from meterline.schema import TRIP_COLUMNS
from meterline.sources.outputs import VersionedOutput
from meterline.sources.tables import read_table
from tests.helpers import (
    assert_rows,
    create_feed_df,
    get_file_mtimes,
    create_raw_df,
    collect_sorted_rows,
    run_sql,
    timed,
    trip,
)


@pytest.fixture
def raw(spark, awkward_dir):
    return read_table(spark, awkward_dir, "raw_trips")


@pytest.fixture
def batches(spark, awkward_dir):
    return merge.split_by_arrival(read_table(spark, awkward_dir, "trip_arrivals"), 3)


def test_append_deduplicates_without_modifying_existing_files(
    spark, awkward_dir, raw, batches, tmp_path
):
    store = merge.open_record_store(spark, tmp_path, raw)
    mtimes_before = get_file_mtimes(tmp_path)
    for batch_df in (*batches, batches[1]):
        merge.append_new_records(store, batch_df)
    expected = run_sql(awkward_dir, get_job_sql(merge.append_new_trips))[1]
    assert_rows(store.read().filter("arrival_id is not null"), expected)
    assert store.read().count() == store.read().select(*TRIP_COLUMNS).distinct().count()
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_upsert_is_idempotent_and_order_independent(
    spark, awkward_dir, raw, batches, tmp_path
):
    store = merge.open_corrected_store(spark, tmp_path, raw)
    for index in (1, 2, 0, 2):
        merge.upsert_corrections(store, batches[index])
    expected = run_sql(awkward_dir, get_job_sql(merge.upsert_trip_corrections))[1]
    assert_rows(store.read().select(*TRIP_COLUMNS, "arrival_id", "action"), expected)
    assert store.version == 4


def test_summary_refreshes_only_dates_with_new_trips(spark, tmp_path):
    first, second = (trip(**timed(f"2023-11-0{day} 08:00:00")) for day in (1, 2))
    store = merge.open_record_store(
        spark, tmp_path / "records", create_raw_df(spark, [first, second])
    )
    summary = open_summary_table(spark, tmp_path / "summary")
    assert refresh_summary(summary, store) == ["2023-11-01", "2023-11-02"]

    feed_df = create_feed_df(
        spark, [("2023-12-01", first), ("2023-12-01", second | {"tip_amount": -4.0})]
    )
    for expected_dates in (["2023-11-02"], []):
        merge.append_new_records(store, feed_df)
        assert refresh_summary(summary, store) == expected_dates
    metrics_df = summary.read().select("trips", "added_trips", "avg_tip")
    assert collect_sorted_rows(metrics_df) == [(1, 0, 2.0), (2, 1, 3.0)]


def test_extend_saved_codes_is_idempotent(spark, awkward_dir, raw, tmp_path):
    initial_df = read_table(spark, awkward_dir, "saved_codes")
    output = VersionedOutput(spark, tmp_path)
    first_df, second_df = (
        extend_saved_codes(output, raw, initial_df).read() for _ in range(2)
    )
    assert collect_sorted_rows(second_df.drop("is_new")) == collect_sorted_rows(
        first_df.drop("is_new")
    )
    assert first_df.filter("is_new").count() > 0 == second_df.filter("is_new").count()


def test_recode_preserves_decoded_values(spark, awkward_dir, raw):
    archive_df = read_table(spark, awkward_dir, "coded_trips")
    codes_df = read_table(spark, awkward_dir, "saved_codes")
    before_df = decode_with_code_table(archive_df, codes_df)
    after_df = decode_with_code_table(*recode(archive_df, codes_df, raw))
    assert collect_sorted_rows(after_df.drop("orphan_codes")) == collect_sorted_rows(
        before_df.drop("orphan_codes")
    )


def test_later_batches_reuse_saved_vendor_list(spark, tmp_path):
    output = VersionedOutput(spark, tmp_path)
    for vendor in ("First", "Second"):
        assert get_or_create_vendor_list(
            output, create_raw_df(spark, [trip(vendor=vendor)])
        ) == ["First"]
