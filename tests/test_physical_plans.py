"""Tests for physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from meterline.jobs import all_jobs
from meterline.operators.geocoding import geocode, get_geocodable_addresses
from meterline.operators.graphs import Graph
from meterline.plans import run as run_plan
from meterline.plans.clean import clean, cleaned_output
from meterline.plans.report import read_report_metrics, save_report
from meterline.sources.geocoders import OfflineGeocoder, RecordedGeocoder
from meterline.sources.tables import read_table
from meterline.sources.warehouse import CatalogWarehouse
from tests.helpers import get_query_plan, create_raw_df, collect_sorted_rows, trip

JOBS = all_jobs()
ANALYSIS_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__.split(".")[1] in ("reports", "quality", "sketches")
]


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<([^>]*)", plan)
    return {
        field.partition(":")[0] for schema in schemas for field in schema.split(",")
    }


@pytest.mark.parametrize("name", ANALYSIS_JOBS)
def test_analysis_jobs_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, sample_dir, name
):
    plan = get_query_plan(JOBS[name](spark, sample_dir))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["decode_trips", "attach_coordinates", "geocode_parse_reply"]
)
def test_small_lookups_and_parsing_do_not_shuffle(spark, sample_dir, name):
    assert "hashpartitioning" not in get_query_plan(JOBS[name](spark, sample_dir))


def test_metric_query_prunes_unused_columns(spark, sample_dir):
    plan = get_query_plan(JOBS["avg_tip_by_day"](spark, sample_dir))
    assert get_scanned_columns(plan) == {"lpep_dropoff_datetime", "tip_amount"}


def test_fitting_reads_only_categorical_columns_in_one_scan(spark, sample_dir):
    plan = get_query_plan(JOBS["distinct_categories"](spark, sample_dir))
    assert get_scanned_columns(plan) == {
        "rate_type",
        "pu_location",
        "do_location",
        "payment_type",
    }
    assert plan.count("FileScan") == 1


def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir):
    addresses_df = get_geocodable_addresses(read_table(spark, sample_dir, "raw_trips"))
    geocoder = RecordedGeocoder(read_table(spark, sample_dir, "geocoder_replies"))
    for result_df in (
        JOBS["top_routes"](spark, sample_dir),
        geocode(addresses_df, geocoder),
    ):
        assert re.search(r"WindowGroupLimit .*Partial", get_query_plan(result_df))


@pytest.mark.usefixtures("either_join")
def test_graph_message_passing_does_not_shuffle_edges(spark):
    edges_df = spark.range(1000).selectExpr("id % 50 AS source", "id % 37 AS target")
    graph = Graph(edges_df, spark.range(50).toDF("node"))
    with graph.messenger() as send:
        plan = get_query_plan(send(graph.nodes).groupBy("node").count())
    # Only map-side partial sums may be shuffled, and only for large graphs.
    plan_above_edge_scan = plan.partition("InMemoryTableScan")[0]
    assert plan_above_edge_scan.count("Exchange") == (0 if graph.is_small else 1)


def test_geocoder_response_is_parsed_once_and_only_on_success(spark, sample_dir):
    plan = get_query_plan(JOBS["best_geocode_hit"](spark, sample_dir))
    assert plan.count("parseJson") == 1
    assert "EqualTo(http_status,200)" in plan


def test_clean_scans_raw_records_twice(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_row():
        rows_read.add(1)
        return True

    raw_df = create_raw_df(spark, [trip(fare_amount=float(fare)) for fare in range(10)])
    clean(
        raw_df.where(count_row.asNondeterministic()()), cleaned_output(spark, tmp_path)
    )
    assert rows_read.value == 2 * 10


def test_partitioned_load_uses_concurrent_file_writers(spark, monkeypatch):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_save = DataFrameWriter.saveAsTable
    writer_limits = []

    def spy_save_as_table(writer, *args, **kwargs):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", spy_save_as_table)
    warehouse = CatalogWarehouse.scratch(spark)
    warehouse.load(
        "rows", spark.range(200, numPartitions=1), (F.col("id") % 70).cast("string")
    )
    assert 12 <= writer_limits[0] < 70 and spark.conf.get(conf_key) == "0"
    assert collect_sorted_rows(warehouse.read("rows")) == [(i,) for i in range(200)]


def test_report_reads_warehouse_table_only_after_its_own_load(
    spark, tmp_path, monkeypatch
):
    formats_read = []

    def spy_save_report(output, trips, codes):
        formats_read.append({file.rpartition(".")[2] for file in trips.inputFiles()})
        save_report(output, trips, codes)

    monkeypatch.setattr(run_plan, "save_report", spy_save_report)
    raw_df = create_raw_df(
        spark, [trip(), trip(tip_amount=None), trip(do_location="East,Dock")]
    )
    warehouse = CatalogWarehouse.scratch(spark)
    pipeline = run_plan.TripPipeline(
        spark, str(tmp_path), warehouse, OfflineGeocoder(), records=lambda: raw_df
    )
    pipeline.start()
    initial_metrics = collect_sorted_rows(read_report_metrics(pipeline.report))
    pipeline.start(["load", "report"], redo=True)
    assert formats_read == [{"parquet"}, {"csv"}]
    assert collect_sorted_rows(read_report_metrics(pipeline.report)) == initial_metrics
