"""Tests for outputs, tables and warehouses: round trips, idempotency and partial failures."""

import csv
import uuid
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from meterline.ingest.transfer import export_csv, load_parquet, read_typed_csv
from meterline.operators.cleaning import nan_to_null
from meterline.plans.load import load_archive
from meterline.quality.reconciliation import reconcile, repair_partitions
from meterline.schema import TRIP_SCHEMA
from meterline.sources.csv_files import read_csv_text, write_csv
from meterline.sources.outputs import SCHEMA_FILE, VersionedOutput
from meterline.sources.paths import SharedPath
from meterline.sources.scratch import (
    CHECKPOINT_SETTING,
    ScratchScope,
    materialize,
    get_scratch_root,
    new_scratch_path,
)
from meterline.sources.stored_table import AtomicPartitionedTable, date_partition
from meterline.sources.tables import read_table, table_path
from meterline.sources.warehouse import CatalogWarehouse, JdbcWarehouse
from tests.helpers import get_file_mtimes, collect_sorted_rows, table

DAY_1 = date(2023, 11, 1)
DAY_2 = date(2023, 11, 2)


def create_failing_df(spark):
    """Return a DataFrame whose last task fails, possibly after other tasks have written output."""
    df = spark.range(100, numPartitions=4)
    return df.filter(F.assert_true(F.col("id") < 99, "task lost").isNull())


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_output_round_trip_is_lossless(spark, tmp_path, file_format):
    texts = [
        "",
        None,
        " a ",
        'q"q',
        "b\\",
        "x\r\ny\rz\n",
        "NA",
        "#",
        "\ufeffé",
        "long" * 9000,
    ]
    timestamp = datetime(2023, 3, 12, 2, 30, 0, 123456)
    rows = [
        (text, 5e-324 + i / 3, timestamp, [text or "", "a,b"])
        for i, text in enumerate(texts)
    ]
    schema = '`a, "b".c` string, x double, at timestamp_ntz, parts array<string>'
    df = table(spark, schema, [*rows, (None, None, None, None), ("", None, None, [])])
    saved_df = VersionedOutput(spark, tmp_path, file_format=file_format).save(df).read()
    assert saved_df.dtypes == df.dtypes
    assert collect_sorted_rows(saved_df) == collect_sorted_rows(df)


def test_failed_save_preserves_previous_version_of_all_tables(spark, tmp_path):
    output = VersionedOutput(spark, tmp_path, ("first", "second")).save(
        spark.range(1), spark.range(2)
    )
    with pytest.raises(Exception, match="task lost"):
        output.save(spark.range(5), create_failing_df(spark))
    assert (output.read("first").count(), output.read("second").count()) == (1, 2)
    assert output.unused_folders() == [str(tmp_path / "v000002")]


def test_save_once_recomputes_only_incomplete_output(spark, tmp_path):
    output = VersionedOutput(spark, tmp_path)
    assert output.save_once(lambda: [spark.range(3)])
    assert not output.save_once(lambda: pytest.fail("computed again"))
    Path(str(output.folder()), SCHEMA_FILE).unlink()
    assert output.save_once(lambda: [spark.range(4)])
    assert output.read().count() == 4


def test_export_overwrites_previous_export_and_writes_standard_csv(spark, tmp_path):
    export_csv(spark.range(50), tmp_path / "export")
    rows = [("", float("nan")), ('a,"b"', 1.5)]
    export_csv(table(spark, "text string, x double", rows), tmp_path / "export")
    with pytest.raises(FileExistsError):
        export_csv(spark.range(1), tmp_path)
    exported_rows = []
    for path in (tmp_path / "export").rglob("*.csv"):
        with path.open(newline="") as file:
            header, *records = csv.reader(file)
        assert header == ["text", "x"]
        exported_rows += records
    assert sorted(exported_rows) == [["", ""], ['a,"b"', "1.5"]]


def test_csv_types_are_declared_or_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        'Extra,Id,Gappy,Note\n1,-1,NA,7\n2,2,-3,"x,""y"""\n'
    )
    df = read_typed_csv(spark, str(tmp_path), TRIP_SCHEMA)
    assert [dtype for _, dtype in df.dtypes] == ["double", "bigint", "double", "string"]
    assert collect_sorted_rows(df) == [(1.0, -1, None, "7"), (2.0, 2, -3.0, 'x,"y"')]


@pytest.mark.parametrize("line", ['B,N,1,"S,2"', "B,N", 'B,"two\nlines",1'])
def test_csv_record_not_matching_header_raises(spark, tmp_path, line):
    (tmp_path / "in.csv").write_text(f"vendor,rate type,extra\n{line}\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_typed_csv(spark, str(tmp_path), TRIP_SCHEMA).select("vendor").collect()


def test_csv_files_do_not_exceed_scan_partition_size(spark, tmp_path):
    df = spark.range(800_000, numPartitions=1).selectExpr(
        "id", "repeat('x', 170) AS note"
    )
    write_csv(df, str(tmp_path / "rows"))
    assert (
        max(path.stat().st_size for path in tmp_path.rglob("*.csv"))
        <= 128 * 1024 * 1024
    )
    assert (
        read_csv_text(spark, str(tmp_path / "rows"), line_breaks=True).count()
        == 800_000
    )


def test_repeated_appends_trigger_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("meterline.sources.stored_table.FOLDERS_PER_MERGE", 3)
    stored_table = AtomicPartitionedTable(spark, tmp_path)
    for batch_id in range(10):
        stored_table.write(spark.range(batch_id, batch_id + 1), batch=batch_id)
    assert collect_sorted_rows(stored_table.read()) == [(i,) for i in range(10)]
    assert (len(stored_table.read().inputFiles()), stored_table.last_batch) == (2, 9)


def test_scratch_scope_deletes_its_data_unless_kept(spark):
    outer_df = materialize(spark.range(2))
    with ScratchScope(spark) as scope:
        temp_df = materialize(spark.range(3))
        retained_df = scope.keep(temp_df)
    assert (outer_df.count(), retained_df.count()) == (2, 3)
    assert not SharedPath(spark, temp_df.inputFiles()[0]).exists()


def test_repair_rewrites_only_stale_partitions_and_is_idempotent(spark, tmp_path):
    def create_tips_df(*rows):
        return table(
            spark, "day date, tip double", [(date(2023, 8, d), tip) for d, tip in rows]
        )

    warehouse = CatalogWarehouse.scratch(spark)
    expected_df = create_tips_df((1, -0.0), (2, 1), (2, 3), (4, None))
    warehouse.load(
        "trips", create_tips_df((1, 0.0), (2, 2), (2, 2), (3, 1)), date_partition("day")
    )
    unchanged_file = (
        warehouse.read_partitions("trips", ["2023-08-01"])
        .select(F.input_file_name())
        .first()
    )
    assert repair_partitions(expected_df, warehouse, date_partition("day")) == [
        f"2023-08-0{day}" for day in (2, 3, 4)
    ]
    assert collect_sorted_rows(warehouse.read("trips")) == collect_sorted_rows(
        expected_df
    )
    assert (
        unchanged_file in warehouse.read("trips").select(F.input_file_name()).collect()
    )
    assert repair_partitions(expected_df, warehouse, date_partition("day")) == []


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    schema = "day date, key string, value int"
    stored_table = AtomicPartitionedTable(spark, tmp_path, date_partition("day"))
    stored_table.write(
        table(spark, schema, [(DAY_1, "a", 1), (DAY_2, None, 2), (DAY_2, "b", 3)])
    )
    stored_table.upsert(
        table(spark, schema, [(DAY_2, None, 9), (None, "c", 4)]), ["day", "key"]
    )
    expected = [(None, "c", 4), (DAY_1, "a", 1), (DAY_2, None, 9), (DAY_2, "b", 3)]
    assert collect_sorted_rows(stored_table.read()) == expected
    assert stored_table.changed_since(1) == ["2023-11-02", "undated"]


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    stored_table = AtomicPartitionedTable(spark, tmp_path)
    stored_table.write(spark.range(3), batch=0)
    stored_table.write(spark.range(3), batch=0)
    with pytest.raises(Exception, match="task lost"):
        stored_table.write(create_failing_df(spark), replacing=["all"], batch=1)
    assert (stored_table.read().count(), stored_table.has_batch(1)) == (3, False)


def test_compaction_preserves_rows_and_leaves_old_folders_unused(spark, tmp_path):
    stored_table = AtomicPartitionedTable(spark, tmp_path)
    for batch_id in range(2):
        stored_table.write(spark.range(batch_id, batch_id + 1), batch=batch_id)
    assert stored_table.unused_folders() == []
    stored_table.compact()
    assert (collect_sorted_rows(stored_table.read()), stored_table.last_batch) == (
        [(0,), (1,)],
        1,
    )
    assert len(stored_table.unused_folders()) == 2


def test_scratch_path_uses_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: "set")
    mock_session = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_SETTING: "hdfs:///scratch/"}
    )
    assert new_scratch_path(mock_session, "run").startswith("hdfs:///scratch/run-")


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture(params=["catalog", "jdbc"])
def warehouse(request, spark, tmp_path):
    name = f"test_{uuid.uuid4().hex}"
    if request.param == "catalog":
        return CatalogWarehouse(spark, name, tmp_path / "it's a warehouse")
    # Derby ships with Spark and runs inside its process.
    return JdbcWarehouse(spark, f"jdbc:derby:memory:{name};create=true", connections=2)


def test_table_load_is_idempotent_and_lossless(spark, warehouse, awkward_dir, tmp_path):
    assert load_parquet(warehouse, "Trips", table_path(awkward_dir, "raw_trips"))
    initial_mtimes = get_file_mtimes(tmp_path)
    assert not load_parquet(
        warehouse, "Trips", table_path(awkward_dir, "trip_arrivals")
    )
    assert get_file_mtimes(tmp_path) == initial_mtimes
    raw_df = nan_to_null(read_table(spark, awkward_dir, "raw_trips"))
    assert collect_sorted_rows(warehouse.read("Trips")) == collect_sorted_rows(raw_df)


def test_failed_load_leaves_no_staging_or_target_table(spark, warehouse):
    with pytest.raises(Exception, match="task lost"):
        warehouse.load("numbers", create_failing_df(spark))
    namespace = warehouse.identifier("numbers").removesuffix(".`numbers`")
    table_names = [
        row["tableName"] for row in spark.sql(f"SHOW TABLES IN {namespace}").collect()
    ]
    assert not [name for name in table_names if name.startswith(("staging", "numbers"))]
    assert warehouse.load("numbers", spark.range(100))
    assert warehouse.read("numbers").count() == 100


def test_freshly_loaded_table_reconciles(spark, awkward_dir):
    cleaned_df = read_table(spark, awkward_dir, "coded_trips")
    statuses_df = (
        reconcile(cleaned_df, load_archive(spark, awkward_dir))
        .select("status")
        .distinct()
    )
    assert collect_sorted_rows(statuses_df) == [("match",)]
