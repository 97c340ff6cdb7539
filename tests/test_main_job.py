"""Integration tests for the main pipeline: CLI runs, failure recovery and monthly cleaning."""

import gzip
import json
import uuid
from pathlib import Path

import pytest

from meterline import cli
from meterline.ingest.deliveries import read_lines, parse_and_split_lines
from meterline.operators.indicators import indicator_columns
from meterline.operators.joins import BROADCAST_SETTING
from meterline.plans.clean import (
    BAD_VALUES_FILE,
    clean,
    clean_if_needed,
    cleaned_output,
)
from meterline.plans.load import enrich
from meterline.plans.monthly import clean_by_month
from meterline.plans.report import read_report_metrics, report_output
from meterline.plans.run import TripPipeline, run_all_stages
from meterline.quality.validation import validate
from meterline.schema import SchemaError
from meterline.session import session_settings
from meterline.sources.geocoders import URL_ENV_VAR, RecordedGeocoder
from meterline.sources.outputs import SCHEMA_FILE
from meterline.sources.tables import read_table
from meterline.sources.warehouse import CatalogWarehouse, JdbcWarehouse
from tests.helpers import (
    SpyGeocoder,
    assert_matches_sql,
    assert_rows,
    get_file_mtimes,
    create_raw_df,
    collect_sorted_rows,
    timed,
    trip,
)

# Synthetic trips: a duplicate, a reversal, nulls, a DST change, a month boundary and a ranking tie.
HEADER = (
    "Vendor,lpep pickup datetime,lpep dropoff datetime,store and fwd flag,Rate type,PU Location,"
    "DO Location,passenger count,extra,tip amount,payment type,trip type,congestion surcharge,Toll"
)
LINES = """\
Beta Inc.,2017-11-01 08:00:00,2017-11-01 08:10:00,N,Std,"W,A","Q,Z",1,0.5,2,Card,Street-hail,,1
Beta Inc.,2017-11-01 08:00:00,2017-11-01 08:10:00,N,Std,"W,A","Q,Z",1,0.5,2,Card,Street-hail,,1
Beta Inc.,2017-11-01 08:00:00,2017-11-01 08:10:00,N,Std,"W,A","Q,Z",1,-0.5,-2,Card,Street-hail,,-1
"Alpha, LLC",2017-11-04 23:55:00,2017-11-05 00:05:00,Y,Air,"W,b","Q,y",,,0,Cash,Dispatch,,
"Alpha, LLC",2017-11-05 01:50:00,2017-11-05 01:10:00,N,Air,"Q,Z","EWR,F",2,1,20,Card,Street-hail,,
Beta Inc.,2017-11-07 12:00:00,2017-11-07 12:30:00,N,Std,"Unknown,NV",Unknown,3,0,0,Other,Dispatch,,
,2017-11-08 12:00:00,2017-11-08 12:00:00,,Std,"B,M","B,M",7,0,5,,,,
Beta Inc.,2017-11-28 09:00:00,2017-11-28 09:20:00,N,Deal,"B,M","B,M",2,0,,Cash,Dispatch,,
Beta Inc.,2017-11-30 23:50:00,2017-12-01 00:15:00,N,Std,"Q,y","B,M",0,0.5,8,Card,Street-hail,,
"""
EXPECTED_METRICS = [
    ("trip_count", None, None, None, 8.0),
    ("avg_passengers", None, None, None, 2.125),
    ("avg_tip", None, None, None, 37 / 7),
    *[("top_dropoff_borough", borough, None, None, 3.0) for borough in "BQ"],
    *[
        ("avg_tip_by_borough", borough, None, None, tip)
        for borough, tip in {"B": 6.5, "EWR": 20.0, "Q": 4 / 3, "Unknown": 0.0}.items()
    ],
    *[
        ("avg_tip_by_day", None, day, None, tip)
        for day, tip in {1: 4.0, 5: 10.0, 7: 0.0, 8: 5.0, 28: None}.items()
    ],
    *[
        ("tip_rate_by_passengers", None, None, passengers, rate)
        for passengers, rate in {0.0: 100.0, 1.0: 200 / 3, 2.0: 50.0}.items()
    ],
]


@pytest.fixture
def run_command(spark, tmp_path, capsys, monkeypatch):
    """Return a function that runs the CLI on the synthetic trips and parses its JSON output."""
    monkeypatch.delenv(URL_ENV_VAR, raising=False)
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "trips.csv").write_text(f"{HEADER}\n{LINES}")
    (tmp_path / "points.csv").write_text('city,longitude,latitude\n"Q,Z",1.5,2.5\n')

    def run(*options, command="run"):
        path_args = [f"--input={tmp_path / 'in'}", f"--output={tmp_path / 'out'}"]
        gazetteer_args = (
            [f"--gazetteer={tmp_path / 'points.csv'}"] if command == "run" else []
        )
        cli.main([command, *path_args, *gazetteer_args, *options])
        return json.loads(capsys.readouterr().out)

    return run


def test_cli_runs_all_stages_and_skips_them_on_rerun(spark, tmp_path, run_command):
    database = f"test_{uuid.uuid4().hex}"
    options = ("--database", database, "--trips-table", "november", "--offline")
    with pytest.raises(SystemExit, match=URL_ENV_VAR):
        run_command(*options[:-1])
    stages = ["ingest", "clean", "geocode", "load", "report"]
    assert run_command(*options) == dict.fromkeys(stages, "ran")

    report = report_output(spark, tmp_path / "out" / "report")
    assert_rows(read_report_metrics(report), EXPECTED_METRICS)
    assert [row[0] for row in report.read("avg_tip_by_day").collect()] == [
        1,
        5,
        7,
        8,
        28,
    ]
    geocoded_df = spark.table(f"{database}.november").filter("do_longitude = 1.5")
    result_df = geocoded_df.select(
        "do_location_address", "`Beta Inc.`", "`Alpha, LLC`", "other_fields"
    )
    assert collect_sorted_rows(result_df) == [
        ("Q,Z", True, False, ["toll=-1"]),
        ("Q,Z", True, False, ["toll=1"]),
    ]
    lookup_df = spark.table(f"{database}.lookup_table")
    assert collect_sorted_rows(lookup_df.groupBy("column_name").count()) == [
        ("location", 8)
    ]

    mtimes_before = get_file_mtimes(tmp_path)
    assert run_command(*options) == dict.fromkeys(stages, "skipped")
    assert {
        p: t for p, t in get_file_mtimes(tmp_path).items() if p in mtimes_before
    } == mtimes_before
    assert {
        path.parent.name for path in get_file_mtimes(tmp_path).keys() - mtimes_before
    } == {"starts"}


def test_cli_loads_csv_with_extra_columns_over_jdbc(spark, run_command):
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"
    options = ("--input-format", "csv", "--output-format", "parquet", "--jdbc-url", url)
    for stage in ("clean", "geocode", "load"):
        assert run_command(*options, "--offline", "--stage", stage) == {stage: "ran"}
    loaded_df = (
        JdbcWarehouse(spark, url)
        .read("trips")
        .filter("toll is not null or date_range < 0")
    )
    assert collect_sorted_rows(
        loaded_df.select("toll", "date_range", "weekend", "`Beta Inc.`")
    ) == [
        (None, -2400.0, True, False),
        (1.0, 600.0, False, True),
        (1.0, 600.0, False, True),
    ]


def test_cli_lists_and_runs_jobs(spark, sample_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "trip_report" in capsys.readouterr().out
    cli.main(["job", "trip_count", sample_dir, "--output", str(tmp_path / "count")])
    expected_count = read_table(spark, sample_dir, "coded_trips").count()
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "count"))) == [
        (expected_count,)
    ]


def test_interrupted_run_resumes_from_first_incomplete_stage(
    spark, awkward_dir, tmp_path, monkeypatch
):
    responses_df = read_table(spark, awkward_dir, "geocoder_replies")
    geocoder = SpyGeocoder(RecordedGeocoder(responses_df))
    pipeline = TripPipeline(
        spark,
        str(tmp_path),
        CatalogWarehouse.scratch(spark),
        geocoder,
        records=lambda: read_table(spark, awkward_dir, "raw_trips"),
    )
    with pytest.raises(FileNotFoundError):
        pipeline.start(["report"])
    pipeline.start(["clean"])
    Path(str(pipeline.cleaned.folder("codes")), SCHEMA_FILE).unlink()

    def raise_interrupt(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(pipeline.warehouse, "_publish", raise_interrupt)
        pipeline.start()
    assert not pipeline.warehouse.has("trips") and not pipeline.report.is_complete()
    pipeline.start()

    run_logs = [
        json.loads(path.read_text()) for path in sorted(tmp_path.glob("starts/*.json"))
    ]
    assert run_logs[2:] == [
        {"clean": "ran", "geocode": "ran", "load": "failed"},
        {"clean": "skipped", "geocode": "skipped", "load": "ran", "report": "ran"},
    ]
    assert len(geocoder.asked) == 1
    assert pipeline.loaded_trips().count() == pipeline.cleaned.read("trips").count()


def test_clean_reports_bad_timestamps_and_skips_rerun(spark, tmp_path):
    pickup_times = ["2023-11-31 08:00:00", "soon", None]
    raw_df = create_raw_df(
        spark, [trip(lpep_pickup_datetime=text) for text in pickup_times]
    )
    output = cleaned_output(spark, tmp_path)
    assert list(clean(raw_df, output).items())[:2] == [
        ("missing_pickup_times", 1),
        ("invalid_pickup_times", 2),
    ]
    saved_counts = json.loads((output.folder("codes") / BAD_VALUES_FILE).read_text())
    assert saved_counts["invalid_pickup_times"] == 2
    assert not clean_if_needed(raw_df, output)


def test_large_batch_is_written_as_equivalent_gzipped_csv(spark, tmp_path, monkeypatch):
    raw_df = create_raw_df(
        spark, [trip(), trip(rate_type=None), trip(do_location='É"a\nst,Dock')]
    )
    small, large = (
        cleaned_output(spark, tmp_path / name) for name in ("small", "large")
    )
    for output, max_plain_records in ((small, 3), (large, 2)):
        monkeypatch.setattr(
            "meterline.plans.clean.PLAIN_CSV_RECORDS", max_plain_records
        )
        clean(raw_df, output)
    plain = [path.read_bytes() for path in tmp_path.glob("small/*/trips/*.csv")]
    decompressed = [
        gzip.decompress(path.read_bytes())
        for path in tmp_path.glob("large/*/trips/part-*")
    ]
    assert plain and sorted(b"".join(decompressed).splitlines()) == sorted(
        b"".join(plain).splitlines()
    )
    for name in small.tables:
        assert collect_sorted_rows(large.read(name)) == collect_sorted_rows(
            small.read(name)
        )


def test_strict_clean_requires_parseable_timestamps(spark, tmp_path):
    raw_df = create_raw_df(spark, [trip(lpep_pickup_datetime="Mar 12, 2023 02:30 AM")])
    output = cleaned_output(spark, tmp_path)
    with pytest.raises(ValueError, match="invalid_pickup_times"):
        clean(raw_df, output, strict=True)
    assert not output.is_complete()
    clean(raw_df, output, time_format="MMM d, yyyy hh:mm a", strict=True)
    pickup, dropoff = output.read().first()[:2]
    assert (str(pickup), str(dropoff)) == ("2023-03-12 02:30:00", "2023-11-01 08:10:00")


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    raw_df = create_raw_df(spark, [trip()]).drop("vendor")
    raw_df = raw_df.withColumn("extra", raw_df["extra"].cast("string"))
    for job, target in ((clean, cleaned_output(spark, tmp_path)), (validate, tmp_path)):
        with pytest.raises(
            SchemaError, match="vendor is absent; column extra is string"
        ):
            job(raw_df, target)


def test_validate_preserves_all_records_and_counts_violations(spark, tmp_path):
    trips = [trip(), trip(trip_type="Taxi"), trip(trip_type="", pu_location="")]
    output = validate(create_raw_df(spark, trips), tmp_path)
    assert (output.read("passed").count(), output.read("quarantined").count()) == (1, 2)
    counts = {
        rule: count for rule, count in output.read("rule_counts").collect() if count
    }
    assert counts == {"missing_location": 1, "unmapped_trip_type": 2}


def test_enrich_rejects_duplicate_join_keys(spark, awkward_dir):
    trips_df, codes_df, gazetteer_df = (
        read_table(spark, awkward_dir, name)
        for name in ("coded_trips", "saved_codes", "gps_cache")
    )
    with pytest.raises(SchemaError, match="location codes"):
        enrich(trips_df, codes_df.union(codes_df), gazetteer_df)
    with pytest.raises(SchemaError, match="gazetteer cities"):
        enrich(trips_df, codes_df, gazetteer_df.union(gazetteer_df))


def test_months_are_cleaned_independently_and_skipped_when_complete(spark, tmp_path):
    october_trips = [
        trip(**timed("2023-10-31 23:59:00"), vendor="Old", do_location="A,A")
    ] * 2
    raw_df = create_raw_df(
        spark, [*october_trips, trip(), trip(lpep_pickup_datetime="soon")]
    )
    output_dir = tmp_path / "months"
    assert clean_by_month(raw_df, output_dir) == {
        "2023-10": True,
        "2023-11": True,
        "undated": True,
    }

    standalone, monthly = (
        cleaned_output(spark, p) for p in (tmp_path, output_dir / "2023-10" / "cleaned")
    )
    clean(create_raw_df(spark, october_trips), standalone)
    for name in standalone.tables:
        assert monthly.read(name).dtypes == standalone.read(name).dtypes
        assert collect_sorted_rows(monthly.read(name)) == collect_sorted_rows(
            standalone.read(name)
        )

    Path(str(monthly.folder("codes")), SCHEMA_FILE).unlink()
    november_mtimes = get_file_mtimes(output_dir / "2023-11")
    assert clean_by_month(raw_df, output_dir) == {
        "2023-10": True,
        "2023-11": False,
        "undated": False,
    }
    assert get_file_mtimes(output_dir / "2023-11") == november_mtimes


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "big 100%+.csv": [f"line {n}" if n % 7 else "" for n in range(1, 3000)],
        "small.csv": ["head", "lone\rreturn", "last"],
    }
    for (name, lines), line_ending in zip(files.items(), ("\r\n", "\n"), strict=True):
        (tmp_path / name).write_bytes(line_ending.join(lines).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        numbered_lines = collect_sorted_rows(read_lines(spark, str(tmp_path)))
    assert numbered_lines == [
        (name, *line) for name in files for line in enumerate(files[name], 1)
    ]


def test_files_with_same_name_use_their_own_headers(spark, tmp_path):
    csv_by_depot = {
        "a": "Fare Amount,Tip Amount\n20,2\n",
        "b": "Tip Amount,Fare Amount\n3,30\nbad\n",
    }
    for depot, text in csv_by_depot.items():
        (tmp_path / f"depot={depot}").mkdir()
        (tmp_path / f"depot={depot}" / "trips.csv").write_text(text)
    trips_df, _, file_stats_df = parse_and_split_lines(read_lines(spark, str(tmp_path)))
    assert collect_sorted_rows(
        trips_df.select("line_no", "fare_amount", "tip_amount")
    ) == [(2, 20, 2), (2, 30, 3)]
    assert collect_sorted_rows(file_stats_df) == [
        ("depot=a/trips.csv", 1, 0),
        ("depot=b/trips.csv", 1, 1),
    ]


def test_cli_preserves_multiline_csv_fields(spark, tmp_path, run_command):
    (tmp_path / "in" / "trips.csv").write_text(
        f"{HEADER}\n{LINES}".replace("EWR,F", "EWR,\nF")
    )
    run_command("--input-format", "csv", "--line-breaks", "--stage", "clean")
    output = cleaned_output(spark, tmp_path / "out" / "cleaned")
    assert output.read("trips").count() == 8
    assert ("EWR,\nF",) in collect_sorted_rows(
        output.read("codes").select("original_value")
    )


def test_cli_cleans_and_loads_single_file(spark, run_command):
    database = f"test_{uuid.uuid4().hex}"
    assert run_command("--database", database, command="clean-csv") == {
        "rejected_lines": 0
    }
    assert collect_sorted_rows(
        spark.table(f"{database}.trips").select("toll").dropna()
    ) == [(1.0,), (1.0,)]


def test_clean_supports_high_cardinality_or_explicit_vendor_list(spark, tmp_path):
    raw_df = create_raw_df(spark, [trip(vendor=f"v{i}") for i in range(1001)])
    output = cleaned_output(spark, tmp_path)
    clean(raw_df, output)
    assert len(indicator_columns(output.read())) == 1001
    clean(raw_df, output, vendors=["v7", "gone"])
    assert indicator_columns(output.read()) == ["v7", "gone"]


def test_pipeline_matches_sql_when_only_hot_keys_are_broadcast(spark, training_dir):
    with session_settings(spark, {BROADCAST_SETTING: "8000"}):
        assert_matches_sql(run_all_stages, spark, training_dir)
