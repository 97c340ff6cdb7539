"""Tests for geocoder requests, gazetteer refreshes and coordinate backfills.

The service, its URL and its API key are fake. No network requests are made.
"""

import io
import json
import time
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit
from urllib.response import addinfourl

import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterline.geo.lookups import geocode_live_service, resolve_coordinates
from meterline.geo.upkeep import backfill_points, refresh_saved_gazetteer
from meterline.operators.encoding import fit_code_table
from meterline.plans.gazetteer import extend_gazetteer, gazetteer_output
from meterline.plans.load import load_archive
from meterline.schema import GAZETTEER_SCHEMA
from meterline.sources import geocoders
from meterline.sources.geocoders import HttpGeocoder, RecordedGeocoder
from meterline.sources.outputs import VersionedOutput
from meterline.sources.tables import read_table
from tests.helpers import SpyGeocoder, create_raw_df, collect_sorted_rows, table, trip

URL = "https://geocoder.invalid/forward?key={key}&query={query}"
FAST_GEOCODER_OPTIONS = {"requests_per_second": 10_000, "backoff_seconds": 0}


def pretend_service(url, timeout):
    query = parse_qs(urlsplit(url).query)["query"][0]
    if "Slow" in query:
        raise TimeoutError
    results = (
        [] if "Nowhere" in query else [{"longitude": len(query), "latitude": timeout}]
    )
    return 200, json.dumps({"data": results})


def ask(geocoder, *addresses):
    requests_pdf = pd.DataFrame({"address": addresses, "query_text": addresses})
    return next(geocoder.ask_in_turn(iter([requests_pdf])))


def test_live_service_is_queried_only_for_uncached_known_addresses(spark, tmp_path):
    destinations = [
        "East,A & B/1 Café",
        "East,Slow",
        "East,Nowhere",
        "Unknown,NV",
        None,
    ]
    trips_df = create_raw_df(
        spark, [trip(do_location=location) for location in destinations * 2]
    )
    cache_df = table(
        spark, GAZETTEER_SCHEMA, [("North,Mill Lane", 1.0, 2.0), ("Unused", 0.0, 0.0)]
    )
    geocoder = HttpGeocoder(
        URL, "made-up", timeout_seconds=4, get=pretend_service, **FAST_GEOCODER_OPTIONS
    )
    assert collect_sorted_rows(
        resolve_coordinates(
            trips_df, cache_df, geocoder, VersionedOutput(spark, tmp_path)
        )
    ) == [
        ("East,A & B/1 Café", 1, "found", 17.0, 4.0),
        ("East,Nowhere", 1, "no_result", None, None),
        ("East,Slow", 3, "failed", None, None),
        ("North,Mill Lane", 0, "cached", 1.0, 2.0),
    ]


def test_http_get_returns_status_for_success_and_http_errors(monkeypatch):
    def fake_urlopen(url, timeout):
        if url.endswith("busy"):
            raise HTTPError(url, 429, "Too Many Requests", {}, None)
        return addinfourl(io.BytesIO("café".encode()), {}, url, 200)

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert geocoders.http_get("https://geocoder.invalid/fine", 1) == (200, "café")
    assert geocoders.http_get("https://geocoder.invalid/busy", 1) == (429, None)


def test_request_is_retried_until_success():
    responses = iter([(429, None), (503, None), (200, "{}")])
    result_pdf = ask(
        HttpGeocoder(
            URL, "made-up", get=lambda *_: next(responses), **FAST_GEOCODER_OPTIONS
        ),
        "A",
    )
    assert result_pdf.iloc[0].tolist() == ["A", "A", 3, True, "{}"]


def test_geocoder_respects_per_task_rate_limit():
    request_times = []

    def fake_get(url, timeout):
        request_times.append(time.monotonic())
        return 500, None

    limits = {"requests_per_second": 100, "max_in_flight": 5, "backoff_seconds": 0}
    ask(HttpGeocoder(URL, "made-up", get=fake_get, **limits), "A", "B")
    assert len(request_times) == 6
    assert request_times[-1] - request_times[0] >= 5 * 0.05 - 0.01


def test_auth_failure_raises_without_leaking_api_key():
    geocoder = HttpGeocoder(
        URL, "made-up", get=lambda *_: (401, None), **FAST_GEOCODER_OPTIONS
    )
    with pytest.raises(PermissionError) as exc_info:
        ask(geocoder, "A")
    assert "made-up" not in f"{exc_info.value} {geocoder}"


def test_geocoder_is_configured_from_env_vars(monkeypatch):
    monkeypatch.setenv(geocoders.URL_ENV_VAR, URL)
    monkeypatch.delenv(geocoders.API_KEY_ENV_VAR, raising=False)
    with pytest.raises(RuntimeError, match=geocoders.API_KEY_ENV_VAR):
        geocoders.geocoder_from_env()
    monkeypatch.setenv(geocoders.API_KEY_ENV_VAR, "made-up")
    monkeypatch.setenv(geocoders.RATE_LIMIT_ENV_VAR, "2.5")
    assert geocoders.geocoder_from_env() == HttpGeocoder(URL, "made-up", 2.5)


def test_no_requests_are_sent_when_service_is_not_configured(
    spark, sample_dir, monkeypatch
):
    monkeypatch.delenv(geocoders.URL_ENV_VAR, raising=False)
    outcomes_df = (
        geocode_live_service(spark, sample_dir).select("outcome", "tries").distinct()
    )
    assert collect_sorted_rows(outcomes_df) == [("cached", 0), ("not_asked", 0)]


def test_rerun_requests_only_unresolved_addresses(spark, sample_dir, tmp_path):
    code_table = fit_code_table(read_table(spark, sample_dir, "raw_trips"))
    responses_df = read_table(spark, sample_dir, "geocoder_replies")
    geocoder = SpyGeocoder(RecordedGeocoder(responses_df))
    output = gazetteer_output(spark, tmp_path)
    for _ in range(2):
        extend_gazetteer(output, code_table, geocoder)
    first_requests, second_requests = geocoder.asked
    saved_addresses = {row["city"] for row in output.read().collect()}
    assert len(first_requests) == len(set(first_requests))
    assert (
        saved_addresses
        and set(second_requests) == set(first_requests) - saved_addresses
    )
    assert [path.name for path in tmp_path.iterdir()] == ["v000001"]


def test_gazetteer_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    trips_df = read_table(spark, awkward_dir, "raw_trips")
    responses_df = read_table(spark, awkward_dir, "geocoder_replies")
    cache_df = read_table(spark, awkward_dir, "gps_cache")
    output = gazetteer_output(spark, tmp_path)
    first_df, second_df = (
        refresh_saved_gazetteer(output, trips_df, responses_df, cache_df).read()
        for _ in range(2)
    )
    assert collect_sorted_rows(second_df) == collect_sorted_rows(
        first_df.withColumn("action", F.lit("kept"))
    )


def test_backfill_updates_only_coordinates_and_is_idempotent(spark, awkward_dir):
    warehouse = load_archive(spark, awkward_dir)
    responses_df = read_table(spark, awkward_dir, "geocoder_replies")
    coordinate_columns = ("do_longitude", "do_latitude", "pu_longitude", "pu_latitude")
    rows_before = collect_sorted_rows(warehouse.read("trips").drop(*coordinate_columns))
    files_before = set(warehouse.read("trips").inputFiles())

    updated_months = backfill_points(warehouse, responses_df)
    replaced_files = files_before - set(warehouse.read("trips").inputFiles())
    assert updated_months and {
        file.split("/")[-2].partition("=")[2] for file in replaced_files
    } == set(updated_months)
    assert len(warehouse.read("trips").columns) == 20
    rows_after = collect_sorted_rows(warehouse.read("trips"))
    assert (
        collect_sorted_rows(warehouse.read("trips").drop(*coordinate_columns))
        == rows_before
    )
    assert not backfill_points(warehouse, responses_df)
    assert collect_sorted_rows(warehouse.read("trips")) == rows_after


def test_geocoding_resumes_from_last_saved_chunk(spark, tmp_path):
    class FailAfterFirstCallGeocoder(SpyGeocoder):
        def ask(self, requests):
            if self.asked:
                raise PermissionError
            return super().ask(requests)

    geocoder = HttpGeocoder(
        URL, "made-up", get=pretend_service, chunk_addresses=10, **FAST_GEOCODER_OPTIONS
    )
    code_table = fit_code_table(
        create_raw_df(spark, [trip(do_location=f"East,{n}") for n in range(24)])
    )
    output = gazetteer_output(spark, tmp_path)
    failing_geocoder = FailAfterFirstCallGeocoder(geocoder)
    with pytest.raises(PermissionError):
        extend_gazetteer(output, code_table, failing_geocoder)
    resumed_geocoder = SpyGeocoder(geocoder)
    extend_gazetteer(output, code_table, resumed_geocoder)
    requested_addresses = [
        address
        for call in failing_geocoder.asked + resumed_geocoder.asked
        for address in call
    ]
    assert failing_geocoder.asked[0]
    assert (
        len(requested_addresses)
        == len(set(requested_addresses))
        == output.read().dropna().count()
        == 25
    )
