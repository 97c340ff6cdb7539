"""Geocoders backed by a live HTTP service or by recorded responses."""

from __future__ import annotations

import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.replies import HTTP_OK

MAX_ATTEMPTS = 3

URL_ENV_VAR = "GEOCODER_URL"
API_KEY_ENV_VAR = "GEOCODER_KEY"
RATE_LIMIT_ENV_VAR = "GEOCODER_REQUESTS_PER_SECOND"

# Statuses for a rejected API key. Retries and requests for other addresses would fail too.
_AUTH_ERROR_STATUSES = (401, 403)


class Geocoder(Protocol):
    """Interface for geocoding a DataFrame of requests."""

    # Number of addresses to request between saves, or None if repeating requests is free.
    chunk_addresses: int | None

    def ask(self, requests: DataFrame) -> DataFrame:
        """Geocode (address, query_text) rows into (address, query_text, tries, answered, body).

        `answered` is true if an attempt succeeded, and `body` is that attempt's response body.
        """


@dataclass(frozen=True)
class RecordedGeocoder:
    """Replays recorded responses: a query's nth attempt gets its nth response by `reply_id`."""

    replies: DataFrame
    max_tries: int = MAX_ATTEMPTS
    chunk_addresses: int | None = None

    def ask(self, requests: DataFrame) -> DataFrame:
        # Spark applies the rank limit before the shuffle, which reduces skew from hot keys.
        attempt_window = Window.partitionBy("query_text").orderBy("reply_id")
        first_successes = (
            self.replies.withColumn("try", F.row_number().over(attempt_window))
            .where((F.col("try") <= self.max_tries) & (F.col("http_status") == HTTP_OK))
            .groupBy("query_text")
            .agg(F.min("try").alias("try"), F.min_by("body", "try").alias("body"))
        )
        return requests.join(first_successes, "query_text", "left").select(
            "address",
            "query_text",
            F.coalesce("try", F.lit(self.max_tries)).alias("tries"),
            F.col("try").isNotNull().alias("answered"),
            "body",
        )


def http_get(url: str, timeout: float) -> tuple[int, str | None]:
    """Send a GET request and return the response status and body."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, None


@dataclass(frozen=True)
class HttpGeocoder:
    """Calls a remote geocoding service from the executors.

    `url` is a template with `{query}` and `{key}` placeholders. Requests are partitioned across
    `max_in_flight` tasks. Each task sends them sequentially and is throttled to its share of
    `requests_per_second`, so the limits hold regardless of cluster size.
    """

    url: str
    key: str = field(repr=False)
    requests_per_second: float = 10.0
    max_in_flight: int = 4
    timeout_seconds: float = 10.0
    max_tries: int = MAX_ATTEMPTS
    backoff_seconds: float = 1.0
    chunk_addresses: int = 2000
    get: Callable[[str, float], tuple[int, str | None]] = http_get

    def ask(self, requests: DataFrame) -> DataFrame:
        partitioned = requests.select("address", "query_text").repartition(
            self.max_in_flight, "address"
        )
        return partitioned.mapInPandas(
            self.ask_in_turn,
            "address string, query_text string, tries int, answered boolean, body string",
        )

    def ask_in_turn(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Send one partition's requests sequentially, with rate limiting."""
        limiter = _rate_limiter(self.max_in_flight / self.requests_per_second)
        for batch in batches:
            results = [
                self._request(query_text, limiter) for query_text in batch["query_text"]
            ]
            yield batch.join(
                pd.DataFrame(results, batch.index, ["tries", "answered", "body"])
            )

    def _request(
        self, query_text: str, limiter: Iterator[None]
    ) -> tuple[int, bool, str | None]:
        query = urllib.parse.quote(query_text.replace("%20", " "), safe=",")
        url = self.url.format(query=query, key=urllib.parse.quote(self.key, safe=""))
        for attempt in range(self.max_tries):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            next(limiter)
            try:
                status, body = self.get(url, self.timeout_seconds)
            except (OSError, HTTPException):
                continue
            if status == HTTP_OK:
                return attempt + 1, True, body
            if status in _AUTH_ERROR_STATUSES:
                raise PermissionError(
                    f"the geocoding service refused the key (HTTP {status})"
                )
        return self.max_tries, False, None


def _rate_limiter(interval: float) -> Iterator[None]:
    """Yield at most once every `interval` seconds."""
    while True:
        next_allowed_at = time.monotonic() + interval
        yield
        time.sleep(max(0.0, next_allowed_at - time.monotonic()))


class OfflineGeocoder:
    """A no-op geocoder that lets a job run using only the saved gazetteer."""

    chunk_addresses = None

    def ask(self, requests: DataFrame) -> DataFrame:
        return requests.select(
            "address",
            "query_text",
            F.lit(0).alias("tries"),
            F.lit(False).alias("answered"),
            F.lit(None).cast("string").alias("body"),
        )


def geocoder_from_env() -> Geocoder | None:
    """Build an `HttpGeocoder` from environment variables, or return None if no URL is set."""
    url = os.environ.get(URL_ENV_VAR)
    api_key = os.environ.get(API_KEY_ENV_VAR)
    if not url:
        return None
    if not api_key:
        raise RuntimeError(f"{URL_ENV_VAR} is set, but {API_KEY_ENV_VAR} is not")
    rate_limit = float(
        os.environ.get(RATE_LIMIT_ENV_VAR, HttpGeocoder.requests_per_second)
    )
    return HttpGeocoder(url, api_key, requests_per_second=rate_limit)
