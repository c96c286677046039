"""Fetch a table of HTTP endpoints in parallel across executors."""

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from http.client import HTTPException
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cardlens.session import get_shuffle_partitions

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIMEOUT_SECONDS = 30
_RETRYABLE_STATUSES = frozenset({None, 408, 429, 500, 502, 503, 504})
_ATTEMPT_SCHEMA = pa.schema(
    [
        ("url", pa.string()),
        ("attempt_no", pa.int32()),
        ("fetched_at", pa.timestamp("us", tz="UTC")),
        ("http_status", pa.int32()),
        ("body_text", pa.string()),
        ("error", pa.string()),
    ]
)

Endpoint = Mapping[str, Any]
FetchFunction = Callable[[Endpoint], tuple[int, str | None]]


def http_get(endpoint: Endpoint) -> tuple[int, str]:
    """GET the endpoint's ``url`` with its optional ``headers`` and return the status and body."""
    request = urllib.request.Request(
        endpoint["url"], headers={"Accept": "application/json"}
    )
    if request.type not in ("http", "https"):
        raise ValueError(f"not an HTTP address: {endpoint['url']}")
    # Do not forward these headers on redirects, which could leak credentials to another host.
    for name, value in dict(endpoint.get("headers") or {}).items():
        request.add_unredirected_header(name, value)
    try:
        response = urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        charset = response.headers.get_content_charset("utf-8-sig")
        return response.status, response.read().decode(charset, errors="replace")


@dataclass(frozen=True)
class Fetcher:
    """Distributed HTTP client limited to ``tasks * connections`` concurrent requests.

    ``get`` receives an endpoint row as a dict and returns the status and body. Timeouts,
    connection errors and transient HTTP errors are retried with exponential backoff.
    """

    get: FetchFunction = http_get
    attempts: int = 3
    pause_seconds: float = 1.0
    connections: int = 8
    tasks: int = 32

    def fetch(self, endpoints: DataFrame) -> DataFrame:
        """Return one row per attempt for each distinct ``url``. Failures are recorded, not raised.

        The DataFrame is lazy and resends requests on every evaluation, so materialize it first.
        """
        num_partitions = min(self.tasks, get_shuffle_partitions(endpoints.sparkSession))
        unique_endpoints = endpoints.dropna(subset=["url"]).dropDuplicates(["url"])
        fetch_endpoint = partial(
            _fetch_with_retries, self.get, self.attempts, self.pause_seconds
        )
        return unique_endpoints.repartition(num_partitions, "url").mapInArrow(
            partial(_fetch_batches, fetch_endpoint, self.connections),
            from_arrow_schema(_ATTEMPT_SCHEMA),
        )


def _fetch_batches(
    ask: Callable[[Endpoint], list[dict]],
    connections: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Yield small chunks so a task never holds a full batch of response bodies in memory.
    chunk_size = connections * 4
    with ThreadPoolExecutor(connections) as pool:
        for batch in batches:
            for offset in range(0, batch.num_rows, chunk_size):
                results = pool.map(ask, batch.slice(offset, chunk_size).to_pylist())
                rows = [attempt for attempts in results for attempt in attempts]
                yield pa.RecordBatch.from_pylist(rows, _ATTEMPT_SCHEMA)


def _fetch_with_retries(
    get: FetchFunction, most_attempts: int, pause_seconds: float, endpoint: Endpoint
) -> list[dict]:
    attempts = []
    for attempt_no in range(1, most_attempts + 1):
        if attempts:
            time.sleep(pause_seconds * 2 ** (attempt_no - 2))
        attempt = {"url": endpoint["url"], "attempt_no": attempt_no}
        try:
            attempt["http_status"], attempt["body_text"] = get(endpoint)
        except (OSError, HTTPException, LookupError, ValueError) as exc:
            attempt["error"] = f"{type(exc).__name__}: {exc}"
        attempts.append({**attempt, "fetched_at": datetime.now(timezone.utc)})
        if attempt.get("http_status") not in _RETRYABLE_STATUSES:
            break
    return attempts
