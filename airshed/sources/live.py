"""HTTP fetcher that calls the live services from the executors."""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException
from threading import Lock
from urllib.error import HTTPError, URLError
from urllib.parse import urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from airshed.sources.services import REPLY_DDL

_REQUESTS_PER_BATCH = 256
_REPLY_FIELDS = pa.schema(
    {
        "reply_id": pa.int64(),
        "status": pa.int32(),
        "error": pa.string(),
        "payload": pa.string(),
    }
)


def http_get(url: str, timeout_seconds: int) -> tuple[int, str]:
    """Return the status and body of a GET request. Raises `OSError` or `HTTPException` if there is no response."""
    try:
        response = urlopen(url, timeout=timeout_seconds)
    except HTTPError as http_error:
        response = http_error
    except URLError as url_error:
        raise (
            url_error.reason
            if isinstance(url_error.reason, TimeoutError)
            else url_error
        )
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


class _HostCircuitBreaker:
    """Detects unresponsive hosts by counting consecutive connection failures."""

    def __init__(self, patience: int):
        self._patience = patience
        self._silences: Counter[str] = Counter()
        self._answered: set[str] = set()
        self._lock = Lock()

    def note(self, url: str, answered: bool) -> None:
        host = urlsplit(url).netloc
        with self._lock:
            self._silences[host] = 0 if answered else self._silences[host] + 1
            if answered:
                self._answered.add(host)

    def is_down(self, url: str) -> bool:
        return self._silences[urlsplit(url).netloc] >= self._patience

    def start_over(self) -> bool:
        """Reset all failure counts and return whether a previously responsive host has gone down."""
        tripped_hosts = {
            host for host in self._answered if self._silences[host] >= self._patience
        }
        self._answered -= tripped_hosts
        self._silences.clear()
        return bool(tripped_hosts)


@dataclass(frozen=True)
class LiveServices:
    """A fetcher that sends at most `tasks * connections_per_task` concurrent requests across the cluster.

    Every request is sent at least once. Requests that get no response, status 429 or a server error are tried up to
    `attempts` times, in batches of a few hundred, with exponential backoff. A host is marked down after `patience`
    consecutive connection failures. If it was previously responsive, the next delay is `rest_seconds`. The first
    retries then probe the host, and the rest are deferred while it stays down.

    A failed request never fails the job: it becomes a row with its `status` and `error`. Materialize the result before
    reusing it, or the requests are sent again.
    """

    tasks: int = 4
    connections_per_task: int = 4
    attempts: int = 3
    pause_seconds: float = 0.5
    patience: int = 8
    rest_seconds: float = 60.0
    transport: Callable[[str, int], tuple[int, str]] = http_get

    def __call__(self, requests: DataFrame) -> DataFrame:
        schema = StructType([*requests.schema, *StructType.fromDDL(REPLY_DDL)])
        return requests.repartition(self.tasks, "station_id", "url").mapInArrow(
            self._fetch_partition, schema
        )

    def _fetch_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        breaker = _HostCircuitBreaker(self.patience)
        with ThreadPoolExecutor(self.connections_per_task) as pool:
            for batch in batches:
                for start in range(0, len(batch), _REQUESTS_PER_BATCH):
                    requests = batch.slice(start, _REQUESTS_PER_BATCH)
                    replies = self._fetch_all(
                        pool,
                        breaker,
                        requests.select(["url", "timeout_seconds"]).to_pylist(),
                    )
                    reply_batch = pa.RecordBatch.from_pylist(replies, _REPLY_FIELDS)
                    yield pa.record_batch(
                        [*requests.columns, *reply_batch.columns],
                        [*requests.column_names, *reply_batch.column_names],
                    )

    def _fetch_all(
        self,
        pool: ThreadPoolExecutor,
        breaker: _HostCircuitBreaker,
        requests: list[dict],
    ) -> list[dict]:
        def retry_request(i: int) -> None:
            if "status" in replies[i] or not breaker.is_down(requests[i]["url"]):
                replies[i] = self._fetch(breaker, **requests[i])

        replies = list(
            pool.map(lambda request: self._fetch(breaker, **request), requests)
        )
        for retry in range(self.attempts - 1):
            failed = [
                i
                for i, reply in enumerate(replies)
                if requests[i]["url"] and _is_retryable(reply.get("status"))
            ]
            if not failed:
                break
            time.sleep(
                self.rest_seconds
                if breaker.start_over()
                else self.pause_seconds * 2**retry
            )
            list(pool.map(retry_request, failed))
        return replies

    def _fetch(
        self, breaker: _HostCircuitBreaker, url: str | None, timeout_seconds: int
    ) -> dict[str, object]:
        if url is None:
            return {"error": "Not sent: the station has no valid position"}
        try:
            status, body = self.transport(url, timeout_seconds)
        except (OSError, HTTPException) as exc:
            breaker.note(url, answered=False)
            return {"error": f"{type(exc).__name__}: {exc}"}
        breaker.note(url, answered=True)
        error = f"HTTP {status}" if status >= 400 else None
        # Use the arrival time as the id, since downstream jobs treat a higher id as the later reply.
        return {
            "reply_id": time.time_ns(),
            "status": status,
            "error": error,
            "payload": body,
        }


def _is_retryable(status: int | None) -> bool:
    """Return whether the failure may be transient: no response, rate limiting or a server error."""
    return status is None or status == 429 or status >= 500
