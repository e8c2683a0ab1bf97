"""Fetch URLs on the executors and record each response or error as a fetch log row."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import OpenerDirector, Request, build_opener

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from placemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

_RESPONSE_SCHEMA = pa.schema(
    {
        "crawl_id": pa.int64(),
        "url": pa.string(),
        "client": pa.string(),
        "http_status": pa.int32(),
        "final_url": pa.string(),
        "body": pa.string(),
        "error_kind": pa.string(),
        "error": pa.string(),
        "elapsed_ms": pa.int32(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "logged_at": pa.timestamp("us", "UTC"),
    }
)
_URLS_PER_BATCH = 256


@dataclass(frozen=True)
class FetchPolicy:
    """HTTP fetch settings. At most `tasks` * `threads_per_task` requests run concurrently."""

    timeout_seconds: float = 15
    tasks: int = 8
    threads_per_task: int = 2
    urls_per_commit: int = 100_000
    user_agent: str = "placemill"
    opener: Callable[[], OpenerDirector] = build_opener


def fetch(urls: DataFrame, policy: FetchPolicy) -> DataFrame:
    """Fetch each (crawl_id, url). Every evaluation refetches, so write the result before use."""
    partitioned = urls.select("crawl_id", "url").repartition(
        policy.tasks, "crawl_id", "url"
    )
    responses = partitioned.mapInArrow(
        partial(_fetch_batches, policy), from_arrow_schema(_RESPONSE_SCHEMA)
    )
    return responses.selectExpr("xxhash64(crawl_id, url, fetched_at) AS fetch_id", "*")


def _fetch_batches(
    policy: FetchPolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    client = _HttpClient(policy)
    with ThreadPoolExecutor(policy.threads_per_task) as pool:
        for batch in batches:
            for offset in range(0, batch.num_rows, _URLS_PER_BATCH):
                rows = pool.map(
                    client.record, batch.slice(offset, _URLS_PER_BATCH).to_pylist()
                )
                yield pa.RecordBatch.from_pylist(list(rows), _RESPONSE_SCHEMA)


class _HttpClient:
    def __init__(self, policy: FetchPolicy) -> None:
        self._policy = policy
        self._opener = policy.opener()

    def record(self, request: dict) -> dict:
        fetched_at = datetime.now(UTC)
        start_time = time.monotonic()
        try:
            result = self._get(request["url"])
        except (OSError, HTTPException, ValueError, LookupError) as exc:
            cause = getattr(exc, "reason", exc)
            result = {"error_kind": _classify_error(cause), "error": str(cause)}
        return {
            **request,
            **result,
            "client": "http",
            "elapsed_ms": int((time.monotonic() - start_time) * 1000),
            "fetched_at": fetched_at,
            "logged_at": datetime.now(UTC),
        }

    def _get(self, url: str) -> dict:
        # URL lists are edited by hand, and a 'file:' URL must not read from the executor's disk.
        if urlsplit(url).scheme not in ("http", "https"):
            raise ValueError("not a web address")

        encoded_url = quote(url, safe="%/:?#[]@!$&'()*+,;=")
        request = Request(encoded_url, headers={"User-Agent": self._policy.user_agent})
        try:
            response = self._opener.open(request, timeout=self._policy.timeout_seconds)
        except HTTPError as error_response:
            response = error_response
        with response:
            body = response.read().decode(
                response.headers.get_content_charset("utf-8"), "replace"
            )
            return {
                "http_status": response.status,
                "final_url": response.url,
                "body": body,
            }


def _classify_error(cause: object) -> str:
    if isinstance(cause, TimeoutError):
        return "timeout"
    return "connection" if isinstance(cause, OSError) else "other"
