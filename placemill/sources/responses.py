"""Response sources that resolve URLs from a table of recorded responses or from the live site."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from placemill.operators.joins import bloom_prune
from placemill.sources.web import FetchPolicy, fetch

REQUEST_KEY = ["crawl_id", "url"]


class ResponseSource(NamedTuple):
    """A source whose `answer` maps distinct (crawl_id, url) rows to html, captured_at and reason.

    `html` is null if and only if the request failed, in which case `reason` describes the failure.
    If `is_free` is true, requests are cheap enough for a job to issue them speculatively.
    """

    answer: Callable[[DataFrame], DataFrame]
    is_free: bool


def recorded_source(captures: DataFrame) -> ResponseSource:
    """Create a source backed by recorded responses with the `probe_pages` schema.

    Rows with the same (crawl_id, url) are treated as duplicates.
    """

    def lookup_responses(requests: DataFrame) -> DataFrame:
        recorded = bloom_prune(captures, requests, REQUEST_KEY).dropDuplicates(
            REQUEST_KEY
        )
        reason_sql = """
            CASE WHEN is_known IS NULL THEN 'no response was recorded'
                 WHEN html IS NULL THEN 'the response has no page' END"""
        responses = requests.join(
            recorded.selectExpr("*", "true AS is_known"), REQUEST_KEY, "left"
        )
        return responses.selectExpr(
            *REQUEST_KEY, "html", "captured_at", f"{reason_sql} AS reason"
        )

    return ResponseSource(lookup_responses, is_free=True)


def live_source(policy: FetchPolicy) -> ResponseSource:
    """Create a source that fetches from the live site. HTTP errors fail regardless of the body."""

    def fetch_responses(requests: DataFrame) -> DataFrame:
        reason_sql = """
            CASE WHEN error_kind IS NOT NULL THEN concat_ws(': ', error_kind, error)
                 WHEN http_status >= 400 THEN concat('status ', http_status) END"""
        responses = fetch(requests, policy).selectExpr("*", f"{reason_sql} AS reason")
        html_sql = "if(reason IS NULL, body, NULL) AS html"
        return responses.selectExpr(
            *REQUEST_KEY, html_sql, "fetched_at AS captured_at", "reason"
        )

    return ResponseSource(fetch_responses, is_free=False)
