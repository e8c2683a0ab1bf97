"""Fetch paginated search results by numbered URL, without browser automation."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placemill.functions.listing_fields import place_links
from placemill.operators.extract import extract
from placemill.plans.fetching import DEFAULT_POLICY
from placemill.plans.probes import PARAMETER_PAGING, PATH_PAGING, page_urls
from placemill.settings import DEFAULT_SITE, Site
from placemill.sources.responses import (
    REQUEST_KEY,
    ResponseSource,
    live_source,
    recorded_source,
)
from placemill.sources.scratch import stage, staging_scope
from placemill.sources.store import get_job_store
from placemill.sources.tables import read_table
from placemill.sources.web import FetchPolicy

_SERIES_KEY = ["crawl_id", "series"]
_REQUEST_COLUMNS = [*_SERIES_KEY, "page_label", "url"]
_OUTCOME_COLUMNS = [
    *_REQUEST_COLUMNS,
    "status",
    "link_count",
    "html_chars",
    "captured_at",
]


@dataclass(frozen=True)
class Paging:
    """Pagination settings: the URL suffixes that precede the page number, and the page limits.

    Path pagination starts at 1 and stops at the first page without place links.
    Query parameter pagination starts at 0 and always requests every page.
    """

    path: str = PATH_PAGING
    path_pages: int = 20
    parameter: str = PARAMETER_PAGING
    parameter_pages: int = 5

    def __post_init__(self) -> None:
        if (
            self.path == self.parameter
            or min(self.path_pages, self.parameter_pages) < 1
        ):
            raise ValueError(
                "the two URL forms must differ, and each needs at least one page"
            )


DEFAULT_PAGING = Paging()


def fetch_numbered_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    paging: Paging = DEFAULT_PAGING,
    source: ResponseSource | str = "recorded",
    policy: FetchPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Fetch each probe search's result pages by number and store them for the pagination probes.

    `source` is 'recorded' to replay `probe_pages` from `data_dir`, 'live' to fetch from the site
    using `policy`, or a custom `ResponseSource`. Returns one row per request made, with status
    'links', 'empty' or 'failed'. Pages are written to `probe_pages`, and failures with their
    reasons to `failed_requests`; a rerun overwrites both.
    """
    if source == "recorded":
        source = recorded_source(read_table(spark, data_dir, "probe_pages"))
    elif source == "live":
        source = live_source(policy)
    elif isinstance(source, str):
        raise ValueError(f"the source is 'recorded' or 'live', not {source!r}")

    planned = planned_requests(read_table(spark, data_dir, "crawls"), paging)
    with staging_scope(spark), get_job_store(
        spark, out_dir, "fetch_numbered_pages"
    ).commit() as commit:
        responses = reduce(
            DataFrame.union, _fetch_in_rounds(stage(planned), source, site)
        )
        failures = responses.where("status = 'failed'").select(
            *_REQUEST_COLUMNS, "reason"
        )
        pages = responses.where("status != 'failed'").select(
            *REQUEST_KEY, "html", "captured_at"
        )
        commit.meanwhile(commit.write, "failed_requests", failures)
        commit.meanwhile(commit.write, "probe_pages", pages)
        metrics = {
            status: f"count_if(status = '{status}')"
            for status in ("links", "empty", "failed")
        }
        return commit.write(
            "requests",
            responses.select(_OUTCOME_COLUMNS),
            requests="count(*)",
            **metrics,
        )


def planned_requests(crawls: DataFrame, paging: Paging) -> DataFrame:
    """Return all candidate requests for the probe crawls: crawl_id, page_label, url, series."""
    path_urls = page_urls(crawls, paging.path, 1, paging.path_pages)
    param_urls = page_urls(crawls, paging.parameter, 0, paging.parameter_pages)
    return path_urls.selectExpr("*", "'path' series").union(
        param_urls.selectExpr("*", "'param'")
    )


def _fetch_in_rounds(
    pending: DataFrame, source: ResponseSource, site: Site
) -> Iterator[DataFrame]:
    """Yield responses one round at a time, staging each to limit refetching on executor loss.

    All searches advance together. A round fetches the next page of each active path series. If
    `source.is_free`, it fetches all pages at once and drops those past the end of the series.
    """
    page_label = 0
    while page_label == 0 or not pending.isEmpty():
        page_label += 1
        in_current_round = F.expr(
            f"{source.is_free} OR series = 'param' OR page_label = {page_label}"
        )
        responses = stage(
            _fetch_and_classify(pending.where(in_current_round), source, site)
        )
        terminal_pages = responses.where(
            "series = 'path' AND status != 'links'"
        ).groupBy(_SERIES_KEY)
        last_labels = terminal_pages.agg(F.min("page_label").alias("last_label"))
        yield responses.join(last_labels, _SERIES_KEY, "left").where(
            "(page_label > last_label) IS NOT true"
        )
        pending = stage(
            pending.where(~in_current_round).join(last_labels, _SERIES_KEY, "left_anti")
        )


def _fetch_and_classify(
    requests: DataFrame, source: ResponseSource, site: Site
) -> DataFrame:
    responses = requests.join(source.answer(requests.select(REQUEST_KEY)), REQUEST_KEY)
    link_fields = {"links": place_links(site).count()}
    return extract(responses.selectExpr("*", "html AS page"), link_fields).selectExpr(
        *requests.columns,
        "if(page IS NULL, 'failed', if(links > 0, 'links', 'empty')) AS status",
        "if(page IS NULL, NULL, links) AS link_count",
        "bigint(length(page)) AS html_chars",
        "if(page IS NULL, NULL, captured_at) AS captured_at",
        "page AS html",
        "reason",
    )
