"""The downloader and the collector's download stage: select a response per link and store it.

Responses are evaluated on a narrow projection. Page bodies are joined back afterwards by log row
address, which avoids shuffling them just to deduplicate.
"""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placemill.functions.body_fields import (
    COLLECTOR_TAG_PATTERN,
    DOWNLOADER_TAG_PATTERN,
    HEADING,
    extract_raw_heading,
)
from placemill.functions.text import single_spaced
from placemill.functions.urls import page_filename
from placemill.operators.extract import extract
from placemill.operators.joins import skew_join, bloom_prune
from placemill.operators.picks import latest_per_key
from placemill.plans.crawls import crawl_ids_of_kind, filter_by_crawl_kind
from placemill.plans.listing import (
    numbered_links,
    page_summaries,
    store_url_lists,
    walk_pages,
)
from placemill.plans.url_lists import list_entries, read_lines
from placemill.settings import DEFAULT_LIMITS, DEFAULT_SITE, Site, WalkLimits
from placemill.sources.exports import write_metadata
from placemill.sources.scratch import stage
from placemill.sources.store import Commit, get_job_store, observed
from placemill.sources.tables import FILE_ID, ROW_ADDRESS, NothingWritten, read_table

# Sort key for a URL's fetch attempts; later attempts supersede earlier ones.
ATTEMPT_ORDER = ("fetched_at", "fetch_id")

# SQL predicates on `fetch_log`. The downloader accepts any response that is not an HTTP error; the
# collector requires status 200 and otherwise falls back to the browser.
DOWNLOADER_ACCEPTS = (
    "((error_kind IS NULL AND http_status < 400 AND body IS NOT NULL) IS true)"
)
COLLECTOR_ACCEPTS = (
    "((error_kind IS NULL AND http_status = 200 AND body IS NOT NULL) IS true)"
)
IS_BLOCKED = "((http_status IN (403, 429, 503)) IS true)"

ERROR_LENGTH = 100
SHORT_ERROR_LENGTH = 50
DOWNLOAD_ERRORS_SHOWN = 10

_METADATA_COLUMNS = ("crawl_id", "id", "filename", "url", "quick_name")
_RESPONSE_COLUMNS = ("fetch_id", "log_row")


def assess_downloads(entries: DataFrame, fetch_log: DataFrame, site: Site) -> DataFrame:
    """Return the outcome and log row address of each list entry's latest plain HTTP request."""
    failure_expr = f"""
        CASE WHEN {DOWNLOADER_ACCEPTS} THEN NULL
             WHEN error_kind = 'timeout' THEN 'timeout'
             WHEN error != '' THEN left(error, {ERROR_LENGTH})
             WHEN http_status >= 400 THEN concat('HTTP status ', http_status)
             ELSE 'no usable response' END"""
    requests = (
        fetch_log.where("client = 'http'")
        .withColumn(
            "heading", extract_raw_heading("body", DOWNLOADER_TAG_PATTERN, site)
        )
        .withColumns({"failure": F.expr(failure_expr), "log_row": F.expr(ROW_ADDRESS)})
        .select("crawl_id", "url", *ATTEMPT_ORDER, "failure", "heading", "log_row")
    )
    latest_attempts = latest_per_key(requests, ["crawl_id", "url"], ATTEMPT_ORDER)
    return (
        skew_join(entries, latest_attempts, ["crawl_id", "url"])
        .withColumn("filename", page_filename("id", site))
        .selectExpr("*", "if(fetch_id IS NULL, 'never requested', failure) AS error")
        .selectExpr(
            *entries.columns,
            "if(error IS NULL, 'success', 'error') AS status",
            "error",
            "if(error IS NULL, filename, NULL) AS filename",
            "if(error IS NULL, heading, NULL) AS quick_name",
            *_RESPONSE_COLUMNS,
        )
    )


def choose_responses(links: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Return (crawl_id, id, source, url) and the selected response's log row for each link."""
    requests = fetch_log.selectExpr(
        "crawl_id",
        "url",
        "client",
        f"""struct(fetched_at, fetch_id, final_url, {ROW_ADDRESS} AS log_row,
            if(client = 'http', {COLLECTOR_ACCEPTS}, body IS NOT NULL) AS usable) AS attempt""",
    )
    latest_attempts = requests.groupBy("crawl_id", "url").agg(
        F.expr("max(attempt) FILTER (WHERE client = 'http') AS http"),
        F.expr("max(attempt) FILTER (WHERE client = 'browser') AS browser"),
    )
    return (
        skew_join(links, latest_attempts, ["crawl_id", "url"])
        .selectExpr(
            "*",
            "if(http.usable, 'http', if(browser.usable, 'browser', 'failed')) source",
        )
        .selectExpr(
            "*",
            "CASE source WHEN 'http' THEN http WHEN 'browser' THEN browser END kept",
        )
        .selectExpr(
            "crawl_id",
            "id",
            "source",
            "if(source = 'browser', coalesce(browser.final_url, url), url) AS url",
            *(f"kept.{name}" for name in _RESPONSE_COLUMNS),
        )
    )


def store_collected_pages(
    commit: Commit, links: DataFrame, fetch_log: DataFrame, site: Site
) -> DataFrame:
    """Store pages and metadata for links with a usable response, and return one row per link."""
    metrics = {"downloaded": "count(fetch_id)", "errors": "count_if(source != 'http')"}
    choices = commit.write("choices", choose_responses(links, fetch_log), **metrics)
    chosen = choices.where("source != 'failed'").withColumn(
        "filename", page_filename("id", site)
    )
    columns = ["crawl_id", "id", "source", "url", "filename"]
    pages = _store_bodies(commit, chosen, fetch_log).selectExpr(
        *columns,
        "CAST(content AS STRING) AS html",
        "CAST(length(html) AS BIGINT) AS body_chars",
    )

    # Browser responses use the heading as rendered; plain HTTP responses take it from the raw HTML.
    rendered_heading = {
        "quick_name": HEADING.then(single_spaced).default(site.unknown_name)
    }
    browser_pages = extract(
        pages.where("source = 'browser'"), rendered_heading, trim=False
    )
    http_pages = pages.where("source = 'http'").withColumn(
        "quick_name", extract_raw_heading("html", COLLECTOR_TAG_PATTERN, site)
    )
    metadata = _store_metadata(
        commit, http_pages.drop("html").unionByName(browser_pages)
    )
    failed_links = choices.where("source = 'failed'")
    results = metadata.unionByName(failed_links, allowMissingColumns=True)
    return results.select(*columns, "quick_name", "body_chars")


def _store_bodies(commit: Commit, chosen: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Join `chosen` to its response bodies and write a `page_files` table for the parsing jobs."""
    bodies = fetch_log.selectExpr(
        "fetch_id",
        f"{ROW_ADDRESS} AS log_row",
        "binary(body) AS content",
        "fetched_at AS saved_at",
    )
    pages = skew_join(
        chosen,
        bloom_prune(bodies, chosen, _RESPONSE_COLUMNS),
        _RESPONSE_COLUMNS,
        "inner",
    ).drop("log_row")
    return commit.write("page_files", pages.selectExpr(f"{FILE_ID} AS file_id", "*"))


def _store_metadata(commit: Commit, entries: DataFrame) -> DataFrame:
    null_timestamp = F.expr("CAST(NULL AS TIMESTAMP)")
    metadata = commit.write(
        "page_metadata", entries.withColumn("collected_at", null_timestamp)
    )
    commit.meanwhile(
        write_metadata,
        metadata.select(*_METADATA_COLUMNS),
        commit.folder("metadata_json"),
    )
    return metadata


def download_outcomes(
    spark: SparkSession, data_dir: str, site: Site, lists_dir: str | None = None
) -> DataFrame:
    """Run `assess_downloads` on the URL lists in `lists_dir`, or all downloader crawls if unset."""
    lines = read_lines(spark, data_dir, lists_dir)
    if lists_dir is None:
        lines = filter_by_crawl_kind(
            lines, read_table(spark, data_dir, "crawls"), "download"
        )
    return assess_downloads(
        list_entries(lines), read_table(spark, data_dir, "fetch_log"), site
    )


def collector_walks(
    spark: SparkSession, data_dir: str, site: Site, limits: WalkLimits
) -> DataFrame:
    """Run `walk_pages` on the collector crawls, pruning other crawls' pages at scan time."""
    crawls = read_table(spark, data_dir, "crawls")
    pages = read_table(spark, data_dir, "listing_pages")
    candidates = bloom_prune(pages, crawl_ids_of_kind(crawls, "collect"), ["crawl_id"])
    return walk_pages(
        filter_by_crawl_kind(page_summaries(candidates, site), crawls, "collect"),
        limits,
    )


def download_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    lists_dir: str | None = None,
) -> DataFrame:
    """Run the downloader: validate each listed URL's response and store the pages with metadata.

    If a list has duplicate IDs, the page from the later line is stored under that filename.
    `lists_dir` overrides the input with URL list files, such as those from `resume_download`.
    """
    assessed = download_outcomes(spark, data_dir, site, lists_dir)
    fetch_log = read_table(spark, data_dir, "fetch_log")
    report: dict = {}
    with observed(
        assessed, report, successes="count(filename)", errors="count(error)"
    ) as instrumented:
        outcomes = stage(instrumented)
    if not any(report.values()):
        warnings.warn(
            "nothing written: no URL list to download has a valid line", NothingWritten
        )
        return outcomes.drop(*_RESPONSE_COLUMNS)

    successes = outcomes.where("status = 'success'")
    responses = successes.select("crawl_id", "filename", "line_no", *_RESPONSE_COLUMNS)
    chosen = latest_per_key(responses, ["crawl_id", "filename"], ["line_no"])
    errors = outcomes.where("status = 'error'").orderBy("crawl_id", "id", "line_no")
    error_messages = errors.selectExpr(
        "crawl_id", "id", f"left(error, {SHORT_ERROR_LENGTH}) AS message"
    )
    with get_job_store(spark, out_dir, "download_pages").commit() as commit:
        commit.meanwhile(_store_bodies, commit, chosen, fetch_log)
        commit.report |= report
        _store_metadata(commit, successes.select(*_METADATA_COLUMNS))
        commit.report["first_errors"] = [
            row.asDict() for row in error_messages.take(DOWNLOAD_ERRORS_SHOWN)
        ]
    return outcomes.drop(*_RESPONSE_COLUMNS)


def collect_and_download(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    limits: WalkLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run the collector: list the links and store each HTTP response or its browser fallback."""
    walked_pages = collector_walks(spark, data_dir, site, limits)
    with get_job_store(spark, out_dir, "collect_and_download").commit() as commit:
        links = store_url_lists(commit, walked_pages)
        return store_collected_pages(
            commit, links, read_table(spark, data_dir, "fetch_log"), site
        )


def download_summary(
    spark: SparkSession,
    data_dir: str,
    site: Site = DEFAULT_SITE,
    limits: WalkLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Count downloads and errors per crawl. A successful browser fallback counts as both."""
    downloads = download_outcomes(spark, data_dir, site).selectExpr(
        "crawl_id", "if(status = 'success', 'http', 'failed') AS source"
    )
    links = numbered_links(collector_walks(spark, data_dir, site, limits))
    collector_responses = choose_responses(
        links, read_table(spark, data_dir, "fetch_log")
    )
    aggs = [
        "count(*) AS tasks",
        "count_if(source != 'failed') AS downloaded",
        "count_if(source != 'http') AS errors",
        "count_if(source = 'browser') AS recovered",
    ]
    tasks = downloads.union(collector_responses.select("crawl_id", "source"))
    counts = tasks.groupBy("crawl_id").agg(*map(F.expr, aggs))
    crawls = read_table(spark, data_dir, "crawls").where(
        "kind IN ('download', 'collect')"
    )
    return crawls.select("crawl_id", "kind").join(counts, "crawl_id", "left").fillna(0)
