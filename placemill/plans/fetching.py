"""Jobs that write and analyse the fetch log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placemill.functions.dates import utc_week
from placemill.functions.head_fields import typed_head_fields
from placemill.functions.urls import place_id_of
from placemill.operators.extract import extract
from placemill.operators.joins import skew_join, bloom_prune
from placemill.operators.ordered import (
    OrderedWindow,
    lead_value,
    number_rows,
    running_total,
)
from placemill.plans.downloads import ATTEMPT_ORDER, DOWNLOADER_ACCEPTS, IS_BLOCKED
from placemill.plans.url_lists import list_entries, read_lines
from placemill.settings import DEFAULT_SITE, Site
from placemill.sources.scratch import stage
from placemill.sources.store import get_job_store, compute_metrics
from placemill.sources.tables import read_table
from placemill.sources.web import FetchPolicy, fetch

DEFAULT_POLICY = FetchPolicy()

# Retry delay buckets, each with its exclusive upper bound in seconds.
WAIT_BUCKETS = {"under_a_minute": 60, "under_ten_minutes": 600, "under_an_hour": 3600}

# The quantile sketch's relative rank error is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def fetch_pages_live(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: FetchPolicy = DEFAULT_POLICY,
    lists_dir: str | None = None,
) -> DataFrame:
    """Fetch the listed URLs from the live site and append the results to the stored fetch log.

    The log is committed in batches, so an interruption or executor loss repeats few requests. A
    rerun fetches only URLs with no successful response in the log. `lists_dir` points to URL list
    files to use instead of `url_lines`, such as those written by `collect_url_list`.
    """
    store = get_job_store(spark, out_dir, "fetch_pages_live")
    url_key = ["crawl_id", "url"]
    urls = (
        list_entries(read_lines(spark, data_dir, lists_dir)).select(url_key).distinct()
    )
    if "fetch_log" in store:
        fetched_urls = store.read("fetch_log").where(DOWNLOADER_ACCEPTS).select(url_key)
        urls = urls.join(fetched_urls, url_key, "left_anti")

    queue = number_rows(urls, url_key, "turn")
    for start in range(1, max(queue.count(), 1) + 1, policy.urls_per_commit):
        batch = queue.where(
            f"turn >= {start} AND turn < {start + policy.urls_per_commit}"
        )
        with store.commit() as commit:
            responses = commit.append("fetch_log", fetch(batch, policy))
            metrics = compute_metrics(
                responses, requests="count(*)", good=f"count_if({DOWNLOADER_ACCEPTS})"
            )
            commit.report = {
                name: store.report.get(name, 0) + n for name, n in metrics.items()
            }
    return store.read("fetch_log")


def fetch_failure_spells(
    spark: SparkSession, data_dir: str, least_failures: int = 3
) -> DataFrame:
    """Find each crawl's streaks of failed requests, which indicate throttling or blocking."""
    requests = (
        read_table(spark, data_dir, "fetch_log")
        .where("client = 'http'")
        .selectExpr(
            "crawl_id",
            *ATTEMPT_ORDER,
            "(error_kind IS NULL AND http_status < 400) IS NOT true AS failed",
            f"{IS_BLOCKED} AS refused",
        )
        .distinct()
    )
    crawl_window = OrderedWindow(["crawl_id"], ATTEMPT_ORDER)
    # Gaps and islands: failures in the same streak share a running count of successes.
    ordered = crawl_window.scan(
        crawl_window.slice(requests),
        spell=running_total("if(failed, 0, 1)"),
        next_at=lead_value("fetched_at"),
    )
    aggs = [
        "min(struct(fetched_at, fetch_id)).fetch_id AS first_fetch_id",
        "min(fetched_at) AS started_at",
        "max(fetched_at) AS ended_at",
        "count(*) AS failures",
        "count_if(refused) AS refused",
        "max_by(next_at, struct(fetched_at, fetch_id)) AS recovered_at",
    ]
    streaks = (
        ordered.where("failed").groupBy("crawl_id", "spell").agg(*map(F.expr, aggs))
    )
    return streaks.where(f"failures >= {least_failures}").drop("spell")


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retry success rates from the fetch log, by failure type and retry delay.

    The retry of a failed plain HTTP request is the next such request for the same crawl and URL.
    """
    failure_expr = f"""
        CASE WHEN {DOWNLOADER_ACCEPTS} THEN NULL
             WHEN error_kind IS NOT NULL THEN error_kind
             WHEN {IS_BLOCKED} THEN 'refused'
             WHEN http_status >= 500 THEN 'server_error'
             WHEN http_status >= 400 THEN 'client_error'
             ELSE 'no_answer' END"""
    requests = read_table(spark, data_dir, "fetch_log").where("client = 'http'")
    attempts = requests.selectExpr(
        "crawl_id", "url", *ATTEMPT_ORDER, f"{failure_expr} AS failure"
    )
    url_window = OrderedWindow(["crawl_id", "url"], ATTEMPT_ORDER)
    ordered = url_window.scan(
        url_window.slice(attempts.distinct()),
        retry=lead_value("struct(fetched_at, failure)"),
    )
    wait_seconds = (
        "(unix_micros(retry.fetched_at) - unix_micros(fetched_at)) DIV 1000000"
    )
    when_clauses = " ".join(
        f"WHEN {wait_seconds} < {limit} THEN '{name}'"
        for name, limit in WAIT_BUCKETS.items()
    )
    wait_bucket = f"CASE WHEN retry IS NULL THEN 'not_retried' {when_clauses} ELSE 'longer' END AS wait"
    return (
        ordered.where("failure IS NOT NULL")
        .groupBy("failure", F.expr(wait_bucket))
        .agg(
            F.expr("count(*) AS failures"),
            F.expr(
                "count_if(retry IS NOT NULL AND retry.failure IS NULL) AS recovered"
            ),
        )
        .selectExpr("*", "recovered / failures AS recovered_share")
    )


def closed_places(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """List the places that have returned 404 or 410 since their last successful page load.

    A load is successful if either client received a page whose canonical link identifies a place;
    block pages and closure notices don't count. The master table never deletes places, so use
    this result to identify the rows to retire.
    """
    responses = (
        read_table(spark, data_dir, "fetch_log")
        .withColumns(
            {"place_id": place_id_of("url", site), "attempt": F.struct(*ATTEMPT_ORDER)}
        )
        .where("error_kind IS NULL AND place_id IS NOT NULL")
    )
    not_found_responses = responses.where("http_status IN (404, 410)")
    not_found_attempts = stage(
        not_found_responses.select("place_id", "attempt").distinct()
    )
    bodies = responses.where("body IS NOT NULL AND coalesce(http_status, 200) < 400")
    candidates = bloom_prune(
        bodies.selectExpr("place_id", "attempt", "body AS html"),
        not_found_attempts,
        ["place_id"],
    )
    successful_loads = extract(
        candidates, {"shown": typed_head_fields(site)["place_id"]}
    ).where("shown IS NOT NULL")
    latest_loads = successful_loads.groupBy("place_id").agg(
        F.expr("max(attempt) AS ok")
    )
    aggs = [
        "max(ok.fetched_at) AS last_loaded_at",
        "min(attempt.fetched_at) AS gone_since",
        "count(*) AS gone_answers",
    ]
    failures_since_load = skew_join(
        not_found_attempts, latest_loads, ["place_id"]
    ).where("ok IS NULL OR attempt > ok")
    return failures_since_load.groupBy("place_id").agg(*map(F.expr, aggs))


def approx_fetch_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 request latency per week and client."""
    timed_requests = read_table(spark, data_dir, "fetch_log").where(
        "elapsed_ms IS NOT NULL"
    )
    requests = timed_requests.select(
        "fetch_id", utc_week("fetched_at").alias("week_start"), "client", "elapsed_ms"
    )
    quantiles = (
        f"approx_percentile(elapsed_ms, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    aggs = [
        "count(*) AS requests",
        "max(elapsed_ms) AS max_ms",
        *(
            f"{quantiles}[{i}] AS {name}"
            for i, name in enumerate(["p50_ms", "p90_ms", "p99_ms"])
        ),
    ]
    return requests.distinct().groupBy("week_start", "client").agg(*map(F.expr, aggs))
