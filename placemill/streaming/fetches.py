"""Streaming jobs that process the fetch log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placemill.operators.ordered import OrderedWindow, next_non_null
from placemill.operators.picks import latest_per_key
from placemill.plans.crawls import filter_by_crawl_kind
from placemill.plans.downloads import ATTEMPT_ORDER, COLLECTOR_ACCEPTS, IS_BLOCKED
from placemill.sources.scratch import stage
from placemill.sources.store import Commit, get_job_store
from placemill.sources.tables import read_table, stream_table
from placemill.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

_MICROS_PER_MINUTE = 60_000_000

# SQL predicates on `fetch_log` rows, valid for both the HTTP and browser clients.
_IS_FAILURE = "((error_kind IS NOT NULL OR http_status >= 400 OR body IS NULL) IS true)"
_IS_SUCCESS = "error_kind IS NULL AND body IS NOT NULL AND (client = 'browser' OR http_status < 400)"


def stream_page_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest successful response body per URL, upserting only newer responses."""
    store = get_job_store(spark, out_dir, "stream_page_store")
    columns = ["url", "fetch_id", "crawl_id", "fetched_at"]
    responses = stream_table(spark, data_dir, "fetch_log", pace.files_per_batch).where(
        _IS_SUCCESS
    )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        latest = latest_per_key(batch, ["url"], ATTEMPT_ORDER)
        if "bodies" in store:
            sort_key = "struct(fetched_at, fetch_id)"
            urls = stage(batch.select("url").distinct())
            stored = store.rows_of("bodies", urls, ["url"]).selectExpr(
                "url", f"{sort_key} AS old"
            )
            latest = latest.join(stored, "url", "left").where(
                f"old IS NULL OR {sort_key} > old"
            )
        pages = latest.selectExpr(
            *columns, "CAST(length(body) AS BIGINT) AS body_chars", "body"
        )
        commit.upsert("bodies", pages, ["url"])

    run_stream(responses.select(*columns, "body"), store, process_batch, pace)
    return store.read("bodies").drop("body")


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    window_minutes: int = 10,
) -> DataFrame:
    """Count successes, timeouts, blocked requests and other failures per client and time window."""
    store = get_job_store(spark, out_dir, "stream_fetch_health")
    outcome_sql = f"""
        CASE WHEN error_kind = 'timeout' THEN 'timeouts'
             WHEN {IS_BLOCKED} THEN 'refused'
             WHEN {_IS_FAILURE} THEN 'other_failures'
             ELSE 'successes' END"""
    outcomes = ("successes", "timeouts", "refused", "other_failures")
    metrics = {
        "requests": "count(*)",
        **{name: f"count_if(outcome = '{name}')" for name in outcomes},
        "mean_elapsed_ms": "avg(elapsed_ms)",
    }
    requests = stream_table(
        spark, data_dir, "fetch_log", pace.files_per_batch
    ).selectExpr(
        "fetch_id", "fetched_at", "client", "elapsed_ms", f"{outcome_sql} AS outcome"
    )
    windows = (
        requests.dropDuplicates(["fetch_id"])
        .groupBy(F.window("fetched_at", f"{window_minutes} minutes"), "client")
        .agg(*(F.expr(f"{aggregate} AS {name}") for name, aggregate in metrics.items()))
        .selectExpr("window.start AS window_start", "client", *metrics)
    )

    def process_batch(updated_windows: DataFrame, commit: Commit) -> None:
        commit.upsert("windows", updated_windows, ["window_start", "client"])

    run_stream(windows, store, process_batch, pace, output_mode="update")
    return store.read("windows")


def match_fallbacks(requests: DataFrame, wait_minutes: int) -> DataFrame:
    """Match each failed HTTP request to the next browser request for its URL within `wait_minutes`.

    Both request types share one ordered window, avoiding a join explosion on heavily retried URLs.
    """
    url_window = OrderedWindow(
        ["crawl_id", "url"], ["fetched_at", "from_browser", "fetch_id"]
    )
    next_browser_request = next_non_null(
        "if(from_browser, struct(fetched_at, fetch_id, has_body), NULL)"
    )
    delay_sql = "unix_micros(upcoming.fetched_at) - unix_micros(fetched_at)"
    fallback_sql = (
        f"if({delay_sql} <= {wait_minutes * _MICROS_PER_MINUTE}, upcoming, NULL)"
    )
    return (
        url_window.scan(url_window.slice(requests), upcoming=next_browser_request)
        .where("NOT from_browser")
        .withColumn("fallback", F.expr(fallback_sql))
        .selectExpr(
            "fetch_id",
            "crawl_id",
            "url",
            "fallback.fetch_id AS fallback_fetch_id",
            """CASE WHEN fallback IS NULL THEN 'no_fallback'
                    WHEN fallback.has_body THEN 'recovered'
                    ELSE 'failed_again' END AS outcome""",
        )
    )


def stream_fallback_match(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    wait_minutes: int = 10,
) -> DataFrame:
    """Match the collector's failed HTTP requests to their browser fallbacks.

    An unmatched failure is written immediately as 'no_fallback' and updated if a fallback arrives.
    """
    store = get_job_store(spark, out_dir, "stream_fallback_match")
    requests = (
        stream_table(spark, data_dir, "fetch_log", pace.files_per_batch)
        .where(f"client = 'browser' OR (client = 'http' AND NOT {COLLECTOR_ACCEPTS})")
        .selectExpr(
            "crawl_id",
            "url",
            *ATTEMPT_ORDER,
            "client = 'browser' AS from_browser",
            "body IS NOT NULL AS has_body",
        )
    )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        crawls = read_table(spark, data_dir, "crawls")
        join_key = ["crawl_id", "url"]
        new_rows = commit.append(
            "requests", filter_by_crawl_kind(batch, crawls, "collect"), key=join_key
        )
        history = new_rows.unionByName(
            store.rows_of("requests", new_rows, join_key)
        ).distinct()
        commit.upsert("pairs", match_fallbacks(history, wait_minutes), ["fetch_id"])

    run_stream(requests, store, process_batch, pace)
    return store.read("pairs")


def merge_sessions(sessions: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each crawl's sessions that overlap or are at most `gap_minutes` apart.

    Sessions starting in the same tumbling window of `gap_minutes` always merge, so they are
    pre-aggregated. This limits the per-crawl window to one row per time bucket, regardless of
    request volume.
    """
    gap_micros = gap_minutes * _MICROS_PER_MINUTE
    aggregates = [
        F.expr("min(session_start) AS session_start"),
        F.expr("max(last_request_at) AS last_request_at"),
        F.expr("sum(requests) AS requests"),
        F.expr("sum(failures) AS failures"),
    ]
    time_buckets = sessions.groupBy(
        "crawl_id", F.window("session_start", f"{gap_minutes} minutes")
    )
    window = Window.partitionBy("crawl_id").orderBy("session_start")
    previous_end = F.max("last_request_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.expr(
        f"unix_micros(session_start) - unix_micros(busy_until) > {gap_micros}"
    )
    return (
        time_buckets.agg(*aggregates)
        .withColumn("busy_until", previous_end)
        .withColumn("session", F.count_if(is_new_session).over(window))
        .groupBy("crawl_id", "session")
        .agg(*aggregates)
        .drop("session")
    )


def stream_fetch_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    gap_minutes: int = 5,
) -> DataFrame:
    """Sessionize each crawl's requests. A late-arriving request may merge two sessions."""
    store = get_job_store(spark, out_dir, "stream_fetch_sessions")
    requests = stream_table(
        spark, data_dir, "fetch_log", pace.files_per_batch
    ).selectExpr(
        "fetch_id",
        "crawl_id",
        "fetched_at AS session_start",
        "fetched_at AS last_request_at",
        "1L AS requests",
        f"if({_IS_FAILURE}, 1L, 0L) AS failures",
    )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        new_rows = stage(batch)
        sessions = new_rows.unionByName(
            store.rows_of("sessions", new_rows, ["crawl_id"])
        )
        commit.upsert("sessions", merge_sessions(sessions, gap_minutes), ["crawl_id"])

    run_stream(
        requests.dropDuplicates(["fetch_id"]).drop("fetch_id"),
        store,
        process_batch,
        pace,
    )
    return store.read("sessions")
