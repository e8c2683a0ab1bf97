"""Streaming jobs that process result pages as they are captured."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placemill.operators.ordered import OrderedWindow, lag_values, running_total
from placemill.operators.picks import earliest_per_key
from placemill.plans.crawls import with_city
from placemill.plans.listing import PAGE_KEY, SIGHTING_ORDER, link_sightings, read_links
from placemill.settings import DEFAULT_LIMITS, DEFAULT_SITE, Site, WalkLimits
from placemill.sources.scratch import stage
from placemill.sources.store import Commit, get_job_store
from placemill.sources.tables import read_table, stream_table
from placemill.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


def detect_stalls(pages: DataFrame, repeats: int) -> DataFrame:
    """Find each crawl's first page with the same first link as the previous `repeats` pages."""
    crawl_window = OrderedWindow(["crawl_id"], ["page_no"])
    windowed = crawl_window.scan(
        crawl_window.slice(pages.distinct()),
        earlier_links=lag_values("first_link", repeats),
        links_through=running_total("link_count"),
    )
    is_stalled = f"first_link IS NOT NULL AND earlier_links = array_repeat(first_link, {repeats})"
    crawl_stats = windowed.groupBy("crawl_id").agg(
        F.expr("count(*) AS pages_seen"),
        F.expr("sum(link_count) AS all_links"),
        F.expr(
            f"""min(struct(page_no, first_link, links_through - link_count AS links_before))
                FILTER (WHERE {is_stalled}) AS stall"""
        ),
    )
    return crawl_stats.selectExpr(
        "crawl_id",
        "pages_seen",
        "stall.page_no AS stall_page_no",
        "stall.first_link AS stall_link",
        "coalesce(stall.links_before, all_links) AS links_before_stall",
    )


def stream_stall_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    limits: WalkLimits = DEFAULT_LIMITS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Monitor running crawls for stalls, where consecutive pages repeat the same first link.

    A late-arriving page can create or invalidate a stall, so a summary of every page is stored and
    stalls are recomputed from those summaries for the crawls in each batch.
    """
    store = get_job_store(spark, out_dir, "stream_stall_alerts")
    captures = stream_table(spark, data_dir, "listing_pages", pace.files_per_batch)
    pages = read_links(captures, site).selectExpr(
        *PAGE_KEY, "get(links, 0) AS first_link", "size(links) AS link_count"
    )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        new_rows = commit.append("page_summaries", batch, key=["crawl_id"])
        stored = store.rows_of("page_summaries", new_rows, ["crawl_id"])
        commit.upsert(
            "crawls",
            detect_stalls(new_rows.unionByName(stored), limits.stall_repeats),
            ["crawl_id"],
        )

    run_stream(pages, store, process_batch, pace)
    return store.read("crawls")


def stream_new_places(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a download queue deduplicated by place, keeping the earliest link to each.

    Each batch upserts only places that are new or were seen earlier than their queued entry.
    """
    store = get_job_store(spark, out_dir, "stream_new_places")
    captures = stream_table(spark, data_dir, "listing_pages", pace.files_per_batch)
    key = ["place_id"]

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        sightings = batch.select(
            *key, F.struct(*SIGHTING_ORDER).alias("sighting"), "url"
        )
        earliest = stage(earliest_per_key(sightings, key, ["sighting"]))
        queued = store.rows_of("queue", earliest, key).selectExpr(
            *key, "sighting AS queued"
        )
        updates = earliest.join(queued, key, "left").where(
            "queued IS NULL OR sighting < queued"
        )
        entries = updates.select(*earliest.columns, "sighting.crawl_id")
        commit.upsert(
            "queue", with_city(entries, read_table(spark, data_dir, "crawls")), key
        )

    run_stream(link_sightings(captures, site), store, process_batch, pace)
    return store.read("queue").selectExpr(
        "place_id", "sighting.captured_at AS first_seen", "crawl_id", "url", "city_id"
    )
