"""First stage of the collector: build numbered lists of place URLs from captured result pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placemill.functions.listing_fields import pager_fields, place_links
from placemill.functions.text import trimmed
from placemill.functions.urls import resolve_url, place_id_of
from placemill.operators.extract import extract
from placemill.operators.joins import skew_join
from placemill.operators.ordered import OrderedWindow, lag_values
from placemill.operators.picks import top_n_per_key
from placemill.settings import DEFAULT_LIMITS, DEFAULT_SITE, Site, WalkLimits
from placemill.sources.exports import format_url_list_line, write_url_lists
from placemill.sources.scratch import stage
from placemill.sources.store import Commit, get_job_store
from placemill.sources.tables import read_table

PAGE_KEY = ["crawl_id", "page_no"]

# Sort key that puts links in capture order across all crawls.
SIGHTING_ORDER = ("captured_at", "crawl_id", "page_no", "link_no")


def read_links(
    pages: DataFrame,
    site: Site,
    keep_cols: Sequence[str] = PAGE_KEY,
    pager: Sequence[str] = (),
    summary: bool = False,
) -> DataFrame:
    """Return each page's `keep_cols`, its absolute place URLs as `links`, and any `pager` fields.

    `summary` adds `first_link` and `link_count`. They aren't derived from `links`, so a job that
    doesn't read that column resolves only one link per page.
    """
    fields = {name: pager_fields(site)[name] for name in pager}
    fields["hrefs"] = place_links(site).all_attrs("href")
    parsed = extract(pages.selectExpr(*keep_cols, "url AS page_url", "html"), fields)
    columns = {"links": _resolve_urls("hrefs")}
    if summary:
        columns["first_link"] = F.get(_resolve_urls(F.slice("hrefs", 1, 1)), 0)
        columns["link_count"] = F.size("hrefs")
    return parsed.withColumns(columns).drop("page_url", "hrefs")


def _resolve_urls(hrefs: Column | str) -> Column:
    return F.transform(
        F.transform(hrefs, trimmed), lambda href: resolve_url(href, "page_url")
    )


def link_sightings(pages: DataFrame, site: Site) -> DataFrame:
    """Return every place link with the `SIGHTING_ORDER` columns, without deduplicating pages."""
    links = _explode_links(read_links(pages, site, [*PAGE_KEY, "captured_at"]), site)
    return links.where("place_id IS NOT NULL")


def _explode_links(pages: DataFrame, site: Site) -> DataFrame:
    links = pages.selectExpr("*", "posexplode(links) AS (link_no, url)").drop("links")
    return links.withColumns(
        {"link_no": F.expr("link_no + 1"), "place_id": place_id_of("url", site)}
    )


def read_walks(
    spark: SparkSession, data_dir: str, site: Site, limits: WalkLimits
) -> DataFrame:
    """Apply `walk_pages` to all crawls in `data_dir`."""
    return walk_pages(
        page_summaries(read_table(spark, data_dir, "listing_pages"), site), limits
    )


def page_summaries(pages: DataFrame, site: Site) -> DataFrame:
    """Return one row per captured page with the fields used by the stop rules."""
    summaries = read_links(
        pages, site, pager=["active_page", "can_advance"], summary=True
    )
    return summaries.dropDuplicates(PAGE_KEY)


def walk_pages(summaries: DataFrame, limits: WalkLimits) -> DataFrame:
    """Return each crawl's pages up to and including the first that triggers a stop rule.

    Adds `step`, `running_links` and `stop_reason`, which is set only on the last page.

    Only a crawl's first pages can qualify, so each task drops the others before the shuffle and
    each window partition has at most `max_pages` + 1 rows, regardless of crawl length.
    """
    crawl_window = Window.partitionBy("crawl_id").orderBy("page_no")
    pages = top_n_per_key(
        summaries, ["crawl_id"], ["page_no"], limits.max_pages + 1, "step"
    )
    stall_window = crawl_window.rowsBetween(1 - limits.stall_repeats, 0)
    window_cols = {
        "next_page": F.lead("active_page").over(crawl_window),
        "next_link": F.lead("first_link").over(crawl_window),
        "recent_links": F.collect_list("first_link").over(stall_window),
        "running_links": F.sum("link_count").over(crawl_window),
    }
    has_advanced = _page_advanced_sql(
        "active_page", "first_link", "next_page", "next_link"
    )
    stop_reason = f"""
        CASE WHEN NOT can_advance THEN 'end'
             WHEN next_page IS NULL THEN 'exhausted'
             WHEN NOT {has_advanced} THEN 'unchanged'
             WHEN step >= {limits.max_pages} THEN 'cap'
             WHEN recent_links = array_repeat(next_link, {limits.stall_repeats}) THEN 'stalled'
        END"""
    preceding_window = crawl_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        pages.withColumns(window_cols)
        .withColumn("stop_reason", F.expr(stop_reason))
        .withColumn("earlier_stops", F.count("stop_reason").over(preceding_window))
        .where("earlier_stops = 0")
        .select(*summaries.columns, "step", "running_links", "stop_reason")
    )


def _page_advanced_sql(page: str, link: str, next_page: str, next_link: str) -> str:
    """Build a SQL predicate for whether a click increased the page number or gave a new first link."""
    return f"({next_page} > {page} OR ({next_link} IS NOT NULL AND NOT {next_link} <=> {link}))"


def numbered_links(walked_pages: DataFrame) -> DataFrame:
    """Explode the pages' links and assign IDs from 1 within each crawl, keeping duplicates."""
    return walked_pages.selectExpr(
        "*", "posexplode(links) AS (position, url)"
    ).selectExpr(
        "crawl_id", "running_links - link_count + position + 1 AS id", "page_no", "url"
    )


def store_url_lists(commit: Commit, walked_pages: DataFrame) -> DataFrame:
    """Write the pages returned by `walk_pages` as a table, and their links as URL list files."""
    metrics = {
        "pages_walked": "count(*)",
        "links_collected": "coalesce(sum(link_count), 0)",
    }
    links = numbered_links(commit.write("walked_pages", walked_pages, **metrics))
    commit.meanwhile(write_url_lists, links, commit.folder("url_lists"))
    return links


def listing_links(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """List the absolute place URLs on every captured result page, numbered in document order."""
    pages = read_links(read_table(spark, data_dir, "listing_pages"), site)
    return _explode_links(pages.dropDuplicates(PAGE_KEY), site)


def pagination_state(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Extract each result page's pagination state, including whether the crawl can advance."""
    pages = read_table(spark, data_dir, "listing_pages").select(*PAGE_KEY, "html")
    return extract(pages, pager_fields(site)).distinct()


def page_changes(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Report whether the page number or first link changed after each pagination click.

    Stop rules are not applied, so this includes pages captured after the collector would stop.
    """
    summaries = page_summaries(read_table(spark, data_dir, "listing_pages"), site)
    crawl_window = OrderedWindow(["crawl_id"], ["page_no"])
    sliced = crawl_window.slice(
        summaries.select(*PAGE_KEY, "active_page", "first_link")
    )
    pages = crawl_window.scan(
        sliced, earlier=lag_values("struct(active_page, first_link)")
    )
    has_advanced = _page_advanced_sql(
        "page_before", "link_before", "active_page", "first_link"
    )
    return pages.selectExpr(
        *PAGE_KEY,
        "inline(earlier) AS (page_before, link_before)",
        "active_page",
        "first_link",
    ).selectExpr("*", f"{has_advanced} AS changed")


def crawl_walk(
    spark: SparkSession,
    data_dir: str,
    site: Site = DEFAULT_SITE,
    limits: WalkLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Apply the collector's stop rules to each crawl, with links per page and the running total."""
    return read_walks(spark, data_dir, site, limits).select(
        *PAGE_KEY,
        "step",
        "active_page",
        "first_link",
        "link_count",
        "running_links",
        "stop_reason",
    )


def crawl_totals(
    spark: SparkSession,
    data_dir: str,
    site: Site = DEFAULT_SITE,
    limits: WalkLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Summarize each crawl: page and link counts, stop reason, and places collected or missed."""
    summaries = page_summaries(read_table(spark, data_dir, "listing_pages"), site)
    place_ids = F.transform("links", lambda link: place_id_of(link, site))
    pages = stage(summaries.withColumn("place_ids", place_ids).drop("links"))

    last_pages = walk_pages(pages.drop("place_ids"), limits).where(
        "stop_reason IS NOT NULL"
    )
    stops = last_pages.selectExpr(
        "crawl_id", "page_no AS last_page", "step", "stop_reason", "running_links"
    )
    first_occurrences = (
        pages.selectExpr(*PAGE_KEY, "explode(array_compact(place_ids)) AS place_id")
        .groupBy("crawl_id", "place_id")
        .agg(F.expr("min(page_no) AS page_no"))
    )
    pages_and_places = first_occurrences.unionByName(
        pages.select(PAGE_KEY), allowMissingColumns=True
    )
    agg_exprs = [
        "count_if(place_id IS NULL) AS pages_captured",
        "CAST(max(step) AS BIGINT) AS pages_walked",
        "max(stop_reason) AS stop_reason",
        "max(running_links) AS links_collected",
        "count(place_id) FILTER (WHERE page_no <= last_page) AS places_collected",
        "count(place_id) FILTER (WHERE page_no > last_page) AS places_missed",
    ]
    by_crawl = skew_join(pages_and_places, stops, ["crawl_id"]).groupBy("crawl_id")
    return by_crawl.agg(*map(F.expr, agg_exprs))


def collect_url_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    limits: WalkLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Build and write a numbered list of place URLs from each crawl's result pages."""
    walked_pages = read_walks(spark, data_dir, site, limits)
    with get_job_store(spark, out_dir, "collect_url_list").commit() as commit:
        links = store_url_lists(commit, walked_pages)
    return links.withColumn("line_text", format_url_list_line())
