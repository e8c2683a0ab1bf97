"""Checks of URL-based pagination, used to estimate the size of a search before it is crawled."""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placemill.functions.listing_fields import place_links
from placemill.functions.urls import place_id_of
from placemill.operators.extract import extract
from placemill.plans.listing import read_links
from placemill.settings import DEFAULT_SITE, Site
from placemill.sources.tables import read_table

PATH_PAGING = "/page/"
PARAMETER_PAGING = "?p="

# Assumed minimum and maximum number of places on a full result page.
PLACES_PER_PAGE = (10, 15)

_PAGE_KEY = ["crawl_id", "url"]


def page_urls(
    crawls: DataFrame, paging: str, start_index: int, num_pages: int
) -> DataFrame:
    """Build the first `num_pages` URLs of each probe crawl. `page_label` always starts at 1."""
    probes = crawls.where("kind = 'probe'").selectExpr(
        "crawl_id", "base_url", f"explode(sequence(1, {num_pages})) AS page_label"
    )
    page_no = F.expr(f"CAST(page_label - 1 + {start_index} AS STRING)")
    return probes.withColumn("url", F.concat("base_url", F.lit(paging), page_no)).drop(
        "base_url"
    )


def probe_page_count(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE, max_pages: int = 20
) -> DataFrame:
    """Count each search's result pages before the first empty one, and estimate its place count."""
    captures = _read_captures(spark, data_dir, PATH_PAGING)
    link_counts = extract(captures, {"links": place_links(site).count()}).distinct()
    expected_urls = page_urls(
        read_table(spark, data_dir, "crawls"), PATH_PAGING, 1, max_pages
    )
    counts_sql = "sort_array(collect_list(struct(page_label, coalesce(links, 0) AS links))).links"
    min_per_page, max_per_page = PLACES_PER_PAGE
    return (
        expected_urls.join(link_counts, _PAGE_KEY, "left")
        .groupBy("crawl_id")
        .agg(F.expr(f"array_append({counts_sql}, 0) AS links"))
        .selectExpr("*", "CAST(array_position(links, 0) - 1 AS INT) AS page_count")
        .selectExpr(
            "crawl_id",
            "page_count",
            "aggregate(slice(links, 1, page_count), 0L, (total, n) -> total + n) AS link_count",
            f"page_count * {min_per_page} AS estimate_low",
            f"page_count * {max_per_page} AS estimate_high",
            f"page_count = {max_pages} AS capped",
        )
    )


def probe_param_paging(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE, max_pages: int = 5
) -> DataFrame:
    """Check query parameter pagination: report each probed page's link count and first 3 links."""
    page_links = read_links(
        _read_captures(spark, data_dir, PARAMETER_PAGING), site, _PAGE_KEY
    ).selectExpr(*_PAGE_KEY, "size(links) AS link_count", "slice(links, 1, 3) AS links")
    expected_urls = page_urls(
        read_table(spark, data_dir, "crawls"), PARAMETER_PAGING, 0, max_pages
    )
    return expected_urls.join(page_links.distinct(), _PAGE_KEY, "left").selectExpr(
        "crawl_id",
        "page_label",
        "url",
        "link_count IS NOT NULL AS captured",
        "coalesce(link_count, 0) AS link_count",
        *(f"get(links, {n - 1}) AS link_{n}" for n in (1, 2, 3)),
    )


def paging_method_check(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Check whether numbered URLs return distinct pages, per search and pagination method.

    A site that ignores the page number returns the same first place for every URL. All captured
    page numbers are included, deduplicated by numeric value.
    """
    probes = read_table(spark, data_dir, "crawls").where("kind = 'probe'")
    methods_sql = f"stack(2, 'path', '{PATH_PAGING}', 'parameter', '{PARAMETER_PAGING}') (method, paging)"
    methods = probes.selectExpr("*", methods_sql).withColumn(
        "stem", F.concat("base_url", "paging")
    )
    pages = read_links(
        read_table(spark, data_dir, "probe_pages"), site, _PAGE_KEY
    ).select(
        "crawl_id",
        F.rtrim("url", F.lit(string.digits)).alias("stem"),
        F.expr("try_cast(substr(url, length(stem) + 1) AS BIGINT) AS number"),
        place_id_of(F.get("links", 0), site).alias("first_place"),
    )
    by_page_no = pages.where("number IS NOT NULL").groupBy("crawl_id", "stem", "number")
    first_places = by_page_no.agg(F.expr("min(first_place) AS first_place"))
    verdict_sql = """
        CASE WHEN pages_with_places < 2 THEN 'untested'
             WHEN first_places = 1 THEN 'ignored'
             WHEN first_places < pages_with_places THEN 'repeats'
             ELSE 'works' END"""
    return (
        methods.join(first_places, ["crawl_id", "stem"], "left")
        .groupBy("crawl_id", "method")
        .agg(
            F.expr("count(first_place) AS pages_with_places"),
            F.expr("count(DISTINCT first_place) AS first_places"),
        )
        .withColumn("verdict", F.expr(verdict_sql))
    )


def _read_captures(spark: SparkSession, data_dir: str, paging: str) -> DataFrame:
    pages = read_table(spark, data_dir, "probe_pages").select(*_PAGE_KEY, "html")
    return pages.where("html IS NOT NULL").where(F.contains("url", F.lit(paging)))
