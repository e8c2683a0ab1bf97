"""Jobs that compare crawls of the same search and measure overlap between searches."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placemill.functions.urls import place_id_of
from placemill.operators.joins import skew_join
from placemill.operators.ordered import lag_values
from placemill.operators.similarity import overlapping_sets
from placemill.plans.crawls import SEARCH_WINDOW, join_previous_crawl
from placemill.plans.listing import link_sightings, numbered_links, read_walks
from placemill.settings import DEFAULT_LIMITS, DEFAULT_SITE, Site, WalkLimits
from placemill.sources.scratch import stage
from placemill.sources.tables import read_table


def crawl_yield_alerts(
    spark: SparkSession,
    data_dir: str,
    site: Site = DEFAULT_SITE,
    limits: WalkLimits = DEFAULT_LIMITS,
    earlier_runs: int = 5,
    least_share: float = 0.5,
) -> DataFrame:
    """Flag crawls whose link count is below `least_share` of the search's trailing median."""
    pages = read_walks(spark, data_dir, site, limits)
    link_counts = pages.groupBy("crawl_id").agg(
        F.expr("sum(link_count) AS links_collected")
    )
    crawls = read_table(spark, data_dir, "crawls").select(
        "crawl_id", "search_id", "started_at"
    )
    sliced = SEARCH_WINDOW.slice(link_counts.join(crawls, "crawl_id"))
    runs = SEARCH_WINDOW.scan(
        sliced, earlier=lag_values("links_collected", earlier_runs)
    )
    median_low, median_high = (
        f"get(sort_array(earlier), int((size(earlier) - {n}) / 2))" for n in (1, 0)
    )
    return runs.selectExpr(
        "crawl_id",
        "search_id",
        "links_collected",
        f"({median_low} + {median_high}) / 2 AS usual_links",
        f"(links_collected < usual_links * {least_share}) IS true AS alert",
    )


def listing_rank_moves(
    spark: SparkSession,
    data_dir: str,
    site: Site = DEFAULT_SITE,
    limits: WalkLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Track each place's rank in a search's results from one crawl to the next."""
    pages = read_walks(spark, data_dir, site, limits)
    # A crawl is capped at `max_pages` pages, so its places fit in a single window partition.
    ranks = (
        numbered_links(pages)
        .groupBy("crawl_id", place_id_of("url", site).alias("place_id"))
        .agg(F.expr("min(id) AS id"))
        .where("place_id IS NOT NULL")
        .withColumn(
            "list_rank",
            F.row_number().over(Window.partitionBy("crawl_id").orderBy("id")),
        )
    )
    captured_crawl_ids = (
        read_table(spark, data_dir, "listing_pages").select("crawl_id").distinct()
    )
    crawls = read_table(spark, data_dir, "crawls").join(captured_crawl_ids, "crawl_id")
    joined = join_previous_crawl(ranks, crawls, "list_rank").where("now IS NOT NULL")
    return joined.selectExpr(
        "crawl_id",
        "place_id",
        "search_id",
        "now AS list_rank",
        "before AS previous_rank",
        "before - now AS moved_up",
    )


def search_overlap(
    spark: SparkSession,
    data_dir: str,
    site: Site = DEFAULT_SITE,
    least_overlap: float = 0.5,
) -> DataFrame:
    """Find all search pairs whose places have a Jaccard similarity of at least `least_overlap`."""
    links = link_sightings(read_table(spark, data_dir, "listing_pages"), site)
    searches = read_table(spark, data_dir, "crawls").select("crawl_id", "search_id")
    search_places = skew_join(
        links.select("crawl_id", "place_id"), searches, ["crawl_id"], "inner"
    )
    members = stage(
        search_places.selectExpr("search_id AS set_id", "place_id AS token").distinct()
    )
    pairs = overlapping_sets(members, Fraction(str(least_overlap)))
    return pairs.toDF("search_a", "search_b", "shared_places", "overlap")
