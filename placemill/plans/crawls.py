"""Shared transformations that use the `crawls` table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placemill.operators.joins import skew_join
from placemill.operators.ordered import OrderedWindow, lead_value, lag_values

SEARCH_WINDOW = OrderedWindow(["search_id"], ["started_at", "crawl_id"])


def crawl_ids_of_kind(crawls: DataFrame, kind: str) -> DataFrame:
    return crawls.where(F.col("kind") == kind).select("crawl_id")


def filter_by_crawl_kind(df: DataFrame, crawls: DataFrame, kind: str) -> DataFrame:
    """Return the rows that belong to crawls of the given kind."""
    return skew_join(df, crawl_ids_of_kind(crawls, kind), ["crawl_id"], "left_semi")


def with_city(df: DataFrame, crawls: DataFrame) -> DataFrame:
    """Add the city_id of each row's crawl, or null if the crawl is unknown."""
    return skew_join(df, crawls.select("crawl_id", "city_id"), ["crawl_id"])


def join_previous_crawl(
    places: DataFrame, crawls: DataFrame, value_expr: str
) -> DataFrame:
    """Join each crawl's places to those of the previous crawl of the same search.

    `places` has one row per (crawl_id, place_id); `value_expr` is a non-null SQL expression on it.
    Returns one row per place in either crawl, with search_id, crawl_id, previous_crawl_id and the
    current and previous values as `now` and `before` (null where the place is absent).
    """
    sliced = SEARCH_WINDOW.slice(crawls.select("search_id", "started_at", "crawl_id"))
    adjacent_crawls = SEARCH_WINDOW.scan(
        sliced, earlier=lag_values("crawl_id"), next_crawl_id=lead_value("crawl_id")
    )
    stacked = skew_join(places, adjacent_crawls, ["crawl_id"], "inner").selectExpr(
        "search_id",
        "place_id",
        f"""stack(2,
            crawl_id, get(earlier, 0), {value_expr}, NULL,
            next_crawl_id, crawl_id, NULL, {value_expr}
        ) AS (crawl_id, previous_crawl_id, now, before)""",
    )
    return (
        stacked.where("crawl_id IS NOT NULL")
        .groupBy("search_id", "crawl_id", "previous_crawl_id", "place_id")
        .agg(F.expr("max(now) AS now"), F.expr("max(before) AS before"))
    )
