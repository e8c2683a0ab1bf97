"""Opening hours jobs: weekly timetables, open places per hour of the week, and change detection.

These jobs read the union of `page_files` and `hours_pages`; either may be missing. Pages without
opening hours are ignored, so a place keeps its last known hours. Timetables are extracted
map-side, so page bodies are never shuffled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placemill.functions.hours import hours_clauses, weekly_hours_sql, with_timetable
from placemill.operators.ordered import OrderedWindow, lag_values
from placemill.operators.picks import latest_per_key
from placemill.plans.page_fields import PAGE_ORDER, place_pages
from placemill.settings import DEFAULT_SITE, Site
from placemill.sources.scratch import stage
from placemill.sources.tables import read_available_tables


def read_opening_hours(spark: SparkSession, data_dir: str, site: Site) -> DataFrame:
    """Return (place_id, saved_at, file_id, timetable) for every place page with opening hours."""
    page_files, hours_pages = read_available_tables(
        spark, data_dir, "page_files", "hours_pages"
    )
    pages = place_pages(
        page_files.unionByName(hours_pages), site, clauses=hours_clauses(site)
    )
    return with_timetable(
        pages.select("place_id", *PAGE_ORDER, "clauses"), "clauses", site
    )


def weekly_timetables(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """List each place's opening intervals by weekday (Monday = 1).

    Each interval is [`opens_minute`, `closes_minute`) within one day; hours after midnight belong
    to the next day. Intervals are disjoint and non-adjacent, so "open at" is a simple filter.
    """
    latest = latest_per_key(
        read_opening_hours(spark, data_dir, site), ["place_id"], PAGE_ORDER
    )
    days = latest.selectExpr(
        "place_id", "file_id", "posexplode(timetable) AS (day, spans)"
    )
    return days.selectExpr(
        "place_id",
        "file_id",
        "day + 1 weekday",
        "inline(spans) AS (opens_minute, closes_minute)",
    )


def open_places_by_hour(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Count the places open at the start of each hour of the week, throughout it, and on average.

    Hours with no open places are omitted. Identical intervals are pre-aggregated before being
    exploded into hours, which avoids skew from the opening times that most places share.
    """
    intervals = weekly_timetables(spark, data_dir, site)
    interval_counts = intervals.groupBy(
        "weekday", "opens_minute", "closes_minute"
    ).count()
    hours_sql = "sequence(int(opens_minute DIV 60), int((closes_minute - 1) DIV 60))"
    open_minutes_sql = (
        "least(closes_minute, 60 * hour + 60) - greatest(opens_minute, 60 * hour)"
    )
    return (
        interval_counts.selectExpr("*", f"explode({hours_sql}) AS hour")
        .groupBy("weekday", "hour")
        .agg(
            F.expr("sum(if(opens_minute <= 60 * hour, count, 0)) AS open_at_start"),
            F.expr(f"sum(if({open_minutes_sql} = 60, count, 0)) AS open_throughout"),
            F.expr(f"sum(count * ({open_minutes_sql})) / 60 AS open_on_average"),
        )
    )


def hours_changes(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Find pages whose opening hours differ from the place's previous hours.

    Parsed timetables are compared, so wording-only changes are ignored. `changed_days` lists the
    weekdays that differ, e.g. '6,7'. Places with many pages are split across tasks to limit skew.
    """
    place_window = OrderedWindow(["place_id"], PAGE_ORDER)
    pages = stage(read_opening_hours(spark, data_dir, site))
    lagged = place_window.scan(
        place_window.slice(pages), earlier=lag_values("struct(file_id, timetable)")
    )
    changed = lagged.selectExpr("*", "get(earlier, 0) AS old").where(
        "old.timetable != timetable"
    )
    changed_days_sql = (
        "filter(sequence(1, 7), day -> old.timetable[day - 1] != timetable[day - 1])"
    )
    return changed.selectExpr(
        "place_id",
        "file_id",
        "saved_at AS changed_at",
        "old.file_id AS previous_file_id",
        f"array_join({changed_days_sql}, ',') AS changed_days",
        f"{weekly_hours_sql('old.timetable')} AS previous_weekly_hours",
        f"{weekly_hours_sql('timetable')} AS weekly_hours",
    )
