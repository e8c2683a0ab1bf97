"""Jobs that track each place across its saved pages."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placemill.functions import body_fields, head_fields
from placemill.functions.dates import utc_month
from placemill.functions.hours import hours_clauses, with_weekly_summary
from placemill.functions.selectors import Field
from placemill.functions.text import null_if_empty
from placemill.operators.ordered import (
    OrderedWindow,
    lead_value,
    group_size,
    lag_values,
    running_total,
)
from placemill.operators.picks import latest_per_key
from placemill.plans.crawls import join_previous_crawl, with_city
from placemill.plans.page_fields import (
    PAGE_COLUMNS,
    PAGE_ORDER,
    place_pages,
    read_fields_or_error,
    read_place_pages,
    unseen_files,
)
from placemill.settings import DEFAULT_SITE, Site
from placemill.sources.scratch import stage, staging_scope
from placemill.sources.store import Commit, Store, get_job_store
from placemill.sources.tables import read_table

MASTER_FACTS = ("name", "address", "phone", *head_fields.NUMERIC_FIELDS, "categories")
TRACKED_FACTS = ("name", "address", "phone", "rating", "avg_check")

_TRACKED = f"struct({', '.join(TRACKED_FACTS)})"
_SIGHTING_COLUMNS = ("first_seen", "last_seen", "page_count")


def current_places(pages: DataFrame) -> DataFrame:
    """Return the latest page for each place, with `first_seen`, `last_seen` and `page_count`."""
    initial_stats = (
        "saved_at AS first_seen",
        "saved_at AS last_seen",
        "1L AS page_count",
    )
    return merge_places(pages.selectExpr("*", *initial_stats).drop("saved_at"))


def merge_places(places: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per place. Merge order does not affect the result."""
    value_cols = [
        name
        for name in places.columns
        if name not in ("place_id", "file_id", *_SIGHTING_COLUMNS)
    ]
    merged = places.groupBy("place_id").agg(
        F.max(F.struct("last_seen", "file_id", *value_cols)).alias("page"),
        F.expr("min(first_seen) AS first_seen"),
        F.expr("sum(page_count) AS page_count"),
    )
    page_cols = [f"page.{name}" for name in ("file_id", *value_cols)]
    return merged.select(
        "place_id", *page_cols, "first_seen", "page.last_seen", "page_count"
    )


def read_places(
    spark: SparkSession, data_dir: str, site: Site, *facts: str, **more: Field
) -> DataFrame:
    """Return `current_places` for `data_dir`, extracting only the fields in `facts` and `more`."""
    return current_places(read_place_pages(spark, data_dir, site, *facts, **more))


def read_city_places(
    spark: SparkSession, data_dir: str, site: Site, *facts: str, **more: Field
) -> DataFrame:
    """Return `read_places` with the city of the crawl that saved each place's latest page."""
    places = read_places(spark, data_dir, site, *facts, **more)
    return with_city(places, read_table(spark, data_dir, "crawls"))


def build_version_history(pages: DataFrame) -> DataFrame:
    """Build each place's SCD Type 2 history, with a new version whenever `TRACKED_FACTS` change."""
    place_window = OrderedWindow(["place_id"], PAGE_ORDER)
    sliced = place_window.slice(pages.select("place_id", *PAGE_ORDER, *TRACKED_FACTS))
    lagged = place_window.scan(
        sliced,
        earlier=lag_values(_TRACKED),
        position=running_total(),
        pages=group_size(),
    )
    version_starts = stage(
        lagged.where(f"NOT get(earlier, 0) <=> {_TRACKED}").drop("earlier")
    )
    versions = place_window.scan(
        version_starts,
        version_no=running_total(),
        next=lead_value("struct(saved_at, position)"),
    )
    return versions.selectExpr(
        "place_id",
        "CAST(version_no AS INT) AS version_no",
        *TRACKED_FACTS,
        "saved_at AS valid_from",
        "next.saved_at AS valid_to",
        "coalesce(next.position, pages + 1) - position AS page_count",
    )


def latest_contacts(files: DataFrame, site: Site, *field_names: str) -> DataFrame:
    """Return the latest non-null value of each requested contact field per place."""
    phone = head_fields.raw_head_fields(site)["phone"]
    fields = {
        "phone": phone.then(F.regexp_replace, "[^0-9]+", "").then(null_if_empty),
        "email": body_fields.email_address(),
        "website": body_fields.external_link(site.own_host, site.social_host),
        "social_url": body_fields.social_link(site),
    }
    latest_exprs = [
        f"max_by({name}, struct(saved_at, file_id)) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        for name in field_names
    ]
    pages = place_pages(files, site, **{name: fields[name] for name in field_names})
    return pages.groupBy("place_id").agg(*map(F.expr, latest_exprs))


def latest_non_null_details(files: DataFrame, site: Site, details: Field) -> DataFrame:
    """Return (place_id, file_id, details) from each place's latest page with non-null `details`."""
    pages = place_pages(files, site, details=details).where("details IS NOT NULL")
    return latest_per_key(pages, ["place_id"], PAGE_ORDER).select(
        "place_id", "file_id", "details"
    )


@contextmanager
def _new_pages(
    store: Store, files: DataFrame, site: Site, facts: Sequence[str]
) -> Iterator[tuple[DataFrame, Commit]]:
    """Parse unprocessed files and yield the pages with the commit that marks them as processed."""
    typed_fields = head_fields.typed_head_fields(site)
    fields = {name: typed_fields[name] for name in ("place_id", *facts)}
    with staging_scope(store.spark), store.commit() as commit:
        if "seen_files" in store:
            files = unseen_files(files, store.rows_of("seen_files", files, ["file_id"]))
        parsed = read_fields_or_error(files, fields, PAGE_COLUMNS)
        pages = commit.append("page_facts", parsed, key=["place_id"])
        commit.meanwhile(
            commit.append, "seen_files", pages.select("file_id"), ["file_id"]
        )
        yield pages, commit


def place_master_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Upsert unprocessed pages into the master table, which has one current row per place.

    `data_dir` may hold all crawls or just a new batch. Pages without a place id are quarantined in
    the `set_aside` table.
    """
    store = get_job_store(spark, out_dir, "place_master_upsert")
    files = read_table(spark, data_dir, "page_files")
    crawls = read_table(spark, data_dir, "crawls")
    with _new_pages(store, files, site, MASTER_FACTS) as (pages, commit):
        pages_without_id = pages.where("place_id IS NULL").drop("place_id")
        commit.meanwhile(commit.append, "set_aside", pages_without_id)
        places = with_city(current_places(pages.where("place_id IS NOT NULL")), crawls)
        batch = places.select(
            "place_id", "file_id", "city_id", *MASTER_FACTS, *_SIGHTING_COLUMNS
        )
        existing = store.rows_of("places", pages, ["place_id"], like=batch)
        commit.upsert("places", merge_places(batch.unionByName(existing)), ["place_id"])
    return store.read("places")


def place_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Maintain an SCD Type 2 history of each place's name, address, phone, rating and average bill.

    A late-arriving page can split or merge versions at any point, so the history of each place with
    new pages is rebuilt from the stored fields of all its pages. No page is parsed twice.
    """
    store = get_job_store(spark, out_dir, "place_history")
    files = read_table(spark, data_dir, "page_files")
    with _new_pages(store, files, site, TRACKED_FACTS) as (pages, commit):
        batch = pages.where("place_id IS NOT NULL")
        existing = store.rows_of("page_facts", batch, ["place_id"])
        commit.upsert(
            "history", build_version_history(batch.unionByName(existing)), ["place_id"]
        )
    return store.read("history")


def crawl_diff(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """List the places added, removed or changed between each saved crawl and the previous one."""
    pages = read_place_pages(spark, data_dir, site, *TRACKED_FACTS)
    places = latest_per_key(pages, ["crawl_id", "place_id"], PAGE_ORDER)
    crawls = read_table(spark, data_dir, "crawls").where("kind = 'saved'")
    changed_sql = ", ".join(
        f"if(now.{c} <=> before.{c}, NULL, '{c}')" for c in TRACKED_FACTS
    )
    return (
        join_previous_crawl(places, crawls, _TRACKED)
        .where("previous_crawl_id IS NOT NULL AND NOT now <=> before")
        .selectExpr(
            "crawl_id",
            "place_id",
            "previous_crawl_id",
            "if(before IS NULL, 'added', if(now IS NULL, 'removed', 'changed')) AS change_type",
            f"if(change_type = 'changed', concat_ws(',', {changed_sql}), NULL) AS changed_fields",
        )
    )


def contact_directory(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return each place's latest non-null phone, email, website and social link."""
    files = read_table(spark, data_dir, "page_files")
    return latest_contacts(files, site, "phone", "email", "website", "social_url")


def place_coordinates(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Extract each place's coordinates from the URL of its preview image."""
    files = read_table(spark, data_dir, "page_files")
    coordinates = latest_non_null_details(files, site, head_fields.map_coordinates())
    return coordinates.select("place_id", "file_id", "details.*")


def opening_hours(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Parse each place's latest opening hours into numeric days, times and hours open per week."""
    pages = read_place_pages(spark, data_dir, site, clauses=hours_clauses(site))
    summary = with_weekly_summary(
        pages.select("place_id", *PAGE_ORDER, "clauses"), "clauses", site
    )
    return latest_per_key(summary, ["place_id"], PAGE_ORDER).drop("saved_at")


def review_growth(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Track each place's review count and rating by month."""
    pages = (
        read_place_pages(spark, data_dir, site, "reviews", "rating")
        .where("reviews IS NOT NULL")
        .withColumn("month_start", utc_month("saved_at"))
    )
    monthly_snapshots = latest_per_key(pages, ["place_id", "month_start"], PAGE_ORDER)
    place_window = Window.partitionBy("place_id").orderBy("month_start")
    return monthly_snapshots.select(
        "place_id", "month_start", "reviews", "rating"
    ).withColumns(
        {
            "previous_month": F.lag("month_start").over(place_window),
            "reviews_gained": F.col("reviews") - F.lag("reviews").over(place_window),
        }
    )
