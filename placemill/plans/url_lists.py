"""Jobs that read, merge and plan numbered URL lists."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placemill.functions.text import first_group, trimmed
from placemill.functions.urls import page_filename, place_id_of
from placemill.operators.joins import skew_join
from placemill.operators.ordered import number_rows
from placemill.operators.picks import earliest_per_key, latest_per_key
from placemill.plans.crawls import filter_by_crawl_kind
from placemill.plans.listing import SIGHTING_ORDER, link_sightings
from placemill.plans.page_fields import PAGE_TEXT, read_place_pages
from placemill.settings import DEFAULT_SITE, Site
from placemill.sources import folders
from placemill.sources.exports import write_url_list, write_url_lists
from placemill.sources.store import TableSpec, get_job_store
from placemill.sources.tables import read_table


def read_lines(spark: SparkSession, data_dir: str, lists_dir: str | None) -> DataFrame:
    """Read URL list lines from `lists_dir` if given, otherwise from the `url_lines` table."""
    if lists_dir is None:
        return read_table(spark, data_dir, "url_lines")
    return folders.read_url_lines(spark, lists_dir)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add `status` ('ok', 'blank' or 'malformed') and, for a valid 'N. URL', `id` and `url`."""
    # With (?d), the dot matches every character except a line feed.
    parsed_columns = {
        "id": first_group("bare", r"(?d)\A([0-9]++)\.\s++.+\z").try_cast("bigint"),
        "url": first_group("bare", r"(?d)\.\s++(.+)"),
    }
    return (
        lines.withColumn("bare", trimmed("line_text"))
        .withColumns(parsed_columns)
        .selectExpr(
            *lines.columns,
            "if(id IS NOT NULL, 'ok', if(bare = '', 'blank', 'malformed')) AS status",
            "id",
            "if(id IS NOT NULL, url, NULL) AS url",
        )
    )


def list_entries(lines: DataFrame) -> DataFrame:
    """Return valid lines as (crawl_id, line_no, id, url), keeping duplicate ids and URLs."""
    return (
        validate_lines(lines)
        .where("id IS NOT NULL")
        .select("crawl_id", "line_no", "id", "url")
    )


def expected_files(lines: DataFrame, site: Site) -> DataFrame:
    """Return (crawl_id, id, url, filename), keeping the first line for each crawl and id."""
    entries = earliest_per_key(
        list_entries(lines), ["crawl_id", "id"], ["line_no"]
    ).drop("line_no")
    return entries.withColumn("filename", page_filename("id", site))


def url_list_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    from_folders: bool = False,
) -> DataFrame:
    """Validate the URL lists, storing valid lines and quarantining malformed ones.

    If `from_folders` is set, `data_dir` contains crawl folders with list files instead of tables.
    """
    validated = validate_lines(
        read_lines(spark, data_dir, data_dir if from_folders else None)
    )
    with get_job_store(spark, out_dir, "url_list_load").commit() as commit:
        commit.sift(
            validated.where("status != 'blank'"),
            "status = 'ok'",
            good=TableSpec("entries", ["crawl_id", "line_no", "id", "url"]),
            bad=TableSpec("quarantine", ["crawl_id", "line_no", "line_text"]),
        )
    return validated.drop("line_text")


def merged_url_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Merge all URL lists with consecutive ids; `first_id` points to a place's first occurrence."""
    entries = list_entries(read_table(spark, data_dir, "url_lines")).drop("id")
    entries = entries.withColumn("place_id", place_id_of("url", site))
    numbered = number_rows(entries, ["crawl_id", "line_no"], "new_id")
    with get_job_store(spark, out_dir, "merged_url_list").commit() as commit:
        write_url_list(numbered, commit.folder("url_list"), "new_id")

    first_ids = numbered.groupBy("place_id").agg(F.expr("min(new_id) AS first_id"))
    return skew_join(numbered, first_ids, ["place_id"]).selectExpr(
        "new_id", "crawl_id", "line_no", "url", "coalesce(first_id, new_id) AS first_id"
    )


def resume_download(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """List the pages that are missing, unreadable or truncated, keeping their original ids."""
    lines, crawls = (
        read_table(spark, data_dir, name) for name in ("url_lines", "crawls")
    )
    expected = filter_by_crawl_kind(expected_files(lines, site), crawls, "saved")
    files = read_table(spark, data_dir, "page_files").selectExpr(
        "crawl_id",
        "filename",
        "true AS present",
        f"{PAGE_TEXT} RLIKE '(?i)</html>' AS whole",
    )
    unfinished = expected.join(files, ["crawl_id", "filename"], "left").where(
        "whole IS NOT true"
    )
    reason = (
        "if(present IS NULL, 'missing', if(whole IS NULL, 'unreadable', 'incomplete'))"
    )
    downloads = unfinished.selectExpr(
        "crawl_id", "id", "url", "filename", f"{reason} AS reason"
    )
    with get_job_store(spark, out_dir, "resume_download").commit() as commit:
        remaining = commit.write("remaining", downloads)
        write_url_lists(remaining, commit.folder("url_lists"))
    return remaining


def refresh_url_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    stale_days: int = 30,
    crawl_id: int = 0,
) -> DataFrame:
    """Build the next download list from listed places that were never saved or are stale.

    Age is measured from the latest result page rather than the current time, so the output is
    deterministic. The list is written to the folder of the new crawl `crawl_id`.
    """
    links = link_sightings(read_table(spark, data_dir, "listing_pages"), site)
    latest_links = latest_per_key(links, ["place_id"], SIGHTING_ORDER).select(
        "place_id", "url"
    )
    pages = read_place_pages(spark, data_dir, site)
    latest_saves = pages.groupBy("place_id").agg(F.expr("max(saved_at) AS last_saved"))

    stale_cutoff = read_table(spark, data_dir, "listing_pages").selectExpr(
        f"unix_micros(max(captured_at)) - {stale_days} * 86400000000"
    )
    pending = (
        latest_links.join(latest_saves, "place_id", "left")
        .where(
            F.isnull("last_saved")
            | (F.unix_micros("last_saved") < stale_cutoff.scalar())
        )
        .selectExpr("*", "if(last_saved IS NULL, 'new', 'stale') AS reason")
    )
    plan = number_rows(pending, ["last_saved", "place_id"], "id").select(
        "id", *pending.columns
    )
    with get_job_store(spark, out_dir, "refresh_url_list").commit() as commit:
        write_url_list(plan, f"{commit.folder('url_lists')}/crawl_id={crawl_id}")
    return plan


def frequent_listed_places(
    spark: SparkSession,
    data_dir: str,
    site: Site = DEFAULT_SITE,
    least_share: float = 0.002,
) -> DataFrame:
    """Find promoted places with at least `least_share` of all listings, using exact counts."""
    entries = list_entries(read_table(spark, data_dir, "url_lines"))
    counts = entries.groupBy(place_id_of("url", site).alias("place_id")).count()
    counts = counts.where("place_id IS NOT NULL").toDF("place_id", "listings")
    min_share = Fraction(str(least_share))
    return counts.withColumn(
        "total_listings", counts.agg(F.sum("listings")).scalar()
    ).where(
        f"listings * {min_share.denominator} >= total_listings * {min_share.numerator}"
    )
