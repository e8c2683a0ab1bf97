"""Jobs that extract fields from every saved page."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placemill.functions import body_fields, head_fields
from placemill.functions.selectors import (
    Field,
    block,
    combine,
    element,
    first_of,
    starts_with,
)
from placemill.operators.extract import extract
from placemill.operators.joins import skew_join, bloom_prune
from placemill.settings import DEFAULT_SITE, Site
from placemill.sources.scratch import stage
from placemill.sources.store import get_job_store
from placemill.sources.tables import find_table, read_table, get_table_paths

# SQL expressions over `page_files`. Invalid UTF-8 bytes are never replaced; the text is null.
IS_READABLE = "is_valid_utf8(CAST(content AS STRING))"
PAGE_TEXT = "try_validate_utf8(CAST(content AS STRING))"
PAGE_ERROR = f"""
    CASE WHEN content IS NULL THEN 'file could not be read'
         WHEN NOT {IS_READABLE} THEN 'content is not valid UTF-8' END"""

PAGE_COLUMNS = ("file_id", "crawl_id", "saved_at")

# Sort columns that determine the latest page for a place.
PAGE_ORDER = ("saved_at", "file_id")

_SITE_LINKS = element("a", href=starts_with("/"))
OVERVIEW_FIELDS = {
    "title": element("title").text(),
    "heading": element("h1").text(),
    "block_text": block("ad").text().head(200),
    "first_link": _SITE_LINKS.attr("href"),
    "link_count": _SITE_LINKS.count(),
}


def read_fields(
    files: DataFrame,
    fields: Mapping[str, Field],
    keep_cols: Sequence[str] = ("file_id",),
) -> DataFrame:
    """Extract `fields` from each readable file, passing `keep_cols` through."""
    readable = files.where(IS_READABLE)
    pages = readable.selectExpr(
        *keep_cols, "string(NULL) AS error", "string(content) AS html"
    )
    return extract(pages, fields).where("error IS NULL").drop("error")


def read_fields_or_error(
    files: DataFrame, fields: Mapping[str, Field], keep_cols: Sequence[str]
) -> DataFrame:
    """Like `read_fields`, but keep unreadable files as empty pages with an `error`."""
    pages = files.selectExpr(
        *keep_cols, f"{PAGE_ERROR} AS error", f"{PAGE_TEXT} AS html"
    )
    return extract(pages, fields)


def read_facts(files: DataFrame, site: Site, *facts: str, **more: Field) -> DataFrame:
    """Return each readable file's ids, saved_at, place_id, typed `facts` and fields in `more`."""
    typed_fields = head_fields.typed_head_fields(site)
    fields = {name: typed_fields[name] for name in ("place_id", *facts)} | more
    return read_fields(files, fields, PAGE_COLUMNS)


def place_pages(files: DataFrame, site: Site, *facts: str, **more: Field) -> DataFrame:
    """Return the `read_facts` rows that have a place_id."""
    return read_facts(files, site, *facts, **more).where("place_id IS NOT NULL")


def read_place_pages(
    spark: SparkSession, data_dir: str, site: Site, *facts: str, **more: Field
) -> DataFrame:
    """Return `place_pages` for `data_dir`, reusing stored `place_facts` to avoid reparsing.

    If `page_files` is also an input, the result is limited to the files it contains.
    """
    if more or not find_table(spark, data_dir, "place_facts"):
        return place_pages(
            read_table(spark, data_dir, "page_files"), site, *facts, **more
        )
    fact_paths = get_table_paths(spark, data_dir, "place_facts")
    page_facts = spark.read.parquet(*fact_paths).select(
        *PAGE_COLUMNS, "place_id", *facts
    )
    if find_table(spark, data_dir, "page_files"):
        files = read_table(spark, data_dir, "page_files")
        new_facts = read_facts(unseen_files(files, page_facts), site, *facts)
        page_facts = page_facts.join(files, "file_id", "left_semi").unionByName(
            new_facts
        )
    return page_facts.where("place_id IS NOT NULL")


def unseen_files(files: DataFrame, processed: DataFrame) -> DataFrame:
    """Return files not in `processed`. A Bloom filter prunes most others before the shuffle."""
    new_ids = stage(files.select("file_id").join(processed, "file_id", "left_anti"))
    return bloom_prune(files, new_ids, ["file_id"]).join(
        new_ids, "file_id", "left_semi"
    )


def address_candidate_fields(site: Site) -> dict[str, Field]:
    """Return the candidate fields from which `with_body_address` selects the address."""
    rules = body_fields.address_markup_rules(site)
    markup_address = first_of(*rules)
    return {
        "address": markup_address,
        "address_rule": combine(body_fields.first_rule, *rules),
        "street_lines": combine(
            lambda address, lines: F.when(F.isnull(address), lines),
            markup_address,
            body_fields.street_lines(site),
        ),
    }


def with_body_address(
    pages: DataFrame, crawls: DataFrame, cities: DataFrame, site: Site
) -> DataFrame:
    """Fill addresses missing from the markup with a line containing the crawl's city and a street.

    The city is joined to the extracted `address_candidate_fields` to avoid shuffling page content.
    """
    city_names = skew_join(crawls, cities, ["city_id"], "inner").select(
        "crawl_id", "city_name"
    )
    fallback_address = body_fields.find_city_street_line(
        "street_lines", "city_name", site
    )
    return (
        skew_join(pages, city_names, ["crawl_id"])
        .withColumn("address", F.coalesce("address", fallback_address))
        .withColumn(
            "address_rule",
            F.expr("if(address IS NULL, NULL, coalesce(address_rule, 3))"),
        )
        .drop("street_lines", "city_name")
    )


def title_name_address(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Split each page's title into the place's name and address."""
    return read_fields(
        read_table(spark, data_dir, "page_files"), head_fields.title_fields(site)
    )


def description_facts(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Extract rating, reviews, photos, bill and categories from each page's description tag."""
    files = read_table(spark, data_dir, "page_files")
    return read_fields(files, head_fields.description_fields(site))


def og_facts(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Extract rating, reviews, photos and bill from the Open Graph tag, or else the raw HTML."""
    return read_fields(
        read_table(spark, data_dir, "page_files"), head_fields.og_fields(site)
    )


def place_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Store the typed facts of every saved page, with nulls instead of placeholder strings.

    Jobs that need only these facts skip parsing when this store is one of their inputs.
    """
    files = read_table(spark, data_dir, "page_files")
    with get_job_store(spark, out_dir, "place_facts").commit() as commit:
        facts = commit.write(
            "place_facts", read_facts(files, site, *head_fields.typed_head_fields(site))
        )
        commit.count(facts, pages="count(*)", with_place="count(place_id)")
    return facts


def body_address_schedule(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Extract address and opening hours from each page's body, and report which rule matched."""
    rules = body_fields.opening_hours_rules(site)
    fields = {
        **address_candidate_fields(site),
        "schedule": first_of(*rules),
        "schedule_rule": combine(body_fields.first_rule, *rules),
    }
    pages = read_fields(
        read_table(spark, data_dir, "page_files"), fields, ["file_id", "crawl_id"]
    )
    crawls, cities = (
        read_table(spark, data_dir, name) for name in ("crawls", "cities")
    )
    return with_body_address(pages, crawls, cities, site).drop("crawl_id")


def body_rating_price(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Extract rating, review count, price text and category from each page's body."""
    files = read_table(spark, data_dir, "page_files")
    return read_fields(files, body_fields.rating_price_fields(site))


def declared_fields_any_site(
    spark: SparkSession, data_dir: str, fields: Mapping[str, Field] = OVERVIEW_FIELDS
) -> DataFrame:
    """Extract declared fields from the pages of any site. Unreadable pages produce error rows."""
    pages = read_table(spark, data_dir, "pages").selectExpr(
        "page_id", "if(html IS NULL, 'there is no html', NULL) AS error", "html"
    )
    return extract(pages, fields).select(
        "page_id",
        F.expr("if(error IS NULL, 'success', 'error') AS status"),
        *(F.when(F.isnull("error"), F.col(name)).alias(name) for name in fields),
    )
