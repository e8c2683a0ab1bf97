"""Build the three published tables: the catalogue, contacts and user-defined extra fields.

Files are parsed before the join, so only the extracted fields are joined to the metadata. With a
store written by `bucket_saved_pages`, the join runs first and needs no shuffle. Rows are not
deduplicated: a place listed twice is published twice.
"""

import warnings
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placemill.functions import body_fields
from placemill.functions.head_fields import NUMERIC_FIELDS, fact_number, raw_head_fields
from placemill.functions.selectors import Field, first_of
from placemill.functions.text import sql_string
from placemill.functions.urls import parse_filename_id
from placemill.operators.joins import skew_join
from placemill.operators.ordered import sort_evenly
from placemill.plans.page_fields import (
    address_candidate_fields,
    read_fields_or_error,
    with_body_address,
)
from placemill.settings import DEFAULT_SITE, Site
from placemill.sources.exports import write_csv
from placemill.sources.folders import read_csv
from placemill.sources.scratch import stage
from placemill.sources.store import Commit, Store, get_job_store, observed
from placemill.sources.tables import NothingWritten, find_bucketed_store, read_table

FILE_KEY = ["crawl_id", "filename"]
MISSING_FILE = "file is missing"

# Name of the precomputed `catalogue_tasks` table in a bucketed page store.
STORED_TASKS = "catalogue_tasks"

# CSV header for each column. Unmapped columns use their column name.
HEADINGS = {
    "id": "№",
    "name": "Название",
    "address": "Адрес",
    "phone": "Телефон",
    "rating": "Рейтинг",
    "reviews": "Отзывов",
    "photos": "Фото",
    "avg_check": "Средний чек",
    "categories": "Категории",
    "schedule": "Режим работы",
    "category": "Категория",
    "price": "Средний чек",
    "website": "Веб-сайт",
    "email": "Email",
    "social_url": "Instagram",
    "description": "Описание",
    "url": "URL",
    "filename": "HTML файл",
    "collected_at": "Дата сбора",
}

# Fields included in each table's completeness metrics.
CATALOGUE_MEASURES = ("phone", "rating", "avg_check")
CONTACT_MEASURES = ("phone", "rating", "website")


def catalogue_defaults(site: Site) -> dict[str, str]:
    """Return the default value for each catalogue field, in column order."""
    return {
        "name": site.unknown_name,
        "address": site.not_given,
        "phone": site.not_given,
        "rating": site.no_rating,
        "reviews": "0",
        "photos": "0",
        "avg_check": site.not_given,
        "categories": site.default_category,
        "url": "",
    }


def contact_defaults(site: Site) -> dict[str, str]:
    """Return the default value for each contact field, in column order."""
    return {
        "name": site.not_given,
        "address": site.not_given,
        "phone": site.not_given,
        "rating": site.no_rating,
        "reviews": "0",
        "schedule": site.not_given,
        "category": site.default_category,
        "price": site.not_given,
        "website": site.not_given,
    }


def catalogue_headings(site: Site) -> dict[str, str]:
    """Map the exported catalogue columns to their CSV headers."""
    return _headings(["id", *catalogue_defaults(site), "filename"])


def catalogue_fields(site: Site) -> dict[str, Field]:
    fields = raw_head_fields(site)
    fields["url"] = fields["canonical_url"]
    return {
        name: fields[name].default(value)
        for name, value in catalogue_defaults(site).items()
    }


def contact_fields(site: Site) -> dict[str, Field]:
    """Return the contact fields without defaults, excluding the address, which needs the city."""
    return {
        "name": body_fields.HEADING,
        "phone": body_fields.phone_number(),
        "schedule": first_of(*body_fields.opening_hours_rules(site)),
        "website": body_fields.external_link(site.own_host),
        **body_fields.rating_price_fields(site),
    }


def scanned_files(files: DataFrame, metadata: DataFrame, site: Site) -> DataFrame:
    """Return (crawl_id, filename, id) for numbered files in crawl folders with no metadata."""
    crawls_with_metadata = metadata.select("crawl_id").distinct()
    unmatched = skew_join(
        files.select(FILE_KEY), crawls_with_metadata, ["crawl_id"], "left_anti"
    )
    return unmatched.withColumn("id", parse_filename_id("filename", site)).where(
        "id IS NOT NULL"
    )


def catalogue_tasks(files: DataFrame, metadata: DataFrame, site: Site) -> DataFrame:
    """List the files to parse from each folder's metadata, falling back to its numbered files."""
    entries = metadata.selectExpr(*FILE_KEY, "id", "true AS from_metadata")
    return entries.union(
        scanned_files(files, metadata, site).selectExpr(*FILE_KEY, "id", "false")
    )


def read_tasks(spark: SparkSession, data_dir: str, site: Site) -> DataFrame:
    """Load or compute `catalogue_tasks` for a data directory. The metadata table is optional."""
    page_store, metadata_store = (
        find_bucketed_store(spark, data_dir, n) for n in ("page_files", "page_metadata")
    )
    is_same_store = (
        page_store and metadata_store and page_store.root.uri == metadata_store.root.uri
    )
    if is_same_store and page_store.report["file_prefix"] == site.file_prefix:
        return page_store.read(STORED_TASKS)
    metadata = read_table(spark, data_dir, "page_metadata", optional=True)
    return catalogue_tasks(read_table(spark, data_dir, "page_files"), metadata, site)


def join_bucketed_files(entries: DataFrame, files: DataFrame, how: str) -> DataFrame:
    """Hash join to bucketed files, with `entries` as the build side, to avoid sorting the files."""
    return entries.hint("shuffle_hash").join(files, FILE_KEY, how)


def with_page_fields(
    entries: DataFrame,
    files: DataFrame,
    fields: Mapping[str, Field | str],
    how: str = "left",
    bucketed: bool = False,
) -> DataFrame:
    """Add parsed fields or an `error` to each entry. An inner join drops entries with no file."""
    if bucketed:
        joined = join_bucketed_files(
            entries, files.selectExpr("*", "true AS _found"), how
        )
        enriched = read_fields_or_error(joined, fields, [*entries.columns, "_found"])
    else:
        parsed = read_fields_or_error(files, fields, FILE_KEY).selectExpr(
            "*", "true AS _found"
        )
        enriched = skew_join(entries, parsed, FILE_KEY, how)
    return enriched.withColumn(
        "error", F.expr(f"if(_found, error, '{MISSING_FILE}')")
    ).drop("_found")


def parse_catalogue(spark: SparkSession, data_dir: str, site: Site) -> DataFrame:
    """Return a catalogue row per task whose file exists, with `error` set for unreadable files."""
    fields = catalogue_fields(site)
    parsed = _read_pages(data_dir, read_tasks(spark, data_dir, site), fields, "inner")
    return parsed.select("crawl_id", "id", *fields, "filename", "error")


def parse_numbered_files(files: DataFrame, site: Site) -> DataFrame:
    """Parse files that already have an `id`, like `parse_catalogue` but without the join."""
    fields = catalogue_fields(site)
    parsed = read_fields_or_error(files, fields, [*FILE_KEY, "id"])
    return parsed.select("crawl_id", "id", *fields, "filename", "error")


def stage_with_report(
    parsed: DataFrame, defaults: Mapping[str, str], *metric_fields: str
) -> tuple[DataFrame, dict]:
    """Stage the parsed rows, collecting row, error and field completeness counts in one pass."""
    metrics = {
        "tasks": "count(*)",
        "rows": "count_if(error IS NULL)",
        "failed": "count(error)",
    }
    for name in metric_fields:
        is_populated = f"error IS NULL AND {name} != {sql_string(defaults[name])}"
        metrics[f"with_{name}"] = f"count_if({is_populated})"
    report: dict = {}
    with observed(parsed, report, **metrics) as instrumented:
        return stage(instrumented), report


def store_table(commit: Commit, name: str, parsed: DataFrame) -> None:
    """Write valid staged rows to the sorted table `name` and CSV, and failed rows to `errors`."""
    errors = parsed.where("error IS NOT NULL")
    valid_rows = _valid_rows(parsed)
    commit.meanwhile(commit.write, "errors", errors.select(*FILE_KEY, "id", "error"))
    commit.meanwhile(
        write_csv,
        valid_rows,
        _headings(valid_rows.columns[1:]),
        commit.folder(f"{name}_csv"),
    )
    commit.write(name, sort_evenly(valid_rows, ["crawl_id", "id", "filename"]))


def build_catalogue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Build the main catalogue from the saved pages' titles and meta tags, as a table and CSV."""
    parsed = parse_catalogue(spark, data_dir, site)
    store = get_job_store(spark, out_dir, "build_catalogue")
    return _publish(
        store, "catalogue", parsed, catalogue_defaults(site), *CATALOGUE_MEASURES
    )


def build_contact_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Build the contact table from page bodies: phone digits, opening hours, website and more."""
    metadata, crawls, cities = (
        read_table(spark, data_dir, name)
        for name in ("page_metadata", "crawls", "cities")
    )
    pages = _read_pages(
        data_dir, metadata, contact_fields(site) | address_candidate_fields(site)
    )
    entries = with_body_address(pages, crawls, cities, site)

    defaults = contact_defaults(site)
    parsed = entries.fillna(defaults).select(
        "crawl_id", "id", *defaults, "url", "filename", "collected_at", "error"
    )
    if metadata.isEmpty():
        warnings.warn(
            "nothing written: there is no metadata for the contacts", NothingWritten
        )
        return _valid_rows(parsed).limit(0)
    store = get_job_store(spark, out_dir, "build_contact_table")
    return _publish(store, "contacts", parsed, defaults, *CONTACT_MEASURES)


def reparse_extra_fields(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    fields: Mapping[str, Field | str] | None = None,
) -> DataFrame:
    """Extract additional fields from saved pages into a separate table, without refetching.

    The default fields are name, email address, social link and description. A field may be a CSS
    selector string, such as 'main h1' for text or 'a[href^="tel:"]::attr(href)' for an attribute.
    """
    fields = body_fields.extra_fields(site) if fields is None else fields
    if conflicts := {"id", "error", *FILE_KEY} & fields.keys():
        raise ValueError(
            f"these names belong to the table itself: {', '.join(sorted(conflicts))}"
        )

    metadata = read_table(spark, data_dir, "page_metadata").select(*FILE_KEY, "id")
    entries = _read_pages(data_dir, metadata, fields).fillna(
        site.not_given, subset=list(fields)
    )
    parsed = entries.select("crawl_id", "id", *fields, "filename", "error")
    return _publish(
        get_job_store(spark, out_dir, "reparse_extra_fields"),
        "extra_fields",
        parsed,
        {},
    )


def catalogue_csv_reload(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Export the catalogue to CSV and reload it, restoring nulls and numeric types."""
    valid_rows = stage(_valid_rows(parse_catalogue(spark, data_dir, site)))
    store = get_job_store(spark, out_dir, "catalogue_csv_reload")
    with store.commit() as commit:
        write_csv(valid_rows, catalogue_headings(site), commit.folder("catalogue_csv"))
    return load_catalogue_csv(spark, store.folder("catalogue_csv"), site)


def load_catalogue_csv(
    spark: SparkSession, path: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Read exported catalogue CSV files into a typed DataFrame.

    Placeholders become null, except the default category and zero counts, which may be real values.
    """
    defaults = catalogue_defaults(site)
    text_columns = ("name", "address", "phone", "url")
    df = read_csv(spark, catalogue_headings(site), path).drop("record_no")
    return df.withColumns(
        {
            "id": F.expr("CAST(id AS BIGINT)"),
            **{name: F.nullif(name, F.lit(defaults[name])) for name in text_columns},
            **{name: fact_number(name, name, site) for name in NUMERIC_FIELDS},
        }
    )


def _read_pages(
    data_dir: str,
    entries: DataFrame,
    fields: Mapping[str, Field | str],
    how: str = "left",
) -> DataFrame:
    table_args = entries.sparkSession, data_dir, "page_files"
    is_bucketed = find_bucketed_store(*table_args) is not None
    return with_page_fields(entries, read_table(*table_args), fields, how, is_bucketed)


def _publish(
    store: Store,
    name: str,
    parsed: DataFrame,
    defaults: Mapping[str, str],
    *metric_fields: str,
) -> DataFrame:
    parsed, report = stage_with_report(parsed, defaults, *metric_fields)
    if report["rows"]:
        with store.commit() as commit:
            store_table(commit, name, parsed)
            commit.report |= report
        return store.read(name)
    reason = (
        f"all {report['tasks']} pages failed"
        if report["tasks"]
        else "it has no page to read"
    )
    warnings.warn(f"nothing written for {name}: {reason}", NothingWritten)
    return _valid_rows(parsed)


def _valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where("error IS NULL").drop("error")


def _headings(columns: list[str]) -> dict[str, str]:
    """Map columns to CSV headers, falling back to the column names when headers collide."""
    headers = [HEADINGS.get(column, column) for column in columns]
    return {
        name: header if headers.count(header) == 1 else name
        for name, header in zip(columns, headers)
    }
