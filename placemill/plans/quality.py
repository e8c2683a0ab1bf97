"""Data quality reports for downloading and parsing, and page validation before publishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placemill.functions import body_fields, head_fields
from placemill.functions.head_fields import NUMERIC_FIELDS
from placemill.functions.text import (
    decimal_number,
    null_if_empty,
    sql_string,
    whole_number,
    remove_whitespace,
)
from placemill.functions.urls import parse_filename_id, place_id_of
from placemill.operators.joins import skew_join, bloom_prune
from placemill.operators.picks import top_n_per_key
from placemill.plans import catalogue
from placemill.plans.catalogue import FILE_KEY
from placemill.plans.downloads import (
    DOWNLOAD_ERRORS_SHOWN,
    SHORT_ERROR_LENGTH,
    download_outcomes,
)
from placemill.plans.page_fields import (
    IS_READABLE,
    PAGE_ERROR,
    address_candidate_fields,
    read_fields,
    read_fields_or_error,
    with_body_address,
)
from placemill.settings import DEFAULT_SITE, Site
from placemill.sources.scratch import stage
from placemill.sources.store import TableSpec, get_job_store
from placemill.sources.tables import read_table

PARSE_ERRORS_SHOWN = 5
PREVIEW_FIELDS = ("name", "address", "phone", "rating")
COMPARED_FIELDS = ("name", "address", "rating", "reviews")


def parse_summary(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Count the missing, parsed, failed and ignored files in each crawl folder's catalogue run."""
    files = read_table(spark, data_dir, "page_files").selectExpr(
        *FILE_KEY, "0 AS entries", f"{IS_READABLE} IS true AS readable"
    )
    entries = read_table(spark, data_dir, "page_metadata", optional=True).selectExpr(
        *FILE_KEY, "1 AS entries", "CAST(NULL AS BOOLEAN) AS readable"
    )
    file_stats = (
        files.union(entries)
        .groupBy(FILE_KEY)
        .agg(F.expr("sum(entries) AS entries"), F.expr("max(readable) AS readable"))
        .withColumn("numbered", F.isnotnull(parse_filename_id("filename", site)))
    )
    # Each metric has two expressions: one for folders with metadata, one for scanned folders.
    metrics = {
        "found_by": ("'metadata'", "'scan'"),
        "missing_files": ("sum(if(readable IS NULL, entries, 0))", "0"),
        "successes": (
            "sum(if(readable, entries, 0))",
            "count_if(numbered AND readable)",
        ),
        "errors": (
            "sum(if(NOT readable, entries, 0))",
            "count_if(numbered AND NOT readable)",
        ),
        "ignored_files": ("count_if(entries = 0)", "count_if(NOT numbered)"),
    }
    return file_stats.groupBy("crawl_id").agg(
        *(
            F.expr(f"if(max(entries) > 0, {metadata_sql}, {scan_sql}) AS {name}")
            for name, (metadata_sql, scan_sql) in metrics.items()
        )
    )


def first_errors(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return each crawl's first ten download errors and first five parse errors."""

    def take_errors(
        errors: DataFrame, step: str, subject_col: str, tiebreaker: str, n: int
    ) -> DataFrame:
        return top_n_per_key(
            errors, ["crawl_id"], ["id", tiebreaker], n, "error_no"
        ).selectExpr(
            "crawl_id",
            f"'{step}' AS stage",
            "error_no",
            "id",
            f"{subject_col} AS subject",
            f"left(error, {SHORT_ERROR_LENGTH}) AS message",
        )

    download_errors = download_outcomes(spark, data_dir, site).where(
        "error IS NOT NULL"
    )
    unreadable = (
        read_table(spark, data_dir, "page_files")
        .selectExpr(*FILE_KEY, f"{PAGE_ERROR} AS error")
        .where("error IS NOT NULL")
    )
    parse_errors = skew_join(
        catalogue.read_tasks(spark, data_dir, site), unreadable, FILE_KEY, "inner"
    )
    return take_errors(
        download_errors, "download", "url", "line_no", DOWNLOAD_ERRORS_SHOWN
    ).union(
        take_errors(parse_errors, "parse", "filename", "filename", PARSE_ERRORS_SHOWN)
    )


def catalogue_completeness(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compute phone, rating, bill and website fill rates per crawl for catalogue and contacts."""
    tables = {
        "catalogue": (
            "true",
            catalogue.CATALOGUE_MEASURES,
            catalogue.catalogue_fields(site),
            catalogue.catalogue_defaults(site),
        ),
        "contacts": (
            "from_metadata",
            catalogue.CONTACT_MEASURES,
            catalogue.contact_fields(site),
            catalogue.contact_defaults(site),
        ),
    }
    fields, metrics = {}, []
    for table, (row_filter, measures, table_fields, defaults) in tables.items():
        for name in measures:
            fields[f"{table}_{name}"] = table_fields[name]
            is_filled = (
                f"{row_filter} AND {table}_{name} != {sql_string(defaults[name])}"
            )
            metrics.append(
                f"""struct('{table}' AS table_name, '{name}' AS field,
                    count_if({row_filter}) AS row_count, count_if({is_filled}) AS filled)"""
            )

    pages = read_fields(read_table(spark, data_dir, "page_files"), fields, FILE_KEY)
    return (
        skew_join(catalogue.read_tasks(spark, data_dir, site), pages, FILE_KEY, "inner")
        .groupBy("crawl_id")
        .agg(F.expr(f"array({', '.join(metrics)}) AS figures"))
        .selectExpr("crawl_id", "inline(figures)")
        .where("row_count > 0")
        .selectExpr("*", "filled / row_count AS filled_share")
    )


def catalogue_preview(
    spark: SparkSession,
    data_dir: str,
    site: Site = DEFAULT_SITE,
    rows_per_crawl: int = 5,
) -> DataFrame:
    """Return the first catalogue rows of each crawl, parsing only the pages for those rows."""
    files = read_table(spark, data_dir, "page_files")
    readable = files.where(IS_READABLE).select(*FILE_KEY, "file_id")
    tasks = skew_join(
        catalogue.read_tasks(spark, data_dir, site), readable, FILE_KEY, "inner"
    )
    first_tasks = top_n_per_key(
        tasks, ["crawl_id"], ["id", "filename"], rows_per_crawl, "row_no"
    )

    passthrough_cols = ["crawl_id", "row_no", "id"]
    preview = stage(first_tasks.select("file_id", *passthrough_cols))
    pages = bloom_prune(files.select("file_id", "content"), preview, ["file_id"]).join(
        preview, "file_id"
    )
    fields = catalogue.catalogue_fields(site)
    return read_fields(
        pages, {name: fields[name] for name in PREVIEW_FIELDS}, passthrough_cols
    )


def page_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Validate every saved page, storing the fields of valid pages and quarantining the rest."""
    typed_fields = head_fields.typed_head_fields(site)
    raw_fields = head_fields.raw_head_fields(site)
    fields = typed_fields | {
        f"{name}_given": raw_fields[name].then(F.isnotnull) for name in NUMERIC_FIELDS
    }
    passthrough_cols = ["file_id", *FILE_KEY, "saved_at"]
    pages = read_fields_or_error(
        read_table(spark, data_dir, "page_files"), fields, passthrough_cols
    )

    listed_id = place_id_of("url", site)
    listed_id_bounds = (
        read_table(spark, data_dir, "page_metadata", optional=True)
        .groupBy(FILE_KEY)
        .agg(
            F.min(listed_id).alias("least_listed"),
            F.max(listed_id).alias("most_listed"),
        )
    )
    checks = {
        "no_name": "name IS NULL",
        "no_address": "address IS NULL",
        "no_place_id": "place_id IS NULL",
        "bad_number": " OR ".join(
            f"({name}_given AND {name} IS NULL)" for name in NUMERIC_FIELDS
        ),
        "other_place": "place_id != least_listed OR place_id != most_listed",
    }
    failed_sql = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in checks.items()
    )
    reasons_sql = f"if(error IS NULL, array_compact(array({failed_sql})), array('unreadable')) AS reasons"
    with get_job_store(spark, out_dir, "page_validation").commit() as commit:
        _, quarantine = commit.sift(
            skew_join(pages, listed_id_bounds, FILE_KEY).selectExpr("*", reasons_sql),
            "size(reasons) = 0",
            good=TableSpec("valid_pages", [*passthrough_cols, *typed_fields]),
            bad=TableSpec("quarantine", [*passthrough_cols, *typed_fields, "reasons"]),
        )
    return quarantine.selectExpr(
        "file_id", "explode(reasons) AS check_name", "crawl_id"
    )


def parser_agreement(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compare the values parsed from title and meta tags with those parsed from the body."""
    head = head_fields.typed_head_fields(site)
    body = body_fields.rating_price_fields(site)
    fields = {
        **{f"head_{name}": head[name] for name in COMPARED_FIELDS},
        **address_candidate_fields(site),
        "name": body_fields.HEADING.then(null_if_empty),
        "rating": body["rating"].then(decimal_number),
        "reviews": body["reviews"].then(whole_number),
    }
    pages = read_fields(read_table(spark, data_dir, "page_files"), fields, ["crawl_id"])
    crawls, cities = (
        read_table(spark, data_dir, name) for name in ("crawls", "cities")
    )
    pages = with_body_address(pages, crawls, cities, site)

    comparisons_sql = ", ".join(
        f"""struct('{name}' AS field, head_{name} = {name} AS same,
            head_{name} IS NOT NULL AS in_head, {name} IS NOT NULL AS in_body)"""
        for name in COMPARED_FIELDS
    )
    metrics = [
        "count_if(same) AS agreeing",
        "count_if(NOT same) AS differing",
        "count_if(in_head AND NOT in_body) AS head_only",
        "count_if(in_body AND NOT in_head) AS body_only",
        "count_if(NOT in_head AND NOT in_body) AS neither",
    ]
    return (
        pages.withColumn("address", null_if_empty("address"))
        .selectExpr("crawl_id", f"inline(array({comparisons_sql}))")
        .groupBy("crawl_id", "field")
        .agg(*map(F.expr, metrics))
    )


def fact_conflicts(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Find Open Graph values that override a different value in the description.

    A common cause is a number truncated at a space between digit groups.
    """
    og = head_fields.og_fields(site)
    description = head_fields.description_fields(site)
    fields = {
        **{f"og_{name}": og[name] for name in NUMERIC_FIELDS},
        **{f"description_{name}": description[name] for name in NUMERIC_FIELDS},
    }
    pairs = ", ".join(
        f"'{name}', og_{name}, description_{name}" for name in NUMERIC_FIELDS
    )
    unpivoted = read_fields(
        read_table(spark, data_dir, "page_files"), fields
    ).selectExpr(
        "file_id",
        f"stack({len(NUMERIC_FIELDS)}, {pairs}) AS (field, og_value, description_value)",
    )
    og_value = remove_whitespace("og_value")
    desc_value = remove_whitespace("description_value")
    return unpivoted.where(og_value != desc_value).withColumn(
        "cut_short", F.endswith(desc_value, og_value)
    )
