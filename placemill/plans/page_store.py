"""Bucket pages and metadata on the same key so that downstream joins avoid a shuffle."""

from pyspark.sql import DataFrame, SparkSession

from placemill.plans.catalogue import (
    FILE_KEY,
    STORED_TASKS,
    catalogue_tasks,
    join_bucketed_files,
)
from placemill.plans.page_fields import IS_READABLE
from placemill.settings import DEFAULT_SITE, Site
from placemill.sources.store import get_job_store
from placemill.sources.tables import fingerprint_tables, read_table


def bucket_saved_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket the pages and their metadata by crawl and file name, and check each entry's file.

    Pages are shuffled once, on write. With this store as their first input, `build_catalogue`,
    `build_contact_table` and `reparse_extra_fields` use a bucketed join and parse only the files
    that an entry references. A large crawl is spread across all buckets. `buckets` defaults to the
    number of shuffle partitions; allow one for every few hundred megabytes of pages.

    Returns one row per entry, with `state` 'readable', 'unreadable' or 'missing'. A rerun on
    unchanged inputs skips the write and reads from the stored tables.
    """
    store = get_job_store(spark, out_dir, "bucket_saved_pages")
    layout = {
        "buckets": buckets or int(spark.conf.get("spark.sql.shuffle.partitions")),
        "file_prefix": site.file_prefix,
        "inputs": fingerprint_tables(spark, data_dir, "page_files", "page_metadata"),
    }
    if store.report != layout:
        tables = {name: read_table(spark, data_dir, name) for name in layout["inputs"]}
        tables[STORED_TASKS] = catalogue_tasks(
            tables["page_files"], tables["page_metadata"], site
        )
        with store.commit() as commit:
            commit.report = layout
            for name, df in tables.items():
                commit.meanwhile(
                    commit.write_bucketed, name, df, FILE_KEY, layout["buckets"]
                )

    state = (
        f"if(file_id IS NULL, 'missing', if({IS_READABLE}, 'readable', 'unreadable'))"
    )
    joined = join_bucketed_files(
        store.read("page_metadata"), store.read("page_files"), "left"
    )
    return joined.selectExpr(
        *FILE_KEY,
        "id",
        "file_id",
        f"{state} AS state",
        "bigint(length(content)) AS size_bytes",
    )
