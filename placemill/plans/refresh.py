"""Keep a published catalogue in sync with metadata corrections from later runs.

The catalogue's store records a checksum of each crawl's inputs. A refresh compares these with the
checksums of the current entries and files, so it does not need to track when metadata files
arrived, and it completes any work left by an interrupted run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placemill.operators.joins import skew_join, bloom_prune
from placemill.plans import catalogue, metadata
from placemill.plans.catalogue import FILE_KEY
from placemill.settings import DEFAULT_SITE, Site
from placemill.sources.exports import write_csv
from placemill.sources.scratch import stage, staging_scope
from placemill.sources.store import Store, get_job_store
from placemill.sources.tables import read_table


def catalogue_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    files_dir: str | None = None,
    metadata_dir: str | None = None,
) -> DataFrame:
    """Merge metadata updates and rebuild the catalogue for crawls whose entries changed.

    `data_dir` holds the pages and the initial `page_metadata`. `files_dir` (default: `data_dir`)
    holds the updates, as the `metadata_files` table or in crawl folders. `metadata_dir` is the
    `metadata_upsert` store (default: the one in `out_dir`), where invalid files and entries are
    quarantined.

    In addition to the catalogue columns, each row has its entry's `listed_url`, `quick_name` and
    `collected_at`. `origin` is the entry's outcome, or 'scan' for a crawl without entries. The
    `errors` table lists the entries whose file is missing or unreadable.
    """
    files = read_table(spark, data_dir, "page_files")
    catalogue_store = get_job_store(spark, out_dir, "catalogue_refresh")
    if metadata_dir:
        metadata_store = Store(spark, metadata_dir)
    else:
        metadata_store = get_job_store(spark, out_dir, "metadata_upsert")

    with staging_scope(spark):
        metadata.initialize_entries(metadata_store, data_dir)
        if "catalogue" not in catalogue_store:
            publish_changes(
                catalogue_store, metadata.current_entries(metadata_store), files, site
            )
        metadata.merge_entries(
            metadata_store, metadata.read_entries(spark, files_dir or data_dir)
        )
        publish_changes(
            catalogue_store, metadata.current_entries(metadata_store), files, site
        )
    return catalogue_store.read("catalogue")


def publish_changes(
    store: Store, entries: DataFrame, files: DataFrame, site: Site
) -> None:
    """Replace the rows of stale crawls, parsing only their pages.

    The CSV export is fully rewritten from the table, so it always contains every crawl and no
    stale rows. If the catalogue exists and no crawl is stale, nothing is written.
    """
    checksums = stage(_crawl_checksums(entries, files, site))
    stored_checksums = store.read("built_from", like=checksums).withColumnRenamed(
        "digest", "built"
    )
    joined = checksums.join(stored_checksums, "crawl_id", "full")
    stale_crawls = stage(joined.where("NOT digest <=> built").select("crawl_id"))
    if "catalogue" in store and stale_crawls.isEmpty():
        return

    parsed = stage(_parse_crawls(stale_crawls, entries, files, site))
    valid = parsed.where("error IS NULL").drop("error")
    failed = parsed.where("error IS NOT NULL")
    with store.commit() as commit:
        commit.meanwhile(commit.write, "built_from", checksums)
        commit.count(stale_crawls, crawls_rebuilt="count(*)")
        commit.upsert("catalogue", valid, ["crawl_id"], replacing=stale_crawls)
        table = commit.read("catalogue")
        headers = catalogue.catalogue_headings(site)
        commit.meanwhile(write_csv, table, headers, commit.folder("catalogue_csv"))
        commit.count(table, rows="count(*)")
        commit.upsert(
            "errors",
            failed.select(*FILE_KEY, "id", "error"),
            ["crawl_id"],
            stale_crawls,
        )
        missing_sql = f"count_if(error = '{catalogue.MISSING_FILE}')"
        commit.count(
            commit.read("errors"),
            missing=missing_sql,
            unreadable=f"count(*) - {missing_sql}",
        )


def _crawl_checksums(entries: DataFrame, files: DataFrame, site: Site) -> DataFrame:
    """Compute a checksum per crawl over its entries, its file metadata and the site settings."""

    def hash_rows(df: DataFrame) -> DataFrame:
        row_hash = F.xxhash64(F.xxhash64(F.lit(repr(site))), *df.columns)
        return df.select("crawl_id", row_hash.cast("decimal(28)").alias("mark"))

    row_hashes = hash_rows(entries).union(hash_rows(files.drop("content")))
    return row_hashes.groupBy("crawl_id").agg(F.sum("mark").alias("digest"))


def _parse_crawls(
    crawls: DataFrame, entries: DataFrame, files: DataFrame, site: Site
) -> DataFrame:
    listed = entries.withColumnsRenamed({"url": "listed_url", "outcome": "origin"})
    scanned = catalogue.scanned_files(files, entries, site).withColumn(
        "origin", F.lit("scan")
    )
    tasks = listed.unionByName(scanned, allowMissingColumns=True)
    tasks = skew_join(tasks, crawls, ["crawl_id"], "left_semi")

    fields = catalogue.catalogue_fields(site)
    parsed = catalogue.with_page_fields(
        tasks, bloom_prune(files, crawls, ["crawl_id"]), fields
    )
    entry_cols = "listed_url", "quick_name", "collected_at", "origin"
    return parsed.select("crawl_id", "id", *fields, "filename", *entry_cols, "error")
