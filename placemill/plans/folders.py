"""Jobs that compact crawl folders and validate their contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placemill.functions.dates import utc_month
from placemill.functions.urls import parse_filename_id, page_filename, place_id_of
from placemill.plans.catalogue import FILE_KEY
from placemill.plans.crawls import filter_by_crawl_kind
from placemill.plans.page_fields import IS_READABLE, PAGE_TEXT
from placemill.plans.url_lists import list_entries
from placemill.settings import DEFAULT_SITE, Site
from placemill.sources import folders
from placemill.sources.store import TableSpec, get_job_store
from placemill.sources.tables import read_table

# An HLL sketch with 2^14 registers has a standard error below 1%.
SKETCH_SIZE_BITS = 14


def page_folder_compact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    from_folders: bool = False,
) -> DataFrame:
    """Compact the numbered HTML files into one page table, quarantining those that are not UTF-8.

    The output table is `page_files`, so the store can be used as input to the parsing jobs. If
    `from_folders` is set, `data_dir` contains crawl folders instead of tables.
    """
    if from_folders:
        files = folders.read_page_files(spark, data_dir)
    else:
        files = read_table(spark, data_dir, "page_files")
    numbered = files.withColumn("id", parse_filename_id("filename", site)).where(
        "id IS NOT NULL"
    )
    status = f"if(content IS NULL, 'unreadable', if({IS_READABLE}, 'success', 'bad_encoding'))"
    validated = numbered.hint("rebalance").withColumn("status", F.expr(status))
    with get_job_store(spark, out_dir, "page_folder_compact").commit() as commit:
        pages, quarantine = commit.sift(
            validated,
            "status = 'success'",
            good=TableSpec("page_files", validated.columns),
            bad=TableSpec("quarantine", validated.columns),
        )
    return pages.union(quarantine).selectExpr(
        *FILE_KEY,
        "id",
        "status",
        "bigint(length(content)) AS size_bytes",
        f"{PAGE_TEXT} AS html",
    )


def folder_reconcile(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Report mismatches between each saved crawl's URL list, metadata and files, by file name."""
    entries = list_entries(read_table(spark, data_dir, "url_lines"))
    listed_files = entries.withColumn("filename", page_filename("id", site))
    file_refs = (
        listed_files.selectExpr(*FILE_KEY, "'list' AS source")
        .union(
            read_table(spark, data_dir, "page_metadata").selectExpr(
                *FILE_KEY, "'metadata'"
            )
        )
        .union(
            read_table(spark, data_dir, "page_files").selectExpr(*FILE_KEY, "'file'")
        )
    )
    source_counts = file_refs.groupBy(FILE_KEY).agg(
        F.expr("count_if(source = 'list') AS list_lines"),
        F.expr("count_if(source = 'metadata') AS metadata_rows"),
        F.expr("any(source = 'file') AS has_file"),
    )
    issue_sql = """
        CASE WHEN NOT has_file AND metadata_rows > 0 THEN 'file_lost'
             WHEN NOT has_file THEN 'not_downloaded'
             WHEN list_lines = 0 THEN 'unlisted'
             WHEN metadata_rows = 0 THEN 'no_metadata'
             WHEN list_lines > 1 OR metadata_rows > 1 THEN 'repeated' END"""
    issues = source_counts.withColumn("issue", F.expr(issue_sql)).where(
        "issue IS NOT NULL"
    )
    return filter_by_crawl_kind(issues, read_table(spark, data_dir, "crawls"), "saved")


def duplicate_places(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Find places saved under multiple list IDs within a crawl."""
    agg_exprs = [
        "count(DISTINCT id) AS copies",
        "count(DISTINCT url) AS url_variants",
        "min(id) AS first_id",
        "max(id) AS last_id",
    ]
    by_place = _place_entries(spark, data_dir, site).groupBy("crawl_id", "place_id")
    return by_place.agg(*map(F.expr, agg_exprs)).where("copies > 1")


def approx_distinct_places(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Estimate distinct place counts in the saved rows per city and month, per city and overall.

    A row count and an HLL sketch are stored for each crawl, then merged by city and month. Each run
    upserts the summaries of its input crawls, so later runs can process either all crawls or only
    those that are new or have grown.
    """
    store = get_job_store(spark, out_dir, "approx_distinct_places")
    keys = ["city_id", "month_start"]
    sketch = F.hll_sketch_agg("place_id", SKETCH_SIZE_BITS).alias("sketch")
    by_crawl = _place_entries(spark, data_dir, site).groupBy("crawl_id")
    crawls = read_table(spark, data_dir, "crawls").select(
        "crawl_id", "city_id", utc_month("started_at").alias("month_start")
    )
    summaries = by_crawl.agg(F.expr("count(*) AS row_count"), sketch).join(
        crawls, "crawl_id"
    )
    agg_exprs = [
        F.expr("sum(row_count) AS row_count"),
        F.expr("hll_union_agg(sketch) AS sketch"),
    ]
    with store.commit() as commit:
        upserted = commit.upsert("crawl_sketches", summaries, ["crawl_id"])
        unchanged = store.read("crawl_sketches", like=upserted).join(
            upserted, "crawl_id", "left_anti"
        )
        sketches = commit.write(
            "sketches", upserted.union(unchanged).groupBy(keys).agg(*agg_exprs)
        )

    scope = "if(city_id IS NULL, 'all', if(month_start IS NULL, 'city', 'city_month')) AS scope"
    rollups = sketches.rollup(*keys).agg(*agg_exprs).where("row_count > 0")
    return rollups.selectExpr(
        scope, *keys, "row_count", "hll_sketch_estimate(sketch) AS places"
    )


def _place_entries(spark: SparkSession, data_dir: str, site: Site) -> DataFrame:
    metadata = read_table(spark, data_dir, "page_metadata")
    return metadata.withColumn("place_id", place_id_of("url", site)).where(
        "place_id IS NOT NULL"
    )
