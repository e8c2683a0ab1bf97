"""Jobs that import and export crawls as folders of plain files."""

import re
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placemill.operators.joins import skew_join
from placemill.operators.picks import earliest_per_key
from placemill.plans import catalogue
from placemill.plans.metadata import (
    ENTRY_KEY,
    ENTRY_VALUES,
    parse_entries,
    parse_sliced_files,
)
from placemill.plans.page_fields import IS_READABLE, PAGE_ERROR
from placemill.plans.url_lists import list_entries
from placemill.settings import DEFAULT_SITE, Site
from placemill.sources import exports, folders
from placemill.sources.exports import LIST_FILE, METADATA_FILE
from placemill.sources.scratch import stage
from placemill.sources.store import get_job_store
from placemill.sources.tables import find_table, read_table

CATALOGUE_FILE = "catalogue.csv"

_IMPORT_SCHEMA = """crawl_id BIGINT, path STRING, item_no BIGINT, target STRING, line_text STRING,
    id BIGINT, filename STRING, url STRING, quick_name STRING, collected_at TIMESTAMP,
    saved_at TIMESTAMP, size_bytes BIGINT"""
_EXPORT_SCHEMA = """crawl_id BIGINT, path STRING, record_no BIGINT, id BIGINT, url STRING,
    filename STRING, name STRING, collected_at TIMESTAMP"""


class _FolderContents(NamedTuple):
    """URL list slices, parsed metadata entries, pages and all crawl IDs read from the folders."""

    lists: DataFrame
    entries: DataFrame
    pages: DataFrame
    crawls: DataFrame


def import_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest raw crawl folders into the url_lines, page_metadata and page_files tables.

    `data_dir` contains the `folder_files` table or, failing that, the folders themselves, on any
    file system Spark supports; subfolders are ignored. Invalid lists and metadata are written to
    `quarantine` with a rejection reason. The store can be used as input to other jobs. The result
    reports the target table of each line, entry and file.
    """
    is_table = find_table(spark, data_dir, "folder_files")
    lists, entries, pages, crawls = (
        _load_from_table if is_table else _load_from_folders
    )(spark, data_dir)
    rejected = entries.where("status != 'ok'").selectExpr(
        "crawl_id",
        f"'{METADATA_FILE}' AS path",
        "bigint(entry_no) AS item_no",
        "if(status = 'corrupt', 'not a whole JSON array in UTF-8', 'not a valid entry') AS reason",
        "binary(source) AS content",
    )
    unreadable = earliest_per_key(
        lists.where(f"{IS_READABLE} IS NOT true"), ["crawl_id"], ["slice_no"]
    )
    rejected = rejected.union(
        unreadable.selectExpr("crawl_id", "path", "0", PAGE_ERROR, "content")
    )
    tables = {
        "url_lines": _explode_lines(
            skew_join(lists, unreadable, ["crawl_id"], "left_anti")
        ),
        "page_metadata": entries.where("status = 'ok'").select(
            *ENTRY_KEY, *ENTRY_VALUES
        ),
        "page_files": folders.as_page_files(pages),
        "quarantine": rejected,
    }

    store = get_job_store(spark, out_dir, "import_folders")
    with store.commit() as commit:
        commit.count(crawls, folders="count(DISTINCT crawl_id)")
        for table_name, df in tables.items():
            write_and_count = partial(commit.write, **{table_name: "count(*)"})
            commit.meanwhile(write_and_count, table_name, df.hint("rebalance"))

    return _union_with_schema(
        spark,
        _IMPORT_SCHEMA,
        store.read("url_lines").selectExpr(
            "*", f"'{LIST_FILE}' AS path", "line_no AS item_no", "'url_lines' AS target"
        ),
        entries.where("status = 'ok'").selectExpr(
            "*",
            f"'{METADATA_FILE}' AS path",
            "entry_no AS item_no",
            "'page_metadata' AS target",
        ),
        store.read("page_files").selectExpr(
            "*",
            "filename path",
            "0 item_no",
            "'page_files' target",
            "length(content) size_bytes",
        ),
        store.read("quarantine").selectExpr("*", "'quarantine' AS target"),
    )


def export_crawl_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Export each crawl as a folder containing its URL list, metadata JSON and catalogue CSV.

    The folders are written to the `crawls` output. Before the commit, they are read back with the
    readers the loading jobs use, and the job fails if the record counts differ. Returns the records
    that were read back.
    """

    def export_lists(root: str) -> int:
        entries = stage(list_entries(read_table(spark, data_dir, "url_lines")))
        exports.write_url_lists(entries, root, ["id", "line_no"], name=LIST_FILE)
        return entries.count()

    def export_metadata(root: str) -> int:
        metadata = read_table(spark, data_dir, "page_metadata", optional=True)
        exports.write_metadata(metadata, root, name=METADATA_FILE)
        return metadata.count()

    def export_catalogue(root: str) -> int:
        valid_rows = stage(
            catalogue.parse_catalogue(spark, data_dir, site).where("error IS NULL")
        )
        headers = catalogue.catalogue_headings(site)
        exports.write_csv(
            valid_rows, headers, root, name=CATALOGUE_FILE, byte_order_mark=False
        )
        return valid_rows.count()

    handlers = {
        LIST_FILE: (export_lists, _read_list_records),
        METADATA_FILE: (export_metadata, _read_metadata_records),
        CATALOGUE_FILE: (export_catalogue, partial(_read_catalogue_records, site)),
    }
    with get_job_store(spark, out_dir, "export_crawl_files").commit() as commit:
        root = commit.folder("crawls")
        write_futures = {
            path: commit.meanwhile(writer, root)
            for path, (writer, _) in handlers.items()
        }
        write_counts = {path: future.result() for path, future in write_futures.items()}
        read_futures = {
            path: commit.meanwhile(reader, spark, root)
            for path, (_, reader) in handlers.items()
            if write_counts[path]
        }
        read_dfs = [
            future.result().withColumn("path", F.lit(path))
            for path, future in read_futures.items()
        ]
        records = commit.write(
            "records", _union_with_schema(spark, _EXPORT_SCHEMA, *read_dfs)
        )
        read_counts = dict.fromkeys(handlers, 0) | dict(
            records.groupBy("path").count().collect()
        )
        if read_counts != write_counts:
            raise OSError(
                f"the files in {root} hold {read_counts} records instead of {write_counts}"
            )
        commit.report = {"written": write_counts, "read_back": read_counts}
    return records


def _load_from_table(spark: SparkSession, data_dir: str) -> _FolderContents:
    files = read_table(spark, data_dir, "folder_files").where("NOT contains(path, '/')")
    lists = files.where(files.path == LIST_FILE).withColumn("slice_no", F.lit(0))
    metadata = folders.as_metadata_files(files.where(files.path == METADATA_FILE))
    pages = files.where(~files.path.isin(LIST_FILE, METADATA_FILE))
    return _FolderContents(
        stage(lists), stage(parse_entries(metadata)), pages, files.select("crawl_id")
    )


def _load_from_folders(spark: SparkSession, root: str) -> _FolderContents:
    list_pattern = re.escape(LIST_FILE)
    metadata_pattern = re.escape(METADATA_FILE)
    pages = folders.read_folder_files(
        spark, root, rf"(?!(?:{list_pattern}|{metadata_pattern})\z).*"
    )
    lists = stage(folders.read_line_slices(spark, root, list_pattern))
    metadata = folders.read_metadata_slices(spark, root, metadata_pattern)
    crawls = (df.select("crawl_id") for df in (lists, metadata, pages))
    return _FolderContents(
        lists, parse_sliced_files(metadata), pages, reduce(DataFrame.union, crawls)
    )


def _explode_lines(slices: DataFrame) -> DataFrame:
    # Match each line with its terminator, or a non-empty final line without one.
    lines = F.regexp_extract_all(
        F.expr("string(content)"), F.lit(r"(?!\z)([^\r\n]*+)(?:\r\n|\r|\n|\z)")
    )
    slice_key = ["crawl_id", "slice_no"]
    running_total = F.sum("lines").over(
        Window.partitionBy("crawl_id").orderBy("slice_no")
    )
    counts = slices.select(*slice_key, F.size(lines).alias("lines")).withColumn(
        "so_far", running_total
    )
    exploded = slices.join(counts, slice_key).select("*", F.posexplode(lines))
    return exploded.selectExpr(
        "crawl_id", "so_far - lines + pos + 1 line_no", "col AS line_text"
    )


def _read_list_records(spark: SparkSession, root: str) -> DataFrame:
    lines = folders.read_url_lines(spark, root, line_end="\n")
    return list_entries(lines).withColumnRenamed("line_no", "record_no")


def _read_metadata_records(spark: SparkSession, root: str) -> DataFrame:
    entries = parse_sliced_files(folders.read_metadata_slices(spark, root)).where(
        "status = 'ok'"
    )
    return entries.withColumnsRenamed({"entry_no": "record_no", "quick_name": "name"})


def _read_catalogue_records(site: Site, spark: SparkSession, root: str) -> DataFrame:
    df = folders.read_csv(spark, catalogue.catalogue_headings(site), root).fillna("")
    return df.withColumn("id", df.id.cast("long"))


def _union_with_schema(spark: SparkSession, schema: str, *dfs: DataFrame) -> DataFrame:
    """Union DataFrames by name and select the columns of `schema`; missing columns are null."""
    empty_df = spark.createDataFrame([], schema).limit(0)
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union_by_name, dfs, empty_df).select(empty_df.columns)
