"""Scan all files in a tree of crawl folders with Spark readers, on any Hadoop file system.

Spark readers skip empty files and files whose names start with '.' or '_'. The folders are
therefore also listed, and skipped files are read in a second pass through a ViewFs mount table that
aliases them to names Spark accepts. The driver handles only file names, for a bounded number of
folders at a time; all file contents are read on the executors.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from placemill.sources.filesystem import (
    URI_PREFIX_PATTERN,
    NO_CHECKSUM_OPTIONS,
    Location,
)
from placemill.sources.scratch import new_scratch_path

FOLDERS_PER_SCAN = 5000
FILES_PER_MOUNT = 500

_LISTING_TASKS_PER_CORE = 2

_FILE_STATUS_SCHEMA = pa.schema(
    {
        "alias": pa.string(),
        "address": pa.string(),
        "file_size": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


def list_crawl_folders(spark: SparkSession, root: str) -> list[str]:
    """List the entries in `root` whose names end with a digit."""
    return [
        name
        for name in Location(spark, root).child_names()
        if re.search(r"[0-9]\Z", name)
    ]


def create_small_files_session(spark: SparkSession) -> SparkSession:
    """Create a session with the config of `spark`, tuned for many folders and small files per task.

    By default Spark launches one task per folder listed and one per 32 files read. No reader option
    controls this, and a separate session leaves `spark` unchanged for the threads that share it.
    """
    session = spark.newSession()
    inherited_conf = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    listing_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    overrides = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
        "spark.sql.files.openCostInBytes": "32k",
        # Disable the file listing cache, since listings are never reused.
        "spark.sql.hive.filesourcePartitionFileCacheSize": "0",
    }
    for name, value in (inherited_conf | overrides).items():
        session.conf.set(name, value)
    return session


def scan_folders(
    spark: SparkSession,
    root: str,
    name_pattern: str,
    cut_at: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Stage the files directly inside each crawl folder whose names fully match `name_pattern`.

    The columns are address ('folder/name'), file_size, modified_at, block_start and content, which
    is null for unreadable files. Each row is a whole file or, if the `cut_at` delimiter is set, one
    delimited record, which lets Spark split large files across tasks. `prepare` runs in the read
    tasks, receives each block's records in order, and must preserve `address`.
    """
    root_dir = Location(spark, root)
    staging_path = new_scratch_path(spark)
    is_match = F.col("address").rlike(rf"(?s)\A[^/]++/(?![^/]*+/)(?:{name_pattern})\z")
    empty_df = prepare(_read_skipped_files(root_dir, []))

    def stage_batch(df: DataFrame) -> DataFrame:
        prepare(df).write.parquet(batch_path := f"{staging_path}/{uuid.uuid4().hex}")
        return spark.read.schema(empty_df.schema).parquet(batch_path)

    folders = list_crawl_folders(spark, root)
    scan_root = Location(create_small_files_session(spark), root)
    for batch in batched(folders, FOLDERS_PER_SCAN):
        scanned = stage_batch(_scan(scan_root, batch, cut_at).where(is_match)).select(
            "address"
        )
        listed = pa.table(
            {"address": pa.array(root_dir.names_below(batch), pa.string())}
        )
        skipped = (
            spark.createDataFrame(listed)
            .where(is_match)
            .join(scanned, "address", "left_anti")
        )
        for rows in batched(skipped.toLocalIterator(), FILES_PER_MOUNT):
            stage_batch(_read_skipped_files(root_dir, [row.address for row in rows]))
    reader = spark.read.schema(empty_df.schema).option("recursiveFileLookup", True)
    return reader.parquet(staging_path) if folders else empty_df


def _create_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(ignoreMissingFiles=True, **NO_CHECKSUM_OPTIONS)


def _scan(root: Location, folders: Sequence[str], cut_at: str | None) -> DataFrame:
    escaped_names = (re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", name) for name in folders)
    paths = [f"{root.uri}/{name}" for name in escaped_names]
    # Recursive lookup disables partition discovery, which would treat subfolders as partitions.
    reader = _create_reader(root.spark).option("recursiveFileLookup", True)
    files = (
        reader.text(paths, lineSep=cut_at)
        if cut_at
        else reader.load(paths, "binaryFile")
    )
    return files.select(
        _relative_path(root, F.col("_metadata.file_path")).alias("address"),
        "_metadata.file_size",
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value" if cut_at else "content").cast("binary").alias("content"),
    )


def _relative_path(root: Location, encoded_uri: Column) -> Column:
    uri = F.url_decode(F.replace(encoded_uri, F.lit("+"), F.lit("%2B")))
    return F.substr(
        F.regexp_replace(uri, URI_PREFIX_PATTERN, ""), F.lit(len(root.full_path()) + 2)
    )


def _read_skipped_files(root: Location, relative_paths: Sequence[str]) -> DataFrame:
    """Read files that `_scan` skipped into the same schema, one row each, ignoring subfolders."""
    mount_table = f"files{uuid.uuid4().hex}"
    statuses = []
    links = {}
    for index, relative_path in enumerate(relative_paths):
        file = root / relative_path
        if (status := file.status()) and status.is_file:
            statuses.append(
                (str(index), relative_path, status.size, 1000 * status.modified_ms)
            )
            if status.size:
                links[index] = file.resolved().absolute_uri()

    records = [dict(zip(_FILE_STATUS_SCHEMA.names, status)) for status in statuses]
    files = root.spark.createDataFrame(
        pa.Table.from_pylist(records, _FILE_STATUS_SCHEMA)
    )
    if links:
        mounts = {
            f"fs.viewfs.mounttable.{mount_table}.link./{i}": uri
            for i, uri in links.items()
        }
        aliases = [f"viewfs://{mount_table}/{index}" for index in links]
        mounted = (
            _create_reader(root.spark).options(**mounts).load(aliases, "binaryFile")
        )
        contents = mounted.selectExpr("_metadata.file_name AS alias", "content")
        files = files.join(contents, "alias", "left")
    else:
        files = files.withColumn("content", F.lit(None))
    content_sql = "if(file_size = 0, X'', content) AS content"
    return files.selectExpr(
        "address", "file_size", "modified_at", "0L AS block_start", content_sql
    )
