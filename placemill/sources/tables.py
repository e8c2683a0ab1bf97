"""Declared schemas and batch and streaming readers for the input tables.

A data folder holds each table as `<name>.parquet`, which may be one file or a folder of files.
A job's store can be used in place of a data folder. Given a comma-separated list of folders, each
table is read from the first one that contains it.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from placemill.sources.filesystem import Location
from placemill.sources.store import Store

SCHEMAS = {
    "cities": "city_id BIGINT, slug STRING, city_name STRING",
    "crawls": """crawl_id BIGINT, search_id BIGINT, city_id BIGINT, kind STRING,
        search_query STRING, base_url STRING, started_at TIMESTAMP""",
    "listing_pages": "crawl_id BIGINT, page_no INT, url STRING, html STRING, captured_at TIMESTAMP",
    "probe_pages": "crawl_id BIGINT, url STRING, html STRING, captured_at TIMESTAMP",
    "url_lines": "crawl_id BIGINT, line_no BIGINT, line_text STRING",
    "fetch_log": """fetch_id BIGINT, crawl_id BIGINT, url STRING, client STRING, http_status INT,
        final_url STRING, body STRING, error_kind STRING, error STRING, elapsed_ms INT,
        fetched_at TIMESTAMP, logged_at TIMESTAMP""",
    "page_files": """file_id BIGINT, crawl_id BIGINT, filename STRING, content BINARY,
        saved_at TIMESTAMP""",
    "hours_pages": """file_id BIGINT, crawl_id BIGINT, filename STRING, content BINARY,
        saved_at TIMESTAMP""",
    "page_metadata": """crawl_id BIGINT, id BIGINT, filename STRING, url STRING,
        quick_name STRING, collected_at TIMESTAMP""",
    "metadata_files": "upload_id BIGINT, crawl_id BIGINT, json_text STRING, written_at TIMESTAMP",
    "page_labels": "file_id BIGINT, label STRING",
    "folder_files": "crawl_id BIGINT, path STRING, content BINARY, modified_at TIMESTAMP",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

# SQL expression for a file's surrogate key. Saving a file again under the same name changes it.
FILE_ID = "xxhash64(crawl_id, filename, saved_at)"

# SQL expression for a row's physical location, a deterministic tiebreaker for duplicate rows.
ROW_ADDRESS = "struct(xxhash64(_metadata.file_path) AS file, _metadata.row_index)"

_COMPATIBLE_TYPES = {"int": "bigint", "timestamp_ntz": "timestamp"}


class InputError(Exception):
    """An input is missing or doesn't have the expected schema or format."""


class NothingWritten(UserWarning):
    """A job had no input to process and left its output unchanged."""


def find_table(
    spark: SparkSession, data_dir: str, name: str
) -> Location | Store | None:
    """Return a table's location or the store that contains it, or None if it is missing."""
    for folder in dict.fromkeys([str(data_dir), *str(data_dir).split(",")]):
        if (location := Location(spark, folder) / f"{name}.parquet").exists():
            return location
        if name in (store := Store(spark, folder)):
            _check_columns(name, store.schema(name))
            return store
    return None


def get_table_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the paths that make up a table, raising `InputError` if it is missing."""
    source = _require_table(find_table(spark, data_dir, name), data_dir, name)
    return source.folders(name) if isinstance(source, Store) else [source.uri]


def read_table(
    spark: SparkSession, data_dir: str, name: str, optional: bool = False
) -> DataFrame:
    """Read a table with its declared schema. A missing `optional` table reads as empty."""
    source = find_table(spark, data_dir, name)
    schema = SCHEMAS[name]
    if optional and not source:
        return spark.createDataFrame([], schema).limit(0)
    if not isinstance(_require_table(source, data_dir, name), Store):
        return spark.read.schema(schema).parquet(source.uri)
    if source.outputs[name].bucketed:
        return source.read(name)
    return spark.read.schema(schema).parquet(*source.folders(name))


def read_available_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    """Read several tables, at least one of which must exist. Missing tables read as empty."""
    any_exists = any(find_table(spark, data_dir, name) for name in names)
    _require_table(any_exists, data_dir, " or ".join(names))
    return [read_table(spark, data_dir, name, optional=True) for name in names]


def find_bucketed_store(spark: SparkSession, data_dir: str, name: str) -> Store | None:
    """Return the store a table is read from if the table is bucketed, otherwise None."""
    source = find_table(spark, data_dir, name)
    return (
        source if isinstance(source, Store) and source.outputs[name].bucketed else None
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table in a data folder as a file stream."""
    folder, _, basename = get_table_paths(spark, data_dir, name)[0].rpartition("/")
    if folder not in str(data_dir):
        raise InputError(f"a stream can't follow the table {name} in a store")
    # The file source only accepts a single-file table through a glob pattern. With the default
    # maxFileAge, it would ignore late-arriving files dated over a week before the newest file.
    pattern = f"{folder}/{{{basename}}}"
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(pattern)


def fingerprint_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, str]:
    """Fingerprint each table to detect when a file with rows is added, removed or rewritten."""
    metadata_columns = (
        "_metadata.file_path, _metadata.file_size, _metadata.file_modification_time"
    )
    hashes = [
        read_table(spark, data_dir, name).selectExpr(
            f"'{name}' AS name",
            f"CAST(xxhash64({metadata_columns}) AS DECIMAL(28)) AS mark",
        )
        for name in names
    ]
    checksums = dict(
        reduce(DataFrame.union, hashes).groupBy("name").sum("mark").collect()
    )
    return {name: str(checksums.get(name)) for name in names}


def check_schemas(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Raise `InputError` unless each table exists and is compatible with its declared schema."""
    for name in names:
        _check_columns(
            name, spark.read.parquet(*get_table_paths(spark, data_dir, name)).schema
        )


def _require_table[Found](source: Found | None, data_dir: str, name: str) -> Found:
    if not source:
        raise InputError(f"there is no table {name} in {data_dir}")
    return source


def _check_columns(name: str, schema: StructType) -> None:
    actual = [(column.name, column.dataType.simpleString()) for column in schema]
    compatible = {
        *actual,
        *((column, _COMPATIBLE_TYPES.get(dtype)) for column, dtype in actual),
    }
    expected = [
        tuple(column.lower().split()) for column in SCHEMAS.get(name, "").split(",")
    ]
    if missing := [
        " ".join(column) for column in expected if column and column not in compatible
    ]:
        raise InputError(f"table {name} lacks the columns {', '.join(missing)}")
