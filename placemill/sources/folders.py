"""Read raw crawl folders: one folder per crawl, with a name that ends in the crawl id.

    <root>/7/all_urls.txt, <root>/7/metadata.json, <root>/7/cafe_0001.html, ...

List, metadata and CSV files can be any size; large files are split across multiple tasks.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placemill.functions.text import first_group, sql_string
from placemill.operators.ordered import OrderedWindow, running_total
from placemill.sources.filesystem import NO_CHECKSUM_OPTIONS, Location
from placemill.sources.records import (
    BYTE_ORDER_MARK,
    CSV,
    JSON_ARRAY,
    LINES,
    read_record_blocks,
)
from placemill.sources.scans import (
    list_crawl_folders,
    scan_folders,
    create_small_files_session,
)
from placemill.sources.scratch import new_scratch_path
from placemill.sources.tables import FILE_ID, InputError

_CRAWL_ID_PATTERN = "((?:(?<![^=/])-)?[0-9]+)"
_LIST_FILE_GLOB = "*.txt"
_METADATA_FILE_PATTERN = r"[^._].*\.json"
_CSV_FILE_PATTERN = r"[^._].*\.csv"
_PAGE_FILE_PATTERN = r"(?!.*\.(txt|json)\z)[^._].*"
_EMPTY_ARRAY_PATTERN = sql_string(r"\A\s*+\[\s*+\]")

# Match a CSV record with its line terminator, and a field with its trailing comma. Quotes inside a
# field are escaped by doubling.
_CSV_RECORD_PATTERN = sql_string(r'\G((?:[^"\r\n]++|"[^"]*+"|\r(?!\n))*+)\r?\n')
_CSV_FIELD_PATTERN = sql_string(r'\G((?:"[^"]*+")++|[^",]*+),')


def read_folder_files(
    spark: SparkSession, root: str, name_pattern: str = ".*"
) -> DataFrame:
    """Read files whose names fully match `name_pattern` into a staged `folder_files` table.

    Only files directly inside the crawl folders are read, including empty and hidden files.
    """
    _require_folders(spark, root)
    files = _with_crawl_and_path(scan_folders(spark, root, name_pattern))
    return files.select("crawl_id", "path", "content", "modified_at")


def as_page_files(folder_files: DataFrame) -> DataFrame:
    """Convert `folder_files` to the `page_files` schema, with deterministic file ids."""
    df = folder_files.withColumnsRenamed(
        {"path": "filename", "modified_at": "saved_at"}
    )
    return df.selectExpr(
        f"{FILE_ID} AS file_id", "crawl_id", "filename", "content", "saved_at"
    )


def as_metadata_files(folder_files: DataFrame) -> DataFrame:
    """Convert `folder_files` to the `metadata_files` schema; invalid UTF-8 text becomes null."""
    return as_page_files(folder_files).selectExpr(
        "file_id AS upload_id",
        "crawl_id",
        "try_validate_utf8(CAST(content AS STRING)) AS json_text",
        "saved_at AS written_at",
    )


def read_page_files(spark: SparkSession, root: str) -> DataFrame:
    """Read crawl files, excluding lists and metadata, as the `page_files` table."""
    return as_page_files(read_folder_files(spark, root, _PAGE_FILE_PATTERN))


def read_metadata_slices(
    spark: SparkSession, root: str, name_pattern: str = _METADATA_FILE_PATTERN
) -> DataFrame:
    """Read JSON files as `metadata_files`, splitting large files into multiple rows.

    Each row is a standalone array, and `entries_before` counts the file's preceding entries. The
    file is a valid JSON array if and only if every row is a valid array and `sound` is true.
    """
    _require_folders(spark, root)
    blocks = _with_crawl_and_path(
        read_record_blocks(spark, root, name_pattern, JSON_ARRAY)
    )
    json_array = "concat(if(records_before = 0, '', '['), text, if(is_last OR NOT balanced, '', ']'))"
    # An empty block next to a comma would parse as '[]' and mask a missing element.
    is_missing_element = f"NOT (records_before = 0 AND is_last) AND {json_array} RLIKE {_EMPTY_ARRAY_PATTERN}"
    return blocks.withColumnsRenamed(
        {"path": "filename", "modified_at": "saved_at"}
    ).selectExpr(
        f"{FILE_ID} AS upload_id",
        "crawl_id",
        f"make_valid_utf8({json_array}) AS json_text",
        "saved_at AS written_at",
        "records_before AS entries_before",
        f"balanced AND is_valid_utf8(text) AND NOT ({is_missing_element}) AS sound",
    )


def read_csv(spark: SparkSession, headers: Mapping[str, str], root: str) -> DataFrame:
    """Read CSV files as crawl_id, a string column for each of `headers`, and `record_no`.

    Records are numbered from 1 in each file and may span lines. Empty fields become null, and blank
    lines are skipped. A header mismatch or a malformed record fails the job.
    """

    def assert_sql(condition: str, message: str) -> str:
        return f"assert_true({condition}, concat(address, {sql_string(f': {message}')})) IS NULL"

    blocks = _with_crawl_and_path(
        read_record_blocks(spark, root, _CSV_FILE_PATTERN, CSV)
    )
    without_bom = (
        f"if(records_before = 0, trim(LEADING '{BYTE_ORDER_MARK}' FROM text), text)"
    )
    lines = f"regexp_extract_all(concat(make_valid_utf8({without_bom}), '\\n'), {_CSV_RECORD_PATTERN})"
    records = (
        blocks.where(assert_sql("balanced", "a quote is never closed"))
        .selectExpr(
            "address",
            "crawl_id",
            "records_before",
            f"posexplode({lines}) AS (pos, line)",
        )
        .selectExpr("address", "crawl_id", "line", "records_before + pos AS record_no")
        .where("line != '' OR record_no = 0")
    )
    unquoted = """transform(fields, field -> if(
        startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field))"""
    # Each explode(array(...)) prevents the filters below from recomputing the array.
    parsed = records.selectExpr(
        "*",
        f"explode(array(regexp_extract_all(concat(line, ','), {_CSV_FIELD_PATTERN}))) AS fields",
    ).selectExpr("*", f"explode(array({unquoted})) AS texts")

    expected_header = f"array({', '.join(map(sql_string, headers.values()))})"
    is_well_formed = f"size(fields) = {len(headers)} AND array_join(fields, ',') = line"
    is_data_row = f"""if(
        record_no = 0,
        NOT ({assert_sql(f"texts = {expected_header}", "the header does not conform to the columns")}),
        {assert_sql(is_well_formed, f"a record does not have {len(headers)} well-formed fields")})"""
    columns = (
        F.nullif(parsed.texts[i], F.lit("")).alias(name)
        for i, name in enumerate(headers)
    )
    return parsed.where(is_data_row).select("crawl_id", *columns, "record_no")


def read_line_slices(spark: SparkSession, root: str, name_pattern: str) -> DataFrame:
    """Read matching files as (crawl_id, path, slice_no, content), split only after line feeds.

    `slice_no` increases with position in the file. `content` is null if the file is unreadable.
    """
    blocks = _with_crawl_and_path(read_record_blocks(spark, root, name_pattern, LINES))
    content = (
        "if(balanced, binary(concat(text, if(is_last, '', '\\n'))), NULL) AS content"
    )
    return blocks.selectExpr("crawl_id", "path", "records_before AS slice_no", content)


def read_url_lines(
    spark: SparkSession, root: str, line_end: str | None = None
) -> DataFrame:
    """Read text files as the `url_lines` table, splitting on LF, CRLF and CR by default.

    Each crawl's files are concatenated in file name order.
    """
    if not Location(spark, root).exists():
        raise InputError(f"there is no folder of URL lists at {root}")
    raw_lines = (
        create_small_files_session(spark)
        .read.options(**NO_CHECKSUM_OPTIONS)
        .text(
            root,
            lineSep=line_end,
            recursiveFileLookup=True,
            pathGlobFilter=_LIST_FILE_GLOB,
        )
    )
    lines = raw_lines.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("read_order"),
        # Decode the percent-encoded path, or the folder 'crawl 7' would get crawl id 207.
        _extract_crawl_id(F.url_decode("_metadata.file_path")).alias("crawl_id"),
        F.make_valid_utf8("value").alias("line_text"),
    )
    # Stage to Parquet, because the sort samples its input and would otherwise reopen every file.
    lines.where("crawl_id IS NOT NULL").write.parquet(
        staging_path := new_scratch_path(spark)
    )
    window = OrderedWindow(
        ["crawl_id"], ["file_path", "file_block_start", "read_order"]
    )
    sliced = window.slice(spark.read.schema(lines.schema).parquet(staging_path))
    return window.scan(sliced, line_no=running_total()).select(
        "crawl_id", "line_no", "line_text"
    )


def _require_folders(spark: SparkSession, root: str) -> None:
    if not list_crawl_folders(spark, root):
        raise InputError(f"there are no crawl folders in {root}")


def _extract_crawl_id(file_path: Column | str) -> Column:
    return first_group(file_path, rf"{_CRAWL_ID_PATTERN}/[^/]*\z").try_cast("bigint")


def _with_crawl_and_path(files: DataFrame) -> DataFrame:
    columns = {
        "crawl_id": _extract_crawl_id("address"),
        "path": F.substring_index("address", "/", -1),
    }
    return files.withColumns(columns).where("crawl_id IS NOT NULL")
