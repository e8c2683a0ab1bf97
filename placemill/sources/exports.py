"""Export numbered URL lists, JSON metadata arrays and CSV tables, partitioned by crawl.

    <root>/crawl_id=7/part-00003-….csv, <root>/crawl_id=7/part-00004-….csv

Rows are globally sorted into balanced range partitions, and each task writes its partition to any
file system Spark supports. A small crawl usually produces one part file, while a large one is
written in parallel. Sorting a crawl's part files by name gives the row order, and each file is
self-contained: a list, a JSON array, or a CSV with a header. The layout is the same at every size.

On a mounted disk, Hadoop without its native library spawns a `chmod` process for every folder and
file, which takes far longer than writing a small crawl. In that case tasks write the part files
directly; other file systems use Spark's built-in writers.

If `name` is given, a writer produces a single file with that name per crawl; see `named_files`.
"""

import csv
import io
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from placemill.operators.ordered import sort_evenly
from placemill.session import register_pickle_by_value
from placemill.sources.filesystem import NO_CHECKSUM_OPTIONS, Location
from placemill.sources.named_files import FileSpec, write_named_files, write_parts
from placemill.sources.records import BYTE_ORDER_MARK

register_pickle_by_value(__name__)

LIST_FILE = "all_urls.txt"
METADATA_FILE = "metadata.json"
METADATA_KEYS = ("id", "filename", "url", "quick_name", "collected_at")

_UTC_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX",
    "timeZone": "UTC",
}

# Escape quotes by doubling them. With default options, the writer would also trim values, rewrite
# their line breaks, and treat a NUL character before a quote as an escape.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's JSON writer can't write top-level arrays, and its text writer always uses '.txt'. The CSV
# writer accepts a custom extension and writes lines verbatim if they have no control characters.
_RAW_JSON_LINES_OPTIONS = {
    "extension": "json",
    "sep": "\x1f",
    "quote": "\x1e",
    "escape": "\x1e",
}


def format_url_list_line(number: str = "id") -> Column:
    """Format a row as an 'N. URL' line of a numbered URL list."""
    return F.concat_ws(". ", number, "url")


def write_url_lists(
    entries: DataFrame,
    root: str,
    order: Sequence[str] = ("id",),
    name: str | None = None,
) -> None:
    """Write a URL list per crawl from a materialized table of (crawl_id, id, url)."""
    lines = _range_partition(entries, order, ["id", "url"]).select(
        "crawl_id", format_url_list_line().alias("text")
    )
    if name:
        write_named_files(lines, root, FileSpec(name))
    elif (folder := _require_new_folder(entries, root)).is_on_disk():
        write_parts(lines, folder, FileSpec(".txt"))
    else:
        _partition_by_crawl(lines).text(root)


def write_url_list(entries: DataFrame, path: str, number: str = "id") -> None:
    """Write all rows as one numbered list, split across part files ordered by name."""
    entries.select(number, "url").orderBy(number).select(
        format_url_list_line(number)
    ).write.text(path)


def write_metadata(metadata: DataFrame, root: str, name: str | None = None) -> None:
    """Write a materialized table as JSON arrays per crawl, sorted by id, non-ASCII unescaped."""
    keys = [key for key in METADATA_KEYS if key in metadata.columns]
    entry_json = F.to_json(F.struct(*keys), _UTC_TIMESTAMP_OPTIONS).alias("text")
    entries = _range_partition(metadata, keys, keys).select("crawl_id", entry_json)
    file_spec = FileSpec(name or ".json", "[\n", ",\n", "\n]\n")
    if name:
        write_named_files(entries, root, file_spec)
    elif (folder := _require_new_folder(metadata, root)).is_on_disk():
        write_parts(entries, folder, file_spec)
    else:
        _partition_by_crawl(_to_json_array_lines(entries)).options(
            lineSep="\n", **_RAW_JSON_LINES_OPTIONS
        ).csv(root)


def write_csv(
    table: DataFrame,
    headers: Mapping[str, str],
    root: str,
    order: Sequence[str] = ("id", "filename"),
    name: str | None = None,
    byte_order_mark: bool = True,
) -> None:
    """Write a materialized table as CSV per crawl; `headers` maps columns to header names.

    Spreadsheet applications only detect UTF-8 if the file has a `byte_order_mark`.
    """
    first_header, *other_headers = headers.values()
    header_names = [BYTE_ORDER_MARK * byte_order_mark + first_header, *other_headers]
    sorted_df = _range_partition(table, order, list(headers))
    options = {
        key: str(value)
        for key, value in (_CSV_OPTIONS | _UTC_TIMESTAMP_OPTIONS).items()
    }
    records = sorted_df.select(
        "crawl_id", F.to_csv(F.struct(*headers), options).alias("text")
    )
    file_spec = FileSpec(name or ".csv", _format_csv_header(header_names))
    if name:
        write_named_files(records, root, file_spec)
    elif (folder := _require_new_folder(table, root)).is_on_disk():
        write_parts(records, folder, file_spec)
    else:
        renamed_df = sorted_df.select("crawl_id", *headers).toDF(
            "crawl_id", *header_names
        )
        _partition_by_crawl(renamed_df).options(
            header=True, **_CSV_OPTIONS, **_UTC_TIMESTAMP_OPTIONS
        ).csv(root)


def _format_csv_header(header_names: Sequence[str]) -> str:
    csv.writer(buffer := io.StringIO(), lineterminator="\n").writerow(header_names)
    return buffer.getvalue()


def _require_new_folder(rows: DataFrame, root: str) -> Location:
    """Create the output folder, failing if it exists to avoid mixing in an earlier write."""
    folder = Location(rows.sparkSession, root)
    if folder.exists():
        raise FileExistsError(f"{root} already exists")
    folder.make_folder()
    return folder


def _range_partition(
    table: DataFrame, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    # Write cost also grows with the file count, so small partitions are not coalesced.
    num_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    projected_df = table.select(*dict.fromkeys(["crawl_id", *order, *columns]))
    return sort_evenly(projected_df, ["crawl_id", *order], num_partitions)


def _partition_by_crawl(rows: DataFrame) -> DataFrameWriter:
    """Return a writer partitioned by crawl_id.

    The input is already sorted by crawl, so the writer adds no sort that could reorder rows.
    """
    return (
        rows.write.mode("append").partitionBy("crawl_id").options(**NO_CHECKSUM_OPTIONS)
    )


def _to_json_array_lines(entries: DataFrame) -> DataFrame:
    """Format entries as the lines of one JSON array per crawl within each partition."""
    schema = f"{entries.schema.toDDL()}, opens BOOLEAN, closes BOOLEAN"
    with_boundaries = entries.mapInArrow(_mark_array_boundaries, schema)
    lines = "array(if(opens, '[', NULL), concat(text, if(closes, '', ',')), if(closes, ']', NULL))"
    return (
        with_boundaries.withColumn("position", F.monotonically_increasing_id())
        .selectExpr("crawl_id", "position", f"posexplode({lines}) AS (line_no, line)")
        .where("line IS NOT NULL")
        .sortWithinPartitions("crawl_id", "position", "line_no")
        .select("crawl_id", "line")
    )


def _mark_array_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    opens_array = True
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        closes_array = (
            next_batch is None or next_batch["crawl_id"][0] != batch["crawl_id"][-1]
        )
        crawl_changes = np.diff(batch["crawl_id"].to_numpy()) != 0
        boundaries = pa.array(
            np.concatenate([[opens_array], crawl_changes, [closes_array]])
        )
        yield batch.append_column("opens", boundaries[:-1]).append_column(
            "closes", boundaries[1:]
        )
        opens_array = closes_array
