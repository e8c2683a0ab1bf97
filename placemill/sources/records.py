"""Read a single large JSON array, CSV file or list in parallel.

A task that starts mid-file doesn't know the quote state or nesting depth, so it can't find record
boundaries. It therefore summarizes each chunk for both initial states: inside and outside quotes.
A prefix scan over the summaries, one small row per chunk, resolves each chunk's actual state. The
chunks are then split at their first record boundary and merged into blocks of complete records.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from placemill.functions.text import sql_string
from placemill.session import register_pickle_by_value
from placemill.sources.scans import scan_folders

register_pickle_by_value(__name__)


class RecordFormat(NamedTuple):
    """A format whose records end at each `separator` outside `quotes` at nesting level `depth`.

    A nonzero depth enables bracket nesting and backslash escapes. Spark's reader may split the
    input at `cut_at`.
    """

    separator: str
    quotes: bytes
    depth: int
    cut_at: str


JSON_ARRAY = RecordFormat(separator=",", quotes=b'"', depth=1, cut_at="}")
CSV = RecordFormat(separator="\n", quotes=b'"', depth=0, cut_at="\n")
LINES = RecordFormat(separator="\n", quotes=b"", depth=0, cut_at="\n")

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Chunk statistics for one initial quote state: net depth change, plus the relative depth, count and
# first offset of the shallowest separators. In a well-formed file, only these can end a record.
_SCAN_STATS_TYPE = pa.struct(
    dict.fromkeys(["deepens", "level", "separators", "first"], pa.int32())
)
_CHUNK_SCHEMA = pa.schema(
    {
        "address": pa.string(),
        "file_size": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "block_start": pa.int64(),
        "number": pa.int64(),
        "content": pa.binary(),
        "bytes": pa.int64(),
        "quotes": pa.int64(),
        "outside": _SCAN_STATS_TYPE,
        "inside": _SCAN_STATS_TYPE,
    }
)
_CHUNK_ORDER_COLUMNS = ["block_start", "number"]


def read_record_blocks(
    spark: SparkSession, root: str, name_pattern: str, grammar: RecordFormat
) -> DataFrame:
    """Read matching files in the crawl folders as blocks of complete records, split at separators.

    Each block has its file's `address` and `modified_at`, plus `records_before`, `is_last` and
    `text`. Joining a file's blocks with the separator reproduces its exact bytes, which need not be
    valid UTF-8. If a file is unreadable or has unclosed quotes or brackets, `balanced` is false and
    only the start of the file is returned.
    """

    def summarize_chunks(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            partial(_build_chunks, grammar), from_arrow_schema(_CHUNK_SCHEMA)
        )

    chunks = scan_folders(spark, root, name_pattern, grammar.cut_at, summarize_chunks)
    contents = chunks.select("address", "modified_at", *_CHUNK_ORDER_COLUMNS, "content")
    split_expr = """
        if(cut IS NULL,
           array(struct(runs_before AS run, 0L AS records_before, content AS piece)),
           array(struct(runs_before AS run, 0L AS records_before, substr(content, 1, cut) AS piece),
                 struct(runs_before + 1 AS run, borders_before + 1 AS records_before,
                        substr(content, cut + 2) AS piece)))"""
    fragments = (
        "sort_array(collect_list(struct(block_start, number, string(piece) AS text)))"
    )
    # Restore the bytes Spark's reader drops: three for a leading BOM, one for a trailing `cut_at`.
    text_expr = f"""concat(
        if(run = 0 AND dropped >= 3, '{BYTE_ORDER_MARK}', ''),
        array_join({fragments}.text, ''),
        if(run = last_run AND dropped % 3 = 1, {sql_string(grammar.cut_at)}, ''))"""
    return (
        contents.join(
            _resolve_chunk_boundaries(chunks, grammar),
            ["address", *_CHUNK_ORDER_COLUMNS],
        )
        .selectExpr("*", f"inline({split_expr})")
        .groupBy("address", "modified_at", "balanced", "dropped", "last_run", "run")
        .agg(
            F.max("records_before").alias("records_before"),
            F.expr("run = last_run AS is_last"),
            F.expr(text_expr).alias("text"),
        )
        .drop("dropped", "last_run", "run")
    )


def _resolve_chunk_boundaries(chunks: DataFrame, grammar: RecordFormat) -> DataFrame:
    """Use a prefix scan to find each chunk's first record boundary (`cut`) and preceding totals."""
    file_window = Window.partitionBy("address")
    preceding_window = file_window.orderBy(*_CHUNK_ORDER_COLUMNS).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def prefix_sum(expr: str) -> Column:
        return F.coalesce(F.sum(F.expr(expr)).over(preceding_window), F.lit(0))

    def file_sum(expr: str) -> Column:
        return F.sum(F.expr(expr)).over(file_window)

    stats = F.when(prefix_sum("quotes") % 2 == 0, F.col("outside")).otherwise(
        F.col("inside")
    )
    at_record_depth = prefix_sum("view.deepens") + F.col("view.level") == grammar.depth
    is_balanced = (file_sum("quotes") % 2 == 0) & (file_sum("view.deepens") == 0)
    resolved_chunks = (
        chunks.withColumn("view", stats)
        .withColumn(
            "borders", F.when(at_record_depth, F.col("view.separators")).otherwise(0)
        )
        .select(
            "address",
            *_CHUNK_ORDER_COLUMNS,
            (is_balanced & file_sum("bytes").isNotNull()).alias("balanced"),
            (F.col("file_size") - file_sum("bytes")).alias("dropped"),
            F.expr("if(borders > 0, view.first, NULL) AS cut"),
            prefix_sum("bytes").alias("bytes_before"),
            prefix_sum("borders").alias("borders_before"),
            prefix_sum("int(borders > 0)").alias("runs_before"),
            file_sum("int(borders > 0)").alias("last_run"),
        )
    )
    # Keep only the start of an unbalanced file. There may be no record boundary after an unclosed
    # quote, so the remainder would become one oversized block.
    filtered_chunks = resolved_chunks.where("balanced OR bytes_before = 0")
    return filtered_chunks.withColumn("cut", F.expr("if(balanced, cut, NULL)"))


def _build_chunks(
    grammar: RecordFormat, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate each batch's fragments into one chunk per file split and summarize each chunk."""
    delimiter = grammar.cut_at.encode()
    chunk_ids = count()
    previous_split = None
    for batch in filter(len, batches):
        splits = batch.drop_columns("content")
        key_changes = [
            pc.not_equal(batch[key][1:], batch[key][:-1])
            for key in ("address", "block_start")
        ]
        offsets = [0, *(np.flatnonzero(pc.or_(*key_changes)) + 1).tolist(), len(batch)]
        fragments = batch["content"].to_pylist()
        chunks = []
        for split, (start, end) in zip(
            splits.take(offsets[:-1]).to_pylist(), pairwise(offsets)
        ):
            is_file_start = split["block_start"] == 0 and split != previous_split
            if fragments[start] is None:
                summary = _summarize_chunk(b"", grammar) | {"bytes": None}
            else:
                summary = _summarize_chunk(
                    delimiter * (not is_file_start)
                    + delimiter.join(fragments[start:end]),
                    grammar,
                )
            chunks.append({**split, "number": next(chunk_ids), **summary})
            previous_split = split
        yield pa.RecordBatch.from_pylist(chunks, _CHUNK_SCHEMA)


def _summarize_chunk(content: bytes, grammar: RecordFormat) -> dict:
    masked = (
        content.replace(b"\\\\", b"  ").replace(b'\\"', b"  ")
        if grammar.depth
        else content
    )
    byte_values = np.frombuffer(masked, np.uint8)
    depth_deltas = np.zeros(256, np.int8)
    is_token = np.zeros(256, bool)
    if grammar.depth:
        depth_deltas[list(b"[{")], depth_deltas[list(b"]}")] = 1, -1
    is_token[
        [*grammar.quotes, ord(grammar.separator), *np.flatnonzero(depth_deltas)]
    ] = True

    offsets = np.flatnonzero(is_token[byte_values])
    tokens = byte_values[offsets]
    is_quote = np.isin(tokens, list(grammar.quotes))
    odd_quote_parity = is_quote.cumsum() % 2 == 1

    def compute_scan_stats(is_unquoted: np.ndarray) -> tuple[int, int, int, int]:
        deltas = depth_deltas[tokens] * is_unquoted
        separators = np.flatnonzero(is_unquoted & (tokens == ord(grammar.separator)))
        if not len(separators):
            return int(deltas.sum()), 0, 0, 0
        depths = deltas.cumsum()[separators]
        shallowest = separators[depths == depths.min()]
        return (
            int(deltas.sum()),
            int(depths.min()),
            len(shallowest),
            int(offsets[shallowest[0]]),
        )

    return {
        "content": content,
        "bytes": len(content),
        "quotes": int(is_quote.sum()),
        "outside": compute_scan_stats(~odd_quote_parity),
        "inside": compute_scan_stats(odd_quote_parity),
    }
