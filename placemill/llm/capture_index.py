"""Build a globally sorted index of captures using an external merge sort.

Each task sorts its captures into bounded runs and splits them at shared range boundaries
(splitters). All slices of a range are shuffled to one task, which merges them with a loser tree
without re-sorting. Splitters are full sort keys, so the captures of a hot URL spread over many
tasks. One summary row per range then provides the offsets for global numbering.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placemill.llm.rows import bind, materialize
from placemill.operators.ordered import number_rows
from placemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

_URL_PARTS_PATTERN = r"(?s)^(?:[a-z][\w+.-]*+:)?//(?:[^/?#@]*+@)?(?:www\d*\.)?([^/?#:]*+)(:\d*+)?([^?#]*+)"
_SAMPLES_PER_RANGE = 32
_POSITION_SCHEMA = "range_no INT, position BIGINT, capture_no BIGINT"


def index_captures(captures: DataFrame, run_rows: int = 250_000) -> DataFrame:
    """Index (url, captured_at, page_id) rows, adding `url_key`, `position` and `capture_no`.

    Rows are numbered by URL key, capture time and page_id, nulls first. `position` is the global
    row number and `capture_no` the row number within a URL key, both 1-based. A null URL gets an
    empty key. Duplicate rows get consecutive numbers, and empty input returns no rows. Other
    columns are preserved unless a new column has the same name. Each sorted run and merge holds
    about `run_rows` rows.
    """
    input_df = captures.drop("url_key", "position", "capture_no")
    url_key_col = url_key(F.col("url"))
    numeric_keys = (
        F.unix_micros("captured_at"),
        F.col("page_id"),
        F.monotonically_increasing_id(),
    )
    sort_key = F.concat_ws("\x00", url_key_col, *map(_encode_sort_key, numeric_keys))
    keyed_df = materialize(
        input_df.select(sort_key, url_key_col, F.struct("*")).toDF(
            "sort_key", "url_key", "capture"
        )
    )

    splitters = _sample_range_bounds(keyed_df, run_rows)
    runs_df = keyed_df.mapInArrow(
        partial(_partition_sorted_runs, splitters, run_rows), "range_no INT, run BINARY"
    )
    runs_by_range = runs_df.repartitionById(len(splitters) + 1, "range_no").groupBy(
        "range_no"
    )
    schema = StructType([*keyed_df.schema[1:], *StructType.fromDDL(_POSITION_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)
    merged_df = materialize(
        runs_by_range.applyInArrow(
            lambda runs: _merge_range(runs).cast(arrow_schema), schema
        )
    )

    # The offsets table has one row per merge task, so it is small enough to broadcast.
    return merged_df.join(F.broadcast(_borders(merged_df)), "range_no").selectExpr(
        "capture.*",
        "url_key",
        "position + rows_before AS position",
        "capture_no + if(url_key = key_before, captures_before, 0) AS capture_no",
    )


def url_key(url: Column) -> Column:
    """A URL in the sort-friendly form of web archives: `org,example)/path?a=1&b=2`.

    Case, scheme, user, `www`, default ports, a closing slash, the fragment and the order of the
    parameters make no difference. A text without a host is only lower-cased.
    """

    def canonicalize(text: Column) -> Column:
        host, port, path = (
            F.regexp_extract(text, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
        )
        query = F.regexp_extract(text, r"^[^?#]*+\?([^#]*+)", 1)
        sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
        key = F.concat(
            F.array_join(F.reverse(F.split(host, r"\.")), ","),
            F.when(port.isin(":", ":80", ":443"), "").otherwise(port),
            F.lit(")/"),
            F.btrim(path, F.lit("/")),
            F.when(query != "", F.concat(F.lit("?"), sorted_query)).otherwise(""),
        )
        return F.when(host != "", key).otherwise(text)

    # Escape NUL, which is reserved as the delimiter in the composite sort key.
    return bind(
        F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"\x00", "%00"),
        canonicalize,
    )


def merge_runs(runs: Sequence[Iterable[Any]]) -> Iterator[Any]:
    """Merge k sorted runs with a loser tree (Knuth, TAOCP 5.4.1). Ties go to the earlier run.

    Internal node n stores the loser of the comparison between the winners of nodes 2n and 2n + 1,
    and run r is leaf k + r. Replacing the winner only repeats comparisons on its path to the root.
    """
    iterators = [iter(run) for run in runs]
    num_runs = len(runs)

    def next_entry(run_index: int) -> tuple[bool, Any, int]:
        return next(
            ((False, item, run_index) for item in iterators[run_index]),
            (True, None, run_index),
        )

    winners = [None] * num_runs + [
        next_entry(run_index) for run_index in range(num_runs)
    ]
    losers = [None] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    winner = winners[1] if num_runs else (True, None, 0)
    while not winner[0]:
        yield winner[1]
        node = num_runs + winner[2]
        winner = next_entry(winner[2])
        while node := node // 2:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]


def _encode_sort_key(number: Column) -> Column:
    """Encode a signed integer as an order-preserving string, with nulls sorting first."""
    unsigned = number.cast("long").bitwiseXOR(-(1 << 63))
    return F.coalesce(F.lpad(F.hex(unsigned), 16, "0"), F.lit(""))


def _sample_range_bounds(keyed_df: DataFrame, run_rows: int) -> list[str]:
    """Pick evenly spaced range boundaries from sampled keys. They only affect partitioning."""
    row_count = keyed_df.count()
    num_ranges = max(
        math.ceil(row_count / run_rows),
        keyed_df.sparkSession.sparkContext.defaultParallelism,
    )
    sample_interval = max(1, row_count // (num_ranges * _SAMPLES_PER_RANGE))
    sample_df = keyed_df.select("sort_key").where(
        F.xxhash64("sort_key") % sample_interval == 0
    )
    bounds_df = number_rows(sample_df, ["sort_key"], "rank").where(
        f"rank % {_SAMPLES_PER_RANGE} = 0"
    )
    return sorted(row.sort_key for row in bounds_df.collect())


def _partition_sorted_runs(
    splitters: Sequence[str], run_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def sort_and_split(
        buffered_batches: list[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        run = pa.Table.from_batches(buffered_batches).sort_by("sort_key")
        offset = 0
        keys = run["sort_key"].to_pylist()
        for range_no, range_keys in groupby(keys, partial(bisect_right, splitters)):
            run_slice = run.slice(offset, len(list(range_keys)))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, run_slice.schema) as writer:
                writer.write_table(run_slice)
            serialized = [sink.getvalue().to_pybytes()]
            yield pa.record_batch(
                {"range_no": pa.array([range_no], pa.int32()), "run": serialized}
            )
            offset += len(run_slice)

    buffered_batches = []
    for batch in batches:
        buffered_batches.append(batch)
        if sum(map(len, buffered_batches)) >= run_rows:
            yield from sort_and_split(buffered_batches)
            buffered_batches = []
    if buffered_batches:
        yield from sort_and_split(buffered_batches)


def _merge_range(serialized_runs: pa.Table) -> pa.Table:
    runs = [
        pa.ipc.open_stream(payload.as_buffer()).read_all()
        for payload in serialized_runs["run"]
    ]
    indexed_keys, offset = [], 0
    for run in runs:
        indexed_keys.append(
            zip(run["sort_key"].to_pylist(), range(offset, offset + len(run)))
        )
        offset += len(run)
    merged = pa.concat_tables(runs).take(
        [row_index for _, row_index in merge_runs(indexed_keys)]
    )
    url_groups = groupby(merged["url_key"].to_pylist())
    return pa.table(
        {
            "url_key": merged["url_key"],
            "capture": merged["capture"],
            "range_no": pa.repeat(serialized_runs["range_no"][0], len(merged)),
            "position": range(1, len(merged) + 1),
            "capture_no": [
                number for _, group in url_groups for number, _ in enumerate(group, 1)
            ],
        }
    )


def _borders(merged_df: DataFrame) -> DataFrame:
    """Compute each range's offsets: prior row count, previous URL key and its captures so far."""
    last_row = F.max(F.struct("position", "url_key", "capture_no"))
    offsets = []
    rows_before = 0
    key_before = None
    captures_before = 0
    for range_no, (row_count, last_key, capture_count) in sorted(
        merged_df.groupBy("range_no").agg(last_row).collect()
    ):
        offsets.append((range_no, rows_before, key_before, captures_before))
        captures_before = capture_count + captures_before * (last_key == key_before)
        rows_before = rows_before + row_count
        key_before = last_key
    schema = (
        "range_no INT, rows_before BIGINT, key_before STRING, captures_before BIGINT"
    )
    return merged_df.sparkSession.createDataFrame(offsets, schema)
