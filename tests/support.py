"""Test helpers for reading, writing and comparing small tables."""

import io
import math
from collections import defaultdict
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placemill.sources.tables import SCHEMAS

NBSP = "\N{NO-BREAK SPACE}"

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


class Tables:
    """Lazily load and cache the tables in a data directory as lists of records."""

    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, name):
        if name not in SCHEMAS:
            raise AttributeError(name)
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        setattr(self, name, [SimpleNamespace(**row) for row in rows])
        return getattr(self, name)


def timestamp_at(**offset) -> datetime:
    """Return the timestamp at the given offset from Monday, 2025-01-06 00:00 UTC."""
    return datetime(2025, 1, 6, tzinfo=UTC) + timedelta(**offset)


def add_rows(data_dir, name: str, rows) -> str:
    """Append rows to a table as a new Parquet part file, filling missing columns with null."""
    columns = (column.split() for column in SCHEMAS[name].split(","))
    schema = pa.schema({column: _ARROW_TYPES[sql_type] for column, sql_type in columns})
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [row if isinstance(row, dict) else vars(row) for row in rows]
    part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), part_file)
    return str(data_dir)


def create_df(spark, rows, schema: str):
    """Create a DataFrame from tuples via Arrow, so reading it starts no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


@contextmanager
def session_settings(spark, settings: dict):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_final_plan(df) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def rows_of(df) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, with timestamps in UTC."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual, expected) -> None:
    """Assert that two multisets of rows are equal, with a small tolerance for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def read_part_lines(directory) -> list[str]:
    """Read the lines of all part files in a directory, in filename order."""
    part_files = sorted(Path(directory).glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_bytes().decode().split("\n")[:-1]
    ]


def _sort_key(row):
    return [
        (value is None, f"{value:.6e}" if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
