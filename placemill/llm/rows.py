"""Small DataFrame helpers shared by the operators."""

import uuid
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from placemill.session import register_pickle_by_value
from placemill.sources.scratch import stage
from placemill.sources.tables import get_table_paths

register_pickle_by_value(__name__)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(*get_table_paths(spark, data_dir, name))


def materialize(rows: DataFrame) -> DataFrame:
    """Stage `rows` in the shared scratch directory and have Spark clean up upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF, "false")
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def unique_column_name() -> str:
    """Generate a column name that won't collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same `doc_id`."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row however often `func` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def word_ngram_arrays(words: Column, n: int) -> list[Column]:
    """Return `n` shifted slices of `words` whose i-th elements form the i-th word n-gram."""
    ngram_count = F.greatest(F.size(words) - n + 1, F.lit(0))
    return [F.slice(words, start, ngram_count) for start in range(1, n + 1)]


def with_struct_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names.

    The struct goes through `explode` so that a downstream filter can't evaluate it a second time.
    """
    temp_col = unique_column_name()
    with_struct = rows.withColumn(temp_col, F.explode(F.array(fields)))
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def row_wise_arrow_udf(
    func: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on the values of each row in a batch."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [func(*(value.as_py() for value in row)) for row in zip(*columns)]
        return pa.array(results, arrow_type)

    return F.arrow_udf(apply, spark_type)
