"""Read and write bucketed Parquet, so that joins on the bucket key avoid a shuffle.

Spark stores bucketing metadata in its catalog, not in the files. Here the caller supplies the
bucket spec, and an external table is registered only while the folder is being written or opened.
No metastore is needed, and later sessions get the same query plans.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from placemill.functions.text import sql_string


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write one file per bucket to a new folder at the absolute `path`."""
    writer = df.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
    with _temporary_table(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", path=path)


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read the output of `write_bucketed`; `keys` and `num_buckets` must match the write."""
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet
                CLUSTERED BY ({", ".join(keys)}) INTO {num_buckets} BUCKETS
                LOCATION {sql_string(path)}"""
        )
        return spark.table(table_name).select("*")


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"placemill_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        # Dropping an external table deletes no files, so existing DataFrames stay valid.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
