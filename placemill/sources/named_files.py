"""Write a single file with a fixed name per crawl, for consumers that can't read part files.

    <root>/crawl_id=7/all_urls.txt, <root>/crawl_id=7/metadata.json, <root>/crawl_id=7/catalogue.csv

Each file is written by one task. Sorting and formatting stay distributed, and records are shuffled
in large chunks that the writing task only has to copy. Spark's writers can't set a file name, so
tasks write through PyArrow to a mounted disk, S3, GCS or HDFS, including behind a mount table.

`write_parts` writes the same chunks without a shuffle, producing one file per crawl and task.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placemill.session import register_pickle_by_value
from placemill.sources.filesystem import Location

register_pickle_by_value(__name__)

# Spark's placeholder for a null value in a partition folder name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class FileSpec(NamedTuple):
    """An output file's name, header, record separator and footer."""

    name: str
    opening: str = ""
    separator: str = "\n"
    closing: str = "\n"


def write_named_files(records: DataFrame, root: str, file: FileSpec) -> None:
    """Write one file per crawl from globally sorted (crawl_id, text) rows."""
    spark = records.sparkSession
    folder = Location(spark, root)
    folder.make_folder()
    indexed = _cast_to_binary(records).withColumn(
        "position", F.monotonically_increasing_id()
    )
    schema = "crawl_id BIGINT, position BIGINT, text BINARY"
    chunks = indexed.mapInArrow(
        partial(_concat_records_by_crawl, file.separator), schema
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_crawl = chunks.repartition(num_partitions, "crawl_id").sortWithinPartitions(
        "crawl_id", "position"
    )
    write_partition = partial(_write_crawl_files, *folder.resolved().for_tasks(), file)
    by_crawl.mapInArrow(write_partition, "crawl_id BIGINT").count()


def write_parts(records: DataFrame, folder: Location, file: FileSpec) -> None:
    """Write globally sorted (crawl_id, text) rows as ordered part files ending in `file.name`.

    A retried task overwrites its own files. `_SUCCESS` is written once all files are complete.
    """
    fs, root = folder.resolved().for_tasks()
    suffix = f"{uuid.uuid4()}{file.name}"

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_spec = file._replace(
            name=f"part-{TaskContext.get().partitionId():05d}-{suffix}"
        )
        return _write_crawl_files(
            fs,
            root,
            part_spec,
            _concat_records_by_crawl(file.separator, batches),
            drafts_beside=True,
        )

    _cast_to_binary(records).mapInArrow(write_partition, "crawl_id BIGINT").count()
    fs.open_output_stream(f"{root}/_SUCCESS").close()


def _cast_to_binary(records: DataFrame) -> DataFrame:
    return records.selectExpr("bigint(crawl_id) AS crawl_id", "binary(text) AS text")


def _concat_records_by_crawl(
    separator: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate each batch's records into one chunk per crawl."""
    for batch in filter(len, batches):
        runs = pc.run_end_encode(batch["crawl_id"])
        texts = batch["text"]
        offsets = np.concatenate([[0], runs.run_ends])
        delimiter = pa.scalar(separator.encode(), texts.type)
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, texts), delimiter)
        yield batch.drop_columns("text").take(offsets[:-1]).append_column(
            "text", joined
        )


def _write_crawl_files(
    files: FileSystem,
    root: str,
    file: FileSpec,
    batches: Iterable[pa.RecordBatch],
    drafts_beside: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Write each crawl's chunks to a temporary file, then rename it to the final name.

    Temporary files go in `root` so that failed attempts leave no files in the crawl folders. With
    `drafts_beside`, they go next to the final files, which reduces contention between tasks.
    """
    written_ids = []
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for crawl_id, crawl_chunks in groupby(chunks, lambda chunk: chunk["crawl_id"]):
        folder = f"{root}/crawl_id={_NULL_PARTITION if crawl_id is None else crawl_id}"
        temp_path = f"{folder if drafts_beside else root}/.draft-{uuid.uuid4().hex}"
        files.create_dir(folder)
        with files.open_output_stream(temp_path, compression=None) as output:
            for index, chunk in enumerate(crawl_chunks):
                prefix = file.separator if index else file.opening
                output.write(prefix.encode() + chunk["text"])
            output.write(file.closing.encode())
        files.move(temp_path, f"{folder}/{file.name}")
        written_ids.append(crawl_id)
    yield pa.record_batch({"crawl_id": pa.array(written_ids, pa.int64())})
