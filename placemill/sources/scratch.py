"""Stage intermediate tables in the cluster's shared checkpoint folder.

A staged table survives executor loss, truncates the lineage of iterative jobs, and has accurate
size statistics, so Spark broadcasts it only when it is actually small.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from placemill.sources.filesystem import TempFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_staging_folder: ContextVar[TempFolder | None] = ContextVar(
    "staging_scope", default=None
)
_application_folders: dict[tuple[str, str], str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`. A local session without one uses its warehouse."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/placemill-scratch"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique shared-folder path, deleted when the application or staging scope ends."""
    parent = (
        scope.uri
        if (scope := _staging_folder.get())
        else _get_application_folder(spark)
    )
    return f"{parent}/{uuid.uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a table that is kept until the application or staging scope ends."""
    spark = scope.spark if (scope := _staging_folder.get()) else rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Open a scope whose staged tables are read through `spark` and deleted on exit."""
    folder = TempFolder(spark, get_shared_folder(spark), "staged")
    token = _staging_folder.set(folder)
    try:
        yield
    finally:
        _staging_folder.reset(token)
        folder.remove()


def _get_application_folder(spark: SparkSession) -> str:
    cache_key = spark.sparkContext.applicationId, get_shared_folder(spark)
    if cache_key not in _application_folders:
        folder = TempFolder(spark, get_shared_folder(spark), "staged")
        folder.remove_at_exit()
        _application_folders[cache_key] = folder.uri
    return _application_folders[cache_key]
