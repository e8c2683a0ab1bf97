"""Store job output in numbered commit folders, so interruptions and reruns never corrupt it.

    <root>/commit-000002/catalogue.parquet/...
    <root>/commit-000002/places.parquet/key_bucket=5/...
    <root>/commit-000002/_manifest.json

A commit only writes new folders and is finalized by writing its manifest, which contains the job's
report and lists the folders that currently make up each output. These folders are plain Parquet and
contain exactly the current rows, so any tool can read them. Keyed tables are hash-partitioned by
key, and an upsert rewrites only the affected partitions. A store does not support concurrent
writers.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placemill.operators.joins import skew_join
from placemill.sources.buckets import read_bucketed, write_bucketed
from placemill.sources.filesystem import Location
from placemill.sources.scratch import get_shared_folder, stage

log = logging.getLogger(__name__)

# Number of hash partitions for a keyed table, fixed when the table is first written.
KEY_BUCKETS_SETTING = "spark.placemill.keyBuckets"
_DEFAULT_KEY_BUCKETS = "8"

_KEY_BUCKET = "key_bucket"
_MANIFEST = "_manifest.json"
_COMMIT_FOLDER = re.compile(r"commit-([0-9]+)")
_MAX_BACKGROUND_JOBS = 4


class TableSpec(NamedTuple):
    """The name and columns of one output table of `Commit.sift`."""

    name: str
    columns: Sequence[str]


class ManifestEntry(NamedTuple):
    """Metadata for one output. A table with a `key` is hash-partitioned by it unless `bucketed`."""

    folders: Sequence[str] = ()
    schema: dict | None = None
    key: Sequence[str] = ()
    buckets: int = 0
    bucketed: bool = False

    def key_bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets))

    def folders_of(self, keys: DataFrame) -> list[str]:
        """Return the partition folders that may contain the given keys."""
        bucket_ids = keys.select(self.key_bucket()).distinct().take(self.buckets)
        suffixes = tuple(f"/{_KEY_BUCKET}={bucket_id}" for (bucket_id,) in bucket_ids)
        return [folder for folder in self.folders if folder.endswith(suffixes)]


class Store:
    """The committed outputs under a root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        matches = filter(None, map(_COMMIT_FOLDER.fullmatch, self.root.child_names()))
        versions = sorted((int(match[1]) for match in matches), reverse=True)
        self._last_number = max(versions, default=0)

        manifests = (
            self.root / f"{_commit_folder_name(version)}/{_MANIFEST}"
            for version in versions
        )
        latest = next(
            (json.loads(file.read_text()) for file in manifests if file.exists()), {}
        )
        self.report: dict = latest.get("report", {})
        self.outputs = {
            name: ManifestEntry(**entry)
            for name, entry in latest.get("outputs", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self.outputs

    def folder(self, name: str) -> str:
        """Return the most recently written folder of an output."""
        return self.folders(name)[-1]

    def folders(self, name: str) -> list[str]:
        """Return the folders that make up an output, oldest first."""
        return [f"{self.root.uri}/{folder}" for folder in self.outputs[name].folders]

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self.outputs[name].schema)

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows. A missing table reads as empty with the schema of `like`."""
        if name not in self and like is not None:
            return like.limit(0)
        return self._scan(self.outputs[name])

    def rows_of(
        self,
        name: str,
        batch: DataFrame,
        key: Sequence[str],
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read the rows whose keys are in `batch`. `like` is as in `read` and defaults to `batch`.

        If the table is partitioned by `key`, the scan is pruned to the batch's partitions.
        """
        if name not in self:
            return (batch if like is None else like).limit(0)
        table = self.outputs[name]
        if list(table.key) == list(key):
            table = table._replace(folders=table.folders_of(batch))
        return skew_join(
            self._scan(table), batch.select(*key).distinct(), key, "left_semi"
        )

    @contextmanager
    def commit(self) -> Iterator["Commit"]:
        """Open a commit whose writes become visible atomically, and only if the block succeeds."""
        self._last_number += 1
        with ThreadPoolExecutor(_MAX_BACKGROUND_JOBS) as pool:
            commit = Commit(self, _commit_folder_name(self._last_number), pool)
            yield commit
        for future in commit.side_jobs:
            future.result()
        outputs = {name: output._asdict() for name, output in commit.outputs.items()}
        manifest = {"report": commit.report, "outputs": outputs}
        manifest_json = json.dumps(
            manifest, ensure_ascii=False, indent=1, sort_keys=True
        )
        (self.root / f"{commit.name}/{_MANIFEST}").create_text(manifest_json)
        self.report, self.outputs = commit.report, commit.outputs
        log.info("committed %s/%s: %s", self.root.uri, commit.name, commit.report)

    def _scan(self, table: ManifestEntry) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        if table.bucketed:
            path = (self.root / table.folders[0]).qualified()
            return read_bucketed(self.spark, path, schema, table.key, table.buckets)
        paths = [f"{self.root.uri}/{folder}" for folder in table.folders]
        return self.spark.read.schema(schema).parquet(*paths)


class Commit:
    """The pending writes of one commit. Add job metrics to `report`."""

    def __init__(self, store: Store, name: str, pool: Executor) -> None:
        self.name = name
        self.report = dict(store.report)
        self.outputs = dict(store.outputs)
        self.side_jobs: list[Future] = []
        self._store = store
        self._threads = pool

    def meanwhile(self, action: Callable, *args: object) -> Future:
        """Run an independent action in a background thread. The commit waits for it to finish."""
        thread_target = inheritable_thread_target(self._store.spark)(action)
        self.side_jobs.append(future := self._threads.submit(thread_target, *args))
        return future

    def count(self, rows: DataFrame, /, **aggregates: str) -> None:
        """Run `compute_metrics` on `rows` in the background and add the results to the report."""
        self.meanwhile(lambda: self.report.update(compute_metrics(rows, **aggregates)))

    def read(self, name: str) -> DataFrame:
        """Read a table, including this commit's pending writes."""
        return self._store._scan(self.outputs[name])

    def folder(self, name: str) -> str:
        """Register a non-table output, such as CSV files or a model, and return its path."""
        self.outputs[name] = ManifestEntry([f"{self.name}/{name}"])
        return self._place(name).uri

    def write(self, name: str, rows: DataFrame, /, **aggregates: str) -> DataFrame:
        """Overwrite a table, add its `aggregates` to the report, and return the written rows."""
        self.outputs.pop(name, None)
        with observed(rows, self.report, **aggregates) as observed_rows:
            return self.append(name, observed_rows)

    def write_bucketed(
        self, name: str, rows: DataFrame, key: Sequence[str], buckets: int
    ) -> None:
        """Overwrite a table, bucketing it by `key` so that joins on that key avoid a shuffle."""
        write_bucketed(rows, self._place(f"{name}.parquet").qualified(), key, buckets)
        folders = [f"{self.name}/{name}.parquet"]
        self.outputs[name] = ManifestEntry(
            folders, rows.schema.jsonValue(), key, buckets, bucketed=True
        )

    def append(self, name: str, rows: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Append to a table, hash-partitioned if it has a `key`, and return the written rows."""
        buckets = int(
            self._store.spark.conf.get(KEY_BUCKETS_SETTING, _DEFAULT_KEY_BUCKETS)
        )
        table = self.outputs.get(
            name, ManifestEntry(key=key, buckets=buckets if key else 0)
        )
        location = self._place(folder := f"{name}.parquet")
        if not table.key:
            rows.write.parquet(location.uri)
            return self._add(name, table, rows.schema, [folder])
        rebalanced = rows.withColumn(_KEY_BUCKET, table.key_bucket()).hint(
            "rebalance", _KEY_BUCKET
        )
        rebalanced.write.partitionBy(_KEY_BUCKET).parquet(location.uri)
        partitions = [
            child for child in location.child_names() if child.startswith(_KEY_BUCKET)
        ]
        return self._add(
            name, table, rows.schema, [f"{folder}/{child}" for child in partitions]
        )

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        replacing: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert `rows`, replacing all stored rows with their keys, or with those in `replacing`.

        Returns the upserted rows.
        """
        if name not in self.outputs:
            return self.append(name, rows, key)
        table, rows = self.outputs[name], stage(rows)
        keys = (rows if replacing is None else replacing).select(*key).distinct()
        affected_folders = table.folders_of(keys)
        unchanged_rows = skew_join(
            self._store._scan(table._replace(folders=affected_folders)),
            keys,
            key,
            "left_anti",
        )
        self.outputs[name] = table._replace(
            folders=sorted({*table.folders} - {*affected_folders})
        )
        self.append(name, rows.unionByName(unchanged_rows))
        return rows

    def sift(
        self,
        rows: DataFrame,
        predicate: str,
        good: TableSpec,
        bad: TableSpec,
        append: bool = False,
    ) -> tuple[DataFrame, DataFrame]:
        """Write rows that match a SQL predicate to `good` and the rest to `bad` in a single pass.

        Returns the rows written to `good` and to `bad`.
        """
        folder = f"{good.name}-and-{bad.name}"
        columns = dict.fromkeys([*good.columns, *bad.columns])
        flagged = rows.selectExpr(*columns, f"({predicate}) IS true AS good")
        flagged.write.partitionBy("good").parquet(self._place(folder).uri)

        def register(spec: TableSpec, partition: str) -> DataFrame:
            self._place(partition).make_folder()
            table = (
                self.outputs.get(spec.name, ManifestEntry())
                if append
                else ManifestEntry()
            )
            return self._add(
                spec.name, table, rows.select(*spec.columns).schema, [partition]
            )

        return register(good, f"{folder}/good=true"), register(
            bad, f"{folder}/good=false"
        )

    def _add(
        self, name: str, table: ManifestEntry, schema: StructType, folders: list[str]
    ) -> DataFrame:
        paths = [f"{self.name}/{folder}" for folder in folders]
        new_entry = table._replace(folders=paths, schema=schema.jsonValue())
        self.outputs[name] = new_entry._replace(folders=[*table.folders, *paths])
        return self._store._scan(new_entry)

    def _place(self, folder: str) -> Location:
        return self._store.root / f"{self.name}/{folder}"


def get_job_store(spark: SparkSession, out_dir: str | None, job_name: str) -> Store:
    """Return a job's store under `out_dir`, which defaults to a new folder in the shared folder."""
    parent = out_dir or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"
    return Store(spark, f"{parent}/{job_name}")


def compute_metrics(rows: DataFrame, /, **aggregates: str) -> dict:
    """Evaluate each SQL aggregate over all of `rows` and return the results by name."""
    columns = [f"{aggregate} AS {name}" for name, aggregate in aggregates.items()]
    return rows.selectExpr(*columns).first().asDict()


@contextmanager
def observed(
    rows: DataFrame, report: dict, /, **aggregates: str
) -> Iterator[DataFrame]:
    """Add metrics to `report` without an extra pass. The block must write the yielded DataFrame."""
    if not aggregates:
        yield rows
        return
    observation = Observation()
    yield rows.observe(
        observation, *(F.expr(sql).alias(name) for name, sql in aggregates.items())
    )
    report.update(observation.get)


def _commit_folder_name(version: int) -> str:
    return f"commit-{version:06d}"
