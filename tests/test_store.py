"""Tests for store commits and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from placemill.sources import scratch
from placemill.sources.store import KEY_BUCKETS_SETTING, Store, get_job_store
from placemill.sources.tables import InputError, read_table
from tests.support import assert_same_rows, create_df, rows_of, session_settings

KEY_VALUE_SCHEMA = "key INT, value INT"


def test_rerun_overwrites_and_interrupted_commit_rolls_back(spark, tmp_path):
    for value in (1, 2):
        with Store(spark, tmp_path).commit() as commit:
            commit.write("table", create_df(spark, [(1, value)], KEY_VALUE_SCHEMA))
            commit.report["value"] = value
    with pytest.raises(KeyboardInterrupt), Store(spark, tmp_path).commit() as commit:
        commit.write("table", create_df(spark, [(1, 3)], KEY_VALUE_SCHEMA))
        commit.report["value"] = 3
        raise KeyboardInterrupt

    store = Store(spark, tmp_path)
    assert (rows_of(store.read("table")), store.report) == ([(1, 2)], {"value": 2})
    with store.commit() as commit:
        commit.append("table", create_df(spark, [(1, 4)], KEY_VALUE_SCHEMA))
    assert_same_rows(rows_of(Store(spark, tmp_path).read("table")), [(1, 2), (1, 4)])


def test_upsert_replaces_all_rows_per_key_and_writes_plain_parquet(spark, tmp_path):
    batches = [[(1, 0), (1, 1), (2, 0)], [(1, 2)], [(3, 0)], []]
    batches += [[(2, 1), (2, 2)], [(4, 0)], [(4, 1)]]
    store = Store(spark, tmp_path)
    for batch in batches:
        with store.commit() as commit:
            written_df = commit.upsert(
                "t", create_df(spark, batch, KEY_VALUE_SCHEMA), ["key"]
            )
        assert_same_rows(rows_of(written_df), batch)

    parquet_rows = [
        row.values()
        for path in store.folders("t")
        for row in pq.read_table(path).to_pylist()
    ]
    for rows in (rows_of(store.read("t")), parquet_rows):
        assert_same_rows(rows, [(1, 2), (2, 1), (2, 2), (3, 0), (4, 1)])
    lookup_df = create_df(spark, [(1, 7), (1, 8), (9, 9)], KEY_VALUE_SCHEMA)
    assert rows_of(store.rows_of("t", lookup_df, ["key"])) == [(1, 2)]


def test_single_key_lookup_and_upsert_touch_only_one_bucket(spark, tmp_path):
    store = Store(spark, tmp_path)
    with session_settings(spark, {KEY_BUCKETS_SETTING: "32"}), store.commit() as commit:
        commit.upsert(
            "t", spark.range(1_000_000).selectExpr("id AS key", "-id AS value"), ["key"]
        )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = store.rows_of("t", spark.range(77, 78).toDF("key"), ["key"])
        assert matched_df.collect() == [(77, -77)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        "parquet" in scan.nodeName()
        and scan.metrics().apply("numOutputRows").value() <= 40_000
    )

    folders_before = store.folders("t")
    with store.commit() as commit:
        commit.upsert("t", matched_df.limit(0), ["key"], replacing=matched_df)
    assert (
        len(set(folders_before) - set(store.folders("t"))) == 1
        and store.read("t").count() == 999_999
    )


def test_read_table_rejects_stored_table_with_missing_columns(spark, tmp_path):
    with Store(spark, tmp_path).commit() as commit:
        commit.write("pages", create_df(spark, [(1, 2)], KEY_VALUE_SCHEMA))
    with pytest.raises(InputError, match="pages lacks the columns page_id"):
        read_table(spark, str(tmp_path), "pages")


def test_failed_count_job_aborts_commit(spark, tmp_path):
    with pytest.raises(Exception, match="BY_ZERO"), Store(
        spark, tmp_path
    ).commit() as commit:
        commit.write("table", spark.range(3))
        commit.count(spark.range(3), broken="sum(1 / id)")
    assert "table" not in Store(spark, tmp_path)


def test_concurrent_writers_cannot_both_commit(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    with first_writer.commit() as commit:
        commit.report["writer"] = 1
    with pytest.raises(FileExistsError), second_writer.commit() as commit:
        commit.report["writer"] = 2
    assert Store(spark, tmp_path).report == {"writer": 1}


def test_staging_uses_shared_folder_and_cleans_up_only_scoped_files(spark):
    shared_folder = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    assert get_job_store(spark, None, "job").root.uri.startswith(str(shared_folder))
    unscoped_df = scratch.stage(spark.range(3))
    paths_before = set(shared_folder.iterdir())
    with scratch.staging_scope(spark):
        files = scratch.stage(spark.range(3)).inputFiles() + unscoped_df.inputFiles()
        assert (
            all(str(shared_folder) in file for file in files)
            and set(shared_folder.iterdir()) > paths_before
        )
    assert set(shared_folder.iterdir()) == paths_before and unscoped_df.count() == 3


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_falls_back_to_warehouse_dir():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/w/"}, sparkContext=context
    )
    assert scratch.get_shared_folder(session) == "file:/w/placemill-scratch"
