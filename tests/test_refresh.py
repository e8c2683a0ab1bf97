"""Test catalogue refreshes after metadata corrections, and builds from bucketed pages."""

import json

import pytest

from placemill.jobs import JOBS
from placemill.plans import catalogue, refresh
from placemill.sources.store import get_job_store
from tests.brute_force.discovery import with_current_metadata
from tests.expected import expected_rows
from tests.support import (
    add_rows,
    assert_same_rows,
    get_final_plan,
    rows_of,
    session_settings,
)

TABLE_JOBS = ("build_catalogue", "build_contact_table", "reparse_extra_fields")


def test_refresh_rebuilds_only_changed_crawls_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    def make_entry(filename):
        return {"id": 1, "filename": filename, "url": f"/{filename}", "quick_name": ""}

    def read_and_verify_state():
        store = get_job_store(spark, output_dir, "catalogue_refresh")
        catalogue_df = store.read("catalogue")
        csv_df = catalogue.load_catalogue_csv(spark, store.folder("catalogue_csv"))
        assert_same_rows(
            *(rows_of(df.select("crawl_id", "name")) for df in (csv_df, catalogue_df))
        )
        return sorted(rows_of(catalogue_df.select("crawl_id", "name", "origin"))), store

    def inject_failure(*args):
        raise RuntimeError("stopped by the test")

    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    pages = {
        "cafe_0001.html": b"<title>old</title>",
        "b": b"<title>new</title>",
        "c": b"\xff",
    }
    files = [
        {"crawl_id": n, "filename": f, "content": pages[f]}
        for n in range(5)
        for f in pages
    ]
    add_rows(
        data_dir, "page_files", [file | {"file_id": n} for n, file in enumerate(files)]
    )
    add_rows(
        data_dir,
        "page_metadata",
        [make_entry("cafe_0001.html") | {"crawl_id": n} for n in range(4)],
    )
    JOBS["catalogue_refresh"](
        spark, add_rows(data_dir, "metadata_files", []), output_dir
    )
    initial_rows = [*((n, "old", "unchanged") for n in range(4)), (4, "old", "scan")]

    updates = {
        0: "[",
        1: [make_entry("b"), 5],
        2: [make_entry("gone")],
        3: [make_entry("c")],
        4: [make_entry("b")],
    }
    for crawl_id, entries in updates.items():
        (folder := tmp_path / f"later/{crawl_id}").mkdir(parents=True)
        (folder / "run.json").write_text(json.dumps(entries))
    job_args = spark, str(data_dir), output_dir
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(refresh, "write_csv", inject_failure)
        JOBS["catalogue_refresh"](*job_args, files_dir=str(tmp_path / "later"))
    assert read_and_verify_state()[0] == initial_rows

    JOBS["catalogue_refresh"](*job_args)
    rows, store = read_and_verify_state()
    assert rows == [
        (0, "old", "unchanged"),
        (1, "new", "updated"),
        (4, "new", "inserted"),
    ]
    assert store.report == {
        "crawls_rebuilt": 4,
        "rows": 3,
        "missing": 1,
        "unreadable": 1,
    }
    assert get_job_store(spark, output_dir, "metadata_upsert").report == {
        "corrupt": 1,
        "invalid": 1,
    }

    JOBS["catalogue_refresh"](*job_args)
    assert (
        get_job_store(spark, output_dir, "catalogue_refresh").outputs == store.outputs
    )


def test_tables_use_current_metadata_store_entries(spark, awkward, tmp_path):
    JOBS["metadata_upsert"](spark, awkward.folder, str(tmp_path))
    inputs = f"{tmp_path}/metadata_upsert,{awkward.folder}"
    current = with_current_metadata(awkward)
    assert expected_rows("build_catalogue", current) != expected_rows(
        "build_catalogue", awkward
    )
    for job in TABLE_JOBS:
        assert_same_rows(rows_of(JOBS[job](spark, inputs)), expected_rows(job, current))


def test_bucketed_pages_join_metadata_without_shuffle(
    spark, awkward, tmp_path, monkeypatch
):
    plans = []
    original_join = catalogue.with_page_fields

    def join_spy(*args):
        plans.append(get_final_plan(joined_df := original_join(*args)))
        return joined_df

    monkeypatch.setattr(catalogue, "with_page_fields", join_spy)
    output_dir = str(tmp_path / "my stores")
    JOBS["bucket_saved_pages"](spark, awkward.folder, output_dir, buckets=3)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans.append(
            get_final_plan(
                JOBS["bucket_saved_pages"](spark, awkward.folder, output_dir, buckets=3)
            )
        )
        for job in TABLE_JOBS:
            result_df = JOBS[job](
                spark, f"{output_dir}/bucket_saved_pages,{awkward.folder}"
            )
            assert_same_rows(rows_of(result_df), expected_rows(job, awkward))

    assert len(plans) == 4 and all("ShuffledHashJoin" in plan for plan in plans)
    assert not any("Exchange" in plan or "Sort" in plan for plan in plans)
    assert "commit-000001" in get_job_store(
        spark, output_dir, "bucket_saved_pages"
    ).folder("page_files")
    assert spark.catalog.listTables() == []
