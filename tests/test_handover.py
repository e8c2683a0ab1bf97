"""Tests for importing raw crawl folders and exporting crawls as re-importable folders."""

import os
from copy import copy
from datetime import timedelta
from pathlib import Path

import pytest

from placemill.jobs import JOBS
from placemill.sources import exports
from placemill.sources.store import get_job_store
from placemill.sources.tables import SCHEMAS
from tests.expected import expected_rows
from tests.support import Tables, add_rows, assert_same_rows, timestamp_at, rows_of


def test_folder_import_matches_table_import_and_is_idempotent(
    spark, awkward, tmp_path, mounted
):
    readable = [copy(file) for file in awkward.folder_files if file.content is not None]
    for file in readable:
        # Hadoop file systems store timestamps with millisecond precision.
        file.modified_at -= timedelta(microseconds=file.modified_at.microsecond % 1000)
        path = tmp_path / f"crawls/{file.crawl_id}/{file.path}"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file.content)
        os.utime(path, ns=(0, round(file.modified_at.timestamp() * 1e6) * 1000))
    tables = Tables(add_rows(tmp_path / "data", "folder_files", readable))
    expected = expected_rows("import_folders", tables)
    out_dir = str(tmp_path / "out")

    outputs = []
    for source in (str(tmp_path / "crawls"), f"{mounted}/crawls", tables.folder):
        assert_same_rows(
            rows_of(JOBS["import_folders"](spark, source, out_dir)), expected
        )
        store = get_job_store(spark, out_dir, "import_folders")
        outputs.append(sorted(rows_of(store.read("page_files"))))
    assert outputs[0] == outputs[1] == outputs[2]
    assert len({row[0] for row in outputs[0]}) == len(outputs[0])
    assert {row[1:4] for row in outputs[0]} <= {
        (f.crawl_id, f.path, f.content) for f in readable
    }

    targets = [row[3] for row in expected]
    folder_count = len({file.crawl_id for file in readable if "/" not in file.path})
    assert store.report == {
        "folders": folder_count,
        **{name: targets.count(name) for name in targets},
    }
    for name in ("url_lines", "page_metadata", "page_files"):
        assert store.read(name).columns == [
            field.split()[0] for field in SCHEMAS[name].split(",")
        ]
    assert JOBS["url_list_load"](spark, store.root.uri).count() == targets.count(
        "url_lines"
    )
    assert not JOBS["build_catalogue"](spark, store.root.uri).isEmpty()


def test_export_writes_plain_text_and_rerun_removes_stale_files(
    spark, tmp_path, mounted
):
    def run_export(data_dir):
        rows = rows_of(JOBS["export_crawl_files"](spark, data_dir, f"{mounted}/out"))
        store = get_job_store(spark, str(tmp_path / "out"), "export_crawl_files")
        root = Path(store.folder("crawls"))
        files = {
            str(f.relative_to(root)): f.read_bytes().decode() for f in root.glob("*/*")
        }
        return rows, files, store

    entry = {
        "crawl_id": 7,
        "id": 1,
        "filename": "a",
        "url": "",
        "quick_name": 'Чай "🍵"\n',
    }
    lines = [(7, 1, "2. b\rc"), (7, 2, " 01.  a"), (7, 3, "junk"), (-8, 1, "1. a")]
    data_dir = tmp_path / "data"
    add_rows(
        data_dir,
        "page_metadata",
        [entry | {"collected_at": timestamp_at(microseconds=999_999)}],
    )
    page = {
        "file_id": 1,
        "crawl_id": 7,
        "filename": "a",
        "content": b'<title>"A"\n b</title>',
    }
    add_rows(data_dir, "page_files", [page])
    columns = "crawl_id", "line_no", "line_text"
    rows, files, store = run_export(
        add_rows(data_dir, "url_lines", [dict(zip(columns, line)) for line in lines])
    )
    assert files == {
        "crawl_id=-8/all_urls.txt": "1. a\n",
        "crawl_id=7/all_urls.txt": "1. a\n2. b\rc\n",
        "crawl_id=7/metadata.json": (
            '[\n{"id":1,"filename":"a","url":"","quick_name":"Чай \\"🍵\\"\\n",'
            '"collected_at":"2025-01-06T00:00:00Z"}\n]\n'
        ),
        "crawl_id=7/catalogue.csv": (
            "№,Название,Адрес,Телефон,Рейтинг,Отзывов,Фото,Средний чек,Категории,URL,HTML файл\n"
            '1,"""A""\n b",Не указано,Не указано,Нет рейтинга,0,0,Не указано,Кафе,,a\n'
        ),
    }
    assert (7, "all_urls.txt", 2, 2, "b\rc", None, None, None) in rows
    counts = {"all_urls.txt": 3, "metadata.json": 1, "catalogue.csv": 1}
    assert store.report == {"written": counts, "read_back": counts}

    _, files, _ = run_export(
        f"{add_rows(tmp_path / 'later', 'url_lines', [])},{data_dir}"
    )
    assert sorted(files) == ["crawl_id=7/catalogue.csv", "crawl_id=7/metadata.json"]


def test_export_with_missing_record_is_not_committed(
    spark, awkward, tmp_path, monkeypatch
):
    def write_all_but_one(entries_df, root, name, write=exports.write_metadata):
        write(entries_df.limit(entries_df.count() - 1), root, name)

    monkeypatch.setattr(exports, "write_metadata", write_all_but_one)
    with pytest.raises(OSError, match="records instead of"):
        JOBS["export_crawl_files"](spark, awkward.folder, str(tmp_path))
    assert not get_job_store(spark, str(tmp_path), "export_crawl_files").outputs
