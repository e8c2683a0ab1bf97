"""Test job outputs: URL lists, pages, metadata, CSV files, quarantine tables and reports."""

import csv
import json
from pathlib import Path

import pytest

from placemill import WalkLimits
from placemill.functions.selectors import element
from placemill.jobs import JOBS
from placemill.plans import catalogue, end_to_end
from placemill.plans.url_lists import list_entries
from placemill.sources import exports, folders
from placemill.sources.store import get_job_store
from placemill.sources.tables import InputError, NothingWritten
from tests.expected import expected_rows
from tests.support import (
    add_rows,
    assert_same_rows,
    create_df,
    group_by,
    rows_of,
    session_settings,
    read_part_lines,
)


@pytest.fixture
def run(spark, awkward, tmp_path):
    """Run a job, by default on the edge-case tables (`awkward`), and return its store."""

    def run_job(job, data_dir=awkward.folder, **settings):
        JOBS[job](spark, str(data_dir), str(tmp_path / "out"), **settings)
        return get_job_store(spark, str(tmp_path / "out"), job)

    return run_job


def read_csv_rows(path):
    assert Path(path).read_bytes().startswith(b"\xef\xbb\xbf")
    with open(path, encoding="utf-8-sig", newline="") as file:
        return list(csv.reader(file))


def test_url_lists_are_partitioned_by_crawl_and_overwritten_on_rerun(run, awkward):
    assert (
        run("collect_url_list", limits=WalkLimits(max_pages=1)).report["pages_walked"]
        == 18
    )
    store = run("collect_url_list")
    links = expected_rows("collect_url_list", awkward)
    partition_dirs = Path(store.folder("url_lists")).glob("*/")
    written = {folder.name: read_part_lines(folder) for folder in partition_dirs}
    links_by_crawl = group_by(links, lambda link: f"crawl_id={link[0]}")
    assert written == {
        name: [link[4] for link in rows] for name, rows in links_by_crawl.items()
    }
    page_count = len(expected_rows("crawl_walk", awkward))
    assert store.report == {"pages_walked": page_count, "links_collected": len(links)}


def test_pending_downloads_are_readable_as_url_lists(spark, run, awkward):
    path = run("resume_download").folder("url_lists")
    entries_df = list_entries(folders.read_url_lines(spark, path)).orderBy(
        "crawl_id", "line_no"
    )
    expected = sorted(row[:3] for row in expected_rows("resume_download", awkward))
    assert rows_of(entries_df.drop("line_no")) == expected
    report = run("download_pages", lists_dir=path).report
    assert report["successes"] + report["errors"] == len(expected)


def test_merged_and_refresh_url_lists_are_sorted(spark, run, awkward):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        merged = read_part_lines(run("merged_url_list").folder("url_list"))
    assert merged == [
        f"{r[0]}. {r[3]}" for r in sorted(expected_rows("merged_url_list", awkward))
    ]
    planned = read_part_lines(
        run("refresh_url_list", crawl_id=5).folder("url_lists") + "/crawl_id=5"
    )
    assert planned == [
        f"{r[0]}. {r[2]}" for r in expected_rows("refresh_url_list", awkward)
    ]


def test_downloaded_pages_are_readable_by_catalogue_job(spark, run, awkward):
    store = run("download_pages")
    outcomes = expected_rows("download_pages", awkward)
    successes = [row for row in outcomes if row[4] == "success"]
    assert (
        store.report["successes"]
        == len(successes)
        == len(outcomes) - store.report["errors"]
    )
    assert len(store.report["first_errors"]) == 10

    stored = rows_of(store.read("page_files").select("crawl_id", "filename"))
    assert_same_rows(stored, {(row[0], row[6]) for row in successes})
    part_files = sorted(Path(store.folder("metadata_json")).glob("crawl_id=30/*.json"))
    texts = [part_file.read_text() for part_file in part_files]
    assert "Неизвестно" in "".join(texts)
    entries = sorted(
        (row[2], row[6], row[3], row[7]) for row in successes if row[0] == 30
    )
    assert [
        tuple(entry.values()) for text in texts for entry in json.loads(text)
    ] == entries

    assert run("build_catalogue", store.root.uri).report["rows"] == len(successes)
    inputs_with_cities = f"{store.root.uri},{awkward.folder}"
    assert run("build_contact_table", inputs_with_cities).report["rows"] == len(
        successes
    )


def test_collector_counts_recovered_link_as_error_and_download_but_stores_it_once(
    run, awkward
):
    run("collect_and_download")
    store = run("collect_and_download")
    rows = expected_rows("collect_and_download", awkward)
    assert store.report["downloaded"] == sum(row[2] != "failed" for row in rows)
    assert store.report["errors"] == sum(row[2] != "http" for row in rows)
    pages_df = store.read("page_files").selectExpr(
        "crawl_id", "filename", "length(string(content))"
    )
    assert_same_rows(
        rows_of(pages_df), [(row[0], row[4], row[6]) for row in rows if row[4]]
    )


@pytest.mark.parametrize(
    ("job", "table", "header"),
    [
        (
            "build_catalogue",
            "catalogue",
            "№,Название,Адрес,Телефон,Рейтинг,Отзывов,Фото,Средний чек,Категории,URL,HTML файл",
        ),
        (
            "build_contact_table",
            "contacts",
            "№,Название,Адрес,Телефон,Рейтинг,Отзывов,Режим работы,Категория,Средний чек,Веб-сайт,"
            "URL,HTML файл,Дата сбора",
        ),
        (
            "reparse_extra_fields",
            "extra_fields",
            "№,Название,Email,Instagram,Описание,HTML файл",
        ),
    ],
)
def test_tables_are_published_as_sorted_csv(spark, run, awkward, job, table, header):
    def format_value(value):
        return f"{value:%Y-%m-%dT%H:%M:%SZ}" if hasattr(value, "year") else str(value)

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store = run(job)
        expected = expected_rows(job, awkward)
    assert_same_rows(rows_of(store.read(table)), expected)
    assert store.report["rows"] == len(expected)
    assert store.report["failed"] == store.read("errors").count() > 0

    paths = sorted(Path(store.folder(f"{table}_csv")).glob("crawl_id=40/*.csv"))
    records = [record for path in paths for record in read_csv_rows(path)[1:]]
    assert len(store.read(table).inputFiles()) > 2
    assert {",".join(read_csv_rows(path)[0]) for path in paths} == {header}
    assert [int(record[0]) for record in records] == sorted(
        int(record[0]) for record in records
    )
    crawl_rows = [row[1:] for row in expected if row[0] == 40]
    assert_same_rows(
        records,
        [["" if v is None else format_value(v) for v in row] for row in crawl_rows],
    )


def test_catalogue_report_includes_completeness_counts(run, awkward):
    report = run("build_catalogue").report
    completeness = group_by(
        expected_rows("catalogue_completeness", awkward), lambda row: row[1:3]
    )
    for field in ("phone", "rating", "avg_check"):
        assert (
            report[f"with_{field}"]
            == sum(row[4] for row in completeness["catalogue", field])
            > 0
        )


def test_reports_run_from_stored_facts_without_raw_pages(spark, run, awkward, tmp_path):
    inputs = (
        f"{run('place_facts').root.uri},{add_rows(tmp_path, 'crawls', awkward.crawls)}"
    )
    for job in ("top_places", "crawl_diff"):
        assert_same_rows(rows_of(JOBS[job](spark, inputs)), expected_rows(job, awkward))


def test_reports_parse_pages_missing_from_stored_facts(spark, run, awkward, tmp_path):
    deleted_files = [
        vars(file) | {"file_id": -file.file_id} for file in awkward.page_files[:20]
    ]
    stale_dir = add_rows(
        tmp_path / "earlier", "page_files", awkward.page_files[::2] + deleted_files
    )
    inputs = f"{run('place_facts', stale_dir).root.uri},{awkward.folder}"
    for job in ("top_places", "place_master_merged"):
        assert_same_rows(rows_of(JOBS[job](spark, inputs)), expected_rows(job, awkward))


def test_small_files_compact_into_one_file_readable_by_catalogue_job(
    run, awkward, tmp_path
):
    for start in range(128):
        data_dir = add_rows(
            tmp_path / "data", "page_files", awkward.page_files[start::128]
        )
    store = run("page_folder_compact", data_dir)
    assert len(store.read("page_files").inputFiles()) == 1
    catalogue_df = run("build_catalogue", store.root.uri).read("catalogue")
    assert_same_rows(rows_of(catalogue_df), expected_rows("stream_catalogue", awkward))


def test_output_files_are_consistent_across_hundreds_of_crawls(run, tmp_path):
    crawls = [{"crawl_id": n, "filename": "cafe_0001.html"} for n in range(-1, 300)]
    entry = {"id": 1, "url": "https://a.example/firm/5", "quick_name": ""}
    page = {"page_no": 1, "url": "https://a.example/", "html": '<a href="/firm/5">'}
    data_dir = tmp_path / "data"
    for name, columns in (
        ("listing_pages", page),
        ("page_metadata", entry),
        ("crawls", {}),
    ):
        add_rows(data_dir, name, [crawl | columns for crawl in crawls])
    add_rows(
        data_dir,
        "page_files",
        [c | {"file_id": c["crawl_id"], "content": b""} for c in crawls],
    )
    add_rows(data_dir, "cities", [])
    outputs = [
        ("collect_url_list", "url_lists", ".txt", "1. https://a.example/firm/5\n"),
        ("build_catalogue", "catalogue_csv", ".csv", "№,Название,Адрес,"),
        ("build_contact_table", "contacts_csv", ".csv", "№,Название,Адрес,"),
        ("reparse_extra_fields", "extra_fields_csv", ".csv", "№,Название,Email,"),
    ]
    for job, output, suffix, expected_prefix in outputs:
        files = list(Path(run(job, data_dir).folder(output)).glob("*/*"))
        expected = [(f"crawl_id={crawl['crawl_id']}", suffix) for crawl in crawls]
        assert_same_rows([(file.parent.name, file.suffix) for file in files], expected)
        (text,) = {file.read_text(encoding="utf-8-sig") for file in files}
        assert text.startswith(expected_prefix)


def test_reparse_accepts_custom_fields(run):
    fields = {"links": element("a").count(), "footer": element("footer").text()}
    fields_df = run("reparse_extra_fields", fields=fields).read("extra_fields")
    assert fields_df.columns == ["crawl_id", "id", "links", "footer", "filename"]
    assert rows_of(fields_df.selectExpr("max(links) > 0", "max(footer)")) == [
        (True, "Не указано")
    ]
    with pytest.raises(ValueError, match="filename"):
        run("reparse_extra_fields", fields={"filename": element("a").text()})


@pytest.mark.parametrize("name", [None, "any.csv"])
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, name):
    fragments = ["a", ",", '"', "\\", "\n", "\r", " ", "#", "\0", "ё🍵", "\uffff", ""]
    texts = sorted(
        {a + b + c for a in fragments for b in fragments for c in fragments} - {""}
    )
    rows = [
        (n % 2, str(n), text, text) for n, text in enumerate([*texts, "x" * 100_000])
    ]
    headers = {"id": "№", "name": "Название", "filename": "HTML файл"}
    df = create_df(
        spark, rows, "crawl_id BIGINT, id STRING, name STRING, filename STRING"
    )
    exports.write_csv(df, headers, f"{tmp_path}/csv", name=name)
    reloaded_df = folders.read_csv(spark, headers, f"{tmp_path}/csv").drop("record_no")
    assert_same_rows(rows_of(reloaded_df), rows)

    records = [
        record
        for path in tmp_path.glob("csv/*/*.csv")
        for record in read_csv_rows(path)[1:]
    ]
    assert_same_rows(records, [row[1:] for row in rows])


def test_read_csv_validates_header_and_does_not_require_bom(spark, tmp_path):
    (tmp_path / "crawl_id=3").mkdir()
    (tmp_path / "crawl_id=3/a.csv").write_text("№,Телефон\n1,+007\n", encoding="utf-8")
    df = folders.read_csv(spark, {"id": "№", "phone": "Телефон"}, str(tmp_path))
    assert rows_of(df) == [(3, "1", "+007", 1)]
    with pytest.raises(Exception, match="header does not conform"):
        folders.read_csv(
            spark, {"id": "№", "name": "Название"}, str(tmp_path)
        ).collect()


@pytest.mark.parametrize(
    "job", ["download_pages", "collect_and_download", "metadata_rebuild"]
)
def test_metadata_json_round_trips(spark, run, job):
    store = run(job)
    loaded_df = JOBS["metadata_json_load"](
        spark, store.folder("metadata_json"), from_folders=True
    )
    columns = (
        "crawl_id",
        "id",
        "filename",
        "url",
        "quick_name",
        "unix_seconds(collected_at)",
    )
    expected_df = store.read("page_metadata").selectExpr("'ok'", *columns)
    assert_same_rows(
        rows_of(loaded_df.selectExpr("status", *columns)), rows_of(expected_df)
    )


@pytest.mark.parametrize(
    "job",
    [
        "download_pages",
        "build_catalogue",
        "build_contact_table",
        "reparse_extra_fields",
    ],
)
def test_empty_input_writes_no_output(run, awkward, tmp_path, job):
    data_dir = tmp_path / "data"
    add_rows(
        data_dir,
        "url_lines",
        [{"crawl_id": 30, "line_no": 1, "line_text": "# nothing"}],
    )
    add_rows(
        data_dir,
        "page_files",
        [{"file_id": 1, "crawl_id": 40, "filename": "cafe_0001.html"}],
    )
    with pytest.raises(InputError):
        run(job, tmp_path)
    for name in ("crawls", "cities", "fetch_log"):
        add_rows(data_dir, name, getattr(awkward, name))
    add_rows(data_dir, "page_metadata", [])
    with pytest.warns(NothingWritten):
        run(job, data_dir)
    assert not (tmp_path / "out").exists()


def test_each_row_is_either_accepted_or_quarantined(run, awkward):
    store = run("page_validation")
    valid_df, invalid_df = (
        store.read(name).select("file_id") for name in ("valid_pages", "quarantine")
    )
    assert_same_rows(
        rows_of(valid_df.union(invalid_df)), [(f.file_id,) for f in awkward.page_files]
    )

    for job, status_index in ("url_list_load", 2), ("metadata_json_load", 3):
        store, statuses = run(job), [
            row[status_index] for row in expected_rows(job, awkward)
        ]
        assert store.read("entries").count() == statuses.count("ok")
        assert store.read("quarantine").count() == sum(
            s not in ("ok", "blank") for s in statuses
        )

    quarantine_df = run("page_folder_compact").read("quarantine")
    assert (b"\xff\xfe",) in rows_of(quarantine_df.select("content"))


def test_html_nodes_preserves_attributes_and_records_failures(run, awkward):
    store = run("html_nodes")
    assert not store.read("nodes").where("attrs['property'] = 'og:image'").isEmpty()
    readable_count = len(expected_rows("title_name_address", awkward))
    failed_df = store.read("parsed_files").where("error IS NOT NULL")
    assert failed_df.count() == len(awkward.page_files) - readable_count


def test_meta_tag_report_lists_each_named_tag(run, tmp_path):
    html = f'<meta charset=x><meta name=a content="{"я" * 120}">'
    html += '<meta property="og:description" content="Оценка\n4.5">'
    data_dir = add_rows(
        tmp_path / "data", "page_files", [{"file_id": 1, "content": html.encode()}]
    )
    assert read_part_lines(run("meta_tag_report", data_dir).folder("report")) == [
        "1\t3 meta tags",
        "1\t  a: " + "я" * 100,
        "1\t  og:description: Оценка 4.5",
        "1\tog description (element): Оценка 4.5",
        "1\trating: 4.5",
    ]


def test_end_to_end_pipeline_resumes_after_failure(run, awkward, tmp_path, monkeypatch):
    def inject_failure(*args):
        raise RuntimeError("stopped by the test")

    data_dir = tmp_path / "data"
    add_rows(data_dir, "crawls", awkward.crawls)
    add_rows(data_dir, "listing_pages", awkward.listing_pages)
    add_rows(data_dir, "fetch_log", awkward.fetch_log[::2])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(catalogue, "write_csv", inject_failure)
        run("crawl_to_catalogue", data_dir)

    monkeypatch.setattr(end_to_end, "store_url_lists", inject_failure)
    with monkeypatch.context() as patch:
        patch.setattr(end_to_end, "store_collected_pages", inject_failure)
        assert "catalogue" in run("crawl_to_catalogue", data_dir)

    add_rows(data_dir, "fetch_log", awkward.fetch_log[1::2])
    store = run("crawl_to_catalogue", data_dir)
    expected = expected_rows("crawl_to_catalogue", awkward)
    assert_same_rows(rows_of(store.read("catalogue")), expected)
    assert (
        store.report["links_collected"]
        > store.report["downloaded"]
        == store.report["rows"]
    )


def test_end_to_end_pipeline_validates_schemas_before_writing(spark, run, tmp_path):
    data_dir = tmp_path / "data"
    add_rows(data_dir, "crawls", [])
    add_rows(data_dir, "listing_pages", [])
    spark.range(1).toDF("fetch_id").write.parquet(f"{data_dir}/fetch_log.parquet")
    with pytest.raises(InputError, match="fetch_log lacks the columns crawl_id"):
        run("crawl_to_catalogue", data_dir)
    assert not (tmp_path / "out").exists()
