"""Test reading crawl folders from disk and fetching pages through a fake URL opener."""

import io
import socket
from email.message import Message
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest

from placemill.jobs import JOBS
from placemill.sources import folders
from placemill.sources.store import get_job_store
from placemill.sources.web import FetchPolicy
from tests.expected import expected_rows
from tests.support import add_rows, assert_same_rows, rows_of, session_settings


@pytest.fixture(scope="module")
def crawl_folders(awkward, tmp_path_factory):
    root = tmp_path_factory.mktemp("crawls")
    files = {(f.crawl_id, f.filename): f.content for f in awkward.page_files}
    for upload in awkward.metadata_files:
        files[upload.crawl_id, f"run-{upload.upload_id}.json"] = (
            upload.json_text or ""
        ).encode()
    files[40, "urls.txt"] = "1. https://a.example/еда\r\n\r\n2) b".encode("utf-8-sig")
    for (crawl_id, name), content in files.items():
        (root / f"crawl {crawl_id}").mkdir(exist_ok=True)
        if content is not None:
            (root / f"crawl {crawl_id}" / name).write_bytes(content)
    return str(root)


def test_compaction_from_folders_matches_table_input(spark, awkward, crawl_folders):
    result_df = JOBS["page_folder_compact"](spark, crawl_folders, from_folders=True)
    expected = [
        r for r in expected_rows("page_folder_compact", awkward) if r[3] != "unreadable"
    ]
    assert any(row[4] == 0 for row in expected)
    assert_same_rows(rows_of(result_df), expected)


def test_metadata_load_from_folders_matches_table_input(spark, awkward, crawl_folders):
    result_df = JOBS["metadata_json_load"](
        spark, crawl_folders, from_folders=True
    ).drop("upload_id")
    expected = [row[1:] for row in expected_rows("metadata_json_load", awkward)]
    assert_same_rows(rows_of(result_df), expected)


def test_url_lists_load_with_line_numbers(spark, crawl_folders):
    expected = [
        (40, 1, "ok", 1, "https://a.example/еда"),
        (40, 2, "blank", None, None),
        (40, 3, "malformed", None, None),
    ]
    result_df = JOBS["url_list_load"](spark, crawl_folders, from_folders=True)
    assert_same_rows(rows_of(result_df), expected)


def test_line_order_is_preserved_across_input_splits(spark, tmp_path):
    lines = [f"line {n * 7919 % 1000}" for n in range(3000)]
    (tmp_path / "8").mkdir()
    (tmp_path / "8/urls.txt").write_text("\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        actual = rows_of(folders.read_url_lines(spark, str(tmp_path)))
    assert_same_rows(actual, [(8, n, line) for n, line in enumerate(lines, 1)])


def test_dns_failure_does_not_skip_other_urls(spark, tmp_path):
    class FlakyDnsOpener:
        """Fake URL opener that fails only the first DNS lookup in each task."""

        failed = False

        def open(self, request, timeout):
            if not self.failed:
                self.failed = True
                raise URLError(socket.gaierror("try again"))
            return addinfourl(io.BytesIO(b"page"), Message(), request.full_url, 200)

    texts = [f"{n}. http://a.example/{n}" for n in range(50)]
    lines = [
        {"crawl_id": 1, "line_no": n, "line_text": text} for n, text in enumerate(texts)
    ]
    policy = FetchPolicy(opener=FlakyDnsOpener, tasks=2, threads_per_task=1)
    log_df = JOBS["fetch_pages_live"](
        spark, add_rows(tmp_path, "url_lines", lines), policy=policy
    )
    assert rows_of(log_df.selectExpr("count(error)", "count(body)")) == [(2, 48)]


def test_fetch_logs_every_outcome_and_retries_only_failures(spark, tmp_path):
    class FakeOpener:
        """Fake URL opener that picks a response or error based on the last path segment."""

        def open(self, request, timeout):
            assert timeout == 15 and request.full_url.isascii()
            headers = Message()
            page = request.full_url.rpartition("/")[2]
            headers["Content-Type"] = "text/html; charset=cp1251"
            failures = {
                "slow": URLError(TimeoutError("timed out")),
                "nowhere": URLError(socket.gaierror("unknown name")),
                "busy": HTTPError(
                    request.full_url, 429, "busy", headers, io.BytesIO(b"wait")
                ),
            }
            if page in failures:
                raise failures[page]
            body = io.BytesIO("Плов".encode("cp1251"))
            return addinfourl(body, headers, "http://a.example/2", 200)

    outcomes = {
        "http://a.example/еда": (200, "http://a.example/2", "Плов", None),
        "http://a.example/busy": (429, "http://a.example/busy", "wait", None),
        "http://a.example/slow": (None, None, None, "timeout"),
        "http://b.example/nowhere": (None, None, None, "connection"),
        "file:///etc/hostname": (None, None, None, "other"),
        "http://[": (None, None, None, "other"),
    }
    lines = [
        {"crawl_id": 1, "line_no": n, "line_text": f"{n}. {url}"}
        for n, url in enumerate([*outcomes] * 2)
    ]
    data_dir = add_rows(tmp_path / "data", "url_lines", lines)
    policy = FetchPolicy(opener=FakeOpener, urls_per_commit=4)
    for _ in range(2):
        log_df = JOBS["fetch_pages_live"](spark, data_dir, str(tmp_path), policy)

    expected = [(url, *outcome) for url, outcome in outcomes.items()]
    result_df = log_df.select("url", "http_status", "final_url", "body", "error_kind")
    assert_same_rows(rows_of(result_df), expected + expected[1:])
    assert log_df.select("fetch_id").distinct().count() == 11
    assert get_job_store(spark, str(tmp_path), "fetch_pages_live").report == {
        "requests": 11,
        "good": 1,
    }

    add_rows(data_dir, "crawls", [{"crawl_id": 1, "kind": "download"}])
    downloads_df = JOBS["download_pages"](
        spark, f"{data_dir},{tmp_path}/fetch_pages_live"
    )
    assert sorted(row[2] for row in rows_of(downloads_df) if row[4] == "success") == [
        0,
        6,
    ]
