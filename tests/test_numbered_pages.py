"""Tests for fetching paginated results from recorded responses and a fake HTTP opener."""

import io
from email.message import Message
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

from placemill.jobs import JOBS
from placemill.plans.numbered_pages import Paging
from placemill.settings import Site
from placemill.sources.store import get_job_store
from placemill.sources.web import FetchPolicy
from tests.expected import expected_rows
from tests.support import add_rows, assert_same_rows, rows_of


def test_fetch_is_idempotent_and_probe_jobs_read_stored_pages(spark, awkward, tmp_path):
    for _ in range(2):
        requests = rows_of(
            JOBS["fetch_numbered_pages"](spark, awkward.folder, str(tmp_path))
        )
    store = get_job_store(spark, str(tmp_path), "fetch_numbered_pages")
    fetched_keys = {(row[0], row[3]) for row in requests if row[4] != "failed"}
    recorded = {tuple(vars(page).values()) for page in awkward.probe_pages}
    assert_same_rows(
        rows_of(store.read("probe_pages")),
        [p for p in recorded if p[:2] in fetched_keys],
    )
    assert store.read("failed_requests").count() == store.report["failed"] > 0
    for job in ("probe_page_count", "probe_param_paging"):
        result_df = JOBS[job](spark, f"{store.root.uri},{awkward.folder}")
        assert_same_rows(rows_of(result_df), expected_rows(job, awkward))


def test_live_fetch_requests_each_page_once_and_stops_at_end_of_results(
    spark, tmp_path
):
    request_log = tmp_path / "asked.txt"

    class FakeOpener:
        """Serve two pages for "tea", HTTP 429 for "coffee" page 2, and endless pages for "cake"."""

        def open(self, request, timeout):
            url = request.full_url
            with request_log.open("a") as log_file:
                log_file.write(f"{url}\n")
            if url.endswith("coffee/p2"):
                raise HTTPError(
                    url, 429, "busy", Message(), io.BytesIO(b"<a href=/item/1>")
                )
            if url.endswith("tea?n=0"):
                raise URLError(TimeoutError("timed out"))
            page = b"nothing" if url.endswith("tea/p3") else b"<a href=/item/1>"
            return addinfourl(io.BytesIO(page), Message(), url, 200)

    base_urls = [f"http://a.example/{name}" for name in ("tea", "coffee", "cake")]
    crawls = [
        {"crawl_id": n, "kind": "probe", "base_url": url}
        for n, url in enumerate(base_urls)
    ]
    settings = Site(link_marker="/item/"), Paging("/p", 4, "?n=", 2), "live"
    policy = FetchPolicy(opener=FakeOpener, tasks=2)
    data_dir = add_rows(tmp_path / "data", "crawls", crawls)
    requests_df = JOBS["fetch_numbered_pages"](
        spark, data_dir, str(tmp_path), *settings, policy
    )

    expected = [
        f"{url}/p{n + 1}"
        for url, pages in zip(base_urls, (3, 2, 4))
        for n in range(pages)
    ]
    expected += [f"{url}?n={n}" for url in base_urls for n in (0, 1)]
    assert sorted(request_log.read_text().split()) == sorted(expected)
    assert sorted(url for (url,) in rows_of(requests_df.select("url"))) == sorted(
        expected
    )
    store = get_job_store(spark, str(tmp_path), "fetch_numbered_pages")
    assert store.report == {"requests": 15, "links": 12, "empty": 1, "failed": 2}
    failures_df = store.read("failed_requests").select("series", "reason")
    assert_same_rows(
        rows_of(failures_df), [("path", "status 429"), ("param", "timeout: timed out")]
    )
