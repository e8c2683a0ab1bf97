"""Tests for listing page parsing in the crawl_walk job, using synthetic pages."""

import re

from placemill.jobs import JOBS
from placemill.plans.listing import page_summaries
from placemill.settings import DEFAULT_SITE
from placemill.sources.tables import read_table
from tests.support import add_rows, assert_same_rows, get_final_plan, rows_of

HOST = "https://shop.example"


def page(crawl_id, page_no, *hrefs, url=f"{HOST}/town/list") -> dict:
    links = "".join(f'<a href="{href}">place</a>' for href in hrefs)
    next_button = f'<button class="{DEFAULT_SITE.live_button_class}"></button>'
    html = f'{links}<nav class="{DEFAULT_SITE.pager_class}">{next_button}</nav>'
    return {"crawl_id": crawl_id, "page_no": page_no, "url": url, "html": html}


EDGE_CASE_PAGES = [
    *[page(1, 1, " ../firm/1 ", "/firm/2", "/firm/2")] * 3,
    page(1, 2, "//other.example/firm/3", "/firm/4"),
    page(2, 1),
    page(3, 1) | {"html": None},
    page(4, 1, "/firm/5", f"{HOST}/firm/6", url=None),
    *[page(None, None, "/firm/7")] * 2,
    page(None, 1, "/firm/8"),
]


def test_crawl_walk_resolves_only_first_link_per_page(spark, tmp_path):
    plan = get_final_plan(
        JOBS["crawl_walk"](spark, add_rows(tmp_path, "listing_pages", EDGE_CASE_PAGES))
    )
    assert not re.search(r"\blinks#", plan)
    assert re.search(r"slice\(\w+#\d+, 1, 1\), lambdafunction\(trim", plan)


def test_crawl_walk_handles_duplicates_null_keys_and_pages_without_links(
    spark, tmp_path
):
    result_df = JOBS["crawl_walk"](
        spark, add_rows(tmp_path, "listing_pages", EDGE_CASE_PAGES)
    )
    expected = [
        (1, 1, 1, 1, f"{HOST}/firm/1", 3, 3, None),
        (1, 2, 2, 1, "https://other.example/firm/3", 2, 5, "exhausted"),
        (2, 1, 1, 1, None, 0, 0, "exhausted"),
        (3, 1, 1, 1, None, 0, 0, "end"),
        (4, 1, 1, 1, None, 2, 2, "exhausted"),
        (None, None, 1, 1, f"{HOST}/firm/7", 1, 1, None),
        (None, 1, 2, 1, f"{HOST}/firm/8", 1, 2, "exhausted"),
    ]
    assert_same_rows(rows_of(result_df), expected)


def test_page_summary_first_link_and_link_count_match_links(spark, awkward):
    summaries_df = page_summaries(
        read_table(spark, awkward.folder, "listing_pages"), DEFAULT_SITE
    )
    rows = rows_of(summaries_df.select("links", "first_link", "link_count"))
    assert any(len(links) > 1 for links, _, _ in rows)
    for links, first_link, link_count in rows:
        assert (first_link, link_count) == (next(iter(links), None), len(links))
