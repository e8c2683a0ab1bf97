"""Test pager and link pattern discovery without site-specific config. The sites are synthetic."""

import re
from random import Random

from placemill.jobs import JOBS
from tests.brute_force import discovery
from tests.expected import expected_rows
from tests.support import Tables, add_rows, assert_same_rows, timestamp_at, rows_of


def write_listing_pages(
    data_dir, pages, url="https://shop.example/list/a?x=1"
) -> Tables:
    base_row = {"crawl_id": 1, "url": url, "captured_at": timestamp_at()}
    add_rows(data_dir, "pages", [])
    rows = [base_row | {"page_no": n, "html": html} for n, html in enumerate(pages)]
    return Tables(add_rows(data_dir, "listing_pages", rows))


def test_selects_longest_linked_number_sequence_as_pager(spark, tmp_path):
    star_rating = "<p><i>1</i><i>2</i><i>3</i><i>4</i><i>5</i></p>"
    tabs = "<p><a href=t1>1</a><a href=t2>2</a></p>"
    pager = """<ul><li><a href=p1>1</a></li><li>…</li><li><a href=p6>6</a></li> <!-- x -->
        <li class=on><b>0</b>7</li> | <li class=x><a class=go href=' ../p8 '>8</a></li>
        <li><a href=p40>40</a></li></ul>"""
    pages = [
        star_rating + tabs + pager,
        star_rating,
        tabs + tabs.replace("=t", "=u"),
        None,
    ]
    result_df = JOBS["pager_discovery"](
        spark, write_listing_pages(tmp_path, pages).folder
    )
    assert sorted(rows_of(result_df)) == [
        (1, 0, True, 7, 40, "https://shop.example/p8", "on", "go"),
        (1, 1, False, None, None, None, None, None),
        (1, 2, True, 1, 2, "https://shop.example/list/t2", None, None),
        (1, 3, False, None, None, None, None, None),
    ]


def test_pager_discovery_deduplicates_pages_and_keeps_null_keys(spark, tmp_path):
    pager = "<b class=on>1</b><a href=?p=2>2</a>"
    url = "https://shop.example/"
    pages = [(1, 1, url, pager), (None, None, url, pager), (1, None, None, pager)]
    pages += [
        (1, 2, url, None),
        (1, 3, "./x", ""),
        (1, 4, url, "<a href>1</a><b>2</b>"),
    ]
    rows = [
        dict(zip(("crawl_id", "page_no", "url", "html"), page)) for page in pages * 2
    ]
    result_df = JOBS["pager_discovery"](
        spark, add_rows(tmp_path, "listing_pages", rows)
    )
    expected = [
        *((key, key, True, 1, 2, f"{url}?p=2", "on", None) for key in (1, None)),
        (1, None, True, 1, 2, None, "on", None),
        *((1, page_no, False, None, None, None, None, None) for page_no in (2, 3)),
        (1, 4, True, 2, 2, None, None, None),
    ]
    assert_same_rows(rows_of(result_df), expected)


def test_handles_large_pagers_and_pagers_nested_in_numeric_elements(spark, tmp_path):
    large_pager = "".join(
        f"<a href=/{n}>{n}</a>" for n in range(30_000) if n % 1000 != 999
    )
    nested_pager = "<a href=/a>11</a><p><b>1</b><a href=/b>2</a></p>"
    tables = write_listing_pages(
        tmp_path, [large_pager, nested_pager, nested_pager.replace("11", "10")]
    )
    result_df = JOBS["pager_discovery"](spark, tables.folder)
    assert sorted(rows_of(result_df.select("page_no", "highest_page", "next_url"))) == [
        (0, 29_998, "https://shop.example/2"),
        (1, 12, None),
        (2, 2, "https://shop.example/b"),
    ]


def test_random_pagers_match_brute_force(spark, tmp_path):
    rng = Random(0)
    templates = [
        "<a href=/{0} class=l{1}>{0}</a>",
        "<b class=c{1}>{0}</b>",
        "<i><a href>{0}</a></i>",
    ]
    templates *= 3
    templates += [
        "<a>{0}</a>",
        "<nav>",
        "</nav>",
        "<hr>",
        "…",
        "<b>٣</b>",
        "<b>1234567890</b>",
    ]

    def generate_page():
        numbers = (n + rng.choice([0, 0, 0, 0, 1]) for n in [*range(6)] * 3)
        return "".join(
            rng.choice(templates).format(n, k) for k, n in enumerate(numbers)
        )

    tables = write_listing_pages(tmp_path, [generate_page() for _ in range(300)])
    result_df = JOBS["pager_discovery"](spark, tables.folder)
    assert_same_rows(rows_of(result_df), expected_rows("pager_discovery", tables))


def test_discovery_with_scrambled_classes_matches_class_based_detection(
    spark, crawled, tmp_path
):
    def scramble_classes(page):
        html = page.html and re.sub(
            r"\b_[0-9a-z]{6,8}\b", lambda match: match[0][::-1], page.html
        )
        return vars(page) | {"html": html}

    data_dir = add_rows(
        tmp_path, "listing_pages", map(scramble_classes, crawled.listing_pages)
    )
    discovered_df = JOBS["pager_discovery"](spark, data_dir).where("found")
    reference_df = JOBS["pagination_state"](spark, crawled.folder)
    by_structure = discovered_df.selectExpr(
        "crawl_id", "page_no", "active_page", "next_url IS NOT NULL"
    )
    by_class = reference_df.where("has_pager").select(
        "crawl_id", "page_no", "active_page", "next_linked"
    )
    by_structure, by_class = set(rows_of(by_structure)), set(rows_of(by_class))
    # A pager with a single page number has no sequence to detect.
    with_next_link = {row for row in by_class if row[3]}
    assert by_structure <= by_class and len(with_next_link & by_structure) > 0.99 * len(
        with_next_link
    )


def test_discovers_directory_detail_pattern_without_site_config(spark, crawled):
    patterns_df = JOBS["link_pattern_discovery"](spark, crawled.folder)
    (detail,) = patterns_df.where("is_detail AND host = 'zorvia.example'").collect()
    assert detail.pattern.endswith("/firm/{id}")


def test_merging_subtrees_cascades_wildcards_to_child_segments(spark, tmp_path):
    product_links = [
        f"/shelf/brand{n}/item{n}-{k}/view/" for n in range(4) for k in range(2)
    ]
    other_links = [
        "/help/a",
        "/help/b",
        "/help/c",
        "/help/7",
        "/help/007",
        "/" + "deep/" * 500,
        "/",
    ]
    ignored_links = [
        "?page=2",
        "#top",
        "//other.example/shelf/x",
        "mailto:a@shop.example",
        "/list//a/",
    ]
    links = [
        *product_links,
        *other_links,
        *ignored_links,
        "HTTP://SHOP.example/help/a?again",
    ]
    tables = write_listing_pages(
        tmp_path, ["".join(f'<a href="{href}">' for href in links)] * 2
    )

    actual = rows_of(
        JOBS["link_pattern_discovery"](spark, tables.folder, most_distinct=3)
    )
    assert_same_rows(actual, discovery.link_pattern_discovery(tables, 3))
    example_url = "https://shop.example/shelf/brand0/item0-0/view/"
    assert [row[1:6] for row in actual if row[6]] == [
        ("/shelf/*/*/view", 16, 8, 2, example_url)
    ]
    assert {"/", "/help/a", "/help/{id}"} <= {row[1] for row in actual}


def test_random_routes_match_brute_force(spark, tmp_path):
    rng = Random(1)

    def generate_link():
        segments = [rng.choice(["a", "b", "7", "12"]), *rng.choices("ab7c*def", k=4)]
        return f'<a href="/{"/".join(segments[: rng.randrange(6)])}">'.replace(
            "f/", "{id}/"
        )

    tables = write_listing_pages(
        tmp_path, ["".join(generate_link() for _ in range(6)) for _ in range(12)]
    )
    result_df = JOBS["link_pattern_discovery"](spark, tables.folder, most_distinct=4)
    assert_same_rows(rows_of(result_df), discovery.link_pattern_discovery(tables, 4))
