"""Tests for the HTML parser and the selectors built on it. The malformed markup is synthetic."""

import time
from random import Random

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from placemill.functions.selectors import (
    block,
    contains,
    element,
    equals,
    first_of,
    has_token,
    mentions,
    source_match,
    starts_with,
    string,
)
from placemill.operators.extract import extract
from placemill.operators.markup import (
    ALL_NODES,
    HIERARCHY_FILTER,
    NUMBERED_NODES,
    NodeFilter,
    parse_html,
    parse_pages,
)
from tests.brute_force.dom import first, first_text, parse
from tests.support import NBSP, assert_same_rows, rows_of

HTML_FRAGMENTS = [
    *(f"<{tag}>" for tag in ("div", "p", "B", "h1", "br", "span", "title")),
    *(f"</{tag}>" for tag in ("div", "P", "b", "h1 ", "br", "span", "title", "a")),
    '<div class="Rating x">',
    "<div class=pager id='a>b'>",
    '<a href="tel&#58;1" class="n">',
    "<a href=/x/>",
    '<A HREF="#" href="/y?a=1&amp;b=2" download>',
    "<div class=rating />",
    "<script>if (a<b) c = '</div><h1>&amp;'</script>",
    "<style/>",
    "<!-- <h1>вс</h1> -->",
    "<!DOCTYPE html>",
    " текст ",
    "ВС &lt; &copy 1",
    "< ",
    NBSP,
]


def parse_nodes(html, needs=ALL_NODES):
    return parse_pages(pa.array([html]), needs)[0][0].as_py()


def parse_outline(html):
    return [(node["tag"] or node["text"], node["span"]) for node in parse_nodes(html)]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<h1>A <b>B</b></h1>", [("h1", 3), ("A", 0), ("b", 1), ("B", 0)]),
        (
            "<div><p>a<p>b</div>c",
            [("div", 4), ("p", 3), ("a", 0), ("p", 1), ("b", 0), ("c", 0)],
        ),
        ("<p>a</b>b", [("p", 2), ("a", 0), ("b", 0)]),
        ("<BR>a<svg/>b", [("br", 0), ("a", 0), ("svg", 0), ("b", 0)]),
        ("1 < 2 <", [("1 < 2 <", 0)]),
        ("a<div class='b>c", [("a", 0)]),
        ("a<!-- b", [("a", 0)]),
        ("a</di", [("a", 0)]),
        ("<?xml ?><!DOCTYPE x> <!-- -->", []),
        (
            "<script>a</scripts>&amp;</SCRIPT >b",
            [("script", 1), ("a</scripts>&amp;", 0), ("b", 0)],
        ),
        (
            "&#150;&numero;&notit;&#" + "9" * 5000,
            [("–№¬it;\N{REPLACEMENT CHARACTER}", 0)],
        ),
    ],
)
def test_nesting_and_text(html, expected):
    assert parse_outline(html) == expected


def test_attribute_parsing_matches_browsers():
    (node,) = parse_nodes("<A B=1 b='2>' c d = \"?x=1&center=2&amp;y=&#51;\">")
    assert dict(node["attrs"]) == {"b": "2>", "c": "", "d": "?x=1&center=2&y=3"}


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join))
def test_nodes_match_standard_parser(html):
    expected = [
        (
            node.kind,
            node.tag,
            node.attrs,
            len(node.nodes),
            None if node.tag else node.text,
        )
        for node in parse(html).nodes
    ]
    actual = [
        (
            node["kind"],
            node["tag"],
            dict(node["attrs"] or ()),
            node["span"],
            node["text"],
        )
        for node in parse_nodes(html)
    ]
    assert actual == expected


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*HTML_FRAGMENTS, "<a b='", "<!--"]), max_size=40).map(
            "".join
        )
    ),
    st.booleans(),
)
@example(["<a title='href=tel:1'>", "<a href=x title=tel:1><a href=tel:1>"], False)
def test_filtered_nodes_and_indices_match_full_parse(sources, trim):
    pages = pa.array([None, *map(str.encode, sources), b"<p>\xff"], pa.binary())
    filters = NodeFilter("div", subtree=True, listed=True), NodeFilter(
        None, "href", ("tel:",), listed=True
    )
    nodes, errors, phone_indices, div_indices = parse_pages(
        pages, (*NUMBERED_NODES, HIERARCHY_FILTER, *filters), trim
    )
    all_nodes, expected_errors = parse_pages(
        pages, (*ALL_NODES, HIERARCHY_FILTER), trim
    )
    assert errors == expected_errors
    for n, page in enumerate(all_nodes.to_pylist()):
        expected_divs = [i for i, node in enumerate(page) if node["tag"] == "div"]
        expected_phones = [
            i
            for i, node in enumerate(page)
            if ("href", "tel:1") in (node["attrs"] or ())
        ]
        selected = {
            *expected_phones,
            *(
                i + offset
                for i in expected_divs
                for offset in range(page[i]["span"] + 1)
            ),
        }
        selected = {i for i in selected if page[i]["kind"] != "code"}
        assert (div_indices[n].as_py(), phone_indices[n].as_py()) == (
            expected_divs,
            expected_phones,
        )
        assert nodes[n].as_py() == [
            node if i in selected else None for i, node in enumerate(page)
        ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>page <i> 1 <b>&#50;</b><!-- x --><script>y</script></i></p>3", ["i", "b"]),
        ("<p><i>12</i><b>34</b><br>", ["i", "b"]),
        ("<p>1234</p><i>1 2</i><b>٣</b><u>²</u><s> </s>", []),
        ("", []),
    ],
)
def test_digits_filter_selects_only_elements_with_numeric_text(html, expected):
    filters = HIERARCHY_FILTER, NodeFilter(listed=True, digits=3)
    (nodes,), _, (indices,) = (
        col.to_pylist() for col in parse_pages(pa.array([html]), filters)
    )
    assert [nodes[i]["tag"] for i in indices] == expected
    assert [node["tag"] for node in nodes if node] == expected


@pytest.mark.parametrize(
    "piece", ["<p>x</b>", "<a ", "<!--", '<a b="', "<script>", "< ", "&"]
)
@pytest.mark.parametrize("needs", [ALL_NODES, (NodeFilter("p", subtree=True),)])
def test_pathological_html_parses_in_linear_time(piece, needs):
    start_time = time.process_time()
    parse_pages(pa.array([piece * 100_000]), needs)
    assert time.process_time() - start_time < 10


def test_selectors_match_reference_individually_and_combined(spark):
    def get_pager_link_texts(dom):
        return [
            link.text
            for pager in dom.with_class("pager")[:1]
            for link in pager.all("a")
        ]

    container = element(class_=has_token("pager"))
    cases = {
        "heading": (element("H1").text(), lambda dom: first_text(dom.all("h1"))),
        "rating": (block("rating").text(), lambda dom: first_text(dom.divs("rating"))),
        "either": (
            first_of(element("title").text(), element("span").text()),
            lambda dom: first_text(dom.all("title") + dom.all("span")),
        ),
        "phone": (
            element("a", href=starts_with("tel:"), class_=equals("n")).attr("href"),
            lambda dom: first(href for href in dom.hrefs if href.startswith("tel:")),
        ),
        "links": (
            element("a", href=contains("/")).count(),
            lambda dom: sum("/" in href for href in dom.hrefs),
        ),
        "day": (
            string(mentions("вс", "&amp;")).all_texts(),
            lambda dom: [
                text for text in dom.strings if "вс" in text.lower() or "&amp;" in text
            ],
        ),
        "paged": (element("a").inside(container).all_texts(), get_pager_link_texts),
    }
    rng = Random(1)
    sources = [
        "".join(rng.choices(HTML_FRAGMENTS, k=rng.randrange(40))) for _ in range(500)
    ]
    pages_df = spark.createDataFrame(list(enumerate(sources)), "id INT, html STRING")
    trees = [parse(html) for html in sources]

    for names in [list(cases), *([name] for name in cases)]:
        result_df = extract(pages_df, {name: cases[name][0] for name in names})
        expected = [
            (n, *(cases[k][1](dom) for k in names)) for n, dom in enumerate(trees)
        ]
        assert_same_rows(rows_of(result_df), expected)


def test_special_characters_in_selectors_are_escaped(spark):
    title = r"it's \d ${spark.master} (1+1)"
    pages_df = spark.createDataFrame(
        [(f'<a title="{title}">x</a><!-- n=7 -->',)], "html STRING"
    )
    fields = {
        "text": element("a", title=equals(title)).text(),
        "raw": source_match(r"n=(\d{1,2})"),
    }
    assert rows_of(extract(pages_df, fields)) == [("x", "7")]


def test_parse_error_is_recorded_without_failing_the_batch(spark):
    pages_df = spark.createDataFrame(
        [(1, b"<p>\xff"), (2, b"<p>a"), (3, None)], "id INT, html BINARY"
    )
    parsed_df = parse_html(pages_df.coalesce(1)).selectExpr(
        "id", "size(nodes)", "isnotnull(parse_error)"
    )
    assert_same_rows(rows_of(parsed_df), [(1, 0, True), (2, 2, False), (3, 0, False)])
