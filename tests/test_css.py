"""Test CSS selectors against a reference DOM traversal. The markup is synthetic."""

import time
from itertools import product
from random import Random

import pytest

from placemill.functions.css import SelectorError, css
from placemill.functions.selectors import element
from placemill.jobs import JOBS
from placemill.operators.extract import extract
from placemill.operators.markup import list_filters_by_column, parse_html
from placemill.plans.selector_search import find_matches
from placemill.sources.store import get_job_store
from tests.brute_force.dom import parse
from tests.expected import expected_rows
from tests.support import add_rows, assert_same_rows, create_df, group_by, rows_of

MARKUP = [
    *["<div>", "<div class='a b'>", "<p class=a id=top>", "<P CLASS='A\tb'>"] * 2,
    *["<li lang=en-GB>"] * 2,
    *["</div>", "</p>", "</li>"] * 4,
    *[
        "<br class=b>",
        "<img alt>",
        "<a href='/x?a=1&amp;b=É'/>",
        "<i class='a\xa0b w:1'/>",
    ],
    *["text", "<!-- <p> -->", "<script><p></script>"],
]
TAGS = {"": None, "*": None, "div": "div", "P": "p", "li": "li"}
SELECTOR_PREDICATES = {
    ".a": lambda n: n["class"] in ("a b", "a"),
    ".b": lambda n: n["class"] in ("a b", "A\tb", "b"),
    r".w\:\31 ": lambda n: n.tag == "i",
    "#top": lambda n: n["id"] == "top",
    "[ALT]": lambda n: "alt" in n.attrs,
    "[alt='']": lambda n: "alt" in n.attrs,
    '[alt^=""]': lambda n: False,
    "[class~='a b']": lambda n: False,
    "[ class ^= a i ]": lambda n: n["class"].lower().startswith("a"),
    "[href$='&b=É' s]": lambda n: n.tag == "a",
    "[href*='é' i]": lambda n: False,
    "[lang|=en]": lambda n: n.tag == "li",
    ":first-child": lambda n: not n.elders,
    ":nth-child(2)": lambda n: len(n.elders) == 1,
    ":nth-child(even)": lambda n: len(n.elders) % 2 == 1,
    ":nth-child( -n + 2 )": lambda n: len(n.elders) < 2,
    ":NTH-CHILD(3n-2)": lambda n: len(n.elders) % 3 == 0,
    ":nth-child(n+3)": lambda n: len(n.elders) >= 2,
    ":not([class*=a])": lambda n: "a" not in n["class"],
    ":not(p, :first-child)": lambda n: n.tag != "p" and bool(n.elders),
}
COMBINATORS = {
    "\n": lambda n: n.ancestors,
    ">": lambda n: n.ancestors[:1],
    " + ": lambda n: n.elders[:1],
    "~ ": lambda n: n.elders,
}


def matches_selector(chain, node) -> bool:
    *prefix, (combinator, tag, predicate) = chain
    if TAGS[tag] not in (None, node.tag) or (
        predicate and not SELECTOR_PREDICATES[predicate](node)
    ):
        return False
    return not prefix or any(
        matches_selector(prefix, other) for other in COMBINATORS[combinator](node)
    )


def written(chain) -> str:
    return "".join(part for step in chain for part in step).removeprefix(chain[0][0])


def positions(spark, pages, selectors) -> list[list[list[int]]]:
    matches_df = find_matches(
        create_df(spark, list(enumerate(pages)), "n INT, html STRING"), selectors
    )
    positions_df = matches_df.selectExpr(
        "n", "transform(matches, elements -> elements.pos)"
    )
    return [row[1] for row in sorted(rows_of(positions_df))]


def test_random_selectors_match_dom_traversal(spark):
    rng = Random(0)

    def generate_step():
        tag = rng.choice(list(TAGS))
        predicate = (
            rng.choice(list(SELECTOR_PREDICATES))
            if not tag or rng.random() < 0.3
            else ""
        )
        return rng.choice(list(COMBINATORS)), tag, predicate

    def generate_chain():
        return [generate_step() for _ in range(rng.randint(2, 4))]

    selector_lists = [[[(">", "", predicate)]] for predicate in SELECTOR_PREDICATES]
    selector_lists += [
        [generate_chain() for _ in range(rng.randint(1, 2))] for _ in range(30)
    ]
    pages = [None, "", *("".join(rng.choices(MARKUP, k=70)) for _ in range(40))]
    matches_by_page = positions(
        spark, pages, [" , ".join(map(written, chains)) for chains in selector_lists]
    )
    for page, matches in zip(pages, matches_by_page):
        elements = [
            (pos, node) for pos, node in enumerate(parse(page).nodes, 1) if node.tag
        ]
        for chains, actual in zip(selector_lists, matches):
            expected = [
                pos
                for pos, node in elements
                if any(matches_selector(c, node) for c in chains)
            ]
            assert actual == expected, (page, list(map(written, chains)))
    assert sum(map(any, zip(*matches_by_page))) > 35


@pytest.mark.parametrize("few", [0, 1000], ids=["merged", "compared"])
def test_merge_and_pairwise_combinator_strategies_match_dom_traversal(
    spark, monkeypatch, few
):
    monkeypatch.setattr("placemill.functions.css._FEW", few)
    rng = Random(2)
    combinator_pairs = product(COMBINATORS, repeat=2)
    chains = [
        [(">", "P", ""), (first, "*", ""), (second, "*", "")]
        for first, second in combinator_pairs
    ]
    pages = [None, "", *("".join(rng.choices(MARKUP, k=70)) for _ in range(15))]
    for page, matches in zip(
        pages, positions(spark, pages, list(map(written, chains)))
    ):
        elements = [
            (pos, node) for pos, node in enumerate(parse(page).nodes, 1) if node.tag
        ]
        assert matches == [
            [pos for pos, node in elements if matches_selector(c, node)] for c in chains
        ]


def test_selector_step_evaluates_only_candidate_nodes(spark):
    (search,) = css("ul > li.on:first-child").all_located().searches
    assert "filter(nodes" not in search.sql
    pages = [
        (0, "<p class=on>x</p><ul><li class=ON></li><li></li><li class='on a'>"),
        (1, None),
    ]
    parsed_df = parse_html(create_df(spark, pages, "n INT, html STRING"), search.needs)
    candidates_df = parsed_df.select(
        "n",
        "nodes.pos",
        *(f"{name}.pos" for name in list_filters_by_column(search.needs)),
    )
    expected = [(0, [None, None, 3, 4, None, 6], [3], [4, 6]), (1, [], [], [])]
    assert sorted(rows_of(candidates_df)) == expected


def test_candidate_lookup_handles_arbitrary_attribute_values(spark):
    values = ["Straße", "İx", "ǅ", "ς", "(1+1)*", "a|b", "🍵", "A", "a", ""]
    encoded = ["".join(f"&#{ord(char)};" for char in value) for value in values]
    pages = [
        "".join(f'<p TITLE="{value}"/>' for value in titles)
        for titles in (values, encoded)
    ]
    matches_by_page = positions(
        spark, [*pages, "text", None], [f'[title="{value}"]' for value in values]
    )
    assert (
        matches_by_page
        == [[[n + 1] for n in range(len(values))]] * 2 + [[[]] * len(values)] * 2
    )


def test_search_handles_duplicate_null_and_empty_pages(spark, tmp_path):
    pages = [(1, 1, "<p><a>x"), (None, None, "<p><a>y"), (1, 2, None), (1, 3, "")] * 2
    listing_rows = [dict(zip(("crawl_id", "page_no", "html"), page)) for page in pages]
    add_rows(tmp_path, "listing_pages", listing_rows)
    files = [
        {"file_id": 7, "content": b"<p><a>z"},
        {"file_id": 8, "content": b"<p><a>\xff"},
    ] * 2
    data_dir = add_rows(tmp_path, "page_files", files)
    output_dir = str(tmp_path / "out")

    result_df = JOBS["css_selector_search"](
        spark, data_dir, output_dir, selectors=["b", "p > a"]
    )
    expected_texts = [
        ("listing", 1, 1, "x"),
        ("listing", None, None, "y"),
        *[("file", None, 7, "z")] * 2,
    ]
    assert_same_rows(
        rows_of(result_df),
        [(*page, 2, 1, 2, "a", None, text) for *page, text in expected_texts],
    )
    assert (
        get_job_store(spark, output_dir, "css_selector_search").report["unreadable"]
        == 2
    )


def test_scales_to_long_selector_chains_and_large_pages(spark):
    deep_page = "<div>" * 20_000 + "<b>"
    wide_page = "<i></i>" * 20_000 + "<b>"
    start_time = time.monotonic()
    matches_by_page = positions(
        spark, [deep_page, wide_page], ["div div div > b", "i ~ i ~ i + b"]
    )
    assert (
        matches_by_page == [[[20_001], []], [[], [20_001]]]
        and time.monotonic() - start_time < 30
    )
    assert positions(spark, ["<p>" * 121], [" > ".join(["p"] * 120)]) == [[[120, 121]]]


@pytest.mark.parametrize(
    "selector",
    [
        *[
            "",
            " ",
            "a,",
            ", a",
            "a >",
            "> a",
            "a >> b",
            "a..b",
            ".1a",
            "#",
            "a*",
            "a)",
            "ns|a",
        ],
        *[
            "[href",
            "[href=]",
            "[href=/x]",
            "[href!=x]",
            "[href='x]",
            "[href=x y]",
            "[href i]",
        ],
        *[
            "a:hover",
            "a::before",
            ":first-childx",
            ":nth-child()",
            ":nth-child(2n+)",
            ":not()",
        ],
        *[":not(a b)", ":not(a", ":nth-child(2 of a)", "a:has(b)"],
    ],
)
def test_malformed_and_unsupported_selectors_are_rejected(selector):
    with pytest.raises(SelectorError, match="expected .* at character"):
        css(selector)


def test_search_reports_every_selector_and_validates_before_writing(spark, tmp_path):
    contents = [b"<p><a>x</a><a>y</a>", b"<a>z</a>", b"\xff", None]
    files = [
        {"file_id": n, "crawl_id": 1, "content": content}
        for n, content in enumerate(contents)
    ]
    data_dir = add_rows(tmp_path / "data", "page_files", files)
    output_dir = tmp_path / "out"
    with pytest.raises(SelectorError, match="a:hover"):
        JOBS["css_selector_search"](
            spark, data_dir, str(output_dir), selectors=["a", "a:hover"]
        )
    assert not output_dir.exists()

    assert (
        JOBS["css_selector_search"](
            spark, data_dir, str(output_dir), selectors=["a", "b"]
        ).count()
        == 3
    )
    store = get_job_store(spark, str(output_dir), "css_selector_search")
    assert store.report["selectors"] == [
        {"selector": "a", "matches": 3, "pages": 2},
        {"selector": "b", "matches": 0, "pages": 0},
    ]
    assert sorted(rows_of(store.read("unreadable").select("page_key"))) == [(2,), (3,)]


def test_selector_strings_define_fields_and_search_all_scopes(spark):
    page = "<ul><li>none</ul><ul><li><a href=/1>one</a><li><a href=/2>two</a></ul><a>three</a>"
    fields = {
        "text": "ul a",
        "href": "li li > a::attr(href)",
        "absent": "ol a::text",
        "scoped": css("li > a").inside(css("ul + ul")).count(),
    }
    result_df = extract(create_df(spark, [(page,)], "html STRING"), fields)
    assert rows_of(result_df) == [("one", "/2", None, 2)]


def test_selector_strings_share_parsed_html_with_other_fields(spark):
    page = "<h1>Menu</h1><ul><li><a>one</a></ul>"
    fields = {
        "text": "ul a",
        "heading": element("h1").text(),
        "at": element("li").position(),
    }
    assert rows_of(extract(create_df(spark, [(page,)], "html STRING"), fields)) == [
        ("one", "Menu", 4)
    ]


def test_selector_strings_extract_same_fields_from_pages_and_stored_nodes(
    spark, awkward
):
    reparsed_df = JOBS["reparse_extra_fields"](
        spark, awkward.folder, fields={"name": "h1"}
    )
    expected = [
        (*row[:3], row[-1]) for row in expected_rows("reparse_extra_fields", awkward)
    ]
    assert_same_rows(rows_of(reparsed_df), expected)

    selector = "h1 ~ div span:first-child, body > a + a"
    matches_df = JOBS["css_selector_search"](
        spark, awkward.folder, selectors=[selector]
    )
    matches_by_file = group_by(
        sorted(rows_of(matches_df.where("source = 'file'"))), lambda row: row[2]
    )
    stored_search_df = JOBS["stored_node_search"](
        spark, awkward.folder, fields={"found": selector}
    )
    result_df = stored_search_df.where("match_count > 0").drop("field", "status")
    assert matches_by_file
    assert_same_rows(
        rows_of(result_df),
        [
            (file_id, len(rows), rows[0][5], rows[0][8])
            for file_id, rows in matches_by_file.items()
        ],
    )
