"""Tests for querying stored HTML nodes without re-parsing pages."""

import pytest

from placemill.functions.listing_fields import pager_fields
from placemill.functions.selectors import (
    block,
    element,
    mentions,
    source_match,
    visible_text,
)
from placemill.jobs import JOBS
from placemill.operators.extract import extract, extract_stored
from placemill.plans import node_store
from placemill.plans.catalogue import contact_fields
from placemill.plans.page_fields import read_fields_or_error
from placemill.settings import DEFAULT_SITE
from placemill.sources.store import get_job_store
from placemill.sources.tables import read_table
from tests.expected import expected_rows
from tests.support import add_rows, assert_same_rows, get_final_plan, rows_of


def test_fields_from_stored_nodes_match_fresh_parse(spark, awkward, tmp_path):
    fields = contact_fields(DEFAULT_SITE) | pager_fields(DEFAULT_SITE)
    fields |= {
        "bold_rating": element("b").inside(block("rating")).text(),
        "seen": visible_text(mentions("вс", "круглосуточно")).count(),
        "link_at": element("a").position(),
    }
    JOBS["html_nodes"](spark, awkward.folder, str(tmp_path))
    nodes_df = get_job_store(spark, str(tmp_path), "html_nodes").read("nodes")
    result_df = extract_stored(nodes_df, "file_id", fields)
    files_df = read_table(spark, awkward.folder, "page_files")
    expected_df = read_fields_or_error(files_df, fields, ["file_id"]).drop("error")
    assert_same_rows(rows_of(result_df), rows_of(expected_df))
    assert "MapInArrow" not in get_final_plan(result_df)
    with pytest.raises(ValueError, match="source_match"):
        extract_stored(nodes_df, "file_id", {"raw": source_match("(a)")})


def test_parsing_is_incremental_and_searches_are_independent(
    spark, awkward, tmp_path, monkeypatch
):
    def run_search(**kwargs):
        return rows_of(JOBS["stored_node_search"](spark, awkward.folder, **kwargs))

    out_dir = str(tmp_path / "out")
    expected = expected_rows("stored_node_search", awkward)
    JOBS["html_nodes"](
        spark, add_rows(tmp_path, "page_files", awkward.page_files[::2]), out_dir
    )
    assert_same_rows(run_search(out_dir=out_dir), expected)
    parsed_df = get_job_store(spark, out_dir, "html_nodes").read("parsed_files")
    assert parsed_df.count() == len(awkward.page_files)
    outcomes = set(rows_of(parsed_df.selectExpr("error IS NULL", "has_nodes")))
    assert outcomes == {(True, True), (True, False), (False, False)}

    monkeypatch.delattr(node_store, "parse_html")
    fields = {"name": element("h1").text(), "links": element("a").count()}
    actual = run_search(fields=fields, nodes_dir=f"{out_dir}/html_nodes")
    assert_same_rows(
        [r for r in actual if r[1] == "name"], [r for r in expected if r[1] == "name"]
    )


def test_parse_failure_is_reported_in_error_column(spark):
    # The first page is deliberately invalid UTF-8.
    pages_df = spark.sql(
        "VALUES (string(X'FF'), NULL), ('<p>', NULL), ('', 'own') AS t(html, error)"
    )
    errors = [
        row.error for row in extract(pages_df, {"n": element("p").count()}).collect()
    ]
    assert "can't decode" in errors[0] and errors[1:] == [None, "own"]
