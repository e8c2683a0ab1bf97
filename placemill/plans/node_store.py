"""Jobs that parse saved pages into a reusable node table and run searches against it."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placemill.functions import body_fields, head_fields
from placemill.functions.css import as_field
from placemill.functions.selectors import NODE_TEXT, Field, combine, first_of
from placemill.operators.extract import extract_stored
from placemill.operators.markup import ALL_NODES, HIERARCHY_FILTER, parse_html
from placemill.plans.page_fields import PAGE_ERROR, PAGE_TEXT, unseen_files
from placemill.settings import DEFAULT_SITE, Site
from placemill.sources.store import Commit, Store, get_job_store
from placemill.sources.tables import read_table


def trial_fields(site: Site) -> dict[str, Field]:
    """Return the default fields for `stored_node_search`."""
    extra_fields = body_fields.extra_fields(site)
    return {
        **{name: extra_fields[name] for name in ("name", "email", "social_url")},
        "about": extra_fields["description"],
        "og_text": head_fields.OG_TAG.attr("content"),
        "price": body_fields.rating_price_fields(site)["price"],
    }


def html_nodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse every saved page once into a table of element, text and comment nodes.

    The stored table `nodes` keeps all attributes. `parsed_files` lists every page, with a
    `has_nodes` flag and an `error` if it failed.
    """
    with get_job_store(spark, out_dir, "html_nodes").commit() as commit:
        commit.outputs.clear()
        nodes = _append_page_nodes(commit, read_table(spark, data_dir, "page_files"))
    return nodes.where("pos IS NOT NULL").selectExpr(
        "file_id",
        "pos",
        "if(kind = 'code', 'text', kind) AS kind",
        "tag",
        "attrs['class'] AS class_attr",
        "attrs['href'] AS href",
        "node_text",
    )


def stored_node_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    fields: Mapping[str, Field | str] | None = None,
    nodes_dir: str | None = None,
) -> DataFrame:
    """Evaluate fields on stored nodes, returning match count, first position and value per page.

    `nodes_dir` is the `html_nodes` store and defaults to the one in `out_dir`. Missing pages are
    parsed and appended first, so rerunning with different fields requires no parsing.
    """
    fields = trial_fields(site) if fields is None else fields
    store = (
        Store(spark, nodes_dir)
        if nodes_dir
        else get_job_store(spark, out_dir, "html_nodes")
    )
    files = read_table(spark, data_dir, "page_files")
    is_new_store = "parsed_files" not in store
    unparsed_files = (
        files if is_new_store else unseen_files(files, store.read("parsed_files"))
    )
    if is_new_store or not unparsed_files.isEmpty():
        with store.commit() as commit:
            _append_page_nodes(commit, unparsed_files)

    search_fields = {
        f"trial_{i}": _with_match_count(name, as_field(fields[name]))
        for i, name in enumerate(fields)
    }
    extracted = extract_stored(store.read("nodes"), "file_id", search_fields)
    input_file_ids = read_table(spark, data_dir, "page_files").select("file_id")
    pages = input_file_ids.join(store.read("parsed_files"), "file_id").join(
        extracted, "file_id"
    )
    result_cols = "match_count", "first_pos", "field_value"
    results = pages.select(
        "file_id", "error", F.inline(F.array(*search_fields))
    ).selectExpr(
        "file_id",
        "field",
        "if(error IS NULL, 'success', 'error') AS status",
        *(f"if(error IS NULL, {name}, NULL) AS {name}" for name in result_cols),
    )
    with get_job_store(spark, out_dir, "stored_node_search").commit() as commit:
        return commit.write(
            "results", results, rows="count(*)", matched="count(first_pos)"
        )


def _append_page_nodes(commit: Commit, files: DataFrame) -> DataFrame:
    """Parse the files and append their nodes. A page with none gets one row with a null `pos`."""
    pages = files.selectExpr(
        "file_id", f"{PAGE_ERROR} AS error", f"{PAGE_TEXT} AS html"
    )
    node_rows = parse_html(pages, [*ALL_NODES, HIERARCHY_FILTER]).selectExpr(
        "file_id",
        f"""inline_outer(transform(nodes, node -> struct(
            node.pos, node.kind, node.tag, node.attrs, node.span, node.parent, node.child_no,
            {NODE_TEXT} AS node_text)))""",
        "coalesce(error, parse_error) AS error",
    )
    nodes = commit.append("nodes", node_rows)
    first_nodes = nodes.where("pos IS NULL OR pos = 1")
    commit.append(
        "parsed_files",
        first_nodes.selectExpr("file_id", "error", "pos <=> 1 AS has_nodes"),
    )
    return nodes


def _with_match_count(name: str, field: Field) -> Field:
    """Wrap a field with its name, first match position and match count summed over selectors."""
    selectors = dict.fromkeys(
        search.selector for search in field.searches if search.selector
    )

    def build_result(value: Column, position: Column, *counts: Column) -> Column:
        return F.struct(
            F.lit(name).alias("field"),
            sum(counts).cast("long").alias("match_count"),
            position.alias("first_pos"),
            value.cast("string").alias("field_value"),
        )

    position = first_of(*(selector.position() for selector in selectors))
    return combine(
        build_result, field, position, *(selector.count() for selector in selectors)
    )
