"""Extract declared fields from HTML pages (one parse, no shuffle) or from stored DOM nodes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placemill.functions.css import as_field
from placemill.functions.selectors import Field, SearchExpression
from placemill.operators.markup import list_filters_by_column, parse_html


def extract(
    pages: DataFrame, fields: Mapping[str, Field | str], trim: bool = True
) -> DataFrame:
    """Replace the `html` column of `pages` with one column per field (a `Field` or CSS selector).

    Pages that fail to parse are treated as empty. If `pages` has an `error` column, the parse error
    is recorded there, unless the row already has an error.

    Catalyst can't prune columns or push filters through the parser, so select and filter first.
    `trim` is passed to `parse_html`.
    """
    fields = {name: as_field(field) for name, field in fields.items()}
    passthrough_cols = [name for name in pages.columns if name != "html"]
    aliases = _search_names(fields, passthrough_cols)
    source_exprs = {
        name: F.expr(search.sql) for search, name in aliases.items() if not search.needs
    }
    node_exprs = {
        name: F.expr(search.sql) for search, name in aliases.items() if search.needs
    }

    results = pages.withColumns(source_exprs)
    if node_exprs:
        if "error" in passthrough_cols:
            node_exprs["error"] = F.coalesce("error", "parse_error")
        requirements = dict.fromkeys(req for search in aliases for req in search.needs)
        results = parse_html(results, requirements, trim).withColumns(node_exprs)
    return _with_fields(results, aliases, fields, passthrough_cols)


def extract_stored(
    nodes: DataFrame, key: str, fields: Mapping[str, Field]
) -> DataFrame:
    """Extract each page's `key` and fields from a node table, with the same results as `extract`.

    `nodes` has the columns pos, span, parent, child_no, kind, tag, attrs and node_text. Only nodes
    that match a field's selector conditions are shuffled, plus one row per page.
    """
    aliases = _search_names(fields, [key])
    if not all(search.selector for search in aliases):
        raise ValueError(
            "the stored nodes don't hold the source that `source_match` reads"
        )
    predicates = {
        condition for search in aliases for condition in search.selector.conditions()
    }
    node_struct = "struct(pos, span, parent, child_no, kind, tag, attrs, node_text AS text) AS node"
    matching = nodes.selectExpr(key, node_struct)
    matching = matching.where(
        " OR ".join(["coalesce(node.pos, 1) = 1", *sorted(predicates)])
    )
    sorted_nodes = F.expr(
        "array_sort(collect_list(node), (a, b) -> a.pos - b.pos) AS nodes"
    )
    search_exprs = {name: F.expr(search.sql) for search, name in aliases.items()}
    # The nodes are already filtered, so reuse them for each of the parser's node list columns.
    requirements = (req for search in aliases for req in search.needs)
    list_cols = dict.fromkeys(list_filters_by_column(requirements), F.col("nodes"))
    results = (
        matching.groupBy(key)
        .agg(sorted_nodes)
        .withColumns(list_cols)
        .withColumns(search_exprs)
    )
    return _with_fields(results, aliases, fields, [key])


def _search_names(
    fields: Mapping[str, Field], passthrough_cols: Sequence[str]
) -> dict[SearchExpression, str]:
    if conflicts := sorted(fields.keys() & passthrough_cols):
        raise ValueError(f"the pages already have columns named {', '.join(conflicts)}")
    searches = dict.fromkeys(
        search for field in fields.values() for search in field.searches
    )
    return {search: f"_search_{i}" for i, search in enumerate(searches)}


def _with_fields(
    results: DataFrame,
    aliases: Mapping[SearchExpression, str],
    fields: Mapping[str, Field],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    search_cols = {search: F.col(name) for search, name in aliases.items()}
    return results.select(
        *passthrough_cols,
        *(field.column(search_cols).alias(name) for name, field in fields.items()),
    )
