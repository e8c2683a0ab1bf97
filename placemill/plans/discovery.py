"""Jobs that infer a site's pagination and URL patterns from its pages, e.g. after a redesign.

They do not rely on site-specific class names, URL formats or text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placemill.functions.selectors import NODE_TEXT, SUBTREE, contains, element
from placemill.functions.text import trimmed
from placemill.functions.urls import resolve_url, url_host, url_path_segments
from placemill.operators.extract import extract
from placemill.operators.joins import skew_join
from placemill.operators.markup import HIERARCHY_FILTER, NodeFilter, parse_html
from placemill.operators.routes import route_patterns
from placemill.plans.listing import PAGE_KEY
from placemill.sources.scratch import stage
from placemill.sources.tables import read_available_tables, read_table

_NUMBER_FILTER = NodeFilter(subtree=True, listed=True, digits=9)


def pager_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each result page's pager, next link and CSS classes from the DOM structure."""
    return find_pagers(read_table(spark, data_dir, "listing_pages"))


def find_pagers(pages: DataFrame) -> DataFrame:
    """Detect pagers from `url` and `html`, returning one row per distinct (crawl_id, page_no).

    An element is numbered if its text is one to nine digits. A run is two or more adjacent siblings
    whose numbers increase by one, at least one of which is or contains a link. The pager items are
    all numbered children of the longest run's parent, with ties broken by document order. The first
    item without a link is the active page (default 1), and the following number provides the next
    link. If there is no run, `found` is false and the other result columns are null.
    """
    pagers = (
        _numbered_elements(pages)
        .withColumn("items", _pager_items())
        .withColumn("linked", F.expr("filter(items, item -> item.link IS NOT NULL)"))
        .withColumn(
            "active", F.expr("get(filter(items, item -> item.link IS NULL), 0)")
        )
        .withColumn(
            "active_page",
            F.expr("if(size(items) > 0, coalesce(active.number, 1), NULL)"),
        )
        .withColumn(
            "next_at", F.expr("int(array_position(linked.number, active_page + 1)) - 1")
        )
        .withColumn("next", F.expr("get(linked.link, next_at)"))
    )
    result_columns = {
        "active_page": F.col("active_page"),
        "highest_page": F.array_max("items.number"),
        "next_url": resolve_url(trimmed("next.href"), "url"),
        "active_class": F.col("active.class"),
        "next_class": F.col("next.class"),
    }
    # Deduplication is the only shuffle, so run it after projecting down to the result columns.
    deduplicated = (
        pagers.withColumns(result_columns)
        .select(*PAGE_KEY, *result_columns)
        .dropDuplicates(PAGE_KEY)
    )
    return deduplicated.select(
        *PAGE_KEY, F.isnotnull("active_page").alias("found"), *result_columns
    )


def _numbered_elements(pages: DataFrame) -> DataFrame:
    """Extract each page's `numbered` elements, ordered by parent, each with its first `link`.

    Elements with no numbered sibling cannot be pager items, so their contents are skipped.
    """
    digits_pattern = rf"'\\A[0-9]{{1,{_NUMBER_FILTER.digits}}}\\z'"
    number = f"try_cast(regexp_extract({NODE_TEXT}, {digits_pattern}, 0) AS INT)"
    links = (
        f"filter({SUBTREE}, part -> part.tag = 'a' AND part.attrs['href'] IS NOT NULL)"
    )
    link = "struct(part.attrs['href'] AS href, part.attrs['class'] AS class)"
    sorted_nodes = f"""array_sort({_NUMBER_FILTER.column}, (one, other) ->
        if(one.parent = other.parent, one.pos - other.pos, one.parent - other.parent))"""
    siblings = """filter(families, (node, n) ->
        node.parent = get(families, n - 1).parent OR node.parent = get(families, n + 1).parent)"""
    numbered = f"""filter(
        transform({siblings}, node -> struct(
            node.pos, node.parent, node.child_no, {number} AS number, node.attrs['class'] AS class,
            get(transform({links}, part -> {link}), 0) AS link)),
        item -> item.number IS NOT NULL)"""
    parsed = parse_html(
        pages.select(*PAGE_KEY, "url", "html"), [HIERARCHY_FILTER, _NUMBER_FILTER]
    )
    ordered = parsed.withColumn("families", F.expr(sorted_nodes))
    return ordered.selectExpr(*PAGE_KEY, "url", f"{numbered} AS numbered")


def _pager_items() -> Column:
    """Select the `numbered` children of the parent of the longest, then earliest, linked run."""
    continues_run = """get(numbered, n).parent = get(numbered, n - 1).parent
        AND get(numbered, n).child_no = get(numbered, n - 1).child_no + 1
        AND get(numbered, n).number = get(numbered, n - 1).number + 1"""
    boundaries = (
        f"filter(sequence(0, size(numbered)), n -> ({continues_run}) IS NOT true)"
    )
    runs = f"""zip_with({boundaries}, array_remove({boundaries}, 0), (start, stop) -> if(
        stop - start >= 2 AND exists(sequence(start, stop - 1), n -> numbered[n].link IS NOT NULL),
        struct(start - stop AS shortness, numbered[start].pos, numbered[start].parent AS parent),
        NULL))"""
    sibling_filter = "best -> filter(numbered, item -> item.parent = best.parent)"
    return F.expr(f"transform(array(array_min({runs})), {sibling_filter})[0]")


def link_pattern_discovery(
    spark: SparkSession, data_dir: str, most_distinct: int = 10
) -> DataFrame:
    """Infer each site's URL patterns from its internal links and flag the detail page pattern.

    Links are read from `listing_pages` and `pages`; only one of the two tables is required.
    """
    listing_pages, other_pages = read_available_tables(
        spark, data_dir, "listing_pages", "pages"
    )
    listing_pages = listing_pages.selectExpr(
        "array(crawl_id, page_no) AS page", "url", "html"
    )
    pages = listing_pages.union(other_pages.selectExpr("array(page_id)", "url", "html"))
    return link_patterns(pages, most_distinct)


def link_patterns(pages: DataFrame, most_distinct: int = 10) -> DataFrame:
    """Return one row per host and URL pattern from (page, url, html) rows keyed by `page`.

    Only links to a different route on the same host are counted; `route_patterns` generalises them.
    Each pattern has link, distinct route and page counts, and its minimum URL as an example.
    `is_detail` flags each host's pattern with the most routes; ties go to the first in sort order.
    """
    route_key = ["host", "route"]
    links = stage(_internal_links(pages))
    aggs = F.sum("links").alias("link_count"), F.min("url").alias("example_url")
    targets = stage(links.groupBy(route_key).agg(*aggs))
    patterns = route_patterns(targets.select(route_key), most_distinct)

    pattern_key = ["host", "pattern"]
    pages_by_pattern = skew_join(
        links.select(*route_key, "page"), patterns, route_key, "inner"
    ).groupBy(pattern_key)
    targets_by_pattern = targets.join(patterns, route_key).groupBy(pattern_key)
    pattern_stats = stage(
        targets_by_pattern.agg(
            F.sum("link_count").alias("link_count"),
            F.count("*").alias("target_count"),
            F.min("example_url").alias("example_url"),
        ).join(
            pages_by_pattern.agg(F.count_distinct("page").alias("page_count")),
            pattern_key,
        )
    )
    detail_patterns = pattern_stats.groupBy("host").agg(
        F.expr("min(struct(-target_count, pattern)) AS detail")
    )
    return skew_join(pattern_stats, detail_patterns, ["host"]).selectExpr(
        *pattern_key,
        "link_count",
        "target_count",
        "page_count",
        "example_url",
        "pattern = detail.pattern AS is_detail",
    )


def _internal_links(pages: DataFrame) -> DataFrame:
    """Return the link count and minimum URL for each page and same-host route it links to."""
    valid_pages = pages.where("url IS NOT NULL AND html IS NOT NULL").select(
        "page", "url", "html"
    )
    hrefs = element("a", href=contains("")).all_attrs("href").then(F.transform, trimmed)
    parsed = extract(valid_pages, {"hrefs": hrefs}).dropDuplicates(["page"])
    resolved_url = F.explode(
        F.transform("hrefs", lambda href: resolve_url(href, "url"))
    )
    source_columns = {"host": url_host("url"), "own_route": url_path_segments("url")}
    return (
        parsed.withColumns(source_columns)
        .withColumn("url", resolved_url)
        .withColumn("route", url_path_segments("url"))
        .where((url_host("url") == F.col("host")) & F.expr("route != own_route"))
        .groupBy("page", "host", "route")
        .agg(F.count("*").alias("links"), F.min("url").alias("url"))
    )
