"""Run CSS selectors over all result and saved pages to extract new fields without code changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placemill.functions.css import SelectorError, css
from placemill.functions.selectors import combine
from placemill.operators.extract import extract
from placemill.plans.page_fields import PAGE_ERROR, PAGE_TEXT
from placemill.settings import DEFAULT_SITE, Site
from placemill.sources.store import Store, TableSpec, get_job_store
from placemill.sources.tables import read_available_tables

_PAGE_KEY = ["source", "crawl_id", "page_key"]
_MATCH_COLUMNS = ["selector_no", "match_no", "pos", "tag", "href", "node_text"]


def find_matches(pages: DataFrame, selectors: Sequence[str]) -> DataFrame:
    """Replace the `html` column with `matches`, holding an array of elements for each selector.

    Each page is parsed once for all selectors, and no shuffle is needed.
    """
    if isinstance(selectors, str) or not selectors:
        raise SelectorError("expected a list of at least one selector")
    match_fields = [css(selector).all_located("href") for selector in selectors]
    return extract(pages, {"matches": combine(F.array, *match_fields)})


def search_pages(
    spark: SparkSession, data_dir: str, store: Store, selectors: Sequence[str]
) -> DataFrame:
    """Write every match of `selectors` in `listing_pages` and `page_files` to the `matches` table.

    Only one of the two input tables is required. An invalid or unsupported selector raises
    `SelectorError` before anything is written. Unreadable files go to the `unreadable` table. The
    report gives match and page counts for every selector, including those with no matches.
    """
    listing, files = read_available_tables(
        spark, data_dir, "listing_pages", "page_files"
    )
    columns = *_PAGE_KEY, "error", "html"
    listing = listing.selectExpr(
        "'listing'", "crawl_id", "bigint(page_no)", "string(NULL)", "html"
    )
    files = files.selectExpr("'file'", "crawl_id", "file_id", PAGE_ERROR, PAGE_TEXT)

    # Deduplicate captures after extracting matches to avoid shuffling the HTML.
    parsed = find_matches(listing.toDF(*columns), selectors).dropDuplicates(_PAGE_KEY)
    parsed = parsed.union(find_matches(files.toDF(*columns), selectors))
    matches_sql = """transform(matches, (elements, selector) -> transform(elements, (element, n) ->
        struct(selector + 1, n + 1, element.pos, element.tag, element.href, element.text)))"""
    rows = parsed.selectExpr(
        "*", f"inline_outer(flatten({matches_sql})) AS ({', '.join(_MATCH_COLUMNS)})"
    )

    with store.commit() as commit:
        matches, unreadable = commit.sift(
            rows.where("pos IS NOT NULL OR error IS NOT NULL"),
            "error IS NULL",
            good=TableSpec("matches", [*_PAGE_KEY, *_MATCH_COLUMNS]),
            bad=TableSpec("unreadable", [*_PAGE_KEY, "error"]),
        )
        commit.count(unreadable, unreadable="count(*)")
        commit.report["selectors"] = _summarise_matches(matches, selectors)
    return matches


def css_selector_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    selectors: Sequence[str] | None = None,
) -> DataFrame:
    """Find all elements matching each CSS selector in result pages and saved pages.

    `selectors` defaults to `site.selectors`. See `search_pages` for the outputs.
    """
    store = get_job_store(spark, out_dir, "css_selector_search")
    return search_pages(
        spark, data_dir, store, site.selectors if selectors is None else selectors
    )


def _summarise_matches(matches: DataFrame, selectors: Sequence[str]) -> list[dict]:
    metrics = F.expr("count(*) AS matches"), F.expr("count_if(match_no = 1) AS pages")
    report = [
        {"selector": selector, "matches": 0, "pages": 0} for selector in selectors
    ]
    for selector_no, match_count, page_count in (
        matches.groupBy("selector_no").agg(*metrics).collect()
    ):
        report[selector_no - 1] |= {"matches": match_count, "pages": page_count}
    return report
