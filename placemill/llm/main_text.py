"""Extract the main text of web pages using per-host consensus.

Scoring a page in isolation is unreliable: comments or a long notice may outscore a short article.
Pages on a host share a template, so each page first votes for the generalised tag-class path of its
best container, and Spark aggregates the votes per host. The same aggregation identifies boilerplate
paths, which repeat a few texts across different articles or contain comments. Each page is then
rescored, favouring its host's consensus paths and excluding boilerplate. A page receives only the
rules for its own paths, so a host can have any number of rules. Pages with the same paths share a
layout and a single row of rules.

The HTML is parsed once, at read time. Only a compressed outline of its boxes and text is passed
downstream.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placemill.llm.page_layout import Outline, Page
from placemill.llm.rows import (
    row_wise_arrow_udf,
    materialize,
    unique_column_name,
    with_struct_fields,
)
from placemill.operators.joins import skew_join
from placemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

_PATHS_SCHEMA = "ARRAY<BIGINT>"
_PATH_VOTES_SCHEMA = (
    "ARRAY<STRUCT<path: BIGINT, wording: BIGINT, article: BIGINT, chosen: STRING>>"
)
_MAIN_TEXT_SCHEMA = (
    "text STRING, n_chars BIGINT, container STRING, by_consensus BOOLEAN"
)
_HOST_PATTERN = r"^(?:[A-Za-z][\w+.-]*+:)?//(?:[^/?#@]*+@)?(?:www\.)?([^/?#:]*+)"

_MIN_VOTES = 2

# A path is boilerplate if it appears with at least this many distinct articles per distinct text.
_ARTICLES_PER_WORDING = 3


def extract_main_text(
    pages: DataFrame, host_paths: DataFrame | None = None
) -> DataFrame:
    """Replace `html` in (url, html) rows with the main `text`, n_chars, container and by_consensus.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed. HTML
    entities are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines; one `<br>` counts as whitespace and two end a block. `host_paths` accepts the output
    of `compute_path_consensus`, e.g. from an earlier crawl; by default it is computed from `pages`.

    A page with no host, or with none of its host's consensus paths, falls back to its own best
    container. Ties are broken by document order, including between paths with equal votes. Null,
    empty or boilerplate-only HTML yields empty text, and long pages are not truncated. All rows are
    preserved, including duplicates, and empty input returns no rows. Existing columns with the same
    names are overwritten.
    """
    host_col, layout_col, parsed_col, rules_col = (
        unique_column_name() for _ in range(4)
    )
    parse_expr = row_wise_arrow_udf(
        _parse_page,
        f"outline BINARY, paths {_PATHS_SCHEMA}, ballot {_PATH_VOTES_SCHEMA}",
    )("html")
    parsed_pages = materialize(
        pages.withColumns({host_col: _extract_host(), parsed_col: parse_expr}).drop(
            "html"
        )
    )
    host_pages = parsed_pages.select(
        F.col(host_col).alias("host"), f"{parsed_col}.*"
    ).where("host != ''")
    host_paths = _count_votes(host_pages) if host_paths is None else host_paths
    # Materialize so Spark broadcasts the layouts only if small, and otherwise splits skewed ones.
    layout_rules = materialize(
        _rules_by_layout(host_pages, host_paths).toDF(host_col, layout_col, rules_col)
    )
    keyed_pages = parsed_pages.withColumn(layout_col, F.xxhash64(f"{parsed_col}.paths"))
    pages_with_rules = keyed_pages.join(
        layout_rules, [host_col, layout_col], "left"
    ).drop(host_col, layout_col)
    main_text = row_wise_arrow_udf(_extract_page_text, _MAIN_TEXT_SCHEMA)(
        f"{parsed_col}.outline", rules_col
    )
    return with_struct_fields(pages_with_rules, main_text).drop(parsed_col, rules_col)


def compute_path_consensus(pages: DataFrame) -> DataFrame:
    """Compute (host, path, votes, container, template) from (url, html) rows that have a host.

    Returns one row for each path chosen by multiple pages and for each `template` path, i.e. one
    containing recurring text or comments. Votes are partially aggregated before the shuffle, so
    this scales to hosts of any size.
    """
    path_votes = row_wise_arrow_udf(
        lambda html: _build_path_votes(Page(Outline.read(html))), _PATH_VOTES_SCHEMA
    )("html")
    host_pages = pages.select(_extract_host().alias("host"), "html").where("host != ''")
    return _count_votes(host_pages.withColumn("ballot", path_votes))


def _count_votes(host_pages: DataFrame) -> DataFrame:
    path_votes = host_pages.select("host", F.inline("ballot"))
    # Spark partitions a distinct count by the counted values, so a frequent path causes no skew.
    article_count = "count(DISTINCT article)"
    text_count = "count(DISTINCT wording)"
    has_recurring_text = f"{text_count} > 0 AND {article_count} >= {_ARTICLES_PER_WORDING} * {text_count}"
    has_comments = (
        "count_if(wording IS NULL) > greatest(count(chosen), count(wording) / 2, 1)"
    )
    path_stats = path_votes.groupBy("host", "path").agg(
        F.count("chosen").alias("votes"),
        F.count("*").alias("pages"),
        F.min("chosen").alias("container"),
        F.expr(f"({has_recurring_text}) OR {has_comments}").alias("template"),
    )
    supported_paths = path_stats.where(f"if(template, pages, votes) >= {_MIN_VOTES}")
    return supported_paths.drop("pages")


def _rules_by_layout(host_pages: DataFrame, host_paths: DataFrame) -> DataFrame:
    """Return (host, layout, rules) with the consensus and template paths found in each layout."""
    layouts = host_pages.select(
        "host", F.xxhash64("paths").alias("layout"), "paths"
    ).distinct()
    layout_paths = layouts.select("host", "layout", F.explode("paths").alias("path"))
    consensus_paths = F.expr(
        "collect_list(if(template, NULL, struct(path, votes))) AS winners"
    )
    template_paths = F.expr("collect_list(if(template, path, NULL)) AS template")
    matched_paths = skew_join(layout_paths, host_paths, ["host", "path"], "inner")
    return matched_paths.groupBy("host", "layout").agg(
        F.struct(consensus_paths, template_paths).alias("rules")
    )


def _extract_host() -> Column:
    return F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1)


def _parse_page(html: str | None) -> tuple[bytes, list[int], list[tuple]]:
    outline = Outline.read(html)
    return outline.pack(), outline.paths(), _build_path_votes(Page(outline))


def _build_path_votes(
    page: Page,
) -> list[tuple[int, int | None, int | None, str | None]]:
    """Return (path, text hash, article hash, chosen) per path; comment paths have null hashes."""
    if not (best := max(page.candidates(), key=page.merit, default=None)):
        return []
    text_hashes = page.wordings()
    chosen = {best.path: best.readable_path()}
    # A container selected on length alone may itself be boilerplate.
    article_hash = text_hashes[
        best.path if page.merit(best) > best.score else page.boxes[0].path
    ]
    path_votes = [
        (path, text_hash, article_hash, chosen.get(path))
        for path, text_hash in text_hashes.items()
    ]
    return path_votes + [(path, None, None, None) for path in page.thread_paths()]


def _extract_page_text(
    outline: bytes, rules: dict | None
) -> tuple[str, int, str | None, bool]:
    page = Page(Outline.unpack(outline), set(rules["template"]) if rules else ())
    votes = {rule["path"]: rule["votes"] for rule in rules["winners"]} if rules else {}
    candidates = page.candidates()
    consensus_candidates = [box for box in candidates if box.path in votes]
    if not candidates:
        return "", 0, None, False
    best = max(
        consensus_candidates or candidates,
        key=lambda box: votes.get(box.path, 1) * page.merit(box),
    )
    text = page.main_text(best)
    return text, len(text), best.readable_path(), bool(consensus_candidates)
