"""Reference jobs for selector search, pager and link discovery, paging and catalogue refresh."""

import re
from itertools import pairwise
from types import SimpleNamespace

from tests.brute_force import crawling
from tests.brute_force import pages as saved
from tests.brute_force.dom import first, parse
from tests.support import Tables, group_by


def _has_class(node, *names):
    return bool(set(names) & set(re.split("[ \t\n\r\f]", node["class"])))


# Hand-written predicates equivalent to each of the site's CSS selectors.
_SELECTORS = [
    lambda n: n.tag == "a" and "/firm/" in n["href"],
    lambda n: (
        (n.tag == "button" or _has_class(n, "_n5hmn94", "_7q94tr"))
        and any(_has_class(ancestor, "_1x4k6z7") for ancestor in n.ancestors)
    ),
    lambda n: (
        n.tag == "a"
        and _has_class(n, "_12164l30")
        and any(_has_class(sibling, "_l934xo5") for sibling in n.elders[:1])
    ),
    lambda n: (
        (n.tag, n.parent.tag) == ("a", "div")
        and len(n.parent.elders) < 3
        and _has_class(n.parent.parent, "_8hh56jx")
    ),
    lambda n: (
        n.tag == "b"
        and any(
            (ancestor.tag, sibling.tag) == ("div", "h1")
            and "rating" in ancestor["class"].lower()
            for ancestor in n.ancestors
            for sibling in ancestor.elders
        )
    ),
    lambda n: (
        (n.tag, n.parent.tag) == ("a", "main")
        and n["href"].startswith("http")
        and "zorvia" not in n["href"]
    ),
    lambda n: (
        (n.tag == "link" and "canonical" in n["rel"].split() and "href" in n.attrs)
        or n["id"] == "top"
    ),
    lambda n: (
        n.tag == "span"
        and not n.elders
        and any(
            (inner.tag, outer.tag) == ("div", "main")
            for inner in n.ancestors
            for outer in inner.ancestors
        )
    ),
]


def css_selector_search(tables):
    listing_pages = crawling.result_pages(tables)
    pages = [
        ("listing", page.crawl_id, page.page_no, parse(page.html))
        for page in listing_pages
    ]
    pages += [
        ("file", page.crawl_id, page.file_id, page.dom)
        for page in saved.readable(tables)
    ]
    for *key, dom in pages:
        elements = [(pos, node) for pos, node in enumerate(dom.nodes, 1) if node.tag]
        for selector_no, predicate in enumerate(_SELECTORS, 1):
            matches = [(pos, node) for pos, node in elements if predicate(node)]
            for match_no, (pos, node) in enumerate(matches, 1):
                yield *key, selector_no, match_no, pos, node.tag, node.attrs.get(
                    "href"
                ), node.text


def _parse_page_number(node):
    return int(node.text) if re.fullmatch("[0-9]{1,9}", node.text) else None


def _find_links(node):
    return [
        link
        for link in (node, *node.inside)
        if link.tag == "a" and "href" in link.attrs
    ]


def _find_consecutive_runs(dom):
    """Yield the longest run of consecutively numbered siblings from each element, in source order."""
    for start in (node for node in dom.all() if _parse_page_number(node) is not None):
        run, siblings = [start], start.parent.children
        for previous, current in pairwise(siblings[siblings.index(start) :]):
            if _parse_page_number(current) != _parse_page_number(previous) + 1:
                break
            run.append(current)
        if len(run) >= 2 and any(map(_find_links, run)):
            yield run


def pager_discovery(tables):
    for page in crawling.result_pages(tables):
        if not (
            longest_run := max(
                _find_consecutive_runs(parse(page.html)), key=len, default=None
            )
        ):
            yield page.crawl_id, page.page_no, False, *[None] * 5
            continue
        items = [
            item
            for item in longest_run[0].parent.children
            if _parse_page_number(item) is not None
        ]
        active_item = first(item for item in items if not _find_links(item))
        active_page = _parse_page_number(active_item) if active_item else 1
        link = first(
            link
            for item in items
            if _parse_page_number(item) == active_page + 1
            for link in _find_links(item)
        )
        next_url = link and crawling.resolve_url(link["href"].strip(), page.url)
        classes = (node and node.attrs.get("class") for node in (active_item, link))
        yield page.crawl_id, page.page_no, True, active_page, max(
            map(_parse_page_number, items)
        ), next_url, *classes


def _split_host_and_path(url):
    match = re.match(r"(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)([^?#]*)", url)
    return (
        (match[1].lower(), tuple(filter(None, match[2].split("/"))))
        if match
        else ("", ())
    )


def _infer_url_patterns(links, prefix, most_distinct):
    """Traverse the path trie, yielding each URL pattern at or below `prefix` with its links."""
    links_by_segment = group_by(links, lambda link: first(link.route[len(prefix) :]))
    if terminal_links := links_by_segment.pop(None, None):
        yield "/" + "/".join(prefix), terminal_links
    non_numeric = {
        segment for segment in links_by_segment if not re.fullmatch("[0-9]+", segment)
    }

    def generalize_segment(segment):
        return (
            "{id}"
            if segment not in non_numeric
            else "*" if len(non_numeric) > most_distinct else segment
        )

    for segment_pattern, segments in group_by(
        links_by_segment, generalize_segment
    ).items():
        subtree_links = [
            link for segment in segments for link in links_by_segment[segment]
        ]
        yield from _infer_url_patterns(
            subtree_links, (*prefix, segment_pattern), most_distinct
        )


def link_pattern_discovery(tables, most_distinct=10):
    links = []
    for page_index, page in enumerate([*crawling.result_pages(tables), *tables.pages]):
        page_host, page_route = _split_host_and_path(page.url or "")
        for link in _find_links(parse(page.html)) if page_host else ():
            url = crawling.resolve_url(link["href"].strip(), page.url)
            host, route = _split_host_and_path(url)
            if host == page_host and route != page_route:
                links.append(
                    SimpleNamespace(host=host, route=route, url=url, page=page_index)
                )
    for host, host_links in group_by(links, lambda link: link.host).items():
        links_by_pattern = dict(_infer_url_patterns(host_links, (), most_distinct))
        target_counts = {
            pattern: len({link.route for link in matches})
            for pattern, matches in links_by_pattern.items()
        }
        detail_pattern = max(sorted(target_counts), key=target_counts.get)
        for pattern, matches in links_by_pattern.items():
            page_count = len({link.page for link in matches})
            example_url = min(link.url for link in matches)
            yield host, pattern, len(matches), target_counts[
                pattern
            ], page_count, example_url, pattern == detail_pattern


def fetch_numbered_pages(tables):
    pages_by_key = {
        (page.crawl_id, page.url): page
        for page in tables.probe_pages
        if page.html is not None
    }

    def fetch_page(crawl, series, label, suffix):
        request = crawl.crawl_id, series, label, crawl.base_url + suffix
        if not (page := pages_by_key.get(request[::3])):
            return *request, "failed", None, None, None
        link_count = len(crawling.extract_place_links(page))
        return (
            *request,
            "links" if link_count else "empty",
            link_count,
            len(page.html),
            page.captured_at,
        )

    for crawl in (crawl for crawl in tables.crawls if crawl.kind == "probe"):
        yield from (
            fetch_page(crawl, "param", label, f"?p={label - 1}")
            for label in range(1, 6)
        )
        for label in range(1, 21):
            yield (result := fetch_page(crawl, "path", label, f"/page/{label}"))
            if result[4] != "links":
                break


def with_current_metadata(tables) -> Tables:
    columns = "crawl_id id filename url quick_name collected_at outcome".split()
    updated_tables = Tables(tables.folder)
    merged = crawling.metadata_upsert(tables)
    updated_tables.page_metadata = [
        SimpleNamespace(**dict(zip(columns, entry))) for entry in merged
    ]
    return updated_tables


def catalogue_refresh(tables):
    updated_tables = with_current_metadata(tables)
    columns = "url quick_name collected_at outcome"
    entries = {
        (e.crawl_id, e.id): saved.values(e, columns)
        for e in updated_tables.page_metadata
    }
    for row in saved.build_catalogue(updated_tables):
        yield *row, *entries.get(row[:2], (None, None, None, "scan"))
