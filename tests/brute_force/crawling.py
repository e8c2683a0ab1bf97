"""Reference implementations of the listing page, URL list, fetch log and metadata file jobs."""

import json
import re
from collections import Counter
from datetime import datetime
from functools import cache
from itertools import accumulate, combinations, pairwise, takewhile
from statistics import median
from types import SimpleNamespace

from tests.brute_force import pages as saved
from tests.brute_force.dom import first, first_text, parse
from tests.brute_force.pages import parse_bigint, group, or_else, place_of, values
from tests.support import group_by

_URL_PATTERN = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
)


def resolve_url(href, base_url):
    """Resolve `href` against `base_url` component by component, per RFC 3986 section 5.2.2."""
    scheme, host, path, query, fragment = _URL_PATTERN.fullmatch(href).groups("")
    base_scheme, base_host, base_path, base_query, _ = _URL_PATTERN.fullmatch(
        base_url
    ).groups("")
    if scheme or not base_scheme or len(base_host) <= 2:
        return href
    if not host and not path:
        return base_scheme + base_host + base_path + (query or base_query) + fragment
    if not host and not path.startswith("/"):
        path = base_path.rpartition("/")[0] + "/" + path
    resolved_path = ""
    while path:
        segment = re.match("/[^/]*", path)[0]
        path = path[len(segment) :]
        if segment in ("/.", "/.."):
            path = path or "/"
            resolved_path = (
                resolved_path.rpartition("/")[0] if segment == "/.." else resolved_path
            )
        else:
            resolved_path += segment
    return base_scheme + (host or base_host) + resolved_path + query + fragment


def extract_place_links(page):
    return [
        resolve_url(href.strip(), page.url)
        for href in parse(page.html).hrefs
        if "/firm/" in href
    ]


def _parse_page_number(text):
    return int(text) if re.fullmatch("[0-9]{1,9}", text or "") else None


def _parse_listing(row):
    page = SimpleNamespace(**vars(row), links=extract_place_links(row))
    dom = parse(row.html)
    page.first_link, page.link_count = first(page.links), len(page.links)
    page.active_page = or_else(
        _parse_page_number(first_text(dom.with_class("_l934xo5"))), 1
    )
    pager = first(dom.with_class("_1x4k6z7"), parse(""))
    page.has_pager = bool(pager.tag)
    page_numbers = [
        _parse_page_number(link.text) for link in pager.with_class("_12164l30", tag="a")
    ]
    page.next_linked = page.active_page + 1 in page_numbers
    disabled_flags = [
        "_7q94tr" in button["class"].split()
        for button in pager.with_class("_n5hmn94", "_7q94tr")
    ][:2]
    page.forward_state = (
        "none"
        if not disabled_flags
        else "disabled" if disabled_flags[-1] else "enabled"
    )
    page.can_advance = page.next_linked or page.forward_state == "enabled"
    return page


@cache
def result_pages(tables):
    deduplicated = {(row.crawl_id, row.page_no): row for row in tables.listing_pages}
    return [_parse_listing(deduplicated[key]) for key in sorted(deduplicated)]


def _pages_by_crawl(tables):
    return group_by(result_pages(tables), lambda page: page.crawl_id)


def _is_stalled(pages, index):
    links = [page.first_link for page in pages[max(index - 3, 0) : index + 1]]
    return links[0] is not None and links == links[:1] * 4


def _has_page_changed(page, after):
    return after.active_page > page.active_page or after.first_link not in (
        None,
        page.first_link,
    )


def _stop_reason(pages, visited_count):
    if not pages[visited_count - 1].can_advance:
        return "end"
    if visited_count == len(pages):
        return "exhausted"
    if not _has_page_changed(pages[visited_count - 1], pages[visited_count]):
        return "unchanged"
    return (
        "cap"
        if visited_count == 500
        else "stalled" if _is_stalled(pages, visited_count) else None
    )


@cache
def walks(tables):
    """Return each crawl's visited pages, their links and the stop reason."""
    result = {}
    for crawl_id, pages in _pages_by_crawl(tables).items():
        visited_count = first(
            n for n in range(1, len(pages) + 1) if _stop_reason(pages, n)
        )
        links = [
            (page.page_no, url) for page in pages[:visited_count] for url in page.links
        ]
        reason = _stop_reason(pages, visited_count)
        result[crawl_id] = SimpleNamespace(
            pages=pages[:visited_count], links=links, reason=reason
        )
    return result


def get_link_occurrences(tables):
    """Return (captured_at, crawl_id, page_no, link_no, url, place_id) per link, oldest first."""
    return sorted(
        (page.captured_at, page.crawl_id, page.page_no, link_no, url, place_of(url))
        for page in result_pages(tables)
        for link_no, url in enumerate(page.links, 1)
    )


def group_crawls_by_search(crawls):
    sorted_crawls = sorted(crawls, key=lambda crawl: (crawl.started_at, crawl.crawl_id))
    return group_by(sorted_crawls, lambda crawl: crawl.search_id).values()


def _distinct_place_ids(urls):
    return [
        place_id
        for place_id in dict.fromkeys(map(place_of, urls))
        if place_id is not None
    ]


def listing_links(tables):
    return [occurrence[1:] for occurrence in get_link_occurrences(tables)]


def pagination_state(tables):
    columns = (
        "crawl_id page_no active_page has_pager next_linked forward_state can_advance"
    )
    return [values(page, columns) for page in result_pages(tables)]


def page_changes(tables):
    for crawl_id, pages in _pages_by_crawl(tables).items():
        for previous, page in pairwise(pages):
            fields = (
                previous.active_page,
                previous.first_link,
                page.active_page,
                page.first_link,
            )
            yield crawl_id, page.page_no, *fields, _has_page_changed(previous, page)


def crawl_walk(tables):
    for crawl_id, walk in walks(tables).items():
        running_totals = accumulate(page.link_count for page in walk.pages)
        for step, (page, total) in enumerate(zip(walk.pages, running_totals), 1):
            fields = values(page, "active_page first_link link_count")
            reason = walk.reason if step == len(walk.pages) else None
            yield crawl_id, page.page_no, step, *fields, total, reason


def crawl_totals(tables):
    for crawl_id, pages in _pages_by_crawl(tables).items():
        walk = walks(tables)[crawl_id]
        collected_count = len(_distinct_place_ids(url for _, url in walk.links))
        total_count = len(
            _distinct_place_ids(url for page in pages for url in page.links)
        )
        yield crawl_id, len(pages), len(walk.pages), walk.reason, len(
            walk.links
        ), collected_count, total_count - collected_count


def collect_url_list(tables):
    for crawl_id, walk in walks(tables).items():
        for list_id, (page_no, url) in enumerate(walk.links, 1):
            yield crawl_id, list_id, page_no, url, f"{list_id}. {url}"


def crawl_yield_alerts(tables):
    for crawls in group_crawls_by_search(
        c for c in tables.crawls if c.crawl_id in walks(tables)
    ):
        link_counts = [len(walks(tables)[crawl.crawl_id].links) for crawl in crawls]
        for n, crawl in enumerate(crawls):
            baseline = median(link_counts[:n][-5:]) if n else None
            alert = n > 0 and link_counts[n] < baseline / 2
            yield crawl.crawl_id, crawl.search_id, link_counts[n], baseline, alert


def listing_rank_moves(tables):
    for crawls in group_crawls_by_search(
        c for c in tables.crawls if c.crawl_id in walks(tables)
    ):
        previous_ranks = {}
        for crawl in crawls:
            place_ids = _distinct_place_ids(
                url for _, url in walks(tables)[crawl.crawl_id].links
            )
            ranks = {place_id: rank for rank, place_id in enumerate(place_ids, 1)}
            for place_id, rank in ranks.items():
                previous_rank = previous_ranks.get(place_id)
                rank_gain = previous_rank and previous_rank - rank
                yield crawl.crawl_id, place_id, crawl.search_id, rank, previous_rank, rank_gain
            previous_ranks = ranks


def search_overlap(tables):
    search_by_crawl = {crawl.crawl_id: crawl.search_id for crawl in tables.crawls}
    matched_links = [
        link for link in listing_links(tables) if link[0] in search_by_crawl
    ]
    links_by_search = group_by(matched_links, lambda link: search_by_crawl[link[0]])
    place_sets = {
        search_id: {link[4] for link in links} - {None}
        for search_id, links in links_by_search.items()
    }
    for a, b in combinations(sorted(place_sets), 2):
        intersection_size = len(place_sets[a] & place_sets[b])
        union_size = len(place_sets[a] | place_sets[b])
        if intersection_size and 2 * intersection_size >= union_size:
            yield a, b, intersection_size, intersection_size / union_size


def stream_stall_alerts(tables):
    for crawl_id, pages in _pages_by_crawl(tables).items():
        index = first(n for n in range(len(pages)) if _is_stalled(pages, n))
        stall = (
            (None, None)
            if index is None
            else values(pages[index], "page_no first_link")
        )
        yield crawl_id, len(pages), *stall, sum(
            page.link_count for page in pages[:index]
        )


def stream_new_places(tables):
    city_by_crawl = {crawl.crawl_id: crawl.city_id for crawl in tables.crawls}
    for place_id, occurrences in group_by(
        get_link_occurrences(tables), lambda link: link[5]
    ).items():
        captured_at, crawl_id, _, _, url, _ = occurrences[0]
        if place_id is not None:
            yield place_id, captured_at, crawl_id, url, city_by_crawl.get(crawl_id)


def _get_probe_crawls_and_pages(tables):
    pages = {
        (p.crawl_id, p.url): extract_place_links(p)
        for p in tables.probe_pages
        if p.html is not None
    }
    return [crawl for crawl in tables.crawls if crawl.kind == "probe"], pages


def probe_page_count(tables):
    crawls, pages = _get_probe_crawls_and_pages(tables)
    for crawl in crawls:
        links_per_page = (
            pages.get((crawl.crawl_id, f"{crawl.base_url}/page/{n}"))
            for n in range(1, 21)
        )
        link_counts = [len(links) for links in takewhile(bool, links_per_page)]
        page_count = len(link_counts)
        yield crawl.crawl_id, page_count, sum(
            link_counts
        ), 10 * page_count, 15 * page_count, page_count == 20


def probe_param_paging(tables):
    crawls, pages = _get_probe_crawls_and_pages(tables)
    for crawl in crawls:
        for label in range(1, 6):
            key = crawl.crawl_id, f"{crawl.base_url}?p={label - 1}"
            links = pages.get(key, [])
            yield key[0], label, key[1], key in pages, len(links), *(
                links + [None] * 3
            )[:3]


def paging_method_check(tables):
    crawls, pages = _get_probe_crawls_and_pages(tables)
    for crawl in crawls:
        for method, page_prefix in ("path", "/page/"), ("parameter", "?p="):
            url_pattern = rf"\A{re.escape(crawl.base_url + page_prefix)}([0-9]+)\Z"
            first_places = [
                (parse_bigint(group(url_pattern, url)), place_of(first(links)))
                for (crawl_id, url), links in pages.items()
                if crawl_id == crawl.crawl_id
            ]
            place_counts = Counter(
                dict(
                    sorted(
                        (pair for pair in first_places if None not in pair),
                        reverse=True,
                    )
                ).values()
            )
            verdicts = {
                "untested": place_counts.total() < 2,
                "ignored": len(place_counts) == 1,
                "repeats": len(place_counts) < place_counts.total(),
            }
            verdict = first(filter(verdicts.get, verdicts), "works")
            yield crawl.crawl_id, method, place_counts.total(), len(
                place_counts
            ), verdict


@cache
def _attempts_by_request(tables):
    sorted_attempts = sorted(
        tables.fetch_log, key=lambda row: (row.fetched_at, row.fetch_id)
    )
    return {(row.crawl_id, row.url, row.client): row for row in sorted_attempts}


def _crawls_of_kind(tables, kind):
    return {crawl.crawl_id for crawl in tables.crawls if crawl.kind == kind}


def _extract_raw_heading(body, tag_pattern):
    heading = group("(?is)<h1[^>]*>(.*?)</h1>", body)
    return (
        saved.UNKNOWN if heading is None else re.sub(tag_pattern, "", heading).strip()
    )


def _download_error(attempt):
    if attempt is None:
        return "never requested"
    status = attempt.http_status
    if (
        attempt.error_kind is None
        and or_else(status, 400) < 400
        and attempt.body is not None
    ):
        return None
    if attempt.error_kind == "timeout":
        return "timeout"
    if attempt.error:
        return attempt.error[:100]
    return (
        f"HTTP status {status}" if or_else(status, 0) >= 400 else "no usable response"
    )


def download_pages(tables):
    crawl_ids = _crawls_of_kind(tables, "download")
    for line in tables.url_lines:
        match = re.fullmatch(r"([0-9]+)\.\s+(.+)", line.line_text.strip())
        if (
            line.crawl_id not in crawl_ids
            or not match
            or parse_bigint(match[1]) is None
        ):
            continue
        task = line.crawl_id, line.line_no, int(match[1]), match[2]
        attempt = _attempts_by_request(tables).get((line.crawl_id, match[2], "http"))
        if error := _download_error(attempt):
            yield *task, "error", error, None, None
        else:
            name = _extract_raw_heading(attempt.body, "<[^>]+>")
            yield *task, "success", None, f"cafe_{task[2]:04d}.html", name


def _iter_collect_results(tables):
    crawl_ids = _crawls_of_kind(tables, "collect")
    for crawl_id, list_id, _, url, _ in collect_url_list(tables):
        if crawl_id not in crawl_ids:
            continue
        http, browser = (
            _attempts_by_request(tables).get((crawl_id, url, client))
            for client in ("http", "browser")
        )
        if (
            http
            and (http.http_status, http.error_kind) == (200, None)
            and http.body is not None
        ):
            yield crawl_id, list_id, "http", url, _extract_raw_heading(
                http.body, "<[^<]+?>"
            ), http.body
        elif browser and browser.body is not None:
            name = saved.UNKNOWN
            for heading in parse(browser.body).all("h1")[:1]:
                name = " ".join(
                    "".join(n.raw for n in heading.inside if n.kind == "text").split()
                )
            yield crawl_id, list_id, "browser", or_else(
                browser.final_url, url
            ), name, browser.body
        else:
            yield crawl_id, list_id, "failed", url, None, None


def collect_and_download(tables):
    for *link, name, body in _iter_collect_results(tables):
        if body is None:
            yield *link, None, None, None
        else:
            yield *link, f"cafe_{link[1]:04d}.html", name, len(body)


def crawl_to_catalogue(tables):
    for crawl_id, list_id, *_, body in _iter_collect_results(tables):
        if body is not None:
            fields = saved.catalogue_values(saved.parse_page_metadata(body))
            yield crawl_id, list_id, *fields, f"cafe_{list_id:04d}.html"


def download_summary(tables):
    counts = Counter((row[0], row[4]) for row in download_pages(tables))
    counts.update((row[0], row[2]) for row in _iter_collect_results(tables))
    for kind, success_status, failure_status in ("download", "success", "error"), (
        "collect",
        "http",
        "failed",
    ):
        for crawl_id in _crawls_of_kind(tables, kind):
            succeeded, failed, recovered = (
                counts[crawl_id, status]
                for status in (success_status, failure_status, "browser")
            )
            task_count = succeeded + failed + recovered
            yield crawl_id, kind, task_count, succeeded + recovered, failed + recovered, recovered


def first_errors(tables):
    sorted_downloads = sorted(download_pages(tables), key=lambda row: (row[2], row[1]))
    download_errors = [
        (row[0], row[2], row[3], row[5][:50]) for row in sorted_downloads if row[5]
    ]
    null_content_keys = {
        (file.crawl_id, file.filename)
        for file in tables.page_files
        if file.content is None
    }
    parse_errors = [
        (
            *task,
            (
                "file could not be read"
                if task[::2] in null_content_keys
                else "content is not valid UTF-8"
            ),
        )
        for task in saved.catalogue_tasks(tables)
        if task[::2] not in saved.by_file(tables)
    ]
    for stage, errors, limit in ("download", download_errors, 10), (
        "parse",
        parse_errors,
        5,
    ):
        for crawl_id, rows in group_by(errors, lambda row: row[0]).items():
            yield from (
                (crawl_id, stage, n, *row[1:]) for n, row in enumerate(rows[:limit], 1)
            )


def closed_places(tables):
    responses = {
        row.fetch_id: row for row in tables.fetch_log if row.error_kind is None
    }
    sorted_responses = sorted(
        responses.values(), key=lambda row: (row.fetched_at, row.fetch_id)
    )
    for place_id, history in group_by(
        sorted_responses, lambda row: place_of(row.url)
    ).items():
        last_success_at, not_found_times = None, []
        for row in history:
            if row.http_status in (404, 410):
                not_found_times.append(row.fetched_at)
            elif (row.http_status or 0) < 400 and saved.parse_page_metadata(
                row.body
            ).place_id is not None:
                last_success_at = row.fetched_at
                not_found_times = []
        if not_found_times and place_id is not None:
            yield place_id, last_success_at, not_found_times[0], len(not_found_times)


def _parse_json_array(text):
    try:
        value = json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, list) else None


def _parse_utc_timestamp(value):
    if isinstance(value, str) and re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", value, re.ASCII
    ):
        try:
            return datetime.fromisoformat(value)
        except ValueError:
            pass
    return None


def _parse_metadata_entry(element):
    entry = element if isinstance(element, dict) else {}
    list_id, *text_fields = (
        entry.get(key) for key in ("id", "filename", "url", "quick_name")
    )
    if (
        type(list_id) is int
        and -(2**63) <= list_id < 2**63
        and set(map(type, text_fields)) == {str}
    ):
        return (
            "ok",
            list_id,
            *text_fields,
            _parse_utc_timestamp(entry.get("collected_at")),
        )
    return "invalid", *[None] * 5


def metadata_json_load(tables):
    for file in tables.metadata_files:
        elements = _parse_json_array(file.json_text)
        if elements is None:
            yield file.upload_id, 0, file.crawl_id, "corrupt", *[None] * 5
        for entry_no, element in enumerate(elements or (), 1):
            yield file.upload_id, entry_no, file.crawl_id, *_parse_metadata_entry(
                element
            )


def metadata_upsert(tables):
    def sort_key(entry):
        collected_at = entry.collected_at
        return (
            entry.url,
            entry.filename,
            entry.quick_name,
            collected_at is not None,
            collected_at,
        )

    existing = {
        (entry.crawl_id, entry.id): values(
            entry, "filename url quick_name collected_at"
        )
        for entry in sorted(tables.page_metadata, key=sort_key)
    }
    written_at_by_upload = {
        file.upload_id: file.written_at for file in tables.metadata_files
    }
    changes = sorted(
        metadata_json_load(tables),
        key=lambda row: (written_at_by_upload[row[0]], *row[:2]),
    )
    merged = existing | {(row[2], row[4]): row[5:] for row in changes if row[3] == "ok"}
    for key, fields in merged.items():
        outcome = "unchanged" if existing.get(key) == fields else "updated"
        yield *key, *fields, outcome if key in existing else "inserted"
