"""Reference implementations of the jobs that track places across pages and crawls."""

import math
import re
from collections import Counter
from datetime import timedelta
from functools import cache
from itertools import combinations, groupby, pairwise
from statistics import fmean, median
from types import SimpleNamespace

from tests.brute_force.crawling import group_crawls_by_search, get_link_occurrences
from tests.brute_force.dom import first
from tests.brute_force.pages import (
    group,
    get_meta_content,
    or_else,
    place_of,
    readable,
    values,
)
from tests.support import Tables, group_by

TRACKED_FIELDS = "name address phone rating avg_check"


@cache
def pages_by_place(tables):
    """Group pages by place ID, oldest first."""
    pages = [page for page in readable(tables) if page.place_id is not None]
    return dict(group_by(pages, lambda page: page.place_id))


@cache
def master(tables):
    city_by_crawl = {crawl.crawl_id: crawl.city_id for crawl in tables.crawls}
    return [
        SimpleNamespace(
            **vars(pages[-1]),
            city_id=city_by_crawl.get(pages[-1].crawl_id),
            first_seen=pages[0].saved_at,
            page_count=len(pages),
        )
        for pages in pages_by_place(tables).values()
    ]


def _non_null_values(records, name):
    return [
        getattr(record, name) for record in records if getattr(record, name) is not None
    ]


def _aggregate_non_null(agg_func, records, name):
    return (
        agg_func(_non_null_values(records, name))
        if _non_null_values(records, name)
        else None
    )


def place_master_upsert(tables):
    columns = "place_id file_id city_id name address phone rating reviews photos avg_check categories"
    return [
        values(place, f"{columns} first_seen saved_at page_count")
        for place in master(tables)
    ]


def place_history(tables):
    for place, pages in pages_by_place(tables).items():
        runs = [
            list(run)
            for _, run in groupby(pages, lambda page: values(page, TRACKED_FIELDS))
        ]
        end_times = [run[0].saved_at for run in runs[1:]] + [None]
        for version, (run, valid_to) in enumerate(zip(runs, end_times), 1):
            yield place, version, *values(run[0], TRACKED_FIELDS), run[
                0
            ].saved_at, valid_to, len(run)


def place_coordinates(tables):
    coord_pattern = r"(-?[0-9]+(?:\.[0-9]+)?)"
    for place, pages in pages_by_place(tables).items():
        for page in reversed(pages):
            centre = group(
                "[?&]center=([^&#]*)", get_meta_content(page, "property", "og:image")
            )
            match = re.fullmatch(
                f"{coord_pattern}(?:,|%2[cC]){coord_pattern}", centre or ""
            )
            if match and abs(float(match[1])) <= 180 and abs(float(match[2])) <= 90:
                yield place, page.file_id, float(match[1]), float(match[2])
                break


def _parse_hours_clauses(text):
    """Tokenize opening-hours text and yield (days, shifts) for each clause."""
    day_names = "пн вт ср чт пт сб вс".split()
    time_pattern = r"(?<![0-9:])([01]?[0-9]|2[0-3]|24(?=:00)):([0-5][0-9])"
    text = text.lower().replace("круглосуточно", " 0:00-24:00 ")
    days, shifts, previous_token = [], [], ""
    for match in re.finditer(
        rf"{time_pattern}\s*(?:[—–-]|до)\s*{time_pattern}|[^\W\d]+|[^\s.]|$", text
    ):
        token = match[0]
        if match[1]:
            opens, closes = (int(match[n]) * 60 + int(match[n + 1]) for n in (1, 3))
            shifts.append((opens, closes + 1440 * (closes <= opens)))
        elif token not in (",", "и", "с"):
            if shifts or days and token == "выходной":
                yield days, shifts
                days, shifts = [], []
            if token in day_names:
                while (
                    days
                    and previous_token in "—–-"
                    and days[-1] != day_names.index(token)
                ):
                    days.append((days[-1] + 1) % 7)
                days.append(day_names.index(token))
            elif token not in ":;—–-":
                days = []
        previous_token = token


def _parse_weekly_schedule(page):
    visible_texts = [node.text for node in page.dom.nodes if node.kind == "text"]
    schedule_pattern = re.compile("(?i):|пн|вт|ср|чт|пт|сб|вс|круглосуточно|выходной")
    clauses = list(
        _parse_hours_clauses(";".join(filter(schedule_pattern.search, visible_texts)))
    )
    default = clauses[0][1] if clauses and not clauses[0][0] else []
    return [
        first((shifts for days, shifts in clauses if day in days), default)
        for day in range(7)
    ]


def _open_minutes(schedule):
    """Return the minutes of the week covered by any shift, as offsets from Monday 00:00."""
    shifts = ((day, *shift) for day, shifts in enumerate(schedule) for shift in shifts)
    return {
        (day * 1440 + n) % 10080
        for day, opens, closes in shifts
        for n in range(opens, closes)
    }


def opening_hours(tables):
    for place, pages in pages_by_place(tables).items():
        for page, schedule in [
            (page, schedule)
            for page in pages
            if any(schedule := _parse_weekly_schedule(page))
        ][-1:]:
            opens, closes = zip(*sum(schedule, []))
            days = ",".join(
                str(day) for day, shifts in enumerate(schedule, 1) if shifts
            )
            hours = len(_open_minutes(schedule)) / 60
            yield place, page.file_id, days, min(opens), max(closes), hours


@cache
def _schedules_by_place(tables):
    """Return (page, schedule) pairs from both page tables for each place with hours, oldest first."""
    combined = Tables(tables.folder)
    combined.page_files = tables.page_files + tables.hours_pages
    pages = (page for pages in pages_by_place(combined).values() for page in pages)
    page_schedules = [
        (page, schedule)
        for page in pages
        if any(schedule := _parse_weekly_schedule(page))
    ]
    return group_by(page_schedules, lambda pair: pair[0].place_id)


def weekly_timetables(tables):
    for place, (*_, (page, schedule)) in _schedules_by_place(tables).items():
        indexed = enumerate(sorted(_open_minutes(schedule)))
        for (day, _), run in groupby(
            indexed, lambda pair: (pair[1] // 1440, pair[1] - pair[0])
        ):
            minutes = [minute % 1440 for _, minute in run]
            yield place, page.file_id, day + 1, minutes[0], minutes[-1] + 1


def open_places_by_hour(tables):
    open_minute_sets = [
        _open_minutes(history[-1][1])
        for history in _schedules_by_place(tables).values()
    ]
    for hour in range(168):
        hour_minutes = set(range(60 * hour, 60 * hour + 60))
        if any(
            overlaps := [len(hour_minutes & minutes) for minutes in open_minute_sets]
        ):
            open_at_start = sum(60 * hour in minutes for minutes in open_minute_sets)
            yield hour // 24 + 1, hour % 24, open_at_start, overlaps.count(60), sum(
                overlaps
            ) / 60


def hours_changes(tables):
    for place, history in _schedules_by_place(tables).items():
        for (old, before), (new, after) in pairwise(
            (p, _open_minutes(schedule)) for p, schedule in history
        ):
            if changed_days := ",".join(
                sorted({str(minute // 1440 + 1) for minute in before ^ after})
            ):
                hours = len(before) / 60, len(after) / 60
                yield place, new.file_id, new.saved_at, old.file_id, changed_days, *hours


def _distance_metres(a, b):
    unit_vectors = [
        (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
        for lon, lat in (map(math.radians, a), map(math.radians, b))
    ]
    return round(2 * 6_371_000 * math.asin(min(math.dist(*unit_vectors) / 2, 1)))


def nearby_competitors(tables):
    coords = {place: point for place, _, *point in place_coordinates(tables)}
    ratings = {place.place_id: place.rating for place in master(tables)}
    categories = {
        p.place_id: set((p.categories or "кафе").lower().split(", "))
        for p in master(tables)
    }
    for place, point in coords.items():
        candidates = (
            other
            for other in coords.keys() - {place}
            if abs(coords[other][1] - point[1]) < 0.01
        )
        nearby = [
            (dist, other)
            for other in candidates
            if (dist := _distance_metres(point, coords[other])) <= 500
        ]
        competitors = [
            (dist, other)
            for dist, other in nearby
            if categories[other] & categories[place]
        ]
        competitor_ratings = [
            ratings[other] for _, other in competitors if ratings[other] is not None
        ]
        higher_rated = (
            None
            if ratings[place] is None
            else sum(r > ratings[place] for r in competitor_ratings)
        )
        yield place, len(nearby), len(competitors), higher_rated, *min(
            competitors, default=(None, None)
        )[::-1]


def crawl_diff(tables):
    pages_by_crawl = group_by(readable(tables), lambda page: page.crawl_id)
    for crawls in group_crawls_by_search(
        crawl for crawl in tables.crawls if crawl.kind == "saved"
    ):
        for earlier, later in pairwise(crawl.crawl_id for crawl in crawls):
            old, new = (
                {p.place_id: vars(p) for p in pages_by_crawl[crawl_id]}
                for crawl_id in (earlier, later)
            )
            for place in (old.keys() | new.keys()) - {None}:
                if place not in old or place not in new:
                    yield later, place, earlier, (
                        "added" if place in new else "removed"
                    ), None
                elif changed_fields := [
                    n for n in TRACKED_FIELDS.split() if old[place][n] != new[place][n]
                ]:
                    yield later, place, earlier, "changed", ",".join(changed_fields)


def _extract_contacts(page):
    hrefs = page.dom.hrefs
    external_hrefs = [
        href
        for href in hrefs
        if "zorvia" not in href and "fotolenta.example" not in href
    ]
    return (
        re.sub("[^0-9]", "", page.phone or ""),
        first(
            h[7:].partition("?")[0].strip().lower()
            for h in hrefs
            if h.startswith("mailto:")
        ),
        first(
            href for href in external_hrefs if href.startswith(("http://", "https://"))
        ),
        first(href for href in hrefs if "fotolenta.example" in href),
    )


def contact_directory(tables):
    for place, pages in pages_by_place(tables).items():
        yield place, *(
            first(filter(None, column))
            for column in zip(*map(_extract_contacts, reversed(pages)))
        )


def review_growth(tables):
    for place, pages in pages_by_place(tables).items():
        snapshots = {
            p.saved_at.date().replace(day=1): p for p in pages if p.reviews is not None
        }
        for previous, month in pairwise([None, *snapshots]):
            delta = previous and snapshots[month].reviews - snapshots[previous].reviews
            yield place, month, snapshots[month].reviews, snapshots[
                month
            ].rating, previous, delta


def stream_rating_changes(tables):
    for place, pages in pages_by_place(tables).items():
        rated_pages = [page for page in pages if page.rating is not None]
        runs = [list(run) for _, run in groupby(rated_pages, lambda page: page.rating)]
        for run in runs[-1:]:
            previous_rating = first(
                previous_run[0].rating for previous_run in runs[-2:-1]
            )
            yield place, run[0].rating, previous_rating, run[0].saved_at, run[
                -1
            ].saved_at


def refresh_url_list(tables):
    urls = {
        place: url
        for *_, url, place in get_link_occurrences(tables)
        if place is not None
    }
    saved_at = {place.place_id: place.saved_at for place in master(tables)}
    as_of = max((page.captured_at for page in tables.listing_pages), default=None)
    stale = [
        place
        for place in urls.keys() & saved_at
        if as_of - saved_at[place] > timedelta(days=30)
    ]
    queue = sorted(urls.keys() - saved_at) + sorted(
        stale, key=lambda place: (saved_at[place], place)
    )
    for position, place in enumerate(queue, 1):
        yield position, place, urls[place], saved_at.get(place), (
            "stale" if place in saved_at else "new"
        )


def city_summary(tables):
    def compute_stats(places):
        non_null_counts = [
            len(_non_null_values(places, name))
            for name in ("phone", "rating", "avg_check")
        ]
        page_count = sum(place.page_count for place in places)
        return (
            len(places),
            page_count,
            *non_null_counts,
            _aggregate_non_null(fmean, places, "rating"),
        )

    by_city = group_by(master(tables), lambda place: place.city_id)
    for city in tables.cities:
        yield "city", city.city_id, city.city_name, *compute_stats(
            by_city.pop(city.city_id, [])
        )
    if by_city:
        yield "unknown", None, None, *compute_stats(sum(by_city.values(), []))
    yield "all", None, None, *compute_stats(master(tables))


def _group_by_category(tables):
    exploded_places = [
        SimpleNamespace(**vars(place), category=category)
        for place in master(tables)
        if place.city_id is not None
        for category in set((place.categories or "кафе").lower().split(", "))
    ]
    return group_by(
        exploded_places, lambda place: (place.city_id, place.category)
    ).items()


def category_stats(tables):
    for key, places in _group_by_category(tables):
        means = (
            _aggregate_non_null(fmean, places, name) for name in ("rating", "reviews")
        )
        yield *key, len(places), *means, _aggregate_non_null(
            median, places, "avg_check"
        )


def top_places(tables):
    for key, places in _group_by_category(tables):
        rated = [place for place in places if place.rating is not None]
        rated.sort(
            key=lambda place: (
                -place.rating,
                -or_else(place.reviews, -1),
                place.place_id,
            )
        )
        for rank, place in enumerate(rated[:10], 1):
            yield *key, rank, *values(place, "place_id name rating reviews")


def place_networks(tables):
    contacts = list(contact_directory(tables))
    components = {row[0]: {row[0]} for row in contacts}
    contact_entries = [
        (index, row[index], row[0])
        for row in contacts
        for index in (1, 2)
        if row[index]
    ]
    for matching_entries in group_by(contact_entries, lambda entry: entry[:2]).values():
        merged = set().union(*(components[place] for *_, place in matching_entries))
        components.update(dict.fromkeys(merged, merged))
    return [
        (place, min(members), len(members)) for place, members in components.items()
    ]


def _build_link_graph(tables):
    return {
        place: {place_of(href) for page in pages for href in page.dom.hrefs}
        - {None, place}
        for place, pages in pages_by_place(tables).items()
    }


def link_discovery_depth(tables):
    links = _build_link_graph(tables)
    queue = list(
        {link[5] for link in get_link_occurrences(tables) if link[2] == 1} - {None}
    )
    depth = dict.fromkeys(queue, 0)
    for place in queue:
        for target in links.get(place, ()):
            if target not in depth:
                depth[target] = depth[place] + 1
                queue.append(target)
    places = set().union(depth, links, *links.values())
    return [(place, depth.get(place), place in links) for place in places]


def page_rank(links, iterations=20, damping=0.85):
    nodes = set().union(links, *links.values())
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not links.get(node))
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for source, targets in links.items():
            for target in targets:
                contributions[target] += scores[source] / len(targets)
        scores = {
            node: (1 - damping) / len(nodes) + damping * contributions[node]
            for node in nodes
        }
    return scores


def place_link_rank(tables):
    in_degree = Counter(
        target for targets in _build_link_graph(tables).values() for target in targets
    )
    return [
        (place, in_degree[place], score)
        for place, score in page_rank(_build_link_graph(tables)).items()
    ]


def similar_places(tables):
    def extract_trigrams(place):
        raw = f"{place.name} {place.address}".lower()
        text = " ".join(
            "".join(c if c.isalpha() or c.isdecimal() else " " for c in raw).split()
        )
        return {text[start : start + 3] for start in range(len(text) - 2)}

    candidates = [
        p for p in master(tables) if None not in (p.city_id, p.name, p.address)
    ]
    for city, places in group_by(candidates, lambda place: place.city_id).items():
        trigrams = {place.place_id: extract_trigrams(place) for place in places}
        for a, b in combinations(sorted(trigrams), 2):
            intersection_size = len(trigrams[a] & trigrams[b])
            union_size = len(trigrams[a]) + len(trigrams[b]) - intersection_size
            if intersection_size and 5 * intersection_size >= 4 * union_size:
                yield a, b, city, intersection_size / union_size


def place_master_merged(tables):
    requests = sorted(tables.fetch_log, key=lambda row: (row.fetched_at, row.fetch_id))
    id_pairs = [(place_of(row.url), place_of(row.final_url)) for row in requests]
    redirects = {a: b for a, b in id_pairs if None not in (a, b) and a != b}
    components = {}
    for a, b, *_ in [*redirects.items(), *similar_places(tables)]:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))

    columns = "place_id file_id city_id name address phone rating reviews photos avg_check categories"
    venues = group_by(
        master(tables), lambda p: min(components.get(p.place_id, [p.place_id]))
    )
    for members in venues.values():
        ids = sorted(place.place_id for place in members)
        latest = max(members, key=lambda place: (place.saved_at, place.file_id))
        first_seen = min(_non_null_values(members, "first_seen"))
        page_count = sum(_non_null_values(members, "page_count"))
        crawl_stats = first_seen, latest.saved_at, page_count
        yield ids[0], ",".join(map(str, ids)), len(ids), *values(
            latest, columns
        ), *crawl_stats
