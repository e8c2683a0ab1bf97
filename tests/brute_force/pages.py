"""Reference implementations of the jobs that parse saved pages and build tables from them."""

import math
import re
from collections import Counter
from datetime import timedelta
from functools import cache
from types import SimpleNamespace

from tests.brute_force.dom import first, first_text, parse
from tests.support import group_by

NOT_GIVEN = "Не указано"
UNKNOWN = "Неизвестно"
NO_RATING = "Нет рейтинга"
NUMERIC_FIELDS = ("rating", "reviews", "photos", "avg_check")

# Keywords that mark the start of an address in a page title.
ADDRESS_KEYWORD_PATTERN = re.compile(
    "улица|проспект|переулок|бульвар|шоссе|тупик|микрорайон|мкр|район|квартал|площадь|набережная"
    r"|аллея|проезд|жилой комплекс|жк|ул\.|пр\.|пр-т|көшесі|даңғылы|шағын ауданы"
)


def group(pattern, text):
    match = re.search(pattern, text or "")
    return match and match[1]


def parse_bigint(digits):
    return (
        int(digits)
        if re.fullmatch("[0-9]+", digits or "") and int(digits) < 2**63
        else None
    )


def place_of(url):
    return parse_bigint(group("/firm/([0-9]*)", url))


def parse_file_number(filename):
    return parse_bigint(group(r"\Acafe_([0-9]+)\.html\Z", filename))


def number(field, text):
    cleaned = re.sub(r"\s|тнг", "", text or "").replace(",", ".")
    if field != "rating":
        return parse_bigint(cleaned)
    return (
        float(cleaned)
        if cleaned and cleaned.isascii() and math.isfinite(float(cleaned))
        else None
    )


def or_else(value, default):
    return default if value is None else value


def decode_content(file):
    try:
        return None if file.content is None else file.content.decode()
    except UnicodeDecodeError:
        return None


def _extract_numeric_fields(text, digits, currencies):
    patterns = {
        "rating": r"[Оо]ценка\s*(\d+[.,]\d+)",
        "reviews": rf"({digits})\s*отзыв",
        "photos": r"(\d+)\s*фото",
        "avg_check": rf"[Чч]ек\s*({digits})\s*(?:{currencies})",
    }
    translation_table = str.maketrans(",", ".", " ")
    matches = {name: group(pattern, text) for name, pattern in patterns.items()}
    return {
        name: value
        and value.translate(translation_table) + " тнг" * (name == "avg_check")
        for name, value in matches.items()
    }


def parse_page_metadata(html, **columns):
    """Parse a page and extract place fields from its title, meta tags and links."""
    page = SimpleNamespace(html=html, dom=parse(html), **columns)
    title = re.sub(r"(?i)[—–-]\s*Зорвия\Z", "", first_text(page.dom.all("title")) or "")
    name, *rest = map(str.strip, title.split(","))
    start = first(
        (
            n
            for n, part in enumerate(rest)
            if ADDRESS_KEYWORD_PATTERN.search(part.lower())
        ),
        -2,
    )
    page.name, page.address = name or None, ", ".join(rest[start:]) or None

    description = get_meta_content(page, "name", "description")
    page.described = _extract_numeric_fields(description, r"\d+(?:\s+\d+)*", "тнг|тг|₸")
    category_text = group(r"(?i)как доехать\.\s*([^.]+)", description) or ""
    page.categories = (
        ", ".join([*filter(None, map(str.strip, category_text.split(",")))][:5]) or None
    )

    raw = group(r"""property=["']og:description["']\s+content=["']([^"']+)["']""", html)
    sources = {
        "element": get_meta_content(page, "property", "og:description"),
        "raw": raw,
    }
    page.og_source = first((name for name, text in sources.items() if text), "none")
    page.og = _extract_numeric_fields(sources.get(page.og_source), r"\d+", "тнг|тг")

    page.texts = {
        name: page.og[name] or page.described[name] for name in NUMERIC_FIELDS
    }
    vars(page).update({name: number(name, text) for name, text in page.texts.items()})
    phone_href = first((href for href in page.dom.hrefs if href.startswith("tel:")), "")
    page.phone = phone_href.replace("tel:", "").strip() or None
    canonical_links = page.dom.all(
        "link", lambda link: "canonical" in link["rel"].split()
    )
    page.canonical_url = first(link["href"] for link in canonical_links) or None
    page.place_id = place_of(page.canonical_url)
    return page


def get_meta_content(page, attribute, value):
    return first(
        tag["content"] for tag in page.dom.all("meta") if tag[attribute] == value
    )


@cache
def readable(tables):
    files = sorted(tables.page_files, key=lambda file: (file.saved_at, file.file_id))
    return [
        parse_page_metadata(decode_content(file), **vars(file))
        for file in files
        if decode_content(file) is not None
    ]


def values(record, names):
    return tuple(getattr(record, name) for name in names.split())


def find_matching_text(page, pattern):
    return first(
        text for text in page.dom.strings if re.search(pattern, text, re.IGNORECASE)
    )


@cache
def _city_names_by_crawl(tables):
    city_names = {city.city_id: city.city_name for city in tables.cities}
    return {crawl.crawl_id: city_names.get(crawl.city_id) for crawl in tables.crawls}


def _first_rule_match(*results):
    return first(
        ((value, n) for n, value in enumerate(results, 1) if value is not None),
        (None, None),
    )


def extract_body_address(tables, page):
    city = _city_names_by_crawl(tables).get(page.crawl_id)
    return _first_rule_match(
        first_text(page.dom.all("a", lambda link: "directions" in link["href"])),
        first_text(page.dom.divs("address")),
        city
        and find_matching_text(
            page, re.escape(city) + ",.*(улица|проспект|микрорайон)"
        ),
    )


def extract_body_schedule(page):
    return _first_rule_match(
        find_matching_text(page, "круглосуточно"),
        find_matching_text(page, "пн|вт|ср|чт|пт|сб|вс"),
        first_text(page.dom.divs("schedule", "hours")),
    )


def extract_body_metrics(page):
    price = find_matching_text(page, "средний чек|₸")
    return SimpleNamespace(
        rating=group(r"(\d+[.,]\d+|\d+)", first_text(page.dom.divs("rating"))),
        reviews=group(r"(\d+)", find_matching_text(page, r"\d\s*отзыв")),
        price=price and price[:50],
        category=first_text(page.dom.divs("rubric", "category")),
    )


def html_nodes(tables):
    for page in readable(tables):
        for pos, node in enumerate(page.dom.nodes, 1):
            kind = node.kind.replace("code", "text")
            attrs = map(node.attrs.get, ["class", "href"])
            yield page.file_id, pos, kind, node.tag, *attrs, node.text


def _extract_node_matches(node):
    """Return the value each search extracts from a node, or None where it does not match."""
    href = node["href"] if node.tag == "a" else ""
    text = node.text
    is_about = node.tag == "div" and re.search("(?i)description|about", node["class"])
    is_og = node.tag == "meta" and node["property"] == "og:description"
    return {
        "name": text if node.tag == "h1" else None,
        "email": href.replace("mailto:", "") if "mailto:" in href else None,
        "social_url": href if "fotolenta.example" in href else None,
        "about": text[:200] if is_about else None,
        "og_text": node["content"] if is_og else None,
        "price": (
            text[:50] if not node.tag and re.search("(?i)средний чек|₸", text) else None
        ),
    }


def stored_node_search(tables):
    matches_by_file = {
        page.file_id: [*map(_extract_node_matches, page.dom.nodes)]
        for page in readable(tables)
    }
    for file in tables.page_files:
        for name in ("name", "email", "social_url", "about", "og_text", "price"):
            if (nodes := matches_by_file.get(file.file_id)) is None:
                yield file.file_id, name, "error", None, None, None
                continue
            hits = [
                (pos, node[name])
                for pos, node in enumerate(nodes, 1)
                if node[name] is not None
            ]
            yield file.file_id, name, "success", len(hits), *first(hits, (None, None))


def title_name_address(tables):
    return [values(page, "file_id name address") for page in readable(tables)]


def description_facts(tables):
    return [(p.file_id, *p.described.values(), p.categories) for p in readable(tables)]


def og_facts(tables):
    return [
        (page.file_id, page.og_source, *page.og.values()) for page in readable(tables)
    ]


def place_facts(tables):
    columns = "file_id crawl_id saved_at place_id name address phone rating reviews photos avg_check"
    return [
        values(page, f"{columns} categories canonical_url") for page in readable(tables)
    ]


def body_address_schedule(tables):
    return [
        (p.file_id, *extract_body_address(tables, p), *extract_body_schedule(p))
        for p in readable(tables)
    ]


def body_rating_price(tables):
    return [
        (page.file_id, *vars(extract_body_metrics(page)).values())
        for page in readable(tables)
    ]


def declared_fields_any_site(tables):
    for page in tables.pages:
        if page.html is None:
            yield page.page_id, "error", *[None] * 5
            continue
        dom = parse(page.html)
        links = [href for href in dom.hrefs if href.startswith("/")]
        title, heading, block = map(
            first_text, (dom.all("title"), dom.all("h1"), dom.divs("ad"))
        )
        block = block and block[:200]
        yield page.page_id, "success", title, heading, block, first(links), len(links)


def meta_tag_inventory(tables):
    for page in readable(tables):
        for position, tag in enumerate(page.dom.all("meta"), 1):
            if key := tag["property"] or tag["name"]:
                yield page.file_id, position, key, tag["content"][:100]


def meta_tag_report(tables):
    named_tag_counts = Counter(row[0] for row in meta_tag_inventory(tables))
    for page in readable(tables):
        text = get_meta_content(page, "property", "og:description")
        raw = group(r'property="og:description"\s+content="([^"]+)"', page.html)
        source = "element" if text is not None else "raw" if raw else "none"
        counts = len(page.dom.all("meta")), named_tag_counts[page.file_id]
        rating = group(r"Оценка\s*(\d+[.,]\d+)", text)
        yield page.file_id, *counts, source, or_else(text, raw), rating


def week_start(timestamp):
    return timestamp.date() - timedelta(days=timestamp.weekday())


def selector_drift(tables):
    selectors = {
        "title": lambda dom: dom.all("title"),
        "h1": lambda dom: dom.all("h1"),
        "description": lambda dom: dom.all(
            "meta", lambda tag: tag["name"] == "description"
        ),
        "og": lambda dom: dom.all(
            "meta", lambda tag: tag["property"] == "og:description"
        ),
        "address": lambda dom: dom.divs("address"),
        "rating": lambda dom: dom.divs("rating"),
        "schedule": lambda dom: dom.divs("schedule", "hours"),
        "category": lambda dom: dom.divs("rubric", "category"),
        "about": lambda dom: dom.divs("description", "about"),
    }
    for name, selector in selectors.items():
        previous_hit_rate = None
        for week, pages in group_by(
            readable(tables), lambda page: week_start(page.saved_at)
        ).items():
            hits = sum(bool(selector(page.dom)) for page in pages)
            yield week, name, len(pages), hits, hits / len(pages), previous_hit_rate
            previous_hit_rate = hits / len(pages)


def markup_census(tables):
    occurrences = [
        (node.tag, class_name, page)
        for page in readable(tables)
        for node in page.dom.all()
        for class_name in set(node["class"].split()) or {""}
    ]
    for key, rows in group_by(occurrences, lambda row: row[:2]).items():
        pages = [row[2] for row in rows]
        file_ids = {page.file_id for page in pages}
        yield *key, len(pages), len(file_ids), pages[0].saved_at, pages[-1].saved_at


def catalogue_tasks(tables):
    """Return (crawl_id, id, filename) for every task whose file exists."""
    file_keys = {(file.crawl_id, file.filename) for file in tables.page_files}
    crawls_with_metadata = {entry.crawl_id for entry in tables.page_metadata}
    tasks = [values(entry, "crawl_id id filename") for entry in tables.page_metadata]
    tasks += [
        (crawl, parse_file_number(name), name)
        for crawl, name in file_keys
        if crawl not in crawls_with_metadata
    ]
    return sorted(
        task for task in tasks if task[1] is not None and task[::2] in file_keys
    )


@cache
def by_file(tables):
    return {(page.crawl_id, page.filename): page for page in readable(tables)}


def catalogue_values(page):
    fields = page.name, page.address, page.phone, *page.texts.values(), page.categories
    defaults = UNKNOWN, NOT_GIVEN, NOT_GIVEN, NO_RATING, "0", "0", NOT_GIVEN, "Кафе"
    return *map(or_else, fields, defaults), page.canonical_url or ""


def build_catalogue(tables):
    for crawl_id, list_id, filename in catalogue_tasks(tables):
        if page := by_file(tables).get((crawl_id, filename)):
            yield crawl_id, list_id, *catalogue_values(page), filename


def stream_catalogue(tables):
    for page in readable(tables):
        if (list_id := parse_file_number(page.filename)) is not None:
            yield page.crawl_id, list_id, *catalogue_values(page), page.filename


def catalogue_csv_reload(tables):
    for row in build_catalogue(tables):
        texts_with_defaults = zip(row[2:5], (UNKNOWN, NOT_GIVEN, NOT_GIVEN))
        cleaned = [
            None if text == default else text for text, default in texts_with_defaults
        ]
        yield *row[:2], *cleaned, *map(number, NUMERIC_FIELDS, row[5:9]), row[9], row[
            10
        ] or None, row[11]


def catalogue_preview(tables):
    for crawl_id, rows in group_by(build_catalogue(tables), lambda row: row[0]).items():
        yield from (
            (crawl_id, position, *row[1:6]) for position, row in enumerate(rows[:5], 1)
        )


def _entries_with_pages(tables):
    for entry in tables.page_metadata:
        if page := by_file(tables).get((entry.crawl_id, entry.filename)):
            yield entry, page


def build_contact_table(tables):
    for entry, page in _entries_with_pages(tables):
        metrics = extract_body_metrics(page)
        phone_links = page.dom.all("a", lambda link: "tel:" in link["href"])
        fields = (
            first_text(page.dom.all("h1")),
            extract_body_address(tables, page)[0],
            first(
                re.sub("[-+() ]", "", a["href"].replace("tel:", "")) or a.text
                for a in phone_links
            ),
            or_else(metrics.rating, NO_RATING),
            or_else(metrics.reviews, "0"),
            extract_body_schedule(page)[0],
            or_else(metrics.category, "Кафе"),
            metrics.price,
            first(
                h
                for h in page.dom.hrefs
                if re.match("https?://", h) and "zorvia" not in h
            ),
        )
        filled_fields = [or_else(value, NOT_GIVEN) for value in fields]
        yield entry.crawl_id, entry.id, *filled_fields, entry.url, entry.filename, entry.collected_at


def reparse_extra_fields(tables):
    for entry, page in _entries_with_pages(tables):
        fields = (
            first_text(page.dom.all("h1")),
            first(
                href.replace("mailto:", "")
                for href in page.dom.hrefs
                if "mailto:" in href
            ),
            first(href for href in page.dom.hrefs if "fotolenta.example" in href),
            first(div.text[:200] for div in page.dom.divs("description", "about")),
        )
        yield entry.crawl_id, entry.id, *(
            or_else(v, NOT_GIVEN) for v in fields
        ), entry.filename


def catalogue_completeness(tables):
    table_specs = [
        (
            "catalogue",
            build_catalogue(tables),
            {"phone": 4, "rating": 5, "avg_check": 8},
        ),
        (
            "contacts",
            build_contact_table(tables),
            {"phone": 4, "rating": 5, "website": 10},
        ),
    ]
    for table, all_rows, columns in table_specs:
        for crawl_id, rows in group_by(all_rows, lambda row: row[0]).items():
            for name, column_index in columns.items():
                default = NO_RATING if name == "rating" else NOT_GIVEN
                populated_count = sum(row[column_index] != default for row in rows)
                yield crawl_id, table, name, len(
                    rows
                ), populated_count, populated_count / len(rows)


def page_validation(tables):
    entries = group_by(
        tables.page_metadata, lambda entry: (entry.crawl_id, entry.filename)
    )
    for file in tables.page_files:
        key = file.crawl_id, file.filename
        failures = {"unreadable": True}
        if page := by_file(tables).get(key):
            conflicting_ids = {place_of(entry.url) for entry in entries[key]} - {
                None,
                page.place_id,
            }
            failures = {
                **{
                    f"no_{n}": getattr(page, n) is None
                    for n in ("name", "address", "place_id")
                },
                "bad_number": any(
                    page.texts[n] and getattr(page, n) is None for n in NUMERIC_FIELDS
                ),
                "other_place": page.place_id is not None and conflicting_ids,
            }
        yield from (
            (file.file_id, check, file.crawl_id)
            for check in failures
            if failures[check]
        )


def parser_agreement(tables):
    def classify_agreement(head_value, body_value):
        if head_value is not None and body_value is not None:
            return 0 if head_value == body_value else 1
        return 2 if head_value is not None else 3 if body_value is not None else 4

    counts = {}
    for page in readable(tables):
        body_fields = {
            "name": first_text(page.dom.all("h1")) or None,
            "address": extract_body_address(tables, page)[0] or None,
            **{
                n: number(n, getattr(extract_body_metrics(page), n))
                for n in ("rating", "reviews")
            },
        }
        for name, value in body_fields.items():
            outcome_counts = counts.setdefault((page.crawl_id, name), [0] * 5)
            outcome_counts[classify_agreement(getattr(page, name), value)] += 1
    return [(*key, *outcome_counts) for key, outcome_counts in counts.items()]


def fact_conflicts(tables):
    for page in readable(tables):
        for name in NUMERIC_FIELDS:
            texts = page.og[name], page.described[name]
            og_value, description_value = (
                "".join((text or "").split()) for text in texts
            )
            if og_value and description_value and og_value != description_value:
                yield page.file_id, name, *texts, description_value.endswith(og_value)
