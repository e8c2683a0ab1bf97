"""Fields extracted from the body of a place page."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from placemill.functions.selectors import (
    Field,
    block,
    contains,
    element,
    first_of,
    matches,
    mentions,
    starts_with,
    string,
)
from placemill.functions.text import (
    any_word_pattern,
    first_group,
    null_if_empty,
    trimmed,
    without,
)
from placemill.settings import Site

MAX_PRICE_LENGTH = 50
MAX_ABOUT_LENGTH = 200

HEADING = element("h1").text()

# Patterns for stripping tags from a raw heading. They differ on a lone '<', as in 'a < b</span>'.
# Group 1 captures text to keep: consuming an unclosed tail at once avoids a rescan for each '<'.
DOWNLOADER_TAG_PATTERN = r"<[^>]++>|(<[^>]++\z)"
COLLECTOR_TAG_PATTERN = "<[^<]+?>()"

# Only try the first '<h1': if it does not start a complete heading, no later one can.
_RAW_HEADING_PATTERN = r"(?is)\A(?>.*?<h1)[^>]*+>(.*?)</h1>"


def extract_raw_heading(html: Column | str, tag_pattern: str, site: Site) -> Column:
    """Extract the first h1 as a quick page name, without parsing HTML or decoding entities."""
    heading_html = F.get(F.regexp_extract_all(html, F.lit(_RAW_HEADING_PATTERN)), 0)
    heading = trimmed(F.regexp_replace(heading_html, tag_pattern, "$1"))
    return F.coalesce(heading, F.lit(site.unknown_name))


def rating_price_fields(site: Site) -> dict[str, Field]:
    has_review_count = matches(
        rf"(?i)\d\s*{any_word_pattern(site.review_words)}", site.review_words
    )
    return {
        "rating": block(*site.rating_classes)
        .text()
        .then(first_group, r"(\d+[.,]\d+|\d+)"),
        "reviews": string(has_review_count).text().then(first_group, r"(\d+)"),
        "price": string(mentions(*site.price_words)).text().head(MAX_PRICE_LENGTH),
        "category": block(*site.category_classes).text(),
    }


def opening_hours_rules(site: Site) -> list[Field]:
    """Return the extraction rules for opening hours, in priority order."""
    return [
        string(mentions(*site.always_open_words)).text(),
        string(mentions(*site.weekday_words)).text(),
        block(*site.schedule_classes).text(),
    ]


def address_markup_rules(site: Site) -> list[Field]:
    """Return the markup-based extraction rules for the address, in priority order."""
    return [
        element("a", href=contains(site.directions_marker)).text(),
        block(*site.address_classes).text(),
    ]


def street_lines(site: Site) -> Field:
    """Extract strings that mention a street, as address candidates for `find_city_street_line`."""
    return string(mentions(*site.street_words)).all_texts()


def find_city_street_line(
    lines: Column | str, city_name: Column | str, site: Site
) -> Column:
    """Return the first entry matching 'city, … street' on one line; null if the city is unknown."""
    escaped_city = F.regexp_replace(city_name, r"\p{Punct}", r"\\$0")
    pattern = F.concat(
        F.lit("(?iUd)"),
        escaped_city,
        F.lit(f",.*{any_word_pattern(site.street_words)}"),
    )
    return F.get(F.filter(lines, lambda line: F.regexp_like(line, pattern)), 0)


def first_rule(*answers: Column) -> Column:
    """Return the 1-based index of the first non-null rule result."""
    return F.coalesce(
        *(F.when(F.isnotnull(result), n) for n, result in enumerate(answers, 1))
    )


def phone_number() -> Field:
    """Extract the first tel: link's number without punctuation, falling back to the link text."""
    link = element("a", href=contains("tel:"))
    digits = link.attr("href").then(without, "tel:").then(F.translate, "+-() ", "")
    return first_of(digits.then(null_if_empty), link.text())


def external_link(*excluded_hosts: str) -> Field:
    """Extract the first HTTP(S) link URL that contains none of `excluded_hosts`."""
    is_external = starts_with("http://", "https://").unless(contains(*excluded_hosts))
    return element("a", href=is_external).attr("href")


def social_link(site: Site) -> Field:
    return element("a", href=contains(site.social_host)).attr("href")


def email_address() -> Field:
    """Extract the first mailto: link's address, lowercased and without query parameters."""
    href = element("a", href=starts_with("mailto:")).attr("href")
    address = href.then(first_group, r"\Amailto:([^?]*)")
    return address.then(trimmed).then(F.lower).then(null_if_empty)


def about_text(site: Site) -> Field:
    return block(*site.about_classes).text()


def extra_fields(site: Site) -> dict[str, Field]:
    """Return the default fields to extract when reparsing pages."""
    return {
        "name": HEADING,
        "email": element("a", href=contains("mailto:"))
        .attr("href")
        .then(without, "mailto:"),
        "social_url": social_link(site),
        "description": about_text(site).head(MAX_ABOUT_LENGTH),
    }
