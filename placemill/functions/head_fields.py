"""Fields extracted from a place page's title, meta tags, and phone and canonical links."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from placemill.functions.selectors import (
    Field,
    combine,
    element,
    equals,
    first_of,
    has_token,
    source_match,
    starts_with,
)
from placemill.functions.text import (
    parse_amount,
    any_word_pattern,
    decimal_number,
    first_group,
    null_if_empty,
    trimmed,
    without,
)
from placemill.functions.urls import place_id_of
from placemill.settings import Site

NUMERIC_FIELDS = ("rating", "reviews", "photos", "avg_check")

DESCRIPTION_TAG = element("meta", name=equals("description"))
OG_TAG = element("meta", property=equals("og:description"))

# Matches og:description in the raw HTML, for pages where it is not parsed as an element.
_RAW_OG_PATTERN = r"""property=["']og:description["']\s+content=["']([^"']+)["']"""

_COORDINATE_PATTERN = r"(-?[0-9]+(?:\.[0-9]+)?)"


def title_fields(site: Site) -> dict[str, Field]:
    """Extract the name and address from a title like 'name, type, street, house, city — site'."""
    parts = element("title").text().then(_normalize_title, site)
    return {
        "name": parts.then(F.substring_index, ",", 1).then(null_if_empty),
        "address": parts.then(_extract_title_address, site),
    }


def _normalize_title(title: Column, site: Site) -> Column:
    """Strip the site suffix, trim each comma-separated part, and rejoin the parts with ', '."""
    stripped_title = F.regexp_replace(
        title, rf"(?isU)\A(.*)[—–-]\s*{re.escape(site.title_suffix)}\z", "$1"
    )
    return F.array_join(F.transform(F.split(stripped_title, ","), trimmed), ", ")


def _extract_title_address(parts: Column, site: Site) -> Column:
    """Extract the address from the title parts that follow the name.

    Start at the first part containing an address keyword, or fall back to at most the last two.
    """
    from_address_word = rf".*?, (?=[^,]*?{any_word_pattern(site.address_words)})"
    last_two_after_name = r".*?, (?=(?:[^,]*+, )?[^,]*+\z)"
    return first_group(
        parts, rf"(?is)\A(?:{from_address_word}|{last_two_after_name})(.*)"
    )


def description_fields(site: Site) -> dict[str, Field]:
    """Extract the numeric fields and categories from the meta description as strings."""
    text = DESCRIPTION_TAG.attr("content")
    return {
        **_raw_numeric_fields(
            text, site.spaced_reviews_pattern, site.spaced_bill_pattern, site
        ),
        "categories": text.then(_extract_categories, site),
    }


def og_fields(site: Site) -> dict[str, Field]:
    """Extract the numeric fields from og:description as strings, and record where it was found."""
    in_element = OG_TAG.attr("content").then(null_if_empty)
    in_source = source_match(_RAW_OG_PATTERN)
    text = first_of(in_element, in_source)
    return {
        "og_source": combine(og_source, in_element, in_source),
        **_raw_numeric_fields(text, site.reviews_pattern, site.bill_pattern, site),
    }


def og_source(in_element: Column, in_source: Column) -> Column:
    return (
        F.when(F.isnotnull(in_element), "element")
        .when(F.isnotnull(in_source), "raw")
        .otherwise("none")
    )


def _raw_numeric_fields(
    text: Field, reviews_pattern: str, bill_pattern: str, site: Site
) -> dict[str, Field]:
    def extract_digits(pattern: str) -> Field:
        return text.then(first_group, pattern).then(without, " ")

    return {
        "rating": text.then(first_group, site.rating_pattern).then(
            F.translate, ",", "."
        ),
        "reviews": extract_digits(reviews_pattern),
        "photos": extract_digits(site.photos_pattern),
        "avg_check": extract_digits(bill_pattern).then(
            lambda n: F.concat(n, F.lit(f" {site.currency}"))
        ),
    }


def _extract_categories(description: Column, site: Site) -> Column:
    categories_text = first_group(description, site.categories_pattern)
    names = F.regexp_extract_all(
        categories_text, F.lit(r"(?U)([^,\s](?:[^,]*[^,\s])?)")
    )
    return null_if_empty(F.array_join(F.slice(names, 1, site.max_categories), ", "))


def raw_head_fields(site: Site) -> dict[str, Field]:
    """Return all head fields as strings, preferring og:description for numeric values."""
    og = og_fields(site)
    description = description_fields(site)
    phone_link = element("a", href=starts_with("tel:")).attr("href")
    canonical_link = element("link", rel=has_token("canonical")).attr("href")
    return {
        **title_fields(site),
        "phone": phone_link.then(without, "tel:").then(trimmed).then(null_if_empty),
        **{name: first_of(og[name], description[name]) for name in NUMERIC_FIELDS},
        "categories": description["categories"],
        "canonical_url": canonical_link.then(null_if_empty),
    }


def typed_head_fields(site: Site) -> dict[str, Field]:
    """Return all head fields with numeric values parsed, plus `place_id` from the canonical URL."""
    raw_fields = raw_head_fields(site)
    return {
        "place_id": raw_fields["canonical_url"].then(place_id_of, site),
        **raw_fields,
        **{
            name: raw_fields[name].then(fact_number, name, site)
            for name in NUMERIC_FIELDS
        },
    }


def fact_number(text: Column | str, fact: str, site: Site) -> Column:
    """Parse the value of one of `NUMERIC_FIELDS`; return null if it doesn't fit the target type."""
    return (
        decimal_number(text) if fact == "rating" else parse_amount(text, site.currency)
    )


def map_coordinates() -> Field:
    """Extract the longitude and latitude of the preview map's centre, or null if invalid."""
    return (
        element("meta", property=equals("og:image"))
        .attr("content")
        .then(_parse_map_centre)
    )


def _parse_map_centre(image_url: Column) -> Column:
    centre = F.regexp_extract(image_url, "[?&]center=([^&#]*)", 1)
    pair_pattern = rf"\A{_COORDINATE_PATTERN}(?:,|%2[Cc]){_COORDINATE_PATTERN}\z"
    longitude, latitude = (
        null_if_empty(F.regexp_extract(centre, pair_pattern, group)).try_cast("double")
        for group in (1, 2)
    )
    return F.when(
        (F.abs(longitude) <= 180) & (F.abs(latitude) <= 90),
        F.struct(longitude.alias("longitude"), latitude.alias("latitude")),
    )
