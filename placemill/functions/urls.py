"""Column functions for URLs, place ids and the filenames of saved pages."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from placemill.functions.text import first_group
from placemill.settings import Site

_SCHEME = r"\A[A-Za-z][A-Za-z0-9+.-]*:"
_ORIGIN = rf"{_SCHEME}//[^/?#]+"

# The common case: a root-relative path in which no segment starts with a dot.
_PLAIN_PATH = r"\A(?!//)(?:/(?!\.)[^/]*+)++\z"


def place_id_of(url: Column | str, site: Site) -> Column:
    """Extract the place id right after the URL's first link marker; null if missing or on overflow."""
    return first_group(url, re.escape(site.link_marker) + "([0-9]*)").try_cast("bigint")


def page_filename(list_id: Column | str, site: Site) -> Column:
    """Build the filename of a list entry's page, zero-padding the id to at least four digits."""
    return F.format_string("%s%04d.html", F.lit(site.file_prefix), list_id)


def parse_filename_id(filename: Column | str, site: Site) -> Column:
    """Extract the list id from a saved page's filename, or null for any other file."""
    pattern = rf"\A{re.escape(site.file_prefix)}([0-9]+)\.html\z"
    return first_group(filename, pattern).try_cast("bigint")


def url_host(url: Column | str) -> Column:
    """Return the lowercased URL authority, including any user info and port, or null if missing."""
    return F.lower(first_group(url, rf"(?:{_SCHEME}|\A)//([^/?#]*)"))


def url_path_segments(url: Column | str) -> Column:
    """Return the non-empty path segments after the URL's authority, without normalizing them."""
    path = _extract_part(url, rf"(?:{_SCHEME}|\A)//[^/?#]*+([^?#]*)")
    return F.array_remove(F.split(path, "/"), "")


def resolve_url(href: Column | str, page_url: Column | str) -> Column:
    """Resolve `href` against `page_url` per RFC 3986 section 5.2, with no other normalization.

    `href` is returned unchanged if it has a scheme, or if `page_url` lacks a scheme and host.
    """
    origin = _extract_part(page_url, f"({_ORIGIN})")
    base_path = _extract_part(page_url, rf"{_ORIGIN}+([^?#]*)/")
    absolute_url = (
        F.when(
            _matches(href, r"\A//"),
            F.concat(_extract_part(page_url, f"({_SCHEME})"), href),
        )
        .when(_matches(href, r"\A/"), F.concat(origin, href))
        .otherwise(F.concat(origin, base_path, F.lit("/"), href))
    )
    return (
        F.when(_matches(href, _PLAIN_PATH), F.concat(origin, href))
        .when(_matches(href, _SCHEME) | ~_matches(page_url, _ORIGIN), F.concat(href))
        .when(
            _matches(href, r"\A\?"), F.concat(_extract_part(page_url, "([^?#]*)"), href)
        )
        .when(
            _matches(href, r"\A(#|\z)"),
            F.concat(_extract_part(page_url, "([^#]*)"), href),
        )
        .when(
            _matches(F.concat_ws("/", page_url, href), r"/\."),
            _remove_dot_segments(absolute_url),
        )
        .otherwise(absolute_url)
    )


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_replace(path, r"/[^/]*\z", ""))
            .when(segment == ".", path)
            .otherwise(F.concat_ws("/", path, segment))
        )

    def normalize_url(absolute_url: Column) -> Column:
        origin, path, suffix = (
            F.regexp_extract(
                absolute_url, rf"(?s)({_SCHEME}//[^/?#]*)([^?#]*)(.*)", group
            )
            for group in (1, 2, 3)
        )
        # A path ending in a dot segment refers to a directory, so it keeps a trailing slash.
        terminated_path = F.regexp_replace(path, r"(/\.\.?)\z", "$1/")
        segments = F.regexp_extract_all(terminated_path, F.lit("/([^/]*)"))
        return F.concat(origin, F.aggregate(segments, F.lit(""), apply_segment), suffix)

    return F.get(F.transform(F.array(url), normalize_url), 0)


def _matches(text: Column | str, pattern: str) -> Column:
    return F.regexp_like(text, F.lit(pattern))


def _extract_part(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract(text, pattern, 1)
