"""Unicode-aware text helpers. They return null for "not found" and never raise in ANSI mode."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def sql_string(value: str) -> str:
    """Quote and escape `value` as a Spark SQL string literal."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"


def any_word_pattern(words: Iterable[str]) -> str:
    """Build a regex that matches any of `words` literally. It never matches if `words` is empty."""
    return "(?:" + ("|".join(map(re.escape, words)) or "(?!)") + ")"


def trimmed(text: Column | str) -> Column:
    """Trim Unicode whitespace. Spark's built-in `trim` only strips ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    # Avoid `nullif`: in a conditional branch it evaluates its argument twice per nesting level.
    return F.get(F.array_remove(F.array(text), ""), 0)


def without(text: Column | str, fragment: str) -> Column:
    """Remove every occurrence of `fragment`."""
    return F.replace(text, F.lit(fragment))


def remove_whitespace(text: Column | str) -> Column:
    return F.translate(text, WHITE_SPACE, "")


def single_spaced(text: Column | str) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def first_group(text: Column | str, pattern: str) -> Column:
    """Extract group 1 of the first Unicode-aware regex match, or null if it is missing or empty."""
    return null_if_empty(F.regexp_extract(text, f"(?U){pattern}", 1))


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, replace each non-alphanumeric sequence with one space, and trim."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", " "))


def whole_number(text: Column | str) -> Column:
    """Parse ASCII digits as BIGINT. Return null for any other input or on overflow."""
    return first_group(text, r"\A([0-9]+)\z").try_cast("bigint")


def decimal_number(text: Column | str) -> Column:
    """Parse ASCII digits with an optional decimal point or comma as a finite DOUBLE."""
    digits = first_group(F.translate(text, ",", "."), r"\A([0-9]+(?:\.[0-9]+)?)\z")
    return F.nullif(digits.try_cast("double"), F.lit(float("inf")))


def parse_amount(text: Column | str, currency: str) -> Column:
    """Parse a count or price such as '2 500' as BIGINT, ignoring whitespace and `currency`."""
    return whole_number(without(remove_whitespace(text), currency))
