"""Detect and redact credentials using regex patterns and estimated guessing cost.

The base kinds are detected by pattern alone: `assign` is a long value assigned to a credential
name, `access` is a cloud access key and `hex` is a long hexadecimal string. Any other value in a
credential context is segmented by `guess_cost`. It is `strong` if it is expensive to guess, and
otherwise `weak` if it is used as a password. A password in quotes, directly after '=' or in a URL
is treated as a literal regardless of length. Ordinary words in a sentence, as in
"password: required", are treated as prose.

The scan runs per row in near-linear time and needs no shuffle.
"""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placemill.llm.guess_cost import GuessCostEstimator, read_vocabulary
from placemill.llm.rows import row_wise_arrow_udf, with_struct_fields
from placemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "strong", "weak")

STRONG_BITS = 45.0

_IGNORE_CASE = re.IGNORECASE | re.ASCII
_ASSIGNMENT = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

# (kind, pattern that captures the secret, minimum secret length)
_BASE_PATTERNS = (
    ("assign", re.compile(_ASSIGNMENT, _IGNORE_CASE), 12),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    ("hex", re.compile(r"([0-9a-f]{16,})"), 16),
)

_PASSWORD_KEYWORDS = (
    "password",
    "passwd",
    "passphrase",
    "pwd",
    "passwort",
    "contraseña",
    "mot de passe",
)
_KEY_KEYWORDS = (
    "secret",
    "token",
    "credential",
    "credentials",
    "apikey",
    "api key",
    "_key",
    "-key",
)
_ASSIGNMENT_OPERATOR = r"""["']?(?:[ \t]*+(?::=|=>|[:=])|[ \t]++is[ \t:])[ \t]*+"""
_VALUE = r"""(?:"([^"\n]++)"|'([^'\n]++)'|([^\s"']*[^\s"'.,;)]))"""

# (keywords used to prefilter the text, value pattern, whether the value is a user-chosen password)
_CONTEXT_PATTERNS = (
    (
        _PASSWORD_KEYWORDS,
        re.compile(
            f"(?:{'|'.join(_PASSWORD_KEYWORDS)}){_ASSIGNMENT_OPERATOR}{_VALUE}",
            _IGNORE_CASE,
        ),
        True,
    ),
    (("--password",), re.compile(rf"--password[ \t]++{_VALUE}", _IGNORE_CASE), True),
    (("://",), re.compile(r"://[^\s:/@]*+:([^\s/@]++)@"), True),
    (
        _KEY_KEYWORDS,
        re.compile(
            f"(?:{'|'.join(_KEY_KEYWORDS)}){_ASSIGNMENT_OPERATOR}{_VALUE}", _IGNORE_CASE
        ),
        False,
    ),
    (("bearer",), re.compile(rf"bearer[ \t]++{_VALUE}", _IGNORE_CASE), False),
)

# Variables, function calls, paths, masks and sample values used in place of a real credential.
_PLACEHOLDER = re.compile(
    r"[<{\[%]|\$[{(]|\$(?-i:[A-Z_]+)$|[\w.]++[(\[]|[~.]{0,2}/[a-z]+/|https?:|[*x.#_-]++$"
    r"|your[_-]|example|placeholder|(?:null|nil|none|true|false|undefined|\W{1,3})$",
    _IGNORE_CASE,
)
_PROSE = re.compile(r"[^\W\d_]++(?:[ _.-][^\W\d_]++)*+[!?:]?|[0-9]{1,3}")

_SECRETS_TYPE = """ARRAY<STRUCT<
    kind: STRING, start: BIGINT, end: BIGINT, bits: DOUBLE, shape: STRING, match_start: BIGINT>>"""


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    bits: float
    shape: str
    match_start: int


def find_secrets(
    docs: DataFrame,
    guesser: GuessCostEstimator | None = None,
    strong_bits: float = STRONG_BITS,
) -> DataFrame:
    """Add `secrets`, an array of (kind, start, end, bits, shape, match_start) found in `text`.

    Each span covers the secret value without its name, as code point offsets with an exclusive end.
    Spans are sorted by start and then in `KINDS` order, and spans of different kinds may overlap.
    `bits` is the guessing cost estimated by `guesser`, which uses `read_vocabulary` by default, and
    `shape` lists the value's segment patterns. An `assign` match includes the credential name,
    which begins at `match_start`. For the other kinds, `match_start` equals `start`.

    Null and empty texts have no secrets. Each row is scanned independently and in full, so
    duplicates are preserved and empty input returns no rows. An existing `secrets` column is
    replaced.
    """
    scan_udf = row_wise_arrow_udf(
        partial(scan_text, guesser or _default_guesser(), strong_bits), _SECRETS_TYPE
    )
    return with_struct_fields(docs, F.struct(scan_udf("text").alias("secrets")))


def redact_secrets(
    docs: DataFrame,
    mask: str = "[SECRET]",
    guesser: GuessCostEstimator | None = None,
    strong_bits: float = STRONG_BITS,
) -> DataFrame:
    """Replace each span of `text` that `find_secrets` detects with `mask`, preserving the rest."""
    guesser = guesser or _default_guesser()

    def redact(text: str | None) -> str | None:
        parts, offset = [], 0
        for secret in scan_text(guesser, strong_bits, text):
            if secret.start >= offset:
                parts += text[offset : secret.start], mask
            offset = max(offset, secret.end)
        return "".join([*parts, text[offset:]]) if parts else None

    # The UDF returns null for unchanged texts to avoid serializing them back from Python.
    return docs.withColumn(
        "text", F.coalesce(row_wise_arrow_udf(redact, "STRING")("text"), "text")
    )


def scan_text(
    guesser: GuessCostEstimator, strong_bits: float, text: str | None
) -> list[Secret]:
    """Return the secrets in a single text, in the format and order described in `find_secrets`."""
    text = text or ""
    base_matches = list(_base_spans(text))
    seen_spans = {span for _, span, _ in base_matches}
    secrets = []
    for kind, span, match_start in base_matches:
        bits, patterns = guesser.cheapest(text[slice(*span)])
        secrets.append(Secret(kind, *span, bits, "+".join(patterns), match_start))
    for span, is_password in _context_spans(text):
        value = text[slice(*span)]
        if span in seen_spans or _PLACEHOLDER.match(value):
            continue
        seen_spans.add(span)
        bits, patterns = guesser.cheapest(value)
        is_literal = is_password and (
            text[span[0] - 1] in "\"'=" or text.startswith("@", span[1])
        )
        if (is_literal or not _is_prose(value, patterns)) and (
            is_password or bits >= strong_bits
        ):
            kind = "strong" if bits >= strong_bits else "weak"
            secrets.append(Secret(kind, *span, bits, "+".join(patterns), span[0]))
    return sorted(
        secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end)
    )


def _default_guesser() -> GuessCostEstimator:
    return GuessCostEstimator(vocabulary=read_vocabulary())


def _base_spans(text: str) -> Iterator[tuple[str, tuple[int, int], int]]:
    for kind, pattern, min_length in _BASE_PATTERNS:
        for match in pattern.finditer(text):
            if len(match[1]) >= min_length:
                yield kind, match.span(1), match.start()


def _context_spans(text: str) -> Iterator[tuple[tuple[int, int], bool]]:
    lowercased = text.lower()
    for keywords, pattern, is_password in _CONTEXT_PATTERNS:
        if any(keyword in lowercased for keyword in keywords):
            for match in pattern.finditer(text):
                yield match.span(match.lastindex), is_password


def _is_prose(value: str, patterns: list[str]) -> bool:
    """Check for normally cased words or a small number, unless every segment is password-like."""
    has_normal_case = (
        value[1:] == value[1:].lower() or value.isupper() or value.istitle()
    )
    has_generic_segment = "brute_force" in patterns or "dictionary" in patterns
    return has_generic_segment and has_normal_case and bool(_PROSE.fullmatch(value))
