"""Parse SPDX-style licence expressions with the shunting-yard algorithm and score restrictiveness.

`WITH` binds tighter than `AND`, and `AND` tighter than `OR`. Licence identifiers are lowercased to
distinguish them from operators.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from placemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Licence families by restriction score, from 0 (no conditions) to 1 (reuse not permitted).
RESTRICTION_LEVELS = {
    0.0: "cc0 unlicense 0bsd public-domain",
    0.2: "mit isc zlib bsd apache bsl",
    0.3: "cc-by",
    0.5: "mpl epl lgpl cddl",
    0.6: "cc-by-sa gfdl odbl",
    0.7: "gpl eupl",
    0.8: "agpl cc-by-nd",
    0.9: "cc-by-nc cc-by-nc-sa cc-by-nc-nd",
    1.0: "reserved proprietary",
}
UNKNOWN_RESTRICTION = 0.95

_RESTRICTION_BY_FAMILY = {
    family: level
    for level, names in RESTRICTION_LEVELS.items()
    for family in names.split()
}
_VERSION_PATTERN = re.compile(r"(?:-\d.*|\+)$")
_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
_TOKEN_PATTERN = re.compile(
    r"[ \t]*+([()]|[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?)"
)

# An exception grants extra permissions, so it lowers the licence's restriction score.
_EXCEPTION_FACTOR = 0.8


class LicenseTerms(NamedTuple):
    """The restriction score and applicable licences under the least restrictive choices."""

    restriction: float
    licences: set[str]


def license_family(licence: str) -> str:
    return _VERSION_PATTERN.sub("", licence)


def tokenize_expression(text: str, position: int) -> list[str]:
    """Tokenize the longest well-formed, single-line expression starting at `position`.

    A lowercase operator is accepted only before a known licence, since prose may follow a tag.
    """
    tokens = []
    valid_length = 0
    depth = 0
    previous_word = "("
    while match := _TOKEN_PATTERN.match(text, position):
        word, position = match[1], match.end()
        token = word.upper() if word.upper() in _PRECEDENCE else word.lower()
        expects_operand = previous_word == "(" or previous_word.upper() in _PRECEDENCE
        is_prose = (
            previous_word.islower() and expects_operand and not _is_known_operand(token)
        )
        depth += (token == "(") - (token == ")")
        if (
            expects_operand == (token == ")" or token in _PRECEDENCE)
            or is_prose
            or depth < 0
        ):
            break
        tokens.append(token)
        if not depth and token not in _PRECEDENCE:
            valid_length = len(tokens)
        previous_word = word
    return tokens[:valid_length]


def to_postfix(tokens: Iterable[str]) -> Iterator[str]:
    """Convert a well-formed expression of any depth to postfix with the shunting-yard algorithm."""
    operator_stack: list[str] = []
    for token in tokens:
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            while (operator := operator_stack.pop()) != "(":
                yield operator
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                yield operator_stack.pop()
            operator_stack.append(token)
        else:
            yield token
    yield from reversed(operator_stack)


def evaluate(tokens: Iterable[str]) -> LicenseTerms:
    """Evaluate an expression: `AND` keeps both sides, `OR` the less restrictive (left on ties)."""
    stack: list[LicenseTerms] = []
    for token in to_postfix(tokens):
        if token not in _PRECEDENCE:
            stack.append(
                LicenseTerms(
                    _RESTRICTION_BY_FAMILY.get(
                        license_family(token), UNKNOWN_RESTRICTION
                    ),
                    {token},
                )
            )
            continue
        right, left = stack.pop(), stack.pop()
        if token == "OR":
            stack.append(left if left.restriction <= right.restriction else right)
            continue
        smaller_set, larger_set = sorted((left.licences, right.licences), key=len)
        larger_set |= smaller_set
        max_restriction = max(left.restriction, right.restriction)
        reduced_restriction = left.restriction * _EXCEPTION_FACTOR
        stack.append(
            LicenseTerms(
                max_restriction if token == "AND" else reduced_restriction, larger_set
            )
        )
    return stack.pop() if stack else LicenseTerms(0.0, set())


def _is_known_operand(token: str) -> bool:
    return (
        token == "("
        or license_family(token) in _RESTRICTION_BY_FAMILY
        or "-exception" in token
    )
