"""CSS selector strings, as copied from a browser, compiled into native array expressions.

    css('main > ul.results li:nth-child(-n+3) a[href*="/firm/"]').all_attrs("href")

Supported are tags, `*`, `#id`, `.class`, `[attribute]` with `=`, `~=`, `|=`, `^=`, `$=`, `*=` and
the flags `i` and `s`, `:first-child`, `:nth-child()`, `:not()` of steps without combinators, the
combinators ` `, `>`, `+` and `~`, and lists with commas. Anything else raises `SelectorError`.

The parser lists each step's candidates by tag and attribute, and only those are put to its test.

No tree is walked. Every combinator says that a number of one element lies in an interval that
belongs to another: a descendant's `pos` lies within its ancestor's span, and a later sibling's
place within the rest of the family. So a step merges sorted points with sorted interval ends, and a
page of n nodes costs O(n log n) for each step, however it is nested. Where either side has only a
few elements, they are compared directly.
"""

import re
from dataclasses import dataclass
from typing import NamedTuple, NoReturn

from placemill.functions.selectors import Field, Selector
from placemill.functions.text import sql_string
from placemill.operators.markup import HIERARCHY_FILTER, NodeFilter

_WHITESPACE = r"[ \t\n\r\f]"
_ESCAPE = rf"\\(?:([0-9a-fA-F]{{1,6}}){_WHITESPACE}?|([^\n\r\f]))"
_IDENTIFIER_START = rf"[A-Za-z_]|[^\x00-\x7f]|{_ESCAPE}"
_IDENTIFIER = rf"(?:--|-?(?:{_IDENTIFIER_START}))(?:[0-9-]|{_IDENTIFIER_START})*"
_QUOTED_STRING = rf"""'(?:[^'\\\n]|{_ESCAPE})*'|"(?:[^"\\\n]|{_ESCAPE})*\""""
_NUMBER = "[0-9]{1,9}"
_NTH = (
    rf"(?i:(?P<word>odd|even)|(?P<sign>[+-]?)(?P<period>{_NUMBER})?n"
    rf"(?P<shift>{_WHITESPACE}*[+-]{_WHITESPACE}*{_NUMBER})?|(?P<only>[+-]?{_NUMBER}))"
)
_FIELD = re.compile(r"(.*?)(?:::text|::attr\(\s*([^\s()]+)\s*\))?\s*", re.DOTALL)

# Each attribute operator as a SQL function, if there is one, and as a pattern around the value.
_OPERATORS = {
    "=": ("equal_null", r"\A{}\z"),
    "^=": ("startswith", r"\A{}"),
    "$=": ("endswith", r"{}\z"),
    "*=": ("contains", "{}"),
    "|=": (None, r"\A{}(?:-|\z)"),
    "~=": (None, rf"(?:\A|{_WHITESPACE}){{}}(?:{_WHITESPACE}|\z)"),
}


class _Relation(NamedTuple):
    """An element is related to another if its `point` lies from that one's `low` to its `high`."""

    point: str
    low: str
    high: str


_SIBLING_BASE_SQL = "shiftleft(bigint(node.parent), 30)"
_SIBLING_POSITION_SQL = f"({_SIBLING_BASE_SQL} + node.child_no)"
_RELATIONS = {
    " ": _Relation("node.pos", "node.pos + 1", "node.pos + node.span"),
    ">": _Relation("node.parent", "node.pos", "node.pos"),
    "+": _Relation(
        _SIBLING_POSITION_SQL,
        f"{_SIBLING_POSITION_SQL} + 1",
        f"{_SIBLING_POSITION_SQL} + 1",
    ),
    "~": _Relation(
        _SIBLING_POSITION_SQL,
        f"{_SIBLING_POSITION_SQL} + 1",
        f"{_SIBLING_BASE_SQL} + {(1 << 30) - 1}",
    ),
}

# A merge goes over its elements about this many times, so up to here comparing pairs costs less.
_FEW = 12


class SelectorError(ValueError):
    """A selector is malformed, or uses a form that is not supported."""


class _SelectorStep(NamedTuple):
    """The elements that meet `condition`, and stand to the step before as `combinator` says."""

    combinator: str
    condition: str
    need: NodeFilter


@dataclass(frozen=True)
class _SelectorList(Selector):
    """The elements at which any of several chains of steps ends."""

    chains: tuple[tuple[_SelectorStep, ...], ...] = ()

    def conditions(self) -> list[str]:
        own = [f"({step.condition})" for chain in self.chains for step in chain]
        return own + (self.scope.conditions() if self.scope else [])

    def _anywhere(self) -> str:
        if [len(chain) for chain in self.chains] == [1]:
            return _selector_chain_sql(self.chains[0])
        ends = f"concat({', '.join(map(_selector_chain_sql, self.chains))})"
        once = "filter(found, (node, n) -> NOT node.pos <=> get(found, n - 1).pos)"
        return (
            f"transform(array({_sort_nodes_sql(ends, 'node.pos')}), found -> {once})[0]"
        )

    def _all_needs(self, subtree: bool) -> tuple[NodeFilter, ...]:
        earlier = (step.need for chain in self.chains for step in chain[:-1])
        needs = (*earlier, *super()._all_needs(subtree))
        # Without relations between elements, the parser can leave out all that don't match.
        is_related = any(
            len(chain) > 1 or chain[0].need.family for chain in self.chains
        )
        return (HIERARCHY_FILTER, *needs) if is_related else needs


def css(selector: str) -> Selector:
    """The elements that match a CSS selector, each once, in source order."""
    chains = _SelectorParser(selector).chains()
    return _SelectorList("", tuple(chain[-1].need for chain in chains), chains=chains)


def as_field(declared: Field | str) -> Field:
    """A selector string stands for its first match's text or, with `::attr(name)`, an attribute."""
    if isinstance(declared, Field):
        return declared
    selector, attribute = _FIELD.fullmatch(declared).groups()
    return css(selector).attr(attribute) if attribute else css(selector).text()


def _selector_chain_sql(chain: tuple[_SelectorStep, ...]) -> str:
    """The steps are data for one fold, so the expression is no deeper for a longer chain."""

    def found(step: _SelectorStep) -> str:
        return f"filter({step.need.column}, node -> {step.condition})"

    first, *later = chain
    if not later:
        return found(first)

    used = dict.fromkeys(step.combinator for step in later)
    cases = " ".join(
        f"WHEN '{sign}' THEN {_related_nodes_sql(_RELATIONS[sign])}" for sign in used
    )
    steps = (
        f"struct('{step.combinator}' AS combinator, {found(step)} AS found)"
        for step in later
    )
    onward = f"(reached, step) -> if(size(reached) = 0, reached, CASE step.combinator {cases} END)"
    folded = f"aggregate(array({', '.join(steps)}), start, {onward})"
    return f"transform(array({found(first)}), start -> if(size(start) = 0, start, {folded}))[0]"


def _related_nodes_sql(relation: _Relation) -> str:
    """The elements of `step.found` that are related to one of `reached`, in source order."""
    point = relation.point
    low, high = (
        border.replace("node.", "other.") for border in (relation.low, relation.high)
    )
    test = (
        f"{point} = {low}" if low == high else f"{point} >= {low} AND {point} <= {high}"
    )
    compared = f"filter(step.found, node -> exists(reached, other -> {test}))"

    def places_among(border: str) -> str:
        """Where each point stands once it is merged with the borders; points are made odd."""
        points = f"transform(found, node -> 2L * {point} + 1)"
        merged = f"sort_array(concat({points}, transform(reached, other -> 2L * ({border}))))"
        return f"filter(transform({merged}, (n, at) -> if(n % 2 = 1, at, -1)), at -> at >= 0)"

    # A point lies in some interval if more of them have begun before it than have ended.
    begun = places_among(low)
    ended = places_among(f"{high} + 1")
    covered = f"zip_with({begun}, {ended}, (begun, ended) -> begun > ended)"
    kept = (
        f"zip_with(found, {covered}, (node, is_covered) -> if(is_covered, node, NULL))"
    )
    in_order = _sort_nodes_sql(f"filter({kept}, node -> node IS NOT NULL)", "node.pos")
    merged = f"transform(array({_sort_nodes_sql('step.found', point)}), found -> {in_order})[0]"
    return f"if(least(size(reached), size(step.found)) <= {_FEW}, {compared}, {merged})"


def _sort_nodes_sql(nodes: str, point: str) -> str:
    one, other = (point.replace("node.", f"{name}.") for name in ("one", "other"))
    return f"array_sort({nodes}, (one, other) -> int(signum({one} - {other})))"


def _attribute_predicate_sql(
    name: str, operator: str, value: str, any_case: bool = False
) -> str:
    attribute, (function, pattern) = (
        f"node.attrs[{sql_string(name)}]",
        _OPERATORS[operator],
    )
    is_void = operator not in ("=", "|=") and not value
    if is_void or (operator == "~=" and re.search(_WHITESPACE, value)):
        return "false"
    if function and not any_case:
        return f"{function}({attribute}, {sql_string(value)})"
    # As in CSS, the flag folds ASCII letters only.
    exact = f"{attribute} RLIKE {sql_string('(?i)' * any_case + pattern.format(re.escape(value)))}"
    return (
        exact if any_case else f"contains({attribute}, {sql_string(value)}) AND {exact}"
    )


def _unescape(text: str) -> str:
    def character(escape: re.Match) -> str:
        number = int(escape[1] or "0", 16)
        is_valid = 0 < number <= 0x10FFFF and not 0xD800 <= number <= 0xDFFF
        return escape[2] or (chr(number) if is_valid else "\N{REPLACEMENT CHARACTER}")

    return re.sub(_ESCAPE, character, text)


class _SelectorParser:
    """Reads one selector string from left to right."""

    def __init__(self, text: str) -> None:
        self._text, self._at = text, 0

    def chains(self) -> tuple[tuple[_SelectorStep, ...], ...]:
        self._take(f"{_WHITESPACE}*")
        chains = [[self._step("")]]
        while not self._take(rf"{_WHITESPACE}*\Z"):
            joint = (
                self._expect(
                    f"{_WHITESPACE}*([,>+~]){_WHITESPACE}*|{_WHITESPACE}+",
                    "a combinator",
                )[1]
                or " "
            )
            if joint == ",":
                chains.append([self._step("")])
            else:
                chains[-1].append(self._step(joint))
        return tuple(map(tuple, chains))

    def _step(self, combinator: str) -> _SelectorStep:
        start = self._at
        named = self._take(rf"\*|{_IDENTIFIER}")
        tag = _unescape(named[0]).lower() if named and named[0] != "*" else None
        tests = [f"node.tag = {sql_string(tag)}" if tag else "node.tag IS NOT NULL"]
        need = NodeFilter(tag, listed=True)
        while sign := self._take(r"[#.\[:]"):
            test, needed = (
                self._pseudo_class() if sign[0] == ":" else self._attribute(sign[0])
            )
            tests.append(test)
            if needed.family:
                need = need._replace(family=True)
            elif needed.attribute:
                need = need._replace(
                    attribute=needed.attribute, fragments=needed.fragments
                )
        if self._at == start:
            self._fail("a tag, class, id, attribute or pseudo-class")
        return _SelectorStep(combinator, " AND ".join(tests), need)

    def _attribute(self, opening: str) -> tuple[str, NodeFilter]:
        if opening != "[":
            name, operator = ("id", "=") if opening == "#" else ("class", "~=")
            value = self._name()
            return _attribute_predicate_sql(name, operator, value), NodeFilter(
                None, name, (value,)
            )

        self._take(f"{_WHITESPACE}*")
        name, value = self._name().lower(), ""
        test = f"node.attrs[{sql_string(name)}] IS NOT NULL"
        if operator := self._take(f"{_WHITESPACE}*([~|^$*]?=){_WHITESPACE}*"):
            quoted = self._take(_QUOTED_STRING)
            value = _unescape(quoted[0][1:-1]) if quoted else self._name()
            any_case = self._take(f"{_WHITESPACE}*([iIsS]?)")[1] in ("i", "I")
            test = _attribute_predicate_sql(name, operator[1], value, any_case)
        self._expect(rf"{_WHITESPACE}*\]", "']'")
        return test, NodeFilter(None, name, (value,))

    def _pseudo_class(self) -> tuple[str, NodeFilter]:
        known = rf"(?i:first-child(?![\w(-])|(nth-child|not)\({_WHITESPACE}*)"
        function = self._expect(known, "first-child, nth-child() or not()")[1]
        if not function:
            return "node.child_no = 1", HIERARCHY_FILTER
        if function.lower() == "not":
            steps = [self._step("")]
            while self._take(f"{_WHITESPACE}*,{_WHITESPACE}*"):
                steps.append(self._step(""))
            test = f"(({' OR '.join(step.condition for step in steps)}) IS NOT true)"
            need = (
                HIERARCHY_FILTER
                if any(step.need.family for step in steps)
                else NodeFilter()
            )
        else:
            test, need = self._nth_child(), HIERARCHY_FILTER
        self._expect(rf"{_WHITESPACE}*\)", "')'")
        return test, need

    def _nth_child(self) -> str:
        nth = self._expect(_NTH, "a position such as 3, odd or 2n+1")
        if nth["only"]:
            return f"node.child_no = {int(nth['only'])}"
        if nth["word"]:
            return f"node.child_no % 2 = {int(nth['word'].lower() == 'odd')}"
        period = int(nth["sign"] + (nth["period"] or "1"))
        past = f"(bigint(node.child_no) - ({int(re.sub(_WHITESPACE, '', nth['shift'] or '0'))}))"
        return (
            f"{past} % {period} = 0 AND {past} DIV {period} >= 0"
            if period
            else f"{past} = 0"
        )

    def _name(self) -> str:
        return _unescape(self._expect(_IDENTIFIER, "a name")[0])

    def _take(self, pattern: str) -> re.Match | None:
        if found := re.compile(pattern).match(self._text, self._at):
            self._at = found.end()
        return found

    def _expect(self, pattern: str, wanted: str) -> re.Match:
        return self._take(pattern) or self._fail(wanted)

    def _fail(self, wanted: str) -> NoReturn:
        raise SelectorError(
            f"expected {wanted} at character {self._at + 1} of {self._text!r}"
        )
