"""Declarative selectors for HTML field extraction, evaluated by `placemill.operators.extract`.

    fields = {
        "heading": element("h1").text(),
        "email": element("a", href=starts_with("mailto:")).attr("href").then(F.lower),
        "hours": first_of(string(mentions("open")).text(), block("hours").text()),
    }

Selectors compile to array expressions over the page's `nodes`. They also push node filters down to
the parser, so it emits only the nodes they need.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from placemill.functions.text import any_word_pattern, sql_string
from placemill.operators.markup import NUMBERED_NODES, NodeFilter

# SQL for `node` and its descendants. Unlike `slice`, this doesn't unpack the whole `nodes` array.
SUBTREE = "transform(sequence(node.pos - 1, node.pos - 1 + node.span), n -> nodes[n])"

# SQL for the text of `node`: a string node's value, or an element's concatenated text nodes.
NODE_TEXT = (
    f"coalesce(node.text, array_join("
    f"transform({SUBTREE}, part -> if(part.kind = 'text', part.text, NULL)), ''))"
)


@dataclass(frozen=True)
class SearchExpression:
    """A SQL expression over a page's `nodes`, or over its raw `html` if `needs` is empty."""

    sql: str
    needs: tuple[NodeFilter, ...] = ()
    selector: Selector | None = None


@dataclass(frozen=True)
class Field:
    """A value derived from search expressions. Searches shared by fields are evaluated once."""

    searches: tuple[SearchExpression, ...]
    column: Callable[[Mapping[SearchExpression, Column]], Column]

    def then(self, func: Callable[..., Column], *args: object) -> Field:
        """Return a field that applies `func(value, *args)` to this field's value."""
        return combine(lambda value: func(value, *args), self)

    def head(self, length: int) -> Field:
        """Truncate the value to its first `length` code points."""
        return self.then(F.substring, 1, length)

    def default(self, text: str) -> Field:
        """Replace null with `text`. Empty strings are preserved."""
        return self.then(lambda value: F.coalesce(value, F.lit(text)))


def combine(func: Callable[..., Column], *fields: Field) -> Field:
    """Return a field that applies `func` to the columns of `fields`."""
    searches = dict.fromkeys(search for field in fields for search in field.searches)
    return Field(
        tuple(searches),
        lambda results: func(*(field.column(results) for field in fields)),
    )


def first_of(*alternatives: Field) -> Field:
    """Return the first non-null alternative, even if it is an empty string."""
    return combine(F.coalesce, *alternatives)


def source_match(pattern: str) -> Field:
    """Extract group 1 of the first match in the raw HTML (comments included, entities undecoded)."""
    sql = f"nullif(regexp_extract(html, {sql_string('(?U)' + pattern)}, 1), '')"
    return _field_from_search(SearchExpression(sql))


def _field_from_search(search: SearchExpression) -> Field:
    return Field((search,), lambda results: results[search])


@dataclass(frozen=True)
class TextPredicate:
    """A string predicate. `sql` maps a SQL string expression to a SQL condition.

    Every matching string must contain one of `fragments`, ignoring case, as the parser uses them
    to prefilter nodes.
    """

    sql: Callable[[str], str]
    fragments: tuple[str, ...]

    def unless(self, other: TextPredicate) -> TextPredicate:
        """Match strings that satisfy this predicate but not `other`."""
        return TextPredicate(
            lambda text: f"({self.sql(text)} AND NOT {other.sql(text)})", self.fragments
        )


def equals(*values: str) -> TextPredicate:
    return _any_of("equal_null", values)


def starts_with(*prefixes: str) -> TextPredicate:
    return _any_of("startswith", prefixes)


def contains(*fragments: str) -> TextPredicate:
    return _any_of("contains", fragments)


def matches(pattern: str, fragments: tuple[str, ...] = ("",)) -> TextPredicate:
    """Match a Java regex anywhere in a string. `fragments` speeds this up (see `TextPredicate`)."""
    return TextPredicate(
        lambda text: f"regexp_like({text}, {sql_string('(?U)' + pattern)})", fragments
    )


def mentions(*words: str) -> TextPredicate:
    """Match any of `words` as a case-insensitive substring."""
    return matches(f"(?i){any_word_pattern(words)}", words)


def has_token(*tokens: str) -> TextPredicate:
    """Match any of `tokens` in a whitespace-separated list, such as `class` or `rel`."""
    prefilter = contains(*tokens)
    exact = matches(rf"(?<!\S){any_word_pattern(tokens)}(?!\S)")
    return TextPredicate(
        lambda text: f"({prefilter.sql(text)} AND {exact.sql(text)})", tokens
    )


def _any_of(sql_function: str, values: tuple[str, ...]) -> TextPredicate:
    def to_sql(text: str) -> str:
        condition = " OR ".join(
            f"{sql_function}({text}, {sql_string(value)})" for value in values
        )
        return f"({condition or 'false'})"

    return TextPredicate(to_sql, values)


@dataclass(frozen=True)
class Selector:
    """Selects the nodes of a page that satisfy a condition, in source order."""

    condition: str
    needs: tuple[NodeFilter, ...]
    scope: Selector | None = None

    def inside(self, scope: Selector) -> Selector:
        """Restrict the selector to descendants of the first match of `scope`."""
        return replace(self, scope=scope)

    def text(self) -> Field:
        """Return the text of the first match, or null if nothing matches."""
        return self._search(self._first(NODE_TEXT), text=True)

    def attr(self, name: str) -> Field:
        """Return an attribute of the first match ('' if missing), or null if nothing matches."""
        return self._search(self._first(f"coalesce({_attribute(name)}, '')"))

    def all_texts(self) -> Field:
        return self._search(self._every(NODE_TEXT), text=True)

    def all_attrs(self, name: str) -> Field:
        return self._search(self._every(_attribute(name)))

    def all_elements(self, text: bool = False) -> Field:
        """Return each match as a struct of `tag`, `attrs` and, optionally, `text`."""
        struct_fields = (
            f"node.tag, node.attrs, {NODE_TEXT} AS text"
            if text
            else "node.tag, node.attrs"
        )
        return self._search(self._every(f"struct({struct_fields})"), text=text)

    def all_located(self, *attributes: str) -> Field:
        """Return each match as a struct of `pos` (see `position`), `tag`, `attributes` and `text`."""
        attr_exprs = (f"{_attribute(name)} AS `{name}`" for name in attributes)
        struct_fields = ", ".join(
            ["node.pos", "node.tag", *attr_exprs, f"{NODE_TEXT} AS text"]
        )
        return self._numbered(self._every(f"struct({struct_fields})"))

    def count(self) -> Field:
        return self._search(f"size({self._matches()})")

    def exists(self) -> Field:
        return self._search(f"size({self._matches()}) > 0")

    def position(self) -> Field:
        """Return the first match's 1-based index among all page nodes, or null if nothing matches."""
        return self._numbered(self._first("node.pos"))

    def conditions(self) -> list[str]:
        """Return SQL predicates on `node`. This selector's searches skip nodes that satisfy none."""
        return [f"({self.condition})", *(self.scope.conditions() if self.scope else ())]

    def _anywhere(self) -> str:
        return f"filter(nodes, node -> {self.condition})"

    def _matches(self) -> str:
        if not self.scope:
            return self._anywhere()
        scoped_matches = (
            f"filter({self._anywhere()}, n -> n.pos - node.pos BETWEEN 1 AND node.span)"
        )
        return f"coalesce({self.scope._first(scoped_matches)}, array())"

    def _first(self, expr: str) -> str:
        return f"get(transform(slice({self._matches()}, 1, 1), node -> {expr}), 0)"

    def _every(self, expr: str) -> str:
        return f"transform({self._matches()}, node -> {expr})"

    def _all_needs(self, subtree: bool) -> tuple[NodeFilter, ...]:
        scope_filters = self.scope._all_needs(subtree=True) if self.scope else ()
        return (
            *scope_filters,
            *(node_filter._replace(subtree=subtree) for node_filter in self.needs),
        )

    def _search(self, sql: str, text: bool = False) -> Field:
        return _field_from_search(
            SearchExpression(sql, self._all_needs(subtree=text), self)
        )

    def _numbered(self, sql: str) -> Field:
        return _field_from_search(
            SearchExpression(
                sql, (*NUMBERED_NODES, *self._all_needs(subtree=True)), self
            )
        )


def element(tag: str | None = None, **attributes: TextPredicate) -> Selector:
    """Select elements by `tag` (any if None) and attribute predicates. Use `class_` for `class`."""
    tag = tag and tag.lower()
    predicates = {
        name.removesuffix("_").lower(): predicate
        for name, predicate in attributes.items()
    }
    conditions = [
        f"node.tag = {sql_string(tag)}" if tag else "node.tag IS NOT NULL",
        *(predicate.sql(_attribute(name)) for name, predicate in predicates.items()),
    ]
    node_filters = [
        NodeFilter(tag, name, predicate.fragments)
        for name, predicate in predicates.items()
    ]
    return Selector(" AND ".join(conditions), tuple(node_filters or [NodeFilter(tag)]))


def block(*class_fragments: str) -> Selector:
    """Select div elements whose class attribute contains any of the fragments, ignoring case."""
    return element("div", class_=mentions(*class_fragments))


def string(predicate: TextPredicate) -> Selector:
    """Select matching text nodes and comments, including script and style contents."""
    return _text_node_selector("node.tag IS NULL", predicate)


def visible_text(predicate: TextPredicate) -> Selector:
    """Select matching text nodes, excluding comments, scripts and styles."""
    return _text_node_selector("node.kind = 'text'", predicate)


def _text_node_selector(kind_condition: str, predicate: TextPredicate) -> Selector:
    node_filter = NodeFilter(fragments=predicate.fragments, strings=True)
    return Selector(
        f"{kind_condition} AND {predicate.sql('node.text')}", (node_filter,)
    )


def _attribute(name: str) -> str:
    return f"node.attrs[{sql_string(name.lower())}]"
