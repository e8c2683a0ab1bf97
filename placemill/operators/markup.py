"""Parse an HTML column into an array of nodes. This is the only step that runs in Python.

Each page is flattened into its elements, text nodes and comments in document order. An element's
`span` is its descendant count, so a subtree is a slice of the array and every selector is a native
array expression (see `placemill.functions.selectors`).

Parsing is lenient and inserts no implied tags: an unclosed element ends with its parent, unmatched
end tags are ignored, and doctypes and truncated markup are skipped. Text and comments are trimmed,
and dropped if blank. Script and style contents have the kind `code` and are not entity-decoded.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from hashlib import sha256
from html import unescape
from html.entities import html5
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

from placemill.functions.text import WHITE_SPACE
from placemill.operators.nesting import element_ends
from placemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

NODE_SCHEMA = StructType(
    [
        StructField("pos", IntegerType()),
        StructField("span", IntegerType()),
        StructField("kind", StringType()),
        StructField("tag", StringType()),
        StructField("attrs", MapType(StringType(), StringType())),
        StructField("text", StringType()),
    ]
)

# The `pos` of a node's parent (0 at the top level) and an element's ordinal among sibling elements.
_HIERARCHY_FIELDS = [
    StructField(name, IntegerType()) for name in ("parent", "child_no")
]

# The elements that the HTML standard defines as void.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_NAME = r"[a-zA-Z][^\s/>]*+"

# Every alternative also matches when the page ends inside it, which keeps the scan linear.
_ATTRIBUTES = (
    r"""[^>=/]*+(?:(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)|/(?!>))[^>=/]*+)*+"""
)
_TOKEN = re.compile(
    rf"""
      <(?: /[^>]*+>?
         | (?i: script(?=[\s/>]) {_ATTRIBUTES} > [^<]*+ (?:<(?!/script[\s/>])[^<]*+)*+ )
         | (?i: style(?=[\s/>]) {_ATTRIBUTES} > [^<]*+ (?:<(?!/style[\s/>])[^<]*+)*+ )
         | {_NAME} {_ATTRIBUTES} /?>?
         | !--.*?(?:-->|\Z)
         | [!?][^>]*+>? )
    | (?: [^<]++ | <(?![a-zA-Z/!?]) )++
    """,
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_MARKUP = re.compile(r"<[a-zA-Z/!?]")
_START_TAG = re.compile(rf"<({_NAME})({_ATTRIBUTES})(/?)>(.*)", re.ASCII | re.DOTALL)
_END_TAG = re.compile(rf"</({_NAME})", re.ASCII)
_COMMENT = re.compile(r"<!--(.*)-->", re.DOTALL)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&#?\w++[;=]?", re.ASCII)
_LONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_PAGES_PER_BATCH = 2048
_OPEN, _CLOSE, _OTHER = range(3)


class NodeFilter(NamedTuple):
    """A filter pushed down to the parser, so that only the nodes a selector reads reach Spark.

    An element matches if it has `tag` (any, if None) and its `attribute` (if set) contains one of
    `fragments`, ignoring case. `subtree` also requests its span and the strings inside it.
    `strings` instead matches text nodes and comments that contain one of `fragments`. `family` adds
    `parent` and `child_no` to every node.

    With `listed`, elements are looked up in a dedicated `column` instead of the full node array.
    With `digits`, that column only has to include those whose text is 1 to `digits` ASCII digits.
    Nodes that are only `counted` contribute to the numbering of other nodes and may be null.
    """

    tag: str | None = None
    attribute: str | None = None
    fragments: tuple[str, ...] = ("",)
    subtree: bool = False
    strings: bool = False
    family: bool = False
    listed: bool = False
    digits: int = 0
    counted: bool = False

    @property
    def column(self) -> str:
        """The list column's name, shared by all filters with the same element criteria."""
        criteria = repr((self.tag, self.attribute, self.fragments, self.digits))
        return f"_listed_{sha256(criteria.encode()).hexdigest()[:16]}"


ALL_NODES = (NodeFilter(subtree=True), NodeFilter(strings=True))
NUMBERED_NODES = tuple(node_filter._replace(counted=True) for node_filter in ALL_NODES)
HIERARCHY_FILTER = NodeFilter(subtree=True, family=True, counted=True)


def parse_html(
    pages: DataFrame, needs: Iterable[NodeFilter] = ALL_NODES, trim: bool = True
) -> DataFrame:
    """Replace `html` with `nodes`, `parse_error` and any list columns; other columns pass through.

    Null HTML is treated as an empty page. An unparseable page gets no nodes and an error message.
    With `trim=False`, text nodes keep their whitespace, as a browser would show them.
    Each list column contains at least the elements matching its filter, in document order.
    """
    needs = tuple(needs)
    indexed_filters = _indexed_filters(needs)
    schema = StructType(
        [
            *(field for field in pages.schema if field.name != "html"),
            StructField("nodes", ArrayType(_node_type(needs))),
            StructField("parse_error", StringType()),
            *(StructField(name, ArrayType(IntegerType())) for name in indexed_filters),
        ]
    )
    list_columns = {
        name: F.expr(
            f"transform({name}, n -> nodes[n])" if name in indexed_filters else "nodes"
        )
        for name in list_filters_by_column(needs)
    }
    parsed_df = pages.mapInArrow(
        partial(_parse_batches, needs=needs, trim=trim), schema
    )
    return parsed_df.withColumns(list_columns)


def list_filters_by_column(needs: Iterable[NodeFilter]) -> dict[str, NodeFilter]:
    """Map each list column to one of its filters, preferring a filter that requests subtrees."""
    return {f.column: f for f in sorted(needs, key=lambda f: f.subtree) if f.listed}


def _indexed_filters(needs: tuple[NodeFilter, ...]) -> dict[str, NodeFilter]:
    """Return the list filters to index. Only worthwhile if others exist and all are `counted`."""
    unlisted = [f for f in needs if not f.listed]
    return (
        list_filters_by_column(needs)
        if unlisted and all(f.counted for f in unlisted)
        else {}
    )


def _node_type(needs: tuple[NodeFilter, ...]) -> StructType:
    return (
        StructType([*NODE_SCHEMA, *_HIERARCHY_FIELDS])
        if any(f.family for f in needs)
        else NODE_SCHEMA
    )


def _parse_batches(
    batches: Iterator[pa.RecordBatch], needs: tuple[NodeFilter, ...], trim: bool
) -> Iterator[pa.RecordBatch]:
    names = ["nodes", "parse_error", *_indexed_filters(needs)]
    for batch in batches:
        for start in range(0, batch.num_rows, _PAGES_PER_BATCH):
            pages = batch.slice(start, _PAGES_PER_BATCH)
            parsed = parse_pages(pages.column("html"), needs, trim)
            passthrough = pages.drop_columns("html")
            yield pa.record_batch(
                [*passthrough.columns, *parsed], [*passthrough.schema.names, *names]
            )


def parse_pages(
    pages: pa.Array, needs: tuple[NodeFilter, ...], trim: bool = True
) -> tuple[pa.Array, ...]:
    """Parse a batch of pages into nodes and errors, followed by any lists of node indexes."""
    if indexed_filters := _indexed_filters(needs):
        return _TokenizedBatch(pages, trim).listed(
            indexed_filters.values(), _node_type(needs)
        )
    tokens = _Tokens(needs, trim)
    node_ids = []
    spans = []
    page_offsets = [0]
    errors = []
    for content in pages.cast(pa.large_binary()).to_pylist():
        try:
            page_node_ids, page_spans = _nest_nodes(
                (content or b"").decode(), tokens, tokens.reads_strings
            )
            node_ids += page_node_ids
            spans += page_spans
            errors.append(None)
        except ValueError as exc:
            errors.append(str(exc)[:100])
        page_offsets.append(len(node_ids))

    offsets = np.array(page_offsets, np.int32)
    positions = _positions(offsets)
    fields = list(to_arrow_type(_node_type(needs)))
    cached_nodes = pa.array(tokens.nodes, pa.struct(fields[2 : len(NODE_SCHEMA)]))
    contents = cached_nodes.take(np.array(node_ids, np.int32))
    spans = np.array(spans, np.int32)
    columns = [positions, spans, *contents.flatten()]
    if len(fields) > len(NODE_SCHEMA):
        columns.extend(
            _compute_hierarchy(
                positions, spans, np.asarray(contents.field("tag").is_valid())
            )
        )
    nodes = pa.StructArray.from_arrays(columns, fields=fields)
    return pa.ListArray.from_arrays(offsets, nodes), pa.array(errors, pa.string())


def _positions(offsets: np.ndarray) -> np.ndarray:
    """Return the 1-based position within its page of each node in a batch."""
    return np.arange(1, offsets[-1] + 1, dtype=np.int32) - offsets[:-1].repeat(
        np.diff(offsets)
    )


def _compute_hierarchy(
    positions: np.ndarray, spans: np.ndarray, is_element: np.ndarray
) -> np.ndarray:
    """Compute `parent` and `child_no` for each node in a batch.

    When sorted by depth and then document order, siblings are adjacent, and a node's parent is the
    last node one level up that precedes it in the document.
    """
    num_nodes = len(spans)
    index = np.arange(num_nodes)
    depths = (
        index - np.bincount(index + spans + 1, minlength=num_nodes)[:num_nodes].cumsum()
    )
    sort_keys = np.sort(depths * num_nodes + index)
    order = sort_keys % max(num_nodes, 1)
    page_starts = order - positions[order]
    parent_indexes = order[np.searchsorted(sort_keys, sort_keys - num_nodes) - 1]
    parents = np.where(depths[order] > 0, parent_indexes - page_starts, 0)

    element_cumsum = is_element[order].cumsum()
    is_first_child = np.diff([parents, page_starts], prepend=-2).any(axis=0)
    sibling_offsets = np.maximum.accumulate(
        (element_cumsum - is_element[order]) * is_first_child
    )
    hierarchy = np.empty((2, num_nodes), np.int32)
    hierarchy[:, order] = (
        parents,
        (element_cumsum - sibling_offsets) * is_element[order],
    )
    return hierarchy


def _nest_nodes(
    page: str, tokens: "_Tokens", whole: bool
) -> tuple[list[int], list[int]]:
    """Return the page's selected nodes, as indexes into `tokens.nodes`, and their spans.

    Unless `whole` is set, nesting is tracked only inside requested subtrees. An unmatched end tag
    there may close an untracked ancestor, so such a page is reparsed in full.
    """
    node_ids, spans, stack = [], [], []
    open_count = defaultdict(int)
    in_subtree = False
    for source in _TOKEN.findall(page) if whole else tokens.skim(page, stack):
        role, tag, keep_subtree, default_ids, subtree_ids = tokens[source]
        if role == _CLOSE:
            if not (whole or open_count[tag]):
                return _nest_nodes(page, tokens, whole=True)
            closed_tag = None
            while closed_tag != tag and open_count[tag]:
                closed_tag, start, in_subtree = stack.pop()
                open_count[closed_tag] -= 1
                if start is not None:
                    spans[start] = len(node_ids) - start - 1
            continue
        if role == _OPEN and (whole or keep_subtree or stack):
            stack.append((tag, len(node_ids) if keep_subtree else None, in_subtree))
            open_count[tag] += 1
            in_subtree = in_subtree or keep_subtree
        if selected_ids := subtree_ids if in_subtree else default_ids:
            node_ids += selected_ids
            spans += (0,) if len(selected_ids) == 1 else (1, 0)
    for _, start, _ in stack:
        if start is not None:
            spans[start] = len(node_ids) - start - 1
    return node_ids, spans


class _TokenizedBatch:
    """A batch of pages as a flat token array with resolved nesting and lazily parsed attributes."""

    def __init__(self, pages: pa.Array, trim: bool) -> None:
        distinct_tokens, self._pieces, self._borders, self._errors = _tokenize_pages(
            pages
        )
        self._meanings = [_parse_token(source, trim) for source in distinct_tokens]
        self._read_attributes = cache(_parse_attributes)
        # Index the distinct start tags by name. The None key holds all of them.
        self._start_tags = defaultdict(dict)
        for token_id, (_, kind, tag, attributes, _) in enumerate(self._meanings):
            if kind == "element":
                casefolded = _decode_attribute(attributes).casefold()
                self._start_tags[tag][token_id] = self._start_tags[None][token_id] = (
                    casefolded
                )

        ids_by_tag = defaultdict(count().__next__)
        tag_ids = self._each(
            [ids_by_tag[tag] for _, _, tag, _, _ in self._meanings], np.int32
        )
        roles = self._each([role for role, _, _, _, _ in self._meanings], np.int8)
        self._ends = element_ends(
            roles == _OPEN, roles == _CLOSE, tag_ids, self._borders
        )

        # Map each token to its node index. Script contents add a second node; end tags have none.
        self._elements = self._found(NodeFilter())
        node_counts = self._each(
            [text != "" for _, _, _, _, text in self._meanings], np.int8
        )
        node_counts[self._elements] += 1
        self._nodes = np.insert(node_counts.cumsum(dtype=np.int32), 0, 0)

    def listed(
        self, needs: Iterable[NodeFilter], node_schema: StructType
    ) -> tuple[pa.Array, ...]:
        """Build the `parse_pages` result. Only matches and their requested subtrees are non-null.

        Script and style contents are always null, since they are not part of any element's text.
        """
        offsets = self._nodes[self._borders]
        num_nodes = self._nodes[-1]
        positions = _positions(offsets)
        index_lists = []
        range_ends = np.zeros_like(self._ends)
        for node_filter in needs:
            matches = self._found(node_filter)
            if node_filter.digits:
                matches = self._numbers_among(matches, node_filter.digits)
            ends = self._ends[matches] if node_filter.subtree else matches + 1
            range_ends[matches] = np.maximum(range_ends[matches], ends)
            indexes = positions[self._nodes[matches]] - 1
            index_lists.append(
                pa.ListArray.from_arrays(matches.searchsorted(self._borders), indexes)
            )
        in_range = np.maximum.accumulate(range_ends) > np.arange(len(range_ends))
        selected = np.flatnonzero(in_range & (np.diff(self._nodes) > 0))

        elements = self._nodes[self._elements]
        spans = np.zeros(num_nodes, np.int32)
        is_element = np.zeros(num_nodes, bool)
        spans[elements] = self._nodes[self._ends[self._elements]] - elements - 1
        is_element[elements] = True
        hierarchy = (
            _compute_hierarchy(positions, spans, is_element)
            if len(node_schema) > len(NODE_SCHEMA)
            else ()
        )

        fields = list(to_arrow_type(node_schema))
        encoded = pa.array(self._pieces[selected]).dictionary_encode()
        distinct_nodes = [
            self._node(token_id) for token_id in encoded.dictionary.to_pylist()
        ]
        node_ids = np.full(num_nodes, -1, np.int32)
        node_ids[self._nodes[selected]] = encoded.indices
        node_ids = pa.array(node_ids, mask=node_ids < 0)
        contents = pa.array(
            distinct_nodes, pa.struct(fields[2 : len(NODE_SCHEMA)])
        ).take(node_ids)
        columns = [positions, spans, *contents.flatten(), *hierarchy]
        nodes = pa.StructArray.from_arrays(
            columns, fields=fields, mask=node_ids.is_null()
        )
        return pa.ListArray.from_arrays(offsets, nodes), self._errors, *index_lists

    def _found(self, node_filter: NodeFilter) -> np.ndarray:
        """Return the indexes of tokens that match the filter's tag, attribute and fragments."""
        attr_name = (node_filter.attribute or "").casefold()
        token_ids = [
            token_id
            for fragment in map(str.casefold, node_filter.fragments)
            for token_id, attributes in self._start_tags[node_filter.tag].items()
            if fragment in attributes and attr_name in attributes
            if not attr_name or self._holds(token_id, node_filter.attribute, fragment)
        ]
        is_match = np.zeros(len(self._meanings), bool)
        is_match[token_ids] = True
        return np.flatnonzero(self._each(is_match, bool))

    def _holds(self, token_id: int, attr_name: str, fragment: str) -> bool:
        _, _, _, attributes, _ = self._meanings[token_id]
        attrs = self._read_attributes(attributes)
        return attr_name in attrs and fragment in attrs[attr_name].casefold()

    def _numbers_among(self, elements: np.ndarray, max_digits: int) -> np.ndarray:
        """Keep elements whose text is 1 to `max_digits` digits. Other text counts as too long."""
        lengths = [0] * len(self._meanings)
        for token_id, (_, kind, _, _, text) in enumerate(self._meanings):
            if kind == "text" and text:
                lengths[token_id] = (
                    len(text) if text.isascii() and text.isdigit() else max_digits + 1
                )
        length_cumsum = self._each(lengths, np.int64).cumsum()
        text_lengths = length_cumsum[self._ends[elements] - 1] - length_cumsum[elements]
        return elements[(text_lengths >= 1) & (text_lengths <= max_digits)]

    def _each(self, values_by_token_id: list | np.ndarray, dtype: type) -> np.ndarray:
        """Expand one value per distinct token into one value per token occurrence."""
        return np.asarray(values_by_token_id, dtype).take(self._pieces)

    def _node(self, token_id: int) -> tuple:
        _, kind, tag, attributes, text = self._meanings[token_id]
        if tag:
            return kind, tag, self._read_attributes(attributes), None
        return kind, None, None, text


def _tokenize_pages(
    pages: pa.Array,
) -> tuple[list[str], np.ndarray, np.ndarray, pa.Array]:
    """Return the distinct tokens, the dictionary-encoded token stream, page offsets and errors."""
    ids_by_token = defaultdict(count().__next__)
    token_ids, offsets, errors = [], [0], []
    for content in pages.cast(pa.large_binary()).to_pylist():
        try:
            token_ids += map(
                ids_by_token.__getitem__, _TOKEN.findall((content or b"").decode())
            )
            errors.append(None)
        except ValueError as exc:
            errors.append(str(exc)[:100])
        offsets.append(len(token_ids))
    token_ids = np.array(token_ids, np.int32)
    offsets = np.array(offsets, np.int32)
    return list(ids_by_token), token_ids, offsets, pa.array(errors, pa.string())


class _Tokens(dict):
    """A cache of parsed tokens keyed by source text, since a site's pages share most markup.

    Each entry holds the token's role, its tag, whether its subtree is requested, and two tuples of
    indexes into `nodes`: those emitted by default and those emitted inside a requested subtree.
    Only a script or style emits two nodes, the element and its contents.
    """

    def __init__(self, needs: tuple[NodeFilter, ...], trim: bool) -> None:
        self.nodes: list[tuple] = []
        self.reads_strings = any(f.strings for f in needs)
        self._trim = trim
        self._string_test = _compile_matcher(
            fragment for f in needs if f.strings for fragment in f.fragments
        )
        self._tests = defaultdict(list)
        tag_patterns = set()
        for tag, attribute, fragments, subtree, *_ in (
            f for f in needs if not f.strings
        ):
            self._tests[tag].append((attribute, _compile_matcher(fragments), subtree))
            tag_patterns.add(
                (re.escape(tag) if tag else _NAME)
                + (r"[\s/]" if attribute else r"[\s/>]")
            )
        skip_pattern = (
            f"(?:(?!<(?i:{'|'.join(sorted(tag_patterns))}))(?:{_TOKEN.pattern}))*+"
        )
        self._next_needed = re.compile(
            f"{skip_pattern}({_TOKEN.pattern})", _TOKEN.flags
        )

    def skim(self, page: str, stack: list) -> Iterator[str]:
        """Yield every token while `stack` is non-empty, otherwise only candidate start tags."""
        pos = 0
        while match := (_TOKEN if stack else self._next_needed).match(page, pos):
            pos = match.end()
            yield match[0 if stack else 1]

    def __missing__(self, source: str) -> tuple:
        role, kind, tag, attributes, text = _parse_token(source, self._trim)
        if kind == "element":
            entry = self._element(role, tag, _parse_attributes(attributes), text)
        else:
            entry = role, tag, False, *self._string(kind, text)
        self[source] = entry
        return entry

    def _element(self, role: int, tag: str, attrs: dict[str, str], code: str) -> tuple:
        subtree_flags = [
            subtree
            for key, matcher, subtree in self._tests[tag] + self._tests[None]
            if key is None or (key in attrs and matcher(attrs[key].casefold()))
        ]
        node_ids = self._add("element", tag, attrs, None) if subtree_flags else ()
        if code and self.reads_strings:
            node_ids += self._string("code", code)[0]
        return role, tag, any(subtree_flags), node_ids, node_ids

    def _string(self, kind: str, text: str) -> tuple[tuple, tuple]:
        node_ids = self._add(kind, None, None, text) if text else ()
        return (
            node_ids
            if self.reads_strings and self._string_test(text.casefold())
            else ()
        ), node_ids

    def _add(self, *node: object) -> tuple[int]:
        self.nodes.append(node)
        return (len(self.nodes) - 1,)


def _parse_token(
    source: str, trim: bool
) -> tuple[int, str | None, str | None, str, str]:
    """Return a token's role, node kind, tag, raw attributes, and text or script/style contents."""
    strip_chars = WHITE_SPACE if trim else ""
    if start := _START_TAG.match(source):
        name, attributes, self_closing, code = start.groups()
        tag = name.lower()
        is_empty = self_closing or tag in _VOID_TAGS or tag in ("script", "style")
        return (
            _OTHER if is_empty else _OPEN,
            "element",
            tag,
            attributes,
            code.strip(strip_chars),
        )
    if not _MARKUP.match(source):
        return _OTHER, "text", None, "", _decode_entities(source).strip(strip_chars)
    if end := _END_TAG.match(source):
        return _CLOSE, None, end[1].lower(), "", ""
    if comment := _COMMENT.fullmatch(source):
        return _OTHER, "comment", None, "", comment[1].strip(strip_chars)
    return _OTHER, None, None, "", ""


def _parse_attributes(source: str) -> dict[str, str]:
    attrs = {key.lower(): a or b or c for key, a, b, c in _ATTRIBUTE.findall(source)}
    return (
        {key: _decode_attribute(text) for key, text in attrs.items()}
        if "&" in source
        else attrs
    )


def _compile_matcher(fragments: Iterable[str]) -> Callable[[str], re.Match | None]:
    return re.compile(
        "|".join(re.escape(fragment.casefold()) for fragment in fragments)
    ).search


def _decode_entities(text: str) -> str:
    # Truncate numeric character references to eight digits, which already exceeds the maximum code
    # point. Python refuses to convert integers with thousands of digits.
    return unescape(_LONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text


def _decode_attribute(text: str) -> str:
    return _ENTITY.sub(_decode_attribute_entity, text) if "&" in text else text


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode as browsers do in attributes: '&center=1' is a query parameter, not a cent sign."""
    name = entity[0][1:]
    return _decode_entities(entity[0]) if name[0] == "#" else html5.get(name, entity[0])
