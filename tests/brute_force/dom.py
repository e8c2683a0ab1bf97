"""A DOM tree built on the standard library's HTML parser."""

import re
from dataclasses import dataclass, field
from html import unescape
from html.parser import HTMLParser

VOID_TAGS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)


@dataclass(eq=False)
class Node:
    kind: str
    tag: str | None = None
    attrs: dict = field(default_factory=dict)
    raw: str = ""
    inside: list = field(default_factory=list)
    parent: "Node | None" = None

    @property
    def children(self) -> list:
        return [node for node in self.inside if node.tag and node.parent is self]

    @property
    def ancestors(self) -> list:
        """The ancestor elements, nearest first."""
        return [self.parent, *self.parent.ancestors] if self.parent.tag else []

    @property
    def elders(self) -> list:
        """The preceding sibling elements, nearest first."""
        siblings = self.parent.children
        return siblings[: siblings.index(self)][::-1]

    @property
    def text(self) -> str:
        if self.kind != "element":
            return self.raw.strip()
        return "".join(node.text for node in self.inside if node.kind == "text")

    @property
    def nodes(self) -> list:
        return [node for node in self.inside if node.tag or node.text]

    @property
    def strings(self) -> list[str]:
        return [node.text for node in self.nodes if not node.tag]

    @property
    def hrefs(self) -> list[str]:
        return [link["href"] for link in self.all("a")]

    def __getitem__(self, attribute: str) -> str:
        return self.attrs.get(attribute, "")

    def all(self, tag=None, predicate=lambda node: True) -> list:
        return [
            node
            for node in self.inside
            if node.tag and tag in (None, node.tag) and predicate(node)
        ]

    def with_class(self, *names, tag=None) -> list:
        return self.all(tag, lambda node: set(names) & set(node["class"].split()))

    def divs(self, *fragments) -> list:
        return self.all(
            "div", lambda div: any(part in div["class"].lower() for part in fragments)
        )


def first(values, default=None):
    return next(iter(values), default)


def first_text(nodes):
    return first(node.text for node in nodes)


def parse(html: str | None) -> Node:
    builder = _DomBuilder()
    builder.feed(html or "")
    # Anything left in the parser's buffer is an unterminated entity, script or markup fragment.
    if builder.cdata_elem:
        builder.handle_data(builder.rawdata)
    elif not re.match("<[a-zA-Z/!?]", builder.rawdata):
        builder.handle_data(unescape(builder.rawdata))
    return builder.open[0]


class _DomBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node("element")]
        self.run = None

    def _add(self, node):
        self.run, node.parent = None, self.open[-1]
        for ancestor in self.open:
            ancestor.inside.append(node)
        return node

    def handle_startendtag(self, tag, attrs):
        return self._add(
            Node("element", tag, {name: value or "" for name, value in attrs})
        )

    def handle_starttag(self, tag, attrs):
        element = self.handle_startendtag(tag, attrs)
        if tag not in VOID_TAGS:
            self.open.append(element)

    def handle_endtag(self, tag):
        self.run = None
        if depths := [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        if self.run is None:
            self.run = self._add(Node("code" if self.cdata_elem else "text"))
        self.run.raw += data

    def handle_comment(self, data):
        self._add(Node("comment", raw=data))

    def handle_decl(self, decl):
        self.run = None
