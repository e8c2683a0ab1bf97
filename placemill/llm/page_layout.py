"""Parse an HTML page into a tree of containers over its text blocks, and score each container.

This is the per-page step of `main_text`. It tolerates malformed markup and runs in linear time.
Outside the article, any signal marks a box as boilerplate. Inside it, removal needs a strong signal.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from html import unescape
from operator import attrgetter, ne
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from placemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML tags grouped by role.
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = {*_HEADING_TAGS, "p", "pre", "blockquote"}
_CONTAINER_TAGS = {
    "",
    "body",
    "main",
    "article",
    "section",
    "div",
    "td",
    "center",
    "form",
}
_BOILERPLATE_TAGS = {
    "header",
    "footer",
    "nav",
    "aside",
    "form",
    "menu",
    "dialog",
    "search",
}
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
_BLOCK_TAGS |= {
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
    "table",
    "caption",
    "tr",
    "th",
    "figure",
}
_BLOCK_TAGS |= {"figcaption", "details", "summary", "address", "fieldset", "hgroup"}
_PANEL_TAGS = {"div", "section", "article", "main"}
_LIST_TAGS = {"ul", "ol", "dl", "table"}
_WIDGET_TAGS = {
    "button",
    "select",
    "label",
    "svg",
    "object",
    "video",
    "audio",
    "canvas",
    "template",
}
_VOID_TAGS = {
    "area",
    "base",
    "col",
    "embed",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_RAW_TEXT_TAGS = "script", "style", "title", "textarea", "noscript", "iframe"
_TAGS_CLOSED_BY_BLOCK = {"p", *_HEADING_TAGS}
_TEXT_BLOCK_TAGS = {*_TAGS_CLOSED_BY_BLOCK, "pre", "li", "dt", "dd", "figcaption"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

# Class, id and role tokens, grouped by the kind of element they indicate.
_CONTENT_WORDS = {"article", "content", "entry", "main", "post", "story"}
_HEADER_WORDS = {"header", "head"}
_COMMENT_WORDS = {
    "comment",
    "comments",
    "reply",
    "replies",
    "respond",
    "responses",
    "disqus",
}
_ADVERT_WORDS = set(
    "ad ads advert adverts advertisement adsbygoogle dfp sponsor sponsored promo".split()
)
# These indicate boilerplate in any name.
_STRONG_BOILERPLATE_WORDS = {
    *_ADVERT_WORDS,
    "comment",
    "comments",
    "disqus",
    "newsletter",
    "sidebar",
    "footer",
}
_STRONG_BOILERPLATE_WORDS |= {
    "nav",
    "navbar",
    "breadcrumb",
    "breadcrumbs",
    "pagination",
    "subscribe",
    "signup",
}
# The rest are ambiguous: they may also name a topic, as in `side-effects` or `cookie-dough`.
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | _COMMENT_WORDS
_BOILERPLATE_WORDS |= set("""
    navigation menu pager toolbar topbar masthead skip foot contentinfo copyright legal
    side aside rail widget complementary related recommended popular trending teaser
    share sharing social tags byline cookie cookies consent gdpr notice alert popup modal overlay
    dialog banner advertising login search
    """.split())
# Only these mark an element as boilerplate within a line of text.
_INLINE_BOILERPLATE_WORDS = _ADVERT_WORDS | {"share", "sharing", "skip"}
# Neutral words that accompany boilerplate words, as in "Share this post" or `share-bar`.
_LABEL_WORDS = _CONTENT_WORDS | {
    "this",
    "our",
    "to",
    "now",
    "posts",
    "articles",
    "links",
    "recent",
}
_LABEL_WORDS |= set("""
    area bar block box btn button buttons card col column container icons inline inner item items
    link list media module panel section site slot stories text tools unit wrap wrapper
    top bottom left right js
    """.split())
# Classes such as `has-sidebar` and `tag-social` describe the page, not the element.
_MODIFIER_CLASS_PREFIXES = "has-", "with-", "no-", "tag-", "category-"

# Captions that identify boilerplate when the markup doesn't.
_CAPTION_PATTERN = re.compile(
    r"(?:(?:\d+ |readers?'? |user )?(?:comments?|replies|responses|kommentare|commentaires"
    r"|comentarios)|leave a (?:comment|reply)|advertisement|anzeige|sponsored|most (?:read|popular)"
    r"|(?:related|more) (?:articles|links|posts|stories)|you (?:may|might) also like)[\s\d():]*",
    re.IGNORECASE,
)
# Headings of an article's reference section, whose links count as content.
_REFERENCES_PATTERN = re.compile(
    r"(?:sources?|references|bibliography|(?:foot)?notes|further reading|quellen|fuentes):?",
    re.IGNORECASE,
)
# Questions and quote attributions: short lines that are not comment signatures.
_NON_SIGNATURE_PATTERN = re.compile(r"\?$|^[—–-]|^Q[:.]")

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_SELF_CLOSING_PATTERN = re.compile(r"""(?:^|["'\s])/$""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_LONG_CHARREF_PATTERN = re.compile(r"&#([0-9]{9,})")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_TRAILING_COUNT_PATTERN = re.compile(r"\b[0-9]{1,3}(?=\W*$)")
_SERIAL_NUMBER_PATTERN = re.compile(r"(?<=[-_])\d+|\d{3,}")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_SHORT_LINE_LENGTH = 40
_TITLE_DISTANCE = 3


@dataclass(eq=False)
class Box:
    """An HTML element spanning the page's blocks from `first` to `end` (exclusive)."""

    parent: Box | None
    tag: str
    step: str
    first: int
    names: Collection[Collection[str]] = ()
    id_words: Collection[str] = ()
    hidden: bool = False
    inline: bool = False
    end: int = 0
    path: int = 0
    links: int = 0
    children: list[Box] = field(default_factory=list)
    paragraphs: list[int] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    prose_chars: int = 0
    holds_table: bool = False
    in_table: bool = False
    in_article: bool = False
    amid_prose: bool = False
    cited: bool = False
    holds_title: bool = False
    holds_main: bool = False
    holds_content: bool = False
    in_content: bool = False
    dropped: bool = False
    score: float = 0.0

    @property
    def words(self) -> set[str]:
        return set().union(*self.names)

    @property
    def named_as_content(self) -> bool:
        return self.tag in _CONTENT_WORDS or not all(
            map(_CONTENT_WORDS.isdisjoint, self.names)
        )

    def is_called(self, keywords: set[str]) -> bool:
        """Return whether any name consists only of `keywords`, ignoring `_LABEL_WORDS`."""
        word_sets = (set(name) - _LABEL_WORDS for name in self.names)
        return any(words and words <= keywords for words in word_sets)

    def lineage(self) -> Iterator[Box]:
        box = self
        while box.parent:
            yield box
            box = box.parent

    def readable_path(self) -> str:
        return ">".join(reversed([box.step for box in self.lineage()]))


# The `Box` fields set by the parser, in declaration order.
_GET_PARSED_FIELDS = attrgetter(
    *"tag step first names id_words hidden inline end path links".split()
)


class Block(NamedTuple):
    box: Box
    text: str
    link_chars: int


class Outline(NamedTuple):
    """A page's parsed boxes and blocks, before classification and scoring."""

    boxes: list[Box]
    blocks: list[Block]

    @classmethod
    def read(cls, html: str | None) -> Outline:
        parser = _OutlineParser()
        parser.read(html or "")
        return cls(parser.boxes, parser.blocks)

    def paths(self) -> list[int]:
        return sorted({box.path for box in self.boxes})

    def pack(self) -> bytes:
        box_indices = {box: index for index, box in enumerate(self.boxes)}
        boxes = [
            (box_indices.get(box.parent), *_GET_PARSED_FIELDS(box))
            for box in self.boxes
        ]
        blocks = [(box_indices[box], *rest) for box, *rest in self.blocks]
        payload = json.dumps([boxes, blocks], ensure_ascii=False, default=sorted)
        return zlib.compress(payload.encode(), 1)

    @classmethod
    def unpack(cls, packed: bytes) -> Outline:
        box_records, block_records = json.loads(zlib.decompress(packed))
        boxes: list[Box] = []
        for parent_index, *parsed_fields in box_records:
            boxes.append(
                box := Box(boxes[parent_index] if boxes else None, *parsed_fields)
            )
            if box.parent:
                box.parent.children.append(box)
        return cls(
            boxes, [Block(boxes[index], *rest) for index, *rest in block_records]
        )


class Page:
    """Classifies and scores an outline's boxes, dropping those on `template_paths` as boilerplate."""

    def __init__(self, outline: Outline, template_paths: Collection[int] = ()) -> None:
        self.boxes, self.blocks = outline
        self._threads: set[int] = set()
        self._measure()
        self._drop_furniture(template_paths)
        self._score()

    def candidates(self) -> list[Box]:
        """Return the containers that could hold the main text."""
        return [
            box for box in self.boxes if box.score > 0 and box.tag in _CONTAINER_TAGS
        ]

    def merit(self, box: Box) -> float:
        """Return the box's score, boosted if its name or a leading title marks it as the article."""
        leading_blocks = self._kept(
            max(box.first - 1, 0), min(box.first + _TITLE_DISTANCE, box.end)
        )
        if box.tag in ("", "body"):
            title_weight = 1
        elif any(block.box.tag == "h1" for block in leading_blocks):
            title_weight = 3
        else:
            title_weight = 2 if self._subtitle_of(box) else 1
        return box.score * title_weight * (3 if box.named_as_content else 1)

    def main_text(self, box: Box) -> str:
        """Return the text of the article whose body is `box`, with its title and sibling sections."""
        box = next(
            (ancestor for ancestor in box.lineage() if ancestor.tag == "article"), box
        )
        parts = [box]
        if (
            box.parent
            and not box.holds_title
            and box.step not in ("div", "td", "article")
        ):
            parts = [
                sibling for sibling in box.parent.children if sibling.step == box.step
            ]
        body = self._kept(parts[0].first, parts[-1].end)
        if not box.holds_title:
            body = self._lead_of(parts[0]) + body
        return "\n".join(block.text for block in body)

    def wordings(self) -> dict[int, int]:
        """Map each candidate template path to a hash of its distinct retained texts."""
        prefix_sums = [0]
        for block in self.blocks:
            prefix_sums.append(
                prefix_sums[-1] + (not block.box.dropped and _hash(block.text))
            )
        hashes_by_path: dict[int, set[int]] = defaultdict(set)
        for box in self.boxes:
            if (
                box.tag in _CONTAINER_TAGS
                or box.step != box.tag
                and box.tag not in _HEADING_TAGS
            ):
                hashes_by_path[box.path].add(
                    prefix_sums[box.end] - prefix_sums[box.first]
                )
        return {
            path: sum(hashes) % (1 << 63)
            for path, hashes in hashes_by_path.items()
            if any(hashes)
        }

    def thread_paths(self) -> set[int]:
        """Return the paths on this page that contain only structurally detected comments."""
        return self._threads - {box.path for box in self.boxes if not box.dropped}

    def _kept(self, start: int, end: int) -> list[Block]:
        return [block for block in self.blocks[start:end] if not block.box.dropped]

    def _lead_of(self, box: Box) -> list[Block]:
        """Return the title just before the box, and any blocks in between."""
        preceding = self._kept(0, box.first)[-_TITLE_DISTANCE:]
        subtitle = self._subtitle_of(box)
        for index, block in reversed(list(enumerate(preceding))):
            if block.box.tag == "h1" and (
                not subtitle or block.box.parent is box.parent
            ):
                return preceding[index:]
        return [subtitle] if subtitle and subtitle.box.parent is not box else []

    def _subtitle_of(self, box: Box) -> Block | None:
        """Return the h2 just before the box or at its start, which many sites use as the title."""
        for block in self._kept(max(box.first - 1, 0), box.first + 1):
            if block.box.tag == "h2" and block.box.parent in (box, box.parent):
                return block
        return None

    def _measure(self) -> None:
        for index, (box, text, link_chars) in enumerate(self.blocks):
            box.chars += len(text)
            box.link_chars += link_chars
            if box.tag == "p":
                box.parent.paragraphs.append(index)
                box.parent.prose_chars += len(text)
        for box in self.boxes[:0:-1]:
            box.holds_table |= box.tag in ("table", "dl")
            box.parent.holds_table |= box.holds_table
            box.holds_title |= box.tag == "h1"
            box.holds_main |= box.tag == "main"
            box.parent.holds_title |= box.holds_title
            box.parent.holds_main |= box.holds_main
            box.parent.holds_content |= box.holds_content or box.named_as_content
            box.parent.chars += box.chars
            box.parent.link_chars += box.link_chars
            box.parent.links += box.links

    def _drop_furniture(self, template_paths: Collection[int]) -> None:
        paragraph_indices = (
            index for index, block in enumerate(self.blocks) if block.box.tag == "p"
        )
        first_paragraph = next(paragraph_indices, len(self.blocks))
        for box in self.boxes[1:]:
            self._locate(box)
            # Exempt data tables: they repeat a few values across articles, so they resemble templates.
            is_template = box.path in template_paths and not box.in_table
            box.dropped |= box.parent.dropped or is_template or self._is_furniture(box)
            if (
                box.dropped
                and box.tag in _LIST_TAGS
                and (heading := self._heading_of(box))
            ):
                heading.box.dropped |= not self._paragraph_follows(box) or _is_caption(
                    heading.text
                )
            if not (box.dropped or box.amid_prose) and len(box.children) > 1:
                for thread in self._comments_in(box, after=first_paragraph):
                    thread.dropped = True
                    self._threads.add(thread.path)

    def _locate(self, box: Box) -> None:
        """Flag the box's position relative to the article text. Its parent must be flagged first."""
        parent = box.parent
        box.in_content = parent.in_content or box.named_as_content
        is_body = (
            parent.tag not in ("", "body") and 3 * parent.prose_chars > parent.chars
        )
        box.in_article = parent.in_article or parent.in_content or is_body
        if box.in_article:
            paragraphs = parent.paragraphs
            is_between = (
                bool(paragraphs)
                and paragraphs[0] < box.first
                and box.end <= paragraphs[-1]
            )
            box.amid_prose = (is_between or parent.amid_prose) and not box.holds_title
            box.in_table = (
                box.holds_table or parent.in_table and parent.tag not in _PANEL_TAGS
            )
            box.cited = parent.cited or self._is_cited(box)

    def _is_cited(self, box: Box) -> bool:
        """Return whether the box's links belong to the article, as references or an embedded list."""
        if not box.links:
            return False
        if box.tag not in _LIST_TAGS:
            return bool(
                box.chars and _REFERENCES_PATTERN.fullmatch(self._own_opening(box))
            )
        heading = self._heading_of(box)
        caption = heading.text if heading else ""
        is_embedded = box.amid_prose and not _is_caption(caption)
        return is_embedded or bool(_REFERENCES_PATTERN.fullmatch(caption))

    def _heading_of(self, box: Box) -> Block | None:
        preceding = self.blocks[max(box.first - 1, 0) : box.first]
        subheadings = (
            block for block in preceding if block.box.tag in _HEADING_TAGS - {"h1"}
        )
        return next(
            (block for block in subheadings if block.box.parent is box.parent), None
        )

    def _is_furniture(self, box: Box) -> bool:
        if box.hidden or box.inline:
            return True
        if self._wraps_article(box):
            return False
        words = (
            box.words - {*box.id_words} if self._is_anchored_part(box) else box.words
        )
        if not _BOILERPLATE_WORDS.isdisjoint(words):
            is_strong_match = not _STRONG_BOILERPLATE_WORDS.isdisjoint(
                words
            ) or box.is_called(_BOILERPLATE_WORDS)
            if is_strong_match or not box.in_article:
                return True
        if box.tag == "header" or not _HEADER_WORDS.isdisjoint(words):
            precedes_paragraph = box.parent.tag not in (
                "",
                "body",
            ) and self._paragraph_follows(box)
            return not (box.in_content or precedes_paragraph)
        return box.tag in _BOILERPLATE_TAGS or self._reads_as_furniture(box)

    def _is_anchored_part(self, box: Box) -> bool:
        """Return whether the id is just the slug of an article heading, such as `social-impact`."""
        if not (box.id_words and box.in_content and box.chars):
            return False
        first_box, heading, _ = self.blocks[box.first]
        if first_box.tag not in _HEADING_TAGS or box not in (
            first_box,
            first_box.parent,
        ):
            return False
        heading_words = _tokenize_names(heading)
        is_topic = (
            box is first_box or not heading_words <= _BOILERPLATE_WORDS | _LABEL_WORDS
        )
        return (
            is_topic and heading_words == {*box.id_words} and not _is_caption(heading)
        )

    def _wraps_article(self, box: Box) -> bool:
        """Return whether the box contains the article, even if it is named like boilerplate."""
        text_fraction = self._share(box)
        if box.holds_main or box.tag == "form" and text_fraction > 0.9:
            return True
        if self.boxes[0].holds_title:
            return box.holds_title and (
                box.tag == "article" or text_fraction > 0.5 and box.tag != "header"
            )
        return (
            box.holds_content
            and text_fraction > 0.8
            and _COMMENT_WORDS.isdisjoint(box.words)
        )

    def _reads_as_furniture(self, box: Box) -> bool:
        """Return whether the box has a high link density or starts with a boilerplate caption."""
        if box.tag in _PROSE_TAGS or box.holds_title or not box.chars:
            return False
        is_panel = box.tag in ("div", "section")
        if (
            box.link_chars > 0.7 * box.chars
            and (is_panel or box.links > 1)
            and not box.cited
        ):
            return self._share(box) < 0.5
        return is_panel and _is_caption(self._own_opening(box))

    def _share(self, box: Box) -> float:
        """Return the fraction of the page's non-link text that is in the box."""
        root = self.boxes[0]
        return (box.chars - box.link_chars) / max(1, root.chars - root.link_chars)

    def _own_opening(self, box: Box) -> str:
        """Return the text of the box's first block, unless it belongs to a nested container."""
        first_box, text, _ = self.blocks[box.first]
        return (
            text
            if first_box is box
            or first_box.parent is box
            and first_box.tag in _PROSE_TAGS
            else ""
        )

    def _paragraph_follows(self, box: Box) -> bool:
        following = self.blocks[box.end : box.end + 1]
        return any(
            block.box.tag == "p" and block.box.parent is box.parent
            for block in following
        )

    def _comments_in(self, box: Box, after: int) -> list[Box]:
        """Detect unlabelled comments by structure: similar siblings, each with a signature line.

        Return those that start past block index `after` and outside the box's own paragraphs, or
        `box` itself if it consists mostly of comments.
        """
        sibling_groups = defaultdict(list)
        for child in box.children:
            if child.tag in ("div", "article", "li") and child.first > after:
                sibling_groups[child.step].append(child)
        threads = (
            group
            for group in sibling_groups.values()
            if len(group) > 1 and self._is_thread(group, box)
        )
        comments = [comment for thread in threads for comment in thread]
        is_thread = (
            box.first > after
            and sum(comment.chars for comment in comments) > 0.8 * box.chars
        )
        return [box] if is_thread and not box.holds_title else comments

    def _is_thread(self, siblings: list[Box], parent: Box) -> bool:
        """Return whether all siblings have signatures and aren't embedded in prose or numbered steps."""
        if (
            parent.paragraphs
            and parent.paragraphs[0] < siblings[0].first < parent.paragraphs[-1]
        ):
            return False
        signatures = list(map(self._signature, siblings))
        if not all(signatures):
            return False
        incremented = (
            _TRAILING_COUNT_PATTERN.sub(lambda match: str(int(match[0]) + 1), line)
            for line in signatures
        )
        return signatures[0] == signatures[1] or any(
            map(ne, incremented, signatures[1:])
        )

    def _signature(self, box: Box) -> str | None:
        """Return the comment signature, if any: a short, separate line at the box's start or end."""
        if box.end - box.first < 2 or box.holds_title:
            return None
        boundary_blocks = self.blocks[box.first], self.blocks[box.end - 1]
        line, message = sorted(boundary_blocks, key=lambda block: len(block.text))
        has_distinct_markup = (
            line.box.step != message.box.step
            and line.box.tag not in {*_HEADING_TAGS, "li"}
        )
        is_quotation = "blockquote" in (message.box.tag, message.box.parent.tag)
        is_signature = len(
            line.text
        ) <= _SHORT_LINE_LENGTH and not _NON_SIGNATURE_PATTERN.search(line.text)
        return (
            line.text
            if has_distinct_markup and is_signature and not is_quotation
            else None
        )

    def _score(self) -> None:
        """Score text at full weight for its nearest container, halving it for each outer container."""
        for box, text, link_chars in self._kept(0, len(self.blocks)):
            box.score += max(len(text) - link_chars, 0.1) * (
                1 if box.tag in _PROSE_TAGS else 0.5
            )
        for box in self.boxes[:0:-1]:
            box.parent.score += box.score * (0.5 if box.tag in _CONTAINER_TAGS else 1)


class _OutlineParser:
    """Parses HTML into boxes and blocks. An inline element gets a box only if its text is dropped."""

    def __init__(self) -> None:
        self.boxes = [Box(None, "", "", 0)]
        self.blocks: list[Block] = []
        self._top = self._owner = self.boxes[0]
        self._open: Counter[str] = Counter()
        self._never_ended: set[str] = set()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = self._after_break = self._has_text = False

    def read(self, html: str) -> None:
        position = 0
        while match := _MARKUP_PATTERN.search(html, position):
            if match.start() > position:
                self._text(html[position : match.start()])
            position = match.end()
            tag = (match[2] or "").lower()
            if match[1]:
                self._end_tag(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                position = self._skip_raw_text(html, match)
            elif tag and tag not in _VOID_TAGS:
                self._start_tag(tag, match[3])
        self._text(html[position:])
        while self._top.parent:
            self._close()
        self._end_block()
        self._top.end = len(self.blocks)

    def _skip_raw_text(self, html: str, start_match: re.Match) -> int:
        """Return a raw text element's end offset. `<title/>` is empty in SVG or with no end tag."""
        tag = start_match[2].lower()
        is_self_closing = _SELF_CLOSING_PATTERN.search(start_match[3])
        if is_self_closing and (self._open["svg"] or tag in self._never_ended):
            return start_match.end()
        end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, start_match.end())
        if is_self_closing and not end_match[0]:
            self._never_ended.add(tag)
            return start_match.end()
        return end_match.start()

    def _text(self, raw_text: str) -> None:
        if not self._top.inline:
            self._pieces.append(
                text := _decode_entities(raw_text) if "&" in raw_text else raw_text
            )
            self._owner = self._top
            self._link_chars += self._in_link and len(text.strip())
            self._after_break &= text.isspace()
            self._has_text |= not text.isspace()

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(self._owner, text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars, self._has_text = [], 0, False

    def _start_tag(self, tag: str, raw_attrs: str) -> None:
        if tag == "br" and not self._after_break:
            self._pieces.append(" ")
            self._after_break = True
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag in _BLOCK_TAGS or "-" in tag and self._top.tag not in _TEXT_BLOCK_TAGS:
            self._end_implied(tag)
            self._push(self._box(tag, "" if tag == "body" else raw_attrs))
        elif tag not in ("html", "head"):
            self._start_inline(tag, raw_attrs)

    def _start_inline(self, tag: str, raw_attrs: str) -> None:
        if tag == "a":
            self._in_link = "href" in raw_attrs.lower()
            self._top.links += self._in_link
        must_drop = tag in _WIDGET_TAGS or self._open[tag]
        if must_drop or raw_attrs:
            box = self._box(tag, raw_attrs)
            # Within a sentence or code listing, a class such as `legal` or `comment` is only styling.
            in_text = self._top.tag in _TEXT_BLOCK_TAGS or self._has_text
            is_boilerplate = box.is_called(
                _INLINE_BOILERPLATE_WORDS if in_text else _BOILERPLATE_WORDS
            )
            box.inline = must_drop or box.hidden or is_boilerplate
            if box.inline and not _SELF_CLOSING_PATTERN.search(raw_attrs):
                self._push(box)

    def _end_implied(self, tag: str) -> None:
        self._end_block()
        while (
            self._top.tag in _TAGS_CLOSED_BY_BLOCK
            or self._top.tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close()

    def _end_tag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open[tag]:
            while self._close().tag != tag:
                continue
        elif tag == "p":
            self._end_block()

    def _box(self, tag: str, raw_attrs: str) -> Box:
        box = Box(self._top, tag, tag, len(self.blocks))
        if raw_attrs:
            attrs = {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
            }
            all_names = " ".join(
                attrs.get(name, "") for name in ("class", "id", "role")
            ).split()
            names = [
                name
                for name in all_names
                if not name.startswith(_MODIFIER_CLASS_PREFIXES)
            ]
            box.names = [_tokenize_names(name) for name in names]
            if "id" in attrs:
                class_role_words = _tokenize_names(
                    f"{attrs.get('class', '')} {attrs.get('role', '')}"
                )
                box.id_words = box.words - class_role_words
            box.step = (
                f"{tag}.{_SERIAL_NUMBER_PATTERN.sub('#', names[0])}" if names else tag
            )
            box.hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
            box.hidden |= bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
            box.hidden |= _is_caption(attrs.get("aria-label", ""))
        return box

    def _push(self, box: Box) -> None:
        box.path = _hash(box.step, self._top.path)
        self._top.children.append(box)
        self.boxes.append(box)
        self._open[box.tag] += 1
        self._top = box

    def _close(self) -> Box:
        box = self._top
        if not box.inline:
            self._end_block()
            # An unclosed link ends with the element in which it was opened.
            self._in_link &= not box.links
        box.end = len(self.blocks)
        self._open[box.tag] -= 1
        self._top = box.parent
        return box


def _is_caption(text: str) -> bool:
    return bool(_CAPTION_PATTERN.fullmatch(text))


def _tokenize_names(names: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}


def _decode_entities(text: str) -> str:
    """Decode HTML character references, including numeric ones too long for `int` to parse."""
    return unescape(
        _LONG_CHARREF_PATTERN.sub(
            lambda match: f"&#{match[1].lstrip('0')[:8] or 0}", text
        )
    )


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1
