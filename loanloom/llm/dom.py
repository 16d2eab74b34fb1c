"""Parse an HTML page into a tree of containers and a list of text blocks."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import cached_property
from html.parser import HTMLParser
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from loanloom.llm.markup import (
    CHAPTER_WEIGHT,
    BOILERPLATE_WEIGHT,
    describe_element,
    is_advert,
    is_heading_anchor,
    is_hidden,
)

# Elements that mark a page's main content.
ARTICLE_TAGS = ("article", "main")

# Only these headings can be the page title. Lower ranks take precedence.
TITLE_RANKS = {"h1": 1, "h2": 2}
UNTITLED_RANK = 3

# Elements whose content is never rendered as body text.
_NON_CONTENT_TAGS = frozenset(
    "title script style noscript noframes template svg iframe object canvas video audio select datalist textarea "
    "button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_FORM_CONTROL_TAGS = frozenset("input select textarea button".split())

# Inline elements. An unclosed one ends with its enclosing block.
_INLINE_TAGS = frozenset("a span ins b i em strong small sup label button".split())

# Block elements: sections are always containers, while lists and tables count as layout only outside an article.
_SECTION_TAGS = frozenset(
    "main article section div header footer nav aside form menu dialog".split()
)
_LIST_AND_TABLE_TAGS = frozenset("ul ol dl table td center".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
_PARAGRAPH_TAGS = frozenset(
    "p li dt dd tr th caption pre blockquote figure figcaption address details summary".split()
)
_BLOCK_TAGS = _SECTION_TAGS | _LIST_AND_TABLE_TAGS | _HEADING_TAGS | _PARAGRAPH_TAGS

# Blocks that label the content after them, and blocks whose links count as prose.
_LABEL_TAGS = frozenset("h2 h3 h4 h5 h6 dt th caption".split())
_PROSE_TAGS = _HEADING_TAGS | {"p", "blockquote"}

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"tr", "td", "th"},
}

_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")
_MARKUP_START = re.compile("<[A-Za-z/!?]")


def stable_hash(text: str) -> int:
    """Return a hash that is deterministic across processes and fits in a Spark long."""
    return xxh3_64_intdigest(text.encode()) >> 1


@dataclass(eq=False, repr=False)
class Container:
    """An element that contains blocks. `key` hashes its site and DOM path, so pages with the same template share it."""

    key: int
    tag: str
    signature: str = ""
    parent: "Container | None" = None
    credit: float = 1.0
    in_article: bool = False
    # The element's id, if that is the only reason it was down-weighted.
    doubted_id: str | None = None
    title: int = UNTITLED_RANK
    holds_title: bool = False
    link_characters: int = 0
    is_record: bool | None = None
    layout: list[str] = field(default_factory=list)
    children: dict[str, list["Container"]] = field(default_factory=dict)
    # Maps each distinct block text to whether it is a label.
    texts: dict[str, bool] = field(default_factory=dict)

    @property
    def length(self) -> int:
        """The character count of this container's distinct blocks, excluding descendants."""
        return sum(map(len, self.texts))

    @cached_property
    def mould(self) -> int:
        """A structural hash, shared by siblings with the same signature and the same set of child signatures."""
        return stable_hash(",".join([self.signature, *sorted(set(self.layout))]))

    def near_texts(self) -> set[str]:
        """Return the non-label block texts of this container and its direct children."""
        nodes = [self, *(child for group in self.children.values() for child in group)]
        return {
            text
            for node in nodes
            for text, is_label in node.texts.items()
            if not is_label
        }


class Block(NamedTuple):
    """A run of text between two block elements, with whitespace collapsed."""

    container: Container
    text: str
    is_label: bool


def _mark_repeated_records(siblings: list[Container]) -> None:
    """Mark same-structure siblings as records (e.g. comments or teasers) if they repeat a block such as "Reply"."""
    by_structure = defaultdict(list)
    for sibling in siblings:
        by_structure[sibling.mould].append((sibling, sibling.near_texts()))
    for group in (group for group in by_structure.values() if len(group) > 1):
        text_counts = Counter(text for _, texts in group for text in texts)
        for sibling, texts in group:
            sibling.is_record = len(texts) > 1 and 2 * max(
                map(text_counts.get, texts)
            ) > len(group)


class Page(HTMLParser):
    """A parsed page from a `site`, with its `containers` (parents first) and its `blocks` in document order.

    Parsing is as lenient as a browser's: end tags may be missing or unmatched, and the page may be truncated anywhere.
    """

    def __init__(self, html: str, site: str = ""):
        super().__init__()
        self.containers = [Container(stable_hash(site), "body")]
        self.blocks: list[Block] = []
        self._open = [("body", self.containers[0])]
        self._open_tags = Counter()
        self._text = []
        self._silent_tag = None
        self._open_in_silence = Counter()
        self._in_link = False
        self._form: Container | None = None
        self.feed(_OVERLONG_CHAR_REFERENCE.sub("�", html))
        # Drop unterminated markup, as browsers do. The base class would reparse it from every "<", in quadratic time.
        if not _MARKUP_START.match(self.rawdata):
            self.close()
        self._end_block()
        for siblings in (
            group
            for container in self.containers
            for group in container.children.values()
        ):
            if len(siblings) > 1:
                _mark_repeated_records(siblings)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        # Only down-weight forms with visible controls; any other form is just a wrapper.
        if (
            tag in _FORM_CONTROL_TAGS
            and self._open_tags["form"]
            and not is_hidden(attributes)
        ):
            self._form.credit = min(self._form.credit, BOILERPLATE_WEIGHT)
        if self._silent_tag:
            self._open_in_silence[tag] += 1
        elif tag == "hr":
            self._end_block()
        elif tag in _VOID_TAGS:
            self._text.append(" " * (tag == "br"))
        elif tag in _BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag in _NON_CONTENT_TAGS or (
            attrs
            and tag in _INLINE_TAGS
            and (is_hidden(attributes) or is_advert(attributes))
        ):
            self._silent_tag, self._open_in_silence = tag, Counter([tag])
        elif tag == "a":
            self._in_link = self._open[-1][0] not in _PROSE_TAGS

    def handle_endtag(self, tag: str) -> None:
        if self._silent_tag:
            self._end_in_silence(tag)
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while self._open_tags[tag] and self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._silent_tag:
            self._text.append(data)
            if self._in_link:
                self._open[-1][1].link_characters += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class raises on unknown marked sections."""
        return self.parse_bogus_comment(i, report)

    def _end_in_silence(self, tag: str) -> None:
        if self._open_in_silence[tag]:
            self._open_in_silence[tag] -= 1
            if not self._open_in_silence[self._silent_tag]:
                self._silent_tag = None
        elif self._silent_tag in _INLINE_TAGS and self._open_tags[tag]:
            self._silent_tag = None
            self.handle_endtag(tag)

    def _start_block(self, tag: str, attributes: dict) -> None:
        self._end_block()
        while self._open[-1][0] == "p" or self._open[-1][0] in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close_innermost()
        container = parent = self._open[-1][1]
        # Ignore a heading's id, which only repeats its text.
        name_attrs = (
            ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
        )
        names = " ".join(filter(None, map(attributes.get, name_attrs)))
        signature, role, weight = describe_element(tag, names, parent.in_article)
        weight *= not is_hidden(attributes)
        parent.layout.append(signature)
        if (
            weight < 1
            or tag in _SECTION_TAGS
            or (tag in _LIST_AND_TABLE_TAGS and not parent.in_article)
        ):
            siblings = parent.children.setdefault(signature, [])
            key = stable_hash(f"{parent.key} {signature} {len(siblings)}")
            container = Container(
                key,
                role,
                signature,
                parent,
                weight,
                parent.in_article or role in ARTICLE_TAGS,
            )
            if 0 < weight < CHAPTER_WEIGHT and (tag == "section" or parent.in_article):
                names_without_id = " ".join(
                    filter(None, map(attributes.get, ("class", "role")))
                )
                if describe_element(tag, names_without_id, parent.in_article)[2] == 1:
                    container.doubted_id = attributes.get("id")
            siblings.append(container)
            self.containers.append(container)
        if tag == "form":
            self._form = container
        self._open.append((tag, container))
        self._open_tags[tag] += 1

    def _close_innermost(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            tag, container = self._open[-1]
            is_leading_heading = (
                container.doubted_id and tag in _HEADING_TAGS and not container.texts
            )
            if (
                is_leading_heading
                and container.tag != "form"
                and is_heading_anchor(container.doubted_id, text)
            ):
                container.credit = CHAPTER_WEIGHT
            container.texts[text] = tag in _LABEL_TAGS
            container.title = min(container.title, TITLE_RANKS.get(tag, UNTITLED_RANK))
            self.blocks.append(Block(container, text, tag in _LABEL_TAGS))
            while tag in TITLE_RANKS and container and not container.holds_title:
                container.holds_title, container = True, container.parent
        self._text, self._in_link = [], False
