"""Parse HTML into a flat list of text blocks without building a DOM tree.

The parser accepts any input and runs in linear time. Unclosed tags end where a browser would close
them, and unmatched end tags are ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from typing import NamedTuple


class Zone(IntEnum):
    """How strongly the enclosing markup indicates that a block is main content."""

    UNMARKED = 0
    CONTENT = 1
    ARTICLE = 2


class Block(NamedTuple):
    """A text block and its markup context.

    `is_furniture` flags boilerplate. `container` is the id of the nearest ancestor element that
    groups paragraphs.
    """

    text: str
    words: int
    link_density: float
    is_heading: bool
    is_furniture: bool
    zone: Zone
    container: int


# HTML tags grouped by their role in text extraction.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    "article body center div html main section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    _HEADING_TAGS,
    "address blockquote caption dd details dl dt fieldset figcaption figure head hgroup hr".split(),
    "legend li ol p pre summary table tbody tfoot th thead tr ul".split(),
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())

# Words that sites commonly use in class names, ids and roles.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog disqus footer gdpr header login masthead menu menubar modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply
    respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
_ARTICLE_WORDS = frozenset("article articlebody entry post story".split())
_CONTENT_WORDS = frozenset("content main primary".split())
_STATE_WORDS = frozenset("category has no tag with without".split())

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*+)?(?:>|\Z)|\Z", re.I)
    for tag in _RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{64,};?")


class _Element(NamedTuple):
    """An open element, including the state inherited from its ancestors."""

    tag: str = ""
    is_unseen: bool = False
    in_link: bool = False
    is_heading: bool = False
    furniture: str = ""
    zone: Zone = Zone.UNMARKED
    container: int = 0


def extract_text_blocks(markup: str) -> list[Block]:
    """Split visible text at block-level tags, decoding entities and collapsing whitespace."""
    parser, offset = _PageParser(), 0
    while match := _MARKUP.search(markup, offset):
        parser.add_text(markup[offset : match.start()])
        offset = match.end()
        is_end_tag, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end_tag:
            parser.close(tag)
        elif tag in _RAW_TEXT_TAGS:
            if not attributes.endswith("/"):
                offset = _RAW_TEXT_END[tag].search(markup, offset).end()
        else:
            parser.open(tag, attributes)
    parser.add_text(markup[offset:])
    parser.end_block()
    return parser.blocks


class _PageParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [_Element()]
        self._open: Counter[str] = Counter()
        self._containers = 0
        self._pieces: list[str] = []
        self._linked: list[str] = []
        self._around: _Element | None = None

    def add_text(self, raw: str) -> None:
        element = self._stack[-1]
        if not raw or element.is_unseen:
            return
        text = html.unescape(_OVERLONG_REFERENCE.sub("�", raw)) if "&" in raw else raw
        self._pieces.append(text)
        if element.in_link:
            self._linked.append(text)
        if self._around is None and not text.isspace():
            self._around = element

    def end_block(self) -> None:
        words = "".join(self._pieces).split()
        if words:
            text, parent = " ".join(words), self._around
            link_density = len("".join("".join(self._linked).split())) / (
                len(text) - len(words) + 1
            )
            context = (
                parent.is_heading,
                bool(parent.furniture),
                parent.zone,
                parent.container,
            )
            self.blocks.append(Block(text, len(words), link_density, *context))
        self._pieces, self._linked, self._around = [], [], None

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and not self._open["template"]:
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._stack[-1].tag == tag:
            self.close(tag)
        if tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        self._containers += tag in _CONTAINER_TAGS
        self._stack.append(
            _create_child_element(self._stack[-1], tag, attributes, self._containers)
        )
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and self._pieces:
            self.end_block()
        if self._open[tag]:
            closed_tag = None
            while closed_tag != tag:
                closed_tag = self._stack.pop().tag
                self._open[closed_tag] -= 1


def _create_child_element(
    parent: _Element, tag: str, attributes: str, n_containers: int
) -> _Element:
    name_tokens, has_hidden_attr, has_href = _parse_attributes(attributes)
    is_hidden = parent.is_unseen or has_hidden_attr or tag in _HIDDEN_TAGS
    if tag not in _BLOCK_TAGS:
        return _Element(
            tag, is_hidden, parent.in_link or (tag == "a" and has_href), *parent[3:]
        )

    boilerplate_type = parent.furniture
    zone = parent.zone
    name_tokens = frozenset() if tag in ("html", "body") else name_tokens
    boilerplate_hints = (name_tokens & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
    if tag in ("main", "article"):
        boilerplate_hints &= {"ad", "comment", "promo", "reply", "sponsored"}
    if boilerplate_hints:
        boilerplate_type = (
            min(boilerplate_hints)
            if boilerplate_type in ("", "form", "header")
            else boilerplate_type
        )
    elif tag == "article" or name_tokens & _ARTICLE_WORDS:
        zone = Zone.ARTICLE
    elif tag == "main" or name_tokens & _CONTENT_WORDS:
        zone = max(zone, Zone.CONTENT)
    # Some sites wrap the whole page in a form, and an article's own header holds its title.
    is_title = (
        tag in _HEADING_TAGS and boilerplate_type == "header" and zone == Zone.ARTICLE
    )
    if tag == "main" or is_title or (boilerplate_type == "form" and zone > parent.zone):
        boilerplate_type = ""
    container_id = n_containers if tag in _CONTAINER_TAGS else parent.container
    return _Element(
        tag,
        is_hidden,
        parent.in_link,
        tag in _HEADING_TAGS,
        boilerplate_type,
        zone,
        container_id,
    )


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool, bool]:
    """Return an element's name tokens, whether it is hidden, and whether it has an `href`."""
    if not attributes:
        return frozenset(), False, False
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values[name] for name in ("class", "id", "itemprop", "role") if name in values
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return _tokenize_names(names), is_hidden, "href" in values


@lru_cache(maxsize=4096)
def _tokenize_names(names: str) -> frozenset[str]:
    """Split class, id, itemprop and role names into lowercase tokens.

    Names such as `has-sidebar` describe state rather than the element's purpose and are skipped.
    """
    tokenized = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names.split()
    )
    return frozenset(
        word for words in tokenized if _STATE_WORDS.isdisjoint(words) for word in words
    )
