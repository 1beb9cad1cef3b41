"""Parse HTML pages into trees of block elements with visible text as leaf nodes."""

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# On training pages, this attribute labels an element and its descendants as "main" or "other".
LABEL_ATTRIBUTE = "data-label"

# Block-level tags, grouped by their role on a page.
TAG_GROUPS = {
    "text": "",
    "box": "div section center details summary address hgroup hr",
    "article": "article main",
    "paragraph": "p pre blockquote figure figcaption",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl li dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "header": "header",
    "form": "form fieldset legend",
    "furniture": "nav menu footer aside dialog",
}

# Keywords in class, id and role attributes, grouped by the type of content they usually indicate.
HINT_GROUPS = {
    "content": "article articlebody body content entry main post story text prose",
    "header": "header masthead head top topbar banner logo brand",
    "navigation": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar",
    "margin": "footer foot contentinfo copyright legal sidebar side aside widget "
    "complementary rail",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle "
    "sponsor sponsored promo",
    "notice": "cookie cookies consent gdpr notice alert popup modal "
    "newsletter subscribe signup login",
    "extras": "share sharing social related recommended trending popular tags byline meta search",
    "comments": "comment comments reply replies respond responses discussion feedback",
}

_TAG_TO_GROUP = {
    tag: n for n, tags in enumerate(TAG_GROUPS.values()) for tag in tags.split()
}
_WORD_TO_HINT_BIT = {
    word: 2**n for n, words in enumerate(HINT_GROUPS.values()) for word in words.split()
}

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_IGNORED_TAGS = frozenset(
    "template noscript noframes iframe object svg canvas audio video select datalist button".split()
)
# Maps a start tag to the open elements it implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dd", "dt"),
    "dd": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Unterminated markup extends to the end of the page, as in a browser, which keeps the scan linear.
# The standard library's parser raises errors or takes quadratic time on some malformed pages.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*)
             (?P<attributes>(?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*)>?
           | [!?/][^>]*>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"?|'[^']*'?|\S*))?""")
_ATTRIBUTE_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integers with thousands of digits, so truncate long numeric references first.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Node(NamedTuple):
    """A block element or text node. ``hints`` is a bitmask over ``HINT_GROUPS``."""

    parent: int
    depth: int
    group: int
    hints: int
    chars: int
    link_chars: int
    is_main: bool


class _OpenElement(NamedTuple):
    """A parser stack entry: an open tag, its own or enclosing block, and flags for its text."""

    tag: str
    block: int
    block_tag: str
    unseen: bool
    in_link: bool
    is_main: bool


class Forest:
    """Nodes of multiple pages in document order. Each page has one root, which is its own parent."""

    def __init__(self) -> None:
        self.nodes: list[Node] = []
        self.texts: dict[int, str] = {}
        self.pages = 0

    def add_page(self, html: str) -> None:
        _TreeBuilder(self).read(html.removeprefix("\ufeff"))
        self.pages += 1


class _TreeBuilder:
    """Builds one page's tree, tolerating missing and unmatched end tags much like a browser."""

    def __init__(self, forest: Forest) -> None:
        self.nodes = forest.nodes
        self.texts = forest.texts
        root = len(self.nodes)
        self.nodes.append(Node(root, 0, _TAG_TO_GROUP["div"], 0, 0, 0, False))
        self.stack = [_OpenElement("", root, "", False, False, False)]
        self.open_tags: Counter[str] = Counter()
        self.parts: list[str] = []
        self.link_chars = 0

    def read(self, html: str) -> None:
        position = 0
        for match in _MARKUP.finditer(html):
            self._text(html[position : match.start()])
            position = match.end()
            _, is_end, tag, attributes = match.groups()
            if is_end:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._text(html[position:])
        self._end_text()

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in _TAG_TO_GROUP:
            for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self.stack[-1].block_tag == implied_end_tag:
                    self._end_tag(implied_end_tag)
        if tag == "br":
            self._text(" ")
        elif tag == "hr":
            self._end_text()
        elif tag not in _VOID_TAGS:
            pairs = _ATTRIBUTE.findall(attributes)
            self._open(tag, {name.lower(): value.strip("\"'") for name, value in pairs})
            if tag in _IGNORED_TAGS and attributes.endswith("/"):
                self._end_tag(tag)

    def _end_tag(self, tag: str) -> None:
        while self.open_tags[tag]:
            if self.stack[-1].block != self.stack[-2].block:
                self._end_text()
            closed_tag = self.stack.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _text(self, data: str) -> None:
        element = self.stack[-1]
        if data and not element.unseen:
            self.parts.append(
                unescape(_LONG_REFERENCE.sub(r"&#\1", data)) if "&" in data else data
            )
            self.link_chars += len(data) * element.in_link

    def _end_text(self) -> None:
        """Flush the text buffered since the last block boundary into a leaf node."""
        if not self.parts:
            return
        if text := " ".join("".join(self.parts).split()):
            element = self.stack[-1]
            depth = self.nodes[element.block].depth + 1
            link_chars = min(self.link_chars, len(text))
            self.texts[len(self.nodes)] = text
            self.nodes.append(
                Node(element.block, depth, 0, 0, len(text), link_chars, element.is_main)
            )
        self.parts, self.link_chars = [], 0

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        _, block, block_tag, is_hidden, in_link, is_main = self.stack[-1]
        hints = 0
        if attributes:
            hints = _hint_bitmask(
                *map(attributes.get, ("class", "id", "role", "itemprop"))
            )
            marked_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
                attributes.get("style", "")
            )
            is_hidden = is_hidden or bool(marked_hidden)
            if LABEL_ATTRIBUTE in attributes:
                is_main = attributes[LABEL_ATTRIBUTE] == "main"
        if tag in _IGNORED_TAGS:
            is_hidden, block_tag = True, tag
        elif tag in _TAG_TO_GROUP or hints & _WORD_TO_HINT_BIT["advert"]:
            block_tag = tag
            if not is_hidden:
                self._end_text()
                depth = self.nodes[block].depth + 1
                group = _TAG_TO_GROUP.get(tag, _TAG_TO_GROUP["div"])
                self.nodes.append(Node(block, depth, group, hints, 0, 0, False))
                block = len(self.nodes) - 1
        self.stack.append(
            _OpenElement(
                tag, block, block_tag, is_hidden, in_link or tag == "a", is_main
            )
        )
        self.open_tags[tag] += 1


@lru_cache(maxsize=4096)
def _hint_bitmask(*values: str | None) -> int:
    words = _ATTRIBUTE_WORD.findall(" ".join(filter(None, values)))
    return sum({_WORD_TO_HINT_BIT.get(word.lower(), 0) for word in words})
