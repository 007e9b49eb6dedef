"""Parse a web page into a sequence of leaf blocks: the runs of visible text between block element boundaries."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

# Elements that start a new text block. All others are inline, unless their name contains a hyphen.
BLOCK_TAGS = tuple("""
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary table td th tr ul
    """.split())

# Page regions, each with the keywords that commonly identify it in tag names, classes, ids and roles.
CUES = {
    "article": "article content entry main post story articlebody maincontent prose",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pager pagination toolbar skip topnav",
    "header": "header masthead topbar logo brand branding tagline hdr",
    "footer": "footer foot contentinfo copyright colophon legal imprint ftr",
    "sidebar": "aside sidebar side complementary widget widgets rail related recommended popular trending teaser",
    "notice": "notice cookie cookies consent gdpr alert alertdialog dialog modal popup overlay disclaimer paywall",
    "advert": "ad ads adv advert adverts advertisement advertising adbox adslot banner promo sponsor sponsored",
    "form": "form search login signin signup subscribe subscription newsletter cta",
    "comment": "comment comments commentlist reply replies respond responses discussion feedback cmt",
    "extra": "share sharing social tags byline meta author bio",
}
CUE_BITS = {
    word: 1 << bit for bit, words in enumerate(CUES.values()) for word in words.split()
}
ARTICLE_CUE = CUE_BITS["article"]

# Tags that open no element: void elements, and those that would span the whole page.
_CHILDLESS_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
_CONTROL_TAGS = frozenset(("button", "input", "select", "textarea"))
_SKIPPED_TAGS = _CONTROL_TAGS | set(
    "audio canvas datalist iframe noscript object script style svg template title video".split()
)
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# The open elements that each block element's start tag implicitly closes.
_IMPLIED_END_TAGS = (
    dict.fromkeys(BLOCK_TAGS, ("p",))
    | {
        tag: ("p", *group)
        for group in (("li",), ("dd", "dt"), ("td", "th"), _HEADING_TAGS)
        for tag in group
    }
    | {"tr": ("p", "td", "th", "tr")}
)

# Unterminated markup matches to the end of the page, so a started match never fails and scanning takes linear time.
_MARKUP = re.compile(
    r"""<(?: !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | (?P<raw> script|style|textarea|title ) (?=[\s>]) .*? (?: </(?P=raw) [^>]* >? | \Z )
           | (?P<slash> /? ) (?P<tag> [a-z][^\s/>]* ) (?P<rest> (?: [^>=]+ | =\s* (?: "[^"]*"? | '[^']*'? )? )* ) >?
           | [!?/] [^>]* >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"?|'[^']*'?|\S*))?""")
_NAME_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python limits integer parsing to a few thousand digits, and a ten-digit reference is already outside the Unicode range.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{10})[0-9]*")


@dataclass(slots=True)
class Element:
    """An HTML element. ``parent`` and ``box`` (the nearest block-level ancestor or self) are indices into ``Page.elements``."""

    tag: str
    parent: int
    box: int
    classes: str = ""
    cues: int = 0
    hidden: bool = False
    in_link: bool = False
    controls: int = 0


@dataclass
class Block:
    """A text block. ``element`` indexes the element that directly contains all its text, or else the enclosing block element."""

    text: str
    element: int
    link_share: float


@dataclass
class Page:
    """A parsed page: its elements in document order, starting with a root for the whole page, and its text blocks."""

    elements: list[Element]
    blocks: list[Block]

    @classmethod
    def of(cls, html: str | None) -> Page:
        """Parse any string as HTML. Unmatched end tags are ignored, and missing ones are inferred much as in browsers.

        A single ``<br>`` is whitespace, and two in a row end a block. Scripts, styles, form controls, embedded objects
        and hidden elements produce no blocks.
        """
        tokens = _MARKUP.split((html or "").removeprefix("\ufeff"))
        parser = _BlockParser()
        for text, raw_tag, slash, tag, attr_text in zip(
            *(tokens[i::5] for i in range(5))
        ):
            if text:
                parser.add_text(text)
            if slash:
                parser.end(tag.lower())
            elif tag or raw_tag:
                parser.start((tag or raw_tag).lower(), "/" if raw_tag else attr_text)
        parser.add_text(tokens[-1])
        parser.end_block()
        return cls(parser.elements, parser.blocks)

    def marked_article(self) -> list[Block] | None:
        """Return the article's blocks if the markup classifies every block unambiguously, otherwise None.

        This requires exactly one ``article`` or ``main`` that contains a headline and text without nested containers,
        and all other text must be inside an element with a boilerplate cue.
        """
        article_roots, is_boilerplate = [None], [False]
        for i, element in enumerate(self.elements[1:], 1):
            inherited_root = (
                None
                if element.tag in ("div", "section") or element.cues
                else article_roots[element.parent]
            )
            article_roots.append(
                i if element.tag in ("article", "main") else inherited_root
            )
            is_boilerplate.append(
                is_boilerplate[element.parent] or element.cues > ARTICLE_CUE
            )
        article_blocks = [
            block for block in self.blocks if not is_boilerplate[block.element]
        ]
        distinct_roots = {article_roots[block.element] for block in article_blocks}
        has_headline = any(
            self.elements[self.elements[block.element].box].tag == "h1"
            for block in article_blocks
        )
        return (
            article_blocks
            if len(distinct_roots) == 1 and None not in distinct_roots and has_headline
            else None
        )


class _BlockParser:
    def __init__(self):
        self.elements = [Element("", 0, 0)]
        self.blocks = []
        self._place, self._open = 0, defaultdict(int)
        self._pieces = []
        self._holder = 0
        self._chars = 0
        self._link_chars = 0
        self._breaks = 0

    def start(self, tag: str, attr_text: str) -> None:
        elements = self.elements
        parent = elements[self._place]
        is_block = tag in _IMPLIED_END_TAGS or "-" in tag
        if not parent.hidden:
            parent.controls += tag in _CONTROL_TAGS
            if tag == "br":
                self.add_text(" ")
                self._breaks += 1
            if is_block or tag == "hr" or self._breaks > 1:
                self.end_block()
        if tag in _CHILDLESS_TAGS or attr_text[-2:] in ("/", " /", '"/', "'/"):
            return
        while (open_tag := elements[parent.box].tag) in _IMPLIED_END_TAGS.get(
            tag, ()
        ) or (open_tag := parent.tag) == tag == "a":
            self.end(open_tag)
            parent = elements[self._place]

        attrs = (
            {name.lower(): value for name, value in _ATTRIBUTE.findall(attr_text)}
            if attr_text
            else {}
        )
        names = (
            [attrs[name] for name in _NAME_ATTRIBUTES if name in attrs] if attrs else []
        )
        cues = 0
        for word in (
            _NAME_WORD.findall(" ".join([tag, *names]))
            if names or "-" in tag
            else (tag,)
        ):
            cues |= CUE_BITS.get(word.lower(), 0)
        hidden_by_attrs = (
            "hidden" in attrs
            or "style" in attrs
            and _HIDDEN_STYLE.search(attrs["style"]) is not None
        )
        hidden = parent.hidden or tag in _SKIPPED_TAGS or hidden_by_attrs
        in_link = parent.in_link or "href" in attrs
        container_idx = (
            len(elements) if is_block or tag in _SKIPPED_TAGS else parent.box
        )
        elements.append(
            Element(
                tag,
                self._place,
                container_idx,
                attrs.get("class", ""),
                cues,
                hidden,
                in_link,
            )
        )
        self._place = len(elements) - 1
        self._open[tag] += 1

    def end(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open[tag]:
            element = self.elements[self._place]
            if element.box == self._place and not element.hidden:
                self.end_block()
            self._place, closed_tag = element.parent, element.tag
            self._open[closed_tag] -= 1

    def add_text(self, text: str) -> None:
        element = self.elements[self._place]
        if element.hidden:
            return
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REFERENCE.sub(r"&#\1", text))
        if text and not text.isspace():
            self._holder = (
                element.box
                if self._pieces and self._holder != self._place
                else self._place
            )
            self._chars += len(text)
            self._link_chars += len(text) * element.in_link
            self._breaks = 0
        if self._chars:
            self._pieces.append(text)

    def end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append(
                Block(text, self._holder, self._link_chars / self._chars)
            )
            self._pieces, self._chars, self._link_chars = [], 0, 0
