"""Parse HTML into leaf blocks: runs of visible text with context inherited from their ancestors."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level elements, void elements, and elements whose content is not rendered as text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main
    menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    """audio canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Maps each start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr", "td", "th"},
}
IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

# Page regions and the tags, ARIA roles and class or id keywords that identify them.
REGION_KEYWORDS = {
    "comments": "comment comments disqus discussion replies reply respond",
    "advert": "ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice popup",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tags toolbar",
    "sidebar": "aside complementary recommended related share side sidebar social widget",
    "form": "button form login newsletter search signup subscribe",
    "footer": "contentinfo copyright foot footer legal",
    "header": "banner header masthead topbar",
    "content": "article content entry main post story",
}
# Keyword affixes in compound names such as "sitefooter" and "commentlist".
NAME_PREFIXES = "bottom global left main page right site top".split()
NAME_SUFFIXES = "area banner bar block box links list section slot wrap wrapper".split()
# Heading ids are anchor slugs of the heading text, such as "related-work", not region names.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# In a labelled page, this attribute is "1" on main content and "0" on boilerplate nested in it.
LABEL_ATTRIBUTE = "data-main-text"

_REGION_BY_KEYWORD = {
    word: region for region, words in REGION_KEYWORDS.items() for word in words.split()
}
_COMPOUND_NAME_PATTERN = re.compile(
    f"(?:{'|'.join(NAME_PREFIXES)})?({'|'.join(_REGION_BY_KEYWORD)})(?:{'|'.join(NAME_SUFFIXES)})?"
)
# Names such as "has-sidebar" or "tag-social" are not split, since they don't identify a region.
_NAME_WORD_PATTERN = re.compile(
    r"(?:category|has|no|tag|with)[-_]\S+|[A-Z]?[a-z]+|[A-Z]+"
)
# Python's int() rejects thousands of digits. Eight digits already exceed the Unicode range.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Region(NamedTuple):
    """A region's kind and the sequence number of the element that opened it."""

    kind: str
    number: int


class Element(NamedTuple):
    """An open element. All fields except `tag` and `depth` include state inherited from ancestors."""

    tag: str = ""
    depth: int = 0
    regions: tuple[Region, ...] = ()
    block_tags: frozenset[str] = frozenset()
    block_tag: str = ""
    block_depth: int = 0
    block: int = 0
    container: int = 0
    linked: bool = False
    unseen: bool = False
    label: bool | None = None


class Block(NamedTuple):
    """A run of text, its innermost enclosing element, and its link density."""

    text: str
    element: Element
    link_share: float


def parse_leaf_blocks(html: str) -> list[Block]:
    """Return blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Outside SVG and MathML, HTML treats a marked section as a comment.
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html).replace("<![", "<! ["))
    # Flush trailing text. As in a browser, an unterminated tag or comment produces no text.
    parser.feed("\n")
    parser.end_block()
    return parser.blocks


def _detect_region_kinds(tag: str, attrs: dict[str, str | None]) -> list[str]:
    """Return the region kinds that an element opens. An `article` always includes "content"."""
    if "main" in (tag, attrs.get("role")):
        return ["content"]
    keys = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    names = (
        ""
        if tag in ("html", "body")
        else " ".join(attrs.get(key) or "" for key in keys)
    )
    matches = (
        _COMPOUND_NAME_PATTERN.fullmatch(word.lower())
        for word in [tag, *_NAME_WORD_PATTERN.findall(names)]
    )
    kinds = {_REGION_BY_KEYWORD[match[1]] for match in matches if match}
    primary = [kind for kind in REGION_KEYWORDS if kind in kinds][:1]
    return (
        [*primary, "content"]
        if tag == "article" and primary != ["content"]
        else primary
    )


def _find_advert_region(element: Element) -> Region | None:
    return next((region for region in element.regions if region.kind == "advert"), None)


class _BlockParser(HTMLParser):
    """Parser that tolerates missing and unmatched end tags, in linear time at any nesting depth."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [Element()]
        self._open_tags = Counter()
        self._runs: list[tuple[str, Element]] = []
        self._started = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        top = self._open[-1]
        if tag in BLOCK_TAGS and (top.tag in BLOCK_TAGS or not top.unseen):
            self.end_block()
            while (
                top := self._open[-1]
            ).block_tag == "p" or top.block_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(top.block_depth)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in VOID_TAGS:
            self._open.append(self._child(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            element = next(
                element for element in reversed(self._open) if element.tag == tag
            )
            if tag in BLOCK_TAGS and not element.unseen:
                self.end_block()
            self._close_from(element.depth)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "p" and not self._open[-1].unseen:
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._runs.append((data, self._open[-1]))

    def end_block(self) -> None:
        """Flush the buffered text as a block. Each inline advert becomes a separate block."""
        runs_by_advert = {}
        for run in self._runs:
            runs_by_advert.setdefault(_find_advert_region(run[1]), []).append(run)
        self._runs = []
        for runs in runs_by_advert.values():
            self._add_block(runs)

    def _add_block(self, runs: list[tuple[str, Element]]) -> None:
        raw_text = "".join([data for data, _ in runs])
        if text := " ".join(raw_text.split()):
            enclosing_element = min(
                (e for data, e in runs if data.strip()), key=lambda e: e.depth
            )
            link_chars = sum(len(data) for data, element in runs if element.linked)
            self.blocks.append(
                Block(text, enclosing_element, link_chars / len(raw_text))
            )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._open_tags[self._open.pop().tag] -= 1

    def _child(self, tag: str, attrs: dict[str, str | None]) -> Element:
        parent, depth = self._open[-1], len(self._open)
        overrides = {"tag": tag, "depth": depth}
        self._started += 1
        # In source code, a class such as "comment" is only for syntax highlighting.
        in_code = tag not in BLOCK_TAGS and (
            parent.block_tag == "pre" or self._open_tags["code"]
        )
        if (
            (attrs or tag in _REGION_BY_KEYWORD)
            and not in_code
            and (kinds := _detect_region_kinds(tag, attrs))
        ):
            inherited = (
                region for region in parent.regions if region.kind not in kinds
            )
            overrides["regions"] = (
                *inherited,
                *(Region(kind, self._started) for kind in kinds),
            )
        if tag in BLOCK_TAGS:
            overrides |= {
                "block_tags": parent.block_tags | {tag},
                "block_tag": tag,
                "block_depth": depth,
            }
            overrides |= {"block": self._started, "container": parent.block}
        if tag == "a":
            overrides["linked"] = "href" in attrs
        if (
            tag in NON_TEXT_TAGS
            or "hidden" in attrs
            or _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
        ):
            overrides["unseen"] = True
        if LABEL_ATTRIBUTE in attrs:
            overrides["label"] = attrs[LABEL_ATTRIBUTE] != "0"
        return parent._replace(**overrides)
