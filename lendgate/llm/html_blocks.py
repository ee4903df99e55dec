"""Parse HTML into leaf blocks: runs of text uninterrupted by block-level tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element names from the HTML standard, grouped by how they lay out text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
TEXTLESS_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Elements that provide structure within a passage and are not treated as containers.
PASSAGE_TAGS = frozenset(
    "blockquote dd dl figure hgroup li ol table tbody tfoot thead tr ul".split()
)

# Open elements implicitly closed by each start tag. Every block-level tag also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tag names and class, id and role keywords that indicate article content or boilerplate.
ARTICLE, FURNITURE = "article", "furniture"
ARTICLE_WORDS = frozenset("article content entry main post prose story".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement alert aside banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright dialog discussion foot footer form gdpr login masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo recommended related replies reply
    respond search share side sidebar signup social sponsor sponsored subscribe topbar widget""".split()
)

NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S+")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Character references with thousands of digits exceed Python's integer string conversion limit.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*+(\d{0,8})\d*+")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and the state inherited from its ancestors.

    Attributes:
        marks: The block-level tags and zones on the path from the root to this element.
        zone: The zone of the nearest classified ancestor: ``ARTICLE``, ``FURNITURE`` (boilerplate) or empty.
        outer: The nearest block-level ancestor.
        container: The nearest block-level ancestor that groups it with the other passages of the same text.
    """

    tag: str
    outer: Element | None = field(default=None, repr=False)
    container: Element | None = field(default=None, repr=False)
    marks: frozenset[str] = frozenset()
    zone: str = ""
    is_link: bool = False
    is_textless: bool = False

    @property
    def box(self) -> Element:
        """This element if it is block-level, otherwise its nearest block-level ancestor."""
        return self if self.tag in BLOCK_TAGS else self.outer


@dataclass(slots=True)
class Block:
    """A run of text with its link character count and enclosing element."""

    text: str
    link_chars: int
    element: Element


def parse_blocks(html: str) -> tuple[str, list[Block]]:
    """Return a page's title and blocks, with character references decoded and whitespace collapsed.

    Unclosed and unmatched tags are tolerated. Text in scripts, styles, controls and hidden elements
    is skipped. A single ``<br>`` becomes a space, and two in a row end the block.
    """
    parser = _BlockParser()
    # The trailing space flushes buffered text. Closing the parser would also emit a truncated tag as text.
    parser.feed(LONG_CHAR_REF_PATTERN.sub(r"&#0\1", html) + " ")
    parser.end_block()
    return " ".join(parser.title.split()), parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.title, self.blocks = "", []
        self._path = [Element("html")]
        self._open = Counter()
        self._pieces = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self._path[-1].box.tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
        elif tag == "br":
            if self._after_break:
                self.end_block()
            self._pieces.append(" ")
            self._after_break = True
        if tag not in VOID_TAGS:
            self._path.append(_create_child_element(self._path[-1], tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._path[-1]
        if element.tag == "title":
            self.title = self.title or data
        elif not element.is_textless:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if element.is_link:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The base class raises on an unknown keyword."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, min(self._link_chars, len(text)), self._path[-1].box)
                )
            self._pieces, self._link_chars, self._after_break = [], 0, False

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if (closed_tag := self._path[-1].tag) in BLOCK_TAGS:
                self.end_block()
            self._path.pop()
            self._open[closed_tag] -= 1


def _create_child_element(
    parent: Element, tag: str, attributes: dict[str, str | None]
) -> Element:
    marks, zone = parent.marks, parent.zone
    if tag in BLOCK_TAGS and tag not in ("html", "body"):
        zone = _classify_zone(tag, attributes, zone)
        marks = marks | {tag, f"zone {zone}"}
    is_hidden = "hidden" in attributes or bool(
        HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
    is_textless = (
        parent.is_textless
        or tag in TEXTLESS_TAGS
        or is_hidden
        and tag not in ("html", "body")
    )
    outer = parent.box
    in_passage = (
        outer.tag in PASSAGE_TAGS or outer.tag == "header" and outer.zone != FURNITURE
    )
    container = outer.container if in_passage else outer
    return Element(
        tag,
        outer,
        container,
        marks,
        zone,
        parent.is_link or "href" in attributes,
        is_textless,
    )


def _classify_zone(
    tag: str, attributes: dict[str, str | None], parent_zone: str
) -> str:
    tokens = [tag]
    if attributes:
        names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        tokens += map(
            str.lower, NAME_TOKEN_PATTERN.findall(STATE_CLASS_PATTERN.sub("", names))
        )
    if not BOILERPLATE_WORDS.isdisjoint(tokens):
        return FURNITURE
    if not ARTICLE_WORDS.isdisjoint(tokens):
        return ARTICLE
    # A header inside an article is part of that article. Any other header is site boilerplate.
    return FURNITURE if "header" in tokens and not parent_zone else parent_zone
