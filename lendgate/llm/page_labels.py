"""Generate labelled training pages from an unlabelled crawl.

Pages that wrap their text in ``<article>`` or ``<main>`` can be labelled from their markup. A model
trained only on those would overfit to the two tags and fail on every other page. To avoid that,
each page's words also fill synthetic versions of common site layouts, whose labels are known by
construction. These layouts use landmark tags, descriptive class names or neither.
"""

from __future__ import annotations

import math
import zlib
from functools import partial
from html import escape
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from lendgate.llm.html_blocks import FURNITURE, Block, parse_blocks
from lendgate.llm.texts import map_texts
from lendgate.sources.folders import materialize

# Limits on the number and size of training pages. They do not apply to extraction.
SAMPLE_PAGES = 400
SAMPLE_PAGE_BYTES = 200_000
NUM_LAYOUTS = 1_000

SAMPLE_TASKS = 12
BLOCK_SEPARATOR = "\n\n"

# Maps each layout part to its standard HTML tag and commonly used class names.
LAYOUT_PARTS = {
    "article": ("article", ("post", "entry", "article-body", "story", "content")),
    "body": ("div", ("entry-content", "text", "body")),
    "column": ("main", ("main", "container", "page", "content-sidebar-wrap")),
    "header": ("header", ("header", "masthead", "top")),
    "menu": ("nav", ("menu", "navbar", "breadcrumbs", "links")),
    "sidebar": ("aside", ("sidebar", "widget", "rail")),
    "related": ("aside", ("related", "recommended", "share", "more")),
    "advert": ("div", ("ad", "advert", "sponsored", "promo")),
    "notice": ("div", ("cookie-notice", "consent", "alert", "banner")),
    "comments": ("section", ("comments", "discussion", "replies")),
    "comment": ("article", ("comment", "reply", "item", "content")),
    "footer": ("footer", ("footer", "copyright", "bottom")),
}
BOILERPLATE_NOTICES = (
    "This site uses cookies.",
    "Please enable JavaScript.",
    "See our privacy policy.",
    "Sign in.",
    "",
)


def build_labelled_pages(
    pages: DataFrame, sample_pages: int = SAMPLE_PAGES, layouts: int = NUM_LAYOUTS
) -> DataFrame:
    """Return ``html`` and ``main_text`` for sampled pages with article markup and for synthetic layouts."""
    sample_df = take_page_sample(pages.select("html"), sample_pages)
    label_page = partial(
        _build_labelled_variants, layouts=math.ceil(layouts / max(sample_df.count(), 1))
    )
    variants = map_texts(
        "html",
        partial(map, label_page),
        "array<struct<html: string, main_text: string>>",
    )
    return materialize(sample_df.select(inline(variants)))


def take_page_sample(pages: DataFrame, max_pages: int) -> DataFrame:
    """Return a deterministic sample of distinct rows whose ``html`` is at most ``SAMPLE_PAGE_BYTES``."""
    fraction = 2 * max_pages / max(pages.count(), 1)
    hash_expr = f"pmod(xxhash64(html), {2**48})"
    sample_df = pages.filter(
        f"octet_length(html) <= {SAMPLE_PAGE_BYTES} AND {hash_expr} < {fraction * 2**48}D"
    )
    return materialize(
        sample_df.distinct()
        .orderBy(expr(hash_expr))
        .limit(max_pages)
        .repartition(SAMPLE_TASKS)
    )


def _build_labelled_variants(page: bytes, layouts: int) -> list[tuple[str, str]]:
    html = page.decode(errors="replace")
    _, blocks = parse_blocks(html)
    article_blocks = [block for block in blocks if _is_marked_as_article(block)]
    words = [word for block in article_blocks or blocks for word in block.text.split()]
    if not words:
        return []
    rng = Random(zlib.crc32(page))
    variants = [_RandomLayout(words, rng).page() for _ in range(layouts)]
    return (
        [(html, _join_block_texts(article_blocks)), *variants]
        if article_blocks
        else variants
    )


def _is_marked_as_article(block: Block) -> bool:
    marks = block.element.marks
    return (
        not marks.isdisjoint({"article", "main"}) and f"zone {FURNITURE}" not in marks
    )


def _join_block_texts(blocks: list[Block]) -> str:
    return BLOCK_SEPARATOR.join(block.text for block in blocks)


class _RandomLayout:
    """A random page layout, filled with phrases sampled from the given words."""

    def __init__(self, words: list[str], rng: Random):
        self._words, self._draws = words, rng
        self._style = rng.choice(("landmarks", "classes", "classes", "opaque"))
        self._paragraph_tag = rng.choice(("p", "p", "p", "p", "div"))

    def page(self) -> tuple[str, str]:
        """Generate a page and return its HTML and main text."""
        title = self._phrase(3, 9)
        headline = self._maybe(0.9, f"<h1>{title}</h1>")
        passages = [
            self._paragraph(),
            *(self._passage() for _ in range(self._draws.randint(0, 9))),
        ]
        body = "".join(
            passage + self._maybe(0.06, self._insert()) for passage in passages
        )
        header = (
            f"<header>{headline}</header>"
            if self._style == "landmarks" and self._chance(0.3)
            else headline
        )
        comments = self._maybe(0.5, self._comments())
        nest_comments = self._chance(0.2)
        article = (
            header
            + (self._part("body", body) if self._chance(0.3) else body)
            + comments * nest_comments
        )
        column = (
            self._part("article", article)
            + self._maybe(0.4, self._related())
            + comments * (not nest_comments)
        )

        columns = [column, self._maybe(0.6, self._sidebar())]
        self._draws.shuffle(columns)
        content = (
            self._part("column", "".join(columns))
            if self._chance(0.5)
            else "".join(columns)
        )
        site_name = self._tagged(
            self._draws.choice(("div", "div", "p", "h1")), self._phrase(1, 4)
        )
        above = [
            self._part("header", site_name),
            self._part("menu", self._links(3)),
            self._advert(),
        ]
        below = [self._advert(), self._form(), self._footer()]
        self._draws.choice((above, below)).insert(
            self._draws.randint(0, 3), self._notice()
        )
        above, below = (
            "".join(self._maybe(0.65, part) for part in parts)
            for parts in (above, below)
        )
        html = f"{self._maybe(0.7, f'<title>{title}</title>')}<body>{above}{content}{below}</body>"
        return html, _join_block_texts(parse_blocks(headline + "".join(passages))[1])

    def _passage(self) -> str:
        match self._draws.randrange(14):
            case 0 | 1:
                return (
                    self._tagged(self._draws.choice(("h2", "h3")), self._phrase(1, 7))
                    + self._paragraph()
                )
            case 2:
                return self._tagged(
                    self._draws.choice(("ul", "ol")), self._several("li", 2, 15)
                )
            case 3:
                return self._tagged(
                    "table",
                    "".join(f"<tr>{self._several('td', 1, 4)}" for _ in range(2)),
                )
            case 4:
                return self._tagged(
                    self._draws.choice(("blockquote", "pre", "div")),
                    self._phrase(5, 50),
                )
            case 5:
                return self._tagged(
                    self._draws.choice(("section", "div")), self._paragraph() * 2
                )
        return self._paragraph()

    def _paragraph(self) -> str:
        link = self._maybe(
            0.25, f' <a href="/">{self._phrase(1, 3)}</a> {self._phrase(3, 20)}'
        )
        text = (
            self._phrase(1, self._draws.choice((10, 60, 120)))
            + link
            + self._maybe(0.9, ".")
        )
        return self._tagged(self._paragraph_tag, text)

    def _insert(self) -> str:
        """Generate in-article boilerplate. Without semantic markup, only links or a form identify it."""
        builders = (
            self._related,
            self._form,
            *([] if self._style == "opaque" else [self._advert] * 3),
        )
        return self._draws.choice(builders)()

    def _advert(self) -> str:
        text = self._phrase(3, 30) + self._maybe(0.6, ".")
        return self._part(
            "advert",
            self._draws.choice((text, f"<p>{text}</p>", f'<a href="/">{text}</a>')),
        )

    def _notice(self) -> str:
        return self._part(
            "notice",
            f"<p>{self._draws.choice(BOILERPLATE_NOTICES)} {self._phrase(3, 30)}.</p>",
        )

    def _form(self) -> str:
        return f"<form><p>{self._phrase(2, 25)}.</p><label>{self._phrase(1, 3)}</label><input></form>"

    def _related(self) -> str:
        return self._part(
            "related",
            self._maybe(0.7, f"<h3>{self._phrase(1, 3)}</h3>") + self._links(9),
        )

    def _sidebar(self) -> str:
        blurb = self._maybe(0.6, f"<p>{self._phrase(8, 60)}.</p>")
        links = self._maybe(0.8, self._links(6))
        return self._part("sidebar", f"<h3>{self._phrase(1, 3)}</h3>{blurb}{links}")

    def _comments(self) -> str:
        posts = (
            self._part(
                "comment",
                self._maybe(0.7, f"<div>{self._phrase(1, 3)}</div>")
                + self._paragraph(),
            )
            for _ in range(self._draws.randint(1, 5))
        )
        heading = self._draws.choice(("Comments", self._phrase(1, 3)))
        return self._part(
            "comments", self._maybe(0.7, f"<h3>{heading}</h3>") + "".join(posts)
        )

    def _footer(self) -> str:
        line = f"{self._maybe(0.7, '&copy; ')}{self._phrase(2, 30)}."
        text = self._draws.choice((line, f"<p>{line}</p>"))
        return self._part("footer", self._maybe(0.4, self._links(2)) + text)

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self._phrase(1, max_words)}</a>'
            for _ in range(self._draws.randint(2, 6))
        ]
        return (
            " | ".join(links)
            if self._chance(0.3)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def _part(self, part: str, inner_html: str) -> str:
        tag, class_names = LAYOUT_PARTS[part]
        tag = tag if self._style == "landmarks" else "div"
        class_name = "" if self._style == "opaque" else self._draws.choice(class_names)
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _several(self, tag: str, min_words: int, max_words: int) -> str:
        count = self._draws.randint(2, 4)
        return "".join(
            self._tagged(tag, self._phrase(min_words, max_words)) for _ in range(count)
        )

    def _phrase(self, min_words: int, max_words: int) -> str:
        start = self._draws.randrange(len(self._words))
        length = self._draws.randint(min_words, max_words)
        return escape(
            " ".join(
                self._words[(start + offset) % len(self._words)][:40]
                for offset in range(length)
            )
        )

    def _maybe(self, probability: float, html: str) -> str:
        return html if self._chance(probability) else ""

    def _chance(self, probability: float) -> bool:
        return self._draws.random() < probability

    @staticmethod
    def _tagged(tag: str, inner_html: str) -> str:
        return f"<{tag}>{inner_html}</{tag}>"
