"""Tests for HTML block parsing, the linear-chain CRF, and extraction from held-out and synthetic pages."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendgate.llm.chain_crf import ChainModel, ChainItem, fit_chain_model
from lendgate.llm.html_blocks import parse_blocks
from lendgate.llm.html_extraction import extract_main_text, main_text, train_extractor
from lendgate.llm.page_labels import build_labelled_pages
from tests.llm.corpus import add_conflicting_columns

PAGE_SCHEMA = "page_id long, html string"
MARKUP = """<p> </p> <div> </div> <li> <td> <tr> </table> <b> </b> <br> <script> </script> <!-- --> <![ ]]>
    <! <? </html> <html> <header> <title> <h1> < > " = & &# &#x 99999999999 ; text é""".split()

HEADLINE = "Harbour bridge reopens after two years"
STORY = [
    "The old harbour bridge opened to traffic again on Monday, after repairs that took twice as long as "
    "planned.",
    "Nobody cheered.",
    "Engineers replaced all forty cables and most of the deck, and the council says that the work should "
    "last for another sixty years if the tolls pay for regular painting.",
    "Buses return to their former routes next week, and the ferry will keep running until the end of the "
    "year.",
]
PAGE_SECTIONS = {
    "story": f"<h1>{HEADLINE}</h1>"
    + "".join(f"<p>{paragraph}</p>" for paragraph in STORY),
    "menu": '<ul><li><a href="/n">News</a><li><a href="/s">Sport</a><li><a href="/j">Jobs</a></ul>',
    "notice": "<p>We and our partners store cookies on your device to measure how the site is used.</p>",
    "advert": "Winter tyres at half price, this week only, at all our branches in town.",
    "comments": """<h3>2 responses</h3>
        <div><p>About time too. I have been taking the long way around for years.</p></div>
        <div><p>The tolls are a scandal and everybody knows it.</p></div>""",
    "sidebar": '<h3>Most read</h3><ul><li><a href="/1">Mayor resigns over parking</a></ul>',
    "footer": "&copy; 2024 The Example Courier",
}
SITE_TEMPLATES = {
    "landmarks": """<header>The Courier</header><nav>{menu}</nav><div role="dialog">{notice}</div>
        <main><article>{story}<div class="ad-slot">{advert}</div>
        <section id="comments">{comments}</section></article></main>
        <aside>{sidebar}</aside><form><p>Get our letter every morning.</p></form><footer>{footer}</footer>""",
    "classes": """<div class="site has-sidebar"><div id="topNav">{menu}</div>
        <div class="cookie-bar">{notice}</div>
        <div class="post-body">{story}</div><div class="sponsored">{advert}</div>
        <div class="comment-list">{comments}</div><div class="sidebar">{sidebar}</div></div>
        <div id="footer">{footer}</div>""",
    "opaque": """<div class="a1">{menu}</div><div class="b2">{notice}</div>
        <div><div class="c3">{story}</div><div class="d4">{comments}</div></div>
        <div class="e5">{sidebar}</div><div class="f6">{footer}</div>""",
    "table": "<table><tr><td>{menu}<td>{story}<td>{sidebar}<tr><td>{footer}</table>",
}


@pytest.fixture(scope="module")
def pages(spark, sample_data):
    return spark.read.parquet(f"{sample_data}/pages.parquet")


@pytest.fixture(scope="module")
def model(pages) -> ChainModel:
    return train_extractor(build_labelled_pages(pages.filter("page_id % 2 = 0")))


def test_parse_blocks_decodes_entities_collapses_whitespace_and_strips_code():
    title, blocks = parse_blocks(
        """<title>A &amp; B</title><style>p {}</style><script>var t = "</p><p>no";</script><!-- no -->
        <p> one\n <b>t<i>wo</b><br>&lt;3&#33; &amp;amp;<p>x<br> <br>y</span></div>
        <ul><li><a href=/>a</a> b<li>c</ul>
        <div hidden>no</div><p style="display: none">no</p><button>no</button>last"""
    )
    assert title == "A & B"
    assert [block.text for block in blocks] == [
        "one two <3! &amp;",
        "x",
        "y",
        "a b",
        "c",
        "last",
    ]
    assert (blocks[3].link_chars, blocks[4].element.outer.tag) == (1, "ul")


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(page=st.lists(st.sampled_from(MARKUP), max_size=25).map("".join))
def test_handles_malformed_html(model, page):
    text = main_text(page.encode(), model)
    assert text == text.strip()


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    for length in [*range(7)] * 10:
        weights = dict(zip("abcd", rng.normal(size=4).tolist()))
        model = ChainModel(weights, rng.normal(size=(2, 2, 2)).tolist())
        chain = [
            ChainItem(rng.choice([*"abcde"], 2), bool(rng.integers(2)))
            for _ in range(length)
        ]

        def score(labels) -> float:
            return sum(
                model.transitions[tied][previous][label]
                + label * sum(weights.get(f, 0) for f in features)
                for (features, tied), previous, label in zip(
                    chain, [False, *labels], labels
                )
            )

        best_score = max(map(score, product([False, True], repeat=length)))
        assert score(model.decode(chain)) == pytest.approx(best_score)


def test_crf_learns_to_infer_labels_from_neighbours():
    def make_example(*runs: tuple[bool, int]):
        chain = [
            ChainItem([f"cue {label}"] * (n == 0), n > 0)
            for label, length in runs
            for n in range(length)
        ]
        return chain, [label for label, length in runs for _ in range(length)]

    model = fit_chain_model(
        [make_example((first, 3), (not first, 4)) for first in (False, True) * 20]
    )
    chain, labels = make_example((False, 6), (True, 9), (False, 2))
    assert model.decode(chain) == labels


def test_extracts_exact_article_text_from_held_out_pages(pages, model):
    held_out = extract_main_text(pages.filter("page_id % 2 = 1"), model).collect()
    assert len(held_out) > 100
    for page in held_out:
        paragraphs = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", paragraph)).split())
            for paragraph in paragraphs
        )
        assert page.text == "\n\n".join(filter(None, texts))


@pytest.mark.parametrize("site", SITE_TEMPLATES)
def test_extracts_article_from_unseen_site_layouts(model, site):
    assert main_text(
        SITE_TEMPLATES[site].format(**PAGE_SECTIONS).encode(), model
    ).split("\n\n") == [HEADLINE, *STORY]


def test_unclosed_blockquotes_keep_article_as_container():
    _, blocks = parse_blocks("<article>" + "<blockquote>quoted" * 50_000)
    assert len(blocks) == 50_000 and {
        block.element.container.tag for block in blocks
    } == {"article"}


def test_training_skips_pages_over_block_limit(spark):
    rows = [("<p>few" * 3, "few"), ("<pre>many</pre>" * 4, "many")]
    model = train_extractor(
        spark.createDataFrame(rows, "html string, main_text string"), page_blocks=3
    )
    assert "tag p" in model.weights and "tag pre" not in model.weights


def test_handles_edge_case_rows(spark, model):
    huge_page = f"<nav>{PAGE_SECTIONS['menu']}</nav>{'<div>' * 5000}<article>{f'<p>{STORY[0]}' * 20_000}"
    rows = [(1, None), (2, ""), (2, ""), (None, "<script>only code")]
    rows += [(3, f"<nav>&#{'9' * 5000};"), (4, huge_page)]
    result_df = extract_main_text(
        add_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA), "text"), model
    )
    assert [row.text for row in result_df.collect()] == [""] * 5 + [
        "\n\n".join([STORY[0]] * 20_000)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_training_data(spark, rows):
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    result_df = extract_main_text(pages, train_extractor(build_labelled_pages(pages)))
    assert [row.text for row in result_df.collect()] == [""] * len(rows)
