"""Extract the main text of web pages with a conditional random field (CRF) over leaf blocks.

Block features come from ancestor tags, the block's text and its position on the page. The CRF also
considers neighbouring labels, more strongly within the same container, so it keeps a short line
inside an article and drops a long one between two menus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from lendgate.llm.chain_crf import ChainModel, ChainItem, fit_chain_model
from lendgate.llm.html_blocks import FURNITURE, Block, Element, parse_blocks
from lendgate.llm.page_labels import BLOCK_SEPARATOR, take_page_sample
from lendgate.llm.texts import map_texts, to_utf8_bytes

# Training limits: the maximum number of labelled pages, and the maximum number of blocks per page.
TRAINING_PAGES = 2_000
TRAINING_PAGE_BLOCKS = 500

SENTENCE_ENDS = tuple(".!?…。”\"'")
BOILERPLATE_PATTERN = re.compile(
    "©|all rights reserved|advertisement|sponsored|cookies|javascript|privacy policy|terms of|subscribe"
    "|newsletter|sign in|log in|share this|read more|comments|leave a reply"
)
SHORT_BLOCK_CHARS = 400

EXAMPLE_SCHEMA = pa.schema(
    {
        "features": pa.list_(pa.list_(pa.string())),
        "ties": pa.list_(pa.bool_()),
        "labels": pa.list_(pa.bool_()),
    }
)


def train_extractor(
    labelled_df: DataFrame,
    training_pages: int = TRAINING_PAGES,
    page_blocks: int = TRAINING_PAGE_BLOCKS,
) -> ChainModel:
    """Train the CRF on pages with ``html`` and ``main_text`` (blocks separated by blank lines).

    ``page_labels.build_labelled_pages`` builds this input from a raw crawl. At most
    ``training_pages`` are sampled, excluding pages that are very large, have more than
    ``page_blocks`` blocks or contain a null. A model trained on no examples extracts nothing.
    """
    valid_df = (
        labelled_df.select("html", "main_text")
        .dropna()
        .withColumn("html", to_utf8_bytes("html"))
    )
    examples_df = take_page_sample(valid_df, training_pages).mapInArrow(
        _build_example_batches, from_arrow_schema(EXAMPLE_SCHEMA)
    )
    rows = sorted(examples_df.where(f"size(labels) <= {page_blocks}").collect())
    return fit_chain_model(
        [(list(map(ChainItem, row.features, row.ties)), row.labels) for row in rows]
    )


def extract_main_text(pages_df: DataFrame, model: ChainModel) -> DataFrame:
    """Add a ``text`` column with the article blocks from the full ``html``, separated by blank lines.

    Null or empty pages, and pages without an article, get an empty string. Duplicate rows are
    preserved, an existing ``text`` column is replaced, and empty input gives an empty result.
    No shuffle is required.
    """
    extract = partial(main_text, model=model)
    return pages_df.withColumn(
        "text", map_texts("html", partial(map, extract), "string")
    )


def main_text(html: bytes, model: ChainModel) -> str:
    """Extract the article text from a single page."""
    title, blocks = parse_blocks(html.decode(errors="replace"))
    labels = model.decode(_build_chain(title, blocks))
    return BLOCK_SEPARATOR.join(
        block.text for block, is_article in zip(blocks, labels) if is_article
    )


def _build_example_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [_build_example(**page) for page in batch.to_pylist()], EXAMPLE_SCHEMA
        )


def _build_example(html: bytes, main_text: str) -> dict[str, list]:
    title, blocks = parse_blocks(html.decode(errors="replace"))
    chain = _build_chain(title, blocks)
    labels = [False] * len(blocks)
    matcher = SequenceMatcher(
        a=[block.text for block in blocks], b=main_text.split(BLOCK_SEPARATOR)
    )
    for start, _, size in matcher.get_matching_blocks():
        labels[start : start + size] = [True] * size
    return {
        "features": [item.features for item in chain],
        "ties": [item.is_tied for item in chain],
        "labels": labels,
    }


def _build_chain(title: str, blocks: list[Block]) -> list[ChainItem]:
    containers = [block.element.container or block.element for block in blocks]
    text_chars = Counter()
    link_chars = Counter()
    content_chars = Counter()
    for block, container in zip(blocks, containers):
        text_chars[container] += len(block.text)
        link_chars[container] += block.link_chars
        content_chars[container] += (len(block.text) - block.link_chars) * (
            block.element.zone != FURNITURE
        )

    densest = max(content_chars, key=content_chars.get, default=None)
    total_content_chars = content_chars.total()
    headlines = [
        (content_chars[container], index, container)
        for index, (block, container) in enumerate(zip(blocks, containers))
        if block.element.tag == "h1"
    ]
    h1_container = max(headlines)[-1] if headlines else None
    container_features = {
        container: [
            f"container {container.tag}",
            f"container prose {_bucket_ratio(content_chars[container], total_content_chars)}",
            f"container links {_bucket_ratio(link_chars[container], size)}",
            f"beside densest {container.outer is densest.outer}",
            f"under densest {container.outer is densest}",
            f"under headline {h1_container is not None and container.outer is h1_container}",
        ]
        for container, size in text_chars.items()
    }
    positions = zip(
        _relative_position_features("densest", densest, containers),
        _relative_position_features("headline", h1_container, containers),
    )
    return [
        ChainItem(
            [*_block_features(block, title), *container_features[container], *position],
            container is previous,
        )
        for block, container, previous, position in zip(
            blocks, containers, [None, *containers], positions
        )
    ]


def _block_features(block: Block, title: str) -> list[str]:
    text, element = block.text, block.element
    is_short = len(text) <= SHORT_BLOCK_CHARS
    return [
        *sorted(element.marks),
        f"tag {element.tag}",
        f"nearest zone {element.zone}",
        f"length {min(len(text).bit_length(), 10)}",
        f"links {_bucket_ratio(block.link_chars, len(text))}",
        f"sentence {text.endswith(SENTENCE_ENDS)}",
        f"stock phrase {is_short and bool(BOILERPLATE_PATTERN.search(text.lower()))}",
        f"repeats title {is_short and 2 * len(text) > len(title) and text in title}",
    ]


def _relative_position_features(
    name: str, reference: Element | None, containers: list[Element]
) -> Iterator[str]:
    """Yield each block's position relative to the blocks in the ``reference`` container."""
    total = containers.count(reference)
    seen = 0
    for container in containers:
        if container is reference:
            seen += 1
            yield f"in {name}"
        elif not total:
            yield f"no {name}"
        else:
            yield f"{'before' if not seen else 'after' if seen == total else 'amid'} {name}"


def _bucket_ratio(numerator: int, denominator: int) -> int:
    """Bucket a ratio into quarters, rounding up so that only a zero ratio maps to 0."""
    return -(-4 * numerator // max(denominator, 1))
