"""Tests that chunked BPE encoding matches tiktoken on the whole text and round-trips losslessly."""

from dataclasses import replace

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lendgate.llm.bpe import (
    SPLIT_PATTERN,
    decode_tokens,
    encode_and_decode,
    encode_texts,
)
from lendgate.llm.jobs import load_default_tokenizer
from tests.comparison import assert_same_rows, physical_plan
from tests.llm.corpus import documents, edge_case_texts, add_conflicting_columns

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\x1c",
    "\x85",
    "\xa0",
    *"' 's 're it 7 . 日本 。 😀".split(),
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_default_tokenizer()


@pytest.fixture(scope="module")
def whole_text_ids(tokenizer):
    ranks = tokenizer.ranks
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(
        reference_encoding.encode_ordinary(text), "<u4"
    ).tobytes()


@pytest.fixture(scope="module")
def eager_cutter(tokenizer):
    return replace(tokenizer, chunk_chars=2)


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(text=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_chunking_at_safe_boundaries_preserves_token_ids(
    eager_cutter, whole_text_ids, text
):
    assert eager_cutter.encode(text.encode()) == whole_text_ids(text)


@pytest.mark.parametrize("unit", [" ", "a", "語"])
def test_long_text_without_chunk_boundary_round_trips(tokenizer, unit):
    text = (unit * 1_200_000 + "x").encode()
    assert tokenizer.decode(tokenizer.encode(text)) == text


def test_partial_multibyte_character_decodes_to_raw_bytes(tokenizer):
    first_token_bytes = tokenizer.decode(tokenizer.encode("😀".encode())[:4])
    assert 0 < len(first_token_bytes) < 4 and "😀".encode().startswith(
        first_token_bytes
    )


def test_edge_case_rows_match_reference_encoding_and_round_trip(
    spark, tokenizer, whole_text_ids
):
    rows = [*enumerate(edge_case_texts()), (None, "<|endoftext|>"), (3, "a")]
    input_df = add_conflicting_columns(
        documents(spark, rows), "token_ids n_tokens decoded ids"
    )
    expected = [
        (
            doc_id,
            ids := whole_text_ids(text or ""),
            len(ids) // 4,
            (text or "").encode(),
            "mine",
        )
        for doc_id, text in rows
    ]
    single_pass_df = encode_and_decode(input_df, tokenizer)
    assert physical_plan(single_pass_df).count(") ArrowEvalPython") == 1
    for result_df in (
        single_pass_df,
        decode_tokens(encode_texts(input_df, tokenizer), tokenizer),
    ):
        actual = result_df.select("doc_id", "token_ids", "n_tokens", "decoded", "ids")
        assert_same_rows(actual.collect(), expected)


def test_empty_input(spark, tokenizer):
    assert encode_and_decode(documents(spark, []), tokenizer).collect() == []
