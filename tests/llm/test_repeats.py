"""Tests for Burrows-Wheeler search and repeated substring removal against brute-force references."""

import os
from random import Random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from lendgate.llm import repeats
from lendgate.llm.burrows_wheeler import build_lcp_array, build_cyclic_suffix_array
from lendgate.llm.repeats import remove_repeats
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    to_signed_int64,
    add_conflicting_columns,
    replace_random_word,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"abcabcabc"]), min_size=1
).map(b"".join)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(text=REPETITIVE_BYTES, limit=st.integers(1, 25))
def test_suffix_and_lcp_arrays_match_sorted_rotations(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_cyclic_suffix_array(data, limit)
    rotations = [
        ((text[start:] + text[:start]) * limit)[:limit] for start in suffix_array
    ]
    assert rotations == sorted(rotations) and sorted(suffix_array) == list(
        range(len(text))
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *rotations], rotations)
    ]
    assert build_lcp_array(data[suffix_array - 1], limit).tolist() == expected_lcp


def reference_remove_repeats(rows: list[tuple], min_length: int) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return (
            row[0] is None,
            row[0] or 0,
            to_signed_int64(xxhash.xxh64_intdigest(row[1], 42)),
        )

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    seen, results = set(), {}
    for doc_id, text in sorted(set(encoded), key=sort_key):
        repeat_mask = np.zeros(len(text), bool)
        for start in range(len(text) - min_length + 1):
            if (window := text[start : start + min_length]) in seen:
                repeat_mask[start : start + min_length] = True
            seen.add(window)
        spans = (
            np.flatnonzero(np.diff(repeat_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        retained_bytes = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        results[doc_id, text] = (
            doc_id,
            len(text),
            list(map(tuple, spans)),
            retained_bytes,
        )
    return [results[row] for row in encoded]


@pytest.mark.parametrize("length", [16, 100])
def test_repeat_removal_matches_brute_force_on_edge_cases(spark, length):
    rng, long_text = Random(3), edge_case_texts()[-1]
    passage = generate_text(rng, 80, "east")
    window = "".join(rng.choices("0123456789", k=length))
    texts = [
        *edge_case_texts(),
        replace_random_word(rng, long_text[9000:70_000]),
        *(
            f"<{window}>",
            f"[{window}]",
            f"({window[1:]})",
            window[: length // 2],
            window[length // 2 :],
            window,
        ),
        f"{passage} {generate_text(rng, 30)} {passage}",
        replace_random_word(rng, passage),
    ]
    duplicate_text = generate_text(rng, 60, "south")
    rows = [*enumerate(texts), (-5, passage[40:300]), (None, passage)]
    rows += [(99, duplicate_text), (99, duplicate_text), (99, duplicate_text + "!")]
    input_df = add_conflicting_columns(
        documents(spark, rows), "bytes start runs cut kept spans excerpt text_hash"
    )
    assert_same_rows(
        remove_repeats(input_df, length).collect(),
        reference_remove_repeats(rows, length),
    )


def test_frequent_passage_is_split_across_shards_and_removed_exactly(
    spark, monkeypatch
):
    rng = Random(4)
    passes = []
    original_routes = repeats._routes
    monkeypatch.setattr(
        repeats, "_routes", lambda *args: passes.append(1) or original_routes(*args)
    )
    passage = generate_text(rng, 60)
    line = generate_text(rng, 30)[:90]
    rows = [
        (
            n,
            f"{generate_text(rng, 15)} {passage if n % 2 else line} {generate_text(rng, 15)}",
        )
        for n in range(1500)
    ]
    result_df = remove_repeats(documents(spark, rows), shard_bytes=140_000)
    assert_same_rows(result_df.collect(), reference_remove_repeats(rows, 100))
    assert 2 <= len(passes) <= 4


def test_duplicate_rows_are_sent_to_their_shard_once(spark, monkeypatch):
    rng = Random(5)
    byte_counts = []
    original_shards = repeats._shards

    def record_shard_bytes(*args, **kwargs):
        shards_df = original_shards(*args, **kwargs)
        byte_counts.append(shards_df.selectExpr("sum(length(bytes))").first()[0])
        return shards_df

    monkeypatch.setattr(repeats, "_shards", record_shard_bytes)
    text = generate_text(rng, 100)
    rows = [(1, text[200:400]), *[(2, text)] * 1000, (3, text[:300])]
    assert_same_rows(
        remove_repeats(documents(spark, rows)).collect(),
        reference_remove_repeats(rows, 100),
    )
    assert sum(byte_counts) < 5 * len(text)


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


@pytest.mark.parametrize("parameters", [{"min_length": 5}, {"shard_bytes": 1000}])
def test_rejects_invalid_parameters(spark, parameters):
    with pytest.raises(ValueError, match=next(iter(parameters))):
        remove_repeats(documents(spark, []), **parameters)
