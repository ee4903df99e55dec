"""Tests for data mixing: capped source targets, tree-based shard assignment and sampled output."""

from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendgate.errors import InputError
from lendgate.llm import mixing
from lendgate.llm.mixing import (
    MixConfig,
    cycling_weights,
    assign_blocks_to_shards,
    mix_documents,
    plan_mix,
)
from lendgate.operators import joins
from tests.comparison import assert_same_rows, physical_plan
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    add_conflicting_columns,
)

SMALL_SHARDS = MixConfig(block_words=50, shard_words=5000)


def reference_capped_targets(sizes: dict) -> dict:
    weights, capped = cycling_weights(list(sizes)), set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            s: (
                3 * sizes[s]
                if s in capped
                else Fraction(remaining * weights[s], uncapped_weight)
            )
            for s in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return skewed rows with hot, tiny, null and zero-word sources, edge-case texts and duplicates."""
    rng = Random(5)
    sources = rng.choices(["hot", "Zed", "é", None, "tiny"], [60, 15, 15, 9, 1], k=900)
    regular_rows = [
        (n, generate_text(rng, rng.randint(1, 80)), None, source)
        for n, source in enumerate(sources)
    ]
    edge_case_rows = [
        (1000 + n, text, None, "hot") for n, text in enumerate(edge_case_texts())
    ]
    return [
        *regular_rows,
        *edge_case_rows,
        *regular_rows[:5],
        (2000, None, None, "blank"),
        (None, "no id", None, "tiny"),
    ]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(sizes=st.lists(st.sampled_from([0, 1, 7, 100, 10**12]), max_size=8))
def test_capped_targets_match_iterative_redistribution(sizes):
    assert MixConfig().targets(dict(enumerate(sizes))) == reference_capped_targets(
        dict(enumerate(sizes))
    )


def test_targets_respect_explicit_weights_and_epoch_cap():
    sizes = {"a": 100, "b": 10, "c": 50}
    assert MixConfig({"a": 3, "b": 1}, share=0.25).targets(sizes) == {
        "a": 30,
        "b": 10,
        "c": 0,
    }
    assert MixConfig({"a": 3, "b": 1}, share=9, max_epochs=2).targets(sizes) == {
        "a": 200,
        "b": 20,
        "c": 0,
    }


def test_assigns_each_block_once_with_full_shuffle_variance(spark):
    quotas = [20_000, 0, 9_001, 1, 1_000]
    num_shards = 301
    assignments = assign_blocks_to_shards(
        spark, np.array(quotas), num_shards, seed=0
    ).toPandas()
    expected_blocks = [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert sorted(zip(assignments.source_no, assignments.block)) == expected_blocks
    assert set(assignments.groupby("shard").size()) == {99, 100}
    largest_source_counts = (
        (assignments.source_no == 0).groupby(assignments.shard).sum()
    )
    assert largest_source_counts.var() == pytest.approx(100 * 2 / 3 * 1 / 3, rel=0.25)


def test_each_source_is_sampled_to_within_half_a_document_of_target(spark, rows):
    input_df = add_conflicting_columns(
        documents(spark, rows), "size target taken copies draw slice shard text_hash"
    )
    plan_rows = plan_mix(input_df, SMALL_SHARDS).words_taken().collect()
    expected_word_counts = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, _, source in rows
    ]
    assert_same_rows([row[:3] for row in plan_rows], expected_word_counts)

    by_source = {source: [] for source in ("Zed", "blank", "hot", "tiny", "é", None)}
    for row in plan_rows:
        assert row.taken in [row.size * copies for copies in range(4)]
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_capped_targets(sizes).items():
        source_rows = by_source[source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (sizes[source], float(target))
        }
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )


def test_prefers_short_documents_when_long_one_overshoots_target(spark):
    rows = [
        (n, "word " * (5000 if n % 50 == 0 else 1 + n % 7 * 30), None, "only")
        for n in range(200)
    ]
    for seed in range(3):
        plan_df = plan_mix(
            documents(spark, rows), MixConfig(share=1.3, seed=seed)
        ).words_taken()
        assert plan_df.selectExpr("abs(sum(taken) - max(target))").first()[0] < 16


def test_mix_shuffles_planned_rows_into_shards_regardless_of_input_order(spark, rows):
    planned_copies = Counter()
    for row in plan_mix(documents(spark, rows), SMALL_SHARDS).words_taken().collect():
        planned_copies[row.doc_id] += row.copies
    input_df = add_conflicting_columns(
        documents(spark, rows[::-1]).repartition(5), "row places shard text_hash"
    )
    mixed_rows = mix_documents(input_df, SMALL_SHARDS, with_places=True).collect()
    assert Counter(row.doc_id for row in mixed_rows) == planned_copies
    assert {row[:4] for row in mixed_rows} <= set(rows) and {
        row.places for row in mixed_rows
    } == {"mine"}

    shards = defaultdict(list)
    for row in mixed_rows:
        shards[row.shard].append(row)
    assert len(shards) > 10
    for shard in shards.values():
        assert [row.position for row in shard] == sorted(row.position for row in shard)
        assert len({row.source for row in shard}) > 1


@pytest.mark.parametrize("doc_id", [None, 7])
def test_distinct_texts_with_same_id_are_sampled_and_sharded_independently(
    spark, doc_id
):
    input_df = documents(
        spark, [(doc_id, f"word{n} " * 100, None, "ab"[n % 2]) for n in range(300)]
    )
    mixed_rows = mix_documents(input_df, SMALL_SHARDS, with_places=True).collect()
    assert Counter(row.source for row in mixed_rows) == {"a": 100, "b": 200}
    assert max(Counter(row.shard for row in mixed_rows).values()) < 75


def test_plan_above_broadcast_threshold_gives_same_mix_without_broadcast(
    spark, rows, monkeypatch
):
    expected = mix_documents(documents(spark, rows), SMALL_SHARDS).collect()
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100, raising=False)
    mixed_df = mix_documents(documents(spark, rows), SMALL_SHARDS)
    assert mixed_df.collect() == expected
    assert "Broadcast" not in physical_plan(mixed_df)


def test_different_seeds_sample_different_documents(spark, rows):
    first_df, second_df = (
        plan_mix(documents(spark, rows[:900]), MixConfig(seed=seed)).places
        for seed in (0, 1)
    )
    assert {row.doc_id for row in first_df.collect()} != {
        row.doc_id for row in second_df.collect()
    }


@pytest.mark.parametrize("given", [[], [(1, None, None, None)]])
def test_input_without_words_produces_empty_mix(spark, given):
    plan_df = plan_mix(documents(spark, given)).words_taken()
    assert [row.taken for row in plan_df.collect()] == [0] * len(given)
    assert mix_documents(documents(spark, given)).collect() == []


def test_rejects_too_many_sources(spark, rows, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(InputError, match="3 sources"):
        plan_mix(documents(spark, rows))
