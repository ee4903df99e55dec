"""Tests for weighted SimHash fingerprints, and for table-based neighbour search against brute force."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
import xxhash

from lendgate.llm.fingerprints import (
    find_similar_fingerprints,
    hamming_similarity,
    term_simhash,
    with_neighbours,
)
from lendgate.sources.folders import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    to_signed_int64,
    add_conflicting_columns,
    replace_random_word,
)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    term_counts = Counter((text or "").encode().lower().split())
    weights = [
        min(len(term), 12) * count.bit_length() for term, count in term_counts.items()
    ]
    weighted_hashes = list(zip(map(xxhash.xxh64_intdigest, term_counts), weights))
    bit_scores = [
        sum(
            weight if term_hash >> bit & 1 else -weight
            for term_hash, weight in weighted_hashes
        )
        for bit in range(64)
    ]
    return to_signed_int64(
        sum(1 << bit for bit, score in enumerate(bit_scores) if score > 0)
    )


def test_edge_case_texts_match_reference_simhash(spark):
    rows = list(enumerate(edge_case_texts()))
    actual = documents(spark, rows).select("doc_id", term_simhash("text"))
    assert_same_rows(
        actual.collect(),
        [(doc_id, reference_fingerprint(text)) for doc_id, text in rows],
    )


def test_similarity_decreases_as_more_text_is_replaced(spark):
    rng = Random(2)
    pairs = [(generate_text(rng, 300), generate_text(rng, 300)) for _ in range(40)]
    variants = [
        [
            original,
            replace_random_word(rng, original),
            original[:1000] + other[1000:],
            other,
        ]
        for original, other in pairs
    ]
    rows = [
        (edit_level, texts[0], edited)
        for texts in variants
        for edit_level, edited in enumerate(texts)
    ]
    fingerprints = spark.createDataFrame(
        rows, "replaced int, one string, other string"
    ).select(
        "replaced",
        term_simhash("one").alias("one"),
        term_simhash("other").alias("other"),
    )
    mean_similarities = (
        fingerprints.withColumn("alike", hamming_similarity("one", "other"))
        .groupBy("replaced")
        .avg("alike")
    )
    identical, near_duplicate, half_replaced, unrelated = (
        mean for _, mean in sorted(mean_similarities.collect())
    )
    assert (
        identical == 1
        and near_duplicate > 0.95
        and 0.62 < half_replaced < 0.8
        and 0.45 < unrelated < 0.58
    )


@pytest.mark.parametrize(("radius", "leading"), [(0, 1), (3, 2), (3, 3), (6, 1)])
def test_search_finds_all_fingerprints_within_hamming_radius(spark, radius, leading):
    rng = Random(radius)
    centres = [rng.getrandbits(64) for _ in range(30)] + [0] * 20
    fingerprints = [
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
        for centre in centres * 6
    ]
    input_df = materialize(
        spark.createDataFrame(
            [(fingerprint,) for fingerprint in [*fingerprints, None]],
            "fingerprint long",
        )
    )

    pairs = [
        (*pair, hamming_distance(*pair))
        for pair in combinations(sorted(set(fingerprints)), 2)
    ]
    actual = find_similar_fingerprints(input_df, radius, leading, tile_side=8)
    assert_same_rows(actual.collect(), [pair for pair in pairs if pair[2] <= radius])

    def build_expected_summary(fingerprint: int) -> tuple:
        candidates = sorted(
            (hamming_distance(fingerprint, other), other)
            for other in set(fingerprints) - {fingerprint}
        )
        neighbours = [pair for pair in candidates if pair[0] <= radius]
        return (
            fingerprint,
            "mine",
            "mine",
            fingerprints.count(fingerprint) - 1,
            len(neighbours),
            neighbours[0][1] if neighbours else None,
        )

    summaries = with_neighbours(
        add_conflicting_columns(input_df, "row n_near"), radius, leading, tile_side=8
    )
    assert_same_rows(
        summaries.collect(),
        [
            *map(build_expected_summary, fingerprints),
            (None, "mine", "mine", None, None, None),
        ],
    )


def test_empty_input(spark):
    empty_df = documents(spark, []).select(term_simhash("text").alias("fingerprint"))
    assert (
        with_neighbours(empty_df).collect()
        == find_similar_fingerprints(empty_df).collect()
        == []
    )
