"""Tests for SimHash deduplication against brute-force fingerprints and connected components."""

from random import Random

import pytest
import xxhash

from lendgate.llm.near_dedup import (
    drop_near_duplicates,
    find_fingerprint_components,
    find_near_duplicates,
)
from lendgate.operators import joins
from lendgate.sources.folders import Folder, materialize
from tests.comparison import assert_same_rows, physical_plan
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    to_signed_int64,
    add_conflicting_columns,
    replace_random_word,
)

CONFLICTING_COLUMNS = "fingerprint member row component leader component_id anchor"


def reference_simhash(text: str | None, shingle_words: int) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + shingle_words]
        for start in range(max(len(words) - shingle_words + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_connected_components(
    fingerprints: set[int], max_distance: int
) -> dict[int, int]:
    roots = {}
    for root in sorted(fingerprints):
        queue = [root] if root not in roots else []
        roots.setdefault(root, root)
        for current in queue:
            for candidate in fingerprints - roots.keys():
                if ((current ^ candidate) % 2**64).bit_count() <= max_distance:
                    roots[candidate] = root
                    queue.append(candidate)
    return roots


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(1)
    originals = [generate_text(rng, 400) for _ in range(6)]
    texts = [
        *edge_case_texts(),
        *originals,
        *(replace_random_word(rng, text) for text in originals * 5),
    ]
    return [
        *enumerate(texts),
        (3, "a"),
        (4, generate_text(rng, 50)),
        (None, originals[0]),
    ]


def reference_duplicate_groups(rows: list[tuple], shingle_words: int) -> list[tuple]:
    """Return each row with its fingerprint and all rows in its connected component."""
    fingerprints = [reference_simhash(text, shingle_words) for _, text in rows]
    roots = reference_connected_components(set(fingerprints), 4)
    return [
        (
            row,
            fp,
            [
                other
                for other, other_fp in zip(rows, fingerprints)
                if roots[other_fp] == roots[fp]
            ],
        )
        for row, fp in zip(rows, fingerprints)
    ]


@pytest.mark.parametrize("length", [1, 4])
def test_fingerprints_and_groups_match_brute_force_on_edge_cases(spark, rows, length):
    result_df = find_near_duplicates(
        add_conflicting_columns(documents(spark, rows), CONFLICTING_COLUMNS),
        shingle_words=length,
    )
    expected = [
        (
            row[0],
            fp,
            min(doc_id for doc_id, _ in group if doc_id is not None),
            len(group),
        )
        for row, fp, group in reference_duplicate_groups(rows, length)
    ]
    assert (
        len({fp for _, fp, *_ in expected})
        > len({component_id for *_, component_id, _ in expected}) + 5
    )
    assert_same_rows(result_df.collect(), expected)


def test_keeps_one_complete_row_per_duplicate_group(spark, rows):
    input_df = add_conflicting_columns(documents(spark, rows), CONFLICTING_COLUMNS)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    expected = {
        (*group[0], "mine") for *_, group in reference_duplicate_groups(rows, 4)
    }
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "member").collect(), list(expected)
    )


@pytest.mark.parametrize("max_distance", [0, 3, 4, 5])
def test_anchor_blocking_finds_all_matches_regardless_of_bit_positions(
    spark, tmp_path, max_distance
):
    rng = Random(max_distance)

    def flip_bits(bits: int, positions, count: int) -> int:
        return to_signed_int64(
            bits ^ sum(1 << position for position in rng.sample(positions, count))
        )

    originals = [to_signed_int64(rng.getrandbits(64)) for _ in range(400)]
    variants = [
        flip_bits(bits, range(64), max_distance + rng.randint(0, 1))
        for bits in originals
    ]
    dense_cluster = [
        flip_bits(-1, range(28, 64, 2), rng.randint(0, 8)) for _ in range(300)
    ]
    fingerprints = {*originals, *variants, *dense_cluster}
    fingerprints_df = materialize(
        spark.createDataFrame([(bits,) for bits in fingerprints], "fingerprint long")
    )
    components_df = find_fingerprint_components(
        fingerprints_df, Folder(spark, str(tmp_path)), max_distance, tile_side=16
    )
    expected = [
        pair
        for pair in reference_connected_components(fingerprints, max_distance).items()
        if pair[0] != pair[1]
    ]
    assert_same_rows(components_df.collect(), expected)


def test_anchor_join_avoids_broadcast_despite_small_size_estimate(
    spark, tmp_path, written_plans
):
    fingerprints_df = materialize(
        spark.range(200).selectExpr("xxhash64(id) AS fingerprint")
    )
    find_fingerprint_components(
        fingerprints_df, Folder(spark, str(tmp_path)), max_distance=4
    )
    plan = dict(written_plans)[f"{tmp_path}/members"]
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_drops_near_duplicates_without_broadcast_above_threshold(
    spark, rows, written_plans, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0, raising=False)
    deduplicated_df = drop_near_duplicates(materialize(documents(spark, rows))).select(
        "doc_id", "text"
    )
    assert_same_rows(
        deduplicated_df.collect(),
        list({group[0] for *_, group in reference_duplicate_groups(rows, 4)}),
    )
    assert [path for path, plan in written_plans if "Broadcast" in plan] == []
    assert "Broadcast" not in physical_plan(deduplicated_df)


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_max_distance_requiring_too_many_anchors(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_near_duplicates(documents(spark, []), max_distance=12)
