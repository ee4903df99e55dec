"""Near-duplicate detection using SimHash and a join on the anchor points of a covering code.

The anchor-point join (Afrati et al., "Fuzzy Joins Using MapReduce", 2012) assigns each fingerprint a
home anchor, its nearest codeword, and replicates it to every codeword within the covering radius plus
the distance threshold. By the triangle inequality, these include the home anchor of every neighbour.

A code of radius 1 over all 64 bits would need 130,000 replicas at a threshold of 4. Instead, each half
of the fingerprint is covered separately by a Hamming code with one free bit: 2 ** 27 anchors of
radius 1. Two fingerprints within 4 bits are within 2 in the low half or within 1 in the high half,
so 188 anchors are enough to find every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, from_json, lit, struct

from lendgate.functions.expressions import aliased_columns
from lendgate.llm.hamming import (
    FINGERPRINT_BITS,
    TILE_SIDE,
    find_close_pairs,
    votes_to_fingerprint,
    sum_bit_votes,
    build_tiles,
)
from lendgate.llm.texts import map_texts, iter_word_batches
from lendgate.operators.graph import connected_components
from lendgate.operators.joins import lookup, disable_broadcast_if_large, union_by_name
from lendgate.sources.folders import Folder, materialize, scratch_folder

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

HALF_BITS = 32
COVERING_RADIUS = 1

# Beyond this distance a fingerprint would be replicated to more than 2,600 anchors.
MAX_SUPPORTED_DISTANCE = 7

# Replication increases the row count about 100x, so each task gets far less than a full input file.
FINGERPRINTS_PER_TASK = 1 << 14


def shingle_simhash(column: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles, including duplicates, with A-Z lowercased.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, so a tie clears it. A
    text with too few words is treated as a single shingle. A null or blank text has fingerprint 0.
    """
    return map_texts(
        column,
        partial(map, partial(_compute_fingerprint, shingle_words=shingle_words)),
        "long",
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and a component's
    id is its smallest non-null ``doc_id``. Null and blank texts are matched like any others. Duplicate
    rows are preserved, and a shared id does not connect rows. Other columns are ignored, and empty
    input gives empty output.
    """
    fingerprint = shingle_simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        documents.select(col("doc_id").alias("member"), fingerprint)
    )
    return lookup(
        fingerprints,
        _find_component_representatives(fingerprints, max_distance),
        "fingerprint",
    ).selectExpr(
        "member AS doc_id",
        "fingerprint",
        "coalesce(leader, member) AS component_id",
        "coalesce(members, 1) AS component_size",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the full row with the smallest ``doc_id`` (nulls last) in each connected component.

    Ties are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    member_key = expr(
        "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS text_hash) AS member"
    )
    fingerprint = shingle_simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(documents.select(member_key, fingerprint))
    clustered_df = lookup(
        fingerprints,
        _find_component_representatives(fingerprints, max_distance),
        "fingerprint",
        "inner",
    )
    member_stats = clustered_df.groupBy("member").agg(
        *aliased_columns(repeats="count(*)", stays="bool_and(member = leader)")
    )
    # Often small. Materializing gives Spark its size, so it may broadcast it and avoid shuffling the texts.
    duplicate_keys = materialize(member_stats.filter("repeats > 1 OR NOT stays"))

    rows = documents.select(member_key, struct("*").alias("row"))
    deduplicated_df = rows.join(
        disable_broadcast_if_large(duplicate_keys, duplicate_keys.count()),
        "member",
        "left_anti",
    )
    if not (retained_keys := duplicate_keys.filter("stays")).isEmpty():
        exact_duplicates = rows.join(
            disable_broadcast_if_large(retained_keys, retained_keys.count()),
            "member",
            "left_semi",
        )
        deduplicated_df = deduplicated_df.union(
            exact_duplicates.dropDuplicates(["member"])
        )
    return deduplicated_df.select("row.*")


def find_fingerprint_components(
    fingerprints: DataFrame,
    work_dir: Folder,
    max_distance: int,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Map each ``fingerprint`` to its ``component``, the smallest fingerprint connected to it.

    Fingerprints that would map to themselves are omitted.

    Args:
        fingerprints: A materialized table of distinct ``fingerprint`` values.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_SUPPORTED_DISTANCE}")
    num_partitions = int(work_dir.spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = fingerprints.repartition(
        min(num_partitions, fingerprints.count() // FINGERPRINTS_PER_TASK + 1)
    )
    thresholds = (max_distance // 2, (max_distance - 1) // 2)
    halves = [
        (_with_nearest_codeword(partitioned_df, half), bits)
        for half, bits in enumerate(thresholds)
        if bits >= 0
    ]
    home_anchors = union_by_name(
        df.selectExpr("home AS anchor") for df, _ in halves
    ).distinct()
    replicas = union_by_name(
        _replicate_to_anchors(df, COVERING_RADIUS + threshold)
        for df, threshold in halves
    )
    # Force a sort-merge join: Spark would treat a million anchors, or 100x as many replicas, as a small table.
    members = (work_dir / "members").save(
        lookup(replicas, home_anchors.hint("merge"), "anchor", "inner")
    )
    edges = build_tiles(members, "anchor", side=tile_side).mapInArrow(
        partial(_find_spanning_edges, max_distance=max_distance),
        "node long, neighbour long",
    )
    components = connected_components(
        (work_dir / "links").save(edges.distinct()), work_dir
    )
    return components.withColumnRenamed("node", "fingerprint")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    votes, words, is_short = np.zeros(FINGERPRINT_BITS, np.int64), [], True
    for word_batch in iter_word_batches(text.lower()):
        words += word_batch
        if len(words) >= shingle_words:
            votes += _sum_shingle_votes(
                zip(*(words[offset:] for offset in range(shingle_words)))
            )
            words, is_short = words[len(words) - shingle_words + 1 :], False
    return votes_to_fingerprint(
        _sum_shingle_votes([words]) if is_short and words else votes
    )


def _sum_shingle_votes(shingles) -> np.ndarray:
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    return sum_bit_votes(np.fromiter(hashes, np.uint64))


def _find_component_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each ``fingerprint`` to its component's smallest member (``leader``) and size (``members``).

    Single-member components are omitted.
    """
    with scratch_folder(fingerprints.sparkSession) as work_dir:
        aggregations = aliased_columns(first_copy="min(member)", copies="count(*)")
        distinct_df = (work_dir / "distinct").save(
            fingerprints.groupBy("fingerprint").agg(*aggregations)
        )
        components = find_fingerprint_components(
            distinct_df.select("fingerprint"), work_dir, max_distance
        )
        components = disable_broadcast_if_large(components, components.count())
        labelled_df = lookup(distinct_df, components, "fingerprint").withColumn(
            "component", coalesce("component", "fingerprint")
        )
        groups = labelled_df.groupBy("component").agg(
            *aliased_columns(leader="min(first_copy)", members="sum(copies)")
        )
        # Force a sort-merge join: Spark gets size statistics for the fingerprints before their groups,
        # and would otherwise broadcast all fingerprints.
        joined_df = lookup(
            labelled_df,
            groups.filter("members > 1").hint("merge"),
            "component",
            "inner",
        )
        representatives = materialize(
            joined_df.select("fingerprint", "leader", "members")
        )
    return disable_broadcast_if_large(representatives, representatives.count())


def _with_nearest_codeword(fingerprints: DataFrame, half: int) -> DataFrame:
    """Add ``word`` (one half, tagged with its index), its ``syndrome`` and nearest codeword (``home``).

    The syndrome is the XOR of the positions of the set bits, and is 0 for a codeword. Otherwise,
    flipping the bit at that position gives the nearest codeword.
    """
    parity_masks = {
        weight: sum(1 << position for position in range(HALF_BITS) if position & weight)
        for weight in (1, 2, 4, 8, 16)
    }
    half_expr = (
        f"shiftrightunsigned(fingerprint, {half * HALF_BITS}) & {2**HALF_BITS - 1}L"
    )
    return fingerprints.select(
        "fingerprint",
        *aliased_columns(
            word=f"({half_expr}) | {half << HALF_BITS}L",
            syndrome=" + ".join(
                f"bit_count(word & {mask}L) % 2 * {bit}"
                for bit, mask in parity_masks.items()
            ),
            home="if(syndrome = 0, word, word ^ shiftleft(1L, syndrome))",
        ),
    )


def _replicate_to_anchors(df: DataFrame, radius: int) -> DataFrame:
    """Replicate each fingerprint to every ``anchor`` within ``radius`` bits of its word.

    ``is_host`` marks the replica at the home anchor. Two neighbours would be compared at both of
    their home anchors, so only the replicas for the larger one are kept.
    """
    cosets = [[] for _ in range(HALF_BITS)]
    for num_flips in range(radius + 1):
        for positions in combinations(range(HALF_BITS), num_flips):
            cosets[reduce(xor, positions, 0)].append(
                sum(1 << position for position in positions)
            )
    flip_masks = from_json(lit(str(cosets)), "array<array<long>>")[col("syndrome")]
    return (
        df.select("*", explode(flip_masks).alias("flips"))
        .filter("(word ^ flips) >= home")
        .selectExpr("word ^ flips AS anchor", "fingerprint", "anchor = home AS is_host")
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch of close pairs to at most one edge per fingerprint, preserving connectivity."""
    for batch in batches:
        for _, left, right in find_close_pairs(batch, max_distance):
            nodes, endpoints = np.unique(
                np.concatenate([left, right]), return_inverse=True
            )
            roots = nodes[
                _find_component_roots(len(nodes), *endpoints.reshape(2, len(left)))
            ]
            yield pa.record_batch(
                {"node": nodes[nodes != roots], "neighbour": roots[nodes != roots]}
            )


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, using hooking and pointer jumping."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent
