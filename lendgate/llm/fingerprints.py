"""Weighted SimHash document fingerprints and neighbour search by Hamming distance.

The search follows Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).
The 64 bits are split into ``radius + leading_blocks`` blocks. Two fingerprints within the radius
match in at least ``leading_blocks`` of them, so there is one table for each choice of that many
blocks as the prefix, and fingerprints are compared only when they share a prefix in some table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, col, lit, struct

from lendgate.functions.expressions import array_of, aliased_columns
from lendgate.llm.hamming import (
    FINGERPRINT_BITS,
    TILE_SIDE,
    find_close_pairs,
    votes_to_fingerprint,
    sum_bit_votes,
    build_tiles,
)
from lendgate.llm.texts import map_texts, iter_word_batches
from lendgate.operators.joins import lookup
from lendgate.sources.folders import materialize

HAMMING_RADIUS = 3

# With radius 3 this gives 10 tables with 25-bit prefixes. For billions of documents use 3,
# which gives 20 tables with 32-bit prefixes.
LEADING_BLOCKS = 2

# Term length is a proxy for rarity, capped at this many bytes.
TERM_LENGTH_CAP = 12
TERM_BATCH_SIZE = 1 << 13


def term_simhash(column: str) -> Column:
    """Compute a 64-bit SimHash of a text column from its weighted distinct terms.

    The weight is the term's length times ``1 + floor(log2(count))``, so short, frequent terms
    don't dominate. No corpus statistics are used, so fingerprints are stable across runs. Text is
    ASCII-lowercased and tied bits are set to 0, so null or blank text hashes to 0.
    """
    return map_texts(column, partial(map, _compute_fingerprint), "long")


def hamming_similarity(left: str, right: str) -> Column:
    """Return the fraction of matching bits in two fingerprints, about 0.5 for unrelated texts."""
    return 1 - bit_count(col(left).bitwiseXOR(col(right))) / FINGERPRINT_BITS


def with_neighbours(
    df: DataFrame,
    radius: int = HAMMING_RADIUS,
    leading_blocks: int = LEADING_BLOCKS,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Add statistics on the neighbours within ``radius`` bits of each row's ``fingerprint``.

    ``df`` should be materialized. ``n_equal`` counts the other rows with the same fingerprint,
    including duplicate rows. ``n_near`` counts the other distinct fingerprints within the radius,
    and ``nearest`` is the closest one (the smallest on a tie), or null if there is none. Existing
    columns with those names are replaced. All three are null for a null fingerprint. Empty input
    gives an empty result.
    """
    counts_df = df.filter("fingerprint IS NOT NULL").groupBy("fingerprint").count()
    distinct_df = materialize(counts_df)
    prefix_masks = _build_prefix_masks(radius, leading_blocks)
    neighbours_df = _build_table_tiles(distinct_df, prefix_masks, tile_side).mapInArrow(
        partial(_summarise_neighbours, fronts=prefix_masks, radius=radius),
        "fingerprint long, neighbours long, distance int, nearest long",
    )
    stats_df = (
        distinct_df.unionByName(neighbours_df, allowMissingColumns=True)
        .groupBy("fingerprint")
        .agg(
            *aliased_columns(
                n_equal="sum(count) - 1",
                n_near="coalesce(sum(neighbours), 0)",
                nearest="min_by(nearest, (distance, nearest)) FILTER (WHERE neighbours > 0)",
            )
        )
    )
    stat_columns = stats_df.columns[1:]
    packed_df = df.drop(*stat_columns).select("fingerprint", struct("*").alias("row"))
    return lookup(packed_df, stats_df, "fingerprint").select("row.*", *stat_columns)


def find_similar_fingerprints(
    df: DataFrame,
    radius: int = HAMMING_RADIUS,
    leading_blocks: int = LEADING_BLOCKS,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return each pair of distinct fingerprints within ``radius`` bits once, with ``fingerprint < other``.

    Input fingerprints are deduplicated and nulls are dropped.
    """
    distinct_df = materialize(df.select("fingerprint").dropna().distinct())
    prefix_masks = _build_prefix_masks(radius, leading_blocks)

    def iter_pair_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for left, right in _iter_neighbour_pairs(batches, prefix_masks, radius):
            yield pa.record_batch(
                {"fingerprint": left[left < right], "other": right[left < right]}
            )

    pairs_df = _build_table_tiles(distinct_df, prefix_masks, tile_side).mapInArrow(
        iter_pair_batches, "fingerprint long, other long"
    )
    return pairs_df.selectExpr("*", "bit_count(fingerprint ^ other) AS distance")


def _compute_fingerprint(text: bytes) -> int:
    term_counts = Counter()
    for words in iter_word_batches(text.lower()):
        term_counts.update(words)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, term_counts), np.uint64, len(term_counts)
    )
    lengths = np.fromiter(map(len, term_counts), np.int64, len(term_counts))
    _, log_counts = np.frexp(
        np.fromiter(term_counts.values(), np.float64, len(term_counts))
    )
    weights = np.minimum(lengths, TERM_LENGTH_CAP) * log_counts
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(term_counts), TERM_BATCH_SIZE):
        chunk = slice(start, start + TERM_BATCH_SIZE)
        votes += sum_bit_votes(hashes[chunk], weights[chunk])
    return votes_to_fingerprint(votes)


def _build_prefix_masks(radius: int, leading_blocks: int) -> np.ndarray:
    """Return one bit mask per table, selecting the bits that form its prefix."""
    if radius < 0 or leading_blocks < 1 or radius + leading_blocks > FINGERPRINT_BITS:
        raise ValueError(
            "radius must be at least 0, leading at least 1, and their sum at most 64"
        )
    bounds = [
        FINGERPRINT_BITS * index // (radius + leading_blocks)
        for index in range(radius + leading_blocks + 1)
    ]
    block_masks = [(1 << stop) - (1 << start) for start, stop in pairwise(bounds)]
    return np.array(
        [sum(masks) for masks in combinations(block_masks, leading_blocks)], np.uint64
    ).view(np.int64)


def _build_table_tiles(
    distinct_df: DataFrame, fronts: np.ndarray, tile_side: int
) -> DataFrame:
    prefixes = array_of(f"fingerprint & {mask}L" for mask in fronts)
    entries_df = distinct_df.selectExpr(
        f"posexplode({prefixes}) AS (table_no, front)", "fingerprint"
    )
    return build_tiles(
        entries_df.withColumn("is_host", lit(True)), "table_no", "front", side=tile_side
    )


def _iter_neighbour_pairs(
    batches: Iterator[pa.RecordBatch], fronts: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield neighbour pairs in both directions, from only the first matching table to avoid duplicates."""
    for batch in batches:
        table_ids = batch["table_no"].to_numpy()
        for tile_indices, left, right in find_close_pairs(batch, radius):
            is_first_match = (((left ^ right)[:, None] & fronts) == 0).argmax(
                axis=1
            ) == table_ids[tile_indices]
            yield left[is_first_match], right[is_first_match]


def _summarise_neighbours(
    batches: Iterator[pa.RecordBatch], fronts: np.ndarray, radius: int
) -> Iterator[pa.RecordBatch]:
    for left, right in _iter_neighbour_pairs(batches, fronts, radius):
        distance = np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int32)
        order = np.lexsort((right, distance, left))
        fingerprints, starts, counts = np.unique(
            left[order], return_index=True, return_counts=True
        )
        nearest = order[starts]
        yield pa.record_batch(
            {
                "fingerprint": fingerprints,
                "neighbours": counts,
                "distance": distance[nearest],
                "nearest": right[nearest],
            }
        )
