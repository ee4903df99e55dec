"""SimHash bit voting and bucketed Hamming distance comparison for 64-bit fingerprints.

Buckets of any size are split into bounded tiles that are distributed across the cluster. Pairs are
generated only within a task, in bounded batches, and the caller aggregates them there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendgate.functions.expressions import aliased_columns
from lendgate.llm.texts import slice_by_size, concat_ranges
from lendgate.operators.joins import lookup

FINGERPRINT_BITS = 64

# Approximate number of fingerprints on each side of a tile.
TILE_SIDE = 512
COMPARISON_BATCH_SIZE = 1 << 19


def sum_bit_votes(hashes: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Sum integer weights per bit, counting each hash as positive if it sets the bit and negative if not."""
    bits = np.unpackbits(
        hashes.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)
    if weights is None:
        return 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return 2 * np.einsum("t,tb->b", weights.astype(np.int32), bits) - weights.sum()


def votes_to_fingerprint(votes: np.ndarray) -> int:
    """Return a signed 64-bit fingerprint with a bit set for each positive vote total."""
    return int(np.packbits(votes > 0, bitorder="little").view("<i8")[0])


def fingerprint_to_hex(fingerprint: str) -> str:
    """Return SQL that formats a fingerprint as 16 lowercase hexadecimal digits."""
    return f"lpad(lower(hex({fingerprint})), {FINGERPRINT_BITS // 4}, '0')"


def build_tiles(
    members_df: DataFrame, *bucket_keys: str, side: int = TILE_SIDE
) -> DataFrame:
    """Split each bucket into tiles of query (``hosts``) and candidate (``guests``) fingerprints.

    Each query is paired with each member of its bucket in exactly one tile.

    Args:
        members_df: The bucket key columns, ``fingerprint`` and the query flag ``is_host``. Scanned twice.
    """
    grids_df = (
        members_df.groupBy(*bucket_keys)
        .agg(*aliased_columns(hosts="count_if(is_host)", guests="count(*)"))
        .filter("hosts > 0 AND guests > 1")
        .select(
            *bucket_keys,
            *aliased_columns(
                height=f"ceil(hosts / {side})", width=f"ceil(guests / {side})"
            ),
        )
    )
    candidate_tiles = """transform(sequence(0, height - 1),
        y -> struct(pmod(xxhash64(fingerprint), width) AS x, y AS y, false AS hosting))"""
    query_tiles = """transform(sequence(0, width - 1),
        x -> struct(x AS x, pmod(xxhash64(fingerprint), height) AS y, true AS hosting))"""
    # Force a sort-merge join: Spark's size estimates ignore fingerprint replication, so it would broadcast.
    replicated_df = lookup(
        members_df, grids_df.hint("merge"), bucket_keys, "inner"
    ).selectExpr(
        *bucket_keys,
        "fingerprint",
        f"inline(concat({candidate_tiles}, if(is_host, {query_tiles}, array())))",
    )
    return replicated_df.groupBy(*bucket_keys, "x", "y").agg(
        *aliased_columns(
            hosts="collect_list(fingerprint) FILTER (WHERE hosting)",
            guests="collect_list(fingerprint) FILTER (WHERE NOT hosting)",
        )
    )


def find_close_pairs(
    batch: pa.RecordBatch, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield tile index, query and candidate arrays for pairs at Hamming distance 1 to ``max_distance``."""
    queries, query_starts, query_counts = _flatten_lists(batch["hosts"])
    candidates, candidate_starts, candidate_counts = _flatten_lists(batch["guests"])
    for chunk in slice_by_size(query_counts * candidate_counts, COMPARISON_BATCH_SIZE):
        tile_indices = np.repeat(
            np.arange(chunk.start, chunk.stop), query_counts[chunk]
        )
        pair_counts = candidate_counts[tile_indices]
        left = np.repeat(
            queries[concat_ranges(query_starts[chunk], query_counts[chunk])],
            pair_counts,
        )
        right = candidates[concat_ranges(candidate_starts[tile_indices], pair_counts)]
        distance = np.bitwise_count((left ^ right).view(np.uint64))
        is_close = (distance > 0) & (distance <= max_distance)
        yield np.repeat(tile_indices, pair_counts)[is_close], left[is_close], right[
            is_close
        ]


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.values.to_numpy(), offsets[:-1], np.diff(offsets)
