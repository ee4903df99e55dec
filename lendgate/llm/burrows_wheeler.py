"""Cyclic suffix arrays, and longest common prefix (LCP) arrays from the Burrows-Wheeler transform (BWT)."""

from __future__ import annotations

import numpy as np

from lendgate.llm.texts import concat_ranges

WORD_BYTES = 8


def pack_uint64_words(data: np.ndarray) -> np.ndarray:
    """Pack the cyclic eight-byte window at each position into a uint64 that preserves sort order."""
    wrapped = np.concatenate([data, np.resize(data[:WORD_BYTES], WORD_BYTES)])
    return np.ndarray(len(data), ">u8", wrapped, strides=(1,)).astype(np.uint64)


def build_cyclic_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build a cyclic suffix array sorted to at least ``depth`` bytes, using prefix doubling on ties.

    Backward search only counts the bytes before and within an interval, regardless of order. The
    BWT of this array is therefore valid for all strings of up to ``depth`` bytes.
    """
    keys = pack_uint64_words(data)
    suffix_array = np.argsort(keys)
    rank = np.empty(len(data), np.int32)
    rows = np.arange(len(data))
    starts = suffix_array
    keys = keys.take(suffix_array)
    prefix_length = WORD_BYTES
    while prefix_length < depth and len(rows):
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_ranks = np.maximum.accumulate(rows * is_group_start[:-1])
        rank[starts] = group_ranks
        tied_indices = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        rows = rows.take(tied_indices)
        starts = starts.take(tied_indices)
        keys = group_ranks.take(tied_indices) << 32 | np.roll(
            rank, -prefix_length
        ).take(starts)
        sort_order = np.argsort(keys, kind="stable")
        starts = starts.take(sort_order)
        keys = keys.take(sort_order)
        suffix_array[rows] = starts
        prefix_length *= 2
    return suffix_array


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the LCP length of each sorted rotation and its predecessor, capped at ``max_lcp``.

    Implements the breadth-first search of Beller et al., "Computing the longest common prefix array
    based on the Burrows-Wheeler transform" (2013). Rotations that share a prefix form an interval.
    Each level extends these prefixes backward by every preceding byte. If an extended interval ends
    at a row where no shorter prefix's interval ended, that row's LCP equals the level, and only
    these intervals advance to the next level. Rows left unvisited have an LCP of at least ``max_lcp``.
    """
    size = len(bwt)
    sort_order = np.argsort(bwt, kind="stable")
    is_same_byte = bwt[sort_order[1:]] == bwt[sort_order[:-1]]
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[sort_order] = np.arange(size)
    prev_occurrence[sort_order] = np.concatenate(
        [[-1], np.where(is_same_byte, sort_order[:-1], -1)]
    )
    next_occurrence[sort_order] = np.concatenate(
        [np.where(is_same_byte, sort_order[1:], size), [size]]
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    low, high = np.array([[0], [size]], np.int32)
    for level in range(max_lcp):
        # LF-mapping a byte's first and last occurrence in an interval gives the extended interval's bounds.
        widths = high - low
        rows = concat_ranges(low, widths)
        first_rows = rows.compress(prev_occurrence.take(rows) < np.repeat(low, widths))
        last_rows = rows.compress(next_occurrence.take(rows) >= np.repeat(high, widths))
        low = np.sort(lf_mapping.take(first_rows))
        high = np.sort(lf_mapping.take(last_rows)) + 1
        is_unvisited = lcp.take(high) == max_lcp
        low = low.compress(is_unvisited)
        high = high.compress(is_unvisited)
        lcp[high] = level
        if not len(low):
            break
    return lcp[:size]
