"""Exact substring deduplication using suffix arrays over size-bounded shards.

A *window* is a substring of ``min_length`` bytes in a document. It is a repeat if the same bytes
also start earlier in the corpus. The corpus is too large to index on one machine, so it is
partitioned such that identical windows are colocated in the same shard:

1. Each window has a *core*, a content-defined substring selected by its minimizer. Identical
   windows share a core, as do runs of adjacent windows. Windows whose core occurs only once cannot
   be repeats and are pruned.
2. Each remaining core gets a routing key, ``home``: the id of one of the chunks (``excerpt``) that
   contain it. Windows are shuffled by that key, so a duplicated passage moves as one contiguous
   segment, and each shard holds a set of keys.
3. Each shard builds a suffix array and uses the Burrows-Wheeler transform to group suffixes with a
   common prefix of ``min_length`` bytes. All but the earliest in each group are repeats.

Hashes are used only for routing: every repeat is verified against the actual bytes. A skewed key
with too much data for one shard is split by salting. Repeats found within its splits are final, and
the few windows that were the first occurrence in their split go through another pass with longer
cores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, sort_array
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lendgate.functions.expressions import aliased_columns
from lendgate.llm.burrows_wheeler import (
    WORD_BYTES,
    build_lcp_array,
    build_cyclic_suffix_array,
    pack_uint64_words,
)
from lendgate.llm.texts import iter_sub_batches, concat_ranges, to_utf8_bytes
from lendgate.operators.joins import lookup, union_by_name
from lendgate.session import prompt_shuffle_cleanup
from lendgate.sources.folders import Folder, materialize, scratch_folder, scratch_table

MIN_LENGTH = 100
MIN_SUPPORTED_LENGTH = 16

# Average bytes of text per shard; a single routing key may take up to half. Indexing uses about
# 80 bytes of memory per byte of text.
SHARD_BYTES = 1 << 19

# Maximum windows per chunk and per segment. Documents are split into chunks, and chunks into segments.
CHUNK_WINDOWS = 1 << 14
SEGMENT_WINDOWS = 1 << 11

# A window's core is selected by its minimizer: the substring of this length with the smallest hash.
SEED_BYTES = 7
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

NO_POSITION = np.iinfo(np.int64).max
DOCUMENT_KEY = ["doc_order", "text_hash"]
REPEAT_RUNS_SCHEMA = (
    "doc_order long, text_hash long, start long, stop long, bytes binary"
)
REMOVAL_RESULT_SCHEMA = (
    "struct<spans: array<struct<start: long, stop: long>>, kept: binary>"
)


def remove_repeats(
    documents: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each input row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_length`` bytes that also
    starts earlier, either in a document with a smaller ``doc_id`` or in the same text. Spans are
    maximal and ``stop`` is exclusive. They may split a multi-byte character, so ``kept`` is binary.

    Null texts are treated as empty and null ids sort last. Different texts with the same id are
    ordered by hash; rows with the same id and text count as one document and get the same result.
    Other columns are ignored, and empty input produces empty output.
    """
    if min_length < MIN_SUPPORTED_LENGTH:
        raise ValueError(f"min_length must be at least {MIN_SUPPORTED_LENGTH}")
    if shard_bytes < 8 * (CHUNK_WINDOWS + min_length):
        raise ValueError("shard_bytes must leave room for eight excerpts")
    texts = documents.select("doc_id", to_utf8_bytes("text").alias("bytes")).select(
        "*",
        *aliased_columns(
            doc_order=f"coalesce(bigint(doc_id), {NO_POSITION}L)",
            text_hash="xxhash64(bytes)",
        ),
    )
    with scratch_folder(documents.sparkSession) as work_dir, prompt_shuffle_cleanup(
        documents.sparkSession
    ):
        repeats = _find_repeated_ranges(
            _split_into_chunks(texts, min_length), min_length, shard_bytes, work_dir
        )
        runs_df = materialize(
            repeats.groupBy(*DOCUMENT_KEY).agg(
                *aliased_columns(runs="collect_set((start, stop))")
            )
        )
    deduplicated_df = lookup(texts, runs_df, DOCUMENT_KEY).select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        _remove_spans_column("bytes", "runs").alias("cut"),
    )
    return deduplicated_df.select("doc_id", "n_bytes", "cut.*")


def _split_into_chunks(texts: DataFrame, min_length: int) -> DataFrame:
    """Split texts into overlapping chunks so that each window lies in exactly one chunk."""
    start_expr = (
        f"explode(sequence(0L, length(bytes) - {min_length}, {CHUNK_WINDOWS})) AS start"
    )
    chunk_expr = (
        f"substring(bytes, int(start) + 1, {CHUNK_WINDOWS + min_length - 1}) AS bytes"
    )
    eligible_df = texts.where(f"length(bytes) >= {min_length}")
    return eligible_df.selectExpr("*", start_expr).selectExpr(
        *DOCUMENT_KEY, "start", chunk_expr
    )


def _find_repeated_ranges(
    excerpts: DataFrame, min_length: int, shard_bytes: int, work_dir: Folder
) -> DataFrame:
    """Return possibly overlapping byte ranges that cover exactly the repeated windows in the chunks."""
    repeat_dfs = []
    stride = (min_length - SEED_BYTES + 2) // 2
    while True:
        folder = work_dir / f"pass-{len(repeat_dfs)}"
        excerpts = excerpts.selectExpr(
            *DOCUMENT_KEY,
            "start",
            "bytes",
            "xxhash64(doc_order, text_hash, start) AS excerpt",
        )
        routes = _routes(excerpts, min_length, stride, folder / "routes")
        shards = _shards(
            _deduplicate_chunks(excerpts, routes),
            routes,
            shard_bytes,
            salt=len(repeat_dfs),
        ).groupBy("shard")
        results_df = (folder / "verdicts").save(
            shards.applyInArrow(
                lambda shard: _find_shard_repeats(shard, min_length), REPEAT_RUNS_SCHEMA
            )
        )
        repeat_dfs.append(results_df.where("bytes IS NULL"))
        excerpts = results_df.where("bytes IS NOT NULL")
        stride = max(stride // 6, 1)
        if excerpts.isEmpty():
            return union_by_name(repeat_dfs)


def _routes(
    excerpts: DataFrame, min_length: int, stride: int, folder: Folder
) -> DataFrame:
    """Build the routing table that maps segments (``excerpt``, ``offset``, ``size``) to a ``home`` key.

    On a chunk's first segment, ``has_twins`` indicates whether other rows have the same chunk id.
    """
    runs = excerpts.select("excerpt", "bytes").mapInArrow(
        partial(_find_core_runs, min_length=min_length, stride=stride),
        "core long, excerpt long, first int, last int",
    )
    with scratch_table(runs) as runs:
        routing_keys = runs.groupBy("core").agg(
            *aliased_columns(home="min(excerpt)", uses="count(*)")
        )
        candidate_runs = lookup(
            runs, routing_keys.where("uses > 1").drop("uses"), "core", "inner"
        )
        segments = candidate_runs.groupBy(
            "excerpt", "home", expr(f"first div {SEGMENT_WINDOWS}")
        ).agg(
            *aliased_columns(
                offset="min(first)",
                size=f"max(last) - min(first) + {min_length}",
                has_twins="count_if(first = 0) > 1",
            )
        )
        return folder.save(
            segments.select("excerpt", "home", "offset", "size", "has_twins")
        )


def _deduplicate_chunks(excerpts: DataFrame, routes: DataFrame) -> DataFrame:
    """Drop duplicate chunk rows, which share their routes and would all be sent to the same shard."""
    if (duplicate_ids := routes.where("has_twins").select("excerpt")).isEmpty():
        return excerpts
    unique_df = excerpts.join(duplicate_ids, "excerpt", "left_anti")
    return unique_df.union(
        excerpts.join(duplicate_ids, "excerpt", "left_semi").distinct()
    )


def _shards(
    excerpts: DataFrame, routes: DataFrame, shard_bytes: int, salt: int
) -> DataFrame:
    """Extract each segment's bytes and assign its ``shard``. ``is_split`` flags salted routing keys."""
    total_bytes = routes.agg(F.sum("size")).first()[0] or 1
    num_splits = aliased_columns(parts=f"ceil(sum(size) / {shard_bytes // 2})")
    skewed_keys = routes.groupBy("home").agg(*num_splits).where("parts > 1")
    salt_expr = f"pmod(xxhash64(excerpt, {salt}), coalesce(parts, 1))"
    segment_expr = f"""struct(
        offset, size, parts IS NOT NULL AS is_split,
        pmod(xxhash64(home, {salt_expr}), {math.ceil(total_bytes / shard_bytes)}) AS shard)"""
    segments = (
        lookup(routes, skewed_keys, "home")
        .groupBy("excerpt")
        .agg(*aliased_columns(wanted=f"collect_list({segment_expr})"))
    )
    return (
        lookup(excerpts, segments, "excerpt", "inner")
        .selectExpr(*DOCUMENT_KEY, "start", "bytes", "inline(wanted)")
        .selectExpr(
            "shard",
            "is_split",
            *DOCUMENT_KEY,
            "start + offset AS start",
            "substring(bytes, offset + 1, size) AS bytes",
        )
    )


def _find_core_runs(
    batches: Iterator[pa.RecordBatch], min_length: int, stride: int
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's runs of consecutive windows, ``first`` to ``last``, that share a core.

    The core starts fewer than ``stride`` bytes into the window, a multiple of ``stride`` before the
    window's minimizer. Its length is the largest that fits in the window at every such offset.
    """
    for batch in batches:
        for row_slice in iter_sub_batches(batch["bytes"]):
            data, starts, sizes = _concat_texts(batch["bytes"][row_slice])
            words = pack_uint64_words(data)
            window_counts = sizes - min_length + 1
            windows = concat_ranges(starts, window_counts)
            minimizer_offsets = (
                _find_minimizer_positions(words, min_length - SEED_BYTES + 1)[windows]
                - windows
            )
            core_starts = (
                windows + minimizer_offsets - minimizer_offsets // stride * stride
            )
            run_starts = np.flatnonzero(np.diff(core_starts, prepend=-1) != 0)
            row_indices = np.searchsorted(starts, windows[run_starts], side="right") - 1
            run_offsets = (windows[run_starts] - starts[row_indices]).astype(np.int32)
            yield pa.record_batch(
                {
                    "core": _hash_substrings(
                        words, core_starts[run_starts], min_length - stride + 1
                    ),
                    "excerpt": batch["excerpt"][row_slice].take(row_indices),
                    "first": run_offsets,
                    "last": run_offsets
                    + np.diff(run_starts, append=len(windows)).astype(np.int32)
                    - 1,
                }
            )


def _find_minimizer_positions(words: np.ndarray, width: int) -> np.ndarray:
    """Return the minimizer position in each sliding window of ``width`` seeds, leftmost on ties."""
    position_bits = np.uint64(32)
    hashes = (words >> np.uint64(8 * (WORD_BYTES - SEED_BYTES))) * HASH_MULTIPLIER
    minima = hashes >> position_bits << position_bits | np.arange(
        len(words), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima.astype(np.uint32)


def _hash_substrings(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, length - WORD_BYTES, WORD_BYTES), length - WORD_BYTES):
        hashes = (hashes ^ words[starts + offset]) * HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes.view(np.int64)


def _find_shard_repeats(shard: pa.Table, min_length: int) -> pa.Table:
    """Return a shard's runs of repeated windows (null ``bytes``) and unresolved runs (with ``bytes``)."""
    shard = shard.sort_by([(name, "ascending") for name in DOCUMENT_KEY])
    data, starts, sizes = _concat_texts(shard["bytes"])
    suffix_array = build_cyclic_suffix_array(data, min_length)
    groups = np.flatnonzero(
        build_lcp_array(data[suffix_array - 1], min_length) < min_length
    )

    # Positions give each window's order in the corpus. Suffixes that overrun their segment get NO_POSITION.
    doc_keys = np.column_stack([shard[name] for name in DOCUMENT_KEY])
    doc_ranks = np.cumsum(np.any(doc_keys != np.roll(doc_keys, 1, axis=0), axis=1))
    window_counts = np.maximum(sizes - min_length + 1, 0)
    windows = concat_ranges(starts, window_counts)
    positions = np.full(len(data), NO_POSITION)
    positions[windows] = concat_ranges(
        (doc_ranks << 32) + shard["start"].to_numpy(), window_counts
    )
    earliest = np.empty_like(positions)
    earliest[suffix_array] = np.repeat(
        np.minimum.reduceat(positions[suffix_array], groups),
        np.diff(groups, append=len(data)),
    )

    is_repeat = (positions > earliest) & (positions != NO_POSITION)
    is_split = np.zeros(len(data), bool)
    is_split[windows] = np.repeat(shard["is_split"].to_numpy(), window_counts)

    def mask_to_runs(mask: np.ndarray, include_bytes: bool) -> pa.Table:
        run_starts, run_stops = (
            np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
        )
        run_stops = run_stops + min_length - 1
        row_indices = np.searchsorted(starts, run_starts, side="right") - 1
        offsets = shard["start"].to_numpy()[row_indices] - starts[row_indices]
        texts = (
            [data[a:b].tobytes() for a, b in zip(run_starts, run_stops)]
            if include_bytes
            else [None] * len(run_starts)
        )
        run_columns = {
            "start": run_starts + offsets,
            "stop": run_stops + offsets,
            "bytes": pa.array(texts, pa.binary()),
        }
        return pa.table(
            {name: shard[name].take(row_indices) for name in DOCUMENT_KEY} | run_columns
        )

    return pa.concat_tables(
        [mask_to_runs(is_repeat, False), mask_to_runs(is_split & ~is_repeat, True)]
    )


def _concat_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate texts into one byte array and return it with their start offsets and sizes."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    return (
        np.frombuffer(b"".join(texts.to_pylist()), np.uint8),
        np.cumsum(sizes) - sizes,
        sizes,
    )


def _remove_spans_column(text: str, runs: str) -> Column:
    spark_type = DataType.fromDDL(REMOVAL_RESULT_SCHEMA)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, ranges in batches:
            for row_slice in iter_sub_batches(texts):
                results = map(
                    _remove_spans,
                    texts[row_slice].to_pylist(),
                    ranges[row_slice].to_pylist(),
                )
                yield pa.array(list(results), arrow_type)

    return remove_spans_udf(text, sort_array(runs))


def _remove_spans(
    text: bytes, runs: list[dict] | None
) -> tuple[list[tuple[int, int]], bytes]:
    """Merge sorted ranges into maximal spans and return the spans and the bytes outside them."""
    spans, retained_parts, cursor = [], [], 0
    for run in runs or ():
        start = run["start"]
        if spans and start <= cursor:
            start, _ = spans.pop()
        else:
            retained_parts.append(text[cursor:start])
        cursor = max(cursor, run["stop"])
        spans.append((start, cursor))
    return spans, b"".join([*retained_parts, text[cursor:]])
