"""Exact ranks, samples and quantiles within groups that are too large for one task.

A window partitioned by branch would sort the whole branch in a single task. Instead, each group
is split into range buckets (the ``slice`` column) on its sort key. Buckets are sorted independently,
and the cumulative size of the preceding buckets converts local offsets to offsets in the group.

Each function scans its input more than once, so pass a DataFrame that is materialised or cheap to compute.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from lendgate.functions.expressions import columns, aliased_columns, is_in, map_lookup
from lendgate.operators.joins import lookup

# Each stratum is split into 2 ** SAMPLE_SLICE_BITS buckets by the leading bits of the sampling hash.
SAMPLE_SLICE_BITS = 12


def with_duplicate_flag(df: DataFrame, key_col: str, position_col: str) -> DataFrame:
    """Add ``is_repeat``, which is true if a row at an earlier position has the same non-null key."""
    first_positions = (
        df.groupBy(key_col)
        .agg(*aliased_columns(first_position=f"min({position_col})", copies="count(*)"))
        .filter("copies > 1")
        .drop("copies")
    )
    is_duplicate = f"coalesce({position_col} > first_position, false)"
    return (
        lookup(df, first_positions, key_col)
        .withColumns(columns(is_repeat=is_duplicate))
        .drop("first_position")
    )


def with_descending_rank(
    df: DataFrame, group_col: str, value_col: str, rank_col: str
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows in the group with a greater non-null ``value_col``.

    Equal values are aggregated before sorting, so even a very large tie is sorted as a single row.
    """
    counts = _with_range_buckets(
        df.groupBy(group_col, value_col).agg(*aliased_columns(copies="count(*)")),
        value_col,
    )
    ranks = with_row_offsets(
        counts, group_col, order=f"{value_col} DESC", slice_order="slice DESC"
    )
    ranks = ranks.selectExpr(group_col, value_col, f"rows_before + 1 AS {rank_col}")
    return lookup(df, ranks, [group_col, value_col], nulls_match=True)


def with_cumulative_counts(
    counts: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Add ``rows_before`` and ``group_size`` to each group's distinct values, weighted by ``copies``."""
    return with_row_offsets(
        _with_range_buckets(counts, value_col),
        group_col,
        order=value_col,
        slice_order="slice",
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key_col: str, one_in_n: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(stratum_size / one_in_n)`` rows per stratum and add ``stratum_size``.

    Selects the rows with the lowest hashes of the unique ``key_col``, so the sample is
    deterministic for a given seed regardless of row order or partitioning.
    """
    hashed = df.selectExpr(
        "*",
        f"xxhash64({seed}L, {key_col}) AS draw",
        f"shiftright(draw, {64 - SAMPLE_SLICE_BITS}) AS slice",
        "1L AS copies",
    )
    ranked = with_row_offsets(
        hashed, *strata, order=f"draw, {key_col}", slice_order="slice"
    )
    sampled = ranked.filter(f"rows_before * {one_in_n} < group_size")
    return sampled.selectExpr(*df.columns, "group_size AS stratum_size")


def exact_quantiles(
    df: DataFrame, value_col: str, probabilities: Sequence[Fraction]
) -> list:
    """Return the value at position ``ceil(p * n)`` for each ``p`` in (0, 1], or ``[]`` for empty input.

    Bucket sizes identify which buckets contain those positions, and only those buckets are sorted.
    """
    counts = _with_range_buckets(
        df.groupBy(value_col).agg(*aliased_columns(copies="count(*)")), value_col
    )
    bucket_sizes = dict(
        sorted(
            counts.groupBy("slice").agg(*aliased_columns(size="sum(copies)")).collect()
        )
    )
    if not bucket_sizes:
        return []
    offsets = dict(zip(bucket_sizes, accumulate(bucket_sizes.values(), initial=0)))
    positions = [math.ceil(p * sum(bucket_sizes.values())) for p in probabilities]
    target_offsets = {
        bucket: offset
        for bucket, offset in offsets.items()
        if any(
            offset < position <= offset + bucket_sizes[bucket] for position in positions
        )
    }
    cumulative_count = f"{map_lookup('slice', target_offsets)} + sum(copies)"
    ranked = counts.filter(is_in("slice", target_offsets)).selectExpr(
        value_col,
        f"{cumulative_count} OVER (PARTITION BY slice ORDER BY {value_col}) AS rows_through",
    )
    quantile_exprs = (
        f"min({value_col}) FILTER (WHERE rows_through >= {position})"
        for position in positions
    )
    return list(ranked.selectExpr(*quantile_exprs).first())


def with_row_offsets(
    df: DataFrame, *group_cols: str, order: str, slice_order: str
) -> DataFrame:
    """Add ``rows_before`` and ``group_size``. Requires the ``slice`` and ``copies`` columns."""
    partition_by = f"PARTITION BY {', '.join(group_cols)}"
    bucket_offsets = (
        df.groupBy(*group_cols, "slice")
        .agg(*aliased_columns(size="sum(copies)"))
        .select(
            *group_cols,
            "slice",
            *aliased_columns(
                slice_offset=f"sum(size) OVER ({partition_by} ORDER BY {slice_order}) - size",
                group_size=f"sum(size) OVER ({partition_by})",
            ),
        )
    )
    running_count = f"sum(copies) OVER ({partition_by}, slice ORDER BY {order} ROWS UNBOUNDED PRECEDING)"
    local_offsets = df.selectExpr("*", f"{running_count} - copies AS local_offset")
    joined = lookup(
        local_offsets, bucket_offsets, [*group_cols, "slice"], nulls_match=True
    )
    return joined.selectExpr("*", "slice_offset + local_offset AS rows_before")


def _with_range_buckets(counts: DataFrame, value_col: str) -> DataFrame:
    """Add ``slice``, an approximate quantile bucket index that is non-decreasing in ``value_col``."""
    num_buckets = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numeric_df = counts.selectExpr("*", f"double({value_col}) AS measure")
    probabilities = [index / num_buckets for index in range(num_buckets)]
    quantiles = numeric_df.approxQuantile(
        "measure", probabilities, 0.1 / num_buckets
    ) or [0.0]
    splits = sorted({-math.inf, *quantiles, math.inf})
    bucketed_df = Bucketizer(
        splits=splits, inputCol="measure", outputCol="slice"
    ).transform(numeric_df)
    return bucketed_df.drop("measure")
