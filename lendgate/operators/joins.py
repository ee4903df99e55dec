"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lendgate.functions.expressions import Value, all_of, inline_literal_rows

# Even a narrow row uses 100 to 300 bytes of driver heap when broadcast.
BROADCAST_ROWS = 100_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table with at most one row per key, usually an aggregate.

    Placeholders, pooled accounts and null keys skew ``rows``. Adaptive query execution (AQE) splits
    a skewed partition across tasks, but only if both sides of the join come directly from a
    shuffle. An aggregate on the join key doesn't, because Spark reuses its partitioning. A
    null-safe comparison is hashed differently from the plain key, which forces a separate shuffle
    of the aggregated table and enables the skew join optimisation. Spark still broadcasts the
    table if it turns out to be small.

    Consecutive lookups on the same key share one shuffle, which AQE tends not to split.
    Combine their tables into a single lookup instead, as ``customers.with_facts`` does.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        nulls_match: Whether null join keys match each other. By default they match nothing.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if not nulls_match:
        keys_not_null = all_of(f"{key} IS NOT NULL" for key in join_keys)
        table = table.filter(keys_not_null)
        if how in ("inner", "left_semi"):
            rows = rows.filter(keys_not_null)
    aliases = {key: f"looked_up_{key}" for key in join_keys}
    join_condition = expr(
        all_of(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def disable_broadcast_if_large(table: DataFrame, rows: int) -> DataFrame:
    """Hint a sort-merge join above ``BROADCAST_ROWS`` rows, so that neither side is broadcast.

    Spark decides by estimated size in bytes, but narrow Parquet rows grow more than tenfold in the
    hash table the driver builds for a broadcast. For smaller tables, Spark picks the join strategy.

    Args:
        rows: An upper bound on the table's row count.
    """
    return table.hint("merge") if rows > BROADCAST_ROWS else table


def as_of_join(
    rows: DataFrame,
    timeline: DataFrame,
    on: str,
    day: str,
    timeline_day: str,
    later: bool = False,
) -> DataFrame:
    """Join each row to the latest timeline row with the same key on or before its ``day``.

    Both sides are unioned and sorted per key, so the scan is linear and avoids a many-to-many
    join. Each key is processed by a single task, so aggregate both sides to date grain first.

    Args:
        timeline: One row per key and ``timeline_day``, both non-null.
        later: Match the earliest timeline row on or after ``day`` instead.
    """
    value_cols = [name for name in timeline.columns if name != on]
    events = union_by_name(
        [
            rows.selectExpr("*", f"{day} AS event_day", "true AS is_probe"),
            timeline.selectExpr(
                on,
                f"{timeline_day} AS event_day",
                "false AS is_probe",
                f"struct({', '.join(value_cols)}) AS state",
            ),
        ]
    )
    nearest_state = f"""
        last(state, true) OVER (
            PARTITION BY {on}
            ORDER BY event_day {"DESC" if later else "ASC"} NULLS FIRST, is_probe
            ROWS UNBOUNDED PRECEDING)"""
    matched = events.withColumn("state", expr(nearest_state)).filter("is_probe")
    return matched.select(*rows.columns, "state.*")


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Value]]
) -> DataFrame:
    """Create a small DataFrame of literal rows. Union it with facts to keep empty groups in a report."""
    return spark.sql(f"SELECT {inline_literal_rows(rows)}")
