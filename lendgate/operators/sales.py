"""Gross transaction value (GTV) per seller.

Sales are assigned to months by their month label, regardless of sale or load time. Reversals and
redelivered rows are included. Sales are always aggregated per seller before any join, so partial
aggregation reduces a hot key, such as a large distributor, to one row per scan task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from lendgate.functions.amounts import total
from lendgate.functions.dates import is_month_label, matches_month_label, labelled_month
from lendgate.functions.expressions import (
    columns,
    case_when,
    literal,
    aliased_columns,
    yes_no,
)
from lendgate.periods import Period
from lendgate.policy import EligibilityPolicy

# Rows that match on all of these columns are duplicates of the same sale.
SALE_COLUMNS = ("sale_id", "user_key", "month_label", "amount", "service", "sold_at")

# Whether a row can be attributed to a seller and a month. Never null.
HAS_SELLER_AND_MONTH = f"(user_key IS NOT NULL AND {is_month_label()})"


def gtv_columns(months: int) -> list[str]:
    """Return the monthly GTV column names, oldest first. ``gtv_m0`` is the as-of month."""
    return [f"gtv_m{offset}" for offset in reversed(range(months))]


def filter_to_window(sales: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return the sales with a non-null seller and a month label matching one of the periods."""
    return sales.filter(f"user_key IS NOT NULL AND {matches_month_label(periods)}")


def window_totals(sales: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Compute ``window_gtv`` for each seller with sales in the periods. Other months aren't read."""
    return (
        filter_to_window(sales, periods)
        .groupBy("user_key")
        .agg(*aliased_columns(window_gtv=total("amount")))
    )


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Compute ``gtv``, ``sale_rows`` and ``last_loaded_at`` per seller and ``sales_month``."""
    return (
        sales.filter(HAS_SELLER_AND_MONTH)
        .groupBy("user_key", *aliased_columns(sales_month=labelled_month()))
        .agg(
            *aliased_columns(
                gtv=total("amount"),
                sale_rows="count(*)",
                last_loaded_at="max(loaded_at)",
            )
        )
    )


def gtv_column(period: Period) -> str:
    """Return the column name ``period_totals`` uses for a month's total, e.g. ``gtv_202310``."""
    return f"gtv_{period.month_code}"


def period_totals(sales: DataFrame, periods: Iterable[Period]) -> DataFrame:
    """Return one row per seller with ``first_month`` and a total per period, defaulting to 0."""
    totals = {
        gtv_column(period): total("amount", f"sales_month = {literal(period.start)}")
        for period in periods
    }
    return (
        sales.filter(HAS_SELLER_AND_MONTH)
        .select("user_key", "amount", *aliased_columns(sales_month=labelled_month()))
        .groupBy("user_key")
        .agg(*aliased_columns(first_month="min(sales_month)", **totals))
    )


def gtv_by_month(sales: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Pivot sales to one row per seller with a total per period. ``periods`` must be newest first.

    Sales in other months contribute 0. This distinguishes an agent who has stopped selling (zeros)
    from one who never sold (no row), and requires a full table scan.
    """
    offset_in_window = case_when(
        {offset: matches_month_label([period]) for offset, period in enumerate(periods)}
    )
    sales_with_offset = sales.filter("user_key IS NOT NULL").select(
        "user_key",
        "amount",
        *aliased_columns(
            months_ago=f"if({matches_month_label(periods)}, {offset_in_window}, -1)"
        ),
    )
    totals = {}
    for name, offset in zip(gtv_columns(len(periods)), reversed(range(len(periods)))):
        # Equivalent to adding 0 for each row from another month, but avoids slow decimal arithmetic.
        zero_if_other_rows = f"if(bool_or(months_ago != {offset}), 0, NULL)"
        totals[name] = (
            f"coalesce(sum(amount) FILTER (WHERE months_ago = {offset}), {zero_if_other_rows})"
        )
    return sales_with_offset.groupBy("user_key").agg(*aliased_columns(**totals))


def with_monthly_gtv(
    agents: DataFrame, sales: DataFrame, policy: EligibilityPolicy
) -> DataFrame:
    """Add monthly totals, their average and the threshold flag. Amounts are null for agents without sales."""
    joined = agents.join(gtv_by_month(sales, policy.periods), "user_key", "left")
    return with_gtv_threshold_flag(
        joined, " + ".join(gtv_columns(policy.window_months)), policy
    )


def with_window_gtv(
    agents: DataFrame, sales: DataFrame, policy: EligibilityPolicy
) -> DataFrame:
    """Add the window total, its monthly average and the threshold flag, reading only the window's sales."""
    joined = agents.join(window_totals(sales, policy.periods), "user_key", "left")
    return with_gtv_threshold_flag(joined, "window_gtv", policy)


def with_gtv_threshold_flag(
    df: DataFrame, window_total: str, policy: EligibilityPolicy
) -> DataFrame:
    """Add ``gtv_avg`` and ``gtv_ok``. The threshold check uses exact totals, and null totals fail."""
    return df.withColumns(
        columns(
            gtv_avg=f"double({window_total}) / {policy.window_months}",
            gtv_ok=yes_no(f"{window_total} >= {literal(policy.min_window_gtv)}"),
        )
    )
