"""Repayment features derived from loan snapshots and the loan history."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from lendgate.errors import MissingSnapshotError
from lendgate.functions.accounts import is_closed_as_of, is_live
from lendgate.functions.expressions import columns, literal, aliased_columns, is_in
from lendgate.operators.customers import FeatureSource
from lendgate.periods import Period


def dpd_columns(months: int) -> list[str]:
    """Return the days past due (DPD) column names, newest first. ``dpd_m0`` is for the as-of date."""
    return [f"dpd_m{offset}" for offset in range(months)]


def filter_snapshot_dates(snapshots: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Filter snapshots to the given dates."""
    return snapshots.filter(is_in("snapshot_date", dates))


def get_snapshot_dates(snapshots: DataFrame) -> list[date]:
    """Return the distinct snapshot dates in order. Collects at most one row per calendar day."""
    return sorted(
        day for (day,) in snapshots.select("snapshot_date").distinct().collect()
    )


def require_snapshots(snapshots: DataFrame, dates: Iterable[date]) -> None:
    """Raise ``MissingSnapshotError`` if any of the dates has no snapshot."""
    required = set(dates)
    if missing := sorted(
        required - set(get_snapshot_dates(filter_snapshot_dates(snapshots, required)))
    ):
        raise MissingSnapshotError(
            f"no loan snapshot for {', '.join(map(str, missing))}"
        )


def filter_live_accounts(snapshots: DataFrame, as_of: date) -> DataFrame:
    """Return the rows of the as-of snapshot whose status is known and not closed."""
    return filter_snapshot_dates(snapshots, [as_of]).filter(is_live())


def count_live_accounts(snapshots: DataFrame, as_of: date) -> DataFrame:
    """Count ``live_accounts`` for each URN that has any, including non-agents."""
    return (
        filter_live_accounts(snapshots, as_of)
        .groupBy("urn")
        .agg(*aliased_columns(live_accounts="count(*)"))
    )


def filter_closed_loans(history: DataFrame, as_of: date) -> DataFrame:
    """Return the loans with a non-null URN that were closed by the as-of date."""
    return history.filter(f"urn IS NOT NULL AND {is_closed_as_of(as_of)}")


def worst_repayment_aggs(snapshot_date: date) -> dict[str, str]:
    """Return SQL aggregates for a customer's worst values in one snapshot, including closed accounts."""
    snapshot_filter = f"FILTER (WHERE snapshot_date = {literal(snapshot_date)})"
    return {
        "dpd": f"max(overdue_days) {snapshot_filter}",
        "min_emi_paid": f"min(emi_paid) {snapshot_filter}",
        "max_overdue_days": f"max(max_overdue_days) {snapshot_filter}",
    }


def select_repayment_columns(snapshots: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Select the input columns for customer-level measures on the given snapshot dates."""
    return filter_snapshot_dates(snapshots, dates).select(
        "urn",
        "snapshot_date",
        "account_status",
        "overdue_days",
        "emi_paid",
        "max_overdue_days",
    )


def snapshot_facts(snapshots: DataFrame, periods: Sequence[Period]) -> FeatureSource:
    """Define DPD per period, plus live accounts and worst repayment values for the latest period."""
    as_of = periods[0].end
    latest_aggs = worst_repayment_aggs(as_of)
    dpd_aggs = {
        name: worst_repayment_aggs(period.end)["dpd"]
        for name, period in zip(dpd_columns(len(periods)), periods)
    }
    return FeatureSource(
        select_repayment_columns(snapshots, (period.end for period in periods)),
        measures={
            "live_accounts": f"count_if(snapshot_date = {literal(as_of)} AND {is_live()})",
            **dpd_aggs,
            "min_emi_paid": latest_aggs["min_emi_paid"],
            "max_overdue_days": latest_aggs["max_overdue_days"],
        },
        defaults={"live_accounts": 0},
    )


def history_facts(history: DataFrame, as_of: date) -> FeatureSource:
    """Define ``closed_loans``, the number of loans a customer has paid off (null if none)."""
    closed_loans = filter_closed_loans(history, as_of).selectExpr(
        "urn", "1 AS closed_loan"
    )
    return FeatureSource(closed_loans, measures={"closed_loans": "sum(closed_loan)"})


def outcome_facts(
    snapshots: DataFrame, after: date, through: date = date.max
) -> FeatureSource:
    """Define ``later_dpd``, a customer's maximum DPD in the snapshots after a decision."""
    in_outcome_window = (
        f"snapshot_date > {literal(after)} AND snapshot_date <= {literal(through)}"
    )
    outcomes = snapshots.filter(in_outcome_window).selectExpr(
        "urn", "overdue_days AS later_overdue_days"
    )
    return FeatureSource(outcomes, measures={"later_dpd": "max(later_overdue_days)"})


def with_activity_status(agents: DataFrame) -> DataFrame:
    """Add ``activity_status``, indicating whether an agent has a live account."""
    return agents.withColumns(
        columns(activity_status="if(live_accounts > 0, 'Active', 'Inactive')")
    )


def dpd_timeline(snapshots: DataFrame) -> DataFrame:
    """Return ``dpd`` per non-null URN and snapshot date, or null where the snapshot has no value."""
    grouped = snapshots.filter("urn IS NOT NULL").groupBy("urn", "snapshot_date")
    return grouped.agg(*aliased_columns(dpd="max(overdue_days)"))


def with_next_snapshot(snapshots: DataFrame, **value_exprs: str) -> DataFrame:
    """Return one row per loan and snapshot with the given expressions and a ``following`` struct.

    The struct holds the date and values of the loan's next row, and is null on its last row.
    Rows are deduplicated before the window partitions them by loan, so that a loan has at most
    one row per snapshot.
    """
    fields = ", ".join(["snapshot_date", *value_exprs])
    next_state = (
        f"lead(struct({fields})) OVER (PARTITION BY loan_id ORDER BY snapshot_date)"
    )
    states = snapshots.select(
        "loan_id", "snapshot_date", *aliased_columns(**value_exprs)
    ).distinct()
    return states.select("*", *aliased_columns(following=next_state))
