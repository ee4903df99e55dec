"""Data quality checks for input issues that silently affect credit offers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendgate.functions.accounts import is_closed_as_of, is_closed
from lendgate.functions.amounts import grand_total, total
from lendgate.functions.dates import matches_month_label
from lendgate.functions.expressions import (
    array_of,
    case_when,
    matching_labels,
    literal,
    aliased_columns,
    map_lookup,
)
from lendgate.functions.keys import cleaned_key
from lendgate.operators import loans, sales
from lendgate.operators.joins import create_literal_df, lookup, union_by_name
from lendgate.policy import AS_OF, EligibilityPolicy
from lendgate.sources.tables import Data, Tables

# Sources joined on a string key: table name -> (source join key, agent master column).
STRING_JOIN_KEYS = {
    "loan_snapshots": ("urn", "urn"),
    "loan_history": ("urn", "urn"),
    "writeoffs": ("urn", "urn"),
    "otr_list": ("urn", "urn"),
    "dls_list": ("urn", "urn"),
    "bureau_extract": ("applicant_id", "user_mob"),
}


def period_calendar_coverage(
    spark: SparkSession, data: Data, policy: EligibilityPolicy = EligibilityPolicy()
) -> DataFrame:
    """List a run's periods with their labels, and check that each has sales and a loan snapshot."""
    tables = Tables.of(spark, data)
    periods = policy.periods
    period_end = case_when(
        {period.end: matches_month_label([period]) for period in periods}
    )
    window_sales = tables["agent_sales"].filter(matches_month_label(periods))
    snapshots = loans.filter_snapshot_dates(
        tables["loan_snapshots"], (period.end for period in periods)
    )
    period_records = union_by_name(
        [
            create_literal_df(
                spark, ({"period_end": period.end} for period in periods)
            ),
            window_sales.select(
                *aliased_columns(
                    period_end=period_end, loaded_on="date(loaded_at)", sale="true"
                )
            ),
            snapshots.select(
                *aliased_columns(period_end="snapshot_date", account="true")
            ),
        ]
    )
    counts = {
        "sales_rows": "count(sale)",
        "late_sales_rows": "count_if(loaded_on > period_end)",
        "snapshot_rows": "count(account)",
    }
    labels = {
        name: map_lookup(
            "period_end", {period.end: getattr(period, name) for period in periods}
        )
        for name in ("month_label", "end_label", "month_code")
    }
    offset = map_lookup(
        "period_end", {period.end: index for index, period in enumerate(periods)}
    )
    return (
        period_records.groupBy("period_end")
        .agg(*aliased_columns(**counts))
        .select(
            *aliased_columns(
                month_offset=offset, period_start="trunc(period_end, 'month')"
            ),
            "period_end",
            *aliased_columns(**labels),
            *counts,
            *aliased_columns(ready="sales_rows > 0 AND snapshot_rows > 0"),
        )
    )


def join_key_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Count each source's rows by join key status against the agent master.

    A row is repairable if it matches only after padding and a trailing ``.0`` are removed.
    """
    tables = Tables.of(spark, data)
    source_keys = union_by_name(
        tables[name].select(
            *aliased_columns(
                source_table=literal(name), kind=literal(agent_key), key=key
            )
        )
        for name, (key, agent_key) in STRING_JOIN_KEYS.items()
    )
    key_counts = source_keys.groupBy("source_table", "kind", "key").agg(
        *aliased_columns(copies="count(*)", cleaned=cleaned_key("key"))
    )
    agent_keys = tables["agents"].unpivot([], ["urn", "user_mob"], "kind", "key")
    exact_keys = agent_keys.selectExpr("kind", "key", "true AS exact").distinct()
    normalized_keys = agent_keys.select(
        "kind", *aliased_columns(cleaned=cleaned_key("key"), similar="true")
    ).distinct()
    outcome = case_when(
        {"null": "key IS NULL", "matched": "exact", "repairable": "similar"},
        otherwise="unmatched",
    )
    classified_keys = lookup(
        lookup(key_counts, exact_keys, ["kind", "key"]),
        normalized_keys,
        ["kind", "cleaned"],
    ).select("source_table", "key", "copies", *aliased_columns(outcome=outcome))
    all_sources = create_literal_df(
        spark, ({"source_table": name} for name in STRING_JOIN_KEYS)
    )
    return (
        union_by_name([classified_keys, all_sources])
        .groupBy("source_table")
        .agg(
            *aliased_columns(
                total_rows=total("copies"),
                null_rows=total("copies", where="outcome = 'null'"),
                distinct_keys="count(key)",
                matched_rows=total("copies", where="outcome = 'matched'"),
                repairable_rows=total("copies", where="outcome = 'repairable'"),
                unmatched_rows=total("copies", where="outcome = 'unmatched'"),
            )
        )
    )


def loan_book_reconciliation(
    spark: SparkSession, data: Data, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile the as-of snapshot with the loan history and return the discrepancies."""
    tables = Tables.of(spark, data)
    snapshot = loans.filter_snapshot_dates(tables["loan_snapshots"], [as_of]).select(
        "loan_id",
        *aliased_columns(
            snapshot_urn="urn", in_dump="true", closed_in_dump=is_closed()
        ),
    )
    history = tables["loan_history"].select(
        "loan_id",
        *aliased_columns(
            history_urn="urn",
            in_history="true",
            closed_in_history=f"{is_closed_as_of(as_of)} IS TRUE",
            disbursed=f"disbursed_date <= {literal(as_of)}",
        ),
    )
    checks = {
        "not_in_history": "in_history IS NULL",
        "not_in_snapshot": "in_dump IS NULL AND disbursed AND NOT closed_in_history",
        "urn_differs": "in_dump AND in_history AND snapshot_urn IS DISTINCT FROM history_urn",
        "status_differs": "closed_in_dump != closed_in_history",
    }
    return (
        snapshot.distinct()
        .join(history, "loan_id", "full")
        .selectExpr(
            "loan_id",
            f"explode({matching_labels(checks)}) AS finding",
            "snapshot_urn",
            "history_urn",
        )
    )


def snapshot_sequence_check(spark: SparkSession, data: Data) -> DataFrame:
    """Find loans that have decreasing counters, reopen or skip a snapshot.

    Each of these distorts the repayment rules. Comparisons with null produce no finding.
    """
    snapshots = Tables.of(spark, data)["loan_snapshots"]
    snapshot_dates = f"cast({array_of(map(literal, loans.get_snapshot_dates(snapshots)))} AS array<date>)"
    snapshot_pairs = loans.with_next_snapshot(
        snapshots, emi_paid="emi_paid", worst="max_overdue_days", closed=is_closed()
    )
    checks = {
        "emi_fell": "following.emi_paid < emi_paid",
        "max_overdue_fell": "following.worst < worst",
        "reopened": "closed AND NOT following.closed",
        "skipped_dump": (
            f"following.snapshot_date > get({snapshot_dates}, int(array_position({snapshot_dates}, snapshot_date)))"
        ),
    }
    return snapshot_pairs.selectExpr(
        "*", f"explode({matching_labels(checks)}) AS finding"
    ).selectExpr(
        "loan_id",
        "following.snapshot_date",
        "finding",
        "snapshot_date AS previous_date",
    )


def resent_sales_impact(
    spark: SparkSession, data: Data, policy: EligibilityPolicy = EligibilityPolicy()
) -> DataFrame:
    """Compare sellers' window GTV with and without duplicates, and flag changes to the GTV rule result."""
    window_sales = sales.filter_to_window(
        Tables.of(spark, data)["agent_sales"], policy.periods
    )
    sale_counts = window_sales.groupBy(*sales.SALE_COLUMNS).agg(
        *aliased_columns(copies="count(*)")
    )
    threshold = literal(policy.min_window_gtv)
    seller_totals = sale_counts.groupBy("user_key").agg(
        *aliased_columns(
            extra_rows="sum(copies - 1)",
            counted_gtv=grand_total("amount * cast(copies AS decimal(18))"),
            true_gtv=total("amount"),
            verdict_changes=f"(counted_gtv >= {threshold}) != (true_gtv >= {threshold})",
        )
    )
    return seller_totals.filter("extra_rows > 0")
