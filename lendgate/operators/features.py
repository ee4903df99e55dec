"""Feature tables with one row per cohort agent and all inputs to the eligibility rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from operator import getitem

from pyspark.sql import DataFrame

from lendgate.functions.amounts import MONEY_TOTAL, format_or_na
from lendgate.functions.expressions import literal, aliased_columns, inline_rows
from lendgate.operators import loans, sales
from lendgate.operators.cohort import filter_to_cohort, to_profiles, select_cohort
from lendgate.operators.customers import FeatureSource, with_facts
from lendgate.operators.exclusions import (
    EXCLUSION_LISTS,
    get_exclusion_entries,
    build_exclusion_source,
)
from lendgate.periods import Period, trailing_periods
from lendgate.policy import EligibilityPolicy
from lendgate.session import run_concurrently
from lendgate.sources.tables import Tables

DECISION_TABLES = ("agents", "agent_sales", "loan_snapshots", *EXCLUSION_LISTS.values())


def feature_columns(months: int) -> list[str]:
    """Return the feature table's column names in order (24 for a three-month window)."""
    return [
        *(
            "user_key",
            "branch_name",
            "branch_code",
            "mobile_number",
            "onboard_date",
            "urn",
        ),
        *("vintage_6m", "vintage_bucket"),
        *sales.gtv_columns(months),
        *("gtv_avg", "gtv_ok", "live_accounts", "activity_status", "closed_loans"),
        *loans.dpd_columns(months),
        *("min_emi_paid", "max_overdue_days"),
        *EXCLUSION_LISTS,
    ]


def require_inputs(
    tables: Tables, table_names: Sequence[str], periods: Sequence[Period]
) -> None:
    """Raise if a table is missing a column or a period has no loan snapshot."""
    run_concurrently(
        tables.spark,
        *(partial(getitem, tables, name) for name in table_names),
        lambda: loans.require_snapshots(
            tables["loan_snapshots"], (period.end for period in periods)
        ),
    )


def build_full_features(
    tables: Tables,
    policy: EligibilityPolicy,
    *extra_sources: FeatureSource,
    entries: DataFrame | None = None,
) -> DataFrame:
    """Build the full feature table, scanning each source once and joining the agents twice.

    See ``build_decision_features`` for ``extra_sources`` and ``entries``.
    """
    require_inputs(tables, (*DECISION_TABLES, "loan_history"), policy.periods)
    return (
        select_cohort(tables["agents"], policy)
        .transform(sales.with_monthly_gtv, tables["agent_sales"], policy)
        .transform(
            with_facts,
            loans.snapshot_facts(tables["loan_snapshots"], policy.periods),
            loans.history_facts(tables["loan_history"], policy.as_of),
            build_exclusion_source(
                get_exclusion_entries(tables) if entries is None else entries
            ),
            *extra_sources,
        )
        .transform(loans.with_activity_status)
        .selectExpr(
            *feature_columns(policy.window_months),
            *(name for src in extra_sources for name in src.measures),
        )
    )


def build_decision_features(
    tables: Tables,
    policy: EligibilityPolicy,
    *extra_sources: FeatureSource,
    entries: DataFrame | None = None,
) -> DataFrame:
    """Build only the features the rules need, for jobs that don't publish the feature table.

    Produces the same decisions as ``build_full_features`` without reading the loan history or
    sales outside the window. ``window_gtv`` replaces the monthly totals.

    Args:
        extra_sources: Additional feature sources to include in the same join.
        entries: The exclusion entries to apply. Defaults to all entries.
    """
    require_inputs(tables, DECISION_TABLES, policy.periods)
    return (
        select_cohort(tables["agents"], policy)
        .transform(sales.with_window_gtv, tables["agent_sales"], policy)
        .transform(
            with_facts,
            loans.snapshot_facts(tables["loan_snapshots"], policy.periods),
            build_exclusion_source(
                get_exclusion_entries(tables) if entries is None else entries
            ),
            *extra_sources,
        )
    )


def build_credit_features(tables: Tables, policy: EligibilityPolicy) -> DataFrame:
    """Build the features for every rule except the sales rule."""
    require_inputs(
        tables, ("agents", "loan_snapshots", *EXCLUSION_LISTS.values()), policy.periods
    )
    return with_facts(
        select_cohort(tables["agents"], policy),
        loans.snapshot_facts(tables["loan_snapshots"], policy.periods),
        build_exclusion_source(get_exclusion_entries(tables)),
    )


def build_loan_report(tables: Tables, policy: EligibilityPolicy) -> DataFrame:
    """Return the nullable loan features as strings, with ``NA`` for null. Not valid input for rules."""
    require_inputs(tables, ("agents", "loan_snapshots", "loan_history"), policy.periods)
    features = with_facts(
        filter_to_cohort(tables["agents"], policy),
        loans.snapshot_facts(tables["loan_snapshots"], policy.periods),
        loans.history_facts(tables["loan_history"], policy.as_of),
    )
    report_cols = [
        "closed_loans",
        *loans.dpd_columns(policy.window_months),
        "min_emi_paid",
        "max_overdue_days",
    ]
    return features.select(
        "user_key",
        *aliased_columns(**{name: format_or_na(name) for name in report_cols}),
    )


def build_point_in_time_features(
    tables: Tables, policy: EligibilityPolicy, dates: Sequence[date]
) -> DataFrame:
    """Build the rule features for multiple as-of dates, with one row per agent and ``as_of``.

    Each source is still scanned and joined once, with a column per month or snapshot. Rows are
    exploded by date only after the last shuffle. Every agent has a row for every date, including
    dates before onboarding, where the tenure rule fails.
    """
    windows = {as_of: trailing_periods(as_of, policy.window_months) for as_of in dates}
    periods = sorted({period for window in windows.values() for period in window})
    require_inputs(tables, DECISION_TABLES, periods)

    seller_totals = sales.period_totals(
        sales.filter_to_window(tables["agent_sales"], periods), periods
    )
    repayment_source = FeatureSource(
        loans.select_repayment_columns(
            tables["loan_snapshots"], (period.end for period in periods)
        ),
        measures={
            f"{name}_{period.end_label}": measure
            for period in periods
            for name, measure in loans.worst_repayment_aggs(period.end).items()
        },
    )
    wide_df = (
        to_profiles(
            filter_to_cohort(tables["agents"], replace(policy, as_of=max(dates)))
        )
        .join(seller_totals, "user_key", "left")
        .transform(
            with_facts,
            repayment_source,
            build_exclusion_source(get_exclusion_entries(tables)),
        )
    )
    long_df = wide_df.selectExpr(
        *("user_key", "branch_code", "onboard_date", "urn", *EXCLUSION_LISTS),
        inline_rows(map(_window_values, windows.values())),
    )
    return sales.with_gtv_threshold_flag(long_df, "window_gtv", policy)


def _window_values(window: Sequence[Period]) -> dict[str, str]:
    """Return the SQL expressions that select one as-of date's features from the wide table."""
    latest_period = window[0]
    window_gtv = " + ".join(map(sales.gtv_column, window))
    return {
        "as_of": literal(latest_period.end),
        "window_gtv": f"cast({window_gtv} AS {MONEY_TOTAL})",
        **{
            name: f"dpd_{period.end_label}"
            for name, period in zip(loans.dpd_columns(len(window)), window)
        },
        "min_emi_paid": f"min_emi_paid_{latest_period.end_label}",
        "max_overdue_days": f"max_overdue_days_{latest_period.end_label}",
    }
