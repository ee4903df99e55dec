"""Loan portfolio reports on delinquency, roll rates and write-offs."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from lendgate.functions.accounts import OVERDUE_BUCKETS, is_live, overdue_bucket
from lendgate.functions.amounts import grand_total, safe_divide, total
from lendgate.functions.dates import calendar_months_between
from lendgate.functions.expressions import literal, inline_literal_rows, aliased_columns
from lendgate.operators import loans
from lendgate.periods import month_end
from lendgate.policy import AS_OF
from lendgate.sources.tables import Data, Tables

# A loan more than this many days past due is in default, even if its account has been closed.
DEFAULT_DPD = 90
FINAL_STATES = ("default", "closed")
LOAN_STATES = (*OVERDUE_BUCKETS, *FINAL_STATES)

IS_MONTH_END = "snapshot_date = last_day(snapshot_date)"
HAS_NEXT_MONTH_SNAPSHOT = (
    "following.snapshot_date = last_day(date_add(snapshot_date, 1))"
)


def portfolio_at_risk(spark: SparkSession, data: Data) -> DataFrame:
    """Report active loan balances and portfolio at risk (PAR) by branch and snapshot date."""
    accounts = (
        Tables.of(spark, data)["loan_snapshots"]
        .filter(is_live())
        .select(
            "loan_id",
            "snapshot_date",
            "branch_code",
            "urn",
            "overdue_days",
            "outstanding",
        )
        .distinct()
    )
    overdue_totals = {
        f"overdue_{days}": total("outstanding", f"overdue_days > {days}")
        for days in (0, 30, 90)
    }
    portfolio = accounts.groupBy("snapshot_date", "branch_code").agg(
        *aliased_columns(
            loans="count(*)",
            customers="count(DISTINCT urn)",
            outstanding=total("outstanding"),
            **overdue_totals,
        )
    )
    return portfolio.select(
        "*", *aliased_columns(par_30=safe_divide("overdue_30", "outstanding"))
    )


def dpd_roll_rates(spark: SparkSession, data: Data) -> DataFrame:
    """Compute roll rates between overdue buckets across consecutive month ends.

    A loan missing from the next month's snapshot transitions to ``absent``.
    """
    snapshots = Tables.of(spark, data)["loan_snapshots"].filter(IS_MONTH_END)
    dates = loans.get_snapshot_dates(snapshots)
    snapshot_pairs = loans.with_next_snapshot(
        snapshots, bucket=overdue_bucket(), outstanding="outstanding"
    )
    transitions = (
        loans.filter_snapshot_dates(
            snapshot_pairs, (day for day in dates if month_end(day, 1) in dates)
        )
        .groupBy(
            *aliased_columns(
                from_date="snapshot_date",
                from_bucket="bucket",
                to_bucket=f"if({HAS_NEXT_MONTH_SNAPSHOT}, following.bucket, 'absent')",
            )
        )
        .agg(*aliased_columns(loans="count(*)", outstanding=total("outstanding")))
    )
    return transitions.select(
        "*",
        *aliased_columns(
            roll_rate="loans / sum(loans) OVER (PARTITION BY from_date, from_bucket)"
        ),
    )


def dpd_projection(
    spark: SparkSession, data: Data, start: date = date(2023, 9, 30), months: int = 12
) -> DataFrame:
    """Project monthly loan counts by branch and delinquency state from the ``start`` snapshot.

    Transitions between consecutive month ends define a Markov chain. Only its 6x6 matrix is
    collected to the driver; its powers are inlined as literals to weight each branch's loan counts.
    """
    snapshots = Tables.of(spark, data)["loan_snapshots"]
    state = (
        f"if(overdue_days > {DEFAULT_DPD}, 'default', {overdue_bucket(unknown=None)})"
    )
    transition_matrix = _build_transition_matrix(snapshots, state)
    probabilities = [
        {
            "months_ahead": months_ahead,
            "loan_state": to_state,
            **{
                f"chance_{index}": float(probability)
                for index, probability in enumerate(column)
            },
        }
        for months_ahead in range(1, months + 1)
        for to_state, column in zip(
            LOAN_STATES, np.linalg.matrix_power(transition_matrix, months_ahead).T
        )
    ]
    count_exprs = {
        f"loans_{index}": f"count_if(state = {literal(name)})"
        for index, name in enumerate(LOAN_STATES)
    }
    branch_counts = (
        loans.filter_snapshot_dates(snapshots, [start])
        .select("loan_id", "branch_code", *aliased_columns(state=state))
        .filter("state IS NOT NULL")
        .distinct()
        .groupBy("branch_code")
        .agg(*aliased_columns(**count_exprs))
    )
    expected_loans = " + ".join(
        f"loans_{index} * chance_{index}" for index in range(len(LOAN_STATES))
    )
    return branch_counts.selectExpr("*", inline_literal_rows(probabilities)).select(
        "branch_code",
        "months_ahead",
        "loan_state",
        *aliased_columns(expected_loans=expected_loans),
    )


def delinquency_spells(spark: SparkSession, data: Data) -> DataFrame:
    """Split each customer's history into delinquency spells, with peak DPD and cure date.

    A snapshot with no DPD value for the customer neither extends nor ends a spell.
    """
    observations = loans.dpd_timeline(Tables.of(spark, data)["loan_snapshots"]).filter(
        "dpd IS NOT NULL"
    )
    # Gaps and islands: observations that share the same next cure date belong to one spell.
    next_cure_date = """
        min(if(dpd <= 0, snapshot_date, NULL)) OVER (PARTITION BY urn ORDER BY snapshot_date DESC)"""
    measures = {
        "first_date": "min(snapshot_date)",
        "last_date": "max(snapshot_date)",
        "observations": "count(*)",
        "peak_dpd": "max(dpd)",
    }
    return (
        observations.select("*", *aliased_columns(cleared_on=next_cure_date))
        .filter("dpd > 0")
        .groupBy("urn", "cleared_on")
        .agg(*aliased_columns(**measures))
        .select("urn", *measures, "cleared_on")
    )


def writeoff_vintage_curves(
    spark: SparkSession, data: Data, as_of: date = AS_OF
) -> DataFrame:
    """Compute the cumulative write-off rate by disbursal month and loan age in months."""
    tables = Tables.of(spark, data)
    cutoff_date = literal(month_end(as_of))
    writeoff_dates = (
        tables["writeoffs"]
        .filter("written_back_status = 0 AND listed_on IS NOT NULL")
        .groupBy("loan_id")
        .agg(*aliased_columns(written_off_on="min(listed_on)"))
    )
    by_writeoff_age = (
        tables["loan_history"]
        .filter(f"disbursed_date <= {cutoff_date}")
        .join(writeoff_dates, "loan_id", "left")
        .groupBy(
            *aliased_columns(
                cohort_month="trunc(disbursed_date, 'month')",
                write_off_age=calendar_months_between(
                    "disbursed_date", "written_off_on"
                ),
            )
        )
        .agg(*aliased_columns(issued="count(*)", sanctioned="sum(sanctioned_amount)"))
    )
    ages_expr = f"explode(sequence(0, {calendar_months_between('cohort_month', cutoff_date)})) AS age_months"
    is_written_off = "write_off_age <= age_months"
    return (
        by_writeoff_age.selectExpr("*", ages_expr)
        .groupBy("cohort_month", "age_months")
        .agg(
            *aliased_columns(
                loans="sum(issued)",
                written_off=total("issued", is_written_off),
                written_off_sanctioned=grand_total("sanctioned", is_written_off),
                writeoff_rate=safe_divide("written_off", "loans"),
            )
        )
    )


def _build_transition_matrix(snapshots: DataFrame, state: str) -> np.ndarray:
    """Estimate monthly transition probabilities. Final states and those with no observed exits are absorbing."""
    snapshot_pairs = loans.with_next_snapshot(
        snapshots.filter(IS_MONTH_END), state=state
    )
    transitions = (
        snapshot_pairs.filter(HAS_NEXT_MONTH_SNAPSHOT)
        .groupBy("state", "following.state")
        .count()
    )
    counts = np.zeros((len(LOAN_STATES), len(LOAN_STATES)))
    for from_state, to_state, count in transitions.collect():
        if from_state in OVERDUE_BUCKETS and to_state is not None:
            counts[LOAN_STATES.index(from_state), LOAN_STATES.index(to_state)] = count
    counts += np.diag(counts.sum(axis=1) == 0)
    return counts / counts.sum(axis=1, keepdims=True)
