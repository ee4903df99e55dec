"""Steps that derive agent credit features from loan snapshots, loan history and exclusion lists."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lendgate.functions.expressions import aliased_columns, map_lookup
from lendgate.operators import loans
from lendgate.operators.cohort import filter_to_cohort
from lendgate.operators.customers import aggregate_by_customer, with_facts
from lendgate.operators.exclusions import (
    EXCLUSION_LISTS,
    get_exclusion_entries,
    build_exclusion_source,
)
from lendgate.operators.features import build_credit_features, build_loan_report
from lendgate.policy import EligibilityPolicy as Policy
from lendgate.sources.delimited import save_delimited
from lendgate.sources.folders import resolve_output_folder
from lendgate.sources.tables import Data, Tables


def period_labels(spark: SparkSession, data: Data) -> DataFrame:
    """Return the period labels and row count for each available snapshot."""
    grouped_snapshots = Tables.of(spark, data)["loan_snapshots"].groupBy(
        "snapshot_date"
    )
    return grouped_snapshots.agg(
        *aliased_columns(
            period_start="trunc(snapshot_date, 'month')",
            end_label="date_format(snapshot_date, 'ddMMMyyyy')",
            iso_label="string(snapshot_date)",
            month_code="date_format(snapshot_date, 'yyyyMM')",
            snapshot_rows="count(*)",
        )
    )


def snapshot_scan(
    spark: SparkSession, data: Data, policy: Policy = Policy()
) -> DataFrame:
    """Read the loan snapshot for each policy period. Raises if any snapshot is missing."""
    snapshots_df = Tables.of(spark, data)["loan_snapshots"]
    dates = [period.end for period in policy.periods]
    loans.require_snapshots(snapshots_df, dates)
    return loans.filter_snapshot_dates(snapshots_df, dates)


def trailing_periods(
    spark: SparkSession, data: Data, policy: Policy = Policy()
) -> DataFrame:
    """Return the accounts in each period's snapshot with their month offset and period bounds."""
    offsets = {period.end: offset for offset, period in enumerate(policy.periods)}
    return snapshot_scan(spark, data, policy).select(
        *("loan_id", "urn", "overdue_days"),
        *aliased_columns(
            month_offset=map_lookup("snapshot_date", offsets),
            period_start="trunc(snapshot_date, 'month')",
            period_end="snapshot_date",
        ),
    )


def live_account_filter(
    spark: SparkSession, data: Data, policy: Policy = Policy()
) -> DataFrame:
    """Filter the as-of snapshot to live accounts."""
    return loans.filter_live_accounts(
        _load_as_of_snapshot(spark, data, policy), policy.as_of
    )


def live_account_count(
    spark: SparkSession, data: Data, policy: Policy = Policy()
) -> DataFrame:
    """Count live accounts per URN."""
    return loans.count_live_accounts(
        _load_as_of_snapshot(spark, data, policy), policy.as_of
    )


def export_live_accounts(
    spark: SparkSession,
    data: Data,
    policy: Policy = Policy(),
    out_dir: str | None = None,
) -> DataFrame:
    """Export live account counts to ``live_accounts_sheet`` as CSV for use in spreadsheets."""
    export_folder = resolve_output_folder(spark, out_dir) / "live_accounts_sheet"
    return save_delimited(live_account_count(spark, data, policy), export_folder)


def closed_loan_filter(
    spark: SparkSession, data: Data, policy: Policy = Policy()
) -> DataFrame:
    """Filter the loan history to loans closed on or before the as-of date."""
    return loans.filter_closed_loans(
        Tables.of(spark, data)["loan_history"], policy.as_of
    )


def closed_loan_count(
    spark: SparkSession, data: Data, policy: Policy = Policy()
) -> DataFrame:
    """Count closed loans per customer, omitting customers with none."""
    return aggregate_by_customer(
        loans.history_facts(Tables.of(spark, data)["loan_history"], policy.as_of)
    )


def monthly_max_dpd(
    spark: SparkSession, data: Data, policy: Policy = Policy()
) -> DataFrame:
    """Return each customer's maximum days past due (DPD) per period."""
    facts = loans.snapshot_facts(snapshot_scan(spark, data, policy), policy.periods)
    return aggregate_by_customer(facts).select(
        "urn", *loans.dpd_columns(policy.window_months)
    )


def repayment_extremes(
    spark: SparkSession, data: Data, policy: Policy = Policy()
) -> DataFrame:
    """Return each customer's minimum instalments paid and maximum DPD in the as-of snapshot."""
    facts = loans.snapshot_facts(
        _load_as_of_snapshot(spark, data, policy), policy.periods[:1]
    )
    return aggregate_by_customer(facts).select(
        "urn", "min_emi_paid", "max_overdue_days"
    )


def exclusion_list_filter(spark: SparkSession, data: Data) -> DataFrame:
    """Return the disqualifying entries from the write-off, OTR and DLS lists."""
    return get_exclusion_entries(Tables.of(spark, data))


def writeoff_keys(spark: SparkSession, data: Data) -> DataFrame:
    """Return the customers with an unreversed write-off."""
    return _get_excluded_customers(Tables.of(spark, data), "writeoff")


def otr_keys(spark: SparkSession, data: Data) -> DataFrame:
    """Return the customers with a restructured loan."""
    return _get_excluded_customers(Tables.of(spark, data), "otr")


def join_live_accounts(
    spark: SparkSession, data: Data, policy: Policy = Policy()
) -> DataFrame:
    """Join live account counts to the cohort, defaulting to 0."""
    return _join_snapshot_measures(Tables.of(spark, data), policy, "live_accounts")


def activity_status(
    spark: SparkSession, data: Data, policy: Policy = Policy()
) -> DataFrame:
    """Flag whether each cohort agent is an active borrower."""
    return loans.with_activity_status(join_live_accounts(spark, data, policy))


def join_monthly_dpd(
    spark: SparkSession, data: Data, policy: Policy = Policy()
) -> DataFrame:
    """Join each period's DPD to the cohort, leaving nulls where unknown."""
    return _join_snapshot_measures(
        Tables.of(spark, data), policy, *loans.dpd_columns(policy.window_months)
    )


def join_repayment(
    spark: SparkSession, data: Data, policy: Policy = Policy()
) -> DataFrame:
    """Join minimum instalments paid and maximum DPD to the cohort, leaving nulls where unknown."""
    return _join_snapshot_measures(
        Tables.of(spark, data), policy, "min_emi_paid", "max_overdue_days"
    )


def join_closed_loans(
    spark: SparkSession, data: Data, policy: Policy = Policy()
) -> DataFrame:
    """Join closed loan counts to the cohort, leaving nulls for agents with none."""
    tables = Tables.of(spark, data)
    return with_facts(
        _agents(tables, policy),
        loans.history_facts(tables["loan_history"], policy.as_of),
    )


def flag_writeoff(
    spark: SparkSession, data: Data, policy: Policy = Policy()
) -> DataFrame:
    """Flag whether each cohort agent has an unreversed write-off."""
    return list_flags(Tables.of(spark, data), policy, "writeoff")


def flag_otr(spark: SparkSession, data: Data, policy: Policy = Policy()) -> DataFrame:
    """Flag whether each cohort agent is on the OTR list."""
    return list_flags(Tables.of(spark, data), policy, "otr")


def flag_dls(spark: SparkSession, data: Data, policy: Policy = Policy()) -> DataFrame:
    """Flag whether each cohort agent is on the DLS list."""
    return list_flags(Tables.of(spark, data), policy, "dls")


def fill_defaults(
    spark: SparkSession, data: Data, policy: Policy = Policy()
) -> DataFrame:
    """Return the features that have default values for agents with no matching records."""
    features_df = build_credit_features(Tables.of(spark, data), policy)
    return features_df.select("user_key", "live_accounts", *EXCLUSION_LISTS)


def report_na_labels(
    spark: SparkSession, data: Data, policy: Policy = Policy()
) -> DataFrame:
    """Format the nullable features as strings for reporting."""
    return build_loan_report(Tables.of(spark, data), policy)


def list_flags(tables: Tables, policy: Policy, *list_names: str) -> DataFrame:
    """Flag each cohort agent against the given exclusion lists. Only those lists are read."""
    flagged_df = with_facts(
        _agents(tables, policy),
        build_exclusion_source(get_exclusion_entries(tables, *list_names)),
    )
    return flagged_df.select("user_key", "urn", *list_names)


def _agents(tables: Tables, policy: Policy) -> DataFrame:
    return filter_to_cohort(tables["agents"], policy).select("user_key", "urn")


def _join_snapshot_measures(
    tables: Tables, policy: Policy, *measures: str
) -> DataFrame:
    facts = loans.snapshot_facts(
        snapshot_scan(tables.spark, tables, policy), policy.periods
    )
    return with_facts(_agents(tables, policy), facts).select(
        "user_key", "urn", *measures
    )


def _get_excluded_customers(tables: Tables, name: str) -> DataFrame:
    return aggregate_by_customer(
        build_exclusion_source(get_exclusion_entries(tables, name))
    ).select("urn", name)


def _load_as_of_snapshot(spark: SparkSession, data: Data, policy: Policy) -> DataFrame:
    return snapshot_scan(spark, data, replace(policy, window_months=1))
