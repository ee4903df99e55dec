"""Eligibility history jobs: backfills, incremental refreshes and backtests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendgate.errors import InputError
from lendgate.functions.accounts import BAD_DPD
from lendgate.functions.amounts import MONEY_TOTAL, grand_total, safe_divide
from lendgate.functions.expressions import (
    case_when,
    literal,
    aliased_columns,
    is_in,
    inline_rows,
    map_lookup,
)
from lendgate.operators.exclusions import (
    EXCLUSION_LISTS,
    filter_known_as_of,
    get_exclusion_entries,
)
from lendgate.operators.features import (
    build_point_in_time_features,
    build_decision_features,
    build_full_features,
)
from lendgate.operators.joins import union_by_name
from lendgate.operators.loans import dpd_columns, outcome_facts
from lendgate.operators.ranking import with_cumulative_counts
from lendgate.operators.rules import (
    eligibility_rules,
    filter_by_rules,
    with_rule_results,
)
from lendgate.periods import trailing_periods
from lendgate.policy import EligibilityPolicy
from lendgate.session import run_concurrently
from lendgate.sources.folders import materialize, resolve_output_folder, scratch_table
from lendgate.sources.stored import KeyedTable
from lendgate.sources.tables import Data, Tables

ELIGIBLE_LIST_SCHEMA = {"user_key": "bigint", "window_gtv": MONEY_TOTAL}


def eligibility_backfill(
    spark: SparkSession,
    data: Data,
    policy: EligibilityPolicy = EligibilityPolicy(),
    months: int = 10,
    only: Sequence[date] = (),
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill eligibility for the as-of date and earlier month ends, and return the history table.

    ``streak`` counts the agent's consecutive eligible run dates, up to and including the row's date.
    The output table, ``eligibility_history``, is partitioned by ``as_of``.

    Args:
        months: Number of dates in the history, including the as-of date.
        only: Subset of those dates to recompute. Other partitions are left unchanged.
    """
    history_dates = sorted(
        period.end for period in trailing_periods(policy.as_of, months)
    )
    if invalid_dates := set(only) - set(history_dates):
        raise ValueError(
            f"not dates of this history: {', '.join(map(str, sorted(invalid_dates)))}"
        )
    target_dates = only or history_dates
    dates = [day for day in history_dates if day <= max(target_dates)]

    features = build_point_in_time_features(Tables.of(spark, data), policy, dates)
    date_index = map_lookup("as_of", {day: index for index, day in enumerate(dates)})
    # Gaps and islands: the date index minus the row number is constant within a streak.
    islands = filter_by_rules(
        features, eligibility_rules(policy, as_of="as_of")
    ).selectExpr(
        *("as_of", "user_key", "gtv_avg"),
        f"{date_index} - row_number() OVER (PARTITION BY user_key ORDER BY as_of) AS run",
    )
    history = islands.selectExpr(
        *("as_of", "user_key", "gtv_avg"),
        "row_number() OVER (PARTITION BY user_key, run ORDER BY as_of) AS streak",
    )
    table = resolve_output_folder(spark, out_dir) / "eligibility_history"
    return table.replace_dates(
        history.filter(is_in("as_of", target_dates)), "as_of", target_dates
    )


def eligibility_refresh(
    spark: SparkSession,
    data: Data,
    policy: EligibilityPolicy = EligibilityPolicy(),
    previous: date = date(2023, 9, 25),
    out_dir: str | None = None,
) -> DataFrame:
    """Refresh the stored list of eligible agents to the as-of date and report who entered or left.

    If ``eligible_list`` doesn't exist, it is first initialized for the ``previous`` run date.
    Otherwise its last refresh date is used as the previous date. Only changed rows are upserted.
    The report is written to ``eligibility_changes`` and compares against the list as it was before
    this date's first refresh, so reruns are idempotent.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    eligible_table = KeyedTable(
        output_folder / "eligible_list", ELIGIBLE_LIST_SCHEMA, ["user_key"]
    )
    previous = max(
        set(map(date.fromisoformat, eligible_table.applied())) - {policy.as_of},
        default=previous,
    )
    if previous >= policy.as_of:
        raise InputError(
            f"the previous run date, {previous}, must lie before the as-of date"
        )
    features = build_point_in_time_features(
        Tables.of(spark, data), policy, [previous, policy.as_of]
    )
    rule_results = with_rule_results(features, eligibility_rules(policy, as_of="as_of"))
    is_current = aliased_columns(is_current=f"as_of = {literal(policy.as_of)}")
    batch_id = str(policy.as_of)

    with scratch_table(
        rule_results.select(*ELIGIBLE_LIST_SCHEMA, "eligible", *is_current)
    ) as decisions:
        if not eligible_table.applied():
            eligible_table.upsert(
                decisions.filter("eligible AND NOT is_current"), str(previous)
            )
        with scratch_table(
            _compare_with_stored(decisions, eligible_table, batch_id)
        ) as comparison:
            report, _ = run_concurrently(
                spark,
                lambda: (output_folder / "eligibility_changes").save(
                    _classify_transitions(comparison)
                ),
                lambda: eligible_table.upsert(_build_change_set(comparison), batch_id),
            )
    return report


def policy_backtest(
    spark: SparkSession,
    data: Data,
    policy: EligibilityPolicy = EligibilityPolicy(as_of=date(2023, 6, 30)),
) -> DataFrame:
    """Compare the later delinquency of agents whom the policy accepts and rejects on a past date.

    Exclusion entries added after that date are ignored to avoid target leakage, since they often
    record the same default that the policy is being evaluated against.
    """
    tables = Tables.of(spark, data)
    features = build_decision_features(
        tables,
        policy,
        outcome_facts(tables["loan_snapshots"], after=policy.as_of),
        entries=filter_known_as_of(get_exclusion_entries(tables), policy.as_of),
    )
    by_eligibility = with_rule_results(features, eligibility_rules(policy)).groupBy(
        "eligible"
    )
    return by_eligibility.agg(
        *aliased_columns(
            agents="count(*)",
            observed="count(later_dpd)",
            went_bad=f"count_if(later_dpd > {BAD_DPD})",
            bad_rate=safe_divide("went_bad", "observed"),
        )
    )


def feature_information_value(
    spark: SparkSession,
    data: Data,
    policy: EligibilityPolicy = EligibilityPolicy(as_of=date(2023, 6, 30)),
    bins: int = 10,
) -> DataFrame:
    """Compute each point-in-time feature's information value for predicting later delinquency.

    Values are ranked exactly and split into ``bins`` of roughly equal frequency, with ties in the
    same bin and nulls in bin 0. A positive ``evidence_weight`` (weight of evidence) indicates lower
    risk. Counts are smoothed by adding 0.5, so a bin with no good or no bad agents has a finite weight.
    """
    tables = Tables.of(spark, data)
    agents = build_full_features(
        tables,
        policy,
        outcome_facts(tables["loan_snapshots"], after=policy.as_of),
        entries=filter_known_as_of(get_exclusion_entries(tables), policy.as_of),
    )
    numeric_columns = [
        "gtv_avg",
        "live_accounts",
        "closed_loans",
        *dpd_columns(policy.window_months),
    ]
    features = {
        "tenure_days": f"datediff({literal(policy.as_of)}, onboard_date)",
        **{
            name: name
            for name in (*numeric_columns, "min_emi_paid", "max_overdue_days")
        },
        **{name: f"{name} = 'Yes'" for name in EXCLUSION_LISTS},
    }
    feature_rows = (
        {"feature": literal(name), "value": f"double({expr})"}
        for name, expr in features.items()
    )
    value_counts = materialize(
        agents.filter("later_dpd IS NOT NULL")
        .selectExpr("later_dpd", inline_rows(feature_rows))
        .groupBy("feature", "value")
        .agg(
            *aliased_columns(copies="count(*)", bad=f"count_if(later_dpd > {BAD_DPD})")
        )
    )
    ranked_values = with_cumulative_counts(
        value_counts.filter("value IS NOT NULL"), "feature", "value"
    )
    bin_stats = (
        union_by_name([ranked_values, value_counts.filter("value IS NULL")])
        .groupBy(
            "feature",
            *aliased_columns(
                bin=f"coalesce(int(1 + {bins} * rows_before div group_size), 0)"
            ),
        )
        .agg(
            *aliased_columns(
                low_value="min(value)",
                high_value="max(value)",
                good_agents="sum(copies - bad)",
                bad_agents="sum(bad)",
            )
        )
    )
    shares = {
        label: f"({label}_agents + 0.5D) / sum({label}_agents + 0.5D) OVER (PARTITION BY feature)"
        for label in ("good", "bad")
    }
    return bin_stats.select("*", *aliased_columns(**shares)).selectExpr(
        *bin_stats.columns,
        "ln(good / bad) AS evidence_weight",
        "sum((good - bad) * ln(good / bad)) OVER (PARTITION BY feature) AS information_value",
    )


def _compare_with_stored(
    decisions: DataFrame, eligible_table: KeyedTable, batch_id: str
) -> DataFrame:
    """Return one row per agent who is eligible, is in the stored list or was in it before the batch."""
    previous_list = eligible_table.read(before=batch_id).selectExpr(
        "user_key", "true AS listed_before"
    )
    current_list = eligible_table.read().selectExpr(
        "user_key", "window_gtv AS stored_gtv"
    )
    return (
        union_by_name([decisions, previous_list, current_list])
        .groupBy("user_key")
        .agg(
            *aliased_columns(
                was_listed="count(listed_before) > 0",
                is_eligible="count_if(eligible AND is_current) > 0",
                stored_gtv="max(stored_gtv)",
                previous_gtv=grand_total("window_gtv", where="NOT is_current"),
                current_gtv=grand_total("window_gtv", where="is_current"),
            )
        )
        .filter("was_listed OR is_eligible OR stored_gtv IS NOT NULL")
    )


def _classify_transitions(comparison: DataFrame) -> DataFrame:
    outcome = case_when(
        {"entered": "NOT was_listed", "left": "NOT is_eligible"}, "stayed"
    )
    return comparison.filter("was_listed OR is_eligible").select(
        "user_key", *aliased_columns(outcome=outcome), "previous_gtv", "current_gtv"
    )


def _build_change_set(comparison: DataFrame) -> DataFrame:
    has_changed = "if(is_eligible, current_gtv, NULL) IS DISTINCT FROM stored_gtv"
    return comparison.filter(has_changed).selectExpr(
        "user_key", "current_gtv AS window_gtv", "NOT is_eligible AS deleted"
    )
