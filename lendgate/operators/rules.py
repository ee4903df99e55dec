"""Credit rules, defined as named SQL predicates in reporting order.

Rules never evaluate to null, so every row either passes or fails each rule.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lendgate.functions.dates import has_tenure
from lendgate.functions.expressions import all_of, columns, matching_labels, literal
from lendgate.operators.exclusions import EXCLUSION_LISTS
from lendgate.operators.loans import dpd_columns
from lendgate.policy import BureauPolicy, EligibilityPolicy

Rules = Mapping[str, str]


def eligibility_rules(policy: EligibilityPolicy, as_of: str | None = None) -> Rules:
    """Return the eligibility rules to evaluate against an agent's features.

    Null sales fail, but null loan features pass because an agent need not have borrowed before.
    Days past due must be exactly 0, so a customer who has paid ahead on every loan also fails.

    Args:
        as_of: A column holding each row's as-of date. Defaults to the policy's date.
    """
    as_of_expr = as_of or literal(policy.as_of)
    dpd_cols = dpd_columns(policy.window_months)
    return {
        "vintage": has_tenure("onboard_date", as_of_expr, policy.min_tenure_days),
        "gtv": "gtv_ok = 'Yes'",
        "emi_paid": _null_or_compare("min_emi_paid", ">=", policy.min_emi_paid),
        "zero_dpd": all_of(_null_or_compare(name, "=", 0) for name in dpd_cols),
        "max_overdue_days": _null_or_compare(
            "max_overdue_days", "<=", policy.max_overdue_days
        ),
        **{name: f"{name} = 'No'" for name in EXCLUSION_LISTS},
    }


def bureau_rules(policy: BureauPolicy) -> Rules:
    """Return the rules to evaluate against an applicant's truncated bureau totals."""
    return {
        "overdue": "overdue_amount = 0",
        "recent_writeoff": "writeoff_recent = 0",
        "old_writeoff": f"writeoff_old <= {literal(policy.max_old_writeoff)}",
    }


def failure_conditions(rules: Rules) -> Rules:
    """Return the negated predicate of each rule, keyed by rule name."""
    return {name: f"(NOT ({rule}))" for name, rule in rules.items()}


def filter_by_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(all_of(rules.values()))


def with_rule_results(df: DataFrame, rules: Rules) -> DataFrame:
    """Add the ``eligible`` flag and ``failed``, the names of all failed rules in order."""
    return df.withColumns(
        columns(
            eligible=all_of(rules.values()),
            failed=matching_labels(failure_conditions(rules)),
        )
    )


def with_numeric_dpd(features: DataFrame, policy: EligibilityPolicy) -> DataFrame:
    """Cast the DPD columns to double to match the eligible list's output schema."""
    dpd_cols = dpd_columns(policy.window_months)
    return features.withColumns(
        columns(**{name: f"double({name})" for name in dpd_cols})
    )


def select_eligible(features: DataFrame, policy: EligibilityPolicy) -> DataFrame:
    """Return the feature rows of agents who pass every eligibility rule."""
    return with_numeric_dpd(
        filter_by_rules(features, eligibility_rules(policy)), policy
    )


def _null_or_compare(column: str, operator: str, threshold: int) -> str:
    return f"({column} IS NULL OR {column} {operator} {literal(threshold)})"
