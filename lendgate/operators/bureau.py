"""Parse the credit bureau extract into debt totals and a decision per applicant."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendgate.functions.amounts import (
    MONEY_TOTAL,
    is_missing,
    parsed_amount,
    total,
    truncate_amount,
)
from lendgate.functions.expressions import any_of, columns, case_when, aliased_columns
from lendgate.operators.joins import lookup
from lendgate.operators.rules import bureau_rules, failure_conditions, filter_by_rules
from lendgate.policy import BureauPolicy
from lendgate.sources.schemas import BUREAU_AMOUNT_COLUMNS

# Amounts checked by the bureau rules. They are summed before being truncated to whole units.
SCREENED_AMOUNT_COLUMNS = ("writeoff_old", "writeoff_recent", "overdue_amount")


def parse_bureau_lines(extract_df: DataFrame) -> DataFrame:
    """Parse each line's exact amounts and add a ``status``: ``no_key``, ``unreadable`` or ``ok``.

    Missing or malformed amounts become null. Keys are preserved as is, including padding.
    """
    return _with_parsed_amounts(extract_df).selectExpr(
        "record_no",
        f"if({is_missing('applicant_id')}, NULL, applicant_id) AS applicant_id",
        *(f"{name}_value AS {name}" for name in BUREAU_AMOUNT_COLUMNS),
        "status",
    )


def get_invalid_lines(extract_df: DataFrame) -> DataFrame:
    """Return the raw lines that have a missing key or a malformed amount, with their ``status``."""
    return (
        _with_parsed_amounts(extract_df)
        .filter("status != 'ok'")
        .select(*extract_df.columns, "status")
    )


def aggregate_by_applicant(extract_df: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Compute the five amount totals, ``bureau_lines`` and an ``unreadable`` flag per applicant.

    The flag is set if any amount is malformed. Missing amounts count as 0 and lines are not
    deduplicated. Also supports streaming DataFrames.
    """
    parsed_df = _with_parsed_amounts(
        extract_df.filter(f"NOT {is_missing('applicant_id')}")
    )
    return parsed_df.groupBy("applicant_id", *extra_group_cols).agg(
        *aliased_columns(
            **{name: total(f"{name}_value") for name in BUREAU_AMOUNT_COLUMNS},
            bureau_lines="count(*)",
            unreadable="bool_or(unreadable)",
        )
    )


def get_valid_applicant_totals(extract_df: DataFrame) -> DataFrame:
    """Return exact debt totals for applicants with no malformed amounts.

    Other applicants are dropped and so cannot pass: a corrupt debt amount must never count as 0.
    """
    return (
        aggregate_by_applicant(extract_df)
        .filter("NOT unreadable")
        .selectExpr(
            *("applicant_id", "installment", "outstanding", *SCREENED_AMOUNT_COLUMNS),
            f"cast(writeoff_old + writeoff_recent AS {MONEY_TOTAL}) AS writeoff_total",
        )
    )


def truncate_totals(totals_df: DataFrame) -> DataFrame:
    """Truncate the screened totals to whole units, so that an overdue amount of 0.99 counts as 0."""
    return totals_df.withColumns(
        columns(**{name: truncate_amount(name) for name in SCREENED_AMOUNT_COLUMNS})
    )


def join_bureau_totals(applicants_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Inner join applicants to their truncated bureau totals on ``mobile_number``."""
    lookup_df = truncate_totals(totals_df).selectExpr(
        "*", "applicant_id AS mobile_number"
    )
    return lookup(applicants_df, lookup_df, "mobile_number", "inner")


def apply_bureau_rules(
    applicants_df: DataFrame, totals_df: DataFrame, policy: BureauPolicy
) -> DataFrame:
    """Return applicants who pass the bureau rules, excluding those with no bureau record."""
    return filter_by_rules(
        join_bureau_totals(applicants_df, totals_df), bureau_rules(policy)
    )


def evaluate_applicants(
    extract_df: DataFrame, policy: BureauPolicy, *extra_group_cols: str
) -> DataFrame:
    """Return ``mobile_number``, ``bureau_lines`` and ``outcome`` (the first failed check, or ``pass``)."""
    rejection_conditions = {
        "unreadable": "unreadable",
        **failure_conditions(bureau_rules(policy)),
    }
    outcome_expr = case_when(rejection_conditions, otherwise="pass")
    return truncate_totals(
        aggregate_by_applicant(extract_df, *extra_group_cols)
    ).selectExpr(
        "applicant_id AS mobile_number",
        "bureau_lines",
        f"{outcome_expr} AS outcome",
        *extra_group_cols,
    )


def with_bureau_outcome(
    applicants_df: DataFrame, extract_df: DataFrame, policy: BureauPolicy
) -> DataFrame:
    """Add ``bureau_lines`` and ``outcome`` by ``mobile_number``. Unmatched rows get 0 and ``no_record``."""
    joined_df = lookup(
        applicants_df, evaluate_applicants(extract_df, policy), "mobile_number"
    )
    return joined_df.fillna({"bureau_lines": 0, "outcome": "no_record"})


def _with_parsed_amounts(extract_df: DataFrame) -> DataFrame:
    """Add a parsed ``<name>_value`` column for each amount, plus ``unreadable`` and ``status``."""
    amount_exprs = {
        f"{name}_value": parsed_amount(name) for name in BUREAU_AMOUNT_COLUMNS
    }
    is_malformed = any_of(
        f"{name}_value IS NULL AND NOT {is_missing(name)}"
        for name in BUREAU_AMOUNT_COLUMNS
    )
    status_expr = case_when(
        {"no_key": is_missing("applicant_id"), "unreadable": "unreadable"}, "ok"
    )
    return extract_df.select(
        "*",
        *aliased_columns(**amount_exprs, unreadable=is_malformed, status=status_expr),
    )
