"""Select the cohort of agents considered for credit and derive their tenure."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from lendgate.functions.dates import is_on_or_after, has_tenure, is_on_or_before
from lendgate.functions.expressions import all_of, columns, literal, yes_no
from lendgate.policy import EligibilityPolicy, tenure_days


def is_in_cohort(policy: EligibilityPolicy) -> str:
    """Return a predicate for real agents onboarded between the programme start and the as-of date.

    The conditions compare untransformed columns to allow predicate pushdown to the source database.
    """
    return all_of(
        [
            f"user_key >= {literal(policy.min_user_key)}",
            is_on_or_after("approved_on", policy.onboarded_from),
            is_on_or_before("approved_on", policy.as_of),
        ]
    )


def filter_to_cohort(agents_df: DataFrame, policy: EligibilityPolicy) -> DataFrame:
    """Filter the agent master table to the cohort."""
    return agents_df.filter(is_in_cohort(policy))


def to_profiles(agents_df: DataFrame) -> DataFrame:
    """Select and rename the agent master's profile columns, casting the approval timestamp to a date."""
    return agents_df.selectExpr(
        "user_key",
        "branch_name",
        "branch_code",
        "user_mob AS mobile_number",
        "date(approved_on) AS onboard_date",
        "urn",
    )


def with_tenure(profiles_df: DataFrame, as_of: date) -> DataFrame:
    """Add the two tenure labels, ``vintage_6m`` and ``vintage_bucket``, to profiles."""
    has_3m_tenure, has_6m_tenure = (
        has_tenure("onboard_date", literal(as_of), tenure_days(months))
        for months in (3, 6)
    )
    return profiles_df.withColumns(
        columns(
            vintage_6m=yes_no(has_6m_tenure),
            vintage_bucket=f"if({has_3m_tenure}, '>=3 Month', '< 3 Months')",
        )
    )


def select_cohort(agents_df: DataFrame, policy: EligibilityPolicy) -> DataFrame:
    """Return one profile with tenure labels for each agent in the cohort."""
    return with_tenure(to_profiles(filter_to_cohort(agents_df, policy)), policy.as_of)
