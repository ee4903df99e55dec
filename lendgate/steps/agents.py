"""Steps that derive tenure and sales eligibility from the agent master and sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendgate.functions.dates import matches_month_label
from lendgate.functions.expressions import case_when, aliased_columns
from lendgate.functions.keys import cleaned_key
from lendgate.operators import cohort, sales
from lendgate.policy import EligibilityPolicy as Policy
from lendgate.sources.tables import Data, Tables


def agent_cohort(
    spark: SparkSession, data: Data, policy: Policy = Policy()
) -> DataFrame:
    """Return the master records of the agents considered for credit."""
    return cohort.filter_to_cohort(Tables.of(spark, data)["agents"], policy)


def agent_projection(spark: SparkSession, data: Data) -> DataFrame:
    """Return each agent's profile with internal column names."""
    return cohort.to_profiles(Tables.of(spark, data)["agents"])


def onboard_date(spark: SparkSession, data: Data) -> DataFrame:
    """Return each agent's onboarding date, from which tenure is measured."""
    return agent_projection(spark, data).select("user_key", "onboard_date")


def normalize_key(spark: SparkSession, data: Data) -> DataFrame:
    """Return each agent's join keys as strings, alongside their normalized forms."""
    return agent_projection(spark, data).select(
        *aliased_columns(
            user_key="string(user_key)", urn="urn", mobile_number="mobile_number"
        ),
        *aliased_columns(
            cleaned_urn=cleaned_key("urn"), cleaned_mobile=cleaned_key("mobile_number")
        ),
    )


def vintage_bucket(
    spark: SparkSession, data: Data, policy: Policy = Policy()
) -> DataFrame:
    """Bucket cohort agents by whether they have three months of tenure."""
    return _load_cohort(spark, data, policy).select(
        "user_key", "onboard_date", "vintage_bucket"
    )


def vintage_six_month(
    spark: SparkSession, data: Data, policy: Policy = Policy()
) -> DataFrame:
    """Flag whether each cohort agent has six months of tenure."""
    return _load_cohort(spark, data, policy).select(
        "user_key", "onboard_date", "vintage_6m"
    )


def trailing_months(
    spark: SparkSession, data: Data, policy: Policy = Policy()
) -> DataFrame:
    """Return the sales in the lookback window with their month offset and period label."""
    conditions = [matches_month_label([period]) for period in policy.periods]
    labels = [period.month_label for period in policy.periods]
    return sales.filter_to_window(
        Tables.of(spark, data)["agent_sales"], policy.periods
    ).select(
        *("sale_id", "user_key", "amount"),
        *aliased_columns(
            month_offset=case_when(dict(enumerate(conditions))),
            period_label=case_when(dict(zip(labels, conditions))),
        ),
    )


def monthly_gtv(
    spark: SparkSession, data: Data, policy: Policy = Policy()
) -> DataFrame:
    """Aggregate sales into GTV per agent for each month in the lookback window."""
    return sales.gtv_by_month(Tables.of(spark, data)["agent_sales"], policy.periods)


def join_gtv(spark: SparkSession, data: Data, policy: Policy = Policy()) -> DataFrame:
    """Join monthly GTV to the cohort, leaving nulls for agents with no sales."""
    return _load_cohort_sales(spark, data, policy).select(
        "user_key", *sales.gtv_columns(policy.window_months)
    )


def gtv_average(
    spark: SparkSession, data: Data, policy: Policy = Policy()
) -> DataFrame:
    """Return each cohort agent's average GTV over all months in the lookback window."""
    return _load_cohort_sales(spark, data, policy).select("user_key", "gtv_avg")


def gtv_threshold_flag(
    spark: SparkSession, data: Data, policy: Policy = Policy()
) -> DataFrame:
    """Flag whether each cohort agent's average GTV meets the sales threshold."""
    return _load_cohort_sales(spark, data, policy).select(
        "user_key", "gtv_avg", "gtv_ok"
    )


def _load_cohort(spark: SparkSession, data: Data, policy: Policy) -> DataFrame:
    return cohort.select_cohort(Tables.of(spark, data)["agents"], policy)


def _load_cohort_sales(spark: SparkSession, data: Data, policy: Policy) -> DataFrame:
    tables = Tables.of(spark, data)
    return sales.with_monthly_gtv(
        _load_cohort(spark, tables, policy), tables["agent_sales"], policy
    )
