"""Steps that apply each eligibility or bureau rule in isolation, and steps that build the rule inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendgate.functions.expressions import all_of
from lendgate.operators import bureau
from lendgate.operators.exclusions import EXCLUSION_LISTS
from lendgate.operators.features import build_full_features
from lendgate.operators.rules import bureau_rules, eligibility_rules, with_numeric_dpd
from lendgate.policy import BureauPolicy
from lendgate.policy import EligibilityPolicy as Policy
from lendgate.sources.folders import resolve_output_folder
from lendgate.sources.tables import Data, Tables
from lendgate.steps import agents, credit


def feature_checkpoint(
    spark: SparkSession,
    data: Data,
    policy: Policy = Policy(),
    out_dir: str | None = None,
) -> DataFrame:
    """Write only the typed feature table to ``features``, so rules can be tested without rebuilding it."""
    return (resolve_output_folder(spark, out_dir) / "features").save(
        build_full_features(Tables.of(spark, data), policy)
    )


def dpd_to_double(
    spark: SparkSession, data: Data, policy: Policy = Policy()
) -> DataFrame:
    """Cast the cohort's days past due (DPD) to double, the type used in the eligible list."""
    return with_numeric_dpd(credit.join_monthly_dpd(spark, data, policy), policy)


def rule_vintage(
    spark: SparkSession, data: Data, policy: Policy = Policy()
) -> DataFrame:
    """Return cohort agents who meet the minimum vintage (time since onboarding)."""
    return agents.vintage_bucket(spark, data, policy).filter(
        eligibility_rules(policy)["vintage"]
    )


def rule_gtv(spark: SparkSession, data: Data, policy: Policy = Policy()) -> DataFrame:
    """Return cohort agents who meet the GTV threshold."""
    return agents.gtv_threshold_flag(spark, data, policy).filter(
        eligibility_rules(policy)["gtv"]
    )


def rule_emi_paid(
    spark: SparkSession, data: Data, policy: Policy = Policy()
) -> DataFrame:
    """Return cohort agents with no loan below the minimum number of paid instalments (EMIs)."""
    return credit.join_repayment(spark, data, policy).filter(
        eligibility_rules(policy)["emi_paid"]
    )


def rule_zero_dpd(
    spark: SparkSession, data: Data, policy: Policy = Policy()
) -> DataFrame:
    """Return cohort agents whose DPD is 0 or null in every period."""
    return credit.join_monthly_dpd(spark, data, policy).filter(
        eligibility_rules(policy)["zero_dpd"]
    )


def rule_max_overdue(
    spark: SparkSession, data: Data, policy: Policy = Policy()
) -> DataFrame:
    """Return cohort agents whose maximum overdue days are within the policy limit."""
    return credit.join_repayment(spark, data, policy).filter(
        eligibility_rules(policy)["max_overdue_days"]
    )


def rule_not_listed(
    spark: SparkSession, data: Data, policy: Policy = Policy()
) -> DataFrame:
    """Return cohort agents who are not on any exclusion list."""
    flagged = credit.list_flags(Tables.of(spark, data), policy, *EXCLUSION_LISTS)
    return flagged.filter(
        all_of(eligibility_rules(policy)[name] for name in EXCLUSION_LISTS)
    )


def total_writeoff(spark: SparkSession, data: Data) -> DataFrame:
    """Return each applicant's old and recent write-offs and their exact sum."""
    return _load_applicant_totals(spark, data).select(
        "applicant_id", "writeoff_old", "writeoff_recent", "writeoff_total"
    )


def truncate_amounts(spark: SparkSession, data: Data) -> DataFrame:
    """Return each applicant's totals, truncated to whole units for screening."""
    return bureau.truncate_totals(_load_applicant_totals(spark, data)).select(
        "applicant_id", *bureau.SCREENED_AMOUNT_COLUMNS
    )


def join_bureau(spark: SparkSession, data: Data) -> DataFrame:
    """Return candidates with matching bureau totals, before any rule is applied."""
    return bureau.join_bureau_totals(
        Tables.of(spark, data)["candidates"], _load_applicant_totals(spark, data)
    )


def rule_bureau_overdue(spark: SparkSession, data: Data) -> DataFrame:
    """Return matched candidates with no overdue debt."""
    return join_bureau(spark, data).filter(bureau_rules(BureauPolicy())["overdue"])


def rule_recent_writeoff(spark: SparkSession, data: Data) -> DataFrame:
    """Return matched candidates with no write-off in the last two years."""
    return join_bureau(spark, data).filter(
        bureau_rules(BureauPolicy())["recent_writeoff"]
    )


def rule_old_writeoff(
    spark: SparkSession, data: Data, policy: BureauPolicy = BureauPolicy()
) -> DataFrame:
    """Return matched candidates whose older write-offs are within the policy limit."""
    return join_bureau(spark, data).filter(bureau_rules(policy)["old_writeoff"])


def _load_applicant_totals(spark: SparkSession, data: Data) -> DataFrame:
    return bureau.get_valid_applicant_totals(Tables.of(spark, data)["bureau_extract"])
