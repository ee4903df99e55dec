"""Audits of campaign funnel drop-off and incorrect screening decisions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendgate.functions.accounts import is_closed
from lendgate.functions.amounts import safe_divide
from lendgate.functions.expressions import matching_labels, literal, aliased_columns
from lendgate.functions.keys import cleaned_mobile
from lendgate.operators import bureau, loans
from lendgate.operators.customers import FeatureSource, with_facts
from lendgate.operators.exclusions import (
    EXCLUSION_LISTS,
    get_exclusion_entries,
    build_exclusion_source,
)
from lendgate.operators.features import build_decision_features, require_inputs
from lendgate.operators.joins import lookup
from lendgate.operators.rules import eligibility_rules, with_rule_results
from lendgate.periods import Period
from lendgate.policy import AS_OF, BureauPolicy, EligibilityPolicy
from lendgate.sources.schemas import BUREAU_AMOUNT_COLUMNS
from lendgate.sources.tables import Data, Tables


def campaign_funnel(
    spark: SparkSession,
    data: Data,
    policy: EligibilityPolicy = EligibilityPolicy(),
    bureau_policy: BureauPolicy = BureauPolicy(),
) -> DataFrame:
    """Count the agents who pass each stage of the offer funnel, per branch.

    ``awaiting_approval`` counts cleared agents for whom the credit team has not yet set a limit.
    """
    tables = Tables.of(spark, data)
    approval_source = FeatureSource(
        tables["approvals"].selectExpr("urn", "true AS approval"),
        {"approved": "max(approval)"},
    )
    agents = with_rule_results(
        build_decision_features(tables, policy, approval_source),
        eligibility_rules(policy),
    )
    outcomes = bureau.evaluate_applicants(tables["bureau_extract"], bureau_policy)
    return (
        lookup(
            agents.withColumnRenamed("eligible", "passes"), outcomes, "mobile_number"
        )
        .groupBy("branch_code")
        .agg(
            *aliased_columns(
                agents="count(*)",
                eligible="count_if(passes)",
                with_bureau_record="count_if(passes AND outcome IS NOT NULL)",
                cleared="count_if(passes AND outcome = 'pass')",
                offered="count_if(passes AND outcome = 'pass' AND approved)",
                awaiting_approval="cleared - offered",
                offered_share=safe_divide("offered", "agents"),
            )
        )
    )


def missed_bureau_matches(
    spark: SparkSession, data: Data, policy: BureauPolicy = BureauPolicy()
) -> DataFrame:
    """Find candidates with bureau lines that fail to match only because of mobile number formatting.

    Screening joins on the exact number, so a prefix or hyphen can reject a creditworthy candidate
    or pass one whose debts are recorded under another format. ``cleaned_outcome`` is the outcome
    over all lines that match the normalized number.
    """
    tables = Tables.of(spark, data)
    extract = tables["bureau_extract"]
    normalized_extract = extract.select(
        *BUREAU_AMOUNT_COLUMNS,
        *aliased_columns(applicant_id=cleaned_mobile("applicant_id")),
    )
    normalized_outcomes = bureau.evaluate_applicants(
        normalized_extract, policy
    ).selectExpr(
        "mobile_number AS cleaned_mobile",
        "bureau_lines AS cleaned_lines",
        "outcome AS cleaned_outcome",
    )
    decisions = bureau.with_bureau_outcome(
        tables["candidates"].select("row_no", "mobile_number"), extract, policy
    )
    decisions = decisions.select(
        "*", *aliased_columns(cleaned_mobile=cleaned_mobile("mobile_number"))
    )
    return lookup(decisions, normalized_outcomes, "cleaned_mobile", "inner").filter(
        "cleaned_lines > bureau_lines"
    )


def repeated_bureau_lines_impact(
    spark: SparkSession, data: Data, policy: BureauPolicy = BureauPolicy()
) -> DataFrame:
    """Report applicants with duplicate bureau lines and whether deduplication changes their outcome.

    Lines are duplicates if applicant, lender and all five raw amounts match exactly. Screening does
    not deduplicate, so one old write-off of 3000 delivered twice disqualifies the applicant.
    """
    lines = Tables.of(spark, data)["bureau_extract"].select(
        "applicant_id", "lender", *BUREAU_AMOUNT_COLUMNS
    )
    deduplicated_outcomes = bureau.evaluate_applicants(
        lines.distinct(), policy
    ).selectExpr(
        "mobile_number", "bureau_lines AS distinct_lines", "outcome AS true_outcome"
    )
    return (
        bureau.evaluate_applicants(lines, policy)
        .join(deduplicated_outcomes, "mobile_number")
        .filter("bureau_lines > distinct_lines")
        .selectExpr(
            "mobile_number AS applicant_id",
            "bureau_lines - distinct_lines AS extra_lines",
            "outcome AS counted_outcome",
            "true_outcome",
            "(outcome = 'pass') != (true_outcome = 'pass') AS verdict_changes",
        )
    )


def topup_objections(spark: SparkSession, data: Data, as_of: date = AS_OF) -> DataFrame:
    """List risk flags from the lender's own records for each loan proposed for a top-up.

    Pricing quotes every listed loan without applying these checks. Returns one row per loan and
    ``objection``: ``not_in_dump``, ``closed``, ``overdue``, ``matured`` or an exclusion list name.
    """
    tables = Tables.of(spark, data)
    require_inputs(
        tables,
        ("topup_loans", "loan_snapshots", *EXCLUSION_LISTS.values()),
        [Period(as_of)],
    )
    snapshot = loans.filter_snapshot_dates(tables["loan_snapshots"], [as_of])
    loan_statuses = snapshot.select(
        "loan_id", "snapshot_date", "account_status", "overdue_days"
    ).distinct()
    topup_loans = tables["topup_loans"].join(loan_statuses, "loan_id", "left")
    enriched_loans = with_facts(
        topup_loans, build_exclusion_source(get_exclusion_entries(tables))
    )
    checks = {
        "not_in_dump": "snapshot_date IS NULL",
        "closed": is_closed(),
        "overdue": "overdue_days > 0",
        "matured": f"maturity_date <= {literal(as_of)}",
        **{name: f"{name} = 'Yes'" for name in EXCLUSION_LISTS},
    }
    return enriched_loans.selectExpr(
        "loan_id", "urn", f"explode({matching_labels(checks)}) AS objection"
    )
