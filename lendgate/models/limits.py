"""Predict credit limits for cleared agents, replacing the manual approval sheet."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendgate.functions.amounts import MONEY
from lendgate.functions.expressions import all_of, array_of, literal, aliased_columns
from lendgate.models.fitting import feature_values, fit_regression, log_scale
from lendgate.operators import bureau, loans
from lendgate.operators.cohort import is_in_cohort
from lendgate.operators.customers import FeatureSource, with_facts
from lendgate.operators.exclusions import get_exclusion_entries, build_exclusion_source
from lendgate.operators.features import DECISION_TABLES, require_inputs
from lendgate.operators.joins import lookup
from lendgate.operators.offers import STANDARD_MINIMUM
from lendgate.operators.rules import bureau_rules, eligibility_rules
from lendgate.operators.sales import filter_to_window, monthly_totals, with_window_gtv
from lendgate.periods import trailing_periods
from lendgate.policy import BureauPolicy, EligibilityPolicy
from lendgate.session import run_concurrently
from lendgate.sources.folders import materialize, resolve_output_folder
from lendgate.sources.schemas import SCHEMAS
from lendgate.sources.tables import Data, Tables

# Lookback period for an agent's average sales value and frequency.
SALES_LOOKBACK_MONTHS = 12

FEATURES = {
    "sales_size": log_scale("gtv_avg"),
    "is_selling": "gtv_avg > 0",
    "usual_sales_size": log_scale("gtv_per_month"),
    "sales_frequency": log_scale("sales_per_month"),
    "has_sold": "gtv_per_month > 0",
    "instalment_size": log_scale("installment"),
    "debt_size": log_scale("outstanding"),
    "has_borrowed": "min_emi_paid IS NOT NULL",
    "instalments_paid": log_scale("min_emi_paid"),
    "worst_days": log_scale("max_overdue_days"),
}

IS_VALID_APPROVAL = f"""urn RLIKE {literal(r"^[0-9]+\z")}
    AND min_amount_approved > 0 AND max_amount_approved >= min_amount_approved"""

# Upper bound that keeps a rounded limit from overflowing the money type.
MAX_LIMIT = 1e15


@dataclass(frozen=True)
class LimitPolicy:
    """Settings for converting predictions into credit limits.

    Attributes:
        minimum: Minimum drawdown, capped at the agent's limit. Also the fallback limit when
            there are no approvals to train on.
        folds: Number of customer folds used for out-of-fold prediction.
        max_burden: Optional cap on total instalments as a fraction of monthly sales.
        tenure_months: Repayment term assumed for the new credit when checking ``max_burden``.
    """

    minimum: int = STANDARD_MINIMUM
    folds: int = 5
    max_burden: Decimal | None = None
    tenure_months: int = 6

    def __post_init__(self) -> None:
        if self.folds < 2:
            raise ValueError("held-out predictions need at least two folds")


def credit_limit_model(
    spark: SparkSession,
    data: Data,
    policy: EligibilityPolicy = EligibilityPolicy(),
    bureau_policy: BureauPolicy = BureauPolicy(),
    limits: LimitPolicy = LimitPolicy(),
    out_dir: str | None = None,
) -> DataFrame:
    """Assign maximum and minimum amounts to agents who pass the eligibility and bureau rules.

    ``predicted_max`` estimates the credit team's approved limit from sales, debt and repayment history.
    Every agent with a valid approval (``given_max``) is used for training and returned, ``cleared`` or
    not. Predictions are out-of-fold by urn, so the two columns can be compared without leakage.

    Writes the cleared agents' limits to ``approval_sheet``, ready for publishing. Limits that fail
    the ``max_burden`` affordability check are written to ``limits_for_review`` instead.
    """
    agents_df = materialize(
        _select_cleared_or_approved_agents(
            Tables.of(spark, data), policy, bureau_policy
        )
    )
    fold_expr = f"int(pmod(xxhash64(urn), {limits.folds}))"
    train_dfs = (
        agents_df.filter(f"given_max IS NOT NULL AND {fold_expr} != {fold}")
        for fold in range(limits.folds)
    )
    prediction_exprs = run_concurrently(
        spark, *(partial(_fit_limit, train_df, limits) for train_df in train_dfs)
    )
    limits_df = agents_df.select(
        "*",
        *aliased_columns(
            row_no="user_key",
            predicted_max=f"{array_of(prediction_exprs)}[{fold_expr}]",
            max_amount_approved=f"if(cleared, cast(bround(predicted_max) AS {MONEY}), NULL)",
            min_amount_approved=f"if(cleared, least(max_amount_approved, {limits.minimum}), NULL)",
        ),
    )
    output_folder = resolve_output_folder(spark, out_dir)
    affordable = _is_affordable(limits)
    schema = SCHEMAS["approvals"]
    run_concurrently(
        spark,
        lambda: (output_folder / "approval_sheet").write(
            limits_df.filter(f"cleared AND {affordable}").select(*schema)
        ),
        lambda: (output_folder / "limits_for_review").write(
            limits_df.filter(f"NOT {affordable}").select(*schema)
        ),
    )
    return limits_df.select(
        *("user_key", "urn", "branch_code", "cleared", "given_max", "predicted_max"),
        *("max_amount_approved", "min_amount_approved"),
    )


def _select_cleared_or_approved_agents(
    tables: Tables, policy: EligibilityPolicy, bureau_policy: BureauPolicy
) -> DataFrame:
    require_inputs(
        tables, (*DECISION_TABLES, "bureau_extract", "approvals"), policy.periods
    )
    bureau_totals_df = bureau.truncate_totals(
        bureau.get_valid_applicant_totals(tables["bureau_extract"])
    )
    rules = [
        is_in_cohort(policy),
        *eligibility_rules(policy).values(),
        *bureau_rules(bureau_policy).values(),
    ]
    return (
        tables["agents"]
        .selectExpr(
            "*", "date(approved_on) AS onboard_date", "user_mob AS applicant_id"
        )
        .transform(with_window_gtv, tables["agent_sales"], policy)
        .join(
            _average_monthly_sales(tables["agent_sales"], policy.as_of),
            "user_key",
            "left",
        )
        .transform(
            with_facts,
            loans.snapshot_facts(tables["loan_snapshots"], policy.periods),
            build_exclusion_source(get_exclusion_entries(tables)),
            FeatureSource(
                tables["approvals"].filter(IS_VALID_APPROVAL),
                {"given_max": "max_by(max_amount_approved, row_no)"},
            ),
        )
        .transform(lookup, bureau_totals_df, "applicant_id")
        .select(
            *("user_key", "urn", "branch_code", "gtv_avg", "installment", "given_max"),
            *aliased_columns(cleared=f"{all_of(rules)} IS TRUE"),
            *feature_values(FEATURES),
        )
        .filter("cleared OR given_max IS NOT NULL")
    )


def _average_monthly_sales(sales: DataFrame, as_of: date) -> DataFrame:
    """Return each seller's average monthly sales count and GTV, counting only months with sales."""
    monthly_df = monthly_totals(
        filter_to_window(sales, trailing_periods(as_of, SALES_LOOKBACK_MONTHS))
    )
    return monthly_df.groupBy("user_key").agg(
        *aliased_columns(sales_per_month="avg(sale_rows)", gtv_per_month="avg(gtv)")
    )


def _fit_limit(examples: DataFrame, limits: LimitPolicy) -> str:
    """Fit the limit model and return a SQL expression clipped to the range of the training labels."""
    lower_bound, upper_bound = examples.selectExpr(
        "double(min(given_max))", "double(max(given_max))"
    ).first()
    if lower_bound is None:
        return literal(float(limits.minimum))
    prediction_expr = (
        f"exp({fit_regression(examples, list(FEATURES), 'ln(given_max)')})"
    )
    lower_bound, upper_bound = (
        literal(min(max(bound, 1.0), MAX_LIMIT)) for bound in (lower_bound, upper_bound)
    )
    return f"least(greatest({prediction_expr}, {lower_bound}), {upper_bound})"


def _is_affordable(limits: LimitPolicy) -> str:
    if limits.max_burden is None:
        return "true"
    total_instalments = (
        f"greatest(installment, 0) + max_amount_approved / {limits.tenure_months}"
    )
    return f"({total_instalments} <= gtv_avg * {literal(limits.max_burden)})"
