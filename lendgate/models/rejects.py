"""Reject inference: estimate rejected agents' bad rates to find eligibility rules that can be relaxed."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from lendgate.functions.accounts import BAD_DPD
from lendgate.functions.amounts import safe_divide
from lendgate.functions.expressions import any_of, columns, literal, aliased_columns
from lendgate.models.fitting import (
    feature_values,
    fit_classifier,
    log_scale,
    with_probabilities,
)
from lendgate.operators import loans
from lendgate.operators.customers import FeatureSource
from lendgate.operators.exclusions import (
    EXCLUSION_LISTS,
    filter_known_as_of,
    get_exclusion_entries,
)
from lendgate.operators.features import build_decision_features
from lendgate.operators.rules import eligibility_rules, with_rule_results
from lendgate.policy import EligibilityPolicy
from lendgate.sources.folders import materialize, scratch_table
from lendgate.sources.tables import Data, Tables

# Cap on the inverse propensity weight of an observed agent.
MAX_WEIGHT = 20

# Prior strength of the model's prediction, as a pseudo-count against a segment's observed defaults.
PRIOR_DEFAULTS = 5

# Z-score for a one-sided 95% confidence bound.
CONFIDENCE_Z = 1.645


def reject_inference(
    spark: SparkSession,
    data: Data,
    policy: EligibilityPolicy = EligibilityPolicy(as_of=date(2023, 6, 30)),
    tolerance: float = 0.02,
) -> DataFrame:
    """For each rule, estimate the bad rate of agents rejected by that rule alone.

    Outcomes are observed only for agents who held a loan after the as-of date, which introduces
    selection bias. A propensity model therefore reweights those agents to represent the full cohort.
    An outcome model trained on the weighted sample then scores every agent as if they had received
    an offer, and each segment's estimate is calibrated against its observed outcomes, if any. This
    assumes that selection depends only on the features (outcomes are missing at random).

    Returns one row per ``segment``: ``accepted``, a rule name, or ``several_rules``. A rule is
    ``relaxable`` if ``bad_rate_bound``, which is higher for small samples, exceeds the accepted
    segment's rate by no more than ``tolerance``.
    """
    features = _build_feature_expressions(policy)
    with scratch_table(
        _build_population(Tables.of(spark, data), policy, features)
    ) as agents:
        propensity_model = fit_classifier(
            agents, list(features), "went_bad IS NOT NULL"
        )
        observed_df = with_probabilities(
            agents.filter("went_bad IS NOT NULL"), propensity_model
        )
        inverse_propensity = f"1 / greatest(chances[1], 1 / {MAX_WEIGHT})"
        outcome_model = fit_classifier(
            observed_df, list(features), "went_bad", weight=inverse_propensity
        )
        segments_df = materialize(_estimate_segment_rates(agents, outcome_model))
    (accepted_bad_rate,) = (
        segments_df.filter("segment = 'accepted'")
        .selectExpr("max(inferred_bad_rate)")
        .first()
    )
    baseline = f"double({literal(accepted_bad_rate)})"
    is_single_rule = "segment NOT IN ('accepted', 'several_rules')"
    return segments_df.select(
        "*",
        *aliased_columns(
            bad_rate_bound=_wilson_upper_bound("inferred_bad_rate", "observed"),
            relative_risk=safe_divide("inferred_bad_rate", baseline),
            relaxable=f"({is_single_rule} AND bad_rate_bound <= {baseline} + {literal(tolerance)}) IS TRUE",
        ),
    )


def _build_feature_expressions(policy: EligibilityPolicy) -> dict[str, str]:
    return {
        "was_offered": "offered",
        "tenure": log_scale(f"datediff({literal(policy.as_of)}, onboard_date)"),
        "sales_size": log_scale("gtv_avg"),
        "live_loans": log_scale("live_accounts"),
        "repaid_loans": log_scale("closed_loans"),
        "instalments_paid": log_scale("min_emi_paid"),
        "is_overdue": "dpd_m0 > 0",
        "days_overdue": log_scale("dpd_m0"),
        "was_overdue": any_of(
            f"{name} > 0" for name in loans.dpd_columns(policy.window_months)
        ),
        "worst_days": log_scale("max_overdue_days"),
        **{f"on_{name}": f"{name} = 'Yes'" for name in EXCLUSION_LISTS},
    }


def _build_population(
    tables: Tables, policy: EligibilityPolicy, features: dict[str, str]
) -> DataFrame:
    """Return each cohort agent's segment and features on the as-of date, with their subsequent outcome."""
    later_offers_df = tables["offer_history"].filter(
        f"start_date > {literal(policy.as_of)}"
    )
    agents = build_decision_features(
        tables,
        policy,
        loans.history_facts(tables["loan_history"], policy.as_of),
        loans.outcome_facts(tables["loan_snapshots"], after=policy.as_of),
        FeatureSource(
            later_offers_df.selectExpr("urn", "true AS offer"),
            {"offered": "bool_or(offer)"},
        ),
        entries=filter_known_as_of(get_exclusion_entries(tables), policy.as_of),
    )
    segment_expr = "CASE size(failed) WHEN 0 THEN 'accepted' WHEN 1 THEN failed[0] ELSE 'several_rules' END"
    return with_rule_results(agents, eligibility_rules(policy)).select(
        *aliased_columns(segment=segment_expr, went_bad=f"later_dpd > {BAD_DPD}"),
        *feature_values(features),
    )


def _estimate_segment_rates(agents: DataFrame, outcome: PipelineModel) -> DataFrame:
    """Predict each segment's bad rate given an offer, scaled by its smoothed observed-to-expected ratio."""
    scored_df = with_probabilities(agents, outcome).withColumnRenamed(
        "chances", "actual_chances"
    )
    counterfactual_df = with_probabilities(
        scored_df.withColumns(columns(was_offered="1D")), outcome
    )
    expected_defaults = (
        "coalesce(sum(actual_chances[1]) FILTER (WHERE went_bad IS NOT NULL), 0)"
    )
    calibration_factor = f"(count_if(went_bad) + {PRIOR_DEFAULTS}) / ({expected_defaults} + {PRIOR_DEFAULTS})"
    return counterfactual_df.groupBy("segment").agg(
        *aliased_columns(
            agents="count(*)",
            observed="count(went_bad)",
            observed_bad_rate="avg(int(went_bad))",
            inferred_bad_rate=f"least(avg(chances[1]) * {calibration_factor}, 1)",
        )
    )


def _wilson_upper_bound(rate: str, sample_size: str) -> str:
    """Return an expression for the Wilson score interval's upper bound, which is 1 for an empty sample."""
    z = literal(CONFIDENCE_Z)
    margin = f"{z} * sqrt({sample_size} * {rate} * (1 - {rate}) + {z} * {z} / 4)"
    return f"({sample_size} * {rate} + {z} * {z} / 2 + {margin}) / ({sample_size} + {z} * {z})"
