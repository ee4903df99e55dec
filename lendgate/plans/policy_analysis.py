"""Impact and what-if analysis of the eligibility rules on the cohort.

Reports with a fixed set of rows first aggregate the cohort to counts per combination of rule results.
Only those few hundred rows are then cross joined with each rule, rule pair or policy variant.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame, SparkSession

from lendgate.functions.amounts import MONEY_TOTAL, grand_total, safe_divide, total
from lendgate.functions.expressions import (
    Value,
    all_of,
    literal,
    inline_literal_rows,
    aliased_columns,
    map_lookup,
)
from lendgate.operators.features import build_decision_features
from lendgate.operators.joins import create_literal_df, union_by_name
from lendgate.operators.ranking import stratified_sample
from lendgate.operators.rules import (
    eligibility_rules,
    filter_by_rules,
    with_rule_results,
)
from lendgate.policy import EligibilityPolicy, tenure_days
from lendgate.sources.folders import materialize, resolve_output_folder
from lendgate.sources.tables import Data, Tables


@dataclass(frozen=True)
class ThresholdGrid:
    """Candidate values for each threshold. Each combination defines one policy variant."""

    min_days: tuple[int, ...] = (tenure_days(3), tenure_days(6))
    min_gtv: tuple[int, ...] = (15_000, 20_000, 25_000, 30_000, 40_000)
    min_emi: tuple[int, ...] = (6, 9, 12)
    max_overdue: tuple[int, ...] = (0, 30, 60)


def rejection_reasons(
    spark: SparkSession,
    data: Data,
    policy: EligibilityPolicy = EligibilityPolicy(),
    out_dir: str | None = None,
) -> DataFrame:
    """Return each cohort agent's eligibility decision and failed rules. Writes ``decisions``."""
    decisions = _evaluate_eligibility(spark, data, policy).select(
        "user_key",
        "eligible",
        *aliased_columns(
            failed_count="size(failed)",
            first_failed="get(failed, 0)",
            failed_rules="array_join(failed, ',')",
        ),
    )
    return (resolve_output_folder(spark, out_dir) / "decisions").save(decisions)


def eligibility_funnel(
    spark: SparkSession, data: Data, policy: EligibilityPolicy = EligibilityPolicy()
) -> DataFrame:
    """Count the agents removed as each rule is applied in order, and the total failing each rule."""
    rules = eligibility_rules(policy)
    steps = [{"step": 0, "rule_name": "cohort", "own": 0, "earlier": 0}] + [
        {
            "step": index + 1,
            "rule_name": name,
            "own": 1 << index,
            "earlier": (1 << index) - 1,
        }
        for index, name in enumerate(rules)
    ]
    mask_counts = _count_by_failure_mask(
        build_decision_features(Tables.of(spark, data), policy), rules.values()
    )
    return _count_agents_per_case(
        mask_counts,
        steps,
        keys=["step", "rule_name"],
        remaining="failed & (earlier | own) = 0",
        removed="failed & earlier = 0 AND failed & own != 0",
        failing="failed & own != 0",
    )


def rule_overlap(
    spark: SparkSession, data: Data, policy: EligibilityPolicy = EligibilityPolicy()
) -> DataFrame:
    """For each rule pair, count agents who fail both and those who become eligible if both are dropped."""
    rules = eligibility_rules(policy)
    rule_bits = {name: 1 << index for index, name in enumerate(rules)}
    pairs = [
        {
            "rule_a": rule_a,
            "rule_b": rule_b,
            "pair": rule_bits[rule_a] | rule_bits[rule_b],
        }
        for rule_a, rule_b in combinations_with_replacement(rules, 2)
    ]
    mask_counts = _count_by_failure_mask(
        build_decision_features(Tables.of(spark, data), policy), rules.values()
    )
    return _count_agents_per_case(
        mask_counts,
        pairs,
        keys=["rule_a", "rule_b"],
        both_fail="failed & pair = pair",
        gained_if_dropped="failed != 0 AND failed & ~pair = 0",
    )


def policy_threshold_sweep(
    spark: SparkSession,
    data: Data,
    policy: EligibilityPolicy = EligibilityPolicy(),
    grid: ThresholdGrid = ThresholdGrid(),
) -> DataFrame:
    """Count eligible agents for each policy variant, with gains and losses against the baseline."""
    # Variants share most conditions, so each distinct condition is evaluated once and stored as one bit.
    condition_bits: dict[str, int] = {}

    def build_policy_mask(variant: EligibilityPolicy) -> int:
        gtv_condition = f"(window_gtv >= {literal(variant.min_window_gtv)}) IS TRUE"
        conditions = {**eligibility_rules(variant), "gtv": gtv_condition}.values()
        return sum(
            condition_bits.setdefault(condition, 1 << len(condition_bits))
            for condition in conditions
        )

    baseline_mask = build_policy_mask(policy)
    variants = []
    for days, gtv, emi, overdue in product(
        grid.min_days, grid.min_gtv, grid.min_emi, grid.max_overdue
    ):
        variant = replace(
            policy,
            min_tenure_days=days,
            min_monthly_gtv=gtv,
            min_emi_paid=emi,
            max_overdue_days=overdue,
        )
        thresholds = {
            "min_days": days,
            "min_gtv": gtv,
            "min_emi": emi,
            "max_overdue": overdue,
        }
        variants.append({**thresholds, "needed": build_policy_mask(variant)})

    mask_counts = _count_by_failure_mask(
        build_decision_features(Tables.of(spark, data), policy), condition_bits
    )
    return _count_agents_per_case(
        mask_counts,
        variants,
        keys=["min_days", "min_gtv", "min_emi", "max_overdue"],
        eligible="failed & needed = 0",
        gained=f"failed & needed = 0 AND failed & {baseline_mask} != 0",
        lost=f"failed & needed != 0 AND failed & {baseline_mask} = 0",
    )


def near_miss_agents(
    spark: SparkSession, data: Data, policy: EligibilityPolicy = EligibilityPolicy()
) -> DataFrame:
    """List agents who pass all credit rules but fail on tenure or GTV, with the shortfall for each."""
    credit_rules = dict(eligibility_rules(policy))
    near_miss_conditions = [credit_rules.pop("vintage"), credit_rules.pop("gtv")]
    credit_eligible = filter_by_rules(
        build_decision_features(Tables.of(spark, data), policy), credit_rules
    )
    tenure_shortfall = (
        f"{policy.min_tenure_days} - datediff({literal(policy.as_of)}, onboard_date)"
    )
    gtv_shortfall = f"{literal(policy.min_window_gtv)} - coalesce(window_gtv, 0)"
    return credit_eligible.filter(f"NOT {all_of(near_miss_conditions)}").select(
        "user_key",
        "branch_code",
        *aliased_columns(
            days_to_wait=f"greatest({tenure_shortfall}, 0)",
            gtv_shortfall=f"cast(greatest({gtv_shortfall}, 0) AS {MONEY_TOTAL})",
        ),
    )


def branch_eligibility_rollup(
    spark: SparkSession, data: Data, policy: EligibilityPolicy = EligibilityPolicy()
) -> DataFrame:
    """Report eligibility by branch and onboarding year, with subtotals and a grand total.

    ``grain`` distinguishes the null in a subtotal row from a missing branch code.
    """
    decisions = _evaluate_eligibility(spark, data, policy).selectExpr(
        "branch_code",
        "year(onboard_date) AS onboard_year",
        "eligible AS passes",
        "window_gtv",
    )
    grains = {0b00: "branch_year", 0b01: "branch", 0b10: "year", 0b11: "all"}
    measures = {
        "agents": "count(*)",
        "eligible": "count_if(passes)",
        "eligible_share": safe_divide("count_if(passes)", "count(*)"),
        "eligible_gtv": grand_total("window_gtv", where="passes"),
    }
    return (
        decisions.cube("branch_code", "onboard_year")
        .agg(*aliased_columns(grain=map_lookup("grouping_id()", grains), **measures))
        .select("grain", "branch_code", "onboard_year", *measures)
    )


def decision_audit_sample(
    spark: SparkSession,
    data: Data,
    policy: EligibilityPolicy = EligibilityPolicy(),
    one_in: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Draw a deterministic audit sample of agents, stratified by branch and eligibility decision."""
    decisions = _evaluate_eligibility(spark, data, policy).select(
        "user_key", "branch_code", "eligible"
    )
    strata = ["branch_code", "eligible"]
    return stratified_sample(materialize(decisions), strata, "user_key", one_in, seed)


def _evaluate_eligibility(
    spark: SparkSession, data: Data, policy: EligibilityPolicy
) -> DataFrame:
    features = build_decision_features(Tables.of(spark, data), policy)
    return with_rule_results(features, eligibility_rules(policy))


def _count_by_failure_mask(features: DataFrame, conditions: Iterable[str]) -> DataFrame:
    """Count agents per ``failed`` bitmask, where bit n is set if condition n is false or null."""
    bit_exprs = [
        f"if({condition}, 0L, {1 << index}L)"
        for index, condition in enumerate(conditions)
    ]
    if len(bit_exprs) > 63:
        raise ValueError("at most 63 distinct conditions can be compared in one report")
    return features.groupBy(*aliased_columns(failed=" + ".join(bit_exprs))).agg(
        *aliased_columns(agents="count(*)")
    )


def _count_agents_per_case(
    mask_counts: DataFrame,
    cases: Iterable[Mapping[str, Value]],
    keys: Sequence[str],
    **predicates: str,
) -> DataFrame:
    """Count agents matching each predicate, returning one row per case even for an empty cohort."""
    padded = union_by_name(
        [
            mask_counts,
            create_literal_df(mask_counts.sparkSession, [{"failed": 0, "agents": 0}]),
        ]
    )
    measures = {
        name: total("agents", where=predicate) for name, predicate in predicates.items()
    }
    return (
        padded.selectExpr("*", inline_literal_rows(cases))
        .groupBy(*keys)
        .agg(*aliased_columns(**measures))
    )
