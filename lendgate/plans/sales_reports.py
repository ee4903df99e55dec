"""Reports on sales value (GTV), the main input of the credit policy."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from lendgate.functions.amounts import MONEY_TOTAL, grand_total, safe_divide
from lendgate.functions.dates import calendar_months_between, matches_month_label
from lendgate.functions.expressions import (
    array_of,
    literal,
    aliased_columns,
    map_lookup,
)
from lendgate.operators import sales
from lendgate.operators.cohort import filter_to_cohort
from lendgate.operators.joins import create_literal_df, lookup, union_by_name
from lendgate.operators.ranking import exact_quantiles
from lendgate.periods import month_end, trailing_periods
from lendgate.policy import EligibilityPolicy
from lendgate.sources.folders import materialize
from lendgate.sources.tables import Data, Tables


def rolling_gtv(
    spark: SparkSession, data: Data, policy: EligibilityPolicy = EligibilityPolicy()
) -> DataFrame:
    """Check each seller's rolling GTV against the threshold, monthly from first sale to the as-of month.

    Months without sales are zero-filled. ``ok_streak`` counts consecutive passing months.
    """
    as_of_month = literal(policy.periods[0].start)
    window_spec = "PARTITION BY user_key ORDER BY sales_month"
    monthly_df = sales.monthly_totals(Tables.of(spark, data)["agent_sales"])
    gap_end_expr = f"coalesce(add_months(lead(sales_month) OVER ({window_spec}), -1), {as_of_month})"
    gap_filled_df = (
        monthly_df.filter(f"sales_month <= {as_of_month}")
        .selectExpr(
            "user_key",
            "gtv",
            "sales_month AS sold_in",
            f"{gap_end_expr} AS quiet_until",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, {calendar_months_between('sold_in', 'quiet_until')})) AS gap",
        )
        .selectExpr(
            "user_key",
            "add_months(sold_in, gap) AS sales_month",
            "if(gap = 0, gtv, 0) AS gtv",
        )
    )
    rolling_df = gap_filled_df.select(
        "*",
        *aliased_columns(
            window_gtv=f"sum(gtv) OVER ({window_spec} ROWS {policy.window_months - 1} PRECEDING)",
            month_no=f"row_number() OVER ({window_spec})",
        ),
    )
    last_failure_expr = f"max(if(gtv_ok = 'Yes', 0, month_no)) OVER ({window_spec})"
    return sales.with_gtv_threshold_flag(rolling_df, "window_gtv", policy).selectExpr(
        *gap_filled_df.columns,
        "gtv_avg",
        "gtv_ok",
        f"month_no - {last_failure_expr} AS ok_streak",
    )


def gtv_spike_check(
    spark: SparkSession,
    data: Data,
    policy: EligibilityPolicy = EligibilityPolicy(),
    usual_months: int = 6,
) -> DataFrame:
    """Find sellers who meet the GTV threshold only because of a spike in the as-of month.

    ``october_gtv`` is the total for the as-of month (October by default), and ``usual_gtv`` is
    the median of the preceding ``usual_months`` months.
    """
    periods = trailing_periods(
        policy.as_of, max(usual_months + 1, policy.window_months)
    )
    recent_sales_df = sales.filter_to_window(
        Tables.of(spark, data)["agent_sales"], periods
    )
    gtv_columns = [sales.gtv_column(period) for period in periods]
    baseline_columns = gtv_columns[1 : usual_months + 1]
    stats_df = sales.period_totals(recent_sales_df, periods).select(
        "user_key",
        *aliased_columns(
            window_gtv=f"cast({' + '.join(gtv_columns[: policy.window_months])} AS {MONEY_TOTAL})",
            october_gtv=gtv_columns[0],
            ordered=f"sort_array({array_of(baseline_columns)})",
            median=f"(ordered[{(usual_months - 1) // 2}] + ordered[{usual_months // 2}]) / 2",
            selling_months=" + ".join(f"int({name} > 0)" for name in baseline_columns),
        ),
    )
    threshold = literal(policy.min_window_gtv)
    spike_condition = (
        f"window_gtv >= {threshold} AND window_gtv - october_gtv + median < {threshold}"
    )
    return stats_df.filter(spike_condition).selectExpr(
        "user_key",
        "window_gtv",
        "october_gtv",
        "double(median) AS usual_gtv",
        "selling_months",
    )


def top_agents_per_branch(
    spark: SparkSession,
    data: Data,
    policy: EligibilityPolicy = EligibilityPolicy(),
    top: int = 10,
) -> DataFrame:
    """Return each branch's top cohort agents by window GTV, with their share of the branch total."""
    tables = Tables.of(spark, data)
    totals_df = sales.window_totals(tables["agent_sales"], policy.periods).filter(
        "window_gtv > 0"
    )
    sellers_df = (
        filter_to_cohort(tables["agents"], policy)
        .select("user_key", "branch_code")
        .join(totals_df, "user_key")
    )
    # Spark pushes the row_number limit into each task before the shuffle, so even the largest
    # branch shuffles only a few rows per task.
    rank_expr = "row_number() OVER (PARTITION BY branch_code ORDER BY window_gtv DESC, user_key)"
    top_agents_df = sellers_df.select(
        "*", *aliased_columns(branch_rank=rank_expr)
    ).filter(f"branch_rank <= {top}")
    branch_totals_df = sellers_df.groupBy("branch_code").agg(
        *aliased_columns(branch_gtv="sum(window_gtv)")
    )
    return lookup(
        top_agents_df, branch_totals_df, "branch_code", nulls_match=True
    ).select(
        *("branch_code", "branch_rank", "user_key", "window_gtv"),
        *aliased_columns(branch_share=safe_divide("window_gtv", "branch_gtv")),
    )


def onboarding_cohort_activity(
    spark: SparkSession, data: Data, policy: EligibilityPolicy = EligibilityPolicy()
) -> DataFrame:
    """Count active agents and those meeting the monthly GTV threshold, by onboarding cohort and month."""
    tables = Tables.of(spark, data)
    cohort_df = filter_to_cohort(tables["agents"], policy).selectExpr(
        "user_key", "trunc(date(approved_on), 'month') AS onboard_month"
    )
    activity_df = (
        cohort_df.join(sales.monthly_totals(tables["agent_sales"]), "user_key")
        .groupBy(
            "onboard_month",
            *aliased_columns(
                months_since=calendar_months_between("onboard_month", "sales_month")
            ),
        )
        .agg(
            *aliased_columns(
                active_agents="count(*)",
                threshold_agents=f"count_if(gtv >= {literal(policy.min_monthly_gtv)})",
                gtv=grand_total("gtv"),
            )
        )
    )
    cohort_age_expr = calendar_months_between("onboard_month", literal(policy.as_of))
    month_spine_df = (
        cohort_df.groupBy("onboard_month")
        .agg(*aliased_columns(agents="count(*)"))
        .selectExpr(
            "onboard_month",
            f"explode(sequence(0, {cohort_age_expr})) AS months_since",
            "agents",
        )
    )
    return month_spine_df.join(
        activity_df, ["onboard_month", "months_since"], "left"
    ).fillna(0)


def gtv_drift(
    spark: SparkSession,
    data: Data,
    policy: EligibilityPolicy = EligibilityPolicy(),
    months_back: int = 6,
    bins: int = 10,
) -> DataFrame:
    """Measure drift in the distribution of seller GTV between a baseline window and the current one.

    Bin edges are exact quantiles of the baseline totals. The ``stability_term`` values sum to the
    population stability index (PSI). The result is empty if either window has no sellers.
    """
    baseline_periods = trailing_periods(
        month_end(policy.as_of, -months_back), policy.window_months
    )
    totals_df = materialize(
        sales.filter_to_window(
            Tables.of(spark, data)["agent_sales"], [*baseline_periods, *policy.periods]
        )
        .groupBy("user_key")
        .agg(
            *aliased_columns(
                baseline_gtv=f"sum(coalesce(amount, 0)) FILTER (WHERE {matches_month_label(baseline_periods)})",
                current_gtv=f"sum(coalesce(amount, 0)) FILTER (WHERE {matches_month_label(policy.periods)})",
            )
        )
        .drop("user_key")
    )
    population_sizes = totals_df.selectExpr(
        "count(baseline_gtv)", "count(current_gtv)"
    ).first()
    probabilities = [Fraction(index, bins) for index in range(1, bins)]
    bin_edges = exact_quantiles(
        totals_df.filter("baseline_gtv IS NOT NULL"), "baseline_gtv", probabilities
    )

    baseline_share, current_share = (
        f"nullif({safe_divide(count_column, literal(size))}, 0)"
        for count_column, size in zip(
            ("baseline_agents", "current_agents"), population_sizes
        )
    )
    psi_term_expr = (
        f"({current_share} - {baseline_share}) * ln({current_share} / {baseline_share})"
    )
    report_df = _bin_counts(totals_df, bin_edges).select(
        "*", *aliased_columns(stability_term=psi_term_expr)
    )
    return report_df if all(population_sizes) else report_df.limit(0)


def _bin_counts(totals: DataFrame, bin_edges: Sequence[Decimal]) -> DataFrame:
    """Count the baseline and current totals in each bin, including empty bins."""
    upper_bounds = dict(enumerate([*bin_edges, None], start=1))
    above_edge_exprs = [f"int(gtv > {literal(edge)})" for edge in bin_edges]
    binned_df = (
        totals.unpivot([], totals.columns, "population", "gtv")
        .filter("gtv IS NOT NULL")
        .select(
            "population", *aliased_columns(bin=" + ".join(["1", *above_edge_exprs]))
        )
    )
    all_bins_df = create_literal_df(
        totals.sparkSession, ({"bin": bin_number} for bin_number in upper_bounds)
    )
    return (
        union_by_name([binned_df, all_bins_df])
        .groupBy("bin")
        .agg(
            *aliased_columns(
                upper_cut=f"cast({map_lookup('bin', upper_bounds)} AS {MONEY_TOTAL})",
                baseline_agents="count_if(population = 'baseline_gtv')",
                current_agents="count_if(population = 'current_gtv')",
            )
        )
    )
