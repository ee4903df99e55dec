"""Physical plan properties that only matter at scale and cannot be verified from query results."""

import re

import pytest

from lendgate import EligibilityPolicy, Tables
from lendgate.operators import bureau
from lendgate.operators.features import (
    build_point_in_time_features,
    build_decision_features,
    build_full_features,
)
from lendgate.plans import (
    data_quality,
    estimates,
    exclusions,
    offer_book,
    policy_analysis,
    portfolio,
    sales_reports,
    topups,
)
from tests.comparison import physical_plan
from tests.made_up import DUMP_DATES

# Make Spark plan the small test tables as if they were many gigabytes in size.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_scanned_tables(plan: str) -> list[str]:
    return sorted(re.findall(r"Location: .*/(\w+)\.parquet", plan))


def test_features_scan_each_source_once_and_join_twice(spark, sample_data):
    plan = physical_plan(
        build_full_features(Tables(spark, sample_data), EligibilityPolicy())
    )
    assert len(get_scanned_tables(plan)) == len(set(get_scanned_tables(plan))) == 7
    assert plan.count("Join type") == 2
    assert "remarks" not in plan and "sold_at" not in plan


def test_multiple_as_of_dates_add_no_scans_or_joins(spark, sample_data):
    plan = physical_plan(
        build_point_in_time_features(
            Tables(spark, sample_data), EligibilityPolicy(), DUMP_DATES[-10:]
        )
    )
    assert len(get_scanned_tables(plan)) == 6
    assert plan.count("Join type") == 2


def test_month_and_snapshot_filters_are_pushed_down(spark, sample_data):
    plan = physical_plan(
        build_decision_features(Tables(spark, sample_data), EligibilityPolicy())
    )
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    assert "In(month_label" in pushed_filters and "In(snapshot_date" in pushed_filters


@pytest.mark.parametrize(
    ("job", "steps"),
    [
        (exclusions.linked_agent_groups, {"edges", "stars-0"}),
        (exclusions.exclusion_link_distance, {"holders", "labels-0", "length-1"}),
    ],
)
def test_skew_join_splits_hot_key_partition(
    spark, settings, written_plans, sample_data, job, steps
):
    # AQE splits a skewed partition by map task, so materialized steps must span multiple files.
    settings(
        LARGE_TABLE_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    agents_df = spark.range(4000, 34_000, numPartitions=8).selectExpr(
        "id AS user_key",
        *(f"'' AS {name}" for name in ("branch_name", "branch_code")),
        "if(id % 3 = 0, '9000000000', NULL) AS user_mob",
        "TIMESTAMP_NTZ '2022-01-01' AS approved_on",
        "string(id DIV 3) AS urn",
    )
    exclusion_list_df = spark.sql("SELECT '2000' AS urn")
    assert (
        job(
            spark,
            Tables(spark, sample_data, agents=agents_df, dls_list=exclusion_list_df),
        ).count()
        > 29_990
    )
    assert steps <= {
        path.rpartition("/")[2] for path, plan in written_plans if "skew=true" in plan
    }


def test_candidate_keys_are_broadcast_only_below_threshold(
    spark, settings, sample_data
):
    assert "Broadcast" in physical_plan(
        estimates.approx_dominant_keys(spark, sample_data)
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "10"})
    assert "Broadcast" not in physical_plan(
        estimates.approx_dominant_keys(spark, sample_data)
    )


def test_applicant_totals_are_partially_aggregated_before_shuffle(spark, sample_data):
    plan = physical_plan(
        bureau.get_valid_applicant_totals(Tables(spark, sample_data)["bureau_extract"])
    )
    assert "partial_sum" in plan and "remarks" not in plan


def test_top_agents_apply_window_group_limit_before_shuffle(spark, sample_data):
    plan = physical_plan(sales_reports.top_agents_per_branch(spark, sample_data))
    assert re.search(r"row_number\(\), 10, Partial", plan)


@pytest.mark.parametrize(
    "job", [topups.topup_repayment_schedule, topups.topup_effective_rate]
)
def test_pricing_does_not_shuffle(spark, sample_data, job):
    assert "Exchange" not in physical_plan(job(spark, sample_data))


@pytest.mark.parametrize(
    "job",
    [
        data_quality.join_key_audit,
        offer_book.offer_asof_dpd,
        offer_book.offer_exposure,
        offer_book.offer_takeup,
        policy_analysis.policy_threshold_sweep,
        policy_analysis.rule_overlap,
        portfolio.dpd_projection,
        portfolio.writeoff_vintage_curves,
        sales_reports.rolling_gtv,
    ],
)
def test_plan_has_no_cartesian_join_single_partition_or_python_udf(
    spark, sample_data, job
):
    plan = physical_plan(job(spark, sample_data))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|EvalPython", plan)
