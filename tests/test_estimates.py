"""Compare sketch- and sample-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import pytest

from lendgate import Tables
from lendgate.periods import trailing_periods
from lendgate.plans import estimates
from lendgate.plans.shared_sql import MONTHLY_SALES
from tests.comparison import run_sql

DATA_SETS = ["sample_data", "awkward_data", "empty_data"]


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_quantile_rank_error_is_within_half_a_percent(spark, request, data_set):
    data_dir = request.getfixturevalue(data_set)
    exact_sql = f"SELECT sales_month, list(gtv::DOUBLE ORDER BY gtv) FROM {MONTHLY_SALES} GROUP BY ALL"
    gtvs_by_month = dict(run_sql(exact_sql, data_dir).fetchall())
    rows = estimates.approx_gtv_quantiles(spark, data_dir).collect()
    assert len(rows) == 6 * len(gtvs_by_month)
    for month, percentile, seller_count, gtv in rows:
        assert seller_count == len(gtvs_by_month[month])
        assert (
            bisect_left(gtvs_by_month[month], gtv)
            <= (percentile / 100 + 0.005) * seller_count + 1
        )
        assert (
            bisect_right(gtvs_by_month[month], gtv)
            >= (percentile / 100 - 0.005) * seller_count - 1
        )


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_stored_sketches_estimate_active_agents_for_any_window(
    spark, request, tmp_path, data_set
):
    data_dir = request.getfixturevalue(data_set)
    exact_sql = f"SELECT branch_code, sales_month, user_key FROM {MONTHLY_SALES} JOIN agents USING (user_key)"
    sellers = defaultdict(set)
    for branch, month, user_key in run_sql(exact_sql, data_dir).fetchall():
        sellers[branch, month].add(user_key)

    three_month_df = estimates.approx_active_agents(
        spark, data_dir, out_dir=str(tmp_path)
    )
    twelve_month_df = estimates.active_agents(
        spark.read.parquet(f"{tmp_path}/seller_sketches"), 12
    )
    for months, result_df in ((3, three_month_df), (12, twelve_month_df)):
        rows = result_df.collect()
        assert len(rows) == len(sellers)
        for branch, month, month_agents, window_agents in rows:
            window_sellers = (
                sellers.get((branch, period.start), ())
                for period in trailing_periods(month, months)
            )
            assert month_agents == pytest.approx(
                len(sellers[branch, month]), rel=0.05, abs=2
            )
            assert window_agents == pytest.approx(
                len(set().union(*window_sellers)), rel=0.05, abs=2
            )


def test_dominant_keys_are_found_from_a_small_sample(spark, empty_data):
    # Twenty keys have exactly 1% of the rows each. About one row in fifteen is sampled.
    key_expr = "CASE WHEN id < 100000 THEN -1 WHEN id < 160000 THEN id % 20 WHEN id < 162999 THEN -2 ELSE id END"
    sales_df = spark.range(300_000).selectExpr(
        f"{key_expr} AS user_key", "'' AS month_label", "0 AS amount"
    )
    tables = Tables(spark, empty_data, agent_sales=sales_df)
    dominant_keys_df = estimates.approx_dominant_keys(spark, tables, Decimal("0.01"))
    counts = dict(dominant_keys_df.select("key_value", "estimated_rows").collect())
    assert counts == {"-1": 100_000} | {str(key): 3000 for key in range(20)}
