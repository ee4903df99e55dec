"""Tests for reports with non-default parameters, using inputs small enough to verify by hand."""

import math
from datetime import date

import pytest

from lendgate import EligibilityPolicy
from lendgate.plans import data_quality, offer_book, portfolio, sales_reports
from tests.comparison import assert_same_rows
from tests.made_up import account, agent, sale, make_tables

DECEMBER = date(2022, 12, 31)
JANUARY = date(2023, 1, 31)
FEBRUARY = date(2023, 2, 28)


def sales_by_label(user_key: int, amounts: dict[str, int]) -> list[dict]:
    return [
        sale(user_key, amount, month_label=label) for label, amount in amounts.items()
    ]


@pytest.mark.parametrize(("months", "streaks"), [(1, [1, 0, 1, 0]), (2, [1, 2, 0, 0])])
def test_rolling_window_spans_year_boundary_and_empty_months(spark, months, streaks):
    tables = make_tables(
        spark, agent_sales=sales_by_label(1, {"Nov-22": 20, "Jan-23": 10, "Mar-23": 99})
    )
    policy = EligibilityPolicy(as_of=FEBRUARY, window_months=months, min_monthly_gtv=10)
    rows = sorted(sales_reports.rolling_gtv(spark, tables, policy).collect())
    assert [row.ok_streak for row in rows] == streaks


def test_spike_check_uses_median_of_odd_number_of_months(spark):
    spike_sales = sales_by_label(
        1, {"Oct-22": 50, "Nov-22": 9, "Dec-22": 1, "Jan-23": 19}
    )
    steady_sales = sales_by_label(
        2, {"Oct-22": 10, "Nov-22": 10, "Dec-22": 10, "Jan-23": 19}
    )
    policy = EligibilityPolicy(as_of=JANUARY, window_months=2, min_monthly_gtv=10)
    spikes_df = sales_reports.gtv_spike_check(
        spark, make_tables(spark, agent_sales=spike_sales + steady_sales), policy, 3
    )
    assert spikes_df.collect() == [(1, 20, 19, 9.0, 3)]


def test_top_agent_share_is_relative_to_branch_total(spark):
    amounts = {4000: 2, 4001: 4, 4002: 4, 4003: -5}
    sales = [sale(key, amount) for key, amount in amounts.items()]
    tables = make_tables(spark, agents=list(map(agent, amounts)), agent_sales=sales)
    assert sales_reports.top_agents_per_branch(spark, tables, top=1).collect() == [
        ("0007", 1, 4001, 4, 0.4)
    ]


def test_drift_keeps_empty_bins_from_duplicate_bin_edges(spark):
    sales = [
        sale(key, amount, month_label="Sep-23")
        for key, amount in enumerate([5, 5, 5, 9])
    ]
    sales += [sale(key, amount) for key, amount in enumerate([5, 6, 7, 8])]
    tables = make_tables(spark, agent_sales=sales)
    policy = EligibilityPolicy(window_months=1)
    drift_df = sales_reports.gtv_drift(spark, tables, policy, months_back=1, bins=3)
    psi_term = math.log(3) / 2
    assert_same_rows(
        drift_df.collect(),
        [(1, 5, 3, 1, psi_term), (2, 5, 0, 0, None), (3, None, 1, 3, psi_term)],
    )
    assert sales_reports.gtv_drift(spark, tables, policy, months_back=2).collect() == []


def test_coverage_flags_incomplete_periods(spark):
    tables = make_tables(
        spark, agent_sales=sales_by_label(1, {"Dec-22": 1, "Jan-23": 1})
    )
    coverage_df = data_quality.period_calendar_coverage(
        spark, tables, EligibilityPolicy(as_of=date(2023, 1, 15))
    )
    actual_df = coverage_df.select(
        "month_offset", "end_label", "sales_rows", "snapshot_rows", "ready"
    )
    assert sorted(actual_df.collect()) == [
        (0, "15Jan2023", 1, 0, False),
        (1, "31Dec2022", 1, 1, True),
        (2, "30Nov2022", 0, 1, False),
    ]


def test_dpd_projection_compounds_observed_transition_rates(spark):
    days_past_due = {
        (1, DECEMBER): 0,
        (1, JANUARY): 0,
        (2, DECEMBER): 0,
        (2, JANUARY): 91,
    }
    snapshots = [
        account(1, day, loan_id=loan_id, overdue_days=dpd)
        for (loan_id, day), dpd in days_past_due.items()
    ]
    projection_df = portfolio.dpd_projection(
        spark, make_tables(spark, loan_snapshots=snapshots), start=JANUARY, months=2
    )
    assert sorted(
        projection_df.filter("expected_loans > 0").drop("branch_code").collect()
    ) == [
        (1, "current", 0.5),
        (1, "default", 1.5),
        (2, "current", 0.25),
        (2, "default", 1.75),
    ]


def test_daily_exposure_handles_open_ended_offers(spark):
    def make_offer(urn, start, end, amount):
        return {
            "urn": urn,
            "start_date": start,
            "end_date": end,
            "max_amount_approved": amount,
        }

    days = [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]
    offers = [
        make_offer("a", DECEMBER, date.max, 1),
        make_offer("a", days[1], days[1], 10),
        make_offer("b", days[2], date.max, 5),
    ]
    exposure_df = offer_book.offer_exposure(
        spark, make_tables(spark, offer_history=offers), days[0], days[-1]
    )
    assert sorted(exposure_df.collect()) == [
        (days[0], 1, 1, 0),
        (days[1], 1, 10, 0),
        (days[2], 2, 6, 1),
    ]
