"""Tests for top-up pricing, checked against worked examples and exact rational arithmetic."""

from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from lendgate import PricingPolicy
from lendgate.plans.topups import (
    topup_effective_rate,
    topup_pricing,
    topup_repayment_schedule,
)
from lendgate.policy import GradeTerms
from tests.comparison import assert_same_rows
from tests.made_up import generate_edge_case_tables, make_tables

CUSTOM_PRICING = PricingPolicy(
    grades=(
        GradeTerms("Low Risk", Decimal("9.125"), Decimal("1.333")),
        GradeTerms("High Risk", Decimal(120), Decimal(1)),
    ),
    base_share=Decimal("0.375"),
    tenures=(1, 7, 36),
)


def loan(loan_id, grade, amount, maturity=None) -> dict:
    return {
        "loan_id": loan_id,
        "risk_grade": grade,
        "sanctioned_amount": amount,
        "maturity_date": maturity,
    }


def test_pricing_matches_worked_examples(spark):
    loans = [
        loan(1, "Low Risk", 60_000, date(2023, 12, 17)),
        loan(2, "Medium Risk", 30_000, date(2023, 10, 18)),
        loan(3, "High Risk", 20_000),
        loan(4, "Low Risk ", 30_000),
        loan(5, "Low Risk", None),
    ]
    assert_same_rows(
        topup_pricing(spark, make_tables(spark, topup_loans=loans)).collect(),
        [
            (1, 24.5, 20_000, 23_000, 271.40, -4111.87, -2180.44, 1.5, 1.5),
            (2, 26, 12_000, 13_200, 155.76, -2369.81, -1261.00, -0.5, -0.5),
            (3, 27.5, 8000, 10_000, 118.00, -1802.87, -962.62, None, None),
            (4, 0, 12_000, 12_000, 141.60, -2000.00, -1000.00, None, None),
            (5, 24.5, None, None, None, None, None, None, None),
        ],
    )


def test_emi_uses_half_even_rounding(spark):
    # Both are half-cent ties: 12000.06 / 12 = 1000.005 and 12000.18 / 12 = 1000.015.
    tables = make_tables(
        spark, topup_loans=[loan(1, None, "30000.15"), loan(2, None, "30000.45")]
    )
    quotes_df = topup_pricing(spark, tables).select("loan_id", "emi_12")
    assert sorted(quotes_df.collect()) == [(1, -1000), (2, -1000.02)]


def reference_schedule(
    row: dict, tenure_months: int, policy: PricingPolicy
) -> list[tuple]:
    terms = next(
        (entry for entry in policy.grades if entry.grade == row["risk_grade"]),
        GradeTerms("", 0, 1),
    )
    monthly_rate = Fraction(terms.yearly_rate) / 1200
    base_amount = min(
        Fraction(row["sanctioned_amount"]) * Fraction(policy.base_share),
        policy.base_cap,
    )
    principal = Fraction(max(base_amount * Fraction(terms.uplift), policy.min_amount))
    emi = round(
        principal
        / sum((1 + monthly_rate) ** -month for month in range(1, tenure_months + 1)),
        2,
    )
    balance, schedule = round(principal, 2), []
    for installment_no in range(1, tenure_months + 1):
        interest = round(balance * monthly_rate, 2)
        payment = balance + interest if installment_no == tenure_months else emi
        schedule.append(
            (
                row["loan_id"],
                tenure_months,
                installment_no,
                balance,
                interest,
                payment - interest,
                payment,
            )
        )
        balance -= payment - interest
    return schedule


@pytest.mark.parametrize(
    "prices", [PricingPolicy(), CUSTOM_PRICING], ids=["default", "other"]
)
def test_repayment_schedule_matches_exact_reference(spark, prices):
    loans = [
        row
        for row in generate_edge_case_tables(seed=2)["topup_loans"]
        if row["sanctioned_amount"] is not None
    ]
    expected_schedules = [
        reference_schedule(row, months, prices)
        for row in loans
        for months in prices.tenures
    ]
    actual_df = topup_repayment_schedule(
        spark, make_tables(spark, topup_loans=loans), prices
    )
    assert_same_rows(
        actual_df.collect(),
        [installment for schedule in expected_schedules for installment in schedule],
    )


@pytest.mark.parametrize(
    "prices", [PricingPolicy(), CUSTOM_PRICING], ids=["default", "other"]
)
def test_present_value_at_effective_rate_equals_payout(spark, awkward_data, prices):
    for row in topup_effective_rate(spark, awkward_data, prices).collect():
        present_value = sum(
            row.payment / (1 + row.annual_rate / 1200) ** k
            for k in range(1, row.tenure_months + 1)
        )
        assert present_value == pytest.approx(row.payout, rel=1e-11)
        assert row.effective_annual_rate > row.annual_rate > row.rate


def test_effective_rate_is_zero_without_interest_or_fee(spark):
    tables = make_tables(spark, topup_loans=[loan(1, None, 30_000)])
    rates_df = topup_effective_rate(spark, tables, PricingPolicy(fee_share=Decimal(0)))
    assert [row.annual_rate for row in rates_df.collect()] == [0, 0]
