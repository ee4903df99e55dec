from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lendgate import EligibilityPolicy, OfferTerms, PricingPolicy
from lendgate.periods import Period, month_end, trailing_periods
from lendgate.policy import tenure_days


def test_period_label_formats():
    period = Period(date(2023, 10, 4))
    labels = (period.month_label, period.month_code, period.end_label, period.name)
    assert labels == ("Oct-23", "202310", "04Oct2023", "01Oct2023to04Oct2023")


def test_trailing_periods_cross_year_boundary():
    assert [p.month_label for p in trailing_periods(date(2024, 1, 1), 3)] == [
        "Jan-24",
        "Dec-23",
        "Nov-23",
    ]


def test_trailing_periods_end_on_as_of_date_and_prior_month_ends():
    end_dates = [period.end for period in trailing_periods(date(2024, 3, 15), 3)]
    assert end_dates == [date(2024, 3, 15), date(2024, 2, 29), date(2024, 1, 31)]


@given(st.dates(date(2000, 1, 1), date(2099, 1, 1)), st.integers(1, 30))
def test_trailing_periods_have_no_gaps_or_overlaps(as_of, months):
    periods = trailing_periods(as_of, months)
    assert len(periods) == months
    assert all(
        (newer.start - older.end).days == 1
        for newer, older in zip(periods, periods[1:])
    )
    assert [period.end for period in periods[1:]] == [
        month_end(as_of, -n) for n in range(1, months)
    ]


def test_tenure_uses_average_month_length():
    assert (tenure_days(3), tenure_days(6)) == (92, 183)


def test_offer_ids_use_run_month():
    terms = OfferTerms(
        offer_date=date(2023, 12, 31), run_time=datetime(2024, 1, 2, 3, 4, 5, 6)
    )
    assert (terms.run_month, terms.time_stamp) == ("202401", "2024-01-02 03:04:05")


@pytest.mark.parametrize(
    ("policy", "values"),
    [
        (EligibilityPolicy, {"window_months": 0}),
        (OfferTerms, {"product": ""}),
        (PricingPolicy, {"tenures": ()}),
    ],
)
def test_invalid_policy_parameters_raise_value_error(policy, values):
    with pytest.raises(ValueError):
        policy(**values)
