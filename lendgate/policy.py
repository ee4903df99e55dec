"""Lending policy configuration: dates, thresholds and pricing. Defaults match the October 2023 campaign."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal

from lendgate.periods import Period, trailing_periods

AS_OF = date(2023, 10, 24)

# Tenure is measured in months of average length, not in calendar months.
DAYS_PER_MONTH = 30.44


def tenure_days(months: int) -> int:
    """Convert ``months`` of tenure to days, rounding up: 92 for three months, 183 for six."""
    return math.ceil(months * DAYS_PER_MONTH)


@dataclass(frozen=True)
class EligibilityPolicy:
    """Cohort definition and credit eligibility thresholds, evaluated on the as-of date.

    Attributes:
        as_of: Decision date. A loan snapshot must exist for this date.
        onboarded_from: Earliest onboarding date included in the programme.
        min_user_key: Lowest user key included. Lower keys are internal accounts.
        window_months: Months of sales and overdue history, including the partial as-of month.
        min_tenure_days: Minimum number of days since onboarding.
        min_monthly_gtv: Minimum average monthly sales over the window.
        min_emi_paid: Minimum number of instalments paid on each of the agent's loans.
        max_overdue_days: Maximum days past due allowed over the lifetime of any of those loans.
    """

    as_of: date = AS_OF
    onboarded_from: date = date(2021, 4, 1)
    min_user_key: int = 3036
    window_months: int = 3
    min_tenure_days: int = tenure_days(3)
    min_monthly_gtv: int = 25_000
    min_emi_paid: int = 12
    max_overdue_days: int = 30

    def __post_init__(self) -> None:
        if self.window_months < 1:
            raise ValueError("window_months must be at least 1")

    @property
    def periods(self) -> list[Period]:
        """The monthly periods in the window, newest first."""
        return trailing_periods(self.as_of, self.window_months)

    @property
    def min_window_gtv(self) -> int:
        """The GTV threshold as a window total, so comparisons need no division."""
        return self.min_monthly_gtv * self.window_months


@dataclass(frozen=True)
class BureauPolicy:
    """Credit bureau screening thresholds. Overdue debt and recent write-offs always fail.

    Attributes:
        max_old_writeoff: Maximum allowed amount written off more than two years ago.
    """

    max_old_writeoff: int = 5000


@dataclass(frozen=True)
class OfferTerms:
    """Terms shared by all offers in a batch.

    Attributes:
        offer_date: Offers are valid from the first of this date's month through this date.
        run_time: Batch timestamp. Its month is part of each offer id.
        product: Credit product label.
        yearly_rate: Annual interest rate in percent, as a string to match the offer table.
        risk_score: Score published with every offer.
    """

    offer_date: date = date(2023, 10, 31)
    run_time: datetime = datetime(2023, 11, 2, 9, 30)
    product: str = "pay_later"
    yearly_rate: str = "17"
    risk_score: int = 0

    def __post_init__(self) -> None:
        if not self.product:
            raise ValueError("product must not be empty")

    @property
    def time_stamp(self) -> str:
        return f"{self.run_time:%Y-%m-%d %H:%M:%S}"

    @property
    def run_month(self) -> str:
        return Period(self.run_time.date()).month_code

    @property
    def batch_name(self) -> str:
        """A path-safe batch identifier built from the run time and a hash of the terms."""
        terms = [str(self.offer_date), self.product, self.yearly_rate, self.risk_score]
        return f"{self.run_time:%Y%m%dT%H%M%S}-{hashlib.sha256(repr(terms).encode()).hexdigest()[:16]}"


@dataclass(frozen=True)
class GradeTerms:
    """Annual interest rate (in percent) and top-up amount multiplier for one risk grade."""

    grade: str
    yearly_rate: Decimal
    uplift: Decimal


# The credit team's price list, ordered from lowest to highest risk.
PRICE_LIST = (
    GradeTerms("Low Risk", yearly_rate=Decimal("24.5"), uplift=Decimal("1.15")),
    GradeTerms("Medium Risk", yearly_rate=Decimal("26"), uplift=Decimal("1.10")),
    GradeTerms("High Risk", yearly_rate=Decimal("27.5"), uplift=Decimal("1")),
)


@dataclass(frozen=True)
class PricingPolicy:
    """Pricing parameters for top-ups on existing loans.

    Attributes:
        run_date: Date from which remaining tenure is calculated.
        grades: Terms by risk grade. Any other grade gets rate 0 and no uplift.
        base_share: Fraction of the sanctioned amount offered as the base amount.
        base_cap: Cap on the base amount, applied before the grade's uplift.
        min_amount: Minimum top-up amount. Smaller amounts are raised to this value.
        fee_share: Processing fee, including tax, as a fraction of the top-up amount.
        tenures: Available repayment terms, in months.
    """

    run_date: date = date(2023, 11, 2)
    grades: tuple[GradeTerms, ...] = PRICE_LIST
    base_share: Decimal = Decimal("0.4")
    base_cap: int = 20_000
    min_amount: int = 10_000
    fee_share: Decimal = Decimal("0.0118")
    tenures: tuple[int, ...] = (6, 12)

    def __post_init__(self) -> None:
        if not self.tenures or min(self.tenures) < 1:
            raise ValueError("tenures must be one or more positive numbers of months")
