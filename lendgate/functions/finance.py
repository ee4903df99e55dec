"""Level-payment loan amortisation. Rates are annual percentages, and payments are due at month end."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal, localcontext

from lendgate.functions.amounts import MONEY
from lendgate.functions.expressions import literal

# Principal times annuity factor must fit Spark's 38-digit decimal precision to stay exact.
PRINCIPAL_TYPE = "decimal(17,7)"
FACTOR_PRECISION = Decimal("1e-19")

# Newton's method converges quadratically near the root.
NEWTON_STEPS = 12


def level_payment(
    principal: str, rate: str, months: int, supported_rates: Iterable[Decimal]
) -> str:
    """Compute the monthly payment that amortises a principal, rounded half-even to the cent.

    ``supported_rates`` lists the non-zero values ``rate`` can take. Their annuity factors are
    precomputed as decimal literals, so floating-point error cannot affect half-cent rounding.
    """
    decimal_principal = f"cast({principal} AS {PRINCIPAL_TYPE})"
    payments_by_rate = {Decimal(0): f"{decimal_principal} / {months}"} | {
        annual_rate: f"{decimal_principal} * {literal(_annuity_factor(annual_rate, months))}"
        for annual_rate in supported_rates
        if annual_rate
    }
    branches = " ".join(
        f"WHEN {literal(annual_rate)} THEN {round_to_cents(payment)}"
        for annual_rate, payment in payments_by_rate.items()
    )
    return f"CASE {rate} {branches} END"


def round_to_cents(amount: str) -> str:
    """Round a decimal amount to the nearest cent using half-even (banker's) rounding."""
    return f"cast(bround({amount}, 2) AS {MONEY})"


def monthly_interest(balance: str, rate: str) -> str:
    """Compute one month's interest on a decimal balance, rounded to the cent."""
    return round_to_cents(f"{balance} * {rate} / 1200")


def opening_balances(principal: str, rate: str, payment: str, months: str) -> str:
    """Build an array of monthly opening balances, rounding each month's interest to the cent."""
    balance = "element_at(balances, -1)"
    next_balance = (
        f"cast({balance} + {monthly_interest(balance, rate)} - {payment} AS {MONEY})"
    )
    return (
        f"aggregate(array_repeat(0, {months} - 1), array({round_to_cents(principal)}),"
        f" (balances, step) -> concat(balances, array({next_balance})))"
    )


def implied_monthly_rate(disbursement: str, payment: str, months: str) -> str:
    """Solve for the monthly internal rate of return; 0 if total payments don't exceed the disbursement.

    The payments' present value is convex and decreasing in the rate, so Newton's method, started
    from the tangent at 0, converges to the unique root from below without overshooting.
    """
    target_pv_factor = f"({disbursement} / {payment})"
    initial_guess = f"({months} - {target_pv_factor}) / ({months} * ({months} + 1) / 2)"
    pv_factor = f"(-expm1(-{months} * log1p(i)) / i)"
    derivative = f"(({months} * pow(1 + i, -{months} - 1) - {pv_factor}) / i)"
    root = (
        f"aggregate(array_repeat(0, {NEWTON_STEPS}), {initial_guess},"
        f" (i, step) -> i - ({pv_factor} - {target_pv_factor}) / {derivative})"
    )
    return f"if({months} - {target_pv_factor} > 1e-9, {root}, 0D)"


def _annuity_factor(annual_rate: Decimal, months: int) -> Decimal:
    with localcontext() as context:
        context.prec = 50
        monthly_rate = Decimal(annual_rate) / 1200
        return (monthly_rate / (1 - (1 + monthly_rate) ** -months)).quantize(
            FACTOR_PRECISION
        )
