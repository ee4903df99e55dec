"""Top-up loan pricing. Amounts are computed as exact decimals, and no shuffle is needed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendgate.functions.expressions import (
    literal,
    aliased_columns,
    inline_rows,
    map_lookup,
)
from lendgate.functions.finance import PRINCIPAL_TYPE, level_payment
from lendgate.policy import PricingPolicy

# Month length used when quoting a loan's remaining tenure.
DAYS_PER_TENURE_MONTH = 30


def with_prices(loans: DataFrame, policy: PricingPolicy) -> DataFrame:
    """Add ``rate``, the base, graded and final amounts, ``fee`` and a ``payment_<n>`` per tenure.

    Risk grades must match exactly. A null sanctioned amount propagates to every amount, so the
    cap and floor avoid ``least`` and ``greatest``, which skip nulls.
    """
    rates = {terms.grade: terms.yearly_rate for terms in policy.grades}
    uplifts = {terms.grade: terms.uplift for terms in policy.grades}
    uncapped_amount = f"sanctioned_amount * {literal(policy.base_share)}"
    uplift = map_lookup("risk_grade", uplifts, otherwise=1)
    cap = literal(policy.base_cap)
    floor = literal(policy.min_amount)
    payments = {
        f"payment_{months}": level_payment(
            "final_amount", "rate", months, rates.values()
        )
        for months in policy.tenures
    }
    return loans.select(
        "*",
        *aliased_columns(
            rate=f"cast({map_lookup('risk_grade', rates, otherwise=0)} AS decimal(7,4))",
            base_amount=f"if({uncapped_amount} > {cap}, {cap}, {uncapped_amount})",
            graded_amount=f"base_amount * {uplift}",
            final_amount=f"cast(if(graded_amount < {floor}, {floor}, graded_amount) AS {PRINCIPAL_TYPE})",
            fee=f"final_amount * {literal(policy.fee_share)}",
            **payments,
        ),
    )


def instalment_columns(policy: PricingPolicy) -> list[str]:
    """Return a quote's instalment column names, one per tenure."""
    return [f"emi_{months}" for months in policy.tenures]


def build_quotes(loans: DataFrame, policy: PricingPolicy) -> DataFrame:
    """Add quote columns to each loan as doubles. Instalments are negative (borrower cash outflows)."""
    remaining_months = (
        f"datediff(maturity_date, {literal(policy.run_date)}) / {DAYS_PER_TENURE_MONTH}"
    )
    return with_prices(loans, policy).select(
        *loans.columns,
        *aliased_columns(
            **{
                name: f"double({name})"
                for name in ("rate", "base_amount", "final_amount", "fee")
            },
            **{
                f"emi_{months}": f"-double(payment_{months})"
                for months in policy.tenures
            },
            remaining_tenure=remaining_months,
            max_tenure=remaining_months,
        ),
    )


def build_repayment_options(loans: DataFrame, policy: PricingPolicy) -> DataFrame:
    """Return a positive ``payment`` per loan and ``tenure_months``, skipping null sanctioned amounts."""
    options = (
        {"tenure_months": literal(months), "payment": f"payment_{months}"}
        for months in policy.tenures
    )
    priced = with_prices(loans.filter("sanctioned_amount IS NOT NULL"), policy)
    return priced.selectExpr(
        "loan_id", "rate", "final_amount", "fee", inline_rows(options)
    )
