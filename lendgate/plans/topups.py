"""Top-up quotes for existing loans, with repayment schedules and effective interest rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendgate.functions import finance
from lendgate.functions.amounts import MONEY
from lendgate.functions.expressions import aliased_columns
from lendgate.operators import bureau, pricing
from lendgate.plans.screening import bureau_totals
from lendgate.policy import BureauPolicy, PricingPolicy
from lendgate.sources.folders import resolve_output_folder
from lendgate.sources.tables import Data, Tables


def topup_pricing(
    spark: SparkSession,
    data: Data,
    prices: PricingPolicy = PricingPolicy(),
    out_dir: str | None = None,
) -> DataFrame:
    """Compute the rate, amount, fee, instalments and remaining tenure for every loan in ``topup_loans``.

    Writes ``topup_quotes``.
    """
    quotes_df = pricing.build_quotes(
        Tables.of(spark, data)["topup_loans"], prices
    ).select(
        *(
            "loan_id",
            "rate",
            "base_amount",
            "final_amount",
            "fee",
            *pricing.instalment_columns(prices),
        ),
        *("remaining_tenure", "max_tenure"),
    )
    return (resolve_output_folder(spark, out_dir) / "topup_quotes").save(quotes_df)


def screened_topup_quotes(
    spark: SparkSession,
    data: Data,
    prices: PricingPolicy = PricingPolicy(),
    bureau_policy: BureauPolicy = BureauPolicy(),
    out_dir: str | None = None,
) -> DataFrame:
    """Build top-up quotes for the borrowers who pass bureau screening.

    Writes ``screened_loans`` and ``screened_quotes`` alongside the outputs of ``bureau_totals``.
    """
    tables = Tables.of(spark, data)
    output_folder = resolve_output_folder(spark, out_dir)
    loans_df = tables["topup_loans"]
    totals_df = bureau_totals(spark, tables, out_dir=output_folder.path)
    screened_df = (output_folder / "screened_loans").save(
        bureau.apply_bureau_rules(loans_df, totals_df, bureau_policy)
    )
    quotes_df = pricing.build_quotes(screened_df, prices).select(
        "loan_id",
        "mobile_number",
        "rate",
        "final_amount",
        "fee",
        *pricing.instalment_columns(prices),
    )
    return (output_folder / "screened_quotes").save(quotes_df)


def topup_repayment_schedule(
    spark: SparkSession, data: Data, prices: PricingPolicy = PricingPolicy()
) -> DataFrame:
    """Build the monthly amortization schedule for each quote, rounded to the cent.

    The final payment absorbs the rounding difference, so principal payments sum to the loan amount.
    """
    options_df = pricing.build_repayment_options(
        Tables.of(spark, data)["topup_loans"], prices
    )
    balances_expr = finance.opening_balances(
        "final_amount", "rate", "payment", "tenure_months"
    )
    schedule_df = options_df.selectExpr(
        *("loan_id", "tenure_months", "rate", "payment AS level_payment"),
        f"posexplode({balances_expr}) AS (months_paid, opening_balance)",
    )
    payment_expr = (
        "if(installment_no = tenure_months, opening_balance + interest, level_payment)"
    )
    return schedule_df.selectExpr(
        *(
            "loan_id",
            "tenure_months",
            "months_paid + 1 AS installment_no",
            "opening_balance",
        ),
        f"{finance.monthly_interest('opening_balance', 'rate')} AS interest",
        f"cast({payment_expr} - interest AS {MONEY}) AS principal",
        f"cast({payment_expr} AS {MONEY}) AS payment",
    )


def topup_effective_rate(
    spark: SparkSession, data: Data, prices: PricingPolicy = PricingPolicy()
) -> DataFrame:
    """Compute each quote's effective annual rate, with the fee deducted from the disbursed amount."""
    options_df = pricing.build_repayment_options(
        Tables.of(spark, data)["topup_loans"], prices
    )
    cash_flows_df = options_df.select(
        "loan_id",
        "tenure_months",
        *aliased_columns(
            rate="double(rate)",
            payout="double(final_amount - fee)",
            payment="double(payment)",
        ),
    )
    monthly_rates_df = cash_flows_df.select(
        "*",
        *aliased_columns(
            monthly=finance.implied_monthly_rate("payout", "payment", "tenure_months")
        ),
    )
    return monthly_rates_df.select(
        *cash_flows_df.columns,
        *aliased_columns(
            annual_rate="1200 * monthly",
            effective_annual_rate="100 * expm1(12 * log1p(monthly))",
        ),
    )
