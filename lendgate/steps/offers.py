"""Steps that build offers from approvals and top-up quotes from loans, without publishing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendgate.functions.expressions import literal, aliased_columns
from lendgate.operators import offers, pricing
from lendgate.policy import OfferTerms
from lendgate.policy import PricingPolicy as Prices
from lendgate.sources.tables import Data, Tables


def offer_constants(
    spark: SparkSession, data: Data, terms: OfferTerms = OfferTerms()
) -> DataFrame:
    """Add the batch's offer columns to each approval."""
    return offers.with_offer_columns(Tables.of(spark, data)["approvals"], terms)


def offer_id(
    spark: SparkSession, data: Data, terms: OfferTerms = OfferTerms()
) -> DataFrame:
    """Return the offer ID that each approval would be published under."""
    return offer_constants(spark, data, terms).select(
        "row_no", "urn", "branch_code", "id"
    )


def run_stamp(
    spark: SparkSession, data: Data, terms: OfferTerms = OfferTerms()
) -> DataFrame:
    """Return the run month and timestamp for each approval."""
    run_month = aliased_columns(run_month=literal(terms.run_month))
    return offer_constants(spark, data, terms).select(
        "row_no", *run_month, "time_stamp"
    )


def offer_projection(
    spark: SparkSession, data: Data, terms: OfferTerms = OfferTerms()
) -> DataFrame:
    """Return the batch as it would be published. Raises if a required approvals column is missing."""
    return offers.shape_offers(Tables.of(spark, data)["approvals"], terms)


def topup_rate(spark: SparkSession, data: Data, prices: Prices = Prices()) -> DataFrame:
    """Return the annual interest rate for each loan's risk grade."""
    return _load_priced_loans(spark, data, prices).select(
        "loan_id", "risk_grade", "rate"
    )


def topup_base_amount(
    spark: SparkSession, data: Data, prices: Prices = Prices()
) -> DataFrame:
    """Return each loan's base top-up amount, a capped fraction of its sanctioned amount."""
    return _load_priced_loans(spark, data, prices).select(
        "loan_id", "sanctioned_amount", "base_amount"
    )


def topup_risk_uplift(
    spark: SparkSession, data: Data, prices: Prices = Prices()
) -> DataFrame:
    """Return each top-up amount before and after the risk grade uplift."""
    return _load_priced_loans(spark, data, prices).select(
        "loan_id", "risk_grade", "base_amount", "graded_amount"
    )


def topup_floor(
    spark: SparkSession, data: Data, prices: Prices = Prices()
) -> DataFrame:
    """Return each top-up amount before and after applying the minimum amount."""
    return _load_priced_loans(spark, data, prices).select(
        "loan_id", "graded_amount", "final_amount"
    )


def topup_fee(spark: SparkSession, data: Data, prices: Prices = Prices()) -> DataFrame:
    """Return the exact processing fee on each final top-up amount."""
    return _load_priced_loans(spark, data, prices).select(
        "loan_id", "final_amount", "fee"
    )


def topup_emi(spark: SparkSession, data: Data, prices: Prices = Prices()) -> DataFrame:
    """Return each quote's monthly instalment (EMI) for each tenure."""
    return _load_quotes(spark, data, prices).select(
        "loan_id", "rate", *pricing.instalment_columns(prices)
    )


def remaining_tenure(
    spark: SparkSession, data: Data, prices: Prices = Prices()
) -> DataFrame:
    """Return each existing loan's remaining tenure in months."""
    return _load_quotes(spark, data, prices).select(
        "loan_id", "maturity_date", "remaining_tenure", "max_tenure"
    )


def _load_priced_loans(spark: SparkSession, data: Data, prices: Prices) -> DataFrame:
    return pricing.with_prices(Tables.of(spark, data)["topup_loans"], prices)


def _load_quotes(spark: SparkSession, data: Data, prices: Prices) -> DataFrame:
    return pricing.build_quotes(Tables.of(spark, data)["topup_loans"], prices)
