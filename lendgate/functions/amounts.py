"""Expressions for monetary amounts. Amounts stay decimal so that sums don't depend on row order."""

from __future__ import annotations

from lendgate.functions.expressions import literal

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

# Missing-value placeholders in delimited files and spreadsheets, matched case-insensitively.
MISSING_TOKENS = ("", "NA", "N/A", "#N/A", "NULL", "None", "NaN")

MISSING_PATTERN = rf"(?i)^({'|'.join(MISSING_TOKENS)})\z"
AMOUNT_PATTERN = r"^-?[0-9]{1,12}(\.[0-9]{1,2})?\z"


def total(amount: str, where: str | None = None) -> str:
    """Sum an amount over the rows matching ``where``, defaulting to 0 if there are no values."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"coalesce(sum({amount}){filter_clause}, 0)"


def grand_total(subtotal: str, where: str | None = None) -> str:
    """Sum subtotals and cast to ``MONEY_TOTAL``, as Spark would otherwise widen the precision again."""
    return f"cast({total(subtotal, where)} AS {MONEY_TOTAL})"


def is_missing(text: str) -> str:
    """Check whether a string is null or a missing-value placeholder. Never null."""
    return f"({text} IS NULL OR trim({text}) RLIKE {literal(MISSING_PATTERN)})"


def parsed_amount(text: str) -> str:
    """Parse a plain amount such as `` -12.50`` to an exact decimal. Null for any other format."""
    return f"if(trim({text}) RLIKE {literal(AMOUNT_PATTERN)}, cast({text} AS {MONEY}), NULL)"


def truncate_amount(amount: str) -> str:
    """Truncate an amount toward zero."""
    return f"cast({amount} AS bigint)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two values as doubles. Null if the denominator is 0."""
    return f"try_divide(double({numerator}), double({denominator}))"


def format_plain_number(number: str) -> str:
    """Format a number without scientific notation or trailing fractional zeros."""
    return f"regexp_replace(string(cast({number} AS decimal(38,6))), '[.]?0+$', '')"


def format_or_na(value: str) -> str:
    """Format a value as a string for reports, using ``NA`` for null."""
    return f"coalesce(string({value}), 'NA')"
