"""Tests for row-level expressions. The malformed keys, labels and amounts are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from lendgate.functions import accounts, amounts, dates, keys
from lendgate.functions.expressions import literal
from lendgate.periods import MONTH_NAMES, Period


def evaluate(spark, build_expr, values) -> list:
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return [result for (result,) in df.selectExpr(build_expr("value")).collect()]


CASES = {
    accounts.is_live: {
        "Open": True,
        "Foreclosure": True,
        "": True,
        "PRE-CLOSED": False,
        None: False,
    },
    amounts.is_missing: {
        **dict.fromkeys([None, "  ", " n/a ", "#N/A", "nAn"], True),
        **dict.fromkeys(["NA\n", "0"], False),
    },
    amounts.parsed_amount: {
        " -12.5 ": Decimal("-12.50"),
        "9" * 12: Decimal("9" * 12),
        **dict.fromkeys(
            ["9" * 13, "1,250", "1e3", "1.", ".5", "1.234", "+1", "1\n", "NA", None]
        ),
    },
    dates.is_month_label: {
        "oCT-23": True,
        **dict.fromkeys(["Oct-23 ", "Oct-23\n", "Okt-23", "Oct-2023", None], False),
    },
    keys.cleaned_key: {
        " 007.0 ": "007",
        "7": "7",
        **dict.fromkeys(["7.0.0", "7 .0", ".0", "nan", "", None]),
    },
    keys.cleaned_mobile: {
        **dict.fromkeys(
            ["0123456789", "+99 01234-56789", "00123456789", " 0123456789.0"],
            "0123456789",
        ),
        **dict.fromkeys(["123456789", "+0123456789", "+990000000000", "nan", None]),
    },
    keys.is_identifier: {
        "001": True,
        **dict.fromkeys(["000", "1 ", "1.0", "१", "", None], False),
    },
    keys.is_usable_mobile: {
        "0000000001": True,
        **dict.fromkeys(["0" * 10, "1" * 9, "1" * 10 + "\n", None], False),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_string_function_returns_expected_values(spark, function):
    assert (
        dict(zip(CASES[function], evaluate(spark, function, CASES[function])))
        == CASES[function]
    )


def test_month_label_parsing_is_case_insensitive(spark):
    expected = {
        f"{convert_case(name)}-{year:02d}": date(2000 + year, month, 1)
        for month, name in enumerate(MONTH_NAMES, start=1)
        for convert_case in (str, str.upper, str.lower, str.swapcase)
        for year in (0, 23, 99)
    }
    assert evaluate(spark, dates.labelled_month, expected) == list(expected.values())


def test_month_label_matching_ignores_case_but_not_whitespace(spark):
    def matches_october(label):
        return dates.matches_month_label([Period(date(2023, 10, 24))], label)

    assert evaluate(spark, matches_october, ["oCt-23", "Oct-23 ", "Oct-22", None]) == [
        True,
        False,
        False,
        None,
    ]


def test_sql_literals_round_trip(spark):
    numbers = [-3, 2**40, 1e-300, Decimal("-0.50")]
    values = [
        None,
        "it's a \\ 'test' --\n",
        *numbers,
        date.max,
        datetime(2023, 3, 26, 2),
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
