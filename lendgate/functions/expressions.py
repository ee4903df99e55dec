"""Helpers for building Spark SQL expressions from Python values and aliasing the results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

Value = str | int | float | Decimal | date | datetime | None


def literal(value: Value) -> str:
    """Convert a Python value to a typed SQL literal. Datetimes become ``TIMESTAMP_NTZ`` (no time zone)."""
    match value:
        case None:
            return "NULL"
        case str():
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case float():
            return f"double('{value}')"
        case Decimal():
            return f"{value:f}BD"
        case int():
            return str(value)
    raise TypeError(f"no SQL literal for a {type(value).__name__}")


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` and ``agg``: ``agg(*aliased_columns(loans="count(*)"))``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def columns(**expressions: str) -> dict[str, Column]:
    """Build a mapping for ``withColumns``: ``withColumns(columns(late="overdue_days > 0"))``."""
    return {name: expr(expression) for name, expression in expressions.items()}


def is_in(expression: str, values: Iterable[Value]) -> str:
    """Build an ``IN`` predicate, or ``false`` if there are no values."""
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``AND``."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``OR``."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def case_when(cases: Mapping[Value, str], otherwise: Value = None) -> str:
    """Build a ``CASE`` expression that returns the first label whose condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for label, condition in cases.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def map_lookup(
    expression: str, mapping: Mapping[Value, Value], otherwise: Value = None
) -> str:
    """Look up an expression's value in a small mapping using ``CASE``."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {expression} {branches} ELSE {literal(otherwise)} END"


def yes_no(condition: str) -> str:
    """Convert a condition to the lender's ``Yes``/``No`` flag. Null maps to ``No``."""
    return f"if({condition}, 'Yes', 'No')"


def array_of(expressions: Iterable[str]) -> str:
    """Build an array with one element per expression."""
    return f"array({', '.join(expressions)})"


def inline_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Explode each input row into a fixed list of rows of named expressions, using ``inline``."""
    structs = (
        "struct("
        + ", ".join(f"{expression} AS `{name}`" for name, expression in row.items())
        + ")"
        for row in rows
    )
    return f"inline({array_of(structs)})"


def inline_literal_rows(rows: Iterable[Mapping[str, Value]]) -> str:
    """Apply ``inline_rows`` to rows of Python values."""
    return inline_rows(
        {name: literal(value) for name, value in row.items()} for row in rows
    )


def matching_labels(cases: Mapping[str, str]) -> str:
    """Build an array of all labels in ``cases`` whose condition is true, preserving order."""
    labels = (
        f"if({condition}, {literal(label)}, NULL)" for label, condition in cases.items()
    )
    return f"array_compact({array_of(labels)})"
