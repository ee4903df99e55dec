"""Expressions for month labels, month arithmetic and tenure."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from itertools import product

from lendgate.functions.expressions import literal, is_in
from lendgate.periods import FULL_MONTH_NAMES, MONTH_NAMES, Period

MONTH_LABEL_PATTERN = rf"(?i)^({'|'.join(MONTH_NAMES)})-[0-9]{{2}}\z"
FULL_MONTH_PATTERN = rf"(?i)^({'|'.join(FULL_MONTH_NAMES)}) 20[0-9]{{2}}\z"
ISO_MONTH_PATTERN = r"^20[0-9]{2}-(0[1-9]|1[0-2])\z"


def matches_month_label(periods: Iterable[Period], label: str = "month_label") -> str:
    """Check whether a label matches any period's month, ignoring case but without trimming.

    Case variants are enumerated instead of normalising the column, because a plain ``IN``
    is pushed down to the scan, enabling row group skipping and partition pruning.
    """
    return is_in(
        label,
        (
            variant
            for period in periods
            for variant in _case_variants(period.month_label)
        ),
    )


def is_month_label(label: str = "month_label") -> str:
    """Check whether a label is exactly a three-letter month, a hyphen and two digits. Never null."""
    return f"({label} IS NOT NULL AND {label} RLIKE {literal(MONTH_LABEL_PATTERN)})"


def labelled_month(label: str = "month_label") -> str:
    """Parse a label to the first day of its month. The label must pass ``is_month_label``.

    The month name is looked up in a list of all case variants, with the usual ones first. On the
    sales table this is four times as fast as ``to_date``.
    """
    month_names_by_case = zip(*map(_case_variants, MONTH_NAMES))
    variants = ",".join(
        name for month_names in month_names_by_case for name in month_names
    )
    month = f"pmod(find_in_set(substr({label}, 1, 3), {literal(variants)}) - 1, 12) + 1"
    return f"make_date(2000 + try_cast(substr({label}, 5, 2) AS int), {month}, 1)"


def parse_flexible_month(label: str = "month_label") -> str:
    """Trim and parse a month like ``Oct-23``, ``October 2023`` or ``2023-10``. Null for other formats."""
    trimmed = f"trim({label})"
    abbreviated = f"concat(left({trimmed}, 3), '-', right({trimmed}, 2))"
    return f"""CASE WHEN {is_month_label(trimmed)} THEN {labelled_month(trimmed)}
                    WHEN {trimmed} RLIKE {literal(FULL_MONTH_PATTERN)} THEN {labelled_month(abbreviated)}
                    WHEN {trimmed} RLIKE {literal(ISO_MONTH_PATTERN)} THEN try_cast({trimmed} AS date) END"""


def is_on_or_after(timestamp: str, start_date: date) -> str:
    """Check whether a timestamp is on or after a date. Avoids a cast to allow predicate pushdown."""
    return f"({timestamp} >= {literal(datetime.combine(start_date, time()))})"


def is_on_or_before(timestamp: str, end_date: date) -> str:
    """Check whether a timestamp is on or before a date, including that entire day."""
    return f"({timestamp} < {literal(datetime.combine(end_date + timedelta(days=1), time()))})"


def calendar_months_between(start_date: str, end_date: str) -> str:
    """Count the month boundaries between two dates, ignoring the day of the month."""
    return f"((year({end_date}) - year({start_date})) * 12 + month({end_date}) - month({start_date}))"


def has_tenure(onboard_date: str, as_of: str, min_days: int) -> str:
    """Check whether the as-of date is at least ``min_days`` after onboarding."""
    return f"(datediff({as_of}, {onboard_date}) >= {literal(min_days)})"


def _case_variants(text: str) -> list[str]:
    """Return every upper/lower case variant of a string, starting with the original."""
    char_variants = (dict.fromkeys([char, char.swapcase()]) for char in text)
    return ["".join(chars) for chars in product(*char_variants)]
