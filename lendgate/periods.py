"""Reporting periods and their labels in the source systems."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

# Labels use English month names regardless of the system locale.
FULL_MONTH_NAMES = (
    *("January", "February", "March", "April", "May", "June"),
    *("July", "August", "September", "October", "November", "December"),
)
MONTH_NAMES = tuple(name[:3] for name in FULL_MONTH_NAMES)


@dataclass(frozen=True, order=True)
class Period:
    """A date range from the first of a month through ``end``, inclusive."""

    end: date

    @property
    def start(self) -> date:
        return self.end.replace(day=1)

    @property
    def previous(self) -> Period:
        """The previous full calendar month."""
        return Period(self.start - timedelta(days=1))

    @property
    def month_label(self) -> str:
        """The month label on sales rows, e.g. ``Oct-23``."""
        return f"{MONTH_NAMES[self.end.month - 1]}-{self.end:%y}"

    @property
    def month_code(self) -> str:
        """The month as it appears in offer IDs, e.g. ``202310``."""
        return f"{self.end:%Y%m}"

    @property
    def end_label(self) -> str:
        """The end date as it appears in loan snapshot column names, e.g. ``24Oct2023``."""
        return _format_day_label(self.end)

    @property
    def name(self) -> str:
        """The name of the period's loan snapshot, e.g. ``01Oct2023to24Oct2023``."""
        return f"{_format_day_label(self.start)}to{self.end_label}"


def trailing_periods(as_of: date, months: int) -> list[Period]:
    """Return the month-to-date period for ``as_of`` and the preceding full months, newest first."""
    periods = [Period(as_of)]
    while len(periods) < months:
        periods.append(periods[-1].previous)
    return periods


def month_end(day: date, months_ahead: int = 0) -> date:
    """Return the last day of the month that is ``months_ahead`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month + months_ahead, 12)
    return date(year, month + 1, 1) - timedelta(days=1)


def _format_day_label(day: date) -> str:
    return f"{day:%d}{MONTH_NAMES[day.month - 1]}{day:%Y}"
