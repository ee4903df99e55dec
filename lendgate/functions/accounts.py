"""Account status expressions for loan dump and loan history rows."""

from __future__ import annotations

from datetime import date

from lendgate.functions.expressions import case_when, literal

# Inclusive upper bound on days past due for each overdue bucket. Anything higher is "91+".
OVERDUE_BUCKETS = {"current": 0, "1-30": 30, "31-60": 60, "61-90": 90}

# Borrowers more than this many days past due (DPD) are classified as bad.
BAD_DPD = 30


def is_closed(status: str = "account_status") -> str:
    """Check whether a free-text status contains ``close``, ignoring case. Null for a null status.

    ``PRE-CLOSED`` and ``Foreclosed`` are closed, while ``Foreclosure`` is still active.
    """
    return f"({status} RLIKE '(?i)close')"


def is_live(status: str = "account_status") -> str:
    """Check whether a status is non-null and not closed. Never null."""
    return f"({status} IS NOT NULL AND NOT {is_closed(status)})"


def is_closed_as_of(as_of: date) -> str:
    """Check whether a loan history row is flagged closed with a closing date on or before ``as_of``."""
    return f"(account_closed = 1 AND closed_date <= {literal(as_of)})"


def overdue_bucket(overflow_label: str = "91+", unknown: str | None = "unknown") -> str:
    """Classify a loan dump row as ``closed``, or otherwise bucket it by days past due."""
    bucket_conditions = {
        name: f"overdue_days <= {max_days}"
        for name, max_days in OVERDUE_BUCKETS.items()
    }
    return case_when(
        {
            "closed": is_closed(),
            **bucket_conditions,
            overflow_label: "overdue_days IS NOT NULL",
        },
        otherwise=unknown,
    )
