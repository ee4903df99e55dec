"""Expressions for customer ids (URNs) and mobile numbers, stored as strings to keep leading zeros."""

from __future__ import annotations

from lendgate.functions.expressions import literal

MOBILE_PATTERN = r"^(?!0{10})[0-9]{10}\z"
IDENTIFIER_PATTERN = r"^0*[1-9][0-9]*\z"
REPAIRABLE_PATTERN = r"^([0-9]+)(\.0)?\z"
DIALLED_NUMBER_PATTERN = r"^(?:\+?[0-9]{1,3})?([0-9]{10})(\.0)?\z"


def is_usable_mobile(mobile: str) -> str:
    """Check whether a number is valid for a bureau lookup: ten digits, not all zeros. Never null."""
    return f"({mobile} IS NOT NULL AND {mobile} RLIKE {literal(MOBILE_PATTERN)})"


def is_identifier(key: str) -> str:
    """Check whether a key is a valid id rather than a placeholder such as ``nan`` or ``0000000000``."""
    return f"({key} IS NOT NULL AND {key} RLIKE {literal(IDENTIFIER_PATTERN)})"


def cleaned_key(key: str) -> str:
    """Trim a key and strip the ``.0`` suffix that spreadsheets add. Null unless the result is all digits."""
    return f"nullif(regexp_extract(trim({key}), {literal(REPAIRABLE_PATTERN)}, 1), '')"


def cleaned_mobile(mobile: str) -> str:
    """Strip spaces, hyphens, any dialling prefix and ``.0`` from a mobile number. Null if invalid."""
    digits = f"regexp_extract(translate({mobile}, ' -', ''), {literal(DIALLED_NUMBER_PATTERN)}, 1)"
    return f"nullif(nullif({digits}, ''), '0000000000')"


def offer_id(urn: str, branch_code: str, run_month: str) -> str:
    """Build an underscore-separated offer id. Null if any part is null, to avoid a misleading partial id."""
    return f"concat({urn}, '_', {branch_code}, '_', {run_month})"
