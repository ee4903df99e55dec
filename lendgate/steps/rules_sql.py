"""DuckDB reference queries for the single-rule steps."""

from lendgate.plans.eligibility_sql import AGENT_FEATURES
from lendgate.plans.screening_sql import (
    BUREAU_TOTALS,
    MATCHED_CANDIDATES,
    TRUNCATED_TOTALS,
)
from lendgate.plans.shared_sql import RULE_RESULTS


def _passing_agents_sql(rule: str, select_list: str) -> str:
    predicate = f"user_key IN (SELECT user_key FROM {RULE_RESULTS} WHERE {rule})"
    return f"SELECT user_key, {select_list} FROM ({AGENT_FEATURES}) WHERE {predicate}"


DPD_TO_DOUBLE = f"""
SELECT user_key, urn, dpd_m0::DOUBLE AS dpd_m0, dpd_m1::DOUBLE AS dpd_m1, dpd_m2::DOUBLE AS dpd_m2
FROM ({AGENT_FEATURES})
"""

TRUNCATE_AMOUNTS = f"""
SELECT applicant_id, writeoff_old, writeoff_recent, overdue_amount FROM ({TRUNCATED_TOTALS})
"""

FEATURE_CHECKPOINT = AGENT_FEATURES
RULE_VINTAGE = _passing_agents_sql("vintage", "onboard_date, vintage_bucket")
RULE_GTV = _passing_agents_sql("gtv", "gtv_avg, gtv_ok")
RULE_EMI_PAID = _passing_agents_sql("emi_paid", "urn, min_emi_paid, max_overdue_days")
RULE_ZERO_DPD = _passing_agents_sql("zero_dpd", "urn, dpd_m0, dpd_m1, dpd_m2")
RULE_MAX_OVERDUE = _passing_agents_sql(
    "max_overdue_days", "urn, min_emi_paid, max_overdue_days"
)
RULE_NOT_LISTED = _passing_agents_sql(
    "writeoff AND otr AND dls", "urn, writeoff, otr, dls"
)
TOTAL_WRITEOFF = f"SELECT applicant_id, writeoff_old, writeoff_recent, writeoff_total FROM ({BUREAU_TOTALS})"
JOIN_BUREAU = MATCHED_CANDIDATES
RULE_BUREAU_OVERDUE = f"SELECT * FROM ({MATCHED_CANDIDATES}) WHERE overdue_amount = 0"
RULE_RECENT_WRITEOFF = f"SELECT * FROM ({MATCHED_CANDIDATES}) WHERE writeoff_recent = 0"
RULE_OLD_WRITEOFF = f"SELECT * FROM ({MATCHED_CANDIDATES}) WHERE writeoff_old <= 5000"
