"""DuckDB SQL reference queries for the loan and exclusion list steps."""

from lendgate.plans.eligibility_sql import AGENT_FEATURES, FEATURE_REPORT_EXPORT
from lendgate.plans.shared_sql import LIST_ENTRIES

PERIOD_LABELS = """
SELECT snapshot_date, date_trunc('month', snapshot_date)::DATE AS period_start,
       strftime(snapshot_date, '%d%b%Y') AS end_label, strftime(snapshot_date, '%Y-%m-%d') AS iso_label,
       strftime(snapshot_date, '%Y%m') AS month_code, count(*) AS snapshot_rows
FROM loan_snapshots GROUP BY snapshot_date
"""

SNAPSHOT_SCAN = """
SELECT * FROM loan_snapshots WHERE snapshot_date IN ('2023-10-24', '2023-09-30', '2023-08-31')
"""

TRAILING_PERIODS = f"""
SELECT loan_id, urn, overdue_days, 10 - month(snapshot_date)::INT AS month_offset,
       date_trunc('month', snapshot_date)::DATE AS period_start, snapshot_date AS period_end
FROM ({SNAPSHOT_SCAN})
"""

LIVE_ACCOUNT_FILTER = """
SELECT * FROM loan_snapshots WHERE snapshot_date = '2023-10-24' AND account_status NOT ILIKE '%close%'
"""

CLOSED_LOAN_FILTER = """
SELECT * FROM loan_history WHERE account_closed = 1 AND urn IS NOT NULL AND closed_date <= '2023-10-24'
"""

MONTHLY_MAX_DPD = f"""
SELECT urn, max(overdue_days) FILTER (month_offset = 0) AS dpd_m0,
       max(overdue_days) FILTER (month_offset = 1) AS dpd_m1,
       max(overdue_days) FILTER (month_offset = 2) AS dpd_m2
FROM ({TRAILING_PERIODS}) WHERE urn IS NOT NULL GROUP BY urn
"""

REPAYMENT_EXTREMES = """
SELECT urn, min(emi_paid) AS min_emi_paid, max(max_overdue_days) AS max_overdue_days
FROM loan_snapshots WHERE snapshot_date = '2023-10-24' AND urn IS NOT NULL GROUP BY urn
"""

LIVE_ACCOUNT_COUNT = (
    f"SELECT urn, count(*) AS live_accounts FROM ({LIVE_ACCOUNT_FILTER}) GROUP BY urn"
)
EXPORT_LIVE_ACCOUNTS = (
    f"SELECT nullif(urn, '') AS urn, live_accounts FROM ({LIVE_ACCOUNT_COUNT})"
)
CLOSED_LOAN_COUNT = (
    f"SELECT urn, count(*) AS closed_loans FROM ({CLOSED_LOAN_FILTER}) GROUP BY urn"
)
EXCLUSION_LIST_FILTER = f"SELECT * FROM {LIST_ENTRIES}"
WRITEOFF_KEYS = f"SELECT DISTINCT urn, 'Yes' AS writeoff FROM {LIST_ENTRIES} WHERE list_name = 'writeoff'"
OTR_KEYS = "SELECT DISTINCT urn, 'Yes' AS otr FROM otr_list WHERE urn IS NOT NULL"
JOIN_LIVE_ACCOUNTS = f"SELECT user_key, urn, live_accounts FROM ({AGENT_FEATURES})"
ACTIVITY_STATUS = (
    f"SELECT user_key, urn, live_accounts, activity_status FROM ({AGENT_FEATURES})"
)
JOIN_MONTHLY_DPD = (
    f"SELECT user_key, urn, dpd_m0, dpd_m1, dpd_m2 FROM ({AGENT_FEATURES})"
)
JOIN_REPAYMENT = (
    f"SELECT user_key, urn, min_emi_paid, max_overdue_days FROM ({AGENT_FEATURES})"
)
JOIN_CLOSED_LOANS = f"SELECT user_key, urn, closed_loans FROM ({AGENT_FEATURES})"
FLAG_WRITEOFF = f"SELECT user_key, urn, writeoff FROM ({AGENT_FEATURES})"
FLAG_OTR = f"SELECT user_key, urn, otr FROM ({AGENT_FEATURES})"
FLAG_DLS = f"SELECT user_key, urn, dls FROM ({AGENT_FEATURES})"
FILL_DEFAULTS = (
    f"SELECT user_key, live_accounts, writeoff, otr, dls FROM ({AGENT_FEATURES})"
)
REPORT_NA_LABELS = FEATURE_REPORT_EXPORT
