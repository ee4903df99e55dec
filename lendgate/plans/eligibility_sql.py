"""DuckDB reference queries for the eligibility jobs (the first pipeline stage)."""

from lendgate.plans.shared_sql import COHORT, ELIGIBLE, LIST_ENTRIES

GTV_BY_MONTH = """
SELECT user_key, sum(if(month_label ILIKE 'aug-23', amount, 0)) AS gtv_m2,
       sum(if(month_label ILIKE 'sep-23', amount, 0)) AS gtv_m1,
       sum(if(month_label ILIKE 'oct-23', amount, 0)) AS gtv_m0
FROM agent_sales WHERE user_key IS NOT NULL GROUP BY user_key
"""

_FROM_SNAPSHOT_ON = "FROM loan_snapshots s WHERE s.urn = a.urn AND s.snapshot_date ="
_LISTED = f"EXISTS (FROM {LIST_ENTRIES} e WHERE e.urn = a.urn AND e.list_name ="

AGENT_FEATURES = f"""
SELECT a.*, gtv_m2, gtv_m1, gtv_m0, (gtv_m2 + gtv_m1 + gtv_m0)::DOUBLE / 3 AS gtv_avg,
       if(gtv_avg >= 25000, 'Yes', 'No') AS gtv_ok,
       coalesce(live.accounts, 0) AS live_accounts,
       if(live_accounts = 0, 'Inactive', 'Active') AS activity_status,
       (SELECT nullif(count(*), 0) FROM loan_history h
        WHERE h.urn = a.urn AND account_closed = 1 AND closed_date <= '2023-10-24') AS closed_loans,
       (SELECT max(overdue_days) {_FROM_SNAPSHOT_ON} '2023-10-24') AS dpd_m0,
       (SELECT max(overdue_days) {_FROM_SNAPSHOT_ON} '2023-09-30') AS dpd_m1,
       (SELECT max(overdue_days) {_FROM_SNAPSHOT_ON} '2023-08-31') AS dpd_m2,
       (SELECT min(emi_paid) {_FROM_SNAPSHOT_ON} '2023-10-24') AS min_emi_paid,
       (SELECT max(s.max_overdue_days) {_FROM_SNAPSHOT_ON} '2023-10-24') AS max_overdue_days,
       if({_LISTED} 'writeoff'), 'Yes', 'No') AS writeoff,
       if({_LISTED} 'otr'), 'Yes', 'No') AS otr,
       if({_LISTED} 'dls'), 'Yes', 'No') AS dls
FROM {COHORT} a
LEFT JOIN ({GTV_BY_MONTH}) g ON g.user_key = a.user_key
LEFT JOIN (SELECT urn, count(*) AS accounts FROM loan_snapshots
           WHERE snapshot_date = '2023-10-24' AND account_status NOT ILIKE '%close%'
           GROUP BY urn) live ON live.urn = a.urn
"""

ELIGIBLE_AGENTS = f"""
SELECT * REPLACE (dpd_m0::DOUBLE AS dpd_m0, dpd_m1::DOUBLE AS dpd_m1, dpd_m2::DOUBLE AS dpd_m2)
FROM ({AGENT_FEATURES}) WHERE user_key IN (SELECT user_key FROM {ELIGIBLE})
"""

FEATURE_REPORT_EXPORT = f"""
SELECT user_key, coalesce(closed_loans::VARCHAR, 'NA') AS closed_loans,
       coalesce(dpd_m0::VARCHAR, 'NA') AS dpd_m0, coalesce(dpd_m1::VARCHAR, 'NA') AS dpd_m1,
       coalesce(dpd_m2::VARCHAR, 'NA') AS dpd_m2, coalesce(min_emi_paid::VARCHAR, 'NA') AS min_emi_paid,
       coalesce(max_overdue_days::VARCHAR, 'NA') AS max_overdue_days
FROM ({AGENT_FEATURES})
"""

BUREAU_REQUEST_EXPORT = f"""
SELECT user_mob AS applicant_id, min(user_key) AS user_key, count(*) AS agents
FROM {ELIGIBLE}
WHERE regexp_full_match(user_mob, '[0-9]{{10}}') AND user_mob <> '0000000000'
GROUP BY user_mob
"""
