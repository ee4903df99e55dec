"""DuckDB reference queries for the second-stage (bureau screening) jobs."""

from lendgate.plans.shared_sql import APPLICANTS, PASSING_NUMBERS, WINDOW_SALES

BUREAU_TOTALS = f"""
SELECT applicant_id, installment, outstanding, writeoff_old, writeoff_recent, overdue_amount,
       writeoff_old + writeoff_recent AS writeoff_total
FROM {APPLICANTS} WHERE NOT unreadable
"""

TRUNCATED_TOTALS = f"""
SELECT * REPLACE (trunc(writeoff_old)::BIGINT AS writeoff_old,
                  trunc(writeoff_recent)::BIGINT AS writeoff_recent,
                  trunc(overdue_amount)::BIGINT AS overdue_amount)
FROM ({BUREAU_TOTALS})
"""

MATCHED_CANDIDATES = f"SELECT * FROM candidates JOIN ({TRUNCATED_TOTALS}) ON mobile_number = applicant_id"

BUREAU_SCREEN = (
    f"SELECT * FROM ({MATCHED_CANDIDATES}) WHERE mobile_number IN {PASSING_NUMBERS}"
)

BUREAU_DECISIONS = f"""
SELECT row_no, mobile_number, coalesce(bureau_lines, 0) AS bureau_lines,
       coalesce(outcome, 'no_record') AS outcome
FROM candidates LEFT JOIN {APPLICANTS} ON mobile_number = applicant_id
"""

AGENT_DEBT_BURDEN = f"""
WITH debtors AS (
    SELECT user_key, branch_code, installment, window_gtv
    FROM agents JOIN {WINDOW_SALES} USING (user_key) JOIN ({BUREAU_TOTALS}) ON user_mob = applicant_id
    WHERE window_gtv > 0
)
SELECT user_key, branch_code, installment, window_gtv::DOUBLE / 3 AS gtv_avg,
       installment::DOUBLE / gtv_avg AS burden,
       1 + (SELECT count(*) FROM debtors o
            WHERE o.branch_code IS NOT DISTINCT FROM d.branch_code
              AND o.installment * d.window_gtv > d.installment * o.window_gtv) AS branch_rank
FROM debtors d
"""
