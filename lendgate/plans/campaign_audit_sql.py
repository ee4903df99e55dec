"""DuckDB reference queries for the campaign audits."""

from lendgate.plans.screening_sql import BUREAU_DECISIONS
from lendgate.plans.shared_sql import (
    APPLICANTS,
    LIST_ENTRIES,
    RULE_RESULTS,
    applicant_summary_sql,
)

CAMPAIGN_FUNNEL = f"""
SELECT branch_code, count(*) AS agents, count(*) FILTER (stage >= 1) AS eligible,
       count(*) FILTER (stage >= 2) AS with_bureau_record, count(*) FILTER (stage >= 3) AS cleared,
       count(*) FILTER (stage = 4) AS offered, count(*) FILTER (stage = 3) AS awaiting_approval,
       avg((stage = 4)::INT) AS offered_share
FROM (SELECT branch_code, CASE WHEN NOT eligible THEN 0 WHEN outcome IS NULL THEN 1
                               WHEN outcome <> 'pass' THEN 2
                               WHEN urn IN (SELECT urn FROM approvals) THEN 4 ELSE 3 END AS stage
      FROM {RULE_RESULTS} LEFT JOIN {APPLICANTS} ON user_mob = applicant_id)
GROUP BY branch_code
"""


def _normalize_mobile_sql(column: str) -> str:
    stripped = rf"regexp_replace({column}, '[ -]|\.0[ -]*$', '', 'g')"
    is_valid_format = (
        rf"regexp_full_match({stripped}, '[0-9]{{10,13}}|\+[0-9]{{11,13}}')"
    )
    return f"if({is_valid_format}, nullif(right({stripped}, 10), '0000000000'), NULL)"


_NORMALIZED_EXTRACT = f"(SELECT * REPLACE ({_normalize_mobile_sql('applicant_id')} AS applicant_id) FROM bureau_extract)"

MISSED_BUREAU_MATCHES = f"""
SELECT d.*, c.applicant_id AS cleaned_mobile, c.bureau_lines AS cleaned_lines, c.outcome AS cleaned_outcome
FROM ({BUREAU_DECISIONS}) d
JOIN {applicant_summary_sql(_NORMALIZED_EXTRACT)} c ON c.applicant_id = {_normalize_mobile_sql("d.mobile_number")}
WHERE c.bureau_lines > d.bureau_lines
"""

_DEDUPLICATED_EXTRACT = """(
    SELECT min(record_no) AS record_no, * EXCLUDE (record_no, file_name, remarks)
    FROM bureau_extract GROUP BY ALL
)"""

REPEATED_BUREAU_LINES_IMPACT = f"""
SELECT applicant_id, a.bureau_lines - b.bureau_lines AS extra_lines, a.outcome AS counted_outcome,
       b.outcome AS true_outcome, (a.outcome = 'pass') <> (b.outcome = 'pass') AS verdict_changes
FROM {APPLICANTS} a JOIN {applicant_summary_sql(_DEDUPLICATED_EXTRACT)} b USING (applicant_id)
WHERE extra_lines > 0
"""

TOPUP_OBJECTIONS = f"""
WITH dump AS (SELECT * FROM loan_snapshots WHERE snapshot_date = '2023-10-24')
SELECT loan_id, urn, 'not_in_dump' AS objection FROM topup_loans ANTI JOIN dump USING (loan_id)
UNION SELECT loan_id, t.urn, 'closed' FROM topup_loans t JOIN dump USING (loan_id)
      WHERE account_status ILIKE '%close%'
UNION SELECT loan_id, t.urn, 'overdue' FROM topup_loans t JOIN dump USING (loan_id) WHERE overdue_days > 0
UNION SELECT loan_id, urn, 'matured' FROM topup_loans WHERE maturity_date <= '2023-10-24'
UNION SELECT loan_id, urn, list_name FROM topup_loans JOIN {LIST_ENTRIES} USING (urn)
"""
