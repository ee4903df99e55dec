"""DuckDB reference queries for the data quality checks."""

from lendgate.plans.shared_sql import WINDOW_LABELS, normalize_key_sql

PERIOD_CALENDAR_COVERAGE = """
SELECT *, sales_rows > 0 AND snapshot_rows > 0 AS ready FROM (
    SELECT p.*, (SELECT count(*) FROM agent_sales s WHERE s.month_label ILIKE p.month_label) AS sales_rows,
           (SELECT count(*) FROM agent_sales s
            WHERE s.month_label ILIKE p.month_label AND loaded_at::DATE > period_end) AS late_sales_rows,
           (SELECT count(*) FROM loan_snapshots WHERE snapshot_date = period_end) AS snapshot_rows
    FROM (VALUES (0, DATE '2023-10-01', DATE '2023-10-24', 'Oct-23', '24Oct2023', '202310'),
                 (1, DATE '2023-09-01', DATE '2023-09-30', 'Sep-23', '30Sep2023', '202309'),
                 (2, DATE '2023-08-01', DATE '2023-08-31', 'Aug-23', '31Aug2023', '202308')
         ) p(month_offset, period_start, period_end, month_label, end_label, month_code)
)
"""


def _key_audit_sql(table: str, key: str = "urn", agent_key: str = "urn") -> str:
    return f"""
    SELECT '{table}' AS source_table, count(*) AS total_rows, count(*) - count(k) AS null_rows,
           count(DISTINCT k) AS distinct_keys, count(*) FILTER (same) AS matched_rows,
           count(*) FILTER (alike AND NOT same) AS repairable_rows,
           count(k) FILTER (NOT alike AND NOT same) AS unmatched_rows
    FROM (SELECT s.{key} AS k, EXISTS (FROM agents a WHERE a.{agent_key} = s.{key}) AS same,
                 EXISTS (FROM agents a WHERE {normalize_key_sql(f"a.{agent_key}")} = {normalize_key_sql(f"s.{key}")}) AS alike
          FROM {table} s)"""


JOIN_KEY_AUDIT = " UNION ALL ".join(
    [
        *map(
            _key_audit_sql,
            ("loan_snapshots", "loan_history", "writeoffs", "otr_list", "dls_list"),
        ),
        _key_audit_sql("bureau_extract", "applicant_id", "user_mob"),
    ]
)

LOAN_BOOK_RECONCILIATION = """
WITH s AS (SELECT DISTINCT * FROM loan_snapshots WHERE snapshot_date = '2023-10-24'),
h AS (SELECT *, coalesce(account_closed = 1 AND closed_date <= '2023-10-24', false) AS closed
      FROM loan_history)
SELECT loan_id, 'not_in_history' AS finding, urn AS snapshot_urn, NULL::VARCHAR AS history_urn
FROM s ANTI JOIN h USING (loan_id)
UNION ALL SELECT loan_id, 'not_in_snapshot', NULL, urn
FROM h ANTI JOIN s USING (loan_id) WHERE NOT closed AND disbursed_date <= '2023-10-24'
UNION ALL SELECT loan_id, 'urn_differs', s.urn, h.urn
FROM s JOIN h USING (loan_id) WHERE s.urn IS DISTINCT FROM h.urn
UNION ALL SELECT loan_id, 'status_differs', s.urn, h.urn
FROM s JOIN h USING (loan_id) WHERE (account_status ILIKE '%close%') <> closed
"""

SNAPSHOT_SEQUENCE_CHECK = """
WITH s AS (SELECT DISTINCT * FROM loan_snapshots), pairs AS (
    SELECT b.loan_id, b.snapshot_date, a.snapshot_date AS previous_date, b.emi_paid < a.emi_paid AS emi_fell,
           b.max_overdue_days < a.max_overdue_days AS max_overdue_fell,
           a.account_status ILIKE '%close%' AND b.account_status NOT ILIKE '%close%' AS reopened,
           EXISTS (FROM (SELECT DISTINCT snapshot_date AS day FROM s)
                   WHERE day > a.snapshot_date AND day < b.snapshot_date) AS skipped_dump
    FROM s b ASOF JOIN s a ON a.loan_id = b.loan_id AND b.snapshot_date > a.snapshot_date
)
SELECT loan_id, snapshot_date, finding, previous_date
FROM pairs UNPIVOT (holds FOR finding IN (emi_fell, max_overdue_fell, reopened, skipped_dump))
WHERE holds
"""

RESENT_SALES_IMPACT = f"""
SELECT user_key, count(*) FILTER (delivery > 1) AS extra_rows, coalesce(sum(amount), 0) AS counted_gtv,
       coalesce(sum(amount) FILTER (delivery = 1), 0) AS true_gtv,
       (counted_gtv >= 75000) <> (true_gtv >= 75000) AS verdict_changes
FROM (SELECT *, row_number() OVER (PARTITION BY sale_id, user_key, month_label, amount, service, sold_at)
                    AS delivery
      FROM agent_sales WHERE user_key IS NOT NULL AND {WINDOW_LABELS})
GROUP BY user_key HAVING extra_rows > 0
"""
