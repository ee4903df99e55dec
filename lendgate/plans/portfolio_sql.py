"""DuckDB reference queries for the loan portfolio reports."""

PORTFOLIO_AT_RISK = """
SELECT snapshot_date, branch_code, count(*) AS loans, count(DISTINCT urn) AS customers,
       sum(owed) AS outstanding, sum(if(overdue_days > 0, owed, 0)) AS overdue_0,
       sum(if(overdue_days > 30, owed, 0)) AS overdue_30, sum(if(overdue_days > 90, owed, 0)) AS overdue_90,
       overdue_30 / nullif(sum(owed), 0) AS par_30
FROM (SELECT DISTINCT *, coalesce(outstanding, 0) AS owed FROM loan_snapshots)
WHERE account_status NOT ILIKE '%close%'
GROUP BY snapshot_date, branch_code
"""

DPD_ROLL_RATES = """
WITH s AS (
    SELECT DISTINCT *, CASE WHEN account_status ILIKE '%close%' THEN 'closed'
        WHEN overdue_days IS NULL THEN 'unknown' WHEN overdue_days > 90 THEN '91+'
        WHEN overdue_days > 60 THEN '61-90' WHEN overdue_days > 30 THEN '31-60'
        WHEN overdue_days > 0 THEN '1-30' ELSE 'current' END AS bucket
    FROM loan_snapshots WHERE snapshot_date = last_day(snapshot_date)
)
SELECT a.snapshot_date AS from_date, a.bucket AS from_bucket, coalesce(b.bucket, 'absent') AS to_bucket,
       count(*) AS loans, coalesce(sum(a.outstanding), 0) AS outstanding,
       count(*) / sum(count(*)) OVER (PARTITION BY from_date, from_bucket) AS roll_rate
FROM s a LEFT JOIN s b ON b.loan_id = a.loan_id AND b.snapshot_date = last_day(a.snapshot_date + 1)
WHERE last_day(a.snapshot_date + 1) IN (SELECT snapshot_date FROM s)
GROUP BY from_date, from_bucket, to_bucket
"""

DPD_PROJECTION = """
WITH RECURSIVE s AS MATERIALIZED (
    SELECT DISTINCT loan_id, snapshot_date, branch_code, CASE WHEN overdue_days > 90 THEN 'default'
        WHEN account_status ILIKE '%close%' THEN 'closed' WHEN overdue_days > 60 THEN '61-90'
        WHEN overdue_days > 30 THEN '31-60' WHEN overdue_days > 0 THEN '1-30'
        WHEN overdue_days <= 0 THEN 'current' END AS state
    FROM loan_snapshots WHERE snapshot_date = last_day(snapshot_date) AND state IS NOT NULL
), moves AS MATERIALIZED (
    SELECT a.state, b.state AS target, count(*) / sum(count(*)) OVER (PARTITION BY a.state) AS chance
    FROM s a JOIN s b ON b.loan_id = a.loan_id AND b.snapshot_date = last_day(a.snapshot_date + 1)
    WHERE a.state NOT IN ('default', 'closed') GROUP BY a.state, b.state
), book AS (
    SELECT branch_code, 0 AS ahead, state, count(*)::DOUBLE AS loans
    FROM s WHERE snapshot_date = '2023-09-30' GROUP BY ALL
    UNION ALL
    SELECT branch_code, ahead + 1, coalesce(target, state), sum(loans * coalesce(chance, 1))
    FROM book LEFT JOIN moves USING (state) WHERE ahead < 12 GROUP BY ALL
)
SELECT g.branch_code, g.ahead AS months_ahead, loan_state, coalesce(loans, 0) AS expected_loans
FROM (SELECT DISTINCT branch_code, ahead,
             unnest(['default', 'closed', 'current', '1-30', '31-60', '61-90']) AS loan_state
      FROM book WHERE ahead > 0) g
LEFT JOIN book b
  ON b.branch_code IS NOT DISTINCT FROM g.branch_code AND b.ahead = g.ahead AND b.state = loan_state
"""

DELINQUENCY_SPELLS = """
WITH seen AS (
    SELECT urn, snapshot_date, max(overdue_days) AS dpd FROM loan_snapshots
    WHERE urn IS NOT NULL AND overdue_days IS NOT NULL GROUP BY ALL
), spells AS (
    SELECT urn, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
           count(*) AS observations, max(dpd) AS peak_dpd
    FROM (SELECT *, sum((dpd <= 0)::INT) OVER (PARTITION BY urn ORDER BY snapshot_date) AS spell FROM seen)
    WHERE dpd > 0 GROUP BY urn, spell
)
SELECT *, (SELECT min(snapshot_date) FROM seen WHERE seen.urn = spells.urn AND snapshot_date > last_date)
              AS cleared_on
FROM spells
"""

WRITEOFF_VINTAGE_CURVES = """
WITH loans AS (
    SELECT date_trunc('month', disbursed_date)::DATE AS cohort_month, sanctioned_amount,
           (SELECT min(listed_on) FROM writeoffs w WHERE w.loan_id = h.loan_id AND written_back_status = 0)
               AS written_off_on
    FROM loan_history h WHERE disbursed_date < '2023-11-01'
), aged AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, DATE '2023-10-01')))::INT
                  AS age_months
    FROM loans
)
SELECT cohort_month, age_months, count(*) AS loans, count(*) FILTER (lost) AS written_off,
       coalesce(sum(sanctioned_amount) FILTER (lost), 0) AS written_off_sanctioned,
       written_off / count(*) AS writeoff_rate
FROM (SELECT *, written_off_on < cohort_month + to_months(age_months + 1) AS lost FROM aged)
GROUP BY cohort_month, age_months
"""
