"""DuckDB reference queries for the offer table reports."""

from lendgate.plans.shared_sql import LIST_ENTRIES

REPEATED_OFFER_AUDIT = """
WITH limits AS (
    SELECT id, time_stamp, max(max_amount_approved) AS amount FROM offer_history
    WHERE id IS NOT NULL GROUP BY ALL
), reissues AS (
    SELECT b.time_stamp, a.amount IS DISTINCT FROM b.amount AS changed
    FROM limits b JOIN limits a ON a.id = b.id AND a.time_stamp < b.time_stamp
    QUALIFY a.time_stamp = max(a.time_stamp) OVER (PARTITION BY b.id, b.time_stamp)
)
SELECT time_stamp, count(*) AS offer_rows, count(*) - count(DISTINCT o) AS exact_copies,
       count(*) - count(id) AS null_id_rows, count(DISTINCT id) AS ids,
       (SELECT count(*) FROM reissues r WHERE r.time_stamp = o.time_stamp) AS reissued_ids,
       (SELECT count(*) FROM reissues r WHERE r.time_stamp = o.time_stamp AND changed) AS changed_ids
FROM offer_history o GROUP BY time_stamp
"""

OFFER_LIMIT_HISTORY = """
WITH limits AS (
    SELECT urn, time_stamp, max(max_amount_approved) AS credit_limit FROM offer_history
    WHERE urn IS NOT NULL AND max_amount_approved IS NOT NULL GROUP BY ALL
), ended AS (
    SELECT *, (SELECT min(b.time_stamp) FROM limits b WHERE b.urn = a.urn AND b.time_stamp > a.time_stamp
               AND b.credit_limit <> a.credit_limit) AS valid_to
    FROM limits a
)
SELECT urn, row_number() OVER (PARTITION BY urn ORDER BY min(time_stamp))::INT AS version_no,
       credit_limit, min(time_stamp) AS valid_from, valid_to
FROM ended GROUP BY urn, credit_limit, valid_to
"""

OFFER_TAKEUP = """
SELECT o.*, count(loan_id) AS loans, coalesce(sum(sanctioned_amount), 0) AS sanctioned_total,
       first(loan_id ORDER BY disbursed_date, loan_id) AS first_loan_id,
       min(disbursed_date - start_date)::INT AS days_to_takeup
FROM (SELECT DISTINCT urn, start_date, end_date FROM offer_history
      WHERE urn IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL) o
LEFT JOIN loan_history h ON h.urn = o.urn AND disbursed_date BETWEEN start_date AND end_date
GROUP BY o.urn, start_date, end_date
"""

OFFER_ASOF_DPD = """
SELECT o.*, snapshot_date, dpd, coalesce(dpd > 0, false) AS offered_while_overdue
FROM (SELECT DISTINCT urn, start_date FROM offer_history WHERE urn IS NOT NULL AND start_date IS NOT NULL) o
ASOF LEFT JOIN (SELECT urn, snapshot_date, max(overdue_days) AS dpd FROM loan_snapshots GROUP BY ALL) s
  ON s.urn = o.urn AND start_date >= snapshot_date
"""

OFFER_WITHDRAWALS = f"""
SELECT urn, CASE WHEN 'writeoff' IN lists THEN 'writeoff' WHEN 'otr' IN lists THEN 'otr'
                 WHEN 'dls' IN lists THEN 'dls' WHEN dpd > 0 THEN 'overdue' END AS reason,
       dpd, offers, largest_limit
FROM (SELECT urn, count(DISTINCT id) AS offers, max(max_amount_approved) AS largest_limit,
             (SELECT list(list_name) FROM {LIST_ENTRIES} e WHERE e.urn = o.urn) AS lists,
             (SELECT max(overdue_days) FROM loan_snapshots s
              WHERE s.urn = o.urn AND snapshot_date = '2023-10-24') AS dpd
      FROM offer_history o WHERE DATE '2023-10-24' BETWEEN start_date AND end_date GROUP BY urn)
WHERE reason IS NOT NULL
"""

OFFER_EXPOSURE = """
WITH days AS (SELECT DATE '2022-12-31' + unnest(range(305))::INT AS day), limits AS MATERIALIZED (
    SELECT day, urn, max(max_amount_approved) AS amount
    FROM days JOIN offer_history ON day BETWEEN start_date AND end_date
    WHERE urn IS NOT NULL AND max_amount_approved IS NOT NULL GROUP BY ALL
)
SELECT d.day AS exposure_date, count(a.urn) AS customers, coalesce(sum(a.amount), 0) AS exposure,
       count(a.urn) - count(b.urn) AS new_customers
FROM days d LEFT JOIN limits a ON a.day = d.day LEFT JOIN limits b ON b.urn = a.urn AND b.day = a.day - 1
WHERE d.day >= '2023-01-01' GROUP BY d.day
"""

PREAPPROVED_LOAN_PERFORMANCE = """
WITH loans AS (
    SELECT loan_id, disbursed_date, sanctioned_amount, count(o.urn) > 0 AS pre_approved,
           max(max_amount_approved) AS credit_limit
    FROM loan_history h
    LEFT JOIN offer_history o ON o.urn = h.urn AND disbursed_date BETWEEN start_date AND end_date
    WHERE disbursed_date IS NOT NULL GROUP BY ALL
)
SELECT date_trunc('month', disbursed_date)::DATE AS disbursal_month, pre_approved, count(*) AS loans,
       coalesce(sum(sanctioned_amount), 0) AS sanctioned_total,
       count(*) FILTER (sanctioned_amount > credit_limit) AS above_limit, count(worst) AS observed,
       count(*) FILTER (worst > 30) AS went_bad, went_bad / nullif(observed, 0) AS bad_rate,
       count(*) FILTER (loan_id IN (SELECT loan_id FROM writeoffs WHERE written_back_status = 0))
           AS written_off
FROM loans LEFT JOIN (SELECT loan_id, max(overdue_days) AS worst FROM loan_snapshots GROUP BY loan_id)
USING (loan_id) GROUP BY 1, 2
"""
