"""DuckDB reference queries for the eligibility history jobs."""

from lendgate.plans.shared_sql import (
    LIST_ENTRIES,
    MONTHLY_SALES,
    RULE_RESULTS,
    rule_results_sql,
)

_DATES = (
    *("2023-01-31", "2023-02-28", "2023-03-31", "2023-04-30", "2023-05-31"),
    *("2023-06-30", "2023-07-31", "2023-08-31", "2023-09-30", "2023-10-24"),
)
_ELIGIBLE_BY_DATE = " UNION ALL ".join(
    f"SELECT {index} AS n, DATE '{day}' AS as_of, user_key, window_gtv FROM {rule_results_sql(day)} WHERE eligible"
    for index, day in enumerate(_DATES)
)

ELIGIBILITY_BACKFILL = f"""
WITH history AS MATERIALIZED ({_ELIGIBLE_BY_DATE}), starts AS (
    SELECT * FROM history h WHERE NOT EXISTS (FROM history p WHERE p.user_key = h.user_key AND p.n = h.n - 1)
)
SELECT as_of, user_key, window_gtv::DOUBLE / 3 AS gtv_avg,
       h.n + 1 - (SELECT max(s.n) FROM starts s WHERE s.user_key = h.user_key AND s.n <= h.n) AS streak
FROM history h
"""

ELIGIBILITY_REFRESH = f"""
SELECT user_key,
       CASE WHEN NOT b.eligible THEN 'left' WHEN a.eligible THEN 'stayed' ELSE 'entered' END AS outcome,
       (SELECT coalesce(sum(m.gtv), 0) FROM {MONTHLY_SALES} m
        WHERE m.user_key = b.user_key AND sales_month BETWEEN '2023-07-01' AND '2023-09-01') AS previous_gtv,
       b.window_gtv AS current_gtv
FROM {RULE_RESULTS} b LEFT JOIN {rule_results_sql("2023-09-25")} a USING (user_key)
WHERE a.eligible OR b.eligible
"""

POLICY_BACKTEST = f"""
SELECT eligible, count(*) AS agents, count(worst) AS observed, count(*) FILTER (worst > 30) AS went_bad,
       went_bad / nullif(observed, 0) AS bad_rate
FROM {rule_results_sql("2023-06-30", listed_by="2023-06-30")}
LEFT JOIN (SELECT urn, max(overdue_days) AS worst FROM loan_snapshots
           WHERE snapshot_date > '2023-06-30' GROUP BY urn) USING (urn)
GROUP BY eligible
"""

_FROM_SNAPSHOTS = "FROM loan_snapshots s WHERE s.urn = a.urn AND s.snapshot_date"
_LISTED = f"""EXISTS (FROM {LIST_ENTRIES} e WHERE e.urn = a.urn AND (listed_on > '2023-06-30') IS NOT TRUE
              AND list_name ="""

FEATURE_INFORMATION_VALUE = f"""
WITH agent AS (
    SELECT (SELECT max(overdue_days) {_FROM_SNAPSHOTS} > '2023-06-30') > 30 AS bad,
           DATE '2023-06-30' - approved_on::DATE AS tenure_days,
           (SELECT sum(if(month_label ILIKE 'apr-23', amount, 0))
                   + sum(if(month_label ILIKE 'may-23', amount, 0))
                   + sum(if(month_label ILIKE 'jun-23', amount, 0))
            FROM agent_sales g WHERE g.user_key = a.user_key)::DOUBLE / 3 AS gtv_avg,
           (SELECT count(*) {_FROM_SNAPSHOTS} = '2023-06-30' AND account_status NOT ILIKE '%close%') AS live_accounts,
           (SELECT nullif(count(*), 0) FROM loan_history h
            WHERE h.urn = a.urn AND account_closed = 1 AND closed_date <= '2023-06-30') AS closed_loans,
           (SELECT max(overdue_days) {_FROM_SNAPSHOTS} = '2023-06-30') AS dpd_m0,
           (SELECT max(overdue_days) {_FROM_SNAPSHOTS} = '2023-05-31') AS dpd_m1,
           (SELECT max(overdue_days) {_FROM_SNAPSHOTS} = '2023-04-30') AS dpd_m2,
           (SELECT min(emi_paid) {_FROM_SNAPSHOTS} = '2023-06-30') AS min_emi_paid,
           (SELECT max(s.max_overdue_days) {_FROM_SNAPSHOTS} = '2023-06-30') AS max_overdue_days,
           {_LISTED} 'writeoff') AS writeoff, {_LISTED} 'otr') AS otr, {_LISTED} 'dls') AS dls
    FROM agents a WHERE user_key >= 3036 AND approved_on::DATE BETWEEN '2021-04-01' AND '2023-06-30'
), binned AS (
    SELECT *, if(value IS NULL, 0, 1 + 10 * (rank() OVER (PARTITION BY feature ORDER BY value) - 1)
                                       // count(value) OVER (PARTITION BY feature))::INT AS bin
    FROM (SELECT bad, COLUMNS(* EXCLUDE (bad))::DOUBLE FROM agent WHERE bad IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (bad))))
), bins AS (
    SELECT feature, bin, min(value) AS low_value, max(value) AS high_value,
           count(*) FILTER (NOT bad) AS good_agents, count(*) FILTER (bad) AS bad_agents,
           (good_agents + 0.5) / sum(good_agents + 0.5) OVER (PARTITION BY feature) AS g,
           (bad_agents + 0.5) / sum(bad_agents + 0.5) OVER (PARTITION BY feature) AS b
    FROM binned GROUP BY feature, bin
)
SELECT * EXCLUDE (g, b), ln(g / b) AS evidence_weight,
       sum((g - b) * ln(g / b)) OVER (PARTITION BY feature) AS information_value
FROM bins
"""
