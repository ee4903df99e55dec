"""DuckDB reference queries for the sales reports."""

from lendgate.plans.shared_sql import COHORT, MONTHLY_SALES, WINDOW_SALES

ROLLING_GTV = f"""
WITH sold AS MATERIALIZED {MONTHLY_SALES}, grid AS (
    SELECT user_key, since, unnest(generate_series(since, DATE '2023-10-01', INTERVAL 1 MONTH))::DATE
               AS sales_month
    FROM (SELECT user_key, min(sales_month) AS since FROM sold GROUP BY user_key)
), months AS MATERIALIZED (
    SELECT g.user_key, g.since, g.sales_month,
           coalesce(sum(gtv) FILTER (s.sales_month = g.sales_month), 0) AS own, coalesce(sum(gtv), 0) AS three
    FROM grid g LEFT JOIN sold s
      ON s.user_key = g.user_key AND date_diff('month', s.sales_month, g.sales_month) BETWEEN 0 AND 2
    GROUP BY ALL
)
SELECT user_key, sales_month, own AS gtv, three::DOUBLE / 3 AS gtv_avg,
       if(three >= 75000, 'Yes', 'No') AS gtv_ok,
       date_diff('month', coalesce((SELECT max(f.sales_month) FROM months f WHERE f.user_key = m.user_key
                                    AND f.sales_month <= m.sales_month AND f.three < 75000), since - 1),
                 sales_month)::INT AS ok_streak
FROM months m
"""

GTV_SPIKE_CHECK = f"""
WITH sold AS MATERIALIZED {MONTHLY_SALES}, months AS (
    SELECT g.user_key, n, coalesce(gtv, 0) AS gtv
    FROM (SELECT DISTINCT user_key, unnest(range(4, 11)) AS n FROM sold) g
    LEFT JOIN sold s ON s.user_key = g.user_key AND sales_month = make_date(2023, n, 1)
)
SELECT * REPLACE (usual_gtv::DOUBLE AS usual_gtv) FROM (
    SELECT user_key, sum(gtv) FILTER (n >= 8) AS window_gtv, sum(gtv) FILTER (n = 10) AS october_gtv,
           list_sum((list(gtv ORDER BY gtv) FILTER (n < 10))[3:4]) * 0.5 AS usual_gtv,
           (count(*) FILTER (n < 10 AND gtv > 0))::INT AS selling_months
    FROM months GROUP BY user_key
) WHERE window_gtv >= 75000 AND window_gtv - october_gtv + usual_gtv < 75000
"""

TOP_AGENTS_PER_BRANCH = f"""
SELECT branch_code,
       row_number() OVER (PARTITION BY branch_code ORDER BY window_gtv DESC, user_key)::INT AS branch_rank,
       user_key, window_gtv, window_gtv / sum(window_gtv) OVER (PARTITION BY branch_code) AS branch_share
FROM {COHORT} JOIN {WINDOW_SALES} USING (user_key) WHERE window_gtv > 0
QUALIFY branch_rank <= 10
"""

ONBOARDING_COHORT_ACTIVITY = f"""
SELECT onboard_month, months_since, count(*) AS agents, count(m.gtv) AS active_agents,
       count(*) FILTER (m.gtv >= 25000) AS threshold_agents, coalesce(sum(m.gtv), 0) AS gtv
FROM (SELECT user_key, date_trunc('month', onboard_date)::DATE AS onboard_month,
             unnest(generate_series(0, date_diff('month', onboard_date, DATE '2023-10-24')))::INT
                 AS months_since
      FROM {COHORT}) a
LEFT JOIN {MONTHLY_SALES} m
  ON m.user_key = a.user_key AND sales_month = onboard_month + to_months(months_since)
GROUP BY ALL
"""

GTV_DRIFT = f"""
WITH totals AS MATERIALIZED (
    SELECT sales_month < '2023-08-01' AS is_baseline, user_key, sum(gtv) AS total FROM {MONTHLY_SALES}
    WHERE year(sales_month) = 2023 AND month(sales_month) IN (2, 3, 4, 8, 9, 10) GROUP BY ALL
), bins AS MATERIALIZED (
    SELECT bin::INT AS bin, if(bin < 10, ordered[ceil(bin * len(ordered) / 10)::INT], NULL) AS upper_cut
    FROM (SELECT ordered, unnest(range(1, 11)) AS bin
          FROM (SELECT list(total ORDER BY total) AS ordered FROM totals WHERE is_baseline))
), counts AS (
    SELECT bin, upper_cut, count(*) FILTER (is_baseline) AS baseline_agents,
           count(*) FILTER (NOT is_baseline) AS current_agents
    FROM bins LEFT JOIN (SELECT *, 1 + (SELECT count(*) FROM bins WHERE upper_cut < total) AS bin
                         FROM totals) USING (bin)
    GROUP BY ALL
)
SELECT bin, upper_cut, baseline_agents, current_agents, (c - b) * ln(c / b) AS stability_term
FROM (SELECT *, nullif(baseline_agents, 0) / sum(baseline_agents) OVER () AS b,
             nullif(current_agents, 0) / sum(current_agents) OVER () AS c FROM counts)
WHERE (SELECT count(DISTINCT is_baseline) FROM totals) = 2
"""
