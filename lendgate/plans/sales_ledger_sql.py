"""DuckDB reference query for the deduplicated sales ledger and its quarantine table."""

SALES_LEDGER_BUILD = """
WITH spellings AS (
    SELECT month::DATE AS month, lower(strftime(month, '%b-%y')) AS standard,
           unnest([standard, lower(strftime(month, '%B %Y')), strftime(month, '%Y-%m')]) AS spelling
    FROM range(DATE '2000-01-01', DATE '2100-01-01', INTERVAL 1 MONTH) months(month)
), sales AS (
    SELECT * EXCLUDE (loaded_at), count(*) AS deliveries, min(loaded_at) AS first_loaded_at
    FROM agent_sales GROUP BY ALL
)
SELECT sales.*, coalesce(month, date_trunc('month', sold_at)::DATE) AS sales_month,
       sales_month IS NOT NULL AND (lower(month_label) = standard) IS NOT TRUE AS recovered,
       CASE WHEN count(*) OVER (PARTITION BY sale_id) > 1 THEN 'conflict'
            WHEN agents.user_key IS NULL THEN 'unknown_seller' WHEN amount IS NULL THEN 'no_amount'
            WHEN sales_month IS NULL THEN 'no_month' ELSE 'ok' END AS status
FROM sales LEFT JOIN spellings ON spelling = lower(trim(month_label, ' '))
LEFT JOIN agents ON agents.user_key = sales.user_key
"""
