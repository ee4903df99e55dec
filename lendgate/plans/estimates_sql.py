"""DuckDB reference query for hot key detection. The sketch-based jobs have no exact result."""

APPROX_DOMINANT_KEYS = """
SELECT source_table, key_value, count(*) AS estimated_rows,
       sum(count(*)) OVER (PARTITION BY source_table)::BIGINT AS keyed_rows
FROM (SELECT 'agent_sales' AS source_table, user_key::VARCHAR AS key_value FROM agent_sales
      UNION ALL SELECT 'loan_snapshots', urn FROM loan_snapshots
      UNION ALL SELECT 'bureau_extract', applicant_id FROM bureau_extract)
WHERE key_value IS NOT NULL
GROUP BY source_table, key_value
QUALIFY estimated_rows * 2000 >= keyed_rows
"""
