"""DuckDB reference queries for the offer publication jobs (stage 3)."""

from lendgate.plans.shared_sql import ELIGIBLE, NEW_OFFERS

PREAPPROVED_OFFERS = f"SELECT * EXCLUDE (row_no) FROM {NEW_OFFERS}"

MERGE_OFFERS = f"""
WITH earlier AS (
    SELECT * FROM offer_history WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY time_stamp DESC,
        max_amount_approved DESC NULLS LAST, min_amount_approved DESC NULLS LAST) = 1
), batch AS (
    SELECT * FROM {NEW_OFFERS} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no DESC) = 1
)
SELECT id, max_amount_approved, min_amount_approved, time_stamp,
       if(id IN (SELECT id FROM earlier), 'updated', 'inserted') AS outcome
FROM batch
UNION ALL
SELECT id, max_amount_approved, min_amount_approved, time_stamp, 'kept'
FROM earlier WHERE id NOT IN (SELECT id FROM batch)
"""

APPROVAL_LIMITS = """
SELECT row_no, urn, branch_code, round_even(a.max_amount_approved, 0)::BIGINT AS max_amount_approved,
       15000::BIGINT AS min_amount_approved,
       coalesce(round_even(a.max_amount_approved, 0) < 15000, false) AS below_minimum
FROM approvals a
"""

APPROVAL_AUDIT = f"""
SELECT *, NOT (missing_key OR bad_amounts OR repeated OR not_eligible) AS accepted FROM (
    SELECT row_no, urn IS NULL OR urn = '' OR branch_code IS NULL OR branch_code = '' AS missing_key,
           max_amount_approved IS NULL OR min_amount_approved IS NULL OR max_amount_approved <= 0
               OR min_amount_approved <= 0 OR min_amount_approved > max_amount_approved AS bad_amounts,
           EXISTS (FROM approvals o WHERE o.urn = p.urn AND o.row_no < p.row_no) AS repeated,
           NOT EXISTS (FROM {ELIGIBLE} e WHERE e.urn = p.urn) AS not_eligible
    FROM approvals p
)
"""
