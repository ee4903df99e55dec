"""DuckDB reference query for the offers published by an end-to-end pre-approval run."""

from lendgate.plans.shared_sql import ELIGIBLE, NEW_OFFERS, PASSING_NUMBERS

PREAPPROVAL_RUN = f"""
SELECT * EXCLUDE (row_no) FROM {NEW_OFFERS}
WHERE urn IN (SELECT urn FROM {ELIGIBLE} WHERE user_mob IN {PASSING_NUMBERS})
"""
