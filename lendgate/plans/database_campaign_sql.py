"""DuckDB reference query for a campaign run whose offer table is seeded from ``offer_history``."""

from lendgate.plans.eligibility_sql import ELIGIBLE_AGENTS
from lendgate.plans.preapproval_sql import PREAPPROVAL_RUN
from lendgate.plans.shared_sql import PASSING_NUMBERS

DATABASE_CAMPAIGN_RUN = f"""
WITH published AS MATERIALIZED ({PREAPPROVAL_RUN})
SELECT *, coalesce(mobile_number IN {PASSING_NUMBERS}, false) AS cleared,
       (SELECT count(*) FROM offer_history o WHERE o.urn = agent.urn) AS earlier_offers,
       (SELECT count(*) FROM (SELECT urn FROM offer_history UNION ALL SELECT urn FROM published) o
        WHERE o.urn = agent.urn) AS total_offers
FROM ({ELIGIBLE_AGENTS}) agent
"""
