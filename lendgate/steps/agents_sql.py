"""DuckDB SQL reference queries for the agent and sales steps."""

from lendgate.plans.eligibility_sql import AGENT_FEATURES, GTV_BY_MONTH
from lendgate.plans.shared_sql import COHORT, normalize_key_sql

AGENT_COHORT = f"SELECT * FROM agents WHERE user_key IN (SELECT user_key FROM {COHORT})"

AGENT_PROJECTION = """
SELECT user_key, branch_name, branch_code, user_mob AS mobile_number, approved_on::DATE AS onboard_date, urn
FROM agents
"""

NORMALIZE_KEY = f"""
SELECT user_key::VARCHAR AS user_key, urn, user_mob AS mobile_number,
       {normalize_key_sql("urn")} AS cleaned_urn, {normalize_key_sql("user_mob")} AS cleaned_mobile
FROM agents
"""

TRAILING_MONTHS = """
SELECT sale_id, user_key, amount, month_offset, period_label
FROM agent_sales JOIN (VALUES (0, 'Oct-23'), (1, 'Sep-23'), (2, 'Aug-23')) p(month_offset, period_label)
  ON lower(month_label) = lower(period_label)
WHERE user_key IS NOT NULL
"""

ONBOARD_DATE = "SELECT user_key, approved_on::DATE AS onboard_date FROM agents"
VINTAGE_BUCKET = f"SELECT user_key, onboard_date, vintage_bucket FROM {COHORT}"
VINTAGE_SIX_MONTH = f"SELECT user_key, onboard_date, vintage_6m FROM {COHORT}"
MONTHLY_GTV = GTV_BY_MONTH
JOIN_GTV = f"SELECT user_key, gtv_m2, gtv_m1, gtv_m0 FROM ({AGENT_FEATURES})"
GTV_AVERAGE = f"SELECT user_key, gtv_avg FROM ({AGENT_FEATURES})"
GTV_THRESHOLD_FLAG = f"SELECT user_key, gtv_avg, gtv_ok FROM ({AGENT_FEATURES})"
