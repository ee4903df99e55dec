"""DuckDB SQL reference queries for the offer and top-up quote steps."""

from lendgate.plans.publication_sql import PREAPPROVED_OFFERS
from lendgate.plans.shared_sql import NEW_OFFERS
from lendgate.plans.topups_sql import PRICED_LOANS, TOPUP_PRICING

OFFER_CONSTANTS = f"""
SELECT row_no, urn, branch_code, max_amount_approved, min_amount_approved, id, pre_approved, product,
       start_date, end_date, risk_score, top_up_roi, time_stamp
FROM {NEW_OFFERS}
"""

REMAINING_TENURE = f"""
SELECT loan_id, maturity_date, remaining_tenure, max_tenure
FROM topup_loans JOIN ({TOPUP_PRICING}) USING (loan_id)
"""

OFFER_ID = f"SELECT row_no, urn, branch_code, id FROM {NEW_OFFERS}"
RUN_STAMP = f"SELECT row_no, '202311' AS run_month, time_stamp FROM {NEW_OFFERS}"
OFFER_PROJECTION = PREAPPROVED_OFFERS
TOPUP_RATE = f"SELECT loan_id, risk_grade, rate FROM ({PRICED_LOANS})"
TOPUP_BASE_AMOUNT = (
    f"SELECT loan_id, sanctioned_amount, base_amount FROM ({PRICED_LOANS})"
)
TOPUP_RISK_UPLIFT = (
    f"SELECT loan_id, risk_grade, base_amount, graded_amount FROM ({PRICED_LOANS})"
)
TOPUP_FLOOR = f"SELECT loan_id, graded_amount, final_amount FROM ({PRICED_LOANS})"
TOPUP_FEE = f"SELECT loan_id, final_amount, fee FROM ({PRICED_LOANS})"
TOPUP_EMI = f"SELECT loan_id, rate, emi_6, emi_12 FROM ({TOPUP_PRICING})"
