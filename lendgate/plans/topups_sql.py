"""DuckDB reference queries for the top-up jobs."""

from lendgate.plans.shared_sql import PASSING_NUMBERS

PRICED_LOANS = """
SELECT *, CASE risk_grade WHEN 'Low Risk' THEN 24.5 WHEN 'Medium Risk' THEN 26
                          WHEN 'High Risk' THEN 27.5 ELSE 0 END AS rate,
       if(sanctioned_amount > 50000, 50000, sanctioned_amount)::DECIMAL(20, 2) * 0.4 AS base_amount,
       base_amount * CASE risk_grade WHEN 'Low Risk' THEN 1.15 WHEN 'Medium Risk' THEN 1.10 ELSE 1 END
           AS graded_amount,
       if(graded_amount < 10000, 10000, graded_amount) AS final_amount,
       final_amount * 0.0118 AS fee
FROM topup_loans
"""


def _payment_cents_sql(months: str) -> str:
    principal_cents = "(p.final_amount * 100)::DOUBLE"
    annuity_payment = (
        f"{principal_cents} * (p.rate / 1200) / (1 - pow(1 + p.rate / 1200, -{months}))"
    )
    return f"round_even(if(p.rate = 0, {principal_cents} / {months}, {annuity_payment}), 0)"


TOPUP_PRICING = f"""
SELECT loan_id, p.rate::DOUBLE AS rate, base_amount::DOUBLE AS base_amount,
       p.final_amount::DOUBLE AS final_amount, fee::DOUBLE AS fee,
       -{_payment_cents_sql("6")} / 100 AS emi_6, -{_payment_cents_sql("12")} / 100 AS emi_12,
       (maturity_date - DATE '2023-11-02') / 30 AS remaining_tenure, remaining_tenure AS max_tenure
FROM ({PRICED_LOANS}) p
"""

SCREENED_TOPUP_QUOTES = f"""
SELECT loan_id, mobile_number, rate, final_amount, fee, emi_6, emi_12
FROM ({TOPUP_PRICING}) JOIN topup_loans USING (loan_id) WHERE mobile_number IN {PASSING_NUMBERS}
"""

_OPTIONS = f"""(
    SELECT *, {_payment_cents_sql("tenure_months")}::BIGINT AS level_cents
    FROM (SELECT *, unnest([6, 12]) AS tenure_months FROM ({PRICED_LOANS})) p
    WHERE sanctioned_amount IS NOT NULL
)"""

_INTEREST_CENTS = "round_even((owed * rate)::DOUBLE / 1200, 0)::BIGINT"

TOPUP_REPAYMENT_SCHEDULE = f"""
WITH RECURSIVE months AS (
    SELECT loan_id, tenure_months, rate, level_cents, 1 AS installment_no,
           round_even(final_amount * 100, 0)::BIGINT AS owed
    FROM {_OPTIONS}
    UNION ALL
    SELECT loan_id, tenure_months, rate, level_cents, installment_no + 1,
           owed + {_INTEREST_CENTS} - level_cents
    FROM months WHERE installment_no < tenure_months
)
SELECT loan_id, tenure_months, installment_no, owed * 0.01 AS opening_balance, charged * 0.01 AS interest,
       (paid - charged) * 0.01 AS principal, paid * 0.01 AS payment
FROM (SELECT *, {_INTEREST_CENTS} AS charged,
             if(installment_no = tenure_months, owed + charged, level_cents) AS paid
      FROM months)
"""

TOPUP_EFFECTIVE_RATE = f"""
WITH RECURSIVE bisection AS (
    SELECT loan_id, tenure_months, rate::DOUBLE AS rate, (final_amount - fee)::DOUBLE AS payout,
           level_cents / 100 AS payment, 0.5::DOUBLE AS i, 0.25::DOUBLE AS stride, 0 AS step
    FROM {_OPTIONS}
    UNION ALL
    SELECT loan_id, tenure_months, rate, payout, payment,
           i + if(payment * (1 - pow(1 + i, -tenure_months)) / i > payout, stride, -stride),
           stride / 2, step + 1
    FROM bisection WHERE step < 55
)
SELECT loan_id, tenure_months, rate, payout, payment, 1200 * i AS annual_rate,
       100 * (pow(1 + i, 12) - 1) AS effective_annual_rate
FROM bisection WHERE step = 55
"""
