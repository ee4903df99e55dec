"""Shared DuckDB subqueries for the jobs' reference queries, assuming the default policies.

The queries favour readability over performance and share no code with the Spark jobs.
"""

WINDOW_LABELS = "lower(month_label) IN ('aug-23', 'sep-23', 'oct-23')"

COHORT = """(
    SELECT user_key, branch_name, branch_code, user_mob AS mobile_number,
           approved_on::DATE AS onboard_date, urn,
           if((DATE '2023-10-24' - onboard_date) / 30.44 >= 6, 'Yes', 'No') AS vintage_6m,
           if((DATE '2023-10-24' - onboard_date) / 30.44 >= 3, '>=3 Month', '< 3 Months') AS vintage_bucket
    FROM agents
    WHERE user_key >= 3036 AND approved_on::DATE BETWEEN '2021-04-01' AND '2023-10-24'
)"""

WINDOW_SALES = f"""(
    SELECT user_key, coalesce(sum(amount), 0) AS window_gtv
    FROM agent_sales WHERE user_key IS NOT NULL AND {WINDOW_LABELS} GROUP BY user_key
)"""

MONTHLY_SALES = """(
    SELECT user_key, try_strptime(left(month_label, 4) || '20' || right(month_label, 2), '%b-%Y')::DATE
               AS sales_month,
           coalesce(sum(amount), 0) AS gtv, count(*) AS sale_rows, max(loaded_at) AS last_loaded_at
    FROM agent_sales
    WHERE user_key IS NOT NULL AND sales_month IS NOT NULL
      AND regexp_full_match(month_label, '[A-Za-z]{3}-[0-9]{2}')
    GROUP BY ALL
)"""

LIST_ENTRIES = """(
    SELECT urn, 'writeoff' AS list_name, listed_on FROM writeoffs
    WHERE urn IS NOT NULL AND written_back_status = 0
    UNION ALL SELECT urn, 'otr', listed_on FROM otr_list WHERE urn IS NOT NULL
    UNION ALL SELECT urn, 'dls', listed_on FROM dls_list WHERE urn IS NOT NULL
)"""

RULE_NAMES = (
    "vintage",
    "gtv",
    "emi_paid",
    "zero_dpd",
    "max_overdue_days",
    "writeoff",
    "otr",
    "dls",
)


def rule_results_sql(as_of_date: str, listed_by: str = "9999-12-31") -> str:
    """Build a subquery of the cohort agents on ``as_of_date``, with a boolean per rule and ``eligible``."""
    as_of = f"DATE '{as_of_date}'"
    agent_snapshots = "FROM loan_snapshots s WHERE s.urn = a.urn AND s.snapshot_date"
    not_listed = f"""NOT EXISTS (FROM {LIST_ENTRIES} e WHERE e.urn = a.urn
                   AND (e.listed_on > DATE '{listed_by}') IS NOT TRUE AND e.list_name ="""
    return f"""(
    SELECT *, {" AND ".join(RULE_NAMES)} AS eligible FROM (
        SELECT a.user_key, a.urn, a.branch_code, a.user_mob, a.approved_on::DATE AS onboard_date,
               coalesce(g.sold, 0) AS window_gtv,
               {as_of} - a.approved_on::DATE >= 92 AS vintage,
               coalesce(g.sold >= 75000, false) AS gtv,
               NOT EXISTS ({agent_snapshots} = {as_of} AND s.emi_paid < 12) AS emi_paid,
               NOT EXISTS (SELECT 1 {agent_snapshots} IN ({as_of}, last_day({as_of} - INTERVAL 1 MONTH),
                                                   last_day({as_of} - INTERVAL 2 MONTH))
                           GROUP BY s.snapshot_date HAVING max(s.overdue_days) <> 0) AS zero_dpd,
               NOT EXISTS ({agent_snapshots} = {as_of} AND s.max_overdue_days > 30) AS max_overdue_days,
               {not_listed} 'writeoff') AS writeoff, {not_listed} 'otr') AS otr, {not_listed} 'dls') AS dls
        FROM agents a
        LEFT JOIN (SELECT user_key, sum(gtv) AS sold FROM {MONTHLY_SALES}
                   WHERE date_diff('month', sales_month, {as_of}) BETWEEN 0 AND 2
                   GROUP BY user_key) g USING (user_key)
        WHERE a.user_key >= 3036 AND a.approved_on::DATE BETWEEN '2021-04-01' AND {as_of}
    )
)"""


def normalize_key_sql(key: str) -> str:
    """Build SQL that trims spaces and one trailing ``.0`` from a key, yielding NULL unless only digits remain."""
    stripped_key = rf"regexp_replace(trim({key}, ' '), '\.0$', '')"
    return f"if(regexp_full_match({stripped_key}, '[0-9]+'), {stripped_key}, NULL)"


def is_missing_sql(column: str) -> str:
    """Build a predicate that checks whether a bureau field is null, blank or a null placeholder."""
    return f"(upper(trim(coalesce({column}, ''), ' ')) IN ('', 'NA', 'N/A', '#N/A', 'NULL', 'NONE', 'NAN'))"


def _is_valid_amount_sql(column: str) -> str:
    return (
        rf"regexp_full_match(trim({column}, ' '), '-?[0-9]{{1,12}}(\.[0-9]{{1,2}})?')"
    )


RULE_RESULTS = rule_results_sql("2023-10-24")
ELIGIBLE = f"(SELECT * FROM {RULE_RESULTS} WHERE eligible)"

_AMOUNT_COLUMNS = (
    "writeoff_old",
    "writeoff_recent",
    "overdue_amount",
    "installment",
    "outstanding",
)
_PARSED_AMOUNTS = ", ".join(
    f"if({_is_valid_amount_sql(x)}, try_cast({x} AS DECIMAL(18, 2)), NULL) AS {x}"
    for x in _AMOUNT_COLUMNS
)
_ALL_AMOUNTS_VALID = " AND ".join(
    f"({is_missing_sql(f'b.{x}')} OR {_is_valid_amount_sql(f'b.{x}')})"
    for x in _AMOUNT_COLUMNS
)


def _parsed_lines_sql(extract_table: str) -> str:
    return f"""(
    SELECT record_no, if({is_missing_sql("b.applicant_id")}, NULL, b.applicant_id) AS applicant_id, {_PARSED_AMOUNTS},
           CASE WHEN {is_missing_sql("b.applicant_id")} THEN 'no_key'
                WHEN {_ALL_AMOUNTS_VALID} THEN 'ok' ELSE 'unreadable' END AS status
    FROM {extract_table} b
)"""


def applicant_summary_sql(extract_table: str) -> str:
    """Build a subquery that aggregates a bureau extract into totals and an outcome per applicant."""
    return f"""(
    SELECT *, CASE WHEN unreadable THEN 'unreadable'
                   WHEN trunc(overdue_amount) <> 0 THEN 'overdue'
                   WHEN trunc(writeoff_recent) <> 0 THEN 'recent_writeoff'
                   WHEN trunc(writeoff_old) > 5000 THEN 'old_writeoff' ELSE 'pass' END AS outcome
    FROM (SELECT applicant_id, {", ".join(f"coalesce(sum({x}), 0) AS {x}" for x in _AMOUNT_COLUMNS)},
                 count(*) AS bureau_lines, bool_or(status = 'unreadable') AS unreadable
          FROM {_parsed_lines_sql(extract_table)} WHERE applicant_id IS NOT NULL GROUP BY applicant_id)
)"""


BUREAU_LINES = _parsed_lines_sql("bureau_extract")
APPLICANTS = applicant_summary_sql("bureau_extract")
PASSING_NUMBERS = f"(SELECT applicant_id FROM {APPLICANTS} WHERE outcome = 'pass')"

NEW_OFFERS = """(
    SELECT urn || '_' || branch_code || '_202311' AS id, urn, branch_code, 'Y' AS pre_approved,
           'pay_later' AS product, DATE '2023-10-01' AS start_date, DATE '2023-10-31' AS end_date,
           0 AS risk_score, '17' AS top_up_roi, max_amount_approved, min_amount_approved,
           '2023-11-02 09:30:00' AS time_stamp, row_no
    FROM approvals
)"""
