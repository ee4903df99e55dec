"""DuckDB reference queries for the eligibility policy reports."""

from lendgate.plans.eligibility_sql import AGENT_FEATURES
from lendgate.plans.shared_sql import RULE_NAMES, RULE_RESULTS

_RULES = f"(SELECT unnest({list(RULE_NAMES)}) AS rule_name, unnest(range(1, 9))::INT AS step)"
_FAILED = ", ".join(f"if({name}, [], ['{name}'])" for name in RULE_NAMES)
_FAILURES = f"failures AS MATERIALIZED (SELECT *, flatten([{_FAILED}]) AS failed FROM {RULE_RESULTS})"

REJECTION_REASONS = f"""
WITH {_FAILURES}
SELECT user_key, eligible, len(failed)::INT AS failed_count, failed[1] AS first_failed,
       coalesce(array_to_string(failed, ','), '') AS failed_rules
FROM failures
"""

ELIGIBILITY_FUNNEL = f"""
WITH {_FAILURES}, exits AS (
    SELECT failed, coalesce(list_position({list(RULE_NAMES)}, failed[1]), 99) AS exit_step FROM failures
)
SELECT step, rule_name, (SELECT count(*) FROM exits WHERE exit_step > step) AS remaining,
       (SELECT count(*) FROM exits WHERE exit_step = step) AS removed,
       (SELECT count(*) FROM exits WHERE list_contains(failed, rule_name)) AS failing
FROM (SELECT 'cohort' AS rule_name, 0 AS step UNION ALL FROM {_RULES})
"""

RULE_OVERLAP = f"""
WITH {_FAILURES}
SELECT a.rule_name AS rule_a, b.rule_name AS rule_b,
       (SELECT count(*) FROM failures WHERE list_has_all(failed, [a.rule_name, b.rule_name])) AS both_fail,
       (SELECT count(*) FROM failures
        WHERE NOT eligible AND list_has_all([a.rule_name, b.rule_name], failed)) AS gained_if_dropped
FROM {_RULES} a JOIN {_RULES} b ON a.step <= b.step
"""

POLICY_THRESHOLD_SWEEP = f"""
WITH facts AS MATERIALIZED (
    SELECT v.*, f.min_emi_paid AS paid, f.max_overdue_days AS worst
    FROM {RULE_RESULTS} v JOIN ({AGENT_FEATURES}) f USING (user_key)
), variants AS (
    SELECT *, unnest([0, 30, 60]) AS max_overdue FROM (
        SELECT *, unnest([6, 9, 12]) AS min_emi FROM (
            SELECT *, unnest([15000, 20000, 25000, 30000, 40000]) AS min_gtv FROM (
                SELECT unnest([92, 183]) AS min_days)))
)
SELECT min_days, min_gtv, min_emi, max_overdue, count(*) FILTER (admitted) AS eligible,
       count(*) FILTER (admitted AND NOT today) AS gained, count(*) FILTER (today AND NOT admitted) AS lost
FROM (SELECT variants.*, eligible AS today,
             zero_dpd AND writeoff AND otr AND dls AND DATE '2023-10-24' - onboard_date >= min_days
                 AND window_gtv >= 3 * min_gtv AND coalesce(paid >= min_emi, true)
                 AND coalesce(worst <= max_overdue, true) AS admitted
      FROM variants LEFT JOIN facts ON true)
GROUP BY ALL
"""

NEAR_MISS_AGENTS = f"""
SELECT user_key, branch_code, greatest(92 - (DATE '2023-10-24' - onboard_date), 0)::INT AS days_to_wait,
       greatest(75000 - window_gtv, 0) AS gtv_shortfall
FROM {RULE_RESULTS} WHERE NOT eligible AND {" AND ".join(RULE_NAMES[2:])}
"""

BRANCH_ELIGIBILITY_ROLLUP = f"""
WITH v AS MATERIALIZED (
    SELECT branch_code, year(onboard_date)::INT AS onboard_year, eligible AS passes, window_gtv
    FROM {RULE_RESULTS}
)
SELECT grain, branch_code, onboard_year, count(*) AS agents, count(*) FILTER (passes) AS eligible,
       avg(passes::INT) AS eligible_share, sum(if(passes, window_gtv, 0)) AS eligible_gtv
FROM (SELECT 'branch_year' AS grain, * FROM v
      UNION ALL SELECT 'branch', branch_code, NULL, passes, window_gtv FROM v
      UNION ALL SELECT 'year', NULL, onboard_year, passes, window_gtv FROM v
      UNION ALL SELECT 'all', NULL, NULL, passes, window_gtv FROM v)
GROUP BY ALL
"""
