"""Boundary tests for every eligibility threshold, and checks on what the eligibility stage writes."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from lendgate import Tables
from lendgate.errors import MissingSnapshotError
from lendgate.plans import eligibility_history, offer_book, policy_analysis
from lendgate.sources.schemas import SCHEMAS
from tests.comparison import assert_same_rows
from tests.made_up import (
    AUGUST,
    OCTOBER,
    SEPTEMBER,
    account,
    agent,
    sale,
    make_tables,
)

OUTSIDE_COHORT = "outside the cohort"

# Case name -> (overrides applied to an otherwise eligible agent, expected failed rules).
BOUNDARY_CASES = {
    "last day before the programme": (
        {"agent": {"approved_on": datetime(2021, 3, 31, 23, 59)}},
        OUTSIDE_COHORT,
    ),
    "first day of the programme": (
        {"agent": {"approved_on": datetime(2021, 4, 1)}},
        "",
    ),
    "late on the as-of date": (
        {"agent": {"approved_on": datetime(2023, 10, 24, 23, 59)}},
        "vintage",
    ),
    "after the as-of date": (
        {"agent": {"approved_on": datetime(2023, 10, 25)}},
        OUTSIDE_COHORT,
    ),
    "never approved": ({"agent": {"approved_on": None}}, OUTSIDE_COHORT),
    "91 days": ({"agent": {"approved_on": datetime(2023, 7, 25)}}, "vintage"),
    "92 days": ({"agent": {"approved_on": datetime(2023, 7, 24, 23, 59)}}, ""),
    "a cent short": ({"sales": [{"amount": "74999.99"}]}, "gtv"),
    "no sales": ({"sales": []}, "gtv"),
    "reversed": ({"sales": [{}, {"amount": -1}]}, "gtv"),
    "re-sent": ({"sales": [{"amount": 37_500}] * 2}, ""),
    "label in capitals": ({"sales": [{"month_label": "AUG-23"}]}, ""),
    "padded label": ({"sales": [{"month_label": "Oct-23 "}]}, "gtv"),
    "month before the window": ({"sales": [{"month_label": "Jul-23"}]}, "gtv"),
    "12 instalments": ({"loans": [{"emi_paid": 12}]}, ""),
    "11 instalments on one loan": (
        {"loans": [{"emi_paid": 11}, {"emi_paid": 40}]},
        "emi_paid",
    ),
    "11 instalments a month ago": ({"loans": [{"emi_paid": 11, "day": SEPTEMBER}]}, ""),
    "blank loan": (
        {"loans": [{"emi_paid": None, "overdue_days": None, "max_overdue_days": None}]},
        "",
    ),
    "a day late in August": (
        {"loans": [{"overdue_days": 1, "day": AUGUST}]},
        "zero_dpd",
    ),
    "late between month ends": (
        {"loans": [{"overdue_days": 9, "day": date(2023, 9, 25)}]},
        "",
    ),
    "paid ahead": ({"loans": [{"overdue_days": -1}]}, "zero_dpd"),
    "paid ahead on one loan": ({"loans": [{"overdue_days": -1}, {}]}, ""),
    "30 days at worst": ({"loans": [{"max_overdue_days": 30}]}, ""),
    "31 days on a closed loan": (
        {"loans": [{"max_overdue_days": 31, "account_status": "Closed"}]},
        "max_overdue_days",
    ),
    "write-off reversed": ({"writeoffs": [1]}, ""),
    "write-off of unknown status": ({"writeoffs": [None]}, ""),
    "one of two write-offs reversed": ({"writeoffs": [0, 1]}, "writeoff"),
    "on two lists, twice": ({"listed": 2}, "otr,dls"),
    "no urn": (
        {
            "agent": {"urn": None},
            "loans": [{"emi_paid": 0}],
            "writeoffs": [0],
            "listed": 1,
        },
        "",
    ),
}


@pytest.fixture(scope="module")
def failed_rules(spark) -> dict[str, str]:
    rows = {name: [] for name in SCHEMAS}
    for key, (case, _) in enumerate(BOUNDARY_CASES.values(), start=4000):
        agent_row = agent(key, **case.get("agent", {}))
        urn = agent_row["urn"]
        rows["agents"].append(agent_row)
        rows["agent_sales"] += [
            sale(key, **overrides) for overrides in case.get("sales", [{}])
        ]
        rows["loan_snapshots"] += [
            account(urn, **overrides) for overrides in case.get("loans", [])
        ]
        rows["writeoffs"] += [
            {"urn": urn, "written_back_status": status}
            for status in case.get("writeoffs", [])
        ]
        rows["otr_list"] += [{"urn": urn}] * case.get("listed", 0)
        rows["dls_list"] += [{"urn": urn}] * case.get("listed", 0)
    decisions_df = policy_analysis.rejection_reasons(spark, make_tables(spark, **rows))
    failures_by_key = dict(decisions_df.select("user_key", "failed_rules").collect())
    return {
        name: failures_by_key.get(key, OUTSIDE_COHORT)
        for key, name in enumerate(BOUNDARY_CASES, start=4000)
    }


@pytest.mark.parametrize("case", BOUNDARY_CASES)
def test_eligibility_rule_boundaries(failed_rules, case):
    assert failed_rules[case] == BOUNDARY_CASES[case][1]


def test_decisions_are_invariant_to_row_order_partitioning_and_duplicates(
    spark, awkward_data
):
    baseline = Tables(spark, awkward_data)
    duplicate_tolerant_tables = ("loan_snapshots", "writeoffs", "otr_list", "dls_list")
    perturbed = baseline.with_sources(
        agent_sales=baseline["agent_sales"].repartition(5),
        **{
            name: baseline[name].union(baseline[name]).repartition(3)
            for name in duplicate_tolerant_tables
        },
    )
    assert_same_rows(
        *(
            policy_analysis.rejection_reasons(spark, tables).collect()
            for tables in (perturbed, baseline)
        )
    )


@pytest.mark.parametrize(
    "job",
    [
        eligibility_history.eligibility_backfill,
        eligibility_history.eligibility_refresh,
        policy_analysis.rejection_reasons,
        offer_book.offer_withdrawals,
    ],
)
def test_missing_snapshot_fails_job_before_writing(spark, empty_data, tmp_path, job):
    tables = Tables(spark, empty_data)
    tables = tables.with_sources(
        loan_snapshots=tables["loan_snapshots"].filter(f"snapshot_date != '{OCTOBER}'")
    )
    with pytest.raises(MissingSnapshotError, match=str(OCTOBER)):
        job(spark, tables, out_dir=str(tmp_path))
    assert not list(tmp_path.iterdir())
