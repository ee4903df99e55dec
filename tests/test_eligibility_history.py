"""Tests for the eligibility history backfill, the eligible list refresh and the audit sample."""

import math
from collections import Counter
from datetime import date

import pytest

from lendgate import EligibilityPolicy
from lendgate.errors import InputError
from lendgate.plans.eligibility_history import eligibility_backfill, eligibility_refresh
from lendgate.plans.policy_analysis import decision_audit_sample
from lendgate.plans.shared_sql import RULE_RESULTS
from tests.comparison import run_sql
from tests.made_up import AUGUST, OCTOBER, SEPTEMBER, agent, sale, make_tables


def make_sellers(spark, **month_labels: str):
    """Build tables of agents with qualifying sales in one month each, e.g. ``key_4000="Aug-23"``."""
    label_by_key = {
        int(name.removeprefix("key_")): label for name, label in month_labels.items()
    }
    sales = [sale(key, month_label=label) for key, label in label_by_key.items()]
    return make_tables(
        spark, agents=[agent(key) for key in label_by_key], agent_sales=sales
    )


def test_backfill_rerun_overwrites_only_requested_partition(spark, tmp_path):
    def run_backfill(tables, *rerun_dates):
        history_df = eligibility_backfill(
            spark, tables, months=3, only=rerun_dates, out_dir=str(tmp_path)
        )
        return sorted(history_df.select("as_of", "user_key", "streak").collect())

    initial_rows = [(AUGUST, 4000, 1), (SEPTEMBER, 4000, 2), (OCTOBER, 4000, 3)]
    assert run_backfill(make_sellers(spark, key_4000="Aug-23")) == initial_rows
    updated_rows = [initial_rows[0], (SEPTEMBER, 4001, 2), initial_rows[2]]
    assert (
        run_backfill(make_sellers(spark, key_4001="Aug-23"), SEPTEMBER) == updated_rows
    )
    assert run_backfill(make_sellers(spark), SEPTEMBER) == [
        initial_rows[0],
        initial_rows[2],
    ]
    assert (
        spark.read.parquet(
            str(tmp_path / f"eligibility_history/as_of={AUGUST}")
        ).count()
        == 1
    )


def test_backfill_rejects_rerun_dates_not_in_history(spark, empty_data):
    with pytest.raises(ValueError, match="2023-09-25"):
        eligibility_backfill(spark, empty_data, only=[date(2023, 9, 25)])


def test_refresh_compares_against_as_of_date_of_stored_list(spark, tmp_path):
    tables = make_sellers(spark, key_4000="Jun-23")
    eligibility_refresh(
        spark, tables, EligibilityPolicy(as_of=AUGUST), date(2023, 7, 31), str(tmp_path)
    )
    assert eligibility_refresh(spark, tables, out_dir=str(tmp_path)).collect() == [
        (4000, "left", 75_000, 0)
    ]
    with pytest.raises(InputError, match=str(OCTOBER)):
        eligibility_refresh(
            spark, tables, EligibilityPolicy(as_of=SEPTEMBER), AUGUST, str(tmp_path)
        )


@pytest.mark.parametrize("data_set", ["sample_data", "awkward_data", "empty_data"])
def test_audit_sample_takes_five_percent_of_each_stratum(spark, request, data_set):
    data_dir = request.getfixturevalue(data_set)
    cohort = run_sql(
        f"SELECT user_key, branch_code, eligible FROM {RULE_RESULTS}", data_dir
    ).fetchall()
    stratum_sizes = Counter(row[1:] for row in cohort)

    sample = decision_audit_sample(spark, data_dir).collect()
    assert len(set(sample)) == len(sample)
    assert set(sample) <= {(*row, stratum_sizes[row[1:]]) for row in cohort}
    assert Counter(row[1:3] for row in sample) == {
        key: math.ceil(size / 20) for key, size in stratum_sizes.items()
    }
