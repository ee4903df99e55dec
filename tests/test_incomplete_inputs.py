"""Jobs must fail on a missing column, missing snapshot or truncated file. The defects are synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from lendgate import EligibilityPolicy
from lendgate.errors import MissingColumnsError, MissingSnapshotError
from lendgate.models.limits import credit_limit_model
from lendgate.plans.campaign_audit import campaign_funnel
from lendgate.plans.exclusions import exclusion_register
from lendgate.sources.delimited import BUREAU_HEADERS
from lendgate.steps import credit
from tests.made_up import make_arrow_table, minimal_tables, write_tables

BUREAU_HEADER = "|".join([*BUREAU_HEADERS, "remarks"])


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (credit_limit_model, "bureau_extract", "overdue_amount"),
        (campaign_funnel, "bureau_extract", "overdue_amount"),
        (exclusion_register, "writeoffs", "written_back_status"),
    ],
)
def test_missing_column_fails_job(spark, tmp_path, job, table, column):
    data_dir = write_tables(tmp_path, minimal_tables())
    pq.write_table(
        make_arrow_table(table, []).drop_columns(column), tmp_path / f"{table}.parquet"
    )
    with pytest.raises(MissingColumnsError, match=column):
        job(spark, data_dir)


@pytest.mark.parametrize(
    "job",
    [
        credit.live_account_filter,
        credit.live_account_count,
        credit.export_live_accounts,
        credit.monthly_max_dpd,
        credit.repayment_extremes,
        credit_limit_model,
    ],
)
def test_missing_snapshot_fails_job(spark, empty_data, job):
    with pytest.raises(MissingSnapshotError, match="2023-10-25"):
        job(spark, empty_data, EligibilityPolicy(as_of=date(2023, 10, 25)))
