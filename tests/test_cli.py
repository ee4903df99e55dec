import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from lendgate.cli import build_parser, main
from lendgate.streaming.loans import LoanState
from tests.made_up import account, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_report_is_written_to_directory_named_after_command(awkward_data, tmp_path):
    grid_args = "--min-days 92 --min-gtv 1 2 3 --min-emi 12 --max-overdue 0 30"
    path_args = f"--data {awkward_data} --out-dir {tmp_path}"
    main(f"policy_threshold_sweep {path_args} --as-of 2023-09-30 {grid_args}".split())
    assert pq.read_table(tmp_path / "policy_threshold_sweep").num_rows == 6


def test_approval_sheet_is_published_to_database(spark, database, tmp_path):
    header = "urn,branch_code,Max_amount_approved,Min_amount_approved"
    (tmp_path / "sheet.csv").write_text(f"{header}\n01,02,9,1\n")
    (tmp_path / "database.json").write_text(json.dumps({"url": database.url}))
    main(
        f"""preapproved_offers --source approvals {tmp_path}/sheet.csv --out-dir {tmp_path}/out
        --offer-date 2023-10-31 --run-time 2024-05-06 --database {tmp_path}/database.json
        --offer-table published""".split()
    )
    assert [row.id for row in database.table(spark, "published").collect()] == [
        "01_02_202405"
    ]


def test_stream_command_processes_available_files(spark, tmp_path):
    inbox = write_tables(tmp_path / "inbox", {"loan_snapshots": [account(1)]})
    main(f"stream_loan_state --inbox {inbox} --out-dir {tmp_path}/out".split())
    assert LoanState(spark, inbox, f"{tmp_path}/out").read().count() == 1


def test_invalid_input_exits_with_error_message(awkward_data, tmp_path, capsys):
    assert (
        main(
            f"eligible_agents --data {awkward_data} --out-dir {tmp_path} --as-of 2023-10-25".split()
        )
        == 1
    )
    assert "no loan snapshot for 2023-10-25" in capsys.readouterr().err


def test_campaign_dates_are_required_and_run_date_defaults_to_today():
    with pytest.raises(SystemExit):
        build_parser().parse_args("eligible_agents --data in --out-dir out".split())
    today = date.today()
    assert (
        build_parser()
        .parse_args("topup_pricing --data in --out-dir out".split())
        .run_date
        >= today
    )
