"""Tests for micro-batch processing and failure recovery in the streaming jobs."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lendgate import EligibilityPolicy
from lendgate.errors import MissingSnapshotError, RunConflictError
from lendgate.sources.delimited import BUREAU_HEADERS
from lendgate.streaming.decisions import LiveBureauScreen, LiveEligibility
from lendgate.streaming.loans import LoanState
from lendgate.streaming.sales import ActivitySpells
from tests.made_up import (
    AUGUST,
    OCTOBER,
    account,
    agent,
    approval,
    make_arrow_table,
    bureau_line,
    sale,
    make_tables,
)


def _write_source_file(source: str, rows: list[dict], path: Path) -> None:
    if source == "bureau_extract":
        lines = [
            BUREAU_HEADERS,
            *([row[name] for name in BUREAU_HEADERS.values()] for row in rows),
        ]
        path.write_text("".join("|".join(line) + "\n" for line in lines))
    else:
        pq.write_table(make_arrow_table(source, rows), path)


@pytest.mark.parametrize(
    ("job_class", "row"),
    [(LiveEligibility, sale(4000)), (LiveBureauScreen, bureau_line("a"))],
)
def test_stream_continues_when_static_tables_are_empty(
    spark, empty_data, tmp_path, job_class, row
):
    job = job_class(spark, str(tmp_path), empty_data)
    for file_name in ("first", "second"):
        _write_source_file(job_class.source, [row], tmp_path / file_name)
        job.catch_up()
    assert len(job.table.applied()) == 2 and job.read().collect() == []


def test_streaming_eligibility_fails_on_missing_snapshots(spark, empty_data, tmp_path):
    with pytest.raises(MissingSnapshotError):
        LiveEligibility(
            spark,
            str(tmp_path),
            empty_data,
            EligibilityPolicy(as_of=date(2023, 10, 25)),
        ).start()


def test_stream_rejects_restart_with_changed_settings(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    ActivitySpells(
        spark, f"{tmp_path}/inbox", pause_days=30, out_dir=f"{tmp_path}/out"
    ).catch_up()
    with pytest.raises(RunConflictError, match="pause_days"):
        ActivitySpells(
            spark, f"{tmp_path}/inbox", pause_days=7, out_dir=f"{tmp_path}/out"
        ).catch_up()


def test_stream_fails_on_bureau_file_with_reordered_columns(
    spark, empty_data, tmp_path
):
    (tmp_path / "turned.csv").write_text(
        "|".join(reversed(BUREAU_HEADERS)) + "\n0|0|0|0|0|007\n"
    )
    with pytest.raises(StreamingQueryException, match="header does not conform"):
        LiveBureauScreen(spark, str(tmp_path), empty_data).catch_up()


@pytest.mark.parametrize(
    "damaged", ['a|0|0|0|0|0|"called twice', "a|0|0", "a|0|0||5000|0|0|"]
)
def test_stream_fails_on_malformed_bureau_file_before_writing_decisions(
    spark, tmp_path, damaged
):
    # The malformed records are synthetic.
    headers = [*BUREAU_HEADERS, "remarks"]
    (tmp_path / "damaged.csv").write_text(
        f"{'|'.join(headers)}\n{damaged}\na|0|0|5000|0|0|\n"
    )
    tables = make_tables(spark, candidates=[{"row_no": 1, "mobile_number": "a"}])
    job = LiveBureauScreen(spark, str(tmp_path), tables, headers=headers)
    with pytest.raises(StreamingQueryException, match="damaged.csv"):
        job.catch_up()
    assert job.read().collect() == []

    (tmp_path / "damaged.csv").write_text(
        f"{'|'.join(headers)}\na|0|0|0|0|0|\na|0|0|5000|0|0|\n"
    )
    job.catch_up()
    assert job.read().collect() == [(1, "a", 2, False)]


def test_running_stream_processes_backlog_in_micro_batches(spark, tmp_path):
    for snapshot_date in (OCTOBER, AUGUST):
        _write_source_file(
            LoanState.source, [account(7, snapshot_date)], tmp_path / str(snapshot_date)
        )
    job = LoanState(spark, str(tmp_path))
    query = job.start(interval="100 milliseconds", max_files=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert len(job.table.applied()) == 2
    assert job.read().select("first_seen", "snapshot_date").collect() == [
        (AUGUST, OCTOBER)
    ]
