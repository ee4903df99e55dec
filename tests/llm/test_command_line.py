"""Tests for the corpus report CLI, using synthetic texts."""

import pytest

from lendgate.llm.__main__ import REPORTS, main
from tests.llm.corpus import documents


def test_report_is_written_under_its_name(spark, tmp_path):
    rows = [
        (1, "some made-up words"),
        (2, "SOME made-up words"),
        (3, "quite another text"),
        (4, None),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    main(
        [
            "fingerprint_neighbours",
            "--data",
            str(tmp_path),
            "--out-dir",
            f"{tmp_path}/out",
        ]
    )
    report_df = spark.read.parquet(f"{tmp_path}/out/fingerprint_neighbours")
    assert dict(report_df.select("doc_id", "n_equal").collect()) == {
        1: 1,
        2: 1,
        3: 0,
        4: 0,
    }


def test_help_lists_all_reports(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {report.__name__ for report in REPORTS} <= set(
        capsys.readouterr().out.split()
    )
