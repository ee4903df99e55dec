"""Tests for incrementally updated tables and the shared checkpoint directory."""

import random
from datetime import date

import pytest

from lendgate import Tables
from lendgate.operators.sales import HAS_SELLER_AND_MONTH
from lendgate.plans.sales_ledger import SalesLedger
from lendgate.plans.shared_sql import MONTHLY_SALES
from lendgate.sources.folders import (
    Folder,
    new_scratch_folder,
    scratch_folder,
    get_checkpoint_folder,
)
from tests.comparison import assert_matches_sql

SCHEMA = {"key": "int", "value": "int"}


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


def rows(spark, *values: str):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(values)} AS t(key, value, deleted)"
    )


def test_sales_ledger_merge_is_idempotent_and_order_independent(
    spark, folder, awkward_data
):
    sales_df = Tables(spark, awkward_data)["agent_sales"]
    ledger = SalesLedger(folder)
    was_applied = [
        ledger.merge(sales_df.filter(f"pmod(sale_id, 3) = {n}"), f"load-{n}")
        for n in (2, 0, 2, 1, 0)
    ]
    assert was_applied == [True, True, False, True, False]
    assert_matches_sql(
        ledger.months.read(), f"SELECT * FROM {MONTHLY_SALES}", awkward_data
    )
    assert (
        ledger.set_aside.read().count()
        == sales_df.count() - sales_df.filter(HAS_SELLER_AND_MONTH).count()
        > 0
    )


def test_scratch_folder_uses_checkpoint_dir_and_is_cleaned_up(spark):
    assert new_scratch_folder(spark).path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    with scratch_folder(spark) as scratch:
        scratch.write(spark.range(1))
    assert not scratch.exists() and get_checkpoint_folder(spark).exists()


def test_cluster_requires_configured_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(spark)
