"""A campaign gives the same results from differently named database tables as from Parquet tables."""

import json
from dataclasses import replace

import pytest

from lendgate import Tables
from lendgate.cli import main
from lendgate.operators.loans import filter_snapshot_dates
from lendgate.plans.eligibility_sql import ELIGIBLE_AGENTS
from tests.comparison import assert_matches_sql

EXTERNAL_COLUMN_MAPPING = {"Id": "user_key", "Phone": "user_mob", "CustomerNo": "urn"}


def rename_to_external_columns(df):
    return df.withColumnsRenamed(
        {internal: external for external, internal in EXTERNAL_COLUMN_MAPPING.items()}
    )


def test_command_reads_source_tables_from_database(
    spark, database, awkward_data, tmp_path
):
    database.append(
        rename_to_external_columns(Tables(spark, awkward_data)["agents"]), "master"
    )
    table_config = {
        "database": "hr",
        "name": "master",
        "columns": EXTERNAL_COLUMN_MAPPING,
        "split_on": "Id",
    }
    sources_config = {
        "databases": {"hr": {"url": database.url}},
        "tables": {"agents": table_config},
    }
    (tmp_path / "sources.json").write_text(json.dumps(sources_config))
    path_args = f"--data {awkward_data} --database-sources {tmp_path}/sources.json --out-dir {tmp_path}"
    assert main(f"eligible_agents {path_args} --as-of 2023-10-24".split()) == 0
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/eligible_agents"), ELIGIBLE_AGENTS, awkward_data
    )
