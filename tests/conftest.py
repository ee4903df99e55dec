"""Shared fixtures for the Spark session and test datasets."""

import os
import uuid

import pytest
from pyspark.sql import SparkSession

from lendgate import Database, build_session
from lendgate.sources.folders import Folder
from tests.comparison import physical_plan
from tests.made_up import (
    generate_edge_case_tables,
    minimal_tables,
    write_edge_case_documents,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the path to a realistic dataset of 1,500 agents."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_documents(data_dir)
    return write_tables(data_dir, generate_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), minimal_tables())


@pytest.fixture
def database(spark) -> Database:
    """Return an empty in-memory Derby database embedded in Spark's JVM. It needs no server or port."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return Database(f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true")


@pytest.fixture
def written_plans(monkeypatch) -> list[tuple[str, str]]:
    """Record the output path and final physical plan of every table written during a test."""
    plans, original_write = [], Folder.write

    def write_and_record_plan(folder: Folder, df, **options) -> None:
        original_write(folder, df, **options)
        df.toArrow()
        plans.append((folder.path, physical_plan(df)))

    monkeypatch.setattr(Folder, "write", write_and_record_plan)
    return plans


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
