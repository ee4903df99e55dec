"""Helpers for comparing a job's result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from lendgate.sources.schemas import SCHEMAS

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view of the same name."""
    connection = duckdb.connect()
    for name in (*SCHEMAS, "documents"):
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return duckdb.from_arrow(connection.sql(sql).to_arrow_table())


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the query, ignoring row order and float rounding."""
    expected = run_sql(sql, data_dir)
    duckdb_types = (str(dtype).partition("(")[0] for dtype in expected.types)
    expected_schema = [
        (name, SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype in zip(expected.columns, duckdb_types)
    ]
    actual_schema = [(name, dtype.partition("(")[0]) for name, dtype in df.dtypes]
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(df.collect(), expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output. After an action, it shows the final adaptive plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_same_rows(actual: list, expected: list) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_same_value, got, wanted)
        ), f"{got} != {wanted}"


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row) -> list:
    exact_values_first = sorted(
        enumerate(row), key=lambda cell: isinstance(cell[1], float) or cell[1] is None
    )
    return [
        (index, value is None, 0 if value is None else value)
        for index, value in exact_values_first
    ]
