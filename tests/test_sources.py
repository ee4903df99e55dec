"""Tests for delimited file, database and periodic snapshot sources. All malformed content is synthetic."""

from collections import Counter
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import NumberFormatException

from lendgate import Database, DatabaseTable, EligibilityPolicy, Tables
from lendgate.errors import InputError, MalformedFileError, MissingColumnsError
from lendgate.operators.cohort import select_cohort
from lendgate.periods import Period
from lendgate.sources.delimited import (
    BUREAU_DIALECT,
    DEFAULT_DIALECT,
    read_delimited,
    save_delimited,
)
from lendgate.sources.folders import new_scratch_folder
from tests.comparison import assert_same_rows, physical_plan
from tests.made_up import account, make_dataframe

ADVERSARIAL_TEXT = st.none() | st.text(alphabet=" \t\n\r\\\"'|,#0aé日", max_size=8)


@hypothesis_settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), min_size=60, max_size=60
    )
)
def test_arbitrary_text_round_trips_through_delimited_file(spark, rows):
    folder = new_scratch_folder(spark)
    saved_df = save_delimited(
        spark.createDataFrame(rows, "one string, two string"), folder, BUREAU_DIALECT
    )
    expected = [(one or None, two or None) for one, two in rows]
    assert_same_rows(saved_df.collect(), expected)
    assert_same_rows(
        read_delimited(spark, folder.path, BUREAU_DIALECT, ["one", "two"]).collect(),
        expected,
    )


def test_each_file_is_parsed_using_its_own_header(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("key,value,note\n001, a ,x\n")
    (tmp_path / "from excel [1].csv").write_bytes(
        '﻿"VALUE",Key\r\n"b,""c""",002\r\n'.encode()
    )
    (tmp_path / "later").mkdir()
    (tmp_path / "later/100%.csv").write_bytes(b'value,key\r\n"key,\nvalue",003\r\n')
    (tmp_path / "header only.csv").write_text("value,key\n")
    df = read_delimited(
        spark, str(tmp_path), DEFAULT_DIALECT, ["key", "value"], optional=["note"]
    )
    assert sorted(df.collect()) == [
        ("001", " a "),
        ("002", 'b,"c"'),
        ("003", "key,\nvalue"),
    ]


@pytest.mark.parametrize(
    "records",
    [
        '1,a,"called twice\n2,b,\n3,c,\n',
        '1,a,"x\ny"\n2,b,"left ""open""\n3,c,',
        '1,a,"called twice\n2,b,\n3,c,"and again\n4,d,\n',
        '1,a,"called twice\n2,b,"fine"\n',
        '"0001,a,\n2,b,\n',
        "1,a,\n2,b\n",
        "1,a,\n2,,b,\n",
        '1,a,"x\ny"\n2',
    ],
)
def test_read_fails_on_unclosed_quote_or_wrong_field_count(spark, tmp_path, records):
    (tmp_path / "good.csv").write_text("key,value,note\n1,2,3\n")
    (tmp_path / "bad.csv").write_text(f"key,value,note\n{records}")
    with pytest.raises(MalformedFileError, match="bad.csv"):
        read_delimited(spark, str(tmp_path), DEFAULT_DIALECT, ["key", "value"])


@pytest.mark.parametrize("spanning", [[], ["a\nb", 'c,\n"d",', "\n"]])
def test_quote_inside_unquoted_field_is_read_literally(
    spark, settings, tmp_path, spanning
):
    settings({"spark.sql.files.maxPartitionBytes": "16"})
    multiline_records = "".join(
        '2,"' + value.replace('"', '""') + '"\n' for value in spanning
    )
    (tmp_path / "in.csv").write_text(
        f'key,value\n1,a 5" nail\n{multiline_records}3,6"\n'
    )
    df = read_delimited(spark, str(tmp_path), DEFAULT_DIALECT, ["key", "value"])
    assert_same_rows(
        df.collect(),
        [("1", 'a 5" nail'), *(("2", value) for value in spanning), ("3", '6"')],
    )


@pytest.mark.parametrize("content", ["key\n1\n", "value\n1\n", "1,2\nkey,value\n"])
def test_read_fails_if_any_file_lacks_required_column(spark, tmp_path, content):
    (tmp_path / "good.csv").write_text("key,value\n1,2\n")
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(MissingColumnsError, match="bad.csv"):
        read_delimited(spark, str(tmp_path), DEFAULT_DIALECT, ["key", "value"])


def test_large_file_without_multiline_fields_is_split_into_partitions(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "4096"})
    (tmp_path / "big.csv").write_text(
        "value,key\n" + "".join(f'"key,{n}",{n}\n' for n in range(2000))
    )
    df = read_delimited(spark, str(tmp_path), DEFAULT_DIALECT, ["key", "value"])
    assert df.rdd.getNumPartitions() > 4
    assert set(df.collect()) == {(str(n), f"key,{n}") for n in range(2000)}


def test_float_identifiers_are_normalized_to_strings(spark):
    expected_urns = {
        9000000000.0: "9000000000",
        0.0: "0",
        -0.6: "-0.6",
        float("nan"): None,
    }
    df = spark.createDataFrame([(number,) for number in expected_urns], "URN double")
    assert [
        row.urn for row in Tables(spark, dls_list=df)["dls_list"].collect()
    ] == list(expected_urns.values())


def test_missing_spreadsheet_amount_is_null_and_malformed_amount_raises(spark):
    def load_approvals(amount: str):
        sheet_df = spark.sql(
            f"SELECT 'nan' AS urn, '' AS branch_code, '{amount}' AS max_amount_approved"
        )
        return Tables(
            spark, approvals=sheet_df.selectExpr("*", "' 5 ' AS min_amount_approved")
        )["approvals"]

    assert load_approvals("#N/A").collect() == [("nan", "", None, 5)]
    with pytest.raises(NumberFormatException):
        load_approvals("1,250").collect()


def test_unknown_tables_and_missing_paths_are_rejected(spark, tmp_path):
    with pytest.raises(InputError, match="agnets"):
        Tables(spark, agnets="somewhere")
    with pytest.raises(InputError, match="no source"):
        Tables(spark)["agents"]
    with pytest.raises(InputError, match="does not exist"):
        Tables(spark, agents=f"{tmp_path}/nothing")["agents"]


def test_cohort_jdbc_read_pushes_down_filters_and_prunes_columns(
    spark, database, awkward_data
):
    database.append(
        Tables(spark, awkward_data)["agents"].selectExpr("*", "1 AS unrelated"),
        "master",
    )
    agents_df = Tables(
        spark, agents=DatabaseTable(database, "master", split_on="user_key")
    )["agents"]
    plan = physical_plan(select_cohort(agents_df, EligibilityPolicy()))
    assert "numPartitions=8" in plan
    assert (
        "*GreaterThanOrEqual(user_key,3036)" in plan and "*LessThan(approved_on" in plan
    )
    assert "unrelated" not in plan


def test_partitioned_group_by_query_aggregates_each_row_once(spark, database):
    database.append(spark.range(100).selectExpr("id % 10 AS key"), "items")
    query = 'SELECT "key", COUNT(*) AS n FROM items WHERE MOD("key", {parts}) = {part} GROUP BY "key"'
    counts_df = database.query(spark, query)
    assert sorted(counts_df.collect()) == [(key, 10) for key in range(10)]
    assert (
        counts_df.selectExpr("spark_partition_id()").distinct().count()
        == database.max_connections
    )


def test_jdbc_partitions_are_balanced_on_skewed_column(spark, database):
    amount_expr = "CASE id WHEN 0 THEN NULL WHEN 1 THEN 9e9 WHEN 2 THEN -5 ELSE 15000 + pow(id % 80, 2) END"
    database.append(
        spark.range(800).selectExpr(f"cast({amount_expr} AS decimal(18,2)) AS amount"),
        "items",
    )
    df = database.table(spark, "items", split_on="amount", uneven=True)
    partition_sizes = Counter(df.selectExpr("spark_partition_id()").collect()).values()
    assert (
        sum(partition_sizes) == 800
        and len(partition_sizes) == 8
        and max(partition_sizes) <= 120
    )


def test_database_table_evaluates_string_filters_in_spark(spark, database):
    items_df = spark.createDataFrame([("Oct-23",), ("Oct-23 ",)], "label string")
    replace(database, options={"createTableColumnTypes": "label VARCHAR(9)"}).append(
        items_df, "items"
    )
    assert database.table(spark, "items").filter("label = 'Oct-23'").count() == 2
    assert (
        DatabaseTable(database, "items").read(spark).filter("label = 'Oct-23'").count()
        == 1
    )


def test_database_repr_hides_credentials():
    # The URL and password are dummy test values.
    assert "hush" not in repr(
        Database("jdbc:example://host?password=hush", {"password": "hush"})
    )


def make_raw_dump(spark, snapshot_date: date, *overdue_days: int):
    df = make_dataframe(
        spark,
        "loan_snapshots",
        [account(1, snapshot_date, overdue_days=days) for days in overdue_days],
    )
    overdue_column = f"Overdue_Days_as_on_{Period(snapshot_date).end_label}"
    return df.drop("snapshot_date").withColumnRenamed("overdue_days", overdue_column)
