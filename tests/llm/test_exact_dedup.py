"""Tests for exact deduplication against Python and SQL reference implementations."""

from collections import defaultdict

from lendgate.llm import exact_dedup
from lendgate.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from lendgate.llm.jobs import exact_duplicate_groups
from lendgate.llm.jobs_sql import EXACT_DUPLICATE_GROUPS
from tests.comparison import assert_same_rows, physical_plan
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    fetch_sql_rows,
    add_conflicting_columns,
)

COMMON_PREFIX = "The same opening. " * 20
TEXTS = [
    *edge_case_texts(),
    edge_case_texts()[-1].replace("sk", "SK"),
    COMMON_PREFIX + "a",
    COMMON_PREFIX + "b",
    COMMON_PREFIX + "A",
]
ROWS = [*enumerate(TEXTS), (3, "a"), (3, "another text"), (None, "a"), (None, "no id")]
CONFLICTING_COLUMNS = "row digest length prefix word bit bits suspect kept count"


def expected_duplicate_groups() -> list[list[tuple]]:
    by_text = defaultdict(list)
    for row in ROWS:
        by_text[(row[1] or "").encode().lower()].append(row)
    return [
        sorted(rows, key=lambda row: -1 if row[0] is None else row[0])
        for rows in by_text.values()
    ]


def test_edge_case_rows_match_reference_duplicate_groups(spark):
    actual = find_exact_duplicates(
        add_conflicting_columns(documents(spark, ROWS), CONFLICTING_COLUMNS),
        carry=["digest", "kept"],
    )
    expected = [
        (doc_id, group[-1][0], len(group), doc_id == group[-1][0], "mine")
        for group in expected_duplicate_groups()
        for doc_id, _ in group
    ]
    assert_same_rows(actual.collect(), expected)


def test_keeps_one_full_row_per_text_with_saturated_bitmap(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BITMAP_WORDS", 1)
    input_df = add_conflicting_columns(documents(spark, ROWS), CONFLICTING_COLUMNS)
    deduplicated_df = drop_exact_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert "Python" not in physical_plan(deduplicated_df)
    expected = [(*group[-1], "mine") for group in expected_duplicate_groups()]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "row").collect(), expected
    )


def test_only_texts_with_same_length_and_prefix_are_fully_hashed(spark):
    input_df = documents(
        spark,
        list(
            enumerate(
                [
                    "short",
                    "other",
                    "a longer one",
                    COMMON_PREFIX + "a",
                    COMMON_PREFIX + "b",
                ]
            )
        ),
    )
    digests = exact_dedup._with_digests(
        input_df, input_df.doc_id, exact_dedup.PREFIX_CHARS
    )
    assert sorted(
        row.doc_id for row in digests.filter("digest IS NOT NULL").collect()
    ) == [3, 4]


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_data):
    actual = exact_duplicate_groups(spark, sample_data)
    assert_same_rows(
        actual.collect(), fetch_sql_rows(EXACT_DUPLICATE_GROUPS, sample_data)
    )
