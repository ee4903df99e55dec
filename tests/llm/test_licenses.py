"""Tests for suffix automaton matching statistics and licence detection in synthetic files."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendgate.llm.jobs import license_report
from lendgate.llm.jobs_sql import LICENSE_MENTIONS
from lendgate.llm.license_texts import LICENSE_NOTICES
from lendgate.llm.licenses import LicenseScanner, scan_licenses
from lendgate.llm.suffix_automaton import SuffixAutomaton
from tests.comparison import assert_same_rows, physical_plan
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    fetch_sql_rows,
    add_conflicting_columns,
)

SCANNER = LicenseScanner()
MIT_WORDS = LICENSE_NOTICES[0][1].split()


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    templates=st.lists(st.text("abc", max_size=9), max_size=4),
    text=st.text("abcd", max_size=20),
)
def test_matching_statistics_agree_with_brute_force_substring_search(templates, text):
    automaton = SuffixAutomaton(templates)
    for stop, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        suffixes = (text[start:stop] for start in range(stop))
        longest = next(
            (
                suffix
                for suffix in suffixes
                if any(suffix in template for template in templates)
            ),
            "",
        )
        end_positions = [
            (template_index, end)
            for template_index, template in enumerate(templates)
            for end in range(1, len(template) + 1)
            if longest and template[:end].endswith(longest)
        ]
        assert (length, sorted(automaton.ends[state])) == (len(longest), end_positions)


@pytest.mark.parametrize(
    ("label", "notice"), LICENSE_NOTICES, ids=[label for label, _ in LICENSE_NOTICES]
)
def test_distinguishes_similar_license_notices(label, notice):
    n_words, _, notices = SCANNER.scan(
        f"// two words\n{notice.upper()}\nthe end".encode()
    )
    assert notices == [(label, 2, n_words - 2, 1.0)]


def test_matches_notice_across_insertions_and_deletions():
    edited_words = [
        *MIT_WORDS[:20],
        "by",
        "Example",
        "Inc",
        *MIT_WORDS[20:40],
        *MIT_WORDS[50:],
    ]
    n_words, _, [(label, start, stop, coverage)] = SCANNER.scan(
        " ".join(edited_words).encode()
    )
    assert (label, start, stop) == ("mit", 0, n_words) and 0.85 < coverage < 0.9


def test_ignores_out_of_order_or_distant_notice_fragments():
    fragments = [
        " ".join(MIT_WORDS[start : start + 15])
        for start in range(0, len(MIT_WORDS), 15)
    ]
    for text in (
        " ".join(reversed(fragments)),
        f" {generate_text(Random(0), 40)} ".join(fragments),
    ):
        assert SCANNER.scan(text.encode())[2] == []


def test_handles_edge_case_rows(spark):
    long_text = edge_case_texts()[-1]
    rows = [
        *enumerate(edge_case_texts()),
        (
            20,
            "MIT-license; mit_LICENSE, the Apache\nLicense. smit license, mit licenseé, mit license",
        ),
        *[(None, f"{long_text} GNU Lesser General Public License")] * 2,
    ]
    scanned_df = scan_licenses(
        add_conflicting_columns(documents(spark, rows), "n_words notices labels score")
    )
    assert physical_plan(scanned_df).count(") ArrowEvalPython") == 1
    *unmatched_rows, mention_row, long_row, duplicate_row = scanned_df.select(
        "n_words", "mentions.start", "labels", "score"
    ).collect()
    assert [row.n_words for row in unmatched_rows[:7]] == [0, 0, 0, 1, 1, 2, 0]
    assert {(*row.start, *row.labels, row.score) for row in unmatched_rows} == {(0,)}
    assert mention_row == (12, [0, 2, 5], ["apache", "mit"], 0.5)
    assert long_row == duplicate_row == (45_005, [45_002], ["gpl", "lgpl"], 1)


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_license_report_mentions_match_reference_sql(spark, sample_data):
    report_df = license_report(spark, sample_data).drop("labels", "score")
    assert_same_rows(report_df.collect(), fetch_sql_rows(LICENSE_MENTIONS, sample_data))
