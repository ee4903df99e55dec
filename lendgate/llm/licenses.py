"""Licence detection using matching statistics against a suffix automaton of licence templates.

Each text is scanned in a single pass, regardless of the number of templates. At each word, the
automaton gives the longest template match ending there. Sufficiently long matches that occur in
the same order in both the text and a template are then chained into covered spans.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame

from lendgate.functions.expressions import columns
from lendgate.llm.license_texts import LICENSE_NAMES, LICENSE_NOTICES
from lendgate.llm.suffix_automaton import ROOT_STATE, SuffixAutomaton
from lendgate.llm.texts import map_texts, iter_word_batches

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
WORD_TRANSLATION_TABLE = re.sub(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", bytes(range(256)).lower()
)

# Notices of up to this many words must match in full.
SHORT_NOTICE_WORDS = 8

# The score of a text that names a licence but has no notice.
NAME_SCORE = 0.5

FINDINGS_SCHEMA = """n_words long,
    mentions array<struct<label: string, start: long, stop: long>>,
    notices array<struct<label: string, start: long, stop: long, coverage: double>>"""


class _MatchChain(NamedTuple):
    """A chain of matches: its covered word count, span in the text and end offset in the template."""

    covered: int
    start: int
    stop: int
    template_stop: int


class LicenseScanner:
    """Finds licence names and notices, each given as ``(label, text)`` pairs.

    Args:
        min_match: Minimum number of consecutive words for a match to count towards a notice.
        max_gap: Maximum number of words in the text between two matches of the same notice.
        min_coverage: Minimum fraction of a notice's words that its matches must cover.
    """

    def __init__(
        self,
        names: Sequence[tuple[str, str]] = LICENSE_NAMES,
        notices: Sequence[tuple[str, str]] = LICENSE_NOTICES,
        min_match: int = 3,
        max_gap: int = 20,
        min_coverage: float = 0.5,
    ):
        self._min_match = min_match
        self._max_gap = max_gap
        templates = [list(_words(text.encode())) for _, text in (*names, *notices)]
        self._labels = [label for label, _ in (*names, *notices)]
        self._sizes = list(map(len, templates))
        self._first_notice = len(names)
        self._needed = [
            max(min(size, SHORT_NOTICE_WORDS), min_coverage * size)
            for size in self._sizes
        ]
        self._automaton = SuffixAutomaton(templates)
        name_states = self._automaton.finals[: len(names)]
        self._names_ending = [
            [
                template_id
                for template_id, final in enumerate(name_states)
                if final in self._automaton.suffixes(state)
            ]
            for state in range(len(self._automaton.ends))
        ]

    def scan(self, text: bytes) -> tuple[int, list[tuple], list[tuple]]:
        """Return a text's word count, licence name mentions and licence notices."""
        mentions, chains = [], defaultdict(list)
        prev_state, prev_length = ROOT_STATE, 0
        statistics = self._automaton.matching_statistics(chain(_words(text), [None]))
        for position, (state, length) in enumerate(statistics):
            if prev_length >= self._min_match and length <= prev_length:
                self._chain_match(chains, prev_state, prev_length, position)
            for template_id in self._names_ending[state]:
                if self._sizes[template_id] <= length:
                    mentions.append(
                        (
                            self._labels[template_id],
                            position + 1 - self._sizes[template_id],
                            position + 1,
                        )
                    )
            prev_state, prev_length = state, length
        return (
            position,
            mentions,
            sorted(self._notices(chains), key=lambda notice: notice[1]),
        )

    def _chain_match(
        self, chains: dict[int, list[_MatchChain]], state: int, length: int, stop: int
    ) -> None:
        """Record the best chain ending in a maximal match, for each notice that contains the match."""
        for template_id, template_stop in self._automaton.ends[state]:
            if template_id < self._first_notice:
                continue
            best = _MatchChain(length, stop - length, stop, template_stop)
            for previous in reversed(chains[template_id]):
                if stop - length - previous.stop > self._max_gap:
                    break
                gain = min(
                    length, stop - previous.stop, template_stop - previous.template_stop
                )
                if gain > 0 and previous.covered + gain > best.covered:
                    best = _MatchChain(
                        previous.covered + gain, previous.start, stop, template_stop
                    )
            chains[template_id].append(best)

    def _notices(
        self, chains: dict[int, list[_MatchChain]]
    ) -> Iterator[tuple[str, int, int, float]]:
        """Yield notices that meet the coverage threshold.

        Related licences share wording, so overlaps resolve to the chain covering the most words.
        """
        candidates = [
            (template_id, match_chain)
            for template_id in sorted(chains)
            for match_chain in chains[template_id]
            if match_chain.covered >= self._needed[template_id]
        ]
        matched_positions = set()
        for template_id, (covered, start, stop, _) in sorted(
            candidates, key=lambda pair: -pair[1].covered
        ):
            if matched_positions.isdisjoint(range(start, stop)):
                matched_positions.update(range(start, stop))
                yield self._labels[template_id], start, stop, covered / self._sizes[
                    template_id
                ]


def scan_licenses(
    documents: DataFrame, scanner: LicenseScanner | None = None
) -> DataFrame:
    """Scan each full ``text`` for licences and add the findings as columns. No shuffle is required.

    ``n_words`` counts runs of digits, letters and non-ASCII characters. Entries in ``mentions`` (of
    names) and ``notices`` have a ``label`` and word offsets from ``start`` to ``stop`` (exclusive).
    ``labels`` is the sorted union of their labels. ``score`` is the highest notice ``coverage``, at
    least 0.5 if a name is mentioned, and 0 if there are no findings.

    A null text is treated as empty and has no findings. Ties go to the first listed notice. Duplicate
    rows are preserved, existing output columns are overwritten, and empty input gives empty output.
    """
    findings = map_texts(
        "text", partial(map, (scanner or LicenseScanner()).scan), FINDINGS_SCHEMA
    )
    finding_cols = columns(
        n_words="notices.n_words",
        mentions="notices.mentions",
        notices="notices.notices",
    )
    summary_cols = columns(
        labels="sort_array(array_union(mentions.label, notices.label))",
        score=f"greatest(array_max(notices.coverage), if(size(mentions) > 0, {NAME_SCORE}D, 0D))",
    )
    return (
        documents.withColumn("notices", findings)
        .withColumns(finding_cols)
        .withColumns(summary_cols)
    )


def _words(text: bytes) -> Iterator[bytes]:
    return chain.from_iterable(
        iter_word_batches(text.translate(WORD_TRANSLATION_TABLE))
    )
