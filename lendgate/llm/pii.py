"""PII detection using weak supervision. All text and span processing runs in Spark SQL.

Regex patterns extract candidate spans. Regex, gazetteer and context labelers vote on each one, and
expectation-maximisation estimates each labeler's reliability from their agreement. The weighted
votes then train a span classifier, which adds kind and shape features and makes the final prediction.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from lendgate.functions.expressions import array_of, literal, aliased_columns
from lendgate.llm.label_model import (
    estimate_reliabilities,
    fit_classifier,
    log_odds,
    soft_labels,
)
from lendgate.llm.pii_kinds import NEGATIVE_CUES, KINDS, PiiKind, any_word_pattern
from lendgate.sources.folders import materialize

MIN_PROBABILITY = 0.65
CONTEXT_CHARS = 48

# Text allowed between a cue and its span: punctuation and up to two short words, such as "is at".
CUE_GAP_PATTERN = r"(?:\P{L}{1,4}\p{L}{1,6}){0,2}\P{L}{0,5}$"


def _case_by_kind(build_expr: Callable[[PiiKind], str]) -> str:
    return f"CASE kind {' '.join(f'WHEN {index} THEN {build_expr(kind)}' for index, kind in enumerate(KINDS))} END"


def _matches_pattern(column: str, pattern: str | None) -> str:
    return f"{column} RLIKE {literal(pattern)}" if pattern else "false"


def _follows_cue(cues: str) -> str:
    return _matches_pattern("before", f"(?iu){any_word_pattern(cues)}{CUE_GAP_PATTERN}")


def _gazetteer_vote(kind: PiiKind) -> str:
    return f"if({_matches_pattern('value', kind.harmless)}, -1, int({_matches_pattern('value', kind.known)}))"


# Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain).
LABELERS = {
    "regex_form": f"coalesce(2 * int({_case_by_kind(lambda kind: kind.well_formed)}) - 1, 0)",
    "regex_boundary": f"-int({_matches_pattern('before', r'[\p{L}\d]\z')} OR {_matches_pattern('after', r'^[\p{L}\d]')})",
    "gazetteer": _case_by_kind(_gazetteer_vote),
    "context_for": f"int({_case_by_kind(lambda kind: _follows_cue(kind.cues))})",
    "context_against": f"-int({_follows_cue(NEGATIVE_CUES)})",
}

SHAPE_FEATURES = {
    "is_quoted": f"""int({_matches_pattern("before", r"[\x22\x27<]\z")})""",
    "is_assigned": f"""int({_matches_pattern("before", r"[:=] ?[\x22\x27]?\z")})""",
}

FEATURES = [
    *LABELERS,
    *SHAPE_FEATURES,
    *(f"int(kind = {index})" for index in range(len(KINDS))),
]


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler reliabilities and logistic regression feature weights."""

    reliabilities: Mapping[str, float]
    weights: Mapping[str, float]

    def probability(self) -> str:
        """Return a SQL expression for the probability that a candidate is PII."""
        logit = " + ".join(
            f"{literal(weight)} * {feature}" for feature, weight in self.weights.items()
        )
        return f"1 / (1 + exp(-({logit})))"


def find_personal_data(
    documents: DataFrame,
    classifier: SpanClassifier | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return ``doc_id`` and its PII ``spans``, sorted by kind and start, for each input row.

    Each span has a ``kind``, a code point range from ``start`` to ``stop`` (exclusive), a
    ``probability`` and a ``certain`` flag. Well-formed e-mail addresses, IP addresses, card numbers
    and phone numbers are ``certain`` and are reported regardless of probability. Spans of different
    kinds may overlap. If ``classifier`` is omitted, one is trained on all candidates in ``documents``.

    Null or empty texts have no spans. Duplicate rows and ids each get their own result, null ids
    are preserved, other columns are ignored, and empty input produces empty output. Texts are
    scanned once, and no text content is persisted or shuffled.
    """
    candidates = materialize(extract_candidates_with_votes(documents))
    probability = (classifier or train_span_classifier(candidates)).probability()
    window_spec = "PARTITION BY row_no, kind ORDER BY ordinal ROWS UNBOUNDED PRECEDING"
    scored_df = candidates.repartition("row_no").select(
        "*",
        *aliased_columns(
            stop=f"sum(skipped + chars) OVER ({window_spec})", probability=probability
        ),
    )
    accepted_expr = f"""collect_list(struct(kind, stop - chars AS start, stop, probability, certain))
        FILTER (WHERE certain OR probability >= {literal(min_probability)})"""
    spans_expr = f"""transform(sort_array({accepted_expr}), span -> struct(
        {array_of(literal(kind.name) for kind in KINDS)}[span.kind] AS kind,
        span.start AS start, span.stop AS stop, span.probability AS probability, span.certain AS certain))"""
    return (
        scored_df.groupBy("row_no", "doc_id")
        .agg(*aliased_columns(spans=spans_expr))
        .drop("row_no")
    )


def extract_candidates_with_votes(documents: DataFrame) -> DataFrame:
    """Return one row per candidate span, with its labeler votes and shape features.

    A text with no candidates produces one row with a null ``kind``. ``chars`` is the candidate's
    length in code points, and ``skipped`` is the number of code points between it and the previous
    candidate with the same ``kind`` and ``row_no``.
    """
    texts_df = documents.select(
        "doc_id", *aliased_columns(text="coalesce(text, '')")
    ).select(
        "*",
        *aliased_columns(
            row_no="monotonically_increasing_id()", has_digit="text RLIKE '[0-9]'"
        ),
    )
    matches = array_of(
        f"if({kind.needs}, regexp_extract_all(text, {literal(kind.pattern)}, 0), array())"
        for kind in KINDS
    )
    matches_by_kind = f"filter(transform({matches}, (found, kind) -> struct(kind, found)), it -> size(it.found) > 0)"
    gaps_expr = _case_by_kind(lambda kind: f"split(text, {literal(kind.pattern)})")
    matches_with_context = f"""transform(found, (value, index) -> struct(
        value, length(gaps[index]) AS skipped,
        right(gaps[index], {CONTEXT_CHARS}) AS before, left(gaps[index + 1], 1) AS after))"""
    key_columns = ("row_no", "doc_id", "kind")
    return (
        texts_df.selectExpr("*", f"inline_outer({matches_by_kind}) AS (kind, found)")
        .selectExpr(*key_columns, "found", f"{gaps_expr} AS gaps")
        .selectExpr(
            *key_columns,
            f"posexplode_outer({matches_with_context}) AS (ordinal, candidate)",
        )
        .selectExpr(
            *key_columns,
            "ordinal",
            "candidate.*",
            "regexp_replace(candidate.value, '[^0-9]', '') AS digits",
        )
        .select(
            *key_columns,
            "ordinal",
            "skipped",
            *aliased_columns(chars="length(value)", **LABELERS, **SHAPE_FEATURES),
            *aliased_columns(
                certain=f"regex_form = 1 AND {_case_by_kind(lambda kind: str(kind.certain))}"
            ),
        )
    )


def train_span_classifier(candidates: DataFrame) -> SpanClassifier:
    """Train on all candidates from ``extract_candidates_with_votes``, aggregated by feature vector."""
    feature_exprs = (
        f"{feature} AS feature_{index}" for index, feature in enumerate(FEATURES)
    )
    features_df = candidates.filter("kind IS NOT NULL").selectExpr(*feature_exprs)
    count_table = np.array(
        sorted(features_df.groupBy(features_df.columns).count().collect()), float
    )
    count_table = count_table.reshape(-1, len(FEATURES) + 1)
    features = count_table[:, :-1]
    votes = count_table[:, : len(LABELERS)]
    counts = count_table[:, -1]

    reliabilities = estimate_reliabilities(votes, counts)
    vote_weights = np.pad(log_odds(reliabilities), (0, len(FEATURES) - len(LABELERS)))
    weights = fit_classifier(
        features, soft_labels(votes, reliabilities), counts, vote_weights
    )
    return SpanClassifier(
        dict(zip(LABELERS, reliabilities.tolist())),
        dict(zip(FEATURES, weights.tolist())),
    )
