"""Tests for language identification on held-out sample documents and synthetic languages."""

from random import Random

import numpy as np
import pytest

from lendgate.llm import language
from lendgate.llm.jobs import predicted_languages, read_documents
from lendgate.llm.language import (
    LanguageFilters,
    identify_languages,
    keep_known_languages,
    train_language_filters,
)
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    edge_case_texts,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark) -> LanguageFilters:
    """Train on a sample of data skewed to "north", with nulls and a heavily duplicated mislabelled text."""
    rng = Random(6)
    texts = [
        (generate_text(rng, 60, lang), lang) for lang in [*SYLLABLES, "north"] * 150
    ]
    texts += [(generate_text(rng, 60, "south"), "north")] * 300 + [
        (None, "east"),
        ("abc", None),
    ]
    return train_language_filters(
        documents(spark, [(0, *row) for row in texts]), texts_per_language=300
    )


def test_identifies_language_of_held_out_documents(spark, sample_data):
    predictions_df = predicted_languages(spark, sample_data).join(
        read_documents(spark, sample_data), "doc_id"
    )
    row_count, accuracy = (
        predictions_df.filter("held_out")
        .selectExpr("count(*)", "avg(int(lang = lang_pred))")
        .first()
    )
    assert 200 < row_count < 300 and accuracy >= 0.98


def test_identifies_language_from_three_words(model):
    rng, labels = Random(7), list(SYLLABLES) * 100
    predictions = model.identify(
        [generate_text(rng, 3, lang).upper().encode() for lang in labels]
    )
    assert (
        np.mean(
            [
                predicted_lang == lang
                for (predicted_lang, _), lang in zip(predictions, labels)
            ]
        )
        >= 0.98
    )


def test_supports_more_languages_than_bits_in_a_byte(spark):
    rng = Random(8)

    def make_text(lang_index: int) -> str:
        return "".join(
            rng.choices(
                [" ", *(chr(0x4E00 + 5 * lang_index + n) for n in range(8))], k=300
            )
        )

    model = train_language_filters(
        documents(spark, [(0, make_text(n), f"l{n}") for n in range(20)])
    )
    assert [
        lang for lang, _ in model.identify([make_text(n).encode() for n in range(20)])
    ] == [f"l{n}" for n in range(20)]


def test_duplicates_do_not_dominate_training_sample(spark):
    rng = Random(13)
    texts = [(generate_text(rng, 60, lang), lang) for lang in [*SYLLABLES] * 20] + [
        ("404", "east")
    ] * 20_000
    model = train_language_filters(
        documents(spark, [(0, *row) for row in texts]), texts_per_language=30
    )
    ((predicted_lang, score),) = model.identify(
        [generate_text(rng, 60, "east").encode()]
    )
    assert predicted_lang == "east" and score > 0.9


def test_prediction_corrects_for_false_positives_of_saturated_filter(model):
    noise = np.random.default_rng(0).random(model.planes.shape) < 0.9
    noisy_model = LanguageFilters(
        (*model.languages, "noise"), model.planes | (noise << 3).astype(np.uint8)
    )
    rng = Random(9)
    mixed_text = f"{generate_text(rng, 300, 'east')} {generate_text(rng, 100, 'north')} {generate_text(rng, 100, 'south')}"
    ((predicted_lang, score),) = noisy_model.identify([mixed_text.encode()])
    assert predicted_lang == "east" and score < noisy_model.false_positive_rates[-1]


def test_prediction_uses_full_text_regardless_of_chunk_size(model, monkeypatch):
    rng = Random(10)
    texts = [
        b"sk",
        f"{generate_text(rng, 300, 'north')} {generate_text(rng, 500, 'east')}".encode(),
        b"",
    ]
    expected = model.identify(texts)
    monkeypatch.setattr(language, "CHARS_AT_ONCE", 7)
    assert model.identify(texts) == expected and expected[1][0] == "east"


def test_handles_edge_case_rows(spark, model):
    rows = [*enumerate(edge_case_texts()), (None, "xxxwwyy"), (3, "a")]
    input_df = add_conflicting_columns(
        documents(spark, rows), "lang_pred score guess row"
    )
    predictions = identify_languages(input_df, model).collect()
    assert [row[:2] for row in predictions] == rows
    for row in predictions:
        assert (row.lang_pred in SYLLABLES) == any(map(str.isalpha, row.text or ""))
        assert 0 <= row.score <= (row.lang_pred != "und")
    assert (predictions[-2].lang_pred, predictions[-2].score) == ("north", 0)

    filtered_df = keep_known_languages(input_df, model)
    assert filtered_df.dtypes == input_df.dtypes
    assert [row.text for row in filtered_df.collect()] == [
        row.text for row in predictions if row.score >= 0.3
    ]


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    unlabelled_df = documents(spark, list(enumerate(edge_case_texts())))
    filtered_rows = keep_known_languages(
        unlabelled_df, train_language_filters(unlabelled_df)
    ).collect()
    assert [row.text for row in filtered_rows] == [
        text for text in edge_case_texts() if any(map(str.isalpha, text or ""))
    ]


def test_handles_empty_training_and_prediction_input(spark, model):
    assert train_language_filters(documents(spark, [])).identify([b"text"]) == [
        ("und", 0)
    ]
    assert identify_languages(documents(spark, []), model).collect() == []
