"""Tests for the corpus pipeline on synthetic documents with duplicates, invalid text and edge cases."""

from collections import Counter
from hashlib import sha256
from random import Random

import pytest

import corpus_pipeline
from lendgate.errors import RunConflictError
from lendgate.llm.jobs import load_default_tokenizer
from lendgate.sources.folders import materialize
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    edge_case_texts,
    generate_text,
    add_conflicting_columns,
)


def test_each_stage_drops_only_expected_rows(spark):
    rng = Random(12)
    valid_rows = [
        (n, generate_text(rng, 200, lang), lang, f"source {n % 4}")
        for n, lang in enumerate([*SYLLABLES] * 40)
    ]
    valid_rows += [
        (500, edge_case_texts()[-1], None, None),
        (None, generate_text(rng, 50), "north", "source 0"),
    ]
    invalid_rows = [(600, None), (601, ""), (602, "12 + 34"), (603, "wxy yxw xxyy")]
    duplicates = [
        valid_rows[3],
        (700, valid_rows[0][1].replace("sk", "SK"), "north", "source 1"),
    ]
    near_duplicates = [
        (800, valid_rows[1][1].replace(" ", "\n"), "south", None),
        (801, f"{edge_case_texts()[-1]} sk"),
    ]
    expected = {
        "language_id": valid_rows + duplicates + near_duplicates,
        "exact_dedup": valid_rows[1:] + duplicates[1:] + near_duplicates,
        "simhash_near_dedup": valid_rows[1:] + duplicates[1:],
    }

    docs = add_conflicting_columns(
        documents(spark, valid_rows + invalid_rows + duplicates + near_duplicates),
        "row score shard token_ids",
    )
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filters:
        input_df, docs = docs, materialize(stage(spark, docs, "unused"))
        assert docs.dtypes == input_df.dtypes and set(docs.collect()) <= set(
            input_df.collect()
        )
        if name in expected:
            assert Counter(row[:2] for row in docs.collect()) == Counter(
                row[:2] for row in expected[name]
            )

    mixed_rows = docs.collect()
    tokenizer = load_default_tokenizer()
    assert len(set(mixed_rows)) < len(mixed_rows)
    encoded_rows = tokenize(spark, docs, "unused").collect()
    assert [tokenizer.decode(row.token_ids).decode() for row in encoded_rows] == [
        row.text for row in mixed_rows
    ]


def test_run_on_sample_data_tokenizes_distinct_documents(spark, sample_data, tmp_path):
    texts = dict(
        spark.read.parquet(f"{sample_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = corpus_pipeline.run(spark, sample_data, str(tmp_path)).collect()
    assert all(
        row.decoded_sha256 == sha256(texts[row.doc_id].encode()).hexdigest()
        for row in rows
    )
    assert (
        500
        < len({row.doc_id for row in rows})
        == len({row.decoded_sha256 for row in rows})
    )
    assert (tmp_path / "byte_bpe/_SUCCESS").exists()


def test_language_filter_keeps_single_document_languages_regardless_of_id(spark):
    rows = [(n, f"{chr(0x4E00 + n) * 5} " * 9, f"language {n}") for n in range(12)]
    assert corpus_pipeline.filter_languages(
        spark, documents(spark, rows), "unused"
    ).count() == len(rows)


def test_failed_run_resumes_after_completed_stages_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    started_stages = []

    def make_stage(name: str):
        def run_stage(spark, docs, sf_dir):
            started_stages.append(name)
            if started_stages == ["a", "b"]:
                return docs.selectExpr("string(raise_error('power cut')) AS text")
            return docs.filter(f"text != '{name}'")

        return name, run_stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, "abc")))
    documents(spark, list(enumerate("abcd"))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    argv = [
        "--data",
        str(tmp_path),
        "--out-dir",
        f"{tmp_path}/out",
        "--work-dir",
        f"{tmp_path}/work",
    ]
    with pytest.raises(Exception, match="power cut"):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    assert started_stages == ["a", "b", "b", "c"]
    assert [row.text for row in spark.read.parquet(f"{tmp_path}/out/c").collect()] == [
        "d"
    ]

    documents(spark, [(9, "e")]).write.parquet(
        f"{tmp_path}/documents.parquet", mode="append"
    )
    with pytest.raises(RunConflictError, match="other input"):
        corpus_pipeline.main(argv)


def test_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
