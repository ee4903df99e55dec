"""Build a shuffled, tokenised training mix from raw documents.

Each stage takes the Spark session, the previous stage's output and the input table directory. Its
output is checkpointed to Parquet and read back, so losing an executor recomputes at most the
current stage.

All stages process texts of any length without truncation and return empty output for empty input.
The first four pass rows through unchanged, including extra columns; the last drops extra columns.
A null source is treated as a regular source, rows with a null ``lang`` are classified but excluded
from training, and a null ``doc_id`` has the lowest priority in deduplication.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from lendgate.errors import RunConflictError
from lendgate.llm.bpe import encode_and_decode
from lendgate.llm.exact_dedup import drop_exact_duplicates
from lendgate.llm.jobs import TOKEN_DIGESTS, load_default_tokenizer, read_documents
from lendgate.llm.language import keep_known_languages, train_language_filters
from lendgate.llm.mixing import mix_documents
from lendgate.llm.near_dedup import drop_near_duplicates
from lendgate.session import build_session
from lendgate.sources.folders import (
    COMMIT_MARKER,
    Folder,
    resolve_output_folder,
    scratch_folder,
)

INPUT_MANIFEST_FILE = "input.txt"


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages in ``lang``.

    If ``lang`` is null in every row, all texts containing a letter are kept.
    """
    return keep_known_languages(docs, train_language_filters(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Null and empty texts are equal."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster. Blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample rows to match each source's target weight. Blank texts are dropped."""
    return mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its packed token ids and digests. A null text has no tokens."""
    encoded_df = encode_and_decode(
        docs.select("doc_id", "lang", "source", "text"), load_default_tokenizer()
    )
    return encoded_df.selectExpr(
        "doc_id", "n_tokens", *TOKEN_DIGESTS, "lang", "source", "token_ids"
    )


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's saved output.

    Args:
        work_dir: Checkpoint directory for intermediate stages. An interrupted run resumes after
            the last completed stage. By default, checkpoints are deleted when the run ends.

    Raises:
        RunConflictError: ``work_dir`` contains checkpoints computed from different input files.
    """
    *intermediate_stages, (last_name, last_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with (
        nullcontext(_claim_work_folder(Folder(spark, work_dir), docs))
        if work_dir
        else scratch_folder(spark)
    ) as work_folder:
        for name, stage in intermediate_stages:
            if not (work_folder / name / COMMIT_MARKER).exists():
                (work_folder / name).write(stage(spark, docs, sf_dir))
            docs = (work_folder / name).read(docs.schema)
        return (resolve_output_folder(spark, out_dir) / last_name).save(
            last_stage(spark, docs, sf_dir)
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--out-dir", required=True, help="the folder for the tokenised mix"
    )
    parser.add_argument(
        "--work-dir", help="keep the other stages here, so that a stopped run can go on"
    )
    options = parser.parse_args(argv)
    run(
        SparkSession.getActiveSession() or build_session(),
        options.data,
        options.out_dir,
        options.work_dir,
    )


def _claim_work_folder(work_folder: Folder, docs: DataFrame) -> Folder:
    """Validate the work folder's input fingerprint, or record it on first use, and return the folder."""
    file_metadata_df = docs.select(
        *(f"_metadata.file_{field}" for field in ("path", "size", "modification_time"))
    )
    file_count, digest = (
        file_metadata_df.distinct()
        .selectExpr("count(*)", "hex(bit_xor(xxhash64(*)))")
        .first()
    )
    fingerprint = f"{file_count} files with digest {digest}"
    stored_fingerprint = work_folder.read_note(INPUT_MANIFEST_FILE)
    if stored_fingerprint is None and not any(
        (work_folder / name).exists() for name, _ in STAGES[:-1]
    ):
        work_folder.write_note(INPUT_MANIFEST_FILE, fingerprint)
    elif stored_fingerprint != fingerprint:
        raise RunConflictError(f"{work_folder.path} holds stages of other input files")
    return work_folder


if __name__ == "__main__":
    main()
