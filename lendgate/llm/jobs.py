"""Jobs that run each operator on a full stored table with its production parameters.

``folder`` contains ``documents.parquet`` (doc_id, text, lang, source) and ``pages.parquet`` (page_id,
url, html). Each job returns a result for every input row and replaces long outputs with digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lendgate.llm.bpe import Tokenizer, encode_and_decode
from lendgate.llm.exact_dedup import find_exact_duplicates
from lendgate.llm.fingerprints import term_simhash, with_neighbours
from lendgate.llm.hamming import fingerprint_to_hex
from lendgate.llm.html_extraction import extract_main_text, train_extractor
from lendgate.llm.language import identify_languages, train_language_filters
from lendgate.llm.licenses import scan_licenses
from lendgate.llm.mixing import plan_mix
from lendgate.llm.near_dedup import find_near_duplicates
from lendgate.llm.page_labels import build_labelled_pages
from lendgate.llm.pii import find_personal_data
from lendgate.llm.pii_kinds import KINDS
from lendgate.llm.repeats import remove_repeats
from lendgate.llm.texts import ascii_lower
from lendgate.sources.folders import Folder, materialize

RANK_FILE = "byte_bpe_50k.tiktoken"

# Selects the 25% of documents held out from language identification training.
IS_HOLDOUT = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"

TOKEN_DIGESTS = (
    "sha2(token_ids, 256) AS ids_sha256",
    "sha2(decoded, 256) AS decoded_sha256",
)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table from ``folder``."""
    return (Folder(spark, folder) / "documents.parquet").read()


def load_default_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the 50k-vocabulary tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's article text using a model trained on a sample of the pages."""
    pages_df = (
        (Folder(spark, folder) / "pages.parquet")
        .read()
        .select("page_id", "url", "html")
    )
    extracted_df = extract_main_text(
        pages_df, train_extractor(build_labelled_pages(pages_df))
    )
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    return find_near_duplicates(read_documents(spark, folder)).selectExpr(
        "doc_id",
        f"{fingerprint_to_hex('fingerprint')} AS fingerprint",
        "component_id",
        "component_size",
    )


def fingerprint_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint, exact match count and statistics on neighbours within 3 bits."""
    fingerprint = term_simhash("text").alias("fingerprint")
    return with_neighbours(
        materialize(read_documents(spark, folder).select("doc_id", fingerprint))
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the positions and labels of each document's licence mentions, and the labels of all findings."""
    return scan_licenses(
        read_documents(spark, folder).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.start) AS first_word",
        "array_max(mentions.start) AS last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using a model trained without the ``held_out`` documents."""
    documents_df = read_documents(spark, folder).selectExpr(
        "doc_id", "text", "lang", f"{IS_HOLDOUT} AS held_out"
    )
    model = train_language_filters(documents_df.filter("NOT held_out"))
    return identify_languages(documents_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact duplicate group, the id to keep and the digest of its text."""
    digest = f"sha2({ascii_lower('text')}, 256) AS text_sha256"
    documents_df = read_documents(spark, folder).selectExpr("doc_id", "text", digest)
    return find_exact_duplicates(documents_df, carry=["text_sha256"])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix with weights 1, 2, 3."""
    sampled_df = plan_mix(read_documents(spark, folder)).words_taken()
    return sampled_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents_df = read_documents(spark, folder).select("doc_id", "text")
    encoded_df = encode_and_decode(documents_df, load_default_tokenizer(tokenizer_dir))
    return encoded_df.selectExpr("doc_id", "n_tokens", *TOKEN_DIGESTS)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates earlier spans of 100+ bytes, and a digest of the rest."""
    return remove_repeats(read_documents(spark, folder)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report counts and a digest of each document's high-confidence PII, and list all detected spans."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, it -> concat_ws(':', it.kind, it.start, it.stop)), ',')"

    kinds = [kind.name for kind in KINDS if kind.certain]
    pii_df = find_personal_data(read_documents(spark, folder))
    return pii_df.selectExpr(
        "*", "filter(spans, span -> span.certain) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans('base')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )
