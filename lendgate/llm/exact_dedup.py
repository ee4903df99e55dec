"""Exact deduplication by progressive candidate filtering, in pure Spark SQL.

Texts are compared after ASCII lowercasing, and null is treated as the empty string. Documents are
grouped by length, those that share a length are grouped by a prefix hash, and only the remaining
duplicate candidates are lowercased and hashed in full.

Joining the candidate groups back to the documents would shuffle every text, so they are broadcast
as a fixed-size bitmap instead. A false positive only costs a full hash, which shows the document
to be unique, so the result is exact even when the bitmap is saturated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct

from lendgate.functions.expressions import aliased_columns
from lendgate.llm.texts import ascii_lower
from lendgate.operators.joins import lookup
from lendgate.sources.folders import materialize, scratch_table

PREFIX_CHARS = 128

# Maximum number of 64-bit rows in the bitmap, which bounds the broadcast size.
BITMAP_WORDS = 1 << 20

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def find_exact_duplicates(
    documents: DataFrame, carry: Sequence[str] = (), prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns for each row.

    Each duplicate group keeps its largest ``doc_id``, with null ids ranked lowest. Repeated rows
    each count towards ``group_size`` and get the same result. Other columns are ignored, as are
    ``carry`` columns whose names collide with a result column. Empty input gives an empty result.
    """
    carry_columns = [name for name in carry if name not in DEDUP_RESULT_COLUMNS]
    hashed_df = materialize(
        _with_digests(documents, struct("doc_id", *carry_columns), prefix_chars)
    )
    groups_df = hashed_df.groupBy("digest").agg(
        *aliased_columns(keep_id="max(doc_id)", group_size="count(*)")
    )
    unique_df = hashed_df.filter("digest IS NULL").selectExpr(
        "*", "doc_id AS keep_id", "1L AS group_size"
    )
    result_df = lookup(hashed_df, groups_df, "digest", "inner").unionByName(unique_df)
    return result_df.withColumn("kept", expr("doc_id <=> keep_id")).select(
        *DEDUP_RESULT_COLUMNS, *(col("row")[name].alias(name) for name in carry_columns)
    )


def drop_exact_duplicates(
    documents: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Deduplicate by text, keeping the full row with the largest ``doc_id``. Ties break arbitrarily.

    Rows ruled out as duplicates by their length or prefix are never shuffled.
    """
    hashed_df = _with_digests(documents, struct("*"), prefix_chars)
    max_id_row = expr("max_by(row, struct(doc_id)) AS row")
    deduplicated_df = hashed_df.filter("suspect").groupBy("digest").agg(max_id_row)
    return (
        hashed_df.filter("NOT suspect")
        .select("row.*")
        .union(deduplicated_df.select("row.*"))
    )


def _with_digests(documents: DataFrame, row: Column, prefix_chars: int) -> DataFrame:
    """Return ``row``, ``doc_id``, a duplicate candidate flag ``suspect``, and each candidate's ``digest``."""
    keyed_df = documents.select(row.alias("row"), "doc_id", "text").select(
        "*",
        *aliased_columns(
            length="octet_length(coalesce(text, ''))",
            prefix=f"xxhash64({ascii_lower(f'left(text, {prefix_chars})')})",
        ),
    )
    with scratch_table(keyed_df.select("length", "prefix")) as keys_df:
        same_length_df = lookup(
            keys_df, _find_duplicate_keys(keys_df, "length"), "length", "left_semi"
        )
        same_prefix_df = _with_bitmap_position(
            _find_duplicate_keys(same_length_df, "length", "prefix")
        )
        bitmap_df = materialize(
            same_prefix_df.groupBy("word").agg(*aliased_columns(bits="bit_or(bit)"))
        )
    is_match = "(coalesce(bits, 0) & bit) != 0"
    return (
        _with_bitmap_position(keyed_df)
        .join(broadcast(bitmap_df), "word", "left")
        .select(
            "row",
            "doc_id",
            *aliased_columns(
                suspect=is_match,
                digest=f"if({is_match}, unhex(sha2({ascii_lower('text')}, 256)), NULL)",
            ),
        )
    )


def _find_duplicate_keys(rows: DataFrame, *key: str) -> DataFrame:
    """Return the keys that occur in more than one row."""
    return rows.groupBy(*key).count().filter("count > 1").drop("count")


def _with_bitmap_position(rows: DataFrame) -> DataFrame:
    bit_index = f"pmod(xxhash64(length, prefix), {BITMAP_WORDS * 64})"
    return rows.select(
        "*",
        *aliased_columns(
            word=f"{bit_index} div 64", bit=f"shiftleft(1L, int({bit_index} % 64))"
        ),
    )
