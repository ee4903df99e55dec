"""Text helpers shared by the operators, including size-bounded batching for Python UDFs."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lendgate.functions.expressions import literal

# Sub-batch limits keep Python-side arrays small regardless of Spark's batch size.
SUB_BATCH_BYTES = 1 << 17
SUB_BATCH_ROWS = 1 << 10

# Several copies of each batch are held outside the executor heap, so Spark's 64 MB default is costly.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = re.compile(rb"[\x20\x09-\x0D]")


def ascii_lower(text_expr: str) -> str:
    """Return a SQL expression that lowercases only A-Z. Null becomes an empty string."""
    return f"translate(coalesce({text_expr}, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def word_count(text_expr: str) -> str:
    """Return a SQL expression that counts words delimited by ASCII whitespace. Null counts as 0."""
    return f"bigint(regexp_count(coalesce({text_expr}, ''), {literal(WORD_PATTERN)}))"


def to_utf8_bytes(column: str) -> Column:
    """Cast a string or binary column to binary, replacing null with empty bytes."""
    return coalesce(col(column).cast("binary"), lit(b""))


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size to ``BATCH_BYTES`` unless the session already configures one."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def map_texts(
    column: str, batch_fn: Callable[[list[bytes]], Iterable], return_type: str
) -> Column:
    """Apply ``batch_fn`` to a column's bytes in an Arrow UDF, returning a column of ``return_type``.

    ``batch_fn`` takes a sub-batch of complete texts and returns one value per text (a tuple for a struct).
    """
    set_default_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def map_texts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_sub_batches(batch):
                yield pa.array(list(batch_fn(batch[row_slice].to_pylist())), arrow_type)

    return map_texts_udf(to_utf8_bytes(column))


def iter_sub_batches(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices, each holding up to ``SUB_BATCH_BYTES`` plus one complete text."""
    sizes = pc.binary_length(texts).to_numpy()
    return slice_by_size(
        np.maximum(sizes, SUB_BATCH_BYTES // SUB_BATCH_ROWS), SUB_BATCH_BYTES
    )


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last item, is below ``target_size``."""
    bucket_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def iter_word_batches(text: bytes) -> Iterator[list[bytes]]:
    """Split a text on whitespace and yield the words in batches to limit memory use."""
    start = 0
    while start < len(text):
        delimiter = WHITESPACE_PATTERN.search(text, start + SUB_BATCH_BYTES)
        stop = delimiter.end() if delimiter else len(text)
        yield text[start:stop].split()
        start = stop


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` into one array."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )
