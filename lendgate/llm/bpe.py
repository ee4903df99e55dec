"""Byte-level BPE tokenisation using tiktoken and a local rank file.

Token ids are packed into a binary column as little-endian unsigned 32-bit integers. Training data
loaders read this format directly, and Spark can move it without per-element serialisation.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass, field, fields
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lendgate.llm.texts import map_texts

ID_TYPE = np.dtype("<u4")

# Pre-tokenisation pattern of the published 50k byte-level vocabularies. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The end of each match is a safe chunk boundary: no SPLIT_PATTERN match or lookahead crosses it.
SAFE_BOUNDARY = r"\S(?=[ \t\r\n])|\p{L}(?=\p{P})"


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer with no special tokens. Special-token strings are encoded as ordinary text.

    Attributes:
        boundary: Regex for positions where a text can be split without changing the matches of ``pattern``.
        chunk_chars: Approximate chunk size in characters. Longer texts are encoded in chunks.
    """

    ranks: dict[bytes, int] = field(repr=False)
    pattern: str = SPLIT_PATTERN
    boundary: str = SAFE_BOUNDARY
    chunk_chars: int = 1 << 15

    @classmethod
    def from_file(cls, path: str, **options) -> Tokenizer:
        """Load a rank file on the driver. The ranks are shipped to executors with their tasks."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, **options
        )

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as packed token ids. Invalid bytes become replacement characters."""
        chunks = self._chunks(text.decode(errors="replace"))
        return b"".join(
            np.array(self._ids(chunk), ID_TYPE).tobytes() for chunk in chunks
        )

    def decode(self, packed_ids: bytes) -> bytes:
        """Decode packed token ids to raw bytes, which may end in an incomplete UTF-8 character."""
        ids = np.frombuffer(packed_ids, ID_TYPE)
        batch_size = self.chunk_chars
        batches = (
            ids[start : start + batch_size].tolist()
            for start in range(0, len(ids), batch_size)
        )
        return b"".join(map(self._splitting.decode_bytes, batches))

    def __getstate__(self) -> dict:
        return {attr.name: getattr(self, attr.name) for attr in fields(self)}

    def _chunks(self, text: str) -> Iterator[str]:
        start = 0
        while len(text) - start > self.chunk_chars:
            if not (
                boundary_match := regex.search(
                    self.boundary, text, pos=start + self.chunk_chars
                )
            ):
                break
            yield text[start : boundary_match.end()]
            start = boundary_match.end()
        yield text[start:]

    def _ids(self, chunk: str) -> list[int]:
        if len(chunk) <= 2 * self.chunk_chars:
            return self._splitting.encode_ordinary(chunk)
        # Pre-tokenise in Python: a chunk this long with no boundary can overflow tiktoken's regex stack.
        pieces = (match[0] for match in regex.finditer(self.pattern, chunk))
        return [
            token for piece in pieces for token in self._unsplit.encode_ordinary(piece)
        ]

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "texts", pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens={}
        )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "pieces", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={}
        )


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenise ``text`` without truncation, adding packed ``token_ids`` and ``n_tokens`` columns.

    Requires no shuffle. Null or empty texts have no tokens, duplicate rows are preserved, existing
    columns with those names are replaced, and empty input produces empty output.
    """
    token_ids = map_texts("text", partial(map, tokenizer.encode), "binary")
    return _with_token_count(docs.withColumn("token_ids", token_ids))


def decode_tokens(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace ``decoded`` with the raw bytes of ``token_ids``. Null decodes to empty bytes."""
    return df.withColumn(
        "decoded", map_texts("token_ids", partial(map, tokenizer.decode), "binary")
    )


def encode_and_decode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Run the equivalent of ``encode_texts`` and ``decode_tokens`` in a single Python UDF pass."""

    def round_trip(texts: list[bytes]) -> list[tuple[bytes, bytes]]:
        return [(ids, tokenizer.decode(ids)) for ids in map(tokenizer.encode, texts)]

    round_trip_df = docs.withColumn(
        "token_ids", map_texts("text", round_trip, "ids binary, decoded binary")
    )
    return _with_token_count(
        round_trip_df.withColumns(
            {"decoded": col("token_ids.decoded"), "token_ids": col("token_ids.ids")}
        )
    )


def _with_token_count(df: DataFrame) -> DataFrame:
    return df.withColumn("n_tokens", expr(f"length(token_ids) div {ID_TYPE.itemsize}"))
