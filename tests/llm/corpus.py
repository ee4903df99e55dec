"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)

SYLLABLES = {
    "north": "sk or fj ul ve ng ha rd bj ø".split(),
    "south": "la mi zo ca pe ti ón qu ña ro".split(),
    "east": "жи ва ко ду ны ще ля мо".split(),
}


def generate_text(rng: Random, num_words: int, language: str = "north") -> str:
    """Generate random words in a synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 5)))
        for _ in range(num_words)
    )


def replace_random_word(rng: Random, text: str) -> str:
    """Return a near-duplicate of ``text`` with one random word replaced."""
    words = text.split(" ")
    words[rng.randrange(len(words))] = generate_text(rng, 1, "south")
    return " ".join(words)


def edge_case_texts() -> list[str | None]:
    """Return null, blank, very short, non-ASCII, repetitive and very long texts, including a duplicate."""
    return [
        *(
            None,
            "",
            " \t\r\n\x0b\x0c",
            "a",
            "A",
            "12 34",
            "\x00",
            "É",
            "é",
            "İß 😀 日本語 x",
        ),
        *("one two three", "ONE  two\tthree", "one two three", "ab " * 400, "z" * 3000),
        generate_text(Random(0), 45_000),
    ]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, lang, source)`` tuples. Omitted trailing fields are null."""
    records = [dict(zip(DOCUMENTS.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS)).coalesce(3)


def add_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal columns."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*names.split(), "odd.name"])
    )


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query over the documents table in ``data_dir`` and return its rows."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    return connection.sql(sql).fetchall()


def to_signed_int64(bits: int) -> int:
    """Interpret a 64-bit pattern as a signed integer, matching Spark's ``LongType``."""
    return (bits + 2**63) % 2**64 - 2**63
