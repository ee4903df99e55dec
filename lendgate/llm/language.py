"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters use the same hash
functions and are stored transposed: a slot holds one bit per language. The AND of an n-gram's
slots is therefore a bitmask of the languages that contain it. A text's hits are counted per language
and corrected for expected false positives, and the highest-scoring language is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, struct

from lendgate.errors import InputError
from lendgate.functions.expressions import array_of, literal, aliased_columns
from lendgate.llm.texts import map_texts, iter_sub_batches, to_utf8_bytes
from lendgate.operators.joins import lookup

UNDETERMINED = "und"

# Approximate number of distinct texts randomly sampled per language for training.
TEXTS_PER_LANGUAGE = 5_000

# Minimum fraction of known n-grams for a text to count as prose in one of the model's languages.
MIN_SCORE = 0.3

NGRAM_LENGTHS = (2, 3, 4)

# An n-gram is characteristic of a language if no other uses it more than this many times as often.
# This filters out noise from quotations and mislabelled texts.
MAX_RATE_RATIO = 4

# The filters use 2 ** SLOT_BITS bytes per eight languages, up to 64 MB in total.
SLOT_BITS = 20
PROBE_SHIFTS = (4, 24, 44)
MAX_LANGUAGES = 512

CHARS_AT_ONCE = 1 << 15
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True, eq=False)
class LanguageFilters:
    """A trained language identification model.

    Attributes:
        languages: Language labels, in descending order of training row count.
        planes: Bit ``b`` of ``planes[p, slot]`` belongs to the filter of language ``8 * p + b``.
    """

    languages: tuple[str, ...]
    planes: np.ndarray = field(repr=False)

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """The estimated false positive rate of each language's Bloom filter."""
        set_bits = [
            np.bincount(plane, minlength=256) @ BYTE_TO_BITS for plane in self.planes
        ]
        return (
            np.concatenate(set_bits)[: len(self.languages)] / 2**SLOT_BITS
        ) ** len(PROBE_SHIFTS)

    def identify(self, texts: list[bytes]) -> list[tuple[str, float]]:
        """Return each text's predicted language and the fraction of its n-grams that match that language."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        mask_counts = np.zeros((len(self.planes), len(texts) * 256))
        for text_indices, hashes in _iter_ngram_hashes(texts):
            slots = [hashes >> shift & 2**SLOT_BITS - 1 for shift in PROBE_SHIFTS]
            for plane_counts, plane in zip(mask_counts, self.planes):
                masks = reduce(np.bitwise_and, map(plane.take, slots))
                plane_counts += np.bincount(
                    text_indices << 8 | masks, minlength=len(plane_counts)
                )
        mask_counts = mask_counts.reshape(len(self.planes), len(texts), 256)
        totals = mask_counts[0].sum(axis=1)
        hits = np.hstack(mask_counts @ BYTE_TO_BITS)[:, : len(self.languages)]
        fp_rates = self.false_positive_rates
        scores = (hits / np.maximum(totals, 1)[:, None] - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        scores = scores.clip(0, 1)
        return [
            (self.languages[best], score) if total else (UNDETERMINED, 0.0)
            for best, score, total in zip(
                scores.argmax(axis=1), scores.max(axis=1).tolist(), totals
            )
        ]


def train_language_filters(
    labelled_df: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE
) -> LanguageFilters:
    """Train a model on the full ``text`` of rows with a non-null ``lang``.

    A language with more than ``texts_per_language`` distinct texts is downsampled to about that many
    by text hash. Texts are deduplicated, so duplicates cannot skew the sample. If there are no
    labelled rows, the model has no languages.
    """
    rows = labelled_df.filter("lang IS NOT NULL").select(
        "lang", to_utf8_bytes("text").alias("text")
    )
    stats_df = rows.groupBy("lang").agg(
        *aliased_columns(rows="count(*)", texts="approx_count_distinct(xxhash64(text))")
    )
    language_stats = (
        stats_df.orderBy(desc("rows"), "lang").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_stats) > MAX_LANGUAGES:
        raise InputError(f"a model can have {MAX_LANGUAGES} languages at most")
    languages = tuple(row.lang for row in language_stats)
    planes = np.zeros(((len(languages) + 7) // 8, 2**SLOT_BITS), np.uint8)
    if languages:
        sample_rates = array_of(
            literal(texts_per_language / row.texts) for row in language_stats
        )
        index_expr = f"int(array_position({array_of(map(literal, languages))}, lang)) - 1 AS language"
        is_sampled = (
            f"pmod(xxhash64(text), {2**48}) < {sample_rates}[language] * {2**48}"
        )
        slots = _build_filter_slots(
            rows.selectExpr(index_expr, "text").filter(is_sampled).distinct()
        ).toArrow()
        planes[slots["plane"].to_numpy(), slots["slot"].to_numpy()] = slots[
            "bits"
        ].to_numpy()
    return LanguageFilters(languages, planes)


def identify_languages(documents: DataFrame, model: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, based only on the full ``text``.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has no
    languages. Ties go to the language with more training rows. Duplicate rows are preserved, existing
    output columns are overwritten, and empty input gives empty output. No shuffle is required.
    """
    predictions = documents.withColumn("lang_pred", _predict_language(model))
    return predictions.withColumns(
        {"score": col("lang_pred.score"), "lang_pred": col("lang_pred.language")}
    )


def keep_known_languages(
    documents: DataFrame, model: LanguageFilters, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, that score at least ``min_score`` for one of the model's languages.

    A model with no languages has no basis for rejecting any, so it keeps every text containing a letter.
    """
    if not model.languages:
        return documents.filter(col("text").rlike(r"\p{L}"))
    predictions = documents.select(
        struct("*").alias("row"), _predict_language(model).alias("guess")
    )
    is_known = (col("guess.language") != UNDETERMINED) & (
        col("guess.score") >= min_score
    )
    return predictions.filter(is_known).select("row.*")


def _predict_language(model: LanguageFilters) -> Column:
    return map_texts("text", model.identify, "language string, score double")


def _build_filter_slots(sample: DataFrame) -> DataFrame:
    """Compute the Bloom filter ``bits`` for each non-empty ``slot`` of each ``plane``."""
    counts = (
        sample.mapInArrow(_count_ngrams, "language int, gram long, uses long")
        .groupBy("language", "gram")
        .agg(*aliased_columns(uses="sum(uses)"))
    )
    totals = counts.groupBy("language").agg(*aliased_columns(total="sum(uses)"))
    frequencies = lookup(counts, totals, "language").selectExpr(
        "*", "max(uses / total) OVER (PARTITION BY gram) AS top_rate"
    )
    probes = array_of(
        f"shiftright(gram, {shift}) & {2**SLOT_BITS - 1}" for shift in PROBE_SHIFTS
    )
    return (
        frequencies.filter(f"uses / total * {MAX_RATE_RATIO} >= top_rate")
        .selectExpr(
            "language", "tinyint(language div 8) AS plane", f"explode({probes}) AS slot"
        )
        .groupBy("plane", col("slot").cast("int").alias("slot"))
        .agg(*aliased_columns(bits="smallint(bit_or(shiftleft(1, language % 8)))"))
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            partial_counts = [
                pa.table(np.unique(hashes, return_counts=True), names=["gram", "uses"])
                for row_slice in iter_sub_batches(texts)
                for _, hashes in _iter_ngram_hashes(texts[row_slice].to_pylist())
            ]
            by_ngram = pa.concat_tables(partial_counts).group_by(
                "gram", use_threads=False
            )
            totals = by_ngram.aggregate([("uses", "sum")])
            columns = [
                pa.repeat(language, len(totals)),
                totals["gram"],
                totals["uses_sum"],
            ]
            yield from pa.table(
                columns, names=["language", "gram", "uses"]
            ).to_batches()


def _iter_ngram_hashes(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of ``(text_indices, hashes)`` for the character n-grams of all words.

    A word is a lowercased run of letters, padded with a space on each side.
    """
    max_length = max(NGRAM_LENGTHS)
    padded = [f" {text.decode(errors='replace')} " for text in texts]
    offsets = np.cumsum([0, *map(len, padded)])
    stream = "".join([*padded, " " * max_length])
    for start in range(0, offsets[-1], CHARS_AT_ONCE):
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(start, start + CHARS_AT_ONCE))
        )
        size = len(text_indices)
        letters = _letter_code_points(stream[start : start + size + max_length])
        is_letter = letters != 0
        hashes = letters[:size] * HASH_MULTIPLIER
        is_in_word = is_letter[:size] | is_letter[1 : size + 1]
        for length in range(2, max_length + 1):
            last_chars = slice(length - 1, length - 1 + size)
            hashes = (
                hashes ^ hashes >> np.uint64(32) ^ letters[last_chars]
            ) * HASH_MULTIPLIER
            if length in NGRAM_LENGTHS:
                valid_starts = np.flatnonzero(is_in_word)
                yield text_indices.take(valid_starts), hashes.take(valid_starts).view(
                    np.int64
                )
            is_in_word = is_in_word & is_letter[last_chars]


def _letter_code_points(text: str) -> np.ndarray:
    """Return the lowercase code point of each letter, and 0 for any other character."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    counts = np.bincount(codes)
    unique_codes = np.flatnonzero(counts)
    lower_codes = np.zeros(len(counts), np.uint64)
    lower_codes[unique_codes] = [
        ord(char.lower()[0]) if char.isalpha() else 0
        for char in map(chr, unique_codes.tolist())
    ]
    return lower_codes.take(codes)
