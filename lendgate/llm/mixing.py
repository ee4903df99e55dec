"""Mix sources to target weights and partition the result into shuffled shards.

Each source's documents are concatenated in random order, repeated as often as its target
requires, and split into fixed-length blocks. This gives the source an exact quota of blocks.

A binary tree over the output shards splits the quotas: each node assigns its left child a
multivariate hypergeometric sample of its blocks, as a global shuffle would. A node's sample
depends only on the seed and the node, so every shard computes its allocation by traversing from
the root, with no coordination. It takes that allocation from a permutation of each source's
blocks, disjoint from those of all other shards, and shuffles its documents locally.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, collect_list, expr, struct

from lendgate.errors import InputError
from lendgate.functions.expressions import aliased_columns
from lendgate.llm.texts import concat_ranges, word_count
from lendgate.operators.joins import lookup, disable_broadcast_if_large
from lendgate.operators.ranking import with_row_offsets
from lendgate.sources.folders import materialize

Source = str | None
Weights = Mapping[Source, float]

# One row per source is collected and broadcast, so inputs with more sources are rejected.
MAX_SOURCES = 100_000

# NumPy's hypergeometric sampler requires fewer than 10 ** 9 items. Block size grows to stay below that.
MAX_BLOCKS = 900_000_000

# When a source's next document would exceed its target, about this many subsequent documents are
# considered to fill the remaining word budget.
FILL_CANDIDATES = 256

# Composite key of a document. The text hash distinguishes rows with null or duplicate ids.
DOCUMENT_KEY_EXPRS = {
    "doc_id": "doc_id",
    "source": "string(source)",
    "text_hash": "xxhash64(text)",
}
PLACEMENT_COLUMNS = ["epoch", "shard", "position"]
SOURCE_PLAN_SCHEMA = pa.schema(
    {
        "source": "string",
        "source_no": "int64",
        "source_size": "int64",
        "target": "double",
        "slices": "int64",
        "look_ahead": "int64",
    }
)


def cycling_weights(sources: Sequence[Source]) -> Weights:
    """Assign the repeating weights 1, 2, 3 to the sources in order."""
    return dict(zip(sources, cycle((1, 2, 3))))


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix. Sizes are in words.

    Attributes:
        weights: The weight of each source, or a function that computes them from the sources in code
            point order, nulls last. Sources without a weight are excluded.
        share: The size of the mix as a multiple of the corpus size.
        max_epochs: Maximum number of times a document may be sampled. Any resulting shortfall in a
            source is redistributed among the others by weight.
    """

    weights: Weights | Callable[[Sequence[Source]], Weights] = cycling_weights
    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2_048
    shard_words: int = 500_000
    seed: int = 0

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, Fraction]:
        """Return the target word count for each source."""
        raw_weights = (
            self.weights(list(sizes)) if callable(self.weights) else self.weights
        )
        weights = {
            source: Fraction(raw_weights[source])
            for source in sizes
            if raw_weights.get(source, 0) > 0
        }
        words_left = Fraction(self.share) * sum(sizes.values())
        weight_left = sum(weights.values())
        targets = dict.fromkeys(sizes, Fraction(0))
        for source in sorted(
            weights, key=lambda source: sizes[source] / weights[source]
        ):
            fair_share = words_left * weights[source] / weight_left
            targets[source] = min(fair_share, Fraction(self.max_epochs * sizes[source]))
            words_left = words_left - targets[source]
            weight_left = weight_left - weights[source]
        return targets


@dataclass(frozen=True)
class MixPlan:
    """The sampling and sharding plan for a mix, without document text.

    Attributes:
        sizes: One row per input row, with the ``DOCUMENT_KEY_EXPRS`` columns, ``size``,
            ``source_size`` and ``target``.
        places: One row per sampled document copy, with the ``DOCUMENT_KEY_EXPRS`` columns, ``epoch``,
            ``shard`` and ``position`` within the shard.
    """

    sizes: DataFrame
    places: DataFrame

    def words_taken(self) -> DataFrame:
        """Return ``sizes`` with each row's ``copies`` in the mix, words ``taken`` and assigned ``shards``."""
        shards = self.places.groupBy(*DOCUMENT_KEY_EXPRS).agg(
            *aliased_columns(shards="sort_array(collect_list(shard))")
        )
        joined_df = lookup(
            self.sizes, shards, list(DOCUMENT_KEY_EXPRS), nulls_match=True
        ).drop("text_hash")
        return joined_df.withColumn(
            "shards", expr("coalesce(shards, array())")
        ).selectExpr("*", "bigint(size(shards)) AS copies", "size * copies AS taken")


def plan_mix(documents: DataFrame, config: MixConfig = MixConfig()) -> MixPlan:
    """Plan how many times each document is sampled and the shard and position of each copy.

    Documents are never split. A source usually ends within a few words of its target, and never
    misses it by more than half a document. The plan is deterministic for given rows and seed,
    regardless of row order or partitioning.

    A null source is treated like any other. A null or blank text has size 0 and isn't sampled. Rows
    with the same ``doc_id``, ``source`` and text are sampled together, and all others independently,
    even with null or duplicate ids. Other columns are ignored, and empty input gives an empty plan.
    """
    spark = documents.sparkSession
    sizes = materialize(
        documents.select(
            *aliased_columns(**DOCUMENT_KEY_EXPRS, size=word_count("text"))
        )
    )
    sources = _build_source_plans(sizes, config)
    total_words = sum(source["target"] for source in sources)
    block_words = max(config.block_words, math.ceil(total_words / MAX_BLOCKS))
    quotas = np.array(
        [math.ceil(source["target"] / block_words) for source in sources], np.int64
    )

    plans = broadcast(
        spark.createDataFrame(pa.Table.from_pylist(sources, SOURCE_PLAN_SCHEMA))
    )
    copies = _assign_copies_to_blocks(sizes, plans, block_words, config.seed)
    blocks = assign_blocks_to_shards(
        spark, quotas, math.ceil(total_words / config.shard_words), config.seed
    )
    shard_window = f"PARTITION BY shard ORDER BY xxhash64({config.seed}L, epoch, draw), {', '.join(DOCUMENT_KEY_EXPRS)}, epoch"
    # Force a sort-merge join: Spark would estimate the block count from the shard count and broadcast.
    placements = copies.join(blocks.hint("merge"), ["source_no", "block"]).selectExpr(
        *DOCUMENT_KEY_EXPRS,
        "epoch",
        "shard",
        f"row_number() OVER ({shard_window}) - 1 AS position",
    )
    targets = plans.select("source", "source_size", "target")
    return MixPlan(lookup(sizes, targets, "source", nulls_match=True), placements)


def mix_documents(
    documents: DataFrame, config: MixConfig = MixConfig(), with_places: bool = False
) -> DataFrame:
    """Return the full rows sampled by ``plan_mix``, each shard in one partition and sorted by position.

    ``with_places`` adds ``epoch``, ``shard`` and ``position``, overwriting columns with those names.
    """
    extra_cols = PLACEMENT_COLUMNS if with_places else []
    rows = documents.drop(*extra_cols).select(
        *aliased_columns(**DOCUMENT_KEY_EXPRS, row="struct(*)")
    )
    placements = plan_mix(documents, config).places
    sampled_df = materialize(
        placements.groupBy(*DOCUMENT_KEY_EXPRS).agg(
            collect_list(struct(*PLACEMENT_COLUMNS)).alias("places")
        )
    )
    sampled_df = disable_broadcast_if_large(sampled_df, sampled_df.count())
    copies = lookup(
        rows, sampled_df, list(DOCUMENT_KEY_EXPRS), "inner", nulls_match=True
    ).selectExpr("row", "inline(places)")
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned_df = copies.repartitionById(
        num_partitions, expr(f"int(shard % {num_partitions})")
    )
    return partitioned_df.sortWithinPartitions("shard", "position").select(
        "row.*", *extra_cols
    )


def assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, shards: int, seed: int
) -> DataFrame:
    """Assign each ``block`` of each ``source_no`` to a ``shard``. Shard sizes differ by at most one block."""
    generate_blocks = partial(
        _generate_shard_blocks, quotas=quotas, shards=shards, seed=seed
    )
    return spark.range(shards).mapInArrow(
        generate_blocks, "shard long, source_no long, block long"
    )


def _build_source_plans(sizes: DataFrame, config: MixConfig) -> list[dict]:
    totals = sizes.groupBy("source").agg(
        *aliased_columns(words="sum(size)", longest="max(size)", documents="count(*)")
    )
    source_stats = (
        totals.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    )
    if len(source_stats) > MAX_SOURCES:
        raise InputError(f"a mix can have {MAX_SOURCES} sources at most")
    targets = config.targets({row.source: row.words for row in source_stats})
    return [
        {
            "source": row.source,
            "source_no": source_no,
            "source_size": row.words,
            "target": float(targets[row.source]),
            "slices": math.isqrt(row.documents),
            "look_ahead": row.longest + FILL_CANDIDATES * row.words // row.documents,
        }
        for source_no, row in enumerate(source_stats)
    ]


def _assign_copies_to_blocks(
    sizes: DataFrame, plans: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return one row per document and ``epoch`` within the target, with the ``block`` it starts in.

    A source of n documents is split into sqrt(n) slices, so no single task sorts the entire source.
    """
    distinct_docs = (
        sizes.groupBy(*DOCUMENT_KEY_EXPRS)
        .agg(*aliased_columns(copies="sum(size)"))
        .filter("copies > 0")
    )
    hashed_df = lookup(distinct_docs, plans, "source", nulls_match=True).selectExpr(
        "*",
        f"xxhash64({seed}L, {', '.join(DOCUMENT_KEY_EXPRS)}) AS draw",
        "pmod(draw, slices) AS slice",
    )
    offsets_df = with_row_offsets(
        hashed_df, "source_no", order="draw, doc_id, text_hash", slice_order="slice"
    )
    candidates = (
        offsets_df.filter("target > 0")
        .selectExpr(
            "*", "explode(sequence(0, int(ceil(target / source_size)) - 1)) AS epoch"
        )
        .selectExpr(
            *(
                *DOCUMENT_KEY_EXPRS,
                "source_no",
                "draw",
                "epoch",
                "target",
                "copies AS words",
            ),
            "epoch * source_size + rows_before AS start",
            "start < target + look_ahead AS is_near",
        )
    )
    fill_docs = (
        candidates.filter("start + words > target AND is_near")
        .groupBy("source_no")
        .applyInArrow(_select_fill_documents, candidates.schema.toNullable())
    )
    sampled_df = candidates.filter("start + words <= target").unionByName(fill_docs)
    return sampled_df.selectExpr(
        *DOCUMENT_KEY_EXPRS,
        "source_no",
        "draw",
        "epoch",
        f"start div {block_words} AS block",
    )


def _select_fill_documents(choices: pa.Table) -> pa.Table:
    """Greedily select documents that fit the target, plus one more if it brings the total closer."""
    candidates = choices.sort_by("start").to_pylist()
    offset = candidates[0]["start"]
    target = candidates[0]["target"]
    selected = []
    too_long = []
    for document in candidates:
        if offset + document["words"] <= target:
            selected.append(document | {"start": offset})
            offset += document["words"]
        else:
            too_long.append(document)
    shortest = min(too_long, key=lambda document: document["words"])
    if offset + shortest["words"] / 2 < target:
        selected.append(shortest | {"start": offset})
    return pa.Table.from_pylist(selected, choices.schema)


def _generate_shard_blocks(
    batches: Iterator[pa.RecordBatch], quotas: np.ndarray, shards: int, seed: int
) -> Iterator[pa.RecordBatch]:
    # With a step that is coprime to the quota, "slot * step + shift" permutes a source's blocks.
    initial_steps, shifts = np.random.default_rng(seed).integers(
        np.maximum(quotas, 1), size=(2, len(quotas))
    )
    steps = np.array(
        [_next_coprime(step, quota) for step, quota in zip(initial_steps, quotas)]
    )
    for batch in batches:
        for shard in batch["id"].to_pylist():
            starts, counts = _get_shard_slot_ranges(shard, quotas, shards, seed)
            source = np.repeat(np.arange(len(quotas)), counts)
            block = (
                concat_ranges(starts, counts) * steps[source] + shifts[source]
            ) % quotas[source]
            yield pa.record_batch(
                {
                    "shard": np.full(len(block), shard),
                    "source_no": source,
                    "block": block,
                }
            )


def _get_shard_slot_ranges(
    shard: int, quotas: np.ndarray, shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's start slot and slot count for each source."""
    total, low, high = int(quotas.sum()), 0, shards
    starts, counts = np.zeros_like(quotas), quotas
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = total * middle // shards - total * low // shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_capacity)
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            starts = starts + left_counts
            counts = counts - left_counts
    return starts, counts


def _next_coprime(start: int, modulus: int) -> int:
    return next(step for step in count(int(start)) if math.gcd(step, int(modulus)) == 1)
