"""Connected components and shortest distances in graphs with long chains and high-degree nodes.

Edges are undirected rows of ``node`` and ``neighbour``. Each iteration uses only aggregations and
joins, never collects an adjacency list, and is checkpointed to the shared working directory.
Lineage therefore stays one iteration deep, and losing an executor recomputes at most that iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from lendgate.functions.expressions import aliased_columns, inline_rows
from lendgate.operators.joins import lookup, disable_broadcast_if_large, union_by_name
from lendgate.session import run_concurrently
from lendgate.sources.folders import Folder


def connected_components(edges: DataFrame, work_dir: Folder) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest node it is connected to.

    The smallest node of each component is omitted. This alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never
    add edges and in practice halve the length of a chain in each iteration.
    """
    links = edges.filter("node != neighbour").selectExpr(
        "greatest(node, neighbour) AS child", "least(node, neighbour) AS parent"
    )
    max_links = edges.count()
    for iteration in count():
        stars = _small_star(_large_star(links, max_links), max_links)
        links, moved_count = _save_and_count(
            stars, work_dir / f"stars-{iteration}", "moved"
        )
        if not moved_count:
            return links.selectExpr("child AS node", "parent AS component")


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, work_dir: Folder
) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the ``distance`` to it.

    Each iteration propagates newly improved labels to neighbouring nodes and saves only the
    improvements. On its own, that would take one iteration per edge of the longest path, so labels
    also propagate over shortcut walks along chains, which double in length each iteration. The
    iteration count is then logarithmic in the length of chains and trees, plus one for each
    branching node on a cycle.

    Args:
        sources: One row per starting ``node`` with its ``source``. Distance ties are broken by
            the smallest source.
    """
    spark = edges.sparkSession
    arcs = (work_dir / "arcs").save(
        _to_bidirectional_edges(edges.filter("node != neighbour")).distinct()
    )
    shortcuts = {"arcs": arcs.selectExpr("node", "neighbour AS far", "1L AS links")}
    label_dirs, doubled_walks, new_shortcuts = (
        [work_dir / "sources"],
        _iter_doubled_walks(arcs, work_dir),
        {},
    )
    frontier = label_dirs[0].save(
        sources.selectExpr("node", "0L AS distance", "source")
    )
    for iteration in count():
        labels = spark.read.schema(frontier.schema).parquet(
            *(folder.path for folder in label_dirs)
        )
        # New shortcuts haven't been used yet, so propagate all labels over them, not just the frontier.
        candidates = [
            _propagate_labels(walks, labels) for walks in new_shortcuts.values()
        ]
        candidates.append(
            _propagate_labels(union_by_name(shortcuts.values()), frontier)
        )
        shortcuts |= new_shortcuts
        label_dirs.append(work_dir / f"labels-{iteration}")
        (frontier, improved_count), new_shortcuts = run_concurrently(
            spark,
            partial(
                _save_and_count,
                _get_improved_labels(union_by_name(candidates), labels),
                label_dirs[-1],
                "true",
            ),
            partial(next, doubled_walks, {}),
        )
        if not improved_count:
            return _min_label_per_node(labels)


def _save_and_count(
    rows: DataFrame, folder: Folder, condition: str
) -> tuple[DataFrame, int]:
    """Save ``rows`` and count those matching ``condition`` during the write."""
    observation = Observation()
    saved = folder.save(
        rows.observe(observation, *aliased_columns(rows=f"count_if({condition})"))
    )
    return saved, observation.get["rows"]


def _large_star(links: DataFrame, max_links: int) -> DataFrame:
    """Relink each child to its parent's smallest parent."""
    grandparents = disable_broadcast_if_large(
        links.groupBy("child").agg(*aliased_columns(grandparent="min(parent)")),
        max_links,
    )
    return lookup(
        links, grandparents.withColumnRenamed("child", "parent"), "parent"
    ).selectExpr(
        "child",
        "coalesce(grandparent, parent) AS parent",
        "grandparent IS NOT NULL AS moved",
    )


def _small_star(links: DataFrame, max_links: int) -> DataFrame:
    """Keep each child's smallest parent and relink its other parents to that parent."""
    min_parents = disable_broadcast_if_large(
        links.groupBy("child").agg(*aliased_columns(smallest="min(parent)")), max_links
    )
    relinked = lookup(links, min_parents, "child").selectExpr(
        "if(parent = smallest, child, parent) AS child",
        "smallest AS parent",
        "moved OR parent != smallest AS moved",
    )
    return relinked.groupBy("child", "parent").agg(
        *aliased_columns(moved="bool_or(moved)")
    )


def _to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    directions = [
        {"node": "node", "neighbour": "neighbour"},
        {"node": "neighbour", "neighbour": "node"},
    ]
    return edges.selectExpr(inline_rows(directions))


def _iter_doubled_walks(
    arcs: DataFrame, work_dir: Folder
) -> Iterator[dict[int, DataFrame]]:
    """Yield the walks after each path-doubling step, keyed by pruning round.

    Once all walks have reached the ends of their chains, dead-end chains are pruned. The branching
    nodes they were attached to become part of longer chains, and doubling restarts.
    """
    is_open = "onward IS NOT NULL"
    for pruning_round in count():
        folder = work_dir / f"walks-{pruning_round}"
        walks, open_count = _save_and_count(
            _initialise_walks(arcs), folder / "length-1", is_open
        )
        max_chain_length, length = open_count, 1
        # Walks on a cycle never terminate, so stop once they are long enough to span any chain.
        while open_count and length <= max_chain_length:
            length *= 2
            walks, open_count = _save_and_count(
                _double_walks(walks), folder / f"length-{length}", is_open
            )
            yield {
                pruning_round: walks.filter("links > 1").select("node", "far", "links")
            }
        endpoints = aliased_columns(
            node="least(node, neighbour)", neighbour="greatest(node, neighbour)"
        )
        flagged_edges = walks.groupBy(*endpoints).agg(
            *aliased_columns(dead_end="bool_or(dead_end)")
        )
        edges, dead_end_count = _save_and_count(
            flagged_edges, folder / "edges", "dead_end"
        )
        if not dead_end_count:
            return
        arcs = _to_bidirectional_edges(edges.filter("NOT dead_end"))


def _initialise_walks(arcs: DataFrame) -> DataFrame:
    """Create a walk of length one for each arc.

    A walk starts at ``node``, passes through ``neighbour`` and ends at ``far`` after ``links`` edges.
    ``onward`` is the next hop, which is null unless ``far`` has exactly one other neighbour.
    ``dead_end`` is true if it has none.
    """
    chain_nodes = (
        arcs.groupBy("node")
        .agg(
            *aliased_columns(
                degree="count(*)", one="min(neighbour)", other="max(neighbour)"
            )
        )
        .filter("degree <= 2")
        .withColumnRenamed("node", "neighbour")
    )
    return lookup(arcs, chain_nodes, "neighbour").selectExpr(
        *("node", "neighbour", "neighbour AS far", "1L AS links"),
        "nullif(if(one = node, other, one), node) AS onward",
        "degree <=> 1 AS dead_end",
    )


def _double_walks(walks: DataFrame) -> DataFrame:
    """Extend each open walk with the walk that starts at its endpoint."""
    continuations = walks.selectExpr(
        "node AS far",
        "neighbour AS onward",
        "struct(far, links, onward, dead_end) AS rest",
    )
    extended = lookup(walks, continuations, ["far", "onward"], "inner").selectExpr(
        "node",
        "neighbour",
        "rest.far",
        "links + rest.links AS links",
        "rest.onward",
        "rest.dead_end",
    )
    return extended.unionByName(walks.filter("onward IS NULL"))


def _propagate_labels(walks: DataFrame, labels: DataFrame) -> DataFrame:
    """Propagate labels from each walk's end node to its start node, adding the walk's length."""
    labelled_walks = walks.join(labels.withColumnRenamed("node", "far"), "far")
    return labelled_walks.selectExpr("node", "distance + links AS distance", "source")


def _min_label_per_node(labels: DataFrame) -> DataFrame:
    return (
        labels.groupBy("node")
        .agg(*aliased_columns(best="min((distance, source))"))
        .select("node", "best.*")
    )


def _get_improved_labels(candidates: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each node's best candidate label, unless an existing label is at least as good."""
    existing = labels.selectExpr("node AS holder", "(distance, source) AS held")
    return _min_label_per_node(candidates).join(
        existing, expr("node = holder AND held <= (distance, source)"), "left_anti"
    )
