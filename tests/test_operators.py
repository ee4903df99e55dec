"""Compare the generic operators with brute-force results on inputs with skewed keys, ties and long chains."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import pytest

from lendgate.operators.graph import connected_components, find_nearest_sources
from lendgate.operators.joins import as_of_join, lookup
from lendgate.operators.ranking import (
    exact_quantiles,
    stratified_sample,
    with_descending_rank,
)
from lendgate.sources.folders import Folder, materialize
from tests.comparison import assert_same_rows


def make_materialized_df(spark, rows, schema):
    return materialize(spark.createDataFrame(rows, schema))


def test_lookup_null_safe_matching_is_opt_in(spark):
    df = spark.createDataFrame([("a",), ("",), (None,)], "key string")
    lookup_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, value int")
    assert dict(lookup(df, lookup_df, "key").collect()) == {
        "a": 1,
        "": None,
        None: None,
    }
    assert dict(lookup(df, lookup_df, "key", nulls_match=True).collect()) == {
        "a": 1,
        "": None,
        None: 2,
    }
    assert lookup(df, lookup_df, "key", "left_semi").collect() == [("a",)]
    assert set(lookup(df, lookup_df, "key", "left_anti").collect()) == {("",), (None,)}


@pytest.mark.parametrize("later", [False, True])
def test_as_of_join(spark, later):
    rng = random.Random(1)
    right_rows = [
        (key, day, rng.choice([None, day]))
        for key in range(4)
        for day in rng.sample(range(20), 5)
    ]
    left_rows = [(key, day) for key in (None, *range(5)) for day in (None, *range(20))]

    def find_nearest_match(key, day):
        candidates = [
            row[1:] for row in right_rows if row[0] == key and day is not None
        ]
        candidates = [
            row for row in candidates if (row[0] >= day if later else row[0] <= day)
        ]
        return (min if later else max)(candidates, default=(None, None))

    left_df = spark.createDataFrame(left_rows, "key int, day int")
    right_df = spark.createDataFrame(right_rows, "key int, since int, value int")
    joined_df = as_of_join(left_df, right_df, "key", "day", "since", later)
    assert_same_rows(
        joined_df.collect(), [(*row, *find_nearest_match(*row)) for row in left_rows]
    )


def test_rank_handles_skewed_group_and_many_ties(spark):
    rng = random.Random(2)
    rows = [
        (
            row_id,
            rng.choice(["hot", "hot", "cold", None]),
            rng.choice([0.0, -0.0, rng.gauss(0, 1)]),
        )
        for row_id in range(600)
    ]
    expected = [
        (*row, 1 + sum(other[1] == row[1] and other[2] > row[2] for other in rows))
        for row in rows
    ]
    df = make_materialized_df(spark, rows, "id int, branch string, score double")
    assert_same_rows(
        with_descending_rank(df, "branch", "score", "place").collect(), expected
    )


@pytest.mark.parametrize("size", [0, 1, 7, 1000])
def test_exact_quantiles(spark, size):
    rng = random.Random(size)
    values = sorted(rng.choice([5, rng.randrange(-300, 300)]) for _ in range(size))
    probabilities = [Fraction(decile, 10) for decile in range(1, 11)]
    expected = [
        values[math.ceil(probability * size) - 1]
        for probability in probabilities
        if values
    ]
    assert (
        exact_quantiles(
            make_materialized_df(spark, [(value,) for value in values], "v int"),
            "v",
            probabilities,
        )
        == expected
    )


def test_stratified_sample_is_exact_deterministic_and_uniform(spark):
    population_df = spark.range(20_001).selectExpr(
        "id", "if(id = 0, NULL, 'big') AS stratum"
    )

    def sample_ids(df, seed):
        return {
            row.id
            for row in stratified_sample(df, ["stratum"], "id", 20, seed).collect()
        }

    sample = sample_ids(population_df, seed=0)
    assert len(sample) == 1001 and 0 in sample
    assert (
        sample_ids(population_df.repartition(7), seed=0)
        == sample
        != sample_ids(population_df, seed=1)
    )
    assert all(
        60 < count < 140
        for count in Counter((key - 1) // 2000 for key in sample - {0}).values()
    )


def shuffled_path_edges(
    rng: random.Random, min_node: int, node_count: int
) -> list[tuple[int, int]]:
    nodes = rng.sample(range(min_node, min_node + node_count), node_count)
    return list(zip(nodes, nodes[1:]))


@pytest.fixture(scope="module")
def edges() -> list[tuple[int, int]]:
    """Return edges for a shuffled chain, an ascending chain, a cycle, a star and a random cyclic subgraph."""
    rng = random.Random(3)
    return [
        *shuffled_path_edges(rng, 0, 300),
        *((node, node + 1) for node in range(1000, 1300)),
        *((2000 + offset, 2000 + (offset + 1) % 41) for offset in range(41)),
        *((3500, leaf) for leaf in range(3000, 3500)),
        *((rng.randrange(4000, 4040), rng.randrange(4000, 4040)) for _ in range(50)),
    ]


def breadth_first_search(edges, sources: dict[int, int]) -> dict[int, tuple[int, int]]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    labels = {node: (0, source) for node, source in sources.items()}
    queue = sorted(labels, key=labels.get)
    for node in queue:
        for dst in neighbours[node] - labels.keys():
            labels[dst] = (labels[node][0] + 1, labels[node][1])
            queue.append(dst)
    return labels


def test_connected_components_converge_quickly_on_long_chains(spark, edges, tmp_path):
    expected = {}
    for node in sorted({node for edge in edges for node in edge}):
        if node not in expected:
            expected |= dict.fromkeys(breadth_first_search(edges, {node: node}), node)
    edges_df = make_materialized_df(spark, edges, "node int, neighbour int")
    components_df = connected_components(edges_df, Folder(spark, str(tmp_path)))
    assert_same_rows(
        components_df.collect(),
        [(node, root) for node, root in expected.items() if node != root],
    )
    assert len(list(Path(tmp_path).glob("stars-*"))) <= 12


def test_connected_components_avoid_broadcast_on_large_graphs(
    spark, tmp_path, written_plans
):
    edges_df = materialize(
        spark.range(150_000).selectExpr("2 * id AS node", "2 * id + 1 AS neighbour")
    )
    components_df = connected_components(edges_df, Folder(spark, str(tmp_path)))
    assert (
        components_df.count()
        == components_df.filter("component = node - 1").distinct().count()
        == 150_000
    )
    assert [path for path, plan in written_plans if "Broadcast" in plan] == []


def test_nearest_sources_converge_quickly_on_long_chains(spark, edges, tmp_path):
    sources = {
        5: 2,
        200: 1,
        1000: 3,
        2000: 5,
        2010: 4,
        3001: 7,
        3002: 6,
        4000: 9,
        4001: 8,
        9999: 0,
    }
    distances_df = find_nearest_sources(
        make_materialized_df(spark, edges, "node int, neighbour int"),
        make_materialized_df(spark, list(sources.items()), "node int, source int"),
        Folder(spark, str(tmp_path)),
    )
    expected = [
        (node, *label) for node, label in breadth_first_search(edges, sources).items()
    ]
    assert_same_rows(distances_df.collect(), expected)
    assert len(list(Path(tmp_path).glob("labels-*"))) <= 12


@pytest.mark.parametrize("spur_links", [1, 3])
def test_nearest_sources_converge_quickly_on_chain_with_branch_at_every_node(
    spark, tmp_path, spur_links
):
    edges = [(node, node + 1) for node in range(1000)]
    edges += [
        (node + 2000 * n, node + 2000 * (n + 1))
        for node in range(1001)
        for n in range(spur_links)
    ]
    sources = {2000: 2, 2900: 1}
    distances_df = find_nearest_sources(
        make_materialized_df(spark, edges, "node int, neighbour int"),
        make_materialized_df(spark, list(sources.items()), "node int, source int"),
        Folder(spark, str(tmp_path)),
    )
    expected = [
        (node, *label) for node, label in breadth_first_search(edges, sources).items()
    ]
    assert_same_rows(distances_df.collect(), expected)
    assert len(list(tmp_path.glob("labels-*"))) <= 16
    assert spark.read.parquet(*map(str, tmp_path.glob("labels-*"))).count() < 1.5 * len(
        expected
    )
