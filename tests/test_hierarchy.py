"""Pointer jumping on deep chains, long cycles and dangling parent pointers."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from ledgerwood.operators.hierarchy import climb, connected_components


def generate_parent_pointers() -> dict[int, int | None]:
    """Build a chain, a long cycle, a self-loop with a long tail, an orphan and random branches."""
    rng = Random(5)
    ids = rng.sample(range(-500, 500), 500)
    parents = {ids[n]: ids[n - 1] for n in range(300)}
    parents |= {ids[0]: None, ids[129]: ids[199], ids[200]: ids[200], ids[290]: 9999}
    return parents | {ids[n]: rng.choice(ids[:n]) for n in range(300, 500)}


def get_ancestor_path(node: int, parents: dict) -> list[int]:
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


PARENTS = generate_parent_pointers()
PATHS = {node: get_ancestor_path(node, PARENTS) for node in PARENTS}
CYCLE_NODES = {node for node, path in PATHS.items() if PARENTS[path[-1]] == node}


@pytest.fixture(scope="module")
def walk(spark):
    nodes_df = spark.createDataFrame(PARENTS.items(), "node BIGINT, up BIGINT")
    fold_exprs = {"path": "concat(lower.path, upper.path)"}
    return climb(
        nodes_df.selectExpr("*", "array(node) AS path", "1 AS size"), fold_exprs
    )


def test_folds_cover_full_path_and_cycles_are_labeled_by_min_node_id(walk):
    rows = walk.finish().collect()
    assert len(rows) == len(PARENTS)
    for row in rows:
        path = PATHS[row.node]
        if PARENTS[path[-1]] in path:
            assert row.loop == min(path[path.index(PARENTS[path[-1]]) :])
        else:
            assert (row.loop, row.path) == (None, path)


def test_detects_cycle_nodes(walk):
    assert {row.node for row in walk.loop_nodes().collect()} == CYCLE_NODES


def test_descendants_are_returned_once_at_shortest_distance(walk):
    expected = [
        (src, node, dist)
        for node, path in PATHS.items()
        for dist, src in enumerate(path)
    ]
    rows = walk.descendants(walk.nodes.withColumn("start", col("node"))).collect()
    assert sorted((row.start, row.node, row.distance) for row in rows) == sorted(
        expected
    )


def test_ancestors(walk):
    starts = list(PARENTS)[-5:]
    rows = walk.ancestors(
        walk.nodes.filter(col("node").isin(starts)).select("up")
    ).collect()
    assert sorted(row.node for row in rows) == sorted(
        {n for s in starts for n in PATHS[s][1:]}
    )


def test_gather_counts_all_descendants(walk):
    sizes = dict(walk.gather(F.sum("size").alias("size")).collect())
    expected = Counter(node for path in PATHS.values() for node in path[1:])
    assert all(
        sizes.get(node, 0) == expected[node] for node in PARENTS.keys() - CYCLE_NODES
    )


def test_pass_count_is_logarithmic_in_depth(spark):
    chain_df = spark.range(4000).selectExpr("id AS node", "id - 1 AS up", "1 AS level")
    traversal = climb(chain_df, {"level": "lower.level + upper.level"})
    assert len(traversal.passes) == 6
    assert traversal.finish().filter("level = node + 1").count() == 4000


def test_connected_components(spark):
    rng = Random(3)
    chain = rng.sample(range(200), 200)
    edges = list(zip(chain, chain[1:]))
    edges += [(rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(170)]
    components = {vertex: frozenset([vertex]) for vertex in range(500)}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)

    labels_df = connected_components(spark.createDataFrame(edges, "a BIGINT, b BIGINT"))
    rows = labels_df.groupBy("component").agg(collect_list("vertex")).collect()
    assert {frozenset(row[1]) for row in rows} == {
        c for c in components.values() if len(c) > 1
    }
