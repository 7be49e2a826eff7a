"""Traversal of parent-pointer hierarchies of any depth, using pointer jumping.

Each parent node stores a segment of its ancestor path. A pass concatenates four segments, so a
depth of ``d`` takes about ``log4(d)`` passes, and no tree has to fit in one task. Leaves, which are
most nodes, skip the passes and join to their parent's resolved path. Parents may be missing and
paths may contain cycles.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit

from ledgerwood.operators.joins import (
    hash_keys,
    filter_by_key_hashes,
    skew_join,
    union_all,
)
from ledgerwood.sources.scratch import stage, stage_and_count

_JUMPS_PER_PASS = 4
# Up to this many nodes, traversing the whole forest is cheaper than one job per level to prune it.
_SMALL_FOREST_THRESHOLD = 1_000_000
_MAX_LEVELS_SEARCHED = 32
_LEVELS_PER_CYCLE_CHECK = 4
# Labels are unique, so two consecutive segments with the same minimum label indicate a cycle.
_CYCLE_ID_EXPR = "coalesce(lower.loop, upper.loop, IF(lower.lowest = upper.lowest, upper.lowest, NULL))"


def _join_path_segments(paths: DataFrame, segments: DataFrame) -> DataFrame:
    """Left-join each path (``lower``) to the segment (``upper``) that starts where it ends."""
    # Completed paths match nothing; keying them by their own node avoids skew on the null key.
    join_condition = expr(
        "coalesce(lower.up, lower.node) = upper.node AND lower.up IS NOT NULL"
    )
    return paths.alias("lower").join(segments.alias("upper"), join_condition, "left")


def _build_fold_exprs(folds: Mapping[str, str]) -> list[str]:
    return [
        f"IF(upper.node IS NULL, lower.{name}, {fold}) {name}"
        for name, fold in folds.items()
    ]


@dataclass(frozen=True)
class AncestorTraversal:
    """The resolved ancestor paths of all ``parents``: the ``nodes`` that have a child.

    ``passes`` records the ancestors that each parent jumped to in each pass. Every distance is a
    unique sum of those jumps, so the methods visit each ancestor exactly once.
    """

    nodes: DataFrame
    folds: Mapping[str, str]
    parents: DataFrame
    passes: list[DataFrame]

    def finish(self, nodes: DataFrame | None = None) -> DataFrame:
        """Return all nodes, or the given ones, with values folded over their full ancestor path.

        Adds ``loop``: the minimum label of the cycle that the path enters, or null. Folded values
        are undefined for cyclic paths. Other columns are unchanged.
        """
        nodes = self.nodes if nodes is None else nodes
        passthrough_cols = [
            f"lower.{name}" for name in nodes.columns if name not in self.folds
        ]
        return _join_path_segments(nodes, self.parents).selectExpr(
            *passthrough_cols, *_build_fold_exprs(self.folds), "upper.loop"
        )

    def loop_nodes(self) -> DataFrame:
        """Return the nodes that lie on a cycle, which are exactly the endpoints of cyclic paths."""
        return (
            self.parents.filter("loop IS NOT NULL").selectExpr("up AS node").distinct()
        )

    def gather(self, *aggregates: Column) -> DataFrame:
        """Aggregate over the strict descendants of each ``node`` that is not on a cycle.

        The aggregates are reapplied to their own results once per pass, and may read ``distance``:
        the number of levels that a partial result has just been propagated up.
        """
        children = self.nodes.filter("up IS NOT NULL").withColumn("distance", lit(1))
        aggregated = children.groupBy(col("up").alias("node")).agg(*aggregates)
        for pass_index in range(len(self.passes)):
            aggregated = (
                self._rise(aggregated, pass_index).groupBy("node").agg(*aggregates)
            )
        return aggregated

    def ancestors(self, start_nodes: DataFrame) -> DataFrame:
        """Expand ``up`` into one ``node`` row for itself and each ancestor, then deduplicate."""
        visited = (
            start_nodes.withColumnRenamed("up", "node")
            .filter("node IS NOT NULL")
            .distinct()
        )
        for pass_index in range(len(self.passes)):
            visited = self._rise(visited, pass_index).drop("distance").distinct()
        return visited

    def descendants(self, start_nodes: DataFrame) -> DataFrame:
        """Return each start node and its descendants, with its label and the shortest ``distance``.

        ``start_nodes`` must be distinct rows of the nodes, each with a unique label in ``start``.
        """
        roots = start_nodes.select("start", "node").join(
            self.parents.select("node", "loop"), "node"
        )
        columns = ["start", "node AS top", "node", "0 AS distance"]
        acyclic = roots.filter("loop IS NULL").selectExpr(*columns)
        cyclic = roots.filter("loop IS NOT NULL").selectExpr(*columns)
        for pass_index in reversed(range(len(self.passes))):
            acyclic = self._descend(acyclic, pass_index)
            # Only a cycle can reach a node twice, so acyclic pairs skip this deduplication shuffle.
            grouped = self._descend(cyclic, pass_index).groupBy("start", "top", "node")
            cyclic = grouped.agg(F.min("distance").alias("distance"))
        parents = acyclic.unionByName(cyclic)
        last_hop = parents.selectExpr(
            "start", "top", "node AS up", "distance + 1 AS distance"
        )
        children = skew_join(last_hop, self.nodes, "up").filter("node <> top")
        return children.drop("top").unionByName(
            start_nodes.withColumn("distance", lit(0))
        )

    def _rise(self, df: DataFrame, pass_index: int) -> DataFrame:
        passthrough_cols = [name for name in df.columns if name != "node"]
        ancestors_expr = (
            "posexplode(concat(array(node), coalesce(stops, array()))) AS (hops, node)"
        )
        return (
            df.join(self.passes[pass_index].select("node", "stops"), "node", "left")
            .selectExpr(*passthrough_cols, ancestors_expr)
            .selectExpr(
                "node",
                *passthrough_cols,
                f"hops * {_JUMPS_PER_PASS**pass_index} AS distance",
            )
        )

    def _descend(self, pairs: DataFrame, pass_index: int) -> DataFrame:
        jumps = (
            self.passes[pass_index]
            .selectExpr("node AS below", "posexplode(stops) AS (hop, node)")
            .selectExpr(
                "below", "node", f"(hop + 1) * {_JUMPS_PER_PASS**pass_index} AS levels"
            )
            .unionByName(
                self.parents.selectExpr("node AS below", "node", "0 AS levels")
            )
        )
        return skew_join(pairs, jumps, "node").selectExpr(
            "start", "top", "below AS node", "distance + levels AS distance"
        )


def climb(
    nodes: DataFrame, folds: Mapping[str, str] | None = None, label: str = "node"
) -> AncestorTraversal:
    """Follow the parent pointer ``up`` from every ``node`` until it is null or matches no node.

    ``folds`` maps columns of ``nodes`` to associative SQL expressions that merge the values of a
    ``lower`` path segment with those of the ``upper`` segment following it, such as
    ``{"depth": "lower.depth + upper.depth"}``. ``label`` is a unique column that identifies cycles.
    ``nodes`` is read more than once, so stage it first if it is expensive to compute.
    """
    folds = folds or {}
    merge_exprs = _build_fold_exprs(
        {**folds, "stops": "concat(lower.stops, array(upper.node))"}
    )
    merge_exprs += [
        "least(lower.lowest, upper.lowest) AS lowest",
        f"{_CYCLE_ID_EXPR} AS loop",
    ]
    segments = nodes.selectExpr(
        "node", "up", f"{label} AS lowest", "BIGINT(NULL) AS loop", *folds
    )
    # Staging drops this join's partitioning so Spark can split skewed partitions in the next join.
    segments = stage(
        segments.join(nodes.selectExpr("up AS node").distinct(), "node", "semi")
    )
    paths, completed, passes = segments, [], []
    while True:
        paths = paths.withColumn("stops", array().cast("array<bigint>"))
        for _ in range(_JUMPS_PER_PASS - 1):
            paths = _join_path_segments(paths, segments).selectExpr(
                "lower.node", "upper.up", *merge_exprs
            )
        paths, unresolved_count = stage_and_count(
            paths, expr("up IS NOT NULL AND loop IS NULL")
        )
        passes.append(paths)
        paths = paths.drop("stops")
        segments = union_all([*completed, paths])
        if not unresolved_count:
            return AncestorTraversal(nodes, folds, segments, passes)
        completed.append(paths.filter("up IS NULL"))
        paths = paths.filter("up IS NOT NULL")


def extract_subforest(
    nodes: DataFrame,
    start_nodes: DataFrame,
    below: bool = False,
    small: int = _SMALL_FOREST_THRESHOLD,
) -> DataFrame:
    """Return a subforest containing the full ancestor path of each ``node`` in ``start_nodes``.

    With ``below``, their subtrees are included too. For those nodes, traversing the subforest gives
    the same result as traversing the full forest. The breadth-first search scans the pointers once
    per level and moves only the ids it finds. The full forest is returned when pruning is not
    worthwhile: it has at most ``small`` nodes, is very deep, or is mostly covered by the search.
    """
    node_count = nodes.count()
    if node_count <= small:
        return nodes
    edges = nodes.selectExpr("node", "up AS next", "true AS rising")
    frontier = start_nodes.selectExpr("node", "true AS rising")
    if below:
        edges = nodes.selectExpr(
            "stack(2, node, up, true, up, node, false) (node, next, rising)"
        )
        frontier = frontier.union(start_nodes.selectExpr("node", "false"))
    edges = edges.dropna()
    frontier, frontier_size = stage_and_count(frontier.dropna())
    frontiers = [frontier]
    visited_count = frontier_size
    while frontier_size:
        if len(frontiers) > _MAX_LEVELS_SEARCHED or visited_count > node_count:
            return nodes
        frontier = skew_join(edges, frontier, ["node", "rising"], "semi")
        frontier = frontier.selectExpr("next AS node", "rising")
        if len(frontiers) % _LEVELS_PER_CYCLE_CHECK == 0:
            frontier = frontier.join(union_all(frontiers), ["node", "rising"], "anti")
        frontier, frontier_size = stage_and_count(frontier)
        frontiers.append(frontier)
        visited_count += frontier_size
    return filter_by_key_hashes(
        nodes, ["node"], hash_keys(union_all(frontiers).select("node"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` of the undirected edges ``(a, b)`` with its ``component``.

    Every vertex points to its smallest neighbour. The pointers form trees around two-vertex cycles,
    which are contracted. Each iteration at least halves the number of vertices that have an edge.
    """
    edges, edge_count = stage_and_count(
        edges.filter("a <> b").select("a", "b").distinct()
    )
    labels = edges.selectExpr("explode(array(a, b)) AS vertex").distinct()
    labels = labels.withColumn("component", col("vertex"))
    while edge_count:
        adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        label_mapping = climb(
            adjacency.groupBy("node").agg(F.min("neighbour").alias("up"))
        ).finish()
        label_mapping = stage(label_mapping.select("node", "loop"))
        labels = _relabel_components(labels, "component", label_mapping)
        contracted = _relabel_components(
            _relabel_components(edges, "a", label_mapping), "b", label_mapping
        )
        edges, edge_count = stage_and_count(contracted.filter("a <> b").distinct())
    return labels.select("vertex", "component")


def _relabel_components(
    df: DataFrame, column: str, label_mapping: DataFrame
) -> DataFrame:
    joined = skew_join(
        df, label_mapping.withColumnRenamed("node", column), column, "left"
    )
    return joined.withColumn(column, coalesce("loop", column)).drop("loop")
