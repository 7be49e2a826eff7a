"""Structural queries on the forest: roots, cycles, heights, subtrees and rule violations."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from ledgerwood.concurrency import run_concurrently
from ledgerwood.functions.money import coalesce_zero
from ledgerwood.functions.verdicts import first_matching_rule
from ledgerwood.operators.hierarchy import AncestorTraversal, extract_subforest, climb
from ledgerwood.operators.joins import skew_join
from ledgerwood.operators.trees.forest import (
    DERIVED,
    Forest,
    is_fixed,
    with_children,
    with_link_counts,
    with_parent,
)
from ledgerwood.operators.trees.requests import resolve_activity
from ledgerwood.sources.scratch import stage

_JOINS_PER_STAGE = 6


def as_nodes(activities: DataFrame) -> DataFrame:
    return activities.selectExpr("*", "mer_node AS node", "mer_parent AS up")


def traverse_ancestors(
    activities: DataFrame, fold_exprs: Mapping[str, str] | None = None
) -> AncestorTraversal:
    """Traverse the ancestors of every activity. A cycle is identified by its lowest ``m_id``."""
    return climb(as_nodes(activities), fold_exprs, label="m_id")


def extract_activity_subforest(
    activities: DataFrame, start_nodes: DataFrame, below: bool = False
) -> DataFrame:
    """Return the activities needed to traverse up from each ``mer_node`` in ``start_nodes``.

    If ``below`` is set, cover their descendants as well.
    """
    start_nodes = start_nodes.selectExpr("mer_node AS node")
    return extract_subforest(as_nodes(activities), start_nodes, below).drop(
        "node", "up"
    )


def _with_cycle_flag(df: DataFrame, traversal: AncestorTraversal) -> DataFrame:
    flagged = df.join(
        traversal.loop_nodes().withColumn("on_loop", lit(True)), "node", "left"
    )
    return flagged.withColumn("on_loop", isnotnull("on_loop"))


def trace_to_roots(activities: DataFrame) -> DataFrame:
    """Return each activity's ``state`` (rooted, orphaned, on_loop, below_loop), top ID and level."""
    traversal = traverse_ancestors(
        activities.selectExpr(
            "*", "m_id AS top_id", "mer_parent IS NULL AS rooted", "1 AS level"
        ),
        {
            "top_id": "upper.top_id",
            "rooted": "upper.rooted",
            "level": "lower.level + upper.level",
        },
    )
    state = first_matching_rule(
        on_loop=col("on_loop"),
        below_loop=isnotnull("loop"),
        rooted=col("rooted"),
        otherwise="orphaned",
    )
    return _with_cycle_flag(traversal.finish(), traversal).select(
        "m_id",
        state.alias("state"),
        coalesce("loop", "top_id").alias("top_id"),
        when(isnull("loop"), col("level")).alias("tree_level"),
    )


def compute_subtree_stats(activities: DataFrame) -> DataFrame:
    """Return the height and size of every subtree; both are null for an activity on a cycle."""
    traversal = traverse_ancestors(
        activities.selectExpr("*", "0 AS levels", "1L AS size")
    )
    descendant_stats = traversal.gather(
        F.max(col("levels") + col("distance")).alias("levels"),
        F.sum("size").alias("size"),
    )
    node_stats = traversal.nodes.select("m_id", "node").join(
        descendant_stats, "node", "left"
    )
    return _with_cycle_flag(node_stats, traversal).select(
        "m_id",
        when(~col("on_loop"), coalesce_zero("levels") + 1).alias("height"),
        when(~col("on_loop"), coalesce_zero("size") + 1).alias("subtree_size"),
    )


def closure(activities: DataFrame) -> DataFrame:
    """Return all ancestor-descendant pairs with their shortest distance, including self-pairs at 0."""
    traversal = traverse_ancestors(activities)
    pairs = traversal.descendants(traversal.nodes.withColumn("start", col("m_id")))
    return pairs.selectExpr("start AS ancestor_id", "m_id AS descendant_id", "distance")


def _resolve_targets(activities: DataFrame, requests: DataFrame) -> DataFrame:
    resolved = resolve_activity(requests, activities, "mer_node AS start")
    return stage(resolved.filter("status = 'ok'").select("request_id", "start"))


def subtrees(activities: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's target (level 1) and its descendants, expanding each target once."""
    targets, traversal = run_concurrently(
        activities.sparkSession,
        lambda: _resolve_targets(activities, requests),
        lambda: traverse_ancestors(activities),
    )
    start_nodes = traversal.nodes.join(
        targets.selectExpr("start", "start AS node").distinct(), "node"
    )
    return skew_join(traversal.descendants(start_nodes), targets, "start").selectExpr(
        "request_id", "m_id", "mer_code", "distance + 1 AS tree_level"
    )


def get_nodes_at_level(
    activities: DataFrame, requests: DataFrame, level: int
) -> DataFrame:
    """Return the activities at exactly ``level`` of each request's subtree (the target is level 1)."""
    if level < 1:
        raise ValueError("levels count from 1")
    targets = _resolve_targets(activities, requests)
    frontier = targets.selectExpr("start", "start AS mer_node").distinct()
    if level == 1:
        frontier = frontier.join(activities, "mer_node")
    for depth in range(1, level):
        parents = frontier.selectExpr("start", "mer_node AS mer_parent")
        if depth % _JOINS_PER_STAGE == 0:
            parents = stage(parents)
        # Each node has one parent, so a downward path can only cycle through its start node.
        frontier = skew_join(activities, parents, "mer_parent").filter(
            "mer_node <> start"
        )
    return skew_join(frontier, targets, "start").select(
        "request_id", "m_id", "mer_code", "fin"
    )


def audit(forest: Forest) -> DataFrame:
    """Return one row per activity and violated rule."""
    profile = with_link_counts(with_children(forest.activities), forest.links)
    profile = with_parent(profile, forest.activities, "year_start", "year_stop")
    has_children = col("child_count") > 0
    too_early = least("year_start", "year_stop") < col("parent.year_start")
    too_late = greatest("year_start", "year_stop") > col("parent.year_stop")
    rules = {
        "over_ceiling": is_fixed() & has_children & (col("children_sum") > col("fin")),
        "derived_root": isnull("mer_parent") & (col("type_fin") == DERIVED),
        "only_child": col("child_count") == 1,
        "member_on_inner": has_children & (col("link_count") > 0),
        "years_outside": too_early | too_late,
    }
    violations = array(*(when(rule, name) for name, rule in rules.items()))
    return profile.select("m_id", explode(violations).alias("breach")).filter(
        "breach IS NOT NULL"
    )
