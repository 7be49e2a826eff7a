"""Budget calculations across the forest: ceilings, headroom, rollups and per-member shares."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    sequence,
    when,
)

from ledgerwood.functions.money import exact_sum, coalesce_zero
from ledgerwood.operators.hierarchy import climb
from ledgerwood.operators.joins import skew_join, sparse_join
from ledgerwood.operators.trees.forest import (
    DERIVED,
    TOTAL,
    Forest,
    aggregate_children,
    is_fixed,
    get_leaves,
)
from ledgerwood.operators.trees.structure import (
    extract_activity_subforest,
    as_nodes,
    traverse_ancestors,
)
from ledgerwood.sources.scratch import stage


def _build_ceiling_nodes(activities: DataFrame) -> DataFrame:
    """Build nodes for traversing up to the nearest fixed activity to get its id and budget."""
    return activities.withColumns(
        {
            "node": col("mer_node"),
            "up": when(~is_fixed(), col("mer_parent")),
            "fixed_id": when(is_fixed(), col("m_id")),
            "fixed_fin": when(is_fixed(), col("fin")),
            "distance": when(is_fixed(), 0).otherwise(1),
        }
    )


class CeilingLookup:
    """Lookup of the nearest fixed activity at or above any activity in a forest."""

    def __init__(self, activities: DataFrame):
        folds = {
            "fixed_id": "upper.fixed_id",
            "fixed_fin": "upper.fixed_fin",
            "distance": "lower.distance + upper.distance",
        }
        self._walk = climb(_build_ceiling_nodes(activities), folds)

    def attach(self, df: DataFrame) -> DataFrame:
        """Add each activity's ``fixed_id``, ``fixed_fin`` and ``distance``; null if no ceiling."""
        resolved = self._walk.finish(_build_ceiling_nodes(df))
        distance = when(isnotnull("fixed_id"), col("distance")).alias("distance")
        return resolved.select(*df.columns, "fixed_id", "fixed_fin", distance)


def budget_cap() -> Column:
    """Return an activity's maximum budget, or null. Requires ceiling columns and ``sibling_sum``.

    A fixed activity is capped by its own budget, the child of a fixed one by the parent's budget
    minus ``sibling_sum``, and any other by the budget of its nearest fixed ancestor.
    """
    return expr("fixed_fin - IF(distance = 1, sibling_sum, 0)").cast(TOTAL)


def find_fixed_ancestors(activities: DataFrame) -> DataFrame:
    """Return the id, budget and distance of the nearest fixed activity at or above each one."""
    with_ceilings = CeilingLookup(activities).attach(activities)
    return with_ceilings.select("m_id", "fixed_id", "fixed_fin", "distance")


def _get_parents_with_slack(activities: DataFrame) -> DataFrame:
    """Return non-leaf activities with their ``slack``, the budget not allocated to children."""
    parents = activities.join(aggregate_children(activities), "mer_node")
    return parents.withColumn(
        "slack", (coalesce_zero("fin") - col("children_sum")).cast(TOTAL)
    )


def headroom(activities: DataFrame) -> DataFrame:
    """Compute how much each budget can grow: its ancestors' slack through the nearest fixed one."""
    parents = _build_ceiling_nodes(_get_parents_with_slack(activities)).select(
        "node", "up", "fixed_id", "slack"
    )
    traversal = climb(
        stage(parents),
        {"fixed_id": "upper.fixed_id", "slack": "lower.slack + upper.slack"},
    )
    slack_by_parent = traversal.finish().selectExpr(
        "node AS mer_parent", "fixed_id", "slack"
    )
    has_fixed_ancestor = col("fixed_id") != col("m_id")
    return skew_join(activities, slack_by_parent, "mer_parent", "left").select(
        "m_id",
        when(has_fixed_ancestor, col("fixed_id")).alias("ceiling_id"),
        when(has_fixed_ancestor, col("slack")).alias("headroom"),
    )


def _with_rolled_fin(activities: DataFrame) -> DataFrame:
    """Add ``rolled_fin``: each budget after derived budgets are recomputed bottom-up.

    A derived budget is reduced by its own slack plus the reductions of its derived children. Slack
    is therefore summed over each connected subtree of derived activities, and only stale budgets
    and their ancestors can change.
    """
    derived = as_nodes(_get_parents_with_slack(activities)).filter(
        col("type_fin") == DERIVED
    )
    derived = stage(derived.selectExpr("node", "up", "slack", "fin IS NULL AS unset"))
    stale = derived.filter("slack <> 0 OR unset").selectExpr("node AS mer_node")
    traversal = traverse_ancestors(extract_activity_subforest(activities, stale))
    affected = derived.join(traversal.nodes.select("node"), "node", "left_semi")
    derived = stage(affected.join(traversal.loop_nodes(), "node", "left_anti"))
    descendant_slack = (
        climb(derived)
        .gather(exact_sum("slack", 4).alias("slack"))
        .toDF("node", "slack_below")
    )
    reduction = (col("slack") + coalesce_zero("slack_below")).alias("loss")
    reductions = derived.join(descendant_slack, "node", "left").select(
        "node", "unset", reduction
    )
    reductions = stage(
        reductions.filter("loss <> 0 OR unset").selectExpr("node AS mer_node", "loss")
    )
    rolled_fin = coalesce(coalesce_zero("fin") - col("loss"), "fin").cast(TOTAL)
    return sparse_join(activities, reductions, "mer_node").withColumn(
        "rolled_fin", rolled_fin
    )


def rollup(activities: DataFrame) -> DataFrame:
    """Recompute derived budgets bottom-up and report their drift from the stored amounts."""
    drift = (col("rolled_fin") - col("fin")).cast(TOTAL).alias("drift")
    return _with_rolled_fin(activities).select("m_id", "fin", "rolled_fin", drift)


def with_rolled_budgets(activities: DataFrame, rolled_budgets: DataFrame) -> DataFrame:
    """Update activities with the budgets recomputed by ``rollup``."""
    updates = stage(
        rolled_budgets.filter("NOT rolled_fin <=> fin").select("m_id", "rolled_fin")
    )
    fin = coalesce(col("rolled_fin").cast(activities.schema["fin"].dataType), "fin")
    updated_activities = sparse_join(activities, updates, "m_id").withColumn("fin", fin)
    return updated_activities.select(*activities.columns)


def member_budget_by_year(forest: Forest) -> DataFrame:
    """Compute each member's yearly share of leaf budgets, split evenly over members and years."""
    members = forest.links.selectExpr("mer_id AS m_id", "usr_id").dropna().distinct()
    year_count = col("year_stop").cast("long") - col("year_start") + 1
    shares = (
        get_leaves(forest.activities)
        .filter("fin IS NOT NULL AND year_start <= year_stop")
        .join(members.groupBy("m_id").count(), "m_id")
        .withColumn("share", col("fin").cast("double") / (col("count") * year_count))
    )
    return (
        skew_join(members, shares, "m_id")
        .withColumn("budget_year", explode(sequence("year_start", "year_stop")))
        .groupBy("usr_id", "budget_year")
        .agg(count("*").alias("leaf_count"), F.sum("share").alias("budget"))
    )
