"""Structural changes to the forest: deleting subtrees, collapsing only children and renumbering.

Each operation first marks activities based on their parent, siblings and children:

- ``dropped``: delete the activity, its descendants and all their links.
- ``folded``: remove it and reassign its children and links to its nearest remaining ancestor.
- ``recodes``: regenerate the codes of all its descendants.
- ``position``: its new last code segment; if null, the existing segment is kept.

A single ancestor traversal then propagates all marks down the trees, and only the changed
activities are written. Activities with a cycle among their ancestors are never changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from ledgerwood.functions.text import last_segment, coalesce_empty
from ledgerwood.functions.verdicts import first_matching_rule
from ledgerwood.operators.joins import skew_join, sparse_join, union_all
from ledgerwood.operators.running import with_row_number
from ledgerwood.operators.trees.forest import Forest, aggregate_children, reassign_links
from ledgerwood.operators.trees.requests import (
    filter_by_kind,
    outcomes,
    resolve_activity,
    unresolved_reason,
)
from ledgerwood.operators.trees.structure import (
    extract_activity_subforest,
    traverse_ancestors,
)
from ledgerwood.sources.scratch import stage

_MARKS = ("dropped", "folded", "recodes")

# A new code is the code of the highest ``recodes`` ancestor plus the path segments below it.
# Segments are not needed once a traversal reaches the root, so unmarked trees end up with none.
# ``heir`` is the nearest retained activity on the ancestor path, including the activity itself.
_TOP_DOWN_FOLDS = {
    "dropped": "lower.dropped OR upper.dropped",
    "recodes": "lower.recodes OR upper.recodes",
    "segments": "IF(upper.up IS NULL, NULL, upper.segments || lower.segments)",
    "new_code": "IF(upper.recodes, nvl(upper.new_code, '') || lower.segments, lower.new_code)",
    "heir": "coalesce(lower.heir, upper.heir)",
    "new_parent": "coalesce(lower.new_parent, upper.heir.mer_node)",
}


def _with_position(siblings: DataFrame) -> DataFrame:
    """Rank activities within their parent. Shorter codes sort first, so 1.10 follows 1.9."""
    code = coalesce_empty("mer_code")
    with_sort_keys = siblings.withColumns({"_size": length(code), "_code": code})
    ranked = with_row_number(
        with_sort_keys, ["mer_parent"], ["_size", "_code", "m_id"], "position"
    )
    return ranked.drop("_size", "_code")


def _with_marks(activities: DataFrame, marks: DataFrame) -> DataFrame:
    """Pivot rows of ``mer_node``, ``mark`` and ``position`` into columns on the activities."""
    flags = (bool_or(col("mark") == name).alias(name) for name in _MARKS)
    marks_by_node = marks.groupBy("mer_node").agg(
        F.max("position").alias("position"), *flags
    )
    return activities.join(marks_by_node, "mer_node", "left").fillna(False, _MARKS)


def _plan_changes(marked: DataFrame) -> DataFrame:
    """Return the changed activities with their removal flags, ``heir``, and new code or parent."""
    marked = marked.select(
        "m_id", "mer_node", "mer_parent", "mer_code", "position", *_MARKS
    )
    is_retained = ~col("folded")
    segment = coalesce(col("position").cast("string"), last_segment("mer_code"))
    nodes = stage(marked).withColumns(
        {
            "is_target": col("dropped"),
            "segments": when(is_retained, concat(lit("."), segment)).otherwise(""),
            "new_code": when(col("recodes"), col("mer_code")),
            "heir": when(is_retained, struct("m_id", "mer_node")),
            "new_parent": lit(None).cast("long"),
        }
    )
    propagated = (
        traverse_ancestors(nodes, _TOP_DOWN_FOLDS).finish().filter("loop IS NULL")
    )
    is_recoded = isnotnull("new_code") & ~col("new_code").eqNullSafe(col("mer_code"))
    changed = propagated.filter(
        is_recoded | expr("dropped OR folded OR new_parent <> mer_parent")
    )
    return changed.select(
        "m_id",
        "mer_node",
        "is_target",
        "dropped",
        "folded",
        "heir",
        "new_code",
        "new_parent",
    )


def _apply_activity_changes(activities: DataFrame, changes: DataFrame) -> DataFrame:
    updates = changes.selectExpr(
        "mer_node", "dropped OR folded AS _goes", "new_code", "new_parent"
    )
    updated_columns = {
        "mer_code": coalesce("new_code", "mer_code"),
        "mer_parent": coalesce("new_parent", "mer_parent"),
    }
    retained = sparse_join(activities, updates, "mer_node").filter("_goes IS NOT TRUE")
    return retained.withColumns(updated_columns).select(*activities.columns)


def _rebuild_forest(forest: Forest, changes: DataFrame) -> Forest:
    removed = changes.filter("dropped OR folded").selectExpr(
        "m_id AS mer_id", "dropped", "heir"
    )
    links = (
        skew_join(forest.links, removed, "mer_id", "left")
        .filter("dropped IS NOT TRUE")
        .withColumn("mer_id", coalesce("heir.m_id", "mer_id"))
        .select(*forest.links.columns)
    )
    return Forest(_apply_activity_changes(forest.activities, changes), links)


def remove_subtrees(forest: Forest, targets: DataFrame) -> tuple[Forest, DataFrame]:
    """Remove ``targets``, given by node and parent, with their subtrees and repair the parents.

    A sole remaining child is collapsed into its parent, and the parent's children are renumbered.
    Also returns the ``mer_node`` of the removed targets, which excludes any with an ancestor cycle.
    """
    activities = forest.activities
    targets = targets.select("mer_node", "mer_parent").distinct()
    parents = stage(targets.select("mer_parent").distinct())
    siblings = skew_join(activities, parents, "mer_parent", "left_semi")
    affected_parents = activities.selectExpr("mer_node AS mer_parent").join(
        parents, "mer_parent", "semi"
    )
    remaining_siblings = siblings.join(targets, "mer_node", "left_anti")
    only_children = _only_children(remaining_siblings).join(
        affected_parents, "mer_parent", "left_semi"
    )
    nodes_by_mark = {
        "dropped": targets,
        "folded": only_children,
        "recodes": affected_parents.toDF("mer_node"),
    }
    marks = stage(
        union_all(
            nodes.selectExpr("mer_node", f"'{mark}' AS mark")
            for mark, nodes in nodes_by_mark.items()
        )
    )
    # After collapsing, a parent's children all share one original parent, so they can be ranked now.
    parents_to_renumber = stage(
        marks.filter("mark <> 'dropped'").selectExpr("mer_node AS mer_parent")
    )
    children_to_renumber = (
        skew_join(activities, parents_to_renumber, "mer_parent", "left_semi")
        .join(marks.filter("mark = 'dropped'"), "mer_node", "left_anti")
        .select("m_id", "mer_node", "mer_parent", "mer_code")
    )
    affected_activities = extract_activity_subforest(activities, marks, below=True)
    marks = union_all([marks, _with_position(stage(children_to_renumber))])
    changes = stage(_plan_changes(_with_marks(affected_activities, marks)))
    return _rebuild_forest(forest, changes), changes.filter(
        "is_target AND dropped"
    ).select("mer_node")


def delete_subtrees(forest: Forest, requests: DataFrame) -> tuple[Forest, DataFrame]:
    """Apply ``delete_node`` requests, resolved against the input; return the forest and outcomes."""
    node_columns = ["mer_node", "mer_parent"]
    deletes = resolve_activity(
        filter_by_kind(requests, "delete_node"), forest.activities, *node_columns
    )
    deletes = stage(deletes.select("request_id", "status", *node_columns))
    pruned, removed = remove_subtrees(forest, deletes)
    first_deletes = deletes.groupBy("mer_node").agg(F.min("request_id").alias("first"))
    evaluated = skew_join(
        deletes, first_deletes.join(removed, "mer_node"), "mer_node", "left"
    )
    failure_reason = first_matching_rule(
        ancestors_loop=isnull("first"), already_deleted=col("first") < col("request_id")
    )
    return pruned, outcomes(
        evaluated, coalesce(unresolved_reason(activity="status"), failure_reason)
    )


def renumber(activities: DataFrame) -> DataFrame:
    """Regenerate codes so that each parent's children are numbered 1, 2, 3 under its code."""
    marks = {name: lit(name == "recodes") for name in _MARKS}
    return _apply_activity_changes(
        activities, _plan_changes(_with_position(activities).withColumns(marks))
    )


def drop_and_collapse(forest: Forest) -> Forest:
    """Apply each activity's ``mark`` (``dropped``, ``folded`` or null), leaving codes unchanged."""
    flags = {name: col("mark").eqNullSafe(name) for name in _MARKS}
    flagged = forest.activities.withColumns(
        {**flags, "position": lit(None).cast("long")}
    )
    return _rebuild_forest(
        Forest(forest.activities.drop("mark"), forest.links),
        stage(_plan_changes(flagged)),
    )


def renumber_under(activities: DataFrame, parents: DataFrame) -> DataFrame:
    """Renumber the children of ``parents`` from 1 and update all descendants' code prefixes."""
    parent_keys = parents.selectExpr("mer_node AS mer_parent")
    children = skew_join(activities, parent_keys, "mer_parent", "left_semi")
    ranked = _with_position(
        stage(children.select("m_id", "mer_node", "mer_parent", "mer_code"))
    )
    marks = union_all([parents.selectExpr("mer_node", "'recodes' AS mark"), ranked])
    return _apply_activity_changes(
        activities, _plan_changes(_with_marks(activities, marks))
    )


def _only_children(children: DataFrame) -> DataFrame:
    """Return the parent, ID and node of each row that has no sibling in ``children``."""
    ids = (F.max(name).alias(name) for name in ("m_id", "mer_node"))
    by_parent = children.groupBy("mer_parent").agg(count("*").alias("size"), *ids)
    return by_parent.filter("size = 1").drop("size")


def _only_children_with_parent(activities: DataFrame) -> DataFrame:
    parents = activities.selectExpr("mer_node AS mer_parent", "m_id AS parent_id")
    return _only_children(activities).join(parents, "mer_parent")


def promote_subtrees(forest: Forest) -> Forest:
    """Remove every non-leaf only child and promote its children in its place."""
    activities = forest.activities
    marks = (
        _only_children_with_parent(activities)
        .join(aggregate_children(activities), "mer_node", "left_semi")
        .selectExpr(
            "stack(2, mer_parent, 'recodes', mer_node, 'folded') AS (mer_node, mark)"
        )
        .withColumn("position", lit(None).cast("long"))
    )
    return _rebuild_forest(forest, stage(_plan_changes(_with_marks(activities, marks))))


def collapse_leaves(forest: Forest) -> tuple[Forest, DataFrame]:
    """Collapse every leaf that is an only child into its parent, in a single pass.

    Also returns each affected parent's ``m_id``, with the leaf's ID as ``absorbed_id``.
    """
    activities = forest.activities
    only_children = _only_children_with_parent(activities)
    only_children = stage(
        only_children.join(aggregate_children(activities), "mer_node", "left_anti")
    )
    collapsed = Forest(
        activities.join(only_children, "m_id", "left_anti"),
        reassign_links(
            forest.links,
            only_children.selectExpr("m_id AS mer_id", "parent_id AS new_mer_id"),
        ),
    )
    return collapsed, only_children.selectExpr(
        "parent_id AS m_id", "m_id AS absorbed_id"
    )
