"""Separate out the requests in a mixed log that do not need sequential processing.

Joins identify the activity keys that resolve the same way throughout the log, whichever requests
succeed. A request rejected because of such a key is rejected regardless of order. Member requests
on activities that are never restructured depend only on each other, as do the budget requests of a
tree whose structure does not change. Both are routed to operators that parallelize a single tree
across many tasks.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    xxhash64,
)

from ledgerwood.functions.text import child_code
from ledgerwood.operators.hierarchy import connected_components
from ledgerwood.operators.joins import skew_join, union_all
from ledgerwood.operators.trees.forest import Forest, with_children
from ledgerwood.operators.trees.funding import update_budgets
from ledgerwood.operators.trees.members import change_members
from ledgerwood.operators.trees.requests import (
    ACTIVITY_KEY,
    OTHER_KEY,
    filter_by_kind,
    outcomes,
)
from ledgerwood.operators.trees.structure import as_nodes, traverse_ancestors
from ledgerwood.sources.scratch import stage, stage_and_count

# Null if the outcome depends on request order, or if there is no reason to reject the request.
_REJECTION_REASON_EXPR = """
    CASE WHEN status = 'changing' THEN NULL
         WHEN kind = 'add_node' THEN IF(status = 'not_found', NULL, 'exists')
         WHEN status <> 'ok' THEN 'activity_' || status
         WHEN obstacle IS NOT NULL THEN obstacle
         WHEN kind = 'set_budget' AND fin IS NULL THEN 'no_amount'
         WHEN kind = 'remove_member' AND steady.child_count > 0 THEN 'not_leaf'
         WHEN kind = 'move_members' AND other_status IN ('not_found', 'ambiguous')
         THEN 'destination_' || other_status
    END
"""


class TriageResult(NamedTuple):
    """The updated forest, the processed requests' outcomes and the remaining requests (``left``)."""

    forest: Forest
    outcomes: list[DataFrame]
    left: DataFrame


def get_split_child_keys(requests: DataFrame, *columns: str) -> DataFrame:
    """Return the names and codes that ``add_member`` requests create if they split their leaf."""
    codes = array(
        *(child_code("mer_code", lit(child_number)) for child_number in (1, 2))
    )
    return filter_by_kind(requests, "add_member").select(
        *columns, "mer_name", explode(codes).alias("mer_code")
    )


def _classify_referenced_activities(
    activities: DataFrame, requests: DataFrame
) -> DataFrame:
    """Flag referenced activities that may be removed, or may lose all children or absorb one.

    An activity is removed with a deleted ancestor, or merged into its parent once all its siblings
    have been deleted.
    """
    references = requests.selectExpr(*ACTIVITY_KEY, "kind = 'delete_node' AS doomed")
    references = references.union(requests.selectExpr(*OTHER_KEY, "false")).dropna()
    keys = stage(
        references.groupBy(*ACTIVITY_KEY).agg(bool_or("doomed").alias("doomed"))
    )
    nodes = activities.select(
        *ACTIVITY_KEY, "m_id", "mer_node", "mer_parent", "child_count"
    )
    referenced_nodes = stage(skew_join(nodes, keys, ACTIVITY_KEY))
    delete_targets = referenced_nodes.filter("doomed").select("m_id", "doomed")
    nodes = nodes.join(delete_targets, "m_id", "left").fillna(False, ["doomed"])
    nodes = stage(nodes.select("m_id", "mer_node", "mer_parent", "doomed"))
    collapsible_parents = (
        nodes.groupBy("mer_parent")
        .agg((count_if(~col("doomed")) <= 1).alias("may_fold"))
        .filter("may_fold")
    )
    traversal = traverse_ancestors(nodes, {"doomed": "lower.doomed OR upper.doomed"})
    flagged = skew_join(
        traversal.finish(as_nodes(referenced_nodes)),
        collapsible_parents,
        "mer_parent",
        "left",
    )
    return flagged.join(
        collapsible_parents.toDF("mer_node", "reshaped"), "mer_node", "left"
    ).selectExpr(
        *ACTIVITY_KEY,
        "m_id",
        "child_count",
        "doomed OR may_fold AS changing",
        "reshaped"
    )


def _resolve_key_statuses(activities: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each key's ``status`` across the whole log and, if stable, its activity as ``steady``.

    A stable activity stays a leaf or stays a parent, and only member requests modify its links.
    """
    add_requests = filter_by_kind(requests, "add_node")
    key_attributes = [
        _classify_referenced_activities(activities, requests),
        add_requests.selectExpr(*ACTIVITY_KEY, "true AS added"),
        add_requests.selectExpr(*OTHER_KEY, "true").toDF(*ACTIVITY_KEY, "reshaped"),
        filter_by_kind(requests, "add_member").selectExpr(
            *ACTIVITY_KEY, "true AS reshaped"
        ),
        get_split_child_keys(requests).withColumn("changing", lit(True)),
    ]
    flag_aggs = (
        (count_if(name) > 0).alias(name) for name in ("changing", "added", "reshaped")
    )
    activity_aggs = (F.max(name).alias(name) for name in ("m_id", "child_count"))
    keys = (
        union_all(key_attributes)
        .groupBy(*ACTIVITY_KEY)
        .agg(count("m_id").alias("n"), *flag_aggs, *activity_aggs)
    )
    status_expr = """
        CASE WHEN changing OR added AND n = 0 THEN 'changing'
             WHEN n = 0 THEN 'not_found' WHEN n = 1 THEN 'ok' ELSE 'ambiguous' END AS status
    """
    stable_expr = "IF(n = 1 AND NOT changing AND NOT reshaped, struct(m_id, child_count), NULL) steady"
    return keys.selectExpr(*ACTIVITY_KEY, status_expr, stable_expr)


def _resolve_requests(activities: DataFrame, requests: DataFrame) -> DataFrame:
    statuses = stage(_resolve_key_statuses(activities, requests))
    other_statuses = statuses.toDF(*OTHER_KEY, "other_status", "other_steady")
    requests = skew_join(
        skew_join(requests, statuses, ACTIVITY_KEY, "left"),
        other_statuses,
        OTHER_KEY,
        "left",
    )
    requests = requests.fillna("not_found", ["status", "other_status"])
    return stage(requests.withColumn("refusal", expr(_REJECTION_REASON_EXPR)))


def _get_stable_member_requests(resolved: DataFrame) -> DataFrame:
    """Return the member requests that no chain of moves connects to an unstable activity.

    Keys are identified by hash; a collision only defers more requests to sequential processing.
    """
    requests = filter_by_kind(
        resolved, "remove_member", "replace_member", "move_members"
    )
    requests = requests.filter("refusal IS NULL").withColumn(
        "vertex", xxhash64(*ACTIVITY_KEY)
    )
    move_edges = filter_by_kind(requests, "move_members").select(
        "vertex", xxhash64(*OTHER_KEY)
    )
    requests = skew_join(
        requests, connected_components(move_edges.toDF("a", "b")), "vertex", "left"
    )
    requests = stage(requests.withColumn("component", coalesce("component", "vertex")))
    unstable = requests.filter(
        "steady IS NULL OR kind = 'move_members' AND other_steady IS NULL"
    )
    return skew_join(
        requests, unstable.select("component").distinct(), "component", "anti"
    ).selectExpr(
        "request_id",
        "steady.m_id",
        "IF(kind = 'move_members', NULL, usr_id) AS usr_id",
        "IF(kind = 'replace_member', new_usr_id, NULL) AS new_usr_id",
        "IF(kind = 'move_members', other_steady.m_id, NULL) AS other_id",
        "obstacle",
    )


def _find_hot_pools(requests: DataFrame, hot_threshold: int) -> DataFrame:
    only_budgets = bool_and(col("kind") == "set_budget").alias("only_budgets")
    pools = requests.groupBy("pool").agg(count("*").alias("size"), only_budgets)
    return pools.filter(col("size") > hot_threshold)


def _apply_budget_requests(
    previous: TriageResult, hot_threshold: int, batch_size: int
) -> TriageResult:
    """Process, branch by branch, the hot pools in which only budget requests remain."""
    pools, pool_count = stage_and_count(
        _find_hot_pools(previous.left, hot_threshold).filter("only_budgets")
    )
    if not pool_count:
        return previous
    budget_requests, remaining = (
        skew_join(previous.left, pools, "pool", how) for how in ("semi", "anti")
    )
    activities = previous.forest.activities
    base_activities = activities.drop("child_count", "children_sum")
    updated, budget_outcomes = update_budgets(
        base_activities, budget_requests, batch_size, hot_threshold
    )
    updated = stage(with_children(updated).select(*activities.columns))
    return TriageResult(
        Forest(updated, previous.forest.links),
        [*previous.outcomes, budget_outcomes],
        stage(remaining),
    )


def triage_hot_pools(
    forest: Forest, requests: DataFrame, hot_threshold: int, batch_size: int
) -> TriageResult:
    """Process the requests that can run early in each ``pool`` larger than ``hot_threshold``.

    Requests must have their users resolved, and activities must include their child count and sum.
    Applying the remaining requests in order gives the same forest and outcomes as applying all
    requests in order.
    """
    pools, pool_count = stage_and_count(_find_hot_pools(requests, hot_threshold))
    if not pool_count:
        return TriageResult(forest, [], requests)
    resolved = _resolve_requests(
        forest.activities, skew_join(requests, pools, "pool", "semi")
    )
    links, member_outcomes = change_members(
        forest.links, stage(_get_stable_member_requests(resolved)), batch_size
    )
    rejected = outcomes(resolved.filter("refusal IS NOT NULL"), col("refusal"))
    processed = stage(rejected.unionByName(member_outcomes))
    remaining = stage(requests.join(processed, "request_id", "left_anti"))
    updated_forest = Forest(
        forest.activities, stage(links.select(*forest.links.columns))
    )
    return _apply_budget_requests(
        TriageResult(updated_forest, [processed], remaining), hot_threshold, batch_size
    )
