"""Apply budget requests in order, so that each sees the results of earlier requests.

Whether a request fits depends on which earlier ones were accepted, so requests that can affect each
other are grouped and evaluated sequentially (see ``pools``). A tree with many requests is split
further (see ``branches``), and the subtrees under a ceiling with many requests are evaluated in
parallel (see ``credit``).
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from ledgerwood.functions.verdicts import first_matching_rule
from ledgerwood.operators.folds import REQUEST_BATCH_SIZE, get_max_group_size
from ledgerwood.operators.hierarchy import climb
from ledgerwood.operators.joins import union_all
from ledgerwood.operators.trees.branches import evaluate_by_branch
from ledgerwood.operators.trees.budget_rules import (
    FundingRule,
    fund_from_headroom,
    fund_up_to_cap,
    fund_within_ceilings,
)
from ledgerwood.operators.trees.credit import evaluate_under_ceilings
from ledgerwood.operators.trees.forest import is_fixed, with_children
from ledgerwood.operators.trees.pools import (
    REQUEST_COLUMNS,
    PATH_COLUMNS,
    judge_waves,
    apply_budget_updates,
)
from ledgerwood.operators.trees.requests import (
    ACTIVITY_KEY,
    filter_by_kind,
    outcomes,
    resolve_activity,
    unresolved_reason,
)
from ledgerwood.operators.trees.structure import as_nodes
from ledgerwood.sources.scratch import stage

BRANCH_SIZE = 10_000

# The pool id is the nearest activity marked ``closed`` on the path to the root, or else the root.
_POOL_FOLDS = {
    "pool": "IF(lower.closed, lower.pool, upper.pool)",
    "closed": "lower.closed OR upper.closed",
}


class _PooledRequests(NamedTuple):
    """Valid requests, the budgets on their ancestor paths within each pool, and rejected requests."""

    calls: DataFrame
    paths: DataFrame
    refused: DataFrame


def _build_pool_nodes(activities: DataFrame, is_pool_boundary: Column) -> DataFrame:
    return as_nodes(activities).withColumns(
        {"pool": col("mer_node"), "closed": is_pool_boundary}
    )


def _rejection_reason() -> Column:
    return coalesce(
        unresolved_reason(activity="status"),
        first_matching_rule(
            no_amount=isnull("asked_fin"), ancestors_loop=isnotnull("loop")
        ),
    )


def _assign_pools(
    activities: DataFrame, nodes: DataFrame, requests: DataFrame, reason: Column
) -> _PooledRequests:
    pools = climb(nodes, _POOL_FOLDS)
    pooled = pools.finish(_build_pool_nodes(requests, lit(False))).withColumn(
        "is_lift", lit(False)
    )
    pooled = stage(pooled.select(*REQUEST_COLUMNS, reason.alias("obstacle")))
    requests = pooled.filter("obstacle IS NULL").drop("obstacle")
    ancestors = pools.ancestors(requests.selectExpr("mer_parent AS up", "pool"))
    ancestors = ancestors.join(pools.parents, ["node", "pool"], "left_semi")
    affected_nodes = requests.select("mer_node", "pool").union(ancestors).distinct()
    paths = (
        with_children(activities)
        .join(affected_nodes, "mer_node")
        .withColumn("fixed", is_fixed())
    )
    return _PooledRequests(
        requests, paths.select(*PATH_COLUMNS), pooled.filter("obstacle IS NOT NULL")
    )


def _fund_within_ceilings(
    activities: DataFrame,
    requests: DataFrame,
    reason: Column,
    funding_rule: FundingRule,
    wave_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Apply a funding rule that never raises fixed budgets; return the activities and results.

    A fixed budget that no request targets cannot change, so it acts as a pool boundary.
    """
    targets = requests.selectExpr("mer_node", "true AS is_named").distinct()
    is_pool_boundary = is_fixed() & isnull("is_named")
    nodes = _build_pool_nodes(
        activities.join(targets, "mer_node", "left"), is_pool_boundary
    )
    nodes = stage(nodes.select("node", "up", *_POOL_FOLDS))
    requests, paths, rejected = _assign_pools(activities, nodes, requests, reason)
    split_threshold = min(BRANCH_SIZE, wave_size)
    if get_max_group_size(requests, "pool") > split_threshold:
        budgets, results = evaluate_under_ceilings(
            requests, paths, funding_rule, split_threshold, wave_size
        )
    else:
        budgets, results, _ = judge_waves([requests], paths, funding_rule)
    return apply_budget_updates(activities, budgets, "fin"), union_all(
        [rejected, results]
    )


def _resolve_budget_requests(activities: DataFrame, requests: DataFrame) -> DataFrame:
    budget_requests = filter_by_kind(requests, "set_budget").selectExpr(
        "request_id", *ACTIVITY_KEY, "fin asked_fin"
    )
    return resolve_activity(budget_requests, activities, "mer_node", "mer_parent").drop(
        *ACTIVITY_KEY
    )


def set_budgets(
    activities: DataFrame,
    requests: DataFrame,
    wave_size: int = REQUEST_BATCH_SIZE,
    branch_size: int = BRANCH_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Like ``update_budgets``, for resolved requests with a ``status``, node, parent and ``asked_fin``."""
    nodes = _build_pool_nodes(activities, lit(False))
    requests, paths, rejected = _assign_pools(
        activities, nodes, requests, _rejection_reason()
    )
    branch_size = min(branch_size, wave_size)
    if get_max_group_size(requests, "pool") > branch_size:
        budgets, results = evaluate_by_branch(requests, paths, branch_size, wave_size)
    else:
        budgets, results, _ = judge_waves([requests], paths, fund_up_to_cap)
    report = outcomes(union_all([rejected, results]), col("obstacle"))
    return apply_budget_updates(activities, budgets, "fin"), report


def update_budgets(
    activities: DataFrame,
    requests: DataFrame,
    wave_size: int = REQUEST_BATCH_SIZE,
    branch_size: int = BRANCH_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Apply ``set_budget`` requests that stay within their cap; return activities and outcomes.

    Ancestor budgets are raised to cover their children and never lowered. A request that would raise
    a fixed activity without a parent is rejected entirely. ``wave_size`` and ``branch_size`` control
    how the work is split and do not affect the result.
    """
    return set_budgets(
        activities,
        _resolve_budget_requests(activities, requests),
        wave_size,
        branch_size,
    )


def update_within_ceilings(
    activities: DataFrame, requests: DataFrame, wave_size: int = REQUEST_BATCH_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Apply ``set_budget`` requests in request order, enforcing every fixed ceiling."""
    resolved = stage(_resolve_budget_requests(activities, requests))
    funded, results = _fund_within_ceilings(
        activities, resolved, _rejection_reason(), fund_within_ceilings, wave_size
    )
    reason = col("obstacle")
    outcome = (
        when(reason.isNull(), "applied")
        .when(reason.isin("over_ceiling", "below_children"), reason)
        .otherwise("invalid")
    )
    return funded, results.select("request_id", "headroom", outcome.alias("outcome"))


def fund_new_activities(
    activities: DataFrame,
    new_activities: DataFrame,
    wave_size: int = REQUEST_BATCH_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Insert activities without a budget, then fund each in request order up to the available headroom.

    Also returns each request's ``headroom``, the amount ``granted`` and the ``ancestors_raised``.
    """
    new_activities = stage(new_activities.select("request_id", *activities.columns))
    unfunded = activities.unionByName(
        new_activities.drop("request_id", "fin"), allowMissingColumns=True
    )
    requests = new_activities.selectExpr(
        "request_id", "mer_node", "mer_parent", "fin AS asked_fin"
    )
    null_reason = lit(None).cast("string")
    funded, results = _fund_within_ceilings(
        unfunded, requests, null_reason, fund_from_headroom, wave_size
    )
    return stage(funded), results.select(
        "request_id", "headroom", "granted", "ancestors_raised"
    )
