"""Evaluate the requests under a high-volume ceiling in parallel until its slack is exhausted.

The child subtrees of a fixed activity share only its slack. Each is therefore evaluated
independently and speculatively, recording how much slack every request required and consumed. A
running sum of the drawdowns then gives the slack actually available to each request. Decisions are
valid before the first request that required more or that targets the ceiling itself; only the
remaining requests are evaluated sequentially. A ceiling with enough slack thus avoids a single-task
bottleneck.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from ledgerwood.functions.money import coalesce_zero
from ledgerwood.operators.folds import split_into_batches
from ledgerwood.operators.hierarchy import climb
from ledgerwood.operators.joins import skew_join, union_all
from ledgerwood.operators.running import with_running_aggregates, total
from ledgerwood.operators.trees.budget_rules import FundingRule, on_credit
from ledgerwood.operators.trees.pools import (
    EvaluationResult,
    judge_waves,
    apply_budget_updates,
    get_ancestor_paths,
)
from ledgerwood.operators.trees.structure import as_nodes
from ledgerwood.sources.scratch import stage, stage_and_count


def _find_hot_ceilings(
    requests: DataFrame, paths: DataFrame, hot_threshold: int
) -> DataFrame:
    hot_pools = requests.groupBy("pool").count().filter(col("count") > hot_threshold)
    return stage(
        paths.filter("mer_node = pool AND fixed").join(hot_pools, "pool", "semi")
    )


def _evaluate_speculatively(
    requests: DataFrame, paths: DataFrame, funding_rule: FundingRule, wave_size: int
) -> EvaluationResult:
    requests, paths = (df.withColumn("pool", col("branch")) for df in (requests, paths))
    batches = split_into_batches(requests, "pool", "request_id", wave_size)
    return judge_waves(batches, paths, partial(on_credit, funding_rule))


def _validate_decisions(
    decisions: DataFrame, ceilings: DataFrame, requests: DataFrame
) -> DataFrame:
    """Add the ceiling's slack to each decision's ``headroom`` and flag valid ones as ``upheld``."""
    aggregates = {"drawn_before": total("drawn")}
    balances = with_running_aggregates(
        stage(decisions), ["pool"], ["request_id"], aggregates, inclusive=False
    )
    opening_balances = ceilings.select(
        "pool", (coalesce_zero("fin") - col("children_sum")).alias("opening")
    )
    slack = col("opening") - coalesce_zero("drawn_before")
    balances = stage(
        skew_join(balances, opening_balances, "pool").withColumn("slack", slack)
    )
    cutoffs = union_all(
        [balances.filter("needed > slack"), requests.filter("mer_node = pool")]
    )
    cutoffs = cutoffs.groupBy("pool").agg(F.min("request_id").alias("stop"))
    return skew_join(balances, cutoffs, "pool", "left").withColumns(
        {
            "headroom": expr("headroom + IF(drawn IS NULL, 0, slack)"),
            "upheld": expr("stop IS NULL OR request_id < stop"),
        }
    )


def _apply_drawdowns(ceilings: DataFrame, decisions: DataFrame) -> DataFrame:
    drawdowns = decisions.groupBy("pool").agg(F.sum("drawn").alias("drawn"))
    children_sum = col("children_sum") + coalesce_zero("drawn")
    return ceilings.join(drawdowns, "pool").withColumn("children_sum", children_sum)


def evaluate_under_ceilings(
    requests: DataFrame,
    paths: DataFrame,
    funding_rule: FundingRule,
    hot_threshold: int,
    wave_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the final budgets and decisions. ``funding_rule`` must never raise a fixed budget.

    Pools with a fixed root and more than ``hot_threshold`` requests are split into branches.
    Neither ``hot_threshold`` nor ``wave_size`` affects the result.
    """
    paths = stage(paths)
    ceilings = _find_hot_ceilings(requests, paths, hot_threshold)
    # The traversal must stop at the pool's root, whose parent may belong to another pool.
    is_below_root = col("mer_node") != col("pool")
    nodes = as_nodes(paths).withColumns(
        {
            "branch": when(is_below_root, col("node")),
            "up": when(is_below_root, col("up")),
        }
    )
    traversal = climb(nodes, {"branch": "coalesce(upper.branch, lower.branch)"})
    branches = skew_join(traversal.finish(), ceilings.select("pool"), "pool", "semi")
    branches = stage(
        branches.filter("branch IS NOT NULL").select(*paths.columns, "branch")
    )
    branch_requests = stage(
        skew_join(requests, branches.select("mer_node", "branch"), "mer_node")
    )

    speculative_result = _evaluate_speculatively(
        branch_requests, branches, funding_rule, wave_size
    )
    decisions = speculative_result.verdicts.drop("pool").join(
        branch_requests.select("request_id", "pool"), "request_id"
    )
    checked_decisions, invalid_count = stage_and_count(
        _validate_decisions(decisions, ceilings, requests), ~col("upheld")
    )
    valid_decisions = checked_decisions.filter("upheld").select(*decisions.columns)
    if invalid_count:
        before_cutoff = stage(
            branch_requests.join(valid_decisions, "request_id", "semi")
        )
        speculative_result = _evaluate_speculatively(
            before_cutoff,
            get_ancestor_paths(before_cutoff, branches, traversal),
            funding_rule,
            wave_size,
        )
    budgets = union_all(
        [speculative_result.budgets, _apply_drawdowns(ceilings, valid_decisions)]
    )
    paths = stage(apply_budget_updates(paths, budgets, "fin", "children_sum"))

    remaining_requests = stage(requests.join(valid_decisions, "request_id", "anti"))
    batches = split_into_batches(remaining_requests, "pool", "request_id", wave_size)
    sequential_result = judge_waves(
        batches, get_ancestor_paths(remaining_requests, paths, traversal), funding_rule
    )
    return apply_budget_updates(
        paths, sequential_result.budgets, "fin"
    ), valid_decisions.unionByName(sequential_result.verdicts)
