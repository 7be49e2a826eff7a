"""Evaluate the budget requests of a high-volume tree in parallel.

Activities with too many requests in their subtree form the tree's trunk. Each subtree directly
below the trunk is a branch. All branches are evaluated speculatively in parallel, assuming that the
trunk's ceilings do not change and that the trunk approves every change propagated from a branch.
The trunk then evaluates its own requests and the propagated ones, and the assumptions are
validated. A branch that violates either is merged into the trunk, which is re-evaluated. The result
always matches sequential evaluation, and parallelism is lost only where branches conflict.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, struct, when

from ledgerwood.functions.money import coalesce_zero
from ledgerwood.operators.folds import split_into_batches
from ledgerwood.operators.hierarchy import climb
from ledgerwood.operators.joins import skew_join, union_all
from ledgerwood.operators.trees.budget_rules import fund_up_to_cap
from ledgerwood.operators.trees.pools import EvaluationResult, judge_waves
from ledgerwood.operators.trees.structure import as_nodes
from ledgerwood.sources.scratch import stage, stage_and_count

# If a tree still has conflicts after this many merge rounds, all of its branches are merged.
_MERGES = 2
_FOLDS = {
    "branch": "coalesce(upper.branch, lower.branch)",
    "stump": "IF(upper.branch IS NULL, lower.stump, upper.stump)",
    "ceiling": "coalesce(lower.ceiling, upper.ceiling)",
}


def _assign_branches(
    requests: DataFrame, paths: DataFrame, branch_size: int
) -> DataFrame:
    """Add ``branch`` (branch root, null in the trunk), ``stump`` (its parent) and ``ceiling``."""
    request_counts = requests.groupBy("mer_node").agg(count("*").alias("load"))
    nodes = stage(as_nodes(paths).join(request_counts, "mer_node", "left"))
    descendant_loads = (
        climb(nodes).gather(F.sum("load").alias("load")).toDF("node", "load_below")
    )
    in_trunk = coalesce_zero("load") + coalesce_zero("load_below") > branch_size
    initial_columns = {
        "branch": when(~in_trunk, col("node")),
        "stump": col("up"),
        "ceiling": when(
            col("fixed"), struct("node", "fin", in_trunk.alias("in_trunk"))
        ),
    }
    nodes = stage(
        nodes.join(descendant_loads, "node", "left").withColumns(initial_columns)
    )
    return stage(climb(nodes, _FOLDS).finish())


def _evaluate_branches(
    requests: DataFrame, paths: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Evaluate each branch speculatively and return the branch budgets and all requests.

    Requests gain ``assumed`` (speculative rejection reason) and ``crosses`` (reaches the trunk).
    """
    requests = skew_join(requests, paths.select("mer_node", *_FOLDS), "mer_node")
    requests = stage(
        requests.withColumn("on_trust", expr("ceiling.in_trunk AND mer_node <> branch"))
    )
    over_cap = expr("(on_trust AND asked_fin > ceiling.fin) IS TRUE")
    pool_by_branch = {"pool": col("branch")}
    in_branch = isnotnull("branch")
    # Represent the trunk as a placeholder parent with no budget, where increases stop propagating.
    placeholder_parents = paths.filter("node = branch AND node <> pool").selectExpr(
        "branch", "stump AS mer_node", "false AS fixed", "0 AS children_sum"
    )
    result = judge_waves(
        [requests.filter(in_branch & ~over_cap).withColumns(pool_by_branch)],
        union_all([paths.filter(in_branch), placeholder_parents]).withColumns(
            pool_by_branch
        ),
        fund_up_to_cap,
    )
    assumptions = {
        "assumed": when(over_cap, "over_cap").otherwise(col("obstacle")),
        "crosses": expr("branch IN (mer_node, top_node)"),
    }
    requests = requests.join(
        result.verdicts.drop("pool"), "request_id", "left"
    ).withColumns(assumptions)
    budgets = result.budgets.filter("fin IS NOT NULL").withColumnRenamed(
        "pool", "branch"
    )
    return budgets, stage(requests.drop("obstacle"))


def _evaluate_trunks(
    requests: DataFrame, paths: DataFrame, merged_branches: DataFrame, wave_size: int
) -> EvaluationResult:
    """Evaluate each trunk together with its merged branches.

    An unmerged branch contributes only its root and the requests that reach that root.
    """
    merge_flags = merged_branches.selectExpr("branch", "true AS merged")
    requests, paths = (
        skew_join(df, merge_flags, "branch", "left") for df in (requests, paths)
    )
    in_trunk = expr("branch IS NULL OR merged IS TRUE")
    is_propagated = ~in_trunk & (col("mer_node") != col("branch"))
    column_mapping = {
        "mer_node": "branch",
        "mer_parent": "stump",
        "asked_fin": "top_fin",
    }
    overrides = {
        old: when(is_propagated, col(new)).otherwise(col(old))
        for old, new in column_mapping.items()
    }
    trunk_requests = stage(
        requests.filter(in_trunk | col("crosses")).withColumns(
            {"is_lift": is_propagated, **overrides}
        )
    )
    batches = split_into_batches(trunk_requests, "pool", "request_id", wave_size)
    return judge_waves(
        batches, paths.filter(in_trunk | expr("node = branch")), fund_up_to_cap
    )


def _find_conflicting_branches(
    requests: DataFrame, trunk_result: EvaluationResult
) -> DataFrame:
    """Find branches where the trunk decided a request differently or moved a cap past its amount."""
    trunk_decisions = requests.join(
        trunk_result.verdicts.select("request_id", "obstacle"), "request_id"
    )
    budget_ranges = trunk_result.ranges.groupBy(col("mer_node").alias("moved")).agg(
        F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
    )
    dependent_requests = requests.filter("on_trust").withColumn(
        "moved", col("ceiling.node")
    )
    may_differ = "IF(asked_fin > ceiling.fin, asked_fin <= highest, asked_fin > lowest)"
    conflicts = [
        trunk_decisions.filter("branch IS NOT NULL AND NOT assumed <=> obstacle"),
        skew_join(dependent_requests, budget_ranges, "moved").filter(may_differ),
    ]
    return union_all(df.select("pool", "branch") for df in conflicts).distinct()


def evaluate_by_branch(
    requests: DataFrame, paths: DataFrame, branch_size: int, wave_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the final budgets and each request's ``obstacle``, for pools that are whole trees.

    Each branch has at most ``branch_size`` requests. A tree within that limit is a single branch.
    """
    paths = _assign_branches(requests, paths, branch_size)
    branch_budgets, requests = _evaluate_branches(requests, paths)
    pending_trees = paths.filter("branch IS NULL AND node = pool").select("pool")
    merged_branches = paths.select("branch").limit(0)
    budgets = []
    decisions = []
    while True:
        pending_requests, pending_paths = (
            skew_join(df, pending_trees, "pool", "semi") for df in (requests, paths)
        )
        trunk_result = _evaluate_trunks(
            pending_requests, pending_paths, merged_branches, wave_size
        )
        conflicts = _find_conflicting_branches(
            skew_join(pending_requests, merged_branches, "branch", "anti"), trunk_result
        )
        conflicts, conflict_count = stage_and_count(conflicts)
        pending_trees = conflicts.select("pool").distinct()
        budgets.append(skew_join(trunk_result.budgets, pending_trees, "pool", "anti"))
        decisions.append(
            skew_join(trunk_result.verdicts, pending_trees, "pool", "anti")
        )
        if not conflict_count:
            break
        if len(decisions) > _MERGES:
            conflicts = skew_join(
                paths.filter("node = branch"), pending_trees, "pool", "semi"
            )
        merged_branches = stage(
            merged_branches.union(conflicts.select("branch")).distinct()
        )
    branch_decisions = requests.filter("branch IS NOT NULL").withColumnRenamed(
        "assumed", "obstacle"
    )
    budgets.append(skew_join(branch_budgets, merged_branches, "branch", "anti"))
    decisions.append(skew_join(branch_decisions, merged_branches, "branch", "anti"))
    # Deduplicate: propagated changes appear identically in both the branch and trunk results.
    return (
        union_all(df.select("mer_node", "fin") for df in budgets).distinct(),
        union_all(df.select("request_id", "obstacle") for df in decisions).distinct(),
    )
