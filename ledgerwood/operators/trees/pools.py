"""Evaluate budget requests sequentially within independent pools.

Spark resolves the requests, sums each parent's child budgets and assigns the pools. A task receives
only one batch of a pool's requests, along with the budgets on their ancestor paths.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from ledgerwood.operators.folds import fold_groups
from ledgerwood.operators.hierarchy import AncestorTraversal, climb
from ledgerwood.operators.joins import union_all
from ledgerwood.operators.trees.budget_rules import (
    Budget,
    FundingRule,
    FundingDecision,
    cover,
)
from ledgerwood.operators.trees.structure import as_nodes
from ledgerwood.sources.scratch import stage

# ``is_lift`` flags an increase propagated up from a descendant, to which no cap applies.
REQUEST_COLUMNS = [
    "pool",
    "request_id",
    "mer_node",
    "mer_parent",
    "asked_fin",
    "is_lift",
]
PATH_COLUMNS = [
    "pool",
    "mer_node",
    "mer_parent",
    "fixed",
    "fin",
    "children_sum",
    "child_count",
]

_STATE_COLUMNS = ("fin", "children_sum", "lowest", "highest")
_RESULT_SCHEMA = """
    pool BIGINT, request_id BIGINT, obstacle STRING, headroom DECIMAL(38,4), granted DECIMAL(18,4),
    ancestors_raised INT, top_node BIGINT, top_fin DECIMAL(38,4),
    needed DECIMAL(38,4), drawn DECIMAL(38,4), mer_node BIGINT,
    fin DECIMAL(38,4), children_sum DECIMAL(38,4), lowest DECIMAL(38,4), highest DECIMAL(38,4)
"""


class EvaluationResult(NamedTuple):
    """The final budgets, a ``FundingDecision`` per request, and each budget's range per batch."""

    budgets: DataFrame
    verdicts: DataFrame
    ranges: DataFrame


def _evaluate_in_order(fund: FundingRule, rows: Iterator[tuple]) -> Iterator[dict]:
    """Read a pool's budgets, then its requests; yield the decisions, then the updated budgets."""
    budgets: dict[int, Budget] = {}
    for is_request, records in groupby(rows, lambda row: row.request_id is not None):
        if is_request:
            for request in records:
                decision = (cover if request.is_lift else fund)(
                    budgets[request.mer_node], request.asked_fin
                )
                yield {"request_id": request.request_id, **decision._asdict()}
        else:
            rows_by_node = {row.mer_node: row for row in records}
            budgets = {
                node: Budget(
                    row.fixed, row.fin, row.children_sum, row.child_count, node
                )
                for node, row in rows_by_node.items()
            }
            for node, row in rows_by_node.items():
                budgets[node].parent = budgets.get(row.mer_parent)
    for node, budget in budgets.items():
        yield {
            "mer_node": node,
            **{name: getattr(budget, name) for name in _STATE_COLUMNS},
        }


def apply_budget_updates(
    rows: DataFrame, budgets: DataFrame, *columns: str
) -> DataFrame:
    """Update ``columns`` in ``rows`` with non-null values from ``budgets``, matched by node."""
    new_values = budgets.select("mer_node", struct(*columns).alias("_new"))
    updates = {
        name: coalesce(col("_new")[name].cast(rows.schema[name].dataType), name)
        for name in columns
    }
    return (
        rows.join(new_values, "mer_node", "left")
        .withColumns(updates)
        .select(*rows.columns)
    )


def get_ancestor_paths(
    requests: DataFrame, paths: DataFrame, traversal: AncestorTraversal
) -> DataFrame:
    """Filter ``paths`` to the requested nodes and their ancestors within each pool.

    ``traversal`` must cover the nodes in ``paths``.
    """
    ancestors = traversal.ancestors(requests.selectExpr("mer_parent AS up", "pool"))
    path_nodes = requests.select("mer_node", "pool").union(ancestors).distinct()
    return paths.join(path_nodes, ["mer_node", "pool"])


def judge_waves(
    waves: list[DataFrame], paths: DataFrame, fund: FundingRule
) -> EvaluationResult:
    """Evaluate request batches with ``fund``, reading only ``paths`` and never the full forest."""

    def evaluate_batch(batch: DataFrame, budgets: DataFrame) -> DataFrame:
        rows = union_all(
            [budgets.select(*PATH_COLUMNS), batch.select(*REQUEST_COLUMNS)]
        )
        fold = partial(_evaluate_in_order, fund)
        return stage(fold_groups(rows, "pool", ["request_id"], fold, _RESULT_SCHEMA))

    if len(waves) == 1:
        results = [paths := evaluate_batch(waves[0], paths)]
    else:
        paths = stage(paths.select(*PATH_COLUMNS))
        results = []
        traversal = climb(as_nodes(paths))
        for batch in waves:
            results.append(
                evaluate_batch(batch, get_ancestor_paths(batch, paths, traversal))
            )
            paths = stage(
                apply_budget_updates(paths, results[-1], "fin", "children_sum")
            )
    results = union_all(results)
    return EvaluationResult(
        paths.filter("mer_node IS NOT NULL").select(
            "pool", "mer_node", "fin", "children_sum"
        ),
        results.filter("request_id IS NOT NULL").select(
            "pool", "request_id", *FundingDecision._fields
        ),
        results.filter("lowest IS NOT NULL").select("mer_node", "lowest", "highest"),
    )
