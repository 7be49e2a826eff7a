"""Bulk activity lookups by name and code, returning one row per request.

Counts and sums are 0 when the activity is not found, and null when the name is ambiguous and cannot
be resolved.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from ledgerwood.functions.money import cap_amount, coalesce_zero
from ledgerwood.functions.verdicts import first_matching_rule
from ledgerwood.operators.trees.budgets import CeilingLookup, budget_cap
from ledgerwood.operators.trees.forest import (
    Forest,
    with_children,
    with_link_counts,
    with_membership,
    with_parent,
    with_sibling_sum,
    years_within_parent,
)
from ledgerwood.operators.trees.requests import (
    ACTIVITY_KEY,
    resolve_activity,
    resolve_user,
    build_user_index,
)


def _select_results(
    resolved: DataFrame, known: Column, **result_columns: Column
) -> DataFrame:
    masked_columns = (
        when(known, column).alias(name) for name, column in result_columns.items()
    )
    return resolved.select("request_id", "status", *masked_columns)


def _is_ok() -> Column:
    return col("status") == "ok"


def _is_unambiguous() -> Column:
    return col("status") != "ambiguous"


def locate(activities: DataFrame, requests: DataFrame) -> DataFrame:
    """Return whether each activity exists, its id, its parent's id and whether it is a leaf."""
    columns = ["m_id", "mer_parent", "child_count"]
    resolved = resolve_activity(requests, with_children(activities), *columns)
    return with_parent(resolved, activities, "m_id").select(
        "request_id",
        "status",
        (col("status") != "not_found").alias("node_exists"),
        "m_id",
        col("parent.m_id").alias("parent_id"),
        when(_is_unambiguous(), col("child_count").eqNullSafe(0)).alias("is_leaf"),
    )


def node_counts(forest: Forest, requests: DataFrame) -> DataFrame:
    """Count each activity's direct children and links, including links with null or duplicate users."""
    activity_counts = with_link_counts(with_children(forest.activities), forest.links)
    return _select_results(
        resolve_activity(requests, activity_counts, "child_count", "link_count"),
        _is_unambiguous(),
        child_count=coalesce_zero("child_count"),
        member_count=coalesce_zero("link_count"),
    )


def has_member(forest: Forest, persons: DataFrame, requests: DataFrame) -> DataFrame:
    """Check whether the requested user is linked directly to the activity."""
    resolved = resolve_activity(requests, forest.activities, "m_id")
    resolved = resolve_user(resolved, build_user_index(persons))
    status = first_matching_rule(
        ambiguous=expr("'ambiguous' IN (status, user_status)"),
        unknown_user=col("user_status") == "not_found",
        not_found=col("status") == "not_found",
        otherwise="ok",
    )
    results = with_membership(resolved, forest.links).withColumn("status", status)
    return _select_results(
        results, col("status").isin("ok", "not_found"), is_member=col("is_member")
    )


def get_related_budgets(activities: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the budget totals of each activity's siblings and children, and its parent's budget."""
    request_keys = requests.select("request_id", *ACTIVITY_KEY)
    resolved = resolve_activity(
        request_keys, with_children(activities), "mer_parent", "fin", "children_sum"
    )
    return _select_results(
        with_parent(with_sibling_sum(resolved, activities), activities, "fin"),
        _is_unambiguous(),
        sibling_sum=col("sibling_sum"),
        children_sum=coalesce_zero("children_sum"),
        parent_fin=coalesce_zero("parent.fin"),
    )


def allowed_amounts(activities: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the requested ``fin`` limited to the activity's cap, and the rule that sets that cap."""
    requested_amounts = requests.selectExpr(
        "request_id", *ACTIVITY_KEY, "fin AS asked_fin"
    )
    resolved = resolve_activity(
        requested_amounts,
        activities,
        "m_id",
        "mer_node",
        "mer_parent",
        "fin",
        "type_fin",
    )
    distance = col("distance")
    rule = first_matching_rule(
        own=distance == 0, parent=distance == 1, ancestor=distance > 1, otherwise="none"
    )
    return _select_results(
        with_sibling_sum(CeilingLookup(activities).attach(resolved), activities),
        _is_ok(),
        cap_rule=rule,
        allowed=cap_amount(col("asked_fin"), budget_cap()),
    )


def clamp_years(activities: DataFrame, requests: DataFrame) -> DataFrame:
    """Clamp the requested years to the year range of the activity's parent."""
    resolved = resolve_activity(requests, activities, "mer_parent")
    with_parent_years = with_parent(resolved, activities, "year_start", "year_stop")
    return _select_results(with_parent_years, _is_ok(), **years_within_parent())
