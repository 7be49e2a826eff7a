"""Add members to leaves, and split leaves by member or by year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    isnull,
    lit,
    sequence,
    when,
)

from ledgerwood.concurrency import run_concurrently
from ledgerwood.functions.money import cap_amount, from_units, to_units
from ledgerwood.functions.text import child_code
from ledgerwood.functions.verdicts import is_not_true, first_matching_rule
from ledgerwood.operators.joins import skew_join
from ledgerwood.operators.running import with_running_aggregates, total
from ledgerwood.operators.trees.budgets import CeilingLookup, budget_cap
from ledgerwood.operators.trees.forest import (
    BUDGET,
    Forest,
    get_leaves,
    reassign_links,
    with_children,
    with_link_counts,
    with_membership,
    with_sibling_sum,
)
from ledgerwood.operators.trees.funding import set_budgets
from ledgerwood.operators.trees.ids import FreeIds
from ledgerwood.operators.trees.requests import (
    ACTIVITY_KEY,
    filter_by_kind,
    resolve_activity,
    resolve_user,
    build_user_index,
)
from ledgerwood.sources.scratch import stage


def _generate_children(
    parents: DataFrame, count: Column, first_id: Column, first_node: Column
) -> DataFrame:
    """Explode each parent into ``count`` children with a ``position``, consecutive IDs and a code."""
    position = col("position")
    return parents.withColumn("position", explode(sequence(lit(1), count))).withColumns(
        {
            "parent_id": col("m_id"),
            "m_id": first_id + position - 1,
            "mer_parent": col("mer_node"),
            "mer_node": first_node + position - 1,
            "mer_code": child_code("mer_code", position),
        }
    )


def _attach_children(forest: Forest, children: DataFrame) -> Forest:
    """Add children to the forest and reassign each parent's links to its first child."""
    moves = children.filter("position = 1").selectExpr(
        "parent_id AS mer_id", "m_id AS new_mer_id"
    )
    activities = forest.activities.unionByName(
        children.select(*forest.activities.columns)
    )
    return Forest(activities, reassign_links(forest.links, moves))


def split_by_year(forest: Forest) -> tuple[Forest, DataFrame]:
    """Split each multi-year leaf into one child per year; return the forest and children.

    Shares are truncated to four decimals. The last year gets the remainder to preserve the total.
    """
    year_count = col("year_stop").cast("long") - col("year_start") + 1
    share = from_units(call_function("div", to_units(col("fin")), year_count)).cast(
        BUDGET
    )
    multi_year_leaves = with_link_counts(
        get_leaves(forest.activities), forest.links
    ).filter(year_count > 1)
    multi_year_leaves, ids = run_concurrently(
        multi_year_leaves.sparkSession,
        lambda: stage(multi_year_leaves.withColumn("share", share)),
        lambda: FreeIds.after(forest),
    )
    parents = stage(
        with_running_aggregates(
            multi_year_leaves, [], ["m_id"], {"ids_used": total(year_count)}
        )
    )
    offset = col("ids_used") - year_count
    position = col("position")
    last_share = (col("fin") - col("share") * (year_count - 1)).cast(BUDGET)
    year = (col("year_start") + position - 1).cast("int")
    children = _generate_children(
        parents, year_count, offset + ids.m_id, offset + ids.mer_node
    ).withColumns(
        {
            "year_start": year,
            "year_stop": year,
            "fin": when(position == year_count, last_share).otherwise(col("share")),
            "link_count": when(position == 1, col("link_count")).otherwise(0),
        }
    )
    return _attach_children(forest, children), children


def _evaluate_additions(
    forest: Forest, persons: DataFrame, requests: DataFrame, ids: FreeIds | None = None
) -> DataFrame:
    """Evaluate ``add_member`` requests against the input, adding the leaf, user and ``outcome``."""
    additions = filter_by_kind(requests, "add_member").selectExpr(
        "request_id", *ACTIVITY_KEY, "user_name", "fin AS asked_fin"
    )
    additions = (ids or FreeIds.after(forest)).reserve(additions)
    activity_stats = with_link_counts(
        with_children(forest.activities), forest.links
    ).drop("children_sum")
    value_columns = [
        name for name in activity_stats.columns if name not in ACTIVITY_KEY
    ]
    resolved = resolve_user(
        resolve_activity(additions, activity_stats, *value_columns),
        build_user_index(persons),
    )
    has_members = col("link_count") > 0
    outcome = first_matching_rule(
        unresolved=isnull("m_id") | isnull("usr_id"),
        not_leaf=col("child_count") > 0,
        already_member=col("is_member"),
        too_large=has_members & is_not_true(col("asked_fin") < col("fin")),
        split=has_members,
        otherwise="linked",
    )
    provisional = stage(
        with_membership(resolved, forest.links).withColumn("outcome", outcome)
    )
    is_eligible = col("outcome").isin("linked", "split")
    first_eligible = (
        provisional.filter(is_eligible)
        .groupBy("m_id")
        .agg(F.min("request_id").alias("winner"))
    )
    is_deferred = is_eligible & (col("request_id") > col("winner"))
    evaluated = skew_join(provisional, first_eligible, "m_id", "left")
    return evaluated.withColumn(
        "outcome", when(is_deferred, "deferred").otherwise(col("outcome"))
    )


def _build_split_children(
    evaluated: DataFrame, ceilings: CeilingLookup, activities: DataFrame
) -> DataFrame:
    """Build two children per split, each limited to the leaf's budget cap.

    The new member's child gets the requested amount; the existing members' child gets the remainder.
    """
    splits = with_sibling_sum(
        ceilings.attach(evaluated.filter("outcome = 'split'")), activities
    )
    is_first_child = col("position") == 1
    budget = when(is_first_child, col("fin") - col("asked_fin")).otherwise(
        col("asked_fin")
    )
    child_columns = {
        "fin": cap_amount(budget, budget_cap()).cast(BUDGET),
        "link_count": when(is_first_child, col("link_count")).otherwise(1),
    }
    children = _generate_children(
        splits, lit(2), col("free.m_id"), col("free.mer_node")
    )
    return stage(children.withColumns(child_columns))


def _add_member_links(forest: Forest, new_members: DataFrame) -> Forest:
    links = new_members.selectExpr("free.mtu_id", "m_id AS mer_id", "usr_id")
    return Forest(forest.activities, forest.links.unionByName(links))


def split_leaves(
    forest: Forest, persons: DataFrame, requests: DataFrame
) -> tuple[Forest, DataFrame, DataFrame]:
    """Split each leaf that has members for its first eligible ``add_member`` request.

    Both children are limited to the leaf's budget cap. Returns the forest, the children, and the
    ``request_id`` of the later eligible requests, which are deferred.
    """
    evaluated, ceilings = run_concurrently(
        requests.sparkSession,
        lambda: _evaluate_additions(forest, persons, requests).filter("link_count > 0"),
        lambda: CeilingLookup(forest.activities),
    )
    children = _build_split_children(evaluated, ceilings, forest.activities)
    updated_forest = _add_member_links(
        _attach_children(forest, children), children.filter("position = 2")
    )
    return (
        updated_forest,
        children,
        evaluated.filter("outcome = 'deferred'").select("request_id"),
    )


def add_members(
    forest: Forest, persons: DataFrame, requests: DataFrame, ids: FreeIds | None = None
) -> tuple[Forest, DataFrame]:
    """Apply the first eligible ``add_member`` request per leaf; return the forest and a report.

    A leaf without members is linked to the user and gets the requested budget if its cap allows. A
    leaf with members is split as in ``split_leaves``. Later requests for the same leaf are deferred.
    """
    spark = requests.sparkSession
    activities = forest.activities
    evaluated, ceilings = run_concurrently(
        spark,
        lambda: stage(_evaluate_additions(forest, persons, requests, ids)),
        lambda: CeilingLookup(activities),
    )
    is_linked = col("outcome") == "linked"
    is_split = col("outcome") == "split"
    linked = evaluated.filter(is_linked)
    children, (funded_activities, _) = run_concurrently(
        spark,
        lambda: _build_split_children(evaluated, ceilings, activities),
        lambda: set_budgets(activities, linked.withColumn("status", lit("ok"))),
    )
    updated_forest = _attach_children(Forest(funded_activities, forest.links), children)
    updated_forest = _add_member_links(
        _add_member_links(updated_forest, linked), children.filter("position = 2")
    )
    code = when(is_linked, col("mer_code")).when(
        is_split, child_code("mer_code", lit(2))
    )
    report = evaluated.select(
        "request_id", "m_id", "usr_id", "outcome", code.alias("joined_code")
    )
    return updated_forest, report
