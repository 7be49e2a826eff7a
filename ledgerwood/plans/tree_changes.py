"""Jobs that modify the budget trees.

Each job leaves its input tables unchanged and publishes its output tables in a single commit, so
rerunning an interrupted job never applies a request twice. Results are read back from the
published tables. One job's store can be the input of the next, which then uses the persisted ID
counters so that the IDs of deleted rows are never reused.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerwood.operators.folds import REQUEST_BATCH_SIZE
from ledgerwood.operators.trees import (
    funding,
    ids,
    inserts,
    members,
    replay,
    reshaping,
    splits,
)
from ledgerwood.operators.trees.forest import Forest, with_link_counts
from ledgerwood.sources.store import Commit, Store
from ledgerwood.sources.tables import read_id_counters, read_table, read_tables


def _activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activities")


def _read_forest(spark: SparkSession, data_dir: str) -> Forest:
    tables = read_tables(spark, data_dir, "activities", "activity_members")
    return Forest(*tables, read_id_counters(spark, data_dir))


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_requests")


def _read_member_inputs(
    spark: SparkSession, data_dir: str, deferred_in: str | None = None
) -> tuple[Forest, DataFrame, DataFrame]:
    forest = _read_forest(spark, data_dir)
    persons = read_table(spark, data_dir, "persons")
    if deferred_in:
        return forest, persons, Store(spark, deferred_in).read("deferred")
    return forest, persons, _read_requests(spark, data_dir)


def _publish(before: Forest, out_dir: str | None, **tables: DataFrame) -> Commit:
    with Store(before.activities.sparkSession, out_dir).commit() as commit:
        commit.replace(**tables)
        ids.write_id_counters(commit, before)
    return commit


def _read_outline(commit: Commit) -> DataFrame:
    forest = Forest.stored_in(commit)
    activities = with_link_counts(forest.activities, forest.links)
    return activities.select("m_id", "mer_parent", "mer_code", "fin", "link_count")


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to the activities that requests would add.

    Returns one row per new name and code. Keys follow request order, so they are deterministic.
    """
    return ids.assign_surrogate_keys(
        _activities(spark, data_dir), _read_requests(spark, data_dir)
    )


def _add_nodes(
    spark: SparkSession, data_dir: str, out_dir: str | None, cap: str
) -> DataFrame:
    before = _read_forest(spark, data_dir)
    after, outcomes = inserts.add_nodes(
        before, _read_requests(spark, data_dir), cap=cap
    )
    return _publish(before, out_dir, **after.tables(), outcomes=outcomes).read(
        "outcomes"
    )


def tree_add_nodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cap: str = "allowed"
) -> DataFrame:
    """Apply ``add_node`` requests, limiting each child to its parent's year range and budget cap.

    With ``cap="headroom"``, the new children's combined amounts stay within every fixed budget.
    The parent's members move to its first new child. Returns one row per request with the stored
    values.
    """
    outcomes = _add_nodes(spark, data_dir, out_dir, cap)
    return outcomes.select(
        "request_id", "outcome", "year_start", "year_stop", "fin", "links_moved"
    )


def tree_add_within_ceilings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply ``add_node`` requests in order, funding each from its budget ceiling's headroom.

    Ancestors' derived budgets increase to cover a new child; fixed budgets do not. No nodes are
    added under a cycle. Returns one row per request with the available headroom, the allocated
    amount and the ancestors whose budgets were raised.
    """
    outcomes = _add_nodes(spark, data_dir, out_dir, "headroom")
    return outcomes.select(
        "request_id", "outcome", "headroom", "fin", "ancestors_raised"
    )


def tree_delete_subtrees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply ``delete_node`` requests, deleting each subtree and its membership links.

    A child left without siblings is merged into its parent, and outline codes are renumbered to
    remove gaps. Returns one row per remaining activity.
    """
    before = _read_forest(spark, data_dir)
    after, outcomes = reshaping.delete_subtrees(before, _read_requests(spark, data_dir))
    return _read_outline(_publish(before, out_dir, **after.tables(), outcomes=outcomes))


def tree_renumber(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Renumber all outline codes to remove gaps and fix prefixes, preserving sibling order.

    Returns one row per activity with its old and new code. Top-level activities and activities
    under a cycle keep their codes.
    """
    before = _activities(spark, data_dir)
    after = (
        Store(spark, out_dir)
        .publish(activities=reshaping.renumber(before))
        .read("activities")
    )
    old_codes = before.selectExpr("m_id", "mer_code AS old_code")
    return old_codes.join(after.select("m_id", "mer_code"), "m_id")


def tree_collapse_leaf(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each leaf that has no siblings into its parent.

    The parent keeps its budget and receives the members. Returns one row per remaining activity.
    """
    before = _read_forest(spark, data_dir)
    after, merged_leaves = reshaping.collapse_leaves(before)
    remaining = _read_outline(_publish(before, out_dir, **after.tables())).join(
        merged_leaves, "m_id", "left"
    )
    return remaining.select("m_id", "mer_code", "fin", "absorbed_id", "link_count")


def tree_promote_subtree(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove each intermediate node that has no siblings and attach its children to its parent.

    The removed level is dropped from descendants' codes. Returns one row per remaining activity.
    """
    before = _read_forest(spark, data_dir)
    return _read_outline(
        _publish(before, out_dir, **reshaping.promote_subtrees(before).tables())
    )


def tree_split_by_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split each multi-year leaf into one child per year.

    The children's budgets sum exactly to the parent's, and its members move to the first child.
    Returns one row per new child.
    """
    before = _read_forest(spark, data_dir)
    after, children = splits.split_by_year(before)
    _publish(before, out_dir, **after.tables())
    return children.selectExpr(
        "parent_id", "year_start AS child_year", "mer_code", "fin", "link_count"
    )


def tree_split_leaf(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deferred_in: str | None = None,
) -> DataFrame:
    """Add a member to an already assigned leaf by splitting the leaf and its budget in two.

    Returns one row per new child. A leaf is split at most once per run; later requests for it are
    written to ``deferred``. To process those instead of new requests, pass the path of their store
    as ``deferred_in``.
    """
    before, persons, requests = _read_member_inputs(spark, data_dir, deferred_in)
    after, children, deferred_splits = splits.split_leaves(before, persons, requests)
    deferred = requests.join(deferred_splits, "request_id", "left_semi")
    _publish(before, out_dir, **after.tables(), deferred=deferred)
    return children.select("parent_id", "mer_code", "request_id", "fin", "link_count")


def budget_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply ``set_budget`` requests in order, raising ancestor budgets to cover the new amounts.

    Returns one row per activity with its old and new budget. ``outcomes`` records failure reasons.
    """
    before = _activities(spark, data_dir)
    updated, outcomes = funding.update_budgets(before, _read_requests(spark, data_dir))
    after = (
        Store(spark, out_dir)
        .publish(activities=updated, outcomes=outcomes)
        .read("activities")
    )
    return before.selectExpr("m_id", "fin AS old_fin").join(
        after.select("m_id", "fin"), "m_id"
    )


def budget_update_within_ceilings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply ``set_budget`` requests, treating budget ceilings as hard limits.

    Headroom is consumed in request order. Returns one row per request with its available headroom.
    """
    before = _activities(spark, data_dir)
    updated, outcomes = funding.update_within_ceilings(
        before, _read_requests(spark, data_dir)
    )
    return (
        Store(spark, out_dir)
        .publish(activities=updated, outcomes=outcomes)
        .read("outcomes")
    )


def member_add(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deferred_in: str | None = None,
) -> DataFrame:
    """Apply ``add_member`` requests: link and fund unassigned leaves, and split assigned ones.

    Returns one row per request. A leaf accepts one new member per run; later requests for it are
    written to ``deferred``. To process those instead of new requests, pass the path of their store
    as ``deferred_in``.
    """
    before, persons, requests = _read_member_inputs(spark, data_dir, deferred_in)
    after, outcomes = splits.add_members(before, persons, requests)
    deferred = requests.join(
        outcomes.filter("outcome = 'deferred'"), "request_id", "left_semi"
    )
    commit = _publish(
        before, out_dir, **after.tables(), outcomes=outcomes, deferred=deferred
    )
    return commit.read("outcomes")


def _publish_links(
    before: Forest, out_dir: str | None, links: DataFrame, outcomes: DataFrame
) -> DataFrame:
    commit = _publish(before, out_dir, activity_members=links, outcomes=outcomes)
    return commit.read("activity_members")


def member_remove(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply ``remove_member`` requests to leaves only, and return one row per remaining link."""
    forest, persons, requests = _read_member_inputs(spark, data_dir)
    return _publish_links(
        forest, out_dir, *members.remove_members(forest, persons, requests)
    )


def member_remove_and_prune(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply ``remove_member`` requests and prune the leaves left without members.

    Trees are then cleaned up as in ``tree_delete_subtrees``. Returns one row per remaining
    activity.
    """
    before, persons, requests = _read_member_inputs(spark, data_dir)
    after, outcomes = members.remove_members_and_prune(before, persons, requests)
    return _read_outline(
        _publish(before, out_dir, **after.tables(), outcomes=outcomes)
    ).drop("fin")


def member_replace(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply ``replace_member`` requests in order, so a link can be reassigned more than once.

    Returns one row per link with its old and new user.
    """
    forest, persons, requests = _read_member_inputs(spark, data_dir)
    after = _publish_links(
        forest, out_dir, *members.replace_members(forest, persons, requests)
    )
    before = forest.links.withColumnRenamed("usr_id", "old_usr_id")
    return before.join(after.select("mtu_id", "usr_id"), "mtu_id")


def members_move(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply ``move_members`` requests in order, so members can be moved more than once.

    Returns one row per link with its old and new activity.
    """
    forest = _read_forest(spark, data_dir)
    requests = _read_requests(spark, data_dir)
    after = _publish_links(forest, out_dir, *members.move_members(forest, requests))
    before = forest.links.selectExpr("mtu_id", "usr_id", "mer_id AS old_mer_id")
    return before.join(after.select("mtu_id", "mer_id"), "mtu_id")


def tree_request_replay(
    spark: SparkSession,
    data_dir: str,
    wave_size: int = REQUEST_BATCH_SIZE,
    out_dir: str | None = None,
) -> DataFrame:
    """Replay all change requests in request order and publish the resulting forest.

    A run resumes after the last committed batch. Returns one row per resulting activity with its
    link count.
    """
    forest = replay.replay_log(
        *_read_member_inputs(spark, data_dir), Store(spark, out_dir), wave_size
    )
    return with_link_counts(forest.activities, forest.links)
