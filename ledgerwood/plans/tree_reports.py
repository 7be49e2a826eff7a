"""Budget tree reporting jobs. Jobs that query individual activities process ``lookup`` requests."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwood.operators.trees import budgets, lookups, structure
from ledgerwood.operators.trees.forest import Forest
from ledgerwood.operators.trees.outline import OutlineIndex
from ledgerwood.operators.trees.requests import filter_by_kind
from ledgerwood.operators.trees.sql_functions import register_functions
from ledgerwood.sources.store import Store
from ledgerwood.sources.tables import read_table, read_tables

# The ten functions that take only a name and code run once per distinct pair, on rows partitioned
# by their null-safe join keys. Spark projects the arguments of all calls in a select list before
# the first join; using one call per step keeps those extra columns out of the shuffles.
_PREVIEW = """
WITH answers AS (
    FROM {requests}
    |> SELECT DISTINCT mer_name AS name, mer_code AS code
    |> DISTRIBUTE BY coalesce(name, ''), isnull(name), coalesce(code, ''), isnull(code)
    |> EXTEND activity_exists(name, code) AS node_exists
    |> EXTEND activity_id(name, code) AS m_id
    |> EXTEND activity_parent_id(name, code) AS parent_id
    |> EXTEND activity_is_leaf(name, code) AS is_leaf
    |> EXTEND activity_child_count(name, code) AS child_count
    |> EXTEND activity_member_count(name, code) AS member_count
    |> EXTEND activity_sibling_sum(name, code) AS sibling_sum
    |> EXTEND activity_children_sum(name, code) AS children_sum
    |> EXTEND activity_parent_fin(name, code) AS parent_fin
    |> EXTEND activity_fixed_id(name, code) AS fixed_id
)
FROM {requests}
|> EXTEND activity_has_member(mer_name, mer_code, user_name) AS is_member
|> EXTEND activity_allowed_amount(mer_name, mer_code, fin) AS allowed
|> EXTEND activity_start_year(mer_name, mer_code, year_start) AS start_year
|> EXTEND activity_stop_year(mer_name, mer_code, year_stop) AS stop_year
|> LEFT JOIN answers ON array(mer_name, mer_code) = array(name, code)
|> SELECT request_id, node_exists, m_id, parent_id, is_leaf, child_count, member_count, is_member,
          sibling_sum, children_sum, parent_fin, fixed_id, allowed,
          start_year AS year_start, stop_year AS year_stop
"""


def _activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activities")


def _read_forest(spark: SparkSession, data_dir: str) -> Forest:
    return Forest(*read_tables(spark, data_dir, "activities", "activity_members"))


def _read_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_kind(read_table(spark, data_dir, "activity_requests"), "lookup")


def tree_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the name and code of each request to activity ids.

    Returns one row per request with its status, activity id, parent id and leaf flag.
    """
    return lookups.locate(
        _activities(spark, data_dir), _read_lookup_requests(spark, data_dir)
    )


def tree_node_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the children and member links of each requested activity."""
    return lookups.node_counts(
        _read_forest(spark, data_dir), _read_lookup_requests(spark, data_dir)
    )


def tree_has_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each request's user is a member of the requested activity.

    The result is null if the user is unknown or either name is ambiguous.
    """
    persons = read_table(spark, data_dir, "persons")
    return lookups.has_member(
        _read_forest(spark, data_dir), persons, _read_lookup_requests(spark, data_dir)
    )


def budget_family_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sibling total, child total and parent budget for each requested activity."""
    return lookups.get_related_budgets(
        _activities(spark, data_dir), _read_lookup_requests(spark, data_dir)
    )


def budget_allowed_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the allowed amount and the applicable cap rule for each request.

    No budgets are modified, so each request is evaluated independently.
    """
    return lookups.allowed_amounts(
        _activities(spark, data_dir), _read_lookup_requests(spark, data_dir)
    )


def clamp_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each request's years after clamping them to the parent activity's year range."""
    return lookups.clamp_years(
        _activities(spark, data_dir), _read_lookup_requests(spark, data_dir)
    )


def tree_sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the fourteen ``activity_*`` SQL functions and evaluate them for every request.

    Returns one row per request of any kind. The functions remain registered for the session.
    """
    register_functions(
        _read_forest(spark, data_dir), read_table(spark, data_dir, "persons")
    )
    return spark.sql(
        _PREVIEW, requests=read_table(spark, data_dir, "activity_requests")
    )


def tree_subtree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subtree of each requested activity, one row per node with its level.

    Unmatched or ambiguous requests produce no rows.
    """
    return structure.subtrees(
        _activities(spark, data_dir), _read_lookup_requests(spark, data_dir)
    )


def tree_outline_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and store the outline (preorder) index, in which each subtree is a contiguous range.

    Returns one row per activity with its top-level node, position, level and subtree range.
    """
    index_df = OutlineIndex.build(
        Store(spark, out_dir), _activities(spark, data_dir)
    ).rows()
    return index_df.select(
        "m_id", "top_id", "place", "tree_level", "first_place", "last_place"
    )


def tree_subtree_ranges(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Return the ``tree_subtree`` result from a stored outline index, without a tree traversal.

    Builds the index first if ``index_dir`` is not provided.
    """
    if index_dir:
        index = OutlineIndex.stored_in(Store(spark, index_dir))
    else:
        index = OutlineIndex.build(Store(spark), _activities(spark, data_dir))
    return index.subtrees(_read_lookup_requests(spark, data_dir))


def subtree_read(
    spark: SparkSession, index_dir: str, name: str, code: str
) -> DataFrame:
    """Read one activity's subtree with levels, scanning only its part of the outline index."""
    return OutlineIndex.stored_in(Store(spark, index_dir)).subtree(name, code)


def tree_level_nodes(spark: SparkSession, data_dir: str, level: int = 3) -> DataFrame:
    """Return the nodes at ``level`` in each requested subtree; level 3 is the grandchildren."""
    return structure.get_nodes_at_level(
        _activities(spark, data_dir), _read_lookup_requests(spark, data_dir), level
    )


def tree_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the height and node count of each activity's subtree.

    Both are null for activities on a cycle, where the subtree is unbounded.
    """
    return structure.compute_subtree_stats(_activities(spark, data_dir))


def tree_orphans_and_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify activities that are unreachable from any root, which top-down reports would miss.

    Returns one row per activity: rooted, orphaned by a missing parent, or on or below a cycle.
    """
    return structure.trace_to_roots(_activities(spark, data_dir))


def tree_closure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the transitive ``closure`` table, which reduces ancestry queries to a join.

    Returns one row per ancestor-descendant pair, including self-pairs, with their distance.
    """
    closure_df = structure.closure(_activities(spark, data_dir))
    return Store(spark, out_dir).publish(closure=closure_df).read("closure")


def tree_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report integrity violations in the forest, one row per activity and violated rule.

    Children must stay within their parent's fixed budget and year range, a root's budget must not
    be derived, no node may have exactly one child, and only leaves may have members.
    """
    return structure.audit(_read_forest(spark, data_dir))


def budget_fixed_ancestor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each activity's nearest ancestor with a fixed budget, including the activity itself."""
    return budgets.find_fixed_ancestors(_activities(spark, data_dir))


def budget_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much each activity's budget can grow without exceeding its ancestor's ceiling.

    Headroom is negative if the budget is already overcommitted, and null if there is no ceiling.
    """
    return budgets.headroom(_activities(spark, data_dir))


def budget_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute every derived budget to detect stale totals.

    Returns one row per activity with the stored amount, recomputed amount and difference. If
    ``out_dir`` is provided, also publishes the activities with their recomputed budgets.
    """
    activities = _activities(spark, data_dir)
    rollup_df = budgets.rollup(activities)
    if not out_dir:
        return rollup_df
    with Store(spark, out_dir).commit() as pending_commit:
        rollup_df = pending_commit.write("rollup", rollup_df)
        pending_commit.write(
            "activities", budgets.with_rolled_budgets(activities, rollup_df)
        )
    return rollup_df


def member_budget_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the budget allocated to each member per year.

    Each leaf's budget is split evenly across its members and active years.
    """
    return budgets.member_budget_by_year(_read_forest(spark, data_dir))
