"""Remove, replace and move activity members."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, when, xxhash64

from ledgerwood.operators.folds import (
    REQUEST_BATCH_SIZE,
    fold_groups,
    split_into_batches,
    get_max_group_size,
)
from ledgerwood.operators.hierarchy import climb, connected_components
from ledgerwood.operators.joins import skew_join, union_all
from ledgerwood.operators.running import lowest, with_running_aggregates
from ledgerwood.operators.trees.forest import (
    Forest,
    reassign_links,
    with_children,
    with_membership,
)
from ledgerwood.operators.trees.requests import (
    ACTIVITY_KEY,
    OTHER_KEY,
    build_activity_index,
    look_up,
    filter_by_kind,
    outcomes,
    resolve_activity,
    resolve_user,
    unresolved_reason,
    unresolved_user_reason,
    build_user_index,
)
from ledgerwood.operators.trees.reshaping import remove_subtrees
from ledgerwood.operators.trees.seating import (
    MEMBERSHIP_KEY,
    MEMBERSHIP_CHANGE_SCHEMA,
    MembershipState,
    get_referenced_ids,
    get_referenced_memberships,
    reseated,
    with_new_users,
)
from ledgerwood.sources.scratch import stage, stage_and_count

_RESULT_SCHEMA = (
    f"pool BIGINT, request_id BIGINT, obstacle STRING, {MEMBERSHIP_CHANGE_SCHEMA}"
)


def remove_members(
    forest: Forest, persons: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply ``remove_member`` requests to leaves; return the links and the outcomes."""
    resolved = resolve_user(
        filter_by_kind(requests, "remove_member"), build_user_index(persons)
    )
    resolved = resolve_activity(
        resolved, with_children(forest.activities), "m_id", "child_count"
    )
    reason = coalesce(
        unresolved_reason(activity="status", user="user_status"),
        when(col("child_count") > 0, "not_leaf").when(~col("is_member"), "not_member"),
    )
    resolved = with_membership(resolved, forest.links).withColumn("obstacle", reason)
    resolved = stage(
        resolved.selectExpr("request_id", "m_id AS mer_id", "usr_id", "obstacle")
    )
    removals = (
        resolved.filter("obstacle IS NULL")
        .groupBy(*MEMBERSHIP_KEY)
        .agg(F.min("request_id").alias("first"))
    )
    links = skew_join(forest.links, removals, MEMBERSHIP_KEY, "left_anti").select(
        *forest.links.columns
    )
    retry_reason = when(col("request_id") > col("first"), "not_member")
    return links, outcomes(
        skew_join(resolved, removals, MEMBERSHIP_KEY, "left"),
        coalesce("obstacle", retry_reason),
    )


def remove_members_and_prune(
    forest: Forest, persons: DataFrame, requests: DataFrame
) -> tuple[Forest, DataFrame]:
    """Remove members, delete the leaves that lose their last link, and repair the trees."""
    links, report = remove_members(forest, persons, requests)
    ids_before, ids_after = (
        df.selectExpr("mer_id AS m_id").distinct() for df in (forest.links, links)
    )
    emptied_leaves = forest.activities.join(
        ids_before.join(ids_after, "m_id", "left_anti"), "m_id"
    )
    targets = stage(emptied_leaves.select("mer_node", "mer_parent"))
    pruned, _ = remove_subtrees(Forest(forest.activities, links), targets)
    return pruned, report


def _with_destination_pool(requests: DataFrame) -> DataFrame:
    """Add ``pool``: the final activity, after all moves, of the links that each request affects.

    Each request points to the next move out of the activity where it leaves its links. These
    pointers form trees, so a single ``climb`` resolves chains of any length.
    """
    outgoing = requests.filter("other_id IS NOT NULL").selectExpr(
        "m_id AS pool", "request_id", "request_id AS up"
    )
    incoming = requests.selectExpr(
        "*", "coalesce(other_id, m_id) AS pool", "request_id AS node"
    )
    # An outgoing event has a null node, so it sorts before the incoming event of the same request.
    events = union_all([outgoing, incoming])
    order_by = ["request_id", "node"]
    next_moves = with_running_aggregates(
        events, ["pool"], order_by, {"up": lowest("up")}, backward=True
    )
    chains = climb(stage(next_moves.filter("node IS NOT NULL")), {"pool": "upper.pool"})
    return chains.finish().select(*requests.columns, "pool")


def _get_final_destinations(requests: DataFrame) -> DataFrame:
    """Return the final destination of each activity's original links, which follow its first move."""
    moves_by_source = requests.filter("other_id IS NOT NULL").groupBy(
        col("m_id").alias("mer_id")
    )
    return moves_by_source.agg(min_by("pool", "request_id").alias("new_mer_id"))


def _with_destination(requests: DataFrame, index: DataFrame) -> DataFrame:
    return look_up(requests, index, OTHER_KEY, "destination_status", "m_id AS other_id")


def move_members(forest: Forest, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ``move_members`` requests in order; return the links and the outcomes."""
    index = build_activity_index(forest.activities)
    resolved = look_up(
        filter_by_kind(requests, "move_members"), index, ACTIVITY_KEY, "status", "m_id"
    )
    reason = unresolved_reason(
        activity="status", destination="destination_status"
    ).alias("obstacle")
    resolved = _with_destination(resolved, index)
    resolved = stage(resolved.select("request_id", "m_id", "other_id", reason))
    destinations = _get_final_destinations(
        _with_destination_pool(resolved.filter("obstacle IS NULL"))
    )
    return reassign_links(forest.links, destinations), outcomes(
        resolved, col("obstacle")
    )


def _apply_membership_changes(rows: Iterator[tuple]) -> Iterator[dict]:
    """Consume a pool's memberships, then its requests; yield the results, then the membership changes."""
    state = MembershipState()
    for row in rows:
        if row.request_id is None:
            state.load(row.m_id, row.usr_id)
            continue
        if row.other_id is not None:
            reason = state.move(row.m_id, row.other_id)
        elif row.new_usr_id is not None:
            reason = state.replace(row.m_id, row.usr_id, row.new_usr_id)
        else:
            reason = state.remove(row.m_id, row.usr_id)
        yield {"request_id": row.request_id, "obstacle": reason}
    yield from state.changes()


def _apply_by_pool(
    links: DataFrame,
    requests: DataFrame,
    apply_changes: Callable[[DataFrame, DataFrame], DataFrame],
    wave_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Apply requests in order to the links in their ``pool``; pools are independent.

    Only the links of activities referenced by the requests are carried between batches.
    """
    batches = split_into_batches(requests, "pool", "request_id", wave_size)
    batch_outcomes = []
    unaffected_links = []
    if len(batches) > 1:
        referenced_ids = stage(
            get_referenced_ids(requests, "m_id", "other_id").toDF("pool", "mer_id")
        )
        unaffected_links = [
            skew_join(links, referenced_ids, referenced_ids.columns, "left_anti")
        ]
        links = skew_join(
            links, referenced_ids, referenced_ids.columns, "left_semi"
        ).select(*links.columns)
    for batch in batches:
        if unaffected_links:
            links = stage(links)
        rows = union_all(
            [batch.drop("obstacle"), get_referenced_memberships(links, batch)]
        )
        results = stage(
            fold_groups(
                rows, "pool", ["request_id"], _apply_membership_changes, _RESULT_SCHEMA
            )
        )
        links = apply_changes(links, results)
        batch_outcomes.append(
            results.filter("request_id IS NOT NULL").select("request_id", "obstacle")
        )
    return union_all([links, *unaffected_links]).drop("pool"), union_all(batch_outcomes)


def _build_outcomes(requests: DataFrame, results: DataFrame) -> DataFrame:
    return outcomes(
        union_all([results, requests.filter("obstacle IS NOT NULL")]), col("obstacle")
    )


def _pool_by_membership(
    links: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Partition each activity's replacements into connected components linked by shared users.

    Memberships are identified by hash; a collision is harmless because it only merges two pools.
    """
    old_hash, new_hash = (
        xxhash64("m_id", user_column) for user_column in ("usr_id", "new_usr_id")
    )
    pools = stage(
        connected_components(requests.select(old_hash.alias("a"), new_hash.alias("b")))
    )

    def assign_pool(df: DataFrame, membership_hash: Column) -> DataFrame:
        joined = skew_join(
            df.withColumn("vertex", membership_hash), pools, "vertex", "left"
        )
        return joined.withColumn("pool", coalesce("component", "vertex")).select(
            *df.columns
        )

    return assign_pool(links, xxhash64(*MEMBERSHIP_KEY)), stage(
        assign_pool(requests, old_hash)
    )


def replace_members(
    forest: Forest,
    persons: DataFrame,
    requests: DataFrame,
    wave_size: int = REQUEST_BATCH_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Apply ``replace_member`` requests in order; return the links and the outcomes.

    All the old user's links on the activity are reassigned, unless the new user is already a member.
    """
    users = build_user_index(persons)
    resolved = resolve_activity(
        filter_by_kind(requests, "replace_member"), forest.activities, "m_id"
    )
    resolved = resolve_user(resolve_user(resolved, users), users, prefix="new_")
    reason = coalesce(
        unresolved_reason(activity="status"), unresolved_user_reason()
    ).alias("obstacle")
    resolved = resolved.select("request_id", "m_id", "usr_id", "new_usr_id", reason)
    resolved, request_count = stage_and_count(resolved)
    valid_requests = resolved.filter("obstacle IS NULL").selectExpr(
        "*", "m_id AS pool", "BIGINT(NULL) other_id"
    )
    pooled_links = forest.links.withColumn("pool", col("mer_id"))
    if (
        request_count > wave_size
        and get_max_group_size(valid_requests, "pool") > wave_size
    ):
        pooled_links, valid_requests = _pool_by_membership(pooled_links, valid_requests)
    links, results = _apply_by_pool(
        pooled_links, valid_requests, with_new_users, wave_size
    )
    return links, _build_outcomes(resolved, results)


def build_member_index(activities: DataFrame) -> DataFrame:
    """Build an activity index with only the columns that ``resolve_member_requests`` needs."""
    return build_activity_index(
        with_children(activities).select(*ACTIVITY_KEY, "m_id", "child_count")
    )


def resolve_member_requests(
    requests: DataFrame, index: DataFrame, users: DataFrame
) -> DataFrame:
    """Resolve the names in remove, replace and move requests to ids for ``change_members``."""
    resolved = filter_by_kind(
        requests, "remove_member", "replace_member", "move_members"
    )
    resolved = look_up(resolved, index, ACTIVITY_KEY, "status", "m_id", "child_count")
    resolved = resolve_user(
        resolve_user(_with_destination(resolved, index), users), users, prefix="new_"
    )
    kind = col("kind")
    reason = coalesce(
        unresolved_reason(activity="status"),
        unresolved_user_reason(),
        when(
            kind == "move_members", unresolved_reason(destination="destination_status")
        ),
        when((kind == "remove_member") & (col("child_count") > 0), "not_leaf"),
    )
    return stage(
        resolved.select(
            "request_id",
            "m_id",
            when(kind != "move_members", col("usr_id")).alias("usr_id"),
            when(kind == "replace_member", col("new_usr_id")).alias("new_usr_id"),
            when(kind == "move_members", col("other_id")).alias("other_id"),
            reason.alias("obstacle"),
        )
    )


def change_members(
    links: DataFrame, requests: DataFrame, wave_size: int = REQUEST_BATCH_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Apply mixed requests from ``resolve_member_requests`` in order; return the links and the outcomes.

    Once links share an activity, they always move together. Two requests can therefore only affect
    each other if their links end on the same activity, which is used as their pool id.
    """
    valid_requests = stage(_with_destination_pool(requests.filter("obstacle IS NULL")))
    pooled_links = skew_join(
        links, _get_final_destinations(valid_requests), "mer_id", "left"
    )
    pooled_links = pooled_links.select(
        *links.columns, coalesce("new_mer_id", "mer_id").alias("pool")
    )
    updated_links, results = _apply_by_pool(
        pooled_links, valid_requests, reseated, wave_size
    )
    return updated_links, _build_outcomes(requests, results)
