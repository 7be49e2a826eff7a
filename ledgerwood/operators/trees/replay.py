"""Replay a log of mixed request kinds in request order.

Each request sees the activities, budgets and members left by earlier ones: a delete removes its
subtree, and collapses a sole remaining sibling, before the next request runs. Only codes stay fixed
during the replay, because callers wrote them before any renumbering; otherwise a retried delete
would hit the sibling that inherited the code. Codes are renumbered only in the published forest, so
the result does not depend on how a log is split into runs or batches.

Spark partitions the log into pools that share no tree, and ``triage`` extracts the
order-independent requests from hot pools. A task receives one batch of a pool's remaining requests,
with only the paths and memberships that the batch references, so no tree has to fit in a task. Most
pools finish in the first batch. Data that later batches cannot reach is then written out once and
merged back at the end.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc_nulls_first, least, lit, xxhash64

from ledgerwood.operators.folds import (
    REQUEST_BATCH_SIZE,
    fold_groups,
    split_into_batches,
)
from ledgerwood.operators.hierarchy import climb, connected_components
from ledgerwood.operators.joins import skew_join, union_all
from ledgerwood.operators.trees import turns
from ledgerwood.operators.trees.forest import Forest, with_children
from ledgerwood.operators.trees.funding import BRANCH_SIZE
from ledgerwood.operators.trees.ids import FreeIds, write_id_counters
from ledgerwood.operators.trees.requests import (
    ACTIVITY_KEY,
    OTHER_KEY,
    filter_by_kind,
    outcomes,
    resolve_user,
    unresolved_user_reason,
    build_user_index,
)
from ledgerwood.operators.trees.reshaping import drop_and_collapse, renumber_under
from ledgerwood.operators.trees.seating import (
    MEMBERSHIP_CHANGE_SCHEMA,
    get_referenced_memberships,
    reseated,
)
from ledgerwood.operators.trees.structure import as_nodes, traverse_ancestors
from ledgerwood.operators.trees.triage import get_split_child_keys, triage_hot_pools
from ledgerwood.sources.scratch import stage, stage_and_count, staging_scope
from ledgerwood.sources.store import Commit, Store

MUTATING_KINDS = (
    "add_node",
    "delete_node",
    "set_budget",
    "add_member",
    "remove_member",
    "replace_member",
    "move_members",
)
_WAVE, _REPAIRED = "wave", "repaired"
_WORK, _REST = "work_", "rest_"
# A name and code shared by more activities than this is a skewed key, and may not fit in a task.
_MAX_KEY_DUPLICATES = 16


def _prepare_requests(
    requests: DataFrame, persons: DataFrame, ids: FreeIds
) -> DataFrame:
    users = build_user_index(persons)
    mutations = ids.reserve(filter_by_kind(requests, *MUTATING_KINDS))
    mutations = resolve_user(resolve_user(mutations, users), users, prefix="new_")
    failure_reason = unresolved_user_reason().alias("obstacle")
    return mutations.select(
        *requests.columns, "free", "usr_id", "new_usr_id", failure_reason
    )


def _get_referenced_keys(requests: DataFrame, *columns: str) -> DataFrame:
    keys = requests.select(*ACTIVITY_KEY, *columns).union(
        requests.select(*OTHER_KEY, *columns)
    )
    return keys.dropna().distinct()


def _count_activities_per_key(activities: DataFrame) -> DataFrame:
    return activities.groupBy(*ACTIVITY_KEY).agg(F.count("*").alias("namesakes"))


class _RequestScope:
    """The subforest that requests can reach. ``holders`` are the activities matching their keys."""

    def __init__(self, activities: DataFrame, requests: DataFrame):
        self._activities = activities
        with_root = activities.withColumn("top", col("m_id"))
        self._trees = traverse_ancestors(with_root, {"top": "upper.top"})
        keys = _get_referenced_keys(requests).join(
            _count_activities_per_key(activities), list(ACTIVITY_KEY)
        )
        matches = self._trees.finish(
            skew_join(self._trees.nodes, keys, ACTIVITY_KEY)
        ).selectExpr(
            *ACTIVITY_KEY,
            "node",
            "up",
            "coalesce(loop, top) AS tree",
            "namesakes",
        )
        is_skewed = col("namesakes") > _MAX_KEY_DUPLICATES
        self.holders, self._in_crowds = stage_and_count(matches, is_skewed)
        self._crowds = (
            self.holders.filter(is_skewed).select(*ACTIVITY_KEY, "namesakes").distinct()
        )

    def crowded_keys(self, batch: DataFrame, max_rows: int) -> DataFrame | None:
        """Return the skewed keys that do not fit within ``max_rows`` per pool, or None if all fit.

        Keys with the fewest matches are loaded first. The task treats overflow keys as ambiguous.
        """
        if self._in_crowds <= max_rows:
            return None
        smallest_first = Window.partitionBy("pool").orderBy("namesakes", *ACTIVITY_KEY)
        skewed_keys = _get_referenced_keys(batch, "pool").join(
            self._crowds, list(ACTIVITY_KEY)
        )
        skewed_keys = skewed_keys.withColumn(
            "crowded", F.sum("namesakes").over(smallest_first) > max_rows
        )
        overflow_keys, count = stage_and_count(
            skewed_keys.filter("crowded").select(*ACTIVITY_KEY, "crowded")
        )
        return overflow_keys if count else None

    def into_pools(self, requests: DataFrame) -> DataFrame:
        """Assign the same ``pool`` to requests that can affect each other.

        A key's vertex is the tree of a matching activity, or the key's hash if there is no match.
        A hash collision only merges two pools.
        """
        vertex = coalesce(F.min("tree"), xxhash64(*ACTIVITY_KEY)).alias("vertex")
        keys = stage(
            union_all([_get_referenced_keys(requests), self.holders])
            .groupBy(*ACTIVITY_KEY)
            .agg(vertex)
        )
        other_keys = keys.toDF(*OTHER_KEY, "other_vertex")
        with_vertices = skew_join(requests, keys, ACTIVITY_KEY, "left")
        with_vertices = stage(skew_join(with_vertices, other_keys, OTHER_KEY, "left"))
        child_keys = get_split_child_keys(with_vertices, "vertex")
        child_edges = skew_join(
            child_keys.toDF("vertex", *OTHER_KEY), other_keys, OTHER_KEY
        )
        shared_key_edges = skew_join(self.holders, keys, ACTIVITY_KEY).selectExpr(
            "*", "tree other_vertex"
        )
        edges = union_all([with_vertices, child_edges, shared_key_edges])
        pools = connected_components(
            edges.selectExpr("vertex AS a", "other_vertex AS b")
        )
        any_vertex = coalesce("vertex", "other_vertex", xxhash64("request_id"))
        pooled = skew_join(
            with_vertices.withColumn("vertex", any_vertex), pools, "vertex", "left"
        )
        return stage(
            pooled.select(
                *requests.columns, coalesce("component", "vertex").alias("pool")
            )
        )

    def paths(
        self, requests: DataFrame, overflow_keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the activities that pooled requests can read or modify, each with its ``pool``.

        These are the referenced activities and their ancestors, plus the chains of descendants that
        would be only children, and so could be collapsed, if every delete succeeded.
        """
        keys = requests.selectExpr(
            *ACTIVITY_KEY, "pool", "kind = 'delete_node' AS doomed"
        )
        keys = keys.union(requests.selectExpr(*OTHER_KEY, "pool", "false")).distinct()
        if overflow_keys is not None:
            keys = keys.join(overflow_keys, list(ACTIVITY_KEY), "left_anti")
        matches = skew_join(self.holders, keys, ACTIVITY_KEY)
        matches = stage(matches.select("node", "up", "pool", "doomed"))
        ancestors = self._trees.ancestors(matches.select("up", "pool"))
        path_nodes = stage(matches.select("node", "pool").union(ancestors).distinct())
        only_children = (
            as_nodes(self._activities.filter("mer_parent IS NOT NULL"))
            .join(matches.filter("doomed").select("node"), "node", "left_anti")
            .groupBy("up")
            .agg(F.max("node").alias("node"), F.count("*").alias("spared"))
            .filter("spared = 1")
            .join(path_nodes, "node", "left_anti")
        )
        reachable = climb(
            stage(union_all([path_nodes, only_children])), {"pool": "upper.pool"}
        ).finish()
        pools = reachable.selectExpr("node AS mer_node", "pool").dropna()
        return stage(self._activities.join(pools, "mer_node"))


class _BatchResult(NamedTuple):
    """The forest after a batch, the removed activities with their ``mark``, and the outcomes.

    ``marks`` records which request marked each deleted or collapsed activity.
    """

    forest: Forest
    removed: DataFrame
    outcomes: DataFrame
    marks: DataFrame


def _apply_batch(
    forest: Forest,
    batch: DataFrame,
    scope: _RequestScope,
    overflow_keys: DataFrame | None,
) -> _BatchResult:
    paths = scope.paths(batch, overflow_keys)
    links = skew_join(
        forest.links, paths.selectExpr("m_id AS mer_id", "pool"), "mer_id", "left"
    )
    memberships = get_referenced_memberships(
        links, union_all([batch, paths.selectExpr("pool", "m_id", "m_id other_id")])
    )
    if overflow_keys is None:
        requests = batch.selectExpr("*", "false AS crowded", "false AS other_crowded")
    else:
        requests = skew_join(batch, overflow_keys, ACTIVITY_KEY, "left")
        requests = skew_join(
            requests, overflow_keys.toDF(*OTHER_KEY, "other_crowded"), OTHER_KEY, "left"
        )
    inputs_by_role = {
        turns.PATH: paths,
        turns.SEAT: memberships,
        turns.CALL: requests.select("*", "free.*"),
    }
    rows = union_all(
        df.withColumn("role", lit(role)) for role, df in inputs_by_role.items()
    )
    schema = f"""
        pool BIGINT, request_id BIGINT, obstacle STRING, mark STRING, marked_by BIGINT,
        {MEMBERSHIP_CHANGE_SCHEMA}, {forest.activities.schema.toNullable().toDDL()}
    """
    sort_columns = ["role", "request_id"]
    results = stage(
        fold_groups(rows.drop("free"), "pool", sort_columns, turns.take_turns, schema)
    )

    changed = results.filter("m_id IS NOT NULL").select(
        *forest.activities.columns, "mark"
    )
    marked = stage(
        union_all([forest.activities.join(changed, "m_id", "left_anti"), changed])
    )
    new_links = results.selectExpr(
        "mtu_id", "new_mer_id AS mer_id", "new_usr_id AS usr_id"
    )
    links = (
        reseated(links, results)
        .select(*forest.links.columns)
        .unionByName(new_links.dropna())
    )
    updated_forest = drop_and_collapse(Forest(marked, links))
    removed = marked.join(updated_forest.activities, "m_id", "left_anti").fillna(
        {"mark": "dropped"}
    )
    decisions = results.filter("request_id IS NOT NULL")
    marks = results.filter("mark IS NOT NULL").select("m_id", "mark", "marked_by")
    return _BatchResult(
        updated_forest, removed, outcomes(decisions, col("obstacle")), marks
    )


def _find_first_uncertain_request(
    forest: Forest, batch: DataFrame, overflow_keys: DataFrame, result: _BatchResult
) -> int | None:
    """Return the ID of the first request that may have wrongly treated a key as ambiguous, if any.

    An overflow key is guaranteed to be ambiguous until a request removes its second-to-last match.
    """
    nodes = forest.activities.join(result.marks, "m_id", "left")
    nodes = nodes.selectExpr("*", "IF(mark = 'dropped', marked_by, NULL) AS dropped_by")
    traversal = traverse_ancestors(
        nodes, {"dropped_by": "least(lower.dropped_by, upper.dropped_by)"}
    )
    matches = traversal.finish(
        skew_join(traversal.nodes, overflow_keys, ACTIVITY_KEY, "left_semi")
    )
    removals = matches.groupBy(
        *ACTIVITY_KEY, least("marked_by", "dropped_by").alias("lost_to")
    )
    latest_first = Window.partitionBy(*ACTIVITY_KEY).orderBy(
        desc_nulls_first("lost_to")
    )
    ambiguity_cutoffs = (
        removals.count()
        .withColumn("left_over", F.sum("count").over(latest_first) - col("count"))
        .filter("left_over < 2")
        .groupBy(*ACTIVITY_KEY)
        .agg(F.min("lost_to").alias("thinned_by"))
    )
    references = skew_join(
        _get_referenced_keys(batch, "request_id"), ambiguity_cutoffs, ACTIVITY_KEY
    )
    return (
        references.filter("request_id > thinned_by").agg(F.min("request_id")).first()[0]
    )


def _split_forest(forest: Forest, reachable: DataFrame) -> tuple[Forest, Forest]:
    """Split the forest into the ``reachable`` activities with their links, and the remainder."""
    ids = reachable.select("m_id")
    in_scope, out_of_scope = (
        Forest(
            forest.activities.join(ids, "m_id", how),
            skew_join(forest.links, ids.toDF("mer_id"), "mer_id", how).select(
                *forest.links.columns
            ),
        )
        for how in ("left_semi", "left_anti")
    )
    return Forest(stage(in_scope.activities), stage(in_scope.links)), out_of_scope


def _replay_batches(
    forest: Forest, requests: DataFrame, store: Store, batch_size: int
) -> None:
    """Apply and commit batches in order, stopping after one is truncated at an uncertain request."""
    scope = _RequestScope(forest.activities, requests)
    hot_pool_threshold = min(BRANCH_SIZE, batch_size)
    forest, triage_outcomes, pooled = triage_hot_pools(
        forest, scope.into_pools(requests), hot_pool_threshold, batch_size
    )
    batches = split_into_batches(pooled, "pool", "request_id", batch_size)
    remainder_commit_number = None
    for batch_index, batch in enumerate(batches):
        with staging_scope(), store.commit(_WAVE) as commit:
            if batch_index == 1:
                pending = stage(pooled.join(batches[0], "request_id", "left_anti"))
                forest, remainder = _split_forest(
                    forest, _RequestScope(forest.activities, pending).paths(pending)
                )
                commit.write_all(**remainder.tables(_REST))
                remainder_commit_number = commit.number
            if batch_index:
                scope = _RequestScope(forest.activities, batch)
            overflow_keys = scope.crowded_keys(batch, batch_size)
            result = _apply_batch(forest, batch, scope, overflow_keys)
            uncertain_id = (
                None
                if overflow_keys is None
                else _find_first_uncertain_request(forest, batch, overflow_keys, result)
            )
            if uncertain_id is not None:
                result = _apply_batch(
                    forest,
                    batch.filter(col("request_id") < uncertain_id),
                    scope,
                    overflow_keys,
                )
            commit.facts["rest_in"] = remainder_commit_number
            tables = result.forest.tables(_WORK)
            if remainder_commit_number is not None:
                tables["removed"] = result.removed
            commit.write_all(
                **tables, outcomes=union_all([result.outcomes, *triage_outcomes])
            )
        if uncertain_id is not None:
            return
        forest = Forest.stored_in(commit, _WORK)
        triage_outcomes = []


def _get_batch_commits(store: Store) -> list[Commit]:
    return [commit for commit in store.commits() if commit.label == _WAVE]


def _load_working_forest(forest: Forest, store: Store) -> Forest:
    """Load the full forest with its original codes and child aggregates.

    The ``bereft`` column flags parents that have had a child removed.
    """
    batch_commits = _get_batch_commits(store)
    if not batch_commits:
        activities = with_children(forest.activities).withColumn("bereft", lit(False))
        return Forest(stage(activities), forest.links)
    working_forest = Forest.stored_in(batch_commits[-1], _WORK)
    remainder_commit_number = batch_commits[-1].facts["rest_in"]
    if remainder_commit_number is None:
        return working_forest
    commits_since_split = [
        commit for commit in batch_commits if commit.number >= remainder_commit_number
    ]
    remainder = Forest.stored_in(commits_since_split[0], _REST)
    activities = union_all(
        [
            working_forest.activities,
            remainder.activities,
            store.read_all("removed", commits_since_split),
        ]
    )
    return drop_and_collapse(
        Forest(activities, working_forest.links.unionByName(remainder.links))
    )


def _get_pending_requests(requests: DataFrame, store: Store) -> tuple[DataFrame, int]:
    if batch_commits := _get_batch_commits(store):
        requests = requests.join(
            store.read_all("outcomes", batch_commits), "request_id", "left_anti"
        )
    return stage_and_count(requests)


def replay_log(
    forest: Forest,
    persons: DataFrame,
    requests: DataFrame,
    store: Store,
    batch_size: int = REQUEST_BATCH_SIZE,
) -> Forest:
    """Apply every mutating request in ``request_id`` order and return the published forest.

    Each batch commits its ``outcomes`` together with the working forest. A later run applies only
    requests without an outcome, so it can resume after an interruption or process appended requests.
    A log that references the published codes counts as a new log and needs a new store.
    """
    pending, pending_count = _get_pending_requests(
        _prepare_requests(requests, persons, FreeIds.after(forest)), store
    )
    while pending_count:
        with staging_scope():
            _replay_batches(
                _load_working_forest(forest, store), pending, store, batch_size
            )
        pending, pending_count = _get_pending_requests(pending, store)

    latest_commit = store.latest()
    if not latest_commit or latest_commit.label != _REPAIRED:
        working_forest = _load_working_forest(forest, store)
        activities = working_forest.activities.select(*forest.activities.columns)
        renumbered = renumber_under(
            activities, working_forest.activities.filter("bereft")
        )
        with store.commit(_REPAIRED) as latest_commit:
            latest_commit.write_all(**Forest(renumbered, working_forest.links).tables())
            write_id_counters(latest_commit, forest)
    return Forest.stored_in(latest_commit)
