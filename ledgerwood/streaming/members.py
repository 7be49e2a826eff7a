"""Apply the request stream to stored member links. Requests must arrive in ``request_id`` order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgerwood.concurrency import run_concurrently
from ledgerwood.operators.trees.members import change_members, resolve_member_requests
from ledgerwood.sources.partitions import PartitionOverwriteTable, hash_partition_expr
from ledgerwood.sources.scratch import stage
from ledgerwood.sources.store import PendingCommit, Store
from ledgerwood.streaming.commits import drop_late_and_duplicate_rows, commit_each_batch


def link_table(store: Store) -> PartitionOverwriteTable:
    return PartitionOverwriteTable(
        store, "activity_members", hash_partition_expr(store.spark, "mer_id")
    )


def apply_member_changes(
    requests: DataFrame,
    first_links: DataFrame,
    index: DataFrame,
    users: DataFrame,
    store: Store,
) -> DataStreamWriter:
    """Merge removals, replacements and moves into the links, and append their ``outcomes``.

    ``index`` and ``users`` come from ``build_member_index`` and ``build_user_index``; stage them, as
    every batch reads them. An empty store is initialized from ``first_links``. A batch reads and writes
    only the buckets of the activities it references. Duplicate or late requests go to ``refused``.
    """
    links = link_table(store)
    if not store.latest():
        with store.commit("start") as initial_commit:
            links.overwrite(initial_commit, [], first_links)

    def merge_batch(pending: PendingCommit, batch_df: DataFrame) -> None:
        resolved_df = resolve_member_requests(
            drop_late_and_duplicate_rows(pending, batch_df, "request_id"), index, users
        )
        activity_ids_df = resolved_df.selectExpr(
            "explode(array(m_id, other_id)) AS mer_id"
        ).dropna()
        affected_df = stage(links.matching(activity_ids_df, ["mer_id"]))
        updated_df, outcomes_df = change_members(
            affected_df.select(*first_links.columns), resolved_df
        )
        run_concurrently(
            store.spark,
            lambda: links.upsert(pending, updated_df, ["mtu_id"], deleting=affected_df),
            lambda: pending.write("outcomes", outcomes_df),
        )

    return commit_each_batch(requests, store, merge_batch)
