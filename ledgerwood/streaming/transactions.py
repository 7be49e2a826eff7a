"""Aggregate the transaction stream and merge changed rows into stored tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct
from pyspark.sql.streaming import DataStreamWriter

from ledgerwood.operators import banking
from ledgerwood.sources.partitions import (
    PartitionOverwriteTable,
    hash_partition_expr,
    month_partition_expr,
)
from ledgerwood.sources.store import PendingCommit, Store
from ledgerwood.streaming.commits import commit_each_batch

# Enough for the aggregates below that keep one row of state per day; see ``commits.start``.
DAILY_STATE_PARTITIONS = 2


def daily_commission_table(store: Store) -> PartitionOverwriteTable:
    return PartitionOverwriteTable(
        store, "daily_commission", month_partition_expr("txn_date")
    )


def track_daily_commission(txns: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert the daily commission totals changed by each batch. State is one row per day."""
    upsert_batch = partial(daily_commission_table(store).upsert, keys=["txn_date"])
    return commit_each_batch(
        banking.compute_daily_totals(txns), store, upsert_batch
    ).outputMode("update")


def latest_transaction_table(store: Store) -> PartitionOverwriteTable:
    return PartitionOverwriteTable(
        store, "latest_transaction", hash_partition_expr(store.spark, "client_id")
    )


def track_latest_transactions(
    txns: DataFrame, documents: DataFrame, store: Store
) -> DataStreamWriter:
    """Upsert each client's latest transaction if it is newer than the stored one.

    The target table holds the state, so no executor has to keep every client in memory. ``documents``
    must have one row per client, as returned by ``banking.get_latest_documents``.
    """
    table = latest_transaction_table(store)
    keys = ["client_id"]
    recency = struct("ts", "txn_id")

    def upsert_batch(pending: PendingCommit, batch_df: DataFrame) -> None:
        latest_df = banking.get_latest_transactions(batch_df)
        if pending.number:
            stored_df = table.matching(batch_df, keys).select(
                *keys, recency.alias("stored")
            )
            is_newer = isnull("stored") | (recency > col("stored"))
            latest_df = latest_df.join(stored_df, "client_id", "left").filter(is_newer)
        columns = [
            "client_id",
            "txn_id",
            "ts",
            "txn_type",
            "amount",
            "doc_id",
            "doc_number",
        ]
        table.upsert(
            pending,
            latest_df.join(documents, "client_id", "left").select(*columns),
            keys,
        )

    return commit_each_batch(txns, store, upsert_batch)


def track_busy_runs(
    txns: DataFrame, store: Store, min_count: int = 60
) -> DataStreamWriter:
    """Recompute ``busy_runs`` from the full history of daily counts after each batch."""

    def refresh_busy_runs(pending: PendingCommit, daily_counts_df: DataFrame) -> None:
        pending.write("busy_runs", banking.busy_runs(daily_counts_df, min_count))

    return commit_each_batch(
        banking.compute_daily_counts(txns), store, refresh_busy_runs
    ).outputMode("complete")
