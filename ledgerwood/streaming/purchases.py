"""Outlier alerts and firm milestones for an order stream, which must be in ``purchase_id`` order.

Both jobs evaluate each order against prior totals. Per-key streaming state would send a hot customer
or firm key to a single task, so totals are stored in tables and seed a running total computed in
slices. Duplicate or late orders go to ``refused``.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, lit
from pyspark.sql.streaming import DataStreamWriter

from ledgerwood.concurrency import run_concurrently
from ledgerwood.functions.moments import sum_moments
from ledgerwood.functions.money import exact_sum
from ledgerwood.operators.joins import union_all
from ledgerwood.operators.outliers import detect_running_outliers, with_moment_terms
from ledgerwood.operators.sales import (
    FIRM_YEAR_KEY,
    find_first_threshold_crossings,
    staff_orders,
)
from ledgerwood.sources.partitions import PartitionOverwriteTable, hash_partition_expr
from ledgerwood.sources.scratch import stage
from ledgerwood.sources.store import PendingCommit, Store
from ledgerwood.streaming.commits import drop_late_and_duplicate_rows, commit_each_batch


def _union_with_prior_totals(
    pending: PendingCommit,
    df: DataFrame,
    totals: PartitionOverwriteTable,
    keys: list[str],
) -> DataFrame:
    return stage(union_all([df, totals.matching(df, keys)]) if pending.number else df)


def alert_on_outliers(
    purchases: DataFrame, store: Store, sigmas: float = 3, min_history: int = 10
) -> DataStreamWriter:
    """Append to ``alerts`` each order that is an outlier relative to the customer's order history."""
    keys = ["customer_id"]
    history = PartitionOverwriteTable(
        store, "history", hash_partition_expr(store.spark, *keys)
    )

    def process_batch(pending: PendingCommit, batch_df: DataFrame) -> None:
        batch_df = drop_late_and_duplicate_rows(pending, batch_df, "purchase_id")
        moments_df = _union_with_prior_totals(
            pending, with_moment_terms(batch_df), history, keys
        )
        run_concurrently(
            store.spark,
            lambda: pending.write(
                "alerts", detect_running_outliers(moments_df, sigmas, min_history)
            ),
            lambda: history.upsert(
                pending, moments_df.groupBy(*keys).agg(*sum_moments()), keys
            ),
        )

    return commit_each_batch(purchases, store, process_batch)


def announce_firms(
    purchases: DataFrame, persons: DataFrame, store: Store, threshold: Decimal | int
) -> DataStreamWriter:
    """Append to ``announcements`` the first order that takes a firm's yearly total past ``threshold``."""
    totals = PartitionOverwriteTable(
        store, "totals", hash_partition_expr(store.spark, *FIRM_YEAR_KEY)
    )

    def process_batch(pending: PendingCommit, batch_df: DataFrame) -> None:
        orders_df = staff_orders(
            persons, drop_late_and_duplicate_rows(pending, batch_df, "purchase_id")
        )
        orders_df = orders_df.withColumn("announced", lit(False))
        orders_df = _union_with_prior_totals(pending, orders_df, totals, FIRM_YEAR_KEY)
        crossings_df = find_first_threshold_crossings(orders_df, threshold)
        announcements_df = pending.write(
            "announcements",
            crossings_df.join(
                orders_df.filter("announced"), FIRM_YEAR_KEY, "left_anti"
            ),
        )
        by_firm_year = union_all(
            [orders_df, announcements_df.withColumn("announced", lit(True))]
        ).groupBy(*FIRM_YEAR_KEY)
        agg_exprs = exact_sum("amount", 4).alias("amount"), bool_or("announced").alias(
            "announced"
        )
        totals.upsert(pending, by_firm_year.agg(*agg_exprs), FIRM_YEAR_KEY)

    return commit_each_batch(purchases, store, process_batch)
