"""Streaming jobs that process all available input into stored tables and return the final state.

With an ``inbox``, a job processes the data that arrived since its last run with the same
``out_dir``. Without one, it backfills from the table in ``data_dir`` in several batches, and later
runs process only the rows added to that table.
"""

from collections.abc import Callable, Iterable
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from ledgerwood.functions.money import round_to_four_decimals
from ledgerwood.operators.banking import get_latest_documents
from ledgerwood.operators.portfolio.closes import PositionStore
from ledgerwood.operators.trees.members import build_member_index
from ledgerwood.operators.trees.requests import build_user_index
from ledgerwood.plans.sales import GIFT_THRESHOLD
from ledgerwood.sources.feeds import backfill, read_feed
from ledgerwood.sources.schemas import SCHEMAS
from ledgerwood.sources.scratch import stage
from ledgerwood.sources.store import Store
from ledgerwood.sources.tables import read_table, read_tables
from ledgerwood.streaming import members, purchases, trades, transactions
from ledgerwood.streaming.commits import start
from ledgerwood.streaming.transactions import DAILY_STATE_PARTITIONS

BACKFILL_DELIVERIES = 3
ARRIVAL_ORDER = {
    "trades": "unix_date(DATE(booked_at))",
    "txns": "txn_id",
    "purchases": "purchase_id",
    "activity_requests": "request_id",
}


def _run_stream_job(
    spark: SparkSession,
    data_dir: str,
    inbox: str | None,
    out_dir: str | None,
    table: str,
    job: Callable[..., DataStreamWriter],
    state_partitions: int | None = None,
) -> Store:
    def process_available(store: Store, input_dirs: Iterable[str]) -> Store:
        for input_dir in input_dirs:
            writer = job(read_feed(spark, input_dir, table), store=store).trigger(
                availableNow=True
            )
            start(spark, writer, state_partitions).awaitTermination()
        return store

    def run_backfill(store: Store, df: DataFrame) -> Store:
        sort_key = expr(ARRIVAL_ORDER[table])
        return process_available(
            store, backfill(df, sort_key, f"{store.root}/backfill", BACKFILL_DELIVERIES)
        )

    if not inbox:
        return run_backfill(Store(spark, out_dir), read_table(spark, data_dir, table))
    store = process_available(Store(spark, out_dir), [inbox])
    if store.latest():
        return store
    # No data has arrived yet. Run an empty batch in a temporary store to get empty output tables.
    return run_backfill(Store(spark), spark.createDataFrame([], SCHEMAS[table]))


def stream_trade_ingest(
    spark: SparkSession,
    data_dir: str,
    inbox: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Ingest and deduplicate the trade feed, and return the resulting ledger.

    Invalid trades and trades with unknown instruments are written to ``quarantine`` with a reason.
    Downstream jobs that use this store as input read the ledger as their ``trades`` table.
    """
    job = partial(
        trades.ingest_trades, instruments=read_table(spark, data_dir, "instruments")
    )
    return _run_stream_job(spark, data_dir, inbox, out_dir, "trades", job).read_all(
        "ledger"
    )


def stream_position_lifo(
    spark: SparkSession,
    data_dir: str,
    inbox: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Track each instrument's quantity, average cost and realized profit as trades arrive.

    An out-of-order trade restates the instrument's position, so the result is independent of
    arrival order.
    """
    store = _run_stream_job(
        spark, data_dir, inbox, out_dir, "trades", trades.track_positions
    )
    realized = round_to_four_decimals("realized").alias("realized")
    positions = PositionStore(store).positions.read()
    return positions.select("instrument_id", "trade_count", "qty", "avg_cost", realized)


def stream_daily_commission(
    spark: SparkSession,
    data_dir: str,
    inbox: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain daily commission totals. Late transactions update the total for their event date."""
    job = transactions.track_daily_commission
    store = _run_stream_job(
        spark, data_dir, inbox, out_dir, "txns", job, DAILY_STATE_PARTITIONS
    )
    return transactions.daily_commission_table(store).read()


def stream_latest_transaction(
    spark: SparkSession,
    data_dir: str,
    inbox: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain one row per client with their latest transaction and latest passport.

    A late-arriving transaction never overwrites a more recent one.
    """
    documents = stage(get_latest_documents(read_table(spark, data_dir, "id_docs")))
    job = partial(transactions.track_latest_transactions, documents=documents)
    store = _run_stream_job(spark, data_dir, inbox, out_dir, "txns", job)
    return transactions.latest_transaction_table(store).read()


def stream_busy_day_intervals(
    spark: SparkSession,
    data_dir: str,
    min_count: int = 60,
    inbox: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain intervals of consecutive busy days. Late transactions may extend or merge them."""
    job = partial(transactions.track_busy_runs, min_count=min_count)
    store = _run_stream_job(
        spark, data_dir, inbox, out_dir, "txns", job, DAILY_STATE_PARTITIONS
    )
    return store.read("busy_runs")


def stream_outlier_alerts(
    spark: SparkSession,
    data_dir: str,
    inbox: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Flag outlier orders on arrival, using only the customer's prior orders as the baseline.

    Detection requires at least ten prior orders. Alerts are never updated or retracted.
    """
    store = _run_stream_job(
        spark, data_dir, inbox, out_dir, "purchases", purchases.alert_on_outliers
    )
    return store.read_all("alerts")


def stream_firm_threshold(
    spark: SparkSession,
    data_dir: str,
    threshold: Decimal = GIFT_THRESHOLD,
    inbox: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Record when each firm qualifies for its annual gift.

    Returns one row per firm and year with the first order that took its running total over
    ``threshold``. Later refunds do not affect the record.
    """
    persons = read_table(spark, data_dir, "persons")
    job = partial(purchases.announce_firms, persons=persons, threshold=threshold)
    return _run_stream_job(spark, data_dir, inbox, out_dir, "purchases", job).read_all(
        "announcements"
    )


def stream_member_changes(
    spark: SparkSession,
    data_dir: str,
    inbox: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply incoming requests to the stored membership links and return one row per link.

    Handles requests to remove, replace and move members. Other request types are ignored.
    """
    table_names = ("activities", "activity_members", "persons")
    activities, links, persons = read_tables(spark, data_dir, *table_names)
    member_index = stage(build_member_index(activities))
    user_index = stage(build_user_index(persons))
    job = partial(
        members.apply_member_changes,
        first_links=links,
        index=member_index,
        users=user_index,
    )
    store = _run_stream_job(spark, data_dir, inbox, out_dir, "activity_requests", job)
    return members.link_table(store).read()
