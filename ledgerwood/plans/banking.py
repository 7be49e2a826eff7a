"""Jobs for bank transactions and identity documents."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerwood.functions.dates import Period
from ledgerwood.operators import banking, sketches
from ledgerwood.sources.store import Store
from ledgerwood.sources.tables import cluster_by_range, read_table, read_tables


def latest_document_and_transaction(
    spark: SparkSession, data_dir: str, doc_type: str = banking.PASSPORT
) -> DataFrame:
    """Return the latest identity document and transaction for each client who has both.

    Ties are kept: two passports with the same date and two transactions with the same timestamp
    produce four rows.
    """
    docs, txns = read_tables(spark, data_dir, "id_docs", "txns")
    return banking.get_latest_document_and_transaction(docs, txns, doc_type)


def txn_document_asof(
    spark: SparkSession, data_dir: str, doc_type: str = banking.PASSPORT
) -> DataFrame:
    """As-of join each transaction to the client's identity document (passport by default).

    Returns one row per transaction, with the latest such document issued on or before that day, or
    nulls if there is none.
    """
    return banking.join_documents_asof(
        *read_tables(spark, data_dir, "txns", "id_docs"), doc_type
    )


def daily_commission_sum(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2012, 4, 20),
    last: date = date(2012, 4, 25),
) -> DataFrame:
    """Sum commission income per day, from ``first`` to ``last`` inclusive.

    Amounts are summed without currency conversion. Days without commissions are omitted.
    """
    return banking.daily_commission_sum(
        read_table(spark, data_dir, "txns"), Period(first, last)
    )


def busy_day_intervals(
    spark: SparkSession, data_dir: str, min_count: int = 60
) -> DataFrame:
    """Find periods of sustained high transaction volume, longest first.

    Returns one row per run of consecutive days that each have at least ``min_count`` transactions.
    """
    return banking.busy_day_intervals(read_table(spark, data_dir, "txns"), min_count)


def client_active_day_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each client's history into streaks of consecutive active days.

    Returns one row per streak, with its date range, transaction count and total commission.
    """
    return banking.find_client_activity_streaks(read_table(spark, data_dir, "txns"))


def sink_clustered(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``txns`` clustered by client and time, and build all client statements from it.

    Clustering lets readers skip other clients' files. Returns one row per transaction with a
    non-null client and timestamp, including the running total in its currency.
    """
    txns = cluster_by_range(
        read_table(spark, data_dir, "txns"), banking.STATEMENT_ORDER
    )
    return banking.build_statements(
        Store(spark, out_dir).publish(txns=txns).read("txns")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per type and currency, without assuming a distribution.

    The range covers 99.7% of amounts, equivalent to three standard deviations for normal data.
    """
    return sketches.estimate_amount_quantiles(read_table(spark, data_dir, "txns"))


def approx_busiest_clients(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the most frequent clients (heavy hitters) in a single pass with bounded memory.

    Every client with at least ``share`` of all transactions is included, with an estimated count.
    """
    return sketches.find_frequent_clients(read_table(spark, data_dir, "txns"), share)
