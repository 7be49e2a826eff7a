"""Reports on bank transactions and clients' identity documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    desc,
    isnotnull,
    struct,
    to_date,
    when,
)

from ledgerwood.functions.dates import Period
from ledgerwood.functions.money import exact_sum, coalesce_zero
from ledgerwood.operators.joins import reset_partitioning, skew_join
from ledgerwood.operators.running import with_running_aggregates, total
from ledgerwood.operators.timeline import collapse_consecutive_days, join_asof

COMMISSION = "C"
PASSPORT = "P"
STATEMENT_ORDER = ["client_id", "ts", "txn_id"]


def _filter_valid_documents(docs: DataFrame, doc_type: str) -> DataFrame:
    docs_of_type = docs.filter(col("doc_type") == doc_type)
    return docs_of_type.filter("client_id IS NOT NULL AND doc_date IS NOT NULL")


def _filter_valid_transactions(txns: DataFrame) -> DataFrame:
    return txns.filter("client_id IS NOT NULL AND ts IS NOT NULL")


def _get_latest_with_ties(df: DataFrame, time_col: str) -> DataFrame:
    latest = df.groupBy("client_id").agg(F.max(time_col).alias(time_col))
    return skew_join(df, latest, ["client_id", time_col], "left_semi")


def _get_max_row_per_key(df: DataFrame, keys: list[str], *columns: str) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*columns)).alias("row"))
        .select(*keys, "row.*")
    )


def get_latest_document_and_transaction(
    docs: DataFrame, txns: DataFrame, doc_type: str = PASSPORT
) -> DataFrame:
    """Join each client's latest ``doc_type`` document to their latest transaction, keeping ties."""
    latest = skew_join(
        _get_latest_with_ties(_filter_valid_transactions(txns), "ts"),
        _get_latest_with_ties(_filter_valid_documents(docs, doc_type), "doc_date"),
        "client_id",
    )
    doc_columns = ["doc_id", "doc_number", "doc_serial", "doc_date"]
    return latest.select(
        "client_id", *doc_columns, "txn_id", "amount", "txn_type", "ts"
    )


def get_latest_transactions(txns: DataFrame) -> DataFrame:
    """Return the latest transaction for each client, breaking ties by highest ID."""
    columns = ["ts", "txn_id", "txn_type", "amount"]
    return _get_max_row_per_key(
        _filter_valid_transactions(txns), ["client_id"], *columns
    )


def get_latest_documents(docs: DataFrame, doc_type: str = PASSPORT) -> DataFrame:
    """Return the latest ``doc_type`` document for each client, breaking ties by highest ID."""
    columns = ["doc_date", "doc_id", "doc_number"]
    return _get_max_row_per_key(
        _filter_valid_documents(docs, doc_type), ["client_id"], *columns
    )


def join_documents_asof(
    txns: DataFrame, docs: DataFrame, doc_type: str = PASSPORT
) -> DataFrame:
    """Left-join each transaction to its client's ``doc_type`` document as of that date."""
    columns = ["doc_id", "doc_number", "doc_serial"]
    return join_asof(
        txns.select("txn_id", "client_id", "ts"),
        _get_max_row_per_key(
            _filter_valid_documents(docs, doc_type), ["client_id", "doc_date"], *columns
        ),
        key="client_id",
        probe_id="txn_id",
        probe_time=to_date("ts"),
        version_time="doc_date",
    ).select("txn_id", "client_id", "ts", *columns, "doc_date")


def _aggregate_by_day(txns: DataFrame, *measures: Column) -> DataFrame:
    by_date = txns.filter("ts IS NOT NULL").groupBy(to_date("ts").alias("txn_date"))
    return by_date.agg(count("*").alias("txn_count"), *measures)


def compute_daily_counts(txns: DataFrame) -> DataFrame:
    """Count transactions per date. Also supports streaming DataFrames."""
    return _aggregate_by_day(txns)


def compute_daily_totals(txns: DataFrame, txn_type: str = COMMISSION) -> DataFrame:
    """Count and sum ``txn_type`` transactions per date. Also supports streaming DataFrames."""
    txns_of_type = txns.filter(col("txn_type") == txn_type)
    return _aggregate_by_day(txns_of_type, exact_sum("amount", 1).alias("total"))


def daily_commission_sum(
    txns: DataFrame, period: Period, txn_type: str = COMMISSION
) -> DataFrame:
    """Sum commissions per day in ``period`` across all currencies, omitting days without any."""
    totals = compute_daily_totals(txns.filter(period.holds("ts")), txn_type)
    return totals.select(
        "txn_date", dayofmonth("txn_date").alias("day_of_month"), "total"
    )


def busy_runs(daily_counts: DataFrame, min_count: int) -> DataFrame:
    """Find maximal streaks of days with at least ``min_count`` in ``compute_daily_counts`` output."""
    busy_days = daily_counts.filter(col("txn_count") >= min_count)
    return collapse_consecutive_days(
        busy_days, [], "txn_date", F.sum("txn_count").alias("txn_count")
    )


def busy_day_intervals(txns: DataFrame, min_count: int = 60) -> DataFrame:
    """Find maximal streaks of days with at least ``min_count`` transactions each, longest first."""
    streaks = busy_runs(compute_daily_counts(txns), min_count)
    return streaks.select("days", "min_date", "max_date").orderBy(
        desc("days"), "min_date"
    )


def find_client_activity_streaks(txns: DataFrame) -> DataFrame:
    """Find each client's maximal streaks of active days, with the commission paid in each."""
    commission = coalesce_zero(when(col("txn_type") == COMMISSION, col("amount")))
    daily_activity = (
        _filter_valid_transactions(txns)
        .groupBy("client_id", to_date("ts").alias("day"))
        .agg(count("*").alias("txn_count"), F.sum(commission).alias("commission"))
    )
    return collapse_consecutive_days(
        daily_activity,
        ["client_id"],
        "day",
        F.sum("txn_count").alias("txn_count"),
        exact_sum("commission", 1).alias("commission"),
    )


def build_statements(txns: DataFrame) -> DataFrame:
    """Return transactions with a running total per client and currency; null amounts count as 0."""
    lines = _filter_valid_transactions(txns).select(
        "txn_id", "client_id", "ts", "currency", "amount"
    )
    aggregates = {"running_total": total(coalesce_zero("amount"))}
    totals = with_running_aggregates(
        lines, ["client_id", "currency"], ["ts", "txn_id"], aggregates
    )
    return totals.withColumn(
        "running_total", col("running_total").cast("decimal(38,1)")
    )


def compute_turnover(
    persons: DataFrame, txns: DataFrame, period: Period, client_id: int | None = None
) -> DataFrame:
    """Compute transaction count, sum and time range per client, currency and type in ``period``."""
    client_names = persons.selectExpr("person_id AS client_id", "surname")
    client_filter = (
        isnotnull("client_id") if client_id is None else col("client_id") == client_id
    )
    # Aggregating by bucket would avoid a small shuffle, but send a skewed client to a single task.
    filtered_txns = reset_partitioning(
        txns.filter(client_filter & period.holds("ts")), ["client_id"]
    )
    totals = filtered_txns.groupBy("client_id", "currency", "txn_type").agg(
        count("*").alias("txn_count"),
        exact_sum("amount", 1).alias("total"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    enriched = totals.join(client_names.filter(client_filter), "client_id", "left")
    return enriched.select("client_id", "surname", *totals.columns[1:])
