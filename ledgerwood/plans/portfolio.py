"""Jobs for the equity portfolio: quotes, positions, lots and P&L."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerwood.functions.dates import Period, start_of_day
from ledgerwood.operators.portfolio import closes, ledger, matching, valuation
from ledgerwood.operators.portfolio import quotes as prices
from ledgerwood.sources.partitions import PartitionOverwriteTable, month_partition_expr
from ledgerwood.sources.store import Store
from ledgerwood.sources.tables import read_table, read_tables

POSITION_DATE = date(2021, 6, 30)
HISTORY_START = date(2019, 1, 1)
HISTORY_END = date(2021, 12, 31)


def position_snapshot(
    spark: SparkSession,
    data_dir: str,
    as_of: date = POSITION_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish end-of-day positions and P&L as the ``positions`` table.

    Returns one row per instrument, traded or not, with net quantity, average cost of open lots, and
    realized and unrealized P&L. Lots are closed in LIFO order, and short positions are negative.
    """
    tables = read_tables(spark, data_dir, "instruments", "trades", "quotes")
    positions = valuation.position_snapshot(*tables, as_of)
    return Store(spark, out_dir).publish(positions=positions).read("positions")


def position_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's running position, showing when it became long, short or flat.

    Returns one row per valid trade, sequenced by trade date and id regardless of booking time.
    """
    return ledger.running_positions(read_table(spark, data_dir, "trades"))


def lifo_open_lots(
    spark: SparkSession, data_dir: str, as_of: date = POSITION_DATE
) -> DataFrame:
    """Break each position down into its open long or short lots under LIFO.

    Returns one row per trade with open quantity at end of day. Lots sum to the instrument's position.
    """
    return ledger.open_lots(read_table(spark, data_dir, "trades"), as_of)


def lifo_matches(
    spark: SparkSession, data_dir: str, as_of: date = POSITION_DATE
) -> DataFrame:
    """Match closing trades to lots in LIFO order, as an audit trail for realized P&L.

    Returns one row per match with quantity, days held and P&L. A trade that reverses a position
    closes all open lots and opens a new lot with the remaining quantity.
    """
    return matching.lifo_matches(read_table(spark, data_dir, "trades"), as_of)


def pnl_realized_by_trade(
    spark: SparkSession, data_dir: str, as_of: date = POSITION_DATE
) -> DataFrame:
    """Compute realized P&L by trade for each instrument.

    Returns one row per trade that reduces a position, with its P&L and the instrument's running total.
    """
    return matching.realized_by_trade(read_table(spark, data_dir, "trades"), as_of)


def position_month_end_history(
    spark: SparkSession, data_dir: str, through: date = HISTORY_END
) -> DataFrame:
    """Compute month-end position snapshots in a single pass over the ledger.

    Returns one row per instrument and month since its first trade, using trades and quotes to date.
    """
    return valuation.month_end_history(
        *read_tables(spark, data_dir, "trades", "quotes"), through
    )


def portfolio_daily_pnl(
    spark: SparkSession,
    data_dir: str,
    first: date = HISTORY_START,
    last: date = HISTORY_END,
) -> DataFrame:
    """Compute the portfolio's exposure and total P&L for each calendar day.

    Positions are valued at their last known quote. Those with no quote yet are not valued and are
    counted in ``unpriced``.
    """
    trades, quotes = read_tables(spark, data_dir, "trades", "quotes")
    return valuation.daily_pnl(trades, quotes, Period(first, last))


def position_roll_forward(
    spark: SparkSession,
    data_dir: str,
    as_of: date = POSITION_DATE,
    first_close: date = date(2021, 3, 31),
    out_dir: str | None = None,
) -> DataFrame:
    """Roll the stored close forward to ``as_of`` without reprocessing the full ledger.

    Instruments resume from their stored lots unless a late booking changed their history. An empty
    store starts from ``first_close``, as known on that date. Returns one row per traded instrument.
    """
    trades = read_table(spark, data_dir, "trades")
    return closes.advance_close(Store(spark, out_dir), trades, first_close, as_of)


def quotes_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join trades to quotes, to compare execution prices with market prices.

    Returns one row per trade id, valid or not, with the latest quote as of the trade date, or nulls.
    """
    return prices.join_quotes_asof(*read_tables(spark, data_dir, "trades", "quotes"))


def quotes_fill_forward(
    spark: SparkSession, data_dir: str, through: date = HISTORY_END
) -> DataFrame:
    """Forward-fill sparse quotes into a daily price series that supports equi-joins on date.

    Returns one row per instrument and calendar day since its first quote, with the source quote date.
    """
    return prices.fill_forward(read_table(spark, data_dir, "quotes"), through)


def quotes_upsert(
    spark: SparkSession,
    data_dir: str,
    booked_from: date = date(2021, 1, 1),
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert quotes booked on or after ``booked_from`` into the stored ``quotes`` table.

    An empty store is initialized with the quotes booked earlier, and the result shows how each
    price differs from that initial load. Only monthly partitions with inserts or updates are
    rewritten, so the merge is idempotent.
    """
    quotes = read_table(spark, data_dir, "quotes")
    is_recent = col("booked_at") >= start_of_day(booked_from)
    store = Store(spark, out_dir)
    table = PartitionOverwriteTable(store, "quotes", month_partition_expr("quote_date"))
    if not store.last_with("quotes"):
        initial_quotes = prices.deduplicate_quotes(quotes.filter(~is_recent))
        with store.commit("load") as commit:
            table.overwrite(
                commit, [], initial_quotes.withColumn("first_price", col("price"))
            )
    batch = prices.filter_valid_quotes(quotes.filter(is_recent))
    with store.commit("merge") as commit:
        existing_quotes = table.read(table.partitions_of(batch))
        table.upsert(
            commit, prices.get_quote_upserts(existing_quotes, batch), prices.QUOTE_KEY
        )
    return prices.classify_merge_actions(table.read())
