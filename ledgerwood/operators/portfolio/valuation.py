"""Mark-to-market valuation: point-in-time snapshots, month-end history and daily P&L."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    last,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from ledgerwood.functions.dates import (
    Period,
    explode_date_range,
    month_end,
    month_index,
)
from ledgerwood.functions.money import coalesce_zero, round_to_four_decimals
from ledgerwood.operators.joins import union_all
from ledgerwood.operators.portfolio.ledger import (
    build_ledger_entries,
    net_positions,
    with_open_qty,
)
from ledgerwood.operators.portfolio.matching import compute_holdings
from ledgerwood.operators.portfolio.quotes import get_closing_prices, expand_to_daily
from ledgerwood.sources.scratch import stage


def _mark_to_market_columns() -> list[Column]:
    qty = coalesce_zero("qty")
    gain = (col("market_price") - col("avg_cost")) * qty
    return [
        qty.alias("qty"),
        col("avg_cost"),
        round_to_four_decimals(coalesce_zero("realized")).alias("realized"),
        when(qty == 0, 0.0).otherwise(round_to_four_decimals(gain)).alias("unrealized"),
    ]


def _cumulative_window(period_col: str) -> WindowSpec:
    """Return a cumulative window per instrument, bounded by the number of days or months."""
    window = Window.partitionBy("instrument_id").orderBy(period_col)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def position_snapshot(
    instruments: DataFrame, trades: DataFrame, quotes: DataFrame, as_of: date
) -> DataFrame:
    """Return each instrument's quantity, average cost and P&L at the end of ``as_of``.

    ``avg_cost`` is null for a flat position. ``unrealized`` is null for an open one with no quote.
    """
    positions = net_positions(with_open_qty(stage(build_ledger_entries(trades, as_of))))
    return (
        instruments.join(positions, "instrument_id", "left")
        .join(get_closing_prices(quotes, as_of), "instrument_id", "left")
        .select("instrument_id", *_mark_to_market_columns())
    )


def month_end_history(
    trades: DataFrame, quotes: DataFrame, end_date: date
) -> DataFrame:
    """Return a snapshot of each traded instrument at every month end since its first trade.

    Lot matching runs once. Each holding then counts as an open lot from its opening month, and as
    realized profit from its closing month.
    """
    holdings = (
        compute_holdings(trades, end_date)
        .groupBy(
            "instrument_id",
            month_index("open_date").alias("opened"),
            month_index("close_date").alias("closed"),
        )
        .agg(
            F.sum("held_qty").alias("held_qty"),
            F.sum(col("held_qty") * col("open_price")).alias("cost"),
            F.sum("profit").alias("profit"),
        )
    )
    last_month = month_index(lit(end_date))
    # Extend an instrument's earliest holdings to the last month so that flat months also get a row.
    is_first = col("opened") == F.min("opened").over(
        Window.partitionBy("instrument_id")
    )
    holdings = holdings.withColumn(
        "until", when(is_first, last_month).otherwise(least("closed", last_month))
    )
    holdings = holdings.withColumn("month", explode(sequence("opened", "until")))
    prices = get_closing_prices(
        quotes, end_date, month_index("quote_date").alias("month")
    )

    def sum_open_lots(name: str) -> Column:
        return F.sum(when(col("closed") <= col("month"), 0).otherwise(col(name)))

    return (
        union_all([holdings, prices])
        .groupBy("instrument_id", "month")
        .agg(
            sum_open_lots("held_qty").alias("qty"),
            try_divide(sum_open_lots("cost"), sum_open_lots("held_qty")).alias(
                "avg_cost"
            ),
            expr("sum(profit) FILTER (WHERE closed = month) AS realized"),
            F.max("market_price").alias("market_price"),
        )
        .withColumn("realized", F.sum("realized").over(_cumulative_window("month")))
        .withColumn(
            "market_price", last("market_price", True).over(_cumulative_window("month"))
        )
        .withColumn("month_end", month_end(col("month")))
        .filter(isnotnull("qty") & (col("month_end") <= end_date))
        .select("instrument_id", "month_end", *_mark_to_market_columns())
    )


def daily_pnl(trades: DataFrame, quotes: DataFrame, period: Period) -> DataFrame:
    """Return the portfolio's long value, short value and total P&L for each day of ``period``.

    Total P&L is market value minus net cash paid, so it is independent of the lot matching
    method. An open position without a quote is counted as unpriced and excluded from the sums.
    """

    def clamp_to_period_start(column: str) -> Column:
        return greatest(col(column), lit(period.first)).alias("day")

    flows = build_ledger_entries(trades, period.last).select(
        "instrument_id",
        clamp_to_period_start("trade_date"),
        col("signed_qty").alias("qty"),
        (col("signed_qty") * col("price")).alias("paid"),
    )
    states = (
        union_all(
            [
                flows,
                get_closing_prices(
                    quotes, period.last, clamp_to_period_start("quote_date")
                ),
            ]
        )
        .groupBy("instrument_id", "day")
        .agg(
            F.sum(F.sum("qty")).over(_cumulative_window("day")).alias("qty"),
            F.sum(F.sum("paid")).over(_cumulative_window("day")).alias("paid"),
            last(F.max("market_price"), True)
            .over(_cumulative_window("day"))
            .alias("price"),
        )
    )
    calendar = trades.sparkSession.range(1, numPartitions=1).select(
        explode_date_range(lit(period.first), lit(period.last)).alias("value_date")
    )
    qty = col("qty")
    market_value = when(qty == 0, 0.0).otherwise(qty * col("price"))

    def sum_and_round(amount: Column) -> Column:
        return round_to_four_decimals(coalesce_zero(F.sum(amount)))

    return (
        union_all([expand_to_daily(states, "day", "value_date", period.last), calendar])
        .groupBy("value_date")
        .agg(
            count_if(qty.isNotNull() & market_value.isNull()).alias("unpriced"),
            sum_and_round(when(qty > 0, market_value)).alias("long_value"),
            sum_and_round(when(qty < 0, market_value)).alias("short_value"),
            sum_and_round(market_value - col("paid")).alias("total_pnl"),
        )
    )
