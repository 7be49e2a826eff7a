"""The trade ledger: trade validation, running positions and open lots.

A position is modeled as a LIFO stack of shares, long or short. A trade first reduces the stack to a
``floor`` and then grows it to its new ``depth``; only a trade that crosses zero does both. The part
of a lot below every later floor stays open, so open lots can be computed with two running
aggregates instead of a loop over trades.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    least,
    lit,
    signum,
    try_divide,
    when,
)

from ledgerwood.functions.money import is_valid_price, coalesce_zero
from ledgerwood.operators.running import (
    SLICE,
    accumulate_slices,
    lowest,
    build_slice_column,
    total,
)

INSTRUMENT_KEY = ["instrument_id"]
LEDGER_ORDER = ["trade_date", "trade_id"]
ENTRY_COLUMNS = ["trade_id", "instrument_id", "trade_date", "price", "signed_qty"]


def trade_validation_rules() -> dict[str, Column]:
    """Return the conditions a valid trade must meet, keyed by failure reason."""
    return {
        "no_instrument": isnotnull("instrument_id"),
        "no_date": isnotnull("trade_date"),
        "bad_side": col("side").isin("B", "S"),
        "bad_qty": col("qty") > 0,
        "bad_price": is_valid_price("price"),
    }


def is_valid_trade() -> Column:
    is_valid = lit(True)
    for condition in trade_validation_rules().values():
        is_valid &= condition
    return is_valid


def build_ledger_entries(trades: DataFrame, end_date: date | None = None) -> DataFrame:
    """Return deduplicated valid trades, with quantity positive for buys and negative for sells."""
    valid = trades.filter(is_valid_trade())
    if end_date:
        valid = valid.filter(col("trade_date") <= end_date)
    signed_qty = when(col("side") == "B", col("qty")).otherwise(-col("qty"))
    return valid.withColumn("signed_qty", signed_qty).select(*ENTRY_COLUMNS).distinct()


def with_positions(entries: DataFrame) -> DataFrame:
    """Add the running ``net_qty``, plus ``prior_depth``, ``floor``, ``depth`` and ``SLICE``."""
    sliced = entries.withColumn(
        SLICE, build_slice_column(entries, INSTRUMENT_KEY, LEDGER_ORDER)
    )
    qty_after = col("net_qty")
    qty_before = qty_after - col("signed_qty")
    same_side = signum(qty_before) == signum(qty_after)
    stack_columns = {
        "prior_depth": F.abs(qty_before),
        "floor": when(same_side, least(F.abs(qty_before), F.abs(qty_after))).otherwise(
            0
        ),
        "depth": F.abs(qty_after),
    }
    measures = {"net_qty": total("signed_qty")}
    return accumulate_slices(
        sliced, INSTRUMENT_KEY, LEDGER_ORDER, measures
    ).withColumns(stack_columns)


def with_open_qty(entries: DataFrame) -> DataFrame:
    """Add ``open_qty``, the signed quantity of each entry still open after the last entry.

    Also add ``closed_cash``, the cash flow of the closed quantity: proceeds, or cost if negative.
    """
    positions = accumulate_slices(
        with_positions(entries),
        INSTRUMENT_KEY,
        LEDGER_ORDER,
        {"later_floor": lowest("floor")},
        backward=True,
        inclusive=False,
    )
    abs_open_qty = greatest(least("depth", "later_floor") - col("floor"), lit(0))
    open_qty = when(col("signed_qty") > 0, abs_open_qty).otherwise(-abs_open_qty)
    cash = (open_qty - col("signed_qty")) * col("price")
    return positions.select(
        *entries.columns, open_qty.alias("open_qty"), cash.alias("closed_cash")
    )


def running_positions(trades: DataFrame) -> DataFrame:
    """Return the net quantity after each trade, and whether the position is long, short or flat."""
    net_qty = col("net_qty")
    side = when(net_qty > 0, "long").when(net_qty < 0, "short").otherwise("flat")
    return with_positions(build_ledger_entries(trades)).select(
        "trade_id",
        "instrument_id",
        "trade_date",
        "signed_qty",
        "net_qty",
        side.alias("stance"),
    )


def open_lots(trades: DataFrame, as_of: date) -> DataFrame:
    """Return the lots open at the end of ``as_of``; short lots have a negative ``open_qty``."""
    lots = with_open_qty(build_ledger_entries(trades, as_of)).filter("open_qty <> 0")
    return lots.select("trade_id", "instrument_id", "trade_date", "price", "open_qty")


def net_positions(entries: DataFrame) -> DataFrame:
    """Aggregate ``with_open_qty`` output to ``qty``, ``avg_cost`` and ``realized`` per instrument.

    Closed buys and closed sells cover the same shares, so their net cash is the realized profit.
    """
    qty = F.sum("open_qty")
    cost = F.sum(col("open_qty") * col("price"))
    return entries.groupBy("instrument_id").agg(
        coalesce_zero(qty).alias("qty"),
        try_divide(cost, qty).alias("avg_cost"),
        F.sum("closed_cash").alias("realized"),
    )
