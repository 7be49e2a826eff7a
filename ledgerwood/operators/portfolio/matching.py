"""Match closing trades to open lots in LIFO order.

No task has to process all trades of a skewed instrument. The same matching step, vectorized over
arrays of stack depths, runs at three levels:

1. Within each slice of the ledger. A non-skewed instrument has one slice and needs only this level.
2. Across a skewed instrument's slices, each reduced to one net trade. This finds the opening and
   closing slice of each band (depth range) of the stack.
3. Within each band, on the shares left unmatched by the first level, from at most two slices.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    datediff,
    expr,
    greatest,
    isnull,
    least,
    when,
)

from ledgerwood.functions.money import round_to_four_decimals
from ledgerwood.operators.folds import map_sorted_groups
from ledgerwood.operators.portfolio.ledger import (
    INSTRUMENT_KEY,
    LEDGER_ORDER,
    build_ledger_entries,
    with_positions,
)
from ledgerwood.operators.running import SLICE, with_running_aggregates, total
from ledgerwood.sources.scratch import stage, stage_and_count

_LAYER_SCHEMA = """
    instrument_id BIGINT, part INT, low BIGINT, high BIGINT,
    open_id BIGINT, open_day DATE, open_price DOUBLE, open_sign INT,
    close_id BIGINT, close_day DATE, close_price DOUBLE, close_sign INT
"""
_PARTITION_KEYS = ("instrument_id", "part")
_TRADE_FIELDS = ("id", "day", "price", "sign")
_NO_MOVE = -1


def _next_at_or_below(
    floors: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each index, return the next with an equal or lower floor, and the minimum floor between.

    Uses vectorized binary lifting over a sparse table of range minimums. The last floor must be
    the lowest.
    """
    sparse_table = {1: floors}
    while (length := max(sparse_table)) < len(floors):
        sparse_table[2 * length] = np.minimum(
            sparse_table[length], np.roll(sparse_table[length], -length)
        )
    thresholds = floors[indices]
    next_idx = indices + 1
    min_between = np.full(len(indices), np.iinfo(np.int64).max)
    for length, range_mins in reversed(sparse_table.items()):
        min_ahead = range_mins[next_idx]
        can_skip = min_ahead > thresholds
        min_between = np.where(
            can_skip, np.minimum(min_between, min_ahead), min_between
        )
        next_idx += length * can_skip
    return next_idx, min_between


def _match_stack_layers(moves: pa.Table, starts: list[int]) -> pa.Table:
    """Return each stack's layers ``(low, high]`` with their opening and closing trades.

    ``starts`` holds the offset of each stack in ``moves``. A layer starts either at its opening
    trade's floor, staying open until a later trade reaches that floor, or at its closing trade's
    floor, within the most recent lot that began lower.
    """
    # Pad both ends of each stack with a sentinel that is lower than every floor.
    boundaries = [*starts, len(moves)]
    move_idx = np.insert(np.arange(len(moves)), boundaries, _NO_MOVE)
    prior_depths, floors, depths = (
        np.insert(moves[name].to_numpy(), boundaries, -1)
        for name in ("prior_depth", "floor", "depth")
    )
    opening = np.flatnonzero(depths > floors)
    closing = np.flatnonzero(prior_depths > floors)
    full_close_idx, min_floor_after = _next_at_or_below(floors, opening)
    reversed_idx = np.arange(len(floors))[::-1]
    reversed_lot_idx, min_floor_before = _next_at_or_below(
        floors[reversed_idx], reversed_idx[closing]
    )
    lot_idx = reversed_idx[reversed_lot_idx]
    is_partial_close = floors[lot_idx] < floors[closing]

    base_layers = [
        opening,
        full_close_idx,
        floors[opening],
        np.minimum(depths[opening], min_floor_after),
    ]
    partial_layers = [
        lot_idx,
        closing,
        floors[closing],
        np.minimum(prior_depths[closing], min_floor_before),
    ]
    open_idx, close_idx, low, high = np.hstack(
        [base_layers, np.compress(is_partial_close, partial_layers, axis=1)]
    )
    open_idx, close_idx = move_idx[open_idx], move_idx[close_idx]
    layers = {
        name: moves[name].take(np.maximum(open_idx, close_idx))
        for name in _PARTITION_KEYS
    }
    layers |= {"low": low, "high": high}
    for prefix, row_idx in (("open", open_idx), ("close", close_idx)):
        nullable_idx = pa.array(row_idx, mask=row_idx == _NO_MOVE)
        layers |= {
            f"{prefix}_{name}": moves[name].take(nullable_idx) for name in _TRADE_FIELDS
        }
    return pa.table(layers)


def _compute_layers(moves: DataFrame, *extra_keys: str) -> DataFrame:
    return map_sorted_groups(
        moves,
        [*_PARTITION_KEYS, *extra_keys],
        ["day", "id"],
        _match_stack_layers,
        _LAYER_SCHEMA,
    )


def _match_across_slices(unmatched: DataFrame) -> DataFrame:
    """Match layers opened in one slice to their closing trades, if any, in later slices."""
    is_opening = col("opens")
    unmatched = unmatched.select(
        "instrument_id",
        "part",
        "low",
        "high",
        isnull("close_id").alias("opens"),
        *(
            coalesce(f"open_{name}", f"close_{name}").alias(name)
            for name in _TRADE_FIELDS
        ),
    )
    net_moves = (
        unmatched.groupBy("instrument_id", col("part").cast("long").alias("id"))
        .agg(
            coalesce(F.max(when(~is_opening, col("high"))), F.min("low")).alias(
                "prior_depth"
            ),
            F.min("low").alias("floor"),
            coalesce(F.max(when(is_opening, col("high"))), F.min("low")).alias("depth"),
        )
        .selectExpr("*", "0 AS part", "DATE(NULL) AS day", "0D AS price", "0 AS sign")
    )
    band_endpoints = _compute_layers(net_moves).selectExpr(
        "instrument_id",
        "open_id AS opened_in",
        "low AS band_low",
        "high AS band_high",
        "stack(2, true, INT(open_id), false, INT(close_id)) AS (opens, part)",
    )
    # Safe to broadcast: each slice adds at most two bands, and the number of slices is capped.
    band_moves = (
        unmatched.join(broadcast(band_endpoints), ["instrument_id", "part", "opens"])
        .filter("low < band_high AND high > band_low")
        .withColumns(
            {"low": greatest("low", "band_low"), "high": least("high", "band_high")}
        )
        .selectExpr(
            "instrument_id",
            "INT(opened_in) AS part",
            "band_low",
            "IF(opens, low, high) AS prior_depth",
            "low AS floor",
            "IF(opens, high, low) AS depth",
            *_TRADE_FIELDS,
        )
    )
    return _compute_layers(band_moves, "band_low")


def compute_holdings(trades: DataFrame, as_of: date) -> DataFrame:
    """Return one row per holding: shares with the same opening trade and closing trade, if any.

    ``held_qty`` is negative for a short holding. The closing columns and ``profit`` are null while
    the holding is open.
    """
    moves = with_positions(stage(build_ledger_entries(trades, as_of))).selectExpr(
        "instrument_id",
        f"{SLICE} AS part",
        "prior_depth",
        "floor",
        "depth",
        "trade_id AS id",
        "trade_date AS day",
        "price",
        "INT(signum(signed_qty)) AS sign",
    )
    is_unmatched = expr("part IS NOT NULL AND (open_id IS NULL OR close_id IS NULL)")
    layers, unmatched_count = stage_and_count(_compute_layers(moves), is_unmatched)
    if unmatched_count:
        layers = layers.filter(~is_unmatched).unionByName(
            _match_across_slices(layers.filter(is_unmatched))
        )
    return layers.selectExpr(
        "instrument_id",
        "(high - low) * open_sign AS held_qty",
        "open_id AS open_trade_id",
        "open_day AS open_date",
        "open_price",
        "close_id AS close_trade_id",
        "close_day AS close_date",
        "(high - low) * open_sign * (close_price - open_price) AS profit",
    )


def lifo_matches(trades: DataFrame, as_of: date) -> DataFrame:
    """Return one row per closing trade and matched lot, with quantity, days held and profit."""
    return (
        compute_holdings(trades, as_of)
        .filter("close_trade_id IS NOT NULL")
        .select(
            "close_trade_id",
            "open_trade_id",
            "instrument_id",
            when(col("held_qty") > 0, "B").otherwise("S").alias("lot_side"),
            F.abs("held_qty").alias("matched_qty"),
            datediff("close_date", "open_date").alias("days_held"),
            round_to_four_decimals("profit").alias("profit"),
        )
    )


def realized_by_trade(trades: DataFrame, as_of: date) -> DataFrame:
    """Return the realized profit of each closing trade, and its running total per instrument."""
    closing_trades = stage(
        compute_holdings(trades, as_of)
        .filter("close_trade_id IS NOT NULL")
        .withColumnsRenamed({"close_trade_id": "trade_id", "close_date": "trade_date"})
        .groupBy("trade_id", "instrument_id", "trade_date")
        .agg(
            F.sum(F.abs("held_qty")).alias("closed_qty"),
            F.sum("profit").alias("realized"),
        )
    )
    totals = with_running_aggregates(
        closing_trades,
        INSTRUMENT_KEY,
        LEDGER_ORDER,
        {"realized_total": total("realized")},
    )
    rounded_profits = {
        name: round_to_four_decimals(name) for name in ("realized", "realized_total")
    }
    return totals.withColumns(rounded_profits)
