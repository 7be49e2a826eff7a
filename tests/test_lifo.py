"""Check LIFO results against a worked example and a stack-based reference implementation."""

from datetime import date, datetime, timedelta
from random import Random

import pytest

from ledgerwood.operators.portfolio import ledger, matching, valuation
from tests.support.tables import Rows, assert_same_rows, make_df

FUTURE_DATE = date(2030, 1, 1)
# (day of March, signed quantity, price): go long, reduce, flip to short, then partly cover.
EXAMPLE_TRADES = [
    (1, 10, 5),
    (2, 15, 6),
    (3, 5, 4),
    (4, -17, 7),
    (5, -20, 6),
    (6, -10, 7),
    (10, 15, 8),
]


def make_trade(
    trade_id: int, instrument_id: int, trade_date: date, signed_qty: int, price: float
) -> dict:
    return {
        "trade_id": trade_id,
        "instrument_id": instrument_id,
        "trade_date": trade_date,
        "side": "B" if signed_qty > 0 else "S",
        "qty": abs(signed_qty),
        "price": float(price),
    }


@pytest.fixture(scope="module")
def worked(spark):
    rows = [
        make_trade(n, 1, date(2021, 3, day), *qty_and_price)
        for n, (day, *qty_and_price) in enumerate(EXAMPLE_TRADES)
    ]
    return make_df(spark, "trades", rows)


@pytest.mark.parametrize(
    ("day", "expected"), [(4, (13, 68 / 13, 27.0, None)), (11, (-2, 6.0, 17.0, -6.0))]
)
def test_position_snapshot_matches_worked_example(spark, worked, day, expected):
    quote = {"instrument_id": 1, "quote_date": date(2021, 3, 11), "price": 9.0}
    snapshot = valuation.position_snapshot(
        make_df(spark, "instruments", [{"instrument_id": 1}, {"instrument_id": 2}]),
        worked,
        make_df(spark, "quotes", [quote | {"booked_at": datetime(2021, 3, 11)}]),
        date(2021, 3, day),
    )
    assert sorted(map(tuple, snapshot.collect())) == [
        (1, *expected),
        (2, 0, None, 0.0, 0.0),
    ]


def test_realized_profit_per_trade_matches_worked_example(worked):
    closing_trades = (
        matching.realized_by_trade(worked, FUTURE_DATE).orderBy("trade_id").collect()
    )
    assert [row[3:] for row in closing_trades] == [
        (17, 27.0, 27.0),
        (13, 10.0, 37.0),
        (15, -20.0, 17.0),
    ]


def compute_reference_matches(trades: Rows) -> tuple[Rows, Rows]:
    """Return LIFO matches and open lots using a ``[trade, quantity]`` stack per instrument."""
    stacks, matches = {}, []
    for trade in sorted(trades, key=lambda row: (row["trade_date"], row["trade_id"])):
        stack, remaining_qty = (
            stacks.setdefault(trade["instrument_id"], []),
            trade["qty"],
        )
        while remaining_qty and stack and stack[-1][0]["side"] != trade["side"]:
            open_trade, open_qty = stack.pop()
            matched_qty = min(remaining_qty, open_qty)
            remaining_qty -= matched_qty
            stack += (
                [[open_trade, open_qty - matched_qty]] if open_qty > matched_qty else []
            )
            prices = {
                open_trade["side"]: open_trade["price"],
                trade["side"]: trade["price"],
            }
            matches.append(
                {
                    "close_trade_id": trade["trade_id"],
                    "open_trade_id": open_trade["trade_id"],
                    "instrument_id": trade["instrument_id"],
                    "lot_side": open_trade["side"],
                    "matched_qty": matched_qty,
                    "days_held": (trade["trade_date"] - open_trade["trade_date"]).days,
                    "profit": matched_qty * (prices["S"] - prices["B"]),
                }
            )
        stack += [[trade, remaining_qty]] if remaining_qty else []
    lots = [
        {
            "trade_id": open_trade["trade_id"],
            "open_qty": open_qty if open_trade["side"] == "B" else -open_qty,
        }
        for stack in stacks.values()
        for open_trade, open_qty in stack
    ]
    return matches, lots


QUANTITY_PATTERNS = {
    "wandering": lambda n, rng: rng.choice([-9, -3, -1, 1, 3, 9]),
    "mountain": lambda n, rng: rng.randint(1, 9) * (1 if n < 2000 else -1),
    "climb_and_crash": lambda n, rng: (
        -6000 if n % 1500 == 1499 else rng.choice([-2, 3, 7])
    ),
}


@pytest.mark.parametrize("shape", QUANTITY_PATTERNS)
def test_skewed_instrument_is_matched_across_slices(spark, shape):
    rng = Random(2)
    rows = [
        make_trade(
            n,
            1 if n % 10 else rng.randint(2, 9),
            date(2020, 1, 1) + timedelta(n // 700),
            QUANTITY_PATTERNS[shape](n, rng),
            rng.randint(1, 99),
        )
        for n in range(4500)
    ]
    expected_matches, expected_lots = compute_reference_matches(rows)
    trades = make_df(spark, "trades", rows + rows[:50])
    assert_same_rows(matching.lifo_matches(trades, FUTURE_DATE), expected_matches)
    assert_same_rows(
        ledger.open_lots(trades, FUTURE_DATE).select("trade_id", "open_qty"),
        expected_lots,
    )
