"""Expected results of the portfolio jobs, as DuckDB SQL over views named after the tables.

Lot matching compares every opening trade with every later trade of the same instrument. This is
quadratic and only intended for validating small ledgers.
"""

VALID_TRADE = """instrument_id IS NOT NULL AND trade_date IS NOT NULL AND side IN ('B', 'S')
    AND qty > 0 AND price > 0 AND isfinite(price)"""

VALID_QUOTE = """instrument_id IS NOT NULL AND quote_date IS NOT NULL
    AND price > 0 AND isfinite(price)"""

_IS_LATEST_QUOTE = """row_number() OVER (
    PARTITION BY instrument_id, quote_date ORDER BY booked_at DESC, price DESC) = 1"""

_PRICES_CTE = f"prices AS (FROM quotes WHERE {VALID_QUOTE} QUALIFY {_IS_LATEST_QUOTE})"


def build_lifo_ctes(as_of_date: str) -> str:
    """Build the ledger, match, lot and position CTEs for trades on or before ``as_of_date``."""
    return f"""
    ledger AS (
        SELECT *, if(side = 'B', 1, -1) AS direction, qty * direction AS signed_qty,
               sum(if(side = 'B', qty, -qty)) OVER so_far::BIGINT AS net_qty,
               row_number() OVER so_far AS place
        FROM (SELECT DISTINCT * FROM trades WHERE {VALID_TRADE} AND trade_date <= DATE '{as_of_date}')
        WINDOW so_far AS (PARTITION BY instrument_id ORDER BY trade_date, trade_id)
    ), openings AS (
        SELECT *, net_qty * direction AS top, greatest(top - qty, 0) AS base
        FROM ledger WHERE net_qty * direction > 0
    ), left_after AS (
        SELECT o.instrument_id, o.trade_id AS open_trade_id, c.trade_id AS close_trade_id,
               o.side AS lot_side, o.trade_date AS open_date, c.trade_date AS close_date, c.place,
               o.top - o.base AS opened, (c.price - o.price) * o.direction AS gain,
               greatest(0, least(o.top, min(c.net_qty * o.direction)
                   OVER (PARTITION BY o.trade_id ORDER BY c.place)) - o.base) AS remaining
        FROM openings o
        JOIN ledger c ON c.instrument_id = o.instrument_id AND c.direction = -o.direction
         AND c.place > o.place AND c.net_qty * o.direction < o.top
         AND (c.net_qty - c.signed_qty) * o.direction > o.base
    ), matches AS (
        SELECT *, lag(remaining, 1, opened) OVER (PARTITION BY open_trade_id ORDER BY place)
                  - remaining AS matched_qty
        FROM left_after QUALIFY matched_qty > 0
    ), lots AS (
        SELECT trade_id, instrument_id, trade_date, price,
               (direction * (top - base - coalesce(
                   (SELECT sum(matched_qty) FROM matches WHERE open_trade_id = trade_id), 0
               )))::BIGINT AS open_qty
        FROM openings
    ), positions AS (
        SELECT instrument_id, qty, cost / nullif(qty, 0) AS avg_cost,
               round(coalesce(profit, 0), 4) AS realized
        FROM (SELECT instrument_id, sum(open_qty)::BIGINT AS qty, sum(open_qty * price) AS cost
              FROM lots GROUP BY ALL)
        LEFT JOIN (SELECT instrument_id, sum(matched_qty * gain) AS profit
                   FROM matches GROUP BY ALL) USING (instrument_id)
    )"""


POSITION_SNAPSHOT = f"""
WITH {build_lifo_ctes("2021-06-30")}, {_PRICES_CTE},
marks AS (
    SELECT instrument_id, arg_max(price, quote_date) AS market
    FROM prices WHERE quote_date <= DATE '2021-06-30' GROUP BY ALL
)
SELECT instrument_id, coalesce(p.qty, 0) AS qty, avg_cost, coalesce(realized, 0) AS realized,
       if(p.qty <> 0, round((market - avg_cost) * p.qty, 4), 0) AS unrealized
FROM instruments LEFT JOIN positions p USING (instrument_id) LEFT JOIN marks USING (instrument_id)
"""

POSITION_RUNNING = f"""
WITH {build_lifo_ctes("infinity")}
SELECT trade_id, instrument_id, trade_date, signed_qty, net_qty,
       CASE sign(net_qty) WHEN 1 THEN 'long' WHEN -1 THEN 'short' ELSE 'flat' END AS stance
FROM ledger
"""

LIFO_OPEN_LOTS = f"WITH {build_lifo_ctes('2021-06-30')} FROM lots WHERE open_qty <> 0"

LIFO_MATCHES = f"""
WITH {build_lifo_ctes("2021-06-30")}
SELECT close_trade_id, open_trade_id, instrument_id, lot_side, matched_qty,
       (close_date - open_date)::INT AS days_held, round(matched_qty * gain, 4) AS profit
FROM matches
"""

PNL_REALIZED_BY_TRADE = f"""
WITH {build_lifo_ctes("2021-06-30")}
SELECT close_trade_id AS trade_id, instrument_id, close_date AS trade_date,
       sum(matched_qty)::BIGINT AS closed_qty, round(sum(matched_qty * gain), 4) AS realized,
       round(sum(sum(matched_qty * gain)) OVER (PARTITION BY instrument_id ORDER BY place), 4)
           AS realized_total
FROM matches GROUP BY close_trade_id, instrument_id, close_date, place
"""

POSITION_ROLL_FORWARD = f"""
WITH {build_lifo_ctes("2021-06-30")},
earlier AS (
    SELECT instrument_id, sum(signed_qty) FILTER (booked_at < DATE '2021-04-01') AS prior_qty,
           bool_or(booked_at >= DATE '2021-04-01') AS restated
    FROM ledger WHERE trade_date < DATE '2021-04-01' GROUP BY ALL
)
SELECT instrument_id, coalesce(prior_qty, 0)::BIGINT AS prior_qty, qty, avg_cost, realized,
       restated IS TRUE AS restated
FROM positions LEFT JOIN earlier USING (instrument_id)
"""

POSITION_MONTH_END_HISTORY = f"""
WITH {build_lifo_ctes("2021-12-31")}, {_PRICES_CTE},
lot_months AS (
    SELECT *, last_day(unnest(generate_series(
        date_trunc('month', trade_date), DATE '2021-12-01', INTERVAL 1 MONTH))) AS month_end
    FROM openings
), held AS (
    SELECT l.instrument_id, month_end, trade_id, price, sum(matched_qty * gain) AS profit,
           any_value(direction) * (any_value(top - base) - coalesce(sum(matched_qty), 0)) AS held
    FROM lot_months l LEFT JOIN matches ON open_trade_id = trade_id AND close_date <= month_end
    GROUP BY 1, 2, 3, 4
), monthly AS (
    SELECT instrument_id, month_end, sum(held)::BIGINT AS qty,
           sum(held * price) / nullif(sum(held), 0) AS avg_cost,
           round(coalesce(sum(profit), 0), 4) AS realized
    FROM held GROUP BY ALL
)
SELECT m.*, if(qty = 0, 0, round((price - avg_cost) * qty, 4)) AS unrealized
FROM monthly m
ASOF LEFT JOIN prices p ON m.instrument_id = p.instrument_id AND month_end >= quote_date
"""

PORTFOLIO_DAILY_PNL = f"""
WITH {build_lifo_ctes("2021-12-31")}, {_PRICES_CTE},
days AS (SELECT DATE '2019-01-01' + range::INT AS value_date FROM range(1096)),
held AS (
    SELECT value_date, instrument_id, sum(signed_qty) AS qty, sum(signed_qty * price) AS paid
    FROM days JOIN ledger ON trade_date <= value_date GROUP BY ALL
), valued AS (
    SELECT h.*, if(qty = 0, 0, qty * price) AS worth
    FROM held h
    ASOF LEFT JOIN prices p ON h.instrument_id = p.instrument_id AND value_date >= quote_date
)
SELECT value_date, count(qty) - count(worth) FILTER (qty IS NOT NULL) AS unpriced,
       round(coalesce(sum(worth) FILTER (qty > 0), 0), 4) AS long_value,
       round(coalesce(sum(worth) FILTER (qty < 0), 0), 4) AS short_value,
       round(coalesce(sum(worth - paid), 0), 4) AS total_pnl
FROM days LEFT JOIN valued USING (value_date) GROUP BY ALL
"""

QUOTES_ASOF = f"""
WITH {_PRICES_CTE}
SELECT t.*, quote_date, price AS market_price
FROM (SELECT DISTINCT trade_id, instrument_id, trade_date FROM trades) t
ASOF LEFT JOIN prices p ON t.instrument_id = p.instrument_id AND trade_date >= quote_date
"""

QUOTES_FILL_FORWARD = f"""
WITH {_PRICES_CTE},
days AS (
    SELECT instrument_id,
           unnest(generate_series(min(quote_date), DATE '2021-12-31', INTERVAL 1 DAY))::DATE
               AS price_date
    FROM prices GROUP BY instrument_id
)
SELECT d.*, quote_date, price
FROM days d ASOF JOIN prices p ON d.instrument_id = p.instrument_id AND price_date >= quote_date
"""

QUOTES_UPSERT = f"""
WITH {_PRICES_CTE},
first_load AS (
    FROM quotes WHERE {VALID_QUOTE} AND booked_at < DATE '2021-01-01' QUALIFY {_IS_LATEST_QUOTE}
)
SELECT p.*, CASE WHEN f.price IS NULL THEN 'inserted' WHEN f.price <> p.price THEN 'updated'
                 ELSE 'kept' END AS merge_action
FROM prices p LEFT JOIN first_load f USING (instrument_id, quote_date)
"""
