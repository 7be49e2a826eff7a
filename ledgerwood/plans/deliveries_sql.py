"""DuckDB SQL equivalents of the delivery jobs, over views named after the tables."""

from ledgerwood.plans.portfolio_sql import POSITION_SNAPSHOT, VALID_TRADE


def _build_close_query(delivery: int, booked_before: str) -> str:
    return f"""(
    WITH instruments AS (
        FROM main.instruments WHERE (length(code) > 12 OR length(name) > 30) IS NOT TRUE
    ), quotes AS (FROM main.quotes WHERE booked_at < TIMESTAMP '{booked_before}'),
    trades AS (FROM main.trades WHERE booked_at < TIMESTAMP '{booked_before}'),
    tallies AS (
        SELECT instrument_id, count(*) AS delivered,
               count(DISTINCT trade_id) FILTER ({VALID_TRADE}) AS admitted
        FROM trades GROUP BY ALL
    )
    SELECT {delivery} AS delivery, instrument_id, coalesce(admitted, 0) AS stored_trades,
           coalesce(delivered - admitted, 0) AS refused_trades, qty, avg_cost, realized, unrealized
    FROM ({POSITION_SNAPSHOT}) LEFT JOIN tallies USING (instrument_id)
    )"""


PORTFOLIO_CLOSE_FROM_EXTRACTS = f"{_build_close_query(1, '2021-07-01')} UNION ALL {_build_close_query(2, 'infinity')}"
