"""Market prices: quote deduplication, batch upserts and as-of lookups."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    struct,
)

from ledgerwood.functions.dates import explode_date_range
from ledgerwood.functions.money import is_valid_price
from ledgerwood.functions.verdicts import first_matching_rule
from ledgerwood.operators.timeline import join_asof

QUOTE_KEY = ["instrument_id", "quote_date"]


def is_valid_quote() -> Column:
    return (
        isnotnull("instrument_id") & isnotnull("quote_date") & is_valid_price("price")
    )


def filter_valid_quotes(quotes: DataFrame, end_date: date | None = None) -> DataFrame:
    valid = quotes.filter(is_valid_quote())
    return valid.filter(col("quote_date") <= end_date) if end_date else valid


def deduplicate_quotes(quotes: DataFrame, end_date: date | None = None) -> DataFrame:
    """Keep the latest booked valid quote per instrument and date; break ties by highest price."""
    return (
        filter_valid_quotes(quotes, end_date)
        .groupBy(*QUOTE_KEY)
        .agg(F.max(struct("booked_at", "price")).alias("winner"))
        .select(*QUOTE_KEY, "winner.price", "winner.booked_at")
    )


def get_closing_prices(
    quotes: DataFrame, end_date: date, *periods: Column
) -> DataFrame:
    """Return the latest ``market_price`` per instrument, or per instrument and period."""
    return (
        filter_valid_quotes(quotes, end_date)
        .groupBy("instrument_id", *periods)
        .agg(
            F.max(struct("quote_date", "booked_at", "price"))["price"].alias(
                "market_price"
            )
        )
    )


def get_quote_upserts(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return ``batch`` quotes that are new or supersede ``stored``, with any ``first_price``."""
    existing = stored.select(
        *QUOTE_KEY, "first_price", struct("booked_at", "price").alias("held")
    )
    return (
        deduplicate_quotes(batch)
        .join(existing, QUOTE_KEY, "left")
        .filter(isnull("held") | (struct("booked_at", "price") > col("held")))
        .drop("held")
    )


def classify_merge_actions(stored: DataFrame) -> DataFrame:
    """Label each stored quote as inserted, updated or kept, based on its ``first_price``."""
    first_price = col("first_price")
    action = first_matching_rule(
        inserted=first_price.isNull(),
        updated=first_price != col("price"),
        otherwise="kept",
    )
    return stored.withColumn("merge_action", action).drop("first_price")


def join_quotes_asof(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join each distinct trade to the latest quote as of its trade date."""
    return join_asof(
        trades.select("trade_id", "instrument_id", "trade_date").distinct(),
        deduplicate_quotes(quotes).select(
            *QUOTE_KEY, col("price").alias("market_price")
        ),
        key="instrument_id",
        probe_id="trade_id",
        probe_time=col("trade_date"),
        version_time="quote_date",
    )


def expand_to_daily(
    states: DataFrame, start_col: str, output_col: str, end_date: date
) -> DataFrame:
    """Repeat each row daily from ``start_col`` until the instrument's next row or ``end_date``.

    ``states`` has one row per instrument and date, so the number of days bounds each window.
    """
    next_change = lead(start_col).over(
        Window.partitionBy("instrument_id").orderBy(start_col)
    )
    return (
        states.withColumn("_until", least(date_sub(next_change, 1), lit(end_date)))
        .withColumn(output_col, explode_date_range(col(start_col), col("_until")))
        .drop("_until")
    )


def fill_forward(quotes: DataFrame, end_date: date) -> DataFrame:
    """Forward-fill daily prices from each instrument's first quote through ``end_date``."""
    filled = expand_to_daily(
        deduplicate_quotes(quotes, end_date), "quote_date", "price_date", end_date
    )
    return filled.select("instrument_id", "price_date", "quote_date", "price")
