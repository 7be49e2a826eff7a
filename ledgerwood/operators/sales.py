"""Reports on clients, the firms that they work for and their orders."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    desc,
    isnotnull,
    lit,
    min_by,
    month,
    row_number,
    when,
    year,
)

from ledgerwood.functions.dates import Period
from ledgerwood.functions.money import exact_sum
from ledgerwood.functions.text import display_name
from ledgerwood.operators.joins import skew_join
from ledgerwood.operators.running import with_running_aggregates, total


def _sum_spending_by_person(purchases: DataFrame, period: Period | None) -> DataFrame:
    """Pre-aggregate purchases to one ``total`` per ``person_id`` to avoid join skew."""
    if period:
        purchases = purchases.filter(period.holds("ord_time"))
    per_person = purchases.groupBy(col("customer_id").alias("person_id"))
    return per_person.agg(exact_sum("amount", 4).alias("total"))


def _as_customers(persons: DataFrame, *columns: Column | str) -> DataFrame:
    return persons.select(col("person_id").alias("customer_id"), *columns)


def _rank_top_buyers(
    buyers: DataFrame, top_n: int, *tie_breakers: Column | str
) -> DataFrame:
    sort_columns = [desc("total"), *tie_breakers]
    rank = row_number().over(Window.orderBy(*sort_columns))
    return (
        buyers.orderBy(*sort_columns)
        .limit(top_n)
        .select(rank.alias("place"), *buyers.columns)
    )


def firm_client_name_count(persons: DataFrame) -> DataFrame:
    """Count the distinct first names of clients who work for a firm."""
    staff = persons.filter("firm_id IS NOT NULL")
    return staff.agg(count_distinct("first_name").alias("name_count"))


def greeting_counts(
    persons: DataFrame, recipient_filters: Mapping[str, Column]
) -> DataFrame:
    """Count the messages to send per holiday in one pass, given a filter on persons for each."""
    counts = persons.agg(
        *(
            count_if(condition).alias(holiday)
            for holiday, condition in recipient_filters.items()
        )
    )
    return counts.unpivot([], None, "holiday", "messages")


def client_order_list(persons: DataFrame, purchases: DataFrame) -> DataFrame:
    """Sum orders, grouped and sorted by name, firm and time. Same-named clients are combined."""
    firm_name = when(isnotnull("firm_id"), col("firm_name"))
    clients = _as_customers(
        persons, display_name().alias("person"), firm_name.alias("firm_name")
    )
    return (
        skew_join(purchases, clients, "customer_id")
        .groupBy("person", "firm_name", "ord_time")
        .agg(exact_sum("amount", 4).alias("sum_order"))
        .orderBy("person", asc_nulls_last("firm_name"), "ord_time")
    )


def birthday_discount_total(
    persons: DataFrame, purchases: DataFrame, period: Period, rate: Decimal
) -> DataFrame:
    """Return the unrounded total discount on birthday orders. 29 February matches only itself."""

    def month_day_key(column: str) -> Column:
        return (month(column) * 100 + dayofmonth(column)).alias("anniversary")

    orders = purchases.filter(period.holds("ord_time"))
    scale = 4 - min(rate.as_tuple().exponent, 0)
    return skew_join(
        orders.select("customer_id", month_day_key("ord_time"), "amount"),
        _as_customers(persons, month_day_key("birthday")),
        ["customer_id", "anniversary"],
    ).agg(
        (F.sum("amount") * lit(rate))
        .cast(f"decimal(38,{scale})")
        .alias("discount_total"),
        count("*").alias("order_count"),
    )


def firms_over_threshold(
    persons: DataFrame,
    purchases: DataFrame,
    threshold: Decimal | int,
    period: Period | None = None,
) -> DataFrame:
    """Return the firms, by name and address, whose staff's order total exceeds ``threshold``."""
    return (
        persons.filter("firm_id IS NOT NULL")
        .join(_sum_spending_by_person(purchases, period), "person_id")
        .groupBy("firm_name", "firm_address")
        .agg(exact_sum("total", 4).alias("total"))
        .filter(col("total") > threshold)
    )


def top_individual_buyers(
    persons: DataFrame, purchases: DataFrame, period: Period, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` clients without a firm, ranked by order total."""
    buyers = persons.filter("firm_id IS NULL").join(
        _sum_spending_by_person(purchases, period), "person_id"
    )
    named_buyers = buyers.select("person_id", display_name().alias("person"), "total")
    return _rank_top_buyers(named_buyers, top_n, "person", "person_id")


def top_buyers(
    persons: DataFrame, purchases: DataFrame, period: Period, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` buyers across firms (summed over their staff) and individual clients."""
    is_employed = isnotnull("firm_id")
    buyer_name = when(is_employed, col("firm_name")).otherwise(display_name())
    buyers = (
        persons.join(_sum_spending_by_person(purchases, period), "person_id", "left")
        .groupBy(
            when(is_employed, "firm").otherwise("person").alias("buyer_kind"),
            coalesce("firm_id", "person_id").alias("buyer_id"),
        )
        .agg(
            F.min(buyer_name).alias("buyer_name"), exact_sum("total", 4).alias("total")
        )
        .filter("total IS NOT NULL")
    )
    return _rank_top_buyers(
        buyers, top_n, asc_nulls_last("buyer_name"), "buyer_kind", "buyer_id"
    )


FIRM_YEAR_KEY = ["firm_id", "order_year"]


def staff_orders(persons: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return the orders of clients who work for a firm, with the firm id and calendar year."""
    staff = _as_customers(persons.filter("firm_id IS NOT NULL"), "firm_id")
    orders = skew_join(purchases, staff, "customer_id")
    return orders.select(
        "firm_id", year("ord_time").alias("order_year"), "purchase_id", "amount"
    )


def find_first_threshold_crossings(
    orders: DataFrame, threshold: Decimal | int
) -> DataFrame:
    """Find the first order per firm and year at which the running total exceeds ``threshold``.

    ``orders`` has the ``staff_orders`` schema. A row with a null purchase id is an opening balance.
    """
    running_totals = with_running_aggregates(
        orders, FIRM_YEAR_KEY, ["purchase_id"], {"running_total": total("amount")}
    )
    total_at_crossing = min_by("running_total", "purchase_id").cast("decimal(38,4)")
    return (
        running_totals.filter(col("running_total") > threshold)
        .groupBy(*FIRM_YEAR_KEY)
        .agg(
            F.min("purchase_id").alias("purchase_id"),
            total_at_crossing.alias("running_total"),
        )
    )
