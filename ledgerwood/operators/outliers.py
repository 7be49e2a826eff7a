"""Detection of orders more than a few sample standard deviations from their customer's mean."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, row_number, to_date, when

from ledgerwood.functions.moments import (
    MOMENT_COLUMNS,
    scaled_deviation,
    mean,
    moment_terms,
    reach,
    stddev,
    sum_moments,
    with_variance,
)
from ledgerwood.operators.joins import skew_join, union_all
from ledgerwood.operators.running import with_running_aggregates, total
from ledgerwood.sources.scratch import stage, stage_and_count

_ORDER_COLUMNS = ["purchase_id", "customer_id", "amount"]


def with_moment_terms(purchases: DataFrame) -> DataFrame:
    """Return each order with the terms it contributes to its customer's moments."""
    return purchases.select(*_ORDER_COLUMNS).withColumns(moment_terms("amount"))


def _customers_with_outliers(purchases: DataFrame, sigmas: float) -> DataFrame:
    """Return statistics for the customers that have at least one outlier.

    Includes their moments, ``least`` and ``greatest`` amount, and the outlier threshold ``reach``.
    """
    customers = (
        with_moment_terms(purchases)
        .groupBy("customer_id")
        .agg(
            *sum_moments(),
            F.min("amount").alias("least"),
            F.max("amount").alias("greatest"),
        )
        # A z-score in a sample of n cannot exceed sqrt(n), so this filter skips most of the work.
        .filter(col("n") > sigmas**2)
    )
    stats = with_variance(customers).withColumn("reach", reach(sigmas))
    return stats.filter(
        greatest(scaled_deviation("greatest"), -scaled_deviation("least"))
        > col("reach")
    )


def _is_outlier(amount_col: str) -> Column:
    return F.abs(scaled_deviation(amount_col)) > col("reach")


def find_outlier_orders(purchases: DataFrame, sigmas: float = 3) -> DataFrame:
    """Return every outlier order with its customer's mean and standard deviation."""
    customers = _customers_with_outliers(purchases, sigmas)
    customers = customers.withColumns({"mean_amt": mean(), "stddev_amt": stddev()})
    direction = when(scaled_deviation("amount") > 0, "high").otherwise("low")
    return (
        skew_join(purchases, customers, "customer_id")
        .filter(_is_outlier("amount"))
        .select(*_ORDER_COLUMNS, "mean_amt", "stddev_amt", direction.alias("direction"))
    )


def find_outlier_days(
    persons: DataFrame, purchases: DataFrame, sigmas: float = 3, max_days: int = 5
) -> DataFrame:
    """Return each known customer's earliest outlier dates, with the daily min and max amounts."""
    daily_stats = purchases.groupBy(
        "customer_id", to_date("ord_time").alias("order_date")
    ).agg(F.min("amount").alias("min_amt"), F.max("amount").alias("max_amt"))
    customer_names = persons.selectExpr(
        "person_id AS customer_id", "full_name AS customer_name"
    )
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    return (
        skew_join(
            daily_stats, _customers_with_outliers(purchases, sigmas), "customer_id"
        )
        .filter(_is_outlier("min_amt") | _is_outlier("max_amt"))
        .withColumn("place", row_number().over(customer_window))
        .filter(col("place") <= max_days)
        .join(customer_names, "customer_id")
        .select("customer_id", "customer_name", "order_date", "min_amt", "max_amt")
    )


def detect_running_outliers(
    df: DataFrame, sigmas: float = 3, min_history: int = 10
) -> DataFrame:
    """Return the orders that are outliers relative to the same customer's orders with a lower id.

    ``df`` has the schema produced by ``with_moment_terms``. A row with a null purchase id supplies
    the summed moments of a customer's earlier orders.
    """
    sums = {name: total(name) for name in MOMENT_COLUMNS}
    running_moments = with_running_aggregates(
        df, ["customer_id"], ["purchase_id"], sums, inclusive=False
    )
    return (
        with_variance(running_moments.filter(col("n") >= min_history))
        .withColumn("reach", reach(sigmas))
        .filter(_is_outlier("amount"))
        .select(
            *_ORDER_COLUMNS,
            col("n").alias("history_count"),
            mean().alias("mean_amt"),
            stddev().alias("stddev_amt"),
        )
    )


def _filter_within_bounds(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return skew_join(orders, customers, "customer_id").filter(
        "amount BETWEEN least AND greatest"
    )


def sigma_clipping(purchases: DataFrame, sigmas: float = 3) -> DataFrame:
    """Remove outliers until none remain, and return them with their iteration in ``removed_in``.

    A customer's remaining amounts always form one range. Each iteration is a single aggregation
    that narrows the ranges of the customers that have not converged, so no order is rewritten.
    """
    orders = purchases.select(*_ORDER_COLUMNS)
    customers = stage(_customers_with_outliers(orders, sigmas))
    orders = stage(skew_join(orders, customers, "customer_id", "left_semi"))
    iterations, has_outliers = [], True
    while has_outliers:
        iterations.append(customers.withColumn("removed_in", lit(len(iterations) + 1)))
        inliers = _filter_within_bounds(orders, customers).filter(
            ~_is_outlier("amount")
        )
        customers, has_outliers = stage_and_count(
            _customers_with_outliers(inliers, sigmas)
        )
    outliers = _filter_within_bounds(orders, union_all(iterations)).filter(
        _is_outlier("amount")
    )
    return outliers.select(*_ORDER_COLUMNS, "removed_in")
