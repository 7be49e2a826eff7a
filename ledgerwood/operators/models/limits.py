"""Per-customer limits for normal order amounts, fitted on order history.

Amounts are compared on a log-like scale (``asinh``) that also supports refunds. A customer's centre
is their median and their spread comes from their interquartile range, so both are robust to past
outliers. With a short history, the spread is shrunk towards the typical customer's. Unseen
customers get a default range that covers nearly all orders.
"""

from itertools import compress
from math import pi, sinh

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    expr,
    least,
    lit,
    percentile,
    rint,
    sqrt,
    struct,
    when,
)

from ledgerwood.functions.money import coalesce_zero
from ledgerwood.operators.joins import skew_join, union_all
from ledgerwood.sources.scratch import stage

# The interquartile range of a normal distribution, in standard deviations.
_IQR_IN_SIGMAS = 1.349
# The weight of the prior spread, as an equivalent number of the customer's own orders.
_PRIOR_ORDERS = 8
_RESOLUTION = 0.01
# A customer's interval is informative only if it is well under half the span of 90% of all orders.
_MAX_INTERVAL_WIDTH = 0.45
_SIGMA_CANDIDATES = (3.0, 2.75, 2.5, 2.25)


def _quantize(value: Column) -> Column:
    """Round to a multiple of ``_RESOLUTION``.

    A few thousand values cover all scaled amounts, which bounds the state of an exact percentile.
    """
    return rint(value / _RESOLUTION) * _RESOLUTION


def _to_amount_limits(low: Column, high: Column) -> Column:
    """Widen scaled bounds by one grid step and convert them to ``low_limit`` and ``high_limit``."""
    return struct(
        F.sinh(low - _RESOLUTION).alias("low_limit"),
        F.sinh(high + _RESOLUTION).alias("high_limit"),
    )


def _scaled_amount() -> Column:
    return _quantize(asinh("amount"))


def _build_customer_profiles(purchases: DataFrame) -> DataFrame:
    """Count each customer's ``orders`` and compute their scaled ``centre`` and ``spread``."""
    quartiles = percentile(_scaled_amount(), [0.25, 0.5, 0.75])
    return purchases.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        quartiles[1].alias("centre"),
        ((quartiles[2] - quartiles[0]) / _IQR_IN_SIGMAS).alias("spread"),
    )


def _blended_spread(profiles: DataFrame) -> Column:
    order_count = col("orders")
    spread = col("spread")
    dof = order_count - 1
    weight = least(dof, lit(_PRIOR_ORDERS))
    prior_spread = profiles.agg(
        coalesce_zero(percentile(_quantize(spread), 0.5, weight))
    ).first()[0]
    variance = (dof * spread**2 + _PRIOR_ORDERS * prior_spread**2) / (
        dof + _PRIOR_ORDERS
    )
    # The second factor accounts for the sampling error of a median estimated from few orders.
    return sqrt(variance * (1 + pi / 2 / order_count))


def _select_widest_interval(profiles: DataFrame, max_width: float) -> Column:
    """Return the widest interval that fits within ``max_width`` for at least half of all orders."""
    centre = col("centre")
    spread = _blended_spread(profiles)
    intervals = [
        _to_amount_limits(centre - spread * z, centre + spread * z)
        for z in _SIGMA_CANDIDATES
    ]
    eligible_counts = (
        when(r.high_limit - r.low_limit <= max_width, col("orders")) for r in intervals
    )
    qualifies = profiles.agg(
        *(F.sum(count) * 2 >= F.sum("orders") for count in eligible_counts)
    ).first()
    return next(compress(intervals, qualifies), intervals[-1])


def fit_limits(purchases: DataFrame) -> DataFrame:
    """Fit ``low_limit`` and ``high_limit`` per ``customer_id``.

    The row with a null id holds the default limits for unseen customers.
    """
    spark = purchases.sparkSession
    profiles = stage(_build_customer_profiles(purchases))
    percentiles = purchases.agg(
        percentile(_scaled_amount(), [0.01, 0.05, 0.95, 0.99])
    ).first()[0]
    p01, p05, p95, p99 = percentiles or [0.0] * 4
    customer_limits = _select_widest_interval(
        profiles, _MAX_INTERVAL_WIDTH * (sinh(p95) - sinh(p05))
    )
    default_limits = _to_amount_limits(lit(p01), lit(p99))
    limit_dfs = [
        profiles.select("customer_id", customer_limits.alias("range")),
        spark.range(1, numPartitions=1).select(default_limits.alias("range")),
    ]
    return union_all(limit_dfs).select("customer_id", "range.*")


def flag_orders(purchases: DataFrame, model: DataFrame) -> DataFrame:
    """Join each order to its customer's limits and flag amounts strictly outside them."""
    default_limits = (
        model.filter("customer_id IS NULL").drop("customer_id").first().asDict()
    )
    return (
        skew_join(purchases, model, "customer_id", "left")
        .fillna(default_limits)
        .withColumn("flagged", expr("amount NOT BETWEEN low_limit AND high_limit"))
        .select(
            "purchase_id", "customer_id", "amount", "low_limit", "high_limit", "flagged"
        )
    )
