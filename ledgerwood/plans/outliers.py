"""Jobs that detect outliers in order amounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerwood.functions.dates import start_of_day
from ledgerwood.operators import outliers
from ledgerwood.operators.models import limits
from ledgerwood.sources.store import Store
from ledgerwood.sources.tables import read_table, read_tables


def outlier_rows(spark: SparkSession, data_dir: str, sigmas: float = 3) -> DataFrame:
    """Find orders more than ``sigmas`` standard deviations from their customer's mean amount.

    The mean and sample standard deviation are computed over all of the customer's orders,
    including refunds.
    """
    return outliers.find_outlier_orders(
        read_table(spark, data_dir, "purchases"), sigmas
    )


def outlier_days_report(
    spark: SparkSession, data_dir: str, sigmas: float = 3, max_days: int = 5
) -> DataFrame:
    """Report the days with outlier orders per customer, for review by account managers.

    Returns one row for each of a known customer's first ``max_days`` days with an outlier, with
    that day's minimum and maximum amount.
    """
    persons, purchases = read_tables(spark, data_dir, "persons", "purchases")
    return outliers.find_outlier_days(persons, purchases, sigmas, max_days)


def outlier_sigma_clipping(
    spark: SparkSession, data_dir: str, sigmas: float = 3
) -> DataFrame:
    """Find outliers by iterative sigma clipping, since one extreme order can mask others.

    Returns one row per removed order. ``removed_in`` is the iteration number, starting at 1.
    """
    return outliers.sigma_clipping(read_table(spark, data_dir, "purchases"), sigmas)


def outlier_limits_model(
    spark: SparkSession,
    data_dir: str,
    score_from: date = date(2021, 7, 1),
    out_dir: str | None = None,
) -> DataFrame:
    """Flag outliers in recent orders using limits fitted only on earlier orders.

    The limits are published as ``limits`` and also cover customers with no history. Returns one row
    per order placed on or after ``score_from``.
    """
    purchases = read_table(spark, data_dir, "purchases")
    in_scoring_period = col("ord_time") >= start_of_day(score_from)
    commit = Store(spark, out_dir).publish(
        limits=limits.fit_limits(purchases.filter(~in_scoring_period))
    )
    return limits.flag_orders(
        purchases.filter(in_scoring_period), commit.read("limits")
    )
