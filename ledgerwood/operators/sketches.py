"""Approximate aggregations using mergeable sketches, whose size does not grow with the table."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    struct,
    trunc,
    when,
)

# 2**15 registers give a standard error of about 0.6%.
_HLL_BITS = 15
_QUANTILES = {"low_amt": 0.0015, "median_amt": 0.5, "high_amt": 0.9985}
# Amounts with one decimal place round-trip losslessly through a double up to this magnitude.
_EXACT_AS_DOUBLE = 10**14
_MERGE_TASKS = 256


def summarize_loans(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Count loans and estimate distinct books and subscribers per genre and month.

    Each genre also gets an ``all`` row that merges its monthly sketches, so loans are read once.
    """
    book_loans = loans.filter("loan_date IS NOT NULL").join(
        books.filter("genre IS NOT NULL"), "book_id"
    )
    monthly_sketches = book_loans.groupBy(
        "genre", trunc("loan_date", "month").alias("month")
    ).agg(
        count("*").alias("loans"),
        hll_sketch_agg("book_id", _HLL_BITS).alias("books"),
        hll_sketch_agg("subscriber_id", _HLL_BITS).alias("subscribers"),
    )
    periods = explode(array(date_format("month", "yyyy-MM"), lit("all")))
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("books", "subscribers")
    )
    per_period = monthly_sketches.withColumn("loan_month", periods).groupBy(
        "genre", "loan_month"
    )
    return per_period.agg(F.sum("loans").alias("loan_count"), *estimates)


def estimate_amount_quantiles(txns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the median and central 99.7% interval of amounts per type and currency.

    Each estimate is an amount from its group, with relative rank error at most ``1 / accuracy``.
    """
    amounts = txns.filter("amount IS NOT NULL").withColumn(
        "rough", col("amount").cast("double")
    )
    group_key = struct("txn_type", "currency").alias("kind")
    estimates = (
        amounts.groupBy("txn_type", "currency")
        .agg(
            count("*").alias("txn_count"),
            percentile_approx("rough", list(_QUANTILES.values()), accuracy).alias(
                "points"
            ),
        )
        .select(group_key, "txn_count", posexplode("points").alias("point", "rough"))
    )
    large_amounts = amounts.filter(
        ~col("amount").between(-_EXACT_AS_DOUBLE, _EXACT_AS_DOUBLE)
    )
    exact_amounts = large_amounts.groupBy(group_key, "rough").agg(
        F.min("amount").alias("amount")
    )
    amount = coalesce("amount", col("rough").try_cast(txns.schema["amount"].dataType))
    quantile_columns = (
        F.max(when(col("point") == index, amount)).alias(name)
        for index, name in enumerate(_QUANTILES)
    )
    return (
        estimates.join(exact_amounts, ["kind", "rough"], "left")
        .groupBy("kind.txn_type", "kind.currency", "txn_count")
        .agg(*quantile_columns)
    )


def find_frequent_clients(txns: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all clients with at least ``min_share`` of the transactions, and none below half that.

    Counts come from frequent-items sketches, with an error under a quarter of ``min_share``.
    Sketches are merged in two stages so that no task receives one from every input split.
    """
    top_k = ceil(2 / min_share)
    max_tracked = ceil(20 / min_share)
    sketch = expr(f"approx_top_k_accumulate(client_id, {max_tracked})")
    return (
        txns.filter("client_id IS NOT NULL")
        .withColumn("merge_task", spark_partition_id() % _MERGE_TASKS)
        .groupBy("merge_task")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        # Group by a constant: on empty input, a global aggregate would fail merging zero sketches.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("rows").alias("total_count"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_count")
        .toDF("client_id", "approx_count", "total_count")
        .filter(col("approx_count") >= 0.75 * min_share * col("total_count"))
    )
