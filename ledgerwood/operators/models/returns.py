"""The probability that a book is returned late, estimated from the subscriber's loan history.

The model is beta-binomial. Each subscriber has their own late-return rate, drawn from a shared beta
prior that is fitted by the method of moments. A score is the posterior mean of that rate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    try_divide,
    when,
)

from ledgerwood.operators.joins import skew_join
from ledgerwood.sources.scratch import stage

LOAN_KEY = ["book_id", "subscriber_id", "loan_date"]
# Bounds on the weight of the prior, as an equivalent number of loans.
_PRIOR_LOANS = (1.0, 100.0)


def label_loans(loans: DataFrame, days: int = 30) -> DataFrame:
    """Deduplicate loans and set ``kept_long`` if no return is recorded within ``days``.

    Loans with a null key column are dropped.
    """
    returned_on_time = datediff("return_date", "loan_date") <= days
    per_loan = loans.dropna(subset=LOAN_KEY).groupBy(*LOAN_KEY)
    return per_loan.agg((count_if(returned_on_time) == 0).alias("kept_long"))


def _deterministic_mean(ratio: Column) -> Column:
    return avg(ratio.cast("decimal(14,12)")).cast("double")


def fit_subscriber_scores(labelled_loans: DataFrame) -> DataFrame:
    """Fit a ``score`` per ``subscriber_id``; the null id is the default for unseen subscribers."""
    subscriber_stats = stage(
        labelled_loans.groupBy("subscriber_id").agg(
            count("*").cast("double").alias("loans"),
            count_if("kept_long").cast("double").alias("late"),
        )
    )
    loan_count = col("loans")
    late_count = col("late")
    prior_mean, repeat_rate, second_moment = subscriber_stats.agg(
        coalesce(_deterministic_mean(late_count / loan_count), lit(0.5)),
        _deterministic_mean(when(loan_count > 1, late_count / loan_count)),
        _deterministic_mean(
            try_divide(late_count * (late_count - 1), loan_count * (loan_count - 1))
        ),
    ).first()
    min_weight, max_weight = _PRIOR_LOANS
    variance = second_moment - repeat_rate**2 if second_moment is not None else 0
    prior_weight = (
        repeat_rate * (1 - repeat_rate) / variance - 1 if variance > 0 else max_weight
    )
    prior_weight = min(max(prior_weight, min_weight), max_weight)
    scores = subscriber_stats.select(
        "subscriber_id",
        ((late_count + prior_weight * prior_mean) / (loan_count + prior_weight)).alias(
            "score"
        ),
    )
    default_score = subscriber_stats.sparkSession.range(1, numPartitions=1).select(
        lit(prior_mean).alias("score")
    )
    return scores.unionByName(default_score, allowMissingColumns=True)


def score_loans(loans: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``score`` to loans. It depends only on the subscriber, never on the return date."""
    default_score = model.filter("subscriber_id IS NULL").first().score
    scored = skew_join(loans, model, "subscriber_id", "left").fillna(
        {"score": default_score}
    )
    return scored.select(*loans.columns, "score")
