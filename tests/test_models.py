"""Tests for model accuracy on held-out rows, data leakage and independence from partitioning."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pandas as pd
import pytest

from ledgerwood.functions.dates import Period
from ledgerwood.operators.models import segments
from ledgerwood.plans import lending, outliers, sales
from tests.support.runs import parametrize_job_runs
from tests.support.tables import (
    Rows,
    assert_same_rows,
    make_df,
    read_rows,
    collect_rows,
    write_tables,
)

SCORED_FROM = datetime(2021, 7, 1)


@pytest.fixture(scope="module")
def purchases() -> Rows:
    """Generate purchases around per-customer baselines, with a few refunds and spikes and many infrequent buyers."""
    rng = Random(4)
    baseline_amounts = [rng.lognormvariate(8, 1) for _ in range(400)]
    rows = []
    for n in range(4000):
        customer_id = int(400 * rng.random() ** 3)
        factor = rng.choice([-1, 30]) if n % 70 == 0 else rng.lognormvariate(0, 0.15)
        rows.append(
            {
                "purchase_id": n,
                "customer_id": customer_id,
                "amount": round(Decimal(baseline_amounts[customer_id] * factor), 4),
                "ord_time": datetime(2020, 7, 1) + timedelta(rng.uniform(0, 560)),
            }
        )
    return rows


@pytest.fixture(scope="module")
def loans() -> Rows:
    """Generate loans with some nulls and duplicates. A quarter of subscribers borrow for longer."""
    rng, rows = Random(6), []
    for n in range(3000):
        subscriber_id = rng.randrange(200)
        loan_date = date(2019, 1, 1) + timedelta(rng.randrange(1090))
        loan_days = rng.expovariate(1 / (50 if subscriber_id % 4 == 0 else 14))
        rows.append(
            {
                "book_id": n if n % 50 else None,
                "subscriber_id": subscriber_id if n % 90 else 1000 + n,
                "loan_date": loan_date,
                "return_date": loan_date + timedelta(loan_days) if n % 40 else None,
            }
        )
    return rows + rows[:99]


def check_limits_are_sound(result: Rows, purchases: Rows):
    holdout_ids = [
        row["purchase_id"] for row in purchases if row["ord_time"] >= SCORED_FROM
    ]
    assert sorted(row["purchase_id"] for row in result) == sorted(holdout_ids)
    limits = {}
    for row in result:
        low, high = limits.setdefault(
            row["customer_id"], (row["low_limit"], row["high_limit"])
        )
        assert (low, high) == (row["low_limit"], row["high_limit"])
        assert -math.inf < low <= high < math.inf
        assert row["flagged"] == (not low <= row["amount"] <= high)


def check_limits_are_tight(result: Rows, purchases: Rows):
    training_amounts = [
        float(row["amount"]) for row in purchases if row["ord_time"] < SCORED_FROM
    ]
    low, high = np.quantile(training_amounts, [0.05, 0.95])
    assert np.mean([row["flagged"] for row in result]) <= 0.1
    assert (
        np.median([row["high_limit"] - row["low_limit"] for row in result])
        <= (high - low) / 2
    )


@parametrize_job_runs(outliers.outlier_limits_model)
def test_limits_are_valid(run):
    check_limits_are_sound(run.rows, read_rows(run.data_dir, "purchases"))


@parametrize_job_runs(outliers.outlier_limits_model, "sample")
def test_limits_are_tight(run):
    check_limits_are_tight(run.rows, read_rows(run.data_dir, "purchases"))


def test_limits_flag_spikes_without_holdout_leakage(spark, purchases, tmp_path):
    data_dir = write_tables(tmp_path, purchases=purchases)
    result = collect_rows(outliers.outlier_limits_model(spark, data_dir))
    check_limits_are_sound(result, purchases)
    check_limits_are_tight(result, purchases)
    assert (
        np.mean([row["flagged"] for row in result if row["purchase_id"] % 70 == 0])
        > 0.9
    )

    altered = [
        r | {"amount": Decimal(1)} if r["ord_time"] >= SCORED_FROM else r
        for r in purchases
    ]
    rerun_df = outliers.outlier_limits_model(
        spark, write_tables(tmp_path / "2", purchases=altered)
    )
    columns = ("purchase_id", "low_limit", "high_limit")
    assert_same_rows(
        rerun_df.select(*columns), [{c: row[c] for c in columns} for row in result]
    )


def check_segments(result: Rows):
    result_pdf = pd.DataFrame(result)
    total_spend = result_pdf.total.astype(float).clip(lower=0)
    features = pd.concat(
        [np.log1p(result_pdf.order_count), np.log1p(total_spend), result_pdf.idle_days],
        axis=1,
    )
    features = ((features - features.mean()) / features.std()).fillna(0)
    centroids = features.groupby(result_pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    sq_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(result_pdf)), result_pdf.segment]
    assert assigned_sq_distances.sum() <= 0.35 * (features.values**2).sum()
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.95


@parametrize_job_runs(sales.buyer_segments, "sample", "awkward")
def test_segments_are_compact(run):
    check_segments(run.rows)


@parametrize_job_runs(sales.buyer_segments)
def test_segments_report_rfm_metrics_for_every_buyer(run):
    orders = [
        row
        for row in read_rows(run.data_dir, "purchases")
        if row["ord_time"].year == 2021
    ]
    assert sorted(r["customer_id"] for r in run.rows) == sorted(
        {o["customer_id"] for o in orders}
    )
    for row in run.rows:
        customer_orders = [
            order for order in orders if order["customer_id"] == row["customer_id"]
        ]
        recency = (
            date(2021, 12, 31)
            - max(order["ord_time"] for order in customer_orders).date()
        )
        expected = (
            len(customer_orders),
            sum(order["amount"] for order in customer_orders),
            recency.days,
        )
        assert (row["order_count"], row["total"], row["idle_days"]) == expected


def segment(spark, purchases: Rows) -> Rows:
    return collect_rows(
        segments.segment_buyers(
            make_df(spark, "purchases", purchases), Period.year(2021)
        )
    )


def test_segments_do_not_depend_on_partitioning(spark, tuned_spark, purchases):
    baseline = segment(spark, purchases)
    check_segments(baseline)
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
    }
    assert_same_rows(segment(tuned_spark(settings), purchases[::-1]), baseline)


def test_identical_buyers_share_one_segment(spark):
    order = {"amount": Decimal("0.1"), "ord_time": datetime(2021, 5, 5)}
    identical_orders = [order | {"customer_id": n} for n in range(7)]
    assert {row["segment"] for row in segment(spark, identical_orders)} == {0}


def area_under_roc(result: Rows) -> float:
    result_pdf = pd.DataFrame(result)
    positives = result_pdf.kept_long.sum()
    negatives = (~result_pdf.kept_long).sum()
    rank_sum = result_pdf.score.rank()[result_pdf.kept_long].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


@parametrize_job_runs(lending.loan_return_model)
def test_every_loan_in_scoring_period_is_labelled_and_scored(run):
    labels = {}
    for row in read_rows(run.data_dir, "loans"):
        key = row["book_id"], row["subscriber_id"], row["loan_date"]
        if None not in key and date(2021, 1, 1) <= row["loan_date"] <= date(
            2021, 11, 30
        ):
            returned_on_time = (
                row["return_date"]
                and (row["return_date"] - row["loan_date"]).days <= 30
            )
            labels[key] = labels.get(key, True) and not returned_on_time
    expected = sorted((*key, label) for key, label in labels.items())
    assert sorted(tuple(row.values())[:4] for row in run.rows) == expected
    assert all(0 <= row["score"] <= 1 for row in run.rows)


@parametrize_job_runs(lending.loan_return_model, "sample")
def test_scores_rank_long_loans_first(run):
    assert area_under_roc(run.rows) >= 0.65


def test_scores_ignore_returns_after_training_cutoff(spark, loans, tmp_path):
    result = collect_rows(
        lending.loan_return_model(spark, write_tables(tmp_path, loans=loans))
    )
    assert area_under_roc(result) >= 0.65
    training_cutoff = date(2020, 12, 1)
    masked_loans = [
        r | {"return_date": None} if r["loan_date"] >= training_cutoff else r
        for r in loans
    ]
    rerun_df = lending.loan_return_model(
        spark, write_tables(tmp_path / "2", loans=masked_loans)
    )
    assert_same_rows(rerun_df, [row | {"kept_long": True} for row in result])
