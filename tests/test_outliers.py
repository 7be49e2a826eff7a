"""Test three-sigma boundary cases and check sigma clipping against exact arithmetic."""

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from functools import partial
from itertools import count
from math import sqrt
from pathlib import Path
from statistics import mean, variance

import pytest

from ledgerwood.operators import outliers
from ledgerwood.plans.outliers import (
    outlier_days_report,
    outlier_rows,
    outlier_sigma_clipping,
)
from ledgerwood.plans.streams import stream_outlier_alerts
from tests.support.runs import parametrize_job_runs
from tests.support.tables import (
    Rows,
    assert_same_rows,
    make_df,
    read_rows,
    write_tables,
)

MAX_AMOUNT = Decimal("999999999999999.9999")


def orders(spark, amounts):
    rows = (
        {"purchase_id": n, "amount": Decimal(amount)}
        for n, amount in enumerate(amounts)
    )
    return make_df(spark, "purchases", (row | {"customer_id": 1} for row in rows))


def compute_reference_clipping(purchases: Rows) -> Rows:
    amounts_by_customer = defaultdict(dict)
    removed_in = {}
    for row in purchases:
        amounts_by_customer[row["customer_id"]][row["purchase_id"]] = Fraction(
            row["amount"]
        )
    for remaining in amounts_by_customer.values():
        for iteration in count(1):
            mean_amount = mean(remaining.values())
            sq_threshold = 9 * variance(remaining.values()) if len(remaining) > 1 else 0
            outlier_ids = [
                purchase_id
                for purchase_id, amount in remaining.items()
                if (amount - mean_amount) ** 2 > sq_threshold
            ]
            if not outlier_ids:
                break
            for purchase_id in outlier_ids:
                del remaining[purchase_id]
                removed_in[purchase_id] = iteration
    columns = ("purchase_id", "customer_id", "amount")
    return [
        {name: row[name] for name in columns}
        | {"removed_in": removed_in[row["purchase_id"]]}
        for row in purchases
        if row["purchase_id"] in removed_in
    ]


@parametrize_job_runs(outlier_sigma_clipping)
def test_clipping_matches_reference(run):
    assert_same_rows(
        run.rows, compute_reference_clipping(read_rows(run.data_dir, "purchases"))
    )


def small_spreads_on_large_amounts(job, spark, _: str, out_dir: str):
    histories = [
        [base_amount - offset for offset in offsets]
        for base_amount in map(
            Decimal, ("1e3", "5e13", "1e14", "-1e14", MAX_AMOUNT, 1000 - MAX_AMOUNT)
        )
        for unit in (Decimal(1), Decimal("0.0001"))
        for offsets in (
            [0, unit] * 5,
            [0, unit] * 15 + [1000 * unit],
            [0] * 30 + [unit, 99 * unit],
        )
    ]
    amounts = [(n, amount) for n, history in enumerate(histories) for amount in history]
    order_times = (datetime(2020, 1, 1) + timedelta(n) for n in count())
    purchases = [
        {
            "purchase_id": n,
            "customer_id": customer_id,
            "amount": amount,
            "ord_time": next(order_times),
        }
        for n, (customer_id, amount) in enumerate(amounts)
    ]
    persons = [{"person_id": n, "full_name": str(n)} for n in range(len(histories))]
    return job(spark, write_tables(Path(out_dir), purchases=purchases, persons=persons))


def find_reference_outliers(
    purchases: Rows, on_arrival: bool = False
) -> dict[int, float]:
    """Map each outlier's purchase ID to the standard deviation used to flag it."""
    stddev_by_id = {}
    for index, row in enumerate(purchases):
        history = purchases[:index] if on_arrival else purchases
        amounts = [
            Fraction(r["amount"])
            for r in history
            if r["customer_id"] == row["customer_id"]
        ]
        if len(amounts) >= 10:
            if (Fraction(row["amount"]) - mean(amounts)) ** 2 > 9 * variance(amounts):
                stddev_by_id[row["purchase_id"]] = sqrt(variance(amounts))
    return stddev_by_id


@parametrize_job_runs(partial(small_spreads_on_large_amounts, outlier_rows), "empty")
def test_outliers_are_exact_at_every_magnitude(run):
    expected = find_reference_outliers(read_rows(run.store.root, "purchases"))
    assert len(expected) == 24
    assert {row["purchase_id"]: row["stddev_amt"] for row in run.rows} == pytest.approx(
        expected
    )


@parametrize_job_runs(
    partial(small_spreads_on_large_amounts, stream_outlier_alerts), "empty"
)
def test_alerts_are_exact_at_every_magnitude(run):
    expected = find_reference_outliers(
        read_rows(run.store.root, "purchases"), on_arrival=True
    )
    assert len(expected) == 36
    assert {row["purchase_id"]: row["stddev_amt"] for row in run.rows} == pytest.approx(
        expected
    )


@parametrize_job_runs(
    partial(small_spreads_on_large_amounts, outlier_days_report), "empty"
)
def test_outlier_days_are_exact_at_every_magnitude(run):
    purchases = read_rows(run.store.root, "purchases")
    expected = [
        purchases[n]["ord_time"].date() for n in find_reference_outliers(purchases)
    ]
    assert sorted(row["order_date"] for row in run.rows) == expected


@parametrize_job_runs(
    partial(small_spreads_on_large_amounts, outlier_sigma_clipping), "empty"
)
def test_clipping_is_exact_at_every_magnitude(run):
    expected = compute_reference_clipping(read_rows(run.store.root, "purchases"))
    assert max(row["removed_in"] for row in expected) == 2
    assert_same_rows(run.rows, expected)


@pytest.mark.parametrize("centre", ["0.1", "-7.7777", "123456789012.3456"])
def test_amount_at_exactly_three_sigma_is_not_an_outlier(spark, centre):
    mean_amount = Decimal(centre)
    offset = Decimal("0.0003")
    boundary_amounts = [mean_amount] * 17 + [mean_amount - offset, mean_amount + offset]
    assert outliers.find_outlier_orders(orders(spark, boundary_amounts)).isEmpty()
    flagged_rows = outliers.find_outlier_orders(
        orders(spark, [mean_amount, *boundary_amounts])
    ).collect()
    assert sorted(row.direction for row in flagged_rows) == ["high", "low"]


def test_max_amounts_do_not_overflow(spark):
    purchases = orders(spark, [MAX_AMOUNT] * 20 + [-MAX_AMOUNT])
    assert [
        row.amount for row in outliers.find_outlier_orders(purchases).collect()
    ] == [-MAX_AMOUNT]
    assert [row.amount for row in outliers.sigma_clipping(purchases).collect()] == [
        -MAX_AMOUNT
    ]
    alerts = outliers.detect_running_outliers(outliers.with_moment_terms(purchases))
    assert [row.amount for row in alerts.collect()] == [-MAX_AMOUNT]


def test_zero_variance_history_alerts_only_on_different_amount(spark):
    amounts = ["98765432101.1111"] * 12 + ["98765432101.1112"]
    (alert,) = outliers.detect_running_outliers(
        outliers.with_moment_terms(orders(spark, amounts))
    ).collect()
    assert (alert.purchase_id, alert.history_count, alert.stddev_amt) == (12, 12, 0.0)
