"""Sketch estimates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from random import Random

from ledgerwood.operators import sketches
from ledgerwood.plans import banking, lending
from tests.support.runs import parametrize_job_runs
from tests.support.tables import Rows, make_df, read_rows, collect_rows


def check_distinct_counts(result: Rows, books: Rows, loans: Rows):
    genres = {book["book_id"]: book["genre"] for book in books}
    groups = defaultdict(list)
    for loan in loans:
        if loan["loan_date"] and genres.get(loan["book_id"]) is not None:
            for month in (f"{loan['loan_date']:%Y-%m}", "all"):
                groups[genres[loan["book_id"]], month].append(loan)
    assert len(result) == len(groups)
    for row in result:
        group = groups[row["genre"], row["loan_month"]]
        assert row["loan_count"] == len(group)
        for entity in ("book", "subscriber"):
            exact = len({loan[f"{entity}_id"] for loan in group} - {None})
            assert abs(row[f"approx_{entity}s"] - exact) <= max(2, 0.05 * exact)


def check_quantiles(result: Rows, txns: Rows):
    groups = defaultdict(list)
    for txn in txns:
        if txn["amount"] is not None:
            groups[txn["txn_type"], txn["currency"]].append(txn["amount"])
    assert len(result) == len(groups)
    for row in result:
        amounts = sorted(groups[row["txn_type"], row["currency"]])
        assert row["txn_count"] == len(amounts)
        assert row["low_amt"] <= row["median_amt"] <= row["high_amt"]
        for name, quantile in (
            ("low_amt", 0.0015),
            ("median_amt", 0.5),
            ("high_amt", 0.9985),
        ):
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            tolerance = 0.0005 * len(amounts) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def check_heavy_hitters(result: Rows, txns: Rows):
    exact = Counter(txn["client_id"] for txn in txns if txn["client_id"] is not None)
    total = exact.total()
    reported_ids = [row["client_id"] for row in result]
    assert len(reported_ids) == len(set(reported_ids))
    assert {client for client in exact if exact[client] >= 0.002 * total} <= set(
        reported_ids
    )
    for row in result:
        assert row["total_count"] == total
        assert exact[row["client_id"]] >= 0.001 * total
        assert abs(row["approx_count"] - exact[row["client_id"]]) <= 0.0005 * total


@parametrize_job_runs(lending.approx_loan_register)
def test_loan_register(run):
    check_distinct_counts(
        run.rows, read_rows(run.data_dir, "books"), read_rows(run.data_dir, "loans")
    )


@parametrize_job_runs(banking.approx_amount_quantiles)
def test_amount_quantiles(run):
    check_quantiles(run.rows, read_rows(run.data_dir, "txns"))


@parametrize_job_runs(banking.approx_busiest_clients)
def test_busiest_clients(run):
    check_heavy_hitters(run.rows, read_rows(run.data_dir, "txns"))


def test_transaction_sketches_meet_error_bounds_beyond_capacity(spark):
    rng = Random(8)
    txns = [
        {
            "client_id": int(rng.paretovariate(0.12)) % 10**12 if n % 2 else -n,
            "txn_type": rng.choice(["C", None]),
            "currency": None,
            "amount": Decimal(int(rng.lognormvariate(9, 2))).scaleb(-1),
        }
        for n in range(120_000)
    ]
    txns_df = make_df(spark, "txns", txns)
    check_heavy_hitters(collect_rows(sketches.find_frequent_clients(txns_df)), txns)
    check_quantiles(collect_rows(sketches.estimate_amount_quantiles(txns_df)), txns)


def test_loan_register_handles_large_groups_and_null_subscribers(spark):
    books = [{"book_id": n, "genre": "Travel"} for n in range(30_000)]
    loans = [
        {
            "book_id": n,
            "subscriber_id": n if n % 3 else None,
            "loan_date": date(2020, n % 3 + 1, 9),
        }
        for n in range(30_000)
    ]
    summary_df = sketches.summarize_loans(
        make_df(spark, "books", books), make_df(spark, "loans", loans)
    )
    check_distinct_counts(collect_rows(summary_df), books, loans)
