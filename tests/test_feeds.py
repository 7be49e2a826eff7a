"""Streaming feeds neither lose nor double-count rows, even with late or redelivered input."""

import os
import time
from datetime import datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerwood.cli import discover_jobs
from ledgerwood.plans import streams
from tests.support.outlines import make_request, outline
from tests.support.runs import parametrize_job_runs
from tests.support.tables import Rows, as_arrow, write_tables

SECONDS_PER_DAY = 24 * 3600


def make_commission_txns(*ids: int) -> Rows:
    commission = {"ts": datetime(2012, 4, 20), "txn_type": "C", "amount": Decimal(1)}
    return [{"txn_id": txn_id, **commission} for txn_id in ids]


def orders(*ids: int, amount: int = 600_000) -> Rows:
    order = {
        "customer_id": 1,
        "amount": Decimal(amount),
        "ord_time": datetime(2021, 1, 1),
    }
    return [{"purchase_id": purchase_id, **order} for purchase_id in ids]


def deliver_ever_older_files(
    job, table: str, deliveries: list[Rows], spark, _: str, out_dir: str
):
    data_dir = write_tables(
        Path(out_dir, "tables"),
        persons=[{"person_id": 1, "firm_id": 1}],
        activities=outline("1", "2"),
        activity_members=[{"mtu_id": 1, "mer_id": 0}],
    )
    inbox = Path(out_dir, "inbox")
    inbox.mkdir()
    run_stream = partial(job, spark, data_dir, inbox=str(inbox), out_dir=out_dir)
    for index, rows in enumerate(deliveries):
        path = inbox / f"{index}.parquet"
        mtime = time.time() - 10 * index * SECONDS_PER_DAY
        pq.write_table(as_arrow(table, rows), path)
        os.utime(path, (mtime, mtime))
        run_stream()
    return run_stream()


def parametrize_feed_runs(job, table: str, *deliveries: Rows):
    return parametrize_job_runs(
        partial(deliver_ever_older_files, job, table, deliveries), "empty"
    )


@parametrize_feed_runs(
    streams.stream_daily_commission,
    "txns",
    make_commission_txns(1, 2),
    make_commission_txns(3),
)
def test_new_file_with_old_mtime_is_processed(run):
    assert [row["txn_count"] for row in run.rows] == [3]


@pytest.mark.parametrize(
    "run",
    [
        (partial(deliver_ever_older_files, job, "", ()), "empty")
        for job in discover_jobs([streams]).values()
    ],
    ids=list(discover_jobs([streams])),
    indirect=True,
)
def test_empty_inbox_is_noop(run):
    initial_links = [{"mtu_id": 1, "mer_id": 0, "usr_id": None}]
    assert run.rows == (initial_links if run.store.has("start") else [])


@parametrize_feed_runs(
    streams.stream_firm_threshold,
    "purchases",
    orders(5, 5),
    orders(5, 4),
    orders(6),
    orders(7),
)
def test_duplicate_and_late_orders_do_not_count_toward_gift_threshold(run):
    assert [(row["purchase_id"], row["running_total"]) for row in run.rows] == [
        (6, 1_200_000)
    ]
    rejected_rows = (
        run.store.read_all("refused").select("purchase_id", "copies").collect()
    )
    assert sorted(map(tuple, rejected_rows)) == [(4, 1), (5, 1), (5, 1)]


@parametrize_feed_runs(
    streams.stream_outlier_alerts,
    "purchases",
    *[orders(*range(20)) + orders(20, amount=1)] * 2,
)
def test_redelivered_outlier_alerts_once(run):
    assert [row["purchase_id"] for row in run.rows] == [20]


THERE, BACK = (
    make_request(
        "move_members",
        source,
        request_id=index,
        other_name="plan",
        other_code=destination,
    )
    for index, (source, destination) in enumerate(["12", "21"])
)


@parametrize_feed_runs(
    streams.stream_member_changes, "activity_requests", [THERE, BACK], [THERE]
)
def test_redelivered_request_is_not_reapplied(run):
    assert [row["mer_id"] for row in run.rows] == [0]


def backfill_a_changing_table(spark, _: str, out_dir: str):
    def backfill(*ids: int):
        data_dir = write_tables(
            Path(out_dir, str(len(ids))), txns=make_commission_txns(*ids)
        )
        return streams.stream_daily_commission(spark, data_dir, out_dir=out_dir)

    assert backfill(1, 1, 1).first().txn_count == 3
    with pytest.raises(ValueError, match="gone from the table"):
        backfill(1, 2)
    return backfill(1, 1, 1, 1, 2, 2)


@parametrize_job_runs(backfill_a_changing_table, "empty")
def test_backfill_ingests_new_rows_and_fails_on_deleted_rows(run):
    assert [row["txn_count"] for row in run.rows] == [6]
