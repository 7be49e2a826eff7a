"""Restarted and incremental jobs produce the same tables as a single uninterrupted run."""

from datetime import date, datetime
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from ledgerwood.plans import (
    portfolio,
    portfolio_sql,
    streams,
    streams_sql,
    tree_changes,
)
from ledgerwood.sources.schemas import SCHEMAS
from ledgerwood.sources.tables import read_table
from tests.support.plain_trees import PlainForest, ReferenceReplay
from tests.support.runs import parametrize_job_runs
from tests.support.shapes import assert_same_forest, read_stored_forest
from tests.support.stops import with_crash_and_rerun
from tests.support.tables import (
    as_arrow,
    assert_same_rows,
    read_rows,
    run_sql,
    write_tables,
)

# (job, reference SQL, whether the second commit becomes visible before the simulated crash)
RESTART_CASES = [
    (streams.stream_trade_ingest, streams_sql.STREAM_TRADE_INGEST, False),
    (streams.stream_daily_commission, streams_sql.STREAM_DAILY_COMMISSION, True),
    (streams.stream_latest_transaction, streams_sql.STREAM_LATEST_TRANSACTION, False),
    (streams.stream_busy_day_intervals, streams_sql.STREAM_BUSY_DAY_INTERVALS, True),
    (streams.stream_outlier_alerts, streams_sql.STREAM_OUTLIER_ALERTS, True),
    (streams.stream_firm_threshold, streams_sql.STREAM_FIRM_THRESHOLD, False),
    (portfolio.position_roll_forward, portfolio_sql.POSITION_ROLL_FORWARD, False),
    (portfolio.quotes_upsert, portfolio_sql.QUOTES_UPSERT, False),
]
LOG_LENGTHS = (100, 200)


@pytest.mark.parametrize(
    ("run", "statement"),
    [
        pytest.param(
            (with_crash_and_rerun(job, 1, visible), "awkward"),
            statement,
            id=job.__name__,
        )
        for job, statement, visible in RESTART_CASES
    ],
    indirect=["run"],
)
def test_rerun_after_crash_matches_reference_sql(run, statement):
    assert_same_rows(run.rows, run_sql(run.data_dir, statement))


@parametrize_job_runs(
    with_crash_and_rerun(streams.stream_member_changes, 2, visible=True), "awkward"
)
def test_member_stream_does_not_reapply_requests_after_crash(run):
    reference = PlainForest(run.data_dir)
    for request in reference.requests(
        "remove_member", "replace_member", "move_members"
    ):
        reference.apply(request)
    assert_same_rows(run.rows, reference.links)
    assert_same_rows(
        read_table(run.store.spark, run.store.root, "activity_members"), reference.links
    )


@parametrize_job_runs(
    with_crash_and_rerun(tree_changes.tree_request_replay, 0, True, wave_size=400),
    "awkward",
)
def test_batched_replay_resumes_from_last_commit(run):
    reference = ReferenceReplay(run.data_dir)
    expected_applied = reference.replay(reference.log)
    assert [commit.label for commit in run.store.commits()] == [
        "wave",
        "wave",
        "repaired",
    ]
    assert run.store.read_all("outcomes").count() == len(expected_applied)
    assert_same_forest(read_stored_forest(run.store), reference)


def replay_a_growing_log(spark, data_dir: str, out_dir: str):
    tables = {name: read_rows(data_dir, name) for name in SCHEMAS}
    for length in LOG_LENGTHS:
        tables["activity_requests"] = PlainForest(data_dir).log[:length]
        snapshot_dir = write_tables(Path(out_dir, f"first_{length}"), **tables)
        result = tree_changes.tree_request_replay(spark, snapshot_dir, out_dir=out_dir)
    return result


@parametrize_job_runs(replay_a_growing_log, "awkward")
def test_incremental_replay_matches_full_replay(run):
    reference = ReferenceReplay(run.data_dir)
    reference.replay(reference.log[: LOG_LENGTHS[-1]])
    assert_same_forest(read_stored_forest(run.store), reference)


def close_quarter_by_quarter(spark, data_dir: str, out_dir: str):
    trades = [
        t
        for t in read_rows(data_dir, "trades")
        if t["booked_at"] < datetime(2021, 4, 1)
    ]
    march_dir = write_tables(Path(out_dir, "march"), trades=trades)
    portfolio.position_roll_forward(
        spark, march_dir, date(2021, 3, 31), date(2020, 12, 31), out_dir
    )
    return portfolio.position_roll_forward(spark, data_dir, out_dir=out_dir)


@parametrize_job_runs(close_quarter_by_quarter, "awkward")
def test_positions_roll_forward_across_successive_closes(run):
    assert len(run.store.commits()) == 3
    assert_same_rows(
        run.rows, run_sql(run.data_dir, portfolio_sql.POSITION_ROLL_FORWARD)
    )


def close_while_old_bookings_land(spark, _: str, out_dir: str):
    def make_buy(
        trade_id: int, instrument_id: int, qty: int, booked_at: datetime
    ) -> dict:
        fields = {
            "side": "B",
            "qty": qty,
            "price": 2.0,
            "trade_date": date(2021, 5, trade_id),
        }
        return {
            "trade_id": trade_id,
            "instrument_id": instrument_id,
            "booked_at": booked_at,
            **fields,
        }

    unchanged = [
        make_buy(1, 1, 20, datetime(2021, 7, 2)),
        make_buy(2, 2, 7, datetime(2999, 1, 1)),
    ]
    deleted = [make_buy(3, 4, 9, datetime(2021, 7, 1))]
    late_arrivals = [
        make_buy(4, 1, 5, datetime(2021, 7, 1)),
        make_buy(5, 3, 1, datetime(2021, 8, 1)),
    ]
    for name, trades in (
        ("before", unchanged + deleted),
        ("after", unchanged + late_arrivals),
    ):
        data_dir = write_tables(Path(out_dir, name), trades=trades)
        result = portfolio.position_roll_forward(spark, data_dir, out_dir=out_dir)
    return result


@parametrize_job_runs(close_while_old_bookings_land, "empty")
def test_late_arriving_trade_restates_instrument_position(run):
    positions = {
        r["instrument_id"]: (r["prior_qty"], r["qty"], r["restated"]) for r in run.rows
    }
    assert positions == {1: (20, 25, True), 2: (7, 7, False), 3: (0, 1, True)}


def feed_shuffled_trades(job, spark, data_dir: str, out_dir: str):
    trades = read_rows(data_dir, "trades")
    inbox = Path(out_dir, "inbox")
    Random(9).shuffle(trades)
    inbox.mkdir()
    for n, batch in enumerate(
        [trades[:500], trades[400:1000], trades[1000:] + trades[:100]]
    ):
        pq.write_table(as_arrow("trades", batch), inbox / f"{n}.parquet")
        result = job(spark, data_dir, inbox=str(inbox), out_dir=out_dir)
    return result


@parametrize_job_runs(
    partial(feed_shuffled_trades, streams.stream_trade_ingest), "awkward"
)
def test_streamed_trades_are_ingested_or_quarantined_exactly_once(run):
    assert_same_rows(run.rows, run_sql(run.data_dir, streams_sql.STREAM_TRADE_INGEST))
    assert_same_rows(read_table(run.store.spark, run.store.root, "trades"), run.rows)
    quarantined = run.store.read_all("quarantine").collect()
    assert all(row.reason for row in quarantined)
    stored_ids = sorted(row["trade_id"] for row in [*run.rows, *quarantined])
    assert stored_ids == sorted(
        {row["trade_id"] for row in read_rows(run.data_dir, "trades")}
    )


@parametrize_job_runs(
    partial(feed_shuffled_trades, streams.stream_position_lifo), "awkward"
)
def test_positions_handle_out_of_order_and_duplicate_trades(run):
    assert_same_rows(run.rows, run_sql(run.data_dir, streams_sql.STREAM_POSITION_LIFO))
