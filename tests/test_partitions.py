"""A batch reads and rewrites only the affected partitions, and a failure leaves them intact."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from ledgerwood.plans.exchange import store_leftovers
from ledgerwood.sources.partitions import (
    STATE_BUCKETS,
    AppendOnlyTable,
    PartitionOverwriteTable,
    hash_partition_expr,
)
from ledgerwood.sources.store import Store
from tests.support.stops import InjectedFailure


def cells(store: Store) -> PartitionOverwriteTable:
    return PartitionOverwriteTable(store, "cells", "id DIV 10")


def upsert(store: Store, step: int, upserted: range, deleted: range = range(0)) -> None:
    def make_id_df(ids: range):
        return store.spark.range(ids.start, ids.stop, ids.step, 1)

    with store.commit() as txn:
        updates = make_id_df(upserted).selectExpr("id", f"{step} AS step")
        cells(store).upsert(txn, updates, ["id"], deleting=make_id_df(deleted))


def get_input_files(df) -> set[Path]:
    return {Path(urlparse(file).path) for file in df.inputFiles()}


def test_upserts_and_deletes_leave_no_duplicates(spark, tmp_path):
    store, expected = Store(spark, tmp_path), {}
    for step in range(8):
        upserted, deleted = range(4 * step, 4 * step + 9), range(step % 3, 4 * step, 3)
        upsert(store, step, upserted, deleted)
        expected = {key: value for key, value in expected.items() if key not in deleted}
        expected |= dict.fromkeys(upserted, step)
        assert sorted(map(tuple, cells(store).read().collect())) == sorted(
            expected.items()
        )
    assert get_input_files(cells(store).read()) == set(tmp_path.rglob("*.parquet"))


def test_upsert_preserves_untouched_partitions_and_drops_empty_ones(spark, tmp_path):
    store = Store(spark, tmp_path)
    upsert(store, 0, range(30))
    untouched_files = get_input_files(cells(store).read([0]))
    upsert(store, 1, range(15, 16), deleted=range(20, 30))
    rewritten_files = get_input_files(cells(store).read()) - untouched_files
    assert untouched_files < get_input_files(cells(store).read())
    assert {file.parent.name for file in rewritten_files} == {"part=1"}
    upsert(store, 2, range(0), deleted=range(20))
    assert cells(store).read().collect() == []


def test_failed_commit_preserves_table_and_next_run_deletes_no_files(spark, tmp_path):
    upsert(first_run := Store(spark, tmp_path), 0, range(20))
    with pytest.raises(InjectedFailure), first_run.commit() as failed_txn:
        cells(first_run).upsert(
            failed_txn, spark.sql("SELECT 3L AS id, 1 AS step"), ["id"]
        )
        raise InjectedFailure
    second_run = Store(spark, tmp_path)
    files_before = set(tmp_path.rglob("*.parquet"))
    assert dict(cells(second_run).read().collect()) == dict.fromkeys(range(20), 0)
    upsert(second_run, 2, range(3, 4))
    assert files_before < set(tmp_path.rglob("*.parquet"))
    orphan_dirs = [
        Path(row.path) for row in store_leftovers(spark, str(tmp_path)).collect()
    ]
    live_files = {
        file
        for file in tmp_path.rglob("*.parquet")
        if not set(orphan_dirs) & set(file.parents)
    }
    assert live_files == get_input_files(cells(second_run).read())


def test_full_refresh_keeps_only_latest_version(spark, tmp_path):
    store = Store(spark, tmp_path)
    for size in (1, 2, 3):
        store.publish(numbers=spark.range(size, numPartitions=1))
    assert store.read("numbers").count() == 3
    assert get_input_files(store.read("numbers")) == set(tmp_path.rglob("*.parquet"))


def test_overwrite_rejects_rows_outside_target_partitions(spark, tmp_path):
    upsert(store := Store(spark, tmp_path), 0, range(20))
    with pytest.raises(ValueError, match="partition 1"), store.commit() as txn:
        cells(store).overwrite(txn, [0], spark.sql("SELECT 15L AS id, 1 AS step"))


def test_key_lookup_reads_only_its_bucket(tuned_spark):
    session = tuned_spark(
        {STATE_BUCKETS: "5", "spark.sql.maxMetadataStringLength": "2000"}
    )
    store = Store(session)
    for step in range(2):
        totals = PartitionOverwriteTable(
            store, "totals", hash_partition_expr(session, "id")
        )
        ledger = AppendOnlyTable(store, "ledger", hash_partition_expr(session, "id"))
        batch_df = session.range(50).selectExpr("id", f"{step} AS step")
        with store.commit() as txn:
            totals.upsert(txn, ledger.append(txn, batch_df), ["id"])
        session.conf.set(STATE_BUCKETS, "3")
    total, entries = (
        table.matching(session.range(7, 8), ["id"]) for table in (totals, ledger)
    )
    assert len({file.parent for file in get_input_files(total)}) == 1
    plan = entries._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[.*\(part#\d+ = \d\)", plan)
    assert sorted(total.collect()) == [(7, 1)]
    assert sorted(entries.collect()) == [(7, 0), (7, 1)]
