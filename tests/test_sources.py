"""Tests for schema validation, CSV extracts, commits and staging."""

from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise, product
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from ledgerwood.concurrency import run_concurrently
from ledgerwood.operators.checks import PrimaryKeyError
from ledgerwood.operators.portfolio.quotes import deduplicate_quotes
from ledgerwood.operators.screening import read_clean_rows, read_quarantined_rows
from ledgerwood.plans import banking, loads
from ledgerwood.sources.delimited import read_extract, write_extract
from ledgerwood.sources.schemas import SCHEMAS, SchemaMismatch
from ledgerwood.sources.scratch import stage, staging_scope
from ledgerwood.sources.store import Store
from ledgerwood.sources.tables import read_table
from tests.support.runs import parametrize_job_runs
from tests.support.tables import (
    assert_same_rows,
    make_df,
    read_rows,
    collect_rows,
    write_tables,
)

SPARK_ERRORS = (PySparkException, Py4JJavaError)
HEADER = "doc_id,client_id,doc_date,doc_type,doc_number,doc_serial\n"


def make_purchase(purchase_id: int, **overrides) -> dict:
    defaults = {
        "customer_id": 1,
        "amount": Decimal(5),
        "ord_time": datetime(2021, 1, 1),
    }
    return {"purchase_id": purchase_id, **defaults, **overrides}


def test_read_fails_on_missing_column_or_type_mismatch(spark, tmp_path):
    invalid_df = spark.range(1).selectExpr("INT(id) AS instrument_id", "'A' AS code")
    invalid_df.write.parquet(str(tmp_path / "instruments.parquet"))
    with pytest.raises(SchemaMismatch, match="instrument_id is int.*name is missing"):
        read_table(spark, str(tmp_path), "instruments")


def test_extract_round_trip_preserves_text(spark, tmp_path):
    # Synthetic text: every short combination of characters that delimited formats tend to corrupt.
    chars = ["", " ", "\t", ",", '"', "\\", "\n", "\r", "#", "0", "é", "﻿", "\x00", "N"]
    texts = [None, "null", "x" * 100_000, *map("".join, product(chars, repeat=3))]
    rows = [
        dict(
            zip(
                SCHEMAS["id_docs"].names,
                (n, None, date(987, 1, 2), text, texts[n - 1], text),
            )
        )
        for n, text in enumerate(texts)
    ]
    path = str(tmp_path / "extract")
    write_extract(make_df(spark, "id_docs", rows), path)
    actual = read_extract(spark, path, SCHEMAS["id_docs"])
    assert_same_rows(actual, [row | {"malformed": False} for row in rows])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_rows_are_flagged_and_keep_valid_fields(spark, tmp_path, line_end):
    # Synthetic records; all but the first are deliberately malformed.
    records = [
        "1,7,2012-03-01,P,007,a",
        "2,x,2012-03-01,P,007,a",
        "3,7,2012-02-30,P,007,a",
    ]
    records += ["4,7,2012,P,007,a", "5,7,2012-03-01,P,007", "6,7.5,2012-03-01,P,007,a"]
    (tmp_path / "part.csv").write_text(HEADER + "\n".join(records), newline=line_end)
    df = read_extract(spark, str(tmp_path), SCHEMAS["id_docs"], line_end)
    day = date(2012, 3, 1)
    assert [
        (r.client_id, r.doc_date, r.doc_number, r.malformed) for r in df.collect()
    ] == [
        (7, day, "007", False),
        (None, day, "007", True),
        (7, None, "007", True),
        (7, None, "007", True),
        (7, day, "007", True),
        (None, day, "007", True),
    ]
    assert df.filter("malformed").count() == 5
    assert df.select("doc_id").count() == 6


@pytest.mark.parametrize(
    "header",
    [
        HEADER.replace("doc_number,doc_serial", "doc_serial,doc_number"),
        "doc_id,client_id\n",
    ],
)
def test_read_fails_on_header_mismatch(spark, tmp_path, header):
    (tmp_path / "part.csv").write_text(header + "1,7,2012-03-01,P,007,a\n")
    with pytest.raises(SPARK_ERRORS, match="header"):
        read_extract(spark, str(tmp_path), SCHEMAS["id_docs"]).collect()


def test_multi_table_commit_is_atomic(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.publish(left=spark.range(1), right=spark.range(1))
    failing_df = spark.range(2).filter("assert_true(id < 1) IS NULL")
    with pytest.raises(SPARK_ERRORS):
        store.publish(left=spark.range(2), right=failing_df)
    assert (store.read("left").count(), store.read("right").count()) == (1, 1)
    store.publish(left=spark.range(3), right=spark.range(3))
    assert (store.read("left").count(), store.read("right").count()) == (3, 3)


def test_append_is_idempotent_across_retries_and_failures(spark, tmp_path):
    store = Store(spark, tmp_path / "a folder [1]")
    assert store.append_once(
        "purchases", make_df(spark, "purchases", [make_purchase(1)]), "day 1/a"
    )
    initial_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    with pytest.raises(SPARK_ERRORS, match="purchases.amount must not be null"):
        invalid_batch = make_df(
            spark, "purchases", [make_purchase(2), make_purchase(3, amount=None)]
        )
        store.append_once("purchases", invalid_batch, "day-2")
    valid_batch = make_df(spark, "purchases", [make_purchase(2), make_purchase(3)])
    assert store.append_once("purchases", valid_batch, "day-2")
    assert not store.append_once("purchases", valid_batch, "day-2")
    with pytest.raises(SchemaMismatch):
        store.append_once("purchases", valid_batch.drop("amount"), "day-3")
    assert_same_rows(
        store.read_all("purchases"),
        [make_purchase(1), make_purchase(2), make_purchase(3)],
    )
    assert initial_mtimes == {path: path.stat().st_mtime_ns for path in initial_mtimes}


def test_stage_writes_to_checkpoint_directory(spark):
    files = stage(spark.range(5)).inputFiles()
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(root.removeprefix("file:") in path for path in files)


def test_staging_scope_cleans_up_only_its_own_files(spark):
    outer_df = stage(spark.range(5))
    with staging_scope():
        scoped_dfs = run_concurrently(
            spark, lambda: stage(outer_df), lambda: stage(outer_df)
        )
        published = Store(spark).publish(rows=scoped_dfs[0])
    staged_files = [
        Path(urlparse(file).path) for df in scoped_dfs for file in df.inputFiles()
    ]
    assert staged_files and not any(file.exists() for file in staged_files)
    assert outer_df.count() == published.read("rows").count() == 5


def assert_sorted_without_overlap(folder: Path):
    def read_sort_keys(path: Path) -> list:
        rows = pq.read_table(path, columns=["client_id", "ts", "txn_id"]).to_pylist()
        return [[(value is not None, value) for value in row.values()] for row in rows]

    keys_per_file = sorted(filter(None, map(read_sort_keys, folder.glob("*.parquet"))))
    assert len(keys_per_file) > 1
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert all(
        previous[-1] < current[0] for previous, current in pairwise(keys_per_file)
    )


@pytest.mark.parametrize(
    ("job", "folder"),
    [(banking.sink_clustered, "txns"), (loads.bank_ledger_load, "txns/zone=clean")],
)
def test_transactions_are_stored_in_order(tuned_spark, datasets, tmp_path, job, folder):
    session = tuned_spark({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    job(session, datasets["awkward"], out_dir=str(tmp_path))
    commit = Store(session, tmp_path).latest()
    assert commit.read("txns").count() == len(read_rows(datasets["awkward"], "txns"))
    assert_sorted_without_overlap(Path(commit.path) / folder)


@parametrize_job_runs(loads.portfolio_load, "awkward")
def test_load_deduplicates_quotes_and_tracks_quarantined_row_lineage(run):
    commit = run.store.latest()
    spark = run.store.spark
    instruments = read_clean_rows(commit, "instruments")
    expected = deduplicate_quotes(read_table(spark, run.data_dir, "quotes")).join(
        instruments, "instrument_id"
    )
    assert_same_rows(
        read_clean_rows(commit, "quotes"), collect_rows(expected.drop("code", "name"))
    )

    trades = read_rows(run.data_dir, "trades")
    quarantined = collect_rows(read_quarantined_rows(commit, "trades"))
    assert all(
        trades[row["origin_row"]]["trade_id"] == row["trade_id"] for row in quarantined
    )
    assert len(quarantined) + read_clean_rows(commit, "trades").count() == len(trades)


@parametrize_job_runs(loads.activity_store_load, "awkward")
def test_id_counters_exceed_all_ids_including_orphans(run):
    counters = run.store.read("id_counters")
    assert_same_rows(
        counters, [{"m_id": 2801, "mer_node": 2901, "usr_id": 100, "mtu_id": 1000}]
    )


def test_load_fails_on_duplicate_primary_key(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", txns=[{"txn_id": 4}, {"txn_id": 4}])
    with pytest.raises(PrimaryKeyError, match="txns: duplicate at 4"):
        loads.bank_ledger_load(spark, data_dir, out_dir=str(tmp_path / "out"))
    assert Store(spark, tmp_path / "out").latest() is None
