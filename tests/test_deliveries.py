"""After each incremental delivery, the store matches a full load of all rows received so far."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from ledgerwood.operators.portfolio.deliveries import TABLES, PortfolioStore
from ledgerwood.plans import deliveries, deliveries_sql
from ledgerwood.plans.loads import portfolio_load
from ledgerwood.plans.portfolio import position_snapshot
from ledgerwood.sources.delimited import write_extract
from ledgerwood.sources.schemas import SCHEMAS
from ledgerwood.sources.store import Store
from ledgerwood.sources.tables import read_table
from tests.support.runs import parametrize_job_runs
from tests.support.stops import with_crash_and_rerun
from tests.support.tables import (
    Rows,
    assert_same_rows,
    make_df,
    read_rows,
    collect_rows,
    run_sql,
    write_tables,
)


def load_test_delivery(spark, out_dir: str, name: str, **tables: Rows):
    for table, rows in tables.items():
        write_extract(make_df(spark, table, rows), f"{out_dir}/inbox/{name}/{table}")
    return deliveries.delivery_load(spark, f"{out_dir}/inbox/{name}", name, out_dir)


def to_row_multiset(df, table: str) -> Counter:
    """Count rows by their ``repr`` so that NaN values compare equal."""
    return Counter(map(repr, df.select(*SCHEMAS[table].names, "outcome").collect()))


def deliver_in_random_thirds(spark, data_dir: str, out_dir: str):
    tables = {table: read_rows(data_dir, table) for table in TABLES}
    for rows in tables.values():
        Random(4).shuffle(rows)
    portfolio, delivered = PortfolioStore(Store(spark, out_dir)), {
        table: [] for table in TABLES
    }
    for index in range(3):
        batch = {table: rows[index::3] for table, rows in tables.items()}
        delivered = {table: delivered[table] + batch[table] for table in TABLES}
        report_df = load_test_delivery(spark, out_dir, str(index), **batch)
        full_load_dir = f"{out_dir}/once/{index}"
        expected_df = portfolio_load(
            spark, write_tables(Path(full_load_dir), **delivered), full_load_dir
        )
        assert_same_rows(report_df, collect_rows(expected_df))
        for table in TABLES:
            stored_df = read_table(spark, out_dir, table).selectExpr(
                "*", "'loaded' AS outcome"
            )
            actual = to_row_multiset(stored_df, table) + to_row_multiset(
                portfolio.quarantine(table).read(), table
            )
            assert actual == to_row_multiset(
                Store(spark, full_load_dir).read(table), table
            )
    return deliveries.delivery_load(spark, f"{out_dir}/inbox/1", "1", out_dir)


@parametrize_job_runs(deliver_in_random_thirds, "awkward")
def test_late_instruments_and_corrections_match_full_load_and_reload_is_noop(run):
    assert len(run.store.commits()) == 3
    assert {row["outcome"] for row in run.rows} >= {
        "duplicate",
        "invalid",
        "unknown_instrument",
    }


def correct_a_quote(spark, _: str, out_dir: str):
    def make_quote(month: int, price: float, booked_month: int) -> dict:
        times = {
            "quote_date": date(2021, month, 1),
            "booked_at": datetime(2021, booked_month, 1),
        }
        return {"instrument_id": 1, "price": price, **times}

    trade = {"trade_id": 1, "instrument_id": 1, "side": "B", "qty": 10, "price": 1.0}
    trade |= {"trade_date": date(2021, 1, 1), "booked_at": datetime(2021, 1, 1)}
    instrument = {"instrument_id": 1, "code": " a,\n"}
    quotes = [make_quote(1, 1.0, booked_month=1), make_quote(2, 3.0, booked_month=2)]
    load_test_delivery(
        spark, out_dir, "first", instruments=[instrument], quotes=quotes, trades=[trade]
    )
    assert deliveries.portfolio_close(spark, out_dir).first().unrealized == 20
    load_test_delivery(
        spark,
        out_dir,
        "second",
        quotes=[make_quote(2, 2.0, booked_month=9)],
        trades=[trade],
    )
    with pytest.raises(ValueError, match="instruments"):
        load_test_delivery(spark, out_dir, "again", instruments=[instrument])
    write_extract(
        make_df(spark, "trades", [trade]).drop("side"), f"{out_dir}/inbox/bad/trades"
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="header|FAILED_READ_FILE"
    ):
        load_test_delivery(
            spark, out_dir, "bad", quotes=[make_quote(2, 7.0, booked_month=10)]
        )
    deliveries.portfolio_close(spark, out_dir)
    return deliveries.portfolio_close(spark, out_dir)


@parametrize_job_runs(correct_a_quote, "empty")
def test_correction_retracts_stored_quote_and_rewrites_only_its_month_partition(run):
    portfolio = PortfolioStore(run.store)
    (report,) = run.rows
    assert (
        report["stored_trades"],
        report["refused_trades"],
        report["unrealized"],
    ) == (1, 1, 10)
    retracted_df = portfolio.quarantine("quotes").read().select("price", "outcome")
    assert retracted_df.collect() == [(3.0, "duplicate")]
    assert (
        portfolio.deliveries() == ["first", "second"] and len(run.store.commits()) == 4
    )
    assert all(
        "delivery.first" in file
        for file in portfolio.quotes.read([202101]).inputFiles()
    )
    positions = collect_rows(position_snapshot(run.store.spark, run.store.root))
    assert_same_rows(run.store.read("positions"), positions)


@pytest.mark.parametrize(
    "run",
    [
        (
            with_crash_and_rerun(deliveries.portfolio_close_from_extracts, *failpoint),
            "awkward",
        )
        for failpoint in ((0, True), (2, False))
    ],
    ids=["after the first load", "during the second"],
    indirect=True,
)
def test_interrupted_delivery_is_stored_exactly_once(run):
    assert_same_rows(
        run.rows, run_sql(run.data_dir, deliveries_sql.PORTFOLIO_CLOSE_FROM_EXTRACTS)
    )
    assert len(run.store.commits()) == 4
