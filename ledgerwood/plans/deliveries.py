"""Jobs that ingest delivered portfolio extracts and compute closing positions.

A delivery is a folder with one subfolder of CSV files for each table it includes. The load and
close jobs share one store and can be scheduled independently; any portfolio job can read the store.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerwood.concurrency import run_concurrently
from ledgerwood.functions.dates import start_of_day
from ledgerwood.operators.checks import violates_any_constraint
from ledgerwood.operators.joins import union_all
from ledgerwood.operators.portfolio.deliveries import TABLES, PortfolioStore
from ledgerwood.operators.screening import read_validated_extract
from ledgerwood.plans.portfolio import POSITION_DATE
from ledgerwood.plans.rules import get_domains
from ledgerwood.sources.delimited import write_extract
from ledgerwood.sources.files import FileSystem, literal
from ledgerwood.sources.store import Store
from ledgerwood.sources.tables import read_tables

_CLOSE = "instrument_id stored_trades refused_trades qty avg_cost realized unrealized".split()


def _load_delivery(portfolio: PortfolioStore, folder: str, delivery: str) -> None:
    if delivery in portfolio.deliveries():
        return
    spark = portfolio.store.spark
    paths_by_table = {
        table: FileSystem(spark, folder).glob(folder, table) for table in TABLES
    }
    if not any(paths_by_table.values()):
        raise FileNotFoundError(f"{folder} holds none of {', '.join(TABLES)}")
    tables = {
        table: read_validated_extract(spark, list(map(literal, paths)), table)
        for table, paths in paths_by_table.items()
    }
    portfolio.load(
        delivery, tables, violates_any_constraint(get_domains("instruments"))
    )


def _export_deliveries(
    spark: SparkSession, data_dir: str, depot: Store, second_from: date
) -> str:
    """Write both deliveries atomically, unless already exported, and return their parent folder."""
    if not depot.latest():
        instruments, quotes, trades = read_tables(spark, data_dir, *TABLES)
        is_before_cutoff = col("booked_at") < start_of_day(second_from)
        extracts = {"1/instruments": instruments}
        for table, df in (("quotes", quotes), ("trades", trades)):
            extracts |= {
                f"1/{table}": df.filter(is_before_cutoff),
                f"2/{table}": df.filter(~is_before_cutoff),
            }
        with depot.commit("export") as transaction:
            targets = (
                (df, f"{transaction.path}/{name}") for name, df in extracts.items()
            )
            run_concurrently(
                spark, *(partial(write_extract, *target) for target in targets)
            )
    return depot.latest().path


def delivery_load(
    spark: SparkSession, folder: str, delivery: str, out_dir: str
) -> DataFrame:
    """Load a folder of CSV extracts into the portfolio store, at most once per ``delivery`` name.

    New trades are appended, quotes are merged and rejected rows are quarantined; an invalid header
    fails the whole delivery. Returns cumulative counts of delivered rows per table and outcome.
    """
    portfolio = PortfolioStore(Store(spark, out_dir))
    _load_delivery(portfolio, folder, delivery)
    return portfolio.account()


def portfolio_close(
    spark: SparkSession, out_dir: str, as_of: date = POSITION_DATE
) -> DataFrame:
    """Value the portfolio from the store's current state and overwrite its ``positions`` table.

    Returns one row per stored share, with its counts of stored and rejected trades.
    """
    return (
        PortfolioStore(Store(spark, out_dir))
        .close(as_of)
        .read("closes")
        .select(*_CLOSE)
    )


def portfolio_close_from_extracts(
    spark: SparkSession,
    data_dir: str,
    second_from: date = date(2021, 7, 1),
    as_of: date = POSITION_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the tables as two CSV deliveries, then run a load and a close for each.

    The second contains rows booked on or after ``second_from``, so its close shows the effect of
    late-arriving trades and corrected quotes on the first. An interrupted run resumes where it
    stopped. Returns one row per delivery and share.
    """
    portfolio = PortfolioStore(Store(spark, out_dir))
    extract_store = Store(spark, f"{portfolio.store.root}/extracts")
    extracts_dir = _export_deliveries(spark, data_dir, extract_store, second_from)
    closes = []
    for delivery in ("1", "2"):
        _load_delivery(portfolio, f"{extracts_dir}/{delivery}", delivery)
        existing_close = portfolio.close_after(delivery, as_of)
        if not existing_close and delivery != portfolio.deliveries()[-1]:
            raise ValueError(
                f"the store went past delivery {delivery} without a close at {as_of}"
            )
        closes.append(existing_close or portfolio.close(as_of))
    history = union_all(close.read("closes") for close in closes)
    return history.select(col("delivery").cast("int"), *_CLOSE)
