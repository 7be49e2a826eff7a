"""Jobs that publish tables to the catalog and query them by qualified name.

Any other job can read these tables by using ``catalog:<database>`` as its data directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from ledgerwood.functions.dates import Period
from ledgerwood.operators import banking
from ledgerwood.operators.joins import union_all
from ledgerwood.sources.catalog import (
    BUCKETS,
    attach_tables,
    publish_tables,
    read_catalog_table,
)
from ledgerwood.sources.store import Store
from ledgerwood.sources.tables import read_tables

_FIRST = date(2012, 4, 20)
_LAST = date(2012, 4, 25)
_CLUSTERED = {"txns": banking.STATEMENT_ORDER}


def catalog_publish(
    spark: SparkSession,
    data_dir: str,
    database: str = "bank",
    tables: str = "persons,txns",
    buckets: int = BUCKETS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write tables unchanged and register them as ``<database>.<table>``, replacing existing ones.

    Transactions are bucketed by client and sorted by client, time and id. Choose ``buckets`` so
    that each holds a few gigabytes. Returns the row count of each published table.
    """
    names = tables.split(",")
    dfs_by_name = dict(zip(names, read_tables(spark, data_dir, *names)))
    publish_tables(Store(spark, out_dir), database, dfs_by_name, _CLUSTERED, buckets)
    return union_all(
        spark.table(name).agg(
            lit(name).alias("table_name"), count("*").alias("row_count")
        )
        for name in (f"{database}.{table}" for table in names)
    )


def client_turnover(
    spark: SparkSession,
    persons: str = "bank.persons",
    txns: str = "bank.txns",
    first: date = _FIRST,
    last: date = _LAST,
    client_id: int | None = None,
    attach: str | None = None,
) -> DataFrame:
    """Compute a period's turnover per client, currency and transaction type from catalog tables.

    Passing ``client_id`` filters to one client and enables bucket pruning. If the catalog did not
    persist after the publishing job, pass that job's store path as ``attach``.
    """
    if attach:
        attach_tables(Store(spark, attach), txns.rpartition(".")[0])
    tables = read_catalog_table(spark, persons, "persons"), read_catalog_table(
        spark, txns, "txns"
    )
    return banking.compute_turnover(*tables, Period(first, last), client_id)


def catalog_client_turnover(
    spark: SparkSession,
    data_dir: str,
    first: date = _FIRST,
    last: date = _LAST,
    database: str = "bank",
    out_dir: str | None = None,
) -> DataFrame:
    """Publish clients and transactions to the catalog and report each client's turnover."""
    catalog_publish(spark, data_dir, database, out_dir=out_dir)
    return client_turnover(
        spark, f"{database}.persons", f"{database}.txns", first, last
    )
