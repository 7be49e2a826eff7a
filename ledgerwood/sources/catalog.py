"""Read and publish tables by qualified name in the session catalog.

Tables are external and a ``Store`` owns their files, so readers never see a partial write and
replacing a table deletes no data. A clustered table is bucketed by its first sort column, which
lets the planner apply bucket pruning to equality filters on that column.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from ledgerwood.concurrency import run_concurrently
from ledgerwood.sources.schemas import SCHEMAS, require_columns
from ledgerwood.sources.store import PendingCommit, Store

BUCKETS = 32

_LAYOUTS_KEY = "named_tables"


def _quote_identifier(*parts: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def read_catalog_table(
    spark: SparkSession, qualified_name: str, table: str
) -> DataFrame:
    """Read ``table``'s declared columns by catalog name. Fails if not found or on a mismatch."""
    df = spark.table(qualified_name)
    require_columns(df, SCHEMAS[table], qualified_name)
    return df.select(*SCHEMAS[table].names)


def _write_bucketed(
    pending_commit: PendingCommit,
    table: str,
    df: DataFrame,
    sort_cols: Sequence[str],
    num_buckets: int,
) -> None:
    # Matches Spark's bucket hash. Range partitioning on it yields few files but splits skewed buckets.
    bucket_id = pmod(F.hash(sort_cols[0]), lit(num_buckets))
    partitioned_df = df.repartitionByRange(bucket_id, *sort_cols)
    writer = partitioned_df.write.bucketBy(num_buckets, sort_cols[0]).sortBy(*sort_cols)
    # Bucketed writes require a catalog table. It is external, so dropping it keeps the files.
    temp_table = f"default._writing_{uuid4().hex}"
    try:
        writer.saveAsTable(
            temp_table, format="parquet", path=f"{pending_commit.path}/{table}"
        )
    finally:
        df.sparkSession.sql(f"DROP TABLE IF EXISTS {temp_table}")
    pending_commit.schemas[table] = df.schema.jsonValue()


def publish_tables(
    store: Store,
    database: str,
    tables: Mapping[str, DataFrame],
    cluster_by: Mapping[str, Sequence[str]],
    num_buckets: int = BUCKETS,
) -> None:
    """Write the tables in a single commit, then register each as ``<database>.<table>``."""
    with store.commit("catalog") as pending_commit:
        pending_commit.retire(tables)
        pending_commit.facts[_LAYOUTS_KEY] = {
            table: [cluster_by.get(table), num_buckets] for table in tables
        }

        def write_table(table: str) -> None:
            if table in cluster_by:
                _write_bucketed(
                    pending_commit, table, tables[table], cluster_by[table], num_buckets
                )
            else:
                pending_commit.write(table, tables[table])

        run_concurrently(
            store.spark, *(partial(write_table, table) for table in tables)
        )
    attach_tables(store, database)


def attach_tables(store: Store, database: str) -> None:
    """Register a store's published tables. Call at startup if there is no persistent catalog."""
    spark = store.spark
    commits_by_table = {
        t: commit
        for commit in store.commits()
        for t in commit.facts.get(_LAYOUTS_KEY, ())
    }
    if not commits_by_table:
        raise FileNotFoundError(f"no tables were published in {store.root}")
    db_location = _quote_literal(f"{store.root}/_database")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {db_location}"
    )
    for table, commit in commits_by_table.items():
        name, (sort_cols, num_buckets) = (
            _quote_identifier(database, table),
            commit.facts[_LAYOUTS_KEY][table],
        )
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} is a view or owns its files, and is left as it is"
                )
            spark.sql(f"DROP TABLE {name}")
        columns = StructType.fromJson(commit.schemas[table]).toNullable().toDDL()
        bucket_clause = ""
        if sort_cols:
            sort_clause = f"SORTED BY ({', '.join(sort_cols)})"
            bucket_clause = f"CLUSTERED BY ({sort_cols[0]}) {sort_clause} INTO {num_buckets} BUCKETS"
        location = _quote_literal(f"{commit.path}/{table}")
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet {bucket_clause} LOCATION {location}"
        )
