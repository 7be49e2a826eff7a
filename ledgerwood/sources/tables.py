"""Read Parquet tables with their declared schemas and cluster rows for writing."""

from collections.abc import Sequence
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType

from ledgerwood.concurrency import run_concurrently
from ledgerwood.operators.joins import union_all
from ledgerwood.sources.files import FileSystem
from ledgerwood.sources.partitions import PartitionOverwriteTable
from ledgerwood.sources.schemas import SCHEMAS, require_columns
from ledgerwood.sources.store import Commit, Store

ORIGIN_COLUMNS = ("origin_file", "origin_row")
# Commit metadata key that maps a stream's input table to the sink table accumulating its rows.
FED_INTO = "fed_into"

_CATALOG_PREFIX = "catalog:"


def read_stored_table(store: Store, table: str) -> DataFrame | None:
    """Read a table's current contents with ``ORIGIN_COLUMNS``, regardless of its storage layout."""

    def get_sink_table(commit: Commit) -> str | None:
        return commit.facts.get(FED_INTO, {}).get(table)

    commits = [
        commit
        for commit in store.commits()
        if table in commit.schemas or get_sink_table(commit)
    ]
    if not commits:
        return None
    if sink_table := get_sink_table(commits[-1]):
        return _with_origin(store.read_all(sink_table))
    if "folders" in commits[-1].facts.get(table, {}):
        return _with_origin(PartitionOverwriteTable(store, table).read())
    batches = list(
        takewhile(lambda commit: commit.is_batch_of(table), reversed(commits))
    )
    dfs = [store.read_all(table, batches)] if batches else []
    if len(batches) < len(commits):
        snapshot_df = commits[-len(batches) - 1].read(table)
        dfs.append(
            snapshot_df.filter("zone = 'clean'")
            if "zone" in snapshot_df.columns
            else snapshot_df
        )
    return union_all(map(_with_origin, dfs))


def _with_origin(rows: DataFrame) -> DataFrame:
    origin_exprs = (col("_metadata.file_path"), col("_metadata.row_index"))
    return rows.withColumns(dict(zip(ORIGIN_COLUMNS, origin_exprs)))


def _narrow_decimals(df: DataFrame, table: str) -> DataFrame:
    """Cast maximum-precision decimals, such as stored sums, to their declared types. Overflow fails."""
    decimal_fields = (
        field for field in SCHEMAS[table] if isinstance(field.dataType, DecimalType)
    )
    wide_fields = (
        f
        for f in decimal_fields
        if (f.name, f"decimal(38,{f.dataType.scale})") in df.dtypes
    )
    return df.withColumns({f.name: col(f.name).cast(f.dataType) for f in wide_fields})


def _parse_sources(spark: SparkSession, data_dir: str) -> list[str]:
    is_ambiguous = "," in data_dir and _CATALOG_PREFIX not in data_dir
    is_single_path = is_ambiguous and FileSystem(spark, data_dir).exists(data_dir)
    return [data_dir] if is_single_path else data_dir.split(",")


def _read_from_source(spark: SparkSession, source: str, table: str) -> DataFrame | None:
    if source.startswith(_CATALOG_PREFIX):
        name = f"{source.removeprefix(_CATALOG_PREFIX)}.{table}"
        origin_exprs = dict(zip(ORIGIN_COLUMNS, (lit(name), lit(None).cast("long"))))
        return (
            spark.table(name).withColumns(origin_exprs)
            if spark.catalog.tableExists(name)
            else None
        )
    store = Store(spark, source)
    if store.files.exists(path := f"{store.root}/{table}.parquet"):
        return _with_origin(spark.read.parquet(path))
    df = read_stored_table(store, table)
    return None if df is None else _narrow_decimals(df, table)


def _find(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    for source in _parse_sources(spark, data_dir):
        if (df := _read_from_source(spark, source, table)) is not None:
            return df
    if source.startswith(_CATALOG_PREFIX):
        raise FileNotFoundError(f"no table {table} in {data_dir}")
    return _with_origin(spark.read.parquet(f"{source}/{table}.parquet"))


def read_id_counters(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the next available ids from the stores in ``data_dir``, or ``None`` if none tracks them."""
    paths = (
        source
        for source in _parse_sources(spark, str(data_dir))
        if not source.startswith(_CATALOG_PREFIX)
    )
    stored_dfs = (
        read_stored_table(Store(spark, path), "id_counters") for path in paths
    )
    counter_dfs = [df.drop(*ORIGIN_COLUMNS) for df in stored_dfs if df is not None]
    return union_all(counter_dfs) if counter_dfs else None


def read_table(
    spark: SparkSession, data_dir: str, table: str, *, with_origin: bool = False
) -> DataFrame:
    """Read the declared columns of ``<data_dir>/<table>.parquet``, a file or a directory.

    ``data_dir`` may also be a job's store, ``catalog:<database>``, or a comma-separated list of
    sources. The first source containing the table is used; load output is filtered to clean rows.
    ``with_origin`` adds each row's source file and row index, or the table name for a catalog table.
    """
    df = _find(spark, str(data_dir), table)
    require_columns(df, SCHEMAS[table], table)
    return df.select(*SCHEMAS[table].names, *(ORIGIN_COLUMNS if with_origin else ()))


def read_tables(
    spark: SparkSession, data_dir: str, *tables: str, with_origin: bool = False
) -> list[DataFrame]:
    """Read several tables, listing their files concurrently, and return them in the given order."""
    read = partial(read_table, spark, data_dir, with_origin=with_origin)
    return run_concurrently(spark, *(partial(read, table) for table in tables))


def cluster_by_range(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows by ``keys`` so output files have non-overlapping key ranges.

    Partitioning uses the full composite key, so rows are distributed even if the first column is skewed.
    """
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
