"""Jobs for CSV export and import, batch appends, and listing a store's unreferenced directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from ledgerwood.operators.screening import (
    read_validated_extract,
    write_clean_and_quarantine,
)
from ledgerwood.sources.delimited import read_extract, write_extract
from ledgerwood.sources.schemas import SCHEMAS
from ledgerwood.sources.store import Store
from ledgerwood.sources.tables import read_table


def extract_export(
    spark: SparkSession, data_dir: str, table: str, extract: str
) -> DataFrame:
    """Export a table to a new directory of CSV files and return the exported row count."""
    write_extract(read_table(spark, data_dir, table), extract)
    return read_extract(spark, extract, SCHEMAS[table]).agg(
        count("*").alias("row_count")
    )


def extract_load(
    spark: SparkSession, extract: str, table: str, out_dir: str
) -> DataFrame:
    """Load a table from CSV files into a store using its declared schema.

    Rows that are ``malformed`` or ``incomplete`` (missing a required value) are quarantined.
    Returns row counts per outcome.
    """
    with Store(spark, out_dir).commit() as commit:
        write_clean_and_quarantine(
            commit, table, read_validated_extract(spark, extract, table)
        )
    return commit.read(table).groupBy("outcome").agg(count("*").alias("row_count"))


def batch_append(
    spark: SparkSession, data_dir: str, table: str, batch: str, out_dir: str
) -> DataFrame:
    """Append a source table to the same table in a store, using ``batch`` as the idempotency key.

    Returns one row with whether the batch was appended and the target table's current row count.
    """
    appended = Store(spark, out_dir).append_once(
        table, read_table(spark, data_dir, table), batch
    )
    target_df = read_table(spark, out_dir, table)
    return target_df.agg(lit(appended).alias("appended"), count("*").alias("row_count"))


def store_leftovers(spark: SparkSession, out_dir: str) -> DataFrame:
    """List a store's unreferenced directories: superseded versions and failed writes.

    Jobs never delete output from earlier runs. Remove these manually while the store is idle.
    """
    return spark.createDataFrame(zip(Store(spark, out_dir).leftovers()), "path STRING")
