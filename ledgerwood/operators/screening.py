"""Validate raw rows and split them into clean and quarantine partitions.

Checks populate the ``outcome`` column, and a row keeps the outcome of the first check it fails. A
single write then partitions the table into ``zone=clean`` and ``zone=quarantine``. Invalid values
are never corrected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    input_file_name,
    isnotnull,
    isnull,
    lit,
    when,
)

from ledgerwood.operators.joins import skew_join
from ledgerwood.operators.running import with_running_aggregates, total
from ledgerwood.sources.delimited import read_extract
from ledgerwood.sources.schemas import SCHEMAS
from ledgerwood.sources.store import Commit, PendingCommit
from ledgerwood.sources.tables import ORIGIN_COLUMNS, cluster_by_range

LOADED = "loaded"


def reject_rows(df: DataFrame, outcome: str, condition: Column) -> DataFrame:
    """Set ``outcome`` on rows that match ``condition`` and are not already rejected."""
    outcome_expr = when(condition, outcome)
    if "outcome" in df.columns:
        outcome_expr = coalesce("outcome", outcome_expr)
    return df.withColumn("outcome", outcome_expr)


def read_validated_extract(
    spark: SparkSession, path: str | list[str], table: str
) -> DataFrame:
    """Read delimited text files and flag rows that are ``malformed`` or ``incomplete``."""
    null_checks = [isnull(field.name) for field in SCHEMAS[table] if not field.nullable]
    origin_columns = {
        "origin_file": input_file_name(),
        "origin_row": lit(None).cast("long"),
    }
    df = read_extract(spark, path, SCHEMAS[table]).withColumns(origin_columns)
    df = reject_rows(df, "malformed", col("malformed")).drop("malformed")
    return reject_rows(
        df, "incomplete", array_contains(array(lit(False), *null_checks), True)
    )


def reject_orphans(
    df: DataFrame, outcome: str, foreign_key: str, valid_ids: DataFrame
) -> DataFrame:
    """Reject rows whose non-null ``foreign_key`` is not in ``valid_ids``, a column of unique ids."""
    lookup = valid_ids.toDF(foreign_key).withColumn("_known", lit(True))
    joined = skew_join(df, lookup, foreign_key, "left").select(*df.columns, "_known")
    return reject_rows(joined, outcome, isnotnull(foreign_key) & isnull("_known")).drop(
        "_known"
    )


def reject_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Flag duplicates among valid rows, keeping the row with the greatest ``order_by`` per key.

    Ties go to the last row in source order. ``df`` must include ``ORIGIN_COLUMNS``, which allow a
    skewed key to be split into slices even when its rows are exact duplicates.
    """
    aggregates = {"_rivals": total(isnull("outcome").cast("int"))}
    ranked = with_running_aggregates(
        df, keys, [*order_by, *ORIGIN_COLUMNS], aggregates, backward=True
    )
    return reject_rows(ranked, "duplicate", col("_rivals") > 1).drop("_rivals")


def write_clean_and_quarantine(
    pending_commit: PendingCommit,
    table: str,
    df: DataFrame,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Write both partitions and return the clean rows. Rejected rows keep their origin columns."""
    is_rejected = isnotnull("outcome")
    output_df = df.withColumns(
        {
            **{name: when(is_rejected, col(name)) for name in ORIGIN_COLUMNS},
            "outcome": coalesce("outcome", lit(LOADED)),
            "zone": when(is_rejected, "quarantine").otherwise("clean"),
        }
    )
    if cluster_by:
        output_df = cluster_by_range(output_df, ["zone", *cluster_by])
    pending_commit.write(table, output_df, partition_by=["zone"])
    return read_clean_rows(pending_commit, table)


def read_clean_rows(commit: Commit, table: str) -> DataFrame:
    """Read a table's clean rows, with only its declared columns."""
    return (
        commit.read(table)
        .filter("zone = 'clean'")
        .drop("zone", "outcome", *ORIGIN_COLUMNS)
    )


def read_quarantined_rows(commit: Commit, table: str) -> DataFrame:
    """Read a table's rejected rows, with their outcome, source file and row number."""
    return commit.read(table).filter("zone = 'quarantine'").drop("zone")
