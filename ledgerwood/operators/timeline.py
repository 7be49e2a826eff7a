"""As-of joins and gaps-and-islands grouping of consecutive days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, struct

from ledgerwood.operators.joins import union_all
from ledgerwood.operators.running import (
    SLICE,
    accumulate_slices,
    highest,
    build_slice_column,
)


def join_asof(
    probes: DataFrame,
    versions: DataFrame,
    *,
    key: str,
    probe_id: str,
    probe_time: Column,
    version_time: str,
) -> DataFrame:
    """Left-join each probe row to the latest version of its key at or before ``probe_time``.

    ``versions`` must have one row per non-null key and time, and ``probe_id`` must be non-null.
    Both sides are unioned and sorted by time, so a probe row never fans out to multiple versions.
    """
    version_columns = [
        version_time,
        *(c for c in versions.columns if c not in (key, version_time)),
    ]
    probe_events = probes.withColumn("_at", probe_time)
    version_events = versions.select(
        key, col(version_time).alias("_at"), struct(*version_columns).alias("_version")
    )
    # Version rows have a null probe id, so they sort before probe rows with the same timestamp.
    sort_columns = ["_at", probe_id]
    timeline = union_all([probe_events, version_events]).withColumn(
        SLICE, build_slice_column(probe_events, [key], sort_columns)
    )
    return (
        accumulate_slices(
            timeline, [key], sort_columns, {"_version": highest("_version")}
        )
        .filter(col(probe_id).isNotNull())
        .select(*probes.columns, "_version.*")
    )


def collapse_consecutive_days(
    df: DataFrame, keys: Sequence[str], date_column: str, *aggregates: Column
) -> DataFrame:
    """Collapse rows into maximal runs of consecutive days: ``min_date``, ``max_date``, ``days``.

    ``df`` must have one row per key and day, so the date range bounds each window partition's size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(date_column))
    return (
        df.withColumn("_run", date_sub(date_column, row_number))
        .groupBy(*keys, "_run")
        .agg(
            F.min(date_column).alias("min_date"),
            F.max(date_column).alias("max_date"),
            count("*").cast("int").alias("days"),
            *aggregates,
        )
        .drop("_run")
    )
