"""Exactly-once writes for micro-batches that update multiple stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, lit, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerwood.operators.joins import skew_join
from ledgerwood.session import SHUFFLE_PARTITIONS
from ledgerwood.sources.scratch import stage, staging_scope
from ledgerwood.sources.store import PendingCommit, Store


def commit_each_batch(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[PendingCommit, DataFrame], None],
) -> DataStreamWriter:
    """Write each micro-batch as a single commit labelled with the batch id.

    On restart, Spark replays the last batch, which is skipped if already committed. The checkpoint
    is kept inside the store because batch ids are only meaningful relative to it.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch.{batch_id}"
        if store.has(label):
            # Spark saves the state of a stateful query only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with staging_scope(), store.commit(label) as pending:
            process_batch(pending, batch_df)

    checkpoint = f"{store.root}/_checkpoint"
    return stream_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        commit_batch
    )


def drop_late_and_duplicate_rows(
    pending: PendingCommit, batch_df: DataFrame, id_column: str
) -> DataFrame:
    """Return rows of an ordered stream above the previous high-water mark, deduplicated by id.

    Duplicate or late rows would be double-counted or applied out of order, with irreversible effects.
    They are written to the ``refused`` table instead, with the rejected row count in ``copies``.
    """
    previous_commit = pending.store.latest()
    last_id = previous_commit.facts.get("last_id") if previous_commit else None
    is_new = isnotnull(id_column) if last_id is None else col(id_column) > last_id
    row = struct(*batch_df.columns)
    row_counts_df = batch_df.groupBy(*batch_df.columns).agg(count("*").alias("copies"))
    first_per_id_df = (
        batch_df.filter(is_new).groupBy(id_column).agg(F.min(row).alias("first"))
    )
    is_accepted = row.eqNullSafe(col("first"))
    flagged_df = skew_join(row_counts_df, first_per_id_df, id_column, "left").select(
        *batch_df.columns,
        is_accepted.alias("admitted"),
        (col("copies") - is_accepted.cast("long")).alias("copies"),
    )
    metrics = Observation()
    max_id = greatest(F.max(id_column), lit(last_id)).alias("last_id")
    flagged_df = stage(
        flagged_df.observe(metrics, max_id, F.sum("copies").alias("refused"))
    )
    pending.facts["last_id"] = metrics.get["last_id"]
    if metrics.get["refused"]:
        pending.write("refused", flagged_df.filter("copies > 0").drop("admitted"))
    return flagged_df.filter("admitted").select(*batch_df.columns)


def start(
    spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None = None
) -> StreamingQuery:
    """Start a query, optionally with fewer state stores than the session has shuffle partitions.

    Every state store writes files in every batch, even if it is empty. A query copies the session
    config at startup, so that is the only time the number of state stores can be set.
    """
    if state_partitions is None:
        return writer.start()
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, min(state_partitions, int(original_partitions)))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, original_partitions)
