"""Streaming file sources that read Parquet files as they arrive in a directory."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import format_string, lit, percentile_approx, when

from ledgerwood.sources.files import literal
from ledgerwood.sources.schemas import SCHEMAS
from ledgerwood.sources.scratch import stage_and_count
from ledgerwood.sources.store import Store

# By default Spark skips files a week older than the newest, which can miss moved or restored files.
_MAX_FILE_AGE = "365000d"


def read_feed(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Stream all files under ``inbox`` using the table's schema. Files must arrive atomically."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", _MAX_FILE_AGE)
    return reader.parquet(inbox, recursiveFileLookup=True)


def backfill(
    df: DataFrame, arrival_order: Column, staging_dir: str, num_batches: int
) -> Iterator[str]:
    """Replay a stored table into an inbox in batches, split by the numeric ``arrival_order``.

    Yields the inbox path after each batch for the caller to process. Batches are persisted in
    ``staging_dir``, so a rerun delivers those left by an interrupted run, then any new rows.
    Delivery is append-only, so this fails if a delivered row was deleted or updated in the table.
    """
    store = Store(df.sparkSession, staging_dir)
    inbox = f"{store.root}/inbox"
    store.files.make_folder(inbox)
    if store.latest():
        if store.files.glob(inbox, "*"):
            yield inbox
        yield from _move_deliveries_to_inbox(store, inbox)
        reader = df.sparkSession.read.schema(df.schema)
        delivered_df = reader.parquet(literal(inbox), recursiveFileLookup=True)
        if not delivered_df.exceptAll(df).isEmpty():
            raise ValueError(
                f"rows fed to {inbox} are gone from the table; start a new store"
            )
        df, new_row_count = stage_and_count(df.exceptAll(delivered_df))
        if not new_row_count:
            return
    _stage_deliveries(store, df, arrival_order, num_batches)
    yield from _move_deliveries_to_inbox(store, inbox)


def _stage_deliveries(
    store: Store, df: DataFrame, arrival_order: Column, num_batches: int
) -> None:
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    bounds = df.agg(percentile_approx(arrival_order, quantiles)).first()[0] or []
    batch_id = sum(
        (when(arrival_order > bound, 1).otherwise(0) for bound in bounds[:-1]), lit(0)
    )
    with store.commit() as pending_commit:
        if bounds:
            batched_df = df.withColumn("delivery", format_string("%06d", batch_id))
            pending_commit.write("rows", batched_df, partition_by=["delivery"])
        else:
            pending_commit.write("rows/delivery=000000", df)


def _move_deliveries_to_inbox(store: Store, inbox: str) -> Iterator[str]:
    commit = store.latest()
    for batch_path in store.files.glob(commit.path, "rows/delivery=*"):
        store.files.move(
            batch_path, f"{inbox}/{commit.number:06d}-{batch_path.rpartition('=')[2]}"
        )
        yield inbox
