"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of an iterative job, and gives
the planner accurate size statistics, column pruning and filter pushdown when it is read back.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from ledgerwood.sources.files import FileSystem, literal

_scope: ContextVar[ExitStack | None] = ContextVar("staging_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerwood-"))
    return sc.getCheckpointDir()


def _create_temp_dir(spark: SparkSession) -> tuple[str, Callable[[], None]]:
    checkpoint_dir = _get_checkpoint_dir(spark)
    return FileSystem(spark, checkpoint_dir).make_temporary_folder(checkpoint_dir)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when the Spark application exits."""
    path, _ = _create_temp_dir(spark)
    return path


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete tables staged in this block on exit. Write any results before leaving the block."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def _create_scoped_dir(spark: SparkSession) -> str:
    path, cleanup = _create_temp_dir(spark)
    if cleanup_stack := _scope.get():
        cleanup_stack.callback(cleanup)
    return path


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a scratch table and return a scan of it.

    The table is deleted when the enclosing ``staging_scope`` exits, or else on application exit.
    """
    spark = df.sparkSession
    path = _create_scoped_dir(spark)
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(literal(path))


def stage_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Stage ``df`` as a bucketed table, so that grouping by ``key`` needs no shuffle.

    Spark only reads bucketing metadata from the catalog. The temporary catalog entry is dropped
    once the table has been resolved, which leaves the data files in place.
    """
    spark = df.sparkSession
    temp_table = f"staged_{uuid4().hex}"
    num_buckets = min(
        max(num_buckets, 2),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    writer = df.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    writer.saveAsTable(
        temp_table, "parquet", path=f"{_create_scoped_dir(spark)}/buckets"
    )
    try:
        return spark.table(temp_table)
    finally:
        spark.sql(f"DROP TABLE {temp_table}")


def stage_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Stage ``df`` and, in the same job, count all rows or only those matching ``condition``."""
    observation = Observation()
    count_expr = count_if(lit(True) if condition is None else condition)
    staged_df = stage(df.observe(observation, count_expr.alias("rows")))
    return staged_df, observation.get["rows"]
