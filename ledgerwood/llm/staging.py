"""Staging tables for jobs whose scratch space would otherwise exceed the size of the corpus."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ledgerwood.sources import scratch

_STAGING_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Staging truncates the lineage, so upstream shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_settings_lock = Lock()
_active_writes: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str]] = {}


@contextmanager
def _staging_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the staging config.

    When threads share a session, the first to enter sets it and the last to exit restores it.
    """
    with _settings_lock:
        if not _active_writes[spark]:
            _original_settings[spark] = {
                name: spark.conf.get(name) for name in _STAGING_CONF
            }
            for name, value in _STAGING_CONF.items():
                spark.conf.set(name, value)
        _active_writes[spark] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _active_writes[spark] -= 1
            if not _active_writes[spark]:
                del _active_writes[spark]
                for name, value in _original_settings.pop(spark).items():
                    spark.conf.set(name, value)


def stage(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared checkpoint directory, free shuffle files and reload the rows."""
    with _staging_settings(rows.sparkSession):
        return scratch.stage(rows)


def stage_bucketed(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Stage ``rows`` bucketed by ``key``, for repeated joins or aggregations on that key."""
    with _staging_settings(rows.sparkSession):
        return scratch.stage_bucketed(rows, key, buckets)


def stage_with_metrics(rows: DataFrame, *aggregates: Column) -> tuple[DataFrame, list]:
    """Stage ``rows`` and also return the values of ``aggregates``, computed in the same job."""
    observation = Observation()
    names = [f"measure_{i}" for i in range(len(aggregates))]
    staged = stage(
        rows.observe(
            observation, *(agg.alias(name) for agg, name in zip(aggregates, names))
        )
    )
    return staged, [observation.get[name] for name in names]


@contextmanager
def stages_for_result() -> Iterator[Callable]:
    """Open a staging scope whose tables are deleted on exit.

    Yields a function that runs a call in the outer scope. Use it to stage tables that must outlive
    the block, e.g. ``run_in_outer_scope(stage, rows)``.
    """
    outer_context = copy_context()
    with scratch.staging_scope():
        yield outer_context.run


def stage_result(build: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``build`` and delete any intermediate tables it staged."""
    with stages_for_result() as run_in_outer_scope:
        return run_in_outer_scope(stage, build())


def iterate_with_staging(
    rows: DataFrame, step: Callable[[DataFrame], DataFrame], iterations: int
) -> DataFrame:
    """Repeatedly stage ``rows`` and apply ``step``, keeping only the last iteration's tables."""
    with ExitStack() as pending_cleanup:
        for _ in range(iterations - 1):
            context, scope = copy_context(), ExitStack()
            context.run(scope.enter_context, scratch.staging_scope())
            try:
                rows = context.run(stage, rows)
            finally:
                pending_cleanup.close()
                pending_cleanup.callback(context.run, scope.close)
            rows = context.run(step, rows)
        rows = stage(rows)
    return step(rows) if iterations > 0 else rows
