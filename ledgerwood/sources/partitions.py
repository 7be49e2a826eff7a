"""Copy-on-write updates and deletes for partitioned Parquet tables.

Each partition is a single directory of materialized rows, so no merge on read is needed. A commit
rewrites the partitions affected by its batch and references the existing directories of the rest.
A failure before the commit marker is written leaves the previous table version intact.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit
from pyspark.sql.types import StructType

from ledgerwood.operators.joins import skew_join, union_all
from ledgerwood.sources.files import literal
from ledgerwood.sources.scratch import stage
from ledgerwood.sources.store import Commit, PendingCommit, Store

STATE_BUCKETS = "spark.ledgerwood.stateBuckets"
PARTITION_COLUMN = "part"


def hash_partition_expr(spark: SparkSession, *columns: str) -> str:
    """Build a hash partition expression with ``STATE_BUCKETS`` buckets (default: one per core)."""
    num_buckets = spark.conf.get(
        STATE_BUCKETS, str(spark.sparkContext.defaultParallelism)
    )
    return f"pmod(xxhash64({', '.join(columns)}), {int(num_buckets)})"


def month_partition_expr(date_col: str) -> str:
    """Build a monthly partition expression, so date-ordered data rarely rewrites old partitions."""
    return f"nvl(year({date_col}) * 100 + month({date_col}), 0)"


@dataclass(frozen=True)
class _PartitionedTable:
    """Base class for partitioned tables.

    ``partition_by`` is a low-cardinality integer SQL expression, fixed by the first write.
    """

    store: Store
    name: str
    partition_by: str = "0"

    def partitions_of(self, df: DataFrame) -> set[int]:
        return {part for (part,) in df.select(self._partition()).distinct().collect()}

    def matching(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the stored rows that match ``df``. The join keys must determine the partition."""
        stored_df = self.read(self.partitions_of(df))
        return skew_join(stored_df, df.select(*on).distinct(), on, "semi").select(
            *stored_df.columns
        )

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        raise NotImplementedError

    def _layout(self) -> dict:
        last_commit = self.store.last_with(self.name)
        return (
            last_commit.facts[self.name]
            if last_commit
            else {"partition_by": self.partition_by}
        )

    def _partition(self) -> Column:
        return expr(self._layout()["partition_by"]).cast("int")

    def _write(self, pending_commit: PendingCommit, df: DataFrame) -> DataFrame:
        pending_commit.facts[self.name] = dict(self._layout())
        # Rebalance to avoid small files while still splitting large partitions.
        partitioned_df = df.withColumn(PARTITION_COLUMN, self._partition()).hint(
            "rebalance", PARTITION_COLUMN
        )
        return pending_commit.write(
            self.name, partitioned_df, partition_by=[PARTITION_COLUMN]
        ).drop(PARTITION_COLUMN)


class AppendOnlyTable(_PartitionedTable):
    """A partitioned table that only supports appends."""

    def append(self, pending_commit: PendingCommit, df: DataFrame) -> DataFrame:
        """Append ``df`` and return a scan of the written rows."""
        return self._write(pending_commit, df)

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read committed rows, optionally restricted to ``partitions``."""
        df = self.store.read_all(self.name)
        partition_filter = (
            lit(True)
            if partitions is None
            else col(PARTITION_COLUMN).isin(list(partitions))
        )
        return df.filter(partition_filter).drop(PARTITION_COLUMN)


class PartitionOverwriteTable(_PartitionedTable):
    """A table that is updated by overwriting individual partitions."""

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read committed rows from ``partitions`` (default: all), listing no other directories."""
        if not (last_commit := self.store.last_with(self.name)):
            raise FileNotFoundError(f"no table {self.name} in {self.store.root}")
        return self._scan(last_commit, partitions)

    def read_drafted(self, pending_commit: PendingCommit) -> DataFrame:
        """Read the full table as of a pending commit, which must have modified it."""
        return self._scan(pending_commit, None)

    def overwrite(
        self, pending_commit: PendingCommit, partitions: Iterable[int], df: DataFrame
    ) -> None:
        """Overwrite ``partitions`` with ``df``, dropping any that receive no rows."""
        partition_dirs = dict(self._layout().get("folders", {}))
        pending_commit.supersede(
            partition_dirs.pop(part)
            for part in map(str, partitions)
            if part in partition_dirs
        )
        self._write(pending_commit, df)
        for path in self.store.files.glob(
            f"{pending_commit.path}/{self.name}", f"{PARTITION_COLUMN}=*"
        ):
            part = path.rpartition("=")[2]
            if part in partition_dirs:
                raise ValueError(
                    f"rows for partition {part} of {self.name}, which was not named"
                )
            partition_dirs[part] = (
                f"{pending_commit.folder}/{self.name}/{PARTITION_COLUMN}={part}"
            )
        pending_commit.facts[self.name]["folders"] = partition_dirs

    def upsert(
        self,
        pending_commit: PendingCommit,
        df: DataFrame,
        keys: Sequence[str],
        deleting: DataFrame | None = None,
    ) -> None:
        """Delete rows matching the non-null keys in ``deleting``, then upsert ``df``.

        A row that changes partition must appear in both, with its old values in ``deleting``.
        """
        if not self.store.last_with(self.name):
            self.overwrite(pending_commit, [], df)
            return
        changes_df = df.withColumn("_stays", lit(True))
        observation = Observation()
        if deleting is not None:
            changes_df = union_all([changes_df, deleting])
        changes_df = stage(
            changes_df.observe(
                observation, collect_set(self._partition()).alias("touched")
            )
        )
        affected_partitions = observation.get["touched"]
        unchanged_df = self.read(affected_partitions).join(
            changes_df, list(keys), "left_anti"
        )
        upserts_df = changes_df.filter("_stays").select(*df.columns)
        self.overwrite(
            pending_commit, affected_partitions, upserts_df.unionByName(unchanged_df)
        )

    def _scan(self, commit: Commit, partitions: Iterable[int] | None) -> DataFrame:
        partition_dirs = commit.facts[self.name]["folders"]
        selected = (
            partition_dirs.keys()
            if partitions is None
            else partition_dirs.keys() & map(str, partitions)
        )
        paths = [
            literal(f"{self.store.root}/{partition_dirs[part]}")
            for part in sorted(selected)
        ]
        *data_fields, _ = StructType.fromJson(commit.schemas[self.name])
        return self.store.spark.read.schema(StructType(data_fields)).parquet(*paths)
