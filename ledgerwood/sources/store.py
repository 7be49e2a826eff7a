"""Atomic Parquet table commits, so an interrupted or retried job never exposes partial results.

Each commit writes its tables to a new directory, then creates a marker file. Readers only see
directories with a marker. Nothing is overwritten, and a single writer is assumed. A writer deletes
superseded data only if it wrote that data itself; stale data from earlier runs is only listed.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property, partial
from typing import Any
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerwood.concurrency import run_concurrently
from ledgerwood.sources.files import FileSystem, literal
from ledgerwood.sources.schemas import enforce_schema
from ledgerwood.sources.scratch import create_scratch_dir

_COMMIT_MARKER = "_COMMITTED"
_COMMIT_GLOB = f"{'[0-9]' * 10}-{'[0-9a-f]' * 12}-*"
_METADATA_NAME = "_facts"
_REPLACED, _SUPERSEDED = "replaced", "superseded"


class Commit:
    """A set of tables published atomically in the directory ``<number>-<attempt>-<label>``."""

    def __init__(self, store: "Store", folder: str):
        number, _, label = folder.split("-", 2)
        self.store, self.folder = store, folder
        self.path = f"{store.root}/{folder}"
        self.number = int(number)
        self.label = unquote(label)

    @cached_property
    def _marker(self) -> dict[str, dict]:
        return json.loads(self.store.files.read_text(f"{self.path}/{_COMMIT_MARKER}"))

    @cached_property
    def schemas(self) -> dict[str, dict]:
        """The schema of each table."""
        return {
            table: schema
            for table, schema in self._marker.items()
            if table != _METADATA_NAME
        }

    @cached_property
    def facts(self) -> dict[str, Any]:
        """Commit metadata: small JSON values that can be read without running a Spark job."""
        return self._marker.get(_METADATA_NAME, {})

    def is_batch_of(self, table: str) -> bool:
        """Return whether this commit is a batch appended to ``table`` by ``Store.append_once``."""
        return self.label.startswith(f"{table}.")

    def read(self, table: str) -> DataFrame:
        return self.store.read_all(table, [self])


class PendingCommit(Commit):
    """A commit that is still being written."""

    def __init__(self, store: "Store", number: int, label: str):
        super().__init__(
            store, f"{number:010d}-{uuid4().hex[:12]}-{quote(label, safe='')}"
        )
        self.schemas, self.facts = {}, {_SUPERSEDED: []}

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write one table and return a DataFrame backed by the written files."""
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/{table}")
        self.schemas[table] = df.schema.jsonValue()
        return self.read(table)

    def write_all(self, **tables: DataFrame) -> None:
        """Write several tables concurrently."""
        run_concurrently(
            self.store.spark, *(partial(self.write, *table) for table in tables.items())
        )

    def replace(self, **tables: DataFrame) -> None:
        """Write tables that replace their previous versions."""
        self.retire(tables)
        self.write_all(**tables)

    def retire(self, tables: Iterable[str]) -> None:
        """Mark tables as replaced by this commit. Load output is retained for its quarantined rows."""
        for table in tables:
            previous_commit = self.store.last_with(table)
            if previous_commit and table in previous_commit.facts.get(_REPLACED, ()):
                self.supersede([f"{previous_commit.folder}/{table}"])
            self.facts.setdefault(_REPLACED, []).append(table)

    def supersede(self, folders: Iterable[str]) -> None:
        """Mark directories under the store root as obsolete once this commit completes."""
        self.facts[_SUPERSEDED].extend(list(folders))


class Store:
    """A directory of commits. Uses a scratch directory if no ``root`` is given."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else create_scratch_dir(spark)
        self.files = FileSystem(spark, self.root)
        self._commits: list[Commit] = []
        self._own_folders: set[str] = set()
        self._is_writing = False

    def commits(self) -> list[Commit]:
        """Return completed commits, oldest first, scanning only for those newer than the cache."""
        while not self._is_writing:
            cached = self._commits
            pattern = f"{cached[-1].number + 1:010d}-*" if cached else _COMMIT_GLOB
            if not (
                markers := self.files.glob(self.root, f"{pattern}/{_COMMIT_MARKER}")
            ):
                break
            self._commits = cached + [
                Commit(self, marker.split("/")[-2]) for marker in markers
            ]
        return self._commits

    def latest(self) -> Commit | None:
        commits = self.commits()
        return commits[-1] if commits else None

    def last_with(self, table: str) -> Commit | None:
        return next(
            (commit for commit in reversed(self.commits()) if table in commit.schemas),
            None,
        )

    def has(self, label: str) -> bool:
        return any(commit.label == label for commit in self.commits())

    @contextmanager
    def commit(self, label: str = "snapshot") -> Iterator[PendingCommit]:
        """Publish all the tables written in the block, or none if it fails."""
        latest = self.latest()
        pending = PendingCommit(self, latest.number + 1 if latest else 0, label)
        self._is_writing = True
        try:
            yield pending
        finally:
            self._is_writing = False
        marker = json.dumps({**pending.schemas, _METADATA_NAME: pending.facts})
        self.files.write_text(f"{pending.path}/{_COMMIT_MARKER}", marker)
        self._own_folders.add(pending.folder)
        for folder in pending.facts[_SUPERSEDED]:
            if folder.partition("/")[0] in self._own_folders:
                self.files.remove(f"{self.root}/{folder}")

    def leftovers(self) -> list[str]:
        """List paths of failed commits and superseded data, safe to delete while no job is running."""
        commits = self.commits()
        attempts = {
            path.rpartition("/")[2] for path in self.files.glob(self.root, _COMMIT_GLOB)
        }
        stale_folders = attempts - {commit.folder for commit in commits}
        stale_folders.update(*(commit.facts.get(_SUPERSEDED, ()) for commit in commits))
        return sorted(
            filter(self.files.exists, (f"{self.root}/{name}" for name in stale_folders))
        )

    def publish(self, **tables: DataFrame) -> Commit:
        """Atomically replace the given tables."""
        with self.commit() as pending:
            pending.replace(**tables)
        return pending

    def append_once(self, table: str, df: DataFrame, batch_id: str) -> bool:
        """Append a batch under the table's declared schema, unless ``batch_id`` is already committed."""
        validated_df = enforce_schema(df, table)
        label = f"{table}.{batch_id}"
        if self.has(label):
            return False
        with self.commit(label) as pending:
            pending.write(table, validated_df)
        return True

    def read(self, table: str) -> DataFrame:
        """Read the latest snapshot of a table that is fully replaced on each write."""
        if latest := self.last_with(table):
            return latest.read(table)
        raise FileNotFoundError(f"no table {table} in {self.root}")

    def read_all(
        self, table: str, commits: Sequence[Commit] | None = None
    ) -> DataFrame:
        """Read an append-only table across the given commits, or all commits by default."""
        commits = self.commits() if commits is None else commits
        table_commits = [commit for commit in commits if table in commit.schemas]
        if not table_commits:
            raise FileNotFoundError(f"no table {table} in {self.root}")
        reader = self.spark.read.schema(
            StructType.fromJson(table_commits[-1].schemas[table])
        )
        # Partition discovery would otherwise report conflicting directories across commits.
        reader = reader.option("ignoreInvalidPartitionPaths", "true")
        return reader.parquet(
            *(literal(f"{commit.path}/{table}") for commit in table_commits)
        )
