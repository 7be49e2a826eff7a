"""Order-dependent logic that window functions cannot express, run on bounded groups with Arrow."""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import ledgerwood
from ledgerwood.operators.running import with_row_number
from ledgerwood.sources.scratch import stage

REQUEST_BATCH_SIZE = 100_000
_BATCH_ROWS = 10_000

# Pickle fold functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(ledgerwood)


def _partition_and_sort(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return df.repartition(*keys).sortWithinPartitions(*keys, *order_by)


def _find_group_offsets(
    batch: pa.RecordBatch | pa.Table, keys: Sequence[str]
) -> list[int]:
    is_boundary = np.zeros(len(batch) - 1, bool)
    for key in keys:
        for key_part in (batch[key].is_null(), batch[key].fill_null(0)):
            values = key_part.to_numpy(zero_copy_only=False)
            is_boundary |= values[1:] != values[:-1]
    return [0, *(np.flatnonzero(is_boundary) + 1).tolist()]


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[pa.Table, list[int]], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``transform(table, offsets)`` on Arrow tables of complete groups sorted by ``order_by``.

    Unlike with ``applyInArrow``, many small groups share one call; ``offsets`` holds the index of
    each group's first row. Keys must be integers, and callers must bound the group size.
    """

    def iter_complete_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        pending = []
        for batch in batches:
            if last_offset := _find_group_offsets(batch, keys)[-1]:
                yield pa.Table.from_batches([*pending, batch[:last_offset]])
                pending = []
            pending.append(batch[last_offset:])
        if pending:
            yield pa.Table.from_batches(pending)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in iter_complete_groups(batches):
            yield from transform(table, _find_group_offsets(table, keys)).to_batches(
                _BATCH_ROWS
            )

    return _partition_and_sort(df, keys, order_by).mapInArrow(process_partition, schema)


def _to_pylist(column: pa.Array) -> list:
    """Convert an array of a primitive type to a list, several times faster than ``to_pylist``."""
    values = np.full(len(column), None)
    valid_mask = column.is_valid().to_numpy(zero_copy_only=False)
    values[valid_mask] = column.drop_null().to_numpy(zero_copy_only=False)
    return values.tolist()


def fold_groups(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    fold: Callable[[Iterator[tuple]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``fold`` to each key's rows and return the dicts it yields as a DataFrame.

    Rows arrive as named tuples, partitioned by Spark and sorted by ``order_by``. Many small groups
    share one Arrow batch, and each group is streamed, so a task holds only the fold's own state.
    Callers must bound the group size, for example with ``split_into_batches``. Each result gets its
    group's key; other missing fields are null.
    """
    result_schema = to_arrow_schema(StructType.fromDDL(schema))
    column_names = df.columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        record_type = namedtuple("Record", column_names)
        values = chain.from_iterable(
            zip(*map(_to_pylist, batch.columns)) for batch in batches
        )
        groups = groupby(map(record_type._make, values), attrgetter(key))
        results = (
            result | {key: value} for value, group in groups for result in fold(group)
        )
        while chunk := list(islice(results, _BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(
                pa.array(chunk, pa.struct(result_schema))
            )

    return _partition_and_sort(df, [key], order_by).mapInArrow(
        process_partition, schema
    )


def get_max_group_size(df: DataFrame, group_key: str) -> int:
    return df.groupBy(group_key).count().agg(F.max("count")).first()[0] or 0


def split_into_batches(
    requests: DataFrame, group_key: str, order_by: str, batch_size: int
) -> list[DataFrame]:
    """Split a request log into batches of at most ``batch_size`` consecutive requests per group.

    Requests that depend on earlier results cannot run in parallel. Applying the batches in sequence
    preserves their order, and no task holds more than one batch of a group. Usually there is only
    one batch.
    """
    max_group_size = get_max_group_size(requests, group_key)
    if max_group_size <= batch_size:
        return [requests]
    numbered = stage(with_row_number(requests, [group_key], [order_by], "_turn"))
    return [
        numbered.where(col("_turn").between(offset + 1, offset + batch_size)).drop(
            "_turn"
        )
        for offset in range(0, max_group_size, batch_size)
    ]
