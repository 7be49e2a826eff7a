"""Skew-aware running aggregates that split hot keys across tasks.

A plain window sorts all rows of a key in one task. Here a bounded sample detects the keys that
would overload a task, and each is range-partitioned into ordered slices. The window runs per slice,
and each slice is then combined with the aggregate of the preceding slices. Sampling only determines
the slice boundaries; it does not affect the result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from ledgerwood.session import SHUFFLE_PARTITIONS

SLICE = "_slice"

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 16
_MAX_SLICES = 32_768


@dataclass(frozen=True)
class Measure:
    """An input column, its aggregate function, and a function to merge two partial aggregates."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> Measure:
    return Measure(value, F.sum, lambda a, b: coalesce(a + b, a, b))


def lowest(value: Column | str) -> Measure:
    return Measure(value, F.min, least)


def highest(value: Column | str) -> Measure:
    return Measure(value, F.max, greatest)


def _bisect_right(sorted_array: Column, size: int, value: Column) -> Column:
    """Binary search a sorted array of known size for the rightmost insertion point of ``value``."""
    strides = lit([1 << bit for bit in reversed(range(size.bit_length()))])

    def search(target: Column) -> Column:
        def step(count: Column, stride: Column) -> Column:
            can_advance = get(sorted_array, count + stride - 1) <= target
            return when(can_advance, count + stride).otherwise(count)

        return F.aggregate(strides, lit(0), step)

    # Passing the value as a lambda's argument computes it once instead of at every step.
    return coalesce(transform(array(value), search)[0], lit(0))


def build_slice_column(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Sample ``rows`` and return an expression that assigns each row a slice id.

    The id increases with ``order_by`` within a hot key and is null for all other keys. The
    expression can be applied to any DataFrame with the same key and sort columns.
    """
    num_partitions = int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    key_hash = xxhash64(*keys) if keys else lit(0)
    sort_key = struct(key_hash.alias("_key"), *order_by)
    candidates = rows.select(
        sort_key.alias("point"), xxhash64(*keys, *order_by).alias("draw")
    )
    sample = (
        # Pre-filter so the task that selects the sample gets at most one partition's worth of rows.
        candidates.filter(col("draw") >= 2**63 - 2**64 // num_partitions)
        .orderBy(desc("draw"))
        .limit(min(num_partitions * _SLICES_PER_TASK, _MAX_SLICES) * _SAMPLES_PER_SLICE)
        .orderBy("point")
        .select(col("point._key").alias("key"), to_json("point").alias("json"))
        .collect()
    )
    boundaries = [
        boundary
        for _, key_samples in groupby(sample, lambda row: row.key)
        for boundary in list(key_samples)[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
    ]
    if not boundaries:
        return lit(None).cast("int")
    # One JSON literal sends any number of boundaries, of any type, to the executors as a constant.
    boundaries_json = lit(f"[{','.join(boundary.json for boundary in boundaries)}]")
    boundaries_schema = ArrayType(candidates.schema["point"].dataType)
    slice_id = _bisect_right(
        from_json(boundaries_json, boundaries_schema), len(boundaries), sort_key
    )
    return when(
        key_hash.isin(sorted({boundary.key for boundary in boundaries})), slice_id
    )


def accumulate_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Measure],
    *,
    backward: bool = False,
    inclusive: bool = True,
) -> DataFrame:
    """Like ``with_running_aggregates``, but reuse a ``SLICE`` column so passes can share a shuffle."""
    direction = desc if backward else asc
    start = Window.unboundedPreceding
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*map(direction, order_by))
    slice_window = slice_window.rowsBetween(start, 0 if inclusive else -1)
    prefix_window = (
        Window.partitionBy(*keys).orderBy(direction(SLICE)).rowsBetween(start, -1)
    )

    prefix_aggregates = (
        sliced.filter(isnotnull(SLICE))
        .groupBy(*keys, SLICE)
        .agg(
            *(
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            )
        )
        .select(
            struct(*keys, SLICE).alias("_of"),
            struct(
                *(
                    measure.aggregate(name).over(prefix_window).alias(name)
                    for name, measure in measures.items()
                )
            ).alias("_carried"),
        )
    )
    local_aggregates = sliced.withColumns(
        {
            name: measure.aggregate(measure.value).over(slice_window)
            for name, measure in measures.items()
        }
    )
    join_condition = [col(name).eqNullSafe(col("_of")[name]) for name in (*keys, SLICE)]
    combined = {
        name: measure.combine(col("_carried")[name], col(name))
        for name, measure in measures.items()
    }
    # Safe to broadcast: one row per hot key slice, at most 2 * _MAX_SLICES for any table size.
    joined = local_aggregates.join(broadcast(prefix_aggregates), join_condition, "left")
    return joined.withColumns(combined).drop("_of", "_carried")


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Measure],
    *,
    backward: bool = False,
    inclusive: bool = True,
) -> DataFrame:
    """Add a running aggregate for each measure, partitioned by ``keys`` and sorted by ``order_by``.

    ``order_by`` should be unique within a key. ``backward`` aggregates from the last row instead,
    and ``inclusive=False`` excludes the current row. ``rows`` is read three times, so stage it
    first if it is expensive to compute.
    """
    sliced = rows.withColumn(SLICE, build_slice_column(rows, keys, order_by))
    aggregated = accumulate_slices(
        sliced, keys, order_by, measures, backward=backward, inclusive=inclusive
    )
    return aggregated.drop(SLICE)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number sorted by ``order_by``, per key or globally if ``keys`` is empty."""
    return with_running_aggregates(rows, keys, order_by, {output_col: total(lit(1))})
