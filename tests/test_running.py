"""Sliced running aggregates match native window functions and split hot keys into small slices."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, get, lit, timestamp_micros

from ledgerwood.operators.running import (
    highest,
    lowest,
    with_row_number,
    with_running_aggregates,
    build_slice_column,
    total,
)
from ledgerwood.operators.timeline import join_asof
from tests.support.tables import assert_same_rows, collect_rows

ROWS = 9000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows: a third share one key, a third have a null key, and half share a date."""
    return spark.range(ROWS).selectExpr(
        "xxhash64(id) AS id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 200) END AS key",
        "IF(id % 17 = 0, NULL, date_add(DATE'2020-01-01', INT(id % 2 * (id % 40)))) AS day",
        "IF(id % 5 = 0, NULL, hash(id) % 1000) AS value",
    )


@pytest.mark.parametrize("backward", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_running_aggregates_match_native_window(skewed, backward, inclusive):
    order = [desc(name) if backward else asc(name) for name in ("day", "id")]
    window = Window.partitionBy("key").orderBy(*order)
    window = window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    native_aggs = {"sum": F.sum("value"), "min": F.min("value"), "max": F.max("value")}
    expected = skewed.withColumns(
        {name: agg.over(window) for name, agg in native_aggs.items()}
    )

    measures = {"sum": total("value"), "min": lowest("value"), "max": highest("value")}
    options = {"backward": backward, "inclusive": inclusive}
    actual = with_running_aggregates(
        skewed, ["key"], ["day", "id"], measures, **options
    )
    assert_same_rows(actual, collect_rows(expected))


def test_asof_join_forward_fills_slices_without_versions(spark, skewed):
    versions = spark.sql(
        "SELECT 'hot' AS key, DATE'2019-01-01' AS since, 'only' AS label"
    )
    joined = join_asof(
        skewed,
        versions,
        key="key",
        probe_id="id",
        probe_time=col("day"),
        version_time="since",
    )
    rows = joined.collect()
    assert len(rows) == ROWS
    assert all(
        (row.label == "only") == (row.key == "hot" and bool(row.day)) for row in rows
    )


def test_only_hot_keys_are_sliced(skewed):
    sliced = skewed.groupBy(
        "key", build_slice_column(skewed, ["key"], ["day", "id"]).alias("slice")
    )
    groups = sliced.count().collect()
    assert max(group["count"] for group in groups) < ROWS / 12
    assert {group.key for group in groups if group.slice is not None} == {"hot", None}


def test_global_row_numbers_are_consecutive_and_ordered(skewed):
    rows = with_row_number(skewed, [], ["id"], "serial").orderBy("id").collect()
    assert [row.serial for row in rows] == list(range(1, ROWS + 1))


def test_slice_boundaries_support_special_characters_and_microseconds(spark):
    special_strings = lit(['"', "\\", "\n", "\U0001d400", "Ａ", "", "\x00"])
    df = spark.range(4000).select(
        get(special_strings, (col("id") % 8).cast("int")).alias("text"),
        timestamp_micros("id").cast("timestamp_ntz").alias("time"),
    )
    ranked = (
        with_row_number(df, [], ["text", "time"], "serial")
        .orderBy("text", "time")
        .collect()
    )
    assert [row.serial for row in ranked] == list(range(1, 4001))
