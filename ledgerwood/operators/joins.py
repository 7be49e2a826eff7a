"""Join and union helpers that tolerate heavily skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from ledgerwood.sources.scratch import stage


def reset_partitioning(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hide any existing partitioning on ``keys`` from the planner without changing the data."""
    return df.withColumns({key: greatest(key, key) for key in keys})


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join whose hot keys adaptive query execution (AQE) can always split.

    Spark splits a skewed partition only if both sides come directly from a shuffle and the next
    step does not rely on the join's partitioning. A lookup that was just aggregated on the join key
    breaks the first condition, and another join on that key breaks the second. Wrapping the keys in
    no-op expressions hides those partitionings. A lookup that proves small is still broadcast.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return reset_partitioning(
        reset_partitioning(df, keys).join(reset_partitioning(lookup, keys), keys, how),
        keys,
    )


def hash_keys(keys: DataFrame) -> DataFrame:
    """Return the distinct 32-bit row hashes of ``keys``, staged so Spark has size statistics."""
    return stage(keys.select(F.hash(*keys.columns).alias("_hash")).distinct())


def filter_by_key_hashes(
    df: DataFrame, keys: Sequence[str], hashes: DataFrame, how: str = "semi"
) -> DataFrame:
    """Keep the rows whose key hash is in ``hashes``, or with ``anti`` those whose hash is not.

    ``hashes`` comes from ``hash_keys`` and can be broadcast even when the lookup itself is far too
    large, so only candidate rows are shuffled. Hash collisions cause false positives. The keys must
    have the same types on both sides.
    """
    return skew_join(df.withColumn("_hash", F.hash(*keys)), hashes, "_hash", how).drop(
        "_hash"
    )


def sparse_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join a staged lookup that matches few rows. The remaining rows bypass the join."""
    hashes = hash_keys(lookup.select(col(key).cast(df.schema[key].dataType)))
    candidates, unmatched = (
        filter_by_key_hashes(df, [key], hashes, how) for how in ("semi", "anti")
    )
    return union_all([skew_join(candidates, lookup, key, "left"), unmatched])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
