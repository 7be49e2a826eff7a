"""Data integrity checks that report violations of relational schema constraints."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    exists,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from ledgerwood.functions.money import coalesce_zero
from ledgerwood.operators.joins import skew_join, union_all


@dataclass(frozen=True)
class ColumnConstraint:
    """Constraints on a column's values. A null can only violate ``required``."""

    required: bool = False
    max_length: int | None = None
    one_of: Sequence[str | int] | None = None
    above: int | None = None
    max_magnitude: Decimal | int | None = None

    def broken_by(self, column_name: str) -> Column:
        value = col(column_name)
        is_invalid = lit(False)
        if self.max_length is not None:
            is_invalid |= length(value) > self.max_length
        if self.one_of is not None:
            is_invalid |= ~value.isin(*self.one_of)
        if self.above is not None:
            is_invalid |= value <= self.above
        if self.max_magnitude is not None:
            is_invalid |= ~value.between(-self.max_magnitude, self.max_magnitude)
        return when(value.isNull(), self.required).otherwise(is_invalid)


def violates_any_constraint(constraints: Mapping[str, ColumnConstraint]) -> Column:
    """Return a predicate that is true for rows violating any of the column constraints."""
    is_invalid = lit(False)
    for name, constraint in constraints.items():
        is_invalid |= constraint.broken_by(name)
    return is_invalid


def count_domain_violations(
    df: DataFrame, table: str, constraints: Mapping[str, ColumnConstraint]
) -> DataFrame:
    """Count rows, nulls and violations for each column in ``constraints`` in a single scan."""
    column_metrics = [
        struct(
            lit(f"{table}.{name}").alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            count_if(constraint.broken_by(name)).alias("breach_count"),
        )
        for name, constraint in constraints.items()
    ]
    return df.agg(array(*column_metrics).alias("findings")).select(inline("findings"))


def find_key_violations(
    df: DataFrame, table: str, key_cols: Sequence[str]
) -> DataFrame:
    """Return keys that are duplicated or contain a null, as strings in ``key_1``, ``key_2``, etc."""
    has_null = exists(array(*map(isnull, key_cols)), lambda is_null: is_null)
    key_parts = [
        col(name).cast("string").alias(f"key_{n}") for n, name in enumerate(key_cols, 1)
    ]
    return (
        df.groupBy(*key_cols)
        .agg(count("*").alias("row_count"))
        .filter(has_null | (col("row_count") > 1))
        .select(
            lit(table).alias("table_name"),
            *key_parts,
            when(has_null, "null_key").otherwise("duplicate").alias("problem"),
            "row_count",
        )
    )


class PrimaryKeyError(ValueError):
    """Raised when a primary key is null or duplicated."""


def validate_primary_keys(**keys: DataFrame) -> None:
    """Raise ``PrimaryKeyError`` unless each named table's key columns are unique and non-null."""
    violation = union_all(
        find_key_violations(df, table, df.columns) for table, df in keys.items()
    ).first()
    if violation:
        raise PrimaryKeyError(
            f"{violation.table_name}: {violation.problem} at {violation.key_1}"
        )


def find_orphan_ids(
    children: Mapping[str, DataFrame], parent_ids: DataFrame
) -> DataFrame:
    """Find non-null foreign keys in each named child column that are missing from ``parent_ids``.

    Each DataFrame must have a single column. IDs are counted first, and all children share one
    anti-join.
    """
    foreign_keys = union_all(
        ids.toDF("missing_id").withColumn("child_column", lit(name))
        for name, ids in children.items()
    )
    return (
        foreign_keys.filter("missing_id IS NOT NULL")
        .groupBy("child_column", "missing_id")
        .agg(count("*").alias("row_count"))
        .join(parent_ids.toDF("missing_id"), "missing_id", "left_anti")
        .select("child_column", "missing_id", "row_count")
    )


def profile_cardinality(
    df: DataFrame, relation: str, left: str, right: str, declared: str
) -> DataFrame:
    """Return one row comparing the declared cardinality (1-1, 1-M, M-1 or M-M) with the data."""
    sides = declared.split("-")
    if len(sides) != 2 or not set(sides) <= {"1", "M"}:
        raise ValueError(f"{declared!r} is not one of 1-1, 1-M, M-1 and M-M")
    pairs = df.select(left, right).dropna().distinct()
    fanout = pairs.groupingSets([[left], [right]], left, right).count()
    max_fanout = fanout.agg(
        coalesce_zero(F.max(when(isnull(left), col("count")))).alias("max_left"),
        coalesce_zero(F.max(when(isnull(right), col("count")))).alias("max_right"),
    )
    many_flags = [col("max_left") > 1, col("max_right") > 1]
    left_valid, right_valid = (
        ~is_many | (side == "M") for is_many, side in zip(many_flags, sides)
    )
    return max_fanout.select(
        lit(relation).alias("relation"),
        lit(declared).alias("declared"),
        "max_left",
        "max_right",
        concat_ws(
            "-", *(when(is_many, "M").otherwise("1") for is_many in many_flags)
        ).alias("observed"),
        (left_valid & right_valid).alias("holds"),
    )


def count_dependency_violations(
    df: DataFrame, table: str, key: str, columns: Sequence[str]
) -> DataFrame:
    """For each column, count the keys that violate its functional dependency on ``key``.

    These columns are denormalized, so their repeated values can become inconsistent.
    ``conflicting`` keys have multiple distinct values; ``incomplete`` keys have a value and a null.
    """
    violation_flags = [
        struct(
            lit(f"{table}.{name}").alias("column_name"),
            (F.min(name) < F.max(name)).alias("conflicting"),
            count(name).between(1, count("*") - 1).alias("incomplete"),
        )
        for name in columns
    ]
    per_key = (
        df.dropna(subset=key)
        .groupBy(key)
        .agg(array(*violation_flags).alias("symptoms"))
    )
    return (
        per_key.select(inline("symptoms"))
        .groupBy("column_name", lit(key).alias("determined_by"))
        .agg(
            count("*").alias("key_count"),
            *(count_if(flag).alias(flag) for flag in ("conflicting", "incomplete")),
        )
    )


def find_duplicate_records(df: DataFrame, table: str, key: str) -> DataFrame:
    """Find rows that duplicate a lower-ID row in all columns but ``key``, with the lowest such ID."""
    value_cols = [name for name in df.columns if name != key]
    counts = df.groupBy(*value_cols).agg(
        F.min(key).alias("first_id"), count("*").alias("rows")
    )
    # Join on a struct because, unlike plain columns, its fields are compared null-safely.
    join_key = struct(*value_cols).alias("content")
    originals = counts.filter("rows > 1").select(join_key, "first_id")
    return (
        skew_join(df.select(col(key).alias("row_id"), join_key), originals, "content")
        .filter("row_id > first_id")
        .select(lit(table).alias("table_name"), "row_id", "first_id")
    )
