"""Helpers for converting small test tables between lists of dicts and Parquet, Spark or DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerwood.sources.schemas import SCHEMAS

Rows = list[dict]


def as_arrow(table: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(SCHEMAS[table].toNullable())
    )


def make_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(as_arrow(table, rows), SCHEMAS[table].toNullable())


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write every table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            as_arrow(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table: str) -> Rows:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> Rows:
    return [row.asDict() for row in df.collect()]


def run_sql(data_dir: str, statement: str) -> Rows:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        cursor = connection.execute(statement)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def _sort_key(row: dict) -> list:
    values = (row[name] for name in sorted(row))
    return [(0, 0) if v is None or isinstance(v, float) else (1, v) for v in values]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def assert_same_rows(
    actual: Rows | DataFrame, expected: Rows, ordered: bool = False
) -> None:
    """Assert rows are equal, ignoring order unless ``ordered``. Only floats use a tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert (
            row.keys() == expected_row.keys()
        ), f"columns {list(row)} != {list(expected_row)}"
        assert all(
            _values_match(row[c], expected_row[c]) for c in row
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"
