"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    length,
    lit,
    struct,
    substr,
    transform,
    xxhash64,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_COLUMN = "row"
SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def document_key() -> Column:
    """Return a document's join key. As a struct, it matches even when ``doc_id`` is null."""
    # Match the field nullability of staged tables so joining to one needs no cast or extra shuffle.
    key = struct("doc_id", xxhash64(text_or_empty()))
    return key.cast("struct<doc_id: bigint, text_hash: bigint>")


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def pack_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in the ``ROW_COLUMN`` struct so ``temp_columns`` cannot collide."""
    return rows.select(
        struct("*").alias(ROW_COLUMN),
        *(c.alias(name) for name, c in temp_columns.items())
    )


def unpack_columns(packed_df: DataFrame, *kept: str, **results: Column) -> DataFrame:
    """Restore the original columns, adding the ``kept`` temporary columns and the ``results``."""
    results = {**{name: col(name) for name in kept}, **results}
    original_columns = {
        name.lower(): col(ROW_COLUMN)[name].alias(name)
        for name in packed_df.schema[ROW_COLUMN].dataType.names
    }
    result_columns = {name: column.alias(name) for name, column in results.items()}
    return packed_df.select(*{**original_columns, **result_columns}.values())


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove the byte ``spans`` from ``data``. Spans must be half-open, sorted and disjoint."""

    def concat_gaps(bound_data: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(bound_data).cast("long"))
        gaps = zip_with(
            starts, ends, lambda start, end: substr(bound_data, start + 1, end - start)
        )
        return array_join(gaps.cast("array<string>"), "").cast("binary")

    return bind_once(data, concat_gaps)
