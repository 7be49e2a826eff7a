"""Column expressions for names and outline codes such as ``1.2.10``."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, substring_index


def coalesce_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def display_name() -> Column:
    """Concatenate surname and first name with a space, treating nulls as empty strings."""
    return concat(coalesce_empty("surname"), lit(" "), coalesce_empty("first_name"))


def child_code(parent_code: Column | str, position: Column) -> Column:
    return concat(coalesce_empty(parent_code), lit("."), position.cast("string"))


def last_segment(code: Column | str) -> Column:
    return substring_index(coalesce_empty(code), ".", -1)
