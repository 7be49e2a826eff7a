"""Column expressions for prices and monetary amounts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, when

UNITS_PER_WHOLE = 10_000


def is_valid_price(column: str) -> Column:
    """Check that a price is positive and finite.

    Spark orders NaN above infinity, so the upper bound excludes both.
    """
    return (col(column) > 0) & (col(column) < float("inf"))


def round_to_four_decimals(value: Column | str) -> Column:
    """Round a floating-point value to report precision, with ties away from zero.

    Spark's built-in ``round`` converts every double via a decimal string, which is much slower.
    """
    value = col(value) if isinstance(value, str) else value
    tie_break_factor = math.nextafter(1, 2)
    # Adding zero normalizes -0.0 to 0.0.
    return rint(value * UNITS_PER_WHOLE * tie_break_factor) / UNITS_PER_WHOLE + 0.0


def exact_sum(amount: Column | str, scale: int) -> Column:
    """Sum a decimal column and cast the result to maximum precision."""
    return F.sum(amount).cast(f"decimal(38,{scale})")


def to_units(amount: Column) -> Column:
    """Convert an amount with four decimal places to integer ten-thousandths."""
    return (amount * UNITS_PER_WHOLE).cast("decimal(38,0)")


def from_units(units: Column) -> Column:
    """Convert integer ten-thousandths back to a decimal amount."""
    return (units.cast("decimal(30,0)") / UNITS_PER_WHOLE).cast("decimal(30,4)")


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def cap_amount(amount: Column, cap: Column) -> Column:
    """Limit ``amount`` to ``cap``. Unlike ``least``, this preserves null amounts."""
    return when(amount > cap, cap).otherwise(amount)
