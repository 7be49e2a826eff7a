"""Mean, standard deviation and sigma thresholds computed from order-independent sums.

Amounts are summed as integer ten-thousandths. Their squares would overflow a decimal, so each
amount is split into a high and a low limb, and the three limb products are summed. The sums and the
mean subtraction are exact; only the result is rounded. Equal amounts therefore have a standard
deviation of exactly 0, small variances are preserved however large the amounts are, and results do
not depend on partitioning.

The functions below read ``MOMENT_COLUMNS`` and the ``variance`` column added by ``with_variance``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    greatest,
    lit,
    pmod,
    shiftright,
    sqrt,
)

from ledgerwood.functions.money import UNITS_PER_WHOLE, to_units

MOMENT_COLUMNS = ("n", "units", "high_squares", "high_lows", "low_squares")

_LIMB_BASE = 10**10
# Exceeds the error of a few floating-point operations, so a value at the threshold is not flagged.
_TIE_MARGIN = 1 + 2e-15


def _divmod(dividend: Column, divisor: Column | int) -> tuple[Column, Column]:
    """Return the floor quotient and remainder of integer-valued decimals, without rounding."""
    remainder = pmod(dividend, lit(divisor))
    return ((dividend - remainder) / divisor).cast("decimal(38,0)"), remainder


def moment_terms(amount_col: str) -> dict[str, Column]:
    """Return a row's contribution to each of the ``MOMENT_COLUMNS`` sums."""
    limb_divisor = lit(_LIMB_BASE // UNITS_PER_WHOLE)
    high = call_function("div", col(amount_col), limb_divisor).cast("decimal(14,0)")
    low = (col(amount_col) % limb_divisor * UNITS_PER_WHOLE).cast("decimal(14,0)")
    terms = (
        lit(1).cast("long"),
        to_units(col(amount_col)),
        high * high,
        high * low,
        low * low,
    )
    return dict(zip(MOMENT_COLUMNS, terms))


def sum_moments() -> list[Column]:
    """Return aggregate expressions that sum per-row moment terms or merge partial sums."""
    return [F.sum(name).alias(name) for name in MOMENT_COLUMNS]


def with_variance(sums: DataFrame) -> DataFrame:
    """Add the sample ``variance`` in squared units, or 0 for a single amount.

    Let ``centre`` be the mean rounded to the nearest integer, and ``units = n * centre + excess``.
    The sum of squared deviations from the centre is then ``squares - centre * (units + excess)``.
    """
    n, units, high_squares, high_lows, low_squares = map(col, MOMENT_COLUMNS)
    half_n = shiftright(n, 1)
    centre, remainder = _divmod(units + half_n, n)
    with_centre = sums.withColumns({"_centre": centre, "_excess": remainder - half_n})

    limbs = (
        *_divmod(col("_centre"), _LIMB_BASE),
        *_divmod(units + col("_excess"), _LIMB_BASE),
    )
    with_limbs = with_centre.withColumn("_limbs", array(*limbs))
    centre_high, centre_low, total_high, total_low = (
        col("_limbs")[i] for i in range(4)
    )
    # After carrying, all three limbs are non-negative, which avoids floating-point cancellation.
    carry, low = _divmod(low_squares - centre_low * total_low, _LIMB_BASE)
    cross_terms = 2 * high_lows - centre_high * total_low - centre_low * total_high
    carry, middle = _divmod(cross_terms + carry, _LIMB_BASE)
    high = high_squares - centre_high * total_high + carry
    centred_sum_squares = (high.cast("double") * _LIMB_BASE + middle) * _LIMB_BASE + low
    variance = (centred_sum_squares - F.pow("_excess", 2) / n) / greatest(n - 1, lit(1))
    # The explode stops the optimizer from inlining this large expression into downstream filters.
    return with_limbs.select(*sums.columns, explode(array(variance)).alias("variance"))


def mean() -> Column:
    return col("units").cast("double") / col("n") / UNITS_PER_WHOLE


def stddev() -> Column:
    return sqrt("variance") / UNITS_PER_WHOLE


def reach(sigmas: float) -> Column:
    """Return the ``scaled_deviation`` limit for ``sigmas`` standard deviations, to 14 digits."""
    return sqrt("variance") * col("n") * (sigmas * _TIE_MARGIN)


def scaled_deviation(amount_col: str) -> Column:
    """Return the signed deviation from the mean in units, scaled by ``n`` to keep it an integer."""
    return (to_units(col(amount_col)) * col("n") - col("units")).cast("double")
