"""Numeric helpers for rounding, clipping and ratios.

Published figures use two rounding modes. Line-level measures and scores round half to even; figures
computed from totals round half away from zero. Both scale the double before rounding, unlike
``round(x, 2)`` and ``bround(x, 2)``, which changes about one result in five hundred.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences smaller than this are floating-point noise.
EPSILON = 1e-9


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def round_half_even(value: Column) -> Column:
    """Round to two decimal places, with ties to even."""
    return F.rint(value * 100) / 100


def round_half_away(value: Column) -> Column:
    """Round to two decimal places, with ties away from zero."""
    return F.round(value * 100) / 100


def nan_as_null(value: Column | str) -> Column:
    """Cast to double and replace NaN with null, because Spark orders NaN above every number."""
    return F.nanvl(as_column(value).cast("double"), F.lit(None))


def clip(value: Column | str, low: float, high: float = float("inf")) -> Column:
    """Clip a value to ``[low, high]``. Unlike ``greatest`` and ``least``, return null for null or NaN."""
    value = nan_as_null(value)
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``EPSILON`` of zero with exactly 0."""
    return F.when(F.abs(value) <= EPSILON, 0.0).otherwise(value)


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. Return false for null, NaN and infinity."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Compute ``numerator * 100 / denominator`` as an unrounded double, or null if the denominator is 0."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Compute :func:`percent` rounded half away from zero to two decimals, as used in aggregate reports."""
    return round_half_away(percent(numerator, denominator))


def growth_percent(current: Column | str, previous: Column | str) -> Column:
    """Compute the unrounded percentage change from ``previous``, or null if ``previous`` is 0 or null."""
    return (F.try_divide(current, previous) - 1) * 100


def approx_median(column: str) -> Column:
    """Compute the median of log changes rounded to four decimals, over any number of rows.

    Spark's exact median keeps one counter per distinct value, so rounding first bounds memory use.
    Unlike a quantile sketch's estimate, the result does not depend on row order.
    """
    return F.expr(f"median(rint(`{column}` * 1e4)) / 1e4")


def try_sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name. Overflow returns null so that one extreme count cannot fail the job."""
    return [F.expr(f"try_sum(`{name}`) AS `{name}`") for name in columns]
