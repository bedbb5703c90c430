"""Scaling and statistical functions. Undefined results are null rather than NaN or an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def scale_to_percent(
    value: Column, upper: Column | float = 100, lower: Column | float = 0
) -> Column:
    """Min-max scale a value from [`lower`, `upper`] to [0, 100], rounding half to even to one decimal place.

    Out-of-range values are not clipped. Returns null if the bounds are equal.
    """
    fraction = F.try_divide(
        value.cast("double") - lower, F.lit(upper).cast("double") - lower
    )
    return F.rint(fraction * 100 * 10) / 10


def correlation(x: Column, y: Column) -> Column:
    """Aggregate: Pearson correlation, or null if either series is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def sum_if(condition: Column, value: Column) -> Column:
    """Aggregate: sum of `value` over the rows matching `condition`, or 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))
