"""Statistics expressions that return null instead of failing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation; null for fewer than two rows or a constant variable."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def int_div(numerator: Column, denominator: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``); exact for longs."""
    return F.call_function("div", numerator, denominator)


def truncated_mean(total: Column, count: Column) -> Column:
    """Whole-number mean ``total / count`` truncated toward zero; null if count is 0."""
    return F.when(count > 0, int_div(total, count))


def ceil_ratio(numerator: Column, denominator: Column) -> Column:
    """Smallest integer >= numerator / denominator for positive longs, exactly."""
    return int_div(numerator + denominator - F.lit(1), denominator)
