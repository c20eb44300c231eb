"""String expressions: percentage labels and case-insensitive label keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewstar.functions.stats import int_div


def percent_label(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as text with two decimals and a '%' sign.

    Rounds half away from zero using integer arithmetic only, so 1 of 32 is
    '3.13%' and 97 of 344 is '28.20%'. Both arguments are non-negative counts;
    the result is null when ``whole`` is 0 or null.
    """
    basis_points = F.when(
        whole > 0, int_div(F.lit(20000) * part + whole, F.lit(2) * whole)
    )
    return F.concat(
        int_div(basis_points, F.lit(100)).cast("string"),
        F.lit("."),
        F.lpad((basis_points % 100).cast("string"), 2, "0"),
        F.lit("%"),
    )


def collation_key(label: Column) -> Column:
    """Key under which labels compare equal ignoring case and trailing spaces.

    Leading spaces still count, as in the case-insensitive, pad-space
    collation of a classic SQL warehouse.
    """
    return F.lower(F.rtrim(label))
