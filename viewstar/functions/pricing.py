"""Minutes-based revenue estimate.

A session earns a fixed rate per watched minute depending on the viewer's
subscription tier: the ``Free`` tier is monetised by ads at 0.05 USD per
minute, every other tier (including unknown and misspelt ones) at 0.01.
Rates are exact decimals, so sums of revenue are exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

FREE_TIER = "Free"
FREE_RATE = Decimal("0.05")
OTHER_RATE = Decimal("0.01")
REVENUE_TYPE = "decimal(23,2)"


def is_free_tier(tier: Column) -> Column:
    """Tier equals 'Free' exactly, as stored (case and white space matter)."""
    return tier == F.lit(FREE_TIER)


def is_free_tier_collated(tier: Column) -> Column:
    """Tier equals 'Free' ignoring letter case and trailing spaces."""
    return F.lower(F.rtrim(tier)) == F.lit(FREE_TIER.lower())


def minute_rate(free: Column) -> Column:
    """Per-minute rate given a boolean 'is free tier' column; null counts as paid."""
    return F.when(free, F.lit(FREE_RATE)).otherwise(F.lit(OTHER_RATE))


def minutes_revenue(minutes: Column, free: Column) -> Column:
    """Exact revenue of ``minutes`` (int or long) at the tier's rate; null stays null."""
    return minutes.cast("decimal(20,0)") * minute_rate(free)


def as_revenue(total: Column) -> Column:
    """Cast a revenue sum to the reports' decimal type."""
    return total.cast(REVENUE_TYPE)
