"""Seeded pseudo-random draws that do not depend on partitioning.

``rand(seed)`` depends on how rows fall into partitions. Hashing the seed,
a column name and the row's id gives every row the same draw at any
partition count and on any retry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_draw(seed: int, name: str, row_id: Column, modulus: int) -> Column:
    """Uniform integer in ``0 .. modulus - 1`` for this seed, draw name and row."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(name), row_id), F.lit(modulus))


def uniform_int(seed: int, name: str, row_id: Column, low: int, high: int) -> Column:
    """Uniform integer in ``low .. high``, both inclusive."""
    return F.lit(low) + hash_draw(seed, name, row_id, high - low + 1)


def unit_draw(seed: int, name: str, row_id: Column, resolution: int = 1_000_000) -> Column:
    """Uniform value in [0, 1) on a grid of ``resolution`` steps."""
    return hash_draw(seed, name, row_id, resolution) / F.lit(float(resolution))


def choice(seed: int, name: str, row_id: Column, values: list) -> Column:
    """Uniform choice among ``values``."""
    index = hash_draw(seed, name, row_id, len(values)).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), index + F.lit(1))


def weighted_choice(seed: int, name: str, row_id: Column, values: list, weights: list[int]) -> Column:
    """Choice among ``values`` with integer ``weights`` (one hash per row)."""
    draw = hash_draw(seed, name, row_id, sum(weights))
    expr = None
    bound = 0
    for value, weight in zip(values, weights):
        bound += weight
        branch = (draw < bound, F.lit(value))
        expr = F.when(*branch) if expr is None else expr.when(*branch)
    return expr


def bernoulli(seed: int, name: str, row_id: Column, percent: int) -> Column:
    """True with probability ``percent`` / 100."""
    return hash_draw(seed, name, row_id, 100) < F.lit(percent)


def recent_timestamp(seed: int, row_id: Column, as_of, max_days: int, max_hours: int) -> Column:
    """``as_of`` minus a uniform 0..max_days days and an independent 0..max_hours hours."""
    days_back = uniform_int(seed, "days_back", row_id, 0, max_days)
    hours_back = uniform_int(seed, "hours_back", row_id, 0, max_hours)
    start = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(days_back.cast("int"), hours_back.cast("int"))
    return start.cast("timestamp_ntz")
