"""Consecutive numbering and cumulative counts over a total order, at scale.

A window without ``partitionBy`` would move every row into one task. Instead
the rows are range-partitioned on the order and sorted within partitions;
the partitioning is checkpointed to shared storage because range bounds are
sampled and a recomputation could draw different ones. Each row's position
inside its partition comes from ``monotonically_increasing_id`` (partition
index in the high bits, row index in the low 33 bits), and the offset of each
partition from the row counts of the partitions before it. The offsets table
has one row per partition, so broadcasting it is bounded by the partition
count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewstar.session import reliable_checkpoint

_ROW_BITS = 33


def _as_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def assign_consecutive_keys(
    df: DataFrame,
    order: Sequence[str | Column],
    key_col: str = "row_key",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in the given total order.

    String entries of ``order`` sort ascending with nulls first (false before
    true for booleans). Rows equal on every order column take consecutive
    keys in either order. The keys do not depend on the input partitioning.
    """
    columns = _as_columns(order)
    ranged = (
        df.repartitionByRange(partitions, *columns)
        if partitions
        else df.repartitionByRange(*columns)
    )
    fixed = reliable_checkpoint(ranged.sortWithinPartitions(*columns))
    positioned = (
        fixed.withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
        .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS))
    )
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return (
        positioned.join(F.broadcast(offsets), "_part", "inner")
        .withColumn(key_col, (F.col("_offset") + F.col("_local") + F.lit(start)).cast("long"))
        .drop("_mid", "_part", "_local", "_offset")
    )


def cumulative_counts(df: DataFrame, value_col: str, at_most_col: str, total_col: str) -> DataFrame:
    """Add the number of rows whose ``value_col`` is <= this row's, and the row count.

    ``value_col`` must not be null. Tied rows share the count of the last of
    them, as in ``cume_dist``.
    """
    positioned = assign_consecutive_keys(df, [value_col], "_pos")
    total = positioned.agg(F.max("_pos")).first()[0] or 0
    last_of_tie = positioned.groupBy(value_col).agg(F.max("_pos").alias(at_most_col))
    return (
        positioned.join(last_of_tie, value_col, "inner")
        .drop("_pos")
        .withColumn(total_col, F.lit(total).cast("long"))
    )


# Reference SQL (DuckDB): session records numbered in their load order.
SESSION_ROW_KEYS_SQL = """
SELECT *, CAST(row_number() OVER (
         ORDER BY started_at NULLS FIRST, received_at NULLS FIRST, engagement_id NULLS FIRST,
                  user_id NULLS FIRST, content_id NULLS FIRST, device_id NULLS FIRST,
                  watch_minutes NULLS FIRST, is_interrupted NULLS FIRST, buffering_events NULLS FIRST)
       AS BIGINT) AS row_key
FROM engagements
"""
