"""Join keys that keep null references from piling into one shuffle partition.

An outer join on a nullable key sends every null to the same reducer; when a
third of all rows lack a reference that reducer holds a third of the data.
A null reference never matches a parent, so we replace it by a struct key
that cannot match and spreads those rows by a hash of the row itself.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPREAD_BUCKETS = 4096

# Rows that one task sorts or aggregates at a time.
ROWS_PER_TASK = 500_000


def deal_by(df: DataFrame, rows: int, *keys: str | Column, rows_per_task: int | None = None) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt by ``keys`` over enough tasks for ``rows_per_task`` each (default: ``ROWS_PER_TASK``).

    Left alone, Spark sizes the tasks behind a shuffle by compressed bytes. Keys take
    a few of those per row, but many times more in a sort or a hash table. Joins,
    groups and windows on ``keys`` that follow need no further shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, ceil(rows / (rows_per_task or ROWS_PER_TASK))), *keys)


def child_join_key(reference: Column, *row_columns: Column) -> Column:
    """Join key for the child side: (is null, value or spread bucket)."""
    spread = F.pmod(F.xxhash64(*row_columns), F.lit(SPREAD_BUCKETS))
    return F.struct(
        reference.isNull().alias("missing"),
        F.coalesce(reference, spread).alias("value"),
    )


def parent_join_key(key: Column) -> Column:
    """Join key for the parent side; never equal to a spread null."""
    return F.struct(F.lit(False).alias("missing"), key.alias("value"))


def left_lookup(facts, dimension, key: str, columns: list[str]):
    """``facts`` LEFT JOIN ``dimension`` on a nullable reference ``key``.

    Same result as a plain left join (a null reference matches nothing), but
    rows with a null reference are spread over many shuffle partitions when
    the dimension is too large to broadcast.
    """
    keyed = facts.withColumn("_ref", child_join_key(F.col(key), *[F.col(c) for c in facts.columns]))
    lookup = dimension.select(parent_join_key(F.col(key)).alias("_ref"), *columns)
    return keyed.join(lookup, "_ref", "left").drop("_ref")
