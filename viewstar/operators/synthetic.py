"""Seeded synthetic tables at any row count, generated on the executors.

Rows come from ``spark.range``; every random attribute is a hash of (seed,
attribute name, row id), so the same seed gives the same rows at any
partition count and on any task retry. Picking a key or an observed value
"uniformly from a table" is an equi-join of the drawn position with the
table's rows numbered consecutively, not a collect to the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstar.functions.draws import (
    bernoulli,
    choice,
    hash_draw,
    recent_timestamp,
    uniform_int,
    weighted_choice,
)
from viewstar.operators.sequence import assign_consecutive_keys

# Attribute domains of generated subscribers.
AGE_GROUPS = ["18-24", "25-34", "35-44", "45-54", "55+"]
GENDERS = ["M", "F"]
TIERS = ["Free", "Plus", "Premium"]
COUNTRY = "CZ"
ACQUISITION_SOURCES = ["Social", "Organic", "TV Ad"]

# Session distributions: minutes 2..120 uniform, interrupted with
# probability 0.3, stalls 0, 1, 2 or 5 weighted 80:15:4:1, start time
# 0..30 days and 0..23 hours before the reference instant.
MIN_MINUTES, MAX_MINUTES = 2, 120
INTERRUPT_PERCENT = 30
BUFFERING_VALUES = [0, 1, 2, 5]
BUFFERING_WEIGHTS = [80, 15, 4, 1]
MAX_DAYS_BACK, MAX_HOURS_BACK = 30, 23

# Longest table that is sent whole to every executor to look up drawn positions.
BROADCAST_ROWS = 100_000


def _numbered(df: DataFrame, order: list[str], position: str) -> tuple[DataFrame, int]:
    """Rows of ``df`` numbered 0..n-1 in ``order``, and n."""
    numbered = assign_consecutive_keys(df, order, position, start=0)
    count = numbered.agg(F.max(position)).first()[0]
    return numbered, (count + 1 if count is not None else 0)


def _at_position(frame: DataFrame, numbered: DataFrame, size: int, position: str) -> DataFrame:
    """``frame`` with the columns of the ``numbered`` row that its ``position`` names.

    Only a table of few rows is broadcast. A longer one compresses so well in a shuffle
    that Spark would take it for small, and unpack it in the driver's memory.
    """
    return frame.join(numbered.hint("broadcast" if size <= BROADCAST_ROWS else "merge"), position, "left").drop(position)


def generate_users(spark: SparkSession, n: int, seed: int, partitions: int | None = None) -> DataFrame:
    """``n`` subscribers with keys 1..n and independent uniform attributes."""
    ids = spark.range(1, n + 1, numPartitions=partitions).withColumnRenamed("id", "user_id")
    row = F.col("user_id")
    return ids.select(
        "user_id",
        choice(seed, "age_group", row, AGE_GROUPS).alias("age_group"),
        choice(seed, "gender", row, GENDERS).alias("gender"),
        choice(seed, "tier", row, TIERS).alias("tier"),
        F.lit(COUNTRY).alias("country"),
        choice(seed, "acquisition_source", row, ACQUISITION_SOURCES).alias("acquisition_source"),
    )


def synthetic_users(users: DataFrame, n: int, seed: int, partitions: int | None = None) -> DataFrame:
    """``n`` stand-in subscribers whose attribute frequencies follow ``users``.

    Each attribute of each output row is copied from an independently drawn
    uniform row of ``users``, so every stored value (null included) keeps its
    share, and no unseen value appears.
    """
    spark = users.sparkSession
    attributes = [c for c in users.columns if c != "user_id"]
    numbered, size = _numbered(users, users.columns, "_pos")
    result = spark.range(1, n + 1, numPartitions=partitions).withColumnRenamed("id", "user_id")
    for name in attributes:
        draw = hash_draw(seed, name, F.col("user_id"), max(size, 1)).alias(f"_{name}_pos")
        source = numbered.select(F.col("_pos").alias(f"_{name}_pos"), F.col(name))
        result = _at_position(result.withColumn(f"_{name}_pos", draw), source, size, f"_{name}_pos")
    return result.select("user_id", *attributes)


def _draw_key(frame: DataFrame, table: DataFrame, key: str, seed: int, name: str) -> DataFrame:
    keys = table.select(key).where(F.col(key).isNotNull()).distinct()
    numbered, size = _numbered(keys, [key], "_pos")
    if size == 0:
        return frame.withColumn(name, F.lit(None).cast("long"))
    drawn = frame.withColumn("_pos", hash_draw(seed, name, F.col("engagement_id"), size))
    return _at_position(drawn, numbered.withColumnRenamed(key, name), size, "_pos")


def synthetic_engagements(
    users: DataFrame,
    content: DataFrame,
    devices: DataFrame,
    n: int,
    as_of: datetime,
    seed: int,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` stand-in sessions over the keys of the given tables.

    Keys are uniform over each table's distinct keys; minutes, interruption,
    stalls and start offsets follow the platform's session distributions.
    """
    spark = users.sparkSession
    frame = spark.range(1, n + 1, numPartitions=partitions).withColumnRenamed("id", "engagement_id")
    frame = _draw_key(frame, users, "user_id", seed, "user_id")
    frame = _draw_key(frame, content, "content_id", seed, "content_id")
    frame = _draw_key(frame, devices, "device_id", seed, "device_id")
    row = F.col("engagement_id")
    return frame.select(
        "engagement_id",
        "user_id",
        "content_id",
        "device_id",
        recent_timestamp(seed, row, as_of, MAX_DAYS_BACK, MAX_HOURS_BACK).alias("started_at"),
        uniform_int(seed, "watch_minutes", row, MIN_MINUTES, MAX_MINUTES).cast("int").alias(
            "watch_minutes"
        ),
        bernoulli(seed, "is_interrupted", row, INTERRUPT_PERCENT).alias("is_interrupted"),
        weighted_choice(seed, "buffering_events", row, BUFFERING_VALUES, BUFFERING_WEIGHTS)
        .cast("int")
        .alias("buffering_events"),
    )
