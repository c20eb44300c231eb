"""Approximate reports for very large session tables.

Distinct counts keep a sketch per group, merge partial sketches map-side and
never shuffle the raw values. Sessions are reduced to one row per (viewer, hour)
or (title, minutes) before they meet another table, so an account or title with
a large share of all sessions sends few rows into the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewstar.functions.keys import left_lookup
from viewstar.session import reliable_checkpoint

# Relative standard deviation of the HyperLogLog++ sketches. 1% keeps the
# estimate well inside a 5% error bound; the sketch holds 2^14 registers.
DISTINCT_RSD = 0.01
# Title sketches hold up to 2^14 registers (about 1% error) and start small, so
# the many titles with few viewers cost little.
REACH_LOG_REGISTERS = 14


def approx_daily_unique_viewers(engagements: DataFrame) -> DataFrame:
    """Approximate distinct viewers per start date (null-date row included)."""
    return engagements.groupBy(F.to_date("started_at").alias("Date")).agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("ApproxViewers")
    )


def approx_hourly_active_users(engagements: DataFrame, users: DataFrame) -> DataFrame:
    """Approximate distinct known viewers per start hour."""
    per_pair = (
        engagements.where(F.col("user_id").isNotNull())
        .select("user_id", F.hour("started_at").alias("HourOfDay"))
        .distinct()
        .join(users.select("user_id"), "user_id", "left_semi")
    )
    return per_pair.groupBy(F.col("HourOfDay").cast("int").alias("HourOfDay")).agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("ApproxActiveUsers")
    )


def approx_title_reach(engagements: DataFrame) -> DataFrame:
    """Approximate distinct viewers per title key seen in the sessions."""
    reach = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", REACH_LOG_REGISTERS))
    return (
        engagements.where(F.col("content_id").isNotNull())
        .groupBy(F.col("content_id").alias("ContentID"))
        .agg(F.coalesce(reach, F.lit(0)).cast("double").alias("ApproxReach"))
    )


def approx_top_titles(engagements: DataFrame, share: float = 0.01) -> DataFrame:
    """Titles drawing more than ``share`` of all sessions, with their view counts.

    Views per title are a map-side-combined count (exact, one small row per
    title); the session total is one scalar taken from those counts.
    """
    # One row per title, materialised once: the total and the filter both read it.
    per_title = reliable_checkpoint(
        engagements.where(F.col("content_id").isNotNull())
        .groupBy(F.col("content_id").alias("ContentID"))
        .agg(F.count(F.lit(1)).alias("views"))
    )
    total = per_title.agg(F.sum("views")).first()[0] or 0
    return per_title.where(F.col("views") > F.lit(total * share)).select(
        "ContentID", F.col("views").cast("double").alias("ApproxViews")
    )


def approx_watch_minutes_quantiles(engagements: DataFrame, content: DataFrame) -> DataFrame:
    """Median and 90th percentile of session minutes per category.

    Taken from the sessions at each whole minute, of which a category has few;
    each result is the value whose share of sessions up to it comes nearest.
    """
    per_title = (
        engagements.where(F.col("watch_minutes").isNotNull())
        .groupBy("content_id", "watch_minutes")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    per_minute = (
        left_lookup(per_title, content, "content_id", ["category"])
        .groupBy("category", "watch_minutes")
        .agg(F.sum("sessions").alias("sessions"))
    )
    category = Window.partitionBy("category")
    reached = F.sum("sessions").over(category.orderBy("watch_minutes")) / F.sum("sessions").over(category)
    ranked = per_minute.withColumn("reached", reached)

    def nearest(share: float) -> Column:
        distance = F.abs(F.col("reached") - share)
        return F.min(F.struct(distance, "watch_minutes"))["watch_minutes"].cast("int")

    return ranked.groupBy(F.col("category").alias("Category")).agg(nearest(0.5).alias("Median"), nearest(0.9).alias("P90"))
