"""Viewing visits: each viewer's playback starts grouped into runs with gaps of at most 30 minutes.

Any two starts in the same 30-minute bucket are less than 30 minutes apart,
so they always belong to one visit. Sessions are therefore reduced to one
summary per (viewer, bucket), which spreads accounts with huge session counts
over many tasks. Visits are then stitched
by a window over each viewer's bucket summaries: at most one row per active
half hour of the viewer, a bound set by the time span, not by the session
count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewstar.functions.keys import deal_by

VISIT_GAP_MINUTES = 30


def bucket_summaries(engagements: DataFrame, rows: int | None = None) -> DataFrame:
    """Per (user_id, 30-minute bucket): first and last start, sessions, minutes.

    With the number of ``rows``, which a stream does not have, tasks get a bounded number each.
    """
    starts = engagements.where(F.col("user_id").isNotNull() & F.col("started_at").isNotNull())
    bucket = F.window("started_at", f"{VISIT_GAP_MINUTES} minutes").start.alias("bucket")
    starts = starts.select("user_id", bucket, "started_at", "watch_minutes")
    if rows is not None:
        starts = deal_by(starts, rows, "user_id", "bucket")
    return starts.groupBy("user_id", "bucket").agg(
        F.min("started_at").alias("first_start"),
        F.max("started_at").alias("last_start"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("watch_minutes").alias("minutes"),
    )


def visits_from_buckets(buckets: DataFrame, rows: int) -> DataFrame:
    """Stitch bucket summaries, at most ``rows``, into visits: a gap of more than 30 minutes starts a new one."""
    gap = F.expr(f"INTERVAL {VISIT_GAP_MINUTES} MINUTES")
    ordered = Window.partitionBy("user_id").orderBy("first_start")
    previous_last = F.lag("last_start").over(ordered)
    flagged = deal_by(buckets, rows, "user_id").withColumn(
        "new_visit",
        F.when(previous_last.isNull() | (F.col("first_start") > previous_last + gap), 1).otherwise(0),
    )
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = flagged.withColumn("visit", F.sum("new_visit").over(running))
    return numbered.groupBy("user_id", "visit").agg(
        F.min("first_start").alias("VisitStart"),
        (F.max("last_start") + gap).alias("VisitEnd"),
        F.sum("sessions").cast("long").alias("Sessions"),
        F.sum("minutes").cast("long").alias("Minutes"),
    ).select(F.col("user_id").alias("UserID"), "VisitStart", "VisitEnd", "Sessions", "Minutes")


def viewing_visits(engagements: DataFrame) -> DataFrame:
    """Visits of every viewer over a batch of sessions."""
    rows = engagements.count()
    return visits_from_buckets(bucket_summaries(engagements, rows), rows)


LENGTH_BUCKET_MINUTES = 30
LONGEST_BUCKET_MINUTES = 240


def visit_length_distribution(engagements: DataFrame) -> DataFrame:
    """Visits per span bucket: how long viewers keep starting titles in one sitting.

    The span is last start minus first start, in whole minutes, bucketed by
    half hours; spans of four hours or more share one bucket. Sessions and
    distinct viewers are given per bucket, to size autoplay and
    "continue watching" features.
    """
    visits = viewing_visits(engagements)
    span = F.floor(
        F.timestamp_diff(
            "SECOND", F.col("VisitStart"), F.col("VisitEnd") - F.expr(f"INTERVAL {VISIT_GAP_MINUTES} MINUTES")
        )
        / F.lit(60)
    )
    bucket = F.least(
        F.floor(span / F.lit(LENGTH_BUCKET_MINUTES)) * F.lit(LENGTH_BUCKET_MINUTES),
        F.lit(LONGEST_BUCKET_MINUTES),
    ).cast("int")
    # A viewer's visits are in one task already, so viewers are told apart there, without another shuffle.
    per_viewer = visits.groupBy("UserID", bucket.alias("SpanBucketMinutes")).agg(
        F.count(F.lit(1)).alias("Visits"), F.sum("Sessions").alias("Sessions")
    )
    return per_viewer.groupBy("SpanBucketMinutes").agg(
        F.sum("Visits").cast("long").alias("Visits"),
        F.sum("Sessions").cast("long").alias("Sessions"),
        F.count(F.lit(1)).cast("long").alias("Viewers"),
    )


# Reference SQL (DuckDB): visits by a plain per-viewer gap scan, then their span buckets.
VIEWING_VISITS_SQL = """
WITH s AS (
  SELECT user_id, started_at, watch_minutes,
         CASE WHEN started_at - lag(started_at) OVER (PARTITION BY user_id ORDER BY started_at)
                   <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new_visit
  FROM engagements WHERE user_id IS NOT NULL AND started_at IS NOT NULL),
v AS (
  SELECT *, sum(new_visit) OVER (PARTITION BY user_id ORDER BY started_at
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
  FROM s)
SELECT user_id AS UserID, min(started_at) AS VisitStart, max(started_at) + INTERVAL 30 MINUTE AS VisitEnd,
       CAST(count(*) AS BIGINT) AS Sessions, CAST(sum(watch_minutes) AS BIGINT) AS Minutes
FROM v GROUP BY user_id, visit
"""

VISIT_LENGTH_DISTRIBUTION_SQL = f"""
WITH visits AS ({VIEWING_VISITS_SQL}),
b AS (
  SELECT UserID, Sessions,
         CAST(least(floor(floor(epoch(VisitEnd - INTERVAL 30 MINUTE - VisitStart) / 60) / 30) * 30, 240) AS INTEGER) AS bucket
  FROM visits)
SELECT bucket AS SpanBucketMinutes, CAST(count(*) AS BIGINT) AS Visits,
       CAST(sum(Sessions) AS BIGINT) AS Sessions, CAST(count(DISTINCT UserID) AS BIGINT) AS Viewers
FROM b GROUP BY 1
"""
