"""How many of a title's viewers watch it to the end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstar.operators.dedup import latest_delivery
from viewstar.operators.intervals import MAX_PLAUSIBLE_MINUTES

FLOP_BELOW = 0.5


def title_completion(content: DataFrame, engagements: DataFrame, title_runtimes: DataFrame) -> DataFrame:
    """Per title: viewers, those who watched nine tenths of its runtime, their share, and whether it is a flop.

    A viewer's sittings are added up, from the latest delivery of each session.
    Viewers become counts per (title, minutes) before they meet the runtimes, so a
    title that everyone watches sends few rows into the join.
    """
    minutes = F.col("watch_minutes")
    watched = latest_delivery(engagements).where(
        F.col("user_id").isNotNull() & F.col("content_id").isNotNull() & (minutes > 0) & (minutes <= MAX_PLAUSIBLE_MINUTES)
    )
    per_viewer = watched.groupBy("content_id", "user_id").agg(F.sum("watch_minutes").alias("minutes"))
    lengths = per_viewer.groupBy("content_id", "minutes").agg(F.count(F.lit(1)).alias("viewers"))
    runtimes = title_runtimes.where(F.col("runtime_minutes") > 0)
    finished = F.when(10 * F.col("minutes") >= 9 * F.col("runtime_minutes").cast("long"), F.col("viewers")).otherwise(0)
    per_title = (
        lengths.join(runtimes, "content_id", "left")
        .groupBy("content_id")
        .agg(F.sum("viewers").alias("viewers"), F.sum(finished).alias("finished"))
    )
    rate = F.when(F.col("Viewers") > 0, F.col("Finished") / F.col("Viewers"))
    return (
        content.select("content_id", "title")
        .join(runtimes, "content_id", "left")
        .join(per_title, "content_id", "left")
        .select(
            F.col("content_id").alias("ContentID"),
            F.col("title").alias("Title"),
            F.col("runtime_minutes").alias("Runtime"),
            F.coalesce("viewers", F.lit(0)).cast("long").alias("Viewers"),
            F.when(F.col("runtime_minutes").isNotNull(), F.coalesce("finished", F.lit(0))).cast("long").alias("Finished"),
        )
        .withColumn("CompletionRate", rate)
        .withColumn("Flop", F.col("CompletionRate") < FLOP_BELOW)
    )


# Reference SQL (DuckDB).
TITLE_COMPLETION_SQL = """
WITH picked AS (
  SELECT * FROM engagements
  QUALIFY row_number() OVER (
    PARTITION BY engagement_id
    ORDER BY received_at DESC, watch_minutes DESC NULLS LAST, buffering_events DESC NULLS LAST,
             is_interrupted DESC NULLS LAST, started_at DESC NULLS LAST, user_id DESC NULLS LAST,
             content_id DESC NULLS LAST, device_id DESC NULLS LAST) = 1),
v AS (
  SELECT content_id, user_id, sum(watch_minutes) AS minutes FROM picked
  WHERE user_id IS NOT NULL AND watch_minutes BETWEEN 1 AND 1440 GROUP BY ALL),
c AS (
  SELECT c.content_id, any_value(c.title) AS title, any_value(r.runtime_minutes) AS runtime,
         count(v.user_id) AS viewers,
         CASE WHEN any_value(r.runtime_minutes) IS NOT NULL
              THEN count(*) FILTER (WHERE 10 * v.minutes >= 9 * r.runtime_minutes) END AS finished
  FROM content c
  LEFT JOIN (SELECT * FROM title_runtimes WHERE runtime_minutes > 0) r USING (content_id)
  LEFT JOIN v ON v.content_id = c.content_id
  GROUP BY c.content_id)
SELECT content_id AS ContentID, title AS Title, runtime AS Runtime, viewers AS Viewers, finished AS Finished,
       CASE WHEN viewers > 0 THEN finished / viewers END AS CompletionRate,
       CASE WHEN viewers > 0 THEN finished / viewers < 0.5 END AS Flop
FROM c
"""
