"""Churn features as they were known at the start of every week.

A model trained on today's features sees corrections and late records that nobody
had at the time. Here each session record counts from the first week start after
its arrival, until a later delivery of the same session replaces it. Every version
adds its measures once and takes them back once; running sums per user then give
the features at each date, so the sessions are read once for all dates.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewstar.functions.keys import deal_by
from viewstar.operators.dedup import latest_delivery_per

FIRST_WEEK, WEEKS = date(2026, 10, 5), 13


def churn_feature_history(users: DataFrame, engagements: DataFrame, first: date = FIRST_WEEK, weeks: int = WEEKS) -> DataFrame:
    """One row per week start and user: sessions, minutes and stalls from the records received before.

    ``first`` is a Monday. Users without a known session have 0 sessions and null
    sums; tiers are as stored, since users have no history.
    """
    dates = [first + timedelta(weeks=k) for k in range(weeks)]
    known_from = F.greatest(F.next_day("received_at", "Mon"), F.lit(first))
    received = engagements.where(F.col("received_at") < F.lit(dates[-1]).cast("timestamp_ntz"))
    rows = engagements.count()
    versions = latest_delivery_per(deal_by(received, rows, "engagement_id"), known_from.alias("Since"))
    replaced = F.lead("Since").over(Window.partitionBy("engagement_id").orderBy("Since"))
    measures = {"sessions": F.lit(1), "minutes": F.col("watch_minutes"), "stalls": F.col("buffering_events")}
    valid = versions.withColumn("Until", replaced).where(F.col("user_id").isNotNull())
    changes = valid.select(
        "user_id",
        F.inline(
            F.filter(
                F.array(
                    *(
                        F.struct(
                            F.col(when).alias("AsOf"),
                            *((sign * value).cast("long").alias(name) for name, value in measures.items()),
                            *(F.when(value.isNotNull(), sign).otherwise(0).alias(f"known_{name}") for name, value in measures.items()),
                        )
                        for when, sign in (("Since", 1), ("Until", -1))
                    )
                ),
                lambda c: c["AsOf"].isNotNull(),
            )
        ),
    )
    names = [f"{known}{name}" for name in measures for known in ("", "known_")]
    weekly = deal_by(changes, rows, "user_id").groupBy("user_id", "AsOf").agg(*(F.sum(n).alias(n) for n in names))

    def at(day: date):
        sums = {n: F.sum(F.when(F.col("AsOf") <= F.lit(day), F.col(n))) for n in names}
        known = lambda name: F.when(sums[f"known_{name}"] > 0, sums[name]).alias(name)
        return F.struct(F.lit(day).alias("AsOf"), F.coalesce(sums["sessions"], F.lit(0)).alias("sessions"), known("minutes"), known("stalls"))

    per_user = weekly.groupBy("user_id").agg(F.array(*(at(day) for day in dates)).alias("history"))
    nothing = F.array(*(F.struct(F.lit(day).alias("AsOf"), F.lit(0).cast("long").alias("sessions"), *(F.lit(None).cast("long").alias(n) for n in ("minutes", "stalls"))) for day in dates))
    joined = users.select("user_id", "tier").join(per_user, "user_id", "left")
    return joined.select("user_id", "tier", F.inline(F.coalesce("history", nothing))).select(
        "AsOf",
        F.col("user_id").alias("UserID"),
        F.col("tier").alias("Tier"),
        F.col("sessions").alias("TotalSessions"),
        F.col("minutes").alias("TotalMinutesWatched"),
        F.col("stalls").alias("TotalBufferingEvents"),
    )


# Reference SQL (DuckDB): the latest delivery of each session picked anew for every week.
CHURN_FEATURE_HISTORY_SQL = """
WITH w AS (SELECT CAST(range AS DATE) AS AsOf FROM range(TIMESTAMP '2026-10-05', TIMESTAMP '2026-12-29', INTERVAL 7 DAY)),
picked AS (
  SELECT w.AsOf, e.* FROM w JOIN engagements e ON e.received_at < w.AsOf
  QUALIFY row_number() OVER (
    PARTITION BY w.AsOf, engagement_id
    ORDER BY received_at DESC, watch_minutes DESC NULLS LAST, buffering_events DESC NULLS LAST,
             is_interrupted DESC NULLS LAST, started_at DESC NULLS LAST, user_id DESC NULLS LAST,
             content_id DESC NULLS LAST, device_id DESC NULLS LAST) = 1)
SELECT w.AsOf, u.user_id AS UserID, u.tier AS Tier, CAST(count(p.user_id) AS BIGINT) AS TotalSessions,
       CAST(sum(p.watch_minutes) AS BIGINT) AS TotalMinutesWatched,
       CAST(sum(p.buffering_events) AS BIGINT) AS TotalBufferingEvents
FROM w CROSS JOIN users u LEFT JOIN picked p ON p.AsOf = w.AsOf AND p.user_id = u.user_id
GROUP BY 1, 2, 3
"""
