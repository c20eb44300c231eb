"""Accounts that play on several devices at once.

A shared demo login can hold a large part of all sessions, so no step handles an
account as a whole: sessions are cut at the clock hours, and every window covers
one account (or one device of it) within one hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewstar.functions.clock import elapsed_micros
from viewstar.operators.dedup import latest_delivery
from viewstar.operators.intervals import hour_slices, playing_intervals

_MICROS_PER_MINUTE = 60_000_000.0


def _device_use(engagements: DataFrame) -> DataFrame:
    """Disjoint times in which an account uses a device, per clock hour."""
    known = latest_delivery(engagements).where(F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
    slices = (
        hour_slices(playing_intervals(known, "user_id", "device_id"))
        .groupBy("user_id", "device_id", "HourStart", "start")
        .agg(F.max("end").alias("end"))
    )
    earlier = (
        Window.partitionBy("user_id", "device_id", "HourStart")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # What an earlier session of the device already covers is cut off.
    return slices.withColumn("start", F.greatest("start", F.max("end").over(earlier))).where(F.col("start") < F.col("end"))


def account_sharing(engagements: DataFrame) -> DataFrame:
    """Per account with two or more devices in use at one instant: how many at most, since when, how long.

    Counts the latest delivery of each session. Two sessions on one device are
    one device in use; a session that starts when another ends does not overlap it.
    """
    changes = F.array(
        F.struct(F.col("start").alias("t"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("t"), F.lit(-1).alias("change")),
    )
    per_instant = (
        _device_use(engagements)
        .select("user_id", "HourStart", F.inline(changes))
        .groupBy("user_id", "HourStart", "t")
        .agg(F.sum("change").alias("change"))
    )
    hour = Window.partitionBy("user_id", "HourStart").orderBy("t")
    in_use = per_instant.select(
        "user_id",
        "t",
        F.lead("t").over(hour).alias("until"),
        F.sum("change").over(hour.rowsBetween(Window.unboundedPreceding, 0)).alias("devices"),
    )
    return (
        in_use.where(F.col("devices") >= 2)
        .groupBy(F.col("user_id").alias("UserID"))
        .agg(
            F.max("devices").cast("long").alias("MaxDevices"),
            F.min("t").alias("FirstAt"),
            (F.sum(elapsed_micros(F.col("t"), F.col("until"))) / F.lit(_MICROS_PER_MINUTE)).alias("SharedMinutes"),
        )
    )


# Reference SQL (DuckDB): device counts at every instant at which an account's use changes.
ACCOUNT_SHARING_SQL = """
WITH picked AS (
  SELECT * FROM engagements
  QUALIFY row_number() OVER (
    PARTITION BY engagement_id
    ORDER BY received_at DESC, watch_minutes DESC NULLS LAST, buffering_events DESC NULLS LAST,
             is_interrupted DESC NULLS LAST, started_at DESC NULLS LAST, user_id DESC NULLS LAST,
             content_id DESC NULLS LAST, device_id DESC NULLS LAST) = 1),
s AS (
  SELECT user_id, device_id, started_at AS a, started_at + to_minutes(watch_minutes) AS b FROM picked
  WHERE user_id IS NOT NULL AND device_id IS NOT NULL AND started_at IS NOT NULL AND watch_minutes BETWEEN 1 AND 1440),
instants AS (SELECT user_id, a AS t FROM s UNION SELECT user_id, b FROM s),
spans AS (SELECT user_id, t, lead(t) OVER (PARTITION BY user_id ORDER BY t) AS until FROM instants),
used AS (
  SELECT i.user_id, i.t, i.until, count(DISTINCT s.device_id) AS devices
  FROM spans i JOIN s ON s.user_id = i.user_id AND s.a <= i.t AND i.t < s.b GROUP BY ALL)
SELECT user_id AS UserID, max(devices) AS MaxDevices, min(t) AS FirstAt,
       sum(epoch_us(until) - epoch_us(t)) / 60000000.0 AS SharedMinutes
FROM used WHERE devices >= 2 GROUP BY user_id
"""
