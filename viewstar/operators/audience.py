"""Stored daily audiences: exact sets of viewers that can be merged over any period.

An audience is kept as bitmaps, one bit per account number, in buckets of 32,768
neighbouring accounts. Bitmaps of several days or hours merge with a bitwise or, so
the distinct viewers of any period come from this table alone, however many
sessions lie behind it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AUDIENCES = "Date date, HourOfDay int, Bucket bigint, Viewers binary"
FIRST_DAY, LAST_DAY = date(2026, 10, 1), date(2026, 12, 31)


def hourly_audiences(engagements: DataFrame) -> DataFrame:
    """(Date, HourOfDay, Bucket, Viewers): who started a session in each hour of each date.

    Sessions without a viewer or start time are left out; viewers missing from the
    users table count.
    """
    return (
        engagements.where(F.col("user_id").isNotNull() & F.col("started_at").isNotNull())
        .groupBy(F.to_date("started_at").alias("Date"), F.hour("started_at").alias("HourOfDay"), F.bitmap_bucket_number("user_id").alias("Bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("Viewers"))
    )


def write_audiences(engagements: DataFrame, path: str) -> DataFrame:
    """Write the audiences to the new folder ``path``, one subfolder per date, and return them as stored."""
    hourly_audiences(engagements).write.mode("error").partitionBy("Date").parquet(path)
    return read_audiences(engagements.sparkSession, path)


def read_audiences(spark, path: str) -> DataFrame:
    """The stored audiences; a filter on Date reads only the folders of those dates."""
    return spark.read.schema(AUDIENCES).parquet(path).select("Date", "HourOfDay", "Bucket", "Viewers")


def distinct_viewers(audiences: DataFrame, *grain: str) -> DataFrame:
    """Distinct viewers per ``grain`` (Date, HourOfDay, both, or none for one total)."""
    merged = audiences.groupBy(*grain, "Bucket").agg(F.bitmap_or_agg("Viewers").alias("Viewers"))
    return merged.groupBy(*grain).agg(F.coalesce(F.sum(F.bitmap_count("Viewers")), F.lit(0)).cast("long").alias("Viewers"))


def viewer_reach_by_period(audiences: DataFrame, first_day: date = FIRST_DAY, last_day: date = LAST_DAY) -> DataFrame:
    """Distinct viewers of every period of days between two dates, periods without viewers included.

    For each last day, the bitmaps are merged one day at a time into the past. What
    a day adds to the periods that start on it or before is summed over the
    buckets, which leaves one small number per pair of days to add up.
    """
    days = F.sequence(F.lit(first_day), F.lit(last_day))
    daily = audiences.where(F.col("Date").between(first_day, last_day)).groupBy("Bucket", "Date").agg(F.bitmap_or_agg("Viewers").alias("Viewers"))
    ending = daily.withColumn("ToDate", F.explode(F.sequence("Date", F.lit(last_day))))
    into_past = Window.partitionBy("Bucket", "ToDate").orderBy(F.desc("Date"))
    reached = ending.withColumn("n", F.bitmap_count(F.bitmap_or_agg("Viewers").over(into_past.rowsBetween(Window.unboundedPreceding, 0))))
    added = reached.withColumn("n", F.col("n") - F.lag("n", 1, 0).over(into_past)).groupBy("ToDate", F.col("Date").alias("FromDate")).agg(F.sum("n").alias("n"))
    periods = audiences.sparkSession.range(1).select(F.explode(days).alias("ToDate"))
    periods = periods.select("ToDate", F.explode(F.sequence(F.lit(first_day), "ToDate")).alias("FromDate"))
    total = F.sum("n").over(Window.partitionBy("ToDate").orderBy(F.desc("FromDate")))
    return periods.join(added, ["ToDate", "FromDate"], "left").select("FromDate", "ToDate", F.coalesce(total, F.lit(0)).cast("long").alias("Viewers"))


# Reference SQL (DuckDB): each period's distinct viewers counted by themselves.
VIEWER_REACH_SQL = """
WITH d AS (SELECT CAST(range AS DATE) AS day FROM range(TIMESTAMP '2026-10-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY)),
s AS (SELECT DISTINCT CAST(started_at AS DATE) AS day, user_id FROM engagements WHERE started_at IS NOT NULL AND user_id IS NOT NULL)
SELECT f.day AS FromDate, t.day AS ToDate, CAST(count(DISTINCT s.user_id) AS BIGINT) AS Viewers
FROM d f JOIN d t ON f.day <= t.day LEFT JOIN s ON s.day BETWEEN f.day AND t.day
GROUP BY 1, 2
"""
