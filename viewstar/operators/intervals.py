"""Reports over playback intervals rather than start times.

A session plays during ``[started_at, started_at + watch_minutes)``. Only
sessions with a start time and 0 < minutes <= 1440 count; longer ones come
from stuck players.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewstar.functions.clock import clock_hour, clock_minute, elapsed_micros
from viewstar.session import reliable_checkpoint

MAX_PLAUSIBLE_MINUTES = 1440
_MICROS_PER_MINUTE = 60_000_000.0


def playing_intervals(engagements: DataFrame, *keep: str) -> DataFrame:
    """(start, end) of every plausible session, repeats kept, after the columns ``keep``."""
    minutes = F.col("watch_minutes")
    plausible = engagements.where(
        F.col("started_at").isNotNull() & (minutes > 0) & (minutes <= MAX_PLAUSIBLE_MINUTES)
    )
    return plausible.select(
        *keep,
        F.col("started_at").alias("start"),
        F.timestamp_add("MINUTE", minutes, F.col("started_at")).alias("end"),
    )


def hour_slices(intervals: DataFrame) -> DataFrame:
    """Each interval cut at the clock hours: one row per hour (at most 25) that it overlaps.

    ``HourStart`` is the hour, ``start`` and ``end`` the part of the interval inside it.
    """
    last_hour = clock_hour(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("end")))
    hours = F.sequence(clock_hour("start"), last_hour, F.expr("INTERVAL 1 HOUR"))
    hour_end = F.timestamp_add("HOUR", F.lit(1), F.col("HourStart"))
    return intervals.withColumn("HourStart", F.explode(hours)).withColumns(
        {"start": F.greatest("start", "HourStart"), "end": F.least(F.col("end"), hour_end)}
    )


def minutes_by_clock_hour(engagements: DataFrame) -> DataFrame:
    """Minutes watched in each clock hour, splitting sessions across the hours they span."""
    slices = hour_slices(playing_intervals(engagements))
    return slices.groupBy("HourStart").agg(
        (F.sum(elapsed_micros(F.col("start"), F.col("end"))) / F.lit(_MICROS_PER_MINUTE)).alias("WatchedMinutes"),
        F.count(F.lit(1)).cast("long").alias("Sessions"),
    )


def _event(t, delta: int):
    return F.struct(t.cast("timestamp_ntz").alias("t"), F.lit(delta).alias("delta"))


def peak_concurrent_streams(engagements: DataFrame) -> DataFrame:
    """Per calendar date: the greatest number of sessions playing at once, and when.

    A sweep over +1 (start) and -1 (end) events. The running sum is not one
    global window: events are bucketed by minute, each bucket's running sum
    is a window over that bucket alone, and the count carried into a bucket
    is the sum of all earlier buckets' totals (one row per minute of the
    covered time span, independent of the data volume). A zero event at each
    midnight makes the concurrency carried over from the day before count
    for the new date.
    """
    intervals = playing_intervals(engagements)
    last_instant = F.timestamp_add("MICROSECOND", F.lit(-1), F.col("end"))
    # One scan: each session emits its start (+1), its end (-1) and a zero
    # event at the midnight of every date it plays on (at most two).
    events = intervals.select(
        F.explode(
            F.array(
                _event(F.col("start"), 1),
                _event(F.col("end"), -1),
                _event(F.to_date("start"), 0),
                _event(F.to_date(last_instant), 0),
            )
        ).alias("e")
    ).select("e.t", "e.delta")
    # The per-instant deltas feed both the bucket totals and the running sums;
    # materialising them once avoids a second scan and explode of the sessions.
    per_instant = reliable_checkpoint(
        events.groupBy("t")
        .agg(F.sum("delta").alias("delta"))
        .withColumn("bucket", clock_minute("t"))
    )
    bucket_totals = per_instant.groupBy("bucket").agg(F.sum("delta").alias("total"))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = bucket_totals.select(
        "bucket", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("carried")
    )
    within = Window.partitionBy("bucket").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    concurrency = per_instant.join(carried, "bucket", "inner").select(
        "t", (F.col("carried") + F.sum("delta").over(within)).alias("playing")
    )
    peaks = concurrency.groupBy(F.to_date("t").alias("Date")).agg(
        F.max("playing").alias("PeakStreams"),
        F.min_by("t", F.struct(-F.col("playing"), F.col("t"))).alias("PeakAt"),
    )
    return peaks.where(F.col("PeakStreams") > 0).select(
        "Date", F.col("PeakStreams").cast("long").alias("PeakStreams"), "PeakAt"
    )


# Reference SQL (DuckDB, over the raw tables) stating what each report returns.
_INTERVALS_SQL = """
SELECT started_at AS st, started_at + watch_minutes * INTERVAL 1 MINUTE AS en
FROM engagements
WHERE started_at IS NOT NULL AND watch_minutes > 0 AND watch_minutes <= 1440
"""

MINUTES_BY_CLOCK_HOUR_SQL = f"""
WITH s AS ({_INTERVALS_SQL}),
h AS (
  SELECT st, en, unnest(generate_series(date_trunc('hour', st),
                                        date_trunc('hour', en - INTERVAL 1 MICROSECOND),
                                        INTERVAL 1 HOUR)) AS hs
  FROM s)
SELECT hs AS HourStart,
       sum(epoch_us(least(en, hs + INTERVAL 1 HOUR)) - epoch_us(greatest(st, hs))) / 60000000.0 AS WatchedMinutes,
       CAST(count(*) AS BIGINT) AS Sessions
FROM h GROUP BY 1
"""

PEAK_CONCURRENT_STREAMS_SQL = f"""
WITH s AS ({_INTERVALS_SQL}),
dates AS (
  SELECT CAST(st AS DATE) AS d FROM s
  UNION SELECT CAST(en - INTERVAL 1 MICROSECOND AS DATE) FROM s),
ev AS (
  SELECT st AS t, 1 AS delta FROM s
  UNION ALL SELECT en, -1 FROM s
  UNION ALL SELECT CAST(d AS TIMESTAMP), 0 FROM dates),
agg AS (SELECT t, sum(delta) AS delta FROM ev GROUP BY t),
c AS (SELECT t, sum(delta) OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS playing FROM agg),
m AS (SELECT CAST(t AS DATE) AS d, max(playing) AS mx FROM c GROUP BY 1)
SELECT m.d AS Date, CAST(m.mx AS BIGINT) AS PeakStreams, min(c.t) AS PeakAt
FROM m JOIN c ON CAST(c.t AS DATE) = m.d AND c.playing = m.mx
WHERE m.mx > 0
GROUP BY 1, 2
"""
