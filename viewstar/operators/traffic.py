"""Traffic reports over session start times: days, hours, tiers and audiences.

A session belongs wholly to its start hour and start date (the interval
reports in :mod:`viewstar.operators.intervals` split sessions instead).
Distinct viewer counts use Spark's two-phase distinct aggregation: the first
shuffle is keyed by (bucket, user), so a handful of hour or date buckets
never limits the parallelism, and the demo account collapses map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewstar.functions.clock import clock_hour
from viewstar.functions.keys import left_lookup
from viewstar.functions.stats import truncated_mean
from viewstar.functions.pricing import (
    as_revenue,
    is_free_tier,
    is_free_tier_collated,
    minutes_revenue,
)


def daily_traffic(engagements: DataFrame) -> DataFrame:
    """Streams and distinct viewers per calendar date of session start.

    Sessions without a start time form one null-date row; dates without
    sessions have no row. Streams include sessions of null or unknown users.
    """
    return engagements.groupBy(F.to_date("started_at").alias("Date")).agg(
        F.count(F.lit(1)).cast("long").alias("TotalStreams"),
        F.count_distinct("user_id").cast("long").alias("UniqueViewers"),
    )


def _hourly_minutes_by_user(engagements: DataFrame) -> DataFrame:
    # Reduce sessions to (viewer, start hour) before meeting the user table:
    # at most 24 rows (plus a null hour) per viewer reach the join.
    return (
        engagements.where(F.col("user_id").isNotNull())
        .groupBy("user_id", F.hour("started_at").alias("HourOfDay"))
        .agg(F.sum("watch_minutes").alias("minutes"))
    )


def _prime_time(engagements: DataFrame, users: DataFrame, free_rule) -> DataFrame:
    joined = _hourly_minutes_by_user(engagements).join(
        users.select("user_id", "tier"), "user_id", "inner"
    )
    revenue = minutes_revenue(F.col("minutes"), free_rule(F.col("tier")))
    return joined.groupBy(F.col("HourOfDay").cast("int").alias("HourOfDay")).agg(
        F.count_distinct("user_id").cast("long").alias("ActiveUsers"),
        as_revenue(F.sum(revenue)).alias("EstimatedRevenue_USD"),
    )


def prime_time_revenue(engagements: DataFrame, users: DataFrame) -> DataFrame:
    """Per start hour over all days: distinct active users and estimated revenue.

    Revenue is 0.05 USD per minute for the 'Free' tier exactly as stored and
    0.01 for every other tier, variants and null included. Sessions of null
    or unknown users are left out; null start times form a null-hour row.
    """
    return _prime_time(engagements, users, is_free_tier)


def prime_time_revenue_collated(engagements: DataFrame, users: DataFrame) -> DataFrame:
    """Prime-time revenue with the tier compared ignoring case and trailing spaces."""
    return _prime_time(engagements, users, is_free_tier_collated)


def tier_hourly_revenue(engagements: DataFrame, users: DataFrame) -> DataFrame:
    """Prime-time revenue per start hour and tier as stored."""
    joined = _hourly_minutes_by_user(engagements).join(
        users.select("user_id", "tier"), "user_id", "inner"
    )
    revenue = minutes_revenue(F.col("minutes"), is_free_tier(F.col("tier")))
    return joined.groupBy(
        F.col("HourOfDay").cast("int").alias("HourOfDay"), F.col("tier").alias("Tier")
    ).agg(
        F.count_distinct("user_id").cast("long").alias("ActiveUsers"),
        as_revenue(F.sum(revenue)).alias("EstimatedRevenue_USD"),
    )


def demographic_engagement(users: DataFrame, engagements: DataFrame, content: DataFrame) -> DataFrame:
    """Per age group, gender and category: views, minutes, average and band.

    ``AvgSession`` is the whole-minute mean truncated toward zero, so a mean
    of 40.5 is 40 and falls in 'Medium Engagement'. Groups without sessions
    never appear, so users are joined as inner; sessions with null or unknown
    content keep a null category. Most viewed groups come first.
    """
    per_pair = (
        engagements.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "content_id")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.sum("watch_minutes").alias("minutes"),
            F.count("watch_minutes").alias("timed"),
        )
    )
    joined = left_lookup(
        per_pair.join(users.select("user_id", "age_group", "gender"), "user_id", "inner"),
        content,
        "content_id",
        ["category"],
    )
    grouped = joined.groupBy(
        F.col("age_group").alias("AgeGroup"),
        F.col("gender").alias("Gender"),
        F.col("category").alias("Category"),
    ).agg(
        F.sum("views").cast("long").alias("TotalViews"),
        F.sum("minutes").cast("long").alias("TotalTimeSpent"),
        F.sum("timed").alias("timed"),
    )
    average = truncated_mean(F.col("TotalTimeSpent"), F.col("timed")).cast("long")
    level = (
        F.when(F.col("AvgSession") > 40, F.lit("High Engagement"))
        .when(F.col("AvgSession") > 20, F.lit("Medium Engagement"))
        .otherwise(F.lit("Low Engagement"))
    )
    return (
        grouped.withColumn("AvgSession", average)
        .withColumn("EngagementLevel", level)
        .drop("timed")
        .orderBy(F.desc("TotalViews"), "AgeGroup", "Gender", "Category")
    )


def daily_category_views(engagements: DataFrame, content: DataFrame) -> DataFrame:
    """Per start date and category: sessions, distinct viewers and minutes.

    Sessions are first reduced to one row per date, viewer and title, so a title
    with a large share of them does not weigh on the join.
    """
    viewing = (
        engagements.where(F.col("started_at").isNotNull())
        .groupBy(F.to_date("started_at").alias("Date"), "user_id", "content_id")
        .agg(F.count(F.lit(1)).alias("views"), F.sum("watch_minutes").alias("minutes"))
    )
    joined = left_lookup(viewing, content, "content_id", ["category"])
    return joined.groupBy("Date", F.col("category").alias("Category")).agg(
        F.sum("views").cast("long").alias("Views"),
        F.count_distinct("user_id").cast("long").alias("Viewers"),
        F.sum("minutes").cast("long").alias("Minutes"),
    )


def hourly_traffic_by_platform(engagements: DataFrame, devices: DataFrame) -> DataFrame:
    """Per clock hour and device platform: streams and distinct viewers."""
    joined = engagements.where(F.col("started_at").isNotNull()).join(
        devices.select("device_id", "platform"), "device_id", "left"
    )
    return joined.groupBy(
        clock_hour("started_at").alias("HourStart"),
        F.col("platform").alias("Platform"),
    ).agg(
        F.count(F.lit(1)).cast("long").alias("Streams"),
        F.count_distinct("user_id").cast("long").alias("Viewers"),
    )


def weekday_hour_heatmap(engagements: DataFrame) -> DataFrame:
    """Sessions and minutes per weekday (1 = Monday) and start hour.

    ``DaysObserved`` counts the distinct dates of that weekday with any
    session, so averages per day can be taken from the result.
    """
    started = engagements.where(F.col("started_at").isNotNull()).select(
        F.to_date("started_at").alias("date"),
        F.hour("started_at").alias("HourOfDay"),
        "watch_minutes",
    )
    by_hour = started.groupBy("date", "HourOfDay").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("watch_minutes").alias("minutes")
    )
    # One row per date, so that the dates of a weekday can be counted beside their hours.
    by_date = by_hour.groupBy("date").agg(F.collect_list(F.struct("HourOfDay", "sessions", "minutes")).alias("hours"))
    weekday = ((F.dayofweek("date") + 5) % 7 + 1).cast("int")
    by_date = by_date.withColumn("Weekday", weekday)
    counted = by_date.withColumn("days", F.count(F.lit(1)).over(Window.partitionBy("Weekday")))
    return (
        counted.select("Weekday", "days", F.inline("hours"))
        .groupBy("Weekday", F.col("HourOfDay").cast("int").alias("HourOfDay"))
        .agg(
            F.sum("sessions").cast("long").alias("Sessions"),
            F.sum("minutes").cast("long").alias("Minutes"),
            F.max("days").cast("long").alias("DaysObserved"),
        )
    )


def daily_growth_rates(engagements: DataFrame) -> DataFrame:
    """Day-over-day change in streams; null where the day before had none."""
    daily = (
        engagements.where(F.col("started_at").isNotNull())
        .groupBy(F.to_date("started_at").alias("Date"))
        .agg(F.count(F.lit(1)).alias("TotalStreams"))
    )
    # Each day's count stands for itself and as the previous count of the day after.
    none = F.lit(None).cast("long")
    own = F.struct(F.col("Date"), F.col("TotalStreams"), none.alias("PrevStreams"))
    after = F.struct(F.date_add("Date", 1).alias("Date"), none.alias("TotalStreams"), F.col("TotalStreams").alias("PrevStreams"))
    both = daily.select(F.inline(F.array(own, after)))
    days = both.groupBy("Date").agg(F.max("TotalStreams").alias("TotalStreams"), F.max("PrevStreams").alias("PrevStreams"))
    change = F.col("TotalStreams") - F.col("PrevStreams")
    return days.where(F.col("TotalStreams").isNotNull()).select(
        "Date", "TotalStreams", "PrevStreams", change.alias("Change"), (change / F.col("PrevStreams")).alias("GrowthRate")
    )


def rolling_weekly_active_users(engagements: DataFrame) -> DataFrame:
    """Daily and trailing seven-day distinct viewers, and their ratio."""
    active_days = (
        engagements.where(F.col("started_at").isNotNull() & F.col("user_id").isNotNull())
        .select("user_id", F.to_date("started_at").alias("day"))
        .distinct()
    )
    # An active day counts for itself and the six days after it, but only up to the viewer's
    # next active day, so each viewer counts once per date.
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    last = F.least(F.date_add("day", 6), F.date_sub(F.coalesce(following, F.date_add("day", 7)), 1))
    covered = active_days.withColumn("last", last).select("day", F.explode(F.sequence("day", "last")).alias("Date"))
    weekly = covered.groupBy("Date").agg(
        F.count_if(F.col("day") == F.col("Date")).alias("DailyActive"), F.count(F.lit(1)).alias("WeeklyActive")
    )
    return weekly.where(F.col("DailyActive") > 0).select(
        "Date", "DailyActive", "WeeklyActive", (F.col("DailyActive") / F.col("WeeklyActive")).alias("Stickiness")
    )


def weekly_retention_cohorts(engagements: DataFrame) -> DataFrame:
    """Share of each first-week cohort that watches again in each later week."""
    active_weeks = (
        engagements.where(F.col("started_at").isNotNull() & F.col("user_id").isNotNull())
        .select("user_id", F.trunc(F.to_date("started_at"), "week").alias("week"))
        .distinct()
    )
    # Per viewer at most one row per week remains, so this window is bounded
    # by the number of weeks, whatever a viewer's session count.
    first = Window.partitionBy("user_id")
    cohorts = active_weeks.withColumn("CohortWeek", F.min("week").over(first)).withColumn(
        "WeekOffset", (F.datediff("week", "CohortWeek") / 7).cast("int")
    )
    retained = cohorts.groupBy("CohortWeek", "WeekOffset").agg(
        F.count(F.lit(1)).alias("Retained")
    )
    sizes = retained.where(F.col("WeekOffset") == 0).select(
        "CohortWeek", F.col("Retained").alias("CohortSize")
    )
    return retained.join(sizes, "CohortWeek", "inner").select(
        "CohortWeek",
        "WeekOffset",
        F.col("CohortSize").cast("long").alias("CohortSize"),
        F.col("Retained").cast("long").alias("Retained"),
        (F.col("Retained") / F.col("CohortSize")).alias("RetentionRate"),
    )


def arrival_delay_report(engagements: DataFrame) -> DataFrame:
    """Records per arrival date and delay class (received minus started)."""
    started, received = F.col("started_at"), F.col("received_at")
    delay_class = (
        F.when(started.isNull(), F.lit("unknown"))
        .when(received < started, F.lit("negative"))
        .when(received < started + F.expr("INTERVAL 1 HOUR"), F.lit("<1h"))
        .when(received < started + F.expr("INTERVAL 24 HOURS"), F.lit("1h-24h"))
        .when(received < started + F.expr("INTERVAL 7 DAYS"), F.lit("1d-7d"))
        .otherwise(F.lit(">=7d"))
    )
    return engagements.groupBy(
        F.to_date(received).alias("ReceivedDate"), delay_class.alias("DelayClass")
    ).agg(F.count(F.lit(1)).cast("long").alias("Records"))



# Reference SQL (DuckDB, over the raw tables) stating what each report returns.

DAILY_TRAFFIC_SQL = """
SELECT CAST(started_at AS DATE) AS Date, CAST(count(*) AS BIGINT) AS TotalStreams,
       CAST(count(DISTINCT user_id) AS BIGINT) AS UniqueViewers
FROM engagements GROUP BY 1
"""


def _prime_time_sql(free_test: str, extra_key: str = "") -> str:
    keys = "1" + (", 2" if extra_key else "")
    tier = f", {extra_key} AS Tier" if extra_key else ""
    return f"""
SELECT CAST(hour(e.started_at) AS INTEGER) AS HourOfDay{tier},
       CAST(count(DISTINCT e.user_id) AS BIGINT) AS ActiveUsers,
       CAST(sum(CAST(e.watch_minutes AS DECIMAL(20,0))
                * CASE WHEN {free_test} THEN 0.05 ELSE 0.01 END) AS DECIMAL(23,2)) AS EstimatedRevenue_USD
FROM engagements e JOIN users u ON e.user_id = u.user_id
GROUP BY {keys}
"""


PRIME_TIME_REVENUE_SQL = _prime_time_sql("u.tier = 'Free'")
PRIME_TIME_REVENUE_COLLATED_SQL = _prime_time_sql("lower(rtrim(u.tier)) = 'free'")
TIER_HOURLY_REVENUE_SQL = _prime_time_sql("u.tier = 'Free'", "u.tier")

DEMOGRAPHIC_ENGAGEMENT_SQL = """
WITH g AS (
  SELECT u.age_group, u.gender, c.category, count(*) AS n,
         sum(e.watch_minutes) AS total, count(e.watch_minutes) AS timed
  FROM engagements e
  JOIN users u ON e.user_id = u.user_id
  LEFT JOIN content c ON e.content_id = c.content_id
  GROUP BY 1, 2, 3)
SELECT age_group AS AgeGroup, gender AS Gender, category AS Category,
       CAST(n AS BIGINT) AS TotalViews, CAST(total AS BIGINT) AS TotalTimeSpent,
       CAST(CASE WHEN timed > 0 THEN total // timed END AS BIGINT) AS AvgSession,
       CASE WHEN total // timed > 40 THEN 'High Engagement'
            WHEN total // timed > 20 THEN 'Medium Engagement'
            ELSE 'Low Engagement' END AS EngagementLevel
FROM g
ORDER BY TotalViews DESC, AgeGroup, Gender, Category
"""

DAILY_CATEGORY_VIEWS_SQL = """
SELECT CAST(e.started_at AS DATE) AS Date, c.category AS Category,
       CAST(count(*) AS BIGINT) AS Views, CAST(count(DISTINCT e.user_id) AS BIGINT) AS Viewers,
       CAST(sum(e.watch_minutes) AS BIGINT) AS Minutes
FROM engagements e LEFT JOIN content c ON e.content_id = c.content_id
WHERE e.started_at IS NOT NULL
GROUP BY 1, 2
"""

HOURLY_TRAFFIC_BY_PLATFORM_SQL = """
SELECT date_trunc('hour', e.started_at) AS HourStart, d.platform AS Platform,
       CAST(count(*) AS BIGINT) AS Streams, CAST(count(DISTINCT e.user_id) AS BIGINT) AS Viewers
FROM engagements e LEFT JOIN devices d ON e.device_id = d.device_id
WHERE e.started_at IS NOT NULL
GROUP BY 1, 2
"""

WEEKDAY_HOUR_HEATMAP_SQL = """
WITH s AS (
  SELECT CAST(started_at AS DATE) AS d, isodow(started_at) AS wd, hour(started_at) AS h, watch_minutes
  FROM engagements WHERE started_at IS NOT NULL),
days AS (SELECT wd, count(DISTINCT d) AS n FROM s GROUP BY 1)
SELECT CAST(s.wd AS INTEGER) AS Weekday, CAST(s.h AS INTEGER) AS HourOfDay,
       CAST(count(*) AS BIGINT) AS Sessions, CAST(sum(s.watch_minutes) AS BIGINT) AS Minutes,
       CAST(max(days.n) AS BIGINT) AS DaysObserved
FROM s JOIN days ON days.wd = s.wd
GROUP BY 1, 2
"""

DAILY_GROWTH_RATES_SQL = """
WITH d AS (
  SELECT CAST(started_at AS DATE) AS day, count(*) AS n
  FROM engagements WHERE started_at IS NOT NULL GROUP BY 1)
SELECT a.day AS Date, CAST(a.n AS BIGINT) AS TotalStreams, CAST(b.n AS BIGINT) AS PrevStreams,
       CAST(a.n - b.n AS BIGINT) AS Change, CAST(a.n - b.n AS DOUBLE) / b.n AS GrowthRate
FROM d a LEFT JOIN d b ON b.day = a.day - 1
"""

ROLLING_WEEKLY_ACTIVE_USERS_SQL = """
WITH a AS (
  SELECT DISTINCT user_id, CAST(started_at AS DATE) AS d
  FROM engagements WHERE started_at IS NOT NULL AND user_id IS NOT NULL),
days AS (SELECT DISTINCT d FROM a),
w AS (
  SELECT days.d AS Date,
         count(DISTINCT a.user_id) FILTER (WHERE a.d = days.d) AS daily,
         count(DISTINCT a.user_id) AS weekly
  FROM days JOIN a ON a.d BETWEEN days.d - 6 AND days.d
  GROUP BY 1)
SELECT Date, CAST(daily AS BIGINT) AS DailyActive, CAST(weekly AS BIGINT) AS WeeklyActive,
       CAST(daily AS DOUBLE) / weekly AS Stickiness
FROM w
"""

WEEKLY_RETENTION_COHORTS_SQL = """
WITH a AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', started_at) AS DATE) AS w
  FROM engagements WHERE started_at IS NOT NULL AND user_id IS NOT NULL),
c AS (SELECT user_id, min(w) AS cw FROM a GROUP BY 1),
r AS (
  SELECT c.cw, CAST((a.w - c.cw) // 7 AS INTEGER) AS k, count(*) AS retained
  FROM a JOIN c ON c.user_id = a.user_id GROUP BY 1, 2),
s AS (SELECT cw, count(*) AS size FROM c GROUP BY 1)
SELECT r.cw AS CohortWeek, r.k AS WeekOffset, CAST(s.size AS BIGINT) AS CohortSize,
       CAST(r.retained AS BIGINT) AS Retained, CAST(r.retained AS DOUBLE) / s.size AS RetentionRate
FROM r JOIN s ON s.cw = r.cw
"""

ARRIVAL_DELAY_REPORT_SQL = """
SELECT CAST(received_at AS DATE) AS ReceivedDate,
       CASE WHEN started_at IS NULL THEN 'unknown'
            WHEN received_at < started_at THEN 'negative'
            WHEN received_at < started_at + INTERVAL 1 HOUR THEN '<1h'
            WHEN received_at < started_at + INTERVAL 24 HOUR THEN '1h-24h'
            WHEN received_at < started_at + INTERVAL 7 DAY THEN '1d-7d'
            ELSE '>=7d' END AS DelayClass,
       CAST(count(*) AS BIGINT) AS Records
FROM engagements GROUP BY 1, 2
"""


def category_share_by_tier(engagements: DataFrame, users: DataFrame, content: DataFrame) -> DataFrame:
    """Per subscription tier and category: sessions and their share of the tier's sessions.

    Shows which genres each tier watches, for catalogue and pricing work.
    Sessions of unknown users are left out; unknown titles form a null category.
    """
    per_pair = (
        engagements.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "content_id")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    grouped = (
        per_pair.join(users.select("user_id", "tier"), "user_id", "inner")
        .join(content.select("content_id", "category"), "content_id", "left")
        .groupBy(F.col("tier").alias("Tier"), F.col("category").alias("Category"))
        .agg(F.sum("sessions").cast("long").alias("Sessions"))
    )
    # The window runs over (tier, category) rows: tiers times categories.
    per_tier = Window.partitionBy("Tier")
    return grouped.withColumn("Share", F.col("Sessions") / F.sum("Sessions").over(per_tier))


def interruption_rate_by_hour(engagements: DataFrame) -> DataFrame:
    """Per start hour: sessions, interrupted sessions and their share among known flags.

    Abandonment that rises at prime time points at delivery capacity rather
    than at the titles.
    """
    grouped = engagements.groupBy(F.hour("started_at").cast("int").alias("HourOfDay")).agg(
        F.count(F.lit(1)).cast("long").alias("Sessions"),
        F.count(F.when(F.col("is_interrupted"), 1)).cast("long").alias("Interrupted"),
        F.count("is_interrupted").alias("known"),
    )
    return grouped.select(
        "HourOfDay",
        "Sessions",
        "Interrupted",
        F.try_divide(F.col("Interrupted").cast("double"), F.col("known")).alias("InterruptRate"),
    )


CATEGORY_SHARE_BY_TIER_SQL = """
WITH g AS (
  SELECT u.tier, c.category, count(*) AS n
  FROM engagements e
  JOIN users u ON e.user_id = u.user_id
  LEFT JOIN content c ON e.content_id = c.content_id
  GROUP BY 1, 2)
SELECT tier AS Tier, category AS Category, CAST(n AS BIGINT) AS Sessions,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY tier) AS Share
FROM g
"""

INTERRUPTION_RATE_BY_HOUR_SQL = """
SELECT CAST(hour(started_at) AS INTEGER) AS HourOfDay, CAST(count(*) AS BIGINT) AS Sessions,
       CAST(count(*) FILTER (WHERE is_interrupted) AS BIGINT) AS Interrupted,
       CAST(count(*) FILTER (WHERE is_interrupted) AS DOUBLE) / nullif(count(is_interrupted), 0) AS InterruptRate
FROM engagements GROUP BY 1
"""
