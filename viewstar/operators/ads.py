"""Ad monetisation reports.

An ad belongs to the session chosen for its engagement key by the
latest-delivery rule. Ads are reduced per engagement key before that join,
so impressions without a session (null key) collapse to one row instead of
piling into a single reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstar.operators.dedup import LATEST_DELIVERY_SQL as _LATEST
from viewstar.operators.dedup import latest_delivery


def _ads_per_session(ad_impressions: DataFrame) -> DataFrame:
    return ad_impressions.groupBy("engagement_id").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count(F.when(F.col("was_skipped"), 1)).alias("skipped"),
        F.sum("revenue_usd").alias("revenue"),
    )


def _with_session(ad_impressions: DataFrame, engagements: DataFrame, *columns: str) -> DataFrame:
    sessions = latest_delivery(engagements).select("engagement_id", *columns)
    return _ads_per_session(ad_impressions).join(sessions, "engagement_id", "left")


def ad_revenue_by_content(ad_impressions: DataFrame, engagements: DataFrame) -> DataFrame:
    """Impressions, skips and booked revenue per title of the ads' sessions."""
    return (
        _with_session(ad_impressions, engagements, "content_id")
        .groupBy(F.col("content_id").alias("ContentID"))
        .agg(
            F.sum("impressions").cast("long").alias("Impressions"),
            F.sum("skipped").cast("long").alias("Skipped"),
            F.sum("revenue").cast("decimal(20,4)").alias("Revenue_USD"),
        )
    )


def ad_revenue_by_hour(ad_impressions: DataFrame, engagements: DataFrame) -> DataFrame:
    """Booked ad revenue per start hour of the ads' sessions."""
    return (
        _with_session(ad_impressions, engagements, "started_at")
        .groupBy(F.hour("started_at").cast("int").alias("HourOfDay"))
        .agg(
            F.sum("impressions").cast("long").alias("Impressions"),
            F.sum("revenue").cast("decimal(20,4)").alias("AdRevenue_USD"),
        )
    )


def ad_skip_rate_by_length(ad_impressions: DataFrame) -> DataFrame:
    """Skip rate and revenue per ad length, to choose ad formats."""
    return ad_impressions.groupBy(F.col("ad_length_seconds").alias("AdLengthSeconds")).agg(
        F.count(F.lit(1)).cast("long").alias("Impressions"),
        F.count(F.when(F.col("was_skipped"), 1)).cast("long").alias("Skipped"),
        F.try_divide(
            F.count(F.when(F.col("was_skipped"), 1)).cast("double"), F.count("was_skipped")
        ).alias("SkipRate"),
        F.sum("revenue_usd").cast("decimal(20,4)").alias("Revenue_USD"),
        (F.sum("revenue_usd").cast("double") / F.count("revenue_usd")).alias("AvgRevenue_USD"),
    )


def ads_in_ad_free_sessions(
    ad_impressions: DataFrame, engagements: DataFrame, users: DataFrame, ad_free_tier: str = "Plus"
) -> DataFrame:
    """Impressions booked in sessions of users on the ad-free tier (exact label).

    Sessions meet their ads before their users: most carry none, so few rows of
    an account with many sessions are left for the join on it.
    """
    ad_free = users.where(F.col("tier") == F.lit(ad_free_tier)).select("user_id")
    sessions = latest_delivery(engagements).select("engagement_id", "user_id")
    with_ads = ad_impressions.where(F.col("engagement_id").isNotNull()).join(sessions, "engagement_id", "inner")
    return with_ads.join(ad_free, "user_id", "left_semi").select(
        F.col("ad_id").alias("AdID"),
        F.col("engagement_id").alias("EngagementID"),
        F.col("user_id").alias("UserID"),
        F.col("revenue_usd").alias("Revenue_USD"),
    )


# Reference SQL (DuckDB, over the raw tables) stating what each report returns.

AD_REVENUE_BY_CONTENT_SQL = f"""
WITH l AS ({_LATEST})
SELECT l.content_id AS ContentID, CAST(count(*) AS BIGINT) AS Impressions,
       CAST(count(*) FILTER (WHERE a.was_skipped) AS BIGINT) AS Skipped,
       CAST(sum(a.revenue_usd) AS DECIMAL(20,4)) AS Revenue_USD
FROM ad_impressions a LEFT JOIN l ON a.engagement_id = l.engagement_id
GROUP BY 1
"""

AD_REVENUE_BY_HOUR_SQL = f"""
WITH l AS ({_LATEST})
SELECT CAST(hour(l.started_at) AS INTEGER) AS HourOfDay, CAST(count(*) AS BIGINT) AS Impressions,
       CAST(sum(a.revenue_usd) AS DECIMAL(20,4)) AS AdRevenue_USD
FROM ad_impressions a LEFT JOIN l ON a.engagement_id = l.engagement_id
GROUP BY 1
"""

AD_SKIP_RATE_BY_LENGTH_SQL = """
SELECT ad_length_seconds AS AdLengthSeconds, CAST(count(*) AS BIGINT) AS Impressions,
       CAST(count(*) FILTER (WHERE was_skipped) AS BIGINT) AS Skipped,
       CAST(count(*) FILTER (WHERE was_skipped) AS DOUBLE) / nullif(count(was_skipped), 0) AS SkipRate,
       CAST(sum(revenue_usd) AS DECIMAL(20,4)) AS Revenue_USD,
       CAST(avg(revenue_usd) AS DOUBLE) AS AvgRevenue_USD
FROM ad_impressions GROUP BY 1
"""

ADS_IN_AD_FREE_SESSIONS_SQL = f"""
WITH l AS ({_LATEST})
SELECT a.ad_id AS AdID, a.engagement_id AS EngagementID, l.user_id AS UserID, a.revenue_usd AS Revenue_USD
FROM ad_impressions a
JOIN l ON a.engagement_id = l.engagement_id
JOIN users u ON u.user_id = l.user_id
WHERE u.tier = 'Plus'
"""


def ad_fill_rate_by_day(ad_impressions: DataFrame, engagements: DataFrame, users: DataFrame) -> DataFrame:
    """Per start date: Free-tier sessions, those carrying at least one ad, fill rate, impressions.

    The ad inventory behind the minutes-based revenue estimate. Sessions are
    one per engagement key (latest delivery) of users whose tier is exactly
    'Free'; sessions without a start time are left out.
    """
    free_users = users.where(F.col("tier") == F.lit("Free")).select("user_id")
    sessions = (
        latest_delivery(engagements)
        .where(F.col("started_at").isNotNull() & F.col("user_id").isNotNull())
        .select("engagement_id", "user_id", F.to_date("started_at").alias("Date"))
    )
    per_session = ad_impressions.where(F.col("engagement_id").isNotNull()).groupBy("engagement_id").agg(
        F.count(F.lit(1)).alias("impressions")
    )
    # One row per user and date meets the users, however many sessions an account has.
    per_user = (
        sessions.join(per_session, "engagement_id", "left")
        .groupBy("user_id", "Date")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count("impressions").alias("filled"), F.sum("impressions").alias("impressions"))
    )
    return per_user.join(free_users, "user_id", "left_semi").groupBy("Date").agg(
        F.sum("sessions").cast("long").alias("FreeSessions"),
        F.sum("filled").cast("long").alias("SessionsWithAds"),
        (F.sum("filled") / F.sum("sessions")).alias("FillRate"),
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("long").alias("Impressions"),
    )


AD_FILL_RATE_BY_DAY_SQL = f"""
WITH l AS ({_LATEST}),
s AS (
  SELECT l.engagement_id, CAST(l.started_at AS DATE) AS d
  FROM l JOIN users u ON u.user_id = l.user_id
  WHERE u.tier = 'Free' AND l.started_at IS NOT NULL),
a AS (SELECT engagement_id, count(*) AS n FROM ad_impressions WHERE engagement_id IS NOT NULL GROUP BY 1)
SELECT s.d AS Date, CAST(count(*) AS BIGINT) AS FreeSessions, CAST(count(a.n) AS BIGINT) AS SessionsWithAds,
       CAST(count(a.n) AS DOUBLE) / count(*) AS FillRate, CAST(coalesce(sum(a.n), 0) AS BIGINT) AS Impressions
FROM s LEFT JOIN a ON a.engagement_id = s.engagement_id
GROUP BY 1
"""
