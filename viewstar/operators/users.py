"""Per-user reports: churn features, recency, segments and account value.

Facts are aggregated per ``user_id`` before they meet the user dimension.
Partial aggregation runs map-side, so the shared demo account that holds far
more sessions than any other never lands whole in one task, and the join
with ``users`` moves at most one row per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstar.functions.keys import left_lookup
from viewstar.functions.pricing import as_revenue, is_free_tier, minutes_revenue
from viewstar.functions.stats import ceil_ratio, pearson
from viewstar.operators.dedup import LATEST_DELIVERY_SQL, latest_delivery
from viewstar.operators.sequence import cumulative_counts


def _per_user(engagements: DataFrame) -> DataFrame:
    return (
        engagements.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("watch_minutes").alias("minutes"),
            F.sum("buffering_events").alias("buffering"),
        )
    )


def churn_features(users: DataFrame, engagements: DataFrame) -> DataFrame:
    """One row per user, inactive users included: sessions, minutes, buffering.

    An inactive user has 0 sessions but null minutes and buffering: the sums
    are not filled, so "no data" stays distinguishable from "zero".
    """
    return (
        users.select("user_id", "tier")
        .join(_per_user(engagements), "user_id", "left")
        .select(
            F.col("user_id").alias("UserID"),
            F.col("tier").alias("Tier"),
            F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("TotalSessions"),
            F.col("minutes").cast("long").alias("TotalMinutesWatched"),
            F.col("buffering").cast("long").alias("TotalBufferingEvents"),
        )
    )


def churn_features_extended(users: DataFrame, engagements: DataFrame, content: DataFrame) -> DataFrame:
    """Churn features plus age group and the alphabetically greatest category.

    ``LastWatchedCategory`` is the greatest non-null category (binary order)
    among the titles the user watched. Time plays no part, despite the name;
    :func:`latest_watched_category` gives the category watched most recently.
    """
    per_pair = (
        engagements.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "content_id")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("watch_minutes").alias("minutes"),
            F.sum("buffering_events").alias("buffering"),
        )
    )
    per_user = (
        left_lookup(per_pair, content, "content_id", ["category"])
        .groupBy("user_id")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.sum("minutes").alias("minutes"),
            F.sum("buffering").alias("buffering"),
            F.max("category").alias("category"),
        )
    )
    return (
        users.select("user_id", "age_group", "tier")
        .join(per_user, "user_id", "left")
        .select(
            F.col("user_id").alias("UserID"),
            F.col("age_group").alias("AgeGroup"),
            F.col("tier").alias("Tier"),
            F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("TotalSessions"),
            F.col("minutes").cast("long").alias("TotalMinutesWatched"),
            F.col("buffering").cast("long").alias("TotalBufferingEvents"),
            F.col("category").alias("LastWatchedCategory"),
        )
    )


def latest_watched_category(users: DataFrame, engagements: DataFrame, content: DataFrame) -> DataFrame:
    """Per user, the category of the most recent session start.

    Among several categories started at that same instant the greatest by
    binary order wins. Only known users, known start times and titles with a
    category take part.
    """
    per_pair = (
        engagements.where(
            F.col("user_id").isNotNull()
            & F.col("started_at").isNotNull()
            & F.col("content_id").isNotNull()
        )
        .groupBy("user_id", "content_id")
        .agg(F.max("started_at").alias("last_start"))
    )
    categorised = per_pair.join(
        content.where(F.col("category").isNotNull()).select("content_id", "category"),
        "content_id",
        "inner",
    )
    latest = categorised.groupBy("user_id").agg(
        F.max(F.struct("last_start", "category")).alias("latest")
    )
    return latest.join(users.select("user_id"), "user_id", "left_semi").select(
        F.col("user_id").alias("UserID"),
        F.col("latest.last_start").alias("LastWatchedAt"),
        F.col("latest.category").alias("LatestCategory"),
    )


def inactive_users(users: DataFrame, engagements: DataFrame) -> DataFrame:
    """Users who never started a session, for re-activation campaigns."""
    # Distinct first: the anti join then meets one row per viewer, never the
    # demo account's full history in one partition.
    viewers = engagements.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return users.join(viewers, "user_id", "left_anti").select(
        F.col("user_id").alias("UserID"),
        F.col("tier").alias("Tier"),
        F.col("acquisition_source").alias("AcquisitionSource"),
    )


def user_first_last_seen(users: DataFrame, engagements: DataFrame) -> DataFrame:
    """Per known user with sessions: first and last start, active days, sessions."""
    per_user = (
        engagements.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("Sessions"),
            F.min("started_at").alias("FirstSeen"),
            F.max("started_at").alias("LastSeen"),
            F.count_distinct(F.to_date("started_at")).alias("ActiveDays"),
        )
    )
    return per_user.join(users.select("user_id"), "user_id", "left_semi").select(
        F.col("user_id").alias("UserID"),
        F.col("Sessions").cast("long").alias("Sessions"),
        "FirstSeen",
        "LastSeen",
        F.col("ActiveDays").cast("long").alias("ActiveDays"),
    )


def tier_segments(features: DataFrame) -> DataFrame:
    """Customer segmentation: users and summed churn features per tier."""
    return features.groupBy("Tier").agg(
        F.count(F.lit(1)).cast("long").alias("Users"),
        F.sum("TotalSessions").cast("long").alias("TotalSessions"),
        F.sum("TotalMinutesWatched").cast("long").alias("TotalMinutesWatched"),
        F.sum("TotalBufferingEvents").cast("long").alias("TotalBufferingEvents"),
    )


def loyalty_buffering_correlation(features: DataFrame) -> DataFrame:
    """One row: correlation of session count with total and per-session buffering.

    Both figures are given because total buffering grows with the number of
    sessions by itself. Users without known buffering are left out; a
    correlation is null when fewer than two users remain or a variable is constant.
    """
    known = features.where(F.col("TotalBufferingEvents").isNotNull()).select(
        F.col("TotalSessions").cast("double").alias("sessions"),
        F.col("TotalBufferingEvents").cast("double").alias("buffering"),
        F.try_divide(
            F.col("TotalBufferingEvents").cast("double"), F.col("TotalSessions").cast("double")
        ).alias("rate"),
    )
    return known.agg(
        F.count(F.lit(1)).cast("long").alias("Users"),
        pearson(F.col("sessions"), F.col("buffering")).alias("SessionsVsBuffering"),
        pearson(F.col("sessions"), F.col("rate")).alias("SessionsVsBufferingRate"),
    )


def tier_by_age_pivot(users: DataFrame) -> DataFrame:
    """Users per age group, one column per tier; variants and null go to Other."""
    tier = F.col("tier")
    named = ["Free", "Plus", "Premium"]
    counts = [F.count(F.when(tier == F.lit(t), 1)).cast("long").alias(t) for t in named]
    other = F.count(F.when(~tier.isin(*named) | tier.isNull(), 1)).cast("long").alias("Other")
    return users.groupBy(F.col("age_group").alias("AgeGroup")).agg(*counts, other)


def acquisition_source_performance(users: DataFrame, engagements: DataFrame) -> DataFrame:
    """Per acquisition source: users won, share active, sessions, minutes, revenue."""
    per_user = users.select("user_id", "tier", "acquisition_source").join(
        _per_user(engagements), "user_id", "left"
    )
    revenue = minutes_revenue(F.col("minutes"), is_free_tier(F.col("tier")))
    return per_user.groupBy(F.col("acquisition_source").alias("AcquisitionSource")).agg(
        F.count(F.lit(1)).cast("long").alias("Users"),
        F.count(F.when(F.col("sessions") > 0, 1)).cast("long").alias("ActiveUsers"),
        F.coalesce(F.sum("sessions"), F.lit(0)).cast("long").alias("Sessions"),
        F.sum("minutes").cast("long").alias("Minutes"),
        as_revenue(F.sum(revenue)).alias("EstimatedRevenue_USD"),
    )


def user_minutes_percentiles(features: DataFrame) -> DataFrame:
    """Cumulative share and decile of each user's total minutes.

    ``CumeDist`` is the share of users with at most this user's minutes, so
    tied users share a value. Positions come from a distributed consecutive
    numbering (range partitioning and per-partition offsets), never from a
    window over all users in one task.
    """
    known = features.where(F.col("TotalMinutesWatched").isNotNull()).select(
        "UserID", "TotalMinutesWatched"
    )
    with_counts = cumulative_counts(known, "TotalMinutesWatched", "at_most", "total")
    return with_counts.select(
        "UserID",
        "TotalMinutesWatched",
        (F.col("at_most") / F.col("total")).alias("CumeDist"),
        F.least(
            F.greatest(ceil_ratio(F.col("at_most") * 10, F.col("total")), F.lit(1)), F.lit(10)
        )
        .cast("int")
        .alias("Decile"),
    )


def user_revenue_estimate(users: DataFrame, engagements: DataFrame, ad_impressions: DataFrame) -> DataFrame:
    """Per user: minutes-based revenue estimate and booked ad revenue.

    Ads reach a user through the session chosen for their engagement key by
    the latest-delivery rule (see :func:`viewstar.operators.dedup.latest_delivery`).
    """
    minutes = (
        engagements.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("watch_minutes").alias("minutes"))
    )
    per_session_ads = (
        ad_impressions.where(F.col("engagement_id").isNotNull())
        .groupBy("engagement_id")
        .agg(F.count(F.lit(1)).alias("impressions"), F.sum("revenue_usd").alias("ad_revenue"))
    )
    sessions = latest_delivery(engagements).select("engagement_id", "user_id")
    ads_per_user = (
        per_session_ads.join(sessions, "engagement_id", "inner")
        .groupBy("user_id")
        .agg(F.sum("impressions").alias("impressions"), F.sum("ad_revenue").alias("ad_revenue"))
    )
    return (
        users.select("user_id", "tier")
        .join(minutes, "user_id", "left")
        .join(ads_per_user, "user_id", "left")
        .select(
            F.col("user_id").alias("UserID"),
            as_revenue(minutes_revenue(F.col("minutes"), is_free_tier(F.col("tier")))).alias(
                "MinutesRevenue_USD"
            ),
            F.coalesce(F.col("impressions"), F.lit(0)).cast("long").alias("Impressions"),
            F.col("ad_revenue").cast("decimal(20,4)").alias("AdRevenue_USD"),
        )
    )


def churn_risk_deciles(scores: DataFrame, probability: str = "ChurnProbability") -> DataFrame:
    """Add ``RiskDecile``: ceil(10 x share of scored users at or below this score)."""
    ranked = cumulative_counts(scores, probability, "at_most", "total")
    return ranked.withColumn(
        "RiskDecile",
        F.least(
            F.greatest(ceil_ratio(F.col("at_most") * 10, F.col("total")), F.lit(1)), F.lit(10)
        ).cast("int"),
    ).drop("at_most", "total")



# Reference SQL (DuckDB, over the raw tables) stating what each report returns.

CHURN_FEATURES_SQL = """
SELECT u.user_id AS UserID, u.tier AS Tier,
       CAST(count(e.user_id) AS BIGINT) AS TotalSessions,
       CAST(sum(e.watch_minutes) AS BIGINT) AS TotalMinutesWatched,
       CAST(sum(e.buffering_events) AS BIGINT) AS TotalBufferingEvents
FROM users u LEFT JOIN engagements e ON e.user_id = u.user_id
GROUP BY u.user_id, u.tier
"""

CHURN_FEATURES_EXTENDED_SQL = """
SELECT u.user_id AS UserID, u.age_group AS AgeGroup, u.tier AS Tier,
       CAST(count(e.user_id) AS BIGINT) AS TotalSessions,
       CAST(sum(e.watch_minutes) AS BIGINT) AS TotalMinutesWatched,
       CAST(sum(e.buffering_events) AS BIGINT) AS TotalBufferingEvents,
       max(c.category) AS LastWatchedCategory
FROM users u
LEFT JOIN engagements e ON e.user_id = u.user_id
LEFT JOIN content c ON c.content_id = e.content_id
GROUP BY u.user_id, u.age_group, u.tier
"""

LATEST_WATCHED_CATEGORY_SQL = """
WITH cand AS (
  SELECT e.user_id, e.started_at, c.category
  FROM engagements e
  JOIN users u ON u.user_id = e.user_id
  JOIN content c ON c.content_id = e.content_id
  WHERE e.started_at IS NOT NULL AND c.category IS NOT NULL),
m AS (SELECT user_id, max(started_at) AS t FROM cand GROUP BY 1)
SELECT m.user_id AS UserID, m.t AS LastWatchedAt, max(cand.category) AS LatestCategory
FROM m JOIN cand ON cand.user_id = m.user_id AND cand.started_at = m.t
GROUP BY 1, 2
"""

INACTIVE_USERS_SQL = """
SELECT u.user_id AS UserID, u.tier AS Tier, u.acquisition_source AS AcquisitionSource
FROM users u
WHERE NOT EXISTS (SELECT 1 FROM engagements e WHERE e.user_id = u.user_id)
"""

USER_FIRST_LAST_SEEN_SQL = """
SELECT u.user_id AS UserID, CAST(count(*) AS BIGINT) AS Sessions,
       min(e.started_at) AS FirstSeen, max(e.started_at) AS LastSeen,
       CAST(count(DISTINCT CAST(e.started_at AS DATE)) AS BIGINT) AS ActiveDays
FROM users u JOIN engagements e ON e.user_id = u.user_id
GROUP BY u.user_id
"""

TIER_SEGMENTS_SQL = f"""
WITH f AS ({CHURN_FEATURES_SQL})
SELECT Tier, CAST(count(*) AS BIGINT) AS Users,
       CAST(sum(TotalSessions) AS BIGINT) AS TotalSessions,
       CAST(sum(TotalMinutesWatched) AS BIGINT) AS TotalMinutesWatched,
       CAST(sum(TotalBufferingEvents) AS BIGINT) AS TotalBufferingEvents
FROM f GROUP BY Tier
"""

LOYALTY_BUFFERING_CORRELATION_SQL = f"""
WITH f AS ({CHURN_FEATURES_SQL}),
k AS (
  SELECT CAST(TotalSessions AS DOUBLE) AS s, CAST(TotalBufferingEvents AS DOUBLE) AS b,
         CAST(TotalBufferingEvents AS DOUBLE) / TotalSessions AS r
  FROM f WHERE TotalBufferingEvents IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS Users,
       CASE WHEN stddev_samp(s) > 0 AND stddev_samp(b) > 0
            THEN covar_samp(s, b) / (stddev_samp(s) * stddev_samp(b)) END AS SessionsVsBuffering,
       CASE WHEN stddev_samp(s) > 0 AND stddev_samp(r) > 0
            THEN covar_samp(s, r) / (stddev_samp(s) * stddev_samp(r)) END AS SessionsVsBufferingRate
FROM k
"""

TIER_BY_AGE_PIVOT_SQL = """
SELECT age_group AS AgeGroup,
       CAST(count(*) FILTER (WHERE tier = 'Free') AS BIGINT) AS Free,
       CAST(count(*) FILTER (WHERE tier = 'Plus') AS BIGINT) AS Plus,
       CAST(count(*) FILTER (WHERE tier = 'Premium') AS BIGINT) AS Premium,
       CAST(count(*) FILTER (WHERE tier IS NULL OR tier NOT IN ('Free', 'Plus', 'Premium')) AS BIGINT) AS Other
FROM users GROUP BY age_group
"""

ACQUISITION_SOURCE_PERFORMANCE_SQL = """
WITH p AS (
  SELECT user_id, count(*) AS n, sum(watch_minutes) AS m
  FROM engagements WHERE user_id IS NOT NULL GROUP BY 1)
SELECT u.acquisition_source AS AcquisitionSource, CAST(count(*) AS BIGINT) AS Users,
       CAST(count(*) FILTER (WHERE p.n > 0) AS BIGINT) AS ActiveUsers,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS Sessions,
       CAST(sum(p.m) AS BIGINT) AS Minutes,
       CAST(sum(CAST(p.m AS DECIMAL(20,0)) * CASE WHEN u.tier = 'Free' THEN 0.05 ELSE 0.01 END)
            AS DECIMAL(23,2)) AS EstimatedRevenue_USD
FROM users u LEFT JOIN p ON p.user_id = u.user_id
GROUP BY 1
"""

USER_MINUTES_PERCENTILES_SQL = f"""
WITH f AS ({CHURN_FEATURES_SQL}),
k AS (
  SELECT UserID, TotalMinutesWatched,
         count(*) OVER (ORDER BY TotalMinutesWatched RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_most,
         count(*) OVER () AS n
  FROM f WHERE TotalMinutesWatched IS NOT NULL)
SELECT UserID, TotalMinutesWatched, CAST(at_most AS DOUBLE) / n AS CumeDist,
       CAST(least(greatest((10 * at_most + n - 1) // n, 1), 10) AS INTEGER) AS Decile
FROM k
"""

USER_REVENUE_ESTIMATE_SQL = f"""
WITH l AS ({LATEST_DELIVERY_SQL}),
m AS (SELECT user_id, sum(watch_minutes) AS mins FROM engagements WHERE user_id IS NOT NULL GROUP BY 1),
a AS (
  SELECT l.user_id, count(*) AS imps, sum(a.revenue_usd) AS rev
  FROM ad_impressions a JOIN l ON a.engagement_id = l.engagement_id GROUP BY 1)
SELECT u.user_id AS UserID,
       CAST(CAST(m.mins AS DECIMAL(20,0)) * CASE WHEN u.tier = 'Free' THEN 0.05 ELSE 0.01 END
            AS DECIMAL(23,2)) AS MinutesRevenue_USD,
       CAST(coalesce(a.imps, 0) AS BIGINT) AS Impressions,
       CAST(a.rev AS DECIMAL(20,4)) AS AdRevenue_USD
FROM users u LEFT JOIN m ON m.user_id = u.user_id LEFT JOIN a ON a.user_id = u.user_id
"""
