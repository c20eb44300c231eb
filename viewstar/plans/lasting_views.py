"""Report views that outlast the session: SQL over the warehouse's catalog tables.

A view on a DataFrame ends with its session, and a lasting view can only refer to
tables. The four reports are therefore written once more as SQL here; tests hold
them to the functions in ``viewstar.operators``. A view reads its tables when it is
queried, so it shows whatever was loaded last. With a shared metastore any later
application finds the views; with Spark's built-in catalog, any session of this one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstar.plans.feed_load import load_warehouse_from_feed
from viewstar.sources.warehouse import Warehouse

CONTENT_PERFORMANCE_VIEW = """
WITH views AS (
  SELECT content_id, count(*) AS n, count_if(is_interrupted) AS interrupted, count(is_interrupted) AS known
  FROM {db}.engagements WHERE content_id IS NOT NULL GROUP BY content_id),
titles AS (
  SELECT title, category, sum(n) AS n, sum(interrupted) AS interrupted, sum(known) AS known
  FROM views JOIN {db}.content USING (content_id) GROUP BY title, category),
rated AS (SELECT *, (20000 * interrupted + n) div (2 * n) AS points FROM titles)
SELECT title AS Title, category AS Category, n AS TotalViews,
       CASE WHEN known > 0 THEN concat(points div 100, '.', lpad(points % 100, 2, '0'), '%') END AS DropOffRate,
       CAST(dense_rank() OVER (PARTITION BY category ORDER BY n DESC) AS BIGINT) AS CategoryRank
FROM rated
"""

CHURN_FEATURES_VIEW = """
WITH viewing AS (
  SELECT user_id, count(*) AS sessions, sum(watch_minutes) AS minutes, sum(buffering_events) AS stalls
  FROM {db}.engagements WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id AS UserID, tier AS Tier, coalesce(sessions, 0) AS TotalSessions,
       minutes AS TotalMinutesWatched, stalls AS TotalBufferingEvents
FROM {db}.users LEFT JOIN viewing USING (user_id)
"""

PRIME_TIME_REVENUE_VIEW = """
WITH viewing AS (
  SELECT user_id, hour(started_at) AS hour_of_day, sum(watch_minutes) AS minutes
  FROM {db}.engagements WHERE user_id IS NOT NULL GROUP BY user_id, hour(started_at))
SELECT hour_of_day AS HourOfDay, count(DISTINCT user_id) AS ActiveUsers,
       CAST(sum(CAST(minutes AS DECIMAL(20,0)) * CASE WHEN tier = 'Free' THEN 0.05BD ELSE 0.01BD END) AS DECIMAL(23,2)) AS EstimatedRevenue_USD
FROM viewing JOIN {db}.users USING (user_id) GROUP BY hour_of_day
"""

DAILY_TRAFFIC_VIEW = """
SELECT CAST(started_at AS DATE) AS Date, count(*) AS TotalStreams, count(DISTINCT user_id) AS UniqueViewers
FROM {db}.engagements GROUP BY CAST(started_at AS DATE)
"""

# Each view with its definition and the column that adds up to its total.
LASTING_VIEWS = {
    "v_ContentPerformance": (CONTENT_PERFORMANCE_VIEW, "TotalViews"),
    "v_UserChurnFeatures": (CHURN_FEATURES_VIEW, "TotalSessions"),
    "v_PrimeTimeAnalytics": (PRIME_TIME_REVENUE_VIEW, "ActiveUsers"),
    "v_DailyTraffic": (DAILY_TRAFFIC_VIEW, "TotalStreams"),
}


def publish_lasting_views(warehouse: Warehouse) -> list[str]:
    """Create or replace the four report views in the warehouse's database; returns their full names."""
    for name, (sql, _) in LASTING_VIEWS.items():
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW {warehouse.qualified(name)} AS {sql.format(db=f'`{warehouse.database}`')}")
    return [f"{warehouse.database}.{name}" for name in LASTING_VIEWS]


def view_totals(spark: SparkSession, database: str) -> DataFrame:
    """(ViewName, Rows, Total) of each lasting view, from any session that sees the catalog."""
    parts = [
        spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("Rows"), F.coalesce(F.sum(total), F.lit(0)).cast("long").alias("Total"))
        .select(F.lit(name).alias("ViewName"), "Rows", "Total")
        for name, (_, total) in LASTING_VIEWS.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def deploy_reporting_warehouse(spark: SparkSession, tables: dict[str, DataFrame], warehouse: Warehouse, quarantine_path: str) -> DataFrame:
    """Set the reporting warehouse up: empty tables, lasting views, then the feed.

    Returns rows and total of each view as another session reads them, which
    publishes nothing itself.
    """
    warehouse.create(reset=True)
    publish_lasting_views(warehouse)
    load_warehouse_from_feed(spark, tables, warehouse, quarantine_path)
    return view_totals(spark.newSession(), warehouse.database)
