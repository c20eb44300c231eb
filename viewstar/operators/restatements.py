"""How a day's estimated revenue changed after the day was over."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewstar.functions.pricing import as_revenue, is_free_tier, minutes_revenue
from viewstar.operators.dedup import latest_delivery_per


def revenue_restatements(engagements: DataFrame, users: DataFrame) -> DataFrame:
    """Per session date and closing day: sessions and revenue, where the close changed either of them.

    Each delivery of a session adds its new state on the day it arrives and takes
    back the one before. These changes are summed per (viewer, date, day) before
    they meet the users, and per date become running totals over the days.
    """
    arrival = F.to_date("received_at")
    versions = latest_delivery_per(engagements, arrival.alias("AsOf"))
    replaced_on = F.lead("AsOf").over(Window.partitionBy("engagement_id").orderBy("AsOf"))
    changes = F.array(
        F.struct(F.col("AsOf"), F.lit(1).alias("sign")),
        F.struct(F.col("replaced_on").alias("AsOf"), F.lit(-1).alias("sign")),
    )
    per_viewer = (
        versions.withColumn("replaced_on", replaced_on)
        .where(F.col("user_id").isNotNull() & F.col("started_at").isNotNull())
        .select("user_id", F.to_date("started_at").alias("Date"), "watch_minutes", F.inline(changes))
        .where(F.col("AsOf").isNotNull())
        .groupBy("user_id", "Date", "AsOf")
        .agg(
            F.sum("sign").alias("sessions"),
            F.sum(F.when(F.col("watch_minutes").isNotNull(), F.col("sign")).otherwise(0)).alias("priced"),
            F.coalesce(F.sum(F.col("sign") * F.col("watch_minutes")), F.lit(0)).alias("minutes"),
        )
    )
    revenue = minutes_revenue(F.col("minutes"), is_free_tier(F.col("tier")))
    per_day = (
        per_viewer.join(users.select("user_id", "tier"), "user_id")
        .groupBy("Date", "AsOf")
        .agg(F.sum("sessions").alias("sessions"), F.sum("priced").alias("priced"), F.sum(revenue).alias("revenue"))
    )
    days = Window.partitionBy("Date").orderBy("AsOf")
    closes = per_day.select(
        "Date",
        "AsOf",
        F.sum("sessions").over(days).cast("long").alias("Sessions"),
        F.when(F.sum("priced").over(days) > 0, as_revenue(F.sum("revenue").over(days))).alias("EstimatedRevenue_USD"),
    )
    before = F.lag("EstimatedRevenue_USD").over(days)
    known_before = F.coalesce(F.lag("Sessions").over(days), F.lit(0))
    changed = (F.col("Sessions") != known_before) | ~F.col("EstimatedRevenue_USD").eqNullSafe(before)
    change = F.coalesce("EstimatedRevenue_USD", F.lit(0)) - F.coalesce(before, F.lit(0))
    return (
        closes.withColumns({"Change_USD": as_revenue(change), "_changed": changed})
        .where("_changed")
        .drop("_changed")
    )


# Reference SQL (DuckDB): the whole table as known at the close of every arrival day.
REVENUE_RESTATEMENTS_SQL = """
WITH days AS (SELECT DISTINCT CAST(received_at AS DATE) AS "AsOf" FROM engagements),
known AS (
  SELECT d."AsOf", e.* FROM days d JOIN engagements e ON CAST(e.received_at AS DATE) <= d."AsOf"
  QUALIFY row_number() OVER (
    PARTITION BY d."AsOf", engagement_id
    ORDER BY received_at DESC, watch_minutes DESC NULLS LAST, buffering_events DESC NULLS LAST,
             is_interrupted DESC NULLS LAST, started_at DESC NULLS LAST, user_id DESC NULLS LAST,
             content_id DESC NULLS LAST, device_id DESC NULLS LAST) = 1),
totals AS (
  SELECT CAST(k.started_at AS DATE) AS Date, k."AsOf", count(*) AS sessions,
         sum(k.watch_minutes * CASE WHEN u.tier = 'Free' THEN 0.05 ELSE 0.01 END) AS revenue
  FROM known k JOIN users u USING (user_id) WHERE k.started_at IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT x.Date, d."AsOf", coalesce(t.sessions, 0) AS sessions, t.revenue
  FROM (SELECT DISTINCT Date FROM totals) x CROSS JOIN days d LEFT JOIN totals t ON t.Date = x.Date AND t."AsOf" = d."AsOf"),
steps AS (
  SELECT *, coalesce(lag(sessions) OVER w, 0) AS sessions_before, lag(revenue) OVER w AS revenue_before
  FROM grid WINDOW w AS (PARTITION BY Date ORDER BY "AsOf"))
SELECT Date, "AsOf", sessions AS Sessions, CAST(revenue AS DECIMAL(23,2)) AS EstimatedRevenue_USD,
       CAST(coalesce(revenue, 0) - coalesce(revenue_before, 0) AS DECIMAL(23,2)) AS Change_USD
FROM steps WHERE sessions <> sessions_before OR revenue IS DISTINCT FROM revenue_before
"""
