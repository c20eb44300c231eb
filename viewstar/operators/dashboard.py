"""Totals behind the dashboard's filters, for every combination of them."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstar.functions.keys import deal_by, left_lookup
from viewstar.functions.pricing import as_revenue, is_free_tier, minutes_revenue

SESSION_FILTERS = ("Month", "Category")
VIEWER_FILTERS = ("Tier", "AgeGroup")


def _subsets(columns: tuple[str, ...]) -> list[list[str]]:
    return [list(chosen) for size in range(len(columns) + 1) for chosen in combinations(columns, size)]


def dashboard_filter_totals(engagements: DataFrame, users: DataFrame, content: DataFrame) -> DataFrame:
    """Sessions, distinct viewers, minutes and revenue for each subset of the four filters and its values.

    A viewer has one tier and one age group, so viewers need telling apart only by
    month and category: one row per viewer and choice of those, after which the
    counts of both viewer filters are plain sums.
    """
    sessions = engagements.where(F.col("started_at").isNotNull()).select("user_id", "started_at", "content_id", "watch_minutes")
    per_title = deal_by(sessions, engagements.count(), "user_id").groupBy(
        "user_id", F.trunc(F.to_date("started_at"), "month").alias("Month"), "content_id"
    ).agg(F.count(F.lit(1)).alias("sessions"), F.sum("watch_minutes").alias("minutes"))
    labelled = left_lookup(per_title, content.withColumnRenamed("category", "Category"), "content_id", ["Category"])
    per_viewer = labelled.groupingSets(
        [["user_id", *chosen] for chosen in _subsets(SESSION_FILTERS)], "user_id", *SESSION_FILTERS
    ).agg(
        *[(F.grouping(name) == 0).alias(f"by_{name}") for name in SESSION_FILTERS],
        F.sum("sessions").alias("sessions"),
        F.sum("minutes").alias("minutes"),
    )
    viewers = users.select("user_id", F.col("tier").alias("Tier"), F.col("age_group").alias("AgeGroup"), F.lit(True).alias("known"))
    revenue = F.when(F.col("known"), minutes_revenue(F.col("minutes"), is_free_tier(F.col("Tier"))))
    session_groups = [f"by_{name}" for name in SESSION_FILTERS] + list(SESSION_FILTERS)
    per_group = (
        left_lookup(per_viewer, viewers, "user_id", ["Tier", "AgeGroup", "known"])
        .groupBy(*session_groups, *VIEWER_FILTERS)
        .agg(
            F.sum("sessions").alias("sessions"),
            F.count("user_id").alias("viewers"),
            F.sum("minutes").alias("minutes"),
            F.sum(revenue).alias("revenue"),
        )
    )
    totals = per_group.groupingSets(
        [session_groups + chosen for chosen in _subsets(VIEWER_FILTERS)], *session_groups, *VIEWER_FILTERS
    ).agg(
        *[(F.grouping(name) == 0).alias(f"by_{name}_") for name in VIEWER_FILTERS],
        F.sum("sessions").cast("long").alias("Sessions"),
        F.sum("viewers").cast("long").alias("Viewers"),
        F.sum("minutes").cast("long").alias("Minutes"),
        as_revenue(F.sum("revenue")).alias("EstimatedRevenue_USD"),
    )
    chosen = [F.when(F.col(f"by_{name}"), name) for name in SESSION_FILTERS]
    chosen += [F.when(F.col(f"by_{name}_"), name) for name in VIEWER_FILTERS]
    return totals.select(
        F.concat_ws("+", *chosen).alias("FilteredBy"),
        *SESSION_FILTERS,
        *VIEWER_FILTERS,
        "Sessions",
        "Viewers",
        "Minutes",
        "EstimatedRevenue_USD",
    )


# Reference SQL (DuckDB).
DASHBOARD_FILTER_TOTALS_SQL = """
WITH s AS (
  SELECT CAST(date_trunc('month', e.started_at) AS DATE) AS Month, c.category AS Category, u.tier AS Tier,
         u.age_group AS AgeGroup, e.user_id, e.watch_minutes,
         CASE WHEN u.user_id IS NOT NULL
              THEN e.watch_minutes * CASE WHEN u.tier = 'Free' THEN 0.05 ELSE 0.01 END END AS revenue
  FROM engagements e LEFT JOIN users u USING (user_id) LEFT JOIN content c ON c.content_id = e.content_id
  WHERE e.started_at IS NOT NULL)
SELECT concat_ws('+', CASE WHEN grouping(Month) = 0 THEN 'Month' END, CASE WHEN grouping(Category) = 0 THEN 'Category' END,
                 CASE WHEN grouping(Tier) = 0 THEN 'Tier' END, CASE WHEN grouping(AgeGroup) = 0 THEN 'AgeGroup' END) AS FilteredBy,
       Month, Category, Tier, AgeGroup, count(*) AS Sessions, count(DISTINCT user_id) AS Viewers,
       CAST(sum(watch_minutes) AS BIGINT) AS Minutes, CAST(sum(revenue) AS DECIMAL(23,2)) AS EstimatedRevenue_USD
FROM s GROUP BY CUBE (Month, Category, Tier, AgeGroup) HAVING count(*) > 0
"""
