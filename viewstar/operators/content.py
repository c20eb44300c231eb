"""Content reports: popularity, drop-off, ranking, ROI and catalogue roll-ups.

Sessions are first aggregated per ``content_id`` (map-side partial
aggregation collapses the hot live channel that draws a tenth of all
sessions), and only then joined to the catalogue, so the join moves one row
per title instead of one per session. Titles that share a label under
different keys (seasons of one show) merge at the label grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewstar.functions.pricing import as_revenue, is_free_tier, minutes_revenue
from viewstar.functions.stats import pearson
from viewstar.functions.text import collation_key, percent_label
from viewstar.session import reliable_checkpoint


def _views_per_title(engagements: DataFrame) -> DataFrame:
    """Per content_id: sessions, interrupted sessions, sessions with a known flag."""
    return (
        engagements.where(F.col("content_id").isNotNull())
        .groupBy("content_id")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.count(F.when(F.col("is_interrupted"), 1)).alias("interrupted"),
            F.count("is_interrupted").alias("known"),
        )
    )


def _performance(engagements: DataFrame, content: DataFrame, labels: list[str]) -> DataFrame:
    per_title = _views_per_title(engagements).join(
        content.select("content_id", *labels), "content_id", "inner"
    )
    return per_title.groupBy(*labels).agg(
        F.sum("views").alias("TotalViews"),
        F.sum("interrupted").alias("interrupted"),
        F.sum("known").alias("known"),
    )


def _drop_off(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "DropOffRate",
        F.when(F.col("known") > 0, percent_label(F.col("interrupted"), F.col("TotalViews"))),
    )


def _rank_within(df: DataFrame, partition: str) -> DataFrame:
    """Dense rank of ``TotalViews`` (descending) within ``partition``, null being a partition.

    The window runs over the distinct view counts of each partition, not
    over its titles: k distinct counts need at least 1 + 2 + ... + k sessions,
    so a partition holds at most sqrt(2 x its sessions) values whatever the
    catalogue size. The ranks are joined back null-safely. ``df`` has one row
    per label and is materialised first, so the sessions behind it are read once.
    """
    df = reliable_checkpoint(df)
    values = df.select(F.col(partition).alias("_p"), F.col("TotalViews").alias("_v")).distinct()
    window = Window.partitionBy("_p").orderBy(F.desc("_v"))
    ranks = values.withColumn("CategoryRank", F.row_number().over(window).cast("long"))
    matched = df.join(
        ranks, F.col(partition).eqNullSafe(F.col("_p")) & (F.col("TotalViews") == F.col("_v")), "inner"
    )
    return matched.drop("_p", "_v")


def content_performance(engagements: DataFrame, content: DataFrame) -> DataFrame:
    """Views, interruption share and dense popularity rank per (title, category).

    ``DropOffRate`` is the share of sessions flagged interrupted among all
    the group's sessions, as text such as '28.20%'; a null flag counts in the
    denominator only, and the rate is null when every flag is null.
    """
    grouped = _performance(engagements, content, ["title", "category"])
    ranked = _rank_within(_drop_off(grouped), "category")
    return ranked.select(
        F.col("title").alias("Title"),
        F.col("category").alias("Category"),
        F.col("TotalViews").cast("long").alias("TotalViews"),
        "DropOffRate",
        "CategoryRank",
    )


def content_performance_by_audience(engagements: DataFrame, content: DataFrame) -> DataFrame:
    """As :func:`content_performance` with target audience in the grain.

    The rank is still taken within the category alone, so a title's
    audiences compete with each other and with every other title.
    """
    grouped = _performance(engagements, content, ["title", "category", "target_audience"])
    ranked = _rank_within(_drop_off(grouped), "category")
    return ranked.select(
        F.col("title").alias("Title"),
        F.col("category").alias("Category"),
        F.col("target_audience").alias("TargetAudience"),
        F.col("TotalViews").cast("long").alias("TotalViews"),
        "DropOffRate",
        "CategoryRank",
    )


def content_performance_collated(engagements: DataFrame, content: DataFrame) -> DataFrame:
    """Content performance with labels compared ignoring case and trailing spaces.

    'series' and 'Series ' fall in one group, shown under the least of the
    group's stored labels; leading spaces still count, and null is its own group.
    """
    keyed = content.select(
        "content_id",
        "title",
        "category",
        collation_key(F.col("title")).alias("title_key"),
        collation_key(F.col("category")).alias("category_key"),
    )
    per_title = _views_per_title(engagements).join(keyed, "content_id", "inner")
    grouped = per_title.groupBy("title_key", "category_key").agg(
        F.min("title").alias("title"),
        F.min("category").alias("category"),
        F.sum("views").alias("TotalViews"),
        F.sum("interrupted").alias("interrupted"),
        F.sum("known").alias("known"),
    )
    ranked = _rank_within(_drop_off(grouped), "category_key")
    return ranked.select(
        F.col("title").alias("Title"),
        F.col("category").alias("Category"),
        F.col("TotalViews").cast("long").alias("TotalViews"),
        "DropOffRate",
        "CategoryRank",
    )


def content_roi(content: DataFrame, engagements: DataFrame, users: DataFrame) -> DataFrame:
    """Per catalogue row: sessions, minutes-based revenue and revenue over cost.

    Sessions are reduced to (title, viewer) first; only that reduced table
    meets the user dimension to price minutes by tier. Revenue counts only
    sessions of known users; ROI is null when revenue or cost is null or cost is 0.
    """
    per_pair = (
        engagements.where(F.col("content_id").isNotNull())
        .groupBy("content_id", "user_id")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("watch_minutes").alias("minutes"))
    )
    known_users = users.select("user_id", "tier", F.lit(True).alias("is_user"))
    priced = per_pair.join(known_users, "user_id", "left").select(
        "content_id",
        "sessions",
        F.when(
            F.col("is_user"), minutes_revenue(F.col("minutes"), is_free_tier(F.col("tier")))
        ).alias("revenue"),
    )
    per_title = priced.groupBy("content_id").agg(
        F.sum("sessions").alias("Sessions"), F.sum("revenue").alias("revenue")
    )
    revenue = as_revenue(F.col("revenue"))
    cost = F.col("production_cost_usd")
    return (
        content.select("content_id", "title", "production_cost_usd")
        .join(per_title, "content_id", "left")
        .select(
            F.col("content_id").alias("ContentID"),
            F.col("title").alias("Title"),
            cost.alias("ProductionCost"),
            F.coalesce(F.col("Sessions"), F.lit(0)).cast("long").alias("Sessions"),
            revenue.alias("EstimatedRevenue_USD"),
            F.when(cost != 0, revenue.cast("double") / cost.cast("double")).alias("ROI"),
        )
    )



def content_views_rollup(engagements: DataFrame, content: DataFrame) -> DataFrame:
    """Views and minutes per (category, sub-genre), per category and in total.

    ``Level`` ('genre', 'category', 'total') tells a subtotal row from a row
    whose label is null.
    """
    per_title = (
        engagements.where(F.col("content_id").isNotNull())
        .groupBy("content_id")
        .agg(F.count(F.lit(1)).alias("views"), F.sum("watch_minutes").alias("minutes"))
        .join(content.select("content_id", "category", "sub_genre"), "content_id", "inner")
    )
    rolled = per_title.rollup("category", "sub_genre").agg(
        F.grouping_id().alias("gid"),
        F.sum("views").alias("Views"),
        F.sum("minutes").alias("Minutes"),
    )
    level = (
        F.when(F.col("gid") == 0, F.lit("genre"))
        .when(F.col("gid") == 1, F.lit("category"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(
        level.alias("Level"),
        F.col("category").alias("Category"),
        F.col("sub_genre").alias("SubGenre"),
        F.col("Views").cast("long").alias("Views"),
        F.col("Minutes").cast("long").alias("Minutes"),
    )


def top_titles_per_audience(engagements: DataFrame, content: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most viewed titles of each target audience, ties at the cut kept."""
    per_label = (
        _views_per_title(engagements)
        .join(content.select("content_id", "target_audience", "title", "category"), "content_id")
        .groupBy("target_audience", "title", "category")
        .agg(F.sum("views").alias("Views"))
    )
    # Rank = 1 + titles of the audience with more views: a running count over
    # the audience's distinct view counts (at most sqrt(2 x sessions) of them),
    # cut at ``top`` before the titles are joined back.
    values = per_label.groupBy(F.col("target_audience").alias("_a"), F.col("Views").alias("_v")).agg(
        F.count(F.lit(1)).alias("_titles")
    )
    above = Window.partitionBy("_a").orderBy(F.desc("_v")).rowsBetween(Window.unboundedPreceding, -1)
    ranked_values = values.withColumn(
        "Rank", (F.lit(1) + F.coalesce(F.sum("_titles").over(above), F.lit(0))).cast("int")
    ).where(F.col("Rank") <= top)
    ranked = per_label.join(
        ranked_values,
        F.col("target_audience").eqNullSafe(F.col("_a")) & (F.col("Views") == F.col("_v")),
        "inner",
    )
    return ranked.select(
        F.col("target_audience").alias("TargetAudience"),
        F.col("title").alias("Title"),
        F.col("category").alias("Category"),
        F.col("Views").cast("long").alias("Views"),
        "Rank",
    )


def rating_vs_views(content: DataFrame, engagements: DataFrame) -> DataFrame:
    """One row: rated titles and the Pearson correlation of rating with views."""
    views = _views_per_title(engagements).select("content_id", "views")
    rated = (
        content.where(F.col("rating_imdb").isNotNull())
        .select("content_id", "rating_imdb")
        .join(views, "content_id", "left")
        .select(
            F.col("rating_imdb").cast("double").alias("rating"),
            F.coalesce(F.col("views"), F.lit(0)).cast("double").alias("views"),
        )
    )
    return rated.agg(
        F.count(F.lit(1)).cast("long").alias("Titles"),
        pearson(F.col("rating"), F.col("views")).alias("Correlation"),
    )


def binge_days(engagements: DataFrame, content: DataFrame, threshold: int = 3) -> DataFrame:
    """Viewer-days with at least ``threshold`` sessions of one series title.

    Seasons of a show (same title under different keys) count together.
    """
    series = content.where(
        (F.col("category") == F.lit("Series")) & F.col("title").isNotNull()
    ).select("content_id", "title")
    per_key = (
        engagements.where(
            F.col("user_id").isNotNull()
            & F.col("started_at").isNotNull()
            & F.col("content_id").isNotNull()
        )
        .groupBy("user_id", F.to_date("started_at").alias("Date"), "content_id")
        .agg(F.count(F.lit(1)).alias("episodes"), F.sum("watch_minutes").alias("minutes"))
    )
    grouped = (
        per_key.join(series, "content_id", "inner")
        .groupBy("user_id", "Date", "title")
        .agg(F.sum("episodes").alias("Episodes"), F.sum("minutes").alias("Minutes"))
    )
    return grouped.where(F.col("Episodes") >= threshold).select(
        F.col("user_id").alias("UserID"),
        "Date",
        F.col("title").alias("Title"),
        F.col("Episodes").cast("long").alias("Episodes"),
        F.col("Minutes").cast("long").alias("Minutes"),
    )


def watch_minutes_histogram(engagements: DataFrame, content: DataFrame) -> DataFrame:
    """Sessions per category and ten-minute length bucket; 180+ in one bucket."""
    minutes = F.col("watch_minutes")
    bucket = F.when(minutes >= 180, F.lit(180)).otherwise(
        (F.floor(minutes / F.lit(10)) * 10).cast("int")
    )
    per_key = engagements.groupBy("content_id", bucket.alias("BucketLow")).agg(
        F.count(F.lit(1)).alias("sessions")
    )
    return (
        per_key.join(content.select("content_id", "category"), "content_id", "left")
        .groupBy(F.col("category").alias("Category"), "BucketLow")
        .agg(F.sum("sessions").cast("long").alias("Sessions"))
    )


# Reference SQL (DuckDB, over the raw tables) stating what each report returns.


def _percent_sql(part: str, whole: str) -> str:
    points = f"(20000 * {part} + {whole}) // (2 * {whole})"
    return (
        f"CAST({points} // 100 AS VARCHAR) || '.' || "
        f"lpad(CAST({points} % 100 AS VARCHAR), 2, '0') || '%'"
    )


CONTENT_PERFORMANCE_SQL = f"""
WITH g AS (
  SELECT c.title, c.category, count(*) AS n,
         count(*) FILTER (WHERE e.is_interrupted) AS k, count(e.is_interrupted) AS known
  FROM engagements e JOIN content c ON e.content_id = c.content_id
  GROUP BY c.title, c.category)
SELECT title AS Title, category AS Category, CAST(n AS BIGINT) AS TotalViews,
       CASE WHEN known > 0 THEN {_percent_sql('k', 'n')} END AS DropOffRate,
       CAST(dense_rank() OVER (PARTITION BY category ORDER BY n DESC) AS BIGINT) AS CategoryRank
FROM g
"""

CONTENT_PERFORMANCE_BY_AUDIENCE_SQL = f"""
WITH g AS (
  SELECT c.title, c.category, c.target_audience, count(*) AS n,
         count(*) FILTER (WHERE e.is_interrupted) AS k, count(e.is_interrupted) AS known
  FROM engagements e JOIN content c ON e.content_id = c.content_id
  GROUP BY c.title, c.category, c.target_audience)
SELECT title AS Title, category AS Category, target_audience AS TargetAudience,
       CAST(n AS BIGINT) AS TotalViews,
       CASE WHEN known > 0 THEN {_percent_sql('k', 'n')} END AS DropOffRate,
       CAST(dense_rank() OVER (PARTITION BY category ORDER BY n DESC) AS BIGINT) AS CategoryRank
FROM g
"""

CONTENT_PERFORMANCE_COLLATED_SQL = f"""
WITH g AS (
  SELECT lower(rtrim(c.title)) AS tk, lower(rtrim(c.category)) AS ck,
         min(c.title) AS title, min(c.category) AS category, count(*) AS n,
         count(*) FILTER (WHERE e.is_interrupted) AS k, count(e.is_interrupted) AS known
  FROM engagements e JOIN content c ON e.content_id = c.content_id
  GROUP BY 1, 2)
SELECT title AS Title, category AS Category, CAST(n AS BIGINT) AS TotalViews,
       CASE WHEN known > 0 THEN {_percent_sql('k', 'n')} END AS DropOffRate,
       CAST(dense_rank() OVER (PARTITION BY ck ORDER BY n DESC) AS BIGINT) AS CategoryRank
FROM g
"""

CONTENT_ROI_SQL = """
WITH s AS (SELECT content_id, count(*) AS n FROM engagements GROUP BY 1),
r AS (
  SELECT e.content_id,
         sum(CAST(e.watch_minutes AS DECIMAL(20,0))
             * CASE WHEN u.tier = 'Free' THEN 0.05 ELSE 0.01 END) AS rev
  FROM engagements e JOIN users u ON e.user_id = u.user_id GROUP BY 1)
SELECT c.content_id AS ContentID, c.title AS Title, c.production_cost_usd AS ProductionCost,
       CAST(coalesce(s.n, 0) AS BIGINT) AS Sessions,
       CAST(r.rev AS DECIMAL(23,2)) AS EstimatedRevenue_USD,
       CASE WHEN c.production_cost_usd <> 0
            THEN CAST(CAST(r.rev AS DECIMAL(23,2)) AS DOUBLE) / c.production_cost_usd END AS ROI
FROM content c LEFT JOIN s ON s.content_id = c.content_id LEFT JOIN r ON r.content_id = c.content_id
"""

CONTENT_VIEWS_ROLLUP_SQL = """
WITH j AS (
  SELECT c.category, c.sub_genre, e.watch_minutes
  FROM engagements e JOIN content c ON e.content_id = c.content_id)
SELECT 'genre' AS Level, category AS Category, sub_genre AS SubGenre,
       CAST(count(*) AS BIGINT) AS Views, CAST(sum(watch_minutes) AS BIGINT) AS Minutes
FROM j GROUP BY category, sub_genre
UNION ALL
SELECT 'category', category, NULL, CAST(count(*) AS BIGINT), CAST(sum(watch_minutes) AS BIGINT)
FROM j GROUP BY category
UNION ALL
SELECT 'total', NULL, NULL, CAST(count(*) AS BIGINT), CAST(sum(watch_minutes) AS BIGINT) FROM j
"""

TOP_TITLES_PER_AUDIENCE_SQL = """
WITH v AS (
  SELECT c.target_audience, c.title, c.category, count(*) AS views
  FROM engagements e JOIN content c ON e.content_id = c.content_id GROUP BY 1, 2, 3),
r AS (SELECT *, rank() OVER (PARTITION BY target_audience ORDER BY views DESC) AS rk FROM v)
SELECT target_audience AS TargetAudience, title AS Title, category AS Category,
       CAST(views AS BIGINT) AS Views, CAST(rk AS INTEGER) AS Rank
FROM r WHERE rk <= 10
"""

RATING_VS_VIEWS_SQL = """
WITH v AS (
  SELECT CAST(c.rating_imdb AS DOUBLE) AS x, CAST(coalesce(s.n, 0) AS DOUBLE) AS y
  FROM content c
  LEFT JOIN (SELECT content_id, count(*) AS n FROM engagements GROUP BY 1) s
    ON s.content_id = c.content_id
  WHERE c.rating_imdb IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS Titles,
       CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS Correlation
FROM v
"""

BINGE_DAYS_SQL = """
SELECT e.user_id AS UserID, CAST(e.started_at AS DATE) AS Date, c.title AS Title,
       CAST(count(*) AS BIGINT) AS Episodes, CAST(sum(e.watch_minutes) AS BIGINT) AS Minutes
FROM engagements e JOIN content c ON e.content_id = c.content_id
WHERE c.category = 'Series' AND c.title IS NOT NULL
  AND e.user_id IS NOT NULL AND e.started_at IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) >= 3
"""

WATCH_MINUTES_HISTOGRAM_SQL = """
SELECT c.category AS Category,
       CASE WHEN e.watch_minutes >= 180 THEN 180
            ELSE CAST(floor(e.watch_minutes / 10.0) * 10 AS INTEGER) END AS BucketLow,
       CAST(count(*) AS BIGINT) AS Sessions
FROM engagements e LEFT JOIN content c ON e.content_id = c.content_id
GROUP BY 1, 2
"""
