"""Publish the four BI report views and export them as CSV files."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstar.operators.content import content_performance
from viewstar.operators.traffic import daily_traffic, prime_time_revenue
from viewstar.operators.users import churn_features
from viewstar.sources.csv_export import export_csv

# View name, export file, sort order of the export (None: unordered), and whether
# the report is small at any data size (a row per hour or date) and goes in one part file.
REPORT_VIEWS = (
    ("v_ContentPerformance", "content_report.csv", ["Category", "CategoryRank", "Title"], False),
    ("v_UserChurnFeatures", "ai_features.csv", None, False),
    ("v_PrimeTimeAnalytics", "prime_time_revenue.csv", ["HourOfDay"], True),
    ("v_DailyTraffic", "daily_growth.csv", ["Date"], True),
)


def publish_views(users: DataFrame, content: DataFrame, engagements: DataFrame) -> list[str]:
    """Create or replace the four report views in the session; returns their names.

    The views are session-scoped: publish them whenever a session opens the
    warehouse, from this single definition of each report.
    """
    reports = {
        "v_ContentPerformance": content_performance(engagements, content),
        "v_UserChurnFeatures": churn_features(users, engagements),
        "v_PrimeTimeAnalytics": prime_time_revenue(engagements, users),
        "v_DailyTraffic": daily_traffic(engagements),
    }
    for name, df in reports.items():
        df.createOrReplaceTempView(name)
    return list(reports)


def read_view(spark: SparkSession, name: str) -> DataFrame:
    """Every column of a published report view."""
    return spark.table(name)


def _latest_marker(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/_latest"


def latest_export_path(spark: SparkSession, out_dir: str, file_name: str) -> str:
    """Path of ``file_name`` in the newest export run under ``out_dir``."""
    log = spark.read.schema("run string, sequence long").json(_latest_marker(out_dir))
    run = log.agg(F.max_by("run", "sequence")).first()[0]
    return f"{out_dir.rstrip('/')}/runs/{run}/{file_name}"


def export_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Export every published view as a new export run under ``out_dir``.

    Each run writes ``runs/<run>/<file>`` and then appends the run to the
    ``_latest`` marker log, which :func:`latest_export_path` reads: a rerun
    replaces what readers see without deleting earlier files. Returns one row
    per file with its data rows. The hour and date exports are sorted; the
    content report by category, rank and title.
    """
    out_dir = out_dir.rstrip("/")
    run = uuid.uuid4().hex
    rows = []
    for view, file_name, order, single in REPORT_VIEWS:
        df = read_view(spark, view)
        written = export_csv(df, f"{out_dir}/runs/{run}/{file_name}", order_by=order, single_file=single)
        rows.append((file_name, written))
    marker = spark.createDataFrame([(run, time.time_ns())], "run string, sequence long")
    marker.coalesce(1).write.mode("append").json(_latest_marker(out_dir))
    return spark.createDataFrame(rows, "file string, rows bigint")


def publish_and_export_reports(
    spark: SparkSession, users: DataFrame, content: DataFrame, engagements: DataFrame, out_dir: str
) -> DataFrame:
    """Publish the views, then export them; returns the per-file row counts."""
    publish_views(users, content, engagements)
    return export_reports(spark, out_dir)


def _export_counts_sql() -> str:
    from viewstar.operators.content import CONTENT_PERFORMANCE_SQL
    from viewstar.operators.traffic import DAILY_TRAFFIC_SQL, PRIME_TIME_REVENUE_SQL
    from viewstar.operators.users import CHURN_FEATURES_SQL

    sources = [
        ("content_report.csv", CONTENT_PERFORMANCE_SQL),
        ("ai_features.csv", CHURN_FEATURES_SQL),
        ("prime_time_revenue.csv", PRIME_TIME_REVENUE_SQL),
        ("daily_growth.csv", DAILY_TRAFFIC_SQL),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS file, CAST(count(*) AS BIGINT) AS rows FROM ({sql})" for name, sql in sources
    )


# Reference SQL (DuckDB): data rows of each exported file.
EXPORT_ROW_COUNTS_SQL = _export_counts_sql()


def publish_warehouse_views(warehouse) -> list[str]:
    """Publish the report views over a warehouse's current tables.

    Session views last as long as the session, so call this whenever a
    session opens the warehouse; the definitions stay in one place.
    """
    return publish_views(warehouse.table("users"), warehouse.table("content"), warehouse.table("engagements"))
