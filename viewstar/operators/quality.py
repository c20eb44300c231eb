"""Playback quality and feed quality reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def device_quality_report(engagements: DataFrame, devices: DataFrame) -> DataFrame:
    """Per platform and connection type: sessions, stall share, mean stalls, interruptions.

    Sessions are reduced per device key first; the join then moves one row
    per player configuration.
    """
    per_device = engagements.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("buffering_events") > 0, 1)).alias("stalled"),
        F.count("buffering_events").alias("buffering_known"),
        F.sum("buffering_events").alias("buffering_total"),
        F.count(F.when(F.col("is_interrupted"), 1)).alias("interrupted"),
        F.count("is_interrupted").alias("interrupt_known"),
    )
    grouped = (
        per_device.join(devices.select("device_id", "platform", "connection_type"), "device_id", "left")
        .groupBy(F.col("platform").alias("Platform"), F.col("connection_type").alias("ConnectionType"))
        .agg(*[F.sum(c).alias(c) for c in per_device.columns if c != "device_id"])
    )
    return grouped.select(
        "Platform",
        "ConnectionType",
        F.col("sessions").cast("long").alias("Sessions"),
        F.try_divide(F.col("stalled").cast("double"), F.col("buffering_known")).alias("StallRate"),
        F.try_divide(F.col("buffering_total").cast("double"), F.col("buffering_known")).alias(
            "AvgBuffering"
        ),
        F.try_divide(F.col("interrupted").cast("double"), F.col("interrupt_known")).alias(
            "InterruptRate"
        ),
    )


def buffering_interruption_rate(engagements: DataFrame) -> DataFrame:
    """Share of sessions abandoned, per number of stalls."""
    grouped = engagements.groupBy(F.col("buffering_events").alias("BufferingEvents")).agg(
        F.count(F.lit(1)).cast("long").alias("Sessions"),
        F.count(F.when(F.col("is_interrupted"), 1)).cast("long").alias("Interrupted"),
        F.count("is_interrupted").cast("long").alias("Known"),
    )
    return grouped.withColumn(
        "InterruptRate", F.try_divide(F.col("Interrupted").cast("double"), F.col("Known"))
    )


def app_version_adoption(engagements: DataFrame, devices: DataFrame) -> DataFrame:
    """Daily share of sessions per (platform, app version) of known devices."""
    per_device = (
        engagements.where(F.col("started_at").isNotNull() & F.col("device_id").isNotNull())
        .groupBy(F.to_date("started_at").alias("Date"), "device_id")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    grouped = (
        per_device.join(devices.select("device_id", "platform", "app_version"), "device_id", "inner")
        .groupBy("Date", F.col("platform").alias("Platform"), F.col("app_version").alias("AppVersion"))
        .agg(F.sum("sessions").cast("long").alias("Sessions"))
    )
    # The window runs over the aggregated (date, version) rows: a few per date.
    per_date = Window.partitionBy("Date")
    return grouped.withColumn("Share", F.col("Sessions") / F.sum("Sessions").over(per_date))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls and exact distinct non-null values of every column.

    Each column is grouped on its own: the branch scans that column only,
    combines repeated values map-side and shuffles distinct values, instead
    of expanding every row once per column as a multi-column distinct
    aggregate would.
    """
    parts = []
    for name in df.columns:
        values = df.groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            values.agg(
                F.sum("n").alias("rows"),
                F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
                F.count("value").alias("distinct"),
            ).select(
                F.lit(table_name).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("row_count"),
                F.coalesce(F.col("nulls"), F.lit(0)).cast("long").alias("null_count"),
                F.col("distinct").cast("long").alias("distinct_count"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def data_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Column profiles of several tables in one result."""
    return reduce(
        DataFrame.unionByName, [column_profile(df, name) for name, df in tables.items()]
    )


# Reference SQL (DuckDB, over the raw tables) stating what each report returns.

DEVICE_QUALITY_REPORT_SQL = """
SELECT d.platform AS Platform, d.connection_type AS ConnectionType,
       CAST(count(*) AS BIGINT) AS Sessions,
       CAST(count(*) FILTER (WHERE e.buffering_events > 0) AS DOUBLE) / nullif(count(e.buffering_events), 0) AS StallRate,
       CAST(sum(e.buffering_events) AS DOUBLE) / nullif(count(e.buffering_events), 0) AS AvgBuffering,
       CAST(count(*) FILTER (WHERE e.is_interrupted) AS DOUBLE) / nullif(count(e.is_interrupted), 0) AS InterruptRate
FROM engagements e LEFT JOIN devices d ON e.device_id = d.device_id
GROUP BY 1, 2
"""

BUFFERING_INTERRUPTION_RATE_SQL = """
SELECT buffering_events AS BufferingEvents, CAST(count(*) AS BIGINT) AS Sessions,
       CAST(count(*) FILTER (WHERE is_interrupted) AS BIGINT) AS Interrupted,
       CAST(count(is_interrupted) AS BIGINT) AS Known,
       CAST(count(*) FILTER (WHERE is_interrupted) AS DOUBLE) / nullif(count(is_interrupted), 0) AS InterruptRate
FROM engagements GROUP BY 1
"""

APP_VERSION_ADOPTION_SQL = """
WITH g AS (
  SELECT CAST(e.started_at AS DATE) AS Date, d.platform AS Platform, d.app_version AS AppVersion,
         count(*) AS n
  FROM engagements e JOIN devices d ON e.device_id = d.device_id
  WHERE e.started_at IS NOT NULL GROUP BY 1, 2, 3)
SELECT Date, Platform, AppVersion, CAST(n AS BIGINT) AS Sessions,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY Date) AS Share
FROM g
"""


def _profile_sql() -> str:
    from viewstar.schema import SCHEMAS

    parts = [
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
        f"CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count({column}) AS BIGINT) AS null_count, "
        f"CAST(count(DISTINCT {column}) AS BIGINT) AS distinct_count FROM {table}"
        for table, schema in SCHEMAS.items()
        for column in schema.fieldNames()
    ]
    return "\nUNION ALL\n".join(parts)


DATA_QUALITY_PROFILE_SQL = _profile_sql()
