"""Loading the player's feed: hourly batches with new keys, and the whole feed with a quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstar.functions.clock import clock_hour
from viewstar.functions.keys import child_join_key, parent_join_key
from viewstar.operators.dedup import latest_delivery
from viewstar.operators.integrity import quarantine_reasons
from viewstar.plans.warehouse_jobs import LOAD_REFERENCES, keys_after
from viewstar.schema import ENGAGEMENTS, MAX_LENGTHS, PRIMARY_KEYS, STAR_TABLES
from viewstar.session import path_exists, reliable_checkpoint
from viewstar.sources.warehouse import Warehouse


def append_checked_batches(
    spark: SparkSession, table_path: str, feed: DataFrame, users: DataFrame, content: DataFrame, devices: DataFrame
) -> DataFrame:
    """Append keyless session records in one batch per arrival hour, refusing batches with a dangling reference.

    All batches are checked before anything is written. The accepted ones are
    numbered in one pass by arrival, after the greatest key in the table, which
    gives every batch the keys it would get if the batches came one by one.
    Returns a row per batch: its hour, rows, bad rows, whether it was written,
    and its first and last key.
    """
    feed = feed.drop("engagement_id").withColumn("BatchHour", clock_hour("received_at"))
    references = feed.select("user_id", "content_id", "device_id", "BatchHour")
    # One row per hour that the feed covers.
    batches = reliable_checkpoint(
        quarantine_reasons(references, users, content, devices)
        .groupBy("BatchHour")
        .agg(F.count(F.lit(1)).alias("Rows"), F.count("reason").alias("BadRows"))
        .withColumn("Written", F.col("BadRows") == 0)
    )
    accepted = feed.join(batches.where("Written").select("BatchHour"), "BatchHour", "left_semi").drop("BatchHour")
    stored = spark.read.schema(ENGAGEMENTS).parquet(table_path) if path_exists(spark, table_path) else spark.createDataFrame([], ENGAGEMENTS)
    keyed = keys_after(stored, accepted).select(*ENGAGEMENTS.fieldNames())
    keyed.write.mode("append").parquet(table_path)
    keys = keyed.groupBy(clock_hour("received_at").alias("BatchHour")).agg(
        F.min("engagement_id").alias("FirstKey"), F.max("engagement_id").alias("LastKey")
    )
    return batches.join(keys, "BatchHour", "left").select("BatchHour", "Rows", "BadRows", "Written", "FirstKey", "LastKey")


def _check_lengths(df: DataFrame, name: str) -> DataFrame:
    """Add ``column_name``, the first column with an overlong text, and ``cause``; null for loadable rows."""
    overlong = [F.when(F.length(column) > limit, F.lit(column)) for column, limit in MAX_LENGTHS[name].items()]
    return df.withColumn("column_name", F.coalesce(*overlong)).withColumn(
        "cause", F.when(F.col("column_name").isNotNull(), "too_long")
    )


def _check_references(df: DataFrame, name: str, checked: dict[str, DataFrame]) -> DataFrame:
    """Add ``column_name``, the first reference without a loaded parent row, and ``cause``; null for loadable rows."""
    causes = []
    marked = df
    for column, parent in LOAD_REFERENCES[name]:
        parents = checked[parent].select(
            parent_join_key(F.col(PRIMARY_KEYS[parent])).alias("_ref"),
            F.when(F.col("cause").isNotNull(), "quarantined").otherwise("loaded").alias(f"_{column}"),
        )
        reference = child_join_key(F.col(column), F.col(PRIMARY_KEYS[name]))
        marked = marked.withColumn("_ref", reference).join(parents, "_ref", "left").drop("_ref")
        state = F.when(F.col(column).isNotNull(), F.coalesce(f"_{column}", F.lit("missing")))
        causes.append(F.when(state != "loaded", F.struct(F.lit(column).alias("column_name"), state.alias("cause"))))
    first = F.coalesce(*causes)
    return marked.withColumn("_first", first).select(*df.columns, "_first.column_name", "_first.cause")


def load_warehouse_from_feed(
    spark: SparkSession, tables: dict[str, DataFrame], warehouse: Warehouse, quarantine_path: str
) -> DataFrame:
    """Replace the warehouse with every feed row that its schema accepts; quarantine the rest.

    The latest delivery of each session counts. A row is quarantined if a text is
    too long or a reference has no loaded parent, so a quarantined title takes its
    sessions and their ads along. Quarantined rows go to ``quarantine_path``, which
    must not exist yet, one table each with all columns, the column at fault and
    the cause. Returns table_name, key_value, column_name and cause of each.
    """
    checked = {name: _check_lengths(tables[name], name) for name in ("users", "content", "devices")}
    # Written once: the load, the quarantine and the check of the ads all read it.
    sessions = latest_delivery(tables["engagements"])
    checked["engagements"] = reliable_checkpoint(_check_references(sessions, "engagements", checked))
    checked["ad_impressions"] = reliable_checkpoint(_check_references(tables["ad_impressions"], "ad_impressions", checked))
    for name in STAR_TABLES:
        checked[name].where(F.col("cause").isNotNull()).write.mode("error").parquet(f"{quarantine_path}/{name}")
    warehouse.replace_all({name: checked[name].where(F.col("cause").isNull()) for name in STAR_TABLES})
    quarantined = [
        spark.read.schema(checked[name].schema)
        .parquet(f"{quarantine_path}/{name}")
        .select(F.lit(name).alias("table_name"), F.col(PRIMARY_KEYS[name]).alias("key_value"), "column_name", "cause")
        for name in STAR_TABLES
    ]
    return reduce(DataFrame.unionByName, quarantined)


# Reference SQL (DuckDB): the report of appending the feed to an empty table.
CHECKED_BATCHES_SQL = """
WITH b AS (
  SELECT date_trunc('hour', received_at) AS BatchHour, count(*) AS rows_in,
         count(*) FILTER (WHERE (user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users))
                             OR (content_id IS NOT NULL AND content_id NOT IN (SELECT content_id FROM content))
                             OR (device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM devices))) AS bad
  FROM engagements GROUP BY 1),
k AS (SELECT BatchHour, CAST(sum(rows_in) OVER (ORDER BY BatchHour) AS BIGINT) AS last_key FROM b WHERE bad = 0)
SELECT BatchHour, rows_in AS Rows, bad AS BadRows, bad = 0 AS Written,
       last_key - rows_in + 1 AS FirstKey, last_key AS LastKey
FROM b LEFT JOIN k USING (BatchHour)
"""


def _quarantined_rows_sql() -> str:
    def overlong(name: str) -> str:
        cases = " ".join(f"WHEN length({column}) > {limit} THEN '{column}'" for column, limit in MAX_LENGTHS[name].items())
        return f"SELECT '{name}' AS table_name, {PRIMARY_KEYS[name]} AS key_value, CASE {cases} END AS column_name FROM {name}"

    return f"""
WITH d AS (SELECT * FROM ({overlong("users")} UNION ALL {overlong("content")} UNION ALL {overlong("devices")})
           WHERE column_name IS NOT NULL),
picked AS (
  SELECT * FROM engagements
  QUALIFY row_number() OVER (
    PARTITION BY engagement_id
    ORDER BY received_at DESC, watch_minutes DESC NULLS LAST, buffering_events DESC NULLS LAST,
             is_interrupted DESC NULLS LAST, started_at DESC NULLS LAST, user_id DESC NULLS LAST,
             content_id DESC NULLS LAST, device_id DESC NULLS LAST) = 1),
refs AS (
  SELECT engagement_id, 1 AS place, 'user_id' AS column_name, user_id AS ref, 'users' AS parent,
         user_id IN (SELECT user_id FROM users) AS present FROM picked WHERE user_id IS NOT NULL
  UNION ALL SELECT engagement_id, 2, 'content_id', content_id, 'content',
         content_id IN (SELECT content_id FROM content) FROM picked WHERE content_id IS NOT NULL
  UNION ALL SELECT engagement_id, 3, 'device_id', device_id, 'devices',
         device_id IN (SELECT device_id FROM devices) FROM picked WHERE device_id IS NOT NULL),
s AS (
  SELECT engagement_id, r.column_name, CASE WHEN present THEN 'quarantined' ELSE 'missing' END AS cause
  FROM refs r LEFT JOIN d ON d.table_name = r.parent AND d.key_value = r.ref
  WHERE NOT present OR d.key_value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY engagement_id ORDER BY place) = 1)
SELECT table_name, key_value, column_name, 'too_long' AS cause FROM d
UNION ALL SELECT 'engagements', engagement_id, column_name, cause FROM s
UNION ALL SELECT 'ad_impressions', ad_id, 'engagement_id',
       CASE WHEN engagement_id IN (SELECT engagement_id FROM picked) THEN 'quarantined' ELSE 'missing' END
FROM ad_impressions
WHERE engagement_id NOT IN (SELECT engagement_id FROM picked) OR engagement_id IN (SELECT engagement_id FROM s)
"""


QUARANTINED_ROWS_SQL = _quarantined_rows_sql()
