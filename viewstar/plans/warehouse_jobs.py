"""Load jobs: validated refresh, keyed append, merge, quarantine, generate-and-load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstar.operators import integrity
from viewstar.operators.dedup import latest_delivery
from viewstar.operators.sequence import assign_consecutive_keys
from viewstar.operators.synthetic import generate_users, synthetic_engagements
from viewstar.schema import ENGAGEMENTS, PRIMARY_KEYS, STAR_TABLES
from viewstar.sources.warehouse import TABLE_SCHEMAS, Warehouse

# Parent of each reference checked on load, per child table.
LOAD_REFERENCES = {
    "engagements": [("user_id", "users"), ("content_id", "content"), ("device_id", "devices")],
    "ad_impressions": [("engagement_id", "engagements")],
}

REPORT_SCHEMA = "table_name string, rows_read bigint, bad_rows bigint, written boolean"


def flag_bad_rows(tables: dict[str, DataFrame], check_lengths: bool = True) -> dict[str, DataFrame]:
    """Each table with a boolean ``_bad``: repeated or null key, dangling reference or overlong text.

    Keys come last: finding repeated ones shuffles the rows, and by then the other
    rules are one flag, so a count of bad rows moves no texts or references.
    """
    flagged = {}
    for name in STAR_TABLES:
        key, marked = PRIMARY_KEYS[name], tables[name]
        bad = ~integrity.length_ok(name) if check_lengths else F.lit(False)
        for index, (column, parent) in enumerate(LOAD_REFERENCES.get(name, [])):
            flag = f"_bad_ref{index}"
            marked = integrity.flag_missing_reference(
                marked, column, tables[parent], PRIMARY_KEYS[parent], flag
            )
            bad = bad | F.col(flag)
        marked = integrity.flag_repeated_key(marked.withColumn("_bad", bad), key, "_bad_key", tables[name])
        flagged[name] = marked.withColumn("_bad", F.col("_bad") | F.col("_bad_key"))
    return flagged


def validation_counts(tables: dict[str, DataFrame], check_lengths: bool = True) -> dict[str, tuple[int, int]]:
    """(rows read, bad rows) per table, from one job over all five tables."""
    per_table = [
        df.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("_bad"), 1)).alias("bad")).select(
            F.lit(name).alias("table_name"), "rows", "bad"
        )
        for name, df in flag_bad_rows(tables, check_lengths).items()
    ]
    union = per_table[0]
    for part in per_table[1:]:
        union = union.unionByName(part)
    return {row["table_name"]: (int(row["rows"]), int(row["bad"])) for row in union.collect()}


def refresh_warehouse(spark: SparkSession, inputs: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Validate all five inputs together, then replace all warehouse tables, or none.

    A row is bad if its key is null or repeated, a non-null reference has no
    parent row, or a text value exceeds its declared length. Nothing is
    written unless every table has zero bad rows. Sessions are stored
    without their arrival time.
    """
    counts = validation_counts(inputs)
    ok = all(bad == 0 for _, bad in counts.values())
    if ok:
        warehouse.replace_all(inputs)
    rows = [(name, counts[name][0], counts[name][1], ok) for name in STAR_TABLES]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def generate_and_load_warehouse(
    spark: SparkSession,
    content: DataFrame,
    devices: DataFrame,
    warehouse: Warehouse,
    n_users: int = 100,
    n_sessions: int = 2000,
    as_of: datetime | None = None,
    seed: int = 42,
) -> DataFrame:
    """Empty the warehouse, generate users and sessions, and load all five tables.

    Generated users take keys 1..n_users; sessions draw their keys from the
    generated users and the given titles and devices. Keys and references
    are validated before the single refresh; titles and devices are loaded
    as given.
    """
    as_of = as_of or datetime(2027, 1, 1)
    warehouse.create(reset=True)
    users = generate_users(spark, n_users, seed)
    sessions = synthetic_engagements(users, content, devices, n_sessions, as_of, seed)
    ads = spark.createDataFrame([], TABLE_SCHEMAS["ad_impressions"])
    tables = {
        "users": users,
        "content": content,
        "devices": devices,
        "engagements": sessions,
        "ad_impressions": ads,
    }
    counts = validation_counts(tables, check_lengths=False)
    ok = all(bad == 0 for _, bad in counts.values())
    if ok:
        warehouse.replace_all(tables)
    written = {name: (rows if ok else 0) for name, (rows, _) in counts.items()}
    return spark.createDataFrame(
        [(name, written[name]) for name in STAR_TABLES], "table_name string, rows_written bigint"
    )


# Order in which a keyless batch is numbered.
APPEND_ORDER = [
    "received_at",
    "user_id",
    "content_id",
    "device_id",
    "started_at",
    "watch_minutes",
    "is_interrupted",
    "buffering_events",
]


def keys_after(existing: DataFrame, batch: DataFrame, key: str = "engagement_id") -> DataFrame:
    """``batch`` numbered consecutively after the greatest existing key (0 if none)."""
    greatest = existing.agg(F.max(key)).first()[0] or 0
    return assign_consecutive_keys(batch, APPEND_ORDER, key, start=greatest + 1)


def append_engagements(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Append keyless session records to the session table at ``table_path``.

    Existing rows stay untouched; new rows get consecutive keys after the
    current maximum and are appended by column name.
    """
    existing = spark.read.schema(ENGAGEMENTS).parquet(table_path)
    keyed = keys_after(existing, batch)
    keyed.select(*ENGAGEMENTS.fieldNames()).write.mode("append").parquet(table_path)
    return spark.read.schema(ENGAGEMENTS).parquet(table_path)


def merge_engagements(spark: SparkSession, table_path: str, delivered: DataFrame) -> DataFrame:
    """Merge delivered records into the session table at ``table_path`` and return its current rows.

    Deliveries are appended to one Parquet table; the current row of a session is
    its latest delivery, picked on read. Merging therefore costs what the delivery
    holds, in any order and any number of batches, and a replay changes nothing.
    """
    delivered.select(*ENGAGEMENTS.fieldNames()).write.mode("append").parquet(table_path)
    return latest_delivery(spark.read.schema(ENGAGEMENTS).parquet(table_path))


def quarantine_engagements(
    engagements: DataFrame,
    users: DataFrame,
    content: DataFrame,
    devices: DataFrame,
    output_path: str,
) -> tuple[str, str]:
    """Write loadable sessions and quarantined ones (with reason) in one pass.

    ``output_path`` must not exist yet; earlier outputs are never replaced.

    Returns the paths of the loadable table and of the quarantine table.
    """
    flagged = integrity.quarantine_reasons(engagements, users, content, devices)
    flagged.withColumn("quarantined", F.col("reason").isNotNull()).write.mode(
        "error"
    ).partitionBy("quarantined").parquet(output_path)
    return f"{output_path}/quarantined=false", f"{output_path}/quarantined=true"


def _refresh_report_sql() -> str:
    from viewstar.schema import MAX_LENGTHS

    parts = []
    for name in STAR_TABLES:
        key = PRIMARY_KEYS[name]
        rules = [
            f"{key} IS NULL",
            f"{key} IN (SELECT {key} FROM {name} GROUP BY 1 HAVING count(*) > 1)",
        ]
        for column, parent in LOAD_REFERENCES.get(name, []):
            parent_key = PRIMARY_KEYS[parent]
            rules.append(
                f"({column} IS NOT NULL AND NOT EXISTS "
                f"(SELECT 1 FROM {parent} p WHERE p.{parent_key} = t.{column}))"
            )
        for column, limit in MAX_LENGTHS.get(name, {}).items():
            rules.append(f"coalesce(length({column}) > {limit}, false)")
        condition = " OR ".join(rules)
        parts.append(
            f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, "
            f"CAST(count(*) FILTER (WHERE {condition}) AS BIGINT) AS bad_rows FROM {name} t"
        )
    union = "\nUNION ALL\n".join(parts)
    return f"""
WITH r AS ({union})
SELECT table_name, rows_read, bad_rows, (sum(bad_rows) OVER () = 0) AS written FROM r
"""


# Reference SQL (DuckDB): the validation report of a refresh with the raw tables.
REFRESH_REPORT_SQL = _refresh_report_sql()

# Reference SQL (DuckDB): rows loaded by generate_and_load_warehouse with its defaults.
GENERATED_ROWS_SQL = """
SELECT 'users' AS table_name, CAST(100 AS BIGINT) AS rows_written
UNION ALL SELECT 'content', CAST(count(*) AS BIGINT) FROM content
UNION ALL SELECT 'devices', CAST(count(*) AS BIGINT) FROM devices
UNION ALL SELECT 'engagements', CAST(2000 AS BIGINT)
UNION ALL SELECT 'ad_impressions', CAST(0 AS BIGINT)
"""
