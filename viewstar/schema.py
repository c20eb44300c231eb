"""Declared schemas of the six warehouse tables.

Every table is read with its declared schema, never with inference, so a
feed that changes type fails at the scan instead of deep inside a report.
Keys are widened to ``long``; timestamps carry no zone (TIMESTAMP_NTZ) so the
session time zone can never move a session to another hour or date.
"""

from __future__ import annotations

from pyspark.sql import types as T

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("acquisition_source", T.StringType()),
    ]
)

CONTENT = T.StructType(
    [
        T.StructField("content_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_genre", T.StringType()),
        T.StructField("production_cost_usd", T.IntegerType()),
        T.StructField("rating_imdb", T.DecimalType(3, 1)),
        T.StructField("target_audience", T.StringType()),
    ]
)

DEVICES = T.StructType(
    [
        T.StructField("device_id", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("connection_type", T.StringType()),
    ]
)

ENGAGEMENTS = T.StructType(
    [
        T.StructField("engagement_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("content_id", T.LongType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("watch_minutes", T.IntegerType()),
        T.StructField("is_interrupted", T.BooleanType()),
        T.StructField("buffering_events", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

AD_IMPRESSIONS = T.StructType(
    [
        T.StructField("ad_id", T.LongType()),
        T.StructField("engagement_id", T.LongType()),
        T.StructField("ad_length_seconds", T.IntegerType()),
        T.StructField("was_skipped", T.BooleanType()),
        T.StructField("revenue_usd", T.DecimalType(10, 4)),
    ]
)

CHURN_OUTCOMES = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("churned", T.BooleanType()),
        T.StructField("observed_on", T.DateType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "content": CONTENT,
    "devices": DEVICES,
    "engagements": ENGAGEMENTS,
    "ad_impressions": AD_IMPRESSIONS,
    "churn_outcomes": CHURN_OUTCOMES,
}

# Runtimes come from the title catalogue's owner, beside the player's feed.
TITLE_RUNTIMES = T.StructType(
    [
        T.StructField("content_id", T.LongType()),
        T.StructField("runtime_minutes", T.IntegerType()),
    ]
)

WATCHLIST = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("content_id", T.LongType()),
        T.StructField("added_at", T.TimestampNTZType()),
    ]
)

# Every table that can be read: the feed's six, the runtimes and the watchlists.
READABLE = SCHEMAS | {"title_runtimes": TITLE_RUNTIMES, "watchlist": WATCHLIST}

# The five star-schema tables of the warehouse, in load order (parents first).
STAR_TABLES = ("users", "content", "devices", "engagements", "ad_impressions")

# Primary key of each table: its first column.
PRIMARY_KEYS = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Foreign keys as (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("engagements", "user_id", "users", "user_id"),
    ("engagements", "content_id", "content", "content_id"),
    ("engagements", "device_id", "devices", "device_id"),
    ("ad_impressions", "engagement_id", "engagements", "engagement_id"),
    ("churn_outcomes", "user_id", "users", "user_id"),
)

# Declared maximum lengths, in characters, of the warehouse's text columns
# (NVARCHAR(n) / CHAR(1) in the original schema).
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "users": {
        "age_group": 20,
        "gender": 1,
        "tier": 20,
        "country": 50,
        "acquisition_source": 50,
    },
    "content": {
        "title": 200,
        "category": 50,
        "sub_genre": 50,
        "target_audience": 20,
    },
    "devices": {
        "platform": 50,
        "app_version": 20,
        "connection_type": 20,
    },
}

# The warehouse's session table has no arrival time; it is a feed column only.
WAREHOUSE_ENGAGEMENTS = T.StructType(
    [f for f in ENGAGEMENTS.fields if f.name != "received_at"]
)
