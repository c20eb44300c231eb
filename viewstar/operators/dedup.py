"""Choosing one delivery per session key.

The player back end re-sends session records: identical repeats, and
corrections under the same key. Two rules pick one row per key:

* latest delivery wins (the merge rule of the session table): greatest
  ``received_at``, then greatest measures and attributes;
* first delivery wins (the streaming de-duplication rule): least
  ``received_at``, then least measures and attributes.

Both are a single ``max``/``min`` over a struct whose field order is the
tie-break order. Struct ordering puts nulls lowest and false below true, so
the rule needs no window and aggregates partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewstar.schema import ENGAGEMENTS

# Tie-break order after the arrival time, from the merge rule.
TIE_BREAK = (
    "watch_minutes",
    "buffering_events",
    "is_interrupted",
    "started_at",
    "user_id",
    "content_id",
    "device_id",
)


def _pick(engagements: DataFrame, aggregate, *within: Column) -> DataFrame:
    ordered = F.struct("received_at", *TIE_BREAK)
    chosen = engagements.groupBy("engagement_id", *within).agg(aggregate(ordered).alias("row"))
    kept = [name for name in chosen.columns if name not in ("engagement_id", "row")]
    columns = [F.col(name) if name == "engagement_id" else F.col(f"row.{name}") for name in ENGAGEMENTS.fieldNames()]
    return chosen.select(*columns, *kept)


def latest_delivery_per(engagements: DataFrame, group: Column) -> DataFrame:
    """One row per engagement_id and value of ``group``, which is kept: the latest delivery in it."""
    return _pick(engagements, F.max, group)


def latest_delivery(engagements: DataFrame) -> DataFrame:
    """One row per engagement_id: the latest delivery, ties to the greatest row."""
    return _pick(engagements, F.max)


def first_delivery(engagements: DataFrame) -> DataFrame:
    """One row per engagement_id: the earliest delivery, ties to the least row."""
    return _pick(engagements, F.min)


# Reference SQL (DuckDB): one row per key by each rule.
_COLUMNS = ", ".join(ENGAGEMENTS.fieldNames())

LATEST_DELIVERY_SQL = f"""
SELECT {_COLUMNS} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY engagement_id
    ORDER BY received_at DESC, watch_minutes DESC NULLS LAST, buffering_events DESC NULLS LAST,
             is_interrupted DESC NULLS LAST, started_at DESC NULLS LAST, user_id DESC NULLS LAST,
             content_id DESC NULLS LAST, device_id DESC NULLS LAST) AS rn
  FROM engagements)
WHERE rn = 1
"""

FIRST_DELIVERY_SQL = f"""
SELECT {_COLUMNS} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY engagement_id
    ORDER BY received_at ASC, watch_minutes ASC NULLS FIRST, buffering_events ASC NULLS FIRST,
             is_interrupted ASC NULLS FIRST, started_at ASC NULLS FIRST, user_id ASC NULLS FIRST,
             content_id ASC NULLS FIRST, device_id ASC NULLS FIRST) AS rn
  FROM engagements)
WHERE rn = 1
"""
