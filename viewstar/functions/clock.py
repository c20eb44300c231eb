"""Wall-clock time without a zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clock_hour(moment: str | Column) -> Column:
    """The start of the hour of a zone-less timestamp, the same in any session time zone.

    ``date_trunc`` would pass through the session's zone and move times that its
    clock changes skip.
    """
    return F.timestamp_add("HOUR", F.hour(moment), F.to_date(moment).cast("timestamp_ntz"))


def clock_minute(moment: str | Column) -> Column:
    """The start of the minute of a zone-less timestamp, the same in any session time zone."""
    return F.timestamp_add("MINUTE", F.minute(moment), clock_hour(moment))


def elapsed_micros(start: Column, end: Column) -> Column:
    """Microseconds between two zone-less timestamps, the same in any session time zone."""
    gap = end - start
    seconds = (
        F.extract(F.lit("DAY"), gap).cast("decimal(18,6)") * 86400
        + F.extract(F.lit("HOUR"), gap) * 3600
        + F.extract(F.lit("MINUTE"), gap) * 60
        + F.extract(F.lit("SECOND"), gap)
    )
    return (seconds * 1_000_000).cast("long")
