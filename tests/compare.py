"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("users", "content", "devices", "engagements", "ad_impressions", "churn_outcomes", "title_runtimes", "watchlist")


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return value.normalize()
    return value


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, data_dir: str, sql: str) -> None:
    """Multiset equality of rows (column order as in the result)."""
    ours = normalised(tuple(r) for r in spark_df.collect())
    theirs = normalised(duckdb_rows(data_dir, sql))
    missing = theirs - ours
    extra = ours - theirs
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}"
    )
