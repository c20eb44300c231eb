"""Upkeep of the raw tables: one spelling per label, and the erasure of accounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewstar.operators.integrity import flag_missing_reference
from viewstar.schema import PRIMARY_KEYS

LABELS = {
    "users": ["age_group", "gender", "tier", "country", "acquisition_source"],
    "content": ["category", "sub_genre", "target_audience"],
    "devices": ["platform", "connection_type"],
}
# White space of any kind at either end.
_EDGES = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def _trimmed(column: str) -> Column:
    return F.regexp_replace(column, _EDGES, "")


def common_spellings(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, spelling, label): spellings that differ from the label most rows use for the same word.

    Words are the same if they are equal in lower case and without white space
    around them. Of equally frequent spellings the least by code point is used.
    """
    values = F.array(*(F.struct(F.lit(c).alias("column_name"), _trimmed(c).alias("spelling")) for c in columns))
    counted = df.select(F.inline(values)).where(F.col("spelling").isNotNull()).groupBy("column_name", "spelling").count()
    word = ["column_name", F.lower("spelling").alias("word")]
    labels = counted.groupBy(*word).agg(F.min(F.struct((-F.col("count")).alias("n"), "spelling"))["spelling"].alias("label"))
    return counted.select("column_name", "spelling", word[1]).join(labels, ["column_name", "word"]).where("spelling != label").drop("word")


def clean_dimension_labels(tables: dict[str, DataFrame], output_path: str) -> DataFrame:
    """Write users, content and devices with one spelling per label; return a row for each value that changes.

    Each table goes to a new folder ``output_path/<table>``, with all its rows and
    columns. Nulls stay null, and cleaning the result again changes nothing.
    """
    changes = []
    for name, columns in LABELS.items():
        df = tables[name]
        spellings = common_spellings(df, columns)
        cleaned = df
        for c in columns:
            own = spellings.where(F.col("column_name") == c).select(F.col("spelling").alias("_spelling"), F.col("label").alias("_label"))
            # Null values match nothing; few spellings differ from their label, so this side is small.
            cleaned = cleaned.join(own, _trimmed(c) == F.col("_spelling"), "left").withColumn(f"_new_{c}", F.coalesce("_label", _trimmed(c))).drop("_spelling", "_label")
        cleaned.select(*(F.col(f"_new_{c}" if c in columns else c).alias(c) for c in df.columns)).write.mode("error").parquet(f"{output_path}/{name}")
        values = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), F.col(f"_new_{c}").alias("new_value")) for c in columns))
        each = cleaned.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).alias("key_value"), F.inline(values))
        changes.append(each.where("old_value != new_value"))
    return reduce(DataFrame.unionByName, changes)


ACCOUNT_TABLES = ("users", "engagements", "ad_impressions", "watchlist", "churn_outcomes")


def erase_accounts(tables: dict[str, DataFrame], user_ids: list[int], output_path: str) -> DataFrame:
    """Write the five tables that know accounts without anything about the given ones; return rows before, erased and left.

    A session is erased with all its deliveries, also those that name another
    account or none, and with its ads. Everything else stays as it is. The tables
    go to new folders under ``output_path``; use them once the call returns, since
    a failure raises and leaves the set incomplete.
    """
    spark = tables["users"].sparkSession
    accounts = spark.createDataFrame([(i,) for i in user_ids], "user_id long")
    sessions = tables["engagements"].join(accounts, "user_id", "left_semi").select("engagement_id")
    report = []
    for name in ACCOUNT_TABLES:
        key, gone = ("engagement_id", sessions) if name in ("engagements", "ad_impressions") else ("user_id", accounts)
        # A null or unknown reference is no reference to an erased row.
        kept = flag_missing_reference(tables[name], key, gone, key, "_kept").where(F.col("_kept") | F.col(key).isNull())
        kept.drop("_kept").write.mode("error").parquet(f"{output_path}/{name}")
        before, left = tables[name].count(), spark.read.schema(tables[name].schema).parquet(f"{output_path}/{name}").count()
        report.append((name, before, before - left, left))
    return spark.createDataFrame(report, "TableName string, RowsBefore bigint, Erased bigint, RowsLeft bigint")


def _changed_labels_sql() -> str:
    blanks = " || ".join(f"chr({code})" for code in (9, 10, 13, 32, 160, 8195, 8201, 8239, 12288))
    parts = [
        f"SELECT '{name}' AS table_name, {PRIMARY_KEYS[name]} AS key_value, '{c}' AS column_name, {c} AS old_value, "
        f"trim({c}, {blanks}) AS spelling FROM {name} WHERE {c} IS NOT NULL"
        for name, columns in LABELS.items()
        for c in columns
    ]
    union = "\nUNION ALL\n".join(parts)
    return f"""
WITH v AS ({union}),
n AS (SELECT table_name, column_name, spelling, count(*) AS n FROM v GROUP BY ALL),
l AS (SELECT table_name, column_name, lower(spelling) AS word, spelling AS label FROM n
      QUALIFY row_number() OVER (PARTITION BY table_name, column_name, lower(spelling) ORDER BY n DESC, spelling) = 1)
SELECT v.table_name, key_value, v.column_name, old_value, label AS new_value
FROM v JOIN l ON l.table_name = v.table_name AND l.column_name = v.column_name AND l.word = lower(v.spelling)
WHERE old_value <> label
"""


# Reference SQL (DuckDB): the labels that change; the raw tables hold the kinds of white space named here.
CHANGED_LABELS_SQL = _changed_labels_sql()

# Reference SQL (DuckDB): rows of each table before and after the erasure of account 1.
ERASED_ROWS_SQL = """
WITH s AS (SELECT DISTINCT engagement_id FROM engagements WHERE user_id = 1),
r AS (
  SELECT 'users' AS TableName, count(*) AS n, count(*) FILTER (WHERE user_id = 1) AS gone FROM users
  UNION ALL SELECT 'engagements', count(*), count(*) FILTER (WHERE engagement_id IN (FROM s)) FROM engagements
  UNION ALL SELECT 'ad_impressions', count(*), count(*) FILTER (WHERE engagement_id IN (FROM s)) FROM ad_impressions
  UNION ALL SELECT 'watchlist', count(*), count(*) FILTER (WHERE user_id = 1) FROM watchlist
  UNION ALL SELECT 'churn_outcomes', count(*), count(*) FILTER (WHERE user_id = 1) FROM churn_outcomes)
SELECT TableName, n AS RowsBefore, gone AS Erased, n - gone AS RowsLeft FROM r
"""
