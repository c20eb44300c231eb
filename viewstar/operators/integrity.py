"""Load-time integrity rules of the warehouse, as Spark jobs.

Parquet tables enforce neither primary keys, references nor string
lengths, so the rules the warehouse schema declares are checked here before
anything is written: violations come back as DataFrames, and the load jobs
refuse to write while there are any.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewstar.functions.keys import ROWS_PER_TASK, child_join_key, deal_by, parent_join_key
from viewstar.schema import FOREIGN_KEYS, MAX_LENGTHS, SCHEMAS


def primary_key_violations(df: DataFrame, table_name: str, key: str | None = None) -> DataFrame:
    """Key values that are null or held by more than one row.

    ``rows`` counts the rows holding the value, ``versions`` the distinct
    rows among them (all columns compared, nulls equal). Rows of one key are
    compared by a 64-bit hash, so only keys and hashes are shuffled, and equal
    rows are reduced map-side before.
    """
    key = key or df.columns[0]
    # The hash skips nulls, so the null flags are part of what is hashed.
    contents = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    distinct_rows = df.groupBy(key, contents.alias("_contents")).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy(key).agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.where(F.col(key).isNull() | (F.col("rows") > 1)).select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("long").alias("key_value"),
        F.col("rows").cast("long").alias("rows"),
        F.col("versions").cast("long").alias("versions"),
    )


def foreign_key_violations(child: DataFrame, column: str, parent: DataFrame, parent_key: str, relationship: str) -> DataFrame:
    """Non-null references of ``child.column`` that no ``parent`` row holds.

    References to a short table repeat, so they are counted first. Those to a long one
    hardly do: they are looked up first, which leaves only the missing ones to count.
    """
    references = child.where(F.col(column).isNotNull()).select(F.col(column).alias("missing_value"))
    keys = parent.select(F.col(parent_key).alias("missing_value"))
    parents = parent.count()
    if parents > ROWS_PER_TASK:
        rows = parents + child.count()
        references, keys = (deal_by(side, rows, "missing_value") for side in (references, keys))
        missing = references.join(keys.hint("merge"), "missing_value", "left_anti")
        counted = missing.groupBy("missing_value").agg(F.count(F.lit(1)).alias("child_rows"))
    else:
        counts = references.groupBy("missing_value").agg(F.count(F.lit(1)).alias("child_rows"))
        counted = counts.join(keys.distinct(), "missing_value", "left_anti")
    return counted.select(
        F.lit(relationship).alias("relationship"),
        F.col("missing_value").cast("long").alias("missing_value"),
        F.col("child_rows").cast("long").alias("child_rows"),
    )


def all_foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of every declared relationship whose tables are given."""
    parts = [
        foreign_key_violations(
            tables[child], column, tables[parent], parent_key, f"{child}.{column}"
        )
        for child, column, parent, parent_key in FOREIGN_KEYS
        if child in tables and parent in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def conform(df: DataFrame, table_name: str) -> DataFrame:
    """Cast ``df`` to the declared schema of ``table_name`` by column name.

    Values that do not fit the declared type become null (``try_cast``);
    compare with the input to find them.
    """
    return df.select(
        *[
            F.col(field.name).try_cast(field.dataType).alias(field.name)
            for field in SCHEMAS[table_name].fields
        ]
    )


def type_violations(df: DataFrame, table_name: str) -> DataFrame:
    """Non-null text values longer than the declared maximum, in characters."""
    values = F.array(
        *(
            F.struct(
                F.lit(name).alias("column_name"),
                F.length(name).cast("int").alias("value_length"),
                F.col(name).cast("string").alias("value"),
                F.lit(limit).alias("limit"),
            )
            for name, limit in MAX_LENGTHS[table_name].items()
        )
    )
    overlong = F.filter(values, lambda v: v["value_length"] > v["limit"])
    key = F.col(df.columns[0]).cast("long").alias("key_value")
    return df.select(F.lit(table_name).alias("table_name"), key, F.inline(overlong)).drop("limit")


def length_ok(table_name: str) -> Column:
    """True when every text column of the row fits its declared length."""
    checks = [
        F.coalesce(F.length(F.col(name)) <= limit, F.lit(True))
        for name, limit in MAX_LENGTHS.get(table_name, {}).items()
    ]
    return reduce(lambda a, b: a & b, checks, F.lit(True))


def _spread_by(df: DataFrame) -> list[Column]:
    """What null references are spread by: the key, and the input partition where that is null too.

    Taking no other column leaves the rest out of the scan and the shuffle.
    """
    return [F.col(df.columns[0]), F.spark_partition_id()]


def flag_missing_reference(child: DataFrame, column: str, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: the row's non-null ``column`` matches no parent row.

    Null references get a join key that matches nothing and is spread over
    many buckets, so a mostly-null column does not skew the join. A long parent
    table is dealt over many tasks with the rows, never held whole by one. The keys
    of a short one go to the rows, which stay where they are.
    """
    keyed = child.withColumn("_ref", child_join_key(F.col(column), *_spread_by(child)))
    parents = (
        parent.select(F.col(parent_key).alias("_pk"))
        .where(F.col("_pk").isNotNull())
        .distinct()
        .select(parent_join_key(F.col("_pk")).alias("_ref"), F.lit(True).alias("_found"))
    )
    known = parent.count()
    if known > ROWS_PER_TASK:
        rows = known + child.count()
        keyed, parents = deal_by(keyed, rows, "_ref"), deal_by(parents, rows, "_ref").hint("merge")
    else:
        parents = F.broadcast(parents)
    return (
        keyed.join(parents, "_ref", "left")
        .withColumn(flag, ~F.col("_ref.missing") & F.col("_found").isNull())
        .drop("_ref", "_found")
    )


def flag_repeated_key(df: DataFrame, key: str, flag: str, table: DataFrame | None = None) -> DataFrame:
    """Add boolean ``flag``: the key is null or held by another row too.

    Where ``df`` is a table with columns joined to it, give the ``table`` itself as
    well: its keys are counted there, without those joins.
    """
    counts = (
        (table or df).where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("_k"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(parent_join_key(F.col("_k")).alias("_ref"), F.lit(True).alias("_dup"))
    )
    keyed = df.withColumn("_ref", child_join_key(F.col(key), *_spread_by(df)))
    return (
        keyed.join(counts, "_ref", "left")
        .withColumn(flag, F.col("_ref.missing") | F.col("_dup").isNotNull())
        .drop("_ref", "_dup")
    )


QUARANTINE_REASONS = (
    ("user_id", "users", "user_id", "unknown_user"),
    ("content_id", "content", "content_id", "unknown_content"),
    ("device_id", "devices", "device_id", "unknown_device"),
)


def quarantine_reasons(engagements: DataFrame, users: DataFrame, content: DataFrame, devices: DataFrame) -> DataFrame:
    """Every session row with ``reason``: its first reference that has no parent.

    Null references are not a reason; rows with a null reason are loadable.
    """
    parents = {"users": users, "content": content, "devices": devices}
    flagged = engagements
    for column, parent, parent_key, reason in QUARANTINE_REASONS:
        flagged = flag_missing_reference(flagged, column, parents[parent], parent_key, f"_{reason}")
    reason = F.lit(None).cast("string")
    for _, _, _, name in reversed(QUARANTINE_REASONS):
        reason = F.when(F.col(f"_{name}"), F.lit(name)).otherwise(reason)
    return flagged.withColumn("reason", reason).select(*engagements.columns, "reason")


# Reference SQL (DuckDB, over the raw tables) stating what each check returns.


def _primary_key_sql() -> str:
    parts = []
    for table, schema in SCHEMAS.items():
        columns = ", ".join(schema.fieldNames())
        key = schema.fieldNames()[0]
        parts.append(
            f"SELECT '{table}' AS table_name, {key} AS key_value, CAST(sum(c) AS BIGINT) AS rows, "
            f"CAST(count(*) AS BIGINT) AS versions "
            f"FROM (SELECT {columns}, count(*) AS c FROM {table} GROUP BY ALL) "
            f"GROUP BY {key} HAVING {key} IS NULL OR sum(c) > 1"
        )
    return "\nUNION ALL\n".join(parts)


def _foreign_key_sql() -> str:
    parts = [
        f"SELECT '{child}.{column}' AS relationship, x.{column} AS missing_value, "
        f"CAST(count(*) AS BIGINT) AS child_rows FROM {child} x "
        f"WHERE x.{column} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {parent} p WHERE p.{key} = x.{column}) GROUP BY 2"
        for child, column, parent, key in FOREIGN_KEYS
    ]
    return "\nUNION ALL\n".join(parts)


def _type_sql() -> str:
    parts = []
    for table, limits in MAX_LENGTHS.items():
        key = SCHEMAS[table].fieldNames()[0]
        for column, limit in limits.items():
            parts.append(
                f"SELECT '{table}' AS table_name, {key} AS key_value, '{column}' AS column_name, "
                f"CAST(length({column}) AS INTEGER) AS value_length, {column} AS value "
                f"FROM {table} WHERE length({column}) > {limit}"
            )
    return "\nUNION ALL\n".join(parts)


PRIMARY_KEY_VIOLATIONS_SQL = _primary_key_sql()
FOREIGN_KEY_VIOLATIONS_SQL = _foreign_key_sql()
TYPE_VIOLATIONS_SQL = _type_sql()

QUARANTINE_REASONS_SQL = """
SELECT e.*,
       CASE WHEN e.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = e.user_id)
              THEN 'unknown_user'
            WHEN e.content_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM content c WHERE c.content_id = e.content_id)
              THEN 'unknown_content'
            WHEN e.device_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM devices d WHERE d.device_id = e.device_id)
              THEN 'unknown_device'
       END AS reason
FROM engagements e
"""
