"""The viewing warehouse: five star-schema tables in the Spark catalog.

Each table is an external parquet table. A refresh writes all five tables
into a new version folder under the warehouse location, then appends one
row (version, sequence number) to the ``current`` marker log; the row with
the greatest sequence names the live version. That single append switches
all five tables at once, so a refused or failed refresh never leaves a
half-written or mixed set in use, and nothing is overwritten or deleted.
The catalog tables are then re-pointed at the live version; a session that
opens the warehouse registers them from the marker.
"""

from __future__ import annotations

import time
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewstar.operators.integrity import flag_missing_reference, flag_repeated_key, length_ok
from viewstar.operators.sequence import assign_consecutive_keys
from viewstar.schema import FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS, STAR_TABLES, WAREHOUSE_ENGAGEMENTS
from viewstar.session import path_exists, reliable_checkpoint

TABLE_SCHEMAS: dict[str, T.StructType] = {
    name: (WAREHOUSE_ENGAGEMENTS if name == "engagements" else SCHEMAS[name])
    for name in STAR_TABLES
}


# Sessions lie in one folder per start date, so that a report on some days reads only those.
PARTITION = "start_date"
PARTITIONED_BY = {"engagements": "started_at"}


class Warehouse:
    """Catalog database ``database`` with its table versions under ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")

    # -- naming ---------------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def _version_path(self, version: str, name: str) -> str:
        return f"{self.location}/versions/{version}/{name}"

    def _marker_path(self) -> str:
        return f"{self.location}/current"

    # -- lifecycle ------------------------------------------------------
    def current_version(self) -> str | None:
        """The version the catalog serves, or None for a new warehouse."""
        if not path_exists(self.spark, self._marker_path()):
            return None
        log = self.spark.read.schema("version string, sequence long").json(self._marker_path())
        latest = log.agg(F.max_by("version", "sequence")).first()
        return latest[0] if latest else None

    def create(self, reset: bool = False) -> "Warehouse":
        """Create the database and five empty tables; idempotent.

        With ``reset`` the tables are replaced by empty ones.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        version = None if reset else self.current_version()
        if version is None:
            empty = {name: self.spark.createDataFrame([], schema) for name, schema in TABLE_SCHEMAS.items()}
            self.replace_all(empty)
        else:
            self._register(version)
        return self

    def _register(self, version: str) -> None:
        for name in STAR_TABLES:
            columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in TABLE_SCHEMAS[name].fields]
            parts = f"PARTITIONED BY (`{PARTITION}`)" if name in PARTITIONED_BY else ""
            columns += [f"`{PARTITION}` date"] if parts else []
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
            self.spark.sql(
                f"CREATE TABLE {self.qualified(name)} ({', '.join(columns)}) USING parquet {parts} "
                f"LOCATION '{self._version_path(version, name)}'"
            )
            self._find_partitions(name)

    def _find_partitions(self, name: str) -> None:
        """Have the catalog list the date folders that a write has added."""
        if name in PARTITIONED_BY:
            self.spark.catalog.recoverPartitions(f"{self.database}.{name}")

    def _write(self, frame: DataFrame, version: str, name: str, mode: str) -> None:
        path = self._version_path(version, name)
        if name not in PARTITIONED_BY:
            frame.write.mode(mode).parquet(path)
            return
        # Rebalancing gathers each date's rows in files of a good size and splits busy dates.
        dated = frame.withColumn(PARTITION, F.to_date(PARTITIONED_BY[name])).hint("rebalance", PARTITION)
        dated.sortWithinPartitions(PARTITION, PARTITIONED_BY[name]).write.mode(mode).partitionBy(PARTITION).parquet(path)

    def replace_all(self, frames: dict[str, DataFrame]) -> str:
        """Write all five tables as a new version, then switch the catalog to it."""
        version = f"{uuid.uuid4().hex}"
        for name in STAR_TABLES:
            frame = frames[name].select(*[F.col(f.name).cast(f.dataType) for f in TABLE_SCHEMAS[name].fields])
            self._write(frame, version, name, "error")
        marker = self.spark.createDataFrame([(version, time.time_ns())], "version string, sequence long")
        marker.coalesce(1).write.mode("append").json(self._marker_path())
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        self._register(version)
        return version

    def table(self, name: str) -> DataFrame:
        """The current contents of warehouse table ``name``."""
        return self.spark.table(f"{self.database}.{name}").drop(PARTITION)

    def sessions_between(self, first_day: date, last_day: date) -> DataFrame:
        """Sessions that started from ``first_day`` to ``last_day``; only the folders of those dates are read."""
        sessions = self.spark.table(f"{self.database}.engagements")
        return sessions.where(F.col(PARTITION).between(first_day, last_day)).drop(PARTITION)

    def append(self, name: str, rows: DataFrame) -> None:
        """Append ``rows`` to table ``name``, matching columns by name.

        Rows without the key column are numbered after the greatest key. Nothing
        is written if any key is null, repeated or taken, a reference has no
        parent row or a text exceeds its declared length; ValueError says how
        many rows are at fault.
        """
        key, schema, stored = PRIMARY_KEYS[name], TABLE_SCHEMAS[name], self.table(name)
        numbered_here = key not in rows.columns
        if numbered_here:
            greatest = stored.agg(F.max(key)).first()[0] or 0
            rows = assign_consecutive_keys(rows, [c for c in schema.fieldNames() if c != key], key, greatest + 1)
        # Written once, so that the rows checked are the rows appended.
        rows = reliable_checkpoint(rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))
        checked, bad = rows, ~length_ok(name)
        if not numbered_here:
            # File statistics rule out most stored keys, and only those that the new rows hold go on.
            low, high = rows.agg(F.min(key), F.max(key)).first()
            taken = stored.select(key).where(F.col(key).between(low, high)).join(rows.select(key), key, "left_semi")
            checked = flag_missing_reference(flag_repeated_key(rows, key, "_repeated"), key, taken, key, "_new")
            bad = bad | F.col("_repeated") | ~F.col("_new")
        for child, column, parent, parent_key in FOREIGN_KEYS:
            if child == name:
                checked = flag_missing_reference(checked, column, self.table(parent), parent_key, f"_no_{column}")
                bad = bad | F.col(f"_no_{column}")
        refused = checked.where(bad).count()
        if refused:
            raise ValueError(f"{refused} rows break a key, reference or length rule of {name}; nothing was appended")
        self._write(rows, self.current_version(), name, "append")
        self._find_partitions(name)
        self.spark.catalog.refreshTable(f"{self.database}.{name}")


def create_warehouse(spark: SparkSession, database: str, location: str, reset: bool = False) -> Warehouse:
    """Create (or open) the warehouse database and its five tables."""
    return Warehouse(spark, database, location).create(reset=reset)
