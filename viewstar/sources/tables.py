"""Scans of the raw tables, always with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewstar.schema import READABLE, SCHEMAS


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` (one parquet file or folder) under ``location``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``location`` with its declared schema.

    Column pruning and filter pushdown reach this scan because reports are
    plain DataFrame plans on top of it.
    """
    return spark.read.schema(READABLE[name]).parquet(table_path(location, name))


class Tables:
    """Lazy access to the raw tables of one location: ``Tables(spark, d).users``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def __getattr__(self, name: str) -> DataFrame:
        if name in READABLE:
            return read_table(self.spark, self.location, name)
        raise AttributeError(name)


def dimension_from_rows(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """A small dimension table (titles, devices) from literal records, with its declared schema.

    Records may omit the key (one value fewer than the schema): the key is
    then left null for :func:`viewstar.operators.sequence.assign_consecutive_keys`
    or a warehouse append to fill in.
    """
    schema = SCHEMAS[name]
    width = len(schema.fields)
    padded = [row if len(row) == width else (None, *row) for row in rows]
    return spark.createDataFrame(padded, schema)
