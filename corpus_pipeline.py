"""Prepare a training corpus: documents in, packed training sequences out.

``run`` applies the stages in order. Each one reads what the stage before wrote,
so a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstar.llm.mixture import mix_sources, take_copies
from viewstar.llm.near_duplicates import drop_near_duplicates
from viewstar.llm.packing import pack_documents
from viewstar.llm.quality import score_documents
from viewstar.llm.queries import MIN_QUALITY, quality_model
from viewstar.llm.repeated_passages import remove_repeated_passages
from viewstar.session import scratch_path
from viewstar.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality_model(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return score_documents(docs, model).where(F.col("score") >= MIN_QUALITY).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document; untouched texts keep their layout."""
    cut = remove_repeated_passages(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and thin out documents until each source has its share of the words."""
    return take_copies(mix_sources(docs)).select(docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``; intermediate results go to the checkpoint folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = scratch_path(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
