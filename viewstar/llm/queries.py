"""Corpus preparation over a folder of raw tables, one function of (spark, data_dir) per job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstar.llm.language import predict_language, train_language_model
from viewstar.llm.lexical_search import rank_documents
from viewstar.llm.mixture import mix_sources
from viewstar.llm.near_duplicates import near_duplicate_groups, with_near_groups
from viewstar.llm.packing import pack_documents
from viewstar.llm.quality import Model, score_documents, train
from viewstar.llm.repeated_passages import remove_repeated_passages
from viewstar.llm.shards import assign_shards
from viewstar.llm.sketches import compare_with_next
from viewstar.llm.top_k import top_k
from viewstar.llm.transcripts import format_transcripts
from viewstar.llm.url_rules import ALLOW, BLOCK, judge_urls, rules_table
from viewstar.sources.tables import table_path

URL_RULES = (
    ("org/", ALLOW),
    ("example.org/es/", BLOCK),
    ("example.org/en/1", BLOCK),
    ("com/fr/", ALLOW),
    ("com/de/", BLOCK),
)
QUERY_EVERY = 50
NEIGHBOURS = 5
HELD_OUT_FOLD, FOLDS = 0, 5
LANGUAGE_HELD_OUT_FOLD, LANGUAGE_FOLDS = 1, 3
MIN_QUALITY = 0.3


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by the rule that fits its url best."""
    pages = _read(spark, data_dir, "pages").select("page_id", "url")
    judged = judge_urls(pages, rules_table(spark, URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def render_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation turn with its speaker recovered, in the chat format."""
    return format_transcripts(_read(spark, data_dir, "conversations"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the greatest inner product for every fiftieth vector."""
    vectors = _read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return top_k(vectors, F.col("vec_id") % QUERY_EVERY == 0, NEIGHBOURS)


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages that stand earlier are cut, as a digest."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def held_out(doc_id: str | Column, fold: int = HELD_OUT_FOLD, folds: int = FOLDS) -> Column:
    """Whether a document's label is kept from training, to measure the classifier on."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> Model:
    """Classifier of the quality label, fitted without the held-out documents."""
    return train(docs, labels.where(~held_out("doc_id")), "quality")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and the decision at the pipeline's threshold."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_documents(docs, quality_model(docs, _read(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(_read(spark, data_dir, "documents"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, none over the byte limit."""
    return assign_shards(_read(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and its likeness to an edited copy and to the next document."""
    return compare_with_next(_read(spark, data_dir, "documents").select("doc_id", "text"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences that never hold two near-duplicates."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", "source")
    return pack_documents(with_near_groups(docs), cluster_col="near_group")


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their terms, to find leaked items."""
    return rank_documents(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    unseen = held_out("doc_id", LANGUAGE_HELD_OUT_FOLD, LANGUAGE_FOLDS)
    found = predict_language(docs.select("doc_id", "text"), train_language_model(docs.where(~unseen)))
    return found.select("doc_id", unseen.alias("held_out"), "lang_pred", "score")
