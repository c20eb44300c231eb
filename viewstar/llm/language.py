"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts every n-gram of every labelled document, one vector of bucket
counts per language and task, which Spark adds up. What reaches the tasks that
score is a table of log-probabilities with a row per bucket and a column per
language, bounded by the number of languages whatever the corpus holds. A
document's n-grams are the non-zero cells of a sparse count matrix; its product
with the table gives the document's log-likelihood in each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewstar.llm.words import text_slices

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
MAX_LETTERS = 3
# Added to every count, so that an n-gram unseen in a language is unlikely, not impossible.
SMOOTHING = 0.5
UNKNOWN = "und"
# Cells of the table gathered at a time while scoring.
_GATHERED = 1 << 22
_LETTER = r"\p{L}"


class LanguageModel(NamedTuple):
    """Languages, log-probability of each bucket in each, and log of each language's share of documents."""

    languages: list[str]
    table: np.ndarray
    priors: np.ndarray


def _folded() -> np.ndarray:
    """For every code point the letter it counts as: Latin capitals become small, ASCII other than letters a blank."""
    letters = np.arange(0x110000, dtype=np.uint32)
    for first, last in ((0x41, 0x5A), (0xC0, 0xD6), (0xD8, 0xDE)):
        letters[first : last + 1] += 32
    letters[:0x41] = letters[0x5B:0x61] = letters[0x7B:0xAA] = 0x20
    return letters


_LETTERS = _folded()
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(document, bucket) of every n-gram inside one document that does not start with a blank, by length."""
    letters = _LETTERS[np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
    bounds = np.searchsorted(np.flatnonzero((data & 0xC0) != 0x80), offsets)
    doc = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(bounds))
    starts = np.flatnonzero(letters != 0x20)
    packed = letters.astype(np.uint64)
    for n in range(1, MAX_LETTERS + 1):
        if n > 1:
            packed = (packed[:-1] << np.uint64(21)) | letters[n - 1 :]
            starts = starts[: np.searchsorted(starts, len(packed))]
            starts = starts[doc[starts] == doc[starts + n - 1]]
        buckets = (packed[starts] * _SPREAD + np.uint64(n)) * _SPREAD >> np.uint64(64 - BUCKET_BITS)
        yield doc[starts], buckets.astype(np.int32)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: (language, text) to one row per language: documents and n-grams per bucket."""
    docs: dict[str, int] = {}
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for row, n, data, offsets in text_slices(batch.column(1)):
            own = batch.column(0).slice(row, n).dictionary_encode()
            names, codes = own.dictionary.to_pylist(), np.asarray(own.indices)
            cells = np.zeros(len(names) * BUCKETS, np.int64)
            for doc, bucket in _ngrams(data, offsets):
                cells += np.bincount(codes[doc] * BUCKETS + bucket, minlength=len(cells))
            for k, name in enumerate(names):
                docs[name] = docs.get(name, 0) + int((codes == k).sum())
                counts[name] = counts.get(name, 0) + cells[k * BUCKETS : (k + 1) * BUCKETS]
    for name in docs:
        yield pa.RecordBatch.from_pydict({"language": [name], "docs": [docs[name]], "counts": [counts[name].tobytes()]})


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: rows sorted by language to one row for each."""

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"language": [name], "docs": [docs], "counts": [total.tobytes()]})

    name, docs, total = None, 0, None
    for batch in batches:
        for language, n, counts in zip(*(c.to_pylist() for c in batch.columns)):
            if language != name:
                if name is not None:
                    yield done()
                name, docs, total = language, 0, np.zeros(BUCKETS, np.int64)
            docs, total = docs + n, total + np.frombuffer(counts, np.int64)
    if name is not None:
        yield done()


def train_language_model(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Count the n-grams of all ``docs`` per language.

    Rows without a language or text are passed over. Without any row left the
    model knows no language. The result has a column per language: about 130 KB.
    """
    schema = "language string, docs long, counts binary"
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    parts = labelled.select(F.col(lang_col).cast("string"), text_col).mapInArrow(_count, schema)
    rows = parts.repartition("language").sortWithinPartitions("language").mapInArrow(_add_up, schema).collect()
    rows.sort(key=lambda r: r["language"])
    counts = np.array([np.frombuffer(r["counts"], np.int64) for r in rows]).reshape(-1, BUCKETS) + SMOOTHING
    shares = np.array([r["docs"] for r in rows], float)
    table = np.log(counts / counts.sum(axis=1, keepdims=True)).T
    return LanguageModel([r["language"] for r in rows], np.ascontiguousarray(table, np.float32), np.log(shares / max(shares.sum(), 1)))


def log_likelihoods(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row per document and a column per language, priors included."""
    total = np.tile(model.priors, (len(offsets) - 1, 1))
    step = max(1, _GATHERED // len(model.languages))
    for docs, buckets in _ngrams(data, offsets):
        for k in range(0, len(docs), step):
            own = docs[k : k + step]
            starts = np.flatnonzero(np.diff(own, prepend=-1))
            total[own[starts]] += np.add.reduceat(model.table[buckets[k : k + step]], starts, axis=0, dtype=np.float64)
    return total


def _predict(shared, text_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*shared.value)
        names = np.array(model.languages, object)
        for batch in batches:
            found, scores = [], []
            for _, _, data, offsets in text_slices(batch.column(text_at)):
                total = log_likelihoods(model, data, offsets)
                best = total.argmax(axis=1)
                found.extend(names[best])
                scores.append(1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1))
            values = [pa.array(found, pa.string()), pa.array(np.concatenate(scores) if scores else np.zeros(0), pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *values], [*batch.schema.names, "lang_pred", "score"])

    return run


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the chance the model gives it, from the whole text alone.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if the model knows no language. Equal texts get equal results, texts of
    any length are read whole, and input columns named like an added one are
    replaced.
    """
    plain = docs.drop(*(c for c in ("lang_pred", "score") if c != text_col))
    if not model.languages:
        return plain.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    schema = T.StructType([*plain.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    found = plain.mapInArrow(_predict(shared, plain.columns.index(text_col)), schema)
    known = F.coalesce(F.col(text_col).rlike(_LETTER), F.lit(False))
    return found.withColumns(
        {"lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNKNOWN), "score": F.when(known, F.col("score")).otherwise(0.0)}
    )
