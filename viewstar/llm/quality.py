"""Quality classifier: supervised subword embeddings, averaged per document.

Every word and every character n-gram inside a word is hashed to a row of an
embedding table. A document is the mean of its rows; a softmax layer over that
mean gives the label. Both are learned together by stochastic gradient descent
in numpy. The n-grams are taken on UTF-8 bytes with the blanks around a word as
its borders. A word that repeats the one before it adds one more row, so that
stuttering text is seen whatever word it repeats.

With the softmax of two labels, a document's score depends on each row only
through one number, its weight for label 1 against label 0. Scoring therefore
needs one small vector of weights, not the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewstar.llm.words import find_words, text_slices, word_hashes

GRAM_BYTES = (3, 4)
BUCKET_BITS = 17
DIMENSIONS = 12
EPOCHS = 5
LEARNING_RATE = 0.5
# The classifier is fitted on at most this many labelled documents.
MAX_TRAINING_ROWS = 3000
SEED = 11
_REPEAT = 0


class Model(NamedTuple):
    """Weight of each hashed feature for label 1 against label 0, and the constant."""

    weights: np.ndarray
    constant: float


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, bucket) of every feature of a slice of texts, in no particular order."""
    words = find_words(data, offsets)
    n = len(data)
    shift = np.uint64(64 - BUCKET_BITS)
    hashes = word_hashes(words)
    docs = [words.doc]
    buckets = [(hashes >> shift).astype(np.int32)]
    same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (words.doc[1:] == words.doc[:-1])) + 1
    docs.append(words.doc[same])
    buckets.append(np.full(len(same), _REPEAT, np.int32))
    if not n:
        return np.concatenate(docs), np.concatenate(buckets)
    # Pad each side with a blank: a gram may take in the blank before and after a word.
    text = np.full(n + 2, 0x20, np.uint32)
    text[1:-1] = data
    text[(text >= 0x09) & (text <= 0x0D)] = 0x20
    blank = text == 0x20
    of_byte = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    code = text.copy()
    inner = np.zeros(n + 2, bool)
    for size in range(2, max(GRAM_BYTES) + 1):
        m = n + 3 - size
        code = code[:m] * np.uint32(0x01000193) + text[size - 1 :]
        inner = inner[:m] | blank[size - 2 : size - 2 + m] if size > 2 else np.zeros(m, bool)
        if size not in GRAM_BYTES:
            continue
        at = np.flatnonzero(~inner & ~(blank[:m] & blank[size - 1 :]))
        mixed = (code[at] ^ np.uint32(size * 0x9E3779B1 & 0xFFFFFFFF)) * np.uint32(0x85EBCA6B)
        mixed ^= mixed >> np.uint32(15)
        buckets.append(((mixed * np.uint32(0xC2B2AE35)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int32))
        docs.append(of_byte[np.clip(at - 1 + blank[at], 0, n - 1)])
    return np.concatenate(docs), np.concatenate(buckets)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: (label, text) to (label, distinct buckets, their shares of the document)."""
    for batch in batches:
        for row, n, data, offsets in text_slices(batch.column(1)):
            docs, buckets = _features(data, offsets)
            keys, counts = np.unique((docs.astype(np.int64) << BUCKET_BITS) | buckets, return_counts=True)
            doc = keys >> BUCKET_BITS
            bounds = np.searchsorted(doc, np.arange(n + 1))
            shares = counts / np.maximum(np.add.reduceat(np.r_[counts, 0], np.minimum(bounds[:-1], len(counts))), 1)[doc]
            lists = [
                pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))
                for values in ((keys & ((1 << BUCKET_BITS) - 1)).astype(np.int32), shares.astype(np.float32))
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, n), *lists], ["label", "buckets", "shares"])


def fit(rows: pd.DataFrame) -> Model:
    """Train the embedding table and the softmax layer on bags of (label, buckets, shares)."""
    rng = np.random.default_rng(SEED)
    table = rng.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer = np.zeros((2, DIMENSIONS), np.float32)
    constants = np.zeros(2, np.float32)
    labels = rows["label"].to_numpy(np.int64)
    # Both labels weigh the same, however rare one is.
    share = np.bincount(labels, minlength=2) / max(len(labels), 1)
    weight = np.where(share > 0, 0.5 / np.maximum(share, 1e-9), 0)
    steps, done = EPOCHS * max(len(rows), 1), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            buckets, shares = rows["buckets"].iat[i], rows["shares"].iat[i]
            rate = LEARNING_RATE * (1 - done / steps) * weight[labels[i]]
            done += 1
            mean = shares @ table[buckets]
            logits = layer @ mean + constants
            chance = np.exp(logits - logits.max())
            error = -chance / chance.sum()
            error[labels[i]] += 1
            back = error @ layer
            layer += rate * np.outer(error, mean)
            constants += rate * 0.1 * error
            table[buckets] += (rate * len(buckets) ** 0.5) * np.outer(shares, back)
    prior = float(np.log(max(share[1], 1e-3) / max(share[0], 1e-3))) if len(labels) else 0.0
    return Model((table @ (layer[1] - layer[0])).astype(np.float32), float(constants[1] - constants[0]) + prior)


def _fit_group(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["order", "label"], kind="stable")
    model = fit(rows)
    return pd.DataFrame({"weights": [model.weights.tobytes()], "constant": [model.constant]})


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_rows: int = MAX_TRAINING_ROWS,
) -> Model:
    """Fit on the whole texts of at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Labels other than 0 and 1 and null ids and texts are passed over. Without
    any row left the model scores every text 0.5.
    """
    chosen = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("_id"), F.col(label_col).cast("long").alias("label"))
        .withColumn("order", F.xxhash64(F.col("_id").cast("string"), F.lit(SEED)))
        .orderBy("order", "label")
        .limit(max_rows)
    )
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    # The chosen labels are few by ``max_rows``, so the texts need not be shuffled.
    rows = texts.join(F.broadcast(chosen), "_id").select(F.struct("label", "order").alias("key"), "text")
    bags = rows.mapInArrow(_bags, "label struct<label:long,order:long>, buckets array<int>, shares array<float>")
    flat = bags.select("label.label", "label.order", "buckets", "shares")
    row = flat.groupBy(F.lit(1).alias("all")).applyInPandas(_fit_group, "weights binary, constant double").first()
    if row is None:
        return Model(np.zeros(1 << BUCKET_BITS, np.float32), 0.0)
    return Model(np.frombuffer(row["weights"], np.float32), row["constant"])


def _score(model, text_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, constant = model.value
        for batch in batches:
            scores = []
            for _, n, data, offsets in text_slices(batch.column(text_at)):
                docs, buckets = _features(data, offsets)
                total = np.bincount(docs, weights[buckets], n)
                mean = total / np.maximum(np.bincount(docs, minlength=n), 1)
                scores.append(1 / (1 + np.exp(-np.clip(mean + constant, -500, 500))))
            values = pa.array(np.concatenate(scores) if scores else np.zeros(0), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, "score"])

    return run


def score_documents(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``: the chance of label 1, from the whole text alone.

    A null or blank text has no features and gets the score of the constant. An
    input column named score is replaced.
    """
    plain = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    schema = T.StructType([*plain.schema, T.StructField("score", T.DoubleType())])
    return plain.mapInArrow(_score(shared, plain.columns.index(text_col)), schema)
