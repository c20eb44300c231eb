"""Ranked lexical search over whole documents with hashed max-sketches.

Every term of a document has an impact, which grows with its count and shrinks
with the document's length. A document's sketch has one cell per hash value and
holds the greatest impact of the terms that fall there. The sum of a query's term
weights times their cells is therefore never below the document's true score.
One matrix product looks a block of queries up in the sketches of many documents.
For each query the documents are then scored exactly in descending order of that
bound, until it falls below the query's k-th best score so far.

Queries go to the documents, in blocks of bounded size; texts are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewstar.llm.words import find_runs, text_slices, word_hashes

TOP = 10
# Queries that visit the documents together; their terms and weights are broadcast.
QUERY_BLOCK = 1000
SKETCH_BITS = 10
# Documents sketched at a time, of 4 KB each.
SKETCHED_DOCS = 2048
# Documents scored exactly between two looks at the k-th best score.
RESCORED_DOCS = 32
_TERM_BITS = 44

_BYTES = np.arange(256, dtype=np.uint8)
_CAPITAL = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_LOWER = np.where(_CAPITAL, _BYTES + 32, _BYTES).astype(np.uint8)
_IN_TERM = _CAPITAL | ((_BYTES >= ord("a")) & (_BYTES <= ord("z"))) | ((_BYTES >= ord("0")) & (_BYTES <= ord("9"))) | (_BYTES >= 0x80)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of every term: runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    words = find_runs(_IN_TERM[data], _LOWER[data], offsets)
    return word_hashes(words), words.doc


class Queries(NamedTuple):
    """A block of queries: ids, all distinct terms in order of their hash, and each query's terms and repeats."""

    ids: list
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]


def _as_queries(rows: list) -> Queries:
    hashes = [np.zeros(0, np.uint64) for _ in rows]
    for row, n, data, offsets in text_slices(pa.array([r[1] for r in rows], pa.string())):
        found, doc = _terms(data, offsets)
        for i in range(n):
            hashes[row + i] = found[np.searchsorted(doc, i) : np.searchsorted(doc, i, side="right")]
    vocabulary = np.unique(np.concatenate(hashes))
    counted = [np.unique(np.searchsorted(vocabulary, h), return_counts=True) for h in hashes]
    return Queries([r[0] for r in rows], vocabulary, [c[0] for c in counted], [c[1] for c in counted])


def _known(vocabulary: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the hashes that are in the vocabulary, and their places there."""
    if not len(vocabulary):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    hits = np.flatnonzero(vocabulary[places] == hashes)
    return hits, places[hits]


def _count_terms(vocabulary):
    """Arrow function: texts to (term, n): documents with each term; -1 stands for all documents, -2 for all terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        docs, terms, counts = 0, 0, np.zeros(len(known), np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                hashes, doc = _terms(data, offsets)
                terms += len(hashes)
                docs += len(np.unique(doc))
                hits, places = _known(known, hashes)
                if len(hits):
                    counts += np.bincount(np.unique(doc[hits] * len(known) + places) % len(known), minlength=len(known))
        seen = np.flatnonzero(counts)
        columns = [np.r_[-1, -2, seen], np.r_[docs, terms, counts[seen]]]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["term", "n"])

    return run


def impacts(counts: np.ndarray, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """Impact of terms that occur ``counts`` times in documents of ``lengths`` terms, as whole numbers."""
    damping = 100 - 75 + (75 * lengths * n_docs) // n_terms
    return (1_000_000_000 * counts) // (1000 * counts + 8 * damping)


def sketch(hashes: np.ndarray, doc: np.ndarray, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """A row per document: in each cell the greatest impact of the terms that are hashed to it."""
    keys = (doc.astype(np.uint64) << np.uint64(_TERM_BITS)) | (hashes >> np.uint64(64 - _TERM_BITS))
    keys.sort()
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    counts, keys = np.diff(np.r_[first, len(keys)]), keys[first]
    own = impacts(counts, lengths[(keys >> np.uint64(_TERM_BITS)).astype(np.int64)], n_docs, n_terms)
    # Document and cell are the leading bits of the key, so the terms of a cell are neighbours.
    cells = (keys >> np.uint64(_TERM_BITS - SKETCH_BITS)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    out = np.zeros(len(lengths) << SKETCH_BITS, np.float32)
    out[cells[first]] = np.maximum.reduceat(own, first)
    return out.reshape(len(lengths), -1)


class _Best:
    """The best k (score, id) of each query so far; ties go to the smaller id."""

    def __init__(self, queries: int, k: int) -> None:
        self.k = k
        self.scores = [np.zeros(0, np.int64)] * queries
        self.ids = [np.zeros(0, np.int64)] * queries

    def least(self, query: int) -> int:
        """What a document must score to count."""
        own = self.scores[query]
        return int(own[-1]) if len(own) == self.k else 1

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        kept = scores >= self.least(query)
        scores, ids = np.r_[self.scores[query], scores[kept]], np.r_[self.ids[query], ids[kept]]
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores[query], self.ids[query] = scores[order], ids[order]


def _search(shared, k: int):
    """Arrow function: (id, text) to (query, doc_id, score): the best k of each query in the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, n_docs, n_terms = shared.value
        known = queries.vocabulary
        worth = [weights[t] * n for t, n in zip(queries.terms, queries.repeats)]
        lookup = np.zeros((1 << SKETCH_BITS, len(worth)), np.float64)
        cells = (known >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
        for q, terms in enumerate(queries.terms):
            np.add.at(lookup[:, q], cells[terms], worth[q])
        # Rounded up by more than the product of single-precision numbers can lose.
        lookup = (lookup * 1.001).astype(np.float32)
        best = _Best(len(worth), k)

        def rank(ids: np.ndarray, hashes: np.ndarray, doc: np.ndarray) -> None:
            lengths = np.bincount(doc, minlength=len(ids))
            bounds = sketch(hashes, doc, lengths, n_docs, n_terms) @ lookup
            hits, places = _known(known, hashes)
            pairs, counts = np.unique(doc[hits] * len(known) + places, return_counts=True)
            exact = np.r_[impacts(counts, lengths[pairs // max(len(known), 1)], n_docs, n_terms), 0]
            pairs = np.r_[pairs, -1]
            least = np.array([best.least(q) for q in range(len(worth))], np.float32)
            for q in np.flatnonzero((bounds >= least).any(axis=0)):
                order = np.flatnonzero(bounds[:, q] >= least[q])
                order = order[np.argsort(-bounds[order, q], kind="stable")]
                for at in range(0, len(order), RESCORED_DOCS):
                    if bounds[order[at], q] < best.least(q):
                        break
                    own = order[at : at + RESCORED_DOCS]
                    wanted = own[:, None] * len(known) + queries.terms[q]
                    found = np.searchsorted(pairs[:-1], wanted)
                    score = np.where(pairs[found] == wanted, exact[found], 0) @ worth[q]
                    best.add(q, score, ids[own])

        for batch in batches:
            for row, n, data, offsets in text_slices(batch.column(1)):
                ids = np.asarray(batch.column(0).slice(row, n))
                hashes, doc = _terms(data, offsets)
                for a in range(0, n, SKETCHED_DOCS):
                    b = min(a + SKETCHED_DOCS, n)
                    i, j = np.searchsorted(doc, (a, b))
                    if i < j:
                        rank(ids[a:b], hashes[i:j], doc[i:j] - a)
        query = np.repeat(np.arange(len(worth)), [len(s) for s in best.scores])
        columns = [query, *(np.concatenate([np.zeros(0, np.int64), *x]) for x in (best.ids, best.scores))]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["query", "doc_id", "score"])

    return run


def _rank_block(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """(query, doc_id, score): the best k documents of each query in the block."""
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(queries.vocabulary)
    counted = docs.select("text").mapInArrow(_count_terms(vocabulary), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {r["term"]: r["n"] for r in counted.collect()}
    n_docs, n_terms = found.get(-1, 0), found.get(-2, 0)
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found.get(t, 0) + 1))) for t in range(len(queries.vocabulary))]
    shared = spark.sparkContext.broadcast((queries, np.array(weights, np.int64), n_docs, max(n_terms, 1)))
    best = docs.where("id is not null").mapInArrow(_search(shared, k), "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = TOP,
    doc_id_col: str = "doc_id",
    doc_text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    block: int = QUERY_BLOCK,
) -> DataFrame:
    """(item_id, rank, doc_id, score): the k best documents of each item, fewer if fewer score above 0.

    Ties go to the smaller document id. Every whole text counts in the statistics.

    Odd rows: a null text has no terms; documents without an id count in the
    statistics but are not ranked; repeated documents are ranked one by one, and
    so is each row of an item that is repeated. Terms are told apart by a 64-bit
    hash.
    """
    texts = docs.select(F.col(doc_id_col).cast("long").alias("id"), F.col(doc_text_col).alias("text"))
    found = None
    for rows in batched(items.select(item_id_col, item_text_col).toLocalIterator(), block):
        queries = _as_queries(list(rows))
        names = docs.sparkSession.createDataFrame(list(enumerate(queries.ids)), f"query long, item_id {items.schema[item_id_col].dataType.simpleString()}")
        ranked = _rank_block(texts, queries, k).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        return items.select(F.col(item_id_col).alias("item_id"), F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return found
