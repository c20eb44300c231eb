"""Remove passages that already stand earlier in the corpus.

Every run of ``size`` words is a window. A word goes if any window over it
starts earlier somewhere else. Grouping every window of a corpus exactly would
shuffle several times the corpus, and most windows occur once, so a count-min
sketch goes first. It counts anchors: the anchor of a window is the 8 words in
it with the least hash. Neighbours mostly share theirs, so a text has about six
times fewer anchors than windows, and equal windows have equal anchors.

1. Each task counts its anchors in two rows of hashed cells and sends the cells
   it touched, sorted and compressed. Merged, an anchor's smaller cell is never
   below its true count.
2. A second pass keeps the windows of anchors whose cells both reached two.
   Those are all repeated windows and a few others, and they alone are grouped
   exactly.

Windows travel in runs: neighbours with one anchor go in one row keyed by it.
Copies of a run inside one slice of text are settled there, which leaves a
passage shared by a third of all documents with one row per slice, not one per
document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewstar.llm.columns import unused
from viewstar.llm.words import Words, find_words, mix, text_slices, window_hashes, word_hashes

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
# Stuttering text keeps one least hash for long; its runs are cut at this length.
RUN_WINDOWS = 32
# Cells of the sketch per byte of text (about 13 per anchor) and at most: the
# broadcast holds one bit per cell. In a corpus that outgrows the limit more
# single windows reach the exact pass; a repeated one always does.
CELLS_PER_BYTE = 0.35
MAX_CELLS = 1 << 30
_SLICE_CELLS = 1 << 23
_FLUSH_ANCHORS = 1 << 22


def _cells(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each hash in the first and in the second row of the sketch."""
    low, high = hashes & np.uint64(0xFFFFFFFF), hashes >> np.uint64(32)
    scale, shift = np.uint64(width), np.uint64(32)
    return (low * scale) >> shift, ((high * scale) >> shift) + scale


def _least_of(values: np.ndarray, span: int) -> np.ndarray:
    """Least of every ``span`` consecutive values."""
    out, have = values, 1
    while have < span:
        step = min(have, span - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


def _window_starts(words: Words, size: int) -> np.ndarray:
    """The first word of every window inside one document."""
    n = max(len(words.doc) - size + 1, 0)
    return np.flatnonzero(words.doc[:n] == words.doc[size - 1 :])


def _window_anchors(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each window that starts at ``first``, and every place's anchor once.

    A place counts if it is the anchor of some window. Equal windows at two places
    have their anchors at two places, also in text that repeats itself.
    """
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    gram = min(ANCHOR_WORDS, size)
    span = size - gram + 1
    grams = window_hashes(hashes, gram, 2)
    own = _least_of(grams, span)[first]
    least = np.zeros(len(grams) + span - 1, np.uint64)
    least[first + span - 1] = own
    return own, grams[~_least_of(~least, span) == grams]


def _count_anchors(width: int, size: int):
    """Arrow function: texts to (slice, cells), each touched cell once, or twice if met again."""

    def flush(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        cells = np.sort(np.concatenate(parts))
        met = np.ones(len(cells), bool)
        met[2:] = cells[2:] != cells[:-2]
        cells = cells[met]
        bounds = np.searchsorted(cells, np.arange(0, 2 * width + _SLICE_CELLS, _SLICE_CELLS))
        for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            if a < b:
                steps = np.diff(cells[a:b].astype(np.uint32), prepend=np.uint32(k * _SLICE_CELLS))
                blob = pa.compress(steps.tobytes(), codec="zstd", asbytes=True)
                yield pa.RecordBatch.from_pydict(
                    {"slice": pa.array([k], pa.int32()), "n": pa.array([b - a], pa.int32()), "cells": pa.array([blob], pa.binary())}
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                words = find_words(data, offsets)
                anchors = _window_anchors(word_hashes(words), _window_starts(words, size), size)[1]
                parts.extend(c.astype(np.uint32) for c in _cells(anchors, width))
                held += len(anchors)
                if held >= _FLUSH_ANCHORS:
                    yield from flush(parts)
                    parts, held = [], 0
        if held:
            yield from flush(parts)

    return run


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: rows sorted by slice to one bitmap per slice of the cells that reached two."""

    def done(k: int, counts: np.ndarray) -> pa.RecordBatch:
        bits = np.packbits(counts >= 2, bitorder="little").tobytes()
        return pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()), "bits": pa.array([bits], pa.binary())})

    current, counts = None, None
    for batch in batches:
        for k, n, blob in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if k != current:
                if current is not None:
                    yield done(current, counts)
                current, counts = k, np.zeros(_SLICE_CELLS, np.uint8)
            cells = np.cumsum(np.frombuffer(pa.decompress(blob, 4 * n, codec="zstd"), np.uint32), dtype=np.int64)
            again = np.r_[False, cells[1:] == cells[:-1]]
            counts[cells[~again]] += 1
            counts[cells[again]] += 1
            np.minimum(counts, 2, out=counts)
    if current is not None:
        yield done(current, counts)


def repeated_cells(texts: DataFrame, width: int, size: int = WINDOW_WORDS) -> np.ndarray:
    """Bitmap of the sketch cells that two or more anchors of the one-column ``texts`` reached."""
    parts = texts.mapInArrow(_count_anchors(width, size), "slice int, n int, cells binary")
    merged = parts.repartition("slice").sortWithinPartitions("slice").mapInArrow(_merge_counts, "slice int, bits binary")
    bitmap = np.zeros((2 * width // _SLICE_CELLS + 1) * (_SLICE_CELLS // 8), np.uint8)
    for row in merged.toLocalIterator():
        at = row["slice"] * (_SLICE_CELLS // 8)
        bitmap[at : at + _SLICE_CELLS // 8] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


_RUNS = "key long, doc long, at long, first int, n int, windows array<long>"


def _suspected_runs(bitmap, width: int, size: int):
    """Arrow function: (doc, at, text) to runs of windows that the sketch holds for repeated.

    ``windows`` is null in runs whose windows all stand earlier in the same slice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bitmap.value
        for batch in batches:
            ids, marks = (np.asarray(batch.column(i).fill_null(0)) for i in (0, 1))
            for row, _, data, offsets in text_slices(batch.column(2)):
                words = find_words(data, offsets)
                hashes, first = word_hashes(words), _window_starts(words, size)
                anchors = _window_anchors(hashes, first, size)[0]
                a, b = _cells(anchors, width)
                seen = lambda c: (bits[c >> np.uint64(3)] >> (c & np.uint64(7)).astype(np.uint8)) & 1
                kept = np.flatnonzero(seen(a) & seen(b))
                if not len(kept):
                    continue
                first, anchors = first[kept], anchors[kept]
                windows = window_hashes(hashes, size, 1)[first]
                begins = np.flatnonzero(np.r_[True, (np.diff(first) != 1) | (anchors[1:] != anchors[:-1]) | (np.diff(words.doc[first]) != 0)])
                within = np.arange(len(first)) - np.repeat(begins, np.diff(np.r_[begins, len(first)]))
                begins = np.flatnonzero(within % RUN_WINDOWS == 0)
                n = np.diff(np.r_[begins, len(first)])
                doc = row + words.doc[first[begins]]
                place = first[begins] - np.searchsorted(words.doc, words.doc[first[begins]])
                content = np.add.reduceat(mix(windows, 3) * (np.arange(len(first)) - np.repeat(begins, n) + 1).astype(np.uint64), begins)
                order = np.lexsort((place, marks[doc], ids[doc], n, content, anchors[begins]))
                same = np.r_[False, np.all([x[order][1:] == x[order][:-1] for x in (anchors[begins], content, n)], axis=0)]
                head = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
                later = np.empty(len(order), bool)
                later[order] = np.any([x[order] != x[order][head] for x in (ids[doc], marks[doc], place)], axis=0)
                inner = np.repeat(~later, n)
                sizes = np.where(later, 0, n)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.array(windows[inner].view(np.int64)), mask=pa.array(later)
                )
                key = np.where(later, mix(content + doc.astype(np.uint64), 4), anchors[begins])
                columns = [pa.array(key.view(np.int64)), pa.array(ids[doc]), pa.array(marks[doc]), pa.array(place.astype(np.int32)), pa.array(n.astype(np.int32)), lists]
                yield pa.RecordBatch.from_arrays(columns, ["key", "doc", "at", "first", "n", "windows"])

    return run


def repeated_windows(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(doc, at, first, mask): windows that start earlier elsewhere.

    ``docs`` has doc (its number), at (a hash telling apart texts of one number)
    and text. Bit i of ``mask`` stands for the window at word ``first + i``.
    """
    spark = docs.sparkSession
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    width = int(min(max(n_bytes * CELLS_PER_BYTE, 1 << 16), MAX_CELLS)) // 2
    bitmap = spark.sparkContext.broadcast(repeated_cells(docs.select("text"), width, size))
    runs = docs.select("doc", "at", "text").mapInArrow(_suspected_runs(bitmap, width, size), _RUNS).repartition("key")
    each = runs.select("key", "doc", "at", "first", "n", F.posexplode_outer("windows").alias("i", "window"))
    order = Window.partitionBy("key", "window").orderBy(F.struct("doc", "at", F.col("first") + F.col("i")))
    judged = each.select(
        "key", "doc", "at", "first",
        F.when(F.col("window").isNull(), F.expr("(1L << n) - 1"))
        .when(F.rank().over(order) > 1, F.expr("1L << i"))
        .otherwise(F.lit(0)).alias("bit"),
    )
    return judged.groupBy("key", "doc", "at", "first").agg(F.bit_or("bit").alias("mask")).where("mask != 0").drop("key")


def _cut(size: int, text_at: int, marks_at: int):
    """Arrow function: add n_words, n_removed and kept_text, drop the marks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            marks = batch.column(marks_at)
            for i, text in enumerate(batch.column(text_at).cast(pa.large_binary())):
                words = (text.as_py() or b"").split()
                totals.append(len(words))
                gone = 0
                if marks[i].is_valid:
                    own = marks[i].values
                    first, mask = (np.asarray(own.field(k)).astype(np.int64) for k in (0, 1))
                    starts = np.concatenate([first[(mask >> b) & 1 == 1] + b for b in range(int(mask.max()).bit_length())])
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + size, -1)
                    stays = np.cumsum(change[:-1]) == 0
                    gone = int(len(words) - stays.sum())
                    words = [words[k] for k in np.flatnonzero(stays)]
                removed.append(gone)
                kept.append(b" ".join(words))
            columns = [c for k, c in enumerate(batch.columns) if k != marks_at]
            names = [c for k, c in enumerate(batch.schema.names) if k != marks_at]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                [*names, "n_words", "n_removed", "kept_text"],
            )

    return run


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW_WORDS
) -> DataFrame:
    """``docs`` with n_words, n_removed and kept_text, the remaining words joined by one space.

    Earlier means a smaller ``id_col`` or, in one document, an earlier word. All
    windows are judged on the texts as given. Odd rows: a null text has no words
    and an empty kept_text; a null id counts as 0; texts that share an id are
    told apart and ordered by a hash; fully equal rows are one document and keep
    the same words. Windows are compared by two 64-bit hashes. Input columns
    named like an added one are replaced. ``id_col`` holds whole numbers.
    """
    if not 1 <= size <= 60:
        raise ValueError("size must lie between 1 and 60 words")
    plain = docs.drop(*(c for c in ("n_words", "n_removed", "kept_text") if c not in (id_col, text_col)))
    own_doc, own_at, own_marks = unused(plain, "doc_number", "text_hash", "marks")
    number = F.coalesce(F.col(id_col).cast("long"), F.lit(0))
    # 31 bits of the text's hash: with the id they name one text.
    place = F.coalesce(F.expr(f"xxhash64(`{text_col}`) & 2147483647"), F.lit(0))
    marks = (
        repeated_windows(plain.select(number.alias("doc"), place.alias("at"), F.col(text_col).alias("text")), size)
        .groupBy(F.col("doc").alias(own_doc), F.col("at").alias(own_at))
        .agg(F.collect_list(F.struct("first", "mask")).alias(own_marks))
    )
    joined = plain.select("*", number.alias(own_doc), place.alias(own_at)).join(marks, [own_doc, own_at], "left").drop(own_doc, own_at)
    schema = T.StructType(
        [f for f in joined.schema if f.name != own_marks]
        + [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())]
    )
    return joined.mapInArrow(_cut(size, joined.columns.index(text_col), joined.columns.index(own_marks)), schema)
