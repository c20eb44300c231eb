"""Passage removal against a plain dictionary of all windows."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from viewstar.llm import repeated_passages as rp
from viewstar.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, size):
    """{doc_id: kept text} for rows of (doc_id, text) with distinct ids."""
    texts = {d: WORD.findall(t or "") for d, t in rows}
    first = {}
    for d in sorted(texts):
        for i in range(len(texts[d]) - size + 1):
            first.setdefault(tuple(texts[d][i : i + size]), (d, i))
    out = {}
    for d, words in texts.items():
        gone = set()
        for i in range(len(words) - size + 1):
            if first[tuple(words[i : i + size])] != (d, i):
                gone.update(range(i, i + size))
        out[d] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def result(df):
    return {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in df.collect()}


@pytest.mark.parametrize("size", [3, 20])
def test_matches_dictionary_of_windows(spark, size):
    # Made-up words; passages of all lengths are copied between and within texts.
    rng = random.Random(size)
    passages = [[f"w{rng.randrange(40)}" for _ in range(rng.randrange(1, 90))] for _ in range(12)]
    rows = []
    for d in range(150):
        words = []
        for _ in range(rng.randrange(0, 7)):
            words += rng.choice(passages) if rng.random() < 0.6 else [f"é{rng.randrange(10**6)}"]
        rows.append((d * 3 - 40, rng.choice([" ", "\n", "\t  "]).join(words)))
    rows.append((1000, "again " * 150))
    rows.append((1001, "other " + "again " * 200))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert result(remove_repeated_passages(df, size=size)) == expected(rows, size)


def test_merged_sketches_hold_every_repeated_anchor_in_each_slice():
    # More cells than one slice holds, and the parts of two tasks.
    width = rp._SLICE_CELLS * 3 // 2
    texts = [" ".join(f"{task % 2 * k % 3000}" for k in range(5000)) for task in (1, 3)]
    parts = [b for t in texts for b in rp._count_anchors(width, 4)(iter([pa.record_batch([pa.array([t])], ["text"])]))]
    parts.sort(key=lambda b: b.column(0)[0].as_py())
    assert len({b.column(0)[0].as_py() for b in parts}) == 3
    merged = {r["slice"]: np.frombuffer(r["bits"], np.uint8) for b in rp._merge_counts(iter(parts)) for r in b.to_pylist()}
    data = np.frombuffer(texts[0].encode(), np.uint8)
    words = rp.find_words(data, np.array([0, len(data)]))
    for row in rp._cells(rp._window_anchors(rp.word_hashes(words), rp._window_starts(words, 4), 4)[0], width):
        cells = row.astype(np.int64)
        assert all(merged[c // rp._SLICE_CELLS][c % rp._SLICE_CELLS // 8] >> (c % 8) & 1 for c in cells.tolist())


@pytest.mark.parametrize("size", [3, 8, 9, 20])
def test_equal_windows_count_their_anchor_at_each_place(size):
    # Made-up words, with stretches that repeat themselves.
    rng = random.Random(size)
    texts = [" ".join(rng.choice(["a", "a b", f"c{rng.randrange(5)}", "a a a"]) for _ in range(rng.randrange(300))) for _ in range(20)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    words = rp.find_words(data, np.cumsum([0, *map(len, texts)]))
    hashes, first = rp.word_hashes(words), rp._window_starts(words, size)
    own, places = rp._window_anchors(hashes, first, size)
    windows = rp.window_hashes(hashes, size, 1)[first]
    counts = collections.Counter(places.tolist())
    for window, n in collections.Counter(windows.tolist()).items():
        anchors = set(own[windows == window].tolist())
        assert len(anchors) == 1 and counts[anchors.pop()] >= n


def test_a_crowded_sketch_changes_no_result(spark, monkeypatch):
    # Made-up words; with so few cells almost every window reaches the exact pass.
    rng = random.Random(5)
    shared = " ".join(f"s{k}" for k in range(40))
    rows = [(d, " ".join(f"w{rng.randrange(10**6)}" for _ in range(400)) + f" {shared if d % 3 else ''}") for d in range(60)]
    monkeypatch.setattr(rp, "MAX_CELLS", 1 << 8)
    assert result(remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))) == expected(rows, 20)


def test_odd_rows(spark):
    text = " ".join(f"t{i}" for i in range(30))
    rows = [(1, text, 7), (1, text, 7), (2, None, 8), (3, "", 9), (4, " \n ", 1), (None, text, 5), (5, "x " * 50, 2), (6, "a b", 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    got = sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in remove_repeated_passages(df).collect())
    # The null id counts as 0 and so stands first; equal rows share their fate.
    assert got == [(0, 30, 0), (1, 30, 30), (1, 30, 30), (2, 0, 0), (3, 0, 0), (4, 0, 0), (5, 50, 49), (6, 2, 0)]


def test_texts_that_share_an_id_are_judged_apart(spark):
    passage = " ".join(f"p{i}" for i in range(25))
    rows = [(1, "one two " + passage), (1, passage + " three"), (2, passage)]
    kept = [r["kept_text"] for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sum(k.count("p0 ") for k in kept) == 1 and "" in kept


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, extra int")
    out = remove_repeated_passages(df)
    assert out.count() == 0 and out.columns == ["doc_id", "text", "extra", "n_words", "n_removed", "kept_text"]
