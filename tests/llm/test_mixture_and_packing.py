"""Mixing targets against a plain water-filling loop; packing as an exact round trip."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from viewstar.llm.mixture import mix_sources, source_targets, take_copies
from viewstar.llm.packing import best_fit, pack_documents


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """{source: target} by raising one common level until nothing is left to share."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    full = set()
    while True:
        open_ = [s for s in order if s not in full]
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        level = left / sum(weight[s] for s in open_) if open_ else 0
        new = {s for s in open_ if weight[s] * level >= most * sizes[s]}
        if not new:
            return {s: most * sizes[s] if s in full else weight[s] * level for s in order}
        full |= new


@pytest.mark.parametrize("seed", range(3))
def test_targets_match_plain_loop(spark, seed):
    rng = random.Random(seed)
    sizes = {f"s{k}": rng.choice([0, 10, 500, 90_000]) for k in range(9)} | {None: 700, "é": 40, "": 3}
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_targets(df).collect()}
    assert got == pytest.approx(plain_targets(sizes))


def test_mix_comes_near_its_targets_and_repeats(spark):
    rows = [(d, "w " * (20 + d % 50), None if d % 7 == 0 else "abc"[d % 3] if d % 2 else "a", d) for d in range(20_000)]
    df = spark.createDataFrame([*rows, rows[1], (None, None, "a", 1)], "doc_id long, text string, source string, size int")
    mixed = mix_sources(df)
    got = mixed.select("source", "size", "target", "copies").collect()
    assert len(got) == 20_002 and {r["copies"] for r in got} <= {0, 1, 2}
    for source, target in {(r["source"], r["target"]) for r in got}:
        assert sum(r["size"] * r["copies"] for r in got if r["source"] == source) == pytest.approx(target, rel=0.05)
    again = mix_sources(df.repartition(7)).groupBy("doc_id").sum("copies").collect()
    assert dict(map(tuple, again)) == dict(map(tuple, mixed.groupBy("doc_id").sum("copies").collect()))
    assert take_copies(mixed).count() == sum(r["copies"] for r in got)
    assert mix_sources(df.limit(0)).count() == 0


def test_small_sources_come_near_their_targets(spark):
    rng = random.Random(3)
    rows = [(d, "w " * rng.randrange(400), f"s{d % 12}") for d in range(12 * 50)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    got = mixed.selectExpr("source", "size * copies AS taken", "target").groupBy("source").agg({"taken": "sum", "target": "max"}).collect()
    assert len(got) == 12 and all(r["sum(taken)"] == pytest.approx(r["max(target)"], rel=0.05) for r in got)


def test_best_fit_takes_the_tightest_bin_without_a_conflict():
    # 60 and 50 open two bins; 40 fits the first exactly but shares its source bit.
    assert best_fit([(60, 1, 0), (50, 2, 0), (40, 1, 0)], 100) == [[0], [1, 2]]
    assert best_fit([(60, 1, 0), (50, 2, 0), (40, 4, 0)], 100) == [[0, 2], [1]]
    assert best_fit([(10, 0, 1), (10, 0, 1)], 100) == [[0], [1]]


def test_best_fit_matches_a_plain_search():
    rng = random.Random(9)
    pieces = [(rng.randrange(1, 90), rng.choice([0, 1, 1, 1, 2, 4, 8]), rng.choice([0, 0, 1, 2, 4])) for _ in range(500)]
    rooms = []
    for length, source, cluster in sorted(pieces, key=lambda p: -p[0]):
        fitting = [b for b in rooms if b[0] >= length and not b[1] & source and not b[2] & cluster]
        own = min(fitting, key=lambda b: b[0], default=None)
        if own is None:
            rooms.append(own := [100, 0, 0])
        own[0], own[1], own[2] = own[0] - length, own[1] | source, own[2] | cluster
    found = best_fit(pieces, 100)
    assert sorted(k for own in found for k in own) == list(range(500))
    for own in found:
        assert sum(pieces[k][0] for k in own) <= 100
        for bit in (1, 2):
            held = [pieces[k][bit] for k in own if pieces[k][bit]]
            assert len(held) == len(set(held))
    assert abs(len(found) - len(rooms)) <= 0.02 * len(rooms)


def test_a_frequent_source_never_repeats_in_a_sequence(spark):
    rows = [(d, f"d{d} " * 10, "often" if d % 3 == 0 else f"s{d % 40}") for d in range(3000)]
    found = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(2), capacity=200).collect()
    source = {d: s for d, _, s in rows}
    assert sum(len(r["doc_ids"]) for r in found) == 3000
    assert all(len({source[d] for d in r["doc_ids"]}) == len(r["doc_ids"]) for r in found)


def test_sequences_hold_every_word_once_and_part_copies(spark):
    rng = random.Random(4)
    rows = [(d, " \n".join(f"d{d}w{i}é" for i in range(rng.choice([0, 1, 7, 30, 64, 65, 500]))), rng.choice("aaaab") if d % 5 else None) for d in range(300)]
    rows += [(1000 + k, "the same text again", "c") for k in range(20)] + [(2000, None, "a"), (None, "no id", "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    found = pack_documents(df, capacity=64, window=2000).collect()
    words = {d: (t or "").split() for d, t, _ in rows}
    seen = Counter()
    for r in found:
        assert r["n_words"] == sum(r["word_counts"]) <= 64
        parts = [words[d][a : a + n] for d, a, n in zip(r["doc_ids"], r["first_words"], r["word_counts"])]
        assert r["text"].split() == [w for p in parts for w in p]
        assert sum(1000 <= (d or 0) < 2000 for d in r["doc_ids"]) <= 1
        seen.update((d, i) for d, a, n in zip(r["doc_ids"], r["first_words"], r["word_counts"]) for i in range(a, a + n))
    assert set(seen.values()) == {1} and len(seen) == sum(map(len, words.values()))
    assert len({r["sequence_id"] for r in found}) == len(found)
    assert pack_documents(df.limit(0)).count() == 0
