"""Fingerprints against plain Python sets and strings; shards against their limit."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from viewstar.llm.shards import assign_shards
from viewstar.llm.sketches import FRACTION, as_text, compare_with_next, containment, sketch


def test_edited_texts_and_likeness(spark):
    rng = random.Random(6)
    rows = [(d * 3, " ".join(rng.choice(["é", "wörd", "a", "\n"]) + str(rng.randrange(999)) for _ in range(rng.choice([0, 1, 3, 400])))) for d in range(60)]
    rows[10] = (30, rows[11][1])
    rows[20] = (60, None)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: r for r in compare_with_next(df).collect()}
    assert len(got) == 60
    for k, (d, text) in enumerate(rows):
        text, after = text or "", rows[(k + 1) % 60][1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        r = got[d]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r["near_next"] <= 1 and 0 <= r["near_edited"] <= 1
        if len(text) > 2000:
            assert 0.25 < r["near_edited"] < 0.75 and (r["near_next"] < 0.1 or text == after)
    assert got[30]["near_next"] == 1 and got[30]["fingerprint"] == got[33]["fingerprint"]


def test_sketch_keeps_the_hashes_below_the_fraction(spark):
    words = [f"w{i}" for i in range(4000)]
    df = spark.createDataFrame([(" ".join(words), " ".join(words[:1000])), ("a b", None), ("", " \n")], "a string, b string")
    rows = df.select(sketch("a").alias("a"), sketch("b").alias("b"), sketch("a", fraction=1.0).alias("every")).withColumn("c", containment("b", "a")).withColumn("t", as_text("a")).collect()
    long = rows[0]
    assert set(long["a"]) == {h for h in long["every"] if h < 2**32 * FRACTION} and long["a"] == sorted(long["a"])
    assert len(long["every"]) == 3996 and long["c"] == 1.0 and len(long["t"]) == 8 * len(long["a"])
    assert len(rows[1]["a"]) == 1 and rows[1]["b"] == [] and rows[2]["a"] == [] and rows[2]["c"] == 1.0


def test_short_texts_are_found_in_longer_ones(spark):
    rng = random.Random(12)
    rows = []
    for k in range(60):
        words = [f"w{rng.randrange(99999)}" for _ in range(300)]
        rows += [(2 * k, " ".join(words[100:108])), (2 * k + 1, " ".join(words))]
    got = {r["doc_id"]: r for r in compare_with_next(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {got[2 * k]["near_next"] for k in range(60)} == {1.0}
    bound = int(2**32 * FRACTION)
    lone = [k for k in range(60) if int(got[2 * k]["fingerprint"][:8], 16) >= bound]
    assert len(lone) > 10 and all(len(got[2 * k]["fingerprint"]) == 8 for k in lone)

    def shingles(text):
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}

    for k in lone:
        text, after = rows[2 * k][1], rows[2 * k + 1][1]
        half = len(text) // 2
        own = shingles(text)
        want = len(own & shingles(text[: len(text) - half] + after[:half])) / len(own)
        assert got[2 * k]["near_edited"] == pytest.approx(want)


def test_repeated_and_null_ids_and_small_tables(spark):
    rows = [(1, "one text"), (1, "one text"), (1, "another"), (2, "b"), (None, "c"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert compare_with_next(df).count() == 6
    assert compare_with_next(df.where("doc_id = 2")).first()["near_next"] == 1.0
    assert compare_with_next(df.limit(0)).count() == 0


@pytest.mark.parametrize("limit", [500, 4000, 10**9])
def test_every_shard_fits_and_holds_its_rows(spark, limit):
    rng = random.Random(8)
    rows = [(d, "é" * int(rng.paretovariate(1.1) * 10), 1) for d in range(700)] + [(5000, "x" * 9000, 1), (None, None, 2), (None, "n", 2)]
    rows += [(77, "same id " + str(k), 3) for k in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(3)
    out = assign_shards(df, max_bytes=limit)
    assert out.count() == len(rows) and out.columns == ["doc_id", "text", "n_bytes", "shard", "shard_bytes", "shard_rows"]
    shards = out.groupBy("shard").agg(F.sum("n_bytes").alias("b"), F.count("*").alias("n"), F.max("shard_bytes").alias("sb"), F.max("shard_rows").alias("sn")).collect()
    assert all((r["b"], r["n"]) == (r["sb"], r["sn"]) and (r["b"] <= limit or r["n"] == 1) for r in shards)
    names = sorted(r["shard"] for r in shards)
    assert names == ["all"] if limit == 10**9 else not any(b.startswith(a) for a, b in zip(names, names[1:]))


def test_equal_rows_are_dealt_by_number_and_empty_tables_pass(spark):
    df = spark.createDataFrame([(1, "x" * 100)] * 9 + [(2, "y"), (3, "z" * 300), (3, "z" * 300)], "doc_id long, text string")
    for parts in (1, 4):
        out = assign_shards(df.repartition(parts), max_bytes=200)
        sizes = sorted(tuple(r) for r in out.where("doc_id = 1").groupBy("shard").agg(F.sum("n_bytes"), F.max("shard_bytes"), F.count("*"), F.max("shard_rows")).drop("shard").collect())
        assert sizes == [(100, 100, 1, 1)] + [(200, 200, 2, 2)] * 4
        assert out.where("doc_id = 3").select("shard").distinct().count() == 2
    assert assign_shards(df.limit(0)).count() == 0
