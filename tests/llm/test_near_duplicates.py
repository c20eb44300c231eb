"""SimHash groups against all pairs compared by hand."""

from __future__ import annotations

import random

import pytest
import xxhash

from viewstar.llm import near_duplicates as nd
from viewstar.llm.queries import pack_sequences


def plain_simhash(text, k=4):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    """{id: least id reachable} by comparing every pair."""
    ids = sorted(prints)
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= distance and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_fingerprints_and_groups_match_all_pairs(spark):
    rng = random.Random(3)
    rows = [(0, None), (1, ""), (2, "Hello  WORLD"), (3, "hello world"), (4, "ÀB c d e"), (5, "àb c d e")]
    for d in range(6, 80):
        words = [f"w{rng.randrange(9999)}" for _ in range(300)]
        rows.append((d * 2, " ".join(words)))
        if d % 3 == 0:
            words[rng.randrange(300)] = "changed"
            rows.append((d * 2 + 1, "\n".join(words)))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in nd.near_duplicate_groups(df).collect()}
    prints = {d: plain_simhash(t) for d, t in rows}
    groups = plain_groups(prints, 4)
    assert got == {d: (f"{prints[d]:016x}", groups[d]) for d in prints}
    assert any(groups[d] != d for d in groups if d > 5)


@pytest.mark.parametrize("tree_size", [8, 4096])
def test_links_join_what_all_pairs_join(spark, tree_size):
    # Chains of fingerprints a few bits apart, more per shared block than one small tree holds.
    rng = random.Random(5)
    values = set()
    for _ in range(20):
        value = rng.getrandbits(64)
        for _ in range(12):
            values.add(value)
            for _ in range(rng.randrange(1, 7)):
                value ^= 1 << rng.randrange(64)
    signed = [v - ((v >> 63) << 64) for v in values]
    found = nd.links(spark.createDataFrame([(v,) for v in signed], "bits long"), 4, tree_size).collect()
    parent = {v: v for v in signed}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in found:
        parent[root(a)] = root(b)
        assert ((a ^ b) & (2**64 - 1)).bit_count() <= 4
    want = plain_groups({v: v & (2**64 - 1) for v in signed}, 4)
    assert len({root(v) for v in signed}) == len(set(want.values()))


def test_frequent_bits_get_the_same_answer_as_rare_ones(spark, monkeypatch):
    monkeypatch.setattr(nd, "LARGE_GROUP", 3)
    prints = spark.createDataFrame([(k, k % 4 if k < 40 else k) for k in range(50)], "id long, bits long")
    found = spark.createDataFrame([(0, 7), (1, 8), (41, 9)], "bits long, label long")
    got = {(r["id"], r["label"]) for r in nd._join_bits(prints, prints, found).collect()}
    assert got == {(k, {0: 7, 1: 8}.get(k % 4) if k < 40 else {41: 9}.get(k)) for k in range(50)}


def test_every_pair_within_the_distance_shares_a_choice():
    rng = random.Random(1)
    for n in (10, 10**7, 10**10):
        masks = nd._block_choices(n, 4)
        for _ in range(300):
            difference = sum(1 << b for b in rng.sample(range(64), 4))
            assert any(difference & m == 0 for m in masks)


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    rng = random.Random(7)
    rows = []
    for d in range(40):
        words = [f"w{rng.randrange(9999)}" for _ in range(300)]
        rows += [(2 * d, " ".join(words), f"s{2 * d}"), (2 * d + 1, " ".join([*words[:-1], "changed"]), f"s{2 * d + 1}")]
    rows += [(None, rows[0][1], None), (0, rows[2][1], None), rows[5], rows[5]]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    groups = nd.with_near_groups(df).collect()
    by_text = {r["text"]: r["near_group"] for r in groups}
    assert len(groups) == len(rows) and all(by_text[r["text"]] == r["near_group"] for r in groups)
    df.where("doc_id is not null").dropDuplicates(["doc_id"]).write.parquet(str(tmp_path / "documents.parquet"))
    found = pack_sequences(spark, str(tmp_path)).collect()
    assert sum(len(r["doc_ids"]) for r in found) == 80 and max(len(r["doc_ids"]) for r in found) > 1
    near = {d: by_text[t] for d, t, _ in rows[:80]}
    linked = sum(near[2 * d] == near[2 * d + 1] for d in range(40))
    assert linked > 20 and all(len({near[d] for d in r["doc_ids"]}) == len(r["doc_ids"]) for r in found)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(400))
    lone = [f"{w} " * 3 + f"{w}{w}" for w in ("one", "other", "third", "fourth")]
    rows = [(5, text), (3, text), (9, text + " tail"), (None, text), (3, text), (3, lone[0]), (9, lone[1]), (None, lone[2]), (None, lone[2]), (8, lone[3]), (8, lone[3])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n string").repartition(3)
    kept = nd.drop_near_duplicates(df)
    want = [(3, text), (3, lone[0]), (9, lone[1]), (None, lone[2]), (8, lone[3])]
    assert kept.columns == df.columns
    assert sorted((tuple(r[:2]) for r in kept.collect()), key=str) == sorted(want, key=str)
    assert nd.drop_near_duplicates(df.limit(0)).count() == 0
    assert nd.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
