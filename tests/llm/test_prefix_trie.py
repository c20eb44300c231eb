"""The trie of conversation prefixes against one built node by node."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from viewstar.llm.prefix_trie import MessageQueue, prefix_trie


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below = [totals[c] for c in children[node]]
        totals[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    out = []
    for node, own in members.items():
        ends = ",".join(map(str, sorted(c for c in own if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(own), len(node), parent, len(own), len(children[node]), *totals[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def found(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_trie_matches_one_built_node_by_node(spark):
    # Made-up turns; most conversations share their opening, and one is long and repeated.
    rng = random.Random(4)
    turn = lambda d: (rng.choice(["user", "assistant", ""]) if d > 1 else "system", rng.choice(["", "Héllo", "b", "c" * 40][: 1 + d]))
    conversations = {c: [turn(d) for d in range(rng.randrange(0, 9))] for c in rng.sample(range(-50, 5000), 600)}
    conversations |= {9001: [turn(5) for _ in range(700)]}
    conversations[9002] = conversations[9001][:650]
    rows = [(c, k or None, r or None, t or None, "x") for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    df = spark.createDataFrame([*rows, (None, 1, "user", "nobody", "x")], "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    want = plain_trie(conversations)
    assert found(prefix_trie(df.repartition(7), ids)) == want
    assert found(prefix_trie(df.repartition(7), ids, shard_conversations=2, queue_length=3)) == want
    with_turns = {c: t for c, t in conversations.items() if t}
    assert found(prefix_trie(df)) == plain_trie(with_turns)


def test_empty_and_repeated_turns(spark):
    df = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a")], "conv_id long, turn int, role string, text string")
    turn = ("user", "a")
    assert found(prefix_trie(df)) == plain_trie({1: [turn, turn], 2: [turn]})
    assert prefix_trie(df.limit(0)).count() == 0
    assert found(prefix_trie(df.limit(0), df)) == plain_trie({1: [], 2: []})


def test_queue_keeps_its_order_when_it_spills():
    rng = random.Random(1)
    messages = [(rng.randrange(50), k) for k in range(2000)]
    queue = MessageQueue(length=60)
    for m in messages:
        queue.send(m)
    assert [sorted(queue.receive((k,))) for k in range(50)] == [sorted(m for m in messages if m[0] == k) for k in range(50)]
