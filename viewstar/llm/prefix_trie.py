"""Trie of the prefixes that conversations share, with totals for every subtree.

Training on conversations turn by turn computes shared openings again and again;
the trie tells how much a cache of prefixes would save below any of them.

1. Turns are sorted by conversation and place, across tasks, and running hashes
   name every prefix. A long conversation may span many tasks: each starts from
   the state in which the one before it ended.
2. Equal prefixes are one node. Nodes with many conversations are few; every
   subtree that hangs below them is a shard of bounded breadth.
3. Totals go up by time-forward processing. A shard's nodes are sorted by reverse
   level order, so a node is met after all its children. Each sends its totals to
   its parent through a priority queue ordered like the nodes, which spills to
   disk when it grows.
4. The totals of the shards' roots are added up per parent, and the same process
   runs once more over the few nodes above the shards.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstar.llm.words import powers
from viewstar.session import reliable_checkpoint

# A prefix of more conversations than this, or than this share of all turns, lies above the shards.
SHARD_CONVERSATIONS = 64
MAX_TOP_NODES = 100_000
# Messages that a queue keeps in memory before it writes them to disk.
QUEUE_LENGTH = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ALL = (1 << 64) - 1
_KEY = ["depth", "a", "b"]
_CHUNK_IDS = 10_000


def _last_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: a task's sorted turns to one row on its last conversation: its turns and hashes so far."""
    first = last = None
    n, sums = 0, [0, 0]
    for batch in batches:
        conv, *hashes = (np.asarray(c) for c in batch.columns)
        if not len(conv):
            continue
        first = int(conv[0]) if first is None else first
        own = int(np.searchsorted(conv, conv[-1]))
        if own or int(conv[-1]) != last:
            n, sums = 0, [0, 0]
        last = int(conv[-1])
        factors = powers(_STEP, len(conv) - own)
        shift = pow(int(_STEP), n, 1 << 64)
        sums = [(s + int((h[own:].view(np.uint64) * factors).sum()) * shift) & _ALL for s, h in zip(sums, hashes)]
        n += len(conv) - own
    if first is not None:
        row = [TaskContext.get().partitionId(), first != last, last, n, *(s.to_bytes(8, "little") for s in sums)]
        yield pa.RecordBatch.from_pydict({k: [v] for k, v in zip(("part", "fresh", "conv", "n", "a", "b"), row)})


def _prefixes(states: dict[int, tuple[int, int, int, int]]):
    """Arrow function: sorted turns to their place in the conversation and the hashes up to and before them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, n, *sums = states.get(TaskContext.get().partitionId(), (None, 0, 0, 0))
        for batch in batches:
            conv, a, b, n_bytes = (np.asarray(c) for c in batch.columns)
            if not len(conv):
                continue
            starts = np.r_[0, np.flatnonzero(np.diff(conv)) + 1]
            runs = np.diff(np.r_[starts, len(conv)])
            place = np.arange(len(conv)) - np.repeat(starts, runs)
            factors = powers(_STEP, int(runs.max()))[place]
            if int(conv[0]) == last:
                factors[: runs[0]] *= np.uint64(pow(int(_STEP), n, 1 << 64))
                place[: runs[0]] += n
            else:
                sums = [0, 0]
            columns = []
            for k, h in enumerate((a, b)):
                terms = h.view(np.uint64) * factors
                total = np.cumsum(terms)
                total -= np.repeat(total[starts] - terms[starts], runs)
                total[: runs[0]] += np.uint64(sums[k])
                sums[k] = int(total[-1])
                columns += [total.view(np.int64), (total - terms).view(np.int64)]
            last, n = int(conv[-1]), int(place[-1]) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (conv, place + 1, columns[0], columns[2], columns[1], columns[3], n_bytes)],
                ["conv", "depth", "a", "b", "parent_a", "parent_b", "n_bytes"],
            )

    return run


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """(conv, depth, a, b, parent_a, parent_b, n_bytes) per turn of (conv, turn, role, text); a and b name the prefix."""
    order = ["conv", "turn", "a", "b"]
    hashed = turns.select(
        "conv", "turn", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b"),
        F.octet_length("text").cast("long").alias("n_bytes"),
    )
    ranged = reliable_checkpoint(hashed.repartitionByRange(*order).sortWithinPartitions(*order))
    rows = ranged.select("conv", "a", "b").mapInArrow(_last_states, "part long, fresh boolean, conv long, n long, a binary, b binary").collect()
    # One row per task: the state in which each hands over to the next.
    states, state, at = {}, (None, 0, 0, 0), 0
    for r in sorted(rows, key=lambda r: r["part"]):
        states.update({part: state for part in range(at, r["part"] + 1)})
        at = r["part"] + 1
        own = r["n"], *(int.from_bytes(r[k], "little") for k in "ab")
        if not r["fresh"] and r["conv"] == state[0]:
            shift = pow(int(_STEP), state[1], 1 << 64)
            own = state[1] + own[0], *((s + x * shift) & _ALL for s, x in zip(state[2:], own[1:]))
        state = r["conv"], *own
    schema = "conv long, depth long, a long, b long, parent_a long, parent_b long, n_bytes long"
    return ranged.select("conv", "a", "b", "n_bytes").mapInArrow(_prefixes(states), schema)


class MessageQueue:
    """Priority queue of tuples that writes sorted runs to temporary files when it holds too many."""

    def __init__(self, length: int = QUEUE_LENGTH) -> None:
        self.length = length
        self.held: list[tuple] = []
        # The least message of each run, with the run it came from.
        self.fronts: list[tuple[tuple, int]] = []
        self.runs: list[Iterator[tuple]] = []

    def send(self, message: tuple) -> None:
        heapq.heappush(self.held, message)
        if len(self.held) > self.length:
            self._spill()

    def _spill(self) -> None:
        file = tempfile.TemporaryFile()
        for part in batched(sorted(self.held), 4096):
            pickle.dump(part, file)
        file.seek(0)
        self.held = []

        def read() -> Iterator[tuple]:
            with file:
                while True:
                    try:
                        yield from pickle.load(file)
                    except EOFError:
                        return

        self.runs.append(read())
        self._advance(len(self.runs) - 1)

    def _advance(self, run: int) -> None:
        message = next(self.runs[run], None)
        if message is not None:
            heapq.heappush(self.fronts, (message, run))

    def receive(self, address: tuple) -> Iterator[tuple]:
        """Remove and return all messages that start with ``address``, the least in the queue."""
        n = len(address)
        while self.held and self.held[0][:n] == address:
            yield heapq.heappop(self.held)
        while self.fronts and self.fronts[0][0][:n] == address:
            message, run = heapq.heappop(self.fronts)
            self._advance(run)
            yield message


_TOTALS = "depth long, a long, b long, n_children long, n_leaves long, saved_tokens long"


def _send_up(length: int):
    """Arrow function: nodes in reverse level order, with what they have received so far, to their subtrees' totals."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue, shard = MessageQueue(length), None
        for batch in batches:
            out = []
            for own, depth, a, b, parent_a, parent_b, is_root, saved, children, leaves in zip(*(c.to_pylist() for c in batch.columns)):
                if own != shard:
                    queue, shard = MessageQueue(length), own
                for *_, n, below in queue.receive((-depth, a, b)):
                    children, leaves, saved = children + 1, leaves + n, saved + below
                leaves = leaves or 1
                out.append((depth, a, b, children, leaves, saved))
                if not is_root:
                    queue.send((1 - depth, parent_a, parent_b, leaves, saved))
            columns = zip(*out) if out else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [*_KEY, "n_children", "n_leaves", "saved_tokens"])

    return run


def _subtree_totals(nodes: DataFrame, length: int) -> DataFrame:
    """Totals of ``nodes``, already dealt out so that a shard lies in one task."""
    columns = ["shard", *_KEY, "parent_a", "parent_b", "is_root", "saved", "children", "leaves"]
    return nodes.select(*columns).sortWithinPartitions("shard", F.desc("depth"), "a", "b").mapInArrow(_send_up(length), _TOTALS)


def _id_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: sorted (depth, a, b, conv) to comma-joined ids, at most a few thousand to a row."""
    for batch in batches:
        depth, a, b, conv = (np.asarray(c) for c in batch.columns)
        new = np.r_[True, (np.diff(a) != 0) | (np.diff(b) != 0) | (np.diff(depth) != 0)] if len(conv) else np.zeros(0, bool)
        starts = np.flatnonzero(new)
        starts = np.unique(np.r_[starts, np.arange(0, len(conv), _CHUNK_IDS)])
        ids = [",".join(map(str, conv[i:j].tolist())) for i, j in zip(starts, np.r_[starts[1:], len(conv)])]
        yield pa.RecordBatch.from_arrays([*(pa.array(c[starts]) for c in (depth, a, b, conv)), pa.array(ids, pa.string())], [*_KEY, "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: sorted chunks to the SHA-256 of each node's whole list, which is never held in memory."""
    node, digest = None, None
    for batch in batches:
        out = []
        for *own, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if own != node:
                if node:
                    out.append((*node, digest.hexdigest()))
                node, digest = own, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        yield _named(out)
    if node:
        yield _named([(*node, digest.hexdigest())])


def _named(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * 4
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], [*_KEY, "ends_sha256"])


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    shard_conversations: int = SHARD_CONVERSATIONS,
    queue_length: int = QUEUE_LENGTH,
) -> DataFrame:
    """One row per distinct prefix of the conversations, the empty one (depth 0) included.

    A node is named by conv_id, the least conversation that starts with it, and
    depth, its turns; parent_conv_id names its parent one level up. n_convs counts
    the conversations that start with it, n_children and n_leaves the nodes right
    below it and those of its subtree without children. saved_tokens adds up, over
    the subtree, the bytes of each node's last text that conversations after the
    first repeat. ends_sha256 digests the comma-joined ids of the conversations
    that end there.

    ``conversations`` may list further ids, which count as conversations without
    turns. Turns are ordered by ``turn_col``, null first; those with an equal
    number by a hash of role and text. A null role or text counts as empty, turns
    without a conversation are passed over, repeated rows are turns of their own,
    and without any conversation the trie is empty.
    """
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    plain = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), blank(role_col).alias("role"), blank(text_col).alias("text")
    )
    rows = reliable_checkpoint(turn_prefixes(plain))
    nodes = rows.groupBy(*_KEY).agg(
        F.min("conv").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("parent_a").alias("parent_a"),
        F.min("parent_b").alias("parent_b"), F.min("n_bytes").alias("n_bytes"),
    )
    nodes = reliable_checkpoint(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("n_bytes")))
    # A level has fewer than turns / limit such nodes, so there are at most MAX_TOP_NODES.
    limit = max(shard_conversations, rows.count() // MAX_TOP_NODES)
    ids = rows.select("conv").distinct()
    if conversations is not None:
        ids = ids.union(conversations.select(F.col(conv_col).cast("long")).dropna()).distinct()
    zero = F.lit(0).cast("long")
    root = ids.agg(F.min("conv").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        *(zero.alias(c) for c in _KEY), "conv_id", "n_convs", *(zero.alias(c) for c in ("parent_a", "parent_b", "n_bytes", "saved"))
    )
    top = reliable_checkpoint(nodes.where(F.col("n_convs") > limit).unionByName(root))
    above = F.broadcast(top.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id")))
    parent = ["depth", "parent_a", "parent_b"]

    # Each conversation enters its shard at the first prefix that is not in the top, and ends at its last.
    key = F.struct(*_KEY)
    in_top = F.broadcast(top.select(*_KEY, F.lit(True).alias("in_top")))
    ways = rows.join(in_top, _KEY, "left").groupBy("conv").agg(F.min(F.when(F.col("in_top").isNull(), key)).alias("entry"), F.max(key).alias("end"))
    ways = reliable_checkpoint(ways)
    low = nodes.where(F.col("n_convs") <= limit).join(above, parent, "left").withColumn("is_root", F.col("parent_conv_id").isNotNull())
    low = low.join(ways.select(F.col("conv").alias("conv_id"), F.xxhash64("entry").alias("shard")), "conv_id")
    low = reliable_checkpoint(low.withColumns({"children": zero, "leaves": zero}))
    low_totals = reliable_checkpoint(_subtree_totals(low.repartition("shard"), queue_length))

    roots = low.where("is_root").select(*_KEY, "parent_a", "parent_b").join(low_totals, _KEY)
    arrived = roots.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("below")
    )
    waiting = top.join(arrived, _KEY, "left").withColumns(
        {"shard": zero, "is_root": F.col("depth") == 0, "saved": F.col("saved") + F.coalesce("below", zero), "children": F.coalesce("children", zero), "leaves": F.coalesce("leaves", zero)}
    )
    top_totals = _subtree_totals(waiting.repartition(1), queue_length)

    # A node below the top has few children, one in the top many: those find it by broadcast.
    named = low.where("is_root").select(*_KEY, "conv_id", "n_convs", "parent_conv_id")
    few = low.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    named = named.unionByName(low.where("not is_root").drop("parent_conv_id").join(few, parent).select(*_KEY, "conv_id", "n_convs", "parent_conv_id"))
    named = named.unionByName(top.join(above, parent, "left").select(*_KEY, "conv_id", "n_convs", "parent_conv_id"))

    ends = ids.join(ways, "conv", "left").select(*(F.coalesce(f"end.{c}", zero).alias(c) for c in _KEY), "conv")
    chunks = ends.repartitionByRange(*_KEY, "conv").sortWithinPartitions(*_KEY, "conv").mapInArrow(_id_chunks, "depth long, a long, b long, first long, ids string")
    digests = chunks.repartition(*_KEY).sortWithinPartitions(*_KEY, "first").mapInArrow(_digests, "depth long, a long, b long, ends_sha256 string")
    return (
        named.join(low_totals.unionByName(top_totals), _KEY)
        .join(digests, _KEY, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
