"""SimHash near-duplicates: fingerprints, links within a few bits, their groups.

Distinct fingerprints are searched with BK-trees, in which each child hangs on
its integer Hamming distance to its parent, so a search follows only edges
within the radius. One tree over a whole corpus would neither fit a task nor
prune well. Two fingerprints that differ in at most ``distance`` bits agree on
all but ``distance`` of any blocks their bits are cut into; each fingerprint is
therefore sent to one shard for every choice of agreeing blocks, and a linked
pair surely meets in one of them. A shard holds one tree of bounded size. Where
more fingerprints share the same blocks they are spread over several shards and
each of them visits all of those.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstar.llm.columns import unused
from viewstar.llm.words import text_slices
from viewstar.operators.graph import connected_components
from viewstar.session import reliable_checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TREE_SIZE = 4096
# Blocks are cut finer when more fingerprints than this would share a shard.
SHARD_TARGET = 256
# Groups of more fingerprints than this are joined by broadcast, this many at most.
LARGE_GROUP = 64
MAX_LARGE_GROUPS = 10_000


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text: a bit is set if it is set in over half the shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, 42)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.r_[0, ends[: len(words) - shingle_words]].tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a : b - 1], 42) for a, b in zip(starts, ends[shingle_words - 1 :].tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    counts = bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(counts * 2 > len(bits)).tobytes(), "big")


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, n, data, offsets in text_slices(batch.column(2)):
                raw = data.tobytes()
                prints = [simhash(raw[a:b], shingle_words) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                values = pa.array(np.array(prints, np.uint64).view(np.int64))
                yield pa.RecordBatch.from_arrays([*(batch.column(k).slice(row, n) for k in (0, 1)), values], ["id", "body", "bits"])

    return run


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, body, bits): a plain hash of every whole text and its SimHash, as signed longs."""
    rows = docs.select(F.col(id_col).cast("long"), F.xxhash64(text_col), text_col)
    return rows.mapInArrow(_fingerprints(shingle_words), "id long, body long, bits long")


class BKTree:
    """Integers by Hamming distance; ``within`` follows only edges that can hold a match."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while True:
            distance = (node[0] ^ value).bit_count()
            if distance not in node[1]:
                node[1][distance] = (value, {})
                return
            node = node[1][distance]

    def within(self, value: int, radius: int) -> list[int]:
        found, todo = [], [self.root] if self.root else []
        while todo:
            own, children = todo.pop()
            distance = (own ^ value).bit_count()
            if distance <= radius:
                found.append(own)
            if len(children) <= 2 * radius + 1:
                todo.extend(child for d, child in children.items() if -radius <= d - distance <= radius)
            else:
                todo.extend(children[d] for d in range(distance - radius, distance + radius + 1) if d in children)
        return found


def _shard_links(radius: int):
    """Arrow function: rows sorted by shard, its members first, to links that connect what is within ``radius``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree, parent = None, BKTree(), {}

        def root(x: int) -> int:
            while (up := parent.get(x, x)) != x:
                parent[x] = x = parent.get(up, up)
            return x

        for batch in batches:
            links = []
            for *own, visits, bits in zip(*(c.to_pylist() for c in batch.columns)):
                if own != shard:
                    shard, tree, parent = own, BKTree(), {}
                for other in tree.within(bits & 0xFFFFFFFFFFFFFFFF, radius):
                    other -= (other >> 63) << 64
                    a, b = root(bits), root(other)
                    if a != b:
                        parent[a] = b
                        links.append((bits, other))
                if not visits:
                    tree.add(bits & 0xFFFFFFFFFFFFFFFF)
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return run


def _block_choices(n: int, distance: int) -> list[int]:
    """Bit masks of which every two fingerprints within ``distance`` agree on one at least."""
    blocks = distance + 1
    while blocks < distance + 4 and n >> (64 * (blocks - distance) // blocks) > SHARD_TARGET:
        blocks += 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    cuts = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return [sum(choice) for choice in combinations(cuts, blocks - distance)]


def links(prints: DataFrame, distance: int = MAX_DISTANCE, tree_size: int = TREE_SIZE) -> DataFrame:
    """(a, b): links that join all distinct ``bits`` within ``distance`` into their groups.

    Links that would only close a circle inside a shard are left out.
    """
    distinct = reliable_checkpoint(prints.select("bits").distinct())
    masks = [m - ((m >> 63) << 64) for m in _block_choices(distinct.count(), distance)]
    choices = F.array(*(F.struct(F.lit(k).alias("choice"), F.col("bits").bitwiseAND(F.lit(m)).alias("shared")) for k, m in enumerate(masks)))
    members = distinct.select("bits", F.inline(choices))
    crowded = members.groupBy("choice", "shared").count().where(F.col("count") > tree_size)
    crowded = crowded.select("choice", "shared", F.ceil(F.col("count") / tree_size).cast("int").alias("shards"))
    spread = members.join(crowded, ["choice", "shared"], "left").withColumn("shards", F.coalesce("shards", F.lit(1)))
    own = F.pmod(F.xxhash64("bits"), F.col("shards")).cast("int")
    visits = (
        spread.withColumn("own", own)
        .select("choice", "shared", "own", "bits", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"))
        .select("choice", "shared", "shard", (F.col("shard") != F.col("own")).alias("visits"), "bits")
    )
    key = ["choice", "shared", "shard"]
    return visits.repartition(*key).sortWithinPartitions(*key, "visits", "bits").mapInArrow(_shard_links(distance), "a long, b long")


def _join_bits(rows: DataFrame, prints: DataFrame, found: DataFrame) -> DataFrame:
    """``rows`` with what ``found`` has for their ``bits``, else null.

    All copies of one text share their bits. Bits of many ``prints``, of which there
    are at most MAX_LARGE_GROUPS, are joined by broadcast, so no task gets them all.
    """
    limit = max(LARGE_GROUP, prints.count() // MAX_LARGE_GROUPS)
    frequent = prints.groupBy("bits").count().where(F.col("count") > limit).select("bits")
    frequent = reliable_checkpoint(frequent.join(found, "bits", "left"))
    rare = rows.join(F.broadcast(frequent.select("bits")), "bits", "left_anti")
    return rows.join(F.broadcast(frequent), "bits").unionByName(rare.join(found, "bits", "left"))


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_DISTANCE,
) -> DataFrame:
    """(id, fingerprint, component_id) per row: SimHash as hex and the least id reachable over links.

    Odd rows: a null or blank text has fingerprint zero and links like any
    other; equal rows get equal results; a null id takes part and gets its
    group's least non-null id, or null if there is none.
    """
    prints = reliable_checkpoint(fingerprints(docs, id_col, text_col, shingle_words))
    groups = connected_components(links(prints, distance), "a", "b").withColumnRenamed("v", "bits")
    least = prints.groupBy("bits").agg(F.min("id").alias("least")).join(groups, "bits", "left")
    least = reliable_checkpoint(least.withColumn("label", F.coalesce("label", "bits")))
    component = least.groupBy("label").agg(F.min("least").alias("component_id"), F.count(F.lit(1)).alias("n"))
    # At most MAX_LARGE_GROUPS groups are larger than the limit, so they can be broadcast; the rest have few rows a key.
    limit = max(LARGE_GROUP, least.count() // MAX_LARGE_GROUPS)
    large = F.broadcast(component.where(F.col("n") > limit))
    by_bits = least.join(large, "label").unionByName(least.join(large, "label", "left_anti").join(component.where(F.col("n") <= limit), "label"))
    by_bits = by_bits.select("bits", "component_id")
    return _join_bits(prints, prints, by_bits).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _row_groups(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """(id, body, label, n): the group of every distinct pair of id and text, and how many rows have it."""
    prints = reliable_checkpoint(fingerprints(docs, id_col, text_col, shingle_words))
    groups = connected_components(links(prints, distance), "a", "b").withColumnRenamed("v", "bits")
    rows = prints.groupBy("id", "body").agg(F.min("bits").alias("bits"), F.count(F.lit(1)).alias("n"))
    return _join_bits(rows, prints, groups).select("id", "body", F.coalesce("label", "bits").alias("label"), "n")


def _join_rows(docs: DataFrame, rows: DataFrame, id_col: str, text_col: str, names: dict[str, str]) -> DataFrame:
    """``docs`` with the columns ``names`` of the row of their id and text, renamed; others are left out."""
    (key,) = unused(docs, "row_key")
    pair = lambda i, b: F.xxhash64(F.coalesce(i, F.lit(0)), i.isNull(), b)
    keyed = docs.withColumns({key: pair(F.col(id_col).cast("long"), F.xxhash64(text_col))})
    wanted = rows.select(pair(F.col("id"), F.col("body")).alias(key), *(F.col(c).alias(name) for c, name in names.items()))
    return keyed.join(wanted, key).drop(key)


def with_near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with a column near_group, equal for near-duplicates and never null, also where ids repeat or are null.

    An input column of that name is replaced.
    """
    plain = docs.drop("near_group")
    return _join_rows(plain, _row_groups(plain, id_col, text_col, **options), id_col, text_col, {"label": "near_group"})


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with exactly one row of each group of near-duplicates.

    The row with the least id stays; of different texts with that id, the one with
    the least hash; of fully repeated rows, one. A row without an id stays only if
    its whole group has none.
    """
    first = F.struct(F.col("id").isNull(), "id", "body", "n")
    chosen = reliable_checkpoint(_row_groups(docs, id_col, text_col, **options).groupBy("label").agg(F.min(first).alias("row")).select("row.*"))
    (copies,) = unused(docs, "copies")
    kept = _join_rows(docs, chosen, id_col, text_col, {"n": copies})
    if chosen.where("n > 1").isEmpty():
        return kept.drop(copies)
    # Only rows that are repeated travel once more.
    once = kept.where(F.col(copies) > 1).dropDuplicates([id_col, text_col])
    return kept.where(F.col(copies) == 1).unionByName(once).drop(copies)
