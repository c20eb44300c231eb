"""Best-fit packing of documents into training sequences of fixed length.

Each task packs the documents it reads, a window of them at a time, so nothing
is shuffled and a frequent source spreads over all tasks. A text longer than a
sequence is cut into full sequences and a rest. Pieces are placed longest first
into the open bin they fill best. Each bin carries a bitmap of the sources and
duplicate clusters it holds. A tree over the room left knows which bits all bins
below a node share, so the search for the tightest bin that holds neither the
piece's source nor its cluster passes over the bins of a frequent source at once.
If there is no such bin, one is opened.

Neither copies nor two documents of one source ever share a sequence. A source with
many short documents therefore leaves room in its sequences that others cannot fill.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstar.llm.words import find_words, text_slices

SEQUENCE_WORDS = 2048
# Words that a task holds before it packs them; more give fuller bins.
WINDOW_WORDS = 2_000_000


class _Rooms:
    """Open bins by the room left, each with the bits it holds; bit 0 is never held."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        # Bits that all bins below a node hold; all bits where there is no bin.
        self.shared = [-1] * (2 * self.leaves)
        self.bins: list[dict[int, list[int]]] = [{} for _ in range(capacity + 1)]

    def _update(self, room: int, shared: int) -> None:
        node = room + self.leaves
        while node and self.shared[node] != shared:
            self.shared[node] = shared
            shared &= self.shared[node ^ 1]
            node >>= 1

    def add(self, room: int, held: int, number: int) -> None:
        self.bins[room].setdefault(held, []).append(number)
        self._update(room, self.shared[room + self.leaves] & held)

    def take(self, least: int, bits: int) -> tuple[int, int, int] | None:
        """Remove and return (room, bits held, bin) of the tightest bin with room for ``least`` and none of ``bits``."""
        todo = [(1, 0, self.leaves)]
        while todo:
            node, first, width = todo.pop()
            if first + width <= least or self.shared[node] & (bits | 1):
                continue
            if width > 1:
                half = width // 2
                todo += [(2 * node + 1, first + half, half), (2 * node, first, half)]
                continue
            own = self.bins[first]
            held = next((h for h in own if not h & bits), None)
            if held is None:
                continue
            number = own[held].pop()
            if not own[held]:
                del own[held]
                self._update(first, reduce(and_, own, -1))
            return first, held, number
        return None


def best_fit(pieces: list[tuple[int, int, int]], capacity: int) -> list[list[int]]:
    """Bins of piece numbers for pieces of (length, source bit, cluster bit).

    No bin holds more than ``capacity``, nor two pieces with a common bit. A bit
    of 0 conflicts with nothing.
    """
    shift = max((p[1].bit_length() for p in pieces), default=0)
    bins: list[list[int]] = []
    rooms = _Rooms(capacity)
    for k in sorted(range(len(pieces)), key=lambda k: (-pieces[k][0], k)):
        length, source, cluster = pieces[k]
        bits = (source | cluster << shift) << 1
        found = rooms.take(length, bits)
        if found is None:
            found = capacity, 0, len(bins)
            bins.append([])
        room, held, number = found
        bins[number].append(k)
        if room > length:
            rooms.add(room - length, held | bits, number)
    return bins


class Piece(NamedTuple):
    """Part of a document: its place in words, its bytes, and what it must not meet."""

    doc_id: int | None
    first: int
    words: int
    text: bytes
    source: str | None
    cluster: object


def _bits(pieces: list[Piece]) -> list[tuple[int, int, int]]:
    """(length, source bit, cluster bit) of each piece; what occurs once needs no bit."""

    def numbered(values: list) -> dict:
        return {v: 1 << k for k, v in enumerate(v for v, n in Counter(values).items() if n > 1 and v is not None)}

    sources, clusters = numbered([p.source for p in pieces]), numbered([p.cluster for p in pieces])
    return [(p.words, sources.get(p.source, 0), clusters.get(p.cluster, 0)) for p in pieces]


_SEQUENCES = "sequence_id long, n_words int, doc_ids array<long>, first_words array<int>, word_counts array<int>, text string"


def _pack(capacity: int, window: int):
    def sequences(bins: list[list[Piece]], first_id: int) -> pa.RecordBatch:
        lists = [pa.array([[p[k] for p in own] for own in bins], pa.list_(kind)) for k, kind in enumerate((pa.int64(), pa.int32(), pa.int32()))]
        texts = pa.array([b"\n\n".join(p.text for p in own) for own in bins], pa.binary()).cast(pa.string())
        words = pa.array([sum(p.words for p in own) for own in bins], pa.int32())
        ids = pa.array(range(first_id, first_id + len(bins)), pa.int64())
        return pa.RecordBatch.from_arrays(
            [ids, words, *lists, texts], ["sequence_id", "n_words", "doc_ids", "first_words", "word_counts", "text"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        waiting: list[Piece] = []
        held = 0

        def placed() -> Iterator[pa.RecordBatch]:
            nonlocal number
            bins = [[waiting[k] for k in own] for own in best_fit(_bits(waiting), capacity)]
            for k in range(0, len(bins), 500):
                yield sequences(bins[k : k + 500], number)
                number += len(bins[k : k + 500])

        for batch in batches:
            for row, n, data, offsets in text_slices(batch.column(3)):
                words = find_words(data, offsets)
                bounds = np.searchsorted(words.doc, np.arange(n + 1)).tolist()
                ids, sources, clusters = (batch.column(k).slice(row, n).to_pylist() for k in range(3))
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    if a == b:
                        continue
                    own = clusters[i] if clusters[i] is not None else xxhash.xxh64_intdigest(data[offsets[i] : offsets[i + 1]].tobytes())
                    pieces = []
                    for k in range(a, b, capacity):
                        last = min(k + capacity, b)
                        text = data[words.start[k] : words.end[last - 1]].tobytes()
                        pieces.append(Piece(ids[i], k - a, last - k, text, sources[i], own))
                    full = [[p] for p in pieces if p.words == capacity]
                    if full:
                        yield sequences(full, number)
                        number += len(full)
                    if pieces[-1].words < capacity:
                        waiting.append(pieces[-1])
                        held += pieces[-1].words
                if held >= window:
                    yield from placed()
                    waiting, held = [], 0
        if waiting:
            yield from placed()

    return run


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    cluster_col: str | None = None,
    capacity: int = SEQUENCE_WORDS,
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Training sequences of at most ``capacity`` words that hold every word of ``docs`` once.

    One row per sequence: its pieces' documents, first words (counted from 0) and
    word counts, and their texts parted by a blank line. Rows with the same
    ``cluster_col`` never share a sequence, nor do rows of the same source; without
    a cluster column, or where it is null, equal texts are a cluster. Null and blank texts have no words and
    appear in no sequence; a null source meets anything; a null id stays null.
    Sequence numbers are unique and follow the input's partitions.
    """
    cluster = F.col(cluster_col).cast("long") if cluster_col else F.lit(None).cast("long")
    columns = (F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"), cluster.alias("cluster"))
    return docs.select(*columns, F.col(text_col).alias("text")).mapInArrow(_pack(capacity, window), _SEQUENCES)
