"""Exact top-k search by inner product, with columnar branch-and-bound.

Candidates are dealt into groups of bounded size and each group is laid out
vertically, one row per dimension. Blocks of queries visit every group. There
the products are summed one block of dimensions after another. What the
remaining dimensions can still add is at most the product of both remaining
norms, so after each block the candidates that can no longer reach the k-th best
lower bound are dropped and the survivors moved together. The best k of every
group then compete for the query's final k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
GROUP_ROWS = 8192
QUERY_ROWS = 512
BLOCK_DIMENSIONS = 16

# Products of whole numbers from shorter vectors are exact in floating point.
_SHORT = 2.0**26
_LEAST, _GREATEST = -(1 << 63), (1 << 63) - 1

_BLOCK = "ids binary, dimensions int, values binary"


def _blocks(rows: int, scale: float):
    """Arrow function: (id, vector) to blocks of whole-number vectors of one length, in 4 bytes each or 8 if they need it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = np.asarray(batch.column(0)), batch.column(1)
            lengths = np.asarray(vectors.value_lengths())
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                flat = vectors.take(pa.array(own)).flatten().cast(pa.float64()).fill_null(np.nan)
                given = np.asarray(flat).reshape(len(own), length)
                usable = np.isfinite(given).all(axis=1)
                own, values = own[usable], np.floor(given[usable] * scale)
                for k in range(0, len(own), rows):
                    part = values[k : k + rows]
                    kind = np.int32 if np.abs(part).max(initial=0) < 2**31 else np.float64
                    part = [ids[own[k : k + rows]].astype(np.int64).tobytes(), int(length), part.astype(kind).tobytes()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([v], t) for v, t in zip(part, (pa.binary(), pa.int32(), pa.binary()))], ["ids", "dimensions", "values"]
                    )

    return run


def _remaining_norms(rows: np.ndarray) -> np.ndarray:
    """Norm of what follows each block of dimensions, by block; rounded up a little."""
    squares = np.add.reduceat(rows**2, np.arange(0, len(rows), BLOCK_DIMENSIONS), axis=0)
    return np.sqrt(squares[::-1].cumsum(axis=0)[::-1] - squares) * (1 + 1e-9) + 1e-6


def _norms(rows: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.sqrt((rows**2).sum(axis=1))


_whole = np.frompyfunc(int, 1, 1)


def best_of_group(queries: np.ndarray, query_ids: np.ndarray, columns: np.ndarray, ids: np.ndarray, k: int):
    """For each query the positions and products of its k best columns, ties to the smaller id.

    ``queries`` has a row per query, ``columns`` a column per candidate, both of
    whole numbers. A candidate with the query's own id takes no part. Vectors too
    long for floating point are multiplied as integers of any size.
    """
    long_queries, far = _norms(queries) >= _SHORT, np.flatnonzero(_norms(columns.T) >= _SHORT)
    near = np.setdiff1d(np.arange(len(ids)), far) if len(far) else np.arange(len(ids))
    short = columns[:, near] if len(far) else columns
    far_columns = _whole(columns[:, far]) if len(far) else None
    rest, own_rest = _remaining_norms(short), _remaining_norms(np.where(long_queries[:, None], 0, queries).T)
    opening = np.where(long_queries[:, None], 0, queries)[:, :BLOCK_DIMENSIONS] @ short[:BLOCK_DIMENSIONS]
    for i, query in enumerate(queries):
        alive = np.flatnonzero(ids[near] != query_ids[i])
        if long_queries[i]:
            total = _whole(query) @ _whole(short[:, alive]) if len(alive) else np.zeros(0)
        else:
            total = opening[i][alive]
            for b in range(len(rest)):
                if b:
                    dims = slice(b * BLOCK_DIMENSIONS, (b + 1) * BLOCK_DIMENSIONS)
                    total = total + query[dims] @ short[dims, alive]
                if len(alive) > k:
                    slack = own_rest[b, i] * rest[b, alive]
                    least = np.partition(total - slack, len(alive) - k)[len(alive) - k]
                    kept = total + slack >= least
                    alive, total = alive[kept], total[kept]
        found = near[alive]
        if len(far):
            others = np.flatnonzero(ids[far] != query_ids[i])
            found = np.r_[found, far[others]]
            total = np.r_[_whole(total), _whole(query) @ far_columns[:, others]]
        order = sorted(range(len(found)), key=lambda j: (-total[j], ids[found[j]]))[:k] if total.dtype == object else np.lexsort((ids[found], -total))[:k]
        yield found[order], np.array([min(max(int(x), _LEAST), _GREATEST) for x in total[order]], np.int64)


def _search(k: int):
    """Arrow function: rows sorted by group, candidates before queries, to the best k of each group."""

    def matrix(rows: int, dimensions: int, values: bytes) -> np.ndarray:
        kind = np.int32 if len(values) == 4 * rows * dimensions else np.float64
        return np.frombuffer(values, kind).reshape(rows, dimensions)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, parts, columns, ids = None, [], None, None
        for batch in batches:
            for own, asks, block, raw_ids, dimensions, values in zip(*(c.to_pylist() for c in batch.columns)):
                numbers = np.frombuffer(raw_ids, np.int64)
                if own != group:
                    group, parts, columns = own, [], None
                if not asks:
                    parts.append((numbers, dimensions, values))
                    continue
                if not parts:
                    continue
                if columns is None:
                    ids = np.concatenate([p[0] for p in parts])
                    columns = np.zeros((max(1, *(p[1] for p in parts)), len(ids)))
                    at = 0
                    for n, d, v in parts:
                        columns[:d, at : at + len(n)] = matrix(len(n), d, v).T
                        at += len(n)
                queries = np.zeros((len(numbers), len(columns)))
                shared = min(dimensions, len(columns))
                queries[:, :shared] = matrix(len(numbers), dimensions, values)[:, :shared]
                found = list(best_of_group(queries, numbers, columns, ids, k))
                counts = [len(f[0]) for f in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(sum(counts), block)),
                        pa.array(np.repeat(np.arange(len(numbers)), counts)),
                        pa.array(np.repeat(numbers, counts)),
                        pa.array(ids[np.concatenate([f[0] for f in found])]),
                        pa.array(np.concatenate([f[1] for f in found])),
                    ],
                    ["block", "place", "query_id", "vec_id", "score"],
                )

    return run


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: float = SCALE,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k greatest inner products of each query with all other rows.

    Components x count as floor(scale * x). Rows for which ``is_query`` holds are
    the queries; every row but those with the query's own id is a candidate. Ties
    go to the smaller id. A query with fewer candidates gets them all.

    Odd rows: vectors that are null or hold a null or non-finite component take
    no part, nor do rows without an id. A vector with fewer dimensions counts as
    filled up with zeros. Repeated rows are candidates of their own, and each
    repeated query row gets its own k. A score beyond the range of a long is given
    as the nearest long.
    """
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull())
    plain = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")]
    groups = max(1, -(-usable.select(id_col).count() // group_rows))
    candidates = usable.select(*plain).mapInArrow(_blocks(min(group_rows // 8 or 1, 1024), scale), _BLOCK)
    queries = usable.where(is_query).select(*plain).mapInArrow(_blocks(QUERY_ROWS, scale), _BLOCK)
    dealt = candidates.select(F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int").alias("group"), F.lit(False).alias("asks"), F.lit(0).cast("long").alias("block"), "*")
    # A block's number and the place in it tell query rows apart, also where ids repeat.
    asked = queries.withColumn("block", F.monotonically_increasing_id())
    asked = asked.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), F.lit(True).alias("asks"), "block", *queries.columns)
    best = (
        dealt.unionByName(asked)
        .repartition("group")
        .sortWithinPartitions("group", "asks")
        .mapInArrow(_search(k), "block long, place long, query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id", "block", "place").orderBy(F.col("score").desc(), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
