"""Sharding by extendible hashing: shards of bounded size from uneven documents.

A document's shard is a prefix of its hash bits. The directory starts with as
many bits as an even spread would need. Only buckets over the byte limit are
split, on one more bit at a time, until every shard fits. Small shards stay as
they are, so growing data splits shards but never deals the others anew.
Everything here is a DataFrame operation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewstar.llm.columns import unused
from viewstar.operators.sequence import assign_consecutive_keys
from viewstar.session import reliable_checkpoint

MAX_SHARD_BYTES = 64 << 20
# Up to this many shards the directory (under 200 bytes a row) is broadcast.
BROADCAST_SHARDS = 100_000
_BITS = 64


def _hash_bits(id_col: str, text_col: str) -> Column:
    """The bits of a hash of id and text; the text parts rows that share an id."""
    return F.lpad(F.bin(F.xxhash64(F.col(id_col), F.col(text_col))), _BITS, "0")


def build_directory(sized: DataFrame, max_bytes: int) -> DataFrame:
    """(shard, depth, shard_bytes, shard_rows) for rows of (bits, n_bytes); ``shard`` is a prefix of bits."""
    total = sized.agg(F.sum("n_bytes")).first()[0] or 0
    depth = max(0, int(total // max_bytes).bit_length() - 1)
    done, open_rows = [], sized
    while True:
        buckets = reliable_checkpoint(
            open_rows.groupBy(F.substring("bits", 1, depth).alias("shard")).agg(
                F.sum("n_bytes").alias("shard_bytes"),
                F.count(F.lit(1)).alias("shard_rows"),
                (F.min("bits") != F.max("bits")).alias("divisible"),
            )
        )
        oversized = F.col("divisible") & (F.col("shard_bytes") > max_bytes)
        done.append(buckets.where(~oversized).select("shard", F.lit(depth).alias("depth"), "shard_bytes", "shard_rows"))
        split = buckets.where(oversized).select("shard")
        if depth == _BITS or split.isEmpty():
            return reduce(DataFrame.unionByName, done)
        open_rows = reliable_checkpoint(open_rows.join(split, F.substring("bits", 1, depth) == F.col("shard"), "left_semi"))
        depth += 1


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """``docs`` with n_bytes (of the text), shard, shard_bytes and shard_rows.

    Every shard holds at most ``max_bytes`` of text, but for a single document
    that is larger by itself. Rows equal in id and text share all hash bits; where
    they fill more than one shard they are dealt by number, and the shards' names
    end in it. To write the shards, partition the result by ``shard``.

    Odd rows: a null text has 0 bytes; a null id is dealt like any other. Input
    columns named like an added one are replaced. The only shard of a small
    table has the empty prefix and is named ``all``.
    """
    added = ["n_bytes", "shard", "shard_bytes", "shard_rows"]
    plain = docs.drop(*(c for c in added if c not in (id_col, text_col)))
    bits, prefix = unused(plain, "hash_bits", "hash_prefix")
    sized = plain.withColumns({"n_bytes": F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long"), bits: _hash_bits(id_col, text_col)})
    directory = build_directory(reliable_checkpoint(sized.select(F.col(bits).alias("bits"), "n_bytes")), max_bytes)
    directory = reliable_checkpoint(directory)
    depths = sorted(r["depth"] for r in directory.select("depth").distinct().collect())
    shards = directory.drop("depth")
    if directory.count() <= BROADCAST_SHARDS:
        shards = F.broadcast(shards)
    prefixes = F.array(*(F.substring(bits, 1, d) for d in depths)) if depths else F.array(F.lit(""))
    # A row has one prefix for each depth in use, and the directory holds exactly one of them.
    found = sized.withColumn(prefix, F.explode(prefixes)).join(shards, F.col(prefix) == F.col("shard"))
    found = found.withColumn("shard", F.when(F.col("shard") == "", "all").otherwise(F.col("shard"))).select(*plain.columns, *added)
    alike = (F.col("shard_bytes") > max_bytes) & (F.col("shard_rows") > 1)
    if directory.where(alike).isEmpty():
        return found
    return found.where(~alike).unionByName(_deal_equal_rows(found.where(alike), max_bytes))


def _deal_equal_rows(found: DataFrame, max_bytes: int) -> DataFrame:
    """Split shards of equal rows by number, as many rows to each as fit."""
    place, spread, first = unused(found, "place", "spread", "first_place")
    numbered = assign_consecutive_keys(found.withColumn(spread, F.rand(1)), ["shard", spread], place, start=0)
    starts = numbered.groupBy("shard").agg(F.min(place).alias(first))
    # One row per repeated document that fills more than a shard.
    starts = F.broadcast(starts) if starts.count() <= BROADCAST_SHARDS else starts
    fitting = F.greatest(F.lit(max_bytes) / F.col("n_bytes"), F.lit(1)).cast("long")
    part = F.floor((F.col(place) - F.col(first)) / fitting)
    rows = F.least(fitting, F.col("shard_rows") - part * fitting)
    dealt = numbered.join(starts, "shard").withColumns(
        {"shard": F.concat("shard", F.lit("-"), part.cast("string")), "shard_rows": rows, "shard_bytes": rows * F.col("n_bytes")}
    )
    return dealt.select(found.columns)
