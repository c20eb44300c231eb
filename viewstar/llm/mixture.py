"""Mix sources to target weights.

Words are summed per source, a target size is worked out for each, and every
document is taken ``floor(rate)`` times plus once more with the chance of the
rate's fraction, where the rate is its source's target over its size. The chance
is drawn from a hash of the document's id and text, so reruns agree. In a small
source independent draws may miss the target by a lot; several seeds are tried for
each source in one aggregation, and the one that lands nearest is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewstar.llm.columns import unused
from viewstar.llm.words import WORD_PATTERN
from viewstar.operators.sequence import assign_consecutive_keys
from viewstar.session import reliable_checkpoint

SOURCE_WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
SEED = 17
# Seeds tried for each source.
DRAWS = 48
# Up to this many sources the table of targets (a few dozen bytes a row) is broadcast.
BROADCAST_SOURCES = 100_000
_DRAW_BITS = 30


def word_count(text: Column | str) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """(source, source_size) with ``target`` added, one row per source.

    Sources take the weights in turn, in code point order with null last. They
    share ``total_share`` of all words; a target stops at ``max_repeats`` times
    the source's size and what is cut off is shared again by weight.
    """
    turns = assign_consecutive_keys(sizes, [F.col("source").asc_nulls_last()], "turn", start=0)
    options = F.array(*(F.lit(float(w)) for w in weights))
    weighed = turns.select(
        "source",
        "source_size",
        F.element_at(options, (F.col("turn") % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * float(max_repeats)).alias("most"),
    )
    total = total_share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    # The level is the words per unit of weight of the sources below their limit. Each round
    # raises it by what the sources at their limit leave, until no further source reaches its own.
    level, at_limit = 0.0, -1
    while True:
        full = F.col("most") <= level * F.col("weight")
        n, held, free = weighed.agg(
            F.count_if(full), F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if n == at_limit or not free:
            break
        at_limit, level = n, (total - (held or 0.0)) / free
    target = F.least(F.col("most"), F.col("weight") * level) if free else F.col("most")
    return weighed.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = SOURCE_WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_repeats: float = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """``docs`` with size, source_size, target and copies: how often the mix takes each row.

    Rows that the mix leaves out have 0 copies. A null text has size 0, null is
    a source of its own, equal rows draw alike, and an input column named like
    an added one is replaced.
    """
    added = ("size", "source_size", "target", "copies")
    plain = docs.drop(*(c for c in added if c not in (id_col, text_col, source_col)))
    drawn = lambda: F.xxhash64(F.col(id_col), F.col(text_col))
    # A few bytes for each document, so that the texts are read once for all sums.
    sizes = reliable_checkpoint(docs.select(F.col(source_col).alias("source"), word_count(text_col).alias("size"), drawn().alias("drawn")))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = reliable_checkpoint(source_targets(totals, weights, total_share, max_repeats))
    few = targets.count() <= BROADCAST_SOURCES
    seeds = _nearest_seeds(sizes, F.broadcast(targets) if few else targets, seed)
    own, chosen = unused(plain, "mix_source", "mix_seed")
    table = targets.join(seeds, targets["source"].eqNullSafe(seeds["seed_source"])).select(F.col("source").alias(own), "source_size", "target", F.col("seed").alias(chosen))
    joined = plain.withColumn("size", word_count(text_col)).join(F.broadcast(table) if few else table, F.col(source_col).eqNullSafe(F.col(own)))
    return joined.withColumn("copies", _copies(drawn(), F.col(chosen))).drop(own, chosen)


def _copies(drawn: Column, seed: Column) -> Column:
    """How often a document is taken: the whole part of its source's rate, and once more by chance."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    chance = F.pmod(F.xxhash64(drawn, seed), F.lit(1 << _DRAW_BITS)) / float(1 << _DRAW_BITS)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("long")


def _nearest_seeds(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """(seed_source, seed): for each source the seed whose draws come nearest to its target."""
    priced = sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    seeds = range(seed, seed + DRAWS)
    taken = priced.groupBy("source").agg(F.first("target").alias("target"), *(F.sum(F.col("size") * _copies(F.col("drawn"), F.lit(s))).alias(f"s{s}") for s in seeds))
    misses = F.array(*(F.struct(F.abs(F.col(f"s{s}") - F.col("target")).alias("miss"), F.lit(s).alias("seed")) for s in seeds))
    return taken.select(F.col("source").alias("seed_source"), F.array_min(misses)["seed"].alias("seed"))


def take_copies(mixed: DataFrame) -> DataFrame:
    """The rows of :func:`mix_sources`, each repeated ``copies`` times."""
    (copy,) = unused(mixed, "copy")
    return mixed.where("copies > 0").withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("copies")))).drop(copy)
