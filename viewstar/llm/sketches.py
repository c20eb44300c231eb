"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range. The
fraction is the same for all texts, so a longer text has a longer sketch, the
union of two sketches is the sketch of both texts together, and the share of one
sketch found in another estimates how much of one text the other contains,
however unequal their lengths. A text whose hashes all miss the fraction keeps
its least one, to have a fingerprint; whether another text contains it is found
from all hashes of both. Everything here is a Spark column or DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewstar.operators.sequence import assign_consecutive_keys

SHINGLE_WORDS = 5
FRACTION = 1 / 8
_RANGE = 1 << 32
_BLANKS = r"[\x20\x09-\x0D]+"


def sketch(text: str | Column, shingle_words: int = SHINGLE_WORDS, fraction: float = FRACTION) -> Column:
    """Sorted distinct 32-bit shingle hashes below ``fraction`` of their range.

    A text of fewer words is one shingle; a null text or one without words has
    an empty sketch.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), _BLANKS), lambda w: w != "")

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (shingle_words - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, shingle_words)).bitwiseAND(F.lit(_RANGE - 1)))

    def kept(every: Column) -> Column:
        below = F.filter(every, lambda h: h < int(_RANGE * fraction))
        return F.array_sort(F.array_distinct(F.when(F.size(below) > 0, below).otherwise(F.array(F.array_min(every)))))

    # One-element arrays name intermediate results, so that each is computed once.
    named = F.transform(F.transform(F.array(words), hashes), kept)
    return F.when(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), _BLANKS, " ")) == "", F.array().cast("array<bigint>")).otherwise(named[0])


def _misses(hashes: str | Column) -> Column:
    """Whether a sketch has only the least hash of a text whose hashes all miss the fraction."""
    return F.coalesce(F.get(hashes, F.lit(0)) >= int(_RANGE * FRACTION), F.lit(False))


def as_text(hashes: str | Column) -> Column:
    """A sketch as a string: eight hex digits for each hash, in ascending order."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h), 8, "0"))), "")


def containment(part: str | Column, whole: str | Column) -> Column:
    """Estimated share of the text behind ``part`` that the one behind ``whole`` contains.

    Two empty sketches contain each other; else an empty one is contained in nothing.
    """
    part, whole = (F.col(c) if isinstance(c, str) else c for c in (part, whole))
    share = F.size(F.array_intersect(part, whole)) / F.size(part)
    return F.when(F.size(part) > 0, share).otherwise((F.size(whole) == 0).cast("double"))


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how like they are.

    In the edited copy the last half of the characters (rounded down) gives way
    to as many from the start of the next document by id, or all it has; the last
    document is followed by the first. Returns id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next, the shares of the
    document's sketch found in the edited copy's and in the next document's. A
    document with no hash below the fraction is compared by all hashes instead.

    Odd rows: a null text counts as empty; a null id comes first. Rows that share
    an id share the next document, and as such only their text with the least
    hash counts. A lone document is its own next.
    """
    no_id = -(1 << 63)
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(no_id)).alias("key"), F.coalesce(text_col, F.lit("")).alias("body")
    )
    keys = texts.groupBy("key").agg(
        F.max(F.char_length("body")).alias("longest"),
        F.min(F.xxhash64("body")).alias("chosen"),
        F.count(F.lit(1)).alias("n"),
        F.max(_misses(sketch("body"))).alias("misses"),
    )
    placed = assign_consecutive_keys(keys, ["key"], "place", start=0)
    total, repeated = placed.agg(F.count(F.lit(1)), F.max("n")).first()
    before = placed.select(
        ((F.col("place") + 1) % F.lit(max(total, 1))).alias("place"), F.col("key").alias("follows"), (F.col("longest") / 2).cast("int").alias("wanted"), F.col("misses").alias("all_wanted")
    )
    order = placed.select("key", "place", "chosen").join(before, "place").drop("place")
    # Each text is sketched before the shuffle and compared on both sides of it.
    rows = texts.withColumn("own", sketch("body"))
    # Only the characters that the document before needs travel on. No hash is below
    # the chosen one; "<=" keeps it out of the join keys, so both joins share one shuffle of the texts.
    heads = rows.join(order, "key").where(F.xxhash64("body") <= F.col("chosen"))
    heads = heads.select(
        F.col("follows").alias("key"), F.expr("substring(body, 1, wanted)").alias("head"),
        F.when(F.col("all_wanted"), sketch("body", fraction=1.0)).otherwise(F.col("own")).alias("next_hashes"),
    )
    if (repeated or 0) > 1:
        heads = heads.dropDuplicates(["key"])
    half = F.expr("char_length(body) div 2").cast("int")
    edited = F.concat(F.expr("substring(body, 1, char_length(body) - cast(char_length(body) div 2 as int))"), F.substring("head", F.lit(1), half))
    sketched = rows.join(heads, "key").select(
        F.nullif("key", F.lit(no_id)).alias("id"), F.char_length("body").cast("long").alias("n_chars"), edited.alias("edited"), "own",
        F.when(_misses("own"), sketch("body", fraction=1.0)).otherwise(F.col("own")).alias("part"), "next_hashes",
    )
    compared = sketched.select(
        "id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "own", "part", sketch("edited").alias("other"),
        F.when(_misses("own"), sketch("edited", fraction=1.0)).alias("edited_hashes"), "next_hashes",
    )
    return compared.select(
        F.col("id").alias(id_col),
        "n_chars",
        "edited_sha256",
        as_text("own").alias("fingerprint"),
        as_text("other").alias("edited_fingerprint"),
        containment("part", F.coalesce("edited_hashes", "other")).alias("near_edited"),
        containment("part", "next_hashes").alias("near_next"),
    )
