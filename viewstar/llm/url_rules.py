"""Allow and block rules for urls, judged by a sort-merge range join.

A rule is a host and the start of a path: ``example.org/en/`` covers that path on
``example.org`` and all its subdomains. Written with the labels of the host
reversed, ``org.example//en/``, all urls it covers on one host form an interval of
sorted keys, and intervals either nest or lie apart. A url gets one key for itself
and one for each parent domain. Keys and rules are sorted together; a sweep over
them keeps a stack of the rules whose interval is open, of which the top is the
longest that fits.

The sort is by range, so a host with a third of all urls spreads over many tasks,
and so does a path that many hosts share, whose urls have one key for a common
parent domain. Each task starts with the rules that are open at its first key.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstar.llm.columns import unused
from viewstar.session import reliable_checkpoint

ALLOW, BLOCK = "allow", "block"
_RULES = "rule string, verdict string"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str | Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rules_table(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """A rule table from (rule, verdict) pairs."""
    return spark.createDataFrame(list(rules), _RULES)


def _key(host: Column, path: Column) -> Column:
    """Labels of the host in reverse, a slash no host can hold, and the path."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("/"), path)


def _open_at(firsts: list[tuple[str, int]]):
    """Arrow function: rules to (part, key, rule, verdict) for each part whose first key they cover."""
    keys = [k for k, _ in firsts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for key, rule, verdict in zip(*(c.to_pylist() for c in batch.columns)):
                at = bisect_left(keys, key)
                while at < len(keys) and keys[at].startswith(key):
                    found.append((firsts[at][1], key, rule, verdict))
                    at += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], t) for k, t in enumerate((pa.int32(), pa.string(), pa.string(), pa.string()))],
                ["part", "key", "rule", "verdict"],
            )

    return run


def _sweep(opened: dict[int, list[tuple[str, str, str]]]):
    """Arrow function: keys and rules in order, rules first, to the longest rule of each covered url."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack = sorted(opened.get(TaskContext.get().partitionId(), []))
        for batch in batches:
            found = []
            for key, host, path, rule, verdict in zip(*(c.to_pylist() for c in batch.columns)):
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if rule is not None:
                    stack.append((key, rule, verdict))
                elif stack:
                    found.append((host, path, stack[-1][1], stack[-1][2]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], pa.string()) for k in range(4)], ["host", "path", "rule", "verdict"]
            )

    return run


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = ALLOW) -> DataFrame:
    """``urls`` with host, path, rule and verdict.

    The longest rule that fits wins; of two as long, the one with the longer host.
    A url that no rule fits has a null rule and the verdict ``otherwise``.

    Odd rows: a null url or one without ``://`` has an empty host and path, which
    no rule fits. Rules that are null or lack a host or a slash are ignored. Of
    equal rules with different verdicts, block wins. Input columns named like an
    added one are replaced, and repeated rows are judged alike.
    """
    plain = urls.drop(*(c for c in ("rule", "verdict", "host", "path") if c != url_col))
    parsed = plain.withColumns({"host": url_host(url_col), "path": url_path(url_col)})
    rule_host = F.translate(F.substring_index("rule", "/", 1), _UPPER, _LOWER)
    rule_path = F.expr("substring(rule, instr(rule, '/'))")
    known = (
        rules.where((F.instr("rule", "/") > 1) & F.col("verdict").isNotNull())
        .select(_key(rule_host, rule_path).alias("key"), "rule", "verdict", F.size(F.split(rule_host, r"\.")).alias("labels"))
        .groupBy("key", "labels")
        .agg(F.max_by("rule", F.struct("verdict", "rule")).alias("rule"), F.max("verdict").alias("verdict"))
    )
    known = reliable_checkpoint(known)
    # Only parents with as many labels as some rule's host can have a rule.
    depths = [r["labels"] for r in known.select("labels").distinct().collect()]
    labels = F.split("host", r"\.")
    parents = F.filter(F.array(*(F.lit(d) for d in sorted(depths))).cast("array<int>"), lambda d: d <= F.size(labels))
    distinct = parsed.where("host != ''").select("host", "path").distinct()
    keys = distinct.select("host", "path", F.explode(parents).alias("depth")).select(
        _key(F.array_join(F.expr("slice(split(host, '[.]'), -depth, depth)"), "."), F.col("path")).alias("key"),
        "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"),
    )
    none = F.lit(None).cast("string")
    events = keys.unionByName(known.select("key", none.alias("host"), none.alias("path"), "rule", "verdict"))
    order = [F.col("key"), F.col("rule").isNull(), F.col("host")]
    events = reliable_checkpoint(events.repartitionByRange("key", "host").sortWithinPartitions(*order))
    # One key per task, and per task no more rules than nest in that key.
    firsts = events.groupBy(F.spark_partition_id().alias("part")).agg(F.min("key").alias("key")).collect()
    opened: dict[int, list[tuple[str, str, str]]] = {}
    bounds = sorted((r["key"], r["part"]) for r in firsts)
    for r in known.select("key", "rule", "verdict").mapInArrow(_open_at(bounds), f"part int, key string, {_RULES}").toLocalIterator():
        opened.setdefault(r["part"], []).append((r["key"], r["rule"], r["verdict"]))
    fits = events.mapInArrow(_sweep(opened), f"host string, path string, {_RULES}")
    length = F.struct(F.length("rule"), F.length(F.substring_index("rule", "/", 1)))
    (best,) = unused(parsed, "best")
    chosen = fits.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), length).alias(best))
    return parsed.join(chosen, ["host", "path"], "left").select(
        *plain.columns, "host", "path", F.col(f"{best}.rule").alias("rule"), F.coalesce(f"{best}.verdict", F.lit(otherwise)).alias("verdict")
    )
