"""Exact arithmetic of the shared expressions, against Python's decimal module."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from viewstar.functions.stats import ceil_ratio, truncated_mean
from viewstar.functions.text import percent_label

pairs = st.integers(min_value=1, max_value=10**9).flatmap(
    lambda n: st.tuples(st.integers(min_value=0, max_value=n), st.just(n))
)


@settings(max_examples=1, deadline=None)
@given(st.lists(pairs, min_size=200, max_size=200))
def test_percent_label_matches_half_up_rounding(spark, cases):
    df = spark.createDataFrame(cases, "k long, n long").select(
        "k", "n", percent_label(F.col("k"), F.col("n")).alias("label")
    )
    for row in df.collect():
        exact = (Decimal(100) * row["k"] / Decimal(row["n"])).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert row["label"] == f"{exact}%"


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(-(10**12), 10**12), st.integers(1, 10**6)), min_size=200, max_size=200))
def test_truncated_mean_and_ceil_ratio(spark, cases):
    df = spark.createDataFrame(cases, "total long, n long").select(
        "total",
        "n",
        truncated_mean(F.col("total"), F.col("n")).alias("mean"),
        ceil_ratio(F.abs(F.col("total")), F.col("n")).alias("ceil"),
    )
    for row in df.collect():
        total, n = row["total"], row["n"]
        quotient = abs(total) // n
        assert row["mean"] == (quotient if total >= 0 else -quotient)
        assert row["ceil"] == -(-abs(total) // n)


@settings(max_examples=3, deadline=None)
@given(
    st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 5)), st.integers(0, 3)), min_size=0, max_size=60),
    st.integers(1, 6),
)
def test_consecutive_keys_follow_the_order(spark, rows, partitions):
    from viewstar.operators.sequence import assign_consecutive_keys

    df = spark.createDataFrame(rows, "a int, b int").repartition(partitions)
    keyed = [tuple(r) for r in assign_consecutive_keys(df, ["a", "b"], "k", partitions=partitions).collect()]
    assert sorted(r[2] for r in keyed) == list(range(1, len(rows) + 1))
    by_key = [r[:2] for r in sorted(keyed, key=lambda r: r[2])]
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    assert by_key == expected
