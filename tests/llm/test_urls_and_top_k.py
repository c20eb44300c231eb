"""Url rules against a scan of all rules; top-k against all products."""

from __future__ import annotations

import math
import random

import numpy as np

from viewstar.llm.top_k import best_of_group, top_k
from viewstar.llm.url_rules import judge_urls, rules_table


def plain_verdict(url, rules):
    if not url or "://" not in url:
        return ("", "", None, "allow")
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = []
    for rule, verdict in rules:
        h, _, p = rule.partition("/")
        if host and (host == h or host.endswith("." + h)) and path.startswith("/" + p):
            fits.append((len(rule), len(h), rule, verdict))
    return (host, path, *max(fits)[2:]) if fits else (host, path, None, "allow")


def test_rules_match_a_scan_of_all_rules(spark):
    rng = random.Random(2)
    name = lambda: ".".join(rng.choice(["a", "b", "www", "x-y"]) for _ in range(rng.randrange(0, 3)))
    host = lambda: (name() + "." + rng.choice(["com", "org", "co.uk"])).lstrip(".")
    path = lambda: "".join("/" + rng.choice(["en", "de", "1", "12"]) for _ in range(rng.randrange(0, 4)))
    rules = sorted({f"{host()}{path() or '/'}": rng.choice(["allow", "block"]) for _ in range(80)}.items())
    urls = [f"http://{host()}{path()}{rng.choice(['', '/', '?a=/en', '#x'])}" for _ in range(900)]
    urls += [None, "", "no scheme", "HTTP://A.COM", "http:///en", "http://a..com/en", "x://y://a.com/en", "http://b.COM/en\nde"]
    rows = [(k % 700, u, "x") for k, u in enumerate(urls)]
    df = spark.createDataFrame(rows, "page_id long, url string, host string").repartition(6)
    judged = judge_urls(df, rules_table(spark, rules))
    got = [tuple(r) for r in judged.select("page_id", "url", "host", "path", "rule", "verdict").collect()]
    want = [(i, u, *plain_verdict(u, rules)) for i, u, _ in rows]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_no_rules_no_urls_and_odd_rules(spark):
    df = spark.createDataFrame([(1, "http://a.com/x")], "page_id long, url string")
    odd = rules_table(spark, [(None, "block"), ("/x", "block"), ("com", "block"), ("a.com/x", "allow"), ("a.com/x", "block")])
    assert judge_urls(df, odd).first()["verdict"] == "block"
    assert judge_urls(df, odd.limit(0), otherwise="block").first()["verdict"] == "block"
    assert judge_urls(df.limit(0), odd).count() == 0


def plain_top(rows, k):
    scaled = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            scaled.setdefault(i, []).append([math.floor(256 * x) for x in v])
    out = []
    for q in (i for i in scaled if i % 5 == 0):
        for own in scaled[q]:
            scores = [(-sum(a * b for a, b in zip(own, v)), i) for i, vs in scaled.items() if i != q for v in vs]
            # A score beyond a long is given as the nearest one.
            out += [(q, r, i, min(max(-s, -(2**63)), 2**63 - 1)) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=40 if i % 7 else 23).round(1).tolist()) for i in range(300)]
    rows += [rows[15], (35, rows[20][1]), (302, [2.0**40, -3.0]), (325, [1e7] * 30), (330, [2.0**21 + k for k in range(40)])]
    rows += [(301, None), (305, [1.0, None]), (310, [float("nan")] * 40), (315, [float("inf")] * 40), (None, [1.0]), (320, []), (7, rows[7][1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    for group_rows in (64, 8192):
        found = top_k(df, df.vec_id % 5 == 0, group_rows=group_rows)
        assert sorted(map(tuple, found.collect())) == plain_top(rows, 5)
    far = spark.createDataFrame([(0, [1e300]), (1, [1e9]), (2, [-1e300])], "vec_id long, embedding array<double>")
    assert [r["score"] for r in top_k(far, far.vec_id == 0).orderBy("rank").collect()] == [2**63 - 1, -(2**63)]
    assert top_k(df.where("vec_id = 5"), df.vec_id % 5 == 0).count() == 0


def test_bounds_lose_nothing_with_ties_and_large_numbers():
    rng = np.random.default_rng(2)
    for scale in (2, 50, 2**27):
        columns = rng.integers(-scale, scale, (33, 500)).astype(float)
        queries, ids = rng.integers(-scale, scale, (20, 33)).astype(float), rng.permutation(500)
        exact = queries.astype(np.int64) @ columns.astype(np.int64)
        for i, (at, scores) in enumerate(best_of_group(queries, np.full(20, -1), columns, ids, 5)):
            want = np.lexsort((ids, -exact[i]))[:5]
            assert at.tolist() == want.tolist() and scores.tolist() == exact[i][want].tolist()
