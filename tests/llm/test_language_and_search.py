"""Language identification on texts it has not seen; ranked search against scoring every document."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from viewstar.llm.language import predict_language, train_language_model
from viewstar.llm.lexical_search import rank_documents


def test_languages_of_unseen_documents_are_recognised(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    unseen = F.col("doc_id") % 3 == 1
    model = train_language_model(docs.where(~unseen))
    found = predict_language(docs.where(unseen), model)
    right, total = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 300 and right > 0.97
    assert found.where("score < 0 or score > 1 or score is null").isEmpty()


def test_odd_texts_have_a_defined_language(spark):
    # Texts made up for this test.
    known = [("the house and the river are old", "en"), ("das Haus und der Fluss sind alt", "de"), (None, "en"), ("x", None)]
    model = train_language_model(spark.createDataFrame(known, "text string, lang string"))
    assert model.languages == ["de", "en"]
    texts = [None, "", " \n", "12 + 3 = 15!", "THE RIVER", "DER FLUSS UND DAS HAUS", "the river and " * 300_000, "日本", "the river", "the river"]
    rows = spark.createDataFrame([(t, 7.0, "x") for t in texts], "text string, score double, lang_pred string")
    got = [tuple(r) for r in predict_language(rows, model).select("lang_pred", F.round("score", 6)).collect()]
    assert got[:4] == [("und", 0.0)] * 4
    assert [g[0] for g in got[4:7]] == ["en", "de", "en"] and got[6][1] == 1.0
    assert got[7][0] in ("de", "en") and got[8] == got[9]
    nothing = train_language_model(rows.select("text", F.lit(None).cast("string").alias("lang")))
    assert {tuple(r) for r in predict_language(rows, nothing).select("lang_pred", "score").collect()} == {("und", 0.0)}
    assert predict_language(rows.limit(0), model).count() == 0


def plain_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k):
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counts:
            if i is None or not c:
                continue
            m = 100 - 75 + (75 * c.total() * n_docs) // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m))
                for t in plain_terms(text)
            )
            scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scored if x[0] < 0)[:k], 1)]
    return sorted(out, key=str)


def test_ranking_matches_scoring_every_document(spark):
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("Ab", "cé", "Éd", "x9", "ß") for b in range(60)]
    text = lambda n: "".join(rng.choice(words[: rng.choice([5, 60, 300])]) + rng.choice([" ", "-", "\n", "__", "."]) for _ in range(n))
    docs = [(k, text(rng.randrange(0, 90))) for k in range(700)]
    docs += [(900, docs[3][1]), (901, docs[3][1]), (5, docs[5][1]), (902, None), (None, text(20)), (903, " -- "), (904, text(400_000))]
    items = [(k, text(rng.randrange(1, 30))) for k in range(40)] + [(3, "ab1 ab1 AB1"), (50, None), (51, "nowhere"), (None, "cé7")]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    queries = spark.createDataFrame(items, "item_id long, text string")
    for block in (7, 1000):
        found = [tuple(r) for r in rank_documents(df, queries, 10, block=block).collect()]
        assert sorted(found, key=str) == plain_ranking(docs, items, 10)


def test_searching_nothing_or_for_nothing(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b")], "item_id long, text string")
    assert rank_documents(docs, items.limit(0)).count() == 0
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs.where("text is null"), items).count() == 0
    assert rank_documents(docs, items).count() == 1
