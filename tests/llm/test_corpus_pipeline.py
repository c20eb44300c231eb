"""The corpus stages from raw tables to training sequences."""

from __future__ import annotations

import random

import corpus_pipeline


def test_documents_become_sequences(spark, tmp_path):
    # Made-up documents: clean prose, shouted junk, exact and near copies, and a passage that many share.
    rng = random.Random(2)
    words = [f"{a}{b}" for a in ("ber", "lin", "ost", "wal") for b in ("en", "er", "ung", "e", "lich", "heit")]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(300)) for _ in range(n)) + "."
    passage = prose(60)
    docs = [(k, prose(150), f"s{k % 4}", 1) for k in range(120)]
    docs += [(200 + k, " ".join(f"BUY!!{rng.randrange(9)} $$$" for _ in range(80)), "s1", 0) for k in range(60)]
    docs += [(300 + k, docs[3][1], "s2", 1) for k in range(5)] + [(3, docs[3][1], "s3", 1)] * 2 + [(None, docs[7][1], None, 1)]
    docs += [(400 + k, f"{prose(80)} {passage} {prose(80)}", "s0", 1) for k in range(6)] + [(500, None, "s0", 1), (501, "", "s0", 1)]
    folder = str(tmp_path)
    frame = spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s, _ in docs], "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, q, 0) for i, _, _, q in docs if i is not None], "doc_id long, quality long, toxic long")
    frame.write.parquet(f"{folder}/documents.parquet")
    labels.dropDuplicates(["doc_id"]).write.parquet(f"{folder}/labels.parquet")

    good = corpus_pipeline.keep_good_documents(spark, frame, folder)
    ids = [r["doc_id"] for r in good.collect()]
    assert good.columns == frame.columns and not any(200 <= (i or 0) < 300 for i in ids) and set(range(120)) <= set(ids)
    single = corpus_pipeline.keep_one_of_each_group(spark, good, folder)
    texts = [r["text"] for r in single.collect()]
    assert texts.count(docs[3][1]) == texts.count(docs[7][1]) == 1 and {d[1] for d in docs[:120]} <= set(texts)
    cut = corpus_pipeline.cut_repeated_passages(spark, single, folder)
    assert cut.count() == len(texts) and sum(passage in (r["text"] or "") for r in cut.collect()) == 1

    found = corpus_pipeline.run(spark, folder).collect()
    packed = {i for r in found for i in r["doc_ids"]}
    assert packed and packed <= set(ids) and all(r["n_words"] <= 2048 for r in found)


def test_empty_tables_pass(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality long, toxic long").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
