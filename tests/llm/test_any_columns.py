"""Every operator that hands its input columns on takes columns of any name."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from viewstar.llm.language import predict_language, train_language_model
from viewstar.llm.mixture import mix_sources, take_copies
from viewstar.llm.near_duplicates import drop_near_duplicates, with_near_groups
from viewstar.llm.quality import Model, score_documents
from viewstar.llm.repeated_passages import remove_repeated_passages
from viewstar.llm.shards import assign_shards
from viewstar.llm.url_rules import judge_urls, rules_table

EXTRA = ["best", "depth", "near_group", "score", "target", "label", "copies", "rule", "bits", "marks", "hash_bits", "row_key", "mix_seed", "_source", "_doc", "N"]
ADDED = {"near_group", "score", "target", "copies", "rule"}


def zero_model() -> Model:
    import numpy as np

    return Model(np.zeros(1 << 22, np.float32), 0.0)


OPERATORS = {
    "urls": lambda df: judge_urls(df.withColumnRenamed("text", "url"), rules_table(df.sparkSession, [("a.com/", "block")])).withColumnRenamed("url", "text"),
    "passages": remove_repeated_passages,
    "quality": lambda df: score_documents(df, zero_model()),
    "groups": with_near_groups,
    "one of each group": drop_near_duplicates,
    "mixture": mix_sources,
    "copies": lambda df: take_copies(mix_sources(df)),
    "shards": assign_shards,
    "language": lambda df: predict_language(df, train_language_model(df, "source")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass(spark, name):
    rows = [(k, f"http://a.com/{k} word{k} more{k}", "en") for k in range(5)] + [(None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    df = df.withColumns({c: F.lit(f"given {c}") for c in EXTRA})
    out = OPERATORS[name](df)
    rows = out.collect()
    assert rows and set(df.columns) - ADDED <= set(out.columns)
    for c in set(EXTRA) - ADDED:
        assert {r[c] for r in rows} == {f"given {c}"}
