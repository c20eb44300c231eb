"""Tasks that sort or aggregate by key get a bounded number of rows, however well those compress."""

from __future__ import annotations

import re
import tempfile
from collections import Counter

import pytest

from tests.compare import assert_same_rows
from viewstar.functions import keys
from viewstar.operators import  integrity
from viewstar.plans import runs
from viewstar.sources.tables import Tables


def _reasons(spark, location):
    t = Tables(spark, location)
    return integrity.quarantine_reasons(t.engagements, t.users, t.content, t.devices)


@pytest.mark.parametrize("query", [runs.co_viewing_pairs, runs.visit_length_distribution, runs.viewing_visits])
def test_no_shuffle_of_viewers_is_left_to_the_session_settings(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    left = re.findall(r"hashpartitioning\(([^)]*), \d+\), ENSURE_REQUIREMENTS", plan)
    assert not [keys for keys in left if "user_id" in keys.lower() or "UserID" in keys or "ContentB" in keys and "ContentA" in keys]


def test_rows_stay_in_their_tasks_for_references_to_short_tables(spark, small_dir):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        found = _reasons(spark, small_dir)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert_same_rows(found, small_dir, integrity.QUARANTINE_REASONS_SQL)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
