"""Quality of the trained models on the largest test tables (held-out data only)."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F
from viewstar.plans.churn import area_under_roc, score_churn_risk, train_churn_model
from viewstar.sources.tables import Tables
from viewstar.operators.traffic import daily_traffic


def test_churn_model_ranks_held_out_users(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.1"))
    model_path = os.path.join(tempfile.mkdtemp(prefix="viewstar-model-"), "churn")
    held_out = train_churn_model(t.users, t.engagements, t.content, t.churn_outcomes, model_path)
    assert held_out.where(F.pmod("UserID", F.lit(5)) != 0).count() == 0
    assert held_out.count() >= 1000
    assert area_under_roc(held_out) >= 0.70
    scores_path = os.path.join(tempfile.mkdtemp(prefix="viewstar-scores-"), "scores")
    scores = score_churn_risk(
        spark, t.users, t.engagements, t.content, t.churn_outcomes, model_path, scores_path
    )
    unlabelled = t.users.join(t.churn_outcomes, "user_id", "left_anti").count()
    stats = scores.agg(
        F.count(F.lit(1)), F.min("RiskDecile"), F.max("RiskDecile"),
        F.min("ChurnProbability"), F.max("ChurnProbability"),
    ).first()
    assert stats[0] == unlabelled
    assert (stats[1], stats[2]) == (1, 10)
    assert 0.0 <= stats[3] <= stats[4] <= 1.0
