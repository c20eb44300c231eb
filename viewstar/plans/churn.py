"""Churn model jobs: train and evaluate on labelled users, score the rest."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstar.operators import ml
from viewstar.operators.users import churn_risk_deciles


def train_churn_model(
    users: DataFrame,
    engagements: DataFrame,
    content: DataFrame,
    churn_outcomes: DataFrame,
    model_path: str,
) -> DataFrame:
    """Train on labelled users outside the evaluation split, save, score the held-out users.

    Returns one row per held-out labelled user: UserID, Churned,
    ChurnProbability. The pipeline (scaler and model) is saved to
    ``model_path``, which must not exist yet (each model version gets its own path).
    """
    features = ml.user_features(users, engagements, content)
    labelled = ml.labelled_users(features, churn_outcomes)
    held_out = ml.is_held_out(F.col("UserID"))
    model = ml.train_churn_model(labelled.where(~held_out))
    model.write().save(model_path)
    scored = ml.churn_probability(model, labelled.where(held_out))
    return scored.select("UserID", "Churned", "ChurnProbability")


def score_churn_risk(
    spark: SparkSession,
    users: DataFrame,
    engagements: DataFrame,
    content: DataFrame,
    churn_outcomes: DataFrame,
    model_path: str,
    scores_path: str,
) -> DataFrame:
    """Score every user without a known outcome with the saved model.

    Writes the scores table (UserID, ChurnProbability, RiskDecile) to
    ``scores_path`` and returns it as read back.
    """
    model = PipelineModel.load(model_path)
    features = ml.user_features(users, engagements, content)
    unlabelled = features.join(
        churn_outcomes.select(F.col("user_id").alias("UserID")), "UserID", "left_anti"
    )
    scored = ml.churn_probability(model, unlabelled).select("UserID", "ChurnProbability")
    with_deciles = churn_risk_deciles(scored)
    with_deciles.select("UserID", "ChurnProbability", "RiskDecile").write.mode("error").parquet(
        scores_path
    )
    return spark.read.parquet(scores_path)


def area_under_roc(scored: DataFrame, label: str = "Churned", score: str = "ChurnProbability") -> float:
    """Area under the ROC curve, ties counted half, from rank sums (one aggregate)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol="_label", metricName="areaUnderROC"
    )
    return evaluator.evaluate(scored.withColumn("_label", F.col(label).cast("double")))
