"""Odds ratios of churn: an unpenalised logistic regression by Newton's method.

Users are first counted per distinct feature values, so each round is one
aggregation over that smaller table; the driver sees only sums over all users.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstar.functions.pricing import is_free_tier
from viewstar.operators.users import churn_features
from viewstar.session import reliable_checkpoint

FEATURES = ("Sessions", "StallsPerSession", "FreeTier")
# The last step of a finished fit is smaller than this.
CONVERGED = 1e-9
# Beyond this ratio of its eigenvalues the information matrix counts as singular: a
# feature is constant, follows from the others, or separates the outcomes.
SINGULAR = 1e12


def _moments(counted: DataFrame) -> tuple[int, dict[str, tuple[float, float]]]:
    """Number of users, and (mean, population deviation) of the two features that are standardised."""
    scaled = FEATURES[:2]
    totals = counted.agg(F.sum("users").alias("users"), *[F.sum(F.col("users") * F.col(f)).alias(f) for f in scaled]).first()
    users = totals["users"] or 0
    if not users:
        return 0, {}
    means = {f: totals[f] / users for f in scaled}
    squares = counted.agg(*[F.sum(F.col("users") * (F.col(f) - means[f]) ** 2).alias(f) for f in scaled]).first()
    return users, {f: (means[f], (squares[f] / users) ** 0.5) for f in scaled}


def _likelihood_terms(points: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood at ``weights`` with its gradient and information matrix."""
    size = len(weights)
    x = [F.col(f"x{i}") for i in range(size)]
    margin = reduce(add, [F.lit(float(w)) * column for w, column in zip(weights, x)])
    scored = points.withColumn("margin", margin).withColumn("p", 1 / (1 + F.exp(-F.col("margin"))))
    # log(1 + e^m) without overflow
    softplus = F.greatest(F.col("margin"), F.lit(0.0)) + F.log1p(F.exp(-F.abs("margin")))
    users, p, churned = F.col("users"), F.col("p"), F.col("churned")
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    row = scored.agg(
        F.sum(users * (churned * F.col("margin") - softplus)),
        *[F.sum(users * (churned - p) * x[i]) for i in range(size)],
        *[F.sum(users * p * (1 - p) * x[i] * x[j]) for i, j in pairs],
    ).first()
    information = np.zeros((size, size))
    for (i, j), value in zip(pairs, row[1 + size :]):
        information[i, j] = information[j, i] = value
    return row[0], np.array(row[1 : 1 + size]), information


def _greatest_likelihood(points: DataFrame, size: int) -> np.ndarray | None:
    """The weights of greatest likelihood, or None if no unique finite ones exist.

    The likelihood is concave: Newton steps, halved while they lower it, reach the
    maximum, or run off along a separating direction until the information matrix
    is singular. Either ends the loop.
    """
    weights = np.zeros(size)
    value, gradient, information = _likelihood_terms(points, weights)
    while np.linalg.cond(information) < SINGULAR:
        step = np.linalg.solve(information, gradient)
        if np.abs(step).max() < CONVERGED:
            return weights + step
        after = _likelihood_terms(points, weights + step)
        # A step that rounding alone makes look worse is taken as it is.
        while after[0] < value - 1e-12 * abs(value):
            step = step / 2
            after = _likelihood_terms(points, weights + step)
        weights = weights + step
        value, gradient, information = after
    return None


def churn_drivers(users: DataFrame, engagements: DataFrame, churn_outcomes: DataFrame) -> DataFrame:
    """How many times greater the odds of churn are per feature: always three rows.

    Sessions and stalls per session are per standard deviation, the free tier against
    all others. Covers users with known stalls and a known outcome. The ratios are
    null if the data do not determine them, as with a constant feature.
    """
    known = churn_features(users, engagements).where(F.col("TotalBufferingEvents").isNotNull())
    counted = reliable_checkpoint(
        known.join(churn_outcomes.select(F.col("user_id").alias("UserID"), "churned"), "UserID")
        .groupBy(
            F.col("TotalSessions").cast("double").alias("Sessions"),
            (F.col("TotalBufferingEvents") / F.col("TotalSessions")).alias("StallsPerSession"),
            F.coalesce(is_free_tier(F.col("Tier")), F.lit(False)).cast("double").alias("FreeTier"),
            F.col("churned").cast("double").alias("churned"),
        )
        .agg(F.count(F.lit(1)).alias("users"))
    )
    total, moments = _moments(counted)
    weights = None
    if total and all(deviation > 0 for _, deviation in moments.values()):
        scaled = [((F.col(f) - mean) / deviation) for f, (mean, deviation) in moments.items()]
        columns = [F.lit(1.0), *scaled, F.col("FreeTier")]
        points = counted.select("users", "churned", *[c.alias(f"x{i}") for i, c in enumerate(columns)])
        weights = _greatest_likelihood(points, len(columns))
    ratios = [None] * len(FEATURES) if weights is None else [float(r) for r in np.exp(weights[1:])]
    rows = [(feature, ratio, total) for feature, ratio in zip(FEATURES, ratios)]
    return users.sparkSession.createDataFrame(rows, "Feature string, OddsRatio double, Users bigint")
