"""Hand-built tables with the cases that the obvious Spark spelling gets wrong.

Nine made-up sessions: null flags, null users and titles, two keys sharing a
title, a mean of exactly 40.5 minutes, sessions at midnight and at 23:59:59.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from viewstar.functions.text import percent_label
from viewstar.operators import content, traffic, users
from viewstar.schema import CONTENT, ENGAGEMENTS, USERS


@pytest.fixture(scope="module")
def tables(spark):
    user_rows = [
        (1, "18-24", "F", "Free", None, None),
        (2, "25-34", "M", "Premium", None, None),
        (3, "35-44", "F", "Voyo", None, None),
        (4, "45-54", "M", "Free", None, None),
        (5, "55+", "F", None, None, None),
    ]
    content_rows = [
        (1, "Alpha", "Series", None, None, None, "Adults"),
        (2, "Alpha", "Series", None, None, None, "Kids"),
        (3, "Beta", "Series", None, None, None, "Adults"),
        (4, "Gamma", "Movie", None, None, None, "General"),
        (5, "Delta", "News", None, None, None, "General"),
    ]
    ts = datetime.fromisoformat
    session_rows = [
        (1, 1, 1, None, ts("2024-01-01 20:00:00"), 40, True, 0),
        (2, 1, 1, None, ts("2024-01-02 20:30:00"), 41, False, 1),
        (3, 2, 2, None, ts("2024-01-01 20:15:00"), 20, None, 2),
        (4, 2, 3, None, ts("2024-01-01 23:59:59"), 21, False, 0),
        (5, 2, 4, None, ts("2024-01-02 00:00:00"), 41, None, 5),
        (6, 3, 3, None, ts("2024-01-02 20:45:00"), 21, True, 0),
        (7, 5, None, None, ts("2024-01-04 09:00:00"), 10, False, None),
        (8, None, 4, None, ts("2024-01-04 09:30:00"), 30, None, 0),
        (9, 5, 4, None, ts("2024-01-04 11:00:00"), None, None, None),
    ]
    sessions = [row + (ts("2024-01-05 00:00:00"),) for row in session_rows]
    return (
        spark.createDataFrame(user_rows, USERS),
        spark.createDataFrame(content_rows, CONTENT),
        spark.createDataFrame(sessions, ENGAGEMENTS),
    )


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_content_performance(tables):
    _, c, e = tables
    assert rows(content.content_performance(e, c)) == sorted(
        [("Gamma", "Movie", 3, None, 1), ("Alpha", "Series", 3, "33.33%", 1), ("Beta", "Series", 2, "50.00%", 2)],
        key=repr,
    )


def test_content_performance_by_audience(tables):
    _, c, e = tables
    assert rows(content.content_performance_by_audience(e, c)) == sorted(
        [
            ("Gamma", "Movie", "General", 3, None, 1),
            ("Alpha", "Series", "Adults", 2, "50.00%", 1),
            ("Beta", "Series", "Adults", 2, "50.00%", 1),
            ("Alpha", "Series", "Kids", 1, None, 2),
        ],
        key=repr,
    )


def test_churn_features_extended(tables):
    u, c, e = tables
    assert rows(users.churn_features_extended(u, e, c)) == sorted(
        [
            (1, "18-24", "Free", 2, 81, 1, "Series"),
            (2, "25-34", "Premium", 3, 82, 7, "Series"),
            (3, "35-44", "Voyo", 1, 21, 0, "Series"),
            (4, "45-54", "Free", 0, None, None, None),
            (5, "55+", None, 2, 10, None, "Movie"),
        ],
        key=repr,
    )


def test_prime_time_revenue(tables):
    u, _, e = tables
    assert rows(traffic.prime_time_revenue(e, u)) == sorted(
        [
            (0, 1, Decimal("0.41")),
            (9, 1, Decimal("0.10")),
            (11, 1, None),
            (20, 3, Decimal("4.46")),
            (23, 1, Decimal("0.21")),
        ],
        key=repr,
    )


def test_daily_traffic(tables):
    _, _, e = tables
    assert rows(traffic.daily_traffic(e)) == sorted(
        [(date(2024, 1, 1), 3, 2), (date(2024, 1, 2), 3, 3), (date(2024, 1, 4), 3, 1)], key=repr
    )


def test_demographic_engagement_truncates_and_orders(tables):
    u, c, e = tables
    result = [tuple(r) for r in traffic.demographic_engagement(u, e, c).collect()]
    assert sorted(result, key=repr) == sorted(
        [
            ("18-24", "F", "Series", 2, 81, 40, "Medium Engagement"),
            ("25-34", "M", "Series", 2, 41, 20, "Low Engagement"),
            ("25-34", "M", "Movie", 1, 41, 41, "High Engagement"),
            ("35-44", "F", "Series", 1, 21, 21, "Medium Engagement"),
            ("55+", "F", None, 1, 10, 10, "Low Engagement"),
            ("55+", "F", "Movie", 1, None, None, "Low Engagement"),
        ],
        key=repr,
    )
    views = [r[3] for r in result]
    assert views == sorted(views, reverse=True)


def test_empty_sessions_keep_every_user(tables, spark):
    u, c, _ = tables
    empty = spark.createDataFrame([], ENGAGEMENTS)
    assert users.churn_features(u, empty).count() == 5
    assert users.churn_features_extended(u, empty, c).count() == 5
    assert content.content_performance(empty, c).count() == 0
    assert traffic.daily_traffic(empty).count() == 0


@pytest.mark.parametrize(
    "part, whole, label",
    [(1, 32, "3.13%"), (0, 5, "0.00%"), (5, 5, "100.00%"), (97, 344, "28.20%"), (1, 8, "12.50%")],
)
def test_percent_label_rounds_half_away_from_zero(spark, part, whole, label):
    df = spark.range(1).select(percent_label(F.lit(part), F.lit(whole)).alias("p"))
    assert df.first()["p"] == label


def test_correlation_of_constant_column_is_null(spark):
    features = spark.createDataFrame(
        [(1, "Free", 3, 10, 1), (2, "Free", 3, 20, 2), (3, "Plus", 3, 30, 5)],
        "UserID long, Tier string, TotalSessions long, TotalMinutesWatched long, TotalBufferingEvents long",
    )
    row = users.loyalty_buffering_correlation(features).first()
    assert row["Users"] == 3
    assert row["SessionsVsBuffering"] is None
    assert row["SessionsVsBufferingRate"] is None
