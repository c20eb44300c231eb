"""Hand-made rows for shared accounts, completion, restated revenue, churn drivers and the feed load."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from viewstar.operators.churn_drivers import churn_drivers
from viewstar.operators.completion import title_completion
from viewstar.operators.intervals import minutes_by_clock_hour
from viewstar.operators.restatements import revenue_restatements
from viewstar.operators.sharing import account_sharing
from viewstar.plans.feed_load import append_checked_batches, load_warehouse_from_feed
from viewstar.schema import AD_IMPRESSIONS, CHURN_OUTCOMES, CONTENT, DEVICES, ENGAGEMENTS, TITLE_RUNTIMES, USERS
from viewstar.session import scratch_path
from viewstar.sources.warehouse import Warehouse

ARRIVED = datetime(2026, 10, 2)


def session(key, user=1, title=1, device=1, start=datetime(2026, 10, 1, 20), minutes=60, stalls=0, arrived=ARRIVED):
    return (key, user, title, device, start, minutes, False, stalls, arrived)


def sessions(spark, rows):
    return spark.createDataFrame(rows, ENGAGEMENTS)


def people(spark, tiers):
    return spark.createDataFrame([(k, "25-34", "F", tier, "DE", "Ad") for k, tier in tiers.items()], USERS)


def test_devices_in_use_at_once(spark):
    nine = datetime(2026, 10, 1, 21)
    rows = [
        session(1, device=1, minutes=90),  # 20:00-21:30
        session(2, device=1, start=nine, minutes=60),  # 21:00-22:00, same device
        session(3, device=2, start=datetime(2026, 10, 1, 21, 15), minutes=60),  # to 22:15
        session(4, device=3, start=datetime(2026, 10, 1, 21, 45), minutes=15),
        session(5, user=2, device=1, minutes=60),
        session(6, user=2, device=2, start=nine, minutes=60),  # starts as the other ends
        session(7, user=None, device=1),
        session(7, user=None, device=2),
    ]
    found = [tuple(r) for r in account_sharing(sessions(spark, rows)).collect()]
    assert found == [(1, 3, datetime(2026, 10, 1, 21, 15), 45.0)]


def test_sittings_add_up_to_a_finished_title(spark):
    titles = spark.createDataFrame([(k, f"T{k}", "Movie", None, None, None, None) for k in (1, 2, 3)], CONTENT)
    runtimes = spark.createDataFrame([(1, 100), (2, 0)], TITLE_RUNTIMES)
    rows = [
        session(1, user=1, minutes=50),
        session(2, user=1, minutes=40),
        session(2, user=1, minutes=40),
        session(3, user=2, minutes=89),
        session(4, user=3, minutes=10),
        session(5, user=3, title=2),
    ]
    found = {r["ContentID"]: tuple(r)[2:] for r in title_completion(titles, sessions(spark, rows), runtimes).collect()}
    assert found == {1: (100, 3, 1, pytest.approx(1 / 3), True), 2: (None, 1, None, None, None), 3: (None, 0, None, None, None)}


def test_a_correction_restates_both_dates(spark):
    later = datetime(2026, 10, 5)
    rows = [
        session(1, minutes=100),
        session(1, minutes=100, arrived=datetime(2026, 10, 3)),
        session(1, minutes=200, start=datetime(2026, 9, 30, 9), arrived=later),
        session(2, minutes=None),
    ]
    found = sorted(tuple(r) for r in revenue_restatements(sessions(spark, rows), people(spark, {1: "Free"})).collect())
    assert found == [
        (date(2026, 9, 30), date(2026, 10, 5), 1, Decimal("10.00"), Decimal("10.00")),
        (date(2026, 10, 1), date(2026, 10, 2), 2, Decimal("5.00"), Decimal("5.00")),
        (date(2026, 10, 1), date(2026, 10, 5), 1, None, Decimal("-5.00")),
    ]


def _drivers(spark, viewers):
    """``viewers``: (sessions, stalls, tier, churned) each."""
    rows, key = [], 0
    for user, (count, stalls, _, _) in enumerate(viewers):
        for k in range(count):
            key += 1
            rows.append(session(key, user=user, stalls=stalls if k == 0 else 0))
    outcomes = spark.createDataFrame([(u, v[3], date(2027, 1, 1)) for u, v in enumerate(viewers)], CHURN_OUTCOMES)
    users = people(spark, {u: v[2] for u, v in enumerate(viewers)})
    return {r["Feature"]: r["OddsRatio"] for r in churn_drivers(users, sessions(spark, rows), outcomes).collect()}


def test_odds_ratios_solve_the_likelihood_equations(spark):
    viewers = [(1 + k % 4, (k * 7) % 5, "Free" if k % 3 else "Premium", (k * k + k // 3) % 5 < 2) for k in range(40)]
    ratios = _drivers(spark, viewers)
    features = [[v[0] for v in viewers], [v[1] / v[0] for v in viewers]]
    scaled = []
    for values in features:
        mean = sum(values) / len(values)
        deviation = math.sqrt(sum((x - mean) ** 2 for x in values) / len(values))
        scaled.append([(x - mean) / deviation for x in values])
    columns = [*scaled, [float(v[2] == "Free") for v in viewers]]
    weights = [math.log(ratios[name]) for name in ("Sessions", "StallsPerSession", "FreeTier")]
    margins = [sum(w * c[i] for w, c in zip(weights, columns)) for i in range(len(viewers))]
    churned = [float(v[3]) for v in viewers]
    low, high = -50.0, 50.0  # the constant, by bisection
    for _ in range(200):
        constant = (low + high) / 2
        surplus = sum(churned) - sum(1 / (1 + math.exp(-m - constant)) for m in margins)
        low, high = (constant, high) if surplus > 0 else (low, constant)
    residuals = [y - 1 / (1 + math.exp(-m - constant)) for y, m in zip(churned, margins)]
    for column in columns:
        assert abs(sum(r * x for r, x in zip(residuals, column))) < 1e-7


@pytest.mark.parametrize(
    "viewers",
    [
        [],
        [(1 + k % 3, k % 4, "Free" if k % 2 else None, True) for k in range(12)],  # one outcome
        [(2, k % 4, "Free" if k % 2 else None, k % 3 == 0) for k in range(12)],  # constant feature
        [(1 + k % 5, (3 * k) % 4, "Free" if k % 2 else "Basic", k % 2 == 1) for k in range(20)],  # the tier tells all
    ],
)
def test_undetermined_odds_are_null(spark, viewers):
    assert _drivers(spark, viewers) == {"Sessions": None, "StallsPerSession": None, "FreeTier": None}


def test_refused_batches_use_no_keys(spark):
    titles = spark.createDataFrame([(1, "T", None, None, None, None, None)], CONTENT)
    players = spark.createDataFrame([(1, "TV", "1", "LAN")], DEVICES)
    users, path = people(spark, {1: "Free"}), scratch_path(spark, "test-sessions")
    first = [session(None, arrived=datetime(2026, 10, 2, h, 5)) for h in (1, 1, 2, 3)] + [session(None, user=9, arrived=datetime(2026, 10, 2, 2))]
    report = append_checked_batches(spark, path, sessions(spark, first), users, titles, players)
    found = sorted((r["BatchHour"].hour, *tuple(r)[1:]) for r in report.collect())
    assert found == [(1, 2, 0, True, 1, 2), (2, 2, 1, False, None, None), (3, 1, 0, True, 3, 3)]
    again = append_checked_batches(spark, path, sessions(spark, first[:1]), users, titles, players)
    assert [tuple(r)[3:] for r in again.collect()] == [(True, 4, 4)]
    assert sorted(r["engagement_id"] for r in spark.read.parquet(path).collect()) == [1, 2, 3, 4]


def test_a_quarantined_title_takes_its_sessions_and_ads_along(spark):
    tables = {
        "users": people(spark, {1: "Free"}),
        "content": spark.createDataFrame([(1, "T", None, None, None, None, None), (2, "T" * 201, None, None, None, None, None)], CONTENT),
        "devices": spark.createDataFrame([(1, "TV", "1", "LAN")], DEVICES),
        "engagements": sessions(spark, [session(1), session(2, title=2), session(3, user=7, title=2), session(4, user=None)]),
        "ad_impressions": spark.createDataFrame([(1, 1, 30, False, None), (2, 2, 30, False, None), (3, 8, 30, True, None)], AD_IMPRESSIONS),
    }
    location = scratch_path(spark, "test-warehouse")
    warehouse = Warehouse(spark, "loaded_" + location[-8:], location)
    report = load_warehouse_from_feed(spark, tables, warehouse, scratch_path(spark, "test-quarantine"))
    assert sorted(tuple(r) for r in report.collect()) == [
        ("ad_impressions", 2, "engagement_id", "quarantined"),
        ("ad_impressions", 3, "engagement_id", "missing"),
        ("content", 2, "title", "too_long"),
        ("engagements", 2, "content_id", "quarantined"),
        ("engagements", 3, "user_id", "missing"),
    ]
    loaded = {name: warehouse.table(name).count() for name in tables}
    assert loaded == {"users": 1, "content": 1, "devices": 1, "engagements": 2, "ad_impressions": 1}


def test_minutes_across_a_clock_change_are_the_same_in_every_time_zone(spark):
    skipped = datetime(2026, 3, 29, 2, 30)  # the clocks in Prague go from 02:00 to 03:00
    played = sessions(spark, [session(1, start=skipped), session(2, device=2, start=skipped)])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Prague")
        hours = sorted(tuple(r) for r in minutes_by_clock_hour(played).collect())
        shared = [tuple(r) for r in account_sharing(played).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hours == [(datetime(2026, 3, 29, 2), 60.0, 2), (datetime(2026, 3, 29, 3), 60.0, 2)]
    assert shared == [(1, 2, skipped, 60.0)]
