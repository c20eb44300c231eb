"""Lasting views, date folders and appends of the warehouse; audiences and key ranges beside it."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from viewstar.operators.audience import distinct_viewers, write_audiences
from viewstar.operators.content import content_performance
from viewstar.operators.traffic import daily_traffic, prime_time_revenue
from viewstar.operators.users import churn_features
from viewstar.plans.lasting_views import LASTING_VIEWS, deploy_reporting_warehouse, view_totals
from viewstar.schema import STAR_TABLES
from viewstar.session import scratch_path
from viewstar.sources.tables import Tables
from viewstar.sources.warehouse import Warehouse
from tests.compare import normalised


@pytest.fixture(scope="module")
def deployed(spark, odd_dir):
    t = Tables(spark, odd_dir)
    location = scratch_path(spark, "test-deploy")
    warehouse = Warehouse(spark, "deployed_" + location[-8:], location)
    report = deploy_reporting_warehouse(spark, {n: getattr(t, n) for n in STAR_TABLES}, warehouse, scratch_path(spark, "test-quarantine"))
    return warehouse, {r["ViewName"]: (r["Rows"], r["Total"]) for r in report.collect()}


def test_views_equal_the_reports_in_another_session(spark, deployed):
    warehouse, _ = deployed
    users, content, engagements = (warehouse.table(n) for n in ("users", "content", "engagements"))
    reports = (content_performance(engagements, content), churn_features(users, engagements), prime_time_revenue(engagements, users), daily_traffic(engagements))
    other = spark.newSession()
    for name, report in zip(LASTING_VIEWS, reports):
        view = other.table(f"{warehouse.database}.{name}")
        assert [(f.name, f.dataType) for f in view.schema] == [(f.name, f.dataType) for f in report.schema]
        assert normalised(map(tuple, view.collect())) == normalised(map(tuple, report.collect()))


def test_totals_count_the_loaded_sessions_and_follow_the_tables(spark, deployed):
    warehouse, totals = deployed
    engagements = warehouse.table("engagements")
    assert len(totals) == 4 and totals["v_DailyTraffic"][1] == engagements.count() > 0
    assert totals["v_UserChurnFeatures"] == (warehouse.table("users").count(), engagements.where("user_id is not null").count())
    warehouse.append("engagements", engagements.drop("engagement_id").limit(3))
    after = {r["ViewName"]: r["Total"] for r in view_totals(spark.newSession(), warehouse.database).collect()}
    assert after["v_DailyTraffic"] == totals["v_DailyTraffic"][1] + 3


def test_audiences_merge_to_exact_distinct_viewers(spark, odd_dir):
    engagements = Tables(spark, odd_dir).engagements
    stored = write_audiences(engagements, scratch_path(spark, "test-audiences"))
    started = engagements.where("started_at is not null")
    by_hour = started.groupBy(F.hour("started_at").alias("HourOfDay")).agg(F.count_distinct("user_id").alias("Viewers"))
    assert normalised(map(tuple, distinct_viewers(stored, "HourOfDay").collect())) == normalised(map(tuple, by_hour.collect()))
    assert distinct_viewers(stored).first()[0] == started.select("user_id").dropna().distinct().count()
    assert distinct_viewers(stored.limit(0)).first()[0] == 0
    ids = spark.createDataFrame([(i, 1) for i in (-5, -1, 0, 1, 32768, 32769, 2**40, 2**40)], "user_id long, n int")
    odd = ids.withColumn("started_at", F.lit("2026-10-01 05:00:00").cast("timestamp_ntz"))
    assert distinct_viewers(write_audiences(odd, scratch_path(spark, "test-audiences"))).first()[0] == 7
