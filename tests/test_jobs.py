"""Properties of the jobs whose results plain SQL cannot state exactly."""

from __future__ import annotations

import os
import re
import tempfile
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_rows
from viewstar.functions.clock import clock_hour
from viewstar.operators import approx, graph, integrity, synthetic, users
from viewstar.operators.dedup import LATEST_DELIVERY_SQL
from viewstar.operators.sequence import assign_consecutive_keys
from viewstar.plans import runs
from viewstar.plans.publish import publish_and_export_reports
from viewstar.plans.warehouse_jobs import flag_bad_rows, merge_engagements, refresh_warehouse, validation_counts
from viewstar.schema import SCHEMAS, STAR_TABLES
from viewstar.sources.csv_export import export_csv, read_csv
from viewstar.sources.tables import Tables
from viewstar.sources.warehouse import Warehouse

DATASETS = ["sf0.001", "odd"]


def _dir(data_root, name):
    return os.path.join(data_root, name)


@pytest.mark.parametrize("dataset", DATASETS)
def test_consecutive_keys_do_not_depend_on_partitioning(spark, data_root, dataset):
    e = Tables(spark, _dir(data_root, dataset)).engagements
    order = ["started_at", "received_at", "engagement_id", "user_id", "watch_minutes"]
    one = assign_consecutive_keys(e.repartition(1), order, "k", partitions=3)
    many = assign_consecutive_keys(e.repartition(7), order, "k", partitions=5)
    rows_one = Counter(tuple(r) for r in one.collect())
    rows_many = Counter(tuple(r) for r in many.collect())
    assert rows_one == rows_many
    keys = sorted(r["k"] for r in one.select("k").collect())
    assert keys == list(range(1, e.count() + 1))


@pytest.mark.parametrize("dataset", DATASETS)
def test_approximate_distinct_counts_within_five_percent(spark, data_root, dataset):
    d = _dir(data_root, dataset)
    t = Tables(spark, d)
    exact = {r["Date"]: r["UniqueViewers"] for r in runs.daily_traffic(spark, d).collect()}
    estimate = {r["Date"]: r["ApproxViewers"] for r in approx.approx_daily_unique_viewers(t.engagements).collect()}
    assert set(exact) == set(estimate)
    for key, value in exact.items():
        assert abs(estimate[key] - value) <= 0.05 * value
    exact_hour = {r["HourOfDay"]: r["ActiveUsers"] for r in runs.prime_time_revenue(spark, d).collect()}
    est_hour = {
        r["HourOfDay"]: r["ApproxActiveUsers"]
        for r in approx.approx_hourly_active_users(t.engagements, t.users).collect()
    }
    assert set(exact_hour) == set(est_hour)
    for key, value in exact_hour.items():
        assert abs(est_hour[key] - value) <= 0.05 * value
    reach = duckdb_rows(
        d,
        "SELECT content_id, count(DISTINCT user_id) FROM engagements WHERE content_id IS NOT NULL GROUP BY 1",
    )
    est_reach = {r["ContentID"]: r["ApproxReach"] for r in approx.approx_title_reach(t.engagements).collect()}
    assert set(est_reach) == {k for k, _ in reach}
    for key, value in reach:
        assert abs(est_reach[key] - value) <= 0.05 * value


@pytest.mark.parametrize("dataset", DATASETS)
def test_heavy_hitters_and_quantiles(spark, data_root, dataset):
    d = _dir(data_root, dataset)
    t = Tables(spark, d)
    counts = dict(
        duckdb_rows(d, "SELECT content_id, count(*) FROM engagements WHERE content_id IS NOT NULL GROUP BY 1")
    )
    total = sum(counts.values())
    found = {r["ContentID"]: r["ApproxViews"] for r in approx.approx_top_titles(t.engagements).collect()}
    for key, value in counts.items():
        if value > 0.02 * total:
            assert key in found
        if value < 0.005 * total:
            assert key not in found
    for key, value in found.items():
        assert abs(value - counts[key]) <= 0.01 * counts[key]
    values = {}
    for category, minutes in duckdb_rows(
        d,
        "SELECT c.category, e.watch_minutes FROM engagements e LEFT JOIN content c "
        "ON e.content_id = c.content_id WHERE e.watch_minutes IS NOT NULL",
    ):
        values.setdefault(category, []).append(minutes)
    for row in approx.approx_watch_minutes_quantiles(t.engagements, t.content).collect():
        sample = values[row["Category"]]
        for q, name in ((0.5, "Median"), (0.9, "P90")):
            v = row[name]
            assert v in sample
            # No other value's share of sessions up to it comes nearer.
            distance = {m: abs(sum(1 for x in sample if x <= m) / len(sample) - q) for m in set(sample)}
            assert distance[v] <= min(distance.values()) + 1e-12


def test_synthetic_engagements_are_reproducible_and_follow_distributions(spark, data_root):
    t = Tables(spark, _dir(data_root, "sf0.001"))
    as_of = datetime(2027, 1, 1)
    a = synthetic.synthetic_engagements(t.users, t.content, t.devices, 2000, as_of, 42, partitions=1)
    b = synthetic.synthetic_engagements(t.users, t.content, t.devices, 2000, as_of, 42, partitions=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    big = synthetic.synthetic_engagements(t.users, t.content, t.devices, 100_000, as_of, 7)
    stats = big.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("watch_minutes").alias("mean"),
        F.avg(F.col("is_interrupted").cast("double")).alias("interrupted"),
        *[F.avg((F.col("buffering_events") == v).cast("double")).alias(f"b{v}") for v in (0, 1, 2, 5)],
        F.min("watch_minutes").alias("lo"),
        F.max("watch_minutes").alias("hi"),
        F.countDistinct("engagement_id").alias("keys"),
    ).first()
    assert stats["n"] == stats["keys"] == 100_000
    assert abs(stats["mean"] - 61) <= 0.61
    assert abs(stats["interrupted"] - 0.3) <= 0.01
    for v, p in ((0, 0.80), (1, 0.15), (2, 0.04), (5, 0.01)):
        assert abs(stats[f"b{v}"] - p) <= 0.01
    assert (stats["lo"], stats["hi"]) == (2, 120)
    known_users = {r[0] for r in t.users.select("user_id").collect()}
    drawn_users = {r[0] for r in big.select("user_id").distinct().collect()}
    assert drawn_users <= known_users


def test_synthetic_users_follow_observed_shares(spark, data_root):
    observed = Tables(spark, _dir(data_root, "sf0.01")).users
    n = 100_000
    made = synthetic.synthetic_users(observed, n, 42, partitions=3)
    again = synthetic.synthetic_users(observed, n, 42, partitions=8)
    assert made.exceptAll(again).count() == 0
    total = observed.count()
    for column in ("age_group", "gender", "tier", "country", "acquisition_source"):
        source = {r[0]: r[1] / total for r in observed.groupBy(column).count().collect()}
        output = {r[0]: r[1] / n for r in made.groupBy(column).count().collect()}
        assert set(output) <= set(source)
        for value, share in source.items():
            if share >= 0.01:
                assert abs(output.get(value, 0.0) - share) <= 0.01


def test_components_match_union_find(spark, data_root):
    d = _dir(data_root, "sf0.01")
    e = Tables(spark, d).engagements
    pairs = [(r["ContentA"], r["ContentB"]) for r in graph.co_viewing_pairs(e, min_shared=40).collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    expected = {v: find(v) for pair in pairs for v in pair}
    result = {r["ContentID"]: r["Component"] for r in graph.co_viewing_components(e, min_shared=40).collect()}
    assert result == expected


def test_refresh_is_all_or_nothing_and_repeatable(spark, data_root):
    d = _dir(data_root, "sf0.001")
    t = Tables(spark, d)
    location = tempfile.mkdtemp(prefix="viewstar-wh-")
    warehouse = Warehouse(spark, "viewstar_test_refresh", location).create(reset=True)
    dirty = {name: getattr(t, name) for name in STAR_TABLES}
    report = {r["table_name"]: r for r in refresh_warehouse(spark, dirty, warehouse).collect()}
    assert not any(r["written"] for r in report.values())
    assert all(warehouse.table(name).count() == 0 for name in STAR_TABLES)
    clean_users = t.users.where(F.length("gender") <= 1).where(F.length("tier") <= 20)
    clean_users = clean_users.where(F.length("acquisition_source") <= 50)
    clean = {
        "users": clean_users,
        "content": t.content.where(F.length("title") <= 200),
        "devices": t.devices.where(F.length("app_version") <= 20),
        "engagements": spark.createDataFrame([], t.engagements.schema),
        "ad_impressions": spark.createDataFrame([], t.ad_impressions.schema),
    }
    report = refresh_warehouse(spark, clean, warehouse).collect()
    assert all(r["written"] and r["bad_rows"] == 0 for r in report)
    first = sorted(map(tuple, warehouse.table("users").collect()))
    refresh_warehouse(spark, clean, warehouse).collect()
    assert sorted(map(tuple, warehouse.table("users").collect())) == first
    assert len(first) == clean_users.count()


def _small_star(spark):
    """Five tables made up for the tests, with null and repeated keys, unknown references and overlong texts."""
    rows = {
        "users": [(1, None, "F", "Free", None, None), (1, None, None, None, None, None), (2, "x" * 21, "FF", None, None, None), (3, None, None, None, None, None)],
        "content": [(1, "t" * 201, None, None, None, None, None, None), (2, None, None, None, None, None, None, None)],
        "devices": [],
        "engagements": [(10, 1, 2), (10, 1, 2), (11, 9, 9), (12, None, None), (None, 3, 1), (None, None, None), (13, 3, 1)],
        "ad_impressions": [(1, 10), (2, 99), (3, None), (None, 13), (4, 13), (4, 99)],
    }
    return {
        name: spark.createDataFrame([(*row, *[None] * (len(SCHEMAS[name]) - len(row)))[: len(SCHEMAS[name])] for row in rows[name]], SCHEMAS[name])
        for name in STAR_TABLES
    }


@pytest.mark.parametrize("rows_per_task", [2, 500_000])
def test_each_bad_row_counts_once_whatever_rules_it_breaks(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(integrity, "ROWS_PER_TASK", rows_per_task)
    counts = validation_counts(_small_star(spark))
    assert counts == {"users": (4, 3), "content": (2, 1), "devices": (0, 0), "engagements": (7, 5), "ad_impressions": (6, 4)}


def test_counting_bad_rows_shuffles_neither_texts_nor_references(spark, small_dir):
    t = Tables(spark, small_dir)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        flagged = flag_bad_rows({name: getattr(t, name) for name in STAR_TABLES})
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        for name in ("users", "engagements"):
            plan = flagged[name].groupBy("_bad").count()._jdf.queryExecution().explainString(mode)
            shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
            columns = {column for inputs in shuffled for column in re.findall(r"(\w+)#", inputs)}
            assert "_ref" in columns and not columns & {"tier", "country", "device_id", "_bad_ref0"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_merge_in_batches_equals_merge_at_once_and_replays_change_nothing(spark, data_root):
    d = _dir(data_root, "odd")
    feed = Tables(spark, d).engagements
    split = datetime(2026, 11, 15)
    batched = tempfile.mkdtemp(prefix="viewstar-merge-")
    merge_engagements(spark, batched, feed.where(F.col("received_at") < split))
    merge_engagements(spark, batched, feed.where(F.col("received_at") >= split))
    result = merge_engagements(spark, batched, feed.where(F.col("received_at") >= split))
    expected = duckdb_rows(d, LATEST_DELIVERY_SQL)
    assert Counter(map(tuple, result.collect())) == Counter(expected)


def test_merge_appends_only_what_is_delivered(spark, small_dir):
    feed = Tables(spark, small_dir).engagements
    root = tempfile.mkdtemp(prefix="viewstar-merge-")
    greatest = feed.agg(F.max("engagement_id")).first()[0]
    before = set(merge_engagements(spark, root, feed).inputFiles())
    late = feed.where(F.col("engagement_id") == greatest).limit(1)
    late = late.withColumns({"received_at": F.lit(datetime(2027, 3, 1)).cast("timestamp_ntz"), "watch_minutes": F.lit(7)})
    table = merge_engagements(spark, root, late)
    assert before < set(table.inputFiles())
    assert table.where(F.col("engagement_id") == greatest).select("watch_minutes").collect() == [(7,)]
    assert table.count() == feed.select("engagement_id").distinct().count()


def test_csv_export_quotes_and_round_trips(spark):
    df = spark.createDataFrame(
        [('a"b,c', 1, None), (" padded ", 2, ""), ("line\nbreak", None, "x")],
        "Title string, Views long, Note string",
    )
    out = os.path.join(tempfile.mkdtemp(prefix="viewstar-csv-"), "report.csv")
    assert export_csv(df, out, order_by=["Title"]) == 3
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.endswith(".csv"))
    assert text.splitlines()[0] == "Title,Views,Note"
    assert '"a""b,c",1,' in text
    back = read_csv(spark, out, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_publish_and_export_writes_four_files(spark, data_root):
    t = Tables(spark, _dir(data_root, "sf0.001"))
    out = tempfile.mkdtemp(prefix="viewstar-export-")
    first = {r["file"]: r["rows"] for r in publish_and_export_reports(spark, t.users, t.content, t.engagements, out).collect()}
    again = {r["file"]: r["rows"] for r in publish_and_export_reports(spark, t.users, t.content, t.engagements, out).collect()}
    assert first == again
    assert first["ai_features.csv"] == t.users.count()
    assert spark.table("v_DailyTraffic").count() == first["daily_growth.csv"]
    from viewstar.plans.publish import latest_export_path

    latest = latest_export_path(spark, out, "prime_time_revenue.csv")
    hours = [r[0] for r in spark.read.csv(latest, header=True).collect()]
    numeric = [int(h) for h in hours if h is not None]
    assert numeric == sorted(numeric)


def test_generate_and_load_is_reproducible(spark, data_root):
    d = _dir(data_root, "sf0.001")
    t = Tables(spark, d)
    warehouse = Warehouse(spark, "viewstar_test_generate", tempfile.mkdtemp(prefix="viewstar-gen-"))
    from viewstar.plans.warehouse_jobs import generate_and_load_warehouse

    report = {
        r["table_name"]: r["rows_written"]
        for r in generate_and_load_warehouse(spark, t.content, t.devices, warehouse, seed=5).collect()
    }
    assert report == {
        "users": 100,
        "content": t.content.count(),
        "devices": t.devices.count(),
        "engagements": 2000,
        "ad_impressions": 0,
    }
    first = sorted(map(tuple, warehouse.table("engagements").collect()))
    generate_and_load_warehouse(spark, t.content, t.devices, warehouse, seed=5).collect()
    assert sorted(map(tuple, warehouse.table("engagements").collect())) == first


def test_recommendations_shape(spark, data_root):
    d = _dir(data_root, "sf0.001")
    recs = runs.title_recommendations(spark, d)
    rows = recs.collect()
    catalogue = {r[0] for r in Tables(spark, d).content.select("content_id").collect()}
    per_user = Counter(r["UserID"] for r in rows)
    assert rows and max(per_user.values()) <= 10
    assert {r["ContentID"] for r in rows} <= catalogue
    assert {r["Rank"] for r in rows} <= set(range(1, 11))


def test_dimension_rows_then_keyed_append(spark):
    from viewstar.sources.tables import dimension_from_rows

    # Made-up device records without keys, appended in two batches.
    first = dimension_from_rows(spark, "devices", [("Projector", "7.0-beta", "LAN"), ("Car Display", "build 31", "Satellite")])
    second = dimension_from_rows(spark, "devices", [("Wall Screen", "0.9", "LAN")])
    table = spark.createDataFrame([], first.schema)
    for batch in (first, second):
        greatest = table.agg(F.max("device_id")).first()[0] or 0
        keyed = assign_consecutive_keys(
            batch.drop("device_id"), ["platform", "app_version", "connection_type"], "device_id", start=greatest + 1
        )
        table = table.unionByName(keyed.select(*first.columns))
    assert sorted(r["device_id"] for r in table.collect()) == [1, 2, 3]
    assert table.where(F.col("platform") == "Wall Screen").first()["device_id"] == 3


def test_visit_boundaries(spark):
    from viewstar.operators.visits import viewing_visits
    from viewstar.schema import ENGAGEMENTS

    ts = datetime.fromisoformat
    starts = [
        (1, "2026-10-01 10:00:00", 10),
        (1, "2026-10-01 10:00:00", None),  # equal starts stay together
        (1, "2026-10-01 10:30:00", 5),  # exactly 30 minutes later: same visit
        (1, "2026-10-01 11:00:00.000001", 7),  # 30 minutes and 1 microsecond: new visit
        (2, "2026-10-01 10:29:00", 1),  # crosses a 30-minute bucket boundary
        (2, "2026-10-01 10:31:00", 2),
        (2, "2026-10-01 23:50:00", None),  # crosses midnight
        (2, "2026-10-02 00:10:00", None),
    ]
    rows = [
        (i, user, None, None, ts(start), minutes, None, None, ts("2026-10-03 00:00:00"))
        for i, (user, start, minutes) in enumerate(starts)
    ]
    visits = sorted(tuple(r) for r in viewing_visits(spark.createDataFrame(rows, ENGAGEMENTS)).collect())
    assert visits == [
        (1, ts("2026-10-01 10:00:00"), ts("2026-10-01 11:00:00"), 3, 15),
        (1, ts("2026-10-01 11:00:00.000001"), ts("2026-10-01 11:30:00.000001"), 1, 7),
        (2, ts("2026-10-01 10:29:00"), ts("2026-10-01 11:01:00"), 2, 3),
        (2, ts("2026-10-01 23:50:00"), ts("2026-10-02 00:40:00"), 2, None),
    ]


def test_warehouse_append_matches_columns_by_name(spark):
    warehouse = Warehouse(spark, "viewstar_test_append", tempfile.mkdtemp(prefix="viewstar-app-")).create()
    # Made-up devices whose columns arrive in a different order than the table's.
    rows = spark.createDataFrame(
        [("LAN", "7.0-beta", "Projector", 1), ("Satellite", "build 31", "Car Display", 2)],
        "connection_type string, app_version string, platform string, device_id long",
    )
    warehouse.append("devices", rows)
    warehouse.append("devices", rows.where("device_id = 2").withColumn("device_id", F.lit(3).cast("long")))
    stored = sorted(map(tuple, warehouse.table("devices").collect()))
    assert stored == [
        (1, "Projector", "7.0-beta", "LAN"),
        (2, "Car Display", "build 31", "Satellite"),
        (3, "Car Display", "build 31", "Satellite"),
    ]


def test_append_numbers_keyless_rows_and_refuses_broken_ones(spark):
    # Accounts and sessions made up for this test.
    warehouse = Warehouse(spark, "append_rules", tempfile.mkdtemp(prefix="viewstar-wh-")).create(reset=True)
    users = spark.createDataFrame([("18-24",), ("55+",)], "age_group string")
    for column in ("gender", "tier", "country", "acquisition_source"):
        users = users.withColumn(column, F.lit(None).cast("string"))
    warehouse.append("users", users)
    warehouse.append("users", users)
    assert sorted(r["user_id"] for r in warehouse.table("users").collect()) == [1, 2, 3, 4]

    def session(user_id):
        empty = {f.name: F.lit(None).cast(f.dataType) for f in warehouse.table("engagements").schema if f.name != "engagement_id"}
        return spark.range(1).select(*[c.alias(n) for n, c in empty.items()]).withColumn("user_id", F.lit(user_id))

    warehouse.append("engagements", session(4))
    taken = users.withColumn("user_id", F.lit(9)).limit(1).unionByName(users.withColumn("user_id", F.lit(4)).limit(1))
    overlong = users.withColumn("age_group", F.lit("x" * 21))
    for name, rows in (("engagements", session(5)), ("users", taken), ("users", overlong)):
        with pytest.raises(ValueError, match="nothing was appended"):
            warehouse.append(name, rows)
    assert warehouse.table("users").count() == 4 and warehouse.table("engagements").count() == 1


def test_conform_turns_values_that_do_not_fit_into_null(spark):
    from viewstar.operators.integrity import conform

    raw = spark.createDataFrame(
        [("7", "Alpha", "Series", None, "12", "100.0", "Adults"), ("8", "Beta", None, None, "x", "7.5", None)],
        "content_id string, title string, category string, sub_genre string, "
        "production_cost_usd string, rating_imdb string, target_audience string",
    )
    rows = sorted(tuple(r) for r in conform(raw, "content").collect())
    assert rows[0][0] == 7 and rows[0][4] == 12 and rows[0][5] is None
    assert rows[1][0] == 8 and rows[1][4] is None and str(rows[1][5]) == "7.5"
    sessions = spark.createDataFrame([("3000000000",), ("45",)], "watch_minutes string")
    minutes = sessions.select(F.col("watch_minutes").try_cast("int").alias("m")).collect()
    assert [r["m"] for r in minutes] == [None, 45]


def test_command_line_lists_and_runs(spark, data_root, capsys):
    from viewstar.__main__ import available_queries, main

    assert {"content_performance", "daily_traffic", "refresh_warehouse"} <= set(available_queries())
    assert main(["list"]) == 0
    assert "prime_time_revenue" in capsys.readouterr().out.split()
    out = os.path.join(tempfile.mkdtemp(prefix="viewstar-cli-"), "daily")
    assert main(["run", "daily_traffic", "--data", _dir(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == runs.daily_traffic(spark, _dir(data_root, "sf0.001")).count()


def test_views_published_over_a_loaded_warehouse(spark, data_root):
    from viewstar.plans.publish import publish_warehouse_views, read_view
    from viewstar.plans.warehouse_jobs import generate_and_load_warehouse

    t = Tables(spark, _dir(data_root, "sf0.001"))
    warehouse = Warehouse(spark, "viewstar_test_views", tempfile.mkdtemp(prefix="viewstar-views-"))
    generate_and_load_warehouse(spark, t.content, t.devices, warehouse, seed=3).collect()
    assert publish_warehouse_views(warehouse) == [
        "v_ContentPerformance",
        "v_UserChurnFeatures",
        "v_PrimeTimeAnalytics",
        "v_DailyTraffic",
    ]
    daily = read_view(spark, "v_DailyTraffic")
    assert daily.agg(F.sum("TotalStreams")).first()[0] == 2000
    assert read_view(spark, "v_UserChurnFeatures").count() == 100


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(150)] + [(900, 901), (950, 950)], "src long, dst long")
    labels = {r["v"]: r["label"] for r in graph.connected_components(edges).collect()}
    assert labels == {k: 0 for k in range(151)} | {900: 900, 901: 900, 950: 950}


def test_clock_hours_are_the_same_in_every_time_zone(spark):
    moment = spark.sql("SELECT TIMESTAMP_NTZ '2026-03-29 02:30:00' AS t")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Prague")
        assert moment.select(clock_hour("t")).first()[0] == datetime(2026, 3, 29, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_positions_in_a_long_table_are_not_looked_up_in_a_broadcast(spark, monkeypatch):
    observed = spark.range(1000).select(F.col("id").alias("user_id"), (F.col("id") % 7).cast("string").alias("tier"))
    rows = sorted(synthetic.synthetic_users(observed, 500, 42).collect())
    monkeypatch.setattr(synthetic, "BROADCAST_ROWS", 999)
    made = synthetic.synthetic_users(observed, 500, 42)
    assert sorted(made.collect()) == rows
    plan = made._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "SortMergeJoin" in plan
