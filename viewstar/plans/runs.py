"""Entry points: each query as a function of ``(spark, data_dir)``.

``data_dir`` holds the raw tables as ``<name>.parquet``. Every function scans
them with their declared schemas and returns the lazy result DataFrame of one
report or job; nothing is collected.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstar.operators import (
    ads,
    approx,
    audience,
    churn_drivers as drivers,
    completion,
    content,
    dashboard,
    feature_history,
    graph,
    integrity,
    intervals,
    ml,
    quality,
    restatements,
    sequence,
    sharing,
    synthetic,
    traffic,
    users,
    visits,
)
from viewstar.plans import churn, feed_load, lasting_views, publish, upkeep, warehouse_jobs
from viewstar.schema import SCHEMAS, STAR_TABLES
from viewstar.session import scratch_path
from viewstar.sources import jdbc
from viewstar.sources.tables import Tables
from viewstar.sources.warehouse import Warehouse

# Rows that each query of a parallel database read takes, and its least number of queries.
USERS_PER_READ = 1_000_000
MIN_READS = 4

# Evaluation period of the forecast: train on October and November, forecast December.
FORECAST_TRAIN = (date(2026, 10, 1), date(2026, 11, 30))
FORECAST_HORIZON = (date(2026, 12, 1), date(2026, 12, 31))
SYNTHETIC_SEED = 42
DEMO_ACCOUNT = 1
SYNTHETIC_AS_OF = datetime(2027, 1, 1, 0, 0, 0)


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def content_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return content.content_performance(t.engagements, t.content)


def content_performance_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return content.content_performance_by_audience(t.engagements, t.content)


def content_performance_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return content.content_performance_collated(t.engagements, t.content)


def content_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return content.content_roi(t.content, t.engagements, t.users)


def content_views_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return content.content_views_rollup(t.engagements, t.content)


def top_titles_per_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return content.top_titles_per_audience(t.engagements, t.content)


def rating_vs_views(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return content.rating_vs_views(t.content, t.engagements)


def binge_days(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return content.binge_days(t.engagements, t.content)


def watch_minutes_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return content.watch_minutes_histogram(t.engagements, t.content)


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return users.churn_features(t.users, t.engagements)


def churn_features_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return users.churn_features_extended(t.users, t.engagements, t.content)


def latest_watched_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return users.latest_watched_category(t.users, t.engagements, t.content)


def inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return users.inactive_users(t.users, t.engagements)


def user_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return users.user_first_last_seen(t.users, t.engagements)


def tier_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return users.tier_segments(users.churn_features(t.users, t.engagements))


def loyalty_buffering_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return users.loyalty_buffering_correlation(users.churn_features(t.users, t.engagements))


def tier_by_age_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.tier_by_age_pivot(_t(spark, data_dir).users)


def acquisition_source_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return users.acquisition_source_performance(t.users, t.engagements)


def user_minutes_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return users.user_minutes_percentiles(users.churn_features(t.users, t.engagements))


def user_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return users.user_revenue_estimate(t.users, t.engagements, t.ad_impressions)


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.daily_traffic(_t(spark, data_dir).engagements)


def prime_time_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return traffic.prime_time_revenue(t.engagements, t.users)


def prime_time_revenue_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return traffic.prime_time_revenue_collated(t.engagements, t.users)


def tier_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return traffic.tier_hourly_revenue(t.engagements, t.users)


def demographic_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return traffic.demographic_engagement(t.users, t.engagements, t.content)


def daily_category_views(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return traffic.daily_category_views(t.engagements, t.content)


def hourly_traffic_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return traffic.hourly_traffic_by_platform(t.engagements, t.devices)


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.weekday_hour_heatmap(_t(spark, data_dir).engagements)


def daily_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.daily_growth_rates(_t(spark, data_dir).engagements)


def rolling_weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.rolling_weekly_active_users(_t(spark, data_dir).engagements)


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.weekly_retention_cohorts(_t(spark, data_dir).engagements)


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.arrival_delay_report(_t(spark, data_dir).engagements)


def minutes_by_clock_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.minutes_by_clock_hour(_t(spark, data_dir).engagements)


def peak_concurrent_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.peak_concurrent_streams(_t(spark, data_dir).engagements)


def device_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return quality.device_quality_report(t.engagements, t.devices)


def buffering_interruption_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.buffering_interruption_rate(_t(spark, data_dir).engagements)


def app_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return quality.app_version_adoption(t.engagements, t.devices)


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return quality.data_quality_profile({name: getattr(t, name) for name in SCHEMAS})


def ad_revenue_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return ads.ad_revenue_by_content(t.ad_impressions, t.engagements)


def ad_revenue_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return ads.ad_revenue_by_hour(t.ad_impressions, t.engagements)


def ad_skip_rate_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.ad_skip_rate_by_length(_t(spark, data_dir).ad_impressions)


def ads_in_ad_free_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return ads.ads_in_ad_free_sessions(t.ad_impressions, t.engagements, t.users)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    parts = [integrity.primary_key_violations(getattr(t, name), name) for name in SCHEMAS]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return integrity.all_foreign_key_violations({name: getattr(t, name) for name in SCHEMAS})


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    parts = [integrity.type_violations(getattr(t, name), name) for name in ("users", "content", "devices")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    engagements = _t(spark, data_dir).engagements
    order = [
        "started_at",
        "received_at",
        "engagement_id",
        "user_id",
        "content_id",
        "device_id",
        "watch_minutes",
        "is_interrupted",
        "buffering_events",
    ]
    return sequence.assign_consecutive_keys(engagements, order, "row_key")


def approx_daily_unique_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_unique_viewers(_t(spark, data_dir).engagements)


def approx_hourly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return approx.approx_hourly_active_users(t.engagements, t.users)


def approx_title_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_title_reach(_t(spark, data_dir).engagements)


def approx_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_titles(_t(spark, data_dir).engagements)


def approx_watch_minutes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return approx.approx_watch_minutes_quantiles(t.engagements, t.content)


def co_viewing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.co_viewing_pairs(_t(spark, data_dir).engagements)


def co_viewing_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.co_viewing_components(_t(spark, data_dir).engagements)


def synthetic_users(spark: SparkSession, data_dir: str) -> DataFrame:
    observed = _t(spark, data_dir).users
    n = 10 * observed.count()
    return synthetic.synthetic_users(observed, n, SYNTHETIC_SEED)


def synthetic_engagements(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    n = t.engagements.count()
    return synthetic.synthetic_engagements(
        t.users, t.content, t.devices, n, SYNTHETIC_AS_OF, SYNTHETIC_SEED
    )


def user_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    features = users.churn_features(t.users, t.engagements).where(
        (F.col("TotalSessions") >= 1)
        & F.col("TotalMinutesWatched").isNotNull()
        & F.col("TotalBufferingEvents").isNotNull()
    )
    return ml.kmeans_segments(
        features, "UserID", ["TotalSessions", "TotalMinutesWatched", "TotalBufferingEvents"], k=4
    )


def daily_streams_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.daily_streams_forecast(
        _t(spark, data_dir).engagements, *FORECAST_TRAIN, *FORECAST_HORIZON
    )


def title_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return ml.title_recommendations(t.engagements, t.content)


# -- jobs that write: each run uses fresh folders under the shared checkpoint root


def _fresh_warehouse(spark: SparkSession):
    location = scratch_path(spark, "warehouse")
    database = "viewstar_" + location.rsplit("/", 1)[-1][:12]
    return Warehouse(spark, database, location)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    warehouse = _fresh_warehouse(spark).create()
    return warehouse_jobs.refresh_warehouse(
        spark, {name: getattr(t, name) for name in STAR_TABLES}, warehouse
    )


def generate_and_load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return warehouse_jobs.generate_and_load_warehouse(
        spark, t.content, t.devices, _fresh_warehouse(spark), as_of=SYNTHETIC_AS_OF, seed=SYNTHETIC_SEED
    )


def publish_and_export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return publish.publish_and_export_reports(
        spark, t.users, t.content, t.engagements, scratch_path(spark, "exports")
    )


def database_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users to an in-memory Derby database (inside this JVM) and back in key ranges."""
    source = _t(spark, data_dir).users
    url = f"jdbc:derby:memory:viewstar_{uuid.uuid4().hex[:12]};create=true"
    driver = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    jdbc.write_jdbc(source, url, "USERS", driver=driver)
    ranges = jdbc.key_ranges(source, "user_id", max(MIN_READS, source.count() // USERS_PER_READ))
    read_back = jdbc.read_jdbc_ranges(spark, url, "USERS", ranges, driver=driver)
    return read_back.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["users"].fields])


def churn_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return churn.train_churn_model(
        t.users, t.engagements, t.content, t.churn_outcomes, scratch_path(spark, "churn-model")
    )


def churn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    model_path = scratch_path(spark, "churn-model")
    churn.train_churn_model(t.users, t.engagements, t.content, t.churn_outcomes, model_path)
    return churn.score_churn_risk(
        spark,
        t.users,
        t.engagements,
        t.content,
        t.churn_outcomes,
        model_path,
        scratch_path(spark, "churn-scores"),
    )


def quarantine_invalid_engagements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the loadable and quarantine tables, then returns both as read back."""
    t = _t(spark, data_dir)
    out = scratch_path(spark, "quarantine")
    warehouse_jobs.quarantine_engagements(t.engagements, t.users, t.content, t.devices, out)
    return spark.read.parquet(out).select(*SCHEMAS["engagements"].fieldNames(), "reason")


def upsert_engagements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the whole feed into an empty keyed table."""
    return warehouse_jobs.merge_engagements(spark, scratch_path(spark, "sessions"), _t(spark, data_dir).engagements)


def category_share_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return traffic.category_share_by_tier(t.engagements, t.users, t.content)


def interruption_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.interruption_rate_by_hour(_t(spark, data_dir).engagements)


def viewing_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.viewing_visits(_t(spark, data_dir).engagements)


def visit_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.visit_length_distribution(_t(spark, data_dir).engagements)


def ad_fill_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return ads.ad_fill_rate_by_day(t.ad_impressions, t.engagements, t.users)


def account_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    return sharing.account_sharing(_t(spark, data_dir).engagements)


def title_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return completion.title_completion(t.content, t.engagements, t.title_runtimes)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return restatements.revenue_restatements(t.engagements, t.users)


def dashboard_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return dashboard.dashboard_filter_totals(t.engagements, t.users, t.content)


def churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return drivers.churn_drivers(t.users, t.engagements, t.churn_outcomes)


def append_checked_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the whole feed, without its keys, to a new session table."""
    t = _t(spark, data_dir)
    return feed_load.append_checked_batches(
        spark, scratch_path(spark, "sessions"), t.engagements, t.users, t.content, t.devices
    )


def load_warehouse_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return feed_load.load_warehouse_from_feed(
        spark, {name: getattr(t, name) for name in STAR_TABLES}, _fresh_warehouse(spark), scratch_path(spark, "quarantine")
    )


def viewer_reach_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the audiences, then answers every period from them."""
    audiences = audience.write_audiences(_t(spark, data_dir).engagements, scratch_path(spark, "audiences"))
    return audience.viewer_reach_by_period(audiences)


def churn_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return feature_history.churn_feature_history(t.users, t.engagements)


def clean_dimension_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return upkeep.clean_dimension_labels({name: getattr(t, name) for name in upkeep.LABELS}, scratch_path(spark, "labels"))


def erase_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erases the shared demo account."""
    t = _t(spark, data_dir)
    tables = {name: getattr(t, name) for name in upkeep.ACCOUNT_TABLES}
    return upkeep.erase_accounts(tables, [DEMO_ACCOUNT], scratch_path(spark, "erasure"))


def deploy_reporting_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return lasting_views.deploy_reporting_warehouse(
        spark, {name: getattr(t, name) for name in STAR_TABLES}, _fresh_warehouse(spark), scratch_path(spark, "quarantine")
    )
