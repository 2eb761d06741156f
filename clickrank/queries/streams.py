"""Queries that backfill a streaming job from the stored tables and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickrank.operators.pages import RESULT_KEY
from clickrank.queries.common import (
    DISTINCT_SEARCHES,
    ATTRIBUTED,
    CURRENT_PAGES,
    HISTORY,
    ITEM_RATES,
    OUTCOME_COUNTS,
    SEARCH_METRICS,
    DISTINCT_IMPRESSIONS,
    SMOOTHED_RATES,
    TRAFFIC,
    table,
    table_path,
)
from clickrank.sources.scratch import scratch_folder
from clickrank.streaming.attribution import FeedbackAttribution
from clickrank.streaming.backfill import backfill
from clickrank.streaming.ingest import AppPageUpsert, LogIngest
from clickrank.streaming.job import StreamJob
from clickrank.streaming.quality import NdcgMonitor
from clickrank.streaming.serving import ModelScoring, SlateServing
from clickrank.streaming.totals import (
    HourlyEngagement,
    LiveItemRates,
    LivePropensity,
    LiveUserHistory,
)


def _run_backfill(
    spark: SparkSession, data_dir: str, kind: type[StreamJob]
) -> DataFrame:
    static_tables = [table(spark, data_dir, name) for name in kind.static]
    job = kind(spark, scratch_folder(spark, "stream"), *static_tables)
    return backfill(job, *[table_path(data_dir, name) for name in kind.sources])


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest an at-least-once impression stream into a deduplicated log."""
    impressions_df = _run_backfill(spark, data_dir, LogIngest)
    return impressions_df.select(
        *RESULT_KEY, "day", "position", "clicked", "delay_seconds", "is_late"
    )


STREAM_LOG_INGEST_SQL = f"""
WITH {DISTINCT_IMPRESSIONS}
SELECT search_id, item_id, day, position, clicked,
    (floor(epoch(logged_at)) - epoch(TIMESTAMPTZ '2025-03-01 00:00:00+00'))::BIGINT - ts
        AS delay_seconds,
    (delay_seconds > 3600) IS TRUE AS is_late
FROM shown
"""


def stream_position_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the position propensity curve from randomized traffic."""
    return _run_backfill(spark, data_dir, LivePropensity)


STREAM_POSITION_PROPENSITY_SQL = """
WITH rates AS (
    SELECT position, count(*) AS impressions, avg(clicked::INT) AS ctr,
        max(ctr) FILTER (position = 1) OVER () AS top
    FROM impressions WHERE is_explore GROUP BY position
)
SELECT position, impressions, ctr, CASE WHEN top > 0 THEN least(ctr / top, 1) END AS propensity
FROM rates
"""


def stream_item_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a serving table of smoothed item rates from the impression stream."""
    return _run_backfill(spark, data_dir, LiveItemRates)


STREAM_ITEM_RATES_SQL = f"""
SELECT *, {SMOOTHED_RATES}
FROM (SELECT item_id, {OUTCOME_COUNTS} FROM impressions GROUP BY item_id)
"""


def stream_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each user's click history, consistent with the batch feature."""
    return _run_backfill(spark, data_dir, LiveUserHistory).select(
        "user_id",
        "impressions",
        "clicks",
        "last_ts",
        "last_prior_ctr",
        "next_prior_ctr",
    )


STREAM_USER_HISTORY_SQL = f"""
WITH {HISTORY}
SELECT user_id, sum(shown)::BIGINT AS impressions, sum(activity.clicks)::BIGINT AS clicks,
    max(ts) AS last_ts, arg_max(user_prior_ctr, ts) AS last_prior_ctr,
    (sum(activity.clicks) + 1) / (sum(shown) + 20) AS next_prior_ctr
FROM activity JOIN history USING (user_id, ts) GROUP BY user_id
"""


def stream_hourly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor hourly impression volume, CTR and missing click tracking."""
    return _run_backfill(spark, data_dir, HourlyEngagement)


STREAM_HOURLY_ENGAGEMENT_SQL = f"""
SELECT 3600 * floor(ts / 3600)::BIGINT AS hour_start, {TRAFFIC}, {OUTCOME_COUNTS},
    count(*) FILTER (clicked IS NULL) AS untracked, avg(clicked::INT) AS ctr
FROM impressions WHERE ts IS NOT NULL GROUP BY hour_start, traffic
"""


def stream_feedback_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute a stream of clicks and bookings to the impressions that caused them."""
    attributed_df = _run_backfill(spark, data_dir, FeedbackAttribution)
    return attributed_df.select(
        "event_id", *RESULT_KEY, "kind", "position", "is_explore", "delay_seconds"
    )


STREAM_FEEDBACK_ATTRIBUTION_SQL = f"WITH {ATTRIBUTED} SELECT * FROM attributed"


def stream_ndcg_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the daily NDCG@10 of pages in their displayed order."""
    return _run_backfill(spark, data_dir, NdcgMonitor)


STREAM_NDCG_MONITOR_SQL = f"""
WITH {DISTINCT_IMPRESSIONS}, scored AS (SELECT *, day AS ordering, -position::DOUBLE AS score FROM shown), {SEARCH_METRICS}
SELECT ordering AS day, count(*) AS pages, count(ndcg) AS rated_pages, avg(ndcg) AS ndcg_at_10
FROM rated GROUP BY ordering
"""


def stream_slate_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the 20 most popular listings in the city of each incoming search."""
    slates_df = _run_backfill(spark, data_dir, SlateServing)
    return slates_df.select("search_id", "position", "item_id", "item_ctr")


STREAM_SLATE_SERVING_SQL = f"""
WITH {DISTINCT_SEARCHES}, {ITEM_RATES},
rated AS (
    SELECT city_id, item_id, coalesce(item_ctr, 0.05) AS item_ctr
    FROM listings LEFT JOIN item_rates USING (item_id)
)
SELECT search_id,
    row_number() OVER (PARTITION BY search_id ORDER BY item_ctr DESC, item_id)::INT AS position,
    item_id, item_ctr
FROM asked JOIN rated USING (city_id) QUALIFY position <= 20
"""


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the candidates of incoming searches with a saved click model."""
    return _run_backfill(spark, data_dir, ModelScoring).select(
        *RESULT_KEY, "item_ctr", "score"
    )


def stream_app_page_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest revision of each app page from a stream of out-of-order uploads."""
    latest_pages_df = _run_backfill(spark, data_dir, AppPageUpsert)
    return latest_pages_df.select(
        "page_key", "revision", "market", "impressions", "clicks", "bookings"
    )


STREAM_APP_PAGE_UPSERT_SQL = f"""
WITH {CURRENT_PAGES}
SELECT page_key, revision, market, impressions, clicks, bookings FROM current_pages
"""
