"""Queries that load, maintain and audit the impression log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickrank.operators import audit, profiles
from clickrank.operators.pages import RESULT_KEY
from clickrank.operators.split import split_sizes
from clickrank.plans.late_feedback import LabelledLog
from clickrank.plans.loading import import_app_log, load_impressions, load_report
from clickrank.plans.preparation import split_log
from clickrank.plans.rolling_rates import RollingItemRates
from clickrank.queries.common import (
    DISTINCT_SEARCHES,
    ATTRIBUTED,
    CURRENT_PAGES,
    OUTCOME_COUNTS,
    DISTINCT_IMPRESSIONS,
    SMOOTHED_RATES,
    TRAFFIC,
    impressions,
    table,
    table_path,
)
from clickrank.sources.deliveries import split_into_deliveries
from clickrank.sources.readers import read_log
from clickrank.sources.scratch import scratch_folder


def impression_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the impression log, validate column types and select the known columns."""
    return read_log(spark, table_path(data_dir, "impressions"))


IMPRESSION_LOG_SCAN_SQL = "SELECT * EXCLUDE (logged_at) FROM impressions"


def impression_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log without duplicate or invalid rows, and report counts by day and outcome."""
    load_result = load_impressions(
        impressions(spark, data_dir), scratch_folder(spark, "load")
    )
    return load_report(load_result)


IMPRESSION_LOG_LOAD_SQL = """
SELECT day,
    CASE
        WHEN position < 1 THEN 'bad_position'
        WHEN floor(ts / 86400) IS DISTINCT FROM day THEN 'bad_time'
        WHEN (isfinite(price) AND price > 0) IS NOT TRUE THEN 'bad_price'
        WHEN clicked IS NULL THEN 'no_label'
        WHEN booked AND NOT clicked THEN 'booked_without_click'
        WHEN grade NOT BETWEEN 0 AND 2 THEN 'bad_grade'
        ELSE 'accepted'
    END AS outcome,
    count(*) AS impressions, count(DISTINCT search_id) AS searches,
    count(*) FILTER (clicked) AS clicks, sum(times - 1)::BIGINT AS copies
FROM (SELECT *, count(*) AS times FROM impressions GROUP BY ALL) GROUP BY day, outcome
"""


def app_log_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the app's nested pages into an impression log."""
    return import_app_log(
        table(spark, data_dir, "app_pages"), scratch_folder(spark, "app")
    ).log


APP_LOG_IMPORT_SQL = f"""
WITH {CURRENT_PAGES},
entries AS (
    SELECT *, unnest(results) AS entry, generate_subscripts(results, 1)::INT AS position,
        epoch_us(shown_at) - epoch_us(TIMESTAMPTZ '2025-03-01 00:00:00+00') AS micros
    FROM current_pages
)
SELECT page_key AS search_key, position, entry.listing AS item_key, nullif(visitor, '') AS user_key,
    market AS city_id, (micros // 86400000000)::INT AS day, micros // 1000000 AS ts,
    (lower(trim(arm, ' ')) = 'explore') IS TRUE AS is_explore, entry.cents / 100 AS price,
    entry.tapped AS clicked, entry.reserved AS booked
FROM entries WHERE micros >= 0 AND entry.listing IS NOT NULL
QUALIFY position = min(position) OVER (PARTITION BY page_key, entry.listing)
"""


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log's training and held-out days as separate splits, and report their sizes."""
    return split_sizes(
        split_log(impressions(spark, data_dir), scratch_folder(spark, "split"))
    )


TEMPORAL_SPLIT_SQL = """
SELECT if(day < 24, 'train', 'eval') AS split, count(*) AS impressions,
    count(*) FILTER (clicked) AS clicks, count(DISTINCT search_id) AS searches,
    min(day) AS first_day, max(day) AS last_day
FROM impressions GROUP BY split
"""


def late_feedback_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the log, then merge late-arriving clicks and bookings into it in two batches."""
    store = LabelledLog(spark, scratch_folder(spark, "labels"))
    store.add_impressions(impressions(spark, data_dir))
    events_df = table(spark, data_dir, "feedback_events")
    for batch_df in split_into_deliveries(events_df, "received_at", count=2):
        store.merge(batch_df)
    return store.log.read().select(*RESULT_KEY, "day", "clicked", "booked", "events")


LATE_FEEDBACK_MERGE_SQL = f"""
WITH {ATTRIBUTED}
SELECT search_id, item_id, day, if(count(event_id) > 0, true, shown.clicked) AS clicked,
    if(bool_or(kind = 'booking'), true, shown.booked) AS booked, count(event_id) AS events
FROM shown LEFT JOIN attributed USING (search_id, item_id)
GROUP BY search_id, item_id, day, shown.clicked, shown.booked
"""


def item_rates_rolling_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert item rates over a rolling 24-day window as impression batches arrive."""
    rolling_rates = RollingItemRates(spark, scratch_folder(spark, "rolling-rates"))
    batches = split_into_deliveries(impressions(spark, data_dir), "logged_at")
    for batch_index, batch_df in enumerate(batches):
        rolling_rates.upsert(batch_df, f"delivery-{batch_index}")
    return rolling_rates.rates.read()


ITEM_RATES_ROLLING_UPSERT_SQL = f"""
SELECT *, {SMOOTHED_RATES}
FROM (
    SELECT item_id, {OUTCOME_COUNTS}, max(day) AS last_day
    FROM impressions WHERE day > (SELECT max(day) FROM impressions) - 24 GROUP BY item_id
)
"""


def page_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged pages that violate the integrity constraints other jobs rely on."""
    return audit.find_invalid_pages(
        impressions(spark, data_dir), table(spark, data_dir, "searches")
    )


PAGE_INTEGRITY_AUDIT_SQL = """
WITH flagged AS (
    SELECT search_id, count(DISTINCT item_id) AS results, count(*) > results AS has_copies,
        list_sort(list(DISTINCT position)) <> range(1, results + 1) AS bad_positions,
        results > 20 AS over_page_size,
        count(DISTINCT (user_id, city_id, day, ts, is_explore)) > 1 AS mixed_header,
        bool_or(booked IS TRUE AND clicked IS NOT TRUE) AS booked_without_click,
        search_id NOT IN (SELECT search_id FROM searches) AS unknown_search
    FROM impressions GROUP BY search_id
)
SELECT * FROM flagged
WHERE has_copies OR bad_positions OR over_page_size OR mixed_header OR booked_without_click
    OR unknown_search
"""


def explore_share_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that 10% of daily searches are randomized and that the log's explore flags match."""
    searches_df = table(spark, data_dir, "searches")
    return audit.explore_share_by_day(searches_df, impressions(spark, data_dir))


EXPLORE_SHARE_MONITOR_SQL = f"""
WITH {DISTINCT_SEARCHES},
checked AS (
    SELECT *, search_id IN (SELECT search_id FROM impressions) AS logged,
        EXISTS (
            FROM impressions AS log WHERE log.search_id = asked.search_id
                AND (log.is_explore IS TRUE) <> (asked.is_explore IS TRUE)
        ) AS conflict
    FROM asked
)
SELECT day, count(*) AS searches, count(*) FILTER (is_explore) AS explore_searches,
    count(*) FILTER (is_explore IS NULL) AS unflagged, explore_searches / count(*) AS explore_share,
    (10 * explore_searches - count(*)) / (3 * sqrt(count(*))) AS z,
    count(*) FILTER (logged) AS logged_searches, count(*) FILTER (conflict) AS flag_conflicts
FROM checked GROUP BY day
"""


def explore_traffic_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's search-to-booking funnel to measure the cost of randomization."""
    return audit.funnel_by_city(
        table(spark, data_dir, "searches"), impressions(spark, data_dir)
    )


EXPLORE_TRAFFIC_COST_SQL = f"""
WITH {DISTINCT_SEARCHES}, {DISTINCT_IMPRESSIONS}
SELECT request.city_id, traffic, count(DISTINCT search_id) AS searches,
    count(DISTINCT search_id) FILTER (item_id IS NOT NULL) AS shown,
    count(DISTINCT search_id) FILTER (clicked) AS with_click,
    count(DISTINCT search_id) FILTER (booked) AS with_booking,
    coalesce(sum(price) FILTER (booked AND isfinite(price) AND price > 0), 0) AS booked_value,
    booked_value / nullif(shown, 0) AS value_per_page
FROM (SELECT *, {TRAFFIC} FROM asked) AS request LEFT JOIN shown AS result USING (search_id)
GROUP BY request.city_id, traffic
"""


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily held-out traffic that falls back to priors for lack of item or user history."""
    return audit.cold_start_by_day(impressions(spark, data_dir))


COLD_START_REPORT_SQL = """
WITH marked AS (
    SELECT *, min(day) OVER (PARTITION BY item_id) >= 24 AS cold,
        user_id IS NULL OR ts IS NULL AS anonymous,
        ts = min(ts) OVER (PARTITION BY user_id) AS debut
    FROM impressions
)
SELECT day, count(*) AS impressions, count(*) FILTER (clicked) AS clicks,
    count(DISTINCT item_id) FILTER (cold) AS cold_items,
    count(*) FILTER (cold) AS cold_item_impressions,
    count(*) FILTER (cold AND clicked) AS cold_item_clicks,
    count(*) FILTER (anonymous) AS anonymous_impressions,
    count(*) FILTER (debut AND NOT anonymous) AS new_user_impressions
FROM marked WHERE day >= 24 GROUP BY day
"""


def item_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users who saw and clicked each item to spot rates based on few users."""
    return profiles.item_reach(impressions(spark, data_dir))


def heavy_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users, cities and items that account for at least 1% of log rows."""
    return profiles.find_heavy_hitters(impressions(spark, data_dir))


HEAVY_KEYS_APPROX_SQL = """
WITH counts AS (
    SELECT kind, id, count(*) AS estimated_rows, (SELECT count(*) FROM impressions) AS total_rows
    FROM (UNPIVOT impressions ON user_id, city_id, item_id INTO NAME kind VALUE id)
    GROUP BY kind, id
)
SELECT * FROM counts WHERE 100 * estimated_rows >= total_rows
"""
