"""Queries for item rates, user history and ranking features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickrank.models.priors import fit_priors
from clickrank.operators import features, history, item_rates, profiles
from clickrank.operators.app_log import visitor_history
from clickrank.operators.features import FEATURES
from clickrank.operators.pages import RESULT_KEY
from clickrank.operators.prices import with_price_features
from clickrank.operators.propensity import position_propensity
from clickrank.operators.split import training_days
from clickrank.plans.preparation import write_feature_table, write_training_examples
from clickrank.plans.serving import candidate_features
from clickrank.queries.common import (
    ACTIVITY,
    DISTINCT_SEARCHES,
    CURRENT_PAGES,
    CURVE,
    EXPOSURE,
    FEATURE_ROWS,
    HISTORY,
    ITEM_FEATURES,
    ITEM_RATES,
    OUTCOME_COUNTS,
    PRICE_RANK,
    PRICE_RATIO,
    DISTINCT_IMPRESSIONS,
    impressions,
    table,
    training_log,
)
from clickrank.sources.scratch import scratch_folder

_FEATURE_LIST = ", ".join(FEATURES)


def item_smoothed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of smoothed item rates, using priors for cold-start listings."""
    listings_df = table(spark, data_dir, "listings")
    return item_rates.catalog_rates(training_log(spark, data_dir), listings_df)


ITEM_SMOOTHED_RATES_SQL = f"""
WITH {ITEM_RATES}
SELECT item_id, coalesce(rates.impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
    coalesce(bookings, 0) AS bookings, {ITEM_FEATURES}, rates.impressions IS NULL AS is_cold
FROM item_rates AS rates FULL JOIN listings USING (item_id)
"""


def item_rates_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join training-period item rates to each impression, falling back to priors for new items."""
    impressions_df = impressions(spark, data_dir)
    with_rates_df = item_rates.with_item_rates(
        impressions_df, item_rates.item_rates(training_days(impressions_df))
    )
    return with_rates_df.select(*RESULT_KEY, "day", *item_rates.ITEM_FEATURES)


ITEM_RATES_COLD_START_SQL = f"""
WITH {ITEM_RATES}
SELECT search_id, item_id, day, {ITEM_FEATURES}
FROM impressions LEFT JOIN item_rates USING (item_id)
"""


def item_rates_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item rates as of the start of each day to avoid leaking same-day or future labels."""
    return item_rates.item_rates_by_day(impressions(spark, data_dir))


ITEM_RATES_POINT_IN_TIME_SQL = f"""
WITH daily AS (SELECT item_id, day, {OUTCOME_COUNTS} FROM impressions GROUP BY item_id, day)
SELECT today.item_id, today.day,
    coalesce(sum(past.impressions), 0)::BIGINT AS earlier_impressions,
    coalesce(sum(past.clicks), 0)::BIGINT AS earlier_clicks,
    coalesce(sum(past.bookings), 0)::BIGINT AS earlier_bookings,
    (earlier_clicks + 2) / (earlier_impressions + 40) AS item_ctr,
    (earlier_bookings + 1) / (earlier_impressions + 80) AS item_book_rate
FROM daily AS today
LEFT JOIN daily AS past ON past.item_id = today.item_id AND past.day < today.day
GROUP BY today.item_id, today.day
"""


def item_debiased_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct item CTR for position bias so that previously low-ranked items are not penalized."""
    train_df = training_log(spark, data_dir)
    return item_rates.debiased_item_rates(train_df, position_propensity(train_df))


ITEM_DEBIASED_RATES_SQL = f"""
WITH {CURVE}
SELECT item_id, count(*) AS impressions, count(*) FILTER (clicked) AS clicks,
    sum({EXPOSURE}) AS views,
    coalesce(sum(1 / {EXPOSURE}) FILTER (clicked), 0) AS weighted_clicks,
    (weighted_clicks + 2) / (count(*) + 40) AS ips_ctr, (clicks + 2) / (views + 40) AS view_ctr
FROM impressions LEFT JOIN curve USING (position) WHERE day < 24 GROUP BY item_id
"""


def cascade_attractiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate item attractiveness under the cascade click model.

    Assumes users scan from the top down to their first click. Needs no randomized traffic.
    """
    return item_rates.cascade_attractiveness(training_log(spark, data_dir))


CASCADE_ATTRACTIVENESS_SQL = f"""
WITH {DISTINCT_IMPRESSIONS},
read_down AS (
    SELECT item_id, clicked,
        coalesce(position <= min(position) FILTER (clicked) OVER page, true) AS reached
    FROM shown WHERE day < 24 AND clicked IS NOT NULL WINDOW page AS (PARTITION BY search_id)
)
SELECT item_id, count(*) AS shown, count(*) FILTER (reached) AS examined,
    count(*) FILTER (reached AND clicked) AS first_clicks,
    (first_clicks + 2) / (examined + 40) AS attractiveness
FROM read_down GROUP BY item_id
"""


def smoothing_prior_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the three smoothing priors on the training days."""
    return fit_priors(training_log(spark, data_dir))


def user_history_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's click history strictly before each of their searches."""
    return history.user_history(impressions(spark, data_dir))


USER_HISTORY_CTR_SQL = f"WITH {HISTORY} SELECT * FROM history"


def user_recent_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user CTR over the day and week before each search to capture recent behavior."""
    return history.recent_user_ctr(impressions(spark, data_dir))


USER_RECENT_CTR_SQL = f"""
WITH {ACTIVITY}
SELECT user_id, ts,
    coalesce(sum(shown) OVER last_day, 0)::BIGINT AS impressions_1d,
    coalesce(sum(shown) OVER last_week, 0)::BIGINT AS impressions_7d,
    (coalesce(sum(clicks) OVER last_day, 0) + 1) / (impressions_1d + 20) AS ctr_1d,
    (coalesce(sum(clicks) OVER last_week, 0) + 1) / (impressions_7d + 20) AS ctr_7d
FROM activity
WINDOW
    last_day AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING),
    last_week AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING)
"""


def user_item_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each impression, aggregate the user's earlier interactions with the same item."""
    return history.user_item_history(impressions(spark, data_dir))


USER_ITEM_HISTORY_SQL = f"""
WITH {DISTINCT_IMPRESSIONS}
SELECT now.search_id, now.item_id, count(past.ts) AS times_shown,
    count(*) FILTER (past.clicked) AS times_clicked, count(*) FILTER (past.booked) AS times_booked,
    now.ts - max(past.ts) FILTER (past.clicked) AS seconds_since_click
FROM shown AS now
LEFT JOIN shown AS past
    ON past.user_id = now.user_id AND past.item_id = now.item_id AND past.ts < now.ts
GROUP BY now.search_id, now.item_id, now.ts
"""


def visitor_history_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each app page, compute the visitor's CTR over strictly earlier pages."""
    return visitor_history(table(spark, data_dir, "app_pages"))


VISITOR_HISTORY_CTR_SQL = f"""
WITH {CURRENT_PAGES}
SELECT now.page_key, coalesce(sum(past.impressions), 0)::BIGINT AS earlier_impressions,
    coalesce(sum(past.clicks), 0)::BIGINT AS earlier_clicks,
    (earlier_clicks + 1) / (earlier_impressions + 20) AS user_prior_ctr
FROM current_pages AS now
LEFT JOIN current_pages AS past
    ON past.visitor = nullif(now.visitor, '') AND past.shown_at < now.shown_at
GROUP BY now.page_key
"""


def price_percent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each impression's price percent rank within its page, from 0 (cheapest) to 1."""
    price_features_df = with_price_features(impressions(spark, data_dir))
    return price_features_df.select(*RESULT_KEY, "price", "price_rank")


PRICE_PERCENT_RANK_SQL = (
    f"SELECT search_id, item_id, price, {PRICE_RANK} FROM impressions"
)


def price_ratio_to_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each impression's price to the mean price of its page."""
    price_features_df = with_price_features(impressions(spark, data_dir))
    return price_features_df.select(*RESULT_KEY, "price", "price_ratio_search")


PRICE_RATIO_TO_MEAN_SQL = (
    f"SELECT search_id, item_id, price, {PRICE_RATIO} FROM impressions"
)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the impression log with its five ranking features, and return the features."""
    output_path = f"{scratch_folder(spark, 'features')}/table"
    features_df = write_feature_table(impressions(spark, data_dir), output_path)
    return features_df.select(*RESULT_KEY, "day", *FEATURES)


FEATURE_TABLE_SQL = (
    f"WITH {FEATURE_ROWS} SELECT search_id, item_id, day, {_FEATURE_LIST} FROM featured"
)


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the click model's training set, and return its labels, weights and features."""
    output_path = scratch_folder(spark, "examples")
    examples_df = write_training_examples(impressions(spark, data_dir), output_path)
    return examples_df.select(*RESULT_KEY, "label", "ips_weight", *FEATURES)


TRAINING_EXAMPLES_SQL = f"""
WITH {FEATURE_ROWS}, {CURVE}
SELECT search_id, item_id, clicked::DOUBLE AS label,
    CASE WHEN clicked THEN 1 / {EXPOSURE} ELSE 1 END AS ips_weight, {_FEATURE_LIST}
FROM featured LEFT JOIN curve USING (position)
WHERE day < 24 AND clicked IS NOT NULL AND isfinite(price_ratio_search)
"""


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five features for each pending search's candidates as of the search time."""
    candidates_df, searches_df = (
        table(spark, data_dir, name) for name in ("candidates", "searches")
    )
    return candidate_features(
        candidates_df, searches_df, impressions(spark, data_dir)
    ).rows


SERVING_FEATURES_SQL = f"""
WITH {ITEM_RATES}, {ACTIVITY}, {DISTINCT_SEARCHES},
users AS (
    SELECT search_id, (sum(clicks) + 1) / (sum(shown) + 20) AS ctr
    FROM asked JOIN activity ON activity.user_id = asked.user_id AND activity.ts < asked.ts
    GROUP BY search_id
)
SELECT search_id, item_id, {ITEM_FEATURES}, coalesce(ctr, 0.05) AS user_prior_ctr,
    {PRICE_RANK}, {PRICE_RATIO}
FROM (SELECT DISTINCT * FROM candidates)
LEFT JOIN item_rates USING (item_id) LEFT JOIN users USING (search_id)
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between training and held-out days."""
    return profiles.feature_drift(features.feature_table(impressions(spark, data_dir)))


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each training feature as bin edges for monitoring serving data."""
    features_df = features.feature_table(impressions(spark, data_dir))
    return profiles.feature_quantiles(training_days(features_df))
