"""Shared query inputs, followed by the CTEs and expressions used in the reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickrank.operators.pages import RESULT_KEY, Pages
from clickrank.operators.split import held_out_days, training_days
from clickrank.sources.readers import read_table
from clickrank.sources.schema import project

LIVE_SCORE = "prod_score"
CHALLENGERS = ("neural_score", "linear_score", "rule_score")
RANKERS = (LIVE_SCORE, *CHALLENGERS)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table."""
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table by name."""
    return read_table(spark, table_path(data_dir, name))


def impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full impression log."""
    return table(spark, data_dir, "impressions")


def training_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the impression log, filtered to the training days."""
    return training_days(impressions(spark, data_dir))


def challenger_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the offline scores of the `CHALLENGERS`."""
    return project(
        table(spark, data_dir, "challenger_scores"), *RESULT_KEY, *CHALLENGERS
    )


def held_out_scored_pages(spark: SparkSession, data_dir: str) -> Pages:
    """Return the held-out pages with the scores of all `RANKERS`."""
    held_out_df = held_out_days(impressions(spark, data_dir))
    return Pages.with_scores(held_out_df, challenger_scores(spark, data_dir))


DISTINCT_IMPRESSIONS = "shown AS (SELECT DISTINCT * FROM impressions)"

DISTINCT_SEARCHES = "asked AS (SELECT DISTINCT * FROM searches)"

CURVE = """
explore_ctr AS (
    SELECT position, count(*) AS impressions, avg(clicked::INT) AS ctr
    FROM impressions WHERE is_explore AND day < 24 GROUP BY position
),
curve AS (
    SELECT *, least(ctr / (SELECT ctr FROM explore_ctr WHERE position = 1), 1) AS propensity
    FROM explore_ctr
)"""

EXPOSURE = "greatest(coalesce(propensity, 1), 0.05)"

OUTCOME_COUNTS = """count(*) AS impressions,
    count(*) FILTER (clicked) AS clicks, count(*) FILTER (booked) AS bookings"""

SMOOTHED_RATES = """(clicks + 2) / (impressions + 40) AS item_ctr,
    (bookings + 1) / (impressions + 80) AS item_book_rate"""

ITEM_RATES = f"""
item_rates AS (
    SELECT *, {SMOOTHED_RATES}
    FROM (SELECT item_id, {OUTCOME_COUNTS} FROM impressions WHERE day < 24 GROUP BY item_id)
)"""

ITEM_FEATURES = """coalesce(item_ctr, 0.05) AS item_ctr,
    coalesce(item_book_rate, 0.0125) AS item_book_rate"""

ACTIVITY = """
activity AS (
    SELECT user_id, ts, count(*) AS shown, count(*) FILTER (clicked) AS clicks
    FROM impressions WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, ts
)"""

HISTORY = f"""{ACTIVITY},
history AS (
    SELECT user_id, ts,
        coalesce(sum(shown) OVER earlier, 0)::BIGINT AS earlier_impressions,
        coalesce(sum(clicks) OVER earlier, 0)::BIGINT AS earlier_clicks,
        (earlier_clicks + 1) / (earlier_impressions + 20) AS user_prior_ctr
    FROM activity
    WINDOW earlier AS (
        PARTITION BY user_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)"""

PRICE_RANK = "percent_rank() OVER (PARTITION BY search_id ORDER BY price NULLS FIRST) AS price_rank"

PRICE_RATIO = (
    "price / nullif(avg(price) OVER (PARTITION BY search_id), 0) AS price_ratio_search"
)

FEATURE_ROWS = f"""{ITEM_RATES}, {HISTORY},
featured AS (
    SELECT log.*, {ITEM_FEATURES}, coalesce(user_prior_ctr, 0.05) AS user_prior_ctr,
        {PRICE_RANK}, {PRICE_RATIO}
    FROM impressions AS log
    LEFT JOIN item_rates USING (item_id)
    LEFT JOIN history USING (user_id, ts)
)"""

# The `scored` CTE has one row per result and ordering. The next three build it for common rankers.
SCORED_BY_LIVE_RANKER = f"""{DISTINCT_IMPRESSIONS},
scored AS (SELECT *, 'prod_score' AS ordering, prod_score AS score FROM shown)"""

SCORED_BY_BASELINES = f"""{DISTINCT_IMPRESSIONS}, {ITEM_RATES},
scored AS (
    SELECT shown.*, unnest(['prod_score', 'item_ctr']) AS ordering,
        unnest([prod_score, coalesce(item_ctr, 0.05)]) AS score
    FROM shown LEFT JOIN item_rates USING (item_id) WHERE day >= 24
)"""


def scored_by_all_rankers(condition: str = "day >= 24") -> str:
    """Build the `orderings` and `scored` CTEs for the impressions matching `condition`."""
    return f"""{DISTINCT_IMPRESSIONS},
orderings AS (SELECT unnest({list(RANKERS)}) AS ordering),
scored AS (
    SELECT shown.*, unnest({list(RANKERS)}) AS ordering, unnest([{", ".join(RANKERS)}]) AS score
    FROM shown LEFT JOIN (SELECT DISTINCT * FROM challenger_scores) USING (search_id, item_id)
    WHERE {condition}
)"""


RANKED = """
ranked AS (
    SELECT *, pow(2, coalesce(grade, 0)) - 1 AS gain,
        row_number() OVER (page ORDER BY score DESC NULLS LAST, item_id)::INT AS rank,
        row_number() OVER (page ORDER BY coalesce(grade, 0) DESC) AS ideal_rank
    FROM scored WINDOW page AS (PARTITION BY ordering, search_id)
)"""

SEARCH_METRICS = f"""{RANKED},
rated AS (
    SELECT ordering, search_id, count(*) AS results,
        sum(gain / log2(rank + 1)) FILTER (rank <= 10) AS dcg,
        sum(gain / log2(ideal_rank + 1)) FILTER (ideal_rank <= 10) AS idcg,
        CASE WHEN idcg > 0 THEN dcg / idcg END AS ndcg,
        1 / min(rank) FILTER (grade = 2) AS reciprocal_rank
    FROM ranked GROUP BY ordering, search_id
)"""

CURRENT_PAGES = """
current_pages AS (
    SELECT *,
        coalesce(len([1 FOR entry IN results IF entry IS NOT NULL]), 0) AS impressions,
        coalesce(len([1 FOR entry IN results IF entry.tapped]), 0) AS clicks,
        coalesce(len([1 FOR entry IN results IF entry.reserved]), 0) AS bookings
    FROM app_pages QUALIFY row_number() OVER (PARTITION BY page_key ORDER BY revision DESC) = 1
)"""

ATTRIBUTED = f"""{DISTINCT_IMPRESSIONS},
attributed AS (
    SELECT event_id, search_id, item_id, kind, position, is_explore,
        event.ts - shown.ts AS delay_seconds
    FROM (SELECT DISTINCT * FROM feedback_events) AS event JOIN shown USING (search_id, item_id)
    WHERE kind IN ('click', 'booking') AND event.ts - shown.ts BETWEEN 0 AND 604800
)"""

TRAFFIC = "CASE WHEN is_explore THEN 'explore' ELSE 'ranked' END AS traffic"
