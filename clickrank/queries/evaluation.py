"""Queries that evaluate and compare rankers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickrank.functions.orderings import by_position, by_score
from clickrank.models.calibration import calibrate
from clickrank.operators import agreement, click_metrics, comparison, metrics
from clickrank.operators.bootstrap import ndcg_intervals
from clickrank.operators.pages import (
    RESULT_KEY,
    Pages,
    join_results_with_scores,
    rerank,
)
from clickrank.operators.propensity import explore_traffic, position_propensity
from clickrank.operators.split import held_out_days
from clickrank.plans.experiment import held_out_with_popularity
from clickrank.queries.common import (
    DISTINCT_SEARCHES,
    CHALLENGERS,
    CURVE,
    EXPOSURE,
    LIVE_SCORE,
    RANKED,
    RANKERS,
    SEARCH_METRICS,
    SCORED_BY_BASELINES,
    SCORED_BY_LIVE_RANKER,
    DISTINCT_IMPRESSIONS,
    challenger_scores,
    held_out_scored_pages,
    impressions,
    scored_by_all_rankers,
    table,
    training_log,
)


def rerank_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the results of every search by each challenger's score."""
    rank_to_score_col = {
        score_col.replace("_score", "_rank"): score_col for score_col in CHALLENGERS
    }
    return rerank(challenger_scores(spark, data_dir), rank_to_score_col).select(
        *RESULT_KEY, *rank_to_score_col
    )


RERANK_BY_SCORE_SQL = """
SELECT search_id, item_id,
    row_number() OVER (page ORDER BY neural_score DESC NULLS LAST, item_id)::INT AS neural_rank,
    row_number() OVER (page ORDER BY linear_score DESC NULLS LAST, item_id)::INT AS linear_rank,
    row_number() OVER (page ORDER BY rule_score DESC NULLS LAST, item_id)::INT AS rule_rank
FROM (SELECT DISTINCT * FROM challenger_scores) WINDOW page AS (PARTITION BY search_id)
"""


def dcg_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live ranker's DCG, ideal DCG and NDCG per search to find poorly ranked pages."""
    metrics_df = metrics.search_metrics(impressions(spark, data_dir), [LIVE_SCORE])
    return metrics_df.select(
        "search_id", "results", f"{LIVE_SCORE}.dcg", "idcg", f"{LIVE_SCORE}.ndcg"
    )


DCG_PER_SEARCH_SQL = f"""
WITH {SCORED_BY_LIVE_RANKER}, {SEARCH_METRICS} SELECT search_id, results, dcg, idcg, ndcg FROM rated
"""


def ndcg_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live ranker's mean NDCG@k over the whole log for several cutoffs."""
    return metrics.ndcg_by_depth(impressions(spark, data_dir), LIVE_SCORE)


NDCG_AT_K_SQL = f"""
WITH {SCORED_BY_LIVE_RANKER}, {RANKED},
rated AS (
    SELECT k, sum(gain / log2(rank + 1)) FILTER (rank <= k) AS dcg,
        sum(gain / log2(ideal_rank + 1)) FILTER (ideal_rank <= k) AS idcg
    FROM (SELECT *, unnest([1, 3, 5, 10, 20]) AS k FROM ranked) GROUP BY k, search_id
)
SELECT k, avg(dcg / idcg) FILTER (idcg > 0) AS ndcg,
    count(*) FILTER (idcg > 0) AS searches, count(*) FILTER (idcg <= 0) AS skipped
FROM rated GROUP BY k
"""


def first_hit_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank of each search's first top-grade item under the live ranker."""
    return metrics.first_hit_ranks(impressions(spark, data_dir), LIVE_SCORE)


FIRST_HIT_RANK_SQL = f"""
WITH {SCORED_BY_LIVE_RANKER}, {RANKED}
SELECT search_id, count(*) AS hits, min(rank) AS first_rank, arg_min(item_id, rank) AS item_id,
    1 / first_rank AS reciprocal_rank
FROM ranked WHERE grade = 2 GROUP BY search_id
"""


def mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MRR for the live ranking and the displayed order at both relevance thresholds."""
    pages = Pages.of(impressions(spark, data_dir), "grade", LIVE_SCORE, "position")
    orderings = {LIVE_SCORE: by_score(LIVE_SCORE), "position": by_position()}
    return metrics.mrr_by_hit_grade(pages, orderings)


MRR_SQL = f"""
WITH {DISTINCT_IMPRESSIONS},
scored AS (
    SELECT *, unnest(['prod_score', 'position']) AS ordering,
        unnest([prod_score, -position::DOUBLE]) AS score
    FROM shown
), {RANKED},
hits AS (
    SELECT ordering, hit_grade, min(rank) FILTER (grade BETWEEN hit_grade AND 2) AS best
    FROM (SELECT *, unnest([1, 2]) AS hit_grade FROM ranked) GROUP BY ordering, hit_grade, search_id
)
SELECT ordering, hit_grade, count(best) AS searches, count(*) - count(best) AS skipped,
    avg(1 / best) AS mrr
FROM hits GROUP BY ordering, hit_grade
"""


def compare_orderings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the live ranker and challengers by NDCG@10 and MRR on the same held-out searches."""
    return metrics.compare_orderings(held_out_scored_pages(spark, data_dir), RANKERS)


COMPARE_ORDERINGS_SQL = f"""
WITH {scored_by_all_rankers()}, {SEARCH_METRICS}
SELECT ordering, avg(ndcg) AS ndcg_at_10, avg(reciprocal_rank) AS mrr,
    count(ndcg) AS ndcg_searches, count(reciprocal_rank) AS mrr_searches
FROM orderings LEFT JOIN rated USING (ordering) GROUP BY ordering
"""


def ranker_paired_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired t-test on each challenger's NDCG gain over the live ranker."""
    return comparison.paired_t_test(
        held_out_scored_pages(spark, data_dir), LIVE_SCORE, CHALLENGERS
    )


RANKER_PAIRED_TEST_SQL = f"""
WITH {scored_by_all_rankers()}, {SEARCH_METRICS},
gains AS (
    SELECT rated.ordering, rated.ndcg - live.ndcg AS gain
    FROM rated JOIN (SELECT * FROM rated WHERE ordering = 'prod_score') AS live USING (search_id)
)
SELECT ordering, count(gain) AS searches, count(*) FILTER (gain > 1e-9) AS wins,
    count(*) FILTER (gain < -1e-9) AS losses, avg(gain) AS mean_gain,
    stddev_samp(gain) / sqrt(count(gain)) AS std_error,
    CASE WHEN std_error >= 1e-12 THEN mean_gain / std_error END AS t_value
FROM orderings LEFT JOIN gains USING (ordering) WHERE ordering <> 'prod_score' GROUP BY ordering
"""


def ndcg_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each ranker's held-out NDCG@10."""
    return ndcg_intervals(held_out_scored_pages(spark, data_dir), RANKERS)


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the NDCG of the popularity baseline and live ranker by city, day and traffic type."""
    pages = held_out_with_popularity(impressions(spark, data_dir))
    metric_to_score_col = {"production_ndcg": LIVE_SCORE, "popularity_ndcg": "item_ctr"}
    return comparison.ndcg_by_segment(
        pages, table(spark, data_dir, "searches"), metric_to_score_col
    )


METRICS_BY_SEGMENT_SQL = f"""
WITH {SCORED_BY_BASELINES}, {SEARCH_METRICS}, {DISTINCT_SEARCHES},
segments AS (
    SELECT ordering, ndcg, unnest(['city', 'day', 'traffic', 'all']) AS dimension,
        unnest([
            city_id::VARCHAR, day::VARCHAR,
            CASE is_explore WHEN true THEN 'explore' WHEN false THEN 'ranked' END, 'all'
        ]) AS value
    FROM rated LEFT JOIN asked USING (search_id) WHERE ndcg IS NOT NULL
)
SELECT dimension, coalesce(value, 'unknown') AS segment,
    count(*) FILTER (ordering = 'prod_score') AS searches,
    avg(ndcg) FILTER (ordering = 'prod_score') AS production_ndcg,
    avg(ndcg) FILTER (ordering = 'item_ctr') AS popularity_ndcg
FROM segments GROUP BY dimension, segment
"""


def popularity_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the popularity ranker over a grid of lookback windows and prior strengths."""
    return comparison.popularity_sweep(impressions(spark, data_dir))


POPULARITY_WINDOW_SWEEP_SQL = f"""
WITH {DISTINCT_IMPRESSIONS},
counts AS (
    SELECT item_id, days, count(*) AS times, count(*) FILTER (clicked) AS clicks
    FROM (SELECT *, unnest([1, 7, 24]) AS days FROM impressions)
    WHERE day >= 24 - days AND day < 24 GROUP BY item_id, days
),
trials AS (
    SELECT *, unnest([20, 40, 200]) AS strength
    FROM (SELECT *, unnest([1, 7, 24]) AS days FROM shown WHERE day >= 24)
),
scored AS (
    SELECT search_id, item_id, grade, [days, strength] AS ordering,
        (coalesce(clicks, 0) + strength / 20) / (coalesce(times, 0) + strength) AS score
    FROM trials LEFT JOIN counts USING (item_id, days)
), {SEARCH_METRICS}
SELECT ordering[1] AS window_days, ordering[2] AS prior_impressions,
    count(ndcg) AS searches, avg(ndcg) AS ndcg_at_10
FROM rated GROUP BY ordering
"""


def ranker_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise ranker agreement on the same pages to show what a launch would change."""
    return agreement.ranker_agreement(held_out_scored_pages(spark, data_dir), RANKERS)


RANKER_AGREEMENT_SQL = f"""
WITH {scored_by_all_rankers()}, {RANKED},
orders AS (
    SELECT a.ordering AS ordering_a, b.ordering AS ordering_b, count(*) AS size,
        list(b.rank ORDER BY a.rank) AS ranks,
        count(*) FILTER (a.rank <= 10 AND b.rank <= 10) / least(size, 10) AS overlap
    FROM ranked AS a JOIN ranked AS b USING (search_id, item_id)
    WHERE a.ordering < b.ordering GROUP BY a.ordering, b.ordering, search_id HAVING size >= 2
),
taus AS (
    SELECT *, list_sum([
        list_sum([sign(later - rank) FOR later IN ranks[place + 1:]]) FOR rank, place IN ranks
    ]) / (size * (size - 1) / 2) AS tau
    FROM orders
)
SELECT ordering_a, ordering_b, count(*) AS searches, avg(tau) AS mean_tau,
    avg(overlap) AS mean_overlap
FROM taus GROUP BY ordering_a, ordering_b
"""


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each ranker's concentration of top-position exposure, which biases future logs."""
    return agreement.exposure_concentration(
        held_out_scored_pages(spark, data_dir), RANKERS
    )


EXPOSURE_CONCENTRATION_SQL = f"""
WITH {scored_by_all_rankers()}, {RANKED},
items AS (
    SELECT ordering, count(*) FILTER (rank <= 3) AS exposure,
        row_number() OVER (PARTITION BY ordering ORDER BY exposure DESC) AS place,
        count(*) OVER (PARTITION BY ordering) AS item_count
    FROM ranked GROUP BY ordering, item_id
)
SELECT ordering, item_count, count(*) FILTER (exposure > 0) AS exposed_items,
    sum((item_count + 1 - 2 * place) * exposure) / (item_count * sum(exposure)) AS gini,
    sum(exposure) FILTER (place <= ceil(item_count / 10)) / sum(exposure) AS top_decile_share
FROM items GROUP BY ordering, item_count
"""


def counterfactual_click_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate rankers from logged clicks alone, with and without inverse-propensity weighting."""
    propensity_curve = position_propensity(training_log(spark, data_dir))
    pages = held_out_scored_pages(spark, data_dir)
    return click_metrics.counterfactual_click_value(pages, RANKERS, propensity_curve)


COUNTERFACTUAL_CLICK_VALUE_SQL = f"""
WITH {scored_by_all_rankers()}, {RANKED}, {CURVE},
weighted AS (
    SELECT ranked.*, 1 / {EXPOSURE} AS weight,
        CASE WHEN clicked AND rank <= 10 THEN 1 / log2(rank + 1) ELSE 0 END AS worth
    FROM ranked LEFT JOIN curve USING (position)
)
SELECT ordering, count(DISTINCT search_id) AS searches,
    sum(worth) / count(DISTINCT search_id) AS naive_dcg,
    sum(weight * worth) / count(DISTINCT search_id) AS ips_dcg,
    sum(weight * rank) FILTER (clicked) / sum(weight) FILTER (clicked) AS ips_click_rank
FROM orderings LEFT JOIN weighted USING (ordering) GROUP BY ordering
"""


def explore_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ranker's CTR from randomized impressions whose position matches its ranking."""
    explore_df = explore_traffic(held_out_days(impressions(spark, data_dir)))
    pages = Pages.with_scores(explore_df, challenger_scores(spark, data_dir))
    return click_metrics.explore_replay(pages, RANKERS)


EXPLORE_REPLAY_SQL = f"""
WITH {scored_by_all_rankers("day >= 24 AND is_explore")}, {RANKED}
SELECT ordering, count(clicked) AS impressions, count(clicked) FILTER (rank = position) AS matched,
    count(*) FILTER (rank = position AND clicked) AS clicks,
    avg(clicked::INT) FILTER (rank = position) AS replay_ctr, avg(clicked::INT) AS random_ctr
FROM orderings LEFT JOIN ranked USING (ordering) GROUP BY ordering
"""


def click_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ranker's click AUC, overall and within pages."""
    return click_metrics.click_auc(held_out_scored_pages(spark, data_dir), RANKERS)


# Mann-Whitney formulation: derive AUC from the mean rank of clicks, using average ranks for ties.
CLICK_AUC_SQL = f"""
WITH {scored_by_all_rankers()},
placed AS (
    SELECT ordering, search_id, clicked,
        (rank() OVER everywhere + count(*) OVER everywhere) / 2 AS overall_rank,
        (rank() OVER on_page + count(*) OVER on_page) / 2 AS page_rank
    FROM scored WHERE clicked IS NOT NULL AND NOT isnan(score)
    WINDOW everywhere AS (PARTITION BY ordering ORDER BY score),
        on_page AS (PARTITION BY ordering, search_id ORDER BY score)
),
by_page AS (
    SELECT ordering, count(*) FILTER (clicked) AS yes, count(*) FILTER (NOT clicked) AS no,
        sum(overall_rank) FILTER (clicked) AS rank_sum,
        (avg(page_rank) FILTER (clicked) - (yes + 1) / 2) / nullif(no, 0) AS own_auc
    FROM placed GROUP BY ordering, search_id
)
SELECT ordering, coalesce(sum(yes), 0)::BIGINT AS clicks,
    coalesce(sum(no), 0)::BIGINT AS non_clicks,
    (sum(rank_sum) / clicks - (clicks + 1) / 2) / nullif(non_clicks, 0) AS auc,
    count(own_auc) AS searches, avg(own_auc) AS page_auc
FROM orderings LEFT JOIN by_page USING (ordering) GROUP BY ordering
"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monotonic mapping from the neural ranker's score to a click probability."""
    scored_df = join_results_with_scores(
        impressions(spark, data_dir), challenger_scores(spark, data_dir)
    )
    return calibrate(scored_df, "neural_score")
