"""Queries that assign traffic, build slates and forecast engagement and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickrank.models.engagement_fit import fit_engagement_curve
from clickrank.operators import assignment, engagement, slates
from clickrank.operators.pages import RESULT_KEY, Pages, distinct_searches
from clickrank.plans.serving import write_model_slates, write_slates
from clickrank.queries.common import (
    DISTINCT_SEARCHES,
    RANKED,
    RANKERS,
    held_out_scored_pages,
    impressions,
    scored_by_all_rankers,
    table,
)
from clickrank.settings import SEED
from clickrank.sources.schema import project
from clickrank.sources.scratch import scratch_folder


def _hash_sql(*parts: str) -> str:
    return f"('0x' || left(md5(concat_ws('|', {', '.join(parts)})), 12))::BIGINT"


def _rank_sql(score: str) -> str:
    return f"""row_number() OVER (
        PARTITION BY search_id ORDER BY if(isnan({score}), NULL, {score}) DESC NULLS LAST, item_id
    )::INT"""


_ALL_CANDIDATES = "pools AS (SELECT DISTINCT * FROM candidates)"

_GRADED = f"""
judged AS (
    SELECT *, {_rank_sql("prod_score")} AS score_rank,
        CASE WHEN NOT isnan(true_relevance) THEN {_rank_sql("true_relevance")} END AS relevance_rank
    FROM pools
),
graded AS (
    SELECT *, (relevance_rank <= 3)::INT + (relevance_rank <= 10)::INT AS grade FROM judged
)"""

_APPEAL = "CASE WHEN isfinite(true_relevance) THEN 1 / (1 + exp(1.2 - 1.5 * true_relevance)) END"
_CONVERSION = "1 / (1 + exp(2.2 - true_relevance))"


def hash_bucket_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user a deterministic hash bucket, independently for two experiments."""
    return assignment.assign_user_buckets(
        table(spark, data_dir, "searches"), seeds=(SEED, SEED + 1)
    )


HASH_BUCKET_ASSIGNMENT_SQL = f"""
SELECT user_id, seed, ({_hash_sql("'bucket'", "seed", "user_id")} % 100)::INT AS bucket,
    count(DISTINCT search_id) AS searches
FROM (SELECT *, unnest([7, 8]) AS seed FROM searches WHERE user_id IS NOT NULL)
GROUP BY user_id, seed
"""


def explore_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically flag 10% of searches for a randomized result order."""
    searches_df = distinct_searches(
        table(spark, data_dir, "searches"), "user_id", "day"
    )
    return assignment.with_explore_flag(searches_df, name="explore")


EXPLORE_ASSIGNMENT_SQL = f"""
WITH {DISTINCT_SEARCHES}
SELECT search_id, user_id, day, {_hash_sql("'explore'", "7", "search_id")} / 2 ^ 48 < 0.1 AS explore
FROM asked
"""


def candidate_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate candidates by joining each search to every listing in its city."""
    searches_df = project(
        table(spark, data_dir, "searches"), "search_id", "user_id", "city_id"
    )
    listings_df = project(
        table(spark, data_dir, "listings"), "item_id", "city_id", "price"
    )
    candidates_df = slates.generate_candidates(searches_df, listings_df)
    return candidates_df.select(*RESULT_KEY, "user_id", "city_id", "price")


CANDIDATE_GENERATION_SQL = f"""
WITH {DISTINCT_SEARCHES}
SELECT search_id, item_id, user_id, city_id, price FROM asked JOIN listings USING (city_id)
"""


def relevance_grading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign grades 2, 1 and 0 by relevance rank within each search's full candidate pool."""
    candidate_pools = Pages.of(table(spark, data_dir, "candidates"), "true_relevance")
    return slates.grade_candidates(candidate_pools).select(
        *RESULT_KEY, "relevance_rank", "grade"
    )


RELEVANCE_GRADING_SQL = f"""
WITH {_ALL_CANDIDATES}, {_GRADED} SELECT search_id, item_id, relevance_rank, grade FROM graded
"""


def top_k_slate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's top 20 candidates by live ranker score, with display positions."""
    candidate_pools = Pages.of(
        table(spark, data_dir, "candidates"), "prod_score", "price"
    )
    return slates.top_k(candidate_pools).select(
        "search_id", "position", "item_id", "price"
    )


TOP_K_SLATE_SQL = f"""
WITH {_ALL_CANDIDATES}
SELECT search_id, {_rank_sql("prod_score")} AS position, item_id, price
FROM pools QUALIFY position <= 20
"""


def build_slates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write graded slates of 20 results for pending searches, randomized for explore traffic."""
    tables = [
        table(spark, data_dir, name) for name in ("searches", "listings", "candidates")
    ]
    return write_slates(*tables, f"{scratch_folder(spark, 'slates')}/pages").select(
        "search_id",
        "position",
        "is_explore",
        "pool_size",
        "item_id",
        "score_rank",
        "grade",
    )


BUILD_SLATES_SQL = f"""
WITH pools AS (
    SELECT DISTINCT candidates.*, is_explore IS TRUE AS is_explore
    FROM searches JOIN listings USING (city_id) JOIN candidates USING (search_id, item_id)
), {_GRADED}
SELECT search_id,
    row_number() OVER (
        PARTITION BY search_id
        ORDER BY if(is_explore, {_hash_sql("'slate'", "7", "search_id", "item_id")}, score_rank),
            item_id
    )::INT AS position,
    is_explore, count(*) OVER (PARTITION BY search_id) AS pool_size, item_id, score_rank, grade
FROM graded QUALIFY position <= 20
"""


def model_slates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the debiased click model, and write its top 20 candidates for each pending search."""
    tables = [
        table(spark, data_dir, name)
        for name in ("candidates", "searches", "impressions")
    ]
    slates_df = write_model_slates(*tables, f"{scratch_folder(spark, 'slates')}/pages")
    return slates_df.select("search_id", "position", "pool_size", "item_id", "score")


def slate_retrieval_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall of top-grade candidates and the best achievable NDCG for each page size."""
    return slates.retrieval_quality(table(spark, data_dir, "candidates"))


SLATE_RETRIEVAL_QUALITY_SQL = f"""
WITH {_ALL_CANDIDATES}, {_GRADED},
cut AS (
    SELECT *, coalesce(2 ^ grade - 1, 0) AS gain, if(score_rank <= page_size, gain, 0) AS kept
    FROM (SELECT *, unnest([5, 10, 20, 50]) AS page_size FROM graded)
),
reordered AS (
    SELECT *, row_number() OVER (PARTITION BY page_size, search_id ORDER BY kept DESC) AS best_rank
    FROM cut
),
rated AS (
    SELECT page_size, avg((kept = 3)::INT) FILTER (gain = 3) AS recall,
        sum(gain / log2(relevance_rank + 1)) AS ideal,
        sum(kept / log2(score_rank + 1)) FILTER (score_rank <= 10) AS dcg,
        sum(kept / log2(best_rank + 1)) FILTER (best_rank <= 10) AS best_dcg
    FROM reordered GROUP BY page_size, search_id HAVING count(grade) > 0
)
SELECT page_size, count(*) AS searches, avg(recall) AS top_recall,
    avg(dcg / ideal) AS pool_ndcg, avg(best_dcg / ideal) AS best_ndcg
FROM rated GROUP BY page_size
"""


def expected_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute examination, click and booking probabilities for each impression."""
    engagement_df = engagement.with_expected_engagement(impressions(spark, data_dir))
    return engagement_df.select(
        *RESULT_KEY, "position", "p_examine", "p_click", "p_book"
    )


EXPECTED_ENGAGEMENT_SQL = f"""
SELECT search_id, item_id, position,
    CASE WHEN position >= 1 THEN pow(position, -0.65) END AS p_examine,
    p_examine * {_APPEAL} AS p_click, p_click * {_CONVERSION} AS p_book
FROM impressions
"""


def engagement_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ranker's clicks, bookings and revenue on the held-out pages."""
    return engagement.engagement_forecast(
        held_out_scored_pages(spark, data_dir), RANKERS
    )


ENGAGEMENT_FORECAST_SQL = f"""
WITH {scored_by_all_rankers()}, {RANKED},
chances AS (
    SELECT *, pow(rank, -0.65) * {_APPEAL} AS p_click, p_click * {_CONVERSION} AS p_book
    FROM ranked
)
SELECT ordering, day, coalesce(sum(p_click), 0) AS expected_clicks,
    coalesce(sum(p_book), 0) AS expected_bookings,
    coalesce(sum(p_book * price) FILTER (isfinite(price) AND price > 0), 0) AS expected_revenue
FROM chances GROUP BY ordering, day
"""


def engagement_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the engagement model's five parameters on the impression log."""
    return fit_engagement_curve(impressions(spark, data_dir))
