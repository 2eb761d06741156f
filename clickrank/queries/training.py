"""Queries that train models and run experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickrank.models.pairwise import fit_pairwise_ranker
from clickrank.operators.pages import RESULT_KEY
from clickrank.parallel import run_concurrently
from clickrank.plans import promotion, selection, training
from clickrank.plans.experiment import run_baselines, run_experiment
from clickrank.plans.preparation import prepare
from clickrank.queries.common import (
    CURVE,
    SEARCH_METRICS,
    SCORED_BY_BASELINES,
    impressions,
)
from clickrank.settings import DEFAULTS
from clickrank.sources.scratch import scratch_folder, scratch_scope


def ranking_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debias, featurize, train two click models and compare four rankings on the held-out days."""
    result = run_experiment(
        impressions(spark, data_dir), scratch_folder(spark, "experiment")
    )
    return result.metrics().select(
        "ordering", "ndcg_at_10", "mrr", "train_rows", "eval_rows"
    )


def experiment_results_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a baseline run's settings, counts, propensities and metrics to JSON and reload them."""
    return run_baselines(
        impressions(spark, data_dir), scratch_folder(spark, "baselines")
    ).numbers()


EXPERIMENT_RESULTS_SINK_SQL = f"""
WITH {SCORED_BY_BASELINES}, {SEARCH_METRICS}, {CURVE}
SELECT 'config' AS section, 'split' AS name, 'days' AS measure, 30::DOUBLE AS value
UNION ALL SELECT 'counts', 'train', 'rows', count(*) FROM impressions WHERE day < 24
UNION ALL SELECT 'counts', 'eval', 'rows', count(*) FROM impressions WHERE day >= 24
UNION ALL SELECT 'propensities', position::VARCHAR, 'impressions', impressions FROM curve
UNION ALL SELECT 'propensities', position::VARCHAR, 'propensity', propensity FROM curve
UNION ALL SELECT 'metrics', ordering, 'ndcg@10', avg(ndcg) FROM rated GROUP BY ordering
UNION ALL SELECT 'metrics', ordering, 'mrr', avg(reciprocal_rank) FROM rated GROUP BY ordering
"""


def reranker_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the debiased click model and use it to re-rank the held-out pages."""
    reranked_df = training.rerank_log(
        impressions(spark, data_dir), scratch_folder(spark, "reranker")
    )
    return reranked_df.select(*RESULT_KEY, "position", "item_ctr", "score", "new_rank")


def click_model_unweighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the unweighted baseline click model and report its fit."""
    output_dir = scratch_folder(spark, "plain-model")
    return training.train_plain_model(impressions(spark, data_dir), output_dir)


def click_model_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the inverse-propensity-weighted click model and report its weighted fit."""
    output_dir = scratch_folder(spark, "weighted-model")
    return training.train_weighted_model(impressions(spark, data_dir), output_dir)


def click_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every impression with the saved unweighted and weighted click models."""
    scores_df = training.score_log(
        impressions(spark, data_dir), scratch_folder(spark, "scores")
    )
    is_scored = scores_df.score_plain.isNotNull().alias("scored")
    return scores_df.select(
        *RESULT_KEY, "day", "clicked", is_scored, "score_plain", "score_ips"
    )


def booking_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the re-ranker on bookings instead of clicks, and score the held-out days."""
    output_dir = scratch_folder(spark, "booking-model")
    scores_df = training.train_booking_model(impressions(spark, data_dir), output_dir)
    return scores_df.select(*RESULT_KEY, "booked", "item_book_rate", "score")


def reranker_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune model size and weight clipping on the validation days."""
    return selection.tune_reranker(
        impressions(spark, data_dir), scratch_folder(spark, "tuning")
    )


def reranker_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the re-ranker at several training cutoffs to check that its lift is stable."""
    output_dir = scratch_folder(spark, "backtest")
    return selection.backtest_reranker(impressions(spark, data_dir), output_dir)


def model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote a re-ranker trained on 24 days if it clearly outperforms one trained on 12."""
    log_df = impressions(spark, data_dir)
    registry_dir = scratch_folder(spark, "registry")
    cutoffs = {f"{registry_dir}/current": 12, f"{registry_dir}/candidate": 24}

    def train(path: str) -> None:
        promotion.train_version(
            log_df, path, DEFAULTS.with_cutoff(cutoffs[path], DEFAULTS.days)
        )

    run_concurrently(spark, train, cutoffs)
    return promotion.promote(log_df, registry_dir, *cutoffs)


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ablate features to measure their contribution to the re-ranker's quality."""
    return selection.ablate_features(impressions(spark, data_dir))


def pairwise_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear ranker on propensity-weighted pairs of clicked and unclicked results."""
    with scratch_scope(spark):
        return fit_pairwise_ranker(prepare(impressions(spark, data_dir)).training())


def user_item_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn user and item factors from training clicks, and apply them to the held-out days."""
    return training.learn_affinity(
        impressions(spark, data_dir), scratch_folder(spark, "factors")
    )
