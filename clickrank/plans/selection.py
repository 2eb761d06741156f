"""Model selection jobs for the re-ranker: hyperparameter tuning, ablation and backtesting."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, when

from clickrank.functions.numeric import all_finite
from clickrank.models.click_model import (
    ClickModel,
    Recipe,
    fit_click_models,
    with_scores,
)
from clickrank.operators.features import (
    FEATURE_GROUPS,
    FEATURES,
    require_feature_inputs,
)
from clickrank.operators.item_rates import ITEM_FEATURES, item_rates, with_item_rates
from clickrank.operators.metrics import compare_orderings
from clickrank.operators.pages import RESULT_KEY, Pages
from clickrank.operators.propensity import position_propensity, with_ips_weights
from clickrank.operators.split import held_out_days, training_days
from clickrank.parallel import run_concurrently
from clickrank.plans.preparation import PreparedLog, prepare
from clickrank.plans.training import fit_reranker
from clickrank.settings import DEFAULTS, Settings
from clickrank.sources import files
from clickrank.sources.schema import require_columns
from clickrank.sources.scratch import local_table, releases_scratch, stored

TUNED_SIZES = ((8, 4), (30, 5))
TUNED_CLIP_PERCENTS = (5, 30)
BACKTEST_CUTOFFS = (12, 18, 24)
BACKTEST_DAYS = 6


def _evaluate_models(
    held_out: DataFrame, models: Sequence[ClickModel], *baselines: str
) -> list[Row]:
    """Return the `compare_orderings` row for each model, then for each baseline column."""
    models_by_col = {f"score_{i}": model for i, model in enumerate(models)}
    pages = Pages.of(held_out).map(lambda df: with_scores(df, models_by_col))
    score_cols = [*models_by_col, *baselines]
    metrics_by_col = {
        row.ordering: row for row in compare_orderings(pages, score_cols).collect()
    }
    return [metrics_by_col[score_col] for score_col in score_cols]


@releases_scratch
def tune_reranker(
    log: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
    sizes: Sequence[tuple[int, int]] = TUNED_SIZES,
    clip_percents: Sequence[int] = TUNED_CLIP_PERCENTS,
) -> DataFrame:
    """Try each (trees, depth) with each clip, and store the best `model` with its `settings.json`.

    The training days are split once more, and the trials are rated on the later part. The held-out
    days are never read. Ties go to fewer trees, then to the lower clip.
    """
    require_columns(log, "grade")
    tuning_settings = replace(settings, days=settings.cutoff)
    prepared = prepare(training_days(log, settings.cutoff), tuning_settings, ["grade"])
    train_df = training_days(prepared.rows, tuning_settings.cutoff)
    for percent in clip_percents:
        weight_col = f"weight_{percent}"
        train_df = with_ips_weights(
            train_df, prepared.curve, percent / 100, name=weight_col
        )

    trials = sorted(
        (trees, percent, depth) for trees, depth in sizes for percent in clip_percents
    )
    recipes = [
        Recipe(
            f"weight_{percent}",
            boosting=replace(settings.boosting, trees=trees, depth=depth),
        )
        for trees, percent, depth in trials
    ]
    models = fit_click_models(train_df, recipes)
    results = _evaluate_models(prepared.held_out(), models)
    best_idx = max(range(len(trials)), key=lambda i: results[i].ndcg_at_10 or 0.0)

    best_settings = replace(
        tuning_settings,
        clip=trials[best_idx][1] / 100,
        boosting=recipes[best_idx].boosting,
    )
    models[best_idx].save(f"{output}/model")
    files.write_text(
        log.sparkSession, f"{output}/settings.json", json.dumps(asdict(best_settings))
    )
    rows = [
        (
            trees,
            depth,
            percent,
            metrics.ndcg_searches,
            metrics.ndcg_at_10,
            i == best_idx,
        )
        for i, ((trees, percent, depth), metrics) in enumerate(zip(trials, results))
    ]
    schema = "trees int, depth int, clip_percent int, searches long, ndcg_at_10 double, chosen boolean"
    return local_table(log.sparkSession, rows, schema)


@releases_scratch
def ablate_features(
    log: DataFrame,
    settings: Settings = DEFAULTS,
    groups: Mapping[str, Sequence[str]] = FEATURE_GROUPS,
) -> DataFrame:
    """Measure the drop in the re-ranker's held-out NDCG@10 when each feature group is removed.

    All models are trained on, and can score, the same rows: those with all five features.
    """
    require_columns(log, "grade")
    prepared = prepare(log, settings, ["grade"])
    feature_sets = {
        name: [feature for feature in FEATURES if feature not in dropped]
        for name, dropped in {"none": (), **groups}.items()
    }
    recipes = [
        Recipe(features=features, boosting=settings.boosting)
        for features in feature_sets.values()
    ]
    models = fit_click_models(prepared.training(), recipes)

    has_all_features = all_finite(FEATURES)
    masked_features = {
        feature: when(has_all_features, col(feature)) for feature in FEATURES
    }
    results = _evaluate_models(prepared.held_out().withColumns(masked_features), models)
    rows = [
        (name, len(features), metrics.ndcg_searches, metrics.ndcg_at_10)
        for (name, features), metrics in zip(feature_sets.items(), results)
    ]
    schema = "dropped string, feature_count int, searches long, ndcg_at_10 double"
    ndcg_loss = lit(results[0].ndcg_at_10) - col("ndcg_at_10")
    return local_table(log.sparkSession, rows, schema).withColumn(
        "ndcg_loss", ndcg_loss
    )


@releases_scratch
def backtest_reranker(
    log: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
    cutoffs: Sequence[int] = BACKTEST_CUTOFFS,
    test_days: int = BACKTEST_DAYS,
) -> DataFrame:
    """Train the re-ranker as of each cutoff day and evaluate it on the following `test_days`.

    Each cutoff saves its `model` and `metrics` under `output`. When rerun after an interruption,
    the job trains only the cutoffs that did not complete.
    """
    require_feature_inputs(log, "is_explore", "position", "prod_score", "grade")
    spark = log.sparkSession
    folders = {cutoff: f"{output}/cutoff-{cutoff}" for cutoff in sorted(cutoffs)}
    pending = [
        cutoff
        for cutoff in folders
        if not files.find_completed_build(spark, folders[cutoff])
    ]
    if pending:
        # User history and price features do not depend on the cutoff, so compute them only once.
        latest_settings = settings.with_cutoff(pending[-1], pending[-1] + test_days)
        features_df = prepare(
            log, latest_settings, ["is_explore", "booked", "prod_score", "grade"]
        ).rows

        def run_cutoff(cutoff: int) -> str:
            cutoff_settings = settings.with_cutoff(cutoff, cutoff + test_days)
            build = partial(
                _backtest,
                features_df,
                cutoff_settings,
                cutoff_settings == latest_settings,
            )
            return files.build_once(spark, folders[cutoff], build)

        run_concurrently(spark, run_cutoff, pending)
    completed = [
        files.find_completed_build(spark, folder) for folder in folders.values()
    ]
    return spark.read.parquet(*[f"{folder}/metrics" for folder in completed])


def _backtest(
    featured: DataFrame, settings: Settings, has_rates: bool, folder: str
) -> None:
    """Train before the cutoff of `settings`, test up to its last day, and save model and metrics.

    `has_rates` indicates that the item rates in `featured` were already computed for this cutoff.
    """
    train_df = training_days(featured, settings.cutoff)
    test_df = held_out_days(featured, settings.cutoff).where(col("day") < settings.days)
    curve = position_propensity(train_df)
    if not has_rates:
        rates = stored(
            item_rates(train_df, settings.priors).select("item_id", *ITEM_FEATURES)
        )

        def join_item_rates(df: DataFrame, *columns: str) -> DataFrame:
            return stored(
                with_item_rates(df, rates, settings.priors).select(*columns, *FEATURES)
            )

        train_df = join_item_rates(train_df, "day", "position", "clicked")
        test_df = join_item_rates(test_df, *RESULT_KEY, "grade", "prod_score")
    model = fit_reranker(PreparedLog(train_df, curve, settings))
    model.save(f"{folder}/model")

    model_metrics, prod_metrics = _evaluate_models(test_df, [model], "prod_score")
    row = (
        settings.cutoff,
        train_df.count(),
        prod_metrics.ndcg_searches,
        prod_metrics.ndcg_at_10,
        model_metrics.ndcg_at_10,
    )
    schema = "cutoff int, train_rows long, searches long, production_ndcg double, model_ndcg double"
    local_table(featured.sparkSession, [row], schema).write.parquet(f"{folder}/metrics")
