"""Jobs that train click models, save them under `output` and use them to score the log."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from clickrank.models.click_model import (
    ClickModel,
    Recipe,
    fit_click_model,
    fit_click_models,
    model_report,
    with_scores,
)
from clickrank.models.factors import AlsConfig, Factors, fit_factors
from clickrank.operators.features import FEATURES, feature_table
from clickrank.operators.metrics import compare_orderings
from clickrank.operators.pages import RESULT_KEY, Pages, rerank
from clickrank.operators.propensity import with_ips_weights
from clickrank.operators.split import held_out_days, training_days
from clickrank.parallel import run_concurrently
from clickrank.plans.preparation import PreparedLog, prepare
from clickrank.settings import DEFAULTS, Settings
from clickrank.sources.readers import write_table
from clickrank.sources.schema import require_columns
from clickrank.sources.scratch import (
    materialize_summary,
    releases_scratch,
    scratch_scope,
    stored,
)

logger = logging.getLogger(__name__)

_WEIGHTS = {"score_plain": None, "score_ips": "ips_weight"}


def fit_reranker(prepared: PreparedLog, outcome: str = "clicked") -> ClickModel:
    """Fit a model of `outcome`, using IPS weights to correct for position bias."""
    recipe = Recipe(boosting=prepared.settings.boosting)
    return fit_click_model(prepared.training(outcome), recipe, outcome)


def fit_both_models(prepared: PreparedLog) -> dict[str, ClickModel]:
    """Fit the unweighted and IPS-weighted click models and return them keyed by score column."""
    recipes = [
        Recipe(weight_col, boosting=prepared.settings.boosting)
        for weight_col in _WEIGHTS.values()
    ]
    return dict(zip(_WEIGHTS, fit_click_models(prepared.training(), recipes)))


def load_both_models(models_dir: str) -> dict[str, ClickModel]:
    """Load the two models that an experiment or `score_log` saved in its `models` directory."""
    return {name: ClickModel.load(f"{models_dir}/{name}") for name in _WEIGHTS}


@releases_scratch
def train_plain_model(
    log: DataFrame, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train and save the unweighted `model` and report its fit. Needs no randomized traffic."""
    features_df = feature_table(log, settings.cutoff, settings.priors)
    examples_df = stored(features_df.select("day", "clicked", *FEATURES))
    recipe = Recipe(weight=None, boosting=settings.boosting)
    model = fit_click_model(training_days(examples_df, settings.cutoff), recipe)
    model.save(f"{output}/model")
    return model_report(model, examples_df, settings.cutoff)


@releases_scratch
def train_weighted_model(
    log: DataFrame, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train and save the IPS-weighted `model` and report its fit, with all means IPS-weighted."""
    prepared = prepare(log, settings, keys=False)
    model = fit_reranker(prepared)
    model.save(f"{output}/model")
    weighted_df = with_ips_weights(prepared.rows, prepared.curve, settings.clip)
    return model_report(model, weighted_df, settings.cutoff, weight="ips_weight")


@releases_scratch
def train_booking_model(
    log: DataFrame, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save an IPS-weighted booking `model` and write the deduplicated held-out rows to `scored`."""
    prepared = prepare(log, settings, ["booked"])
    model = fit_reranker(prepared, "booked")
    model.save(f"{output}/model")
    held_out_df = Pages.of(prepared.held_out()).rows
    return write_table(model.score(held_out_df), f"{output}/scored")


@releases_scratch
def score_log(
    log: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
    models: Mapping[str, ClickModel] | None = None,
) -> DataFrame:
    """Write the log to `scored`, with one score column per named model.

    If no models are given, both click models are trained and saved under `models`. They are
    reloaded before scoring, so the scores match what any other job would get.
    """
    if models:
        features_df = feature_table(log, settings.cutoff, settings.priors)
    else:
        prepared = prepare(log, settings, log.columns)
        fitted = fit_both_models(prepared)

        def save_and_reload(name: str) -> ClickModel:
            fitted[name].save(f"{output}/models/{name}")
            return ClickModel.load(f"{output}/models/{name}")

        features_df = prepared.rows
        models = dict(
            zip(fitted, run_concurrently(log.sparkSession, save_and_reload, fitted))
        )
    scored_df = with_scores(features_df, models)
    return write_table(
        scored_df.select(*dict.fromkeys([*log.columns, *models])), f"{output}/scored"
    )


@releases_scratch
def rerank_log(
    log: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
    model: ClickModel | None = None,
) -> DataFrame:
    """Re-rank the held-out pages by model score and write them to `reranked`.

    If no model is given, the IPS-weighted model is trained and saved as `model`. The held-out
    NDCG@10 and MRR are written to `metrics`, and NDCG@10 is also logged.
    """
    require_columns(log, "grade", "position")
    if model:
        features_df = feature_table(log, settings.cutoff, settings.priors)
        examples_df = features_df.select(
            *RESULT_KEY, "day", "position", "clicked", "grade", *FEATURES
        )
    else:
        prepared = prepare(log, settings, ["grade"])
        examples_df = prepared.rows
        model = fit_reranker(prepared)
        model.save(f"{output}/model")
    held_out_pages = Pages.of(held_out_days(examples_df, settings.cutoff))
    pages = rerank(held_out_pages.map(model.score), {"new_rank": "score"})
    reranked_df = write_table(pages, f"{output}/reranked")

    metrics = materialize_summary(compare_orderings(reranked_df, ["score"]))
    write_table(metrics, f"{output}/metrics")
    logger.info("held-out NDCG@10 of the re-ranker: %s", metrics.first().ndcg_at_10)
    return reranked_df


def learn_affinity(
    log: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
    factorization: AlsConfig = AlsConfig(),
) -> DataFrame:
    """Write ALS factors to `users` and `items`, and return the affinity of each held-out pair."""
    with scratch_scope(log.sparkSession):
        fitted = fit_factors(training_days(log, settings.cutoff), factorization)
        user_factors = write_table(fitted.users, f"{output}/users")
        factors = Factors(user_factors, write_table(fitted.items, f"{output}/items"))
    pairs = (
        held_out_days(log, settings.cutoff)
        .select("user_id", "item_id")
        .dropna()
        .distinct()
    )
    return factors.affinity(pairs)
