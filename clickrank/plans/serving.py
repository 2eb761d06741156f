"""Jobs that build result pages for pending searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from clickrank.models.click_model import ClickModel
from clickrank.operators.features import serving_features
from clickrank.operators.history import user_activity
from clickrank.operators.item_rates import item_rates
from clickrank.operators.pages import Pages
from clickrank.operators.slates import build_slates, top_k
from clickrank.operators.split import training_days
from clickrank.plans.preparation import prepare
from clickrank.plans.training import fit_reranker
from clickrank.settings import DEFAULTS, PAGE_SIZE, SEED, Settings
from clickrank.sources.readers import write_table
from clickrank.sources.scratch import releases_scratch, stored


def candidate_features(
    candidates: DataFrame,
    searches: DataFrame,
    log: DataFrame,
    settings: Settings = DEFAULTS,
) -> Pages:
    """Compute candidate features from the same item rates and user history used in training."""
    rates = item_rates(training_days(log, settings.cutoff), settings.priors)
    # Materialize the activity: hot user detection and history aggregation read it several times.
    activity = stored(user_activity(log))
    return serving_features(candidates, searches, rates, activity, settings.priors)


@releases_scratch
def write_slates(
    searches: DataFrame,
    listings: DataFrame,
    candidates: DataFrame,
    output: str,
    page_size: int = PAGE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Write the production ranker's graded pages, with each search's user, city, day and time."""
    return write_table(
        build_slates(searches, listings, candidates, page_size, seed), output
    )


@releases_scratch
def write_model_slates(
    candidates: DataFrame,
    searches: DataFrame,
    log: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
    page_size: int = PAGE_SIZE,
    model: ClickModel | None = None,
) -> DataFrame:
    """Write each search's top candidates by re-ranker score, training a model if none is given."""
    candidate_pools = candidate_features(candidates, searches, log, settings)
    model = model or fit_reranker(prepare(log, settings, keys=False, held_out=False))
    scored_pools = candidate_pools.map(model.score).with_totals(pool_size=count("*"))
    return write_table(top_k(scored_pools, "score", page_size), output)
