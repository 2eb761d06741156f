"""Train and evaluate ranking models on position-biased click logs with Spark.

The top-level API covers the pipeline from reading a log to evaluating a re-ranker. See the
subpackages for everything else.
"""

from clickrank.errors import NotConverged, NotEnoughData, SchemaError
from clickrank.models.click_model import (
    ClickModel,
    Recipe,
    fit_click_model,
    fit_click_models,
)
from clickrank.operators.assignment import bucket_of, with_explore_flag
from clickrank.operators.engagement import EngagementCurve, with_expected_engagement
from clickrank.operators.features import FEATURES, feature_table, with_features
from clickrank.operators.item_rates import item_rates
from clickrank.operators.metrics import compare_orderings, mrr, ndcg, search_metrics
from clickrank.operators.pages import Pages, rerank
from clickrank.operators.propensity import position_propensity, with_ips_weights
from clickrank.operators.slates import (
    build_slates,
    generate_candidates,
    grade_candidates,
    top_k,
)
from clickrank.operators.split import held_out_days, training_days
from clickrank.plans.experiment import ExperimentResult, run_experiment
from clickrank.plans.preparation import prepare
from clickrank.settings import Boosting, Prior, Priors, Settings
from clickrank.sources.readers import read_log, read_table

__version__ = "0.1.0"

__all__ = [
    "FEATURES",
    "Boosting",
    "ClickModel",
    "EngagementCurve",
    "ExperimentResult",
    "NotConverged",
    "NotEnoughData",
    "Pages",
    "Prior",
    "Priors",
    "Recipe",
    "SchemaError",
    "Settings",
    "bucket_of",
    "build_slates",
    "compare_orderings",
    "feature_table",
    "fit_click_model",
    "fit_click_models",
    "generate_candidates",
    "grade_candidates",
    "held_out_days",
    "item_rates",
    "mrr",
    "ndcg",
    "position_propensity",
    "prepare",
    "read_log",
    "read_table",
    "rerank",
    "run_experiment",
    "search_metrics",
    "top_k",
    "training_days",
    "with_expected_engagement",
    "with_explore_flag",
    "with_features",
    "with_ips_weights",
]
