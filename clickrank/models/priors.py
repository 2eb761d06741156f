"""Empirical Bayes estimation of the smoothing priors from the log.

If true rates follow a beta distribution, a group's successes are beta-binomial, and the maximum
likelihood beta is the prior that `smoothed_rate` should use. The likelihood depends on the groups
only through the histograms of their success, failure and trial counts. Counts that sum to n take at
most sqrt(2n) + 1 distinct values, so even a trillion rows give histograms of a few megabytes. Spark
builds them in one job, and the two parameters are fitted from them without another pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickrank.functions.log_fields import outcome_counts
from clickrank.functions.reshape import explode_structs, named_struct
from clickrank.sources.schema import require_columns
from clickrank.sources.scratch import local_table

# Minimum and maximum prior strength, in impressions.
STRENGTH_RANGE = (1.0, 10_000.0)

_LOG_ODDS_RANGE = (-40.0, 40.0)
_PRECISION = 1e-9


class _Histogram(NamedTuple):
    counts: np.ndarray
    groups: np.ndarray

    def pull(self, pseudo_count: float) -> float:
        """Return d/dx ln(gamma(count + x) / gamma(x)) at `pseudo_count`, summed over groups."""
        return float(
            self.groups
            @ (_digamma(self.counts + pseudo_count) - _digamma(pseudo_count))
        )


def fit_priors(log: DataFrame) -> DataFrame:
    """Estimate `prior_successes` and `prior_impressions` for each `rate` defined in `Priors`.

    Both are null for a rate with no successes or no failures.
    """
    require_columns(log, "item_id", "user_id", "clicked", "booked")

    def count_outcomes(group_key: str, **outcome_by_rate: str) -> DataFrame:
        trials = col("impressions")
        records = [
            named_struct(rate=rate, part=part, count=count)
            for rate, outcome in outcome_by_rate.items()
            for part, count in enumerate([col(outcome), trials - col(outcome), trials])
        ]
        return (
            log.dropna(subset=group_key)
            .groupBy(group_key)
            .agg(*outcome_counts())
            .select(explode_structs(records))
        )

    histograms = (
        count_outcomes("item_id", item_ctr="clicks", item_book_rate="bookings")
        .unionByName(count_outcomes("user_id", user_prior_ctr="clicks"))
        .groupBy("rate", "part", "count")
        .agg(F.count("*").alias("groups"))
        .toArrow()
        .sort_by("count")
    )
    fitted_priors = []
    for rate in ("item_ctr", "item_book_rate", "user_prior_ctr"):
        successes, failures, trials = (
            _extract_histogram(histograms, rate, part) for part in range(3)
        )
        fitted_priors.append(
            (
                rate,
                int(trials.groups.sum()),
                *_fit_beta_prior(successes, failures, trials),
            )
        )
    schema = "rate string, group_count long, prior_successes double, prior_impressions double"
    return local_table(log.sparkSession, fitted_priors, schema)


def _extract_histogram(histograms: pa.Table, rate: str, part: int) -> _Histogram:
    bins = histograms.filter((pc.field("rate") == rate) & (pc.field("part") == part))
    return _Histogram(bins["count"].to_numpy().astype(float), bins["groups"].to_numpy())


def _fit_beta_prior(
    successes: _Histogram, failures: _Histogram, trials: _Histogram
) -> tuple[float, float] | tuple[None, None]:
    """Return the maximum likelihood beta prior as (alpha, strength).

    For a fixed strength, the log-likelihood is concave in the prior's mean.
    """
    if not (successes.counts.any() and failures.counts.any()):
        return None, None

    def to_beta_params(strength: float, log_odds: float) -> tuple[float, float]:
        return strength / (1 + math.exp(-log_odds)), strength / (1 + math.exp(log_odds))

    def fit_beta_params(strength: float) -> tuple[float, float]:
        def gradient_wrt_mean(log_odds: float) -> float:
            alpha, beta = to_beta_params(strength, log_odds)
            return successes.pull(alpha) - failures.pull(beta)

        return to_beta_params(strength, _find_root(gradient_wrt_mean, *_LOG_ODDS_RANGE))

    def gradient_wrt_log_strength(log_strength: float) -> float:
        strength = math.exp(log_strength)
        alpha, beta = fit_beta_params(strength)
        outcome_term = alpha * successes.pull(alpha) + beta * failures.pull(beta)
        return outcome_term - strength * trials.pull(strength)

    def log_likelihood(strength: float) -> float:
        alpha, beta = fit_beta_params(strength)
        return (
            _sum_log_rising_factorials(successes, alpha)
            + _sum_log_rising_factorials(failures, beta)
            - _sum_log_rising_factorials(trials, strength)
        )

    # The likelihood can have several local maxima in the strength, so compare them all.
    grid = np.linspace(*np.log(STRENGTH_RANGE), 17)
    gradients = [gradient_wrt_log_strength(point) for point in grid]
    local_maxima = [
        math.exp(_find_root(gradient_wrt_log_strength, grid[i], grid[i + 1]))
        for i in range(len(grid) - 1)
        if gradients[i] > 0 >= gradients[i + 1]
    ]
    strength = max([*local_maxima, *STRENGTH_RANGE], key=log_likelihood)
    return fit_beta_params(strength)[0], strength


def _sum_log_rising_factorials(histogram: _Histogram, pseudo_count: float) -> float:
    terms = [
        math.lgamma(n + pseudo_count) - math.lgamma(pseudo_count)
        for n in histogram.counts
    ]
    return float(histogram.groups @ terms)


def _find_root(function: Callable[[float], float], low: float, high: float) -> float:
    """Find a root by bisection, assuming `function(low) > 0 >= function(high)`."""
    while high - low > _PRECISION:
        middle = (low + high) / 2
        low, high = (middle, high) if function(middle) > 0 else (low, middle)
    return (low + high) / 2


def _digamma(x: np.ndarray | float) -> np.ndarray | float:
    """Compute the derivative of ln(gamma(x)) using a recurrence shift and the asymptotic series."""
    shift = 12
    shifted = x + shift
    inv_square = 1 / (shifted * shifted)
    series = inv_square * (
        1 / 12 - inv_square * (1 / 120 - inv_square * (1 / 252 - inv_square / 240))
    )
    return (
        np.log(shifted)
        - 0.5 / shifted
        - series
        - sum(1 / (x + step) for step in range(shift))
    )
