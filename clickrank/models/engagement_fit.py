"""Fitting click models that use relevance judgments: the engagement curve and trust bias."""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    least,
    lit,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from clickrank.functions.numeric import is_finite, logistic, total
from clickrank.functions.reshape import named_struct
from clickrank.models.newton import Quadratic, minimize
from clickrank.operators.engagement import EngagementCurve
from clickrank.operators.propensity import value_at_top_position
from clickrank.parallel import run_concurrently
from clickrank.sources.schema import require_columns
from clickrank.sources.scratch import (
    local_table,
    materialize_summary,
    releases_scratch,
    stored,
)

# Log-odds are clamped to this magnitude so that probabilities do not underflow to 0.
_MAX_LOG_ODDS = 300.0


def _filter_labeled_rows(log: DataFrame, relevance: str) -> DataFrame:
    require_columns(log, "position", "clicked", relevance)
    return log.where(
        (col("position") >= 1) & col("clicked").isNotNull() & is_finite(relevance)
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)


@releases_scratch
def fit_engagement_curve(
    log: DataFrame, relevance: str = "true_relevance"
) -> DataFrame:
    """Estimate the five `EngagementCurve` fields by maximum likelihood, one `parameter` per row.

    Clicks and bookings are fitted separately, by Fisher scoring over aggregated counts. Estimates
    are null if the likelihood has no unique finite maximum, for instance when relevance perfectly
    separates the outcomes. A fit that only reaches the iteration limit raises `NotConverged`.
    """
    require_columns(log, "booked")
    labeled_df = _filter_labeled_rows(log, relevance).withColumn(
        "relevance", col(relevance).cast("double")
    )

    def count_outcomes(df: DataFrame, outcome: str, *keys: str) -> DataFrame:
        counts = [count("*").alias("trials"), count_if(outcome).alias("successes")]
        return df.groupBy(*keys).agg(*counts)

    tracked_clicks = labeled_df.where(col("clicked") & col("booked").isNotNull())
    fit_inputs = {
        ("click_slope", "click_intercept", "eta"): count_outcomes(
            labeled_df, "clicked", "relevance", "position"
        ),
        ("book_slope", "book_intercept"): count_outcomes(
            tracked_clicks, "booked", "relevance"
        ),
    }
    results = run_concurrently(log.sparkSession, _fit_cells, fit_inputs.values())
    estimates = [
        (name, value, trials)
        for names, (values, trials) in zip(fit_inputs, results)
        for name, value in zip(names, values or [None] * len(names))
    ]
    schema = "parameter string, value double, impressions long"
    return local_table(log.sparkSession, estimates, schema)


def _fit_cells(cells: DataFrame) -> tuple[list[float] | None, int]:
    """Return the fitted slope, intercept and eta (if `cells` has positions), and total trials."""
    cells = stored(cells)
    trials, successes, mean, stddev = cells.agg(
        total("trials"), total("successes"), avg("relevance"), stddev_pop("relevance")
    ).first()
    if successes in (0, trials) or not stddev:
        return None, trials
    initial_params = [1 / stddev, -1 - mean / stddev]
    lower = [-math.inf, -math.inf]
    if "position" in cells.columns:
        initial_params = [*initial_params, 0.5]
        lower = [*lower, 0.0]
    result = minimize(
        lambda params: _negative_log_likelihood(cells, params), initial_params, lower
    )
    return (result.point.tolist() if result.unique else None), trials


def _negative_log_likelihood(cells: DataFrame, params: np.ndarray) -> Quadratic:
    """Compute the negative log-likelihood, gradient and Fisher information in one aggregation."""
    slope, intercept, *eta = params.tolist()
    raw_log_odds = slope * col("relevance") + intercept
    log_odds = _clamp(raw_log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
    probabilities = cells.withColumns(
        {
            "seen": F.pow("position", -eta[0]) if eta else lit(1.0),
            "liked": logistic(log_odds),
            "disliked": logistic(-log_odds),
            "excess": raw_log_odds - log_odds,
        }
    )
    p_examined = col("seen")
    p_unattractive = col("disliked")
    p_success = p_examined * col("liked")
    p_failure = 1 - p_examined + p_examined * p_unattractive
    successes = col("successes")
    failures = col("trials") - col("successes")
    odds = p_success / p_failure
    # Beyond the clamp, extrapolate the log of a near-zero probability linearly.
    excess = col("excess")
    log_success = F.log(p_success) + when(excess < 0, excess).otherwise(0)
    log_failure = F.log(p_failure) - when(
        (excess > 0) & (p_examined == 1), excess
    ).otherwise(0)

    # Partial derivatives of ln(p_success) with respect to each parameter.
    partials = [
        col("relevance") * p_unattractive,
        p_unattractive,
        *([-F.log("position")] if eta else []),
    ]
    pairs = list(combinations_with_replacement(range(len(params)), 2))
    loss, gradient, information = probabilities.agg(
        F.sum(-successes * log_success - failures * log_failure),
        array(
            *[F.sum((failures * odds - successes) * partial) for partial in partials]
        ),
        array(
            *[F.sum(col("trials") * odds * partials[i] * partials[j]) for i, j in pairs]
        ),
    ).first()
    curvature = np.empty((len(params), len(params)))
    for (i, j), value in zip(pairs, information):
        curvature[i, j] = curvature[j, i] = value
    return Quadratic(loss, np.array(gradient), curvature)


def fit_trust_bias(
    log: DataFrame,
    curve: EngagementCurve = EngagementCurve(),
    relevance: str = "true_relevance",
) -> DataFrame:
    """Estimate the examination probability and trust bias at each position.

    An examined result is clicked if it appeals, with a probability that `curve` derives from its
    judged relevance, and otherwise with probability `trust` (Agarwal et al., WWW 2019)::

        P(click) = examination * (appeal + trust * (1 - appeal))

    One aggregation gives each position's least-squares fit, with both probabilities in [0, 1].
    The fit controls for relevance, so traffic need not be randomized. `blind_ctr` is the click
    rate at zero appeal, and `propensity` is the examination relative to position 1.
    The fit is null where relevance is constant, and `trust` is also null where there are no clicks.
    """
    appeal = curve.appeal(col(relevance))
    click = col("clicked").cast("double")
    moments = (
        _filter_labeled_rows(log, relevance)
        .groupBy("position")
        .agg(
            count("*").alias("impressions"),
            avg(click).alias("ctr"),
            avg(appeal).alias("mean"),
            var_pop(appeal).alias("variance"),
            covar_pop(appeal, click).alias("covariance"),
        )
    )
    line = when(col("variance") > 0, _fit_constrained_line())
    estimates = materialize_summary(
        moments.select("position", "impressions", "ctr", line.alias("line")).select(
            "position",
            "impressions",
            "ctr",
            col("line.high").alias("examination"),
            try_divide("line.low", "line.high").alias("trust"),
            col("line.low").alias("blind_ctr"),
        )
    )
    propensity = try_divide(
        "examination", value_at_top_position(estimates, "examination")
    )
    return estimates.withColumn("propensity", _clamp(propensity, 0.0, 1.0))


def _fit_constrained_line() -> Column:
    """Fit the click rates `low` at appeal 0 and `high` at appeal 1, with 0 <= low <= high <= 1.

    The optimum is the unconstrained regression line if that is feasible, and otherwise the best
    fit on one of the three edges of the feasible region.
    """
    ctr, mean, variance, covariance = map(
        col, ("ctr", "mean", "variance", "covariance")
    )
    slope = try_divide(covariance, variance)
    slope_from_zero = try_divide(covariance + mean * ctr, variance + mean * mean)
    slope_to_one = try_divide(
        covariance + (1 - mean) * (1 - ctr), variance + (1 - mean) * (1 - mean)
    )
    candidates = [
        (ctr - slope * mean, ctr + slope * (1 - mean)),
        (lit(0.0), _clamp(slope_from_zero, 0.0, 1.0)),
        (1 - _clamp(slope_to_one, 0.0, 1.0), lit(1.0)),
        (ctr, ctr),
    ]

    def evaluate_candidate(low: Column, high: Column) -> Column:
        rise = high - low
        error = F.pow(low + rise * mean - ctr, 2) + rise * (
            rise * variance - 2 * covariance
        )
        is_feasible = (low >= 0) & (rise >= 0) & (high <= 1)
        return when(is_feasible, named_struct(error=error, low=low, high=high))

    return least(*[evaluate_candidate(low, high) for low, high in candidates])
