"""Test iterative model fits against brute-force, in-memory reference implementations."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import product
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, spark_partition_id

from clickrank import EngagementCurve, NotConverged, read_table
from clickrank.functions.draws import keyed_uniform
from clickrank.models.calibration import calibrate
from clickrank.models.engagement_fit import fit_engagement_curve, fit_trust_bias
from clickrank.models.examination import fit_examination_em
from clickrank.models.factors import fit_factors
from clickrank.models.newton import Quadratic, minimize
from clickrank.models.pairwise import (
    PAIRWISE_FEATURES,
    fit_pairwise_ranker,
    build_page_tiles,
)
from clickrank.models.priors import fit_priors
from clickrank.parallel import run_concurrently
from clickrank.queries import bias, evaluation, features, slates, training
from clickrank.sources.scratch import local_table, stored
from tests.helpers import (
    assert_same_rows,
    rows_by_key,
    make_log,
    physical_plan,
    run_sql,
    values,
)


def sql_to_pandas(sql, data_dir):
    return run_sql(sql, data_dir).to_pandas()


def sigmoid(x):
    return 1 / (1 + np.exp(-x))


def assert_local_maximum(likelihood, point, allowed=lambda point: True):
    """Assert that no allowed 0.1% perturbation of the parameters increases the likelihood."""
    for scales in product([0.999, 1, 1.001], repeat=len(point)):
        perturbed = np.multiply(point, scales)
        assert (
            not allowed(perturbed)
            or likelihood(*perturbed) <= likelihood(*point) + 1e-9
        )


def test_minimize_respects_bounds_and_recovers_from_overshooting():
    def evaluate(point):
        root = np.sqrt(1 + (point - [3, -2]) ** 2)
        return Quadratic(root.sum(), (point - [3, -2]) / root, np.diag(root**-3))

    result = minimize(evaluate, [10, 5], lower=[-math.inf, 0])
    assert result.unique and result.point == pytest.approx([3, 0], abs=1e-4)


def test_minimize_distinguishes_no_minimum_from_iteration_limit(monkeypatch):
    def exp_decay(point):
        return Quadratic(np.exp(-point).sum(), -np.exp(-point), np.diag(np.exp(-point)))

    assert not minimize(exp_decay, [0]).unique
    monkeypatch.setattr("clickrank.models.newton.MAX_PASSES", 3)
    with pytest.raises(NotConverged, match="after 3 passes"):
        minimize(exp_decay, [0])


def em_over_rows(rows, iterations):
    examination = attractiveness = np.full(len(rows), 0.5)
    for _ in range(iterations):
        p_no_click = np.where(rows.clicked, 1, 1 - examination * attractiveness)
        rows["seen"] = np.where(
            rows.clicked, 1, examination * (1 - attractiveness) / p_no_click
        )
        rows["liked"] = np.where(
            rows.clicked, 1, attractiveness * (1 - examination) / p_no_click
        )
        examination = rows.groupby("position").seen.transform("mean")
        attractiveness = rows.groupby("item_id").liked.transform("mean")
    fitted = rows.groupby("position").seen.agg(["size", "mean"])
    fitted["propensity"] = (fitted["mean"] / fitted["mean"][1]).clip(upper=1)
    return fitted.reset_index()


RANKED_ROWS = (
    "FROM impressions WHERE day < 24 AND clicked IS NOT NULL AND is_explore IS NOT TRUE"
)


def test_em_matches_row_level_reference(spark, awkward_dir):
    fitted = sorted(bias.position_bias_em(spark, awkward_dir).collect())
    np.testing.assert_allclose(
        fitted, em_over_rows(sql_to_pandas(RANKED_ROWS, awkward_dir), 20), 1e-9
    )


def test_em_handles_skewed_keys_without_python_udfs(touchy_spark, awkward_dir):
    log = read_table(touchy_spark, f"{awkward_dir}/impressions.parquet").where(
        "day < 24"
    )
    with mock.patch("clickrank.models.examination.stored", wraps=stored) as stored_spy:
        fitted = sorted(fit_examination_em(log, sweeps=3).collect())
    plans = [physical_plan(call.args[0]) for call in stored_spy.call_args_list]
    assert len(plans) == 4 and not re.search("Python|Arrow|Pandas", "".join(plans))
    np.testing.assert_allclose(
        fitted, em_over_rows(sql_to_pandas(RANKED_ROWS, awkward_dir), 3), 1e-9
    )


def test_em_handles_missing_top_position_and_empty_input(spark):
    log = make_log(spark, [{"position": 2, "clicked": True}])
    assert fit_examination_em(log, sweeps=2).collect() == [(2, 1, 1.0, None)]
    assert fit_examination_em(log.limit(0), sweeps=2).collect() == []


def log_beta(a, b):
    return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_priors_maximize_beta_binomial_likelihood(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    fits = rows_by_key(features.smoothing_prior_fit(spark, data_dir), "rate")
    for rate, key, outcome in [
        ("item_ctr", "item_id", "clicked"),
        ("item_book_rate", "item_id", "booked"),
        ("user_prior_ctr", "user_id", "clicked"),
    ]:
        sql = f"""
            SELECT count(*) FILTER ({outcome}) AS k, count(*) AS n
            FROM impressions WHERE day < 24 AND {key} IS NOT NULL GROUP BY {key}
        """
        groups = sql_to_pandas(sql, data_dir).to_numpy()

        def likelihood(a, b, groups=groups):
            return sum(
                log_beta(k + a, n - k + b - a) - log_beta(a, b - a) for k, n in groups
            )

        assert fits[rate].group_count == len(groups)
        assert_local_maximum(
            likelihood, fits[rate][2:], allowed=lambda point: 1 <= point[1] <= 10_000
        )


def test_priors_are_bounded_and_null_without_successes(spark):
    # Items are clicked always or never, users click exactly half the time, and nothing is booked.
    rows = [
        {"item_id": i, "user_id": u, "clicked": i < 3}
        for i in range(6)
        for u in range(8)
    ]
    assert fit_priors(make_log(spark, rows)).collect() == [
        ("item_ctr", 6, pytest.approx(0.5), 1),
        ("item_book_rate", 6, None, None),
        ("user_prior_ctr", 8, pytest.approx(5_000), 10_000),
    ]
    assert [row[1:] for row in fit_priors(make_log(spark, [])).collect()] == [
        (0, None, None)
    ] * 3


def bernoulli_likelihood(prob, outcome):
    return np.log(np.where(outcome.astype(bool), prob, 1 - prob)).sum()


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_engagement_curve_maximizes_likelihood(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    fit = rows_by_key(slates.engagement_curve_fit(spark, data_dir), "parameter")
    curve = EngagementCurve(**{name: row.value for name, row in fit.items()})
    predicate = "position >= 1 AND clicked IS NOT NULL AND isfinite(true_relevance)"
    rows = sql_to_pandas(f"FROM impressions WHERE {predicate}", data_dir)
    clicks = rows[rows.clicked & rows.booked.notna()]

    def click_likelihood(eta, slope, intercept):
        attractiveness = sigmoid(slope * rows.true_relevance + intercept)
        return bernoulli_likelihood(rows.position**-eta * attractiveness, rows.clicked)

    def booking_likelihood(slope, intercept):
        prob = sigmoid(slope * clicks.true_relevance + intercept)
        return bernoulli_likelihood(prob, clicks.booked)

    assert (fit["eta"].impressions, fit["book_slope"].impressions) == (
        len(rows),
        len(clicks),
    )
    assert_local_maximum(
        click_likelihood, [curve.eta, curve.click_slope, curve.click_intercept]
    )
    assert_local_maximum(booking_likelihood, [curve.book_slope, curve.book_intercept])


def outcome_rows(click_counts):
    """Build ten impressions per entry of a {(position, relevance): click count} mapping."""
    return [
        {
            "position": position,
            "true_relevance": float(relevance),
            "clicked": n < clicks,
        }
        for (position, relevance), clicks in click_counts.items()
        for n in range(10)
    ]


def test_eta_is_zero_when_lower_positions_have_higher_ctr(spark):
    log = make_log(spark, outcome_rows({(1, 0): 1, (1, 1): 4, (5, 0): 3, (5, 1): 6}))
    fit = {row.parameter: row.value for row in fit_engagement_curve(log).collect()}
    assert fit["eta"] == 0
    assert (fit["click_slope"], -fit["click_intercept"]) == pytest.approx(
        [math.log(4)] * 2, 1e-4
    )


def test_relevance_outliers_contribute_fully_to_likelihood(spark):
    rows = 60 * outcome_rows({(1, -1): 1, (1, 1): 8, (3, -1): 1, (3, 1): 4})
    rows += [
        {"position": 1, "true_relevance": r, "clicked": r < 0} for r in (-130.0, 150.0)
    ]
    rows += [
        {"position": 3, "true_relevance": r, "clicked": False}
        for r in (-9_999.0, 9_999.0)
    ]
    position, relevance, clicked = (
        np.array([row[name] for row in rows]) for name in rows[0]
    )

    def likelihood(slope, intercept, eta):
        log_prob = -eta * np.log(position) - np.logaddexp(
            0, -slope * relevance - intercept
        )
        return np.where(clicked, log_prob, np.log(-np.expm1(log_prob))).sum()

    with mock.patch("clickrank.models.engagement_fit._MAX_LOG_ODDS", 30.0):
        fit = fit_engagement_curve(make_log(spark, rows)).collect()
    assert_local_maximum(likelihood, [row.value for row in fit[:3]])


@pytest.mark.parametrize(
    "cells",
    [
        {},
        {(1, 0): 0, (2, 1): 0},
        {(1, 1): 5, (2, 1): 3},
        {(1, 0): 2, (1, 1): 6},
        {(1, -1): 0, (2, -1): 0, (1, 1): 10, (2, 1): 5},
        {(1, -1): 0, (1, 0): 5, (2, 0): 3, (1, 1): 10},
    ],
    ids=[
        "empty",
        "no click",
        "one relevance",
        "one position",
        "separated",
        "nearly separated",
    ],
)
def test_unidentifiable_curve_has_null_parameters(spark, cells):
    fit = fit_engagement_curve(make_log(spark, outcome_rows(cells))).collect()
    assert [row.value for row in fit] == [None] * 5


def test_trust_bias_fit_recovers_simulated_parameters(spark):
    position = (col("id") % 3 + 1).cast("int")
    relevance = 6 * keyed_uniform("relevance", 1, "id") - 2.5
    attractiveness = EngagementCurve().appeal(relevance)
    trust = 0.15 * (3 - position)
    click_prob = 0.9 / position * (attractiveness + trust * (1 - attractiveness))
    log = spark.range(150_000).select(
        position.alias("position"),
        relevance.alias("true_relevance"),
        (keyed_uniform("click", 1, "id") < click_prob).alias("clicked"),
    )
    fitted = values(
        fit_trust_bias(log), "examination", "trust", "propensity", by="position"
    )
    expected = [(0.9, 0.3, 1), (0.45, 0.15, 1 / 2), (0.3, 0, 1 / 3)]
    np.testing.assert_allclose(fitted, expected, atol=0.025)


def test_partner_site_shows_trust_bias_at_top_position(spark, small_dir):
    fits = rows_by_key(bias.partner_trust_bias(spark, small_dir), "position")
    assert fits[1].trust > 0.1 and fits[1].trust > 2 * fits[10].trust


def test_trust_bias_fit_is_no_worse_than_grid_search(spark, awkward_dir):
    predicate = "position >= 1 AND clicked IS NOT NULL AND isfinite(true_relevance)"
    rows = sql_to_pandas(f"FROM impressions WHERE {predicate}", awkward_dir)
    fits = rows_by_key(bias.trust_bias_fit(spark, awkward_dir), "position")
    grid = np.array(list(product(np.linspace(0, 1, 41), repeat=2)))
    assert sorted(fits) == sorted(set(rows.position))
    for position, group in rows.groupby("position"):
        fit = fits[position]
        attractiveness = sigmoid(1.5 * group.true_relevance.to_numpy() - 1.2)
        if len(set(attractiveness)) == 1:
            assert fit.examination is None
            continue
        points = np.vstack([[fit.examination, fit.trust or 0], grid])
        click_prob = points[:, :1] * (
            attractiveness + points[:, 1:] * (1 - attractiveness)
        )
        errors = ((click_prob - group.clicked.to_numpy(float)) ** 2).sum(axis=1)
        assert (
            0 <= min(points[0]) <= max(points[0]) <= 1
            and errors[0] <= errors.min() + 1e-9
        )


def test_calibration_matches_isotonic_min_max_formula(spark, awkward_dir):
    sql = """
        SELECT neural_score, count(*) AS n, count(*) FILTER (clicked) AS k
        FROM (SELECT DISTINCT * FROM impressions JOIN challenger_scores USING (search_id, item_id))
        WHERE clicked IS NOT NULL AND isfinite(neural_score) GROUP BY ALL ORDER BY ALL
    """
    score_counts = sql_to_pandas(sql, awkward_dir).to_numpy()
    n, k = (
        np.concatenate([[0], score_counts[:, column].cumsum()]) for column in (1, 2)
    )
    expected = [
        max(
            min((k[i + 1 :] - k[start]) / (n[i + 1 :] - n[start]))
            for start in range(i + 1)
        )
        for i in range(len(score_counts))
    ]
    fitted = sorted(evaluation.score_calibration(spark, awkward_dir).collect())
    np.testing.assert_allclose(fitted, np.column_stack([score_counts, expected]), 1e-9)


def test_calibration_handles_empty_and_single_row_input(spark):
    log = make_log(spark, [{"clicked": True}])
    assert calibrate(log, "prod_score").collect() == [(0.0, 1, 1, 1.0)]
    assert calibrate(log.limit(0), "prod_score").collect() == []


def enumerate_preference_pairs(rows, feature_cols):
    """Return feature differences and weights for all (clicked, unclicked) pairs in each search."""
    by_search = defaultdict(lambda: ([], []))
    for row in rows:
        by_search[row["search_id"]][bool(row["clicked"])].append(row)
    pairs = [
        pair
        for skipped, clicked in by_search.values()
        for pair in product(clicked, skipped)
    ]
    diffs = [[pos[name] - neg[name] for name in feature_cols] for pos, neg in pairs]
    return np.array(diffs), np.array([pos["ips_weight"] for pos, _ in pairs])


def assert_best_pairwise_fit(fit, rows, feature_cols, tolerance):
    diffs, weights = enumerate_preference_pairs(rows, feature_cols)

    def objective(*w):
        return np.average(np.logaddexp(0, -diffs @ w), weights=weights) + 1e-4 * np.dot(
            w, w
        )

    w = np.array([fit[name].coefficient for name in feature_cols])
    assert {row.pairs for row in fit.values()} == {len(diffs)}
    assert fit[feature_cols[0]].objective == pytest.approx(objective(*w), rel=tolerance)
    for deltas in product([-0.01, 0, 0.01], repeat=len(w)):
        assert objective(*w) <= objective(*(w + deltas)) * (1 + tolerance)


def test_pairwise_ranker_minimizes_loss_over_enumerated_pairs(spark, awkward_dir):
    sql = f"SELECT DISTINCT *, label = 1 AS clicked FROM ({features.TRAINING_EXAMPLES_SQL})"
    fit = rows_by_key(training.pairwise_ranker(spark, awkward_dir), "feature")
    assert_best_pairwise_fit(
        fit, run_sql(sql, awkward_dir).to_pylist(), PAIRWISE_FEATURES, 1e-10
    )


def test_pairwise_fit_is_exact_when_long_page_is_tiled(touchy_spark):
    rng, rows = random.Random(2), []
    for i in range(900):
        price, score = rng.gauss(0, 1), rng.gauss(0, 1)
        clicked = rng.random() < sigmoid(0.4 * score - 0.2 * price - 1)
        search_id = max(i // 10, 80)
        rows.append(
            dict(
                search_id=search_id,
                price=price,
                prod_score=score,
                clicked=bool(clicked),
            )
        )
    examples = make_log(touchy_spark, rows).withColumn(
        "ips_weight", col("item_id") % 5 + 1.0
    )
    feature_cols = ["price", "prod_score"]
    fit = rows_by_key(
        fit_pairwise_ranker(examples, feature_cols, block_rows=50), "feature"
    )
    assert_best_pairwise_fit(fit, examples.collect(), feature_cols, 1e-10)


def test_long_page_is_distributed_across_partitions(spark):
    rows = [(1, n, n < 200, 1_000, 200, 1.0) for n in range(1_000)]
    schema = "search_id long, item_id long, clicked boolean, size long, clicks long, mass double"
    tiles = build_page_tiles(
        local_table(spark, rows, schema), ["item_id"], block_rows=50
    )
    totals = tiles.groupBy(spark_partition_id()).agg(
        F.sum(size("winners") * size("losers"))
    )
    pair_counts = [count for _, count in totals.collect()]
    assert sum(pair_counts) == 200 * 800 and max(pair_counts) < sum(pair_counts) / 3


def test_pairwise_coefficients_are_zero_without_pairs(spark):
    rows = [{"search_id": 1, "clicked": True}, {"search_id": 2}]
    examples = make_log(spark, rows).withColumn("ips_weight", lit(1.0))
    assert fit_pairwise_ranker(examples, ["price"]).collect() == [
        ("price", 0.0, 0, None)
    ]


def test_factors_predict_held_out_pairs_with_user_skew(touchy_spark):
    # Users click items whose ID has the same parity as theirs. User 0 is a hot key.
    pairs = [*product(range(1, 30), range(30)), *product([0], range(400))]
    held_out = [
        pair for pair in pairs if (pair[0] + 2 * pair[1]) % 7 == 0 and pair[1] < 30
    ]
    rows = [
        {
            "search_id": user,
            "user_id": user,
            "item_id": item,
            "clicked": (user - item) % 2 == 0,
        }
        for user, item in (Counter(pairs) - Counter(held_out))
    ]
    factors = fit_factors(make_log(touchy_spark, rows))
    assert [
        len(vector) for vector in values(factors.users, "vector", by="user_id")
    ] == [8] * 30

    test_df = make_log(
        touchy_spark, [{"user_id": u, "item_id": i} for u, i in [*held_out, (99, 1)]]
    )
    *known, cold_start = sorted(
        factors.affinity(test_df.select("user_id", "item_id")).collect()
    )
    positives, negatives = (
        [r.affinity for r in known if (r[0] - r[1]) % 2 == parity] for parity in (0, 1)
    )
    assert min(positives) > max(negatives) and cold_start == (99, 1, False, None)


def test_affinities_are_independent_of_hot_key_threshold(
    spark, touchy_spark, awkward_dir
):
    expected, actual = run_concurrently(
        spark,
        lambda session: training.user_item_affinity(session, awkward_dir).toArrow(),
        [spark, touchy_spark],
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("rows, expected", [([], (False, None)), ([{}], (True, 0))])
def test_factors_handle_log_without_rows_or_clicks(spark, rows, expected):
    factors = fit_factors(make_log(spark, rows))
    assert values(factors.affinity(make_log(spark, [{}])), "known", "affinity") == [
        expected
    ]
