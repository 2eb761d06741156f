"""Tests that sketches and bootstrap intervals match exact results within their error bounds."""

import numpy as np
import pytest

from clickrank import FEATURES, NotEnoughData
from clickrank.operators.bootstrap import ndcg_intervals, propensity_intervals
from clickrank.operators.profiles import feature_drift, feature_quantiles
from clickrank.queries import bias, common, evaluation, features, logs
from tests.helpers import assert_same_rows, rows_by_key, make_log, run_sql


@pytest.fixture(params=["awkward_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def sorted_finite_values(column):
    return np.sort(column[np.isfinite(column)])


def test_drift_matches_kolmogorov_smirnov_distance(spark, data_dir):
    pdf = run_sql(features.FEATURE_TABLE_SQL, data_dir).to_pandas()
    drift = rows_by_key(features.feature_drift(spark, data_dir), "feature")
    for name in FEATURES:
        train, held_out = sorted_finite_values(
            pdf[name][pdf.day < 24]
        ), sorted_finite_values(pdf[name][pdf.day >= 24])
        points = sorted_finite_values(pdf[name])
        cdfs = [
            np.searchsorted(split, points, "right") / len(split)
            for split in (train, held_out)
        ]
        exact = (len(train), len(held_out), train.mean(), held_out.mean())
        assert drift[name][1:5] == pytest.approx(exact, rel=1e-9)
        assert drift[name].distance == pytest.approx(
            np.abs(cdfs[0] - cdfs[1]).max(), abs=0.006
        )


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    pdf = run_sql(features.FEATURE_TABLE_SQL, data_dir).to_pandas()
    profile = features.feature_quantiles_approx(spark, data_dir).toArrow().to_pandas()
    for name in FEATURES:
        exact = sorted_finite_values(pdf[name][pdf.day < 24])
        quantiles = profile[profile.feature == name].sort_values("percentile")
        lower_ranks = np.searchsorted(exact, quantiles.value - 1e-12, "left") / len(
            exact
        )
        upper_ranks = np.searchsorted(exact, quantiles.value + 1e-12, "right") / len(
            exact
        )
        assert list(quantiles.percentile) == list(range(1, 100))
        assert (
            set(quantiles.value_count) == {len(exact)}
            and quantiles.value.is_monotonic_increasing
        )
        assert all(lower_ranks < upper_ranks)
        assert all(lower_ranks <= quantiles.percentile / 100 + 0.002)
        assert all(upper_ranks >= quantiles.percentile / 100 - 0.002)


def test_feature_without_finite_values_has_no_quantiles_or_drift(spark):
    log = make_log(spark, [{"price": None}, {"price": float("inf")}])
    assert feature_quantiles(log, ["price"]).collect() == []
    assert sorted(feature_drift(log, features=["price", "prod_score"]).collect()) == [
        ("price", 0, 0, None, None, None),
        ("prod_score", 2, 0, 0.0, None, None),
    ]


def test_reach_approximates_exact_distinct_counts(spark, data_dir):
    sql = """
        SELECT item_id, count(*), count(DISTINCT user_id), count(DISTINCT user_id) FILTER (clicked)
        FROM impressions GROUP BY item_id ORDER BY item_id
    """
    exact = run_sql(sql, data_dir).to_pandas().to_numpy()
    reach = np.array(sorted(logs.item_reach_approx(spark, data_dir).collect()))
    np.testing.assert_array_equal(reach[:, :2], exact[:, :2])
    np.testing.assert_allclose(reach[:, 2:], exact[:, 2:], rtol=0.03)


def test_ndcg_intervals_match_normal_approximation(spark, data_dir):
    sql = f"""
        WITH {common.scored_by_all_rankers()}, {common.SEARCH_METRICS}
        SELECT ordering, count(ndcg), avg(ndcg), stddev(ndcg) / sqrt(count(ndcg))
        FROM rated GROUP BY ordering
    """
    intervals = rows_by_key(
        evaluation.ndcg_bootstrap_interval(spark, data_dir), "ordering"
    )
    for ordering, num_searches, mean, std_error in (
        run_sql(sql, data_dir).to_pandas().to_numpy()
    ):
        row = intervals.pop(ordering)
        assert (row.searches, row.ndcg_at_10) == pytest.approx(
            (num_searches, mean), rel=1e-9
        )
        assert row[3:] == pytest.approx(
            (mean - 1.96 * std_error, mean + 1.96 * std_error), abs=std_error
        )
    assert not intervals


def test_ndcg_intervals_are_null_without_searches(spark):
    intervals = ndcg_intervals(make_log(spark, [{}]), ["prod_score"])
    assert intervals.collect() == [("prod_score", 0, None, None, None)]


def test_propensity_intervals_match_multinomial_bootstrap(spark, data_dir):
    result = bias.propensity_bootstrap_interval(spark, data_dir)
    exact = run_sql(
        f"SELECT position, propensity FROM ({bias.POSITION_PROPENSITY_SQL})", data_dir
    )
    assert_same_rows(result.select("position", "propensity").toArrow(), exact)

    sql = (
        "SELECT *, clicked::INT AS click FROM impressions WHERE is_explore AND day < 24"
    )
    grouped = (
        run_sql(sql, data_dir).to_pandas().groupby(["search_id", "position"]).click
    )
    clicks, tracked_impressions = (
        grouped.agg(func).unstack(fill_value=0) for func in ("sum", "count")
    )
    num_searches = len(clicks)
    weights = np.random.default_rng(1).multinomial(
        num_searches, [1 / num_searches] * num_searches, 5_000
    )

    def bootstrap_ctr(position):
        return (weights @ clicks[position].to_numpy()) / (
            weights @ tracked_impressions[position].to_numpy()
        )

    intervals = rows_by_key(result, "position")
    assert intervals[1][2:] == (1, 1, 1)
    for position, row in intervals.items():
        assert row.clicks == clicks[position].sum() and 0 <= row.low <= row.high <= 1
        if row.clicks >= 20:
            low, high = np.percentile(
                np.minimum(bootstrap_ctr(position) / bootstrap_ctr(1), 1), [2.5, 97.5]
            )
            assert (row.low, row.high) == pytest.approx(
                (low, high), abs=(high - low) / 3 + 0.01
            )


def test_intervals_are_independent_of_partitioning(tiny_log):
    first, second = (
        propensity_intervals(tiny_log.repartition(n)).toArrow() for n in (1, 5)
    )
    assert_same_rows(first, second)


def test_propensity_intervals_require_click_at_first_position(spark):
    with pytest.raises(NotEnoughData, match="no explore click at position 1"):
        propensity_intervals(
            make_log(spark, [{"is_explore": True, "position": 2, "clicked": True}])
        )
