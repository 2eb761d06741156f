"""Tests for position bias estimation and inverse-propensity (IPS) weights."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from clickrank import NotEnoughData, position_propensity, with_ips_weights
from clickrank.functions.draws import keyed_uniform
from clickrank.operators import bias_checks
from clickrank.operators.propensity import propensity_by_device
from tests.helpers import rows_by_key, make_log, physical_plan, make_table, values


def explore_rows(outcomes, **fields):
    """Build explore (randomized) impressions from {position: [clicked, ...]}."""
    return [
        {"is_explore": True, "position": position, "clicked": clicked, **fields}
        for position, click_labels in outcomes.items()
        for clicked in click_labels
    ]


def clicks(click_count, impression_count):
    return [True] * click_count + [False] * (impression_count - click_count)


@pytest.fixture(scope="module")
def curve(spark):
    outcomes = {
        1: [*clicks(2, 4), None],
        2: clicks(1, 4),
        3: clicks(3, 4),
        4: clicks(0, 2),
    }
    other_traffic = [
        {"position": 2, "clicked": True, "is_explore": flag} for flag in (False, None)
    ]
    return position_propensity(
        make_log(spark, explore_rows(outcomes | {6: [None]}) + other_traffic)
    )


def test_propensity_is_ctr_relative_to_top_position(curve):
    assert values(
        curve, "position", "impressions", "ctr", "propensity", by="position"
    ) == [
        (1, 5, 0.5, 1.0),
        (2, 4, 0.25, 0.5),
        (3, 4, 0.75, 1.0),
        (4, 2, 0.0, 0.0),
        (6, 1, None, 1.0),
    ]


@pytest.mark.parametrize(
    "rows, message",
    [
        ([], "no explore traffic"),
        ([{"clicked": True}], "no explore traffic"),
        (explore_rows({2: [True]}), "no explore click at position 1"),
        (explore_rows({1: [False], 2: [True]}), "no explore click at position 1"),
        (explore_rows({1: [None], 2: [True]}), "no explore click at position 1"),
    ],
)
def test_rejects_log_without_explore_click_at_top_position(spark, rows, message):
    with pytest.raises(NotEnoughData, match=message):
        position_propensity(make_log(spark, rows))


def test_recovers_known_propensity_curve(spark):
    position = (col("id") % 10 + 1).cast("int")
    relevance = 0.7 * keyed_uniform("appeal", 1, "id")
    log = spark.range(100_000).select(
        position.alias("position"),
        lit(True).alias("is_explore"),
        lit(0).alias("day"),
        (keyed_uniform("click", 1, "id") < relevance * position**-0.7).alias("clicked"),
    )
    estimated = values(position_propensity(log), "propensity", by="position")
    assert estimated == pytest.approx(np.arange(1, 11) ** -0.7, abs=0.04)
    fit = bias_checks.weekly_bias_exponent(log).first()
    assert (fit.eta, fit.top_ctr) == pytest.approx((0.7, 0.35), abs=0.03)


def test_ips_weights_apply_only_to_clicks_and_are_clipped(spark, curve):
    rows = [{"position": position, "clicked": True} for position in range(1, 6)]
    rows += [{"position": 4, "clicked": False}, {"position": 4, "clicked": None}]
    log = make_log(spark, rows)
    assert values(with_ips_weights(log, curve), "ips_weight") == [1, 2, 1, 20, 1, 1, 1]
    assert values(with_ips_weights(log, curve, clip=0.8), "ips_weight")[:4] == [
        1,
        1.25,
        1,
        1.25,
    ]


def test_ips_weights_support_custom_outcome_column(spark, curve):
    log = make_log(
        spark, [{"position": 2, "booked": True}, {"position": 2, "clicked": True}]
    )
    assert values(with_ips_weights(log, curve, outcome="booked"), "ips_weight") == [
        2,
        1,
    ]


@pytest.mark.parametrize("clip", [0, -0.1, 1.01, float("nan")])
def test_rejects_clip_outside_unit_interval(spark, curve, clip):
    with pytest.raises(ValueError, match="clip"):
        with_ips_weights(make_log(spark, [{}]), curve, clip)


def test_ips_weighting_preserves_input_columns(spark, curve):
    log = make_log(spark, [{"position": 2, "clicked": True}]).withColumn(
        "propensity", lit("mine")
    )
    weighted_df = with_ips_weights(log, curve)
    assert weighted_df.columns == [*log.columns, "ips_weight"]
    assert values(weighted_df, "propensity", "ips_weight") == [("mine", 2)]


def test_ips_weights_are_unchanged_when_curve_is_too_large_to_broadcast(
    touchy_spark, monkeypatch
):
    monkeypatch.setattr("clickrank.sources.scratch.SMALL_ROWS", 2)
    log = make_log(
        touchy_spark, explore_rows({1: clicks(100, 200), 2: clicks(1, 4), 3: [False]})
    )
    weighted_df = with_ips_weights(log, position_propensity(log))
    assert "Broadcast" not in physical_plan(weighted_df)
    assert values(weighted_df, "ips_weight") == [1] * 200 + [2, 1, 1, 1, 1]


def test_propensity_is_null_for_device_without_top_position_click(spark):
    rows = explore_rows({1: [True], 2: clicks(1, 2)}) + explore_rows(
        {2: [True]}, search_id=2
    )
    searches_df = make_table(
        spark, "searches", [{"search_id": 1, "device": " Phone "}] * 2
    )
    curves_df = propensity_by_device(make_log(spark, rows), searches_df)
    assert values(
        curves_df, "device", "position", "propensity", by=["device", "position"]
    ) == [
        ("other", 2, None),
        ("phone", 1, 1.0),
        ("phone", 2, 0.5),
    ]


def test_bias_exponent_is_zero_for_flat_ctr_and_null_for_single_point(spark):
    flat_ctr = explore_rows({1: clicks(1, 3), 2: clicks(2, 6), 7: clicks(1, 3)})
    single_point = explore_rows({1: [True], 2: [False]}, day=7)
    no_clicks = explore_rows({1: [False]}, day=14)
    fits_df = bias_checks.weekly_bias_exponent(
        make_log(spark, flat_ctr + single_point + no_clicks)
    )
    assert values(fits_df, "positions", "eta", by="week") == [
        (3, 0.0),
        (1, None),
        (0, None),
    ]


def test_confounding_is_null_without_explore_traffic(spark):
    log = make_log(spark, explore_rows({1: [True], 2: clicks(1, 4)}, is_explore=False))
    report_df = bias_checks.propensity_confounding(log)
    assert values(report_df, "ranked_curve", "distortion", by="position") == [
        (1, None),
        (0.25, None),
    ]


def test_randomization_check_distinguishes_ranked_from_explore_traffic(small_log):
    by_traffic = rows_by_key(
        bias_checks.randomization_check(small_log).where("position = 1"), "traffic"
    )
    assert by_traffic["ranked"].biased and not by_traffic["explore"].biased


def test_equal_scores_are_not_flagged_as_biased(spark):
    log = make_log(
        spark, explore_rows({1: [True], 2: [True], 3: [True]}, prod_score=0.1)
    )
    report_df = bias_checks.randomization_check(log)
    assert values(report_df, "z", "biased", by="position") == [(None, False)] * 3
