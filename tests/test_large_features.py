"""Test that the large-log feature plan uses fewer shuffles and produces the same values."""

from unittest import mock

import pytest

from clickrank.operators.features import feature_table, with_features
from clickrank.operators.item_rates import item_rates, with_item_rates
from clickrank.operators.skew import with_hash_join_hint
from clickrank.sources.scratch import stored
from tests.helpers import assert_same_rows, make_log, physical_plan
from tests.test_query_plans import shuffle_keys

# Each search has ten rows spanning several user IDs and timestamps, some of them null.
ROWS = [
    {
        "search_id": n // 10,
        "item_id": n % 17,
        "user_id": n // 4 % 7 or None,
        "ts": n // 3 if n % 11 else None,
        "day": n // 8,
        "price": float(n % 13),
        "clicked": n % 3 == 0,
    }
    for n in range(240)
]


def small_and_large_features(session, rows, monkeypatch):
    log = (
        make_log(session, rows).drop("logged_at").selectExpr("*", "hash(*) AS content")
    )
    small = feature_table(log)
    monkeypatch.setattr("clickrank.operators.features._LARGE_LOG_ROWS", 0)
    return small, feature_table(log)


def test_large_log_history_join_reuses_search_id_shuffle(touchy_spark, monkeypatch):
    small, large = small_and_large_features(touchy_spark, ROWS + ROWS[:15], monkeypatch)
    plan = physical_plan(large)
    assert "ShuffledHashJoin [search_id" in plan
    # One shuffle per side of three joins: log to rates, log to searches, and searches to history.
    assert shuffle_keys(plan) == sorted(["item_id", "search_id", "user_id, ts"] * 2)
    assert_same_rows(large.toArrow(), small.toArrow())


@pytest.mark.parametrize("search, moments", [(None, 3), (99, 35)])
def test_searches_with_null_id_or_many_timestamps_fall_back_to_default_join(
    touchy_spark, monkeypatch, search, moments
):
    edge_rows = [
        {"search_id": search, "user_id": 3, "ts": ts + 20} for ts in range(moments)
    ]
    small, large = small_and_large_features(touchy_spark, ROWS + edge_rows, monkeypatch)
    assert "ShuffledHashJoin" not in physical_plan(large)
    assert_same_rows(large.toArrow(), small.toArrow())


def test_since_filter_prunes_earlier_days_before_join(spark):
    log = make_log(spark, [*ROWS, {"search_id": 23, "day": None, "price": 1.0}]).drop(
        "logged_at"
    )
    rates = item_rates(log)
    with mock.patch(
        "clickrank.operators.features.with_item_rates", wraps=with_item_rates
    ) as join_spy:
        recent_df = with_features(log, rates, since=24)
    # Search 19 starts on day 23 and ends on day 24.
    assert {row.day for row in join_spy.call_args.args[0].collect()} == {
        None,
        *range(23, 30),
    }
    assert_same_rows(
        recent_df.toArrow(), with_features(log, rates).where("day >= 24").toArrow()
    )


def test_large_log_item_rates_join_avoids_sort(touchy_spark, monkeypatch):
    hot_item_rows = [{**row, "item_id": 99} for row in ROWS[::3]]
    small, large = small_and_large_features(
        touchy_spark, ROWS + hot_item_rows, monkeypatch
    )
    plan = physical_plan(large)
    assert "_salt" in plan and "ShuffledHashJoin [item_id" in plan
    assert not [
        line for line in plan.splitlines() if "Sort [" in line and "item_id" in line
    ]
    assert_same_rows(large.toArrow(), small.toArrow())


@pytest.mark.parametrize("limit, join", [("1MB", "Broadcast"), ("100b", "Shuffled")])
def test_hash_join_hint_respects_auto_broadcast_threshold(spark, limit, join):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    joined = session.range(10**7).join(
        with_hash_join_hint(stored(session.range(9))), "id", "left"
    )
    assert f"{join}HashJoin" in physical_plan(joined)


def test_training_features_prune_later_days_before_join(spark):
    edge_rows = [
        {"search_id": 3, "day": None},
        {"search_id": 40, "day": 29, "ts": -1, "clicked": True},
    ]
    log = make_log(spark, ROWS + edge_rows).drop("logged_at")
    with mock.patch(
        "clickrank.operators.features.with_item_rates", wraps=with_item_rates
    ) as join_spy:
        train_df = feature_table(log, held_out=False)
    assert {row.day for row in join_spy.call_args.args[0].collect()} == {
        None,
        *range(25),
    }
    assert_same_rows(train_df.toArrow(), feature_table(log).where("day < 24").toArrow())
