"""Tests for item rates, user history and price features, with a focus on data leakage."""

import math
from datetime import timedelta

import pytest
from pyspark.sql.functions import count_distinct, lit, struct

from clickrank import FEATURES, Prior, Priors, SchemaError, feature_table, item_rates
from clickrank.operators.history import recent_user_ctr, user_history, user_item_history
from clickrank.operators.prices import with_price_features
from clickrank.plans.serving import candidate_features
from clickrank.queries import features as queries
from clickrank.settings import DAY, LOG_ORIGIN, WEEK
from clickrank.sources.scratch import local_table
from tests.helpers import assert_same_rows, make_log, run_sql, values


def test_item_rates_are_smoothed_towards_prior(spark):
    log = make_log(
        spark, [{"item_id": 1, "clicked": n < 3, "booked": n < 1} for n in range(10)]
    )
    assert values(item_rates(log), "item_ctr", "item_book_rate") == [(5 / 50, 2 / 90)]
    assert values(item_rates(log, Priors(item_ctr=Prior(1, 2))), "item_ctr") == [4 / 12]


def test_null_labels_count_as_unclicked_impressions(spark):
    log = make_log(spark, [{"item_id": 1, "clicked": None, "booked": None}] * 10)
    assert values(item_rates(log), "item_ctr", "item_book_rate") == [(2 / 50, 1 / 90)]


def test_held_out_clicks_do_not_leak_into_item_rates(spark):
    rows = [{"item_id": 1}] + [
        {"item_id": item, "day": 24, "clicked": True} for item in (1, 2)
    ]
    rates = values(feature_table(make_log(spark, rows)), "item_ctr", "item_book_rate")
    assert rates == [(2 / 41, 1 / 81), (2 / 41, 1 / 81), (0.05, 0.0125)]


def test_history_includes_only_strictly_earlier_searches(spark):
    rows = [
        {"search_id": 1, "ts": 100, "clicked": True},
        {"search_id": 1, "ts": 100},
        {"search_id": 2, "ts": 100, "clicked": True},
        {"search_id": 3, "ts": 101, "day": 24, "clicked": True},
        {"search_id": 4, "ts": 102, "day": 25},
    ]
    history = values(feature_table(make_log(spark, rows)), "user_prior_ctr")
    assert history == [1 / 20, 1 / 20, 1 / 20, 3 / 23, 4 / 24]


def test_rows_with_null_user_or_timestamp_use_prior_and_are_excluded_from_history(
    spark,
):
    rows = [
        {"user_id": None, "ts": 1, "clicked": True},
        {"user_id": None, "ts": 2},
        {"ts": None, "clicked": True},
        {"ts": 3},
    ]
    assert values(feature_table(make_log(spark, rows)), "user_prior_ctr") == [0.05] * 4


def test_supports_string_keys_and_microsecond_timestamps(spark):
    schema = (
        "search_id string, item_id string, user_id string, day int, ts timestamp, price int, "
        "clicked boolean, booked boolean"
    )
    rows = [
        (
            f"page-{n}",
            "loft",
            "ann",
            0,
            LOG_ORIGIN + timedelta(microseconds=n),
            90,
            True,
            False,
        )
        for n in range(2)
    ]
    features_df = feature_table(local_table(spark, rows, schema))
    assert values(features_df, "user_prior_ctr", by="search_id") == [1 / 20, 2 / 21]


def test_rejects_floating_point_timestamps(spark):
    with pytest.raises(
        SchemaError, match="'ts' must be an integer or a timestamp, not double"
    ):
        user_history(make_log(spark, [{}]).withColumn("ts", lit(1.5)))


def test_recent_history_window_bounds_are_inclusive(spark):
    gaps = [DAY, DAY + 1, WEEK, WEEK + 1]
    rows = [
        {"user_id": gap, "ts": ts, "clicked": True} for gap in gaps for ts in (0, gap)
    ]
    recent = recent_user_ctr(make_log(spark, rows)).where("ts > 0")
    assert values(recent, "impressions_1d", "impressions_7d", "ctr_7d", by="ts") == [
        (1, 1, 2 / 21),
        (0, 1, 2 / 21),
        (0, 1, 2 / 21),
        (0, 0, 0.05),
    ]


def test_recent_history_handles_max_int64_timestamp(spark):
    log = make_log(spark, [{"ts": 2**63 - 2}, {"ts": 2**63 - 1}])
    assert values(recent_user_ctr(log), "impressions_1d", by="ts") == [0, 1]


def test_item_history_deduplicates_and_excludes_same_second(spark):
    click = {"search_id": 1, "item_id": 9, "ts": 10, "clicked": True}
    rows = [
        click,
        click,
        {**click, "search_id": 2},
        {"search_id": 3, "item_id": 9, "ts": 25},
    ]
    history = user_item_history(make_log(spark, rows))
    assert values(history, "times_clicked", "seconds_since_click", by="search_id") == [
        (0, None),
        (0, None),
        (2, 15),
    ]


@pytest.mark.parametrize(
    "prices, ranks, ratios",
    [
        ([10.0, 10.0, 40.0], [0, 0, 1], [0.5, 0.5, 2]),
        ([70.0], [0], [1]),
        ([0.0, 0.0], [0, 0], [None, None]),
        ([30.0, None, 10.0], [1, 0, 0.5], [1.5, None, 0.5]),
        ([math.nan, 10.0], [1, 0], [math.nan, math.nan]),
    ],
)
def test_price_features_are_computed_per_search(spark, prices, ranks, ratios):
    rows = [{"price": price} for price in prices] + [{"search_id": 2, "price": 20.0}]
    search_df = with_price_features(make_log(spark, rows)).where("search_id = 1")
    assert values(search_df, "price_rank") == ranks
    assert values(search_df, "price_ratio_search") == pytest.approx(ratios, nan_ok=True)


def test_feature_table_preserves_input_and_is_idempotent(tiny_log):
    features_df = feature_table(tiny_log)
    assert features_df.columns == [*tiny_log.columns, *FEATURES]
    assert_same_rows(features_df.drop(*FEATURES).toArrow(), tiny_log.toArrow())
    assert_same_rows(feature_table(features_df).toArrow(), features_df.toArrow())


def test_materialized_lookups_for_large_log_match_reference_sql(
    touchy_spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr("clickrank.operators.features._LARGE_LOG_ROWS", 1_000)
    features_df = queries.feature_table(touchy_spark, tiny_dir)
    assert_same_rows(
        features_df.toArrow(), run_sql(queries.FEATURE_TABLE_SQL, tiny_dir)
    )


def test_serving_features_match_training_features(tiny_log):
    user_ts = struct("user_id", "ts")
    consistent_searches = (
        tiny_log.groupBy("search_id")
        .agg(count_distinct(user_ts).alias("n"))
        .where("n = 1")
    )
    log = tiny_log.distinct().join(consistent_searches, "search_id", "left_semi")
    serving_df = candidate_features(log, log, log).rows
    assert_same_rows(
        serving_df.toArrow(), feature_table(log).select(*serving_df.columns).toArrow()
    )
