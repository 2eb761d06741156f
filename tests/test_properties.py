"""Property-based tests that check invariants on Hypothesis-generated logs."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickrank import feature_table, search_metrics
from tests.helpers import rows_by_key, make_log

PROPERTY_SETTINGS = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)

flags = st.sampled_from([True, False, None])
logs = st.lists(
    st.fixed_dictionaries(
        {
            "search_id": st.integers(0, 3),
            "item_id": st.integers(0, 14),
            "user_id": st.sampled_from([1, 2, None]),
            "day": st.sampled_from([23, 24]),
            "ts": st.sampled_from([-1, 0, 1, 2**62, None]),
            "clicked": flags,
            "booked": flags,
            "prod_score": st.none() | st.floats(),
            "grade": st.sampled_from([0, 1, 2, None]),
        }
    ),
    min_size=8,
    max_size=40,
    unique_by=lambda row: (row["search_id"], row["item_id"]),
)


def click_rate(rows, prior_clicks, prior_impressions):
    return (sum(row["clicked"] is True for row in rows) + prior_clicks) / (
        len(rows) + prior_impressions
    )


@PROPERTY_SETTINGS
@given(rows=logs, partitions=st.integers(1, 4))
def test_features_do_not_leak_holdout_or_future_data(spark, rows, partitions):
    valid_rows = [row for row in rows if None not in (row["user_id"], row["ts"])]
    for actual in feature_table(
        make_log(spark, rows).repartition(partitions)
    ).collect():
        item_train_rows = [
            row for row in rows if row["item_id"] == actual.item_id and row["day"] < 24
        ]
        as_of_ts = -math.inf if actual.ts is None else actual.ts
        history = [
            row
            for row in valid_rows
            if row["user_id"] == actual.user_id and row["ts"] < as_of_ts
        ]
        assert actual.item_ctr == click_rate(item_train_rows, 2, 40)
        assert actual.user_prior_ctr == click_rate(history, 1, 20)


@PROPERTY_SETTINGS
@given(rows=logs)
def test_dcg_is_bounded_by_idcg_and_ignores_duplicates(spark, rows):
    log = make_log(spark, rows + rows[::2])
    metrics_df = search_metrics(
        log.withColumn("ideal", log.grade), ["prod_score", "ideal"]
    )
    for search_id, metrics in rows_by_key(metrics_df, "search_id").items():
        grades = [row["grade"] for row in rows if row["search_id"] == search_id]
        assert metrics.results == len(grades)
        assert metrics.ideal.ndcg == (pytest.approx(1) if any(grades) else None)
        assert 0 <= metrics.prod_score.dcg <= metrics.idcg + 1e-12
