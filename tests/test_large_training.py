"""Test that every click model training job uses binned counts for large logs."""

from unittest import mock

import pytest
from pyspark.ml.classification import GBTClassifier

from clickrank import Boosting, Settings
from clickrank.models.boosting import BinnedCounts
from clickrank.plans.selection import backtest_reranker
from clickrank.queries.catalog import QUERIES
from clickrank.sources.scratch import stored
from tests.helpers import make_log, values

TRAINING = [
    "click_model_scores",
    "feature_ablation",
    "model_promotion",
    "ranking_experiment",
    "reranker_backtest",
    "reranker_tuning",
    "model_slates",
    "click_model_unweighted",
    "reranker_train_and_score",
    "stream_model_scoring",
    "click_model_ips",
    "booking_model",
]


@pytest.mark.parametrize("name", TRAINING)
def test_job_trains_on_binned_counts_for_large_log(spark, tiny_dir, monkeypatch, name):
    original_boost = BinnedCounts.boost

    def boost_single_stump(binned_counts, features, weight, _):
        return original_boost(
            binned_counts, features, weight, Boosting(trees=1, depth=1)
        )

    monkeypatch.setattr("clickrank.models.click_model._DIRECT_ROWS", 0)
    monkeypatch.setattr(BinnedCounts, "boost", boost_single_stump)
    with mock.patch.object(GBTClassifier, "fit", side_effect=AssertionError):
        result = QUERIES[name].run(spark, tiny_dir).toArrow()
    assert all(column.null_count < result.num_rows for column in result.columns)


def test_backtest_does_not_materialize_log_for_latest_cutoff(spark, out):
    def make_impression(n):
        base_row = {
            "search_id": n // 4,
            "item_id": n % 7,
            "position": n % 4 + 1,
            "day": n // 40,
        }
        return {
            **base_row,
            "is_explore": True,
            "clicked": n % 7 < n % 5,
            "grade": n % 3,
        }

    log = make_log(spark, map(make_impression, range(160)))
    settings = Settings(boosting=Boosting(trees=1, depth=2))
    with mock.patch("clickrank.plans.selection.stored", wraps=stored) as stored_spy:
        single_df = backtest_reranker(log, f"{out}/alone", settings, [2], 1)
    assert not stored_spy.called
    multi_df = backtest_reranker(log, f"{out}/both", settings, [2, 3], 1)
    assert values(multi_df, *multi_df.columns, by="cutoff")[0] == pytest.approx(
        tuple(single_df.first())
    )
