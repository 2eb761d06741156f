"""Tests for training, scoring and saving gradient-boosted click models."""

import math
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import array, col, lit, posexplode, spark_partition_id, when

from clickrank import (
    Boosting,
    ClickModel,
    NotEnoughData,
    Recipe,
    Settings,
    fit_click_model,
    fit_click_models,
    prepare,
)
from clickrank.models.click_model import fit_report, assemble_examples
from clickrank.plans.training import fit_reranker
from tests.helpers import assert_same_rows, rows_by_key, make_log, values

FAST_SETTINGS = Settings(boosting=Boosting(trees=3, depth=3))


@pytest.fixture(scope="module")
def prepared(tiny_log):
    return prepare(tiny_log, FAST_SETTINGS)


@pytest.fixture(scope="module")
def model(prepared):
    return fit_reranker(prepared)


@pytest.mark.parametrize(
    "leak", ["grade", "true_relevance", "quality", "position", "Position"]
)
def test_rejects_features_with_target_leakage(spark, leak):
    with pytest.raises(ValueError, match=leak):
        Recipe(features=["item_ctr", leak])
    with pytest.raises(ValueError, match=leak):
        assemble_examples(make_log(spark, [{}]), features=["price", leak])


@pytest.mark.parametrize("labels", [[], [False, None], [True, True]])
def test_training_requires_both_classes(spark, labels):
    rows = [{"clicked": label} for label in labels] + [
        {"clicked": not any(labels), "price": None}
    ]
    with pytest.raises(NotEnoughData, match="both true and false"):
        fit_click_model(make_log(spark, rows), Recipe(None, ["price"]))


def test_mllib_receives_one_example_per_valid_row_in_balanced_partitions(spark):
    df = spark.range(70_000).selectExpr(
        "if(id % 7 = 0, null, least(id, 500) * 1D) AS a", "id % 5 = 0 AS clicked"
    )
    with mock.patch.object(GBTClassifier, "fit") as mock_fit:
        fit_click_model(df, Recipe(None, ["a"]))
    (examples,) = mock_fit.call_args.args
    labelled = examples.select("a", (col("_label") == 1).alias("clicked"))
    assert_same_rows(labelled.toArrow(), df.dropna().toArrow())
    sizes = [
        size for _, size in examples.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(sizes) == 3 and max(sizes) < 2 * min(sizes)


def test_subsampled_trees_recover_click_rate_per_feature_value(spark):
    df = spark.range(40_000).selectExpr(
        "id % 4 * 1D AS a", "id div 4 % 100 < 10 + 5 * (id % 4) AS clicked"
    )
    df = df.withColumn("weight", when(df.clicked, 2.0).otherwise(1.0))
    recipe = Recipe(None, ["a"], Boosting(trees=30, depth=2, subsampling=0.8))
    models = fit_click_models(df, [recipe, replace(recipe, weight="weight")])
    levels = df.select("a").distinct()
    scores, weighted_scores = (
        values(model.score(levels), "score", by="a") for model in models
    )
    assert scores == sorted(scores) == pytest.approx([0.1, 0.15, 0.2, 0.25], abs=0.03)
    assert weighted_scores == pytest.approx([2 / 11, 6 / 23, 1 / 3, 2 / 5], abs=0.03)


def test_learns_feature_with_large_offset_and_small_range(spark):
    df = spark.range(2_000).selectExpr(
        "1e6 + id % 200 AS a", "id % 200 >= 100 AS clicked"
    )
    scored = fit_click_model(df, Recipe(None, ["a"], Boosting(trees=2, depth=2))).score(
        df
    )
    unclicked_mean, clicked_mean = values(
        scored.groupBy("clicked").avg("score"), "avg(score)", by="clicked"
    )
    assert unclicked_mean < 0.15 and clicked_mean > 0.85


def test_scoring_adds_one_column_and_returns_null_for_invalid_features(prepared, model):
    feature_values = array(*map(lit, [1.0, None, math.nan, math.inf, -math.inf]))
    df = prepared.rows.limit(1).drop("item_id", "price_ratio_search")
    df = df.select(
        "*", posexplode(feature_values).alias("item_id", "price_ratio_search")
    )
    df = df.withColumns(
        {name: lit("mine") for name in ("label", "features", "probability")}
    )
    scored = model.score(model.score(df), "again")
    assert scored.columns == [*df.columns, "score", "again"]
    (first_score, second_score), *invalid_scores = values(scored, "score", "again")
    assert 0 < first_score == second_score < 1 and invalid_scores == [(None, None)] * 4


def test_save_and_load_preserves_scores(prepared, model, out):
    model.save(out)
    loaded = ClickModel.load(out)
    assert_same_rows(
        loaded.score(prepared.rows).toArrow(), model.score(prepared.rows).toArrow()
    )


def test_scores_are_independent_of_partitioning_judgments_and_held_out_positions(
    tiny_log, prepared, model
):
    altered_log = tiny_log.repartition(7).withColumns(
        {
            "grade": lit(0),
            "true_relevance": lit(0.0),
            "prod_score": -col("prod_score"),
            "position": when(col("day") < 24, col("position")).otherwise(1),
        }
    )
    altered_prepared = prepare(altered_log, FAST_SETTINGS)
    scores = [
        fitted.score(dataset.held_out())
        .select("search_id", "item_id", "score")
        .toArrow()
        for dataset, fitted in (
            (prepared, model),
            (altered_prepared, fit_reranker(altered_prepared)),
        )
    ]
    assert_same_rows(*scores)


def test_fit_report_uses_training_click_rate_as_baseline(spark):
    cases = [(0, True, 0.5), *[(0, False, 0.1)] * 3, (0, None, 0.5), (0, True, None)]
    cases.append((24, True, 0.8))
    scored = make_log(
        spark, [dict(zip(("day", "clicked", "prod_score"), case)) for case in cases]
    )
    report = rows_by_key(fit_report(scored, score="prod_score"), "split")
    loss = -(math.log(0.5) + 3 * math.log(0.9)) / 4
    baseline = -(math.log(0.25) + 3 * math.log(0.75)) / 4
    assert report["train"][1:] == pytest.approx((4, 0.25, 0.2, loss, baseline))
    assert report["eval"][1:] == pytest.approx(
        (1, 1, 0.8, -math.log(0.8), -math.log(0.25))
    )
