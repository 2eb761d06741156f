"""Tests for gradient boosting on binned counts, the training path for large logs."""

from dataclasses import replace
from unittest import mock

import pytest
from pyspark.ml.classification import GBTClassifier

from clickrank import Boosting, ClickModel, Recipe, fit_click_model, fit_click_models
from clickrank.models.boosting import BINS, BinnedCounts
from tests.helpers import values

FAST_RECIPE = Recipe("weight", ["a", "b"], Boosting(trees=3, depth=3))


def fit_counted(df, *recipes):
    with (
        mock.patch("clickrank.models.click_model._DIRECT_ROWS", 0),
        mock.patch("clickrank.models.boosting._BLOCK_CELLS", 300),
        mock.patch("clickrank.models.boosting._NODES_PER_PASS", 3),
    ):
        return fit_click_models(df, recipes)


def scores(model, df):
    return values(model.score(df), "score", by="id")


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(6_000).selectExpr(
        "id",
        "1e9 + pmod(hash(id), 17) AS a",
        "pmod(hash(id, 1), 9) - 4 AS b",
        "1 + pmod(hash(id, 2), 3) / 2 AS weight",
        "pmod(hash(id, 3), 100) < 3 * (a - 1e9) + b * b AS clicked",
    )


def test_binned_training_matches_mllib(rows, out):
    recipe = replace(FAST_RECIPE, boosting=Boosting(trees=4, depth=4, subsampling=1.0))
    mllib_model, (binned_model,) = fit_click_model(rows, recipe), fit_counted(
        rows, recipe
    )
    binned_model.save(out)
    loaded = ClickModel.load(out)
    assert scores(loaded, rows) == pytest.approx(scores(mllib_model, rows), abs=1e-9)
    actual, expected = (
        list(m.fitted.stages[1].featureImportances) for m in (loaded, mllib_model)
    )
    assert actual == pytest.approx(expected)


def test_binned_training_depends_on_seed_but_not_partitioning(rows):
    reseeded_recipe = replace(
        FAST_RECIPE, boosting=replace(FAST_RECIPE.boosting, seed=8)
    )
    model, reseeded_model = fit_counted(rows, FAST_RECIPE, reseeded_recipe)
    (repartitioned_model,) = fit_counted(rows.repartition(5), FAST_RECIPE)
    assert (
        scores(repartitioned_model, rows)
        == scores(model, rows)
        != scores(reseeded_model, rows)
    )


def test_subsampling_selects_individual_rows_not_whole_cells(spark):
    df = spark.range(400_000).selectExpr("id % 4 AS a", "int(id % 7 < id % 4) AS label")
    trees = BinnedCounts.of(df, ["a"], "label", 400_000).boost(
        ["a"], None, Boosting(4, 1, 0.8)
    )
    sample_sizes = [root.sums[0] for root, *_ in trees]
    assert (
        sample_sizes == pytest.approx([320_000] * 4, abs=1_500)
        and len(set(sample_sizes)) > 1
    )


def test_small_blocks_share_partitions_without_changing_trees(spark, rows, monkeypatch):
    monkeypatch.setattr("clickrank.models.boosting._BLOCK_CELLS", 100)
    binned = BinnedCounts.of(
        rows.selectExpr("a", "b", "weight", "int(clicked) y"), ["a", "b"], "y", 6_000
    )

    def boost_with_parallelism(parallelism):
        with mock.patch.object(
            type(spark.sparkContext), "defaultParallelism", parallelism
        ):
            partitions = binned._blocks(FAST_RECIPE.features, "weight").glom().collect()
            trees = binned.boost(
                FAST_RECIPE.features, "weight", Boosting(trees=2, depth=2)
            )
        return partitions, [
            value for tree in trees for node in tree for value in node.sums
        ]

    (few_partitions, sums), (many_partitions, expected_sums) = boost_with_parallelism(
        2
    ), boost_with_parallelism(16)
    assert (
        len(few_partitions) == 2
        and sum(map(len, few_partitions)) == len(many_partitions) > 2
    )
    assert {
        block[name].itemsize
        for block in few_partitions[0]
        for name in ("weight", "rows")
    } == {1}
    assert sums == pytest.approx(expected_sums)


def test_models_differing_only_in_size_reuse_blocks(rows):
    stump = replace(FAST_RECIPE, boosting=Boosting(trees=1, depth=1))
    with mock.patch.object(
        BinnedCounts, "_blocks", autospec=True, side_effect=BinnedCounts._blocks
    ) as blocks_spy:
        _, stump_model, _ = fit_counted(
            rows, FAST_RECIPE, stump, replace(stump, weight=None)
        )
    assert blocks_spy.call_count == 2
    assert scores(stump_model, rows) == scores(*fit_counted(rows, stump), rows)


def test_assigns_all_rows_to_equal_frequency_bins(spark):
    df = spark.range(200_000).selectExpr("exp(id / 1e4) AS a", "0 AS label")
    sizes = [
        cell["_rows"]
        for cell in BinnedCounts.of(df, ["a"], "label", 200_000).counts.collect()
    ]
    assert sum(sizes) == 200_000 and sizes == pytest.approx(
        [200_000 / BINS] * BINS, rel=0.1
    )


def test_large_log_bypasses_mllib_per_level_scans(spark):
    df = spark.range(1_200_000).selectExpr("id", "id % 2 AS a", "id % 4 = 1 AS clicked")
    with mock.patch.object(GBTClassifier, "fit", side_effect=AssertionError):
        model = fit_click_model(df, Recipe(None, ["a"], Boosting(trees=1, depth=1)))
    assert scores(model, df.where("id < 2")) == pytest.approx([0.119, 0.5], abs=0.005)


@pytest.mark.parametrize("weight", ["-1", "null", "double('nan')"])
def test_binned_training_rejects_invalid_weights(rows, weight):
    invalid_df = rows.selectExpr(
        "a", "b", "clicked", f"if(id = 5, {weight}, weight) AS weight"
    )
    with pytest.raises(Exception, match="must be finite and not negative"):
        fit_counted(invalid_df, FAST_RECIPE)
