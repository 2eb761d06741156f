"""Tests for re-ranker model versioning, promotion and rollback."""

import shutil

import numpy as np
import pytest
from pyspark.sql.functions import col

from clickrank import Boosting, Settings, search_metrics
from clickrank.cli import main
from clickrank.parallel import run_concurrently
from clickrank.plans.promotion import (
    ModelVersion,
    compare_versions,
    get_live_version,
    train_version,
)
from tests.helpers import rows_by_key, values

FAST_SETTINGS = Settings(boosting=Boosting(trees=3, depth=3))


@pytest.fixture(scope="module")
def versions(spark, small_log, tmp_path_factory):
    """Return the paths of a poor model, trained on 12 days of inverted labels, and a good one."""
    versions_dir = tmp_path_factory.mktemp("versions")
    inverted_log = small_log.withColumn("clicked", ~col("clicked"))
    runs = [
        (inverted_log, f"{versions_dir}/poor", FAST_SETTINGS.with_cutoff(12, 30)),
        (small_log, f"{versions_dir}/good", FAST_SETTINGS),
    ]
    run_concurrently(spark, lambda run: train_version(*run), runs)
    return [path for _, path, _ in runs]


def test_promotes_on_significant_gain_and_rolls_back(
    spark, small_log, small_dir, versions, out
):
    poor_path, good_path = versions
    path_args = [
        f"--registry={out}",
        f"--current={poor_path}",
        f"--candidate={good_path}",
    ]
    main(["promote", f"--input={small_dir}/impressions.parquet", *path_args])
    metrics = rows_by_key(spark.read.parquet(f"{out}/metrics/*"), "version")
    promoted = get_live_version(spark, out)
    main(["roll-back", f"--registry={out}"])
    restored = get_live_version(spark, out)
    assert (promoted.settings, restored.settings.cutoff) == (FAST_SETTINGS, 12)

    def compute_ndcgs(version):
        metrics_df = search_metrics(
            version.score(small_log).where("day >= 24"), ["score"]
        )
        return np.array(
            sorted(metrics_df.select("search_id", "score.ndcg").dropna().collect())
        )[:, 1]

    def count_cold_start_rows(cutoff):
        holdout_df = small_log.where("day >= 24").distinct()
        return holdout_df.join(
            small_log.where(f"day < {cutoff}"), "item_id", "left_anti"
        ).count()

    old = compute_ndcgs(restored)
    new = compute_ndcgs(promoted)
    gain = np.mean(new - old)
    std_error = np.std(new - old, ddof=1) / len(old) ** 0.5
    assert metrics["current"][1:] == pytest.approx(
        (count_cold_start_rows(12), len(old), old.mean(), 0, 0, False)
    )
    expected = (count_cold_start_rows(24), len(old), new.mean(), gain, std_error, True)
    assert metrics["candidate"][1:] == pytest.approx(expected)


@pytest.mark.parametrize("days, gain", [(30, 0), (24, None)])
def test_keeps_current_version_without_significant_gain(tiny_log, versions, days, gain):
    comparison_df = compare_versions(
        tiny_log.where(col("day") < days), versions[1], versions[1]
    )
    assert values(comparison_df, "gain", "live", by="version") == [
        (gain, False),
        (gain, True),
    ]


def test_missing_or_incomplete_version_raises_descriptive_error(
    spark, tiny_log, versions, out
):
    with pytest.raises(FileNotFoundError, match="no version has been promoted"):
        get_live_version(spark, out)
    with pytest.raises(FileNotFoundError, match="no model, item_rates, settings.json"):
        compare_versions(tiny_log, out, out)
    shutil.copytree(versions[0], out, ignore=shutil.ignore_patterns("item_rates"))
    with pytest.raises(FileNotFoundError, match="incomplete: no item_rates"):
        ModelVersion.load(spark, out)
