"""Decide whether a retrained re-ranker replaces the one in production.

A *version* is a directory containing a `model`, the `item_rates` it was trained with, and its
`settings.json`. A registry directory records each promotion decision between two versions. Versions
are immutable and never deleted, so a rollback is recorded as just another decision.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt, stddev_samp, try_divide

from clickrank.functions.reshape import explode_structs, named_struct
from clickrank.models.click_model import ClickModel
from clickrank.operators.features import (
    FEATURE_INPUTS,
    require_feature_inputs,
    with_features,
)
from clickrank.operators.item_rates import item_rates
from clickrank.operators.metrics import search_metrics
from clickrank.operators.pages import RESULT_KEY, Pages
from clickrank.operators.split import training_days
from clickrank.parallel import run_concurrently
from clickrank.plans.preparation import prepare
from clickrank.plans.training import fit_reranker
from clickrank.settings import DEFAULTS, Settings
from clickrank.sources import files
from clickrank.sources.readers import write_table
from clickrank.sources.scratch import materialize_summary, releases_scratch, stored

# A candidate is promoted if its gain exceeds this many standard errors.
PROMOTION_CRITICAL_VALUE = 1.96

_REQUIRED_ARTIFACTS = (
    "model/metadata/_SUCCESS",
    "item_rates/_SUCCESS",
    "settings.json",
)


@dataclass(frozen=True)
class ModelVersion:
    """A saved re-ranker with the item rates and settings needed to score a log."""

    model: ClickModel
    rates: DataFrame
    settings: Settings

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ModelVersion:
        """Load a version saved by `train_version`, or raise an error listing missing artifacts."""
        missing = [
            artifact
            for artifact in _REQUIRED_ARTIFACTS
            if not files.exists(spark, f"{path}/{artifact}")
        ]
        if missing:
            names = ", ".join(artifact.partition("/")[0] for artifact in missing)
            raise FileNotFoundError(
                f"the version at {path} is missing or incomplete: no {names}"
            )
        settings = Settings.from_dict(
            json.loads(files.read_text(spark, f"{path}/settings.json"))
        )
        rates = spark.read.parquet(f"{path}/item_rates")
        return cls(ClickModel.load(f"{path}/model"), rates, settings)

    def score(
        self, log: DataFrame, score_col: str = "score", since: int | None = None
    ) -> DataFrame:
        """Return the log with this version's features and score, from day `since` on if given."""
        return self.model.score(
            with_features(log, self.rates, self.settings.priors, since), score_col
        )


@releases_scratch
def train_version(log: DataFrame, output: str, settings: Settings = DEFAULTS) -> None:
    """Train the IPS-weighted click model and save it as a version that can be promoted."""
    fit_reranker(prepare(training_days(log, settings.cutoff), settings)).save(
        f"{output}/model"
    )
    rates = item_rates(training_days(log, settings.cutoff), settings.priors)
    write_table(rates, f"{output}/item_rates")
    files.write_text(
        log.sparkSession, f"{output}/settings.json", json.dumps(asdict(settings))
    )


@releases_scratch
def compare_versions(log: DataFrame, current: str, candidate: str) -> DataFrame:
    """Evaluate two saved versions on the same searches, from days that neither was trained on.

    Returns one row per version with `cold_rows` (results whose item has no rates in that version),
    NDCG@10, and the mean per-search `gain` over the current version with its `std_error`. Exactly
    one is marked `live`: the candidate only if its gain is statistically significant.
    """
    require_feature_inputs(log, "grade")
    spark = log.sparkSession
    paths = {"current": current, "candidate": candidate}
    loaded = run_concurrently(
        spark, lambda path: ModelVersion.load(spark, path), paths.values()
    )
    versions = dict(zip(paths, loaded))
    cutoff = max(version.settings.cutoff for version in loaded)

    def score_version(name: str) -> tuple[DataFrame, int]:
        scored_df = versions[name].score(
            log.select(*FEATURE_INPUTS, "grade"), name, since=cutoff
        )
        scored_df = stored(
            scored_df.select(*RESULT_KEY, "grade", name).dropDuplicates(RESULT_KEY)
        )
        cold_start_df = (
            scored_df.groupBy("item_id")
            .count()
            .join(versions[name].rates, "item_id", "left_anti")
        )
        return scored_df, cold_start_df.agg(F.sum("count")).first()[0] or 0

    (current_df, current_cold_rows), (candidate_df, candidate_cold_rows) = (
        run_concurrently(spark, score_version, versions)
    )

    def build_metrics_struct(name: str, cold_rows: int) -> Column:
        gain = col(name).ndcg - col("current").ndcg
        return named_struct(
            version=name,
            cold_rows=lit(cold_rows).cast("long"),
            searches=count(gain),
            ndcg_at_10=avg(col(name).ndcg),
            gain=avg(gain),
            std_error=try_divide(stddev_samp(gain), sqrt(count(gain))),
        )

    per_search = search_metrics(
        Pages.with_scores(current_df, candidate_df.drop("grade")), list(versions)
    )
    metrics = materialize_summary(
        per_search.agg(
            explode_structs(
                map(
                    build_metrics_struct,
                    versions,
                    [current_cold_rows, candidate_cold_rows],
                )
            )
        )
    )
    significant_df = metrics.where(
        col("gain") > PROMOTION_CRITICAL_VALUE * col("std_error")
    )
    winner = "current" if significant_df.isEmpty() else "candidate"
    return metrics.withColumn("live", col("version") == winner)


def promote(log: DataFrame, registry: str, current: str, candidate: str) -> DataFrame:
    """Compare two saved versions and record the metrics and the live version in the registry."""
    metrics = compare_versions(log, current, candidate)
    is_promoted = metrics.where("live").first().version == "candidate"
    live, other = (candidate, current) if is_promoted else (current, candidate)
    path = f"{registry}/metrics/{uuid.uuid4().hex}"
    saved_metrics = write_table(metrics, path)
    _record(log.sparkSession, registry, {"live": live, "other": other, "metrics": path})
    return saved_metrics


def roll_back(spark: SparkSession, registry: str) -> None:
    """Reverse the registry's latest decision by making the other version live."""
    latest = _read_latest_decision(spark, registry)
    _record(
        spark, registry, {**latest, "live": latest["other"], "other": latest["live"]}
    )


def get_live_version(spark: SparkSession, registry: str) -> ModelVersion:
    """Load the version marked live by the registry's latest decision."""
    return ModelVersion.load(spark, _read_latest_decision(spark, registry)["live"])


def _list_decision_files(spark: SparkSession, registry: str) -> list[str]:
    return files.glob_paths(spark, f"{registry}/decisions", ["*.json"])


def _read_latest_decision(spark: SparkSession, registry: str) -> dict[str, str]:
    decision_files = _list_decision_files(spark, registry)
    if not decision_files:
        raise FileNotFoundError(f"no version has been promoted in {registry}")
    return json.loads(files.read_text(spark, decision_files[-1]))


def _record(spark: SparkSession, registry: str, decision: dict[str, str]) -> None:
    sequence_number = len(_list_decision_files(spark, registry)) + 1
    files.write_text(
        spark, f"{registry}/decisions/{sequence_number:08d}.json", json.dumps(decision)
    )
