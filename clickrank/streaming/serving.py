"""Streaming jobs that serve searches from precomputed tables and a pretrained model.

Serving artifacts are built on a job's first start and stored under `assets`. A restart reloads
them, so a search gets the same results regardless of when it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickrank.functions.log_fields import day_bucket
from clickrank.functions.numeric import floor_div
from clickrank.models.click_model import ClickModel
from clickrank.operators.features import pool_features
from clickrank.operators.history import (
    USER_TIME_KEY,
    inclusive_user_history,
    with_latest_history,
)
from clickrank.operators.item_rates import item_rates
from clickrank.operators.pages import RESULT_KEY
from clickrank.operators.skew import find_hot_keys, semi_join, salted_join
from clickrank.operators.slates import popular_slates
from clickrank.operators.split import training_days
from clickrank.plans.preparation import prepare
from clickrank.plans.training import fit_reranker
from clickrank.settings import DAY, DEFAULTS, PAGE_SIZE, Settings
from clickrank.sources.files import build_once
from clickrank.sources.schema import require_columns
from clickrank.sources.scratch import scratch_scope, stored
from clickrank.sources.tables import Table, latest_per_key
from clickrank.streaming.job import StreamJob


class SlateServing(StreamJob):
    """Appends the most popular listings in each search's city to `slates`, once per search."""

    sources = ("searches",)
    static = ("listings", "impressions")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        listings: DataFrame,
        log: DataFrame,
        settings: Settings = DEFAULTS,
        page_size: int = PAGE_SIZE,
    ) -> None:
        super().__init__(spark, output)

        def build_assets(assets_dir: str) -> None:
            rates = item_rates(training_days(log, settings.cutoff), settings.priors)
            city_slates = popular_slates(listings, rates, page_size, settings.priors)
            city_slates.write.parquet(f"{assets_dir}/city_slates")

        assets = build_once(spark, f"{output}/assets", build_assets)
        self.city_slates = spark.read.parquet(f"{assets}/city_slates")
        self.slates = self.table("slates", "day", "bucket")

    def plan(self, searches: DataFrame) -> DataFrame:
        require_columns(searches, "search_id", "city_id", "day")
        return searches.select("search_id", "city_id", "day").dropna(subset="city_id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        searches = batch.dropDuplicates(["search_id"]).withColumn(
            "bucket", self.bucket("search_id")
        )
        hot_cities = find_hot_keys(batch, "city_id")
        slates = salted_join(
            searches, self.city_slates, hot_cities, "inner", spread_by="search_id"
        )
        self.slates.insert(stored(slates), RESULT_KEY)

    def result(self) -> DataFrame:
        return self.slates.read().drop("bucket")


class ModelScoring(StreamJob):
    """Appends candidate features and re-ranker scores to `scores`, once per search.

    Candidates are partitioned by search bucket. Each user's running click rate is precomputed and
    stored by user bucket, both per timestamp and as end-of-day snapshots. A search needs only the
    per-timestamp history of its own day and the snapshots of earlier days.
    """

    sources = ("searches",)
    static = ("candidates", "impressions")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        candidates: DataFrame,
        log: DataFrame,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, output)
        require_columns(candidates, *RESULT_KEY, "price")

        def build_assets(assets_dir: str) -> None:
            fit_reranker(prepare(log, settings, keys=False, held_out=False)).save(
                f"{assets_dir}/model"
            )
            rates = item_rates(training_days(log, settings.cutoff), settings.priors)
            rates.write.parquet(f"{assets_dir}/item_rates")
            unique_candidates = candidates.select(*RESULT_KEY, "price").dropDuplicates(
                RESULT_KEY
            )
            history = inclusive_user_history(log, settings.priors.user_prior_ctr)
            partition_columns = {
                "bucket": self.bucket("user_id"),
                "day_slot": day_bucket("ts"),
            }
            history = stored(history.withColumns(partition_columns))
            daily = history.drop("day_slot").withColumn("day", floor_div("ts", DAY))
            candidate_table, history_table, snapshot_table = self._assets(assets_dir)
            candidate_table.append(
                unique_candidates.withColumn("bucket", self.bucket("search_id"))
            )
            history_table.append(history)
            snapshot_table.append(
                latest_per_key(daily, ["user_id", "day"], "ts").drop("day")
            )

        with scratch_scope(spark):
            assets = build_once(spark, f"{output}/assets", build_assets)
        self.model = ClickModel.load(f"{assets}/model")
        self.rates = spark.read.parquet(f"{assets}/item_rates")
        self.pools, self.moments, self.day_ends = self._assets(assets)
        self.priors = settings.priors
        self.scores = self.table("scores", "day", "bucket")

    def _assets(self, assets_dir: str) -> tuple[Table, Table, Table]:
        return (
            Table(self.spark, f"{assets_dir}/candidates", ["bucket"]),
            Table(self.spark, f"{assets_dir}/history", ["bucket", "day_slot"]),
            Table(self.spark, f"{assets_dir}/history_by_day", ["bucket"]),
        )

    def plan(self, searches: DataFrame) -> DataFrame:
        require_columns(searches, "search_id", *USER_TIME_KEY, "day")
        return searches.select("search_id", *USER_TIME_KEY, "day")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        searches = stored(batch.dropDuplicates(["search_id"]))
        keys = searches.select(
            "search_id", "day", self.bucket("search_id").alias("bucket")
        )
        candidates = stored(
            semi_join(self.pools.near(keys, "search_id"), keys, "search_id")
        )
        # Skip the history lookup for searches that have no candidates to score.
        scorable = stored(
            searches.join(
                candidates.select("search_id").distinct(), "search_id", "left_semi"
            )
        )
        users = with_latest_history(
            scorable, self._history(scorable), self.priors.user_prior_ctr
        )
        features = pool_features(candidates, users, self.rates, self.priors).join(keys)
        self.scores.insert(stored(self.model.score(features.rows)), RESULT_KEY)

    def _history(self, searches: DataFrame) -> DataFrame:
        """Read a subset of the user history that includes the latest record before each search."""

        def read_matching_rows(table: Table, *join_keys: str) -> DataFrame:
            history = table.read(table.partitions_of(lookup_keys))
            return semi_join(history, lookup_keys, *join_keys).drop(
                "bucket", "day_slot"
            )

        bucket = self.bucket("user_id").alias("bucket")
        lookup_keys = searches.dropna(subset=USER_TIME_KEY).select(
            "user_id", bucket, day_bucket("ts")
        )
        same_day = read_matching_rows(self.moments, "user_id", "day_slot")
        return stored(
            same_day.unionByName(read_matching_rows(self.day_ends, "user_id"))
        )

    def result(self) -> DataFrame:
        return self.scores.read().drop("bucket")
