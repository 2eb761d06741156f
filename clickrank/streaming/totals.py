"""Running aggregates over the impression stream, published as serving tables.

As in the batch features, all rows are counted, including duplicates. A key's `impressions` count
increases with every update, so it serves as the version column for upserts.
"""

from __future__ import annotations

from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, try_divide, try_subtract

from clickrank.functions.log_fields import day_bucket, outcome_counts, traffic_type
from clickrank.functions.numeric import smoothed_rate
from clickrank.operators.history import USER_TIME_KEY, user_activity
from clickrank.operators.item_rates import item_rates
from clickrank.operators.propensity import (
    value_at_top_position,
    explore_ctr_by_position,
    propensity_from_ctr,
)
from clickrank.settings import HOUR, PRIORS, Priors
from clickrank.sources.schema import require_columns
from clickrank.sources.scratch import stored
from clickrank.sources.tables import Partition
from clickrank.streaming.job import StreamJob


class _StatefulAggregationJob(StreamJob):
    """A job that aggregates in Spark's state store and upserts the updated rows by `keys`."""

    output_mode = "update"
    table_name: ClassVar[str]
    partition_by: ClassVar[str]
    keys: ClassVar[tuple[str, ...]]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        totals = self.table(self.table_name, self.partition_by)
        totals.upsert(stored(batch), self.keys, "impressions")

    def result(self) -> DataFrame:
        return self.table(self.table_name).read().drop(self.partition_by)


class LivePropensity(StreamJob):
    """Overwrites `curve` after each batch. Propensities are null until position 1 has a click."""

    output_mode = "complete"

    def plan(self, impressions: DataFrame) -> DataFrame:
        return explore_ctr_by_position(impressions)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        rates = stored(batch)
        propensity = propensity_from_ctr(
            col("ctr"), value_at_top_position(rates, "ctr")
        )
        self.table("curve").overwrite(rates.withColumn("propensity", propensity))

    def result(self) -> DataFrame:
        return self.table("curve").read()


class LiveItemRates(_StatefulAggregationJob):
    """Upserts the items updated by each batch into `rates`."""

    table_name = "rates"
    partition_by = "bucket"
    keys = ("item_id",)

    def __init__(
        self, spark: SparkSession, output: str, priors: Priors = PRIORS
    ) -> None:
        super().__init__(spark, output)
        self.priors = priors

    def plan(self, impressions: DataFrame) -> DataFrame:
        return item_rates(impressions, self.priors).withColumn(
            "bucket", self.bucket("item_id")
        )


class HourlyEngagement(_StatefulAggregationJob):
    """Maintains impression, outcome and untracked counts per hour and traffic type in `hours`.

    A late row updates the hour of its event time (`ts`), however long ago that hour was published.
    """

    table_name = "hours"
    partition_by = "day_slot"
    keys = ("hour_start", "traffic")

    def plan(self, impressions: DataFrame) -> DataFrame:
        require_columns(impressions, "ts", "is_explore", "clicked", "booked")
        hour_start = try_subtract("ts", pmod("ts", lit(HOUR)))
        return (
            impressions.dropna(subset="ts")
            .groupBy(hour_start.alias("hour_start"), traffic_type().alias("traffic"))
            .agg(
                *outcome_counts(), count_if(col("clicked").isNull()).alias("untracked")
            )
            .withColumn(
                "ctr", try_divide("clicks", col("impressions") - col("untracked"))
            )
            .withColumn("day_slot", day_bucket("hour_start"))
        )


class LiveUserHistory(StreamJob):
    """Upserts the users updated by each batch into `users`.

    `next_prior_ctr` is the history feature for a user's next search, and `last_prior_ctr` is the
    value the batch job computes for their latest search. Each row stores the user's totals and the
    counts at `last_ts`, which is enough state to merge rows arriving in any order.
    """

    def __init__(
        self, spark: SparkSession, output: str, priors: Priors = PRIORS
    ) -> None:
        super().__init__(spark, output)
        self.prior = priors.user_prior_ctr
        self.users = self.table("users", "bucket")

    def plan(self, impressions: DataFrame) -> DataFrame:
        require_columns(impressions, *USER_TIME_KEY, "clicked")
        return impressions.select(*USER_TIME_KEY, "clicked")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming = stored(
            user_activity(batch)
            .withColumnRenamed("ts", "last_ts")
            .withColumns(
                {"last_impressions": col("impressions"), "last_clicks": col("clicks")}
            )
            .withColumn("bucket", self.bucket("user_id"))
        )

        def build_update() -> tuple[DataFrame, list[Partition]]:
            buckets = self.users.partitions_of(incoming)
            users = self._combine(
                self.users.read(buckets, incoming).unionByName(incoming)
            )
            return users.withColumn("bucket", self.bucket("user_id")), buckets

        self.users.merge(build_update, f"batch-{batch_id}")

    def _combine(self, partial_totals: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per user, without window functions."""
        totals = partial_totals.groupBy("user_id").agg(
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
            F.max("last_ts").alias("last_ts"),
        )
        counts_by_ts = partial_totals.groupBy("user_id", "last_ts").agg(
            F.sum("last_impressions").alias("last_impressions"),
            F.sum("last_clicks").alias("last_clicks"),
        )
        earlier_counts = [
            col(name) - col(f"last_{name}") for name in ("clicks", "impressions")
        ]
        return totals.join(counts_by_ts, ["user_id", "last_ts"]).withColumns(
            {
                "last_prior_ctr": smoothed_rate(*earlier_counts, self.prior),
                "next_prior_ctr": smoothed_rate("clicks", "impressions", self.prior),
            }
        )

    def result(self) -> DataFrame:
        return self.users.read().drop("last_impressions", "last_clicks", "bucket")
