"""Item rates over a rolling window of days, updated incrementally with each batch."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickrank.functions.log_fields import outcome_counts
from clickrank.operators.item_rates import COUNTS, rates_from_counts
from clickrank.settings import DEFAULTS, PRIORS, Priors, validate_positive
from clickrank.sources import files
from clickrank.sources.schema import require_columns
from clickrank.sources.tables import Partition, Table


class RollingItemRates:
    """Maintains two tables in one directory: `daily` counts per item and the `rates` to serve.

    The window ends on the latest day seen so far. Counts are partitioned by day so that late rows
    can be merged into their own day and expired days dropped without rereading earlier batches.
    The `deliveries` directory holds an empty marker file for each processed batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        days: int = DEFAULTS.cutoff,
        priors: Priors = PRIORS,
    ) -> None:
        validate_positive(days=days)
        self.spark = spark
        self.path = path
        self.days = days
        self.priors = priors
        self.daily = Table(spark, f"{path}/daily", ["day"])
        self.rates = Table(spark, f"{path}/rates")

    def upsert(self, batch_df: DataFrame, batch_id: str) -> None:
        """Merge a batch of impressions. An already processed `batch_id` is not counted again."""
        require_columns(batch_df, "item_id", "day", "clicked", "booked")
        if not re.fullmatch(r"[\w-]+", batch_id):
            raise ValueError(
                f"a delivery's name takes letters, digits, '_' and '-', got {batch_id!r}"
            )
        self._tick_off_last_merge()
        counts = batch_df.groupBy("item_id", "day").agg(*outcome_counts())
        if not files.exists(self.spark, f"{self.path}/deliveries/{batch_id}"):
            self.daily.merge(lambda: self._with_counts(counts), batch_id)
            self._tick_off_last_merge()
        by_item = self.daily.read(like=counts).groupBy("item_id")
        totals = by_item.agg(*_sum_counts(), F.max("day").alias("last_day"))
        self.rates.overwrite(totals.withColumns(rates_from_counts(self.priors)))

    def _tick_off_last_merge(self) -> None:
        batch_id = self.daily.finish_merge()
        if batch_id and not files.exists(
            self.spark, f"{self.path}/deliveries/{batch_id}"
        ):
            files.write_text(self.spark, f"{self.path}/deliveries/{batch_id}", "")

    def _with_counts(self, counts: DataFrame) -> tuple[DataFrame, list[Partition]]:
        """Return merged counts for the changed days, and the changed or expired partitions."""
        incoming = self.daily.partitions_of(counts)
        existing = self.daily.partitions_of(self.daily.read(like=counts))
        window_start = (
            max((day for (day,) in [*incoming, *existing]), default=0) - self.days + 1
        )
        changed = [(day,) for (day,) in incoming if day >= window_start]
        expired = [(day,) for (day,) in existing if day < window_start]

        merged_df = counts.where(col("day") >= window_start).union(
            self.daily.read(changed, counts)
        )
        return (
            merged_df.groupBy("item_id", "day").agg(*_sum_counts()),
            changed + expired,
        )


def _sum_counts() -> list[Column]:
    return [F.sum(column).alias(column) for column in COUNTS]
