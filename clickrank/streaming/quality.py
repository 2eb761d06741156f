"""Ranking quality monitoring for the result pages shown to users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, try_divide, when

from clickrank.functions.reshape import explode_structs, named_struct
from clickrank.operators.metrics import search_metrics
from clickrank.operators.pages import RESULT_KEY, Pages
from clickrank.operators.skew import HotKeys, find_hot_keys, semi_join
from clickrank.sources.schema import require_columns
from clickrank.sources.scratch import stored
from clickrank.streaming.job import StreamJob

_PAGE_KEY = ["search_id", "day"]
_TOTAL_COLUMNS = ("pages", "rated_pages", "ndcg_sum")
# Decimal addition and subtraction are exact, so repeated corrections accumulate no rounding error.
_DECIMAL_TYPE = "decimal(28, 14)"


class NdcgMonitor(StreamJob):
    """Writes the mean NDCG@10 of each day's pages, in display order, to `daily`.

    A page's rows can span multiple batches, so they are persisted in `shown`. Each batch evaluates
    only the pages it adds rows to, retracting their previous NDCG from the daily totals and adding
    the new value.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.shown = self.table("shown", "day", "bucket")
        self.daily = self.table("daily")

    def plan(self, impressions: DataFrame) -> DataFrame:
        columns = [*RESULT_KEY, "day", "position", "grade"]
        require_columns(impressions, *columns)
        return impressions.select(*columns).withColumn(
            "bucket", self.bucket("search_id")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming = batch.withColumn("batch", lit(batch_id).cast("long"))
        existing = semi_join(
            self.shown.near(incoming, "search_id", incoming), incoming, *_PAGE_KEY
        )
        # Keep each result's first batch ID, so a replay identifies the same rows as new.
        merged = stored(
            incoming.unionByName(
                existing.withColumn("is_stored", lit(True)), allowMissingColumns=True
            )
            .groupBy(*batch.columns)
            .agg(F.min("batch").alias("batch"), bool_or("is_stored").alias("is_stored"))
        )
        flagged = merged.withColumn("is_new", col("batch") == batch_id)
        deltas = _page_deltas(flagged, find_hot_keys(merged, *_PAGE_KEY))
        self.daily.merge(lambda: (self._corrected(deltas), [()]), f"batch-{batch_id}")
        self.shown.append(merged.where(col("is_stored").isNull()).drop("is_stored"))

    def _corrected(self, deltas: DataFrame) -> DataFrame:
        totals = (
            deltas.unionByName(self.daily.read(like=deltas))
            .groupBy("day")
            .agg(*[F.sum(name).alias(name) for name in _TOTAL_COLUMNS])
        )
        mean = try_divide(col("ndcg_sum").cast("double"), "rated_pages")
        return totals.withColumns(
            {"ndcg_sum": col("ndcg_sum").cast(_DECIMAL_TYPE), "ndcg_at_10": mean}
        )

    def result(self) -> DataFrame:
        return self.daily.read().drop("ndcg_sum")


def _page_deltas(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return deltas to the daily totals: each page's current metrics minus its previous ones."""
    signs = explode_structs(
        [named_struct(sign=1), named_struct(sign=when(~col("is_new"), -1))]
    )
    versions = df.select("*", (-col("position").cast("long")).alias("shown"), signs)
    versions = versions.dropna(subset="sign")
    pages = Pages([(versions, hot_keys.split_by("sign"))])
    sign = col("sign").cast("long")
    ndcg = col("shown").ndcg
    return search_metrics(pages, ["shown"]).select(
        "day",
        sign.alias("pages"),
        when(ndcg.isNotNull(), sign).otherwise(0).alias("rated_pages"),
        (sign * ndcg).cast(_DECIMAL_TYPE).alias("ndcg_sum"),
    )
