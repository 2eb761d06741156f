"""Streaming ingestion of sources with duplicate and out-of-order records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_subtract, unix_seconds

from clickrank.functions.log_fields import day_bucket, seconds_since
from clickrank.functions.numeric import is_true
from clickrank.operators.app_log import (
    get_latest_pages,
    page_outcomes,
    validate_entry_schema,
)
from clickrank.operators.pages import RESULT_KEY, new_results
from clickrank.settings import HOUR, LOG_ORIGIN
from clickrank.sources.schema import require_columns
from clickrank.sources.scratch import stored
from clickrank.sources.tables import Partition, latest_per_key
from clickrank.streaming.job import StreamJob


class LogIngest(StreamJob):
    """Writes deduplicated impressions and their arrival delay to `log`, partitioned by day.

    Rows are deduplicated against the existing keys in their day and bucket partition, so duplicates
    are detected however far apart they arrive, without unbounded streaming state.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        origin: datetime = LOG_ORIGIN,
        late_after: int = HOUR,
    ) -> None:
        super().__init__(spark, output)
        self.origin, self.late_after = origin, late_after
        self.log = self.table("log", "day", "bucket")

    def plan(self, impressions: DataFrame) -> DataFrame:
        require_columns(impressions, *RESULT_KEY, "day", "ts", "logged_at")
        delay = try_subtract(seconds_since(self.origin, "logged_at"), "ts")
        return impressions.withColumns(
            {"delay_seconds": delay, "is_late": is_true(delay > self.late_after)}
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        bucketed = batch.withColumn("bucket", self.bucket("search_id"))
        page_keys = bucketed.select("search_id", *self.log.partition_by).distinct()
        lookup_keys = stored(page_keys) if self.log.exists() else None
        self.log.insert(bucketed, RESULT_KEY, lookup_keys, arrange=new_results)

    def result(self) -> DataFrame:
        return self.log.read().drop("bucket")


class AppPageUpsert(StreamJob):
    """Upserts the full record of each app page's latest revision into `pages`, with outcome counts.

    Pages are partitioned by upload day. A batch rewrites only the partitions that its pages move
    into or out of, so days without updates are never rewritten.
    """

    sources = ("app_pages",)

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.pages = self.table("pages", "bucket", "day_slot")

    def plan(self, uploads: DataFrame) -> DataFrame:
        validate_entry_schema(uploads, "tapped", "reserved")
        require_columns(uploads, "uploaded_at")
        return uploads

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        upload_day = day_bucket(unix_seconds("uploaded_at"))
        partition_columns = {"bucket": self.bucket("page_key"), "day_slot": upload_day}
        incoming = stored(
            get_latest_pages(batch).withColumns(page_outcomes() | partition_columns)
        )

        def build_update() -> tuple[DataFrame, list[Partition]]:
            keys = incoming.select("page_key", "bucket")
            existing = self.pages.near(keys, "page_key", incoming).join(
                keys, "page_key", "left_semi"
            )
            affected_partitions = self.pages.partitions_of(
                existing.unionByName(incoming)
            )
            combined = self.pages.read(affected_partitions, incoming).unionByName(
                incoming
            )
            return (
                latest_per_key(combined, ["page_key"], "revision"),
                affected_partitions,
            )

        self.pages.merge(build_update)

    def result(self) -> DataFrame:
        return self.pages.read().drop("bucket", "day_slot")
