"""Join the stream of clicks and bookings to the stream of impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clickrank.functions.log_fields import day_bucket, explode_day_buckets
from clickrank.operators.feedback import ATTRIBUTION_SECONDS, attribute, outcome_events
from clickrank.operators.pages import RESULT_KEY
from clickrank.operators.skew import split_by_bloom_filter
from clickrank.sources.schema import require_columns
from clickrank.sources.scratch import stored
from clickrank.sources.tables import Table
from clickrank.streaming.job import StreamJob

_IMPRESSION_COLUMNS = [*RESULT_KEY, "ts", "position", "is_explore"]
_EVENT_COLUMNS = ["event_id", *RESULT_KEY, "kind", "ts"]
_PARTITION_COLUMNS = ["day_slot", "bucket"]


class FeedbackAttribution(StreamJob):
    """Appends each event to `attributed` once both it and its impression have arrived.

    A native stream-stream join would have to keep every impression in state, or drop late rows.
    Instead, `impressions` and unmatched `events` are stored in tables partitioned by the day of
    `ts` and the hash bucket of `search_id`. Each micro-batch reads only its own buckets, for the
    days within the attribution window.
    """

    sources = ("impressions", "feedback_events")

    def __init__(
        self, spark: SparkSession, output: str, window: int = ATTRIBUTION_SECONDS
    ) -> None:
        super().__init__(spark, output)
        self.window = window
        self.impressions = self.table("impressions", *_PARTITION_COLUMNS)
        self.events = self.table("events", *_PARTITION_COLUMNS)
        self.attributed = self.table("attributed", "day_slot")

    def plan(self, impressions_df: DataFrame, events_df: DataFrame) -> DataFrame:
        require_columns(impressions_df, *_IMPRESSION_COLUMNS)
        return (
            impressions_df.select(*_IMPRESSION_COLUMNS)
            .unionByName(
                outcome_events(events_df).select(*_EVENT_COLUMNS),
                allowMissingColumns=True,
            )
            .dropna(subset=["search_id", "ts"])
            .withColumns(
                {"day_slot": day_bucket("ts"), "bucket": self.bucket("search_id")}
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        input_df = stored(batch_df)
        is_event = col("event_id").isNotNull()
        impressions_df = input_df.where(~is_event).select(
            *_IMPRESSION_COLUMNS, *_PARTITION_COLUMNS
        )
        events_df = input_df.where(is_event).select(
            *_EVENT_COLUMNS, *_PARTITION_COLUMNS
        )
        # One row per page is enough to determine the partitions and key range to read.
        pages_df = impressions_df.groupBy("search_id", *_PARTITION_COLUMNS).agg(
            F.min("ts").alias("ts")
        )

        # Look back from new events for impressions, and ahead from new impressions for buffered events.
        all_impressions_df = impressions_df
        pending_df = events_df.dropDuplicates([*RESULT_KEY, "event_id"]).withColumn(
            "is_new", lit(True)
        )
        if self.impressions.exists():
            pages_df = stored(pages_df)
            history_df = _read_nearby_partitions(
                events_df, -self.window, self.impressions, like=impressions_df
            )
            buffered_df = _read_nearby_partitions(
                pages_df, self.window, self.events, like=events_df
            )
            all_impressions_df = all_impressions_df.unionByName(history_df)
            pending_df = pending_df.unionByName(
                buffered_df.withColumn("is_new", lit(False))
            )
        pending_df = stored(pending_df)
        matched_df = stored(
            self._match(pending_df.drop("bucket", "is_new"), all_impressions_df)
        )

        self.impressions.insert(impressions_df, RESULT_KEY, outline=pages_df)
        self.attributed.insert(matched_df, ["event_id"])
        unmatched_df = (
            pending_df.where("is_new")
            .drop("is_new")
            .join(matched_df, "event_id", "left_anti")
        )
        self.events.insert(stored(unmatched_df), ["event_id"])

    def _match(self, events_df: DataFrame, impressions_df: DataFrame) -> DataFrame:
        candidates_df, _ = split_by_bloom_filter(
            impressions_df.drop(*_PARTITION_COLUMNS), events_df, *RESULT_KEY
        )
        return attribute(
            events_df, candidates_df.dropDuplicates(RESULT_KEY), self.window
        )

    def result(self) -> DataFrame:
        return self.attributed.read().drop("day_slot")


def _read_nearby_partitions(
    df: DataFrame, offset_seconds: int, table: Table, like: DataFrame
) -> DataFrame:
    """Read rows that may match `df` on `search_id`, for days within `offset_seconds` of `ts`."""
    lookup_df = df.select(
        "search_id", "bucket", explode_day_buckets("ts", offset_seconds)
    )
    return table.near(lookup_df, "search_id", like)
