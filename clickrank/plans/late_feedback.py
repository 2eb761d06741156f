"""Update a stored impression log's labels with late-arriving clicks and bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from clickrank.functions.log_fields import day_bucket, explode_day_buckets
from clickrank.operators.feedback import ATTRIBUTION_SECONDS, attribute, outcome_events
from clickrank.operators.pages import RESULT_KEY, deduplicate_by_day
from clickrank.operators.skew import split_by_bloom_filter
from clickrank.sources.schema import require_columns
from clickrank.sources.scratch import scratch_scope, stored
from clickrank.sources.tables import Table


class LabelledLog:
    """A labelled log stored as four tables under one path, independent of row arrival order.

    `log` holds deduplicated impressions, partitioned by day, with a count of merged `events`.
    `applied` records those events to detect redeliveries. `unmatched` holds clicks and bookings
    with no matching impression yet. Since a `ts` can fall outside its `day`, `calendar` maps each
    day partition to the day buckets of its impressions' timestamps.
    """

    def __init__(
        self, spark: SparkSession, path: str, window: int = ATTRIBUTION_SECONDS
    ) -> None:
        self.spark, self.window = spark, window
        self.log = Table(spark, f"{path}/log", ["day"])
        self.applied = Table(spark, f"{path}/applied", ["day"])
        self.unmatched = Table(spark, f"{path}/unmatched", ["day_slot"])
        self.calendar = Table(spark, f"{path}/calendar")

    def add_impressions(self, impressions: DataFrame) -> None:
        """Insert new impressions and apply any pending events that match them.

        Existing impressions keep their merged labels.
        """
        require_columns(impressions, *RESULT_KEY, "day", "ts", "clicked", "booked")
        self._recover()
        timestamped = impressions.dropna(subset="ts")
        self.calendar.insert(
            timestamped.select("day", day_bucket("ts")), ["day", "day_slot"]
        )
        initial_counts = {"events": lit(0).cast("long")}
        if self.log.exists():
            self.log.insert(impressions.withColumns(initial_counts), RESULT_KEY)
        else:
            deduplicated = deduplicate_by_day(
                impressions, lambda df, keys: df.dropDuplicates(keys)
            )
            self.log.append(deduplicated.withColumns(initial_counts), arranged=True)
        if self.unmatched.exists():
            lookup_keys = timestamped.select(
                "search_id", explode_day_buckets("ts", self.window)
            )
            with scratch_scope(self.spark):
                self._retry(stored(self.unmatched.near(lookup_keys, "search_id")))

    def merge(self, events: DataFrame) -> None:
        """Merge a batch of events, rewriting only the affected day partitions.

        Any event marks its impression as clicked, and a booking also marks it as booked. Batches
        may overlap, arrive out of order, and be retried after a failure.
        """
        self._recover()
        with scratch_scope(self.spark):
            batch = stored(outcome_events(events).dropDuplicates(["event_id"]))
            if self.log.exists():
                batch = stored(batch.join(self._apply(batch), "event_id", "left_anti"))
            self.unmatched.insert(
                batch.withColumn("day_slot", day_bucket("ts")), ["event_id"]
            )

    def _recover(self) -> None:
        self.log.finish_merge()
        self.unmatched.finish_merge()

    def _retry(self, pending_events: DataFrame) -> None:
        """Apply pending events that now match an impression and remove them from `unmatched`."""
        matched = self._apply(pending_events)
        partitions = self.unmatched.partitions_of(
            pending_events.join(matched, "event_id", "left_semi")
        )
        if partitions:
            still_unmatched = self.unmatched.read(partitions).join(
                matched, "event_id", "left_anti"
            )
            self.unmatched.merge(lambda: (still_unmatched, partitions))

    def _apply(self, events: DataFrame) -> DataFrame:
        """Merge events that match an impression into the log and return the matched events."""
        matched, candidates, unaffected = self._match(events)
        new_events = stored(self.applied.unseen(matched, ["event_id"]))
        days = self.applied.partitions_of(new_events)
        if days:
            # Write the log first, with absolute counts, to keep retries idempotent. If the job fails
            # between the two writes, the events are still new on retry and produce the same rows.
            all_events = self.applied.read(days, new_events).unionByName(new_events)
            is_affected_day = col("day").isin([day for (day,) in days])
            updated_log = unaffected.where(is_affected_day).unionByName(
                _relabel(candidates.where(is_affected_day), all_events)
            )
            self.log.merge(lambda: (updated_log, days), arranged=True)
            self.applied.append(new_events)
        return matched

    def _match(self, events: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return matched events with their impression's day, candidate rows and unaffected rows.

        A Bloom filter splits the log partitions within the attribution window into the few
        candidate rows that may match an event and all other rows. The candidates are materialized
        because they are used for both matching and relabelling.
        """
        day_buckets = (
            events.dropna(subset="ts")
            .select(explode_day_buckets("ts", -self.window))
            .distinct()
        )
        days = self.log.partitions_of(
            self.calendar.read().join(day_buckets, "day_slot")
        )
        event_keys = events.select("event_id", *RESULT_KEY, "kind", "ts")
        candidates, unaffected = split_by_bloom_filter(
            self.log.read(days), event_keys, *RESULT_KEY
        )
        candidates = stored(candidates)
        matched = attribute(
            event_keys, candidates.select(*RESULT_KEY, "day", "ts"), self.window
        )
        return stored(matched.drop("ts", "delay_seconds")), candidates, unaffected


def _relabel(log: DataFrame, events: DataFrame) -> DataFrame:
    """Update labels and counts from each impression's full event history, and rebalance by day."""
    event_totals = events.groupBy(*RESULT_KEY).agg(
        count("*").alias("_events"), bool_or(col("kind") == "booking").alias("_booked")
    )
    labels = {
        "clicked": when(col("_events") > 0, True).otherwise(col("clicked")),
        "booked": when(col("_booked"), True).otherwise(col("booked")),
        "events": coalesce("_events", "events"),
    }
    labelled = (
        log.join(event_totals, RESULT_KEY, "left")
        .withColumns(labels)
        .select(*log.columns)
    )
    return labelled.hint("rebalance", "day")
