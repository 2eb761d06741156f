"""Attribution of delayed click and booking events to their impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_subtract

from clickrank.operators.pages import RESULT_KEY
from clickrank.operators.skew import find_hot_keys, salted_join
from clickrank.settings import WEEK
from clickrank.sources.schema import require_columns

ATTRIBUTION_SECONDS = WEEK


def outcome_events(events: DataFrame) -> DataFrame:
    """Filter a batch or streaming DataFrame to click and booking events."""
    require_columns(events, "event_id", *RESULT_KEY, "kind", "ts")
    return events.where(col("kind").isin("click", "booking"))


def attribute(
    events: DataFrame, impressions: DataFrame, window: int = ATTRIBUTION_SECONDS
) -> DataFrame:
    """Join events to their impressions, keeping events that occur 0 to `window` seconds later.

    Adds `delay_seconds` and the impression's other columns. A null search id, or a null timestamp
    on either side, never matches. Duplicate impressions each produce a separate match.
    """
    require_columns(events, *RESULT_KEY, "ts")
    require_columns(impressions, *RESULT_KEY, "ts")
    renamed_impressions = impressions.withColumnRenamed("ts", "_shown_ts")
    return (
        salted_join(
            events, renamed_impressions, find_hot_keys(events, *RESULT_KEY), "inner"
        )
        .withColumn("delay_seconds", try_subtract("ts", "_shown_ts"))
        .where(col("delay_seconds").between(0, window))
        .drop("_shown_ts")
    )
