"""Derived log columns shared across jobs."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    pmod,
    sequence,
    transform,
    trim,
    unix_seconds,
    when,
)

from clickrank.functions.numeric import floor_div
from clickrank.settings import DAY

NUM_DAY_BUCKETS = 1_024


def traffic_type() -> Column:
    """Return 'explore' for randomized pages, or 'ranked' if `is_explore` is false or null."""
    return when(col("is_explore"), "explore").otherwise("ranked")


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a manually entered label."""
    return lower(trim(text))


def seconds_since(origin: datetime, timestamp: Column | str) -> Column:
    """Return whole seconds from `origin` to `timestamp`, regardless of the session time zone."""
    if origin.tzinfo is None:
        raise ValueError(f"the origin needs a time zone, got {origin}")
    return unix_seconds(timestamp) - int(origin.timestamp())


def outcome_counts() -> list[Column]:
    """Return `impressions`, `clicks` and `bookings` aggregates. Null outcomes count as false."""
    return [
        count("*").alias("impressions"),
        count_if("clicked").alias("clicks"),
        count_if("booked").alias("bookings"),
    ]


def day_bucket(seconds: Column | str) -> Column:
    """Return the day bucket of a time, for use as a partition key. Null maps to 0.

    Days wrap modulo `NUM_DAY_BUCKETS`, which bounds the partition count even with outlier times.
    """
    day = coalesce(floor_div(seconds, DAY), lit(0))
    return pmod(day, lit(NUM_DAY_BUCKETS)).cast("int").alias("day_slot")


def explode_day_buckets(seconds: str, span_seconds: int) -> Column:
    """Generate a row per `day_slot` that may fall within `span_seconds` (backward if negative)."""
    days = min(math.ceil(abs(span_seconds) / DAY), NUM_DAY_BUCKETS - 1)
    offsets = sequence(lit(0), lit(days if span_seconds > 0 else -days))
    buckets = transform(
        offsets, lambda offset: pmod(day_bucket(seconds) + offset, lit(NUM_DAY_BUCKETS))
    )
    return explode(buckets).alias("day_slot")
