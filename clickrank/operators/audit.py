"""Data quality reports that check a log against the assumptions of the other jobs."""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    sqrt,
    try_divide,
    when,
)

from clickrank.functions.log_fields import traffic_type
from clickrank.functions.numeric import is_true, total, valid_price
from clickrank.functions.reshape import alias_columns
from clickrank.operators.history import USER_TIME_KEY, has_user_and_time
from clickrank.operators.pages import RESULT_KEY, distinct_searches
from clickrank.operators.skew import find_hot_keys
from clickrank.settings import DEFAULTS, EXPLORE_SHARE, PAGE_SIZE
from clickrank.sources.schema import require_columns

# Columns that should be constant within a page.
PAGE_HEADER_COLUMNS = ("user_id", "city_id", "day", "ts", "is_explore")


def find_invalid_pages(
    log: DataFrame, searches: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the pages that fail validation, with one flag per check. Empty for a valid log."""
    columns = [*RESULT_KEY, *PAGE_HEADER_COLUMNS, "position", "clicked", "booked"]
    require_columns(log, *columns)
    known_searches = distinct_searches(searches).withColumn("_known", lit(True))

    def has_mixed_values(column: str) -> Column:
        partly_null = count(column).between(1, count("*") - 1)
        return partly_null | is_true(F.min(column) != F.max(column))

    result_count = count("*")
    has_valid_range = (F.min("position") == 1) & (F.max("position") == result_count)
    flags = {
        "has_copies": F.max("count") > 1,
        "bad_positions": ~(
            has_valid_range & (count_distinct("position") == result_count)
        ),
        "over_page_size": result_count > page_size,
        "mixed_header": reduce(or_, map(has_mixed_values, PAGE_HEADER_COLUMNS)),
        "booked_without_click": bool_or(is_true("booked") & ~is_true("clicked")),
    }
    # Counting distinct positions keeps a copy of all of a page's aggregation buffers for each row.
    return (
        find_hot_keys(log, "search_id")
        .weighing(2)
        .cluster(log)
        .groupBy(*columns)
        .count()
        .groupBy("search_id")
        .agg(result_count.alias("results"), *alias_columns(flags))
        .join(known_searches, "search_id", "left")
        .withColumn("unknown_search", col("_known").isNull())
        .drop("_known")
        .where(reduce(or_, map(col, [*flags, "unknown_search"])))
    )


def explore_share_by_day(
    searches: DataFrame, log: DataFrame, target: float = EXPLORE_SHARE
) -> DataFrame:
    """Compute the daily share of randomized searches and count flag conflicts with the log.

    `z` is the share's distance from `target` in standard errors.
    """
    require_columns(log, "search_id", "is_explore")
    if not 0 < target < 1:
        raise ValueError(f"target must lie in (0, 1), got {target}")
    is_explore = is_true("is_explore")
    logged_flags = log.groupBy("search_id").agg(
        bool_or(is_explore).alias("logged_explore"),
        bool_or(~is_explore).alias("logged_ranked"),
    )
    has_conflict = when(is_explore, col("logged_ranked")).otherwise(
        col("logged_explore")
    )
    share = count_if(is_explore) / count("*")
    return (
        distinct_searches(searches, "day", "is_explore")
        .join(logged_flags, "search_id", "left")
        .groupBy("day")
        .agg(
            count("*").alias("searches"),
            count_if(is_explore).alias("explore_searches"),
            count_if(col("is_explore").isNull()).alias("unflagged"),
            share.alias("explore_share"),
            (
                (share - target) * sqrt(count("*")) / math.sqrt(target * (1 - target))
            ).alias("z"),
            count("logged_explore").alias("logged_searches"),
            count_if(has_conflict).alias("flag_conflicts"),
        )
    )


def funnel_by_city(searches: DataFrame, log: DataFrame) -> DataFrame:
    """Compute the search, click and booking funnel and booked value by city and traffic type.

    The gap in `value_per_page` between ranked and explore traffic is the cost of randomization.
    """
    require_columns(log, *RESULT_KEY, "price", "clicked", "booked")
    booked = col("booked")
    # Only bookings need deduplicating by item. A page's other rows collapse into one group.
    outcomes = (
        log.groupBy("search_id", when(booked, col("item_id")).alias("booked_item"))
        .agg(
            bool_or("clicked").alias("clicked"),
            F.max(when(booked, valid_price())).alias("value"),
        )
        .groupBy("search_id")
        .agg(
            bool_or("clicked").alias("clicked"),
            count("booked_item").alias("bookings"),
            F.sum("value").alias("value"),
        )
    )
    return (
        distinct_searches(searches, "city_id", "is_explore")
        .join(outcomes, "search_id", "left")
        .groupBy("city_id", traffic_type().alias("traffic"))
        .agg(
            count("*").alias("searches"),
            count("bookings").alias("shown"),
            count_if("clicked").alias("with_click"),
            count_if(col("bookings") > 0).alias("with_booking"),
            total("value").alias("booked_value"),
        )
        .withColumn("value_per_page", try_divide("booked_value", "shown"))
    )


def cold_start_by_day(log: DataFrame, cutoff: int = DEFAULTS.cutoff) -> DataFrame:
    """Count each holdout day's cold-start traffic, which has no history and falls back on priors."""
    require_columns(log, "item_id", "day", *USER_TIME_KEY, "clicked")
    holdout_day = when(col("day") >= cutoff, col("day")).alias("day")

    # Training days all map to null, so an item has one row per holdout day plus one for training.
    is_cold = bool_and(col("day").isNotNull()).over(Window.partitionBy("item_id"))
    item_stats = (
        log.groupBy("item_id", holdout_day)
        .agg(count("*").alias("shown"), count_if("clicked").alias("clicked"))
        .withColumn("cold", is_cold.cast("long"))
        .groupBy("day")
        .agg(
            F.sum("shown").alias("impressions"),
            F.sum("clicked").alias("clicks"),
            F.sum("cold").alias("cold_items"),
            F.sum(col("cold") * col("shown")).alias("cold_item_impressions"),
            F.sum(col("cold") * col("clicked")).alias("cold_item_clicks"),
        )
    )

    first_seen = log.groupBy("user_id").agg(
        F.min("ts").alias("ts"), lit(True).alias("debut")
    )
    user_stats = (
        log.where(col("day") >= cutoff)
        .groupBy(*USER_TIME_KEY, "day")
        .count()
        .join(first_seen, USER_TIME_KEY, "left")
        .groupBy("day")
        .agg(
            total(when(~has_user_and_time(), col("count"))).alias(
                "anonymous_impressions"
            ),
            total(when(col("debut"), col("count"))).alias("new_user_impressions"),
        )
    )
    return item_stats.join(user_stats, "day")
