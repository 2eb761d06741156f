"""Time-based train/eval split. Filters are plain comparisons to allow pruning of day partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from clickrank.settings import DEFAULTS
from clickrank.sources.schema import require_columns


def training_days(log: DataFrame, cutoff: int = DEFAULTS.cutoff) -> DataFrame:
    """Return the rows before the cutoff day."""
    require_columns(log, "day")
    return log.where(col("day") < cutoff)


def held_out_days(log: DataFrame, cutoff: int = DEFAULTS.cutoff) -> DataFrame:
    """Return the rows on or after the cutoff day."""
    require_columns(log, "day")
    return log.where(col("day") >= cutoff)


def split_name(cutoff: int = DEFAULTS.cutoff) -> Column:
    """Label rows 'train' before the cutoff day and 'eval' otherwise."""
    return when(col("day") < cutoff, "train").otherwise("eval")


def split_sizes(log: DataFrame, cutoff: int = DEFAULTS.cutoff) -> DataFrame:
    """Return the impression, click and distinct search counts and the day range of each split."""
    require_columns(log, "day", "search_id", "clicked")
    return log.groupBy(split_name(cutoff).alias("split")).agg(
        count("*").alias("impressions"),
        count_if("clicked").alias("clicks"),
        count_distinct("search_id").alias("searches"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
