"""Jobs that ingest raw logs into clean tables partitioned by day.

Each job maintains two tables under `output`: `log` for valid rows, and `quarantine` for rejected
rows and their rejection reasons.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, first, lit, when

from clickrank.functions.numeric import floor_div, valid_price
from clickrank.operators.app_log import flatten_pages
from clickrank.operators.pages import RESULT_KEY, deduplicate_by_day
from clickrank.settings import DAY, LOG_ORIGIN, TOP_GRADE
from clickrank.sources.schema import map_roles, require_columns
from clickrank.sources.scratch import scratch_scope, stored
from clickrank.sources.tables import Table

# Maps the standard ID columns to an imported app log's string keys, for `read_table`.
APP_LOG_ROLES = {
    "search_id": "search_key",
    "item_id": "item_key",
    "user_id": "user_key",
}


class LoadResult(NamedTuple):
    """The contents of the log and quarantine tables after a load."""

    log: DataFrame
    quarantine: DataFrame


def impression_rejection_reason() -> Column:
    """Return the reason for an impression's first validation failure, or null if it is valid."""
    ts = col("ts")
    return (
        when(col("position") < 1, "bad_position")
        .when(ts.isNull() | (floor_div(ts, DAY) != col("day")), "bad_time")
        .when(valid_price().isNull(), "bad_price")
        .when(col("clicked").isNull(), "no_label")
        .when(col("booked") & ~col("clicked"), "booked_without_click")
        .when(~col("grade").between(0, TOP_GRADE), "bad_grade")
    )


def load_impressions(raw: DataFrame, output: str) -> LoadResult:
    """Validate, deduplicate and write impressions, counting dropped duplicates in `copies`.

    Only the day partitions present in `raw` are overwritten, in both tables.
    """
    require_columns(
        raw, *RESULT_KEY, "day", "ts", "position", "price", "clicked", "booked", "grade"
    )
    log = Table(raw.sparkSession, f"{output}/log", ["day"])
    quarantine = Table(raw.sparkSession, f"{output}/quarantine", ["day"])
    days = log.partitions_of(raw)

    def deduplicate(df: DataFrame, keys: list[str]) -> DataFrame:
        value_cols = [name for name in df.columns if name not in [*keys, "copies"]]
        duplicate_count = (count("*") - 1).alias("copies")
        deduplicated = df.groupBy(*keys).agg(
            *[first(name).alias(name) for name in value_cols], duplicate_count
        )
        return deduplicated.select(*dict.fromkeys([*df.columns, "copies"]))

    # Duplicates share a rejection reason, so validating first shuffles each row only once.
    rejection_reason = impression_rejection_reason()
    accepted = deduplicate_by_day(raw.where(rejection_reason.isNull()), deduplicate)
    rejected = deduplicate(
        raw.where(rejection_reason.isNotNull()), RESULT_KEY
    ).withColumn("reason", rejection_reason)
    quarantine.overwrite(rejected, days)
    log.overwrite(accepted, days, arranged=True)
    return LoadResult(log.read(like=accepted), quarantine.read(like=rejected))


def load_report(load_result: LoadResult) -> DataFrame:
    """Summarize the `load_impressions` tables by day and outcome ('accepted' or rejection reason)."""
    return (
        load_result.log.withColumn("reason", lit("accepted"))
        .unionByName(load_result.quarantine)
        .groupBy("day", col("reason").alias("outcome"))
        .agg(
            count("*").alias("impressions"),
            count_distinct("search_id").alias("searches"),
            count_if("clicked").alias("clicks"),
            F.sum("copies").alias("copies"),
        )
    )


def import_app_log(
    uploads: DataFrame,
    output: str,
    roles: Mapping[str, str] | None = None,
    origin: datetime = LOG_ORIGIN,
) -> LoadResult:
    """Flatten the app's pages into impressions and write them, overwriting any previous import.

    `roles` maps the columns that `flatten_pages` expects to the source column names.
    """
    spark = uploads.sparkSession
    log = Table(spark, f"{output}/log", ["day"])
    quarantine = Table(spark, f"{output}/quarantine")
    with scratch_scope(spark):
        impressions = stored(flatten_pages(map_roles(uploads, roles or {}), origin))
        accepted = impressions.where(col("reason").isNull()).drop("reason")
        quarantine.overwrite(impressions.where(col("reason").isNotNull()))
        log.overwrite(accepted)
    return LoadResult(log.read(like=accepted), quarantine.read())
