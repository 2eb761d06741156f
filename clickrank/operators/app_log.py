"""Operators for the mobile app log: one row per page upload, with string keys and nested results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    nullif,
    posexplode_outer,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from clickrank.errors import SchemaError
from clickrank.functions.log_fields import seconds_since, normalize_label
from clickrank.functions.numeric import floor_div, is_true
from clickrank.functions.reshape import alias_columns
from clickrank.operators.history import with_history_as_of
from clickrank.settings import DAY, LOG_ORIGIN, PRIORS, Prior
from clickrank.sources.schema import require_columns
from clickrank.sources.scratch import stored
from clickrank.sources.tables import latest_per_key


def validate_entry_schema(uploads: DataFrame, *fields: str) -> None:
    """Check that `results` is an array of structs with the given fields."""
    require_columns(uploads, "results")
    entry_type = uploads.schema["results"].dataType.elementType
    if not isinstance(entry_type, StructType):
        raise SchemaError(
            f"column 'results' must hold structs, not {entry_type.simpleString()}"
        )
    require_columns(entry_type, *fields)


def get_latest_pages(uploads: DataFrame) -> DataFrame:
    """Deduplicate uploads, keeping the highest revision of each page."""
    require_columns(uploads, "page_key", "revision")
    return latest_per_key(uploads, ["page_key"], "revision")


def page_outcomes() -> dict[str, Column]:
    """Return expressions that count a page's `impressions`, `clicks` and `bookings`.

    Null entries and null arrays count as 0.
    """
    predicates = {
        "impressions": lambda entry: entry.isNotNull(),
        "clicks": lambda entry: entry.tapped,
        "bookings": lambda entry: entry.reserved,
    }
    return {
        name: coalesce(array_size(F.filter("results", predicate)), lit(0)).cast("long")
        for name, predicate in predicates.items()
    }


def _visitor_or_null() -> Column:
    return nullif(col("visitor"), lit(""))


def flatten_pages(uploads: DataFrame, origin: datetime = LOG_ORIGIN) -> DataFrame:
    """Explode each page's latest revision into impressions, with a `reason` on invalid rows.

    A page that fails page-level validation yields a single row with a null position. Positions come
    from the original array, so entries after a rejected one keep the position the user saw.
    """
    require_columns(
        uploads,
        "page_key",
        "revision",
        "visitor",
        "market",
        "shown_at",
        "arm",
        "results",
    )
    validate_entry_schema(uploads, "listing", "cents", "tapped", "reserved")
    ts = seconds_since(origin, "shown_at")
    page_reject_reason = (
        when(ts.isNull(), "no_time")
        .when(ts < 0, "before_origin")
        .when(coalesce(array_size("results"), lit(0)) == 0, "no_results")
    )
    pages = get_latest_pages(uploads).select(
        "page_key",
        _visitor_or_null().alias("user_key"),
        col("market").alias("city_id"),
        floor_div(ts, DAY).cast("int").alias("day"),
        ts.alias("ts"),
        is_true(normalize_label("arm") == "explore").alias("is_explore"),
        page_reject_reason.alias("page_fault"),
        when(page_reject_reason.isNull(), col("results")).alias("results"),
    )
    entries = pages.select("*", posexplode_outer("results").alias("place", "entry"))
    # The window covers entries from a single upload row, which are already in the same partition.
    entry = col("entry")
    occurrence = row_number().over(
        Window.partitionBy("page_key", entry.listing).orderBy("place")
    )
    entry_reject_reason = (
        when(entry.isNull(), "null_entry")
        .when(entry.listing.isNull(), "no_listing")
        .when(occurrence > 1, "repeated_listing")
    )
    return entries.select(
        col("page_key").alias("search_key"),
        (col("place") + 1).alias("position"),
        entry.listing.alias("item_key"),
        "user_key",
        "city_id",
        "day",
        "ts",
        "is_explore",
        (entry.cents / 100).alias("price"),
        entry.tapped.alias("clicked"),
        entry.reserved.alias("booked"),
        coalesce("page_fault", entry_reject_reason).alias("reason"),
    )


def visitor_history(
    uploads: DataFrame, prior: Prior = PRIORS.user_prior_ctr
) -> DataFrame:
    """Return the visitor's earlier impressions, clicks and CTR for each page's latest revision.

    Timestamps are compared at microsecond precision.
    """
    require_columns(uploads, "page_key", "revision", "visitor", "shown_at", "results")
    validate_entry_schema(uploads, "tapped")
    count_cols = {name: page_outcomes()[name] for name in ("impressions", "clicks")}
    key_cols = {"user_id": _visitor_or_null(), "ts": col("shown_at")}
    # Reduce arrays to counts before the shuffle. Materialize the result, as it is read three times.
    pages = stored(
        get_latest_pages(
            uploads.select(
                "page_key", "revision", *alias_columns(key_cols | count_cols)
            )
        )
    )
    return with_history_as_of(pages, pages, prior).select(
        "page_key", "earlier_impressions", "earlier_clicks", "user_prior_ctr"
    )
