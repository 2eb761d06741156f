"""Position bias estimation and inverse propensity scoring (IPS) weights.

On randomized pages, expected relevance is the same at every position, so differences in
click-through rate (CTR) come from position bias alone. The CTR relative to position 1 is the
propensity: the probability that a position is examined. Weighting a click by its inverse removes
the bias in expectation (Joachims, Swaminathan and Schnabel, WSDM 2017).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from clickrank.errors import NotEnoughData
from clickrank.functions.log_fields import normalize_label
from clickrank.operators.pages import distinct_searches
from clickrank.operators.skew import find_hot_keys, join_lookup, salted_join
from clickrank.settings import CLIP, validate_clip
from clickrank.sources.schema import BOOLEAN, require_columns
from clickrank.sources.scratch import materialize_summary

DEVICES = ("phone", "desktop", "tablet")


def explore_traffic(log: DataFrame) -> DataFrame:
    """Filter the log to pages known to have been shown in random order."""
    require_columns(log, "is_explore")
    return log.where("is_explore")


def explore_ctr_by_position(log: DataFrame, *segment_cols: str) -> DataFrame:
    """Return `impressions` and `ctr` per position for randomized traffic, in batch or streaming.

    Rows with a null `clicked` count as impressions but are excluded from the CTR.
    """
    require_columns(log, "is_explore", "position", "clicked")
    return (
        explore_traffic(log)
        .groupBy(*segment_cols, "position")
        .agg(
            count("*").alias("impressions"),
            avg(col("clicked").cast("int")).alias("ctr"),
        )
    )


def propensity_from_ctr(ctr: Column, top_ctr: Column) -> Column:
    """Return min(ctr / top_ctr, 1): 1 for a null `ctr`, and null unless `top_ctr` is positive."""
    return when(top_ctr > 0, least(try_divide(ctr, top_ctr), lit(1.0)))


def value_at_top_position(per_position_df: DataFrame, column: str) -> Column:
    """Return `column` at position 1, or null if absent. Expects one row per position."""
    return per_position_df.where(col("position") == 1).select(column).scalar()


def position_propensity(log: DataFrame) -> DataFrame:
    """Estimate the propensity curve: `position`, `impressions`, `ctr` and `propensity`.

    Pass the training days only. The curve is neither smoothed nor forced to be monotonic, and a
    position without clicks gets 0. It is computed eagerly to fail fast on insufficient data.
    """
    ctr_df = materialize_summary(explore_ctr_by_position(log).orderBy("position"))
    top_row = ctr_df.where(col("position") == 1).first()
    if top_row is None or not top_row.ctr:
        missing_data = (
            "explore traffic at all"
            if ctr_df.isEmpty()
            else "explore click at position 1"
        )
        raise NotEnoughData(
            f"cannot estimate position bias: the training days have no {missing_data}"
        )
    return ctr_df.withColumn(
        "propensity", propensity_from_ctr(col("ctr"), lit(top_row.ctr))
    )


def propensity_by_segment(log: DataFrame, segment_col: str) -> DataFrame:
    """Estimate a propensity curve for each value of the non-null column `segment_col`.

    The propensity is null for segments with no clicks at position 1.
    """
    ctr_df = materialize_summary(explore_ctr_by_position(log, segment_col))
    top_ctr_df = ctr_df.where(col("position") == 1).select(
        segment_col, col("ctr").alias("_top")
    )
    propensity = propensity_from_ctr(col("ctr"), col("_top"))
    return (
        join_lookup(ctr_df, top_ctr_df, segment_col)
        .withColumn("propensity", propensity)
        .drop("_top")
    )


def propensity_by_device(
    log: DataFrame, searches_df: DataFrame, devices: Sequence[str] = DEVICES
) -> DataFrame:
    """Estimate a propensity curve per device, grouping unlisted and unknown ones as 'other'."""
    require_columns(log, "search_id", "is_explore", "position", "clicked")
    explore_df = explore_traffic(log).select(
        "search_id", "is_explore", "position", "clicked"
    )
    hot = find_hot_keys(explore_df, "search_id")
    joined_df = salted_join(explore_df, distinct_searches(searches_df, "device"), hot)
    device = when(
        normalize_label("device").isin(*devices), normalize_label("device")
    ).otherwise("other")
    return propensity_by_segment(joined_df.withColumn("device", device), "device")


def with_propensity(
    df: DataFrame, curve_df: DataFrame, name: str = "propensity"
) -> DataFrame:
    """Add the propensity of each row's position, defaulting to 1 for positions not in the curve."""
    require_columns(df, "position")
    require_columns(curve_df, "position", "propensity")
    lookup_df = curve_df.select("position", col("propensity").alias(name))
    return join_lookup(df.drop(name), lookup_df, "position").withColumn(
        name, coalesce(name, lit(1.0))
    )


def clip_propensity(propensity: Column | str, clip: float) -> Column:
    """Clip the propensity to a minimum of `clip`, trading a small bias for bounded weights."""
    validate_clip(clip)
    return greatest(propensity, lit(float(clip)))


def with_ips_weights(
    log: DataFrame,
    curve_df: DataFrame,
    clip: float = CLIP,
    outcome: str = "clicked",
    name: str = "ips_weight",
) -> DataFrame:
    """Add an IPS weight: 1 / max(propensity, clip) where `outcome` is true, and 1 otherwise.

    Only positives are reweighted, as the log cannot distinguish rejected results from unseen ones.
    """
    validate_clip(clip)
    require_columns(log, "position", **{outcome: BOOLEAN})
    weight = when(col(outcome), 1 / clip_propensity("_propensity", clip)).otherwise(1.0)
    return (
        with_propensity(log, curve_df, "_propensity")
        .withColumn(name, weight)
        .drop("_propensity")
    )
