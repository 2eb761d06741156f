"""Item click and booking rates, smoothed so that items with few impressions stay near the prior."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from clickrank.functions.log_fields import outcome_counts
from clickrank.functions.numeric import smoothed_rate, total
from clickrank.operators.pages import Pages
from clickrank.operators.propensity import clip_propensity, with_propensity
from clickrank.operators.skew import HotKeys, find_hot_keys, salted_join
from clickrank.settings import CLIP, PRIORS, Prior, Priors
from clickrank.sources.schema import require_columns

COUNTS = ("impressions", "clicks", "bookings")
ITEM_FEATURES = ("item_ctr", "item_book_rate")


def rates_from_counts(priors: Priors = PRIORS, prefix: str = "") -> dict[str, Column]:
    """Build per-impression `item_ctr` and `item_book_rate` from the columns in `COUNTS`."""
    impressions, clicks, bookings = (prefix + count for count in COUNTS)
    return {
        "item_ctr": smoothed_rate(clicks, impressions, priors.item_ctr),
        "item_book_rate": smoothed_rate(bookings, impressions, priors.item_book_rate),
    }


def item_rates(log: DataFrame, priors: Priors = PRIORS) -> DataFrame:
    """Compute counts and smoothed rates per item from a batch or streaming DataFrame.

    For features, pass the training days only. The rates use raw clicks, so they are subject to
    position bias, and they include each training row's own outcome. Use `debiased_item_rates` to
    correct the bias, or `item_rates_by_day` to avoid the target leakage.
    """
    require_columns(log, "item_id", "clicked", "booked")
    return (
        log.groupBy("item_id")
        .agg(*outcome_counts())
        .withColumns(rates_from_counts(priors))
    )


def catalog_rates(
    log: DataFrame, listings: DataFrame, priors: Priors = PRIORS
) -> DataFrame:
    """Extend `item_rates` to listings with no impressions, which get the priors and `is_cold`."""
    require_columns(listings, "item_id")
    return (
        item_rates(log, priors)
        .join(listings.select("item_id"), "item_id", "full")
        .fillna(0, list(COUNTS))
        .withColumns({**rates_from_counts(priors), "is_cold": col("impressions") == 0})
    )


def with_item_rates(
    rows: DataFrame,
    rates: DataFrame,
    priors: Priors = PRIORS,
    hot: HotKeys | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Add `item_ctr` and `item_book_rate` to every row. Unknown items default to the prior means.

    `spread_by` is passed to `salted_join`.
    """
    require_columns(rows, "item_id")
    require_columns(rates, "item_id", *ITEM_FEATURES)
    if hot is None:
        hot = find_hot_keys(rows, "item_id")
    rate_lookup = rates.select("item_id", *ITEM_FEATURES)
    joined = salted_join(
        rows.drop(*ITEM_FEATURES), rate_lookup, hot, spread_by=spread_by
    )
    return joined.withColumns(
        {
            "item_ctr": coalesce("item_ctr", lit(priors.item_ctr.mean)),
            "item_book_rate": coalesce(
                "item_book_rate", lit(priors.item_book_rate.mean)
            ),
        }
    )


def item_rates_by_day(log: DataFrame, priors: Priors = PRIORS) -> DataFrame:
    """Compute each item's rates as of the start of every day on which it has impressions."""
    require_columns(log, "item_id", "day", "clicked", "booked")
    daily = log.groupBy("item_id", "day").agg(*outcome_counts())
    # Popular items cannot skew this window, because each item has at most one row per day.
    by_day = Window.partitionBy("item_id").orderBy("day")
    preceding = by_day.rowsBetween(Window.unboundedPreceding, -1)
    history = [
        coalesce(F.sum(n).over(preceding), lit(0)).alias(f"earlier_{n}") for n in COUNTS
    ]
    return daily.select("item_id", "day", *history).withColumns(
        rates_from_counts(priors, "earlier_")
    )


def debiased_item_rates(
    log: DataFrame, curve: DataFrame, clip: float = CLIP, prior: Prior = PRIORS.item_ctr
) -> DataFrame:
    """Compute item click rates corrected for position bias.

    `ips_ctr` weights clicks by inverse propensity. `view_ctr` instead scales impressions down to
    expected `views`, which has lower variance for items that were always ranked low.
    """
    require_columns(log, "item_id", "position", "clicked")
    clipped_propensity = clip_propensity("propensity", clip)
    return (
        with_propensity(log.select("item_id", "position", "clicked"), curve)
        .groupBy("item_id")
        .agg(
            F.count("*").alias("impressions"),
            count_if("clicked").alias("clicks"),
            F.sum(clipped_propensity).alias("views"),
            total(when(col("clicked"), 1 / clipped_propensity)).alias(
                "weighted_clicks"
            ),
        )
        .withColumn("ips_ctr", smoothed_rate("weighted_clicks", "impressions", prior))
        .withColumn("view_ctr", smoothed_rate("clicks", "views", prior))
    )


def cascade_attractiveness(log: DataFrame, prior: Prior = PRIORS.item_ctr) -> DataFrame:
    """Estimate item click rates assuming users scan from the top and stop at their first click.

    This is the cascade model (Craswell et al., WSDM 2008). It needs no randomized traffic, which
    makes it a cross-check on `debiased_item_rates`. Rows with a null `clicked` are excluded.
    """
    require_columns(log, "clicked")
    pages = Pages.of(log.where(col("clicked").isNotNull()), "position", "clicked")
    with_first_click = pages.with_totals(
        stop=F.min(when(col("clicked"), col("position")))
    ).rows
    is_examined = col("stop").isNull() | (col("position") <= col("stop"))
    return (
        with_first_click.groupBy("item_id")
        .agg(
            F.count("*").alias("shown"),
            count_if(is_examined).alias("examined"),
            count_if(is_examined & col("clicked")).alias("first_clicks"),
        )
        .withColumn("attractiveness", smoothed_rate("first_clicks", "examined", prior))
    )
