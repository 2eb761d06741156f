"""Features that compare each result's price with the others in the same search."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    greatest,
    lit,
    percent_rank,
    struct,
    try_divide,
    when,
)

from clickrank.operators.skew import HotKeys, find_hot_keys, salted_join
from clickrank.operators.windows import (
    running_sum,
    with_group_totals,
    with_running_totals,
)
from clickrank.sources.schema import require_columns

PRICE_FEATURES = ("price_rank", "price_ratio_search")


def with_price_features(rows: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Add `price_rank` and `price_ratio_search`, keeping and counting all rows, even duplicates.

    `price_rank` is the fraction of the search's other rows with a lower price: equal prices tie,
    null sorts lowest, NaN sorts highest, and a single-row search gets 0. `price_ratio_search` is
    the price divided by the search's mean price, or null if the price is null or the mean is 0.
    """
    require_columns(rows, "search_id", "price")
    if hot is None:
        hot = find_hot_keys(rows, "search_id")
    return hot.route(
        rows.drop(*PRICE_FEATURES),
        _price_features_by_window,
        lambda hot_df: _price_features_by_distinct_price(hot_df, hot),
    )


def _price_features_by_window(rows: DataFrame) -> DataFrame:
    # The mean reuses the rank's sort, which also makes the summation order deterministic.
    rank_window = Window.partitionBy("search_id").orderBy(asc_nulls_first("price"))
    search_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    price = col("price").cast("double")
    return rows.withColumns(
        {
            "price_rank": percent_rank().over(rank_window),
            "price_ratio_search": try_divide(price, avg(price).over(search_window)),
        }
    )


def _price_features_by_distinct_price(rows: DataFrame, hot: HotKeys) -> DataFrame:
    """Compute price features for hot searches once per distinct price, then join them back."""
    price = col("price").cast("double")
    count = col("count")
    price_stats_df = with_group_totals(
        rows.groupBy("search_id", "price").count(),
        hot,
        size=F.sum(count),
        priced=F.sum(when(price.isNotNull(), count)),
        price_sum=F.sum(price * count),
    )
    price_stats_df = with_running_totals(
        price_stats_df, hot, [asc_nulls_first("price")], {"cheaper": running_sum(count)}
    )
    # A struct key makes the join null-safe, so null prices match each other.
    join_key = struct("search_id", "price").alias("_level")
    features_df = price_stats_df.select(
        join_key,
        (col("cheaper") / greatest(col("size") - 1, lit(1))).alias("price_rank"),
        try_divide(price, col("price_sum") / col("priced")).alias("price_ratio_search"),
    )
    keyed_df = rows.select("*", join_key)
    return salted_join(keyed_df, features_df, find_hot_keys(keyed_df, "_level")).drop(
        "_level"
    )
