"""Label-free metrics for the impact of switching rankers."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from clickrank.functions.numeric import floor_div, total
from clickrank.functions.reshape import explode_structs, named_struct
from clickrank.operators.pages import Pages, Results, rank_column_name
from clickrank.operators.swaps import ranks_and_inversions
from clickrank.settings import METRIC_DEPTH, validate_positive


def ranker_agreement(
    results: Results, scores: Sequence[str], depth: int = METRIC_DEPTH
) -> DataFrame:
    """Compute mean Kendall's tau and mean top-`depth` overlap for each pair of scores.

    Searches with a single result are excluded.
    """
    if len(set(scores)) < 2:
        raise ValueError("agreement takes at least two score columns")
    score_pairs = {
        f"swaps_{i}": pair
        for i, pair in enumerate(combinations(sorted(set(scores)), 2))
    }
    page_size = col("size")

    # Each row contributes its share of the per-search metrics, so one global aggregation is enough.
    def aggregate_agreement(inversions_col: str) -> Column:
        rank_a, rank_b = (
            col(rank_column_name(score)) for score in score_pairs[inversions_col]
        )
        search_count = count_if(rank_a == 1)
        overlap = when(
            (rank_a <= depth) & (rank_b <= depth), 1 / least(page_size, lit(depth))
        )
        inversion_rate_sum = F.sum(
            col(inversions_col) / (page_size * (page_size - 1.0) / 2)
        )
        return named_struct(
            ordering_a=score_pairs[inversions_col][0],
            ordering_b=score_pairs[inversions_col][1],
            searches=search_count,
            mean_tau=1 - 2 * try_divide(inversion_rate_sum, search_count),
            mean_overlap=try_divide(total(overlap), search_count),
        )

    return ranks_and_inversions(Pages.of(results, *scores), score_pairs).agg(
        explode_structs(map(aggregate_agreement, score_pairs))
    )


def exposure_concentration(
    results: Results, scores: Sequence[str], slots: int = 3
) -> DataFrame:
    """Measure how unevenly each score distributes the top `slots` positions across shown items.

    Returns the Gini coefficient of item exposure and the top decile's share of exposure.
    """
    validate_positive(slots=slots)
    ranked = Pages.of(results, *scores).ranked_by(scores).rows
    exposures = ranked.groupBy("item_id").agg(
        explode_structs(
            named_struct(
                ordering=score, exposure=count_if(col(rank_column_name(score)) <= slots)
            )
            for score in scores
        )
    )
    # Exposures that sum to n take at most sqrt(2n) + 1 distinct values, so this window is small.
    histogram = exposures.groupBy("ordering", "exposure").agg(count("*").alias("items"))
    ordering_window = Window.partitionBy("ordering")
    items = col("items")
    exposure = col("exposure").cast("double")
    cumulative_histogram = histogram.withColumns(
        {
            "above": F.sum(items).over(ordering_window.orderBy(desc("exposure")))
            - items,
            "everyone": F.sum(items).over(ordering_window),
        }
    )
    items_above = col("above")
    items_below = col("everyone") - items_above - items
    decile_size = floor_div(col("everyone") + 9, 10)
    top_decile_items = greatest(least(items, decile_size - items_above), lit(0))
    total_exposure = F.sum(exposure * items)
    return cumulative_histogram.groupBy("ordering").agg(
        F.sum(items).alias("item_count"),
        total(when(exposure > 0, items)).alias("exposed_items"),
        (
            F.sum(exposure * items * (items_below - items_above))
            / (F.sum(items) * total_exposure)
        ).alias("gini"),
        (F.sum(exposure * top_decile_items) / total_exposure).alias("top_decile_share"),
    )
