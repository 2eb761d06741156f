"""Candidate generation, relevance grading and slate construction for each search."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc,
    avg,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from clickrank.functions.draws import keyed_uniform
from clickrank.functions.numeric import is_true, nan_as_null
from clickrank.functions.orderings import by_score_missing_last, discounted_gain, gain
from clickrank.functions.reshape import explode_structs, double_array, named_struct
from clickrank.operators.item_rates import with_item_rates
from clickrank.operators.pages import RESULT_KEY, Pages, Results, distinct_searches
from clickrank.operators.skew import (
    join_lookup,
    salted_join,
    scan_hot_keys,
    get_shuffle_partitions,
)
from clickrank.operators.windows import with_ranks
from clickrank.settings import (
    METRIC_DEPTH,
    PAGE_SIZE,
    PRIORS,
    SEED,
    Priors,
    validate_positive,
)
from clickrank.sources.schema import require_columns
from clickrank.sources.scratch import materialize_summary

# Approximate maximum number of searches, and of listings, in one tile of a city's cross join.
TILE_SIDE = 2_000
PAGE_SIZES = (5, 10, 20, 50)


@dataclass(frozen=True)
class Grading:
    """Inclusive relevance rank cutoffs for grade 2 (`best`) and grade 1 (`good`)."""

    best: int = 3
    good: int = 10

    def __post_init__(self) -> None:
        if not 1 <= self.best <= self.good:
            raise ValueError(f"grades need 1 <= best <= good, got {self}")


def generate_candidates(
    searches: DataFrame, listings: DataFrame, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Join each distinct search to every listing in its `city_id`, keeping the columns of both.

    The output grows with searches times listings, so input size is a poor estimate of task load.
    Both sides are therefore hash-bucketed within each city and joined per tile (a pair of buckets).
    A typical city is a single tile; a city that dominates either table is split into many.
    """
    require_columns(searches, "search_id", "city_id")
    require_columns(listings, "item_id", "city_id")
    validate_positive(tile_side=tile_side)
    searches = searches.dropna(subset="city_id")
    listings = listings.dropna(subset="city_id")
    bucket_counts = {key: greatest(f"_{key}_cuts", lit(1)) for key in RESULT_KEY}
    large_cities = materialize_summary(
        searches.select("city_id", "search_id")
        .unionByName(listings.select("city_id", "item_id"), allowMissingColumns=True)
        .groupBy("city_id")
        .agg(
            *[ceil(count(key) / tile_side).alias(f"_{key}_cuts") for key in RESULT_KEY]
        )
        .where(greatest(*bucket_counts.values()) > 1)
    )

    def assign_tiles(df: DataFrame, key: str, other_key: str) -> DataFrame:
        """Bucket each row by `key` and replicate it for every bucket of `other_key`."""
        return join_lookup(df, large_cities, "city_id").select(
            *df.columns,
            pmod(xxhash64(key), bucket_counts[key]).alias(f"_{key}_strip"),
            explode(sequence(lit(0), bucket_counts[other_key] - 1)).alias(
                f"_{other_key}_strip"
            ),
        )

    join_keys = ["city_id", "_search_id_strip", "_item_id_strip"]
    tiled_searches = assign_tiles(
        searches.dropDuplicates(["search_id"]), "search_id", "item_id"
    )
    tiled_listings = assign_tiles(listings, "item_id", "search_id")
    # An explicit partition count stops AQE from coalescing tiles based on their small input size.
    return (
        tiled_searches.repartition(get_shuffle_partitions(tiled_searches), *join_keys)
        .join(tiled_listings, join_keys)
        .drop(*join_keys[1:])
    )


def grade_candidates(
    candidates: Results,
    relevance_col: str = "true_relevance",
    grading: Grading = Grading(),
) -> DataFrame:
    """Add `relevance_rank` and `grade`, both null for unjudged candidates.

    Grade the full candidate pool before selecting a page, so that grades are relative to all
    results that could have been shown.
    """
    return _assign_grades(Pages.of(candidates), grading, relevance_col).rows


def _assign_grades(
    pools: Pages, grading: Grading, relevance_col: str = "true_relevance"
) -> Pages:
    require_columns(pools.rows, relevance_col)
    rank = when(nan_as_null(relevance_col).isNotNull(), col("relevance_rank"))
    grade = (
        when(rank <= grading.best, 2)
        .when(rank <= grading.good, 1)
        .when(rank.isNotNull(), 0)
    )
    ranked = pools.ranked({"relevance_rank": by_score_missing_last(relevance_col)})
    return ranked.with_columns({"relevance_rank": rank, "grade": grade})


def top_k(
    candidates: Results, score_col: str = "prod_score", page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the top `page_size` candidates per search with their `position`, unscored last."""
    validate_positive(page_size=page_size)
    pools = Pages.of(candidates)
    require_columns(pools.rows, score_col)
    ranked = pools.ranked({"position": by_score_missing_last(score_col)})
    return ranked.rows.where(col("position") <= page_size)


def build_slates(
    searches: DataFrame,
    listings: DataFrame,
    candidates: DataFrame,
    page_size: int = PAGE_SIZE,
    seed: int = SEED,
    grading: Grading = Grading(),
) -> DataFrame:
    """Build a graded page per search, ordered by `prod_score` or randomly for explore traffic.

    A search's pool consists of its candidates that are listed in its city. Looking up each
    candidate's city avoids joining every search to all listings in that city.
    """
    validate_positive(page_size=page_size)
    require_columns(listings, "item_id", "city_id")
    require_columns(candidates, *RESULT_KEY, "prod_score", "true_relevance")
    search_attributes = distinct_searches(
        searches, "user_id", "city_id", "day", "ts", "is_explore"
    )
    item_cities = listings.select("item_id", col("city_id").alias("_listed_in"))

    hot_items, hot_searches = scan_hot_keys(candidates, ["item_id"], ["search_id"])
    # A plain equality would become a second join key and cost two more shuffles.
    is_same_city = array_contains(array("_listed_in"), col("city_id"))
    pools = (
        Pages.of(
            salted_join(candidates, item_cities, hot_items, "inner"), hot=hot_searches
        )
        .join(
            search_attributes.withColumn("is_explore", is_true("is_explore")), "inner"
        )
        .where(is_same_city)
    )
    random_order = keyed_uniform("slate", seed, *RESULT_KEY)
    display_order = when(col("is_explore"), random_order).otherwise(col("score_rank"))
    slates = (
        _assign_grades(pools, grading)
        .with_totals(pool_size=count("*"))
        .ranked({"score_rank": by_score_missing_last("prod_score")})
        .ranked({"position": display_order.asc()})
    )
    return slates.rows.where(col("position") <= page_size).drop(
        "_listed_in", "relevance_rank"
    )


def popular_slates(
    listings: DataFrame,
    rates: DataFrame,
    page_size: int = PAGE_SIZE,
    priors: Priors = PRIORS,
) -> DataFrame:
    """Return the top `page_size` listings by `item_ctr` for each city."""
    validate_positive(page_size=page_size)
    require_columns(listings, "item_id", "city_id")
    city_items = listings.select("city_id", "item_id").dropna(subset="city_id")
    order = {"position": [desc("item_ctr"), asc("item_id")]}
    hot_items, hot_cities = scan_hot_keys(city_items, ["item_id"], ["city_id"])
    ranked = with_ranks(
        with_item_rates(city_items, rates, priors, hot_items), hot_cities, order
    )
    return ranked.where(col("position") <= page_size).select(
        "city_id", "position", "item_id", "item_ctr"
    )


def retrieval_quality(
    candidates: Results,
    page_sizes: Sequence[int] = PAGE_SIZES,
    depth: int = METRIC_DEPTH,
    grading: Grading = Grading(),
) -> DataFrame:
    """Evaluate top-k retrieval by `prod_score` at each page size, over searches with judgments.

    `top_recall` is the fraction of grade-2 candidates on the page. `pool_ndcg` is the page's NDCG
    against the ideal ranking of the full pool, and `best_ndcg` is the maximum achievable by
    reranking the page.
    """
    pools = Pages.of(candidates, "prod_score", "true_relevance")
    ranked = pools.ranked({"place": by_score_missing_last("prod_score")})
    graded = _assign_grades(ranked, grading)
    discounts = (1 / math.log2(rank + 1) for rank in range(1, depth + 1))
    cumulative_discounts = double_array(accumulate(discounts, initial=0.0))

    def compute_ideal_dcg(is_included: Column) -> Column:
        """Compute DCG in grade order: a gain of 1 per relevant result, plus 2 more for grade 2."""
        relevant_discount_sum, top_discount_sum = (
            cumulative_discounts[
                least(count_if(is_included & (col("grade") >= min_grade)), lit(depth))
            ]
            for min_grade in (1, 2)
        )
        return relevant_discount_sum + 2 * top_discount_sum

    def compute_metrics(page_size: int) -> Column:
        is_on_page = col("place") <= page_size
        is_top_grade = col("grade") == 2
        pool_idcg = compute_ideal_dcg(lit(True))
        return named_struct(
            top_recall=try_divide(
                count_if(is_on_page & is_top_grade), count_if(is_top_grade)
            ),
            pool_ndcg=try_divide(
                F.sum(discounted_gain(gain(), "place", min(page_size, depth))),
                pool_idcg,
            ),
            best_ndcg=try_divide(compute_ideal_dcg(is_on_page), pool_idcg),
        ).alias(f"page_{page_size}")

    def average_metrics(page_size: int) -> Column:
        metrics = col(f"page_{page_size}")
        averages = {
            name: avg(metrics[name])
            for name in ("top_recall", "pool_ndcg", "best_ndcg")
        }
        return named_struct(
            page_size=page_size, searches=count(metrics.top_recall), **averages
        )

    search_metrics = graded.rows.groupBy("search_id").agg(
        *map(compute_metrics, page_sizes)
    )
    return search_metrics.agg(explode_structs(map(average_metrics, page_sizes)))
