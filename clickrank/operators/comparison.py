"""NDCG comparisons between rankers: significance tests, segment breakdowns and parameter sweeps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from clickrank.functions.numeric import smoothed_rate
from clickrank.functions.reshape import explode_structs, named_struct
from clickrank.operators.metrics import search_metrics
from clickrank.operators.pages import RESULT_KEY, Pages, Results, distinct_searches
from clickrank.operators.skew import salted_join, scan_hot_keys
from clickrank.operators.split import held_out_days, training_days
from clickrank.settings import DEFAULTS, METRIC_DEPTH, Prior
from clickrank.sources.schema import require_columns

POPULARITY_WINDOWS = (1, 7, 24)
POPULARITY_PRIORS = (Prior(1, 20), Prior(2, 40), Prior(10, 200))

# Differences and standard errors below these thresholds are floating-point noise.
_MIN_GAIN = 1e-9
_MIN_STANDARD_ERROR = 1e-12


def paired_t_test(
    results: Results,
    baseline: str,
    challengers: Sequence[str],
    depth: int = METRIC_DEPTH,
) -> DataFrame:
    """Run a paired t-test of each challenger's per-search NDCG against the baseline's.

    Pairing removes the large variance between searches, so it detects far smaller gains than
    an unpaired comparison of means.
    """

    def build_test_stats(challenger: str) -> Column:
        gain = col(challenger).ndcg - col(baseline).ndcg
        std_error = try_divide(stddev_samp(gain), sqrt(count(gain)))
        return named_struct(
            ordering=challenger,
            searches=count(gain),
            wins=count_if(gain > _MIN_GAIN),
            losses=count_if(gain < -_MIN_GAIN),
            mean_gain=avg(gain),
            std_error=std_error,
            t_value=when(std_error >= _MIN_STANDARD_ERROR, avg(gain) / std_error),
        )

    per_search = search_metrics(results, [baseline, *challengers], depth)
    return per_search.agg(explode_structs(map(build_test_stats, challengers)))


def ndcg_by_segment(
    results: Results,
    searches: DataFrame,
    scores: Mapping[str, str],
    depth: int = METRIC_DEPTH,
) -> DataFrame:
    """Compute mean NDCG overall and by city, day and traffic type.

    `scores` maps output column names to score columns. Segments come from the searches table.
    Null values and missing searches are grouped under 'unknown'.
    """
    is_explore = col("is_explore")
    dimensions = {
        "city": col("city_id"),
        "day": col("day"),
        "traffic": when(is_explore, "explore").when(~is_explore, "ranked"),
        "all": lit("all"),
    }
    segments = explode_structs(
        named_struct(
            dimension=name, segment=coalesce(value.cast("string"), lit("unknown"))
        )
        for name, value in dimensions.items()
    )
    search_attributes = distinct_searches(searches, "city_id", "day", "is_explore")
    return (
        search_metrics(results, list(scores.values()), depth)
        .where(col("idcg") > 0)
        .select(
            "search_id",
            *[col(score).ndcg.alias(name) for name, score in scores.items()],
        )
        .join(search_attributes, "search_id", "left")
        .select(segments, *scores)
        .groupBy("dimension", "segment")
        .agg(count("*").alias("searches"), *[avg(name).alias(name) for name in scores])
    )


def popularity_sweep(
    log: DataFrame,
    cutoff: int = DEFAULTS.cutoff,
    windows: Sequence[int] = POPULARITY_WINDOWS,
    priors: Sequence[Prior] = POPULARITY_PRIORS,
) -> DataFrame:
    """Compute held-out NDCG@10 of ranking by item CTR for each lookback window and prior.

    All combinations share one aggregation of the training days, one join and one shuffle by search.
    """
    require_columns(log, *RESULT_KEY, "day", "clicked", "grade")
    in_window = {days: col("day") >= cutoff - days for days in windows}
    clicked = col("clicked")
    item_counts = (
        training_days(log, cutoff)
        .where(in_window[max(windows)])
        .groupBy("item_id")
        .agg(
            *[count_if(in_window[days]).alias(f"shown_{days}") for days in windows],
            *[
                count_if(in_window[days] & clicked).alias(f"clicks_{days}")
                for days in windows
            ],
        )
    )
    held_out = held_out_days(log, cutoff).select(*RESULT_KEY, "grade")
    hot_items, hot_searches = scan_hot_keys(held_out, ["item_id"], ["search_id"])
    # Each combination needs its own sort, and a task holds all of them in memory at once.
    hot_searches = hot_searches.weighing(max(1, len(windows) * len(priors) / 3))
    pages = Pages.of(salted_join(held_out, item_counts, hot_items), hot=hot_searches)

    param_grid = {
        f"score_{days}_{prior_index}": (days, prior)
        for days in windows
        for prior_index, prior in enumerate(priors)
    }
    scored = pages.with_columns(
        {
            score: smoothed_rate(f"clicks_{days}", f"shown_{days}", prior)
            for score, (days, prior) in param_grid.items()
        }
    )
    return search_metrics(scored, list(param_grid)).agg(
        explode_structs(
            named_struct(
                window_days=days,
                prior_impressions=int(prior.impressions),
                searches=count(col(score).ndcg),
                ndcg_at_10=avg(col(score).ndcg),
            )
            for score, (days, prior) in param_grid.items()
        )
    )
