"""Click-based ranking metrics for evaluation without relevance judgments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, when

from clickrank.functions.numeric import nan_as_null, total
from clickrank.functions.orderings import discounted_gain
from clickrank.functions.reshape import explode_structs, named_struct
from clickrank.operators.pages import Pages, Results, rank_column_name
from clickrank.operators.propensity import with_ips_weights
from clickrank.operators.skew import HotKeys, uniform_hot_keys
from clickrank.operators.windows import (
    running_sum,
    with_group_totals,
    with_running_totals,
)
from clickrank.settings import CLIP, METRIC_DEPTH


def counterfactual_click_value(
    results: Results,
    scores: Sequence[str],
    curve: DataFrame,
    clip: float = CLIP,
    depth: int = METRIC_DEPTH,
) -> DataFrame:
    """Measure how high each score column would have ranked the clicked results.

    `naive_dcg` uses unweighted clicks, so it is biased towards the logging ranker.
    `ips_dcg` and `ips_click_rank` weight clicks by the inverse propensity of their logged position.
    """
    ranked = Pages.of(results, "position", "clicked", *scores).ranked_by(scores).rows
    click = when(col("clicked"), 1.0)
    weight = click * col("ips_weight")

    def build_metrics(score: str) -> Column:
        rank = col(rank_column_name(score))
        search_count = count_if(rank == 1)
        return named_struct(
            ordering=score,
            searches=search_count,
            naive_dcg=try_divide(
                total(discounted_gain(click, rank, depth)), search_count
            ),
            ips_dcg=try_divide(
                total(discounted_gain(weight, rank, depth)), search_count
            ),
            ips_click_rank=F.sum(weight * rank) / F.sum(weight),
        )

    return with_ips_weights(ranked, curve, clip).agg(
        explode_structs(map(build_metrics, scores))
    )


def explore_replay(explore_results: Results, scores: Sequence[str]) -> DataFrame:
    """Estimate each score's CTR by replay, using rows where its rank equals the logged position.

    Pass randomized pages only. Replay needs no bias model (Li et al., WSDM 2011), but uses only
    about one row per page. `random_ctr` is the baseline CTR over all rows.
    """
    ranked = (
        Pages.of(explore_results, "position", "clicked", *scores).ranked_by(scores).rows
    )

    def build_metrics(score: str) -> Column:
        is_match = col(rank_column_name(score)) == col("position")
        matched = count_if(is_match)
        clicks = count_if(is_match & col("clicked"))
        return named_struct(
            ordering=score,
            impressions=count("*"),
            matched=matched,
            clicks=clicks,
            replay_ctr=try_divide(clicks, matched),
            random_ctr=avg(col("clicked").cast("int")),
        )

    return ranked.where(col("clicked").isNotNull()).agg(
        explode_structs(map(build_metrics, scores))
    )


def click_auc(results: Results, scores: Sequence[str]) -> DataFrame:
    """Compute exact ROC AUC: the probability that a clicked result outscores an unclicked one.

    Ties count as 0.5. `auc` covers the whole log, and `page_auc` is the mean per-search AUC over
    searches with both clicks and non-clicks. Rows with a null `clicked` or a null or NaN score are
    excluded.
    """
    stacked = explode_structs(
        named_struct(ordering=score, score=nan_as_null(score).cast("double"))
        for score in scores
    )
    pages = Pages.of(results, "clicked", *scores).map(
        lambda df: df.select("search_id", "clicked", stacked).dropna()
    )
    # Carry per-page metrics through as sums so that the log is shuffled by search only once.
    sums = [
        F.sum(name).alias(name)
        for name in ("clicks", "non_clicks", "searches", "page_share")
    ]
    score_counts = (
        pages.apply(_aggregate_page_scores).rows.groupBy("ordering", "score").agg(*sums)
    )
    pair_counts = _with_concordant_pairs(
        score_counts, uniform_hot_keys(score_counts, "ordering", pages.input_rows)
    )

    def build_metrics(score: str) -> Column:
        def sum_for_score(name: str) -> Column:
            return total(when(col("ordering") == score, col(name)))

        clicks = sum_for_score("clicks")
        non_clicks = sum_for_score("non_clicks")
        return named_struct(
            ordering=score,
            clicks=clicks,
            non_clicks=non_clicks,
            auc=try_divide(sum_for_score("wins"), clicks.cast("double") * non_clicks),
            searches=sum_for_score("searches"),
            page_auc=try_divide(sum_for_score("page_share"), sum_for_score("searches")),
        )

    return pair_counts.agg(explode_structs(map(build_metrics, scores)))


def _aggregate_page_scores(rows: DataFrame, hot_searches: HotKeys) -> DataFrame:
    """Count clicks and non-clicks per page and score value, with their contribution to page AUC.

    To count each page with a defined AUC once, `searches` is 1 only for its lowest score value
    that has a non-click.
    """
    hot = hot_searches.split_by("ordering")
    score_counts = rows.groupBy(*hot.columns, "score").agg(
        count_if("clicked").alias("clicks"),
        count_if(~col("clicked")).alias("non_clicks"),
    )
    total_pairs = col("all_clicks").cast("double") * col("all_non_clicks")
    is_page_marker = (total_pairs > 0) & (col("lower") == 0) & (col("non_clicks") > 0)
    totals = {"all_clicks": F.sum("clicks"), "all_non_clicks": F.sum("non_clicks")}
    return with_group_totals(
        _with_concordant_pairs(score_counts, hot), hot, **totals
    ).withColumns(
        {
            "page_share": try_divide("wins", total_pairs),
            "searches": is_page_marker.cast("long"),
        }
    )


def _with_concordant_pairs(score_counts: DataFrame, hot: HotKeys) -> DataFrame:
    """Add `lower` (non-clicks with a lower score) and `wins` (concordant pairs, ties as 0.5)."""
    cumulative = with_running_totals(
        score_counts, hot, ["score"], {"lower": running_sum("non_clicks")}
    )
    return cumulative.withColumn(
        "wins", col("clicks") * (col("lower") + col("non_clicks") / 2)
    )
