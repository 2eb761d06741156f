"""NDCG and MRR ranking metrics, computed against relevance grades.

All metrics require a `grade` column and never fall back on clicks, which would favor orderings
that reproduce the logged one. The ideal ranking uses only the input rows, so NDCG measures
reranking and not retrieval. Searches with no relevant results are excluded from means rather than
scored 0, and a mean over no searches is null.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, min_by, when

from clickrank.functions.orderings import by_grade, by_score, discounted_gain, gain
from clickrank.functions.reshape import explode_structs, named_struct
from clickrank.operators.pages import Pages, Results, rank_column_name
from clickrank.settings import METRIC_DEPTH, TOP_GRADE, validate_positive
from clickrank.sources.schema import require_columns

NDCG_DEPTHS = (1, 3, 5, 10, 20)

_GAIN = "_gain"
_IDEAL_RANK = "_ideal_rank"


def _dcg(rank_col: str, depth: int) -> Column:
    validate_positive(depth=depth)
    return F.sum(discounted_gain(col(_GAIN), rank_col, depth))


def _ndcg(dcg: Column, idcg: Column) -> Column:
    return when(idcg > 0, dcg / idcg)


def _best_rank(rank_col: str, is_hit: Column) -> Column:
    return F.min(when(is_hit, col(rank_col)))


def _rank_and_group_pages(results: Results, scores: Sequence[str]) -> GroupedData:
    """Rank the results by each score and by grade, then group them by page."""
    if not scores:
        raise ValueError("name at least one score column")
    orderings = {rank_column_name(score): by_score(score) for score in scores}
    pages = Pages.of(results, "grade", *scores).ranked(
        {**orderings, _IDEAL_RANK: by_grade()}
    )
    return pages.rows.withColumn(_GAIN, gain()).groupBy(*pages.key)


def search_metrics(
    results: Results,
    scores: Sequence[str],
    depth: int = METRIC_DEPTH,
    hit_grade: int = TOP_GRADE,
) -> DataFrame:
    """Return one row per search with `results`, `idcg` and a struct named after each score.

    The struct holds `dcg`, `ndcg` (null unless `idcg` is positive) and `first_hit`, the best rank
    of a result with exactly `hit_grade`.
    """
    idcg = _dcg(_IDEAL_RANK, depth)
    is_hit = col("grade") == hit_grade

    def build_metrics_struct(score: str) -> Column:
        dcg = _dcg(rank_column_name(score), depth)
        first_hit = _best_rank(rank_column_name(score), is_hit)
        return named_struct(dcg=dcg, ndcg=_ndcg(dcg, idcg), first_hit=first_hit).alias(
            score
        )

    pages = _rank_and_group_pages(results, scores)
    return pages.agg(
        count("*").alias("results"),
        idcg.alias("idcg"),
        *map(build_metrics_struct, scores),
    )


def compare_orderings(
    results: Results,
    scores: Sequence[str],
    depth: int = METRIC_DEPTH,
    hit_grade: int = TOP_GRADE,
) -> DataFrame:
    """Return one row per score with `ndcg_at_<depth>`, `mrr` and each metric's search count.

    The input is read and shuffled once, regardless of the number of scores.
    """

    def aggregate_metrics(score: str) -> Column:
        ndcg = col(score).ndcg
        first_hit = col(score).first_hit
        return named_struct(
            ordering=score,
            **{f"ndcg_at_{depth}": avg(ndcg)},
            mrr=avg(1 / first_hit),
            ndcg_searches=count(ndcg),
            mrr_searches=count(first_hit),
        )

    return search_metrics(results, scores, depth, hit_grade).agg(
        explode_structs(map(aggregate_metrics, scores))
    )


def ndcg_by_depth(
    results: Results, score: str, depths: Sequence[int] = NDCG_DEPTHS
) -> DataFrame:
    """Return a score's mean `ndcg` at each depth `k`, with counts of `searches` used and `skipped`."""
    per_search_df = _rank_and_group_pages(results, [score]).agg(
        *[
            _ndcg(_dcg(rank_column_name(score), k), _dcg(_IDEAL_RANK, k)).alias(
                f"at_{k}"
            )
            for k in depths
        ]
    )

    def aggregate_ndcg(depth: int) -> Column:
        mean_ndcg = avg(f"at_{depth}")
        search_count = count(f"at_{depth}")
        return named_struct(
            k=depth,
            ndcg=mean_ndcg,
            searches=search_count,
            skipped=count("*") - search_count,
        )

    return per_search_df.agg(explode_structs(map(aggregate_ndcg, depths)))


def first_hit_ranks(
    results: Results, score: str, hit_grade: int = TOP_GRADE
) -> DataFrame:
    """Return the rank of the first result with exactly `hit_grade`, for searches that have one."""
    ranked_df = Pages.of(results, "grade", score).ranked_by([score]).rows
    return (
        ranked_df.where(col("grade") == hit_grade)
        .groupBy("search_id")
        .agg(
            count("*").alias("hits"),
            F.min(rank_column_name(score)).alias("first_rank"),
            min_by("item_id", rank_column_name(score)).alias("item_id"),
        )
        .withColumn("reciprocal_rank", 1 / col("first_rank"))
    )


def mrr_by_hit_grade(
    results: Results,
    orderings: Mapping[str, Column],
    hit_grades: Sequence[int] = (1, TOP_GRADE),
) -> DataFrame:
    """Return the MRR of each ordering, counting grades from `hit_grade` to `TOP_GRADE` as hits."""
    pages = Pages.of(results)
    require_columns(pages.rows, "grade")
    ranked_df = pages.ranked(
        {rank_column_name(name): order for name, order in orderings.items()}
    ).rows
    combinations = {
        f"{name}_{grade}": (name, grade) for name in orderings for grade in hit_grades
    }
    per_search_df = ranked_df.groupBy("search_id").agg(
        *[
            _best_rank(
                rank_column_name(name), col("grade").between(grade, TOP_GRADE)
            ).alias(first_hit_col)
            for first_hit_col, (name, grade) in combinations.items()
        ]
    )
    return per_search_df.agg(
        explode_structs(
            named_struct(
                ordering=name,
                hit_grade=grade,
                searches=count(first_hit_col),
                skipped=count("*") - count(first_hit_col),
                mrr=avg(1 / col(first_hit_col)),
            )
            for first_hit_col, (name, grade) in combinations.items()
        )
    )


def ndcg(results: Results, score: str, depth: int = METRIC_DEPTH) -> float:
    """Return a score's mean NDCG as a float, or NaN if no search has a relevant result."""
    mean = ndcg_by_depth(results, score, [depth]).first().ndcg
    return math.nan if mean is None else mean


def mrr(results: Results, score: str, hit_grade: int = TOP_GRADE) -> float:
    """Return a score's MRR as a float, or NaN if no search has a hit."""
    mean = (
        first_hit_ranks(results, score, hit_grade)
        .agg(avg("reciprocal_rank"))
        .first()[0]
    )
    return math.nan if mean is None else mean
