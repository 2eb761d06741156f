"""Sort orders for ranking search results, and gain functions for DCG.

An ordering is a sort expression. Callers break ties by ascending `item_id`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log2, when

from clickrank.functions.numeric import as_column, nan_as_null


def by_score(score: Column | str) -> Column:
    """Sort by descending score, with NaN first and nulls last. Used for evaluation."""
    return as_column(score).desc_nulls_last()


def by_score_missing_last(score: Column | str) -> Column:
    """Sort by descending score, with nulls and NaN tied for last. Used for serving."""
    return nan_as_null(score).desc_nulls_last()


def by_position() -> Column:
    """Sort by displayed position, with nulls last."""
    return col("position").asc_nulls_last()


def by_grade() -> Column:
    """Sort by descending grade (the ideal ranking), treating unjudged results as grade 0."""
    return coalesce("grade", lit(0)).desc()


def gain(grade: Column | str = "grade") -> Column:
    """Compute 2^grade - 1, treating unjudged results as grade 0."""
    return F.pow(lit(2.0), coalesce(grade, lit(0))) - 1


def discounted_gain(value: Column, rank: Column | str, k: int) -> Column:
    """Return value / log2(rank + 1) for the top `k` ranks, otherwise 0."""
    rank = as_column(rank)
    return when(rank <= k, value / log2(rank + 1)).otherwise(0.0)
