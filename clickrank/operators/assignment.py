"""Deterministic assignment of users and searches to experiment arms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct

from clickrank.functions.draws import keyed_bucket, keyed_uniform
from clickrank.functions.reshape import explode_structs, named_struct
from clickrank.settings import EXPLORE_SHARE, SEED, validate_positive
from clickrank.sources.schema import require_columns

BUCKETS = 100


def bucket_of(*keys: Column | str, buckets: int = BUCKETS, seed: int = SEED) -> Column:
    """Hash the keys to a stable zero-based bucket. Different seeds give independent assignments."""
    validate_positive(buckets=buckets)
    return keyed_bucket("bucket", seed, buckets, *keys)


def assign_user_buckets(
    searches: DataFrame, seeds: Sequence[int] = (SEED,), buckets: int = BUCKETS
) -> DataFrame:
    """Return each signed-in user's `bucket` for each `seed`, with their number of `searches`."""
    require_columns(searches, "search_id", "user_id")
    assignments = explode_structs(
        named_struct(seed=seed, bucket=bucket_of("user_id", buckets=buckets, seed=seed))
        for seed in seeds
    )
    return (
        searches.where(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(count_distinct("search_id").alias("searches"))
        .select("user_id", assignments, "searches")
    )


def with_explore_flag(
    df: DataFrame,
    share: float = EXPLORE_SHARE,
    seed: int = SEED,
    name: str = "is_explore",
) -> DataFrame:
    """Flag a share of the searches for randomized result ordering.

    The flag depends only on `search_id` and the seed, so all rows of a search get the same value.
    """
    require_columns(df, "search_id")
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie in [0, 1], got {share}")
    return df.withColumn(name, keyed_uniform("explore", seed, "search_id") < share)
