"""Tests for the block partitioning used to fit ALS user and item factors."""

import numpy as np

from clickrank.models.factors import AlsConfig, _partition_into_blocks, fit_factors
from clickrank.operators.skew import TASK_ROWS_SETTING
from tests.helpers import values


def shown(spark, rows_per_task):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, str(rows_per_task))
    return session.range(900).selectExpr(
        "id AS search_id",
        "id % 97 AS user_id",
        "id % 31 AS item_id",
        "greatest(id % 31, 20) AS city_id",
        "id % 7 = 0 AS clicked",
    )


def test_only_large_markets_are_split_across_blocks(spark):
    pairs = shown(spark, 100).selectExpr(
        "*", "city_id AS market", "city_id * 1D AS rating"
    )
    block_counts = (
        _partition_into_blocks(pairs)
        .select("rating", "block")
        .distinct()
        .groupBy("rating")
        .count()
    )
    large_market_blocks, *small_market_blocks = values(
        block_counts, "count", by="rating"
    )
    assert large_market_blocks > 3 and small_market_blocks == [1] * 10


def test_factors_are_independent_of_block_partitioning(spark):
    logs = shown(spark, 300), shown(spark, 10_000).drop("city_id")
    multi_block, single_block = (
        fit_factors(log, AlsConfig(size=3, sweeps=1)).items for log in logs
    )
    np.testing.assert_allclose(
        values(multi_block, "vector"), values(single_block, "vector"), atol=1e-12
    )
