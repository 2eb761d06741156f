"""User and item latent factors, capturing personal preferences that the five features miss."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    avg,
    ceil,
    col,
    count,
    lit,
    pmod,
    when,
    xxhash64,
    zip_with,
)

from clickrank.functions.draws import keyed_uniform
from clickrank.operators.pages import RESULT_KEY
from clickrank.operators.skew import (
    find_hot_keys,
    join_lookup,
    salted_join,
    scan_hot_keys,
    get_rows_per_task,
    required_task_count,
)
from clickrank.settings import SEED, validate_positive
from clickrank.sources.schema import require_columns
from clickrank.sources.scratch import cached, stored


@dataclass(frozen=True)
class AlsConfig:
    """Alternating least squares (ALS) settings: `size` is the rank, `sweeps` the iteration count.

    `regularization` is scaled by the log's mean click rate, so it suits both low and high rates.
    """

    size: int = 8
    sweeps: int = 5
    regularization: float = 0.4
    seed: int = SEED

    def __post_init__(self) -> None:
        validate_positive(size=self.size, sweeps=self.sweeps)
        if self.regularization <= 0:
            raise ValueError(
                f"regularization must be positive, got {self.regularization}"
            )


@dataclass(frozen=True)
class Factors:
    """Fitted latent factors: one `vector` per `user_id` and one per `item_id`."""

    users: DataFrame
    items: DataFrame

    def affinity(self, pairs: DataFrame) -> DataFrame:
        """Add the dot product as `affinity`, and whether both sides have a vector as `known`."""
        require_columns(pairs, "user_id", "item_id")
        hot_users, hot_items = scan_hot_keys(pairs, ["user_id"], ["item_id"])
        joined = salted_join(
            pairs, self.users.withColumnRenamed("vector", "_user"), hot_users
        )
        joined = salted_join(
            joined, self.items.withColumnRenamed("vector", "_item"), hot_items
        )
        products = zip_with("_user", "_item", lambda user, item: user * item)
        is_known = col("_user").isNotNull() & col("_item").isNotNull()
        affinity = aggregate(products, lit(0.0), lambda acc, product: acc + product)
        return joined.select(
            *pairs.columns, is_known.alias("known"), affinity.alias("affinity")
        )


def fit_factors(log: DataFrame, config: AlsConfig = AlsConfig()) -> Factors:
    """Fit latent factors whose dot product predicts a user's click-through rate on an item.

    Skipped items count as negative feedback; items never shown to a user are ignored. ALS
    alternates between users and items, starting from random item factors seeded by item id.
    """
    require_columns(log, *RESULT_KEY, "user_id", "clicked")
    market = F.hash("city_id") if "city_id" in log.columns else lit(0)
    ratings = stored(
        log.dropna(subset=["user_id", "clicked"])
        .dropDuplicates(RESULT_KEY)
        .groupBy("user_id", "item_id")
        .agg(
            avg(col("clicked").cast("int")).alias("rating"),
            F.min(market).alias("market"),
        )
    )
    rank = config.size
    click_rate = ratings.agg(avg("rating")).first()[0] or 1.0
    penalty = config.regularization * click_rate

    draws = [keyed_uniform(f"factor {n}", config.seed, "item_id") for n in range(rank)]
    initial_vector = array(*[2 * (click_rate / rank) ** 0.5 * draw for draw in draws])
    with cached(_partition_into_blocks(ratings)) as blocks:
        user_blocks = stored(blocks.select("block", "user_id").distinct())
        item_blocks = stored(blocks.select("block", "item_id").distinct())
        fixed_factors = item_blocks.withColumn("vector", initial_vector)
        for _ in range(config.sweeps):
            users = stored(
                _solve_factors(blocks, fixed_factors, "user_id", rank, penalty)
            )
            fixed_factors = user_blocks.join(users, "user_id")
            items = stored(
                _solve_factors(blocks, fixed_factors, "item_id", rank, penalty)
            )
            fixed_factors = item_blocks.join(items, "item_id")
    return Factors(users, items)


def _partition_into_blocks(ratings: DataFrame) -> DataFrame:
    """Partition ratings once into bounded-size blocks, to which the factors are then shuffled.

    Partitioning does not affect the sums. Most interactions are within a market, so co-locating a
    market sends each vector to few blocks. Large markets are salted by user, and hot users by item.
    """
    num_salts = ceil(2 * count("*") / get_rows_per_task(ratings)).alias("pieces")
    large_markets = ratings.groupBy("market").agg(num_salts).where(col("pieces") > 1)
    hot_users = find_hot_keys(ratings, "market", "user_id")
    salt_hash = when(hot_users.holds(), xxhash64("item_id")).otherwise(
        xxhash64("user_id")
    )
    num_tasks = required_task_count(ratings, ratings.count())
    block = pmod(xxhash64("market", pmod(salt_hash, "pieces")), lit(num_tasks))
    return (
        join_lookup(ratings, large_markets, "market")
        .select(block.alias("block"), "user_id", "item_id", "rating")
        .repartition(num_tasks, "block")
    )


def _solve_factors(
    blocks: DataFrame, fixed_factors: DataFrame, key_col: str, rank: int, penalty: float
) -> DataFrame:
    """Solve a ridge regression of each key's ratings on the vectors in `fixed_factors`.

    The normal equations are sums over ratings, which each block pre-aggregates before the shuffle.
    Even a hot key with a third of the log is therefore solved exactly, with no special handling.
    """
    fixed_key_col = "item_id" if key_col == "user_id" else "user_id"
    upper_triangle = list(combinations_with_replacement(range(rank), 2))
    # Treat the rating as an extra component of the vector.
    products = {
        f"sum_{i}_{j}": (i, j)
        for i, j in [*upper_triangle, *[(i, rank) for i in range(rank)]]
    }

    # Both functions are self-contained so that executors do not need this package installed.
    def aggregate_block(ratings: pa.Table, factors: pa.Table) -> pa.Table:
        indices = pc.index_in(
            ratings[fixed_key_col], factors[fixed_key_col].combine_chunks()
        )
        ratings, indices = (
            ratings.filter(indices.is_valid()),
            indices.drop_null().to_numpy(),
        )
        vectors = pc.list_flatten(factors["vector"]).to_numpy().reshape(-1, rank)
        columns = [
            *[column.take(indices) for column in vectors.T],
            ratings["rating"].to_numpy(),
        ]
        keys = ratings[key_col].combine_chunks().dictionary_encode("encode")
        key_ids = keys.indices.to_numpy().astype(np.intp)
        sums = {
            n: np.bincount(key_ids, columns[i] * columns[j])
            for n, (i, j) in products.items()
        }
        return pa.table(
            {key_col: keys.dictionary, "pairs": np.bincount(key_ids), **sums}
        )

    @arrow_udf("array<double>")
    def solve(equations: pa.Array) -> pa.Array:
        coefficients = (
            equations.flatten().to_numpy().reshape(-1, len(upper_triangle) + rank)
        )
        matrices, (i, j) = np.empty((len(coefficients), rank, rank)), np.transpose(
            upper_triangle
        )
        matrices[:, i, j] = matrices[:, j, i] = coefficients[:, :-rank]
        solutions = np.linalg.solve(matrices, coefficients[:, -rank:, None])
        return pa.FixedSizeListArray.from_arrays(solutions.ravel(), rank).cast(
            equations.type
        )

    fields = [
        blocks.select(key_col).schema.toDDL(),
        "pairs long",
        *[f"{n} double" for n in products],
    ]
    cogrouped = blocks.groupBy("block").cogroup(fixed_factors.groupBy("block"))
    partial_sums = cogrouped.applyInArrow(aggregate_block, ", ".join(fields))
    means = [
        F.sum(n) / F.sum("pairs") + penalty * (i == j) for n, (i, j) in products.items()
    ]
    return partial_sums.groupBy(key_col).agg(solve(array(*means)).alias("vector"))
