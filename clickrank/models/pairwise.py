"""A linear pairwise ranker trained on pairs of clicked and unclicked results.

It minimizes the mean of ln(1 + exp(-w.(clicked - unclicked))) over the pairs within each search,
each weighted by its click's inverse propensity, plus a ridge penalty (the logistic form of
Joachims, Swaminathan and Schnabel, WSDM 2017).

Pairs are never materialized as rows. A page is stored as a tile: one row with an array of clicked
results and an array of unclicked results. Each task sums the loss and its derivatives over its
tiles and returns one row. For a large page, both arrays are split into blocks, with one tile per
pair of clicked and unclicked blocks, which spreads the work across tasks without approximation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from clickrank.functions.numeric import total
from clickrank.models.click_model import unusable_reason
from clickrank.models.newton import Quadratic, minimize
from clickrank.operators.features import validate_features
from clickrank.operators.pages import Pages
from clickrank.operators.skew import get_shuffle_partitions
from clickrank.sources.scratch import (
    local_table,
    releases_scratch,
    get_checkpoint_dir,
    stored,
)

# User history is constant within a page, so it cancels out of the pairwise differences.
PAIRWISE_FEATURES = ("item_ctr", "item_book_rate", "price_rank", "price_ratio_search")
BLOCK_ROWS = 1_000

_PREFERENCES_PER_CHUNK = 200_000


@releases_scratch
def fit_pairwise_ranker(
    examples: DataFrame,
    features: Sequence[str] = PAIRWISE_FEATURES,
    penalty: float = 1e-4,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Fit the ranker and return each `feature`'s `coefficient`, plus `pairs` and `objective`.

    `examples` must contain `clicked`, `ips_weight` and the features. Duplicates are counted once.
    If there are no pairs, the coefficients are 0 and the objective is null.
    """
    validate_features(features)
    valid_pages = Pages.of(examples, "clicked", "ips_weight", *features).where(
        unusable_reason("clicked", features).isNull()
    )
    clicked = col("clicked")
    skips = col("size") - col("clicks")
    points = stored(
        valid_pages.with_totals(size=F.count("*"), clicks=count_if(clicked))
        .rows.where((col("clicks") > 0) & (skips > 0))
        .withColumn("mass", when(clicked, col("ips_weight")).otherwise(1.0))
    )
    num_pairs, total_weight = (
        points.where(clicked).agg(total(skips), F.sum(col("mass") * skips)).first()
    )

    coefficients, objective = [0.0] * len(features), None
    if num_pairs:
        # Unlike small Parquet files, a checkpoint preserves its partitioning when read back.
        get_checkpoint_dir(examples.sparkSession)
        tiles = build_page_tiles(points, features, block_rows).checkpoint()

        def evaluate_objective(w: np.ndarray) -> Quadratic:
            sums = _preference_sums(tiles, w)
            loss, gradient, hessian = np.split(sums / total_weight, [1, 1 + len(w)])
            return Quadratic(
                float(loss[0] + penalty * w @ w),
                gradient + 2 * penalty * w,
                hessian.reshape(len(w), -1) + 2 * penalty * np.eye(len(w)),
            )

        solution = minimize(evaluate_objective, coefficients)
        coefficients, objective = solution.point.tolist(), solution.loss
    rows = [
        (name, value, num_pairs, objective)
        for name, value in zip(features, coefficients)
    ]
    schema = "feature string, coefficient double, pairs long, objective double"
    return local_table(examples.sparkSession, rows, schema)


def build_page_tiles(
    points: DataFrame, features: Sequence[str], block_rows: int
) -> DataFrame:
    """Build tiles of `winners` (clicked) and `losers` (unclicked) covering each pair exactly once.

    `points` contains the results with their weight (`mass`) and their page's `size` and `clicks`.
    """
    clicked = col("clicked")
    class_counts = [col("clicks"), col("size") - col("clicks")]
    pos_blocks, neg_blocks = (ceil(count / block_rows) for count in class_counts)
    block_id = pmod(
        xxhash64("item_id"), when(clicked, pos_blocks).otherwise(neg_blocks)
    )
    paired_block_id = explode(
        sequence(lit(0), when(clicked, neg_blocks).otherwise(pos_blocks) - 1)
    )
    tile_id = when(clicked, block_id * neg_blocks + col("facing")).otherwise(
        col("facing") * neg_blocks + block_id
    )
    point = array("mass", *features).cast("array<double>")
    return (
        points.withColumn("facing", paired_block_id)
        .withColumn("tile", tile_id)
        .repartition(get_shuffle_partitions(points), "search_id", "tile")
        .groupBy("search_id", "tile")
        .agg(
            collect_list(when(clicked, point)).alias("winners"),
            collect_list(when(~clicked, point)).alias("losers"),
        )
        .select("winners", "losers")
    )


def _preference_sums(tiles: DataFrame, w: np.ndarray) -> np.ndarray:
    """Sum the weighted loss, its gradient and its flattened Hessian over all pairs."""
    partial_sums = tiles.mapInArrow(_make_partition_aggregator(w), "sums array<double>")
    indices = range(1 + len(w) + len(w) ** 2)
    return np.array(
        partial_sums.agg(*[total(col("sums")[i]) for i in indices]).first(), dtype=float
    )


def _make_partition_aggregator(
    w: np.ndarray,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the `mapInArrow` function that sums the loss and its derivatives over a partition.

    The function is self-contained, so executors do not need this package installed.
    """
    num_features = len(w)
    chunk_size = _PREFERENCES_PER_CHUNK

    def unpack_points(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        counts = column.value_lengths().to_numpy().astype(np.int64)
        return column.flatten().flatten().to_numpy().reshape(counts.sum(), -1), counts

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        (positives, pos_counts), (negatives, neg_counts) = map(
            unpack_points, batch.columns
        )
        pair_counts = np.repeat(neg_counts, pos_counts)
        neg_offsets = np.repeat(np.cumsum(neg_counts) - neg_counts, pos_counts)
        chunk_boundaries = (
            np.flatnonzero(np.diff(np.cumsum(pair_counts) // chunk_size)) + 1
        )
        sums = np.zeros(1 + num_features + num_features * num_features)
        for chunk_idx in np.split(np.arange(len(positives)), chunk_boundaries):
            counts = pair_counts[chunk_idx]
            pos_idx = np.repeat(chunk_idx, counts)
            starts = counts.cumsum() - counts
            neg_idx = np.arange(len(pos_idx)) + np.repeat(
                neg_offsets[chunk_idx] - starts, counts
            )
            feature_diff = positives[pos_idx, 1:] - negatives[neg_idx, 1:]
            weight = positives[pos_idx, 0] * negatives[neg_idx, 0]
            margin = np.einsum("pf,f->p", feature_diff, w)
            loss = np.logaddexp(0, -margin)
            misorder_prob = -np.expm1(-loss)
            hessian_weight = weight * misorder_prob * (1 - misorder_prob)
            sums[0] += np.sum(weight * loss)
            sums[1 : 1 + num_features] -= np.einsum(
                "p,pf->f", weight * misorder_prob, feature_diff
            )
            sums[1 + num_features :] += (
                (feature_diff.T * hessian_weight) @ feature_diff
            ).ravel()
        return sums

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = [aggregate_batch(batch) for batch in batches if batch.num_rows]
        if sums:
            yield pa.record_batch({"sums": [np.sum(sums, axis=0)]})

    return aggregate_partition
