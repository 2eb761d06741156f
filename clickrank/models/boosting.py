"""Gradient boosting on pre-aggregated rows, for logs too large to scan at every tree level.

Tree splits depend only on binned feature values. Rows with the same bins, label and weight are
therefore interchangeable, and Spark aggregates them into one *cell* with a row count. Subsampling
is still per row: sampling a cell's n rows with probability p keeps Binomial(n, p) of them.

The loss, step size, number of bins and split criterion match MLlib's `GBTClassifier`.
"""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import zip_longest
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from clickrank.functions.reshape import double_array, alias_columns
from clickrank.models.trees import Node, tree_weight
from clickrank.settings import Boosting
from clickrank.sources.scratch import stored

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32

_BORDER_SAMPLE_SIZE = 50_000
_BLOCK_CELLS = 600_000
_BLOCKS_PER_TASK = 8
_NODES_PER_PASS = 128

# A batch of cells, one array per column. `weight` holds indices into the distinct `weights`.
Block = dict[str, np.ndarray]


@dataclass(frozen=True)
class BinnedCounts:
    """Row counts (`_rows`) for each combination of bins, weights and label.

    Bin n of a feature has `borders[n]` as its inclusive upper bound.
    """

    counts: DataFrame
    borders: Mapping[str, np.ndarray]
    label: str
    _layouts: dict[tuple, RDD[Block]] = field(
        default_factory=dict, init=False, repr=False
    )
    _locks: dict[tuple, Lock] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def of(
        cls, examples: DataFrame, features: Sequence[str], label: str, row_count: int
    ) -> BinnedCounts:
        """Bin and count the examples. Columns other than the features and 0/1 label are weights."""
        borders = dict(
            zip(features, _compute_bin_borders(examples, features, row_count))
        )
        return cls(stored(_count_by_bins(examples, borders)), borders, label)

    def boost(
        self, features: Sequence[str], weight_col: str | None, boosting: Boosting
    ) -> list[list[Node]]:
        """Train a gradient-boosted classifier for the label and return its trees."""
        borders = [self.borders[name] for name in features]
        blocks = self._shared_blocks(features, weight_col)
        trees = []
        persisted_rdds = []
        try:
            for tree_index in range(boosting.trees):
                seed = (boosting.seed % 2**64, tree_index)
                blocks = blocks.map(
                    partial(_subsample_block, boosting.subsampling, seed)
                )
                persisted_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
                if tree_index % 50 == 49:
                    blocks.checkpoint()
                trees.append(_grow_tree(blocks, borders, boosting.depth))
                if len(persisted_rdds) > 1:
                    persisted_rdds.pop(0).unpersist()
                steps = tree_weight(tree_index) * np.array(
                    [node.mean for node in trees[-1]]
                )
                blocks = blocks.map(
                    partial(_update_margins, _build_routing_table(trees[-1]), steps)
                )
        finally:
            for rdd in persisted_rdds:
                rdd.unpersist()
        return trees

    def _shared_blocks(
        self, features: Sequence[str], weight_col: str | None
    ) -> RDD[Block]:
        """Memoize `_blocks` so that models differing only in size or seed share one RDD."""
        cache_key = (*features, weight_col)
        with self._locks.setdefault(cache_key, Lock()):
            if cache_key not in self._layouts:
                self._layouts[cache_key] = self._blocks(features, weight_col)
        return self._layouts[cache_key]

    def _blocks(self, features: Sequence[str], weight_col: str | None) -> RDD[Block]:
        """Partition and sort cells into blocks by value, so that seeded sampling is reproducible.

        Starting a Python task costs more than a pass over a block, so each task processes several.
        """
        bin_cols = [_bin_column_name(name) for name in features]
        label = self.label
        keys = list(dict.fromkeys([*bin_cols, label, *filter(None, [weight_col])]))
        cells = self.counts
        if {*keys, "_rows"} != set(cells.columns):
            cells = stored(cells.groupBy(*keys).agg(F.sum("_rows").alias("_rows")))

        def serialize_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batch_list := list(batches):
                table = pa.Table.from_batches(batch_list)
                # Bins and labels fit in a byte, which allows a non-comparison sort.
                dtypes = {
                    name: float if name == weight_col else np.uint8
                    for name in reversed(keys)
                }
                sort_keys = [
                    table[name].to_numpy().astype(dtype)
                    for name, dtype in dtypes.items()
                ]
                table = table.take(np.lexsort(sort_keys))
                cell_weights = (
                    table[weight_col].to_numpy() if weight_col else np.ones(1)
                )
                unique_weights, weight_indices = np.unique(
                    cell_weights, return_inverse=True
                )
                block = {
                    "bins": np.array(
                        [table[name].to_numpy() for name in bin_cols], np.uint8
                    ),
                    "sign": 2 * table[label].to_numpy().astype(np.int8) - 1,
                    "weights": unique_weights,
                    "weight": _downcast_counts(weight_indices),
                    "rows": _downcast_counts(table["_rows"].to_numpy()),
                }
                yield pa.record_batch({"block": [pickle.dumps(block)]})

        num_blocks = math.ceil(cells.count() / _BLOCK_CELLS)
        cores = cells.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(
            num_blocks, cores * math.ceil(num_blocks / (cores * _BLOCKS_PER_TASK))
        )
        return (
            cells.repartition(num_blocks, *keys)
            .mapInArrow(serialize_block, "block binary")
            .withColumn("number", spark_partition_id())
            .repartitionById(num_tasks, "number")
            .sortWithinPartitions("number")
            .rdd.map(lambda row: {**pickle.loads(row.block), "number": row.number})
        )


def get_representative_rows(
    df: DataFrame, borders: Mapping[str, np.ndarray]
) -> DataFrame:
    """Return one representative row per cell, with the cell's row count in `_rows`.

    Trees that split only at these borders give it the same prediction as every row in the cell.
    The features must be finite.
    """

    def get_bin_value(name: str, thresholds: np.ndarray) -> Column:
        values = double_array(
            [*thresholds.tolist(), math.nextafter(thresholds[-1], math.inf)]
        )
        return values[col(_bin_column_name(name)).cast("int")]

    features = {
        name: get_bin_value(name, thresholds) for name, thresholds in borders.items()
    }
    return (
        _count_by_bins(df, borders).withColumns(features).select(*df.columns, "_rows")
    )


def _count_by_bins(df: DataFrame, borders: Mapping[str, np.ndarray]) -> DataFrame:
    """Count rows as `_rows`, grouped by the feature bins and all non-feature columns.

    For the shuffle, the bin indices are bit-packed into a few longs, usually just one.
    """
    # Bucketizer's upper bounds are exclusive, so place each one just above the border.
    upper_bounds = [
        np.nextafter(edges, math.inf).tolist() for edges in borders.values()
    ]
    splits = [[-math.inf, *edges, math.inf] for edges in upper_bounds]
    bin_cols = [_bin_column_name(name) for name in borders]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(borders), outputCols=bin_cols
    )
    other_cols = [name for name in df.columns if name not in borders]

    bit_width = max(map(len, upper_bounds)).bit_length()
    packed, unpacked = {}, []
    for index, name in enumerate(bin_cols):
        word, slot = divmod(index, 63 // bit_width)
        key, shift = f"_bins_{word}", slot * bit_width
        packed[key] = shiftleft(col(name).cast("long"), shift).bitwiseOR(
            packed.get(key, 0)
        )
        bits = shiftright(key, shift).bitwiseAND(2**bit_width - 1)
        unpacked.append(bits.cast("double").alias(name))
    grouped = bucketizer.transform(df).groupBy(*other_cols, *alias_columns(packed))
    return grouped.agg(count("*").alias("_rows")).select(
        *other_cols, *unpacked, "_rows"
    )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest signed dtype that fits, since every pass must load them."""
    return counts.astype(np.min_scalar_type(-int(counts.max()) - 1))


def _bin_column_name(feature: str) -> str:
    return f"_bin_{feature}"


def _compute_bin_borders(
    examples: DataFrame, features: Sequence[str], row_count: int
) -> list[np.ndarray]:
    """Compute the borders of up to `BINS` approximate quantile bins for each feature.

    As in MLlib, they come from a bounded sample. Sampling is hash-based, so it is independent of
    row order. A value with at least `sample_interval` rows is always sampled. A rarer one is
    sampled with probability proportional to its row count and weighted as a full interval.
    """
    feature_array = array(*[col(name).cast("double") for name in features])
    exploded = examples.select(posexplode(feature_array).alias("feature", "value"))
    sample_interval = row_count / _BORDER_SAMPLE_SIZE
    draw = pmod(xxhash64(col("value").cast("float")), lit(2**32)) / 2**32
    sampled_df = (
        exploded.groupBy("feature", "value")
        .count()
        .where(col("count") > sample_interval * draw)
    )
    sample = sampled_df.toArrow().sort_by("value")
    feature_ids, values, counts = (column.to_numpy() for column in sample.columns)

    def find_borders(distinct_values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        if len(distinct_values) < 2:
            return np.zeros(1)
        midpoints = distinct_values[:-1] / 2 + distinct_values[1:] / 2
        if len(distinct_values) > BINS:
            cdf = np.cumsum(weights)[:-1] / weights.sum()
            midpoints = midpoints[
                [np.abs(cdf - n / BINS).argmin() for n in range(1, BINS)]
            ]
        return np.unique(midpoints)

    weights = np.maximum(counts, sample_interval)
    return [
        find_borders(values[feature_ids == n], weights[feature_ids == n])
        for n in range(len(features))
    ]


def _subsample_block(share: float, seed: tuple[int, int], block: Block) -> Block:
    """Add `drawn`, the number of each cell's rows sampled at rate `share` for the next tree."""
    rng = np.random.default_rng([*seed, block["number"]])
    return {**block, "drawn": _downcast_counts(rng.binomial(block["rows"], share))}


def _compute_targets(block: Block) -> np.ndarray:
    """Return the regression targets: labels for the first tree, then the negative gradient."""
    return (
        2 * (block["sign"] - np.tanh(block["margin"]))
        if "margin" in block
        else block["sign"]
    )


def _update_margins(routes: np.ndarray, steps: np.ndarray, block: Block) -> Block:
    """Add a fitted tree's output to each cell's `margin`."""
    return {
        **block,
        "margin": block.get("margin", 0) + steps[_leaves(routes, block["bins"])],
    }


def _build_routing_table(tree: Sequence[Node]) -> np.ndarray:
    """Return each node's depth, feature, split bin and left child. Leaves point to themselves."""
    return np.array(
        [
            (
                (node.depth, node.feature, node.bin, node.left)
                if node.left > 0
                else (node.depth, 0, BINS, node_id)
            )
            for node_id, node in enumerate(tree)
        ]
    ).T


def _leaves(routes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    depth, feature, split_bin, left = routes
    num_cells = bins.shape[1]
    nodes = np.zeros(num_cells, np.intp)
    cell_indices = np.arange(num_cells)
    for _ in range(depth.max()):
        cell_bins = bins.take((feature * num_cells).take(nodes) + cell_indices)
        nodes = left.take(nodes) + (cell_bins > split_bin.take(nodes))
    return nodes


def _compute_histograms(routes: np.ndarray, nodes: range, block: Block) -> np.ndarray:
    """Aggregate `Node.sums` over a block's sampled rows by node, feature and bin."""
    counts = block["drawn"].astype(float)
    target = _compute_targets(block)
    weights = counts * block["weights"].take(block["weight"])
    weighted_target = weights * target
    stats = (counts, weights, weighted_target, weighted_target * target)
    # Cells outside `nodes` go to an overflow slot at either end, which is dropped from the result.
    offsets = (_leaves(routes, block["bins"]) - nodes.start + 1).clip(
        0, len(nodes) + 1
    ) * BINS**2
    size = (len(nodes) + 2) * BINS**2
    # Build one joint histogram per pair of features, then marginalize it to get both histograms.
    bins, histograms = block["bins"], []
    for first, second in zip_longest(bins[::2], bins[1::2], fillvalue=0):
        indices = offsets + (first.astype(np.int16) * BINS + second)
        joint = np.array([np.bincount(indices, stat, size) for stat in stats])
        joint = joint.reshape(len(stats), -1, BINS, BINS)
        histograms += [joint.sum(axis=3), joint.sum(axis=2)]
    return np.array(histograms[: len(bins)]).transpose(2, 0, 3, 1)[1:-1]


def _grow_tree(
    blocks: RDD[Block], borders: Sequence[np.ndarray], max_depth: int
) -> list[Node]:
    """Fit a regression tree to the targets level by level. Only histograms are collected."""
    tree, start = [Node(0, np.zeros(4))], 0
    while num_pending := sum(
        node.depth < max_depth for node in tree[start : start + _NODES_PER_PASS]
    ):
        nodes = range(start, start + num_pending)
        histograms = blocks.map(
            partial(_compute_histograms, _build_routing_table(tree), nodes)
        ).reduce(np.add)
        for node_id, histogram in zip(nodes, histograms):
            tree += _split_node(tree[node_id], histogram, borders, len(tree))
        start = nodes.stop
    return tree


def _split_node(
    node: Node, histogram: np.ndarray, borders: Sequence[np.ndarray], next_node_id: int
) -> list[Node]:
    """Split a node in place to maximize variance reduction, and return its children, if any."""
    left = histogram.cumsum(axis=1)
    right = left[:, -1:] - left
    node.sums = left[0, -1]
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diff = left[..., 2] / left[..., 1] - right[..., 2] / right[..., 1]
        gains = left[..., 1] * right[..., 1] * (mean_diff / node.sums[1]) ** 2
    gains = np.where((left[..., 1] > 0) & (right[..., 1] > 0), gains, 0)
    best = tuple(map(int, np.unravel_index(gains.argmax(), gains.shape)))
    if gains[best] <= sys.float_info.epsilon:
        return []
    node.feature, node.bin = best
    node.border, node.gain = float(borders[node.feature][node.bin]), float(gains[best])
    node.left = next_node_id
    return [Node(node.depth + 1, side[best]) for side in (left, right)]
