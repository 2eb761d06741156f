"""Boosted regression trees and their conversion to MLlib models for scoring and persistence."""

from __future__ import annotations

import json
import time
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import SparkSession

from clickrank.sources import files
from clickrank.sources.scratch import local_table, scratch_folder, scratch_scope

STEP_SIZE = 0.1

_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>,
        rawCount: bigint, gain: double, leftChild: int, rightChild: int,
        split: struct<
            featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""


@dataclass
class Node:
    """A node of a regression tree that is stored as a flat list.

    `sums` holds the row count, the total weight, and the weighted sums of the target and of its
    square. At an internal node, values up to the split threshold `border` go to the child at index
    `left`, and all others to the child at `left + 1`.
    """

    depth: int
    sums: np.ndarray
    feature: int = -1
    bin: int = -1
    border: float | None = None
    gain: float = -1.0
    left: int = -1

    @property
    def mean(self) -> float:
        """The weighted mean of the target, used as the prediction at a leaf."""
        return float(self.sums[2] / (self.sums[1] or 1))

    @property
    def variance(self) -> float:
        """The weighted variance of the target."""
        return float(self.sums[3] / (self.sums[1] or 1)) - self.mean**2


def tree_weight(tree_index: int) -> float:
    """Return 1 for the first tree, which fits the labels, and the learning rate for later trees."""
    return STEP_SIZE if tree_index else 1.0


def as_mllib_model(
    spark: SparkSession,
    trees: Sequence[Sequence[Node]],
    classifier: GBTClassifier,
    num_features: int,
) -> GBTClassificationModel:
    """Build a model by saving the trees and `classifier` params in MLlib format and loading it."""

    def build_metadata(class_name: str, uid: str, params: dict, **sizes: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": uid,
            "sparkVersion": spark.version,
        }
        param_maps = {"paramMap": params, "defaultParamMap": {}}
        return json.dumps(
            {**header, "timestamp": int(time.time() * 1000), **param_maps, **sizes}
        )

    params = {
        param.name: value
        for param, value in classifier.extractParamMap().items()
        if classifier.isSet(param) or param.name == "impurity"
    }
    sizes = {"numFeatures": num_features, "numTrees": len(trees)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", classifier.uid, params, **sizes
    )
    tree_rows = [
        (
            i,
            build_metadata("regression.DecisionTreeRegressionModel", f"tree_{i}", {}),
            tree_weight(i),
        )
        for i in range(len(trees))
    ]
    node_rows = [
        (i, _serialize_node(*node))
        for i, tree in enumerate(trees)
        for node in enumerate(tree)
    ]
    with scratch_scope(spark):
        model_dir = scratch_folder(spark, "trees")
        files.write_text(spark, f"{model_dir}/metadata/part-00000", model_metadata)
        local_table(spark, tree_rows, _TREE_SCHEMA).coalesce(1).write.parquet(
            f"{model_dir}/treesMetadata"
        )
        local_table(spark, node_rows, _NODE_SCHEMA).coalesce(1).write.parquet(
            f"{model_dir}/data"
        )
        return GBTClassificationModel.load(model_dir)


def _serialize_node(node_id: int, node: Node) -> dict:
    is_leaf = node.left < 0
    return {
        "id": node_id,
        "prediction": node.mean,
        "impurity": node.variance,
        "impurityStats": node.sums[1:].tolist(),
        "rawCount": int(node.sums[0]),
        "gain": node.gain,
        "leftChild": node.left,
        "rightChild": -1 if is_leaf else node.left + 1,
        "split": {
            "featureIndex": node.feature,
            "leftCategoriesOrThreshold": [] if is_leaf else [node.border],
            "numCategories": -1,
        },
    }
