"""Gradient-boosted models that predict clicks or any other binary outcome of an impression."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    log,
    log1p,
    raise_error,
    sequence,
    when,
)

from clickrank.errors import NotEnoughData
from clickrank.functions.numeric import all_finite, is_finite, nan_as_null, total
from clickrank.models.boosting import BinnedCounts, get_representative_rows
from clickrank.models.trees import as_mllib_model
from clickrank.operators.features import FEATURES, validate_features
from clickrank.operators.split import split_name
from clickrank.parallel import run_concurrently
from clickrank.settings import DEFAULTS, Boosting
from clickrank.sources.schema import BOOLEAN, require_columns
from clickrank.sources.scratch import (
    materialize_summary,
    scratch_scope,
    get_checkpoint_dir,
)

_VECTOR_COL = "_feature_vector"
_LABEL_COL = "_label"
_PROBABILITY_COL = "_probability"

# MLlib scans every row once per level of each tree. Inputs larger than this are pre-aggregated.
_DIRECT_ROWS = 1_000_000
_PARTITIONS = 6
_PARTITION_ROWS = 20_000
# Duplicate rows are distributed across partitions in runs of this length.
_RUN_ROWS = 1_000


@dataclass(frozen=True)
class Recipe:
    """Training configuration for one model. Without a `weight` column, rows are unweighted."""

    weight: str | None = "ips_weight"
    features: Sequence[str] = FEATURES
    boosting: Boosting = Boosting()

    def __post_init__(self) -> None:
        validate_features(self.features)


@dataclass(frozen=True)
class ClickModel:
    """A fitted model. It is stored as a plain MLlib model, so any Spark job can load it.

    Inverse-propensity weighting upweights only positives, so with those weights the output is a
    ranking score rather than a calibrated probability.
    """

    fitted: PipelineModel

    @classmethod
    def load(cls, path: str) -> ClickModel:
        """Load a model written by `save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Write the model to a path that must not exist yet."""
        self.fitted.save(path)

    @property
    def features(self) -> list[str]:
        """The model's input columns."""
        return self.fitted.stages[0].getInputCols()

    @property
    def borders(self) -> dict[str, np.ndarray]:
        """The sorted split thresholds of each feature across all trees, or [0] if it has none."""
        splits = re.findall(
            r"If \(feature (\d+) <= (\S+)\)", self.fitted.stages[1].toDebugString
        )
        return {
            name: np.unique(
                [float(threshold) for feature, threshold in splits if int(feature) == n]
                or [0.0]
            )
            for n, name in enumerate(self.features)
        }

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the predicted probability, which is null unless all features are finite."""
        require_columns(df, *self.features)
        score = when(all_finite(self.features), vector_to_array(_PROBABILITY_COL)[1])
        scored_df = self.fitted.transform(df).withColumn(output_col, score)
        return scored_df.drop(_VECTOR_COL, _PROBABILITY_COL)


def with_scores(df: DataFrame, models: Mapping[str, ClickModel]) -> DataFrame:
    """Add one score column per model, named after its key in `models`."""
    for name, model in models.items():
        df = model.score(df, name)
    return df


def unusable_reason(
    label: str = "clicked", features: Sequence[str] = FEATURES
) -> Column:
    """Return why a row is invalid for training, or null if valid. Nulls are never imputed."""
    return when(col(label).isNull(), "no_label").when(
        ~all_finite(features), "bad_feature"
    )


def assemble_examples(
    df: DataFrame, label: str = "clicked", features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the valid rows with the `label` column and `features` vector that MLlib expects."""
    validate_features(features)
    require_columns(df, *features, **{label: BOOLEAN})
    valid_df = df.where(unusable_reason(label, features).isNull())
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(valid_df.withColumn("label", col(label).cast("double")))


def fit_click_models(
    df: DataFrame, recipes: Sequence[Recipe], label: str = "clicked"
) -> list[ClickModel]:
    """Fit several models concurrently on the rows that are valid for all of them.

    `df` is scanned several times, so pass a materialized table rather than an expensive query.
    """
    features = list(
        dict.fromkeys(name for recipe in recipes for name in recipe.features)
    )
    weight_cols = sorted({recipe.weight for recipe in recipes if recipe.weight})
    require_columns(df, *features, *weight_cols, **{label: BOOLEAN})
    valid_df = df.where(unusable_reason(label, features).isNull())
    row_count, positives = valid_df.agg(count("*"), count_if(label)).first()
    if positives in (0, row_count):
        raise NotEnoughData(
            f"training needs both true and false values of '{label}', "
            f"but {positives} of the {row_count} usable rows are true"
        )

    get_checkpoint_dir(df.sparkSession)
    if row_count > _DIRECT_ROWS:
        return _fit_binned(valid_df, recipes, features, weight_cols, label, row_count)
    columns = dict.fromkeys([*features, *weight_cols])
    examples = _repartition_deterministically(
        valid_df.select(*columns, col(label).cast("int").alias(_LABEL_COL)), row_count
    )
    return run_concurrently(
        df.sparkSession, lambda recipe: _fit(examples, recipe), recipes
    )


def fit_click_model(
    df: DataFrame, recipe: Recipe = Recipe(), label: str = "clicked"
) -> ClickModel:
    """Fit one model; see `fit_click_models`."""
    return fit_click_models(df, [recipe], label)[0]


def _repartition_deterministically(examples: DataFrame, row_count: int) -> DataFrame:
    """Partition and sort the examples by their values alone.

    MLlib subsamples per partition. With a fixed layout, the same rows and seed give the same model
    regardless of cluster or input order. Duplicate rows are counted and distributed in runs to
    avoid partition skew. Partition keys use single precision because the low-order bits of a mean
    depend on summation order; the values themselves are unchanged.
    """
    columns = examples.columns
    num_partitions = min(_PARTITIONS, math.ceil(row_count / _PARTITION_ROWS))
    partition_keys = [*[col(name).cast("float") for name in columns], "_run"]
    copies, offset = col("_equal"), col("_run")

    return (
        examples.groupBy(*columns)
        .agg(count("*").alias("_equal"))
        .withColumn("_run", explode(sequence(lit(0), copies - 1, lit(_RUN_ROWS))))
        .repartition(num_partitions, *partition_keys)
        .sortWithinPartitions(*partition_keys, *columns)
        .withColumn(
            "_row", explode(sequence(offset + 1, least(copies, offset + _RUN_ROWS)))
        )
        .select(*columns)
        .checkpoint()
    )


def _fit(examples: DataFrame, recipe: Recipe) -> ClickModel:
    assembler, classifier = _build_stages(recipe)
    return ClickModel(
        PipelineModel([assembler, classifier.fit(assembler.transform(examples))])
    )


def _fit_binned(
    valid_df: DataFrame,
    recipes: Sequence[Recipe],
    features: Sequence[str],
    weight_cols: Sequence[str],
    label: str,
    row_count: int,
) -> list[ClickModel]:
    """Fit all recipes from one shared table of binned row counts; see `models/boosting.py`."""
    spark = valid_df.sparkSession
    # Alias the weight columns, since a column can be both a feature and a weight.
    weight_aliases = {
        name: f"_weight_{index}" for index, name in enumerate(weight_cols)
    }

    def validate_weight(name: str) -> Column:
        weight = col(name).cast("double")
        error = raise_error(f"the weights in '{name}' must be finite and not negative")
        return when(is_finite(weight) & (weight >= 0), weight).otherwise(error)

    def fit(recipe: Recipe) -> ClickModel:
        assembler, classifier = _build_stages(recipe)
        trees = binned.boost(
            recipe.features, weight_aliases.get(recipe.weight), recipe.boosting
        )
        model = as_mllib_model(spark, trees, classifier, len(recipe.features))
        return ClickModel(PipelineModel([assembler, model]))

    weights = [
        validate_weight(name).alias(weight_aliases[name]) for name in weight_cols
    ]
    examples = valid_df.select(
        *features, *weights, col(label).cast("int").alias(_LABEL_COL)
    )
    with scratch_scope(spark):
        binned = BinnedCounts.of(examples, features, _LABEL_COL, row_count)
        return run_concurrently(spark, fit, recipes)


def _build_stages(recipe: Recipe) -> tuple[VectorAssembler, GBTClassifier]:
    assembler = VectorAssembler(
        inputCols=list(recipe.features), outputCol=_VECTOR_COL, handleInvalid="keep"
    )
    classifier = GBTClassifier(
        featuresCol=_VECTOR_COL,
        labelCol=_LABEL_COL,
        weightCol=recipe.weight or "",
        maxIter=recipe.boosting.trees,
        maxDepth=recipe.boosting.depth,
        subsamplingRate=recipe.boosting.subsampling,
        seed=recipe.boosting.seed,
    )
    classifier.setProbabilityCol(_PROBABILITY_COL).setRawPredictionCol(
        ""
    ).setPredictionCol("")
    return assembler, classifier


def fit_report(
    scored_df: DataFrame,
    cutoff: int = DEFAULTS.cutoff,
    score: str = "score",
    label: str = "clicked",
    weight: str | None = None,
    copies: str | None = None,
) -> DataFrame:
    """Report training and holdout log loss against a baseline that predicts the training rate.

    Pass the `weight` column used in training to evaluate the model on its own objective.
    For pre-aggregated input, `copies` names the row count column.
    """
    require_columns(scored_df, "day", score, **{label: BOOLEAN})
    # A filter on the score would make Spark run the model twice for every row.
    is_valid = col(label).isNotNull() & nan_as_null(score).isNotNull()
    example_count = when(is_valid, col(copies) if copies else lit(1))
    row_weight = example_count * (col(weight) if weight else lit(1.0))

    def weighted_mean(value: Column) -> Column:
        return F.sum(row_weight * value) / F.sum(row_weight)

    likelihood = when(col(label), col(score)).otherwise(1 - col(score))
    split_metrics = materialize_summary(
        scored_df.groupBy(split_name(cutoff).alias("split"))
        .agg(
            total(example_count).alias("examples"),
            weighted_mean(col(label).cast("int")).alias("click_rate"),
            weighted_mean(col(score)).alias("mean_score"),
            weighted_mean(-log(likelihood)).alias("log_loss"),
        )
        .where(col("examples") > 0)
    )
    rate = col("click_rate")
    train_rate = (
        split_metrics.where(col("split") == "train").select("click_rate").scalar()
    )
    baseline = -rate * log(train_rate) - (1 - rate) * log1p(-train_rate)
    return split_metrics.withColumn("baseline_log_loss", baseline)


def model_report(
    model: ClickModel,
    df: DataFrame,
    cutoff: int = DEFAULTS.cutoff,
    weight: str | None = None,
) -> DataFrame:
    """Score `df` with the model and return its `fit_report`.

    Counting a row is cheaper than scoring it, so rows are aggregated by the model's split
    thresholds and the model runs once per group.
    """
    columns = dict.fromkeys([*model.features, "clicked", *filter(None, [weight])])
    require_columns(df, "day", *columns)
    split_day = when(col("day") < cutoff, cutoff - 1).otherwise(cutoff).alias("_day")
    scorable_df = df.where(all_finite(model.features)).select(*columns, split_day)
    scored_df = model.score(
        get_representative_rows(scorable_df, model.borders)
    ).withColumn("day", col("_day"))
    return fit_report(scored_df, cutoff, weight=weight, copies="_rows")
