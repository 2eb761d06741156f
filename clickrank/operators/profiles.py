"""Profile a log and its features using sketches whose size does not grow with the input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline_outer,
    percentile_approx,
    posexplode,
    transform,
    when,
    xxhash64,
)

from clickrank.functions.numeric import is_finite
from clickrank.functions.reshape import explode_structs, double_array, named_struct
from clickrank.operators.features import FEATURES
from clickrank.settings import DEFAULTS
from clickrank.sources.schema import require_columns

HEAVY_HITTER_COLUMNS = ("user_id", "city_id", "item_id")

# Quantile sketches have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1_000
_DRIFT_GRID = 500
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14


def _finite_or_null(feature: str) -> Column:
    return when(is_finite(feature), col(feature).cast("double"))


def _quantiles(value: Column, num_buckets: int) -> Column:
    """Return the approximate boundaries between `num_buckets` equal-frequency buckets."""
    probabilities = double_array(i / num_buckets for i in range(1, num_buckets))
    return percentile_approx(value, probabilities, _RANK_ACCURACY)


def feature_quantiles(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return percentiles 1 to 99 of each feature's finite values, with at most 0.1% rank error."""
    require_columns(df, *features)
    quantiles_df = df.agg(
        explode_structs(
            named_struct(
                feature=name,
                cuts=_quantiles(_finite_or_null(name), 100),
                count=count(_finite_or_null(name)),
            )
            for name in features
        )
    )
    return (
        quantiles_df.select(
            "feature", posexplode("cuts").alias("percentile", "value"), "count"
        )
        .withColumn("percentile", col("percentile") + 1)
        .withColumnRenamed("count", "value_count")
    )


def feature_drift(
    df: DataFrame, cutoff: int = DEFAULTS.cutoff, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Measure the drift in each feature's finite values between training and held-out days.

    `distance` is the Kolmogorov-Smirnov statistic, the largest gap between the two cumulative
    distributions. It is estimated from each split's quantile grid and is accurate to within 0.006.
    """
    require_columns(df, "day", *features)
    splits = {"train": col("day") < cutoff, "eval": col("day") >= cutoff}

    def summarize_feature(feature: str) -> Column:
        values = {
            split: when(condition, _finite_or_null(feature))
            for split, condition in splits.items()
        }
        return named_struct(
            feature=feature,
            **{f"{split}_values": count(value) for split, value in values.items()},
            **{f"{split}_mean": avg(value) for split, value in values.items()},
            **{
                split: _quantiles(value, _DRIFT_GRID) for split, value in values.items()
            },
        )

    def build_cdf_steps(split: str, sign: int) -> Column:
        return transform(split, lambda quantile: named_struct(cut=quantile, step=sign))

    stats_df = df.agg(explode_structs(map(summarize_feature, features)))
    summary_cols = [column for column in stats_df.columns if column not in splits]
    cumulative_diff = F.sum("step").over(Window.partitionBy("feature").orderBy("cut"))
    return (
        stats_df.select(
            *summary_cols,
            inline_outer(
                concat(build_cdf_steps("train", 1), build_cdf_steps("eval", -1))
            ),
        )
        .withColumn("gap", F.abs(cumulative_diff) / (_DRIFT_GRID - 1))
        .groupBy(*summary_cols)
        .agg(F.max("gap").alias("distance"))
    )


def item_reach(log: DataFrame) -> DataFrame:
    """Return each item's exact `impressions` and approximate distinct `viewers` and `clickers`."""
    require_columns(log, "item_id", "user_id", "clicked")

    def estimate_distinct_count(column: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, _HLL_BITS))

    user_hash = when(col("user_id").isNotNull(), xxhash64("user_id"))
    return log.groupBy("item_id").agg(
        count("*").alias("impressions"),
        estimate_distinct_count(user_hash).alias("viewers"),
        estimate_distinct_count(when(col("clicked"), user_hash)).alias("clickers"),
    )


def find_heavy_hitters(
    log: DataFrame,
    key_cols: Sequence[str] = HEAVY_HITTER_COLUMNS,
    min_support: float = 0.01,
) -> DataFrame:
    """Return the values of each key column whose fraction of all rows is at least `min_support`.

    A Misra-Gries sketch finds a small candidate set with no false negatives, and a second pass
    counts only those candidates. Neither pass shuffles the log's keys.
    """
    require_columns(log, *key_cols)
    candidates = log.freqItems(list(key_cols), min_support / 2).first()
    key_structs = [
        named_struct(kind=column, id=when(col(column).isin(values), col(column)))
        for column, values in zip(key_cols, candidates)
    ]
    # Non-candidates are grouped under a null id, so each column's few counts sum to the row total.
    return (
        log.select(explode_structs(key_structs))
        .groupBy("kind", "id")
        .agg(count("*").alias("estimated_rows"))
        .withColumn(
            "total_rows", F.sum("estimated_rows").over(Window.partitionBy("kind"))
        )
        .where(
            col("id").isNotNull()
            & (col("estimated_rows") / col("total_rows") >= min_support)
        )
    )
