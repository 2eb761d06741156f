"""Calibration of ranking scores to click probabilities."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from clickrank.functions.numeric import is_finite
from clickrank.sources.schema import require_columns
from clickrank.sources.scratch import stored


def calibrate(df: DataFrame, score_col: str) -> DataFrame:
    """Return the `probability`, `impressions` and `clicks` for each distinct finite score.

    Isotonic regression gives the non-decreasing least-squares fit to the clicks, without binning.
    MLlib pools score ranges in parallel and merges only the remaining segments.
    """
    require_columns(df, "clicked", score_col)
    score_counts = stored(
        df.where(col("clicked").isNotNull() & is_finite(score_col))
        .groupBy(col(score_col).cast("double").alias(score_col))
        .agg(count("*").alias("impressions"), count_if("clicked").alias("clicks"))
    )
    if score_counts.isEmpty():
        return score_counts.withColumn("probability", lit(None).cast("double"))
    regression = IsotonicRegression(
        featuresCol=score_col,
        labelCol="_ctr",
        weightCol="impressions",
        predictionCol="probability",
    )
    model = regression.fit(
        score_counts.withColumn("_ctr", col("clicks") / col("impressions"))
    )
    return model.transform(score_counts)
