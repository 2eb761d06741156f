"""Position bias estimation from ordinary ranked traffic, using expectation-maximization (EM).

A click requires an examined position and an attractive item. Each iteration computes the posterior
probability of each for unclicked rows, then updates every position's examination and every item's
attractiveness to the mean over its rows (Wang et al., WSDM 2018). This relies on items appearing at
different positions, so prefer `position_propensity` where there is enough randomized traffic.

The log is scanned once and aggregated by item and position. EM iterates over those counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from clickrank.functions.numeric import is_true, total
from clickrank.functions.reshape import explode_structs, named_struct
from clickrank.operators.propensity import value_at_top_position, propensity_from_ctr
from clickrank.operators.skew import salted_join, scan_hot_keys
from clickrank.settings import validate_positive
from clickrank.sources.schema import require_columns
from clickrank.sources.scratch import stored, materialize_result

EM_ITERATIONS = 20

_INITIAL_PROBABILITY = 0.5


def fit_examination_em(log: DataFrame, sweeps: int = EM_ITERATIONS) -> DataFrame:
    """Return `impressions`, `examination` and `propensity` by position for non-explore traffic."""
    require_columns(log, "item_id", "position", "is_explore", "clicked")
    validate_positive(sweeps=sweeps)
    counts = (
        log.where(~is_true("is_explore") & col("clicked").isNotNull())
        .groupBy("item_id", "position")
        .agg(
            count_if("clicked").alias("clicks"),
            count_if(~col("clicked")).alias("skips"),
        )
    )
    estimates = materialize_result(
        log.sparkSession, lambda: _run_em(stored(counts), sweeps)
    )
    propensity = propensity_from_ctr(
        col("examination"), value_at_top_position(estimates, "examination")
    )
    return estimates.withColumn("propensity", propensity)


def _run_em(counts: DataFrame, sweeps: int) -> DataFrame:
    """Return the final position estimates. Each iteration fits both factors in one aggregation."""
    hot_positions, hot_items = scan_hot_keys(counts, ["position"], ["item_id"])
    clicks, skips, p_examined, p_attractive = map(
        col, ("clicks", "skips", "examination", "attractiveness")
    )

    def posterior_skip_count(prior: Column, other_prior: Column) -> Column:
        return when(
            skips > 0, skips * prior * (1 - other_prior) / (1 - prior * other_prior)
        )

    expected_counts = explode_structs(
        [
            named_struct(
                position=col("position"),
                item_id=None,
                share=posterior_skip_count(p_examined, p_attractive),
            ),
            named_struct(
                position=None,
                item_id=col("item_id"),
                share=posterior_skip_count(p_attractive, p_examined),
            ),
        ]
    )
    impressions = F.sum(clicks + skips)
    mean = (F.sum(clicks) + total("share")) / impressions
    current_df = counts.withColumns(
        {
            "examination": lit(_INITIAL_PROBABILITY),
            "attractiveness": lit(_INITIAL_PROBABILITY),
        }
    )
    for _ in range(sweeps):
        factors = stored(
            current_df.select("clicks", "skips", expected_counts)
            .groupBy("position", "item_id")
            .agg(impressions.alias("impressions"), mean.alias("mean"))
        )
        positions = (
            factors.drop("item_id").dropna().withColumnRenamed("mean", "examination")
        )
        items = factors.select("item_id", col("mean").alias("attractiveness")).dropna()
        examinations = positions.drop("impressions")
        current_df = salted_join(
            counts, examinations, hot_positions, "inner", "item_id"
        )
        current_df = salted_join(current_df, items, hot_items, "inner", "position")
    return positions
