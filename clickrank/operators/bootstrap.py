"""Bootstrap confidence intervals, resampled at the search level.

Uses the Poisson bootstrap: in each resample a search occurs a Poisson(1) number of times, drawn
from a hash of its id. Tasks need no coordination and aggregate all resamples of their partition in
one pass, so only the per-resample totals are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    percentile,
    sequence,
    try_divide,
    try_multiply,
    when,
)

from clickrank.functions.draws import keyed_poisson
from clickrank.functions.numeric import total
from clickrank.functions.reshape import explode_structs, alias_columns, named_struct
from clickrank.operators.metrics import search_metrics
from clickrank.operators.pages import Results
from clickrank.operators.propensity import position_propensity, propensity_from_ctr
from clickrank.operators.skew import join_lookup
from clickrank.settings import SEED, validate_positive
from clickrank.sources.schema import require_columns
from clickrank.sources.scratch import materialize_summary

# Resample 0 is the original data.
_ORIGINAL_SAMPLE_ID = 0


@dataclass(frozen=True)
class BootstrapConfig:
    """The number of resamples, confidence level and seed for a bootstrap."""

    resamples: int = 200
    confidence: float = 0.95
    seed: int = SEED

    def __post_init__(self) -> None:
        validate_positive(resamples=self.resamples)
        if not 0 < self.confidence < 1:
            raise ValueError(f"confidence must lie in (0, 1), got {self.confidence}")

    def draw(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per `resample`, with its search's sampling weight in `times`."""
        replicated = df.withColumn(
            "resample", explode(sequence(lit(_ORIGINAL_SAMPLE_ID), lit(self.resamples)))
        )
        poisson_weight = keyed_poisson(self.seed, "search_id", "resample")
        return replicated.withColumn(
            "times", when(_is_original(), 1).otherwise(poisson_weight)
        )

    def interval(self, estimate: Column) -> dict[str, Column]:
        """Return the `low` and `high` percentile aggregates over one estimate per resample."""
        resampled = when(~_is_original(), estimate)
        tail = (1 - self.confidence) / 2
        return {
            "low": percentile(resampled, tail),
            "high": percentile(resampled, 1 - tail),
        }


def _is_original() -> Column:
    return col("resample") == _ORIGINAL_SAMPLE_ID


def _resampled_sum(column: Column | str) -> Column:
    return F.sum(try_multiply("times", column))


def ndcg_intervals(
    results: Results,
    scores: Sequence[str],
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Compute each score's mean NDCG@10 with a confidence interval from `low` to `high`."""
    ndcg_by_search = (
        search_metrics(results, scores)
        .where(col("idcg") > 0)
        .select("search_id", *[col(score).ndcg.alias(score) for score in scores])
    )
    resample_means = (
        bootstrap.draw(ndcg_by_search)
        .groupBy("resample")
        .agg(
            F.sum("times").alias("searches"),
            *[
                try_divide(_resampled_sum(score), F.sum("times")).alias(score)
                for score in scores
            ],
        )
    )
    return resample_means.agg(
        explode_structs(
            named_struct(
                ordering=score,
                searches=total(when(_is_original(), col("searches"))),
                ndcg_at_10=F.max(when(_is_original(), col(score))),
                **bootstrap.interval(col(score)),
            )
            for score in scores
        )
    )


def propensity_intervals(
    log: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Compute the `position_propensity` curve with a confidence interval at each position.

    Resamples with no clicks at position 1 have an undefined curve and are skipped.
    """
    require_columns(log, "search_id", "is_explore", "position", "clicked")
    click_counts = (
        log.where("is_explore")
        .groupBy("search_id", "position")
        .agg(count_if("clicked").alias("clicks"), count("clicked").alias("tracked"))
    )
    # Fail fast with a clear error if no curve can be estimated from the log.
    position_propensity(log)

    rates = materialize_summary(
        bootstrap.draw(click_counts)
        .groupBy("resample", "position")
        .agg(
            _resampled_sum("clicks").alias("clicks"),
            try_divide(_resampled_sum("clicks"), _resampled_sum("tracked")).alias(
                "ctr"
            ),
        )
    )
    top_ctrs = rates.where(col("position") == 1).select(
        "resample", col("ctr").alias("top")
    )
    propensity = propensity_from_ctr(col("ctr"), col("top"))
    return (
        join_lookup(rates, top_ctrs, "resample")
        .groupBy("position")
        .agg(
            F.sum(when(_is_original(), col("clicks"))).alias("clicks"),
            F.max(when(_is_original(), propensity)).alias("propensity"),
            *alias_columns(bootstrap.interval(propensity)),
        )
    )
