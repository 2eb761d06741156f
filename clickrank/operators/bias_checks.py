"""Diagnostics for the position bias estimate: its assumptions, shape and effect on the weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    grouping,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from clickrank.functions.log_fields import traffic_type
from clickrank.functions.numeric import floor_div, is_finite, total
from clickrank.functions.reshape import explode_structs, named_struct
from clickrank.operators.pages import RESULT_KEY
from clickrank.operators.propensity import (
    value_at_top_position,
    clip_propensity,
    with_propensity,
)
from clickrank.sources.schema import require_columns
from clickrank.sources.scratch import materialize_summary

CLIP_PERCENTS = (1, 2, 5, 10, 20, 30, 50, 100)


def randomization_check(
    log: DataFrame, score: str = "prod_score", z_threshold: float = 3.0
) -> DataFrame:
    """Test whether the production ranker's score depends on position, for each traffic type.

    `z` is the distance of a position's mean score from its traffic type's mean, in standard errors.
    Ranked traffic should be `biased`. If explore traffic is too, it is not properly randomized.
    """
    require_columns(log, *RESULT_KEY, "is_explore", "position", score)
    scored = (
        log.where(is_finite(score))
        .dropDuplicates(RESULT_KEY)
        .select(traffic_type().alias("traffic"), "position", score)
    )
    moments = materialize_summary(
        scored.groupingSets(
            [["traffic", "position"], ["traffic"]], "traffic", "position"
        ).agg(
            (grouping("position") == 1).alias("overall"),
            count("*").alias("impressions"),
            avg(score).alias("mean_score"),
            when(F.min(score) < F.max(score), stddev_pop(score)).alias("spread"),
        )
    )
    traffic_stats = moments.where("overall").select(
        "traffic", moments.mean_score.alias("mean"), "spread"
    )
    z = try_divide((col("mean_score") - col("mean")) * sqrt("impressions"), "spread")
    return (
        moments.where(~col("overall"))
        .drop("spread")
        .join(
            broadcast(traffic_stats), "traffic"
        )  # Safe to broadcast: at most two rows.
        .select("traffic", "position", "impressions", "mean_score", z.alias("z"))
        .withColumn("biased", coalesce(F.abs("z") > z_threshold, lit(False)))
    )


def propensity_confounding(log: DataFrame) -> DataFrame:
    """Compare the uncapped propensity curves of ranked and randomized traffic.

    The production ranker puts better results on top, so its curve decays faster than the
    examination probability. `distortion` is the ratio of the two curves; 1 would mean that ranked
    traffic is unconfounded and safe to use.
    """
    require_columns(log, "is_explore", "position", "clicked")
    traffic_types = ("explore", "ranked")
    clicks = {
        traffic: when(traffic_type() == traffic, col("clicked").cast("int"))
        for traffic in traffic_types
    }
    rates = materialize_summary(
        log.where(col("clicked").isNotNull())
        .groupBy("position")
        .agg(
            *[
                count(clicks[traffic]).alias(f"{traffic}_impressions")
                for traffic in traffic_types
            ],
            *[avg(clicks[traffic]).alias(traffic) for traffic in traffic_types],
        )
    )
    curves = {
        f"{traffic}_curve": try_divide(traffic, value_at_top_position(rates, traffic))
        for traffic in traffic_types
    }
    distortion = try_divide("ranked_curve", "explore_curve")
    return (
        rates.withColumns(curves)
        .drop(*traffic_types)
        .withColumn("distortion", distortion)
    )


def weekly_bias_exponent(log: DataFrame) -> DataFrame:
    """Fit ctr = top_ctr * position^-eta to each week's randomized traffic.

    Uses log-log least squares, weighting each position by its click count. At least two positions
    must have a click; otherwise `eta` and `top_ctr` are null.
    """
    require_columns(log, "is_explore", "day", "position", "clicked")
    weekly_rates = (
        log.where(
            col("is_explore") & col("clicked").isNotNull() & (col("position") >= 1)
        )
        .groupBy(floor_div("day", 7).cast("int").alias("week"), "position")
        .agg(count_if("clicked").alias("weight"), count("*").alias("impressions"))
        .withColumn("ctr", when(col("weight") > 0, col("weight") / col("impressions")))
    )

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(col("weight") * value), F.sum("weight"))

    x, y = F.log("position"), F.log("ctr")
    slope = try_divide(
        weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y),
        weighted_mean(x * x) - weighted_mean(x) * weighted_mean(x),
    )
    eta = when(
        count("ctr") >= 2, when(F.min("ctr") == F.max("ctr"), 0.0).otherwise(-slope)
    )
    return weekly_rates.groupBy("week").agg(
        count("ctr").alias("positions"),
        F.sum("weight").alias("clicks"),
        eta.alias("eta"),
        exp(weighted_mean(y) + eta * weighted_mean(x)).alias("top_ctr"),
    )


def clip_sweep(
    log: DataFrame, curve: DataFrame, clip_percents: Sequence[int] = CLIP_PERCENTS
) -> DataFrame:
    """Summarize the inverse propensity weights of the log's clicks at each clipping threshold.

    `effective_clicks` is the effective sample size: the number of unweighted clicks that would
    give the same variance.
    """
    require_columns(log, "position", "clicked")
    clicks_by_position = (
        log.where("clicked").groupBy("position").agg(count("*").alias("clicks"))
    )

    def summarize_weights(percent: int) -> Column:
        weight = 1 / clip_propensity("propensity", percent / 100)
        weight_sum = total(col("clicks") * weight)
        return named_struct(
            clip_percent=percent,
            clicks=total("clicks"),
            weight_sum=weight_sum,
            max_weight=F.max(weight),
            effective_clicks=weight_sum
            * weight_sum
            / F.sum(col("clicks") * weight * weight),
        )

    return with_propensity(clicks_by_position, curve).agg(
        explode_structs(map(summarize_weights, clip_percents))
    )
