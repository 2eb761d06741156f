"""Validation checks for the click model assumptions behind position bias correction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log1p,
    try_divide,
    when,
)

from clickrank.functions.log_fields import traffic_type
from clickrank.functions.numeric import is_true
from clickrank.functions.reshape import explode_structs, named_struct
from clickrank.operators.item_rates import cascade_attractiveness, debiased_item_rates
from clickrank.operators.pages import RESULT_KEY, Pages
from clickrank.operators.propensity import clip_propensity, position_propensity
from clickrank.operators.skew import (
    find_hot_keys,
    join_lookup,
    salted_join,
    scan_hot_keys,
)
from clickrank.operators.windows import running_sum, with_sum_below, with_running_totals
from clickrank.settings import CLIP
from clickrank.sources.schema import project, require_columns
from clickrank.sources.scratch import stored

PRIOR_CLICKS = 2
# Clip predictions this far from 0 and 1 so that a single outlier cannot dominate the log loss.
PREDICTION_MARGIN = 0.001

# The (successes, trials) columns for each item-based model.
_ITEM_COUNTS = {
    "item": ("clicks", "impressions"),
    "examination": ("clicks", "views"),
    "cascade": ("first_clicks", "examined"),
}


def compare_browsing_models(
    train: DataFrame, held_out: DataFrame, clip: float = CLIP
) -> DataFrame:
    """Evaluate four click models on held-out clicks, grouped by traffic type.

    'position' and 'item' use only the position CTR or the item CTR. 'examination' multiplies an
    item's clicks per view by the examination probability of its position. 'cascade' assumes users
    scan from the top and stop at their first click. Item rates are smoothed towards their model's
    global rate using `PRIOR_CLICKS`. Held-out rows are deduplicated, and their outcomes are never
    used for prediction.
    """
    curve = position_propensity(train)
    item_counts = debiased_item_rates(train, curve, clip)
    item_counts = stored(
        item_counts.join(cascade_attractiveness(train), "item_id", "left")
    )
    global_rates = item_counts.agg(
        *[
            try_divide(F.sum(k), F.sum(n)).alias(name)
            for name, (k, n) in _ITEM_COUNTS.items()
        ]
    ).first()

    def smoothed_ctr(model: str) -> Column:
        successes, trials = (coalesce(count, lit(0)) for count in _ITEM_COUNTS[model])
        return (successes + PRIOR_CLICKS) / (
            trials + PRIOR_CLICKS / global_rates[model]
        )

    rows = project(held_out, *RESULT_KEY, "position", "is_explore", "clicked")
    rows = join_lookup(
        rows.dropna(subset="clicked"), curve.drop("impressions"), "position"
    )
    hot_items, hot_searches = scan_hot_keys(rows, ["item_id"], ["search_id"])
    pages = Pages.of(salted_join(rows, item_counts, hot_items), hot=hot_searches)
    # log(1 - rate) is null for a rate of 1. Use -inf, since later results are never reached.
    log_skip_prob = coalesce(log1p(-smoothed_ctr("cascade")), lit(float("-inf")))
    pages = pages.apply(
        lambda df, hot: with_sum_below(df, hot, "position", "reached", log_skip_prob)
    )

    predictions = {
        "position": coalesce("ctr", lit(0.0)),
        "item": smoothed_ctr("item"),
        "examination": smoothed_ctr("examination")
        * clip_propensity(coalesce("propensity", lit(1.0)), clip),
        "cascade": smoothed_ctr("cascade") * exp("reached"),
    }
    stacked = explode_structs(
        named_struct(model=name, chance=prob) for name, prob in predictions.items()
    )
    prob = least(greatest("chance", lit(PREDICTION_MARGIN)), lit(1 - PREDICTION_MARGIN))
    return (
        pages.rows.select(traffic_type().alias("traffic"), "clicked", stacked)
        .groupBy("model", "traffic")
        .agg(
            F.count("*").alias("impressions"),
            count_if("clicked").alias("clicks"),
            F.sum(prob).alias("expected_clicks"),
            avg(-F.log(when(col("clicked"), prob).otherwise(1 - prob))).alias(
                "log_loss"
            ),
        )
    )


def harvested_propensity(log: DataFrame) -> DataFrame:
    """Estimate position bias from items shown at adjacent positions in ranked traffic.

    Such items form a natural experiment (intervention harvesting; Agarwal et al., WSDM 2019).
    `step_ratio` is their CTR at a position divided by their CTR at the previous position. Each item
    is weighted by m * n / (m + n), where m and n are its impressions at the two positions.
    `propensity` is the cumulative product of the ratios from position 1, and is null from the first
    missing ratio onwards. Duplicate rows are counted; rows with a null `clicked` are excluded.
    """
    require_columns(log, "item_id", "position", "is_explore", "clicked")
    position = col("position")
    item_position_stats = (
        log.where(~is_true("is_explore") & col("clicked").isNotNull() & (position >= 1))
        .groupBy("item_id", "position")
        .agg(F.count("*").alias("rows"), avg(col("clicked").cast("int")).alias("ctr"))
    )

    # Each (item, position) row contributes to two ratios: its own position's and the next one's.
    def pivot_metric(is_current: bool, metric: str) -> Column:
        return F.max(when(col("is_here") == is_current, col(metric)))

    step_structs = [
        named_struct(step=position.cast("long") + offset, is_here=offset == 0)
        for offset in (0, 1)
    ]
    current_count = pivot_metric(True, "rows")
    previous_count = pivot_metric(False, "rows")
    weight = current_count / (current_count + previous_count) * previous_count
    step_ratios = (
        item_position_stats.select(
            "item_id", "rows", "ctr", explode_structs(step_structs)
        )
        .groupBy("item_id", "step")
        .agg(
            current_count.alias("rows"),
            (weight * pivot_metric(True, "ctr")).alias("here"),
            (weight * pivot_metric(False, "ctr")).alias("above"),
        )
        .dropna(subset="rows")
        .groupBy(col("step").cast(log.schema["position"].dataType).alias("position"))
        .agg(
            F.sum("rows").alias("impressions"),
            F.count("here").alias("shared_items"),
            try_divide(F.sum("here"), F.sum("above")).alias("step_ratio"),
        )
    )
    return _with_cumulative_product(stored(step_ratios))


def _with_cumulative_product(step_ratios: DataFrame) -> DataFrame:
    """Add the cumulative product of `step_ratio`, summing logs and counting zeros separately."""
    ratio = col("step_ratio")
    terms = {
        "known": ratio.isNotNull().cast("long"),
        "zeros": is_true(ratio == 0).cast("long"),
        "logarithm": coalesce(F.log(ratio), lit(0.0)),
    }
    curve = step_ratios.withColumn("curve", col("position") >= 1)
    totals = {name: running_sum(term) for name, term in terms.items()}
    curve = with_running_totals(
        curve, find_hot_keys(curve, "curve"), ["position"], totals
    )
    non_null_count, zero_count, log_sum = (
        col(name) + term for name, term in terms.items()
    )
    product = when(zero_count > 0, 0.0).otherwise(least(exp(log_sum), lit(1.0)))
    propensity = when(non_null_count == col("position") - 1, product)
    return curve.select(*step_ratios.columns, propensity.alias("propensity"))
