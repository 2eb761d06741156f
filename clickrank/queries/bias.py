"""Queries on position bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickrank.models.engagement_fit import fit_trust_bias
from clickrank.models.examination import fit_examination_em
from clickrank.operators import bias_checks, browsing, propensity
from clickrank.operators.bootstrap import propensity_intervals
from clickrank.operators.split import held_out_days, training_days
from clickrank.plans import preparation
from clickrank.queries.common import (
    DISTINCT_SEARCHES,
    CURVE,
    EXPOSURE,
    DISTINCT_IMPRESSIONS,
    TRAFFIC,
    impressions,
    table,
    training_log,
)
from clickrank.sources.scratch import scratch_folder

_WEIGHTED_COLUMNS = ("search_id", "item_id", "day", "position", "clicked", "ips_weight")


def explore_ctr_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CTR by position from randomized traffic in the training days."""
    return propensity.explore_ctr_by_position(training_log(spark, data_dir))


EXPLORE_CTR_BY_POSITION_SQL = f"WITH {CURVE} SELECT * FROM explore_ctr"


def position_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the examination propensity of each result position relative to the first."""
    return propensity.position_propensity(training_log(spark, data_dir))


POSITION_PROPENSITY_SQL = f"WITH {CURVE} SELECT * FROM curve"


def ips_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each impression's clipped inverse-propensity weight without writing any output."""
    log = impressions(spark, data_dir)
    curve = propensity.position_propensity(training_days(log))
    return propensity.with_ips_weights(log, curve).select(*_WEIGHTED_COLUMNS)


IPS_WEIGHTS_SQL = f"""
WITH {CURVE}
SELECT search_id, item_id, day, position, clicked,
    CASE WHEN clicked THEN 1 / {EXPOSURE} ELSE 1 END AS ips_weight
FROM impressions LEFT JOIN curve USING (position)
"""


def debias_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full log with inverse-propensity weights and return each impression's weight."""
    output = f"{scratch_folder(spark, 'debias')}/weighted"
    return preparation.debias_log(impressions(spark, data_dir), output).select(
        *_WEIGHTED_COLUMNS
    )


DEBIAS_LOG_SQL = IPS_WEIGHTS_SQL


def propensity_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate propensities per device type, since attention drops faster on small screens."""
    searches = table(spark, data_dir, "searches")
    return propensity.propensity_by_device(training_log(spark, data_dir), searches)


PROPENSITY_BY_DEVICE_SQL = f"""
WITH {DISTINCT_SEARCHES},
rates AS (
    SELECT
        CASE WHEN lower(trim(device, ' ')) IN ('phone', 'desktop', 'tablet')
            THEN lower(trim(device, ' ')) ELSE 'other' END AS device,
        position, count(*) AS impressions, avg(clicked::INT) AS ctr
    FROM impressions AS log LEFT JOIN asked USING (search_id)
    WHERE log.is_explore AND log.day < 24 GROUP BY 1, 2
)
SELECT rates.*, CASE WHEN top.ctr > 0 THEN least(rates.ctr / top.ctr, 1) END AS propensity
FROM rates LEFT JOIN (SELECT * FROM rates WHERE position = 1) AS top USING (device)
"""


def propensity_confounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far the propensity curve of ranked traffic deviates from the randomized one."""
    return bias_checks.propensity_confounding(training_log(spark, data_dir))


PROPENSITY_CONFOUNDING_SQL = """
WITH rates AS (
    SELECT position,
        count(*) FILTER (is_explore) AS explore_impressions,
        count(*) FILTER (is_explore IS NOT TRUE) AS ranked_impressions,
        avg(clicked::INT) FILTER (is_explore) AS explore,
        avg(clicked::INT) FILTER (is_explore IS NOT TRUE) AS ranked
    FROM impressions WHERE day < 24 AND clicked IS NOT NULL GROUP BY position
),
curves AS (
    SELECT position, explore_impressions, ranked_impressions,
        explore / (SELECT nullif(explore, 0) FROM rates WHERE position = 1) AS explore_curve,
        ranked / (SELECT nullif(ranked, 0) FROM rates WHERE position = 1) AS ranked_curve
    FROM rates
)
SELECT *, ranked_curve / nullif(explore_curve, 0) AS distortion FROM curves
"""


def explore_randomization_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that explore pages are randomized, as the propensity estimate assumes."""
    return bias_checks.randomization_check(impressions(spark, data_dir))


EXPLORE_RANDOMIZATION_CHECK_SQL = f"""
WITH {DISTINCT_IMPRESSIONS},
scores AS (SELECT {TRAFFIC}, position, prod_score FROM shown WHERE isfinite(prod_score)),
overall AS (
    SELECT traffic, avg(prod_score) AS mean,
        CASE WHEN count(DISTINCT prod_score) > 1 THEN stddev_pop(prod_score) END AS spread
    FROM scores GROUP BY traffic
)
SELECT traffic, position, count(*) AS impressions, avg(prod_score) AS mean_score,
    (mean_score - mean) * sqrt(count(*)) / spread AS z, coalesce(abs(z) > 3, false) AS biased
FROM scores JOIN overall USING (traffic) GROUP BY traffic, position, mean, spread
"""


def position_bias_exponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power-law exponent to each week's position bias, to monitor drift."""
    return bias_checks.weekly_bias_exponent(impressions(spark, data_dir))


# Using one row per click for each position reduces the weighted regression to an unweighted one.
POSITION_BIAS_EXPONENT_SQL = """
WITH points AS (
    SELECT floor(day / 7)::INT AS week, position, clicked,
        ln(position) AS x,
        CASE WHEN clicked THEN ln(avg(clicked::INT) OVER (PARTITION BY week, position)) END AS y
    FROM impressions WHERE is_explore AND clicked IS NOT NULL AND position >= 1
)
SELECT week, count(DISTINCT position) FILTER (clicked) AS positions, count(y) AS clicks,
    CASE WHEN positions >= 2 THEN -regr_slope(y, x) END AS eta,
    CASE WHEN positions >= 2 THEN exp(regr_intercept(y, x)) END AS top_ctr
FROM points GROUP BY week
"""


def ips_clip_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the click weights at each clipping threshold, to trade off bias and variance."""
    log = training_log(spark, data_dir)
    return bias_checks.clip_sweep(log, propensity.position_propensity(log))


IPS_CLIP_SWEEP_SQL = f"""
WITH {CURVE},
clips AS (
    SELECT propensity, unnest([1, 2, 5, 10, 20, 30, 50, 100]) AS clip_percent
    FROM impressions LEFT JOIN curve USING (position) WHERE day < 24 AND clicked
),
weights AS (
    SELECT clip_percent, 1 / greatest(coalesce(propensity, 1), clip_percent / 100) AS weight
    FROM clips
)
SELECT clip_percent, count(*) AS clicks, sum(weight) AS weight_sum, max(weight) AS max_weight,
    weight_sum * weight_sum / sum(weight * weight) AS effective_clicks
FROM weights GROUP BY clip_percent
"""


def propensity_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% interval per propensity, to check that there is enough randomized traffic."""
    return propensity_intervals(training_log(spark, data_dir))


def position_bias_em(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit position bias by EM on ranked training traffic, for logs with little randomization."""
    return fit_examination_em(training_log(spark, data_dir))


def trust_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each position's examination probability and click rate due to trust bias."""
    return fit_trust_bias(impressions(spark, data_dir))


def partner_trust_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the trust bias model for a partner site that presents its top results as recommended."""
    return fit_trust_bias(table(spark, data_dir, "partner_impressions"))


def position_bias_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate position bias from items shown at adjacent positions in the training days."""
    return browsing.harvested_propensity(training_log(spark, data_dir))


POSITION_BIAS_HARVEST_SQL = """
WITH cells AS (
    SELECT item_id, position, count(*) AS n, avg(clicked::INT) AS ctr FROM impressions
    WHERE day < 24 AND position >= 1 AND clicked IS NOT NULL AND is_explore IS NOT TRUE
    GROUP BY item_id, position
),
steps AS (
    SELECT here.position, sum(here.n)::BIGINT AS impressions, count(above.n) AS shared_items,
        sum(here.ctr * here.n * above.n / (here.n + above.n))
            / nullif(sum(above.ctr * here.n * above.n / (here.n + above.n)), 0) AS step_ratio
    FROM cells AS here
    LEFT JOIN cells AS above ON above.item_id = here.item_id AND above.position = here.position - 1
    GROUP BY here.position
)
SELECT *, CASE WHEN count(step_ratio) OVER so_far = position - 1
    THEN least(product(step_ratio) OVER so_far, 1) END AS propensity
FROM steps WINDOW so_far AS (ORDER BY position)
"""


def browsing_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the position, item, examination and cascade browsing models on held-out clicks."""
    log = impressions(spark, data_dir)
    return browsing.compare_browsing_models(training_days(log), held_out_days(log))


BROWSING_MODEL_COMPARISON_SQL = f"""
WITH {DISTINCT_IMPRESSIONS}, {CURVE},
read_down AS (
    FROM shown WHERE day < 24 AND clicked IS NOT NULL
    QUALIFY (position > min(position) FILTER (clicked) OVER (PARTITION BY search_id)) IS NOT TRUE
),
counts AS (
    SELECT item_id, unnest(['item', 'examination']) AS model, count(*) FILTER (clicked) AS k,
        unnest([count(*), sum({EXPOSURE})]) AS n
    FROM impressions LEFT JOIN curve USING (position) WHERE day < 24 GROUP BY item_id
    UNION ALL
    SELECT item_id, 'cascade', count(*) FILTER (clicked), count(*) FROM read_down GROUP BY item_id
),
means AS (
    SELECT model, sum(k) / sum(n) AS mean FROM counts GROUP BY model
    UNION ALL SELECT 'position', NULL
),
rated AS (
    SELECT *, coalesce((k + 2) / (n + 2 / mean), mean) AS rate
    FROM (FROM shown, means)
    LEFT JOIN counts USING (item_id, model) LEFT JOIN curve USING (position)
    WHERE day >= 24 AND clicked IS NOT NULL
),
predicted AS (
    SELECT model, {TRAFFIC}, clicked, least(0.999, greatest(0.001, CASE model
        WHEN 'position' THEN coalesce(ctr, 0)
        WHEN 'item' THEN rate
        WHEN 'examination' THEN rate * {EXPOSURE}
        ELSE rate * coalesce(product(1 - rate) OVER above, 1) END)) AS chance
    FROM rated
    WINDOW above AS (
        PARTITION BY model, search_id ORDER BY position::BIGINT
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT model, traffic, count(*) AS impressions, count(*) FILTER (clicked) AS clicks,
    sum(chance) AS expected_clicks, avg(-ln(if(clicked, chance, 1 - chance))) AS log_loss
FROM predicted GROUP BY model, traffic
"""
