"""The five ranking features, computed for historical logs and for candidates at serving time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from clickrank.operators.history import USER_TIME_KEY, user_history, with_history_as_of
from clickrank.operators.item_rates import ITEM_FEATURES, item_rates, with_item_rates
from clickrank.operators.pages import RESULT_KEY, Pages
from clickrank.operators.prices import PRICE_FEATURES, with_price_features
from clickrank.operators.skew import (
    HotKeys,
    with_hash_join_hint,
    salted_join,
    scan_hot_keys,
)
from clickrank.operators.split import held_out_days, training_days
from clickrank.settings import DEFAULTS, PRIORS, Priors
from clickrank.sources.schema import TIME, project, require_columns
from clickrank.sources.scratch import stored

FEATURE_INPUTS = (*RESULT_KEY, *USER_TIME_KEY, "day", "price", "clicked", "booked")
FEATURE_GROUPS = {
    "item": ITEM_FEATURES,
    "user": ("user_prior_ctr",),
    "price": PRICE_FEATURES,
}
FEATURES = tuple(feature for group in FEATURE_GROUPS.values() for feature in group)

# Relevance judgments are for evaluation only, and position is the ranker's own output.
FORBIDDEN_FEATURES = ("grade", "true_relevance", "quality", "position")

_LARGE_LOG_ROWS = 3_000_000
# Max (user, ts) pairs per search for the within-search join, which compares each row to them all.
_MAX_MOMENTS_PER_SEARCH = 32


def validate_features(features: Sequence[str]) -> None:
    """Raise ValueError if the feature list is empty or would cause target leakage."""
    leaky_features = [
        feature for feature in features if feature.lower() in FORBIDDEN_FEATURES
    ]
    if leaky_features:
        raise ValueError(
            f"not known when a page is ranked, so no feature: {', '.join(leaky_features)}"
        )
    if not features:
        raise ValueError("a model needs at least one feature")


def require_feature_inputs(log: DataFrame, *extra_columns: str) -> None:
    """Require the input columns of `feature_table`, plus any needed by downstream steps."""
    require_columns(log, *FEATURE_INPUTS, *extra_columns, ts=TIME)


def with_features(
    log: DataFrame,
    rates: DataFrame,
    priors: Priors = PRIORS,
    since: int | None = None,
    before: int | None = None,
) -> DataFrame:
    """Add `FEATURES` to every row of a log, given a table of item rates.

    Pass the whole log and split it afterwards. Splitting first would reset each user's history on
    the first held-out day. Set `since` to return only rows from that day onwards: earlier days
    still count towards the history, without being joined and sorted themselves.
    Likewise, set `before` to return only rows before that day.
    """
    require_columns(log, *RESULT_KEY, "user_id", "price", "clicked", ts=TIME)
    log = log.drop(*FEATURES)
    hot_items, hot_users, hot_user_times, hot_searches = scan_hot_keys(
        log, ["item_id"], ["user_id"], USER_TIME_KEY, ["search_id"]
    )
    prior = priors.user_prior_ctr
    history = user_history(log, prior, hot_users).select(
        *USER_TIME_KEY, "user_prior_ctr"
    )
    rows = log if since is None else _complete_searches_since(log, since)
    searches = None
    if before is not None:
        rows = _complete_searches_before(rows, before)
    if hot_items.table_rows > _LARGE_LOG_ROWS:
        # Spark estimates an aggregate to be as large as its input. Materializing both exposes
        # their true sizes, avoiding a shuffle of the log for each one small enough to broadcast.
        rates = stored(project(rates, "item_id", *ITEM_FEATURES))
        history = stored(history)
        searches = None if hot_searches else _search_user_timestamps(rows)

    if searches is None:
        enriched = with_item_rates(rows, rates, priors, hot_items)
        enriched = salted_join(enriched, history, hot_user_times)
    else:
        # With no hot searches, search_id can salt hot items, and the log does not need sorting.
        enriched = with_item_rates(
            rows, with_hash_join_hint(rates), priors, hot_items, spread_by="search_id"
        )
        searches = salted_join(
            searches, history, hot_user_times, "inner", spread_by="search_id"
        )
        enriched = _join_within_searches(enriched, searches, hot_searches)
    enriched = enriched.fillna({"user_prior_ctr": prior.mean})
    if hot_searches:
        enriched = stored(enriched)
    # Apply the per-search windows last so that the output is partitioned by search for ranking.
    enriched = with_price_features(enriched, hot_searches).select(
        *log.columns, *FEATURES
    )
    enriched = enriched if before is None else training_days(enriched, before)
    return enriched if since is None else held_out_days(enriched, since)


def _complete_searches_since(log: DataFrame, since: int) -> DataFrame:
    """Filter out earlier days, keeping all rows of searches that end on or after day `since`."""
    day_ranges = _search_day_ranges(log).where(col("last") >= since)
    lower_bound = day_ranges.agg(least(F.min("first"), lit(since))).first()
    return log.where(col("day").isNull() | (col("day") >= lower_bound[0]))


def _complete_searches_before(log: DataFrame, before: int) -> DataFrame:
    """Filter out later days, keeping all rows of searches that start earlier than day `before`."""
    day_ranges = _search_day_ranges(log).where(col("first") < before)
    upper_bound = day_ranges.agg(greatest(F.max("last"), lit(before - 1))).first()
    return log.where(col("day").isNull() | (col("day") <= upper_bound[0]))


def _search_day_ranges(log: DataFrame) -> DataFrame:
    require_columns(log, "day")
    return log.groupBy("search_id").agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )


def _search_user_timestamps(log: DataFrame) -> DataFrame | None:
    """Return each search's distinct (user, ts) pairs, or None if any has too many or a null id."""
    user_times = stored(log.select("search_id", *USER_TIME_KEY).distinct())
    is_ineligible = col("search_id").isNull() | (col("count") > _MAX_MOMENTS_PER_SEARCH)
    return (
        user_times
        if user_times.groupBy("search_id").count().where(is_ineligible).isEmpty()
        else None
    )


def _join_within_searches(
    rows: DataFrame, history: DataFrame, hot_searches: HotKeys
) -> DataFrame:
    """Left-join on search, user and timestamp, sharing the price features' shuffle by search."""
    aliases = {name: f"_moment_{name}" for name in USER_TIME_KEY}
    history = hot_searches.shuffled(history).withColumnsRenamed(
        {"search_id": "_search", **aliases}
    )
    # Equality predicates would make user and timestamp join keys and trigger another shuffle.
    user_time_matches = [
        col(name).between(col(alias), col(alias)) for name, alias in aliases.items()
    ]
    join_conditions = [col("search_id") == col("_search"), *user_time_matches]
    joined = hot_searches.shuffled(rows).join(
        history.hint("shuffle_hash"), join_conditions, "left"
    )
    return joined.drop("_search", *aliases.values())


def feature_table(
    log: DataFrame,
    cutoff: int = DEFAULTS.cutoff,
    priors: Priors = PRIORS,
    held_out: bool = True,
) -> DataFrame:
    """Apply `with_features` using item rates computed from the log's days before the cutoff.

    If `held_out` is False, return only rows from those training days.
    """
    require_feature_inputs(log)
    rates = item_rates(training_days(log, cutoff), priors)
    return with_features(log, rates, priors, before=None if held_out else cutoff)


def serving_features(
    candidates: DataFrame,
    searches: DataFrame,
    rates: DataFrame,
    activity: DataFrame,
    priors: Priors = PRIORS,
) -> Pages:
    """Compute `FEATURES` for each distinct candidate, with user history as of its search time.

    `rates` comes from `item_rates` and `activity` from `user_activity`. Candidates with no
    matching search fall back to the user prior.
    """
    require_columns(searches, "search_id", "user_id", ts=TIME)
    unique_searches = searches.select("search_id", *USER_TIME_KEY).dropDuplicates(
        ["search_id"]
    )
    user_features = with_history_as_of(unique_searches, activity, priors.user_prior_ctr)
    return pool_features(candidates, user_features, rates, priors)


def pool_features(
    candidates: DataFrame,
    searches: DataFrame,
    rates: DataFrame,
    priors: Priors = PRIORS,
) -> Pages:
    """Compute `serving_features` for deduplicated searches that already have `user_prior_ctr`."""
    require_columns(candidates, *RESULT_KEY, "price")
    user_features = project(searches, "search_id", "user_prior_ctr")
    prior = priors.user_prior_ctr
    hot_items, hot_searches = scan_hot_keys(candidates, ["item_id"], ["search_id"])
    enriched = with_item_rates(
        candidates.select(*RESULT_KEY, "price"), rates, priors, hot_items
    )
    pools = (
        Pages.of(enriched, hot=hot_searches)
        .apply(with_price_features)
        .join(user_features)
    )
    return Pages.of(
        pools.map(lambda df: df.fillna({"user_prior_ctr": prior.mean})), *FEATURES
    )
