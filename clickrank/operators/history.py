"""Point-in-time user history features.

History includes only strictly earlier activity. A page is ranked before any of its clicks exist,
so rows with the same `ts` are excluded from each other's history. Rows with a null user or
timestamp neither have history nor contribute to it.

The log is first aggregated to one row per user and timestamp, then running totals are computed.
"""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    try_add,
    try_subtract,
    when,
)

from clickrank.functions.numeric import MIN_BIGINT, is_true, smoothed_rate
from clickrank.functions.reshape import explode_structs, named_struct
from clickrank.operators.pages import RESULT_KEY
from clickrank.operators.skew import HotKeys, find_hot_keys, salted_join, scan_hot_keys
from clickrank.operators.windows import running_max, running_sum, with_running_totals
from clickrank.settings import DAY, PRIORS, WEEK, Prior
from clickrank.sources.schema import TIME, require_columns

USER_TIME_KEY = ["user_id", "ts"]
RECENT_WINDOWS = MappingProxyType({"1d": DAY, "7d": WEEK})


def has_user_and_time() -> Column:
    """Return a predicate that is true when both `user_id` and `ts` are non-null."""
    return col("user_id").isNotNull() & col("ts").isNotNull()


def user_activity(log: DataFrame) -> DataFrame:
    """Count `impressions` and `clicks` per user and `ts`, which may have a timestamp type."""
    require_columns(log, "user_id", "clicked", ts=TIME)
    return (
        log.where(has_user_and_time())
        .groupBy(*USER_TIME_KEY)
        .agg(F.count("*").alias("impressions"), count_if("clicked").alias("clicks"))
    )


def _cumulative_history(
    activity: DataFrame, hot_users: HotKeys, prior: Prior
) -> DataFrame:
    totals = {
        "earlier_impressions": running_sum("impressions"),
        "earlier_clicks": running_sum("clicks"),
    }
    rate = smoothed_rate("earlier_clicks", "earlier_impressions", prior)
    history = with_running_totals(activity, hot_users, ["ts"], totals)
    return history.select(*USER_TIME_KEY, *totals, rate.alias("user_prior_ctr"))


def user_history(
    log: DataFrame,
    prior: Prior = PRIORS.user_prior_ctr,
    hot_users: HotKeys | None = None,
) -> DataFrame:
    """Compute `earlier_impressions`, `earlier_clicks` and `user_prior_ctr` per user and `ts`."""
    activity = user_activity(log)
    if hot_users is None:
        hot_users = find_hot_keys(log.where(has_user_and_time()), "user_id")
    return _cumulative_history(activity, hot_users, prior)


def with_history_as_of(
    rows: DataFrame, activity: DataFrame, prior: Prior = PRIORS.user_prior_ctr
) -> DataFrame:
    """Add the `user_history` columns for each row's `user_id` as of its `ts`.

    `activity` has the schema of `user_activity` and may contain duplicate (user, ts) keys. The
    lookup keys are unioned into it with zero counts, which avoids a range join.
    """
    require_columns(rows, "user_id", ts=TIME)
    require_columns(activity, "user_id", "impressions", "clicks", ts=TIME)
    zero_counts = {"impressions": lit(0), "clicks": lit(0)}
    lookup_rows = rows.select(*USER_TIME_KEY).withColumns(zero_counts)
    combined = activity.select(*lookup_rows.columns).unionByName(lookup_rows)
    hot_users, hot_user_times = scan_hot_keys(combined, ["user_id"], USER_TIME_KEY)
    timeline = (
        combined.where(has_user_and_time())
        .groupBy(*USER_TIME_KEY)
        .agg(*[F.sum(count).alias(count) for count in zero_counts])
    )
    history = _cumulative_history(timeline, hot_users, prior)
    defaults = {
        "earlier_impressions": 0,
        "earlier_clicks": 0,
        "user_prior_ctr": prior.mean,
    }
    return salted_join(rows.drop(*defaults), history, hot_user_times).fillna(defaults)


def inclusive_user_history(
    log: DataFrame, prior: Prior = PRIORS.user_prior_ctr
) -> DataFrame:
    """Compute `next_prior_ctr`, each user's smoothed CTR up to and including each `ts`.

    This is the feature value that applies after `ts`, until the user's next activity.
    """
    hot_users = find_hot_keys(log.where(has_user_and_time()), "user_id")
    totals = {
        f"earlier_{count}": running_sum(count) for count in ("clicks", "impressions")
    }
    history = with_running_totals(user_activity(log), hot_users, ["ts"], totals)
    inclusive_counts = [
        col(count) + col(f"earlier_{count}") for count in ("clicks", "impressions")
    ]
    return history.select(
        *USER_TIME_KEY, smoothed_rate(*inclusive_counts, prior).alias("next_prior_ctr")
    )


def with_latest_history(
    rows: DataFrame, history: DataFrame, prior: Prior = PRIORS.user_prior_ctr
) -> DataFrame:
    """Add `user_prior_ctr` from the user's latest `history` record strictly before each row's `ts`.

    `history` can be any subset of the `inclusive_user_history` output that contains those records,
    so no totals are recomputed.
    """
    require_columns(rows, "user_id", ts=TIME)
    combined = history.unionByName(
        rows.select(*USER_TIME_KEY), allowMissingColumns=True
    )
    hot_users, hot_user_times = scan_hot_keys(combined, ["user_id"], USER_TIME_KEY)
    rate = F.max("next_prior_ctr")
    timeline = combined.where(has_user_and_time()).groupBy(*USER_TIME_KEY)
    snapshots = timeline.agg(
        when(rate.isNotNull(), named_struct(ts=col("ts"), rate=rate)).alias("known")
    )
    latest = with_running_totals(
        snapshots, hot_users, ["ts"], {"latest": running_max("known")}
    )
    as_of_rates = latest.select(
        *USER_TIME_KEY, col("latest.rate").alias("user_prior_ctr")
    )
    joined = salted_join(rows.drop("user_prior_ctr"), as_of_rates, hot_user_times)
    return joined.fillna({"user_prior_ctr": prior.mean})


def recent_user_ctr(
    log: DataFrame,
    windows: Mapping[str, int] = RECENT_WINDOWS,
    prior: Prior = PRIORS.user_prior_ctr,
) -> DataFrame:
    """Compute `impressions_<name>` and `ctr_<name>` over trailing windows per user and `ts`.

    `windows` maps names to durations in seconds. A sliding frame would re-aggregate the whole
    window for every row. Instead, activity emits a positive delta when it occurs and a negative
    delta when it expires, so a single running sum is enough.
    """
    require_columns(log, "ts")
    window_metrics = [
        (metric, name) for name in windows for metric in ("impressions", "clicks")
    ]
    columns = [f"{metric}_{name}" for metric, name in window_metrics]

    def build_delta(ts: Column, is_activity: bool, signs: Mapping[str, int]) -> Column:
        changes = [col(metric) * signs.get(name, 0) for metric, name in window_metrics]
        return named_struct(
            ts=ts.cast("long"), real=is_activity, **dict(zip(columns, changes))
        )

    deltas = [build_delta(col("ts"), True, dict.fromkeys(windows, 1))] + [
        build_delta(try_add("ts", lit(seconds)), False, {name: -1})
        for name, seconds in windows.items()
    ]
    net_deltas = (
        user_activity(log)
        .select("user_id", explode_structs(deltas))
        .where(col("ts").isNotNull())
        .groupBy(*USER_TIME_KEY)
        .agg(
            F.max("real").alias("real"),
            *[F.sum(column).alias(column) for column in columns],
        )
    )
    hot_users = find_hot_keys(log.where(has_user_and_time()), "user_id")
    totals = {column: running_sum(column) for column in columns}
    return (
        with_running_totals(net_deltas, hot_users, ["ts"], totals)
        .where("real")
        .select(
            *USER_TIME_KEY,
            *[f"impressions_{name}" for name in windows],
            *[
                smoothed_rate(f"clicks_{name}", f"impressions_{name}", prior).alias(
                    f"ctr_{name}"
                )
                for name in windows
            ],
        )
    )


def user_item_history(log: DataFrame) -> DataFrame:
    """Summarize the user's earlier interactions with the item for each distinct impression."""
    columns = [*RESULT_KEY, *USER_TIME_KEY, "clicked", "booked"]
    require_columns(log, *columns)
    valid_rows = log.where(has_user_and_time()).select(*columns)
    user_item_key = ["user_id", "item_id"]
    hot_pairs, hot_pair_times = scan_hot_keys(
        valid_rows, user_item_key, [*user_item_key, "ts"]
    )
    totals = {
        "times_shown": running_sum(lit(1)),
        "times_clicked": running_sum(is_true("clicked").cast("int")),
        "times_booked": running_sum(is_true("booked").cast("int")),
        "last_click": running_max(when(col("clicked"), col("ts"))),
    }

    def add_unskewed_history(df: DataFrame) -> DataFrame:
        by_time = Window.partitionBy(*user_item_key).orderBy(
            greatest("ts", lit(MIN_BIGINT + 1))
        )
        preceding = by_time.rangeBetween(Window.unboundedPreceding, -1)
        return (hot_pairs.shuffled(df) if hot_pairs else df).withColumns(
            {
                name: total.fold(total.value).over(preceding)
                for name, total in totals.items()
            }
        )

    def add_skewed_history(df: DataFrame) -> DataFrame:
        partial_totals = df.groupBy(*user_item_key, "ts").agg(
            *[total.fold(total.value).alias(name) for name, total in totals.items()]
        )
        merge_aggregates = {name: total.of(name) for name, total in totals.items()}
        history = with_running_totals(
            partial_totals, hot_pairs, ["ts"], merge_aggregates
        )
        return salted_join(df, history, hot_pair_times, spread_by="search_id")

    count_columns = ["times_shown", "times_clicked", "times_booked"]
    deduplicated = hot_pairs.cluster(valid_rows).distinct()
    null_key_rows = log.where(~has_user_and_time()).select(*RESULT_KEY).distinct()
    return (
        hot_pairs.route(deduplicated, add_unskewed_history, add_skewed_history)
        .withColumn("seconds_since_click", try_subtract("ts", "last_click"))
        .select(*RESULT_KEY, *count_columns, "seconds_since_click")
        .unionByName(null_key_rows, allowMissingColumns=True)
        .fillna(0, count_columns)
    )
