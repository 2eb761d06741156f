"""Tests for Bloom filter pruning of rows that cannot match any event before the join."""

from unittest import mock

from clickrank.operators.feedback import attribute
from clickrank.operators.skew import split_by_bloom_filter
from clickrank.plans.late_feedback import LabelledLog
from clickrank.streaming.attribution import FeedbackAttribution
from tests.helpers import values


def log_and_events(spark):
    log = spark.range(2_000).selectExpr(
        "id div 20 AS search_id",
        "id AS item_id",
        "int(id % 20 + 1) AS position",
        "0 AS day",
        "5L AS ts",
        *[f"false AS {flag}" for flag in ("is_explore", "clicked", "booked")],
    )
    events_df = log.where("item_id % 500 = 0").selectExpr(
        "item_id AS event_id", "search_id", "item_id", "'click' AS kind", "9L AS ts"
    )
    return log.union(log), events_df


def test_saturated_bloom_filter_preserves_all_rows(spark, monkeypatch):
    monkeypatch.setattr("clickrank.operators.skew._MOST_FILTER_WORDS", 4)
    splits = split_by_bloom_filter(spark.range(1_000), spark.range(100), "id")
    candidates, pruned = (values(split_df, "id", by="id") for split_df in splits)
    assert candidates[:100] == list(range(100)) and sorted(candidates + pruned) == list(
        range(1_000)
    )


def test_merge_prefilters_join_input_and_preserves_all_impressions(spark, out):
    log, events_df = log_and_events(spark)
    labelled_log = LabelledLog(spark, out)
    labelled_log.add_impressions(log)
    with mock.patch(
        "clickrank.plans.late_feedback.attribute", wraps=attribute
    ) as attribute_spy:
        labelled_log._match(events_df)
    assert attribute_spy.call_args.args[1].count() < 100
    labelled_log.merge(events_df)
    assert values(labelled_log.log.read(), "clicked") == [
        item_id % 500 == 0 for item_id in range(2_000)
    ]


def test_micro_batch_prefilters_impressions_before_join(spark, out):
    log, events_df = log_and_events(spark)
    job = FeedbackAttribution(spark, out)
    with mock.patch(
        "clickrank.streaming.attribution.attribute", wraps=attribute
    ) as attribute_spy:
        job.apply(job.plan(log.limit(0), events_df), 0)
        job.apply(job.plan(log, events_df.limit(0)), 1)
    assert attribute_spy.call_args.args[1].count() < 100
    assert values(job.result(), "event_id") == [0, 500, 1_000, 1_500]
