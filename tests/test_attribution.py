"""Tests for file scans and edge-case rows in attribution stream micro-batches."""

from clickrank.settings import WEEK
from clickrank.streaming.attribution import FeedbackAttribution
from tests.helpers import file_scans, make_log, make_table, values


def apply_batch(job, impressions, *events):
    columns = ("event_id", "search_id", "item_id", "ts")
    clicks = [{"kind": "click", **dict(zip(columns, event))} for event in events]
    streams = make_log(job.spark, impressions), make_table(
        job.spark, "feedback_events", clicks
    )
    job.apply(job.plan(*streams), 0)


def test_batch_scans_impressions_only_to_summarize_join_and_write(spark, out):
    job = FeedbackAttribution(spark, out)
    apply_batch(job, [{"search_id": 1}], (1, 2, 1, 105))
    with file_scans() as scans:
        apply_batch(job, [{"search_id": 2}], (2, 1, 1, 106), (3, 2, 1, 107))
    assert (
        sum("isnull(event_id" in scan.dataFilters().toString() for scan in scans) == 3
    )
    assert values(job.result(), "delay_seconds", by="event_id") == [5, 6, 7]


def test_emits_each_match_once_despite_duplicates_nulls_and_empty_batches(spark, out):
    job = FeedbackAttribution(spark, out)
    impressions = [{"item_id": 1, "position": None}, {"item_id": 2, "ts": None}] * 2
    early_event = (1, 1, 1, 100)
    late_event = (2, 1, 1, 100 + WEEK)
    unmatched_events = [
        (3, None, 1, 100),
        (4, 1, 1, None),
        (5, 1, 2, 100),
        (6, 1, 1, 101 + WEEK),
    ]
    apply_batch(job, [])
    apply_batch(job, [], early_event, early_event, *unmatched_events)
    apply_batch(job, impressions, early_event)
    apply_batch(job, impressions, early_event, late_event, *unmatched_events)
    actual = values(
        job.result(), "event_id", "position", "delay_seconds", by="event_id"
    )
    assert actual == [(1, None, 0), (2, None, WEEK)]
    assert values(job.events.read(), "event_id", by="event_id") == [1, 5, 6]
    assert job.impressions.read().count() == 1
