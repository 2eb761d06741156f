"""Streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import random
import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clickrank import Boosting, SchemaError, Settings, read_table
from clickrank.plans.serving import candidate_features
from clickrank.queries import streams
from clickrank.settings import DAY, LOG_ORIGIN
from clickrank.streaming.attribution import FeedbackAttribution
from clickrank.streaming.backfill import backfill, replay
from clickrank.streaming.ingest import AppPageUpsert, LogIngest
from clickrank.streaming.job import read_stream
from clickrank.streaming.quality import NdcgMonitor
from clickrank.streaming.serving import ModelScoring, SlateServing
from clickrank.streaming.totals import (
    HourlyEngagement,
    LiveItemRates,
    LivePropensity,
    LiveUserHistory,
)
from tests.helpers import (
    assert_same_rows,
    crash_after_commit,
    data_files,
    make_log,
    partitions_read,
    run_sql,
    make_table,
    values,
)


def split_into_random_files(data_dir, table, output_dir):
    """Randomly split a table into two files, so pages and duplicate rows can span both."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    indices = random.Random(5).sample(range(arrow_table.num_rows), arrow_table.num_rows)
    Path(output_dir).mkdir(parents=True)
    for part in range(2):
        pq.write_table(
            arrow_table.take(indices[part::2]), f"{output_dir}/{part}.parquet"
        )
    return output_dir


def run_to_completion(job, input_dirs):
    input_streams = [
        read_stream(job.spark, *source, 1) for source in zip(job.sources, input_dirs)
    ]
    job.start(*input_streams).awaitTermination()


@pytest.mark.parametrize(
    "kind, commits, sql",
    [
        (LogIngest, 2, streams.STREAM_LOG_INGEST_SQL),
        (AppPageUpsert, 1, streams.STREAM_APP_PAGE_UPSERT_SQL),
        (LivePropensity, 2, streams.STREAM_POSITION_PROPENSITY_SQL),
        (LiveItemRates, 1, streams.STREAM_ITEM_RATES_SQL),
        (LiveUserHistory, 2, streams.STREAM_USER_HISTORY_SQL),
        (HourlyEngagement, 1, streams.STREAM_HOURLY_ENGAGEMENT_SQL),
        (FeedbackAttribution, 3, streams.STREAM_FEEDBACK_ATTRIBUTION_SQL),
        (NdcgMonitor, 3, streams.STREAM_NDCG_MONITOR_SQL),
        (SlateServing, 1, streams.STREAM_SLATE_SERVING_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_restart_after_crash_processes_rows_exactly_once(
    spark, awkward_dir, out, kind, commits, sql
):
    input_dirs = [
        split_into_random_files(awkward_dir, table, f"{out}/in/{table}")
        for table in kind.sources
    ]
    static_dfs = [
        read_table(spark, f"{awkward_dir}/{table}.parquet") for table in kind.static
    ]
    with crash_after_commit(commits), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        run_to_completion(kind(spark, out, *static_dfs), input_dirs)

    restarted_job = kind(spark, out, *static_dfs)
    run_to_completion(restarted_job, input_dirs)
    expected = run_sql(sql, awkward_dir)
    assert_same_rows(
        restarted_job.result().select(*expected.column_names).toArrow(), expected
    )


def test_streaming_scores_match_batch_without_refitting_on_restart(
    spark, awkward_dir, out
):
    candidates, searches, impressions = (
        read_table(spark, f"{awkward_dir}/{table}.parquet")
        for table in ("candidates", "searches", "impressions")
    )
    input_dirs = [split_into_random_files(awkward_dir, "searches", f"{out}/in")]
    job = ModelScoring(
        spark, out, candidates, impressions, Settings(boosting=Boosting(3, 4))
    )
    with crash_after_commit(1), pytest.raises(StreamingQueryException, match="Crash"):
        run_to_completion(job, input_dirs)

    # Fitting on an empty log would fail, so the restarted job must reuse the saved model.
    restarted_job = ModelScoring(spark, out, candidates, impressions.limit(0))
    run_to_completion(restarted_job, input_dirs)
    matched_candidates = candidates.join(searches, "search_id", "left_semi")
    expected = job.model.score(
        candidate_features(matched_candidates, searches, impressions).rows
    )
    assert_same_rows(
        restarted_job.result().select(*expected.columns).toArrow(), expected.toArrow()
    )


def make_traffic_table(spark, table, row_ids):
    """Build a source table with one uniquely keyed row per ID, spread over twelve days."""
    rows = []
    for row_id in row_ids:
        day = row_id % 12
        timestamp = LOG_ORIGIN + timedelta(days=day)
        keys = dict.fromkeys(["search_id", "user_id", "item_id", "event_id"], row_id)
        rows.append(
            {
                **keys,
                "page_key": str(row_id),
                "day": day,
                "ts": day * DAY,
                "revision": 1,
            }
            | {
                "logged_at": timestamp,
                "uploaded_at": timestamp,
                "kind": "click",
                "position": 1,
            }
            | {
                "city_id": 1,
                "price": 9.0,
                "clicked": row_id % 3 == 0,
                "is_explore": True,
            }
        )
    columns = make_table(spark, table, []).columns
    return make_table(
        spark, table, [{name: row.get(name) for name in columns} for row in rows]
    )


@pytest.mark.parametrize(
    "kind, most_read",
    [
        (LogIngest, 1),
        (LiveItemRates, 1),
        (LiveUserHistory, 1),
        (HourlyEngagement, 1),
        (NdcgMonitor, 2),
        (SlateServing, 1),
        (ModelScoring, 4),
        (FeedbackAttribution, 10),
        (AppPageUpsert, 12),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_small_batch_reads_and_rewrites_only_affected_partitions(
    spark, out, kind, most_read
):
    def run_batch(batch_id, row_ids):
        job.apply(
            job.plan(
                *[make_traffic_table(spark, table, row_ids) for table in kind.sources]
            ),
            batch_id,
        )

    def list_partitioned_files():
        return {file for file in data_files(out) if "=" in file}

    job_kwargs = (
        {"settings": Settings(boosting=Boosting(1, 1))} if kind is ModelScoring else {}
    )
    job = kind(
        spark,
        out,
        *[make_traffic_table(spark, table, range(60)) for table in kind.static],
        **job_kwargs,
    )
    run_batch(0, range(59))
    files_before = list_partitioned_files()
    with partitions_read(out) as scanned_partitions:
        run_batch(1, [59])
    assert 1 <= len(scanned_partitions) <= most_read
    assert len(set(re.findall(r"bucket=\d+", " ".join(scanned_partitions)))) <= 1
    assert len(files_before - list_partitioned_files()) <= 1 < len(files_before)


def test_live_propensity_is_null_until_top_position_has_a_click(spark, out):
    def append_impressions(position, *clicks):
        rows = [
            {"is_explore": True, "position": position, "clicked": click}
            for click in clicks
        ]
        make_log(spark, rows).coalesce(1).write.parquet(f"{out}/in", mode="append")

    job = LivePropensity(spark, out)
    append_impressions(2, True, False)
    query = job.start(
        read_stream(spark, "impressions", f"{out}/in"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert values(job.result(), "propensity", by="position") == [None]
        append_impressions(1, True)
        query.processAllAvailable()
        assert values(job.result(), "propensity", by="position") == [1, 0.5]
    finally:
        query.stop()


@pytest.mark.parametrize("files", [1, 4, 7])
def test_replay_yields_multiple_batches_and_copies_only_when_needed(
    spark, tiny_log, out, files
):
    tiny_log.repartition(files).write.parquet(f"{out}/log")
    batch_sizes = []
    writer = replay(spark, "impressions", f"{out}/log", f"{out}/landing").writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{out}/state"
    ).awaitTermination()
    assert (
        len(batch_sizes) >= 3
        and min(batch_sizes) > 0
        and sum(batch_sizes) == tiny_log.count()
    )
    assert Path(out, "landing").exists() == (files == 1)


def test_job_rejects_existing_tables_without_checkpoint(spark, tiny_dir, out):
    job = LiveItemRates(spark, out)
    job.table("rates").append(spark.range(1))
    with pytest.raises(FileNotFoundError, match="checkpoint is gone"):
        run_to_completion(
            job, [split_into_random_files(tiny_dir, "impressions", f"{out}/in")]
        )


def test_backfill_rejects_table_missing_required_column(spark, tiny_log, out):
    tiny_log.drop("booked").write.parquet(f"{out}/log")
    with pytest.raises(SchemaError, match="'booked' is missing"):
        backfill(LiveItemRates(spark, out), f"{out}/log")
