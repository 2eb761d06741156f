"""Test that micro-batches are ingested with one shuffle and no partition skew by day or search."""

from unittest import mock

from pyspark.sql.functions import spark_partition_id

from clickrank.operators.pages import new_results
from clickrank.operators.skew import HOT_ROWS_SETTING, TASK_ROWS_SETTING
from clickrank.sources.tables import Table
from clickrank.streaming.ingest import LogIngest
from tests.helpers import make_log, physical_plan, values


def apply_batch(job, rows):
    job.apply(job.plan(make_log(job.spark, rows)), 0)


def test_ingested_rows_are_shuffled_once(spark, out):
    job = LogIngest(spark, out)
    for items in ([1, 2, 2], [2, 3, 3]):
        with mock.patch.object(
            Table, "_write", autospec=True, side_effect=Table._write
        ) as write_spy:
            apply_batch(job, [{"item_id": item} for item in items])
        _, ingested_df, prepartitioned, *_ = write_spy.call_args.args
        assert (
            prepartitioned is True and physical_plan(ingested_df).count("Exchange") == 1
        )
    assert values(job.result(), "item_id") == [1, 2, 3]


def test_ingests_malformed_rows_and_deduplicates_null_keys_only_within_batch(
    spark, out
):
    job = LogIngest(spark, out)
    malformed_rows = [
        {"position": 1, "item_id": 1, "ts": None, "clicked": None, "day": -3},
        {"position": 2, "item_id": 1, "search_id": None},
        {"position": 3, "item_id": None},
    ]
    for rows in ([], malformed_rows * 2, [], malformed_rows):
        apply_batch(job, rows)
    ingested = values(job.result(), "position", "day", by="position")
    assert ingested == [(1, -3), (2, 0), (2, 0), (3, 0), (3, 0)]


def test_large_days_long_pages_and_duplicates_do_not_skew_partitions(spark):
    session = spark.newSession()
    session.conf.set(HOT_ROWS_SETTING, "100")
    session.conf.set(TASK_ROWS_SETTING, "1000")
    log = session.range(3_000).selectExpr(
        "CASE WHEN id < 1000 THEN id div 10 WHEN id < 2000 THEN -1 ELSE -2 END AS search_id",
        "least(id, 2000) AS item_id",
        "int(id div 1000) AS day",
    )
    new_df = new_results(log, log.where("item_id % 10 = 1"), ["day"])
    assert values(new_df, "item_id") == [
        item for item in range(2_001) if item % 10 != 1
    ]
    partition_counts = new_df.groupBy(spark_partition_id()).count()
    assert max(row["count"] for row in partition_counts.collect()) < 450
