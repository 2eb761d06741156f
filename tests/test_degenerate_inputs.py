"""Tests for queries on empty tables and on timestamps at the int64 limits."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from clickrank.queries.catalog import QUERIES
from clickrank.settings import LOG_ORIGIN
from clickrank.sources.schema import SCHEMAS
from tests.helpers import make_log, make_table


@pytest.fixture(scope="module")
def bare_dir(tiny_dir, tmp_path_factory):
    """Write an impression log with no held-out days. All other tables are empty."""
    directory = tmp_path_factory.mktemp("bare")
    for name in SCHEMAS:
        table = pq.read_table(f"{tiny_dir}/{name}.parquet")
        filtered = (
            table.filter(pc.field("day") < 24)
            if name == "impressions"
            else table.slice(0, 0)
        )
        pq.write_table(filtered, directory / f"{name}.parquet")
    return str(directory)


@pytest.mark.parametrize(
    "name, variants, figures",
    [
        ("click_auc", 4, (0, 0, None, 0, None)),
        ("compare_orderings", 4, (None, None, 0, 0)),
        ("counterfactual_click_value", 4, (0, None, None, None)),
        ("explore_replay", 4, (0, 0, 0, None, None)),
        ("ndcg_bootstrap_interval", 4, (0, None, None, None)),
        ("popularity_window_sweep", 9, (0, None)),
        ("ranker_agreement", 6, (0, None, None)),
        ("ranker_paired_test", 3, (0, 0, 0, None, None, None)),
        ("slate_retrieval_quality", 4, (0, None, None, None)),
    ],
)
def test_report_returns_one_row_per_variant_on_empty_input(
    spark, bare_dir, name, variants, figures
):
    rows = QUERIES[name].run(spark, bare_dir).collect()
    assert [row[-len(figures) :] for row in rows] == [figures] * variants


@pytest.mark.parametrize(
    "name",
    [
        "app_log_import",
        "build_slates",
        "candidate_generation",
        "cold_start_report",
        "exposure_concentration",
        "metrics_by_segment",
        "score_calibration",
        "serving_features",
        "stream_app_page_upsert",
        "stream_feedback_attribution",
        "stream_slate_serving",
        "visitor_history_ctr",
    ],
)
def test_empty_input_returns_no_rows(spark, bare_dir, name):
    assert QUERIES[name].run(spark, bare_dir).collect() == []


def test_merging_empty_feedback_preserves_labels(spark, bare_dir):
    merged = QUERIES["late_feedback_merge"].run(spark, bare_dir)
    log = spark.read.parquet(f"{bare_dir}/impressions.parquet").selectExpr(
        "*", "0 AS events"
    )
    assert set(merged.collect()) == set(log.select(*merged.columns).collect())


@pytest.fixture(scope="module")
def endless_dir(spark, tmp_path_factory):
    """Write clicks by one user on one item at timestamps int64 min, zero and int64 max."""
    directory = tmp_path_factory.mktemp("endless")
    timestamps = [-(2**63), 0, 2**63 - 1]
    rows = [{"search_id": n, "item_id": 1, "ts": ts} for n, ts in enumerate(timestamps)]
    log = [{**row, "clicked": True, "logged_at": LOG_ORIGIN} for row in rows]
    click = {"kind": "click", "received_at": LOG_ORIGIN}
    events = [{**row, **click, "event_id": row["search_id"]} for row in rows]
    make_log(spark, log).write.parquet(f"{directory}/impressions.parquet")
    make_table(spark, "feedback_events", events).write.parquet(
        f"{directory}/feedback_events.parquet"
    )
    return str(directory)


@pytest.mark.parametrize(
    "name, column, total",
    [
        ("late_feedback_merge", "events", 3),
        ("stream_feedback_attribution", "position", 3),
        ("stream_hourly_engagement", "clicks", 3),
        ("stream_log_ingest", "position", 3),
        ("user_item_history", "times_clicked", 0 + 1 + 2),
    ],
)
def test_jobs_handle_extreme_timestamps(spark, endless_dir, name, column, total):
    rows = QUERIES[name].run(spark, endless_dir).collect()
    assert (len(rows), sum(row[column] for row in rows)) == (3, total)
