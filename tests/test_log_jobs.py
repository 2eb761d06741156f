"""Test the output, idempotency and crash recovery of jobs that write and maintain logs."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from clickrank import FEATURES, SchemaError, feature_table, read_table
from clickrank.plans import preparation
from clickrank.plans.late_feedback import LabelledLog
from clickrank.plans.loading import (
    APP_LOG_ROLES,
    import_app_log,
    load_impressions,
    load_report,
)
from clickrank.plans.rolling_rates import RollingItemRates
from clickrank.settings import DAY, LOG_ORIGIN, WEEK
from tests.helpers import (
    Crash,
    assert_same_rows,
    crash_after_commit,
    file_scans,
    make_log,
    partitions_read,
    make_table,
    values,
)


def on_day(day, **fields):
    return {"day": day, "ts": day * DAY, **fields}


def test_split_and_debias_preserve_all_rows_and_columns(tiny_log, out):
    assert_same_rows(preparation.split_log(tiny_log, out).toArrow(), tiny_log.toArrow())
    weighted = preparation.debias_log(tiny_log, f"{out}/weighted")
    assert_same_rows(weighted.drop("ips_weight").toArrow(), tiny_log.toArrow())


def test_each_training_row_is_vectorized_or_rejected(spark, tiny_log, out):
    examples = preparation.write_training_examples(tiny_log, out).collect()
    rejected = spark.read.parquet(f"{out}/set_aside").collect()
    assert all(
        list(row.features) == [row[name] for name in FEATURES] for row in examples
    )
    assert len(examples) + len(rejected) == tiny_log.where("day < 24").count()
    assert {row.reason for row in rejected} == {"no_label", "bad_feature"}


def test_reload_overwrites_only_affected_partitions_in_both_tables(spark, out):
    initial_rows = [
        on_day(0),
        on_day(0, price=-1.0),
        on_day(1, clicked=None),
        on_day(2),
    ]
    load_impressions(make_log(spark, initial_rows), out)
    corrected = make_log(
        spark, [on_day(1, item_id=3)] * 3 + [on_day(2, item_id=4, grade=3)]
    )
    for _ in range(2):
        loaded = load_impressions(corrected, out)
        assert values(loaded.log, "item_id", "copies") == [(1, 0), (3, 2)]
        assert values(loaded.quarantine, "day", "reason") == [
            (0, "bad_price"),
            (2, "bad_grade"),
        ]
    assert loaded.log.columns == [*corrected.columns, "copies"]
    assert load_report(loaded).count() == 4
    assert [
        spark.read.parquet(f"{out}/{name}").count() for name in ("log", "quarantine")
    ] == [2, 2]


def test_app_import_records_rejection_reasons_for_pages_and_entries(spark, out):
    room = {"listing": "room", "cents": 1_050}
    pages = [
        {
            "page_key": "a",
            "shown_at": LOG_ORIGIN,
            "results": [None, {"cents": 1}, room, room],
        },
        {"page_key": "b", "shown_at": None, "results": [room]},
        {
            "page_key": "c",
            "shown_at": LOG_ORIGIN - timedelta(microseconds=1),
            "results": [room],
        },
        {"page_key": "d", "shown_at": LOG_ORIGIN, "results": []},
    ]
    uploads = make_table(
        spark, "app_pages", [{**page, "revision": 1} for page in pages]
    )
    loaded = import_app_log(
        uploads.withColumnRenamed("arm", "mode"), out, {"arm": "mode"}
    )
    assert values(loaded.log, "position", "price", by="position") == [(3, 10.5)]
    assert values(
        loaded.quarantine, "position", "reason", by=["search_key", "position"]
    ) == [
        (1, "null_entry"),
        (2, "no_listing"),
        (4, "repeated_listing"),
        (None, "no_time"),
        (None, "before_origin"),
        (None, "no_results"),
    ]


@pytest.mark.parametrize("entry", ["1", "struct('room' AS listing, 'dear' AS cents)"])
def test_app_import_validates_entry_schema(spark, out, entry):
    uploads = make_table(spark, "app_pages", []).withColumn(
        "results", expr(f"array({entry})")
    )
    with pytest.raises(SchemaError, match="must hold structs|'cents' must be a number"):
        import_app_log(uploads, out)


def test_imported_app_log_can_be_featurized(spark, tiny_dir, out):
    imported = import_app_log(
        read_table(spark, f"{tiny_dir}/app_pages.parquet"), out
    ).log
    features_df = feature_table(read_table(spark, f"{out}/log", APP_LOG_ROLES))
    assert (
        features_df.dropna(subset=["item_ctr", "user_prior_ctr"]).count()
        == imported.count()
        > 0
    )


def make_events(spark, *rows):
    columns = ("event_id", "item_id", "kind", "ts")
    events = [{"search_id": 1, **dict(zip(columns, row))} for row in rows]
    return make_table(spark, "feedback_events", events)


@pytest.fixture
def store(spark, out):
    store = LabelledLog(spark, out)
    store.add_impressions(
        make_log(spark, [on_day(0, clicked=None), on_day(1, clicked=None)])
    )
    return store


def read_labels(store):
    return values(store.log.read(), "clicked", "booked", "events")


def test_merge_deduplicates_feedback_and_leaves_other_partitions_untouched(
    spark, store
):
    day_1_files = store.log.read([(1,)]).inputFiles()
    click = (1, 1, "click", 0)
    booking = (2, 1, "booking", WEEK)
    ineligible_events = [
        (3, 1, "click", WEEK + 1),
        (4, 2, "booking", DAY - 1),
        (5, 2, "save", DAY),
    ]
    store.merge(make_events(spark, booking, *ineligible_events))
    store.merge(make_events(spark, click, click, booking, *ineligible_events))
    store.add_impressions(make_log(spark, [on_day(0, clicked=None)]))
    assert read_labels(store) == [(True, True, 2), (None, False, 0)]
    assert values(store.unmatched.read(), "event_id", by="event_id") == [3, 4]
    assert store.log.read([(1,)]).inputFiles() == day_1_files


@pytest.mark.parametrize("commits", [1, 2])
def test_merge_can_be_retried_after_crash(spark, store, commits):
    events = make_events(spark, (1, 1, "click", 5), (2, 9, "click", 5))
    with crash_after_commit(commits), pytest.raises(Crash):
        store.merge(events)
    store.merge(events)
    assert read_labels(store) == [(True, False, 1), (None, False, 0)]
    assert store.applied.read().count() == store.unmatched.read().count() == 1


def test_events_arriving_before_impressions_produce_same_tables(spark, out):
    # The second impression's timestamp is weeks outside its day partition.
    log = make_log(spark, [on_day(0), {"day": 1, "ts": 40 * DAY}, on_day(2)])
    events = make_events(
        spark, (1, 1, "click", 5), (2, 2, "booking", 47 * DAY), (3, 3, "click", 0)
    )
    in_order = LabelledLog(spark, f"{out}/usual")
    out_of_order = LabelledLog(spark, f"{out}/early")
    in_order.add_impressions(log)
    in_order.merge(events)
    out_of_order.merge(events)
    out_of_order.add_impressions(log)
    for store in (in_order, out_of_order):
        assert read_labels(store) == [
            (True, False, 1),
            (True, True, 1),
            (False, False, 0),
        ]
        assert values(store.unmatched.read(), "event_id") == [3]


def test_merge_prunes_partitions_outside_attribution_window(spark, store):
    store.add_impressions(make_log(spark, [on_day(20, item_id=3)]))
    with partitions_read(store.log.path) as scanned_partitions:
        store.merge(make_events(spark, (1, 3, "click", 21 * DAY)))
    assert scanned_partitions == {"day=20"}


def test_merge_scans_log_once_to_match_and_once_to_rewrite(spark, store):
    with file_scans() as scans:
        store.merge(make_events(spark, (1, 1, "click", 5)))
    scanned_paths = [
        scan.relation().location().rootPaths().toString() for scan in scans
    ]
    assert sum(f"{store.log.path}/day=" in path for path in scanned_paths) == 2
    assert read_labels(store) == [(True, False, 1), (None, False, 0)]


def test_partition_rewrite_preserves_existing_labels_and_rows_with_nulls(spark, out):
    store = LabelledLog(spark, out)
    log = make_log(spark, [{}, {}, {"ts": None, "clicked": None}, {"search_id": None}])
    store.add_impressions(log.union(log))
    store.merge(make_events(spark, (1, 1, "booking", 100), (2, 3, "click", 100)))
    store.merge(make_events(spark))
    store.merge(
        make_events(spark, *[(3, 2, "click", 100), (4, 2, "booking", None)] * 2)
    )
    assert read_labels(store) == [
        (True, True, 1),
        (True, False, 1),
        (None, False, 0),
        (False, False, 0),
    ]
    assert values(store.unmatched.read(), "event_id", by="event_id") == [2, 4]


def test_completed_job_cleans_up_scratch_tables(spark, tiny_log, out):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    tables_before = set(checkpoint_dir.glob("table-*"))
    preparation.write_training_examples(tiny_log, out)
    assert set(checkpoint_dir.glob("table-*")) == tables_before


def test_rolling_window_evicts_expired_days_and_items(spark, out):
    rolling = RollingItemRates(spark, out, days=2)
    rolling.upsert(
        make_log(spark, [on_day(0, item_id=1), on_day(1, item_id=2)]), "monday"
    )
    late_rows = [
        on_day(1, item_id=2, clicked=True),
        on_day(0, item_id=2),
        on_day(2, item_id=3),
    ]
    rolling.upsert(make_log(spark, late_rows), "tuesday")
    rates = values(
        rolling.rates.read(), "item_id", "impressions", "last_day", "item_ctr"
    )
    assert rates == [(2, 2, 1, 3 / 42), (3, 1, 2, 2 / 41)]
    assert values(spark.read.parquet(f"{out}/daily"), "day", by="day") == [1, 2]


def test_upsert_is_idempotent_for_replayed_batch(spark, out):
    rolling = RollingItemRates(spark, out)
    batch_df = make_log(spark, [on_day(0)])
    with crash_after_commit(1), pytest.raises(Crash):
        rolling.upsert(batch_df, "monday")
    for batch_id in ("monday", "tuesday", "monday"):
        rolling.upsert(batch_df, batch_id)
    assert values(rolling.rates.read(), "impressions") == [2]
