"""Tests for settings, schema validation, readers, scratch directories and table maintenance."""

from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat, unix_seconds

from clickrank import Boosting, Prior, SchemaError, Settings, read_log, read_table
from clickrank.sources.deliveries import split_into_deliveries
from clickrank.sources.files import build_once
from clickrank.sources.readers import write_table
from clickrank.sources.schema import map_roles, require_columns
from clickrank.sources.scratch import (
    local_table,
    scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
)
from clickrank.sources.tables import BUCKETS_SETTING, Table, get_bucket_function
from tests.helpers import (
    Crash,
    assert_same_rows,
    data_files,
    file_scans,
    make_log,
    values,
)


def test_cutoff_is_derived_from_settings():
    assert [Settings(num_days).cutoff for num_days in (30, 24, 2)] == [24, 19, 1]
    assert all(
        Settings().with_cutoff(day, day + 6).cutoff == day for day in range(1, 400)
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: Settings(days=1),
        lambda: Settings(clip=0),
        lambda: Settings(train_fraction=1.5),
        lambda: Boosting(trees=0),
        lambda: Boosting(subsampling=0),
        lambda: Prior(3, 2),
        lambda: Prior(0, 0),
    ],
)
def test_rejects_invalid_settings(make):
    with pytest.raises(ValueError):
        make()


def test_schema_error_lists_all_invalid_columns(spark):
    log = make_log(spark, [{}]).drop("position").withColumn("clicked", lit("yes"))
    with pytest.raises(
        SchemaError, match="'position' is missing.*'clicked' must be a boolean"
    ):
        require_columns(log, "search_id", "position", "clicked")


def test_read_log_maps_custom_column_names_to_roles(spark, out):
    make_log(spark, [{"clicked": True}]).withColumnRenamed(
        "clicked", "tap"
    ).write.parquet(out)
    assert read_log(
        spark, out, {"clicked": "tap"}, ["item_id", "clicked"]
    ).collect() == [(1, True)]
    with pytest.raises(SchemaError, match="'clicked' is missing"):
        read_log(spark, out)


@pytest.mark.parametrize(
    "roles", [{"a": "missing"}, {"ts": "day"}, {"a": "ts", "b": "ts"}]
)
def test_rejects_invalid_role_mapping(spark, roles):
    with pytest.raises(SchemaError):
        map_roles(make_log(spark, [{}]), roles)


def test_reads_timestamp_ntz_as_utc(spark, out):
    spark.sql("SELECT TIMESTAMP_NTZ '1970-01-02 00:00:01' AS logged_at").write.parquet(
        out
    )
    assert read_table(spark, out).select(unix_seconds("logged_at")).first()[0] == 86_401


def test_existing_output_is_never_overwritten(spark, out):
    write_table(spark.range(3), out)
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(1), out)
    assert spark.read.parquet(out).count() == 3


def test_deliveries_contain_each_row_once_in_arrival_order(tiny_log):
    first, second, third = split_into_deliveries(tiny_log, "logged_at")
    assert_same_rows(first.union(second).union(third).toArrow(), tiny_log.toArrow())
    ranges = [
        df.agg(F.min("logged_at"), F.max("logged_at")).first()
        for df in (first, second, third)
    ]
    boundaries = [ts for time_range in ranges for ts in time_range]
    assert boundaries == sorted(set(boundaries))


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    outer_dir = Path(scratch_folder(spark, "kept"))
    with scratch_scope(spark):
        scoped_dir = Path(scratch_folder(spark, "released"))
        assert scoped_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert outer_dir.exists() and not scoped_dir.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_build_once_reruns_only_until_first_success(spark, out):
    attempts = []

    def build(path):
        attempts.append(path)
        Path(path).mkdir(parents=True)
        if len(attempts) == 1:
            raise Crash

    with pytest.raises(Crash):
        build_once(spark, out, build)
    output_paths = [build_once(spark, out, build) for _ in range(2)]
    assert len(attempts) == 2 and all(
        path.endswith(attempts[1]) for path in output_paths
    )


def days(spark, *rows):
    return local_table(spark, rows, "day int, name string")


def read_table_rows(table):
    """Return the rows in the table's Parquet files, as any other Spark job would read them."""
    return values(
        table.spark.read.parquet(table.path), "day", "name", by=["day", "name"]
    )


@pytest.fixture
def table(spark, out):
    table = Table(spark, f"{out}/a table", ["day"])
    table.append(days(spark, (-1, "a"), (2, "b"), (3, "c")))
    return table


def test_overwrite_replaces_or_clears_only_target_partitions(spark, table):
    original_files = data_files(f"{table.path}/day=-1")
    table.overwrite(days(spark, (2, "new")), [(2,), (3,), (4,)])
    assert read_table_rows(table) == [(-1, "a"), (2, "new")]
    assert data_files(f"{table.path}/day=-1") == original_files


def test_overwrite_rejects_directory_with_unmanaged_files(spark, out):
    days(spark, (1, "theirs")).write.parquet(out, partitionBy="day")
    table = Table(spark, out, ["day"])
    for partitions in (None, [(1,)]):
        with pytest.raises(FileExistsError, match="files that no job wrote"):
            table.overwrite(days(spark, (1, "ours")), partitions)
    assert read_table_rows(table) == [(1, "theirs")]


def test_read_prunes_partitions(table):
    df = table.read([(2,), (9,)])
    assert df.collect() == [("b", 2)] and len(df.inputFiles()) == 1
    assert table.read([]).dtypes == table.read([(9,)]).dtypes == df.dtypes


def test_insert_adds_each_new_key_once(spark, table):
    for _ in range(2):
        table.insert(days(spark, (2, "b"), (2, "x"), (2, "x"), (4, "y")), ["name"])
    assert read_table_rows(table) == [(-1, "a"), (2, "b"), (2, "x"), (3, "c"), (4, "y")]


def test_lookup_finds_partitions_and_key_range_in_one_scan(spark, table, out):
    keys_df = write_table(
        days(spark, (-1, None), (2, "b"), (3, "é"), (3, None)), f"{out}/asked"
    )
    with file_scans() as scans:
        candidates_df = table.near(keys_df, "name")
    assert len(scans) == 1 and values(candidates_df, "name", by="name") == ["b", "c"]
    for no_keys_df in (keys_df.limit(0), keys_df.where("name IS NULL")):
        assert table.near(no_keys_df, "name").collect() == []


def test_orphaned_task_output_is_never_committed(spark, table):
    orphaned_task_dir = (
        f"{table.path}/_temporary/0/task_202501010000000000_0001_m_000000"
    )
    days(spark, (2, "x")).write.parquet(orphaned_task_dir, partitionBy="day")
    table.insert(days(spark, (2, "x")), ["name"])
    assert read_table_rows(table) == [(-1, "a"), (2, "b"), (2, "x"), (3, "c")]


def make_name_doubling_update(table):
    return lambda: (table.read([(2,)]).withColumn("name", repeat("name", 2)), [(2,)])


def test_merge_is_idempotent_on_replay(table):
    for label in ("first", "first", "second"):
        table.merge(make_name_doubling_update(table), label)
    assert read_table_rows(table) == [(-1, "a"), (2, "bbbb"), (3, "c")]


def test_merge_recovers_from_crash_after_partition_is_cleared(spark, table):
    def clear_partition_and_crash(*_):
        days(spark).drop("day").write.parquet(f"{table.path}/day=2", "overwrite")
        raise Crash

    with mock.patch.object(Table, "_write", clear_partition_and_crash), pytest.raises(
        Crash
    ):
        table.merge(make_name_doubling_update(table), "first")
    table.merge(make_name_doubling_update(table), "first")
    assert read_table_rows(table) == [(-1, "a"), (2, "bb"), (3, "c")]


def test_merge_succeeds_with_application_setting_in_session_conf(spark, table, out):
    session = spark.newSession()
    # Mimic how SparkSession.builder applies its config to an existing session.
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.checkpoint.dir", out
    )
    table = Table(session, table.path, ["day"])
    table.merge(make_name_doubling_update(table), arranged=True)
    assert read_table_rows(table) == [(-1, "a"), (2, "bb"), (3, "c")]


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(9).selectExpr(
        "2 AS day", "if(id < 8, 'x', raise_error('lost')) AS name"
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(failing_df, [(2,)])
    with pytest.raises(Exception, match="lost"):
        table.merge(lambda: (failing_df, [(2,)]), "second")
    assert len(read_table_rows(table)) == 3 and table.finish_merge() is None


def test_schema_change_requires_full_overwrite(spark, table):
    new_schema_df = days(spark, (2, "1")).withColumn("name", lit(1))
    with pytest.raises(SchemaError, match="name int, name string"):
        table.overwrite(new_schema_df, [(2,)])
    table.overwrite(new_schema_df)
    assert read_table_rows(table) == [(2, 1)]


def test_compaction_preserves_rows_and_reduces_file_count(spark, table):
    table.append(days(spark, (2, "again")))
    original_rows = read_table_rows(table)
    table.compact([(2,)])
    assert read_table_rows(table) == original_rows and len(data_files(table.path)) == 3


def test_truncated_table_keeps_schema_and_missing_table_raises(spark, table, out):
    table.overwrite(days(spark))
    assert (
        sorted(table.read().dtypes) == days(spark).dtypes
        and read_table_rows(table) == []
    )
    with pytest.raises(AnalysisException, match="does not exist"):
        Table(spark, f"{out}/nothing").read()


def test_upsert_keeps_highest_version_per_key(spark, out):
    table = Table(spark, out, ["bucket"])
    snapshots = []
    for rows in ([(5, "a")], [(4, "a"), (1, "b")], [(2, "b")], [(3, "a")]):
        table.upsert(
            days(spark, *rows).withColumn("bucket", F.ascii("name")), ["name"], "day"
        )
        snapshots.append(read_table_rows(table))
    assert snapshots == [[(5, "a")], [(1, "b"), (5, "a")], *[[(2, "b"), (5, "a")]] * 2]


def test_bucket_count_is_fixed_by_first_run(spark, out):
    new_session = spark.newSession()
    new_session.conf.set(BUCKETS_SETTING, "50")
    for session in (spark, new_session):
        assert (
            spark.range(99)
            .select(get_bucket_function(session, out)("id"))
            .distinct()
            .count()
            == 2
        )
