"""Helpers for building test tables and comparing results."""

from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrameWriter, Row
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.types import StructType

from clickrank.sources.schema import SCHEMAS
from clickrank.sources.scratch import local_table
from clickrank.sources.tables import Table

_DEFAULT_IMPRESSION = {
    "search_id": 1,
    "user_id": 1,
    "city_id": 1,
    "day": 0,
    "ts": 100,
    "is_explore": False,
    "position": 1,
    "price": 50.0,
    "prod_score": 0.0,
    "clicked": False,
    "booked": False,
    "true_relevance": 0.0,
    "grade": 0,
}


def make_table(spark, name, rows):
    """Build a source table from dicts. Omitted columns are null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    assert all(set(row) <= set(columns) for row in rows)
    return local_table(
        spark, [[row.get(c) for c in columns] for row in rows], SCHEMAS[name]
    )


def make_log(spark, rows):
    """Build an impression log from dicts. Omitted fields get defaults, with a unique `item_id`."""
    filled = [
        {**_DEFAULT_IMPRESSION, "item_id": n, **row}
        for n, row in enumerate(rows, start=1)
    ]
    return make_table(spark, "impressions", filled)


def collect_rows(table):
    """Collect a DataFrame or an Arrow table as a list of Rows."""
    if isinstance(table, pa.Table):
        return [Row(**row) for row in table.to_pylist()]
    return table.collect()


def values(frame, *columns, by="item_id"):
    """Return a list of one column's values, or of tuples for several columns, sorted by `by`."""
    sort_keys = [by] if isinstance(by, str) else by
    rows = sorted(collect_rows(frame), key=lambda row: [row[key] for key in sort_keys])
    if len(columns) == 1:
        return [row[columns[0]] for row in rows]
    return [tuple(row[column] for column in columns) for row in rows]


def rows_by_key(frame, key):
    """Index the rows by the `key` column, asserting that it is unique."""
    rows = collect_rows(frame)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def run_sql(sql, data_dir, **extra_tables):
    """Run a DuckDB query over the source tables in `data_dir` and any extra Arrow tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.schema.names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        np.testing.assert_array_equal(
            actual[name].to_pylist(), expected[name].to_pylist(), name
        )
    for name in float_columns:
        np.testing.assert_array_equal(
            actual[name].is_null(), expected[name].is_null(), name
        )
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-9, 1e-11, err_msg=name
        )


def physical_plan(frame):
    """Return the initial physical plan as a string."""
    return frame._jdf.queryExecution().executedPlan().toString()


class Crash(Exception):
    """A failure injected by a test."""


@contextmanager
def crash_after_commit(number):
    """Make a job fail right after Spark commits its `number`th write, counted across all tables."""
    original_write, commits = Table._write, []

    def write_and_count(table, *args):
        original_write(table, *args)
        commits.append(table)
        if len(commits) == number:
            raise Crash(f"after a write to {table.path}")

    with mock.patch.object(Table, "_write", write_and_count):
        yield


def data_files(folder):
    """Return the relative paths of the Parquet files under `folder`."""
    return {
        str(path.relative_to(folder)) for path in Path(folder).rglob("part-*.parquet")
    }


@contextmanager
def partitions_read(folder):
    """Record the relative paths of the table partitions under `folder` that the block reads."""
    original_read, partitions = Table.read, set()

    def read_and_record(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        relative_paths = [file.partition(f"{folder}/")[2] for file in df.inputFiles()]
        partitions.update(file.rpartition("/")[0] for file in relative_paths if file)
        return df

    with mock.patch.object(Table, "read", read_and_record):
        yield partitions


@contextmanager
def file_scans():
    """Record the Parquet scan nodes of the plans that the block collects, counts or writes."""
    scans = []

    def patch_action(cls, method_name, get_frame=lambda frame: frame):
        original_action = getattr(cls, method_name)

        def record_and_run(target, *args, **kwargs):
            leaves = get_frame(target)._jdf.queryExecution().sparkPlan().collectLeaves()
            nodes = map(leaves.apply, range(leaves.size()))
            scans.extend(
                node for node in nodes if node.nodeName().startswith("Scan parquet")
            )
            return original_action(target, *args, **kwargs)

        return mock.patch.object(cls, method_name, record_and_run)

    write_patch = patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    with patch_action(DataFrame, "collect"), patch_action(
        DataFrame, "count"
    ), write_patch:
        yield scans
