"""Scratch storage for intermediate results that must survive executor loss.

Each result is written to a new subdirectory of the shared directory set in `spark.checkpoint.dir`.
Cleanup deletes only those subdirectories, never the shared directory itself.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickrank.sources.files import hadoop_path

# Maximum number of rows to hold in driver memory or broadcast explicitly.
SMALL_ROWS = 100_000

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, also setting it on the SparkContext for MLlib if unset.

    If none is configured, only a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="clickrank-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory, deleted when the enclosing `scratch_scope` or application ends."""
    scratch_dir = (
        f"{get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    )
    fs, jvm_path = hadoop_path(spark, scratch_dir)
    fs.mkdirs(jvm_path)
    fs.deleteOnExit(jvm_path)
    scoped_dirs = _scoped_scratch_folders.get()
    if scoped_dirs is not None:
        scoped_dirs.append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit. Streams must do this after every batch."""
    scoped_dirs: list[str] = []
    token = _scoped_scratch_folders.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for scratch_dir in scoped_dirs:
            fs, jvm_path = hadoop_path(spark, scratch_dir)
            fs.cancelDeleteOnExit(jvm_path)
            fs.delete(jvm_path, True)


def releases_scratch(job: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Run a job in a `scratch_scope`. Its result must be in memory or under its own output path."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        df = next(
            value for value in [*args, *kwargs.values()] if isinstance(value, DataFrame)
        )
        with scratch_scope(df.sparkSession):
            return job(*args, **kwargs)

    return wrapper


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to a scratch table and read it back, truncating the lineage.

    Parquet is used rather than `checkpoint()` to allow column pruning and predicate pushdown.
    """
    return materialize_result(rows.sparkSession, lambda: rows)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate scratch tables."""
    path = f"{scratch_folder(spark, 'table')}/rows"
    with scratch_scope(spark):
        result_df = compute()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def local_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid a Python worker task."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def copy_if_small(rows: DataFrame) -> DataFrame | None:
    """Return an in-memory copy of `rows`, or None if the row count exceeds `SMALL_ROWS`."""
    arrow_table = rows.limit(SMALL_ROWS + 1).toArrow()
    if arrow_table.num_rows > SMALL_ROWS:
        return None
    return rows.sparkSession.createDataFrame(arrow_table, rows.schema)


def materialize_summary(rows: DataFrame) -> DataFrame:
    """Materialize a summary for reuse: in memory if it is small, otherwise as a scratch table."""
    with cached(rows):
        local_df = copy_if_small(rows)
        return stored(rows) if local_df is None else local_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
