"""Incremental updates to partitioned Parquet tables using Spark's built-in writers.

These are plain Parquet tables: `spark.read.parquet` returns exactly their current rows. The helpers
only make each operation idempotent, so it is safe to retry after a failure:

- an insert skips existing keys;
- an overwrite replaces whole partitions, and leaves the others untouched;
- a merge reads the partitions it overwrites, so its result is staged next to the table first.

Writes to a directory containing unmanaged data are rejected. As with any plain Parquet, a table
supports one writer at a time, and reads that overlap a partition overwrite may need to be retried.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, struct

from clickrank.errors import SchemaError
from clickrank.settings import validate_positive
from clickrank.sources import files
from clickrank.sources.scratch import local_table

# Number of hash buckets for a job's keyed tables. It is fixed on the job's first run.
BUCKETS_SETTING = "spark.clickrank.buckets"
DEFAULT_BUCKETS = 8

_STAGED_FILE_ROWS = 500_000
_STAGED_TASK_SIZE = "16m"

# The values of a table's partition columns. '*' is a wildcard.
Partition = tuple[int | str, ...]

# Takes incoming rows, existing rows that may share their keys, and the partition columns.
Arrange = Callable[[DataFrame, DataFrame | None, Sequence[str]], DataFrame]


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the highest-version row per key, using partial aggregation before the shuffle."""
    value_cols = [column for column in df.columns if column not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), version_col).alias("_newest")
    )
    return latest_df.select(*keys, "_newest.*").select(*df.columns)


def get_bucket_function(
    spark: SparkSession, output_dir: str
) -> Callable[[str], Column]:
    """Return the function that hashes a key column to `bucket` for tables under `output_dir`."""
    metadata_path = f"{output_dir}/_BUCKETS"
    if not files.exists(spark, metadata_path):
        configured_buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        validate_positive(buckets=configured_buckets)
        files.write_text(spark, metadata_path, str(configured_buckets))
    num_buckets = int(files.read_text(spark, metadata_path))
    return lambda key: pmod(F.hash(col(key).cast("string")), lit(num_buckets))


def _with_small_tasks(spark: SparkSession) -> SparkSession:
    """Clone the session with input splits small enough for partitioned writes to sort in memory."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A builder can leave application-level configs on a session; these can't be set at runtime.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    session.conf.set("spark.sql.files.maxPartitionBytes", _STAGED_TASK_SIZE)
    return session


@dataclass(frozen=True)
class Table:
    """A Parquet table at `path`, partitioned by non-null integer columns.

    Rows are shuffled by partition before writing unless `arranged` is set, meaning they are already
    distributed across reasonably sized tasks that each write to few table partitions.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return files.find_first_file(self.spark, self.path) is not None

    def read(
        self,
        partitions: Iterable[Partition] | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read the whole table, or only the given partitions without listing other directories.

        `like` supplies the schema, and allows a table that does not exist yet to be read as an
        empty DataFrame.
        """
        if partitions is None and like is None:
            return self.spark.read.parquet(self.path)
        reader = self.spark.read.option("basePath", self.path)
        if like is None:
            like = reader.parquet(
                files.find_first_file(self.spark, self.path) or self.path
            )
        patterns = [""] if partitions is None else map(self._folder, partitions)
        paths = files.glob_paths(self.spark, self.path, patterns)
        if not paths:
            return local_table(self.spark, [], like.schema.toDDL())
        return reader.schema(like.schema).parquet(*paths).select(*like.columns)

    def partitions_of(self, df: DataFrame, *aggregates: Column) -> list[Partition]:
        """Return the distinct partition values in `df`, with a wildcard for missing columns.

        Any `aggregates` are computed per partition and appended to its tuple.
        """
        partition_cols = [
            name if name in df.columns else lit("*") for name in self.partition_by
        ]
        if aggregates:
            return sorted(
                map(tuple, df.groupBy(*partition_cols).agg(*aggregates).collect())
            )
        if not self.partition_by:
            return [()]
        return sorted(map(tuple, df.select(*partition_cols).distinct().collect()))

    def near(self, df: DataFrame, key: str, like: DataFrame | None = None) -> DataFrame:
        """Return the existing rows that could match `df` on `key`. See `read` for `like`.

        Only the partitions present in `df` are read. When keys increase over time, pushing down
        the key range lets Parquet skip most of the data in those partitions too.
        """
        key_ranges = self.partitions_of(df, F.min(key), F.max(key))
        bounds = [
            bound
            for key_range in key_ranges
            for bound in key_range[-2:]
            if bound is not None
        ]
        min_key = min(bounds, default=None)
        max_key = max(bounds, default=None)
        existing_df = self.read([key_range[:-2] for key_range in key_ranges], like)
        return existing_df.where(col(key).between(lit(min_key), lit(max_key)))

    def unseen(
        self,
        df: DataFrame,
        keys: Sequence[str],
        outline: DataFrame | None = None,
        arrange: Arrange | None = None,
    ) -> DataFrame:
        """Deduplicate `df` on `keys` and drop existing keys. Duplicates must share a partition.

        `outline` is a smaller DataFrame with the same values of the first key in the same
        partitions. If given, it is used to look up existing keys, so `df` is scanned only once.
        `arrange` selects the new rows and pre-partitions them, which avoids a shuffle on write.
        """
        deduped_df = df.dropDuplicates(list(keys))
        if not self.exists():
            return arrange(df, None, self.partition_by) if arrange else deduped_df
        lookup_df = df if outline is None else outline
        # Semi-joining the existing keys first lets Spark avoid shuffling them when `df` is small.
        first_key_df = lookup_df.select(keys[0]).distinct()
        existing_df = self.near(lookup_df, keys[0], df).join(
            first_key_df, keys[0], "left_semi"
        )
        if arrange:
            return arrange(df, existing_df, self.partition_by)
        return deduped_df.join(
            existing_df.select(*keys), list(keys), "left_anti"
        ).select(*df.columns)

    def insert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        outline: DataFrame | None = None,
        arrange: Arrange | None = None,
    ) -> None:
        """Insert one row for each key not already in the table. See `unseen` for the options."""
        self._check_fit(df)
        self.append(
            self.unseen(df, keys, outline, arrange), arranged=arrange is not None
        )

    def append(self, df: DataFrame, arranged: bool = False) -> None:
        """Append rows that are known to be new, without deduplicating."""
        self._write(df, arranged, "append")

    def overwrite(
        self,
        df: DataFrame,
        partitions: Iterable[Partition] | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with `df`."""
        if partitions is None or not self.partition_by:
            self._write(df, arranged, "overwrite")
            return
        self._check_fit(df)
        patterns = [f"{self._folder(partition)}/part-*" for partition in partitions]
        old_files = set(files.glob_paths(self.spark, self.path, patterns))
        self._write(df, arranged, "overwrite", "dynamic")
        # Dynamic overwrite skips partitions with no incoming rows, so clear those explicitly.
        stale_files = old_files and old_files.intersection(
            files.glob_paths(self.spark, self.path, patterns)
        )
        for partition_dir in {path.rpartition("/")[0] for path in stale_files}:
            self._write_empty(df, partition_dir)

    def merge(
        self,
        compute_update: Callable[[], tuple[DataFrame, Sequence[Partition]]],
        merge_id: str | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite partitions with rows that `compute_update` derives from the table itself.

        If the previous merge had the same `merge_id`, this is a replay and is skipped.
        """
        if self.finish_merge() == merge_id and merge_id is not None:
            return
        merged_df, partitions = compute_update()
        self._check_fit(merged_df)
        writer = merged_df.write.option("maxRecordsPerFile", _STAGED_FILE_ROWS)
        writer.parquet(
            files.claim_output_folder(self.spark, self._staging), "overwrite"
        )
        num_files = self._staged_files()
        plan = {
            "label": merge_id,
            "partitions": partitions,
            "files": num_files,
            "arranged": arranged,
        }
        files.write_text(self.spark, f"{self._staging}/_PLAN", json.dumps(plan))
        self.finish_merge()

    def upsert(self, df: DataFrame, keys: Sequence[str], version_col: str) -> None:
        """Insert new keys, and update existing keys whose incoming row has a higher `version_col`.

        A key must stay in its partition. Only the partitions in `df` are read and rewritten.
        """

        def compute_update() -> tuple[DataFrame, list[Partition]]:
            partitions = self.partitions_of(df)
            return (
                latest_per_key(self.read(partitions, df).union(df), keys, version_col),
                partitions,
            )

        self.merge(compute_update)

    def compact(self, partitions: Sequence[Partition]) -> None:
        """Compact the small files left in `partitions` by inserts, without changing any rows."""
        self.merge(lambda: (self.read(partitions), partitions))

    def finish_merge(self) -> str | None:
        """Commit the last merge if it was staged but not completed, and return its merge ID."""
        spark, staging_dir = self.spark, self._staging
        if not files.exists(spark, f"{staging_dir}/_PLAN"):
            return None
        plan = json.loads(files.read_text(spark, f"{staging_dir}/_PLAN"))
        if (
            not files.exists(spark, f"{staging_dir}/_DONE")
            and self._staged_files() == plan["files"]
        ):
            arranged = plan.get("arranged", False)
            reader = _with_small_tasks(spark).read if arranged else spark.read
            self.overwrite(reader.parquet(staging_dir), plan["partitions"], arranged)
            files.write_text(spark, f"{staging_dir}/_DONE", "")
        return plan["label"]

    @property
    def _staging(self) -> str:
        return f"{self.path}.staged"

    def _staged_files(self) -> int:
        return len(files.glob_paths(self.spark, self._staging, ["part-*"]))

    def _folder(self, partition: Partition) -> str:
        return "/".join(
            f"{name}={value}" for name, value in zip(self.partition_by, partition)
        )

    def _write(
        self, df: DataFrame, arranged: bool, mode: str, overwrite_mode: str = "static"
    ) -> None:
        # Rebalancing yields few, well-sized files per partition and splits large ones across tasks.
        skip_rebalance = arranged or not self.partition_by
        balanced_df = df if skip_rebalance else df.hint("rebalance", *self.partition_by)
        writer = balanced_df.write.option("partitionOverwriteMode", overwrite_mode)
        # With the default attempt ID of 0, Hadoop would also commit task output from a failed job.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        writer.parquet(
            files.claim_output_folder(self.spark, self.path),
            mode,
            list(self.partition_by),
        )
        if not self.exists():
            # Write a zero-row file so readers can infer the schema.
            self._write_empty(
                df, f"{self.path}/{self._folder((0,) * len(self.partition_by))}"
            )

    def _write_empty(self, df: DataFrame, directory: str) -> None:
        df.limit(0).drop(*self.partition_by).write.parquet(directory, "overwrite")

    def _check_fit(self, df: DataFrame) -> None:
        """Raise `SchemaError` if the non-partition columns of `df` differ from the table schema."""
        sample_file = files.find_first_file(self.spark, self.path)
        if sample_file is None:
            return
        existing_dtypes = set(self.spark.read.parquet(sample_file).dtypes)
        mismatches = sorted(existing_dtypes ^ set(df.drop(*self.partition_by).dtypes))
        if mismatches:
            details = ", ".join(map(" ".join, mismatches))
            raise SchemaError(
                f"the new rows and the table at {self.path} differ in: {details}"
            )
