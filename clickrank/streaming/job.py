"""Base class and source reader for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickrank.sources import files
from clickrank.sources.schema import SCHEMAS
from clickrank.sources.scratch import scratch_scope
from clickrank.sources.tables import Table, get_bucket_function


def read_stream(
    spark: SparkSession, table_name: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the declared schema of `table_name`."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under one `output` directory.

    On restart, Spark replays the unfinished micro-batch. Table writes are idempotent and skip data
    that is already committed. Large tables are partitioned by day and by a hash `bucket` of their
    key, and each batch reads and writes only the partitions its rows belong to.
    """

    # Names of the streaming inputs to `start` and of the static inputs to the constructor.
    sources: ClassVar[tuple[str, ...]] = ("impressions",)
    static: ClassVar[tuple[str, ...]] = ()
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark, self.output = spark, output
        self.bucket = get_bucket_function(spark, output)

    def table(self, name: str, *partition_by: str) -> Table:
        """Return the named table under the job's output directory."""
        return Table(self.spark, f"{self.output}/{name}", partition_by)

    @abstractmethod
    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job.

        If `every` is a trigger interval such as '1 minute', the job runs until stopped. Otherwise
        it processes all available data and terminates.
        """
        checkpoint = f"{self.output}/checkpoint"
        has_tables = files.glob_paths(self.spark, self.output, ["_*.maintained"])
        if has_tables and not files.exists(self.spark, checkpoint):
            # The source would be reprocessed from the beginning, and totals would be double-counted.
            raise FileNotFoundError(
                f"{self.output} holds tables, but their checkpoint is gone"
            )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.apply(batch, batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.plan(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )
