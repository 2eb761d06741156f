"""Backfill a streaming job by replaying stored tables as streams."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickrank.parallel import run_concurrently
from clickrank.sources.deliveries import (
    ARRIVAL_COLUMNS,
    DELIVERY_COUNT,
    split_into_deliveries,
)
from clickrank.sources.files import build_once
from clickrank.sources.readers import read_table
from clickrank.sources.schema import SCHEMAS
from clickrank.streaming.job import StreamJob, read_stream


def replay(
    spark: SparkSession,
    table_name: str,
    path: str,
    landing_dir: str,
    batches: int = DELIVERY_COUNT,
) -> DataFrame:
    """Replay a Parquet table as a stream of at least `batches` micro-batches, given enough rows.

    A table with enough files and the declared schema is read in place. Otherwise it is first split
    by arrival time and written once under `landing_dir`.
    """
    schema = StructType.fromDDL(SCHEMAS[table_name])
    df = spark.read.parquet(path)
    if (
        len(df.inputFiles()) < batches
        or df.schema.simpleString() != schema.simpleString()
    ):

        def write_deliveries(directory: str) -> None:
            deliveries = split_into_deliveries(
                read_table(spark, path), ARRIVAL_COLUMNS[table_name], batches
            )
            df_by_path = {
                f"{directory}/part-{i}": part_df.to(schema)
                for i, part_df in enumerate(deliveries)
            }
            run_concurrently(
                spark,
                lambda target: df_by_path[target].write.parquet(target),
                df_by_path,
            )

        path = f"{build_once(spark, landing_dir, write_deliveries)}/part-*"
        df = spark.read.schema(schema).parquet(path)
    return read_stream(
        spark, table_name, path, _files_per_batch(len(df.inputFiles()), batches)
    )


def _files_per_batch(num_files: int, batches: int) -> int:
    """Return the files per batch, rounded up, or one fewer if that would leave a batch empty."""
    batch_size = math.ceil(num_files / batches)
    return (
        batch_size if batch_size * (batches - 1) < num_files else max(1, batch_size - 1)
    )


def backfill(job: StreamJob, *paths: str, batches: int = DELIVERY_COUNT) -> DataFrame:
    """Run a job on one stored table per source and return its result. Interrupted runs resume."""
    # Validate the tables first: reading with a declared schema would fill missing columns with nulls.
    job.plan(*[read_table(job.spark, path) for path in paths])
    streams = [
        replay(
            job.spark, table_name, path, f"{job.output}/landing/{table_name}", batches
        )
        for table_name, path in zip(job.sources, paths, strict=True)
    ]
    job.start(*streams).awaitTermination()
    return job.result()
