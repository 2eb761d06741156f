"""Batch readers and writers for Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_diff, timestamp_micros
from pyspark.sql.types import TimestampNTZType

from clickrank.sources.schema import map_roles, project

LOG_COLUMNS = tuple(
    "search_id user_id city_id day ts is_explore item_id position price prod_score "
    "clicked booked true_relevance grade".split()
)


def read_table(
    spark: SparkSession, path: str, roles: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a Parquet table.

    `roles` is a {role: column} mapping used to rename source columns. Timestamps stored without
    a time zone are interpreted as UTC.
    """
    df = spark.read.parquet(path)
    return _with_utc_timestamps(map_roles(df, roles) if roles else df)


def read_log(
    spark: SparkSession,
    path: str,
    roles: Mapping[str, str] | None = None,
    columns: Sequence[str] = LOG_COLUMNS,
) -> DataFrame:
    """Read an impression log and select the given columns after validating their types."""
    return project(read_table(spark, path, roles), *columns)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to a path that must not exist yet, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _with_utc_timestamps(df: DataFrame) -> DataFrame:
    for field in df.schema:
        if isinstance(field.dataType, TimestampNTZType):
            epoch = lit("1970-01-01").cast("timestamp_ntz")
            micros = timestamp_diff("MICROSECOND", epoch, field.name)
            df = df.withColumn(field.name, timestamp_micros(micros))
    return df
