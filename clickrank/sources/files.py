"""File operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage the session can access.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def glob_paths(
    spark: SparkSession, directory: str, patterns: Iterable[str]
) -> list[str]:
    """Return the sorted paths under `directory` that match any of the glob patterns."""
    patterns = list(patterns)
    if not patterns:
        return []
    combined_glob = patterns[0] if len(patterns) == 1 else f"{{{','.join(patterns)}}}"
    fs, jvm_path = hadoop_path(spark, f"{directory}/{combined_glob}")
    return sorted(
        {status.getPath().toString() for status in fs.globStatus(jvm_path) or []}
    )


def find_first_file(spark: SparkSession, directory: str) -> str | None:
    """Return the first data file under `directory`, if any, without a full recursive listing."""
    fs, jvm_path = hadoop_path(spark, directory)
    for status in fs.listStatus(jvm_path) if fs.exists(jvm_path) else []:
        if not status.getPath().getName().startswith(("_", ".")):
            path = status.getPath().toString()
            data_file = path if status.isFile() else find_first_file(spark, path)
            if data_file:
                return data_file
    return None


def publish(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename a completed file or directory to its final path, which must not exist yet."""
    fs, target_path = hadoop_path(spark, path)
    if fs.exists(target_path) or not fs.rename(
        hadoop_path(spark, temp_path)[1], target_path
    ):
        raise FileExistsError(f"cannot publish {temp_path} as {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, jvm_path = hadoop_path(spark, path)
    with closing(fs.open(jvm_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, jvm_path = hadoop_path(spark, temp_path)
    with closing(fs.create(jvm_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    publish(spark, temp_path, path)


def claim_output_folder(spark: SparkSession, directory: str) -> str:
    """Return `directory` if it is safe to overwrite: empty, or previously claimed by a job.

    An empty marker file next to it records ownership, so unrelated data is never overwritten.
    """
    parent, _, name = directory.rstrip("/").rpartition("/")
    marker = f"{parent or '.'}/_{name}.maintained"
    if not exists(spark, marker):
        if glob_paths(spark, directory, ["*"]) or find_first_file(spark, directory):
            raise FileExistsError(
                f"{directory} holds files that no job wrote; choose another output"
            )
        write_text(spark, marker, "")
    return directory


def find_completed_build(spark: SparkSession, directory: str) -> str | None:
    """Return the subdirectory of `directory` completed by `build_once`, if any."""
    markers = glob_paths(spark, directory, ["*/_FINISHED"])
    return markers[-1].rpartition("/")[0] if markers else None


def build_once(
    spark: SparkSession, directory: str, build: Callable[[str], None]
) -> str:
    """Return a subdirectory written by `build`, calling it only if no earlier attempt completed.

    Each attempt gets its own subdirectory, so partial output from a failed attempt is never read.
    """
    completed_dir = find_completed_build(spark, directory)
    if completed_dir:
        return completed_dir
    attempt_dir = f"{directory}/attempt-{uuid.uuid4().hex}"
    build(attempt_dir)
    write_text(spark, f"{attempt_dir}/_FINISHED", "")
    return attempt_dir
