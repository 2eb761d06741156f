"""The `warc` data source for `spark.read` and `DataFrame.write`, with one row per record.

Columns map to header fields through `STANDARD_FIELDS`. Other column names are hyphenated and
title-cased, so `crawl_id` maps to `Crawl-Id`. Header columns are strings or longs, and are null if
the record lacks the field. Four columns do not map to header fields:

- `payload` is the record's content block. For an HTTP message it holds only the body, and
  `http_headers` holds the start line and headers.
- `file` and `offset` give the record's source file and byte offset.

Predicates on header columns are pushed down and evaluated before the block is read. Spark does not
support column pruning for Python data sources, so to skip all blocks, pass a schema without
`payload` and `http_headers`.
"""

from __future__ import annotations

import io
import operator
import uuid
import zlib
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickrank.errors import SchemaError
from clickrank.llm.warc.records import (
    Headers,
    MalformedArchive,
    Record,
    encode_record,
    read_records,
    split_http,
)
from clickrank.llm.workers import qualify_path, ship_package

# Maps column names to the header fields defined by the WARC standard.
STANDARD_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
_REQUIRED_FIELDS = ("record_type", "record_id", "date")
_OTHER_COLUMNS = {
    "http_headers": "string",
    "payload": "binary",
    "file": "string",
    "offset": "bigint",
}

SCHEMA = ", ".join(
    [f"{name} string" for name in STANDARD_FIELDS]
    + ["content_length bigint"]
    + [f"{name} {data_type}" for name, data_type in _OTHER_COLUMNS.items()]
)

PARTITION_BYTES = 128 << 20
FILE_BYTES = 128 << 20

_BATCH_BYTES = 4 << 20
_ROW_BYTES = 512

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
}


def register(spark: SparkSession) -> None:
    """Register the `warc` format and enable filter pushdown for Python data sources."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    # Spark resolves Python data sources through the calling thread's active session, which is not
    # set in a new thread.
    jvm_session_class = getattr(spark._jvm, "org.apache.spark.sql.classic.SparkSession")
    jvm_session_class.setActiveSession(spark._jsparkSession)


def read_warc(
    spark: SparkSession, path: str, schema: str = SCHEMA, where: Column | str = "true"
) -> DataFrame:
    """Read records matching `where` from one archive or all `.warc[.gz]` files under a directory.

    Spark 4.1 caches the filters last pushed to a Python data source and applies them to other
    queries on the same DataFrame. To avoid this, only `where` is pushed down: a nondeterministic
    predicate acts as a pushdown barrier that keeps all later filters above the scan.
    """
    register(spark)
    options = {
        "minPartitions": spark.sparkContext.defaultParallelism,
        "pushDownFilters": True,
    }
    records_df = spark.read.load(qualify_path(spark, path), "warc", schema, **options)
    return records_df.where(where).where(spark_partition_id() >= 0)


def write_warc(
    records_df: DataFrame, output_dir: str, compression: str = "gzip"
) -> None:
    """Append the rows to `output_dir` as new archives. `compression` is 'gzip' or 'none'."""
    register(records_df.sparkSession)
    uri = qualify_path(records_df.sparkSession, output_dir)
    records_df.write.save(uri, "warc", "append", compression=compression)


class WarcSource(ds.DataSource):
    """Data source for WARC archives on any file system that PyArrow can access from every node.

    Read options: `maxPartitionBytes`, `minPartitions` and `pushDownFilters` (disabled by default;
    see `read_warc` for why). Write options: `compression` and `maxFileBytes`.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        max_partition_bytes = int(
            self.options.get("maxPartitionBytes", PARTITION_BYTES)
        )
        min_partitions = int(self.options.get("minPartitions", 1))
        push_down = self.options.get("pushDownFilters", "false").lower() == "true"
        return WarcReader(
            self.options["path"], schema, max_partition_bytes, min_partitions, push_down
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        compression = self.options.get("compression", "gzip")
        if overwrite or compression not in ("gzip", "none"):
            raise ValueError(
                "archives are written in append mode, with 'gzip' or 'none'"
            )
        max_file_bytes = int(self.options.get("maxFileBytes", FILE_BYTES))
        return WarcWriter(self.options["path"], compression == "gzip", max_file_bytes)


class WarcReader(ds.DataSourceReader):
    """Reads files without splitting them, packing small files into the same partition.

    A corrupt file fails the job with an error that includes its path.
    """

    def __init__(
        self,
        uri: str,
        schema: StructType,
        max_partition_bytes: int,
        min_partitions: int,
        push_down: bool,
    ) -> None:
        for column in schema:
            required_type = _OTHER_COLUMNS.get(column.name)
            allowed_types = [required_type] if required_type else ["string", "bigint"]
            if column.dataType.simpleString() not in allowed_types:
                raise SchemaError(
                    f"column '{column.name}' must be {' or '.join(allowed_types)}"
                )
        self.uri = uri
        self.most_bytes = max_partition_bytes
        self.least_tasks = min_partitions
        self.schema = to_arrow_schema(schema)
        self.push_down = push_down
        self.fields = {
            column.name: (
                _field_name(column.name).lower(),
                pa.types.is_integer(column.type),
            )
            for column in self.schema
            if column.name not in _OTHER_COLUMNS
        }
        self.filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterator[ds.Filter]:
        for predicate in filters:
            base_predicate = (
                predicate.child if isinstance(predicate, ds.Not) else predicate
            )
            is_supported = type(base_predicate) in (
                *_COMPARISONS,
                ds.IsNull,
                ds.IsNotNull,
            )
            if (
                self.push_down
                and is_supported
                and base_predicate.attribute[0] in self.fields
            ):
                self.filters.append(predicate)
            else:
                yield predicate

    def partitions(self) -> Sequence[ds.InputPartition]:
        fs, root = FileSystem.from_uri(self.uri)
        files = [fs.get_file_info(root)]
        if files[0].type != FileType.File:
            entries = fs.get_file_info(FileSelector(root, recursive=True))
            files = [
                file for file in entries if file.is_file and _is_archive(file.base_name)
            ]
        target_bytes = min(
            self.most_bytes, sum(file.size for file in files) / self.least_tasks
        )
        partition_paths, partition_bytes = [[]], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if partition_paths[-1] and partition_bytes + file.size > target_bytes:
                partition_paths.append([])
                partition_bytes = 0
            partition_paths[-1].append(file.path)
            partition_bytes += file.size
        return [ds.InputPartition(paths) for paths in partition_paths]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for path in partition.value:
            for record in self._records(path):
                rows.append(self._row(path, record))
                batch_bytes += _ROW_BYTES + len(record.block or b"")
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self.schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _records(self, path: str) -> Iterator[Record]:
        def matches_filters(headers: Headers) -> bool:
            return all(self._holds(predicate, headers) for predicate in self.filters)

        include_blocks = not {"payload", "http_headers"}.isdisjoint(self.schema.names)
        fs, _ = FileSystem.from_uri(self.uri)
        with io.BufferedReader(fs.open_input_file(path), 1 << 18) as file:
            try:
                yield from read_records(file, matches_filters, include_blocks)
            except (MalformedArchive, zlib.error) as error:
                raise MalformedArchive(
                    f"{path}, near byte {file.tell()}: {error}"
                ) from error

    def _row(self, path: str, record: Record) -> dict[str, object]:
        row = {column: self._value(column, record.headers) for column in self.fields}
        row.update(file=path, offset=record.offset, payload=record.block)
        if record.block and record.headers.get("content-type", "").startswith(
            "application/http"
        ):
            row["http_headers"], row["payload"] = split_http(record.block)
        return row

    def _value(self, column: str, headers: Headers) -> str | int | None:
        """Return a column's header value. For long columns, invalid 64-bit integers become null."""
        header_name, is_integer = self.fields[column]
        value = headers.get(header_name)
        if value is None or not is_integer:
            return value
        number = (
            int(value)
            if len(value) <= 20 and value.removeprefix("-").isdecimal()
            else None
        )
        return number if number is not None and -(2**63) <= number < 2**63 else None

    def _holds(self, predicate: ds.Filter, headers: Headers) -> bool | None:
        """Evaluate a predicate with SQL null semantics: comparing or negating null returns null."""
        if isinstance(predicate, ds.Not):
            child_result = self._holds(predicate.child, headers)
            return None if child_result is None else not child_result
        value = self._value(predicate.attribute[0], headers)
        if isinstance(predicate, (ds.IsNull, ds.IsNotNull)):
            return (value is None) == isinstance(predicate, ds.IsNull)
        return (
            None
            if value is None
            else _COMPARISONS[type(predicate)](value, predicate.value)
        )


@dataclass
class _StagedFiles(ds.WriterCommitMessage):
    """Commit message listing the files written by one task, as {staging path: final path}."""

    paths: dict[str, str]


@dataclass
class WarcWriter(ds.DataSourceArrowWriter):
    """Writes hidden staging files and renames them to their final paths on job commit.

    Files left by a failed task attempt stay hidden, so retries never expose duplicate rows.
    """

    uri: str
    compress: bool
    file_bytes: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFiles:
        fs, output_dir = FileSystem.from_uri(self.uri)
        records = (self._record(row) for batch in iterator for row in batch.to_pylist())
        staged_files = _StagedFiles({})
        for first_record in records:
            filename = f"part-{uuid.uuid4().hex}.warc{'.gz' * self.compress}"
            staged_files.paths[f"{output_dir}/_{filename}"] = f"{output_dir}/{filename}"
            fs.create_dir(output_dir)
            with fs.open_output_stream(
                f"{output_dir}/_{filename}", None, 1 << 20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return staged_files

    def commit(self, messages: list[_StagedFiles]) -> None:
        fs, output_dir = FileSystem.from_uri(self.uri)
        fs.create_dir(output_dir)
        for message in messages:
            for staging_path, final_path in message.paths.items():
                fs.move(staging_path, final_path)

    def abort(self, messages: list[_StagedFiles | None]) -> None:
        fs, _ = FileSystem.from_uri(self.uri)
        for message in filter(None, messages):
            for staging_path in message.paths:
                with suppress(FileNotFoundError):
                    fs.delete_file(staging_path)

    def _record(self, row: dict[str, object]) -> bytes:
        missing_columns = [
            column for column in _REQUIRED_FIELDS if row.get(column) is None
        ]
        if missing_columns:
            raise SchemaError(f"every record needs a {', a '.join(missing_columns)}")
        block = row.get("payload") or b""
        if row.get("http_headers") is not None:
            block = row["http_headers"].encode("latin-1") + b"\r\n\r\n" + block
        headers = {
            _field_name(column): value
            for column, value in row.items()
            if value is not None and column not in (*_OTHER_COLUMNS, "content_length")
        }
        return encode_record(headers, block, self.compress)


def _field_name(column: str) -> str:
    return STANDARD_FIELDS.get(column) or column.replace("_", "-").title()


def _is_archive(filename: str) -> bool:
    return filename.endswith((".warc", ".warc.gz")) and not filename.startswith(
        ("_", ".")
    )
