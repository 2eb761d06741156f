"""Read and write packed token ids as binary shards that need no further preprocessing to train on.

A shard is a NumPy `.npz` archive. For n sequences containing m document pieces, its arrays are:

=================  ===========  ====================================================================
`input_ids`        n x window   token ids, right-padded in each row
`position_ids`     n x window   positions, reset to 0 at the start of each piece; 0 for padding
`cu_seqlens`       m + 1        cumulative piece lengths in row order, excluding padding, as
                                expected by variable-length attention kernels
`first_piece`      n + 1        row i holds the pieces from `first_piece[i]` to `first_piece[i + 1]`
`doc_ids`          m            the document id of each piece, or `NO_DOC_ID`
`starts`           m            the token offset of each piece within its document
=================  ===========  ====================================================================

The `manifest` table in the same directory lists the shards. Only listed files are valid: a retried
task writes new files, and Spark commits the manifest entries of only one attempt.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from zipfile import ZIP_DEFLATED, ZIP_STORED, ZipFile

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from clickrank.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    rebatch,
    split_by_offsets,
)
from clickrank.llm.packing import CONTEXT_LENGTH, best_fit_decreasing, split_into_pieces
from clickrank.llm.workers import qualify_path, ship_package
from clickrank.operators.skew import get_shuffle_partitions
from clickrank.settings import validate_positive
from clickrank.sources.readers import write_table

NO_DOC_ID = -(2**63)

_MANIFEST_SCHEMA = "shard string, sequences long, pieces long, tokens long, bytes long"
_SEQUENCE_SCHEMA = """
    shard string, row long, n_tokens long, n_padding long, ids_crc32 long, doc_ids array<long>,
    starts array<long>, cu_seqlens array<long>, position_resets array<long>
"""


@dataclass(frozen=True)
class ShardLayout:
    """The end-of-document and padding token ids, token dtype, sequence length and shard size."""

    end_id: int
    pad_id: int = 0
    id_type: np.dtype | str = "<u4"
    window: int = CONTEXT_LENGTH
    tokens_per_shard: int = 1 << 22

    def __post_init__(self) -> None:
        validate_positive(window=self.window, tokens_per_shard=self.tokens_per_shard)


def write_shards(
    encoded_df: DataFrame, shard_dir: str, layout: ShardLayout
) -> DataFrame:
    """Pack rows of `doc_id` and `ids` into shards under a new `shard_dir` and return the manifest.

    Every token belongs to exactly one piece; see `split_into_pieces`. Each task packs its own
    partition using best-fit decreasing, one shard at a time, so no tokens are shuffled. The
    directory must be on a file system that PyArrow can access from every executor.
    """
    spark = encoded_df.sparkSession
    ship_package(spark)
    uri = qualify_path(spark, shard_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in rebatch(batches, "ids", layout.tokens_per_shard):
            arrays = _build_shard(pieces, layout)
            shard_name = f"shard-{uuid.uuid4().hex}.npz"
            manifest_entry = {
                "shard": shard_name,
                "sequences": len(arrays["input_ids"]),
                "pieces": pieces.num_rows,
                "tokens": int(arrays["cu_seqlens"][-1]),
                "bytes": _save_shard(arrays, f"{uri}/{shard_name}"),
            }
            yield pa.RecordBatch.from_pylist([manifest_entry])

    pieces_df = split_into_pieces(encoded_df, layout.end_id, layout.window)
    return write_table(
        pieces_df.mapInArrow(write_partition, _MANIFEST_SCHEMA), f"{shard_dir}/manifest"
    )


def load_shard(uri: str) -> dict[str, np.ndarray]:
    """Load a shard's arrays, keyed by name."""
    filesystem, path = FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as stream, np.load(stream) as archive:
        return dict(archive)


def describe_sequences(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Read the shards and return one summary row per sequence, for auditing the training data.

    `ids_crc32` is the checksum of the unpadded ids as little-endian 32-bit integers. `cu_seqlens`
    starts at 0 in each sequence, and `position_resets` lists the offsets whose position id is 0.
    """
    ship_package(spark)
    uri = qualify_path(spark, shard_dir)

    def describe_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_name in batch["shard"].to_pylist():
                yield _describe_shard(shard_name, load_shard(f"{uri}/{shard_name}"))

    shards_df = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{shard_dir}/manifest")
        .select("shard")
    )
    return shards_df.repartition(get_shuffle_partitions(shards_df)).mapInArrow(
        describe_partition, _SEQUENCE_SCHEMA
    )


def _build_shard(pieces: pa.RecordBatch, layout: ShardLayout) -> dict[str, np.ndarray]:
    lengths = pieces["length"].to_numpy()
    # Arrow's safe cast raises if a token id overflows the target type.
    token_ids = (
        pieces["ids"].flatten().cast(pa.from_numpy_dtype(layout.id_type)).to_numpy()
    )
    rows, offsets, token_counts = best_fit_decreasing(lengths, layout.window)

    positions = np.arange(layout.window, dtype=np.min_scalar_type(layout.window))
    input_ids = np.full(
        (len(token_counts), layout.window), layout.pad_id, layout.id_type
    )
    position_ids = np.zeros(input_ids.shape, positions.dtype)
    for row, offset, piece in zip(
        rows, offsets, split_by_offsets(token_ids, lengths_to_offsets(lengths))
    ):
        input_ids[row, offset : offset + len(piece)] = piece
        position_ids[row, offset : offset + len(piece)] = positions[: len(piece)]

    piece_order = np.lexsort([offsets, rows])
    return {
        "input_ids": input_ids,
        "position_ids": position_ids,
        "cu_seqlens": lengths_to_offsets(lengths[piece_order]),
        "first_piece": lengths_to_offsets(np.bincount(rows)),
        "doc_ids": pieces["doc_id"]
        .cast(pa.int64())
        .fill_null(NO_DOC_ID)
        .to_numpy()[piece_order],
        "starts": pieces["start"].to_numpy()[piece_order],
    }


def _save_shard(arrays: Mapping[str, np.ndarray], uri: str) -> int:
    """Write a shard and return its size in bytes. `input_ids` is uncompressed for fast loading."""
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", compresslevel=1) as archive:
        for name, array in arrays.items():
            archive.compression = ZIP_STORED if name == "input_ids" else ZIP_DEFLATED
            with archive.open(f"{name}.npy", "w", force_zip64=True) as member:
                np.save(member, array)
    filesystem, path = FileSystem.from_uri(uri)
    with filesystem.open_output_stream(path) as stream:
        return stream.write(buffer.getbuffer())


def _describe_shard(shard_name: str, shard: Mapping[str, np.ndarray]) -> pa.RecordBatch:
    piece_offsets = shard["first_piece"]
    cu_seqlens = shard["cu_seqlens"]
    token_counts = np.diff(cu_seqlens[piece_offsets])
    input_ids, position_ids = (
        [row[:num_tokens] for row, num_tokens in zip(shard[array_name], token_counts)]
        for array_name in ("input_ids", "position_ids")
    )
    doc_ids = pa.array(shard["doc_ids"], mask=shard["doc_ids"] == NO_DOC_ID)
    return pa.record_batch(
        {
            "shard": [shard_name] * len(token_counts),
            "row": np.arange(len(token_counts)),
            "n_tokens": token_counts,
            "n_padding": shard["input_ids"].shape[1] - token_counts,
            "ids_crc32": [zlib.crc32(row.astype("<u4")) for row in input_ids],
            "doc_ids": to_list_array(doc_ids, piece_offsets),
            "starts": to_list_array(shard["starts"], piece_offsets),
            "cu_seqlens": [
                cu_seqlens[a : b + 1] - cu_seqlens[a]
                for a, b in zip(piece_offsets, piece_offsets[1:])
            ],
            "position_resets": [np.flatnonzero(row == 0) for row in position_ids],
        }
    )
