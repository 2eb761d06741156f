"""Arrow and NumPy helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The seed used by Spark's `xxhash64`.
_SPARK_SEED = 42
# Fixed size added to each row, so that a batch of empty rows cannot grow without bound.
_ROW_OVERHEAD = 64


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. For text i, `slots[offsets[i]:offsets[i + 1]]` indexes `distinct`."""

    distinct: pa.Array
    slots: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, lower: bool = False) -> EncodedWords:
    """Split on ASCII whitespace and dictionary-encode, lowercasing A-Z if `lower` is set."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts) if lower else texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    words = word_lists.flatten().dictionary_encode()
    lengths = word_lists.value_lengths().fill_null(0).to_numpy()
    return EncodedWords(
        words.dictionary, words.indices.to_numpy(), lengths_to_offsets(lengths)
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_by_offsets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Split `values` into slices between consecutive offsets."""
    return [
        values[start:stop]
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist())
    ]


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a zero-copy Arrow list array from `values`, split at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy Arrow binary array from `values`, split at element `offsets`."""
    _, offsets_buffer = pa.array(
        offsets.astype(np.int64) * values.itemsize, pa.int32()
    ).buffers()
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_bytes_array(strings: pa.Array) -> np.ndarray:
    """Convert strings to a NumPy array of `bytes`, even if they are not valid UTF-8."""
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute signed 64-bit hashes that match Spark's `xxhash64`."""
    hashes = map(xxhash.xxh64_intdigest, to_bytes_array(strings), repeat(_SPARK_SEED))
    return np.fromiter(hashes, np.uint64, len(strings)).view(np.int64)


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, flushing whenever `column` reaches `target_size` bytes or list elements."""
    pending, remaining = [], target_size
    for batch in batches:
        is_list = pa.types.is_list(batch[column].type)
        lengths = (pc.list_value_length if is_list else pc.binary_length)(batch[column])
        offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy() + _ROW_OVERHEAD)
        start = 0
        while start < batch.num_rows:
            stop = min(
                batch.num_rows,
                int(np.searchsorted(offsets, offsets[start] + remaining)),
            )
            pending.append(batch[start:stop])
            remaining = remaining - (offsets[stop] - offsets[start])
            start = stop
            if remaining <= 0:
                yield _flush_batches(pending)
                remaining = target_size
    if pending:
        yield _flush_batches(pending)


def release_memory() -> None:
    """Release unused memory to the OS, so that idle workers do not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    # NumPy and the tokenizer use the system allocator.
    pa.system_memory_pool().release_unused()


def _flush_batches(pending: list[pa.RecordBatch]) -> pa.RecordBatch:
    combined = pending[0] if len(pending) == 1 else pa.concat_batches(pending)
    pending.clear()
    return combined
