"""Pack documents into training sequences using best-fit decreasing bin packing.

Concatenating documents and chunking the token stream truncates many of them. Here a document is
split only if it exceeds the context window, into full windows and a remainder. The pieces are then
assigned, longest first, to the open sequence with the tightest fit (Ding et al., "Fewer Truncations
Improve Language Modeling", ICML 2024).
"""

from __future__ import annotations

import math
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bit_count,
    coalesce,
    col,
    concat,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from clickrank.functions.reshape import alias_columns
from clickrank.llm.workers import ship_package
from clickrank.settings import validate_positive
from clickrank.sources.schema import INTEGER, ARRAY, require_columns
from clickrank.sources.scratch import stored

CONTEXT_LENGTH = 4_096
PIECES_PER_GROUP = 16_384

_ID_BYTES = 4
_PLACEMENT_SCHEMA = "sequence_id long, offset long, sequence_tokens long"


class OpenSequences:
    """Open sequences indexed by remaining capacity, with a segment tree for best-fit lookups.

    Leaf r stores r if some sequence has exactly that capacity left, and 0 otherwise. Each internal
    node stores the maximum of its children, so lookups and updates take O(log(window)) time.
    """

    def __init__(self, window: int) -> None:
        self._leaves = 1 << window.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = defaultdict(list)

    def add(self, sequence_id: int, capacity: int) -> None:
        """Register a sequence with its remaining `capacity`."""
        self._by_room[capacity].append(sequence_id)
        self._set(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the (sequence_id, capacity) with the smallest capacity >= `length`, if any."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        capacity = node - self._leaves
        sequence_id = self._by_room[capacity].pop()
        if not self._by_room[capacity]:
            self._set(capacity, 0)
        return sequence_id, capacity

    def _set(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        while node and self._tree[node] != value:
            self._tree[node] = value
            value = max(value, self._tree[node ^ 1])
            node = node // 2


class Placement(NamedTuple):
    """The sequence id and offset of each piece, and the token count of each sequence."""

    sequences: np.ndarray
    offsets: np.ndarray
    fills: np.ndarray


def best_fit_decreasing(lengths: np.ndarray, window: int) -> Placement:
    """Assign pieces of 1 to `window` tokens to sequences, breaking length ties by input order."""
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= window:
        raise ValueError(f"every piece must have 1 to {window} tokens")
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    token_counts = []
    open_sequences = OpenSequences(window)
    order = np.argsort(-lengths, kind="stable")
    for piece_index, length in zip(order.tolist(), lengths[order].tolist()):
        sequence_id, capacity = open_sequences.take_tightest(length) or (
            len(token_counts),
            window,
        )
        if sequence_id == len(token_counts):
            token_counts.append(0)
        sequence_ids[piece_index], offsets[piece_index] = (
            sequence_id,
            token_counts[sequence_id],
        )
        token_counts[sequence_id] += length
        open_sequences.add(sequence_id, capacity - length)
    return Placement(sequence_ids, offsets, np.array(token_counts, np.int64))


def split_into_pieces(
    encoded_df: DataFrame, end_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Append `end_id` to each row's `ids`, then split them into full windows and a remainder.

    Each piece has `doc_id`, its `start` offset in the document, `length`, `ids` and `doc_tokens`,
    the document's total token count. A document without ids yields one piece containing only
    `end_id`. If present, the `id_bytes` column from `encode` is terminated and split the same way.
    """
    require_columns(encoded_df, doc_id=INTEGER, ids=ARRAY)
    validate_positive(window=window)
    start = col("start")
    doc_tokens = col("doc_tokens")
    length = least(lit(window), doc_tokens - start)
    suffixes = {"ids": array(lit(end_id))}
    slices = {"ids": F.slice("ids", start + 1, window)}
    if "id_bytes" in encoded_df.columns:
        suffixes["id_bytes"] = lit(end_id.to_bytes(_ID_BYTES, "little"))
        slices["id_bytes"] = substring(
            "id_bytes", _ID_BYTES * start + 1, _ID_BYTES * length
        )
    terminated_df = encoded_df.select(
        "doc_id",
        *[
            coalesce(concat(name, suffix), suffix).alias(name)
            for name, suffix in suffixes.items()
        ],
        coalesce(array_size("ids") + 1, lit(1)).alias("doc_tokens"),
    )
    starts = explode(sequence(lit(0), doc_tokens - 1, lit(window))).alias("start")
    return terminated_df.select("*", starts).select(
        "doc_id",
        start.cast("long"),
        length.cast("long").alias("length"),
        *alias_columns(slices),
        doc_tokens.cast("long"),
    )


def pack_sequences(
    pieces_df: DataFrame,
    window: int = CONTEXT_LENGTH,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, and add that sequence's size and `padding`.

    Pieces are hashed into groups of about `pieces_per_group`. Each group has a representative mix
    of lengths and is packed independently by one task. This wastes about half a window per group
    and is deterministic across clusters. Ties go to the lower `doc_id`; duplicate rows are all
    packed. Sequence ids are unique but not consecutive. A sequence is padded to `window` unless its
    size is a power of two.

    Other columns are passed through, so drop `ids` first if only the assignments are needed.
    Packing uses only the lengths, and the pieces are then streamed through a hash join with their
    placements, so no task holds a whole group's token ids in memory.
    """
    require_columns(pieces_df, doc_id=INTEGER, start=INTEGER, length=INTEGER)
    validate_positive(window=window, pieces_per_group=pieces_per_group)
    ship_package(pieces_df.sparkSession)
    placement_cols = StructType.fromDDL(_PLACEMENT_SCHEMA).names
    piece = struct("*").alias("piece")
    row_id = monotonically_increasing_id().alias("number")
    indexed_df = stored(pieces_df.drop(*placement_cols).select(piece, row_id))
    num_groups = max(1, math.ceil(indexed_df.count() / pieces_per_group))

    def pack_group(group: pa.Table) -> pa.Table:
        rows = group.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "number")]
        )
        local_ids, offsets, token_counts = best_fit_decreasing(
            rows["length"].to_numpy(), window
        )
        global_ids = local_ids * num_groups + group["group"][0].as_py()
        return pa.table(
            [rows["number"], global_ids, offsets, token_counts[local_ids]],
            ["number", *placement_cols],
        )

    piece_hash = xxhash64(coalesce("doc_id", "number"), "start")
    placements_df = (
        indexed_df.select("number", "piece.doc_id", "piece.start", "piece.length")
        .withColumn("group", pmod(piece_hash, lit(num_groups)))
        .groupBy("group")
        .applyInArrow(pack_group, f"number long, {_PLACEMENT_SCHEMA}")
    )
    num_partitions = max(
        num_groups, pieces_df.sparkSession.sparkContext.defaultParallelism
    )
    placements_df = placements_df.repartition(num_partitions, "number").hint(
        "shuffle_hash"
    )
    packed_df = indexed_df.repartition(num_partitions, "number").join(
        placements_df, "number"
    )
    sequence_tokens = col("sequence_tokens")
    padding = when(bit_count(sequence_tokens) == 1, 0).otherwise(
        window - sequence_tokens
    )
    return packed_df.select("piece.*", *placement_cols).withColumn("padding", padding)
