"""Join every word of a corpus to a lookup table without shuffling one row per word.

A corpus has hundreds of times more words than rows, and its vocabulary is too large to broadcast.
It is therefore split once into dictionary-encoded blocks of documents: each block stores a list of
its distinct words and an index into that list for every position. Only the word lists are shuffled,
hash-partitioned by word into *shards*. Each word is sent once per block regardless of its
frequency, so common words do not become hot keys.

Blocks are stored in a bucketed table, so joining lookup results back never shuffles the blocks.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    split,
    xxhash64,
)

from clickrank.functions.numeric import total
from clickrank.llm.arrays import (
    EncodedWords,
    to_list_array,
    hash_strings,
    lengths_to_offsets,
    rebatch,
    release_memory,
    split_by_offsets,
    split_words,
)
from clickrank.llm.corpus import select_texts
from clickrank.llm.workers import ship_package
from clickrank.operators.skew import get_shuffle_partitions
from clickrank.sources.scratch import scratch_folder

BLOCK_BYTES = 32 << 20

# Spark's default maximum number of buckets per table.
_MAX_BUCKETS = 100_000
_STEPS_PER_BLOCK = 6

_BLOCK_SCHEMA = """
    doc_ids array<long>, offsets array<long>, positions binary,
    shards array<struct<shard: long, words: string, counts: array<long>>>
"""
_LOOKUP_RESULT_SCHEMA = "block long, shard long, values array<{}>"

Columns = Mapping[str, pa.Array | np.ndarray]


@dataclass(frozen=True)
class WordBlocks:
    """A corpus tokenized on ASCII whitespace and stored as dictionary-encoded blocks."""

    blocks: DataFrame
    shards: int

    @classmethod
    def of(
        cls, docs_df: DataFrame, lower: bool = False, block_bytes: int = BLOCK_BYTES
    ) -> WordBlocks:
        """Tokenize documents and store them as blocks, lowercasing A-Z if `lower` is set.

        The number of shards scales with the corpus size so that each shard, like each block, fits
        in a task's memory.
        """
        texts_df = select_texts(docs_df)
        ship_package(texts_df.sparkSession)
        corpus_bytes = texts_df.agg(total(octet_length("text"))).first()[0]
        num_shards = 2 * max(
            get_shuffle_partitions(texts_df), math.ceil(corpus_bytes / block_bytes)
        )

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks = (
                (batch["doc_id"], split_words(batch["text"], lower))
                for batch in rebatch(
                    batches, "text", math.ceil(block_bytes / _STEPS_PER_BLOCK)
                )
            )
            while block_chunks := list(islice(chunks, _STEPS_PER_BLOCK)):
                doc_ids, word_chunks = zip(*block_chunks)
                yield _encode_block(
                    pa.concat_arrays(doc_ids), _concat_words(word_chunks), num_shards
                )
            release_memory()

        blocks_df = texts_df.mapInArrow(build_blocks, _BLOCK_SCHEMA).withColumn(
            "block", monotonically_increasing_id()
        )
        return cls(
            _write_bucketed_table(blocks_df, min(num_shards, _MAX_BUCKETS), "block"),
            num_shards,
        )

    def vocabulary(self) -> DataFrame:
        """Return each distinct `word` with its `shard` and its `count` in the corpus."""
        entries = arrays_zip(
            split("words", " ").alias("word"), col("counts").alias("count")
        )
        word_counts_df = self._lists("counts").select("shard", inline(entries))
        return word_counts_df.groupBy("shard", "word").agg(
            F.sum("count").alias("count")
        )

    def map(
        self, compute_fn: Callable[[EncodedWords], Columns], schema: str
    ) -> DataFrame:
        """Return one row per document: `doc_id` and the columns `compute_fn` derives from its words."""

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in batch.to_struct_array():
                    distinct_words = _split_word_lists(
                        block["shards"].values.field("words")
                    ).flatten()
                    yield from _map_documents(block, distinct_words, compute_fn)

        return self.blocks.mapInArrow(map_blocks, f"doc_id long, {schema}")

    def translate(
        self,
        value_fn: Callable[[pa.Array], pa.Array],
        value_type: str,
        compute_fn: Callable[[EncodedWords], Columns],
        schema: str,
    ) -> DataFrame:
        """Like `map`, but replace each word with its `value_fn` result of type `value_type`.

        Words are deduplicated within each shard, so `value_fn` receives every distinct word in the
        corpus exactly once.
        """

        def translate_shard(word_lists: pa.Table) -> pa.Table:
            words = _split_word_lists(word_lists["words"].combine_chunks())
            encoded = words.flatten().dictionary_encode()
            return _build_lookup_results(
                word_lists, words, value_fn(encoded.dictionary).take(encoded.indices)
            )

        results_df = (
            self._lists("block")
            .groupBy("shard")
            .applyInArrow(translate_shard, _LOOKUP_RESULT_SCHEMA.format(value_type))
        )
        return self._put_back(results_df, compute_fn, schema)

    def join(
        self,
        lookup_df: DataFrame,
        transform_fn: Callable[[pa.Array, pa.Array], pa.Array],
        compute_fn: Callable[[EncodedWords], Columns],
        schema: str,
    ) -> DataFrame:
        """Like `map`, but replace each word with `transform_fn(word, value)`.

        `lookup_df` has one row per `word`, with its `value`. Unmatched words get a null value.
        """

        def join_shard(lookup_table: pa.Table, word_lists: pa.Table) -> pa.Table:
            words = _split_word_lists(word_lists["words"].combine_chunks())
            values = lookup_table["value"].take(
                pc.index_in(words.flatten(), lookup_table["word"])
            )
            return _build_lookup_results(
                word_lists,
                words,
                transform_fn(words.flatten(), values.combine_chunks()),
            )

        shard_col = pmod(xxhash64("word"), lit(self.shards)).alias("shard")
        results_df = (
            lookup_df.select(shard_col, "word", "value")
            .groupBy("shard")
            .cogroup(self._lists("block").groupBy("shard"))
            .applyInArrow(
                join_shard,
                _LOOKUP_RESULT_SCHEMA.format(dict(lookup_df.dtypes)["value"]),
            )
        )
        return self._put_back(results_df, compute_fn, schema)

    def _lists(self, extra_col: str) -> DataFrame:
        """Return the blocks' word lists with `extra_col`, repartitioned by shard."""
        word_lists_df = self.blocks.select("block", inline("shards")).select(
            "shard", "words", extra_col
        )
        return word_lists_df.repartition(get_shuffle_partitions(word_lists_df), "shard")

    def _put_back(
        self,
        results_df: DataFrame,
        compute_fn: Callable[[EncodedWords], Columns],
        schema: str,
    ) -> DataFrame:
        """Join lookup results back to each block's word positions and apply `compute_fn`."""

        def map_block(blocks: pa.Table, lookup_results: pa.Table) -> pa.Table:
            values = (
                lookup_results.sort_by("shard")["values"].combine_chunks().flatten()
            )
            return pa.Table.from_batches(
                _map_documents(blocks.to_struct_array()[0], values, compute_fn)
            )

        return (
            self.blocks.drop("shards")
            .groupBy("block")
            .cogroup(results_df.groupBy("block"))
            .applyInArrow(map_block, f"doc_id long, {schema}")
        )


def _build_lookup_results(
    word_lists: pa.Table, words: pa.ListArray, values: pa.Array
) -> pa.Table:
    return word_lists.select(["block", "shard"]).append_column(
        "values", to_list_array(values, words.offsets)
    )


def _map_documents(
    block: pa.StructScalar,
    values: pa.Array,
    compute_fn: Callable[[EncodedWords], Columns],
) -> Iterator[pa.RecordBatch]:
    """Apply `compute_fn` to a block's documents in chunks to keep intermediate arrays small."""
    indices, offsets = _decode_positions(block)
    target_offsets = np.arange(_STEPS_PER_BLOCK) * offsets[-1] // _STEPS_PER_BLOCK
    for start, stop in pairwise(
        np.unique([*np.searchsorted(offsets, target_offsets), len(offsets) - 1])
    ):
        doc_offsets = offsets[start : stop + 1]
        columns = compute_fn(
            EncodedWords(
                values,
                indices[doc_offsets[0] : doc_offsets[-1]],
                doc_offsets - doc_offsets[0],
            )
        )
        yield pa.record_batch(
            {"doc_id": block["doc_ids"].values[start:stop], **columns}
        )
    release_memory()


def _concat_words(chunks: Sequence[EncodedWords]) -> EncodedWords:
    """Concatenate chunks of encoded text, re-encoding them with a shared dictionary."""
    words = pa.concat_arrays([chunk.distinct for chunk in chunks]).dictionary_encode()
    index_maps = split_by_offsets(
        words.indices.to_numpy(),
        lengths_to_offsets([len(chunk.distinct) for chunk in chunks]),
    )
    indices = np.concatenate(
        [index_map[chunk.slots] for index_map, chunk in zip(index_maps, chunks)]
    )
    lengths = np.concatenate([np.diff(chunk.offsets) for chunk in chunks])
    return EncodedWords(words.dictionary, indices, lengths_to_offsets(lengths))


def _encode_block(
    doc_ids: pa.Array, words: EncodedWords, num_shards: int
) -> pa.RecordBatch:
    """Encode a batch of documents as one block row, with its distinct words grouped by shard."""
    word_shards = hash_strings(words.distinct) % num_shards
    # Alphabetically sorted word lists compress better, and so do their lookup results.
    alphabetical_order = (
        pc.array_sort_indices(words.distinct).to_numpy().astype(np.int32)
    )
    order = alphabetical_order[
        np.argsort(word_shards[alphabetical_order], kind="stable")
    ]
    counts = np.bincount(words.slots, minlength=len(order))[order]
    shard_ids, shard_sizes = np.unique(word_shards, return_counts=True)
    word_lists = {
        "shard": shard_ids,
        "words": pc.binary_join(
            to_list_array(words.distinct.take(order), lengths_to_offsets(shard_sizes)),
            " ",
        ),
        "counts": to_list_array(counts, lengths_to_offsets(shard_sizes)),
    }
    ranks = np.empty(len(order), np.int32)
    ranks[order[_argsort_by_frequency(counts)]] = np.arange(len(order))
    counts_and_ranks = np.concatenate([counts, ranks[words.slots]], dtype="<i4")
    return pa.record_batch(
        {
            "doc_ids": _to_single_list(doc_ids),
            "offsets": _to_single_list(words.offsets),
            "positions": [
                zstandard.compress(
                    counts_and_ranks.view(np.uint8).reshape(-1, 4).T.copy(), 1
                )
            ],
            "shards": _to_single_list(pa.record_batch(word_lists).to_struct_array()),
        }
    )


def _decode_positions(block: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block's dictionary indices and document offsets.

    `positions` stores the word counts followed by the frequency rank of the word at each position,
    split into byte planes (all first bytes, then all second bytes, and so on). Most ranks are
    small, so this compresses to under two bytes per word.
    """
    offsets = block["offsets"].values.to_numpy()
    byte_planes = np.frombuffer(
        zstandard.decompress(block["positions"].as_buffer()), np.uint8
    )
    counts_and_ranks = (
        np.stack(list(byte_planes.reshape(4, -1)), axis=1).view("<i4").ravel()
    )
    counts, ranks = np.split(counts_and_ranks, [len(counts_and_ranks) - offsets[-1]])
    return _argsort_by_frequency(counts).astype(np.int32)[ranks], offsets


def _argsort_by_frequency(counts: np.ndarray) -> np.ndarray:
    return np.argsort(-counts, kind="stable")


def _split_word_lists(words: pa.Array) -> pa.ListArray:
    return pc.split_pattern(words, " ")


def _to_single_list(values: pa.Array | np.ndarray) -> pa.ListArray:
    return to_list_array(values, np.array([0, len(values)]))


def _write_bucketed_table(
    df: DataFrame, num_buckets: int, bucket_col: str
) -> DataFrame:
    """Write `df` to a scratch table bucketed by `bucket_col` and read it back.

    Bucketing requires a catalog table. The catalog entry can be dropped once the table is resolved.
    """
    spark = df.sparkSession
    table_name = f"word_blocks_{uuid.uuid4().hex}"
    path = f"{scratch_folder(spark, 'words')}/rows"
    df.write.bucketBy(num_buckets, bucket_col).saveAsTable(
        table_name, "parquet", path=path, compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
