"""Byte-pair encoding (BPE) and decoding using joins.

Merging pairs is by far the most expensive step of tokenization, and a given word always produces
the same token IDs. Each distinct word in the corpus is therefore encoded once, and its IDs are
joined back to every occurrence. Decoding joins token IDs to the vocabulary table.

For tokenizers that encode whitespace, such as byte-level ones, each word includes its leading
whitespace.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, islice
from pathlib import Path
from urllib.parse import unquote_plus

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    lit,
    posexplode,
    split,
    transform,
    url_encode,
    when,
)
from tokenizers import Tokenizer
from tokenizers.decoders import Decoder

from clickrank.llm.arrays import (
    EncodedWords,
    to_binary_array,
    to_bytes_array,
    to_list_array,
)
from clickrank.llm.corpus import select_texts
from clickrank.llm.word_blocks import BLOCK_BYTES, Columns, WordBlocks
from clickrank.llm.workers import ship_package
from clickrank.sources.scratch import local_table

_WORDS_PER_CALL = 1_000
_WHITE_SPACE_PROBE = " It's  a\tprobe,\n\n1 2\r\n"
_WORD_END = r"(?<=\S)(?=\s)"


@lru_cache(maxsize=1)
def _parse_tokenizer(definition: str) -> Tokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@dataclass(frozen=True)
class WordBpe:
    """A BPE tokenizer whose tokens never span words, defined in the `tokenizers` JSON format."""

    definition: str

    @classmethod
    def load(cls, path: str) -> WordBpe:
        """Load a tokenizer from a local file. Executors receive its contents and do not need the file.

        Raises `ValueError` if encoding a short test string word by word produces different IDs
        than encoding it whole.
        """
        bpe = cls(Path(path).read_text(encoding="utf-8"))
        if bpe.keeps_space and not bpe._encodes_probe_as(
            re.split(_WORD_END, _WHITE_SPACE_PROBE)
        ):
            raise ValueError(
                f"the tokenizer at {path} cannot encode a text word by word"
            )
        return bpe

    @property
    def keeps_space(self) -> bool:
        """Whether token IDs depend on the whitespace between words."""
        return not self._encodes_probe_as(_WHITE_SPACE_PROBE.split())

    @property
    def id_type(self) -> np.dtype:
        """The smallest little-endian dtype, uint16 or uint32, that fits every token ID."""
        max_id = max(_parse_tokenizer(self.definition).get_vocab().values())
        return np.dtype("<u2" if max_id < 1 << 16 else "<u4")

    def ids_of(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the token IDs of each word, without adding special tokens."""
        tokenizer = _parse_tokenizer(self.definition)
        word_iter = iter(words)
        while batch := list(islice(word_iter, _WORDS_PER_CALL)):
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids

    def pieces(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a DataFrame with `piece` and `id` columns."""
        vocabulary = _parse_tokenizer(self.definition).get_vocab()
        return local_table(spark, vocabulary.items(), "piece string, id int")

    @property
    def decoder(self) -> Decoder | None:
        """The tokenizer's decoder. If `None`, tokens are joined with spaces."""
        return _parse_tokenizer(self.definition).decoder

    def _encodes_probe_as(self, words: list[str]) -> bool:
        expected_ids, *ids_per_word = self.ids_of([_WHITE_SPACE_PROBE, *words])
        return expected_ids == list(chain.from_iterable(ids_per_word))


def encode(
    docs: DataFrame,
    bpe: WordBpe,
    block_bytes: int = BLOCK_BYTES,
    with_bytes: bool = False,
) -> DataFrame:
    """Tokenize each document in full, returning `doc_id` and the same `ids` as `tokenizers`.

    Null or empty text produces no IDs. Special token strings are encoded as those tokens.
    `with_bytes` adds `id_bytes`, the same IDs packed as little-endian 32-bit integers, for use
    with Spark's built-in hash functions.
    """
    keeps_space = bpe.keeps_space
    prepared_docs = _percent_encode_words(docs) if keeps_space else docs
    blocks = WordBlocks.of(prepared_docs, block_bytes=block_bytes)
    broadcast_bpe = docs.sparkSession.sparkContext.broadcast(bpe)
    id_type = bpe.id_type

    # Serialize IDs as bytes, which take a third of the space of nested arrays.
    def encode_words(words: pa.Array) -> pa.Array:
        word_strings = (word.decode(errors="replace") for word in to_bytes_array(words))
        ids_per_word = broadcast_bpe.value.ids_of(
            map(unquote_plus, word_strings) if keeps_space else word_strings
        )
        return pa.array(
            [struct.pack(f"<{len(ids)}{id_type.char}", *ids) for ids in ids_per_word]
        )

    def assemble_token_ids(words: EncodedWords) -> Columns:
        _, offsets_buffer, data_buffer = words.distinct.take(words.slots).buffers()
        offsets = (
            np.frombuffer(offsets_buffer, np.int32)[words.offsets] // id_type.itemsize
        )
        ids = np.frombuffer(data_buffer, id_type, offsets[-1]).astype("<i4")
        columns = {"ids": to_list_array(ids, offsets)}
        return (
            {**columns, "id_bytes": to_binary_array(ids, offsets)}
            if with_bytes
            else columns
        )

    schema = "ids array<int>, id_bytes binary" if with_bytes else "ids array<int>"
    return blocks.translate(encode_words, "binary", assemble_token_ids, schema)


def decode(encoded: DataFrame, bpe: WordBpe, key: str = "doc_id") -> DataFrame:
    """Decode each row's `ids`, including special tokens, and return its `key` and `text`.

    Null and out-of-vocabulary IDs are skipped. A null array decodes to an empty string.
    """
    spark = encoded.sparkSession
    ship_package(spark)
    decoder = bpe.decoder
    # The vocabulary has a fixed size, and broadcasting it keeps each row's tokens contiguous and in
    # order without a shuffle. A leading sentinel with a null piece carries the row's key.
    ids_with_sentinel = array_prepend(coalesce("ids", array()), lit(None).cast("int"))
    is_sentinel = col("position") == 0
    tokens = (
        encoded.select(
            col(key).alias("key"), posexplode(ids_with_sentinel).alias("position", "id")
        )
        .join(broadcast(bpe.pieces(spark)), "id", "left")
        .where(is_sentinel | col("piece").isNotNull())
        .select(when(is_sentinel, col("key")).alias("key"), "piece")
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_rows(batches):
            row_starts = _row_start_indices(batch)
            offsets = np.append(row_starts, batch.num_rows) - np.arange(
                len(row_starts) + 1
            )
            token_lists = to_list_array(batch["piece"].drop_null(), offsets)
            if decoder is None:
                texts = pc.binary_join(token_lists, " ")
            else:
                texts = pa.array(
                    map(decoder.decode, token_lists.to_pylist()), pa.string()
                )
            yield pa.record_batch(
                {"key": batch["key"].take(row_starts), "piece": texts}
            )

    return tokens.mapInArrow(decode_batches, tokens.schema).toDF(key, "text")


def _percent_encode_words(docs: DataFrame) -> DataFrame:
    """URL-encode each word with its leading whitespace, so that splitting keeps them together."""
    words = transform(split("text", f"(?U){_WORD_END}"), lambda word: url_encode(word))
    return select_texts(docs).withColumn("text", array_join(words, " "))


def _row_start_indices(tokens: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(tokens["piece"].is_null().to_numpy(zero_copy_only=False))


def _align_batches_to_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch tokens so that no input row is split across batches."""
    pending = []
    for batch in batches:
        row_starts = _row_start_indices(batch)
        if len(row_starts):
            yield pa.concat_batches([*pending, batch[: row_starts[-1]]])
            pending, batch = [], batch[row_starts[-1] :]
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)
