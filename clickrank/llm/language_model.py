"""Text scoring with a hidden Markov language model trained on the corpus.

Each text is tokenized into words, with A-Z lowercased, followed by an end token. A hidden state emits
a *symbol*, and the symbol emits a word. The most frequent words each have their own symbol. The rest
are too rare to estimate per-state weights, so they are grouped into suffix classes, with one symbol
per class and count-based probabilities within it. Every word in the corpus therefore has its own
probability, from a table that stays distributed, while Baum-Welch runs on a fixed-size matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, desc, xxhash64

from clickrank.llm.arrays import (
    EncodedWords,
    to_list_array,
    hash_strings,
    lengths_to_offsets,
    rebatch,
)
from clickrank.llm.hmm import Hmm
from clickrank.llm.word_blocks import Columns, WordBlocks
from clickrank.settings import SEED, validate_positive
from clickrank.sources.scratch import scratch_scope, stored

END_SYMBOL = 0

_TOKENS_PER_BATCH = 1 << 19
# Average pseudocount per symbol added to each state's emissions, distributed by corpus frequency.
_EMISSION_PRIOR = 1.0


@dataclass(frozen=True)
class HmmTrainingConfig:
    """Training settings: model size and number of Baum-Welch iterations over the corpus."""

    states: int = 12
    rounds: int = 5
    common_words: int = 4_096
    ending_classes: int = 1_024
    seed: int = SEED

    def __post_init__(self) -> None:
        validate_positive(states=self.states, ending_classes=self.ending_classes)


@dataclass(frozen=True)
class SymbolVocabulary:
    """Symbol ids: 0 for the end token, then `classes` suffix classes, then the `common` words."""

    classes: int
    common: np.ndarray

    def __len__(self) -> int:
        return 1 + self.classes + len(self.common)

    def of(self, words: pa.Array) -> np.ndarray:
        """Map each word to its symbol id. Common words are looked up by hash."""
        suffixes = pc.binary_slice(words.cast(pa.binary()), -2).dictionary_encode()
        suffix_class = (hash_strings(suffixes.dictionary) % self.classes)[
            suffixes.indices.to_numpy()
        ]
        common_index = (
            pc.index_in(hash_strings(words), pa.array(self.common))
            .fill_null(-1)
            .to_numpy()
        )
        return 1 + np.where(
            common_index < 0, suffix_class, self.classes + common_index
        ).astype(np.int32)


@dataclass(frozen=True)
class LanguageModel:
    """A trained HMM with the `count` of each training `word` and per-symbol token and type counts."""

    vocabulary: DataFrame
    symbols: SymbolVocabulary
    tokens: np.ndarray
    types: np.ndarray
    hmm: Hmm

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each input row.

        `score` is the log10 probability of the whole text under this model. `base_score` is the
        same under a unigram baseline with add-one smoothing. `n_known` counts the tokens seen in
        training. An empty text consists of just the end token. Word counts within a symbol also use
        add-one smoothing, and an out-of-vocabulary word maps to the unknown token of its suffix
        class, so all scores are finite.
        """
        blocks = WordBlocks.of(docs, lower=True)
        symbols = self.symbols
        hmm = self.hmm
        n_train_docs = self.tokens[END_SYMBOL]
        unigram_total = self.tokens.sum() + self.types.sum() + 1
        symbol_totals = _smoothed_symbol_counts(self.tokens, self.types, symbols)
        word_counts = self.vocabulary.withColumnRenamed("count", "value")

        def pack_count_and_symbol(words: pa.Array, counts: pa.Array) -> pa.Array:
            """Pack each word's count and symbol id into a single integer."""
            return pa.array(
                counts.fill_null(0).to_numpy() * len(symbols) + symbols.of(words)
            )

        def compute_scores(words: EncodedWords) -> Columns:
            counts, symbol_ids = np.divmod(words.distinct.to_numpy(), len(symbols))
            n_tokens = np.diff(words.offsets) + 1
            doc_indices = np.repeat(np.arange(len(n_tokens)), n_tokens - 1)

            def sum_by_doc(values: np.ndarray) -> np.ndarray:
                return np.bincount(doc_indices, values[words.slots], len(n_tokens))

            unigram_log_counts = sum_by_doc(np.log10(counts + 1)) + np.log10(
                n_train_docs + 1
            )
            word_log_probs = sum_by_doc(
                np.log10((counts + 1) / symbol_totals[symbol_ids])
            )
            return {
                "n_tokens": n_tokens,
                "n_known": sum_by_doc(counts > 0).astype(np.int64) + (n_train_docs > 0),
                "base_score": unigram_log_counts - n_tokens * np.log10(unigram_total),
                "score": hmm.log10_likelihoods(*_append_end_symbols(symbol_ids, words))
                + word_log_probs,
            }

        schema = "n_tokens long, n_known long, base_score double, score double"
        return blocks.join(word_counts, pack_count_and_symbol, compute_scores, schema)


def train_language_model(
    docs: DataFrame, config: HmmTrainingConfig = HmmTrainingConfig()
) -> LanguageModel:
    """Count the words in all rows and fit the HMM. For empty input, the model equals its prior."""
    blocks = WordBlocks.of(docs, lower=True)
    vocabulary = stored(blocks.vocabulary().drop("shard"))
    top_words = vocabulary.orderBy(desc("count"), "word").limit(config.common_words)
    hashes = [row[0] for row in top_words.select(xxhash64("word")).collect()]
    symbols = SymbolVocabulary(
        config.ending_classes, np.unique(np.array(hashes, np.int64))
    )

    @arrow_udf("int")
    def to_symbol_id(words: pa.Array) -> pa.Array:
        return pa.array(symbols.of(words))

    token_counts, type_counts = np.zeros((2, len(symbols)), np.int64)
    token_counts[END_SYMBOL] = docs.count()
    type_counts[END_SYMBOL] = token_counts[END_SYMBOL] > 0
    symbol_stats = vocabulary.groupBy(to_symbol_id("word")).agg(
        F.sum("count"), count("*")
    )
    for symbol_id, *totals in symbol_stats.collect():
        token_counts[symbol_id], type_counts[symbol_id] = totals

    def encode_sequences(words: EncodedWords) -> Columns:
        return {
            "symbols": to_list_array(
                *_append_end_symbols(symbols.of(words.distinct), words)
            )
        }

    smoothed_counts = _smoothed_symbol_counts(token_counts, type_counts, symbols)
    frequencies = smoothed_counts / smoothed_counts.sum()
    hmm = Hmm.random(config.states, frequencies, config.seed)
    with scratch_scope(docs.sparkSession):
        sequences = stored(
            blocks.map(encode_sequences, "symbols array<int>").select("symbols")
        )
        for _ in range(config.rounds):
            start, transition, emission = _expected_counts(sequences, hmm)
            prior = _EMISSION_PRIOR * len(symbols) * frequencies[:, None]
            hmm = Hmm(start + 1, transition + 1, emission + prior).normalised()
    return LanguageModel(vocabulary, symbols, token_counts, type_counts, hmm)


def _expected_counts(sequences: DataFrame, hmm: Hmm) -> Hmm:
    """Compute expected counts within each partition, then sum them across partitions."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(hmm.flat())
        for batch in rebatch(batches, "symbols", _TOKENS_PER_BATCH):
            offsets = lengths_to_offsets(batch["symbols"].value_lengths().to_numpy())
            sums += hmm.expected_counts(
                batch["symbols"].flatten().to_numpy(), offsets
            ).flat()
        indices = np.flatnonzero(sums)
        yield pa.record_batch({"cell": indices, "count": sums[indices]})

    partial_counts = sequences.mapInArrow(
        aggregate_partition, "cell long, count double"
    )
    indices, counts = partial_counts.groupBy("cell").sum("count").toArrow().columns
    return hmm.with_flat(
        np.bincount(indices.to_numpy(), counts.to_numpy(), len(hmm.flat()))
    )


def _smoothed_symbol_counts(
    token_counts: np.ndarray, type_counts: np.ndarray, symbols: SymbolVocabulary
) -> np.ndarray:
    """Sum the add-one smoothed word counts per symbol, including each suffix class's unknown token."""
    smoothed_counts = token_counts + type_counts
    smoothed_counts[END_SYMBOL] = token_counts[END_SYMBOL] + 1
    smoothed_counts[1 : 1 + symbols.classes] += 1
    return smoothed_counts


def _append_end_symbols(
    symbol_ids: np.ndarray, words: EncodedWords
) -> tuple[np.ndarray, np.ndarray]:
    """Return every token's symbol id, with `END_SYMBOL` after each text, and the updated offsets."""
    terminated = np.insert(
        symbol_ids.astype(np.int32)[words.slots], words.offsets[1:], END_SYMBOL
    )
    return terminated, words.offsets + np.arange(len(words.offsets))
