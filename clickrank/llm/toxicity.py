"""Detect toxic passages and use them to estimate each document's toxicity probability.

Averaging over a long document dilutes a short toxic passage, so this module uses local segment
scoring, as in genome sequence analysis (Karlin and Altschul, PNAS 1990):

1. Each token is scored by its log-odds of coming from a toxic document. A Dirichlet prior shrinks a
   word's toxic document rate towards its stem's rate, and the stem's towards the corpus rate, so a
   rare word is neutral unless words with the same stem are toxic. Repeats are down-weighted.
2. A linear scan finds all maximal-scoring segments.
3. In clean text, the number of segments that score s or more is about K * words * exp(-lambda * s),
   so the maximum score follows a Gumbel distribution. K and lambda are fitted on the documents
   labelled clean and give each segment a p-value. Significant segments are reported as passages.
4. The sum of -ln p is the document's evidence, which a logistic curve calibrates to a probability.

Steps 3 and 4 are fitted on leave-one-out scores, which exclude each document's own counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    count_if,
    exp,
    expm1,
    inline,
    lit,
    log,
    log1p,
    size,
    transform,
    when,
)

from clickrank.functions.numeric import logistic, total
from clickrank.llm.arrays import hash_strings, rebatch, split_by_offsets, split_words
from clickrank.llm.corpus import join_lookup, select_texts, row_struct
from clickrank.llm.segments import find_maximal_segments
from clickrank.llm.workers import ship_package
from clickrank.models.newton import Quadratic, minimize
from clickrank.sources.schema import INTEGER, require_columns
from clickrank.sources.scratch import scratch_scope, stored

SIGNIFICANCE = 0.05

_BATCH_BYTES = 8 << 20
_OUTER_PUNCTUATION = r"^[^\pL\pN]+|[^\pL\pN\pM]+$"
_SEGMENT_TYPE = pa.struct(
    {"start": pa.int32(), "stop": pa.int32(), "score": pa.float64()}
)
_SEGMENT_RESULT_SCHEMA = (
    "n_words long, segments array<struct<start: int, stop: int, score: double>>"
)

# Added to the labelled data as (ln(1 + evidence), toxic): a clean document with no evidence and a
# toxic one with strong evidence. With the ridge penalty, they stabilize the fit when labels are few.
_PSEUDO_OBSERVATIONS = [(0.0, 0), (3.0, 1)]
_RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class TokenScoringConfig:
    """Parameters for converting document counts to token scores.

    A word's stems are its prefixes of `stem_lengths` characters. `prior_weight` is the strength of
    each Dirichlet prior, in documents. Log-odds up to `noise` are ignored, since topic, language or
    a single document can explain them. `gap_cost` is a per-token penalty that terminates passages.
    A word that recurs within `echo_words` tokens is a repeat, not independent evidence. Stems and
    words are hashed into 2^`hash_bits` buckets, so the model has a fixed size.
    """

    stem_lengths: tuple[int, ...] = (4, 5, 7)
    prior_weight: float = 3.0
    noise: float = 2.0
    gap_cost: float = 0.02
    echo_words: int = 100
    hash_bits: int = 22

    def along_text(self, evidence: np.ndarray, token_indices: np.ndarray) -> np.ndarray:
        """Return the score at each position of a text, given each distinct token's `evidence`.

        The k-th token in a run of repeats is weighted by 1/k. Otherwise, a word with weak evidence
        could flag any text that repeats it often enough.
        """
        scores = evidence[token_indices]
        positions = np.flatnonzero(scores)
        positions = positions[np.argsort(token_indices[positions], kind="stable")]
        is_same_word = np.diff(token_indices[positions], prepend=-1) == 0
        is_repeat = is_same_word & (np.diff(positions, prepend=0) <= self.echo_words)
        ranks = np.arange(len(positions))
        scores[positions] /= (
            1 + ranks - np.maximum.accumulate(np.where(is_repeat, 0, ranks))
        )
        return scores - self.gap_cost


class _Tokens(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts.

    `cells` holds the hash buckets, with one row per stem length and a final row for the full word.
    """

    cells: np.ndarray
    slots: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, config: TokenScoringConfig) -> _Tokens:
        """Tokenize a batch: split on whitespace, lowercase and strip surrounding punctuation."""
        words = split_words(batch["text"])
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(words.distinct), _OUTER_PUNCTUATION, ""
        )
        tokens = normalised.dictionary_encode()
        stems = [
            pc.utf8_slice_codeunits(tokens.dictionary, 0, n)
            for n in config.stem_lengths
        ]
        buckets = []
        for level, strings in enumerate([*stems, tokens.dictionary]):
            strings = strings.dictionary_encode()
            level_buckets = (hash_strings(strings.dictionary) ^ level) % (
                1 << config.hash_bits
            )
            buckets.append(level_buckets.astype(np.int32)[strings.indices.to_numpy()])
        return cls(
            np.array(buckets), tokens.indices.to_numpy()[words.slots], words.offsets
        )

    def cells_by_text(self) -> Iterator[np.ndarray]:
        """Yield the distinct hash buckets of each text."""
        for token_indices in split_by_offsets(self.slots, self.offsets):
            buckets = np.sort(self.cells[:, token_indices], axis=None)
            yield buckets[np.diff(buckets, prepend=-1) > 0]


class _Counts(NamedTuple):
    """Clean and toxic document counts, in total and per hash bucket."""

    documents: np.ndarray
    cells: np.ndarray

    def evidence(
        self, buckets: np.ndarray, config: TokenScoringConfig, own: int | None
    ) -> np.ndarray:
        """Return each token's log-odds in excess of the noise threshold.

        If `own` is set, one document with that label is subtracted from the bucket counts.
        """
        own_counts = np.array([[own == 0], [own == 1]])
        counts = [
            np.maximum(self.cells[:, level_buckets] - own_counts, 0)
            for level_buckets in buckets
        ]
        toxic_rate = base_rate = (self.documents[1] + 1) / (self.documents.sum() + 2)
        for level_counts, child_counts in zip(counts, [*counts[1:], 0]):
            # Estimate a stem's rate from its other words to avoid counting the same documents at
            # every level.
            clean, toxic = np.maximum(level_counts - child_counts, 0)
            toxic_rate = (toxic + config.prior_weight * toxic_rate) / (
                clean + toxic + config.prior_weight
            )
        log_odds = _logit(toxic_rate) - _logit(base_rate)
        return np.maximum(log_odds - config.noise, 0)


class NullDistribution(NamedTuple):
    """Null model: clean text has `density` * exp(-`decay` * s) segments per word scoring >= s."""

    density: float
    decay: float

    def surprise(self, segment: Column) -> Column:
        """Return -ln P(a clean text of `n_words` has a segment scoring at least this high)."""
        log_expected = (
            log(self.density * col("n_words")) - self.decay * segment["score"]
        )
        # In the far tail, p approaches the expected count and computing it directly would underflow.
        log_p = log(-expm1(-exp(log_expected)))
        return -when(log_expected < -30, log_expected).otherwise(log_p)

    def strength(self) -> Column:
        """Return ln(1 + evidence) for a row's `segments`."""
        return log1p(
            _array_sum(transform("segments", lambda segment: self.surprise(segment)))
        )

    def passages(self) -> Column:
        """Return a row's statistically significant `segments`, each with its `p_value`."""

        def add_p_value(segment: Column) -> Column:
            return segment.withField("p_value", exp(-self.surprise(segment)))

        return F.filter(
            transform("segments", add_p_value),
            lambda segment: segment["p_value"] < SIGNIFICANCE,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier."""

    scoring: TokenScoringConfig
    counts: Broadcast
    chance: NullDistribution
    intercept: float
    slope: float

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return `doc_id`, `score` (0 to 1), `predicted` and `passages` for each input row.

        `predicted` is 1 when the score is at least 0.5. A passage covers the zero-based word range
        [start, stop), with words split on ASCII whitespace. A text with no positive-scoring words,
        such as an empty one, gets the minimum score. Scoring uses only the text.
        """
        passages = self.chance.passages().alias("passages")
        return self._rated(select_texts(docs_df)).select(
            "doc_id", "score", "predicted", passages
        )

    def drop_toxic(self, docs_df: DataFrame) -> DataFrame:
        """Return the rows not predicted to be toxic, unchanged, in one pass with no shuffle."""
        return (
            self._rated(select_texts(docs_df, row_struct()))
            .where("predicted = 0")
            .select("row.*")
        )

    def _rated(self, df: DataFrame) -> DataFrame:
        return (
            _find_segments(df, self.counts, self.scoring, own=lit(None))
            .withColumn(
                "score", logistic(self.intercept + self.slope * self.chance.strength())
            )
            .withColumn("predicted", (col("score") >= 0.5).cast("int"))
        )


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    config: TokenScoringConfig = TokenScoringConfig(),
) -> ToxicityModel:
    """Train on all documents whose `doc_id` has a `toxic` label of 0 or 1 in `labels_df`.

    Other label values are ignored. Examples are deduplicated by text and label. If there are no
    toxic labels, the model predicts nothing as toxic.
    """
    require_columns(labels_df, doc_id=INTEGER, toxic=INTEGER)
    spark = docs_df.sparkSession
    ship_package(spark)
    valid_labels_df = labels_df.where(col("toxic").isin(0, 1)).select(
        "doc_id", col("toxic").cast("int")
    )
    with scratch_scope(spark):
        labelled_df = join_lookup(
            select_texts(docs_df), valid_labels_df, "doc_id", "inner"
        ).select("text", "toxic")
        train_df = stored(labelled_df.distinct())
        counts = spark.sparkContext.broadcast(_count_documents(train_df, config))
        segments_df = stored(_find_segments(train_df, counts, config, own=col("toxic")))
        null_dist = _fit_null_distribution(segments_df.where("toxic = 0"))
        return ToxicityModel(
            config, counts, null_dist, *_fit_calibration_curve(segments_df, null_dist)
        )


def _count_documents(train_df: DataFrame, config: TokenScoringConfig) -> _Counts:
    """Count documents by label and hash bucket in each partition, then sum the partial counts."""
    num_buckets = 1 << config.hash_bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * num_buckets, np.int32)
        for batch in rebatch(batches, "text", _BATCH_BYTES):
            buckets_by_text = _Tokens.of(batch, config).cells_by_text()
            for label, buckets in zip(batch["toxic"].to_pylist(), buckets_by_text):
                counts[label * num_buckets + buckets] += 1
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts[nonzero_indices]}
        )

    partial_counts_df = train_df.mapInArrow(count_partition, "cell long, count int")
    nonzero_indices, sums = (
        partial_counts_df.groupBy("cell").sum("count").toArrow().columns
    )
    bucket_counts = np.zeros(2 * num_buckets, np.float32)
    bucket_counts[nonzero_indices.to_numpy()] = sums.to_numpy()
    doc_counts = train_df.agg(
        *[count_if(col("toxic") == label) for label in (0, 1)]
    ).first()
    return _Counts(np.array(doc_counts), bucket_counts.reshape(2, num_buckets))


def _find_segments(
    df: DataFrame, counts: Broadcast, config: TokenScoringConfig, own: Column
) -> DataFrame:
    """Replace each row's `text` with `n_words` and its maximal-scoring `segments`.

    Training examples use leave-one-out counts. `own` is the example's label, or null for other rows.
    """

    @arrow_udf(_SEGMENT_RESULT_SCHEMA)
    def extract_segments(text: pa.Array, label: pa.Array) -> pa.Array:
        input_batch = pa.record_batch({"text": text, "own": label})
        word_counts = []
        segments = []
        for batch in rebatch([input_batch], "text", _BATCH_BYTES):
            tokens, labels = _Tokens.of(batch, config), batch["own"].to_pylist()
            evidence_by_label = {
                own: counts.value.evidence(tokens.cells, config, own)
                for own in set(labels)
            }
            for own, token_indices in zip(
                labels, split_by_offsets(tokens.slots, tokens.offsets)
            ):
                word_counts.append(len(token_indices))
                segments.append(
                    find_maximal_segments(
                        config.along_text(evidence_by_label[own], token_indices)
                    )
                )
        columns = pa.array(word_counts, pa.int64()), pa.array(
            segments, pa.list_(_SEGMENT_TYPE)
        )
        return pa.StructArray.from_arrays(columns, ["n_words", "segments"])

    # Use a generator so the UDF is evaluated once, however many filters reference its output.
    return df.select(
        "*", inline(array(extract_segments("text", own.cast("int"))))
    ).drop("text")


def _fit_null_distribution(clean_df: DataFrame) -> NullDistribution:
    """Fit a Poisson process with exponentially distributed scores, using add-one smoothing."""
    num_words, num_segments, total_score = clean_df.agg(
        total("n_words"),
        total(size("segments")),
        total(_array_sum(col("segments.score"))),
    ).first()
    return NullDistribution(
        (num_segments + 1) / (num_words + 1), (num_segments + 1) / (total_score + 1)
    )


def _fit_calibration_curve(
    segments_df: DataFrame, null_dist: NullDistribution
) -> list[float]:
    """Fit a logistic regression on evidence strength and return its intercept and slope.

    Strength is on a log scale, so rounding to two decimals leaves at most a few thousand values.
    """
    rounded_strength = F.round(null_dist.strength(), 2)
    histogram = segments_df.groupBy(rounded_strength, "toxic").count().collect()
    pseudo_rows = [(*observation, 1) for observation in _PSEUDO_OBSERVATIONS]
    strength, labels, weights = np.array(
        sorted(map(tuple, [*histogram, *pseudo_rows]))
    ).T
    features = np.stack([np.ones_like(strength), strength])

    def evaluate_loss(coefs: np.ndarray) -> Quadratic:
        margin = coefs @ features
        probs = np.exp(-np.logaddexp(0, -margin))
        return Quadratic(
            float(
                weights @ (np.logaddexp(0, margin) - labels * margin)
                + _RIDGE_PENALTY * coefs @ coefs
            ),
            features @ (weights * (probs - labels)) + 2 * _RIDGE_PENALTY * coefs,
            (features * weights * probs * (1 - probs)) @ features.T
            + 2 * _RIDGE_PENALTY * np.eye(2),
        )

    return minimize(evaluate_loss, [0.0, 1.0], lower=[-np.inf, 0.0]).point.tolist()


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _logit(probs: np.ndarray) -> np.ndarray:
    probs = np.clip(probs, 1e-12, 1 - 1e-12)
    return np.log(probs) - np.log1p(-probs)
