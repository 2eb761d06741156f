"""A hidden Markov model over integer symbols, with the forward-backward algorithm run by each task.

Both passes use scaling (Rabiner, Proc. IEEE 1989): the state distribution is normalized at every
time step and the likelihood is the product of the scaling factors, which prevents underflow at any
sequence length. The passes are vectorized over a batch, so each step is one matrix multiplication.

A long sequence would leave that loop running with a batch size of one, so it is split into *spans*
that are processed together. The recursions are linear, so each span reduces to a transfer matrix,
and chaining these matrices gives the boundary conditions at both ends of every span. The results
match those of the unsplit sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from clickrank.llm.arrays import lengths_to_offsets, split_by_offsets

SPAN_LENGTH = 2_048

# Sticky states learn to capture languages and styles within a few iterations.
_INITIAL_SELF_TRANSITION_PROB = 0.95


class _Spans(NamedTuple):
    """Span symbols in time-major order and per-span metadata, sorted by descending span length.

    `priors` holds the state distribution at each span's first symbol, given all preceding symbols.
    `rests` holds the backward messages: for each possible next state, the likelihood of all symbols
    after the span, up to a constant factor.
    """

    steps: list[np.ndarray]
    sequences: np.ndarray
    lengths: np.ndarray
    is_first: np.ndarray
    is_last: np.ndarray
    priors: np.ndarray
    rests: np.ndarray


class Hmm(NamedTuple):
    """HMM probabilities or expected counts, indexed by state, (state, next state) and (symbol, state)."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def random(cls, states: int, frequencies: np.ndarray, seed: int) -> Hmm:
        """Initialize a model with sticky states and emissions randomly perturbed from `frequencies`."""
        rng = np.random.default_rng(seed)
        transition = (
            1 - _INITIAL_SELF_TRANSITION_PROB
        ) / states + _INITIAL_SELF_TRANSITION_PROB * np.eye(states)
        emission = frequencies[:, None] * rng.exponential(
            size=(len(frequencies), states)
        )
        return cls(np.ones(states), transition, emission).normalised()

    def normalised(self) -> Hmm:
        """Return a model with these counts normalized to probabilities."""
        return Hmm(
            self.start / self.start.sum(),
            self.transition / self.transition.sum(axis=1, keepdims=True),
            self.emission / self.emission.sum(axis=0),
        )

    def flat(self) -> np.ndarray:
        """Flatten all parameters into one vector."""
        return np.concatenate([param.ravel() for param in self])

    def with_flat(self, flat_params: np.ndarray) -> Hmm:
        """Build a model of the same shape from a flattened parameter vector."""
        chunks = split_by_offsets(
            flat_params, lengths_to_offsets([param.size for param in self])
        )
        return Hmm(*[chunk.reshape(param.shape) for chunk, param in zip(chunks, self)])

    def log10_likelihoods(
        self, symbols: np.ndarray, offsets: np.ndarray, span: int = SPAN_LENGTH
    ) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence `symbols[offsets[i]:offsets[i + 1]]`."""
        spans = self._spans(symbols, offsets, span)
        span_log_probs = np.zeros(len(spans.lengths))
        for _, scale in self._forward(spans):
            span_log_probs[: len(scale)] += np.log10(scale)
        return np.bincount(spans.sequences, span_log_probs, len(offsets) - 1)

    def expected_counts(
        self, symbols: np.ndarray, offsets: np.ndarray, span: int = SPAN_LENGTH
    ) -> Hmm:
        """Compute the expected start, transition and emission counts (the Baum-Welch E-step)."""
        # Single precision halves the memory that the backward pass has to read.
        model = Hmm(*[param.astype(np.float32) for param in self])
        spans = self._spans(symbols, offsets, span)
        steps = spans.steps
        step_offsets = lengths_to_offsets(list(map(len, spans.steps)))
        posterior = np.empty((len(symbols), len(self.start)), np.float32)
        alphas = split_by_offsets(posterior, step_offsets)
        scales = []
        for alpha_view, (alpha, scale) in zip(alphas, model._forward(spans)):
            alpha_view[:] = alpha
            scales.append(scale)

        # Start each span's backward pass with the transition from its last symbol into the next span.
        end_indices = step_offsets[spans.lengths - 1] + np.arange(len(spans.lengths))
        beta = spans.rests @ self.transition.T
        scale = (posterior[end_indices] * beta).sum(axis=1, keepdims=True)
        transition_sums = (
            posterior[end_indices[~spans.is_last]].T
            @ (spans.rests / scale)[~spans.is_last]
        )
        beta = (beta / scale).astype(np.float32)
        posterior[end_indices] *= beta
        for step in range(len(steps) - 1, 0, -1):
            n_active = len(steps[step])
            weighted_beta = model.emission.take(steps[step], axis=0)
            weighted_beta *= beta[:n_active]
            weighted_beta /= scales[step][:, None]
            prev_alpha = alphas[step - 1][:n_active]
            transition_sums += prev_alpha.T @ weighted_beta
            prev_alpha *= np.matmul(
                weighted_beta, model.transition.T, out=beta[:n_active]
            )

        observations = np.concatenate(steps)
        emission_counts = [
            np.bincount(observations, weights, len(self.emission))
            for weights in posterior.T
        ]
        start_counts = alphas[0][spans.is_first].sum(axis=0, dtype=float)
        return Hmm(
            start_counts,
            transition_sums * self.transition,
            np.stack(emission_counts, axis=1),
        )

    def _forward(self, spans: _Spans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each step's filtered state distributions and scaling factors, P(symbol | history)."""
        prior = spans.priors
        ones = np.ones_like(self.start)
        for symbols in spans.steps:
            alpha = self.emission.take(symbols, axis=0)
            alpha *= prior[: len(symbols)]
            scale = alpha @ ones
            alpha /= scale[:, None]
            yield alpha, scale
            prior = alpha @ self.transition

    def _spans(self, symbols: np.ndarray, offsets: np.ndarray, span: int) -> _Spans:
        """Split sequences every `span` symbols and propagate both passes across the boundaries."""
        span_counts = -(-np.diff(offsets) // span)
        seq_ids = np.repeat(np.arange(len(span_counts)), span_counts)
        positions = np.arange(len(seq_ids)) - lengths_to_offsets(span_counts)[seq_ids]
        span_offsets = np.append(offsets[seq_ids] + span * positions, offsets[-1])
        lengths = np.diff(span_offsets)
        is_first = positions == 0
        is_last = positions == span_counts[seq_ids] - 1

        priors = np.tile(self.start, (len(seq_ids), 1))
        backward_messages = np.ones_like(priors)
        is_split = span_counts[seq_ids] > 1
        if is_split.any():
            matrices = self._transfers(
                symbols[np.repeat(is_split, lengths)], lengths[is_split]
            )
            transfer_by_span = dict(zip(np.flatnonzero(is_split), matrices))
            for i in np.flatnonzero(~is_last):
                priors[i + 1] = _normalize(priors[i] @ transfer_by_span[i])
            for i in np.flatnonzero(~is_first)[::-1]:
                backward_messages[i - 1] = _normalize(
                    transfer_by_span[i] @ backward_messages[i]
                )

        steps, sort_order = _to_time_major(symbols, span_offsets)
        fields = seq_ids, lengths, is_first, is_last, priors, backward_messages
        return _Spans(steps, *[field[sort_order] for field in fields])

    def _transfers(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute each span's rescaled transfer matrix, P(symbols, next state | first state)."""
        steps, sort_order = _to_time_major(symbols, lengths_to_offsets(lengths))
        n_states = len(self.start)
        matrices = np.tile(np.eye(n_states), (len(lengths), 1, 1))
        ones = np.ones(n_states * n_states)
        for step_symbols in steps:
            active = matrices[: len(step_symbols)]
            emission_probs = self.emission.take(step_symbols, axis=0)
            emission_probs /= (active.reshape(len(step_symbols), -1) @ ones)[:, None]
            weighted = (active * emission_probs[:, None]).reshape(-1, n_states)
            np.matmul(weighted, self.transition, out=active.reshape(-1, n_states))
        return matrices[np.argsort(sort_order)]


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum()


def _to_time_major(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the symbols of the active sequences at each time step, and the sequence sort order.

    Sequences are sorted by descending length, so the active ones always form a prefix.
    """
    lengths = np.diff(offsets)
    sort_order = np.argsort(-lengths, kind="stable")
    step_offsets = lengths_to_offsets(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    )
    step_indices = np.arange(len(symbols)) - np.repeat(offsets[:-1], lengths)
    time_major = np.empty(len(symbols), np.intp)
    time_major[
        step_offsets[step_indices] + np.repeat(np.argsort(sort_order), lengths)
    ] = symbols
    return split_by_offsets(time_major, step_offsets), sort_order
