"""Find all maximal-scoring segments of a score sequence in linear time."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """The half-open range [start, stop) and the sum of its scores."""

    start: int
    stop: int
    score: float


class _Candidate(NamedTuple):
    """A candidate segment with the prefix sums `before` and `after` it.

    `lower` is the index of the nearest preceding candidate with a lower starting prefix sum.
    """

    start: int
    stop: int
    before: float
    after: float
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal-scoring segments, ordered by position.

    These are the highest-scoring segment and, recursively, those to its left and right. Uses the
    Ruzzo-Tompa algorithm (ISMB 1999): each positive score starts a candidate, which is merged with
    earlier candidates as long as that increases its sum. Zero-sum spans are excluded.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(scores, dtype=float)])
    positions = np.flatnonzero(scores > 0)
    positive_steps = zip(
        positions.tolist(),
        prefix_sums[positions].tolist(),
        prefix_sums[positions + 1].tolist(),
    )
    candidates: list[_Candidate] = []
    for start, sum_before, sum_after in positive_steps:
        stop, lower_index = start + 1, len(candidates) - 1
        while True:
            while lower_index >= 0 and candidates[lower_index].before >= sum_before:
                lower_index = candidates[lower_index].lower
            if lower_index < 0 or candidates[lower_index].after >= sum_after:
                break
            predecessor = candidates[lower_index]
            del candidates[lower_index:]
            start = predecessor.start
            sum_before = predecessor.before
            lower_index = predecessor.lower
        candidates.append(_Candidate(start, stop, sum_before, sum_after, lower_index))
    return [Segment(c.start, c.stop, c.after - c.before) for c in candidates]
