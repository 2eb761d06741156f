"""Newton's method for low-dimensional problems where every evaluation is a pass over the data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from clickrank.errors import NotConverged

MAX_PASSES = 200

_RELATIVE_STEP = 1e-5
_ABSOLUTE_STEP = 1e-9
# Directions with less curvature than this, after scaling, are not identifiable from the data.
_FLATNESS_TOLERANCE = 1e-11
# Spark's summation order is nondeterministic, so losses this close are treated as equal.
_LOSS_TOLERANCE = 1e-12
# Near a minimum, steps vanish right after the loss stops decreasing. If large steps continue for
# this many iterations, the loss has plateaued while the parameters diverge.
_PLATEAU_ITERATIONS = 5
_LARGE_STEP = 1e-3


class Quadratic(NamedTuple):
    """The loss at a point, with its gradient and a positive semi-definite curvature matrix."""

    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


class Minimum(NamedTuple):
    """The best point found. It is `unique` if it is finite and no direction is flat."""

    point: np.ndarray
    loss: float
    unique: bool


def minimize(
    objective: Callable[[np.ndarray], Quadratic],
    initial_point: Sequence[float],
    lower: Sequence[float] | None = None,
) -> Minimum:
    """Minimize a smooth loss subject to optional lower bounds, halving any step that overshoots.

    Raises `NotConverged` rather than returning a point at which the loss is still decreasing.
    """
    point = np.array(initial_point, dtype=float)
    bound = (
        np.full(len(point), -np.inf) if lower is None else np.array(lower, dtype=float)
    )
    current = objective(point)
    scale = 1.0
    plateau_count = 0
    tolerance = _LOSS_TOLERANCE * abs(current.loss)
    for _ in range(MAX_PASSES):
        step, is_identifiable = _newton_step(current, point <= bound)
        trial_point = np.maximum(point + scale * step, bound)
        if np.all(
            np.abs(scale * step) <= _RELATIVE_STEP * np.abs(point) + _ABSOLUTE_STEP
        ):
            return Minimum(point, current.loss, is_identifiable and scale > 0.01)
        trial = objective(trial_point)
        if trial.loss <= current.loss + _LOSS_TOLERANCE * abs(current.loss):
            is_large_step = np.linalg.norm(
                trial_point - point
            ) > _LARGE_STEP * np.linalg.norm(point)
            plateau_count = (
                plateau_count + 1
                if is_large_step and current.loss - trial.loss <= tolerance
                else 0
            )
            point, current, scale = trial_point, trial, 1.0
        else:
            scale /= 2
        if plateau_count == _PLATEAU_ITERATIONS:
            return Minimum(point, current.loss, False)
    raise NotConverged(
        f"no minimum after {MAX_PASSES} passes; the loss is {current.loss} at {point}"
    )


def _newton_step(current: Quadratic, on_bound: np.ndarray) -> tuple[np.ndarray, bool]:
    """Return the Newton step for the free parameters, and whether they are identifiable."""
    free = ~(on_bound & (current.gradient > 0))
    curvature = current.curvature[np.ix_(free, free)]
    scales = np.sqrt(np.diag(curvature))
    scales[scales == 0] = 1.0
    solution, _, rank, _ = np.linalg.lstsq(
        curvature / np.outer(scales, scales),
        -current.gradient[free] / scales,
        rcond=_FLATNESS_TOLERANCE,
    )
    step = np.zeros(len(free))
    step[free] = solution / scales
    return step, bool(rank == free.sum())
