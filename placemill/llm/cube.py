"""Balanced sampling of one block of documents with the cube method (Deville and Tillé, 2004).

Each document has an inclusion probability. The probabilities follow a random walk that preserves
the expected word and document counts, until at most two are neither 0 nor 1.
"""

from itertools import product

import numpy as np

from placemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

_EPSILON = 1e-9
_MAX_LANDING_ATTEMPTS = 32


def fractional_indices(probs: np.ndarray) -> np.ndarray:
    """Return the indices of probabilities strictly between 0 and 1."""
    return np.flatnonzero((probs > 0) & (probs < 1))


def run_flight_phase(
    sizes: np.ndarray, probs: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most two probabilities, preserving both totals and each expected value.

    Updates three documents at a time, as in Chauvet and Tillé's fast flight phase (2006). The null
    space of their two constraint vectors (sizes and ones) is spanned by the cross product.
    """
    updated_probs = probs.tolist()
    word_counts = sizes.tolist()
    active_units: list[int] = []
    for next_unit, draw in zip(
        fractional_indices(probs).tolist(), rng.random(len(probs)).tolist()
    ):
        active_units.append(next_unit)
        if len(active_units) < 3:
            continue
        a, b, c = (word_counts[unit] for unit in active_units)
        direction = (1, -1, 0) if a == b == c else (b - c, c - a, a - b)
        steps = [(unit, step) for unit, step in zip(active_units, direction) if step]
        max_forward = min(
            ((step > 0) - updated_probs[unit]) / step for unit, step in steps
        )
        max_backward = min(
            (updated_probs[unit] - (step < 0)) / step for unit, step in steps
        )
        distance = (
            max_forward
            if draw * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        for unit, step in steps:
            prob = updated_probs[unit] + distance * step
            updated_probs[unit] = (
                prob if _EPSILON < prob < 1 - _EPSILON else round(prob)
            )
        active_units = [unit for unit in active_units if 0 < updated_probs[unit] < 1]
    return np.array(updated_probs, float)


def draw_balanced_sample(
    sizes: np.ndarray, probs: np.ndarray, rng: np.random.Generator, tolerance: float
) -> np.ndarray:
    """Draw a 0/1 sample whose word count error is at most half the size of the largest document.

    If long documents remain after the flight phase and the error exceeds `tolerance`, the longest
    is fixed at its rounded value and the others are rebalanced in another flight phase.
    """
    target_words = sizes @ probs
    target_docs = probs.sum()

    def compute_error(sample: np.ndarray) -> tuple[float, float]:
        return abs(sizes @ sample - target_words), abs(sample.sum() - target_docs)

    candidates, initial_probs = [], probs
    for _ in range(_MAX_LANDING_ATTEMPTS):
        flight_probs = run_flight_phase(sizes, probs, rng)
        fractional = fractional_indices(flight_probs)
        roundings = np.tile(flight_probs, (2 ** len(fractional), 1))
        roundings[:, fractional] = list(product((0, 1), repeat=len(fractional)))
        candidates.append(candidate := min(roundings, key=compute_error))
        if compute_error(candidate)[0] <= tolerance:
            break
        if not len(fractional):
            probs = initial_probs
            continue
        longest_index = fractional[sizes[fractional].argmax()]
        pinned_probs = np.where(
            np.arange(len(probs)) == longest_index, candidate, probs
        )
        probs = _rescale_probabilities(
            sizes,
            _calibrate_probabilities(sizes, pinned_probs, target_words, target_docs),
            target_words,
        )
    return min(candidates, key=compute_error)


def _calibrate_probabilities(
    sizes: np.ndarray, probs: np.ndarray, target_words: float, target_docs: float
) -> np.ndarray:
    """Minimally adjust the fractional probabilities to restore both totals, then clip to [0, 1]."""
    constraints = np.stack([sizes, np.ones(len(sizes))])
    directions = constraints * probs * (1 - probs)
    residuals = np.array([target_words, target_docs]) - constraints @ probs
    return np.clip(
        probs + np.linalg.lstsq(constraints @ directions.T, residuals)[0] @ directions,
        0,
        1,
    )


def _rescale_probabilities(
    sizes: np.ndarray, probs: np.ndarray, target_words: float
) -> np.ndarray:
    """Scale fractional probabilities towards 0 or 1 to match `target_words` as closely as possible."""
    residual = target_words - sizes @ probs
    fractional = fractional_indices(probs)
    slack = np.zeros(len(probs))
    slack[fractional] = (residual > 0) - probs[fractional]
    word_slack = sizes @ slack
    return (
        np.clip(probs + slack * min(1, residual / word_slack), 0, 1)
        if word_slack
        else probs
    )
