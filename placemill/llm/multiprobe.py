"""LSH tables based on Gaussian projections, with a multi-probe sequence for each query.

Each hash is floor((dot(a, x) + b) / width) with normally distributed `a` (Datar et al., 2004). The
normal distribution is 2-stable: a point at distance r from the query projects to a normal offset
with standard deviation r. For every hash, this gives the probability that the point falls in the
query's slot or an adjacent one. A bucket's probability is the product over all hashes (Lv et al.,
"Multi-probe LSH", 2007).
"""

import math

import numpy as np

from placemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The low 32 bits of a key pack up to eight hashes, four bits each, and the high 32 bits mix the
# rest. Buckets with the same high bits form a cell, so a query's probes touch only a few cells.
_HASHES_PER_CELL = 8
_CELL_SHIFT = 32
_MIDDLE_SLOTS = 0x88888888

_PERTURBATIONS = np.array([-1, 0, 1])
_INITIAL_PROBES = 8
_GRID = np.linspace(-8, 8, 4097)
_NORMAL_CDF = np.array([math.erfc(-z / math.sqrt(2)) / 2 for z in _GRID])


class HashTable:
    """Hash functions for one LSH table. The same arguments give the same functions in every task."""

    def __init__(
        self, seed: list[int], dimensions: int, num_hashes: int, width: float
    ) -> None:
        rng = np.random.default_rng(seed)
        self._width = width
        self._directions = rng.standard_normal((dimensions, num_hashes)) / width
        self._offsets = rng.random(num_hashes)
        self._weights = rng.integers(1 << 31, size=num_hashes) << _CELL_SHIFT
        self._weights[:_HASHES_PER_CELL] = 16 ** np.arange(
            min(num_hashes, _HASHES_PER_CELL)
        )

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return the bucket key for each point."""
        return self._key(np.floor(self._project(points)))

    def probes(
        self,
        queries: np.ndarray,
        radii: np.ndarray,
        target_probs: np.ndarray,
        max_probes: int,
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each query's probe sequence, most probable bucket first, and success probability.

        The success probability is the probability that the probed buckets contain a given point
        whose distance from the query equals its radius. A sequence ends once it reaches the query's
        target probability, or after `max_probes` buckets.
        """
        projections = self._project(queries)
        slots = np.floor(projections)
        boundary_offsets = np.arange(-1, 3) - (projections - slots)[..., None]
        z_scores = boundary_offsets * self._width / radii[:, None, None]
        slot_probs = np.diff(np.interp(z_scores, _GRID, _NORMAL_CDF))

        buckets = [None] * len(queries)
        success_probs = np.zeros(len(queries))
        base_keys = self._key(slots)
        pending = np.arange(len(queries))
        num_probes = min(_INITIAL_PROBES, max_probes)
        while len(pending):
            key_deltas, probs = self._likeliest(slot_probs[pending], num_probes)
            cum_probs = probs.cumsum(axis=1)
            last_probe = np.minimum(
                (cum_probs < target_probs[pending, None]).sum(axis=1),
                cum_probs.shape[1] - 1,
            )
            is_done = (cum_probs[:, -1] >= target_probs[pending]) | (
                num_probes == max_probes
            )
            for row, query_idx in zip(np.flatnonzero(is_done), pending[is_done]):
                buckets[query_idx] = (
                    base_keys[query_idx] + key_deltas[row, : last_probe[row] + 1]
                )
                success_probs[query_idx] = cum_probs[row, last_probe[row]]
            pending = pending[~is_done]
            num_probes = min(4 * num_probes, max_probes)
        return buckets, success_probs

    def _likeliest(
        self, slot_probs: np.ndarray, num_probes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the key deltas and probabilities of the `num_probes` most probable perturbations.

        Probabilities multiply, so pruning to the top `num_probes` after each hash is exact.
        """
        num_queries = len(slot_probs)
        key_deltas, probs = np.zeros((num_queries, 1), np.int64), np.ones(
            (num_queries, 1)
        )
        for weight, hash_probs in zip(self._weights, slot_probs.swapaxes(0, 1)):
            key_deltas = (
                key_deltas[:, None] + weight * _PERTURBATIONS[:, None]
            ).reshape(num_queries, -1)
            probs = (probs[:, None] * hash_probs[..., None]).reshape(num_queries, -1)
            if probs.shape[1] > num_probes:
                top_indices = np.argpartition(probs, -num_probes)[:, -num_probes:]
                key_deltas, probs = (
                    np.take_along_axis(values, top_indices, 1)
                    for values in (key_deltas, probs)
                )
        order = np.argsort(-probs, kind="stable")
        return np.take_along_axis(key_deltas, order, 1), np.take_along_axis(
            probs, order, 1
        )

    def _project(self, points: np.ndarray) -> np.ndarray:
        return points @ self._directions + self._offsets

    def _key(self, slots: np.ndarray) -> np.ndarray:
        return slots.astype(np.int64) @ self._weights + _MIDDLE_SLOTS


def split_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split each bucket key into its cell id and its key within that cell."""
    return (keys >> _CELL_SHIFT).astype(np.int32), keys.astype(np.int32)
