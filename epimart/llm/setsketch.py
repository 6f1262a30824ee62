"""SetSketch, from Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021).

Each element draws one exponentially distributed value per register. A register stores the minimum,
quantized as a negative base-``BASE`` logarithm. The sketch of a union is therefore the
register-wise maximum, and the probability that two sketches match in a register is at least the
Jaccard similarity of their sets.
"""

import numpy as np

from epimart.llm.words import GOLDEN_GAMMA, Runs, mix64

N_REGISTERS = 256
# With this base and rate, 16-bit registers support cardinalities from 1 to 10^18.
BASE = 1.001
_RATE = 20.0
_REGISTER_BITS = 20


def compute_sketches(sets: Runs) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. An empty set yields all zeros.

    Each element generates ascending values with exponential spacing and assigns each to a random
    register. It terminates early once it exceeds every register minimum of its set, which takes a
    single draw in a large set.
    """
    minima = np.full((len(sets.sizes()), N_REGISTERS), np.inf)
    elements, set_indices = sets.values, sets.owners()
    last_values = np.zeros(len(elements))
    n_draws = 1
    while len(elements):
        draws = mix64(
            np.arange(n_draws, 2 * n_draws, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
            + elements
        )
        uniform = ((draws >> _REGISTER_BITS).view(np.int64) + 0.5) / 2 ** (
            64 - _REGISTER_BITS
        )
        values = last_values - np.cumsum(np.log(uniform), axis=0) / (
            _RATE * N_REGISTERS
        )
        registers = (draws.view(np.int64) & (2**_REGISTER_BITS - 1)) % N_REGISTERS
        np.minimum.at(
            minima.ravel(),
            (set_indices * N_REGISTERS + registers).ravel(),
            values.ravel(),
        )
        is_active = values[-1] < minima.max(axis=1)[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        last_values = values[-1][is_active]
        n_draws *= 2
    return (
        np.floor(1 - np.log(minima) / np.log(BASE)).clip(0, 2**16 - 1).astype(np.uint16)
    )


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def choose_band_width(similarity: float, false_negative_rate: float) -> int:
    """Return the largest LSH band width that meets ``false_negative_rate`` at ``similarity``."""
    for width in range(N_REGISTERS, 0, -1):
        if (1 - similarity**width) ** (N_REGISTERS // width) <= false_negative_rate:
            return width
    raise ValueError(
        f"{N_REGISTERS} registers can't find pairs with a similarity of {similarity}"
    )


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute each sketch's LSH keys by hashing the position and register values of each band."""
    n_bands = N_REGISTERS // width
    indexed = registers + (np.arange(1, N_REGISTERS + 1, dtype=np.uint64) << 16)
    return mix64(indexed[:, : n_bands * width]).reshape(-1, n_bands, width).sum(axis=2)


class JointLikelihood:
    """Likelihood function of the Jaccard similarity for sketch pairs, given their set sizes."""

    def __init__(self, left: np.ndarray, right: np.ndarray, size_ratio: np.ndarray):
        self._n_above = np.count_nonzero(left > right, axis=-1)
        self._n_below = np.count_nonzero(left < right, axis=-1)
        self._n_equal = N_REGISTERS - self._n_above - self._n_below
        self._shares = size_ratio / (1 + size_ratio), 1 / (1 + size_ratio)

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        u, v = self._shares
        p_above, p_below = (
            -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)
            for exclusive_fraction in (u - v * similarity, v - u * similarity)
        )
        p_equal = 1 - p_above - p_below
        outcomes = (
            (self._n_above, p_above),
            (self._n_below, p_below),
            (self._n_equal, p_equal),
        )
        return sum(count * np.log(np.maximum(prob, 1e-300)) for count, prob in outcomes)

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood similarity, using the closed form for a base close to 1."""
        u, v = self._shares
        a = u**2 * (self._n_equal + self._n_below)
        b = v**2 * (self._n_equal + self._n_above)
        root = np.sqrt((a - b) ** 2 + 4 * self._n_above * self._n_below * (u * v) ** 2)
        return (a + b - root) / (2 * N_REGISTERS * u * v)

    def may_reach(self, threshold: float, false_negative_rate: float) -> np.ndarray:
        """Run a likelihood-ratio test of whether each pair may meet the similarity ``threshold``.

        A pair that meets it is rejected with probability at most ``false_negative_rate``.
        """
        mle = self.estimate()
        log_ratio = self.log_at(threshold) - self.log_at(mle)
        return (mle >= threshold) | (log_ratio >= np.log(false_negative_rate))
