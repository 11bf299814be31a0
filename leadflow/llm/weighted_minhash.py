"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010).

Two weighted sets produce the same sample with a probability equal to their weighted Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from leadflow.llm.words import mix64

_ELEMENT_BATCH_SIZE = 128

# Just under 2 ** -31, so that no scaled 31-bit integer rounds up to 1.
_UNIT_INTERVAL_SCALE = np.nextafter(np.float32(2**-31), np.float32(0))


class WeightedMinHashSampler:
    """Draws ``size`` independent samples from weighted sets.

    Each element needs three random variables per sample, consistent across sets. They are derived by
    hashing the element and the sample index. A precomputed lookup table would not be enough, because the
    minimum over a large set depends on the extreme tails of their distributions.
    """

    def __init__(self, size: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self._key_salts = rng.integers(1 << 64, size=(5, 1), dtype=np.uint64)
        self._sample_salts = rng.integers(1 << 32, size=(5, 1, size), dtype=np.uint32)
        self._scratch = np.empty((2, 5, _ELEMENT_BATCH_SIZE, size), np.uint32)
        self._columns = np.arange(size)

    def sample(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a hash of each ``(element, t)`` sample. Requires distinct int64 elements and positive weights."""
        hashes = mix64(elements.view(np.uint64))
        log_weights = np.log(weights, dtype=np.float32)[:, None]
        keys = mix64(hashes + self._key_salts).astype(np.uint32)
        minima = np.full(len(self._columns), np.inf)
        samples = np.zeros(len(self._columns), np.uint64)
        for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
            chunk = slice(start, start + _ELEMENT_BATCH_SIZE)
            r, log_c, beta = self._variables(keys[:, chunk])
            t = np.floor(log_weights[chunk] / r + beta)
            log_a = log_c - r * (t - beta + 1)
            min_index = log_a.argmin(axis=0), self._columns
            candidates = hashes[chunk][min_index[0]] + t[min_index].astype(
                np.int64
            ).view(np.uint64)
            samples = np.where(log_a[min_index] < minima, candidates, samples)
            minima = np.minimum(minima, log_a[min_index])
        return samples

    def _variables(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``r``, ``ln c`` and ``beta`` per element and sample. ``-ln(u * v)`` is Gamma(2) for uniform u, v."""
        r_1, r_2, c_1, c_2, beta = self._uniform(keys)
        return -np.log(r_1 * r_2), np.log(-np.log(c_1 * c_2)), beta

    def _uniform(self, keys: np.ndarray) -> np.ndarray:
        """Hash each key and sample to (0, 1) with MurmurHash3-style mixing. The next call overwrites the result."""
        bits, buffer = self._scratch[:, :, : keys.shape[1]]
        np.add(keys[:, :, None], self._sample_salts, out=bits)
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
            bits ^= np.right_shift(bits, np.uint32(shift), out=buffer)
            bits *= np.uint32(factor)
        bits >>= np.uint32(1)
        bits |= np.uint32(1)
        return np.multiply(
            bits.view(np.int32),
            _UNIT_INTERVAL_SCALE,
            out=buffer.view(np.float32),
            dtype=np.float32,
        )


def hash_bands(samples: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive samples. Identical samples in different bands hash differently."""
    positional_hashes = mix64(
        samples ^ mix64(np.arange(1, len(samples) + 1, dtype=np.uint64))
    )
    return positional_hashes.reshape(n_bands, -1).sum(axis=1).view(np.int64)
