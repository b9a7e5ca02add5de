"""Improved consistent weighted sampling (Ioffe, 2010) and LSH banding.

Two weighted sets produce the same sample with a probability equal to their weighted Jaccard
similarity: the sum of the element-wise minimum weights divided by the sum of the maximum weights.
"""

from __future__ import annotations

import numpy as np

FEATURES_PER_PASS = 64


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers in place."""
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def consistent_samples(
    features: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return a hash of the selected feature and its quantized weight for each sample.

    A feature's random values depend only on its hash, so they are identical across tasks.
    """
    seeds = splitmix64_finalize(np.arange(1, 3 * n_samples + 1, dtype=np.uint64))
    samples = np.zeros(n_samples, np.uint64)
    sample_idx = np.arange(n_samples)
    min_log_a = np.full(n_samples, np.inf)
    for start in range(0, len(features), FEATURES_PER_PASS):
        chunk = slice(start, start + FEATURES_PER_PASS)
        uniform = (
            _uniform_samples(features[chunk], seeds)
            .reshape(-1, 6, n_samples)
            .swapaxes(0, 1)
        )
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        beta = uniform[4]
        level = np.floor(np.log(weights[chunk, None]) / r + beta)
        log_a = np.log(c) - r * (level - beta + 1)
        min_idx = log_a.argmin(axis=0)
        candidates = features[chunk][min_idx] + level[min_idx, sample_idx].astype(
            np.int64
        ).view(np.uint64)
        samples = np.where(log_a[min_idx, sample_idx] < min_log_a, candidates, samples)
        min_log_a = np.minimum(min_log_a, log_a[min_idx, sample_idx])
    return samples


def band_keys(samples: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one signed hash per LSH band. Sets collide if all their samples in the band match."""
    keys = np.arange(1, n_bands + 1, dtype=np.uint64)
    for row in samples.reshape(-1, n_bands):
        keys = splitmix64_finalize(keys) + row
    return keys.view(np.int64)


def _uniform_samples(features: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Generate two uniform values in the open interval (0, 1) for each feature and seed."""
    bits = splitmix64_finalize(features[:, None] ^ seeds).view(np.uint32)
    bits >>= 8
    bits |= 1
    return np.multiply(bits.view(np.int32), np.float32(2**-24), dtype=np.float32)
