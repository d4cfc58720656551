"""Deterministic hash-based sampling for use inside tasks.

Random values are derived from keys and do not depend on row order or partitioning, so a retried
task produces the same results.
"""

import numpy as np

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def splitmix64_hash(keys: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    """Return the 64-bit SplitMix64 hash of each key and salt, using numpy broadcasting."""
    values = (
        keys.astype(np.uint64) + np.atleast_1d(salts).astype(np.uint64) * GOLDEN_RATIO
    )
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def bernoulli_mask(
    keys: np.ndarray, salts: np.ndarray, probability: float
) -> np.ndarray:
    """Return a boolean mask with one row per salt that selects each key with the given probability."""
    return splitmix64_hash(keys, salts[:, None]) >> 32 < round(probability * 2**32)


def sample_subsets(keys: np.ndarray, n_items: int, size: int) -> np.ndarray:
    """Sample `size` distinct indices below `n_items`, returning one ascending row per key."""
    return np.sort(
        splitmix64_hash(keys[:, None], np.arange(n_items)).argsort(axis=1)[:, :size],
        axis=1,
    )
