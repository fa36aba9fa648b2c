"""Deterministic pseudo-random numbers for tasks, based on the data and not on its partitioning."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix_hash64(keys: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each 64-bit key."""
    bits = keys.view(np.uint64) + _GAMMA
    bits = (bits ^ bits >> 30) * _MIX_1
    bits = (bits ^ bits >> 27) * _MIX_2
    return bits ^ bits >> 31


def hash_rows(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Hash each row of a matrix of doubles. Equal rows get equal hashes."""
    bits = np.ascontiguousarray(vectors + 0.0).view(np.uint64)
    return mix_hash64(bits ^ _salts(vectors.shape[1], seed)).sum(axis=1)


def uniform_vectors_by_id(ids: np.ndarray, width: int, seed: int) -> np.ndarray:
    """Return a deterministic vector of `width` uniform values in [0, 1) for each id."""
    return (mix_hash64(mix_hash64(ids)[:, None] ^ _salts(width, seed)) >> 11) / 2.0**53


def _salts(width: int, seed: int) -> np.ndarray:
    return mix_hash64(
        mix_hash64(np.array([seed], np.int64)) + np.arange(width, dtype=np.uint64)
    )
