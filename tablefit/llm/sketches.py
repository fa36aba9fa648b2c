"""Fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017) and LSH banding.

Two sketches match in a coordinate with probability equal to the Jaccard similarity of their sets,
and the fraction of matches has the same concentration bounds as independent MinHashes. However,
sketching n elements into t coordinates takes only about n + t log t hashes instead of n * t.
"""

import numpy as np

from tablefit.llm.arrays import GOLDEN_RATIO_64, parent_indices
from tablefit.operators.hashing import mix_hash64

EMPTY_BIN = np.iinfo(np.uint64).max
HASH_BATCH_SIZE = 2**20


def compute_sketches(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Return one row of `size` sketch coordinates per set. Only empty sets contain `EMPTY_BIN`.

    In each of the first `size` rounds, every element is hashed to a bin. In round `size + i`, all
    elements go to bin i, which guarantees that every bin is filled. A bin keeps the minimum value
    from its earliest round, so a full sketch cannot change and its set skips the remaining rounds.
    """
    rounds = np.arange(2 * size, dtype=np.uint64)
    round_bits = (2 * size).bit_length()
    seeds = mix_hash64(rounds)
    bins = np.full((len(offsets) - 1, size), EMPTY_BIN)
    set_indices = parent_indices(offsets)
    rounds_done = 0
    while len(elements):
        # Batch several rounds per iteration for the few small sets that remain.
        batch_rounds = rounds[
            rounds_done : rounds_done
            + max(1, min(rounds_done, HASH_BATCH_SIZE // len(elements)))
        ]
        hashes = mix_hash64(elements[:, None] ^ seeds[batch_rounds])
        bin_indices = np.where(
            batch_rounds < size, (hashes & 0xFFFFFFFF) * size >> 32, batch_rounds % size
        )
        values = batch_rounds << (64 - round_bits) | hashes >> round_bits
        flat_indices = set_indices[:, None] * size + bin_indices.view(np.int64)
        np.minimum.at(bins.reshape(-1), flat_indices.ravel(), values.ravel())
        is_active = (bins == EMPTY_BIN).any(axis=1)[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        rounds_done = rounds_done + len(batch_rounds)
    return bins


def band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band of each sketch. Different bands share a key only through a hash collision."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for coordinates in np.moveaxis(
        sketches.reshape(len(sketches), num_bands, -1), 2, 0
    ):
        keys = mix_hash64(keys * GOLDEN_RATIO_64 + coordinates)
    return keys
