"""SimHash fingerprints of word windows and an index for Hamming radius search."""

import numpy as np

from tablefit.llm.arrays import lengths_to_offsets, concat_ranges, iter_batch_slices

NUM_BLOCKS = 4
BLOCK_CARDINALITY = 2**16

# Windows and candidates are processed in batches so that their arrays fit in the CPU cache.
WINDOW_BATCH_SIZE = 4096
CANDIDATE_BATCH_SIZE = 2**17


def compute_fingerprints(
    hashes: np.ndarray, windows: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Compute the 64-bit SimHash of each word window.

    `windows` maps each window size, which must be below 256, to ascending start positions. A bit is
    set if it is set in a majority of the window's word hashes. All 64 bit counts come from the
    difference of two prefix sums, with eight one-byte counters packed into each machine word.
    """
    fingerprints = {
        size: np.empty(len(starts), np.uint64) for size, starts in windows.items()
    }
    batch_span = WINDOW_BATCH_SIZE + max(windows, default=0)
    for batch_start in range(0, len(hashes), WINDOW_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[batch_start : batch_start + batch_span].view(np.uint8)
        )
        prefix_sums = np.zeros((len(bits) // 64 + 1, 8), np.uint64)
        np.cumsum(bits.view(np.uint64).reshape(-1, 8), axis=0, out=prefix_sums[1:])
        for size, starts in windows.items():
            lo, hi = np.searchsorted(
                starts, [batch_start, batch_start + WINDOW_BATCH_SIZE]
            )
            offsets = starts[lo:hi] - batch_start
            bit_counts = prefix_sums.take(offsets + size, axis=0) - prefix_sums.take(
                offsets, axis=0
            )
            fingerprints[size][lo:hi] = np.packbits(
                bit_counts.view(np.uint8) > size // 2
            ).view(np.uint64)
    return fingerprints


def block_flip_masks(radius: int) -> np.ndarray:
    """Return all possible XOR masks for the closest block of two fingerprints within `radius`."""
    masks = np.arange(BLOCK_CARDINALITY).astype(np.uint16)
    return masks[np.bitwise_count(masks) <= radius // NUM_BLOCKS]


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over four 16-bit blocks.

    Fingerprints that differ in at most `radius` bits differ in at most `radius // 4` bits of some
    block. Each fingerprint is indexed under every key within that distance of each of its blocks,
    so four lookups are guaranteed to find it.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.indexed = fingerprints
        self.radius = radius
        flip_masks = block_flip_masks(radius)
        self.tables = []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            offsets = lengths_to_offsets(
                np.bincount(keys, minlength=BLOCK_CARDINALITY)
            ).astype(np.int32)
            self.tables.append((entries, offsets))

    def within_radius(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all distinct pairs within the radius."""
        pairs = [np.empty(0, np.int64)]
        for block, (entries, offsets) in zip(_split_into_blocks(queries), self.tables):
            starts = offsets.take(block)
            counts = offsets[1:].take(block) - starts
            for batch_slice in iter_batch_slices(
                lengths_to_offsets(counts), CANDIDATE_BATCH_SIZE
            ):
                hit_indices = (
                    np.flatnonzero(counts[batch_slice] > 0) + batch_slice.start
                )
                candidate_indices = entries.take(
                    concat_ranges(starts[hit_indices], counts[hit_indices])
                )
                query_indices = np.repeat(hit_indices, counts[hit_indices])
                is_match = (
                    np.bitwise_count(
                        queries[query_indices] ^ self.indexed.take(candidate_indices)
                    )
                    <= self.radius
                )
                pairs.append(
                    query_indices[is_match] * len(self.indexed)
                    + candidate_indices[is_match]
                )
        return np.divmod(np.unique(np.concatenate(pairs)), max(1, len(self.indexed)))


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, NUM_BLOCKS).T
