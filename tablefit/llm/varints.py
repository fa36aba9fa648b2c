"""Varint encoding (7 bits per byte) of unsigned integer lists, so small values shuffle cheaply."""

import numpy as np
import pyarrow as pa

from tablefit.llm.arrays import to_binary_array, lengths_to_offsets, flatten_bytes

CONTINUATION_BIT = 0x80


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode the lists delimited by `offsets` into a binary column, one row per list."""
    remaining = values.astype(np.uint64, copy=False)
    byte_lengths = np.ones(len(remaining), np.uint8)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        byte_lengths += remaining >= 2**bits
    byte_offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(remaining):
        data[positions] = remaining.astype(np.uint8) | CONTINUATION_BIT
        positions = positions + 1
        remaining = remaining >> 7
        if not remaining.all():
            active = np.flatnonzero(remaining > 0)
            positions = positions[active]
            remaining = remaining[active]
    data[byte_offsets[1:] - 1] ^= CONTINUATION_BIT
    return to_binary_array(data, byte_offsets[offsets]).cast(pa.binary())


def unpack(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a varint column into flat unsigned 64-bit values and row offsets."""
    data, byte_offsets = flatten_bytes(column)
    ends = np.flatnonzero(data < CONTINUATION_BIT)
    values = data[ends].astype(np.uint64)
    byte_lengths = np.diff(ends, prepend=-1).astype(np.uint8)
    for offset_from_end in range(1, byte_lengths.max(initial=0)):
        active = np.flatnonzero(byte_lengths > offset_from_end)
        values[active] = (
            values[active] << 7
            | data[ends[active] - offset_from_end] ^ CONTINUATION_BIT
        )
    return values, np.searchsorted(ends, byte_offsets)
