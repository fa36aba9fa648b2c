"""Decoder for non-interlaced 8-bit grayscale, RGB and RGBA PNG files."""

import struct
import zlib
from collections import defaultdict
from typing import NamedTuple

import numpy as np

# From the PNG specification: the file signature, channels per colour type, and critical chunks.
SIGNATURE = b"\x89PNG\r\n\x1a\n"
CHANNELS = {0: 1, 2: 3, 6: 4}
CRITICAL_CHUNKS = (b"IHDR", b"PLTE", b"IDAT", b"IEND")


class FilteredScanlines(NamedTuple):
    """An image before unfiltering: each scanline's filter type and prediction residuals."""

    filters: np.ndarray
    samples: np.ndarray


def read_scanlines(content: bytes) -> FilteredScanlines:
    """Validate and decompress a PNG. Raise `ValueError` with the reason if it is unreadable."""
    if not content.startswith(SIGNATURE):
        raise ValueError("wrong_format")
    (first_chunk_type, header), *chunks = _parse_chunks(content)
    if first_chunk_type != b"IHDR" or len(header) != 13:
        raise ValueError("corrupt")
    width, height, bit_depth, colour_type, *methods = struct.unpack(">IIBBBBB", header)
    if bit_depth != 8 or colour_type not in CHANNELS or any(methods):
        raise ValueError("unsupported")
    expected_size = height * (1 + width * CHANNELS[colour_type])
    decompressor = zlib.decompressobj()
    try:
        compressed = b"".join(
            body for chunk_type, body in chunks if chunk_type == b"IDAT"
        )
        data = decompressor.decompress(compressed, expected_size + 1)
    except (zlib.error, OverflowError) as error:
        raise ValueError("corrupt") from error
    if not (width and height and decompressor.eof and len(data) == expected_size):
        raise ValueError("corrupt")
    scanlines = np.frombuffer(data, np.uint8).reshape(height, -1)
    if scanlines[:, 0].max() > 4:
        raise ValueError("corrupt")
    return FilteredScanlines(
        scanlines[:, 0], scanlines[:, 1:].reshape(height, width, -1)
    )


def _parse_chunks(content: bytes) -> list[tuple[bytes, bytes]]:
    chunks, start = [], len(SIGNATURE)
    while not chunks or chunks[-1][0] != b"IEND":
        end = start + 8 + int.from_bytes(content[start : start + 4], "big")
        if end + 4 > len(content):
            raise ValueError("cut_off")
        if zlib.crc32(content[start + 4 : end]) != int.from_bytes(
            content[end : end + 4], "big"
        ):
            raise ValueError("corrupt")
        chunk_type = content[start + 4 : start + 8]
        if chunk_type[:1].isupper() and chunk_type not in CRITICAL_CHUNKS:
            raise ValueError("unsupported")
        chunks.append((chunk_type, content[start + 8 : end]))
        start = end + 4
    return chunks


def unfilter(pictures: list[FilteredScanlines]) -> list[np.ndarray]:
    """Reconstruct (height, width, channels) rasters, batching images of the same size."""
    indexes_by_size = defaultdict(list)
    for index, image in enumerate(pictures):
        indexes_by_size[image.samples.shape[:2]].append(index)
    rasters = [None] * len(pictures)
    for indexes in indexes_by_size.values():
        channels = [pictures[index].samples.shape[2] for index in indexes]
        filters = np.column_stack([pictures[index].filters for index in indexes])
        samples = np.concatenate(
            [pictures[index].samples.transpose(2, 0, 1) for index in indexes]
        )
        planes = _unfilter_planes(filters.repeat(channels, axis=1), samples)
        for index, image_planes in zip(
            indexes, np.split(planes, np.cumsum(channels)[:-1])
        ):
            rasters[index] = image_planes.transpose(1, 2, 0)
    return rasters


def _unfilter_planes(filters: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Reverse the scanline filters of stacked planes, one anti-diagonal at a time.

    A sample depends only on those above and to its left, so each anti-diagonal can be vectorized.
    With zero padding on the top and left, it is a strided slice of the flattened image.
    """
    num_planes, height, width = planes.shape
    padded = np.zeros((height + 1, width + 1, num_planes), np.uint8)
    padded[1:, 1:] = planes.transpose(1, 2, 0)
    flattened = padded.reshape(-1, num_planes)
    filter_masks = [
        (filters == filter_type).astype(np.int16) for filter_type in range(1, 5)
    ]
    for diagonal in range(height + width - 1):
        rows = slice(max(0, diagonal - width + 1), min(height, diagonal + 1))
        start = (rows.start + 1) * width + diagonal + 2
        stop = rows.stop * width + diagonal + 3
        left, up, upper_left = (
            flattened[start - offset : stop - offset : width].astype(np.int16)
            for offset in (1, width + 1, width + 2)
        )
        left_delta = left - upper_left
        up_delta = up - upper_left
        left_dist = abs(up_delta)
        up_dist = abs(left_delta)
        upper_left_dist = abs(left_delta + up_delta)
        paeth = upper_left + up_delta * (up_dist <= upper_left_dist)
        paeth += (left - paeth) * (left_dist <= np.minimum(up_dist, upper_left_dist))
        predictors = (left, up, (left + up) >> 1, paeth)
        predicted = sum(
            mask[rows] * predictor for mask, predictor in zip(filter_masks, predictors)
        )
        flattened[start:stop:width] += predicted.astype(np.uint8)
    return np.ascontiguousarray(padded[1:, 1:].transpose(2, 0, 1))
