"""Cutting a batch of texts into hashed words and shingles, inside a task."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tablefit.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    parent_indices_at,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from tablefit.operators.hashing import mix_hash64

SPACE = ord(" ")


def _build_translation_table(separators: str) -> bytes:
    """A byte table that lower-cases A to Z and turns `separators` into spaces."""
    before = string.ascii_uppercase + separators
    return bytes.maketrans(
        before.encode(), string.ascii_lowercase.ljust(len(before)).encode()
    )


_WHITESPACE_TABLE = _build_translation_table(string.whitespace)
_PUNCTUATION_TABLE = _build_translation_table(string.whitespace + string.punctuation)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts in order. Those of text i are `bounds[i]:bounds[i + 1]`."""

    vocabulary: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray
    texts: pa.Array

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, which is the same in every batch."""
        return hash_byte_strings(self.vocabulary)[self.codes]

    def spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Where words `first` start and words `last` end, in characters of their own texts."""
        data, byte_bounds = flatten_bytes(self.texts)
        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        origins = byte_bounds[parent_indices_at(self.bounds, first)]
        places = np.stack([origins, self.byte_starts[first], self.byte_ends[last]])
        origins, starts, ends = places - np.searchsorted(continuations, places)
        return starts - origins, ends - origins


def hash_byte_strings(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split at ASCII white space, and lower-case A to Z."""
    data, byte_bounds = flatten_bytes(texts)
    return TokenizedTexts(
        *_tokenize(data.tobytes().translate(_WHITESPACE_TABLE), byte_bounds), texts
    )


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split at white space and punctuation, and ignore case, so that formatting doesn't matter."""
    data, byte_bounds = flatten_bytes(texts)
    spaced = np.frombuffer(
        data.tobytes().translate(_PUNCTUATION_TABLE) + b"  ", np.uint8
    ).copy()
    # In UTF-8, Latin-1 signs begin with C2, general punctuation with E2 80 and CJK's with E3 80.
    signs = np.flatnonzero(spaced == 0xC2)
    marks = np.flatnonzero(spaced | 1 == 0xE3)
    marks = marks[spaced[marks + 1] == 0x80]
    spaced[np.concatenate([signs, signs + 1, marks, marks + 1, marks + 2])] = SPACE
    vocabulary, *places = _tokenize(spaced[:-2].tobytes(), byte_bounds)
    vocabulary[:] = [
        word if word.isascii() else word.decode(errors="replace").casefold().encode()
        for word in vocabulary
    ]
    return TokenizedTexts(vocabulary, *places, texts)


def _tokenize(spaced: bytes, byte_bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    inside = np.frombuffer(spaced, np.uint8) != SPACE
    broken = np.ones(len(inside) + 1, bool)
    broken[1:-1] = inside[1:] != inside[:-1]
    broken[byte_bounds] = True
    starts = np.flatnonzero(inside & broken[:-1])
    ends = np.flatnonzero(inside & broken[1:]) + 1
    words = to_binary_array(
        spaced.translate(None, b" "), lengths_to_offsets(ends - starts)
    )
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False, writable=True)
    bounds = np.searchsorted(starts, byte_bounds)
    return vocabulary, encoded.indices.to_numpy(), bounds, starts, ends


def hash_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the `width` words from each position on. Callers skip those that span texts."""
    count = max(0, len(hashes) - width + 1)
    combined = np.zeros(count, np.uint64)
    for offset in range(width):
        combined = combined * GOLDEN_RATIO_64 + hashes[offset : offset + count]
    return mix_hash64(combined)


def build_shingle_sets(
    words: TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in ascending order, and their bounds.

    A text of fewer than `width` words is one shingle. A text without words has none.
    """
    lengths = np.diff(words.bounds)
    padded_bounds = lengths_to_offsets(lengths + width - 1)
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[concat_ranges(padded_bounds[:-1], lengths)] = words.hashes
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    values = hash_shingles(padded, width)[concat_ranges(padded_bounds[:-1], counts)]
    bounds = lengths_to_offsets(counts)
    for start, end in zip(bounds[:-1], bounds[1:]):
        values[start:end].sort()
    distinct = run_start_mask(values, parent_indices(bounds))
    return values[distinct], lengths_to_offsets(distinct)[bounds]
