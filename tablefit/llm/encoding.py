"""Encode texts as token IDs on executors using a `tokenizers` JSON definition."""

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tablefit.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    run_start_mask,
)

WORD_CACHE_SIZE = 400_000
WORDS_PER_CALL = 256

# Bytes that never start a whitespace character in UTF-8.
_IS_WORD_START = (np.arange(256) > ord(" ")) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return the encoder for a tokenizer's JSON definition, cached per worker across tasks."""
    return Encoder(definition)


class Encoder:
    """Encode like `Tokenizer.encode(text, add_special_tokens=False)`, untruncated and unpadded.

    Plain byte-level tokenizers never merge across the space before a word. For these, each
    distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _splits_before_words(json.loads(definition))
        self.remembered: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of uint32 token IDs and the offsets of each text."""
        if not self.by_word:
            encoded = [self._ids(text) for text in texts.to_pylist()]
            return np.fromiter(chain(*encoded), np.uint32), lengths_to_offsets(
                list(map(len, encoded))
            )
        data, text_offsets = flatten_bytes(texts)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        word_offsets = np.sort(
            np.concatenate([spaces[_IS_WORD_START[data[spaces + 1]]], text_offsets])
        )
        word_offsets = word_offsets[run_start_mask(word_offsets)]
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, byte_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(np.uint32),
            byte_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's token IDs packed as bytes, encoding any cache misses."""
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self.remembered.get, words))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(
            cache_misses, self._encode_words([words[i] for i in cache_misses])
        ):
            packed[i] = ids
        # Frequent words tend to appear early, so cache the first words seen and never evict.
        free_slots = WORD_CACHE_SIZE - len(self.remembered)
        self.remembered.update(
            (words[i], packed[i])
            for i in cache_misses[:free_slots]
            if len(words[i]) < 32
        )
        return pa.array(packed, pa.large_binary())

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words in batches, then split the token IDs by word using token byte lengths."""
        batches, byte_lengths = [], []
        for word in words:
            can_concat = (
                len(word) > 1 and word[0] == ord(" ") and _IS_WORD_START[word[1]]
            )
            if not (batches and can_concat and len(batches[-1]) < WORDS_PER_CALL):
                batches.append([])
            batches[-1].append(word.decode(errors="replace"))
            byte_lengths.append(len(batches[-1][-1].encode()))
        ids = np.fromiter(
            chain.from_iterable(map(self._ids, map("".join, batches))), np.uint32
        )
        offsets = (
            4
            * np.searchsorted(
                lengths_to_offsets(self.token_bytes[ids]),
                lengths_to_offsets(byte_lengths),
            )
        ).tolist()
        packed = ids.tobytes()
        return [packed[start:end] for start, end in zip(offsets, offsets[1:])]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _splits_before_words(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(map(_is_plain_token, definition["added_tokens"]))
    )


def _is_plain_token(added_token: dict) -> bool:
    content = added_token["content"]
    is_context_sensitive = any(
        map(added_token.get, ("lstrip", "rstrip", "single_word"))
    )
    return content.isascii() and " " not in content and not is_context_sensitive
