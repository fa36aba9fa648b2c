"""Normalize obfuscated spellings used to evade filters: homoglyphs, diacritics and leetspeak."""

import sys
import unicodedata

import numpy as np
import pyarrow as pa

from tablefit.llm.arrays import lengths_to_offsets, concat_ranges

# Maps Cyrillic and Greek letters to their Latin homoglyphs.
HOMOGLYPHS = dict(
    zip("авекмнорстухіјѕԁαβεικνορτυχΗΜΝΥΖı", "abekmhopctyxijsdabeikvoptuxhmnyzi")
)
# Maps leetspeak digits and symbols to the letters they represent.
LEETSPEAK_MAP = dict(zip("0134578@$!", "oieastbasi"))

SPACE = ord(" ")
_UNSEEN, _INVISIBLE = 0, 1

# Normalized form of each code point, populated lazily on each worker.
_NORMALIZATION_CACHE = np.zeros(sys.maxunicode + 1, np.uint32)
_LEETSPEAK_TABLE = np.array(
    [ord(LEETSPEAK_MAP.get(chr(code), chr(code))) for code in range(128)], np.uint32
)


def normalize_texts(texts: pa.Array) -> list[str]:
    """Normalize each text to lowercase words, separated and surrounded by single spaces."""
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    padded = [f" {(text or b'').decode(errors='replace')} " for text in raw_texts]
    offsets = lengths_to_offsets([len(text) for text in padded])
    code_points = _normalize_code_points(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    )
    code_points, offsets = _drop_code_points(
        code_points, offsets, code_points == _INVISIBLE
    )
    _decode_leet_symbols(code_points)
    _decode_leet_digits(code_points)
    is_repeated_space = (code_points == SPACE) & (np.roll(code_points, 1) == SPACE)
    is_repeated_space[offsets[:-1]] = False
    code_points, offsets = _drop_code_points(code_points, offsets, is_repeated_space)
    joined = code_points.tobytes().decode("utf-32-le")
    return [joined[start:end] for start, end in zip(offsets[:-1], offsets[1:])]


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    for code in np.unique(
        code_points[_NORMALIZATION_CACHE.take(code_points) == _UNSEEN]
    ):
        _NORMALIZATION_CACHE[code] = _normalize_character(chr(code))
    return _NORMALIZATION_CACHE.take(code_points)


def _normalize_character(character: str) -> int:
    if unicodedata.category(character) in ("Mn", "Me", "Cf"):
        return _INVISIBLE
    base = unicodedata.normalize("NFKD", character)[0]
    lower = base.lower()[0]
    normalized = HOMOGLYPHS.get(base) or HOMOGLYPHS.get(lower, lower)
    return (
        ord(normalized)
        if unicodedata.category(normalized)[0] in "LMN" or normalized in LEETSPEAK_MAP
        else SPACE
    )


def _drop_code_points(
    code_points: np.ndarray, offsets: np.ndarray, drop_mask: np.ndarray
) -> tuple:
    return code_points[~drop_mask], offsets - np.searchsorted(
        np.flatnonzero(drop_mask), offsets
    )


def _decode_leet_symbols(code_points: np.ndarray) -> None:
    """Decode mid-word symbols and a word's leading `$` in place. Other symbols become spaces."""
    is_symbol = (
        (code_points == ord("@"))
        | (code_points == ord("$"))
        | (code_points == ord("!"))
    )
    is_word_char = ~is_symbol & (code_points != SPACE)
    positions = np.flatnonzero(is_symbol)
    is_letter = is_word_char[positions + 1] & (
        is_word_char[positions - 1] | (code_points[positions] == ord("$"))
    )
    code_points[positions] = np.where(
        is_letter, _LEETSPEAK_TABLE[code_points[positions]], SPACE
    )


def _decode_leet_digits(code_points: np.ndarray) -> None:
    """Decode runs of digits adjacent to a letter in place, leaving standalone numbers unchanged."""
    is_digit = (code_points >= ord("0")) & (code_points <= ord("9"))
    starts, ends = (np.flatnonzero(is_digit[1:] != is_digit[:-1]) + 1).reshape(-1, 2).T
    in_word = (code_points[starts - 1] != SPACE) | (code_points[ends] != SPACE)
    positions = concat_ranges(starts[in_word], (ends - starts)[in_word])
    code_points[positions] = _LEETSPEAK_TABLE[code_points[positions]]
