"""Detect license notices and license texts in documents.

Templates and documents are reduced to winnowed fingerprints (Schleimer, Wilkerson and Aiken, 2003).
An inverted index of template fingerprints finds candidate positions, and a banded word alignment
measures the template's coverage at each one. No shuffle is required.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.llm.arrays import parent_indices_at, concat_ranges, run_start_mask
from tablefit.llm.corpus import document_id, apply_text_udf
from tablefit.llm.license_templates import TEMPLATES, LicenseTemplate
from tablefit.llm.words import TokenizedTexts, hash_shingles, split_normalized_words

# A text and template that share NGRAM_SIZE + WINNOW_WINDOW_SIZE - 1 consecutive words share a fingerprint.
NGRAM_SIZE = 2
WINNOW_WINDOW_SIZE = 2

MATCH_SCORE = 2
EDIT_COST = 1

MATCHES_TYPE = (
    "array<struct<license:string, coverage:double, start:bigint, end:bigint>>"
)
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


class Alignment(NamedTuple):
    score: int
    coverage: float
    license: str
    first_word: int
    last_word: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.75,
    band: int = 12,
) -> DataFrame:
    """Return each row's `doc_id`, distinct `licenses`, highest `coverage` and all `matches`.

    A match aligns at least `min_coverage` of a template's words, ignoring case and punctuation,
    with at most `band` net word insertions or deletions. Spans are zero-based, end-exclusive
    character offsets. Overlapping matches are resolved by best alignment, then by template order.
    Each row is scanned in full and independently; null and empty texts have no matches.
    """
    scanner = LicenseScanner(templates, min_coverage, band)
    matches = apply_text_udf(docs.sparkSession, scanner.scan, MATCHES_TYPE)
    return docs.select(document_id(), matches.alias("matches")).select(
        "doc_id",
        F.array_distinct("matches.license").alias("licenses"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("coverage"),
        "matches",
    )


def winnow(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and value of each window's minimum n-gram hash, rightmost on ties."""
    ngram_hashes = hash_shingles(words.hashes, NGRAM_SIZE)
    starts = concat_ranges(
        words.bounds[:-1],
        np.maximum(0, np.diff(words.bounds) - NGRAM_SIZE - WINNOW_WINDOW_SIZE + 2),
    )
    positions = starts
    for offset in range(1, WINNOW_WINDOW_SIZE):
        positions = np.where(
            ngram_hashes[starts + offset] <= ngram_hashes[positions],
            starts + offset,
            positions,
        )
    positions = positions[run_start_mask(positions)]
    return positions, ngram_hashes[positions]


def align(
    template: Sequence[int], text: Sequence[int], shift: int, band: int
) -> tuple[int, list[tuple[int, int]]]:
    """Find the best local alignment that keeps template word i within `band` of `i + shift`.

    Returns the Smith-Waterman score and the (template, text) positions of the matching words. Ties
    go to the alignment that ends closest to the center of the band.
    """
    empty_cell = (0, None)
    best_cell = empty_cell
    best_rank = (0, 0)
    prev_row = {}
    for i, word in enumerate(template):
        row = {}
        for j in range(max(0, i + shift - band), min(len(text), i + shift + band + 1)):
            diagonal = prev_row.get(j - 1, empty_cell)
            if word == text[j]:
                row[j] = (diagonal[0] + MATCH_SCORE, (i, j, diagonal[1]))
                rank = (row[j][0], -abs(j - i - shift))
                if rank > best_rank:
                    best_cell, best_rank = row[j], rank
            else:
                predecessors = (
                    diagonal,
                    prev_row.get(j, empty_cell),
                    row.get(j - 1, empty_cell),
                )
                score, backpointer = max(predecessors, key=lambda cell: cell[0])
                if score > EDIT_COST:
                    row[j] = (score - EDIT_COST, backpointer)
        prev_row = row
    pairs, backpointer = [], best_cell[1]
    while backpointer:
        pairs.append(backpointer[:2])
        backpointer = backpointer[2]
    return best_cell[0], pairs[::-1]


class LicenseScanner:
    """Matches texts against license templates using an inverted index of their fingerprints."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float, band: int
    ):
        self.licenses = [template.license for template in templates]
        self.min_coverage = min_coverage
        self.band = band
        words = split_normalized_words(
            pa.array([template.text for template in templates], pa.string())
        )
        if (
            not templates
            or np.diff(words.bounds).min() < NGRAM_SIZE + WINNOW_WINDOW_SIZE - 1
        ):
            raise ValueError(
                f"a scan needs templates of at least {NGRAM_SIZE + WINNOW_WINDOW_SIZE - 1} words"
            )
        self.words = _to_hash_lists(words)
        required_words = split_normalized_words(
            pa.array([template.essential for template in templates], pa.string())
        )
        self.essential = [set(hashes) for hashes in _to_hash_lists(required_words)]

        positions, fingerprints = winnow(words)
        sort_order = np.argsort(fingerprints, kind="stable")
        self.prints = fingerprints[sort_order]
        self.template = parent_indices_at(words.bounds, positions[sort_order])
        self.offset = positions[sort_order] - words.bounds[self.template]
        self.may_hold = np.zeros(2**16, bool)
        self.may_hold[self.prints.astype(np.uint16)] = True
        # Each missing word can change the fingerprint of every window that contains it.
        min_match_ratio = max(
            0.0, 1 - (NGRAM_SIZE + WINNOW_WINDOW_SIZE - 1) * (1 - min_coverage)
        )
        self.votes_needed = np.maximum(
            1, np.floor(min_match_ratio * np.bincount(self.template))
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the matches for each text, ordered by position."""
        words = split_normalized_words(texts)
        alignments = [
            self._align(words, *candidate) for candidate in self._candidates(words)
        ]
        is_covered = np.zeros(len(words.codes), bool)
        selected = []
        for alignment in sorted(
            filter(None, alignments), key=lambda a: (-a.score, -a.coverage)
        ):
            span = slice(alignment.first_word, alignment.last_word + 1)
            if not is_covered[span].any():
                is_covered[span] = True
                selected.append(alignment)
        selected.sort(key=lambda a: a.first_word)
        first_word_idx = np.array(
            [alignment.first_word for alignment in selected], np.int64
        )
        last_word_idx = np.array(
            [alignment.last_word for alignment in selected], np.int64
        )
        matches = [[] for _ in range(len(texts))]
        locations = zip(
            parent_indices_at(words.bounds, first_word_idx),
            *words.spans(first_word_idx, last_word_idx),
        )
        for alignment, (text_idx, start, end) in zip(selected, locations):
            matches[text_idx].append(
                (alignment.license, alignment.coverage, start, end)
            )
        return pa.array(matches, _MATCHES_ARROW_TYPE)

    def _candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Return (text, template, start word) indices with enough fingerprint hits within the band."""
        positions, fingerprints = winnow(words)
        passes_prefilter = self.may_hold[fingerprints.astype(np.uint16)]
        positions = positions[passes_prefilter]
        fingerprints = fingerprints[passes_prefilter]
        posting_starts = np.searchsorted(self.prints, fingerprints)
        counts = (
            np.searchsorted(self.prints, fingerprints, side="right") - posting_starts
        )
        posting_idx = concat_ranges(posting_starts, counts)
        positions = np.repeat(positions, counts)
        text_idx = parent_indices_at(words.bounds, positions)
        template_idx = self.template[posting_idx]
        starts = positions - self.offset[posting_idx]
        # Use a composite sort key with a stride large enough that no band spans two texts or templates.
        stride = len(words.codes) + self.offset.max() + 2 * self.band + 1
        keys = (text_idx * len(self.words) + template_idx) * stride + starts
        unique_keys, hit_idx = np.unique(keys, return_index=True)
        keys.sort()
        votes = np.searchsorted(keys, unique_keys + self.band, side="right")
        votes -= np.searchsorted(keys, unique_keys - self.band)
        hit_idx = hit_idx[votes >= self.votes_needed[template_idx[hit_idx]]]
        return zip(
            text_idx[hit_idx].tolist(),
            template_idx[hit_idx].tolist(),
            starts[hit_idx].tolist(),
        )

    def _align(
        self, words: TokenizedTexts, text_idx: int, template_idx: int, start: int
    ) -> Alignment | None:
        template_hashes = self.words[template_idx]
        required_hashes = self.essential[template_idx]
        window_start = int(max(start - self.band, words.bounds[text_idx]))
        window_end = min(
            start + len(template_hashes) + self.band, words.bounds[text_idx + 1]
        )
        window_hashes = words.hashes[window_start:window_end].tolist()
        if not required_hashes.issubset(window_hashes):
            return None
        score, pairs = align(
            template_hashes, window_hashes, start - window_start, self.band
        )
        coverage = len(pairs) / len(template_hashes)
        if coverage < self.min_coverage or not required_hashes.issubset(
            template_hashes[i] for i, _ in pairs
        ):
            return None
        span = window_start + pairs[0][1], window_start + pairs[-1][1]
        return Alignment(score, coverage, self.licenses[template_idx], *span)


def _to_hash_lists(words: TokenizedTexts) -> list[list[int]]:
    return [hashes.tolist() for hashes in np.split(words.hashes, words.bounds[1:-1])]
