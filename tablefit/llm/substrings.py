"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk ends wherever the hash is the minimum
within a fixed distance on both sides. Boundaries depend only on nearby bytes, so copies of a
passage are chunked identically regardless of their position or any earlier insertions. Duplicate
chunks are matched by digest.

When a short pattern repeats consecutively, so does its minimum hash, making each repetition a
chunk. Such a run is shuffled as two rows regardless of length: the first chunk and all the rest.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablefit.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    parent_indices_at,
    run_start_mask,
)
from tablefit.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    document_key,
    checkpoint_and_cleanup,
    split_text_batches,
)
from tablefit.llm.words import hash_byte_strings
from tablefit.operators.hashing import mix_hash64
from tablefit.tasks import Batches, map_batches

# The hash shifts left one bit per byte, so it depends only on the last GEAR_BITS bytes.
GEAR_BITS = 16
GEAR_TABLE = mix_hash64(np.arange(256)).astype(np.uint16)

_CHUNK_SCHEMA = (
    f"identity {DOCUMENT_KEY_TYPE}, digest bigint, start int, end int, again boolean"
)
_SPAN_ARROW_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "has_repeats": pa.bool_(),
        "repeated_chars": pa.int64(),
        "removed_chars": pa.int64(),
        "removed": pa.list_(_SPAN_ARROW_TYPE),
    }
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking.

    Chunk boundaries are more than `reach` bytes apart, and about twice that on average. Only runs
    of repeated chunks of at least `min_bytes` count as duplicate passages, which preserves common
    phrases. The ends of a passage share chunks with the surrounding text, so about 2.5 * `reach`
    bytes on each side are also preserved. With the defaults, 50 repeated words of prose are almost
    always detected, while a repeated 15-word line almost never is.
    """

    reach: int = 24
    min_bytes: int = 112


def remove_repeats(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return each row's `doc_id` and `text`, keeping only the first occurrence of each passage.

    Occurrences are ordered by id (nulls last), then by position in the text. `removed` lists the
    removed spans as zero-based, end-exclusive character offsets, and `removed_chars` is their total
    length. `repeated_chars` and `has_repeats` also include the retained first occurrences.

    Rows that share an id are never deduplicated against each other. Null and empty texts are
    returned unchanged.
    """
    texts = docs.select(document_key(), F.col("text").cast("string"))
    chunks = map_batches(
        texts, lambda batches: _hash_chunks(batches, config.reach), _CHUNK_SCHEMA
    )
    sort_key = F.coalesce("identity.doc_id", F.lit(2**63 - 1))
    # Checkpointing one side of each join lets Spark split the skewed partitions of hot keys.
    duplicate_digests = checkpoint_and_cleanup(
        chunks.groupBy("digest")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("count"))
        .where(F.col("count") > 1)
        .drop("count")
    )
    is_later = (F.col("again") | (sort_key > F.col("first"))).alias("is_later")
    duplicate_spans = checkpoint_and_cleanup(
        chunks.join(duplicate_digests, "digest")
        .groupBy("identity")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "end", is_later))).alias(
                "marks"
            )
        )
    )
    return map_batches(
        texts.join(duplicate_spans, "identity", "left"),
        lambda batches: _deduplicate_batches(batches, config),
        from_arrow_schema(_RESULT_SCHEMA),
    )


def find_chunk_offsets(
    data: np.ndarray, text_offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return chunk offsets for concatenated texts. Tied local minima all become boundaries."""
    hashes, shift = GEAR_TABLE.take(data), 1
    while shift < GEAR_BITS:
        hashes[shift:] += hashes[:-shift] << shift
        shift *= 2
    rolling_min, window_size = hashes, 1
    while window_size < radius:
        step = min(window_size, radius - window_size)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        window_size = window_size + step
    interior = hashes[radius:-radius]
    is_boundary = (interior <= rolling_min[: len(interior)]) & (
        interior <= rolling_min[radius + 1 :]
    )
    boundaries = np.flatnonzero(is_boundary) + radius + 1
    # Drop boundaries so close to either end of a text that they depend on the adjacent text's bytes.
    text_indices = parent_indices_at(text_offsets, boundaries)
    is_valid = (boundaries - text_offsets[text_indices] >= radius + GEAR_BITS) & (
        text_offsets[text_indices + 1] - boundaries >= radius
    )
    offsets = np.sort(np.concatenate([boundaries[is_valid], text_offsets]))
    return offsets[run_start_mask(offsets)]


def _hash_chunks(batches: Batches, radius: int) -> Batches:
    for batch in split_text_batches(batches):
        data, text_offsets = flatten_bytes(batch["text"])
        offsets = find_chunk_offsets(data, text_offsets, radius)
        text_indices = parent_indices_at(text_offsets, offsets[:-1])
        digests = hash_byte_strings(
            to_binary_array(data, offsets).to_numpy(zero_copy_only=False)
        )
        is_run_start = run_start_mask(digests, text_indices)
        emit_mask = is_run_start | np.roll(is_run_start, 1)
        digests = digests[emit_mask]
        text_indices = text_indices[emit_mask]
        offsets = offsets[np.append(emit_mask, True)]
        sort_indices = np.argsort(digests, kind="stable")
        seen_in_text = np.empty(len(sort_indices), bool)
        seen_in_text[sort_indices] = ~run_start_mask(
            digests[sort_indices], text_indices[sort_indices]
        )
        yield pa.record_batch(
            {
                "identity": batch["identity"].take(text_indices),
                "digest": digests.view(np.int64),
                "start": (offsets[:-1] - text_offsets[text_indices]).astype(np.int32),
                "end": (offsets[1:] - text_offsets[text_indices]).astype(np.int32),
                "again": seen_in_text,
            }
        )


def _deduplicate_batches(batches: Batches, config: ChunkingConfig) -> Batches:
    for batch in split_text_batches(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        rows = [
            _deduplicate_text(*row, config)
            for row in zip(texts, batch["marks"].to_pylist())
        ]
        yield pa.record_batch(
            [batch["identity"].field("doc_id"), *zip(*rows)], schema=_RESULT_SCHEMA
        )


def _deduplicate_text(
    text: bytes | None, spans: list[dict] | None, config: ChunkingConfig
) -> tuple:
    """Deduplicate one text and return its `_RESULT_SCHEMA` fields, excluding `doc_id`."""
    if text is None:
        return None, False, 0, 0, []
    spans = spans or []
    repeated_chars = sum(map(len, _split_at_repeats(text, spans, config)[1::2]))
    segments = _split_at_repeats(
        text, [span for span in spans if span["is_later"]], config
    )
    end_offsets = np.cumsum([len(segment) for segment in segments]).tolist()
    removed_spans = list(zip(end_offsets[::2], end_offsets[1::2]))
    return (
        "".join(segments[::2]),
        repeated_chars > 0,
        repeated_chars,
        sum(map(len, segments[1::2])),
        removed_spans,
    )


def _split_at_repeats(
    text: bytes, spans: list[dict], config: ChunkingConfig
) -> list[str]:
    """Split `text` so that odd-indexed segments are the duplicate passages merged from `spans`."""
    merged_spans = []
    for span in spans:
        if merged_spans and merged_spans[-1][1] == span["start"]:
            merged_spans[-1][1] = span["end"]
        else:
            merged_spans.append([span["start"], span["end"]])
    boundaries = [0]
    for start, end in merged_spans:
        if end - start >= config.min_bytes:
            search_length = min(config.reach, (end - start) // 2) + 1
            boundaries.append(
                _find_safe_boundary(text, range(start, start + search_length))
            )
            boundaries.append(
                _find_safe_boundary(text, range(end, end - search_length, -1))
            )
    return [
        text[a:b].decode(errors="replace")
        for a, b in zip(boundaries, [*boundaries[1:], len(text)])
    ]


def _find_safe_boundary(text: bytes, offsets: range) -> int:
    """Return the first word boundary in `offsets`, or else the first UTF-8 character boundary."""
    for offset in offsets:
        if offset in (0, len(text)) or text[offset - 1 : offset].isspace():
            return offset
    return next(
        (offset for offset in offsets if text[offset] & 0xC0 != 0x80), offsets[0]
    )
