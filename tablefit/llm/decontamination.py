"""Detect exact and near-duplicate copies of benchmark items in documents.

Each document is scanned in full with sliding windows of roughly an item's length. Windows whose
SimHash is within a Hamming radius of an item's window become candidates, which are verified by
weighted shingle overlap. The benchmark is indexed and broadcast to avoid shuffling the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    parent_indices_at,
    parent_indices,
    concat_ranges,
    run_start_mask,
    iter_batch_slices,
)
from tablefit.llm.corpus import (
    document_key,
    apply_text_udf,
    checkpoint_and_cleanup,
    nest_columns,
)
from tablefit.llm.simhash import (
    NUM_BLOCKS,
    HammingIndex,
    block_flip_masks,
    compute_fingerprints,
)
from tablefit.llm.words import (
    TokenizedTexts,
    build_shingle_sets,
    hash_shingles,
    split_normalized_words,
)
from tablefit.operators.joins import join_dimension
from tablefit.operators.ranking import with_running_totals
from tablefit.runtime import get_broadcast_threshold
from tablefit.tasks import to_list_array

# Items are bucketed by window size, so cost doesn't grow with the number of distinct lengths. Each
# item uses the largest size that fits at every offset within one stride, and all its windows are
# indexed, so an exact copy always matches a window at distance 0. Odd sizes avoid SimHash ties.
WINDOW_SIZES = np.array([1, 3, 5, 7, 11, 15, 23, 31, 47, 63, 95, 127, 191, 255])
STRIDES = np.maximum(1, (WINDOW_SIZES + 1) // 4)

SHINGLE_BATCH_SIZE = 2**18
MATCHES_TYPE = (
    "array<struct<item_id:bigint, start:bigint, end:bigint, similarity:double>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching passages to benchmark items. Case and punctuation are always ignored.

    Similarity is the fraction of the item's `width`-word shingles contained in the passage.
    Shingles are weighted by inverse item frequency, which downweights shared preambles. Exact
    copies are always detected. Edited copies require a window within Hamming distance `radius`.

    Index size grows steeply with the radius. For tens of thousands of items, a radius of 7 makes
    the index 8x smaller and faster to search than the default, and a radius of 3 over 100x.
    """

    width: int = 5
    threshold: float = 0.8
    radius: int = 11


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, highest `similarity` and `matches`.

    `benchmark` must have `item_id` and `text` columns. A match is the passage most similar to an
    item (the earliest on ties), given as 0-based, end-exclusive character offsets. Null texts and
    items shorter than one shingle never match. Rows with null or duplicate IDs are evaluated on
    their own text. Duplicate benchmark rows are counted once.
    """
    matches_df = _find_benchmark_matches(docs, benchmark, config)
    return join_dimension(docs.select(document_key()), matches_df, "identity").select(
        "identity.doc_id",
        F.col("matches").isNotNull().alias("contaminated"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
        F.coalesce("matches", F.array().cast(MATCHES_TYPE)).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` would flag."""
    contaminated_keys = _find_benchmark_matches(docs, benchmark, config).select(
        "identity"
    )
    return join_dimension(
        nest_columns(docs, document_key()), contaminated_keys, "identity", "anti"
    ).select("row.*")


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    spark = docs.sparkSession

    def search(index: ItemIndex) -> DataFrame:
        index_bc = spark.sparkContext.broadcast(index)
        matches = apply_text_udf(
            spark, lambda texts: index_bc.value.search(texts), MATCHES_TYPE
        )
        matches_df = docs.select(document_key(), matches.alias("matches"))
        matches_df = checkpoint_and_cleanup(
            matches_df.select("identity", F.explode("matches").alias("match"))
        )
        index_bc.destroy()
        return matches_df

    return (
        reduce(DataFrame.union, map(search, _build_indexes(benchmark, config)))
        .groupBy("identity")
        .agg(F.sort_array(F.collect_set("match")).alias("matches"))
    )


def _build_indexes(benchmark: DataFrame, config: MatchConfig) -> Iterator["ItemIndex"]:
    """The benchmark in parts that exceed the broadcast budget by one item at most."""
    bytes_per_word = 4 * NUM_BLOCKS * len(block_flip_masks(config.radius)) + 40
    items = _build_weighted_items(benchmark, config.width).withColumn(
        "bytes", F.size("words").cast("bigint") * bytes_per_word
    )
    byte_offset = F.col("running_bytes") - F.col("bytes")
    items = checkpoint_and_cleanup(
        with_running_totals(items, [], [F.col("item")], ["bytes"]).withColumn(
            "part",
            F.floor(byte_offset / get_broadcast_threshold(benchmark.sparkSession)),
        )
    )
    for shard_id in items.agg(F.collect_set("part")).first()[0] or [0]:
        yield ItemIndex(items.filter(F.col("part") == shard_id).toArrow(), config)


def _build_weighted_items(benchmark: DataFrame, width: int) -> DataFrame:
    """Compute each item's word hashes, distinct shingles and inverse item frequency weights."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        words = split_normalized_words(texts)
        ragged_arrays = [(words.hashes, words.bounds), build_shingle_sets(words, width)]
        columns = [
            to_list_array(np.diff(offsets), values.view(np.int64))
            for values, offsets in ragged_arrays
        ]
        return pa.StructArray.from_arrays(columns, ["words", "shingles"])

    hashes = apply_text_udf(
        benchmark.sparkSession, hash_texts, "words array<long>, shingles array<long>"
    )
    items = checkpoint_and_cleanup(
        benchmark.select(F.col("item_id").cast("bigint"), hashes.alias("parts"))
        .select("item_id", "parts.*")
        .filter(F.size("words") >= width)
        .distinct()
        .withColumn("item", F.monotonically_increasing_id())
    )
    postings = items.select("item", F.explode("shingles").alias("shingle"))
    idf = F.log1p(items.count() / F.count("*")).alias("weight")
    weighted_shingles = (
        postings.join(
            checkpoint_and_cleanup(postings.groupBy("shingle").agg(idf)), "shingle"
        )
        .groupBy("item")
        .agg(F.collect_list(F.struct("shingle", "weight")).alias("weighted"))
    )
    return items.join(weighted_shingles, "item").select(
        "item", "item_id", "words", "weighted.shingle", "weighted.weight"
    )


class ItemIndex:
    """Index of window fingerprints and weighted shingles for one shard of benchmark items."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self.matching = config
        self.item_ids = items["item_id"].combine_chunks()
        word_hashes, self.bounds = flatten_lists(items["words"])
        lengths = np.diff(self.bounds)
        buckets = parent_indices_at(WINDOW_SIZES + STRIDES - 1, lengths)
        self.strides = {
            int(WINDOW_SIZES[b]): int(STRIDES[b]) for b in np.unique(buckets)
        }
        sizes = WINDOW_SIZES[buckets]
        self.starts = {
            size: concat_ranges(
                self.bounds[:-1], np.where(sizes == size, lengths - size + 1, 0)
            )
            for size in self.strides
        }
        self.indexes = {
            size: HammingIndex(fingerprints, config.radius)
            for size, fingerprints in compute_fingerprints(
                word_hashes.view(np.uint64), self.starts
            ).items()
        }

        # Add the item index to each shingle hash so all items can share one sorted lookup table.
        shingle_hashes, shingle_offsets = flatten_lists(items["shingle"])
        item_idx = parent_indices(shingle_offsets)
        order = np.argsort(shingle_hashes + item_idx)
        self.keys = (shingle_hashes + item_idx)[order]
        self.weights = flatten_lists(items["weight"])[0][order]
        self.item_weights = np.bincount(item_idx[order], self.weights)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the benchmark matches for each text."""
        words = split_normalized_words(texts)
        text_idx, item_idx, start, end = self._candidates(words)
        similarity, first_word, last_word = self._verify(words, item_idx, start, end)
        order = np.lexsort((first_word, -similarity, item_idx, text_idx))
        best = order[run_start_mask(text_idx[order], item_idx[order])]
        best = best[
            (similarity[best] >= self.matching.threshold) & (similarity[best] > 0)
        ]
        columns = [
            self.item_ids.take(item_idx[best]),
            *words.spans(first_word[best], last_word[best]),
            similarity[best],
        ]
        matches = pa.StructArray.from_arrays(
            columns, ["item_id", "start", "end", "similarity"]
        )
        return to_list_array(np.bincount(text_idx[best], minlength=len(texts)), matches)

    def _candidates(self, words: TokenizedTexts) -> np.ndarray:
        """Return the text index, item index and word range of each SimHash candidate passage."""
        lengths = np.diff(words.bounds)
        window_starts = {
            size: concat_ranges(
                words.bounds[:-1], np.maximum(0, (lengths - size) // stride + 1), stride
            )
            for size, stride in self.strides.items()
        }
        passages = [np.empty((4, 0), np.int64)]
        for size, fingerprints in compute_fingerprints(
            words.hashes, window_starts
        ).items():
            query_idx, entry_idx = self.indexes[size].within_radius(fingerprints)
            text_pos = window_starts[size][query_idx]
            item_pos = self.starts[size][entry_idx]
            text_idx = parent_indices_at(words.bounds, text_pos)
            item_idx = parent_indices_at(self.bounds, item_pos)
            # Pad the range to allow for inserted words.
            padding = self.strides[size]
            start = np.maximum(
                text_pos - item_pos + self.bounds[item_idx] - padding,
                words.bounds[text_idx],
            )
            end = np.minimum(
                text_pos - item_pos + self.bounds[item_idx + 1] + padding,
                words.bounds[text_idx + 1],
            )
            passages.append(np.stack([text_idx, item_idx, start, end]))
        return np.unique(np.concatenate(passages, axis=1), axis=1)

    def _verify(
        self,
        words: TokenizedTexts,
        item_idx: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's item similarity and its first and last matching word positions."""
        width = self.matching.width
        shingle_hashes = hash_shingles(words.hashes, width).view(np.int64)
        counts = np.maximum(0, end - start - width + 1)
        matched_weight = np.zeros(len(item_idx))
        first_word = end.copy()
        last_word = start.copy()
        for rows in iter_batch_slices(lengths_to_offsets(counts), SHINGLE_BATCH_SIZE):
            positions = concat_ranges(start[rows], counts[rows])
            passage_idx = np.repeat(np.arange(rows.start, rows.stop), counts[rows])
            keys = shingle_hashes[positions] + item_idx[passage_idx]
            key_idx = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            is_match = self.keys[key_idx] == keys
            positions = positions[is_match]
            passage_idx = passage_idx[is_match]
            key_idx = key_idx[is_match]
            np.minimum.at(first_word, passage_idx, positions)
            np.maximum.at(last_word, passage_idx, positions + width - 1)
            passage_idx, key_idx = np.divmod(
                np.unique(passage_idx * len(self.keys) + key_idx), len(self.keys)
            )
            np.add.at(matched_weight, passage_idx, self.weights[key_idx])
        return (
            np.round(matched_weight / self.item_weights[item_idx], 12),
            first_word,
            last_word,
        )
