"""Distributed lookup of training-set n-gram counts for every token in a corpus.

The count tables are as large as the corpus, so they are never collected or broadcast. Texts are
packed into blocks. Each block's distinct n-grams and local counts are hash-partitioned into
buckets. Each bucket sums the counts and returns the totals in request order. Pre-aggregating limits
skew: even the most frequent n-gram adds only one value per block to its bucket.
"""

import math
from collections.abc import Callable, Iterator
from enum import IntEnum
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.llm import varints
from tablefit.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    flatten_bytes,
    run_start_mask,
)
from tablefit.llm.corpus import checkpoint_and_cleanup, split_text_batches
from tablefit.llm.words import split_words
from tablefit.operators.hashing import mix_hash64
from tablefit.runtime import get_default_parallelism
from tablefit.tasks import Batches, map_batches, to_list_array

# Approximate number of tokens per block and per bucket, which bounds each task's memory usage.
BLOCK_TOKENS = 2**20

# Sentinels used in place of a word hash before a text's first word and after its last.
START, END = 1, 2

BLOCK_SCHEMA = "role int, doc_ids array<bigint>, lengths array<bigint>, vocabulary binary, codes binary"
COUNT_REQUEST_SCHEMA = (
    "bucket int, home int, block bigint, role int, gaps binary, counts binary"
)
COUNT_RESPONSE_SCHEMA = """
    bucket int, home int, block bigint,
    trained binary, retained binary, n_trained bigint, n_retained bigint
"""


class SplitRole(IntEnum):
    """A text's data split. RETAINED and DELETED are training data; DELETED also tunes the mixture."""

    RETAINED = 0
    DELETED = 1
    HELD_OUT = 2


def pack_blocks(texts: DataFrame) -> DataFrame:
    """Tokenise (`doc_id`, `text`, `role`) rows once into checkpointed, single-role blocks."""
    blocks = map_batches(texts, _build_blocks, BLOCK_SCHEMA)
    id_columns = {
        "home": F.spark_partition_id(),
        "block": F.monotonically_increasing_id(),
    }
    return checkpoint_and_cleanup(blocks.withColumns(id_columns))


def count_ngrams(blocks: DataFrame, order: int, n_tokens: int) -> list[DataFrame]:
    """Return the counts for every block's n-grams, as one DataFrame for each n up to `order`.

    `trained` holds counts over all training texts. For deleted blocks, `retained` holds counts over
    the retained texts. Summing `n_trained` or `n_retained` gives the number of distinct n-grams.
    """
    num_buckets = max(
        get_default_parallelism(blocks.sparkSession), math.ceil(n_tokens / BLOCK_TOKENS)
    )

    def count_for_order(n: int) -> DataFrame:
        requests = map_batches(
            blocks,
            lambda batches: _build_count_requests(batches, n, num_buckets),
            COUNT_REQUEST_SCHEMA,
        )
        by_bucket = requests.repartitionById(num_buckets, "bucket").groupBy("bucket")
        return checkpoint_and_cleanup(
            by_bucket.applyInArrow(
                _resolve_count_requests, COUNT_RESPONSE_SCHEMA
            ).withColumn("n", F.lit(n))
        )

    # Process orders sequentially so that only one order's n-grams are on disk at a time.
    return [count_for_order(n) for n in range(1, order + 1)]


def map_blocks_with_counts(
    blocks: DataFrame,
    counts: list[DataFrame],
    func: Callable[["Block"], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each block with its counts and apply `func` to it.

    Blocks from the same input partition (`home`) run in the same task. Hash partitioning would
    cause skew, giving some tasks several times the load of others.
    """

    def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return func(Block(block, responses))

    num_partitions = max(1, blocks.rdd.getNumPartitions())
    grouped_blocks, grouped_counts = (
        df.repartitionById(num_partitions, "home").groupBy("home", "block")
        for df in (blocks, reduce(DataFrame.union, counts))
    )
    return grouped_blocks.cogroup(grouped_counts).applyInArrow(process_block, schema)


class Block:
    """A batch of tokenised documents. Document i spans `bounds[i]:bounds[i + 1]`, including `END`."""

    def __init__(self, row: pa.Table | pa.RecordBatch, answers: pa.Table | None = None):
        self.role = SplitRole(row["role"][0].as_py())
        self.doc_ids = pc.list_flatten(row["doc_ids"])
        self.bounds = lengths_to_offsets(pc.list_flatten(row["lengths"]).to_numpy())
        self.vocabulary = np.frombuffer(
            flatten_bytes(row["vocabulary"])[0].tobytes(), np.uint64
        )
        self.codes = varints.unpack(row["codes"])[0].astype(np.int32)
        self.answers = answers

    def ngrams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token."""
        tokens = hashes = self.vocabulary[self.codes]
        for _ in range(n - 1):
            hashes = mix_hash64(self.shifted(hashes, START) * GOLDEN_RATIO_64 + tokens)
        return hashes

    def shifted(self, values: np.ndarray, fill_value: float) -> np.ndarray:
        """Lag `values` by one token, using `fill_value` at the start of each document."""
        previous = np.roll(values, 1)
        previous[self.bounds[:-1]] = fill_value
        return previous

    def counts(self, n: int, column: str) -> np.ndarray:
        """Return the `trained` or `retained` count of the n-gram ending at each token."""
        responses = self.answers.filter(pc.field("n") == n).sort_by("bucket")
        totals = varints.unpack(responses[column])[0].astype(float)
        if n == 1:
            return totals[_dense_rank(self.vocabulary)][self.codes]
        return totals[_dense_rank(self.ngrams(n))]


def _dense_rank(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value, in ascending order."""
    sort_indices = np.argsort(values)
    ranks = np.empty(len(values), np.int32)
    ranks[sort_indices] = (
        np.cumsum(run_start_mask(values[sort_indices]), dtype=np.int32) - 1
    )
    return ranks


def _build_blocks(batches: Batches) -> Batches:
    buffers = {role: [] for role in SplitRole}
    for batch in split_text_batches(batches):
        for role, buffer in buffers.items():
            rows = batch.filter(pc.equal(batch["role"], role.value))
            if len(rows):
                words = split_words(rows["text"])
                tokens = np.insert(words.hashes, words.bounds[1:], END)
                buffer.append((rows["doc_id"], np.diff(words.bounds) + 1, tokens))
            if sum(len(tokens) for *_, tokens in buffer) >= BLOCK_TOKENS:
                yield _build_block_row(role, *zip(*buffer))
                buffer.clear()
    yield from (
        _build_block_row(role, *zip(*buffer))
        for role, buffer in buffers.items()
        if buffer
    )


def _build_block_row(
    role: SplitRole, doc_ids: tuple, lengths: tuple, tokens: tuple
) -> pa.RecordBatch:
    # Dictionary codes are assigned by first appearance, so frequent words tend to get short varints.
    encoded = pa.array(np.concatenate(tokens)).dictionary_encode()
    doc_ids = pa.concat_arrays(doc_ids)
    lengths = np.concatenate(lengths)
    return pa.record_batch(
        {
            "role": pa.array([role.value], pa.int32()),
            "doc_ids": to_list_array([len(lengths)], doc_ids),
            "lengths": to_list_array([len(lengths)], lengths),
            "vocabulary": [encoded.dictionary.to_numpy().tobytes()],
            "codes": varints.pack(
                encoded.indices.to_numpy(), np.array([0, len(encoded)])
            ),
        }
    )


def _iter_rows(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _build_count_requests(batches: Batches, n: int, num_buckets: int) -> Batches:
    """Yield each block's distinct n-gram hashes by bucket, sorted and delta-encoded, with counts."""
    for row in _iter_rows(batches):
        hashes = np.sort(Block(row).ngrams(n))
        run_starts = np.flatnonzero(run_start_mask(hashes))
        counts = np.diff(run_starts, append=len(hashes))
        hashes = hashes[run_starts]
        bucket_ids = (hashes >> 32) * np.uint64(num_buckets) >> 32
        bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
        deltas = hashes - np.roll(hashes, 1)
        deltas[bucket_starts] = hashes[bucket_starts]
        offsets = np.append(bucket_starts, len(hashes))
        yield pa.record_batch(
            {
                "bucket": bucket_ids[bucket_starts].astype(np.int32),
                **{
                    key: pa.repeat(row[key][0], len(bucket_starts))
                    for key in ("home", "block", "role")
                },
                "gaps": varints.pack(deltas, offsets),
                "counts": varints.pack(counts, offsets),
            }
        )


def _resolve_count_requests(questions: pa.Table) -> pa.Table:
    deltas, offsets = varints.unpack(questions["gaps"])
    lengths = np.diff(offsets)
    hashes = np.cumsum(deltas)
    hashes -= np.repeat((hashes - deltas)[offsets[:-1]], lengths)
    ngram_ids = _dense_rank(hashes)
    counts = varints.unpack(questions["counts"])[0].astype(float)
    request_roles = questions["role"].to_numpy().astype(np.int8)
    roles = np.repeat(request_roles, lengths)
    train_counts = np.bincount(ngram_ids, counts * (roles != SplitRole.HELD_OUT))
    retained_counts = np.bincount(ngram_ids, counts * (roles == SplitRole.RETAINED))
    deleted_offsets = lengths_to_offsets(lengths * (request_roles == SplitRole.DELETED))
    is_first_row = (np.arange(len(questions)) == 0).astype(np.int64)
    return pa.table(
        {
            **{key: questions[key] for key in ("bucket", "home", "block")},
            "trained": varints.pack(train_counts[ngram_ids], offsets),
            "retained": varints.pack(
                retained_counts[ngram_ids[roles == SplitRole.DELETED]], deleted_offsets
            ),
            "n_trained": is_first_row * np.count_nonzero(train_counts),
            "n_retained": is_first_row * np.count_nonzero(retained_counts),
        }
    )
