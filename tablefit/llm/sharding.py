"""Partition a corpus into size-limited shards using extendible hashing (Fagin et al., 1979).

A shard holds the documents whose hashes begin with its prefix. Starting from a single shard, only
those over the size limit are split on their next bit. The prefix directory locates a document's
shard without a scan, and growing the corpus only changes the shards that overflow.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm.arrays import lengths_to_offsets, parent_indices_at
from tablefit.llm.corpus import (
    document_id,
    checkpoint_and_cleanup,
    text_or_empty,
    nest_columns,
)
from tablefit.operators.ranking import with_running_totals
from tablefit.runtime import (
    get_broadcast_threshold,
    get_default_parallelism,
    create_dataframe,
)
from tablefit.tasks import ship_package

# The high bits of a hash come from the id, so lookups need only the id. The low bits come from the
# text, so rows with a heavily duplicated id can still be split.
ID_BITS = 40
TEXT_BITS = 22
HASH_BITS = ID_BITS + TEXT_BITS

# A document's size is its UTF-8 text length plus this many bytes for its id.
ID_BYTES = 8

# Minimum prefix budget per counting pass. Counting extra prefixes reduces the number of passes.
EXTRA_PREFIX_BUDGET = 2**12

DIRECTORY_SCHEMA = "prefix bigint, depth int, rows bigint, bytes bigint, first_shard bigint, shards bigint"


class Bucket(NamedTuple):
    """Row and byte counts for the documents whose hashes start with the `depth`-bit `prefix`."""

    prefix: int
    depth: int
    rows: int
    bytes: int

    @property
    def lowest_hash(self) -> int:
        return self.prefix << (HASH_BITS - self.depth)


@dataclass(frozen=True)
class ShardDirectory:
    """Buckets covering the entire hash space, in hash order.

    Each bucket maps to one shard, unless it holds identical rows that cannot be split by hash.
    Those rows overflow into as many consecutive shards as needed.
    """

    buckets: list[Bucket]
    max_bytes: int

    def rows_per_shard(self) -> np.ndarray:
        return np.array(
            [max(1, self.max_bytes * b.rows // max(1, b.bytes)) for b in self.buckets]
        )

    def shard_bounds(self) -> np.ndarray:
        """Return shard offsets, where bucket i maps to shards `offsets[i]:offsets[i + 1]`."""
        row_counts = np.array([bucket.rows for bucket in self.buckets])
        return lengths_to_offsets(
            np.maximum(1, -(-row_counts // self.rows_per_shard()))
        )

    def table(self, spark: SparkSession) -> DataFrame:
        offsets = self.shard_bounds()
        entries = zip(self.buckets, offsets, np.diff(offsets))
        return create_dataframe(
            spark, [(*bucket, *span) for bucket, *span in entries], DIRECTORY_SCHEMA
        )


def document_hash() -> Column:
    id_hash = F.shiftrightunsigned(F.xxhash64(document_id()), 64 - ID_BITS)
    text_hash = F.shiftrightunsigned(F.xxhash64(text_or_empty()), 64 - TEXT_BITS)
    return (F.shiftleft(id_hash, TEXT_BITS) + text_hash).alias("hash")


def document_bytes() -> Column:
    return (F.octet_length(text_or_empty()).cast("bigint") + ID_BYTES).alias("bytes")


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = 64 * 2**20
) -> ShardDirectory:
    """Write `docs` to `path/shards/shard=N` and the shard directory to `path/directory`.

    If `docs` already has a `shard` column, underscores are appended to the partition column name
    until it is unique. No shard exceeds `max_bytes` unless it holds a single oversized document.
    All rows are written, including duplicates. Null ids share a hash, and null text counts as zero
    bytes. Sharding is deterministic for a given set of rows.
    """
    spark = docs.sparkSession
    directory = build_directory(
        checkpoint_and_cleanup(docs.select(document_hash(), document_bytes())),
        max_bytes,
    )
    sharded_docs = _assign_shards(nest_columns(docs, document_hash()), directory)
    num_partitions = min(
        int(directory.shard_bounds()[-1]), 64 * get_default_parallelism(spark)
    )
    partition_col = "shard"
    while partition_col in map(str.lower, docs.columns):
        partition_col += "_"
    (
        sharded_docs.repartitionById(
            num_partitions, (F.col("shard") % num_partitions).cast("int")
        )
        .select("row.*", F.col("shard").alias(partition_col))
        .write.partitionBy(partition_col)
        .parquet(f"{path}/shards", compression="zstd")
    )
    directory.table(spark).coalesce(1).write.parquet(f"{path}/directory")
    return directory


def build_directory(doc_sizes: DataFrame, max_bytes: int) -> ShardDirectory:
    """Build a directory from (`hash`, `bytes`) rows, splitting oversized buckets where possible."""
    num_rows, total_bytes = doc_sizes.agg(
        F.count("*"), F.zeroifnull(F.sum("bytes"))
    ).first()
    # The average bucket load factor is above 25%, and each task needs 24 bytes per bucket.
    if 4 * 24 * total_bytes / max_bytes > get_broadcast_threshold(
        doc_sizes.sparkSession
    ):
        raise ValueError("so many shards need a directory above the broadcast budget")
    buckets = [Bucket(0, 0, num_rows, total_bytes)]
    while any(_must_split(bucket, max_bytes) for bucket in buckets):
        buckets = _split_oversized_buckets(doc_sizes, buckets, max_bytes)
    return ShardDirectory(buckets, max_bytes)


def _must_split(bucket: Bucket, max_bytes: int) -> bool:
    return bucket.bytes > max_bytes and bucket.rows > 1 and bucket.depth < HASH_BITS


def _split_oversized_buckets(
    doc_sizes: DataFrame, buckets: list[Bucket], max_bytes: int
) -> list[Bucket]:
    """Aggregate oversized buckets by a longer prefix in one pass, then split one bit at a time."""
    split_mask = np.array([_must_split(bucket, max_bytes) for bucket in buckets])
    oversized = [
        bucket for bucket, needs_split in zip(buckets, split_mask) if needs_split
    ]
    prefix_budget = max(
        EXTRA_PREFIX_BUDGET, 2 * sum(bucket.bytes for bucket in oversized) // max_bytes
    )
    depth = min(
        HASH_BITS, oversized[0].depth + (prefix_budget // len(oversized)).bit_length()
    )
    prefix_stats = (
        doc_sizes.filter(
            _lookup_bucket_value(doc_sizes.sparkSession, buckets, split_mask) == 1
        )
        .groupBy(F.shiftright("hash", HASH_BITS - depth).alias("prefix"))
        .agg(F.count("*").alias("rows"), F.sum("bytes").alias("bytes"))
        .toArrow()
        .sort_by("prefix")
    )
    prefixes = prefix_stats["prefix"].to_numpy()
    running_totals = np.stack(
        [
            lengths_to_offsets(prefix_stats[name].to_numpy())
            for name in ("rows", "bytes")
        ],
        axis=1,
    )

    def build_child(bucket: Bucket, bit: int) -> Bucket:
        prefix = 2 * bucket.prefix + bit
        shift = depth - bucket.depth - 1
        start, end = np.searchsorted(prefixes, [prefix << shift, (prefix + 1) << shift])
        return Bucket(
            prefix,
            bucket.depth + 1,
            *(running_totals[end] - running_totals[start]).tolist(),
        )

    def split_bucket(bucket: Bucket) -> list[Bucket]:
        if bucket.depth == depth or not _must_split(bucket, max_bytes):
            return [bucket]
        return split_bucket(build_child(bucket, 0)) + split_bucket(
            build_child(bucket, 1)
        )

    return [leaf for bucket in buckets for leaf in split_bucket(bucket)]


def _lookup_bucket_value(
    spark: SparkSession, buckets: list[Bucket], values: np.ndarray
) -> Column:
    """Map the `hash` column to its bucket's entry in `values`."""
    ship_package(spark)
    lower_bounds, values = np.array(
        [bucket.lowest_hash for bucket in buckets]
    ), values.astype(np.int64)

    @F.arrow_udf("bigint")
    def look_up(hashes: pa.Array) -> pa.Array:
        return pa.array(values[parent_indices_at(lower_bounds, hashes.to_numpy())])

    return look_up("hash")


def _assign_shards(df: DataFrame, directory: ShardDirectory) -> DataFrame:
    spark = df.sparkSession
    buckets = directory.buckets
    offsets = directory.shard_bounds()
    df = df.withColumn("shard", _lookup_bucket_value(spark, buckets, offsets))
    if offsets[-1] == len(buckets):
        return df
    capacity = np.where(np.diff(offsets) > 1, directory.rows_per_shard(), 0)
    df = df.withColumn("capacity", _lookup_bucket_value(spark, buckets, capacity))
    overflow_rows = checkpoint_and_cleanup(
        df.filter(F.col("capacity") > 0).withColumns(
            {"copy": F.monotonically_increasing_id(), "n": F.lit(1)}
        )
    )
    numbered_rows = with_running_totals(overflow_rows, ["hash"], [F.col("copy")], ["n"])
    shard = F.col("shard") + F.floor((F.col("running_n") - 1) / F.col("capacity"))
    reassigned_rows = numbered_rows.withColumn("shard", shard).select(df.columns)
    return df.filter(F.col("capacity") == 0).union(reassigned_rows)
