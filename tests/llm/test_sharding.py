from collections import Counter, defaultdict

import pytest

from tablefit.llm import jobs
from tablefit.llm.sharding import (
    HASH_BITS,
    ID_BYTES,
    build_directory,
    document_bytes,
    document_hash,
    write_shards,
)
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_prose, read_texts_by_id


def row_size_bytes(text):
    return len((text or "").encode()) + ID_BYTES


def brute_force_buckets(hash_size_pairs, max_bytes, prefix=0, depth=0):
    total_bytes = sum(size for _, size in hash_size_pairs)
    if total_bytes <= max_bytes or len(hash_size_pairs) == 1:
        return [(prefix, depth, len(hash_size_pairs), total_bytes)]
    buckets = []
    for child_prefix in (2 * prefix, 2 * prefix + 1):
        child_rows = [
            row
            for row in hash_size_pairs
            if row[0] >> (HASH_BITS - depth - 1) == child_prefix
        ]
        buckets += brute_force_buckets(child_rows, max_bytes, child_prefix, depth + 1)
    return buckets


def assert_shards_complete_and_within_limit(
    spark, output_dir, expected_rows, max_bytes
):
    shards = defaultdict(list)
    for row in spark.read.parquet(f"{output_dir}/shards").collect():
        shards[row[-1]].append(row[:2])
    assert Counter(sum(shards.values(), [])) == Counter(
        row[:2] for row in expected_rows
    )
    for shard_rows in shards.values():
        assert (
            len(shard_rows) == 1
            or sum(row_size_bytes(text) for _, text in shard_rows) <= max_bytes
        )


def test_splits_only_oversized_buckets_and_assigns_rows_by_hash_prefix(spark, tmp_path):
    rows = [
        (doc_id, generate_prose(doc_id, 1 + doc_id**2 % 300)) for doc_id in range(400)
    ]
    docs = documents(spark, rows)
    directory = write_shards(docs, str(tmp_path), 20_000)
    hash_size_pairs = docs.select(document_hash(), document_bytes()).collect()
    assert directory.buckets == brute_force_buckets(hash_size_pairs, 20_000)
    assert len({bucket.depth for bucket in directory.buckets}) > 1
    assert_shards_complete_and_within_limit(spark, tmp_path, rows, 20_000)

    shards_df = spark.read.parquet(f"{tmp_path}/shards")
    directory_df = spark.read.parquet(f"{tmp_path}/directory").withColumnRenamed(
        "first_shard", "shard"
    )
    joined_rows = (
        shards_df.select("shard", document_hash()).join(directory_df, "shard").collect()
    )
    assert [
        row.hash >> (HASH_BITS - row.depth) == row.prefix for row in joined_rows
    ] == [True] * 400


def test_corpus_growth_preserves_existing_bucket_boundaries(spark):
    def get_bucket_boundaries(num_docs):
        docs = documents(spark, [(doc_id, "x" * 92) for doc_id in range(num_docs)])
        buckets = build_directory(
            docs.select(document_hash(), document_bytes()), 400
        ).buckets
        return {bucket.lowest_hash for bucket in buckets}

    assert get_bucket_boundaries(20_000) < get_bucket_boundaries(21_000)


def test_respects_size_limit_with_skewed_ids_and_duplicate_rows(spark, tmp_path):
    rows = [(7, generate_prose(seed, 10)) for seed in range(150)] + [
        (8, "the same " * 9)
    ] * 150
    rows += [(doc_id, generate_prose(doc_id, 10)) for doc_id in range(150)]
    write_shards(documents(spark, rows), str(tmp_path), 3000)
    assert_shards_complete_and_within_limit(spark, tmp_path, rows, 3000)


def test_handles_edge_case_rows_and_empty_input(spark, tmp_path, odd_docs, no_docs):
    write_shards(odd_docs, f"{tmp_path}/odd", 700)
    assert_shards_complete_and_within_limit(
        spark, tmp_path / "odd", EDGE_CASE_ROWS, 700
    )
    shards_df = spark.read.parquet(f"{tmp_path}/odd/shards")
    assert shards_df.dtypes == [*odd_docs.dtypes, ("shard_", "int")]
    assert write_shards(no_docs, f"{tmp_path}/none").buckets == [(0, 0, 0, 0)]


@pytest.mark.usefixtures("tight_budget")
def test_raises_when_directory_exceeds_broadcast_limit(tmp_path, odd_docs):
    with pytest.raises(ValueError, match="broadcast budget"):
        write_shards(odd_docs, str(tmp_path), 100)


def test_job_reports_size_of_every_document(spark, small):
    sizes = {row.doc_id: row.bytes for row in jobs.shard_index(spark, small).collect()}
    assert sizes == {
        doc_id: row_size_bytes(text) for doc_id, text in read_texts_by_id(small).items()
    }
