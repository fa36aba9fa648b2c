"""Write a corpus as flat token files that a trainer can memory-map, and read them back.

Each partition of the sorted corpus is written as one part with three headerless little-endian files:

- `<stem>.bin`: the token ids, as unsigned 16-bit integers if all ids fit, otherwise 32-bit.
- `<stem>.idx`: unsigned 64-bit offsets. Document i has the tokens from offset i up to offset i + 1.
- `<stem>.ids`: the signed 64-bit document ids. Null ids sort last and have no entry.

The Parquet table `manifest` lists the parts, with the global offset of each one's first token in
`base`. Every task attempt writes to a unique stem and only the successful attempt is recorded in the
manifest, so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablefit import storage
from tablefit.llm.arrays import to_binary_array, iter_batch_slices
from tablefit.llm.corpus import (
    TEXT_BATCH_BYTES,
    document_id,
    checkpoint_and_cleanup,
    split_text_batches,
    text_or_empty,
)
from tablefit.llm.encoding import Encoder, encoder_for
from tablefit.operators.ranking import with_running_totals
from tablefit.tasks import Batches, map_batches

PART_SCHEMA = (
    "part int, stem string, token_bytes int, n_documents bigint, n_tokens bigint"
)
TOKEN_BATCH_SIZE = 2**20


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_token_id: int,
    num_partitions: int | None = None,
) -> None:
    """Tokenize each full text, append `eos_token_id`, and write the ids to `path` in `doc_id` order.

    Each row is one document. Null text is treated as empty and yields only the EOS token. Rows with
    duplicate ids are ordered by text hash, and null ids sort last. `path` must not exist and must be
    accessible from all executors; `tokenizer_file` is only read on the driver. If `num_partitions`
    is omitted, Spark chooses the partition count.
    """
    spark = docs.sparkSession
    if storage.exists(spark, path):
        raise FileExistsError(path)
    uri = storage.qualify_path(spark, path)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(
        eos_token_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    token_bytes = 2 if max_token_id < 2**16 else 4
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)

    def write_partition(batches: Batches) -> Batches:
        first_batch = next(batches, None)
        if first_batch is not None:
            encoder = encoder_for(tokenizer_broadcast.value)
            yield _write_part(
                chain([first_batch], batches), encoder, eos_token_id, token_bytes, uri
            )

    # The last sort key reduces skew by letting a large group of identical rows span partitions.
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "split"]
    sorted_docs = (
        docs.select(document_id(), text_or_empty().alias("text"))
        .withColumns({"text_hash": F.xxhash64("text"), "split": F.spark_partition_id()})
        .repartitionByRange(*([num_partitions] if num_partitions else []), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    parts = checkpoint_and_cleanup(
        map_batches(sorted_docs.select("doc_id", "text"), write_partition, PART_SCHEMA)
    )
    base_offset = (F.col("running_n_tokens") - F.col("n_tokens")).alias("base")
    manifest = with_running_totals(parts, [], [F.col("part")], ["n_tokens"])
    manifest.select(*parts.columns, base_offset).write.parquet(f"{path}/manifest")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document, with `doc_id`, global token offset `start`, `n_tokens` and `ids`.

    `ids` is binary, with each id as a little-endian unsigned 32-bit integer.
    """
    uri = storage.qualify_path(spark, path)
    manifest = spark.read.parquet(f"{path}/manifest")

    def read_partition(batches: Batches) -> Batches:
        for part in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_part(uri, part)

    max_part_id = manifest.agg(F.max("part")).first()[0] or 0
    return map_batches(
        manifest.repartitionById(max_part_id + 1, "part"),
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _write_part(
    batches: Batches, encoder: Encoder, eos_token_id: int, token_bytes: int, uri: str
) -> pa.RecordBatch:
    fs, directory = storage.resolve_arrow_path(uri)
    fs.create_dir(directory)
    partition_id = TaskContext.get().partitionId()
    stem = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}"
    n_documents = n_tokens = 0
    with (
        fs.open_output_stream(f"{directory}/{stem}.bin") as token_file,
        fs.open_output_stream(f"{directory}/{stem}.idx") as offset_file,
        fs.open_output_stream(f"{directory}/{stem}.ids") as doc_id_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch in split_text_batches(batches, 2 * TEXT_BATCH_BYTES):
            token_ids, batch_offsets = encoder.encode(batch["text"])
            token_ids = np.insert(token_ids, batch_offsets[1:], eos_token_id)
            token_file.write(token_ids.astype(f"<u{token_bytes}"))
            offset_file.write(
                (n_tokens + batch_offsets + np.arange(len(batch_offsets)))[1:].astype(
                    "<u8"
                )
            )
            doc_id_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_documents += len(batch)
            n_tokens += len(token_ids)
    return pa.record_batch(
        {
            "part": pa.array([partition_id], pa.int32()),
            "stem": [stem],
            "token_bytes": pa.array([token_bytes], pa.int32()),
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
        }
    )


def _read_part(uri: str, part: dict) -> Iterator[pa.RecordBatch]:
    fs, directory = storage.resolve_arrow_path(uri)
    stem = f"{directory}/{part['stem']}"
    token_bytes = part["token_bytes"]
    with (
        fs.open_input_file(f"{stem}.bin") as token_file,
        fs.open_input_file(f"{stem}.idx") as offset_file,
        fs.open_input_file(f"{stem}.ids") as doc_id_file,
    ):
        offsets = np.frombuffer(offset_file.read_buffer(), "<u8").view(np.int64)
        if (
            len(offsets) != part["n_documents"] + 1
            or token_file.size() != token_bytes * part["n_tokens"]
        ):
            raise OSError(f"{stem} doesn't have the size that the manifest gives")
        non_null_ids = pa.array(np.frombuffer(doc_id_file.read_buffer(), "<i8"))
        doc_ids = pa.concat_arrays(
            [
                non_null_ids,
                pa.nulls(part["n_documents"] - len(non_null_ids), pa.int64()),
            ]
        )
        for row_slice in iter_batch_slices(offsets, TOKEN_BATCH_SIZE):
            batch_offsets = offsets[row_slice.start : row_slice.stop + 1]
            token_ids = np.frombuffer(
                token_file.read_buffer(
                    token_bytes * (batch_offsets[-1] - batch_offsets[0])
                ),
                f"<u{token_bytes}",
            )
            packed = to_binary_array(
                token_ids.astype("<u4"), 4 * (batch_offsets - batch_offsets[0])
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[row_slice],
                    "start": part["base"] + batch_offsets[:-1],
                    "n_tokens": np.diff(batch_offsets),
                    "ids": packed.cast(pa.binary()),
                }
            )
