"""Helpers for reading inputs as streams and processing the available micro-batches."""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablefit import storage
from tablefit.runtime import cached, get_default_parallelism, is_local_mode
from tablefit.sources.inputs import (
    IMAGE_INPUTS,
    SCHEMAS,
    Source,
    is_parquet_input,
    resolve_input_path,
)
from tablefit.sources.outputs import Output
from tablefit.sources.records import filter_valid, filter_rejected
from tablefit.sources.tables import AppendTable
from tablefit.tasks import Batches, map_batches, ship_package

BatchHandler = Callable[[DataFrame, int], object]

# Default `maxFilesPerTrigger` for Parquet inputs and raw image files, respectively.
FILES_PER_BATCH = 100
IMAGES_PER_BATCH = 100_000
# The number of micro-batches used to replay a stored table.
REPLAY_BATCHES = 3

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def open_stream(
    source: Source, input_name: str, out: Output, files_per_batch: int
) -> DataFrame:
    """Read an input directory as a file stream, with up to `files_per_batch` files per batch.

    The directory contains Parquet files or, for image inputs, raw image files. If the input is a
    single Parquet file, it is replayed in row order to backfill a job from a stored table.
    """
    spark = out.spark
    path = resolve_input_path(spark, source, input_name)
    if is_parquet_input(input_name, path):
        if storage.is_file(spark, path):
            path = _split_for_replay(path, input_name, out)
            files_per_batch = 1
        file_format = "parquet"
        schema = SCHEMAS[input_name]
    elif input_name in IMAGE_INPUTS:
        file_format = "binaryFile"
        schema = _BINARY_FILE_SCHEMA
    else:
        raise ValueError(
            f"a stream of {input_name} must be Parquet, since it needs stable line ids"
        )
    options = {"format": file_format, "schema": schema, "recursiveFileLookup": True}
    # The default `maxFileAge` would skip files more than a week older than the latest file.
    limits = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.load(path, **options, **limits)


def _split_for_replay(path: str, input_name: str, out: Output) -> str:
    """Split a Parquet file into smaller files and return their path. Resumed jobs reuse them."""
    replay_table = AppendTable(out, f"deliveries/{input_name}", SCHEMAS[input_name])
    if not replay_table.batches():
        df = out.spark.read.schema(SCHEMAS[input_name]).parquet(path)
        replay_table.append(
            df, 0, maxRecordsPerFile=math.ceil(df.count() / REPLAY_BATCHES)
        )
    return out.path(f"deliveries/{input_name}")


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on `key`, keeping the first occurrence across all batches.

    Unlike the batch version, streaming `dropDuplicates` does no partial aggregation before the
    shuffle. Each Arrow batch is deduplicated first so that a hot key doesn't overload one task.
    """

    def deduplicate_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    return map_batches(stream_df, deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def process_available_batches(
    stream_df: DataFrame, out: Output, handler: BatchHandler, mode: str = "append"
) -> None:
    """Call `handler` with each available micro-batch and its batch id, then stop.

    After a failure, the last batch is replayed with the same id. Writes to the tables in
    `tablefit.sources.tables` are idempotent, so no input is lost or counted twice.
    """
    ship_package(out.spark)
    writer = (
        stream_df.writeStream.foreachBatch(handler)
        .outputMode(mode)
        .option("checkpointLocation", out.path("progress"))
        .trigger(availableNow=True)
    )
    query = _start_query(writer, out.spark)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _start_query(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a streaming query, defaulting to one shuffle partition per core in local mode.

    Spark never coalesces state partitions, so the overhead of the default 200 state stores would
    dominate the run time.
    """
    config_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(config_key, None) or not is_local_mode(spark):
        return writer.start()
    spark.conf.set(config_key, get_default_parallelism(spark))
    try:
        return writer.start()
    finally:
        spark.conf.unset(config_key)


def process_with_quarantine(
    stream_df: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    input_name: str,
    out: Output,
    handler: BatchHandler,
) -> None:
    """Run `process_available_batches`, parsing each batch and passing valid rows to `handler`.

    Rejected rows are appended to `quarantine/<input_name>`.
    """

    def parse_and_route(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse(batch_df)) as parsed_df:
            rejected_df = filter_rejected(parsed_df)
            AppendTable(out, f"quarantine/{input_name}", rejected_df.schema).append(
                rejected_df, batch_id
            )
            handler(filter_valid(parsed_df), batch_id)

    process_available_batches(stream_df, out, parse_and_route)
