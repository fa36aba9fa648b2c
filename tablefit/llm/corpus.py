"""Shared helpers for corpus operators: table readers, document keys and text UDFs."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm.arrays import lengths_to_offsets, iter_batch_slices
from tablefit.runtime import checkpoint, ensure_parallelism
from tablefit.sources.inputs import Source, resolve_input_path
from tablefit.tasks import Batches, ship_package

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY_TYPE = "struct<doc_id:bigint, text_hash:bigint>"

# Target bytes of text per batch within a task. A longer text is never split.
TEXT_BATCH_BYTES = 2**20


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    return spark.read.parquet(resolve_input_path(spark, source, name))


def read_documents(spark: SparkSession, source: Source) -> DataFrame:
    return ensure_parallelism(read_table(spark, source, "documents"))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def document_key() -> Column:
    """Build a join key that uses a text hash to distinguish null or duplicate document IDs."""
    return F.struct(
        document_id(), F.xxhash64(text_or_empty()).alias("text_hash")
    ).alias("identity")


def nest_columns(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest all columns in the struct `row` to avoid name collisions with temporary columns."""
    return docs.select(F.struct("*").alias("row"), *extra_columns)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the ID string's CRC-32 modulo `num_folds` is `fold`. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and release its shuffle files, which can be as large as the corpus."""
    return checkpoint(df, release_shuffles=True)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = TEXT_BATCH_BYTES
) -> Batches:
    """Split batches so that each has about `target_bytes` bytes in its `text` column."""
    for batch in batches:
        for rows in _slice_by_bytes(batch["text"], target_bytes):
            yield batch[rows]


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to batches of the `text` column as an Arrow UDF returning `return_type`."""
    ship_package(spark)

    @F.arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in _slice_by_bytes(texts, TEXT_BATCH_BYTES)]
        )

    # Mark as nondeterministic so the optimiser doesn't inline the UDF in filters and run it twice.
    return text_udf.asNondeterministic()(text_or_empty())


def _slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    return iter_batch_slices(
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy()),
        target_bytes,
    )
