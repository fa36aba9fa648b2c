"""Helpers for running NumPy code on Arrow batches inside Spark tasks."""

import pickle
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

# Approximate limit on the number of values per matrix (4 MiB as doubles).
MAX_MATRIX_VALUES = 2**19

_shipped = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors that don't have it installed."""
    with _ship_lock:
        if spark.sparkContext in _shipped:
            return
        package_dir = Path(__file__).parent
        # If it is not a directory, the package came from an archive that Spark already distributes.
        if package_dir.is_dir():
            # Spark serves added files to executors for the lifetime of the application.
            archive_path = Path(
                SparkFiles.getRootDirectory(),
                f"{package_dir.name}-{uuid.uuid4().hex}.zip",
            )
            with zipfile.ZipFile(archive_path, "x", zipfile.ZIP_DEFLATED) as archive:
                for module in sorted(package_dir.rglob("*.py")):
                    archive.writestr(
                        str(module.relative_to(package_dir.parent)), module.read_bytes()
                    )
            spark.sparkContext.addPyFile(str(archive_path))
        _shipped.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors and apply `func` with `mapInArrow`."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_vectors(
    df: DataFrame,
    width: int,
    func: Callable[[np.ndarray], Sequence],
    result_schema: str,
    keep_features: bool = False,
) -> DataFrame:
    """Add columns computed from batches of vectors, dropping `features` unless `keep_features`.

    `func` takes a matrix of doubles and returns one array per column of `result_schema` (DDL).
    """
    passthrough_fields = [
        field for field in df.schema if keep_features or field.name != "features"
    ]
    schema = StructType(passthrough_fields + StructType.fromDDL(result_schema).fields)

    def transform_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, width):
            vectors = to_matrix(batch["features"], width).astype(float, copy=False)
            columns = [batch[field.name] for field in passthrough_fields]
            columns += [to_arrow(values) for values in func(vectors)]
            yield pa.record_batch(columns, names=schema.names)

    return map_batches(df, transform_batches, schema)


def split_batches(batches: Iterable[pa.RecordBatch], width: int) -> Batches:
    """Slice batches of `width`-dimensional vectors to at most about `MAX_MATRIX_VALUES` values."""
    max_rows = max(1, MAX_MATRIX_VALUES // max(1, width))
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def coalesce_batches(batches: Batches, min_rows: int) -> Batches:
    """Concatenate batches so that all but the last have at least `min_rows` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def to_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Convert a vector column to a matrix. Binary columns hold one unsigned byte per value."""
    is_binary = pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
    lengths = pc.binary_length(column) if is_binary else pc.list_value_length(column)
    if column.null_count or (lengths.to_numpy() != width).any():
        raise ValueError(f"every vector must hold {width} values")
    if is_binary:
        values = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
    else:
        values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), width)


def row_dot_products(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Compute `vectors @ directions.T`, with identical results for identical vectors.

    Rounding in a regular matrix product depends on row position, which breaks ties arbitrarily.
    """
    return np.einsum("ij,kj->ik", vectors, np.ascontiguousarray(directions))


def to_arrow(values: np.ndarray | pa.Array) -> pa.Array:
    """Convert an array of scalars, or a matrix with one vector per row, to an Arrow array."""
    if isinstance(values, pa.Array):
        return values
    if values.ndim == 1:
        return pa.array(values)
    return to_list_array(np.full(len(values), values.shape[1]), values.ravel())


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array in which row i holds the next `lengths[i]` values."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), to_arrow(values))


def serialize_payloads(objects: Iterable) -> pa.Array:
    """Pickle objects into a binary `payload` column, to pass whole matrices between tasks."""
    return pa.array(
        [pickle.dumps(item, pickle.HIGHEST_PROTOCOL) for item in objects], pa.binary()
    )


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator:
    """Yield the deserialized objects from the `payload` column of `batches`."""
    for batch in batches:
        for payload in batch["payload"]:
            yield pickle.loads(payload.as_buffer())
