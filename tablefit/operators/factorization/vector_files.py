"""Vectors stored once in a mounted shared directory, where tasks look them up by id.

A join copies a vector to every task or row that uses it, which on a large table means about one
copy per rating. These Arrow files are memory-mapped instead, so tasks on the same machine share one
copy, and each task loads only the rows it requests.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit import storage
from tablefit.runtime import new_temp_path, get_shared_dir
from tablefit.tasks import Batches, split_batches, map_batches, ship_package

# Ids are partitioned by a modular hash that SQL and NumPy compute identically and without overflow.
_PRIME = 2**31 - 1
_MULTIPLIER = 950_706_376


def can_map_files(spark: SparkSession) -> bool:
    """Return whether the shared directory is mounted. Otherwise tasks would fetch whole files."""
    return storage.qualify_path(spark, get_shared_dir(spark)).startswith("file:")


def home_partition_column(id_column: str, n_partitions: int) -> Column:
    """Return the home partition of each id.

    With one partition per rating block, an unsplit id's partition is the same as its block.
    """
    return (
        F.pmod(F.col(id_column).cast("bigint"), _PRIME)
        * _MULTIPLIER
        % _PRIME
        % n_partitions
    ).cast("int")


def compute_home_partitions(ids: np.ndarray, n_partitions: int) -> np.ndarray:
    """Compute `home_partition_column` in a task, so it need not be stored or sent with the ids."""
    return (ids % _PRIME * _MULTIPLIER % _PRIME % n_partitions).astype(np.int32)


@dataclass(frozen=True)
class VectorFiles:
    """Hash-partitioned Arrow files of `id, features`, each sorted by id.

    `files` lists the home partition and name of each file.
    """

    address: str
    rank: int
    n_homes: int
    files: Sequence[tuple[int, str]] = ()

    @classmethod
    def empty(cls, spark: SparkSession, rank: int, n_partitions: int) -> "VectorFiles":
        ship_package(spark)
        return cls(
            storage.qualify_path(spark, new_temp_path(spark, "vectors")),
            rank,
            n_partitions,
        )

    @classmethod
    def of(cls, vectors_df: DataFrame, rank: int, n_partitions: int) -> "VectorFiles":
        """Write a DataFrame of `id, features` to vector files."""
        target = cls.empty(vectors_df.sparkSession, rank, n_partitions)

        def write_partition(rows: pa.Table) -> pa.Table:
            return pa.table(
                {"home": rows["home"][:1], "file": [target.write(rows.drop("home"))]}
            )

        keyed_df = vectors_df.select(
            "id", "features", home_partition_column("id", n_partitions).alias("home")
        )
        grouped = (
            keyed_df.dropna().repartitionById(n_partitions, "home").groupBy("home")
        )
        return target.holding(
            grouped.applyInArrow(write_partition, "home int, file string").toArrow()
        )

    def holding(self, manifest: pa.Table) -> "VectorFiles":
        """Return a copy that lists the `home, file` pairs reported by tasks.

        Files left by failed task attempts are never read.
        """
        return replace(
            self,
            files=[*zip(manifest["home"].to_pylist(), manifest["file"].to_pylist())],
        )

    def table(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return all stored rows as a DataFrame with the given `schema`."""

        def read_partitions(batches: Batches) -> Batches:
            for batch in batches:
                partition_ids = batch["id"].to_pylist()
                names = (
                    name
                    for partition_id, name in self.files
                    if partition_id in partition_ids
                )
                yield from map(
                    _with_list_size, split_batches(map(self._open, names), self.rank)
                )

        return map_batches(
            spark.range(self.n_homes, numPartitions=self.n_homes),
            read_partitions,
            schema,
        )

    def write(self, rows: pa.Table) -> str:
        """Write rows from one partition to a new file and return its name. Runs inside a task."""
        filesystem, directory = storage.resolve_arrow_path(self.address)
        filesystem.create_dir(directory)
        name = f"{uuid.uuid4().hex}.arrow"
        columns = [column.combine_chunks() for column in rows.sort_by("id").columns]
        batch = pa.record_batch(columns, schema=rows.schema)
        if (
            batch["features"].value_lengths().to_numpy(zero_copy_only=False)
            != self.rank
        ).any():
            raise ValueError(f"every vector must hold {self.rank} values")
        batch = _with_list_size(batch, self.rank)
        with filesystem.open_output_stream(f"{directory}/{name}") as sink:
            with pa.ipc.new_file(sink, batch.schema) as writer:
                writer.write_batch(batch)
        return name

    def take(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up the vectors for `ids`. Runs inside a task.

        Return a matrix of the vectors found and each id's row index in it, or -1 if missing.
        """
        partition_ids = compute_home_partitions(ids, self.n_homes)
        order = np.argsort(partition_ids, kind="stable")
        bounds = partition_ids[order].searchsorted(np.arange(self.n_homes + 1))
        vectors = np.empty((0, self.rank))
        row_indices = np.full(len(ids), -1)
        n_found = 0
        for partition_id, name in self.files:
            lookup_indices = order[bounds[partition_id] : bounds[partition_id + 1]]
            if not lookup_indices.size or not len(batch := self._open(name)):
                continue
            stored_ids = batch["id"].to_numpy()
            positions = stored_ids.searchsorted(ids[lookup_indices]).clip(
                max=len(stored_ids) - 1
            )
            is_found = stored_ids[positions] == ids[lookup_indices]
            matrix = (
                batch["features"]
                .values.to_numpy(zero_copy_only=False)
                .reshape(-1, self.rank)
            )
            if not n_found:
                vectors = np.empty((len(ids), self.rank), matrix.dtype)
            start = n_found
            n_found = n_found + np.count_nonzero(is_found)
            matrix.take(
                positions[is_found], axis=0, out=vectors[start:n_found], mode="clip"
            )
            row_indices[lookup_indices[is_found]] = np.arange(start, n_found)
        return vectors[:n_found], row_indices

    def _open(self, name: str) -> pa.RecordBatch:
        filesystem, directory = storage.resolve_arrow_path(self.address)
        with filesystem.open_input_file(f"{directory}/{name}") as source:
            return pa.ipc.open_file(source).get_batch(0)


def _with_list_size(batch: pa.RecordBatch, size: int = -1) -> pa.RecordBatch:
    """Cast `features` to lists of a fixed `size`, or to variable-size lists by default.

    Files store fixed-size lists, which need no offsets, but Spark expects variable-size lists.
    """
    features = batch["features"].cast(pa.list_(batch["features"].type.value_type, size))
    return batch.set_column(
        batch.schema.get_field_index("features"), "features", features
    )
